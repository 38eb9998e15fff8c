"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.functions.arrays import count_where
from nestlake.llm.corpus import text_or_empty
from nestlake.llm.expressions import index_range, let, extract_all, named_struct


class QualityRule(NamedTuple):
    """A text passes if its ``count``, divided by the count ``per`` if one is named, lies within the bounds."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_letterless_words",
    "n_capitals",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", "n_words", at_most=0.5),
)

RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "word_chars", "n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.03),
    QualityRule("few_letters", "n_letterless_words", "n_words", at_most=0.25),
    QualityRule("shouting", "n_capitals", "word_chars", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.4),
    QualityRule("bullet_list", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("teasers", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The commonest function words of English, German, Spanish and French.
STOP_WORDS = frozenset("""
    the be to of and a in that have it for not on with as is was are at by this from
    der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la que el en y a los se del las un por con no una su para es al lo
    de la le et les des en un du une que est pour qui dans par pas au sur avec ne
    """.split())

_REPEAT_WINDOW = 3


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """For each row its ``doc_id``, all ``COUNTS``, the names of its ``failed_rules`` and whether it is ``kept``.

    Words are separated by ASCII white space, and a line counts if it has a word. ``n_dup_lines`` are
    equal to an earlier line; ``n_repeat_words`` lie in a run of three words that the text has twice.

    A null text is empty: all its counts are 0. A ratio of nothing breaks no rule, and a value on a
    bound passes. Work grows as n log n in a text's length. Null ids and repeated rows pass through,
    other columns are ignored, and an empty table gives no rows.
    """
    assessed = docs.select(
        "doc_id", _evaluate_rules(text_or_empty(), rules, stop_words).alias("found")
    )
    return assessed.select("doc_id", "found.*").withColumn(
        "kept", F.size("failed_rules") == 0
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with all their columns as they are."""
    return docs.filter(
        F.size(_evaluate_rules(text_or_empty(), rules, stop_words)["failed_rules"]) == 0
    )


def _evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    unknown = {name for rule in rules for name in (rule.count, rule.per)}.difference(
        METRIC_COLUMNS, [None]
    )
    if unknown:
        raise ValueError(f"no such counts: {sorted(unknown)}")

    def judge(counts: Column) -> Column:
        failed = F.array(
            *(F.when(_violates_rule(rule, counts), rule.name) for rule in rules)
        ).cast("array<string>")
        return named_struct(
            **{name: counts[name].cast("bigint") for name in METRIC_COLUMNS},
            failed_rules=F.array_compact(failed),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    parts = named_struct(words=extract_all(text, r"\S+"), lines=lines)
    return let(
        let(parts, lambda it: _counts(text, it["words"], it["lines"], stop_words)),
        judge,
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = (
        F.try_divide(counts[rule.count], counts[rule.per])
        if rule.per
        else counts[rule.count]
    )
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = sorted(
        {
            case(word)
            for word in stop_words
            for case in (str.lower, str.capitalize, str.upper)
        }
    )
    return named_struct(
        n_words=F.size(words),
        word_chars=F.length(F.array_join(words, "")),
        n_symbols=F.size(extract_all(text, "[#*$%&|<>]")),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
        n_repeat_words=_count_repeated_ngram_words(words),
        n_stop_words=count_where(words, lambda word: word.isin(spellings)),
        n_letterless_words=count_where(words, lambda word: ~word.rlike(r"\p{L}")),
        n_capitals=F.size(extract_all(text, r"\p{Lu}")),
        n_lines=F.size(lines),
        n_bullet_lines=count_where(lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s")),
        n_ellipsis_lines=count_where(
            lines,
            lambda line: F.right(F.rtrim(line), F.lit(4)).rlike(r"(\.\.\.|…)\r?\z"),
        ),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorts the windows by hash, packed with their starts into numbers, then compares the text of those that tie."""

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.hash(*window(start)).cast("bigint"), 32) + start

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return named_struct(text=F.concat_ws(" ", *window(start)), start=start)

    starts = index_range(F.size(words) - _REPEAT_WINDOW + 1)
    suspects = _items_with_duplicate_key(
        F.transform(starts, hashed), lambda packed: F.shiftright(packed, 32)
    )
    repeats = _items_with_duplicate_key(
        F.transform(suspects, spelled), lambda it: it["text"]
    )
    covered = F.transform(
        repeats, lambda it: F.sequence(it["start"], it["start"] + _REPEAT_WINDOW - 1)
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _items_with_duplicate_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose ``key``, by which they must sort first, another item has too."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: key(item).isin(
                *(key(F.get(ordered, at + by)) for by in (-1, 1))
            ),
        )

    return let(F.sort_array(items), beside_an_equal)
