"""Recognising licences by the Dice coefficient of word bigrams, in built-in functions only."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.functions.arrays import count_where
from nestlake.llm.corpus import text_or_empty
from nestlake.llm.expressions import (
    accumulate,
    nested_literal,
    create_literal_table,
    index_range,
    let,
    extract_all,
    named_struct,
)
from nestlake.llm.licence_templates import LicenceTemplate, load_standard_templates
from nestlake.workspace import stage_and_measure

# The templates are broadcast. This is several times the size of all licences that SPDX lists.
MAX_TEMPLATE_CHARS = 32_000_000

_SENTENCE_END_PATTERN = r"\n|[.!?]\s"

# A sentence reads like a licence if at least this share of its bigrams occurs in some template.
_MIN_KNOWN_BIGRAM_RATIO = 1 / 3

# A template of at least this many words, a notice, is also looked for wherever its first few stand.
# A shorter one, a statement, is looked for wherever its first two do.
_NOTICE_WORDS = 20
_PREFIX_WORDS = 8

# Sizes meet in the join by class, four to each doubling, before the exact bound is applied.
_SIZE_BUCKETS_PER_DOUBLING = 4
_EPSILON = 1e-9


def find_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    min_dice: float = 0.8,
) -> DataFrame:
    """One row for each ``doc_id`` and ``licence`` found in it, with the best ``dice`` coefficient.

    Case, punctuation, comment marks and the spelling of "licence" are ignored. A licence is seldom a
    whole document, so the passages compared are each line or sentence that reads like one, each unbroken
    run of those, and the whole text that has any. Amid other legal text, a notice is cut out from its
    opening words on. A passage counts for its closest template, ties going to the first listed. Sets of
    a and b bigrams cannot score above 2 min(a, b) / (a + b), so a passage meets only the templates of
    about its size. The corpus is not shuffled.

    A short statement is also compared with a window of its own length wherever its first two words stand,
    in a sentence of any length or across lines. The window must hold the statement's numbers, or it would
    pass for another version of the licence. Each such place counts for its closest statement, ties going
    to the longest.

    Null and empty texts have no licence, and long ones are read whole. Rows that share a ``doc_id``,
    null included, are reported together. Other columns are ignored, and an empty table gives no rows.
    """
    templates = load_standard_templates() if templates is None else templates
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "the templates are too large to broadcast; scan for them in several calls"
        )
    numbered = (
        template._asdict() | {"number": number}
        for number, template in enumerate(templates)
    )
    texts = create_literal_table(
        docs.sparkSession, numbered, "licence: string, text: string, number: int"
    )
    split = texts.withColumn("words", F.flatten(_tokenize_sentences()))
    wording = F.array_distinct(_bigrams(F.col("words"))).alias("wording")
    vocabulary = F.array_distinct(F.flatten(F.collect_list("wording")))
    known, familiar = stage_and_measure(
        split.select("licence", "number", "words", wording), vocabulary
    )
    notices = split.filter(F.size("words") >= _NOTICE_WORDS).groupBy(
        _prefix_at(F.col("words"), F.lit(0))
    )
    notice_lengths = dict(notices.agg(F.collect_set(F.size("words"))).collect())
    statements = known.filter(F.size("words").between(2, _NOTICE_WORDS - 1)).select(
        "*",
        _prefix_at(F.col("words"), F.lit(0), 2).alias("key"),
        (F.size("words") - 1).alias("width"),
        F.filter("words", lambda word: word.rlike(r"\A\p{N}+\z")).alias("version"),
    )
    openings = [row.key for row in statements.select("key").distinct().collect()]

    least_ratio = min_dice / (2 - min_dice) - _EPSILON
    a, b = F.size("window"), F.size("wording")
    classes = F.explode(
        F.sequence(_size_bucket(b * least_ratio), _size_bucket(b / least_ratio))
    )
    sized = known.withColumn("key", classes).withColumn(
        "key", F.col("key").cast("string")
    )
    keyed = sized.unionByName(statements, allowMissingColumns=True).drop("words")
    passages = docs.select(
        "doc_id", F.inline(_extract_passages(familiar, notice_lengths, openings))
    )
    whole = F.col("width").isNull()
    window = F.when(whole, F.col("passage")).otherwise(
        F.array_distinct(F.slice("passage", 1, F.col("width")))
    )
    met = passages.join(F.broadcast(keyed), "key").withColumn("window", window)
    same_version = (
        F.size(F.array_except("version", F.split(F.array_join("window", " "), " ")))
        == 0
    )
    candidates = met.filter(
        (F.least(a, b) >= least_ratio * F.greatest(a, b)) & (whole | same_version)
    )
    scored = candidates.withColumn(
        "dice", 2 * F.size(F.array_intersect("window", "wording")) / (a + b)
    )
    close = scored.filter(F.col("dice") >= min_dice).groupBy(
        "doc_id", F.xxhash64("key", "passage")
    )
    closest = close.agg(
        F.max(F.struct("dice", "width", -F.col("number"), "licence")).alias("best")
    )
    return closest.groupBy("doc_id", "best.licence").agg(
        F.max("best.dice").alias("dice")
    )


def _tokenize_sentences() -> Column:
    """The normalised words of each line or sentence of ``text``."""
    normal = F.replace(F.lower(text_or_empty()), F.lit("licenc"), F.lit("licens"))
    return F.transform(
        F.split(normal, _SENTENCE_END_PATTERN),
        lambda sentence: extract_all(sentence, r"[\p{L}\p{N}]+"),
    )


def _bigrams(words: Column) -> Column:
    def pairs(all_words: Column) -> Column:
        starts = index_range(F.size(all_words) - 1)
        return F.transform(
            starts,
            lambda at: F.concat(
                F.get(all_words, at), F.lit(" "), F.get(all_words, at + 1)
            ),
        )

    return let(words, pairs)


def _extract_passages(
    familiar: Sequence[str],
    notice_lengths: Mapping[str, Sequence[int]],
    openings: Sequence[str],
) -> Column:
    """The bigrams of each ``passage`` of ``text``, and as its ``key`` its size class or the opening of a statement.

    Sentences of under two words neither begin nor end a run.
    """

    def by_size(words: Column) -> Column:
        distinct = F.array_distinct(_bigrams(words))
        return let(
            distinct,
            lambda it: named_struct(
                key=_size_bucket(F.size(it)).cast("string"), passage=it
            ),
        )

    def reads_like_a_licence(words: Column) -> Column:
        hits = count_where(_bigrams(words), lambda bigram: bigram.isin(familiar))
        return F.when(
            F.size(words) > 1, hits >= _MIN_KNOWN_BIGRAM_RATIO * (F.size(words) - 1)
        )

    def of_sentences(sentences: Column) -> Column:
        def words_of(span: Column) -> Column:
            return F.flatten(F.slice(sentences, span[0] + 1, span[1] - span[0] + 1))

        def with_notices(spans: Column) -> Column:
            notices = let(
                F.flatten(sentences),
                lambda words: _extract_notices(sentences, words, notice_lengths),
            )
            return F.when(
                spans.isNotNull(), F.concat(F.transform(spans, words_of), notices)
            )

        legal = let(
            let(F.transform(sentences, reads_like_a_licence), _spans), with_notices
        )
        stated = let(
            F.flatten(sentences), lambda words: _extract_statements(words, openings)
        )
        return F.flatten(F.array_compact(F.array(F.transform(legal, by_size), stated)))

    return let(_tokenize_sentences(), of_sentences)


def _prefix_at(words: Column, at: Column, length: int = _PREFIX_WORDS) -> Column:
    return F.concat_ws(" ", *(F.get(words, at + offset) for offset in range(length)))


def _find_prefix_positions(
    words: Column, openings: Collection[str], length: int = _PREFIX_WORDS
) -> Column:
    """Each index at which one of the ``openings``, of ``length`` words each, stands."""
    first_words = sorted({opening.split()[0] for opening in openings})

    def opens(at: Column) -> Column:
        return F.get(words, at).isin(first_words) & _prefix_at(words, at, length).isin(
            list(openings)
        )

    return F.filter(index_range(F.size(words)), opens)


def _extract_statements(words: Column, openings: Sequence[str]) -> Column:
    """The bigrams from each opening on, in order and enough for any statement; null if there is no opening."""

    def cut_at(starts: Column) -> Column:
        def cut(bigrams: Column, at: Column) -> Column:
            return named_struct(
                key=F.get(bigrams, at), passage=F.slice(bigrams, at + 1, _NOTICE_WORDS)
            )

        found = let(
            _bigrams(words),
            lambda bigrams: F.transform(starts, lambda at: cut(bigrams, at)),
        )
        return F.when(F.size(starts) > 0, found)

    return let(_find_prefix_positions(words, openings, 2), cut_at)


def _extract_notices(
    sentences: Column, words: Column, notice_lengths: Mapping[str, Sequence[int]]
) -> Column:
    """The words from each opening through the sentence where its notice would end, or up to the next opening."""

    def cut_at(starts: Column, sentence_ends: Column) -> Column:
        def cut(start: Column, following: Column) -> Column:
            def end(length: Column) -> Column:
                return F.least(
                    F.get(sentence_ends, start + length - 1), following, F.size(words)
                )

            lengths = nested_literal(notice_lengths, "map<string, array<int>>")[
                _prefix_at(words, start)
            ]
            return F.transform(
                lengths, lambda length: F.slice(words, start + 1, end(length) - start)
            )

        return F.flatten(F.zip_with(starts, F.slice(starts, 2, F.size(starts)), cut))

    totals = accumulate(
        sentences, F.lit(0), lambda total, sentence: total + F.size(sentence)
    )
    per_word = F.zip_with(
        sentences,
        F.slice(totals, 2, F.size(sentences)),
        lambda it, n: F.array_repeat(n, F.size(it)),
    )
    found = _find_prefix_positions(words, notice_lengths)
    return let(
        found,
        lambda starts: let(
            F.flatten(per_word), lambda sentence_ends: cut_at(starts, sentence_ends)
        ),
    )


def _spans(flags: Column) -> Column:
    """First and last index of each true flag, of each run of them that no false one breaks, and of everything."""

    def among(judged: Column) -> Column:
        def edges(side: int) -> Column:
            def is_edge(at: Column, place: Column) -> Column:
                return F.get(flags, at) & ~F.coalesce(
                    F.get(flags, F.get(judged, place + side)), F.lit(False)
                )

            return F.filter(judged, is_edge)

        singles = F.transform(
            F.filter(judged, lambda at: F.get(flags, at)), lambda at: F.array(at, at)
        )
        runs = F.zip_with(edges(-1), edges(1), lambda first, last: F.array(first, last))
        return F.concat(
            singles, F.filter(runs, lambda run: run[0] < run[1]), F.array(everything)
        )

    everything = F.array(F.lit(0), F.size(flags) - 1)
    judged = F.filter(
        index_range(F.size(flags)), lambda at: F.get(flags, at).isNotNull()
    )
    return F.when(F.array_contains(flags, True), let(judged, among))


def _size_bucket(size: Column) -> Column:
    return F.floor(_SIZE_BUCKETS_PER_DOUBLING * F.log2(size))
