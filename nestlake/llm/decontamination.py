"""Finding benchmark passages in training texts by spaced seeds, in built-in functions only.

A seed hashes the words under the ones of a mask and ignores those under its zeros, so it survives
substitutions there. Hits of equal seeds are then verified word by word.

A seed that is frequent in the benchmark, as in an instruction that opens every item, would make each hit
meet all of those items. Such a seed is extended instead, on both sides, to every phrase that could be a
whole overlap, and only equal phrases meet.

A small benchmark is broadcast. Of a large one only a filter of its seeds is, and the seeds that pass it
meet the benchmark's in a shuffle, each with the few words around it.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.llm.corpus import document_key, text_or_empty
from nestlake.llm.expressions import nested_literal, index_range, let, extract_all
from nestlake.llm.offsets import with_cumulative_offset
from nestlake.operators.joins import bloom_semi_join, fan_out_join, salted_join
from nestlake.operators.partitioning import task_count
from nestlake.workspace import stage, stage_and_measure

# A benchmark of at most this many words is broadcast.
BROADCAST_WORDS = 1_000_000

# A block of the benchmark holds at most this many words and one item more; more would clog its filter.
WORDS_PER_BLOCK = 25_000_000

# A hit is verified against at most this many places of a block. It changes the work, never the result.
MAX_POSITIONS_PER_SEED = 32

# Texts are searched in stretches of this many words, so that no step copies a long text for each seed.
_CHUNK_WORDS = 512

# Kana and Han are written without spaces, so each of their characters is a word.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}&&[^\x{3040}-\x{9FFF}]]+|[\x{3040}-\x{9FFF}]"

_ITEM_COLUMNS = ("item", "item_id", "item_words")
_ITEM_POSITION_ALIASES = {
    "base": "item_base",
    "at": "item_at",
    "stretch": "item_stretch",
}


def _set_bit_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SeedFamily:
    """Masks of which one hits every ``window`` of words with up to ``substitutions`` changed, wherever they are."""

    masks: tuple[str, ...] = ("111111", "11001010011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if self.window > 63 or any(mask != mask.strip("0") for mask in self.masks):
            raise ValueError(
                "a window has at most 63 words, and a mask begins and ends with a one"
            )
        placed = [
            {shift + offset for offset in _set_bit_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in itertools.combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(changed) for positions in placed):
                raise ValueError(
                    f"the masks miss a window with substitutions at {changed}"
                )

    @property
    def reach(self) -> int:
        """How many words before a seed the window around it may begin."""
        return self.window - min(map(len, self.masks))

    @property
    def needed(self) -> int:
        return self.window - self.substitutions

    def phrase_shapes(self) -> list[list[dict]]:
        """Every layout of just enough equal words, short items included, listed under the first mask that it holds.

        A layout has its words' ``offsets``, the same as ``bits``, and the ``shift`` at which the mask lies in it.
        """
        layouts = [
            (0, *rest)
            for rest in itertools.combinations(range(1, self.window), self.needed - 1)
        ]
        layouts += [tuple(range(size)) for size in range(1, self.needed)]
        shapes = [[] for _ in self.masks]
        for offsets in layouts:
            for (number, mask), shift in itertools.product(
                enumerate(self.masks), offsets
            ):
                if all(shift + one in offsets for one in _set_bit_offsets(mask)):
                    shapes[number].append(
                        {
                            "offsets": offsets,
                            "bits": sum(1 << at for at in offsets),
                            "shift": shift,
                        }
                    )
                    break
        return shapes


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedFamily = SeedFamily(),
    words_per_block: int = WORDS_PER_BLOCK,
    places_per_seed: int = MAX_POSITIONS_PER_SEED,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """One row for each document and benchmark item that overlap; clean documents have none.

    They overlap if 13 consecutive words of both are equal but for 2 (see ``SeedFamily``), ignoring case
    and punctuation. No overlap is missed. An item of under 11 words must occur word for word, and one
    shorter than every mask is no evidence. ``matched_words`` of the item's ``item_words`` lie in
    overlaps, which reach from the document's ``first_word`` to its ``last_word``, counted from 0.

    The corpus is read once for each block of the benchmark, and only its hits are shuffled. A benchmark
    that is broadcast takes a second pass if it has seeds in more than ``places_per_seed`` places.

    Null and empty texts overlap nothing, and long ones are searched whole. Rows that share a
    ``doc_id``, null included, are reported together; a repeated item counts once. Other columns are
    ignored, and an empty table on either side gives no rows.
    """

    def leaks_of(items: DataFrame, most_words: int) -> DataFrame:
        matched = _find_matched_words(
            docs, items, seeds, places_per_seed, small=most_words <= broadcast_words
        )
        leaks = matched.groupBy("doc_id", *_ITEM_COLUMNS).agg(
            F.count_distinct("item_word").cast("int").alias("matched_words"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        return leaks.drop("item")

    return _search_in_blocks(benchmark, words_per_block, leaks_of)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedFamily = SeedFamily()
) -> DataFrame:
    """The rows in which ``find_leaks`` finds nothing, each judged by its own text, with their columns as they are.

    One item is proof enough, so a passage that many items share is not paired with each of them.
    """
    texts = docs.select(document_key().alias("doc_id"), "text")

    def contaminated_by(items: DataFrame, most_words: int) -> DataFrame:
        small = most_words <= BROADCAST_WORDS
        matched = _find_matched_words(
            texts, items, seeds, MAX_POSITIONS_PER_SEED, small, every_place=False
        )
        return matched.select(F.col("doc_id").alias("identity")).distinct()

    contaminated = stage(_search_in_blocks(benchmark, WORDS_PER_BLOCK, contaminated_by))
    rows = docs.select(document_key().alias("identity"), F.struct("*").alias("row"))
    return rows.join(contaminated, "identity", "left_anti").select("row.*")


def _search_in_blocks(
    benchmark: DataFrame,
    words_per_block: int,
    search: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """All that ``search`` finds when given each block of distinct items in turn, with a bound on its words."""
    named = benchmark.select(
        "item_id", "text", F.xxhash64("item_id", "text").alias("item")
    ).distinct()
    split = named.select("item", "item_id", _words().alias("words")).withColumn(
        "item_words", F.size("words")
    )
    items, total_words = stage_and_measure(
        split, F.coalesce(F.sum("item_words"), F.lit(0))
    )
    if total_words <= words_per_block:
        return search(items, total_words)
    part = F.pmod("item", F.lit(task_count(benchmark.sparkSession)))
    lined_up = stage(
        with_cumulative_offset(
            items, "words_before", F.col("item_words"), F.lit(0), part, ["item"]
        )
    )
    block = F.floor(F.col("words_before") / words_per_block)
    blocks = (
        lined_up.filter(block == number)
        for number in range(total_words // words_per_block + 1)
    )
    return reduce(
        DataFrame.union, (stage(search(some, total_words)) for some in blocks)
    )


def _find_matched_words(
    docs: DataFrame,
    items: DataFrame,
    seeds: SeedFamily,
    places_per_seed: int,
    small: bool,
    every_place: bool = True,
) -> DataFrame:
    """Each ``item_word`` that lies in an overlap, with a ``first_word`` and a ``last_word`` of the document that do.

    The ``items`` are broadcast only if they are ``small``. Unless ``every_place`` is asked for, a phrase
    around a frequent seed is matched to one of its places only.
    """
    text_seeds = _generate_seeds(
        _split_into_chunks(docs.select("doc_id", _words().alias("words")), seeds), seeds
    )
    item_stretches = _split_into_chunks(items, seeds)
    # A block may be small enough to be read by one task, but its phrases, or its seeds if it is large, are many.
    dealt = _generate_complete_seeds(
        item_stretches.repartition(task_count(docs.sparkSession), "item", "base"), seeds
    )
    item_seeds = _generate_complete_seeds(item_stretches, seeds) if small else dealt
    if not small:
        text_seeds = stage(
            _extract_seed_contexts(
                bloom_semi_join(text_seeds, "seed", item_seeds), seeds
            )
        )

    def verified(places: DataFrame) -> DataFrame:
        if small:
            return _verify_hits(
                _broadcast_join_seeds(text_seeds, places, item_stretches), seeds
            )
        wide = (
            _extract_seed_contexts(places, seeds)
            .drop("mask")
            .withColumnsRenamed(_ITEM_POSITION_ALIASES)
        )
        return _verify_hits(
            salted_join(text_seeds, wide, ["seed"], spread_by=["doc_id", "base"]), seeds
        )

    crowded = (
        item_seeds.groupBy("seed")
        .count()
        .filter(F.col("count") > places_per_seed)
        .select("seed")
    )
    frequent, any_frequent = stage_and_measure(crowded, F.count("*"))
    if not any_frequent:
        return verified(item_seeds)
    rare = item_seeds.join(F.broadcast(frequent), "seed", "left_anti")
    phrases = (
        _extract_phrases(side.join(F.broadcast(frequent), "seed"), seeds)
        for side in (text_seeds, dealt)
    )
    return verified(rare).unionByName(_join_on_phrase(*phrases, seeds, every_place))


def _extract_seed_contexts(some_seeds: DataFrame, seeds: SeedFamily) -> DataFrame:
    """Each seed in a stretch of its own, just long enough for every window around it."""
    around = F.slice("stretch", F.col("at") + 1, seeds.reach + seeds.window)
    return some_seeds.withColumns(
        {"stretch": around, "base": F.col("base") + F.col("at"), "at": F.lit(0)}
    )


def _broadcast_join_seeds(
    text_seeds: DataFrame, item_seeds: DataFrame, item_stretches: DataFrame
) -> DataFrame:
    """Seeds and stretches are broadcast apart, so that each word is held once and not with every seed near it."""
    index = item_seeds.select("seed", "item", "base", "at").withColumnsRenamed(
        _ITEM_POSITION_ALIASES
    )
    words = item_stretches.withColumnsRenamed(_ITEM_POSITION_ALIASES)
    return text_seeds.join(F.broadcast(index), "seed").join(
        F.broadcast(words), ["item", "item_base"]
    )


def _verify_hits(hits: DataFrame, seeds: SeedFamily) -> DataFrame:
    length = seeds.reach + seeds.window
    aligned = hits.select(
        "doc_id",
        *_ITEM_COLUMNS,
        (F.col("base") + F.col("at") - seeds.reach).alias("from"),
        (F.col("item_base") + F.col("item_at") - seeds.reach).alias("item_from"),
        F.slice("stretch", F.col("at") + 1, length).alias("around"),
        F.slice("item_stretch", F.col("item_at") + 1, length).alias("item_around"),
    )
    word = F.col("from") + F.col("offset")
    return aligned.withColumn("offset", F.explode(_overlap_offsets(seeds))).select(
        "doc_id",
        *_ITEM_COLUMNS,
        (F.col("item_from") + F.col("offset")).alias("item_word"),
        word.alias("first_word"),
        word.alias("last_word"),
    )


def _extract_phrases(hits: DataFrame, seeds: SeedFamily) -> DataFrame:
    """Each ``phrase``, a layout and its words, that a hit stands for, with its ``first_word`` and ``last_word``."""
    shapes = nested_literal(
        seeds.phrase_shapes(),
        "array<array<struct<offsets: array<int>, bits: bigint, shift: int>>>",
    )
    start = F.col("at") - F.col("shift")
    words = (
        F.get("stretch", start + seeds.reach + F.get("offsets", number))
        for number in range(seeds.needed)
    )
    return hits.select("*", F.inline(F.get(shapes, F.col("mask")))).select(
        "*",
        F.concat_ws(" ", "bits", *words).alias("phrase"),
        (F.col("base") + start).alias("first_word"),
        (F.col("base") + start + F.element_at("offsets", -1)).alias("last_word"),
    )


def _join_on_phrase(
    of_texts: DataFrame, of_items: DataFrame, seeds: SeedFamily, every_place: bool
) -> DataFrame:
    """A document's repeats of a phrase fold into one row before they meet its places in the items."""
    is_whole = (F.col("first_word") >= 0) & (F.col("last_word") < F.col("item_words"))
    enough = of_items.filter(
        is_whole & (F.size("offsets") == F.least("item_words", F.lit(seeds.needed)))
    )
    places = enough.select(
        "phrase", *_ITEM_COLUMNS, "bits", F.col("first_word").alias("item_from")
    )
    known = stage(places if every_place else places.dropDuplicates(["phrase"]))
    extent = F.min("first_word").alias("first_word"), F.max("last_word").alias(
        "last_word"
    )
    found = stage(
        bloom_semi_join(of_texts, "phrase", known)
        .groupBy("doc_id", "phrase")
        .agg(*extent)
    )
    starts = fan_out_join(found, known, ["phrase"]).groupBy(
        "doc_id", *_ITEM_COLUMNS, "item_from"
    )
    covered = starts.agg(F.bit_or("bits").alias("bits"), *extent)
    offsets = F.filter(
        index_range(F.lit(seeds.window)), lambda offset: F.getbit("bits", offset) == 1
    )
    return covered.withColumn("offset", F.explode(offsets)).select(
        "doc_id",
        *_ITEM_COLUMNS,
        (F.col("item_from") + F.col("offset")).alias("item_word"),
        "first_word",
        "last_word",
    )


def _words() -> Column:
    # Upper case has no ß, so lowering alone would not undo it.
    return extract_all(
        F.replace(F.lower(text_or_empty()), F.lit("ß"), F.lit("ss")), _WORD_PATTERN
    )


def _split_into_chunks(texts: DataFrame, seeds: SeedFamily) -> DataFrame:
    """``words`` cut into rows of ``n_starts`` from ``base`` on, each ``stretch`` with the words around it."""
    padded = F.concat(F.array_repeat(F.lit(None).cast("string"), seeds.reach), "words")

    def cut(words: Column) -> Column:
        count = F.size(words) - seeds.reach
        return F.transform(
            index_range(count, _CHUNK_WORDS),
            lambda base: F.struct(
                base.alias("base"),
                F.least(count - base, F.lit(_CHUNK_WORDS)).alias("n_starts"),
                F.slice(
                    words, base + 1, seeds.reach + _CHUNK_WORDS + seeds.window
                ).alias("stretch"),
            ),
        )

    return texts.select("*", F.inline(let(padded, cut))).drop("words")


def _generate_seeds(
    stretches: DataFrame, seeds: SeedFamily, fits: Callable[[int], Column] | None = None
) -> DataFrame:
    """A ``seed`` for each ``mask`` ``at`` each start of a stretch, or only where a mask of that length ``fits``."""

    def seed(number: int, mask: str) -> Column:
        words = (
            F.get("stretch", F.col("at") + (seeds.reach + offset))
            for offset in _set_bit_offsets(mask)
        )
        hashed = F.xxhash64(F.lit(number), *words)
        return F.when(fits(len(mask)), hashed) if fits else hashed

    starts = stretches.withColumn("at", F.explode(index_range(F.col("n_starts"))))
    by_mask = F.array(*itertools.starmap(seed, enumerate(seeds.masks)))
    return starts.select("*", F.posexplode(by_mask).alias("mask", "seed"))


def _generate_complete_seeds(item_stretches: DataFrame, seeds: SeedFamily) -> DataFrame:
    fitting = _generate_seeds(
        item_stretches,
        seeds,
        lambda span: F.col("base") + F.col("at") + span <= F.col("item_words"),
    )
    return fitting.dropna(subset="seed")


def _overlap_offsets(seeds: SeedFamily) -> Column:
    """Where the words around a hit are equal, as far as enough of those fall within one window."""
    needed = F.least("item_words", F.lit(seeds.needed))
    equal = F.zip_with("around", "item_around", lambda word, other: word == other)

    def in_windows(offsets: Column) -> Column:
        def close_together(first: Column) -> Column:
            return (
                F.get(offsets, first + needed - 1) - F.get(offsets, first)
                < seeds.window
            )

        firsts = F.filter(index_range(F.size(offsets) - needed + 1), close_together)
        return F.array_distinct(
            F.flatten(
                F.transform(firsts, lambda first: F.slice(offsets, first + 1, needed))
            )
        )

    return let(
        F.array_compact(F.transform(equal, lambda same, offset: F.when(same, offset))),
        in_windows,
    )
