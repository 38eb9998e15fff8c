"""Detect near-duplicate documents with SimHash, using an inverted index of fingerprint bytes.

Fingerprints within Hamming distance d differ in at most d of their 8 bytes, so they share at least 8 - d
posting lists keyed by (position, byte). Matching bytes are counted for each pair in a list, and pairs that
reach that threshold are verified by Hamming distance.

Oversized posting lists are never truncated. They are intersected with the lists for later byte positions,
and every true match appears in at least one intersection. If a list is still oversized once its members
share 8 - d bytes, its pairwise comparisons are split into tiles and distributed across tasks.
"""

import itertools
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.llm.corpus import document_key, text_or_empty
from nestlake.llm.workers import iter_bounded_slices
from nestlake.operators.graphs import connected_components
from nestlake.operators.joins import salted_join
from nestlake.workspace import stage, stage_and_measure

HASH_SEED = 42

# The largest posting list processed by one task. It affects how work is partitioned, never the result.
MAX_POSTING_LIST_SIZE = 512

_FINGERPRINT_BYTES = 8
_SHINGLES_PER_BATCH = 1 << 15
_POSTINGS_PER_BATCH = 1 << 17
_POSTING_LIST_KEY = ["mask", "bytes"]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    longest_list: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each connected
    component is identified by its smallest document id. Fingerprints are deduplicated before the search.

    Null or blank text has fingerprint 0 and is matched like any other; long text is not truncated.
    Duplicate rows are preserved. ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = stage(
        docs.select(
            "doc_id", simhash_udf(text_or_empty().cast("binary")).alias("fingerprint")
        )
    )
    unique_fingerprints = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_docs")
        )
    )
    edges = find_spanning_edges(
        unique_fingerprints.select("fingerprint"), max_distance, longest_list
    )
    groups = _select_group_representatives(
        unique_fingerprints, connected_components(edges)
    )
    assigned = salted_join(
        fingerprints, groups, ["fingerprint"], "left", counted_in="n_docs"
    )
    return assigned.select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate to exactly one row per group from ``find_near_duplicate_groups``.

    Keeps the row with the smallest id, with all columns unchanged.
    """
    groups = find_near_duplicate_groups(
        docs.select(document_key().alias("doc_id"), "text"), shingle_words, max_distance
    )
    key_counts = groups.groupBy(
        F.col("doc_id").alias("identity"),
        F.expr("doc_id = component_id").alias("stays"),
    ).count()
    # Join only against dropped or repeated keys, which are often few enough to broadcast and avoid shuffling the text.
    duplicate_keys, has_repeated_rows = stage_and_measure(
        key_counts.filter("NOT stays OR count > 1"), F.bool_or("stays")
    )
    rows = docs.select(document_key().alias("identity"), F.struct("*").alias("row"))
    deduplicated = rows.join(duplicate_keys, "identity", "left_anti")
    if has_repeated_rows:
        deduplicated = deduplicated.union(
            rows.join(
                duplicate_keys.filter("stays"), "identity", "left_semi"
            ).dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A to Z are lowercased. Text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[start + offset : start + offset + _SHINGLES_PER_BATCH]
            for offset in range(width)
        )
        shingles = map(b" ".join, zip(*shifted_words))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_spanning_edges(
    unique_fingerprints: DataFrame,
    max_distance: int,
    longest_list: int = MAX_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return edges (``src``, ``dst``) with the same connected components as all pairs within ``max_distance``.

    Each task emits a spanning forest of the pairs it verifies, so there are fewer edges than postings.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"fingerprints more than {_FINGERPRINT_BYTES - 1} bits apart need share no byte"
        )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["members"].value_lengths().to_numpy()
            for rows in iter_bounded_slices(lengths, _POSTINGS_PER_BATCH):
                forest = _build_spanning_forest(
                    batch["members"][rows].flatten().to_numpy(),
                    lengths[rows],
                    max_distance,
                )
                yield pa.record_batch(list(forest), names=["src", "dst"])

    postings = _build_bounded_posting_lists(
        unique_fingerprints, max_distance, longest_list
    )
    posting_lists = postings.groupBy(*_POSTING_LIST_KEY, "tile").agg(
        F.collect_list("fingerprint").alias("members")
    )
    return (
        posting_lists.filter(F.size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "src bigint, dst bigint")
    )


def _select_group_representatives(
    unique_fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Return each linked or shared ``fingerprint`` with its ``n_docs`` and its group's smallest id as ``first``."""
    with_roots = unique_fingerprints.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    duplicates = stage(
        with_roots.filter(F.col("root").isNotNull() | (F.col("n_docs") > 1))
    )
    representatives = (
        duplicates.dropna(subset="root")
        .groupBy("root")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    )
    # Use an unlinked fingerprint as its own root; null join keys would all be shuffled to a single task.
    members = duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    joined = salted_join(members, representatives, ["root"], "left", counted_in="n")
    return stage(
        joined.select(
            "fingerprint", "n_docs", F.coalesce("first", "doc_id").alias("first")
        )
    )


def _build_bounded_posting_lists(
    unique_fingerprints: DataFrame, max_distance: int, longest_list: int
) -> DataFrame:
    """Build postings for each ``fingerprint``, keyed by a byte ``mask``, the masked ``bytes`` and a ``tile``."""
    required_bytes = _FINGERPRINT_BYTES - max_distance
    initial_postings = unique_fingerprints.select(
        "fingerprint",
        F.lit(0).cast("bigint").alias("mask"),
        F.lit(-1).alias("position"),
    )
    postings = initial_postings
    shared_bytes = 0
    n_fingerprints = unique_fingerprints.count()
    # Each key byte shrinks a list about 256-fold. Split lists expected to be oversized without counting or staging them.
    while shared_bytes < required_bytes and (
        shared_bytes < 2 or n_fingerprints >= longest_list * 256**shared_bytes
    ):
        postings = _split_by_next_byte(postings, shared_bytes, max_distance)
        shared_bytes += 1
    bounded_postings = []
    while True:
        lengths = postings.groupBy(*_POSTING_LIST_KEY).agg(F.count("*").alias("length"))
        oversized_lists, n_oversized = stage_and_measure(
            lengths.filter(F.col("length") > longest_list), F.count("*")
        )
        if not n_oversized:
            bounded_postings.append(postings.withColumn("tile", F.lit(0)))
            break
        with_lengths = salted_join(
            postings, oversized_lists, _POSTING_LIST_KEY, "left", counted_in="length"
        )
        bounded_postings.append(
            with_lengths.filter(F.col("length").isNull()).withColumn("tile", F.lit(0))
        )
        oversized_postings = stage(with_lengths.dropna(subset="length"))
        if shared_bytes == required_bytes:
            bounded_postings.append(
                oversized_postings.withColumn(
                    "tile", F.explode(_assign_tiles(longest_list))
                )
            )
            break
        postings = _split_by_next_byte(oversized_postings, shared_bytes, max_distance)
        shared_bytes += 1
    return reduce(
        DataFrame.union,
        (
            df.select(*_POSTING_LIST_KEY, "tile", "fingerprint")
            for df in bounded_postings
        ),
    )


def _split_by_next_byte(
    postings: DataFrame, shared_bytes: int, max_distance: int
) -> DataFrame:
    """Split each posting list on every position where a near-duplicate pair could have its next matching byte.

    That byte follows ``shared_bytes`` matching bytes and at most ``max_distance`` differing bytes.
    """
    next_position = F.explode(
        F.sequence(F.col("position") + 1, F.lit(shared_bytes + max_distance))
    )
    mask = F.col("mask").bitwiseOR(F.expr("shiftleft(255L, 8 * position)"))
    exploded = postings.withColumn("position", next_position).withColumn("mask", mask)
    return exploded.select(
        "fingerprint", "position", "mask", F.expr("fingerprint & mask").alias("bytes")
    )


def _assign_tiles(longest_list: int) -> Column:
    """Return the tile ids for each posting.

    A list is hashed into blocks of about half of ``longest_list``. Each tile is a pair of blocks, so any
    two members share at least one tile.
    """
    n_blocks = F.ceil(2 * F.col("length") / longest_list)
    block = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    other_blocks = F.array_remove(F.sequence(F.lit(0), n_blocks - 1), block)
    return F.transform(
        other_blocks,
        lambda other: F.least(block, other) * n_blocks + F.greatest(block, other),
    )


def _build_spanning_forest(
    members: np.ndarray, lengths: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the near-duplicate pairs in the posting lists concatenated in ``members``.

    Pairs are filtered by matching byte count and verified by Hamming distance, one diagonal of the
    comparison matrix at a time.
    """
    fingerprints, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(fingerprints))
    bits = members.view(np.uint64)
    list_ends = np.repeat(np.cumsum(lengths), lengths)
    left_indices = np.arange(len(members))
    for offset in range(1, lengths.max()):
        left_indices = left_indices[left_indices + offset < list_ends[left_indices]]
        unconnected = left_indices[
            roots[nodes[left_indices]] != roots[nodes[left_indices + offset]]
        ]
        diff_bits = bits[unconnected] ^ bits[unconnected + offset]
        shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
        is_candidate = shared_bytes >= _FINGERPRINT_BYTES - max_distance
        matches = unconnected[is_candidate][
            np.bitwise_count(diff_bits[is_candidate]) <= max_distance
        ]
        _union_pairs(roots, nodes[matches], nodes[matches + offset])
    has_parent = roots != np.arange(len(fingerprints))
    return fingerprints[roots[has_parent]], fingerprints[has_parent]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the pairs in a union-find forest in place, compressing paths so each node points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
