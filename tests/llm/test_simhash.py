"""Check SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from nestlake import llm
from nestlake.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import make_edge_case_rows, generate_prose, table
from tests.support.compare import assert_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_hamming_pairs(fingerprints, max_distance: int):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def reference_groups(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    roots = reference_components(fingerprints, find_hamming_pairs(fingerprints, 4))
    doc_roots = sorted(
        (doc_id, roots[value])
        for doc_id, value in doc_fingerprints
        if doc_id is not None
    )
    min_doc_id_by_root = {root: doc_id for doc_id, root in reversed(doc_roots)}
    return [
        (doc_id, value, min_doc_id_by_root.get(roots[value]))
        for doc_id, value in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "longest_list"), [(4, 512), (4, 8), (0, 8), (7, 16)]
)
def test_bucket_splitting_preserves_connected_components(spark, distance, longest_list):
    rng = random.Random(distance)
    fingerprints = {rng.getrandbits(64) for _ in range(100)}
    # Flip one bit in each of `distance` and `distance + 1` bytes, then add skew with a shared five-byte prefix.
    for base in list(fingerprints):
        for n_flips in (distance, distance + 1):
            fingerprints.add(
                base
                ^ sum(
                    1 << 8 * byte + rng.randrange(8)
                    for byte in rng.sample(range(8), n_flips)
                )
            )
    fingerprints |= {0xF00DFACE77 << 24 | rng.getrandbits(24) for _ in range(150)}
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "fingerprint bigint"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(
            fingerprints_df, distance, longest_list
        ).collect()
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_hamming_pairs(fingerprints, distance)
    )


def test_finds_pairs_when_large_input_skips_two_byte_buckets(spark):
    rng = random.Random(5)
    fingerprints = [rng.getrandbits(64) for _ in range(200)]
    expected = [
        (value, value ^ sum(1 << 8 * byte for byte in rng.sample(range(8), 2)))
        for value in fingerprints
    ]
    pairs_df = spark.createDataFrame(
        [(to_signed_int64(value),) for pair in expected for value in pair],
        "fingerprint bigint",
    )
    fingerprints_df = (
        spark.range(4 * 256**2)
        .selectExpr("xxhash64(id) AS fingerprint")
        .union(pairs_df)
    )
    edges = find_spanning_edges(
        fingerprints_df, max_distance=2, longest_list=4
    ).collect()
    assert {frozenset((a % 2**64, b % 2**64)) for a, b in edges} == set(
        map(frozenset, expected)
    )


def test_groups_edge_case_rows_and_progressively_truncated_text(spark):
    words = generate_prose(1, 400).split()
    truncated_rows = [
        (200 + step, " ".join(words[: 400 - 4 * step]).upper()) for step in range(40)
    ]
    rows = [*make_edge_case_rows(), *truncated_rows, (None, generate_prose(103))]
    expected = [
        (doc_id, to_signed_int64(value), group)
        for doc_id, value, group in reference_groups(rows)
    ]
    assert_rows(find_near_duplicate_groups(table(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_group(spark):
    a = generate_prose(1)
    b = generate_prose(2)
    c = generate_prose(3)
    docs_df = table(
        spark,
        [
            (7, a),
            (3, a + " "),
            (3, a + " "),
            (None, a),
            (3, b),
            (None, c),
            (8, None),
            (9, ""),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, a + " "), (3, b), (None, c), (8, None)],
    )


def test_handles_duplicate_group_large_enough_for_salting(spark):
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, string(id), 'the same words') AS text"
    )
    group_sizes_df = find_near_duplicate_groups(docs_df).groupBy("component_id").count()
    assert_rows(group_sizes_df.filter("count > 1"), [(1, 60_000)])


def test_handles_empty_table(spark):
    assert_rows(find_near_duplicate_groups(table(spark, [])), [])


def test_sample_corpus_matches_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    groups = reference_groups(zip(docs["doc_id"], docs["text"]))
    expected = [(doc_id, f"{value:016x}", group) for doc_id, value, group in groups]
    assert_rows(llm.near_duplicate_documents(spark, sample_dir), expected)
