"""Check that shards are balanced, slots are contiguous and linked documents are co-located."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from nestlake import llm
from nestlake.llm.sharding import assign_shards, build_edges_by_key
from tests.llm.support import assert_native_plan, table
from tests.support.compare import assert_rows

COLUMNS = "doc_id bigint, size bigint, key string"
EDGE_COLUMNS = "src bigint, dst bigint"


def assert_balanced_shards(rows, n_shards: int, slack: float = 0.0) -> None:
    slots_by_shard = defaultdict(list)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        loads[row.shard] += row.size or 0
    assert set(slots_by_shard) <= set(range(n_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(loads.values()) <= (1 + slack) * loads.total() / n_shards + max(
        row.size or 0 for row in rows
    )


def test_colocates_small_groups_and_splits_oversized_group(spark):
    rng = random.Random(9)
    keys = (
        ["hot"] * 1000
        + [f"group {n // 4}" for n in range(400)]
        + [f"single {n}" for n in range(1600)]
    )
    docs_df = table(
        spark, [(n, rng.randint(1, 50), key) for n, key in enumerate(keys)], COLUMNS
    )
    sharded_df = assign_shards(docs_df, build_edges_by_key(docs_df, "key"), n_shards=8)
    assert_native_plan(sharded_df)
    rows = sharded_df.collect()
    assert_balanced_shards(rows, 8)
    group_shard_pairs = {
        (row.key, row.shard) for row in rows if row.key.startswith("group")
    }
    assert len(rows) == 3000 and len(group_shard_pairs) <= 110
    assert max(Counter(row.shard for row in rows if row.key == "hot").values()) > 300


def test_label_propagation_cuts_few_edges_in_community_graph(spark):
    rng = random.Random(10)
    edges = [
        pair
        for start in range(0, 800, 10)
        for pair in itertools.combinations(range(start, start + 10), 2)
    ]
    edges = rng.sample(edges, 2400) + [
        tuple(rng.sample(range(800), 2)) for _ in range(80)
    ]
    docs_df = table(spark, [(n, 1, None) for n in range(800)], COLUMNS)
    rows = assign_shards(
        docs_df, spark.createDataFrame(edges, EDGE_COLUMNS), n_shards=4
    ).collect()
    assert_balanced_shards(rows, 4, slack=0.03)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) < 0.2 * len(edges)


def test_handles_edge_case_inputs_regardless_of_row_order(spark):
    rows = [(n, 5, None) for n in range(30)] + [
        (None, 5, None),
        (None, None, None),
        (1, 5, None),
        (40, 10**12, None),
    ]
    edges_df = spark.createDataFrame(
        [(1, 2), (1, 2), (3, 3), (4, None), (None, None), (5, 999)], EDGE_COLUMNS
    )
    docs_df = table(spark, rows, COLUMNS)
    sharded_df = assign_shards(docs_df, edges_df, n_shards=3)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert_rows(sharded_df.select("doc_id", "size", "key"), rows)
    sharded_rows = sharded_df.collect()
    assert_balanced_shards(sharded_rows, 3)
    assert len({row.shard for row in sharded_rows if row.doc_id in (1, 2)}) == 1
    assert_rows(
        assign_shards(table(spark, rows[::-1], COLUMNS), edges_df, n_shards=3),
        map(tuple, sharded_rows),
    )


def test_balances_shards_with_skewed_document_sizes(spark):
    sizes = [900, 800, 700, 400, 300, 300] + [1] * 600
    docs_df = table(
        spark, [(doc_id, size, None) for doc_id, size in enumerate(sizes)], COLUMNS
    )
    sharded_df = assign_shards(docs_df, build_edges_by_key(docs_df, "key"), n_shards=4)
    assert_rows(
        sharded_df.groupBy("shard").sum("size"), [(shard, 1000) for shard in range(4)]
    )


def test_handles_empty_table(spark):
    docs_df = table(spark, [], COLUMNS)
    assert_rows(assign_shards(docs_df, build_edges_by_key(docs_df, "key")), [])


def test_sample_corpus_has_balanced_shards_and_colocated_duplicates(spark, large_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in pq.read_table(f"{large_dir}/documents.parquet").to_pylist()
    }
    sharded_df = llm.document_shards(spark, large_dir)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    rows = sharded_df.collect()
    assert_balanced_shards(rows, 16)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
