"""Shards of even size that keep linked documents together, in built-in functions only.

This is balanced label propagation (Ugander and Backstrom, 2013). Linked documents start evenly spread.
In each step they ask to move to where most of their neighbours are, and quotas admit as many moves as
the shards have room for. Documents without links then fill the shards to the same level.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from nestlake.functions.arrays import count_where
from nestlake.llm.expressions import nested_literal, create_literal_table, named_struct
from nestlake.llm.offsets import with_cumulative_offset
from nestlake.operators.joins import ROWS_PER_SHARD, reusable_bucketed_join, salted_join
from nestlake.operators.partitioning import task_count
from nestlake.workspace import stage, stage_and_measure

# Moves are admitted in classes by source, target and priority. Only the totals of these classes are
# collected: at most this many, or a few for each pair of shards if that is more.
_MOVE_CLASSES = 1 << 16
_GAIN_LEVELS = 4

# Documents above this share of a shard are placed one by one; there are fewer than 100 per shard.
_LARGE_NODE_FRACTION = 0.01

_PARTS_PER_TASK = 4
_LOW_DEGREE_THRESHOLD = 32


def build_edges_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Links (``src``, ``dst``) from each document to the first that has the same ``key``: a star, not all pairs."""
    keyed = docs.select(F.col("doc_id").alias("src"), F.col(key).alias("key"))
    groups = stage(
        keyed.groupBy("key")
        .agg(F.min("src").alias("dst"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        salted_join(keyed, groups, ["key"], counted_in="n")
        .filter("src != dst")
        .select("src", "dst")
    )


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int = 16,
    max_steps: int = 8,
    slack: float = 0.03,
) -> DataFrame:
    """Give every row (``doc_id``, ``size``) a ``shard`` and a ``slot`` there, which runs from 0 without gaps.

    Shards are even to about 1% where documents without links suffice to level them, and otherwise
    exceed the mean by at most a document and the share ``slack``, without which nothing could move. So a
    group that is larger than a shard is split. The result does not depend on the order of the rows.

    A null size is 0. Rows that share a linked id move together, and rows without an id have no links.
    Links to oneself or to unknown ids are ignored, and a repeated link pulls harder. A document that
    would gain nothing stays. Other columns are carried along, except for an earlier ``shard`` and
    ``slot``, and an empty table gives no rows. ``docs`` is read twice.
    """
    size = F.coalesce(F.col("size").cast("bigint"), F.lit(0)).alias("size")
    rows = docs.drop("shard", "slot").select(
        F.col("doc_id").alias("node"), size, F.struct("*").alias("row")
    )
    src, dst = F.col("src"), F.col("dst")
    both_ways = F.array(
        named_struct(node=src, peer=dst), named_struct(node=dst, peer=src)
    )
    edges, edge_count = stage_and_measure(
        links.filter(src != dst).select(F.inline(both_ways)), F.count("*")
    )
    nodes, (total, linked_total) = _build_nodes(rows, edges)

    start = _distribute_by_capacity(
        nodes.filter("linked").select("node", "size"), linked_total, [1] * n_shards
    )
    capacity = max(total, (1 + slack) * linked_total) / n_shards
    # A hub is split as soon as it has more than one task's share of the links.
    share = max(edge_count // task_count(docs.sparkSession), _LOW_DEGREE_THRESHOLD)
    with reusable_bucketed_join(
        edges, ["peer"], min(share, ROWS_PER_SHARD)
    ) as neighbours_of:
        labels, loads = _propagate_labels(
            stage(start), neighbours_of, n_shards, capacity, max_steps
        )

    bulky, loads = _assign_large_nodes(
        nodes.filter("linked IS NULL AND node IS NOT NULL"), loads, total
    )
    placed = stage(
        _assign_remaining_rows(
            rows, labels.drop("size").unionByName(bulky), loads, total
        )
    )
    slotted = with_cumulative_offset(
        placed,
        "slot",
        F.lit(1),
        F.col("shard"),
        _hash_partition_id(placed, n_shards),
        ["node", "size"],
    )
    return slotted.select("row.*", "shard", "slot")


def _build_nodes(rows: DataFrame, edges: DataFrame) -> tuple[DataFrame, list[int]]:
    """Each id with its ``size`` and whether it is ``linked``, and the total size of all and of the linked."""
    ends = edges.select("node", F.lit(True).alias("linked"))
    sized = rows.drop("row").unionByName(ends, allowMissingColumns=True)
    merged = sized.groupBy("node").agg(
        F.sum("size").alias("size"), F.bool_or("linked").alias("linked")
    )
    totals = F.array(
        *(
            F.coalesce(F.sum(each), F.lit(0))
            for each in ("size", F.when(F.col("linked"), F.col("size")))
        )
    )
    return stage_and_measure(merged.dropna(subset="size"), totals)


def _assign_large_nodes(
    free: DataFrame, loads: Sequence[int], total: int
) -> tuple[DataFrame, list[int]]:
    """Labels for the few nodes that would spoil a shard's size, each in the emptiest so far, and the new loads."""
    loads, labels = list(loads), []
    bulky = free.filter(
        F.col("size") > _LARGE_NODE_FRACTION * total / len(loads)
    ).select("size", "node")
    for size, node in sorted(bulky.collect(), reverse=True):
        shard = loads.index(min(loads))
        loads[shard] += size
        labels.append({"node": node, "shard": shard})
    return (
        create_literal_table(
            free.sparkSession, labels, f"node: {dict(free.dtypes)['node']}, shard: int"
        ),
        loads,
    )


def _assign_remaining_rows(
    rows: DataFrame, labels: DataFrame, loads: Sequence[int], total: int
) -> DataFrame:
    """Every row with its ``shard``; those without a label level the ``loads``."""
    # Rows without an id stay out of the join, where they would all meet in one task.
    named = rows.dropna(subset="node").join(labels, "node", "left")
    labelled = stage(
        named.unionByName(rows.filter("node IS NULL"), allowMissingColumns=True)
    )
    rooms = [max(total / len(loads) - load, 0) for load in loads]
    filling = _distribute_by_capacity(
        labelled.filter("shard IS NULL").drop("shard"), total - sum(loads), rooms
    )
    return labelled.dropna(subset="shard").unionByName(filling)


def _distribute_by_capacity(
    rows: DataFrame, total: int, rooms: Sequence[float]
) -> DataFrame:
    """Lay the rows, of ``total`` size, end to end and cut the line in proportion to the shards' ``rooms``."""
    cuts = [
        total * filled / (sum(rooms) or 1)
        for filled in itertools.accumulate(rooms[:-1])
    ]
    lined_up = with_cumulative_offset(
        rows,
        "before",
        F.col("size"),
        F.lit(0),
        _hash_partition_id(rows, 1),
        ["node", "size"],
    )
    middle = F.col("before") + F.col("size") / 2
    shard = count_where(
        nested_literal(cuts, "array<double>"), lambda cut: cut <= middle
    ).cast("int")
    return lined_up.select(*rows.columns, shard.alias("shard"))


def _hash_partition_id(rows: DataFrame, groups: int) -> Column:
    parts = -(-_PARTS_PER_TASK * task_count(rows.sparkSession) // groups)
    return F.pmod(F.xxhash64("node", "size"), F.lit(parts))


def _propagate_labels(
    labels: DataFrame,
    neighbours_of: Callable[[DataFrame], DataFrame],
    n_shards: int,
    capacity: float,
    max_steps: int,
) -> tuple[DataFrame, list[int]]:
    """The improved ``labels`` (``node``, ``size``, ``shard``) and the load that they put on each shard."""
    if max_steps < 1:
        raise ValueError("at least one step is needed")
    for step in range(max_steps):
        wishes, restless = stage_and_measure(
            _propose_moves(labels, neighbours_of, n_shards, step), F.bool_or("restless")
        )
        demand = (
            wishes.groupBy("shard", "target", "priority")
            .agg(F.sum("size").alias("size"))
            .collect()
        )
        cutoffs, loads = _compute_move_thresholds(demand, n_shards, capacity)
        cutoff = F.get(
            F.get(nested_literal(cutoffs, "array<array<int>>"), F.col("shard")),
            F.col("target"),
        )
        shard = F.when(F.col("priority") >= cutoff, F.col("target")).otherwise(
            F.col("shard")
        )
        labels = wishes.select("node", "size", shard.alias("shard"))
        if not restless:
            break
    return labels, loads


def _propose_moves(
    labels: DataFrame,
    neighbours_of: Callable[[DataFrame], DataFrame],
    n_shards: int,
    step: int,
) -> DataFrame:
    """Each node with the ``target`` that it asks for, if any, and that move's ``priority``.

    A node only follows a senior neighbour, so two never swap places to reach each other. Seniority goes
    by id in the first step and by lot afterwards. A node is ``restless`` while any shard would suit it better.
    """
    senior = (
        F.xxhash64(F.lit(step), "peer") < F.xxhash64(F.lit(step), "node")
        if step
        else F.expr("peer < node")
    )
    votes = neighbours_of(labels.select(F.col("node").alias("peer"), "shard"))
    ballots = votes.select("node", "shard", senior.alias("senior")).unionByName(
        labels, allowMissingColumns=True
    )
    tallies = ballots.groupBy("node", "shard").agg(
        F.count("senior").alias("votes"),
        F.bool_or("senior").alias("senior"),
        F.max("size").alias("size"),
    )
    at_home = F.col("size").isNotNull()
    nodes = tallies.groupBy("node").agg(
        F.max("size").alias("size"),
        F.max(F.when(at_home, F.col("shard"))).alias("shard"),
        F.max(F.when(at_home, F.col("votes"))).alias("home_votes"),
        F.max("votes").alias("most_votes"),
        F.max(
            F.when(F.col("senior"), F.col("votes") * n_shards + F.col("shard"))
        ).alias("choice"),
    )
    gain = F.floor(F.col("choice") / n_shards) - F.col("home_votes")
    lots = max(_MOVE_CLASSES // (n_shards**2 * _GAIN_LEVELS), 1)
    level = F.least(F.floor(F.log2(gain)), F.lit(_GAIN_LEVELS - 1))
    return nodes.dropna(subset="size").select(
        "node",
        "size",
        "shard",
        F.when(gain > 0, F.col("choice") % n_shards).cast("int").alias("target"),
        F.when(
            gain > 0,
            level * lots + F.pmod(F.xxhash64("node", F.lit(step)), F.lit(lots)),
        ).alias("priority"),
        (F.col("most_votes") > F.col("home_votes")).alias("restless"),
    )


def _compute_move_thresholds(
    demand: Sequence[Row], n_shards: int, capacity: float
) -> tuple[list[list[int]], list[int]]:
    """The least priority admitted from each shard to each other, and the loads that result.

    All moves are admitted at first, so that shards can trade. Then a shard that is too full turns
    away its least deserving arrivals, which may overfill the shards that they return to, and so on.
    """
    loads = [0] * n_shards
    arrivals: list[list[Row]] = [[] for _ in loads]
    for move in sorted(
        demand, key=lambda move: (move.priority or 0, move.shard), reverse=True
    ):
        loads[move.shard if move.target is None else move.target] += move.size
        if move.target is not None:
            arrivals[move.target].append(move)
    cutoffs = [[0] * n_shards for _ in loads]
    while overfull := [
        shard for shard, load in enumerate(loads) if load > capacity and arrivals[shard]
    ]:
        for move in (arrivals[shard].pop() for shard in overfull):
            loads[move.target] -= move.size
            loads[move.shard] += move.size
            cutoffs[move.shard][move.target] = move.priority + 1
    return cutoffs, loads
