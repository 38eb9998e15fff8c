"""Graph algorithms implemented as iterative joins and aggregations.

Every iteration is staged to shared storage, so query plans stay small and a lost executor costs at most
one iteration. Hot nodes are salted, and edges that do not change between iterations are shuffled only
once. Messages to the same node are combined map-side before the shuffle.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.operators.joins import reusable_bucketed_join, salted_join
from nestlake.workspace import scratch_folder, stage, stage_and_measure

_STEPS_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``src``, ``dst``) with the ``root`` of its component.

    Each iteration merges every node into its minimum neighbour. The first iterations order nodes by id,
    which contracts a star centred on its smallest node at once. Later ones order by a new hash each time.
    That shrinks any graph by a constant factor, so the number of iterations is logarithmic in its size
    even for long chains (randomised contraction: Bögeholz, Brand and Todor, 2020).
    """
    contractions = []
    remaining_edges, edge_count = stage_and_measure(
        edges.select("src", "dst").distinct(), F.count("*")
    )
    for iteration in itertools.count():
        endpoints = remaining_edges.select(
            F.explode(F.array("src", "dst")).alias("node"),
            _min_endpoint(iteration).alias("least"),
        )
        root_map = stage(
            endpoints.groupBy("node").agg(F.min("least")["id"].alias("root"))
        )
        contractions.append((root_map, edge_count))
        relabelled = _replace_with_roots(
            _replace_with_roots(remaining_edges, "src", root_map, edge_count),
            "dst",
            root_map,
            edge_count,
        )
        contracted = relabelled.filter("src != dst").selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        remaining_edges, edge_count = stage_and_measure(
            contracted.distinct(), F.count("*")
        )
        if not edge_count:
            break

    roots, _ = contractions.pop()
    for root_map, edge_count in reversed(contractions):
        roots = _replace_with_roots(root_map, "root", roots, 2 * edge_count)
    return roots


def compute_shortest_paths(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``distance`` and predecessor (``via``) of every ``node`` reachable from ``sources``.

    ``memberships`` lists the nodes of each ``group``; two nodes are adjacent if they share a group. The
    breadth-first search alternates between nodes and groups, so it never generates the pairs within a
    group. ``via`` is the smallest neighbour that is one hop closer to a source.
    """
    spark = memberships.sparkSession
    levels_dir = str(scratch_folder(spark, "levels"))
    initial_frontier = sources.select(
        "node", F.lit(None).cast(sources.schema["node"].dataType).alias("via")
    )
    frontier, frontier_size = stage_and_measure(
        initial_frontier, F.count("*"), f"{levels_dir}/distance=0"
    )
    previous_frontier = frontier
    with reusable_bucketed_join(
        memberships, ["node"]
    ) as join_on_node, reusable_bucketed_join(memberships, ["group"]) as join_on_group:
        for distance in itertools.count(1):
            if not frontier_size:
                break
            frontier_groups = (
                join_on_node(frontier.select("node"))
                .groupBy("group")
                .agg(F.min("node").alias("via"))
            )
            neighbours = (
                join_on_group(frontier_groups)
                .groupBy("node")
                .agg(F.min("via").alias("via"))
            )
            # The graph is undirected, so any neighbour already visited is in one of the last two levels.
            unvisited = neighbours.join(
                frontier.union(previous_frontier), "node", "left_anti"
            )
            previous_frontier = frontier
            frontier, frontier_size = stage_and_measure(
                unvisited, F.count("*"), f"{levels_dir}/distance={distance}"
            )
    return spark.read.parquet(levels_dir).select(
        "node", F.col("distance").cast("int"), "via"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` of the weighted ``edges`` (``src``, ``dst``, ``weight``).

    Also returns each node's ``weight_in`` and ``weight_out``. Dangling nodes distribute their score evenly
    across all nodes. Scores sum to 1, so the dangling and teleport mass together equal the mass not
    propagated along edges. That is a single scalar, measured while each iteration is written.
    """
    edges = stage(edges)
    zero = F.lit(0).cast("bigint")
    endpoints = (
        edges.select("dst", "weight", zero)
        .union(edges.select("src", zero, "weight"))
        .toDF("node", "into", "out")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("into").alias("weight_in"), F.sum("out").alias("weight_out")
    )
    nodes, node_count = stage_and_measure(
        degrees.withColumn("inflow", F.lit(0.0)), F.count("*")
    )
    sum_aggs = [
        F.sum(name).alias(name) for name in ("weight_in", "weight_out", "inflow")
    ]
    score = F.lit(1 / max(node_count, 1))
    ranks_dir = scratch_folder(edges.sparkSession, "ranks")
    with reusable_bucketed_join(edges, ["src"]) as join_on_src:
        for iteration in range(iterations if node_count else 0):
            shares = nodes.select(
                F.col("node").alias("src"),
                F.try_divide(score, "weight_out").alias("share"),
            )
            contributions = join_on_src(shares).select(
                "dst", zero, zero, F.col("weight") * F.col("share")
            )
            updated_nodes = (
                nodes.withColumn("inflow", F.lit(0.0))
                .union(contributions)
                .groupBy("node")
                .agg(*sum_aggs)
            )
            nodes, total_inflow = stage_and_measure(
                updated_nodes, F.sum("inflow"), f"{ranks_dir}/{iteration}"
            )
            (ranks_dir / str(iteration - 1)).remove()
            score = (1 - damping * total_inflow) / node_count + damping * F.col(
                "inflow"
            )
    return nodes.select("node", "weight_in", "weight_out", score.alias("score"))


def _replace_with_roots(
    df: DataFrame, node_col: str, roots: DataFrame, max_rows: int
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving nodes without a root unchanged."""
    joined = salted_join(
        df, roots.toDF(node_col, "_root"), [node_col], "left", left_rows=max_rows
    )
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).select(df.columns)


def _min_endpoint(iteration: int) -> Column:
    """Return the edge endpoint that sorts first in this ``iteration``, as a (``rank``, ``id``) struct."""

    def build_sort_key(endpoint_col: str) -> Column:
        rank = (
            F.lit(0)
            if iteration < _STEPS_BY_ID
            else F.xxhash64(F.lit(iteration), endpoint_col)
        )
        return F.struct(rank.alias("rank"), F.col(endpoint_col).alias("id"))

    return F.least(build_sort_key("src"), build_sort_key("dst"))
