"""The silver delivery table, with one row per delivery so that aggregates do not double-count."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, matches, scoring
from nestlake.sinks.catalog import Table, overwrite_table, read_table
from nestlake.sinks.lake import Lake
from nestlake.sources import grains, tables

DELIVERY_FIELDS = (
    "batter",
    "bowler",
    "non_striker",
    "runs",
    "extras",
    "wickets.kind",
    "wickets.player_out",
)


def build_deliveries(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per delivery with its match attributes, preceded by the document's ``passthrough_cols``.

    Match attributes are computed once per document and propagated to its deliveries, which avoids a
    join and a shuffle. ``kind`` and ``player_out`` describe the delivery's first wicket.
    """
    innings = grains.innings_rows(
        docs,
        *passthrough_cols,
        matches.event_stage().alias("event_stage"),
        "info.venue",
        *matches.team_columns(),
        *matches.umpire_columns(),
        matches.season().alias("season"),
    )
    delivery = F.col("delivery")
    first_wicket = F.get(delivery["wickets"], 0)
    return grains.delivery_rows(innings).select(
        *passthrough_cols,
        "match_id",
        "innings_no",
        "delivery_no",
        "team",
        "over",
        "ball_no",
        *(delivery[role].alias(role) for role in ("batter", "bowler", "non_striker")),
        *(
            delivery["runs"][field].alias(f"runs_{field}")
            for field in ("batter", "extras", "total")
        ),
        *(
            scoring.zero_if_null(delivery["extras"][kind]).alias(f"extras_{kind}")
            for kind in scoring.EXTRA_KINDS
        ),
        arrays.length(delivery["wickets"]).alias("wicket_count"),
        first_wicket["kind"].alias("kind"),
        first_wicket["player_out"].alias("player_out"),
        "event_stage",
        "venue",
        *matches.TEAM_COLUMNS,
        *matches.UMPIRE_COLUMNS,
        "season",
    )


def write_deliveries(docs: DataFrame, table: Table) -> DataFrame:
    """Overwrite ``table`` with the deliveries in ``docs``, partitioned by season."""
    return overwrite_table(build_deliveries(docs), table, partition_by=["season"])


def check_totals(docs: DataFrame, deliveries: DataFrame) -> None:
    """Raise if the row count or total runs of ``deliveries`` differ from the source documents."""
    expected = docs.agg(
        F.sum(matches.delivery_count()), F.sum(matches.total_runs())
    ).first()
    actual = deliveries.agg(F.count("*"), F.sum("runs_total")).first()
    expected, actual = (
        [value or 0 for value in totals] for totals in (expected, actual)
    )
    if actual != expected:
        raise RuntimeError(
            f"the table has {actual} rows and runs, but the documents have {expected}"
        )


def stored_seasons(spark: SparkSession, table: Table) -> list[int]:
    """Return the non-null seasons of ``table`` in ascending order, from catalog metadata without scanning files."""
    partitions = spark.sql(f"SHOW PARTITIONS {table.identifier}").collect()
    values = (partition.removeprefix("season=") for (partition,) in partitions)
    return sorted(int(value) for value in values if value.isdigit())


def season_report(spark: SparkSession, table: Table, season: int | None) -> DataFrame:
    """Aggregate matches, deliveries, runs and extras by team and stage, reading only the ``season`` partition."""
    extras = sum(F.col(f"extras_{kind}") for kind in scoring.EXTRA_KINDS)
    return (
        read_table(spark, table)
        .filter(F.col("season") == F.lit(season))
        .groupBy("season", "team", "event_stage")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.count("*").alias("deliveries"),
            F.sum(scoring.zero_if_null(F.col("runs_total"))).alias("runs"),
            F.sum(extras).alias("extras"),
        )
    )


def silver_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per delivery, partitioned by season, and reconcile the totals with the source."""
    docs = tables.match_docs(spark, data_dir, DELIVERY_FIELDS)
    deliveries = write_deliveries(
        docs, Lake(spark, out_dir).table("silver", "deliveries")
    )
    check_totals(tables.match_docs(spark, data_dir, ["runs.total"]), deliveries)
    return deliveries


def silver_season_read(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Write the delivery table and return the report for ``season``, which defaults to the latest."""
    table = Lake(spark, out_dir).table("silver", "deliveries")
    write_deliveries(tables.match_docs(spark, data_dir, DELIVERY_FIELDS), table)
    return season_report(
        spark, table, season or max(stored_seasons(spark, table), default=None)
    )
