"""Reconcile stated match results and live scores against archived deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import matches, scoring
from nestlake.operators.partitioning import with_column_evaluated_once
from nestlake.reports.innings import TOTAL_FIELDS, compute_innings_totals
from nestlake.sources import grains, tables
from nestlake.sources.messages import INNINGS_KEY, get_latest_messages
from nestlake.streaming.balls import compute_innings_scores

_SCORE_PARTS = ("runs", "wickets", "legal_balls")


def audit_results(docs_df: DataFrame) -> DataFrame:
    """Compare each match's stated result with the result computed from its deliveries.

    Covers completed limited-overs matches with two innings, ignoring super overs. The chase target
    defaults to the first innings total plus one. Finishing one run short is a tie, with no winner.
    ``verdict`` is 'agrees', 'other_winner' or 'other_margin'.
    """
    regular_innings = F.filter(
        "innings", lambda innings: ~innings["super_over"].eqNullSafe(True)
    )
    stated_df = docs_df.filter(
        F.col("info.overs").isNotNull() & matches.is_completed()
    ).select(
        "match_id",
        F.col("info.outcome.winner").alias("stated_winner"),
        F.col("info.outcome.by.runs").alias("stated_by_runs"),
        F.col("info.outcome.by.wickets").alias("stated_by_wickets"),
        "innings",
    )
    two_innings_df = with_column_evaluated_once(
        stated_df, "pair", regular_innings
    ).filter(F.array_size("pair") == 2)
    first, second = F.get("pair", 0), F.get("pair", 1)
    first_deliveries, chase_deliveries = (
        scoring.flatten_over_deliveries(innings["overs"]) for innings in (first, second)
    )

    tie_score = F.coalesce(
        second["target"]["runs"] - 1, scoring.sum_runs(first_deliveries)
    )
    deficit = tie_score - scoring.sum_runs(chase_deliveries)
    results_df = two_innings_df.select(
        "*",
        F.when(deficit > 0, first["team"])
        .when(deficit < 0, second["team"])
        .alias("winner"),
        F.when(deficit > 0, deficit).alias("by_runs"),
        F.when(
            deficit < 0,
            scoring.WICKETS_PER_INNINGS - scoring.count_wickets(chase_deliveries),
        ).alias("by_wickets"),
    ).drop("innings", "pair")
    is_equal = {
        name: F.col(name).eqNullSafe(F.col(f"stated_{name}"))
        for name in ("winner", "by_runs", "by_wickets")
    }
    verdict = F.when(~is_equal["winner"], "other_winner").when(
        is_equal["by_runs"] & is_equal["by_wickets"], "agrees"
    )
    return results_df.withColumn("verdict", verdict.otherwise("other_margin"))


def reconcile_feed(feed_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Compare the final live score of every innings in ``feed_df`` with its archived score.

    ``status`` is 'equal', 'different' or, if the innings is missing from the archive, 'only_feed'.
    """

    def nest_score(scores_df: DataFrame, name: str) -> DataFrame:
        return scores_df.select(*INNINGS_KEY, F.struct(*_SCORE_PARTS).alias(name))

    live_df = nest_score(compute_innings_scores(get_latest_messages(feed_df)), "feed")
    archive_df = nest_score(compute_innings_totals(docs_df), "doc")
    status = F.when(F.col("doc").isNull(), "only_feed").when(
        F.col("feed") == F.col("doc"), "equal"
    )
    return live_df.join(archive_df, list(INNINGS_KEY), "left").select(
        *INNINGS_KEY,
        status.otherwise("different").alias("status"),
        *(
            F.col(source)[metric].alias(f"{source}_{metric}")
            for metric in _SCORE_PARTS
            for source in ("feed", "doc")
        ),
    )


def match_result_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each match's stated winner and margin against its deliveries."""
    return audit_results(tables.match_docs(spark, data_dir, grains.SCORE_FIELDS))


def feed_archive_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the final live score of each innings against the archive to detect missing or incorrect messages."""
    return reconcile_feed(
        tables.ball_feed(spark, data_dir),
        tables.match_docs(spark, data_dir, TOTAL_FIELDS),
    )
