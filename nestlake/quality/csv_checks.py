"""Profile the ball-by-ball CSV export and reconcile it against the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import matches
from nestlake.operators.profile import profile_text_columns
from nestlake.sources import ball_csv, tables


def reconcile_csv(docs_df: DataFrame, csv_df: DataFrame) -> DataFrame:
    """Compare delivery counts and run totals, returning one row per match in either source."""
    doc_totals_df = docs_df.select(
        "match_id",
        matches.delivery_count().alias("doc_deliveries"),
        matches.total_runs().alias("doc_runs"),
    )
    csv_totals_df = (
        ball_csv.clean_balls(
            csv_df.dropna(subset="match_id"), "match_id", "runs_off_bat", "extras"
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("csv_deliveries"),
            F.sum(F.col("runs_off_bat") + F.col("extras")).alias("csv_runs"),
        )
    )
    totals_equal = (F.col("doc_deliveries") == F.col("csv_deliveries")) & (
        F.col("doc_runs") == F.col("csv_runs")
    )
    status = (
        F.when(F.col("csv_deliveries").isNull(), "only_docs")
        .when(F.col("doc_deliveries").isNull(), "only_csv")
        .when(totals_equal, "equal")
        .otherwise("different")
    )
    return doc_totals_df.join(csv_totals_df, "match_id", "full").select(
        "match_id",
        status.alias("status"),
        "doc_deliveries",
        "csv_deliveries",
        "doc_runs",
        "csv_runs",
    )


def ball_csv_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the ball-by-ball CSV to help choose fill values and data types."""
    return profile_text_columns(tables.ball_rows(spark, data_dir))


def csv_json_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV export with the archive, flagging matches that differ or are missing from either."""
    return reconcile_csv(
        tables.match_docs(spark, data_dir, ["runs.total"]),
        tables.ball_rows(spark, data_dir),
    )
