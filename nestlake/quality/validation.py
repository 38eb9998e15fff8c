"""Validation rules that a match document must pass before it is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, dates, matches, scoring
from nestlake.operators.partitioning import with_column_evaluated_once
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import tables


def with_broken_rules(docs_df: DataFrame) -> DataFrame:
    """Add ``broken_rules``, an array with each failed ``rule`` and its ``violations`` count."""
    prepared_df = with_column_evaluated_once(
        docs_df, "_deliveries", scoring.flatten_match_deliveries(F.col("innings"))
    )
    prepared_df = with_column_evaluated_once(
        prepared_df,
        "_listed",
        arrays.distinct_non_null(arrays.flatten_arrays(F.col("info.players.names"))),
    )
    rule_results = (
        F.struct(F.lit(rule).alias("rule"), count.cast("bigint").alias("violations"))
        for rule, count in _count_violations(
            F.col("_deliveries"), F.col("_listed")
        ).items()
    )
    broken_rules = F.filter(
        F.array(*rule_results), lambda result: result["violations"] > 0
    )
    return prepared_df.select(*docs_df.columns, broken_rules.alias("broken_rules"))


def validate_matches(docs_df: DataFrame, target: str) -> DataFrame:
    """Write documents to ``target`` partitioned by ``verdict``, and return a row per match and failed rule.

    A single write produces the ``verdict=accepted`` and ``verdict=quarantined`` partitions, so every
    match ends up in exactly one of them and the documents are read once.
    """
    verdict = F.when(F.array_size("broken_rules") == 0, "accepted").otherwise(
        "quarantined"
    )
    written_df = overwrite_folder(
        with_broken_rules(docs_df).withColumn("verdict", verdict), target, ["verdict"]
    )
    return written_df.filter(F.col("verdict") == "quarantined").select(
        "match_id", F.inline("broken_rules")
    )


def match_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the match documents, quarantine invalid ones, and report every failed rule."""
    return validate_matches(
        tables.match_docs(spark, data_dir),
        Lake(spark, out_dir).folder("validated_matches"),
    )


def _count_violations(deliveries: Column, listed_players: Column) -> dict[str, Column]:
    """Map each rule name to an expression for its violation count in a match."""

    def has_runs_mismatch(delivery: Column) -> Column:
        runs = delivery["runs"]
        return ~(F.try_add(runs["batter"], runs["extras"]) == runs["total"]).eqNullSafe(
            True
        )

    def has_extras_mismatch(delivery: Column) -> Column:
        extras_sum = sum(
            scoring.zero_if_null(delivery["extras"][kind])
            for kind in scoring.EXTRA_KINDS
        )
        return extras_sum != scoring.zero_if_null(delivery["runs"]["extras"])

    def has_missing_name(delivery: Column) -> Column:
        return delivery["batter"].isNull() | delivery["bowler"].isNull()

    def has_unlisted_batter(delivery: Column) -> Column:
        return delivery["batter"].isNotNull() & ~F.array_contains(
            listed_players, delivery["batter"]
        ).eqNullSafe(True)

    def count_duplicate_overs(overs: Column) -> Column:
        return arrays.length(F.array_compact(overs["over"])) - arrays.length(
            arrays.distinct_non_null(overs["over"])
        )

    match_dates = F.col("info.dates")
    return {
        "teams": arrays.length(matches.teams()) != 2,
        "dates": (arrays.length(match_dates) == 0)
        | F.exists(match_dates, lambda date: dates.parse_iso_date(date).isNull()),
        "runs_total": arrays.count_where(deliveries, has_runs_mismatch),
        "extras_sum": arrays.count_where(deliveries, has_extras_mismatch),
        "missing_name": arrays.count_where(deliveries, has_missing_name),
        "unlisted_batter": arrays.count_where(deliveries, has_unlisted_batter),
        "repeated_over": arrays.total(F.col("innings.overs"), count_duplicate_overs),
    }
