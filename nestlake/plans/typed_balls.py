"""Load the all-string ball-by-ball CSV into a typed, deduplicated table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.dates import parse_iso_date
from nestlake.functions.text import parse_int, trim_to_null
from nestlake.operators.partitioning import with_column_evaluated_once
from nestlake.operators.repeats import REPEATS, fold_rare_repeats
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import ball_csv, schemas
from nestlake.workspace import stage

_REQUIRED_STRING_COLUMNS = ("match_id", "batting_team", "striker", "bowler")
_REQUIRED_NUMERIC_COLUMNS = ("innings", "runs_off_bat", "extras")

# Range partitioning on these columns splits a large season across tasks and keeps rows clustered by match.
_SORT_COLUMNS = ("season", "match_id", "innings", "over_no", "ball_no")


@dataclass(frozen=True)
class TypedLoadResult:
    """The output table, with counts of input, written, duplicate and rejected rows."""

    table: DataFrame
    input_rows: int
    kept: int
    repeated: int
    rejected: int


def get_valid_balls(df: DataFrame) -> DataFrame:
    """Return the valid rows, trimmed and typed, without removing duplicates."""
    return _validate_rows(df).filter(F.col("reason").isNull()).select("typed.*")


def load_typed_balls(df: DataFrame, target: str, quarantine: str) -> TypedLoadResult:
    """Overwrite ``target`` with the distinct valid rows of ``df``, typed and partitioned by season.

    Invalid rows overwrite ``quarantine`` with their original values and first rejection ``reason``.
    The four row counts are computed independently, and the load fails if they do not reconcile.
    """
    # Both observations run in the final stage of their write, so task retries are not double-counted.
    input_metrics = Observation()
    dedup_metrics = Observation()

    validated_df = _validate_rows(df.observe(input_metrics, F.count("*").alias("rows")))
    rejected_df = overwrite_folder(
        validated_df.filter(F.col("reason").isNotNull()).drop("typed"), quarantine
    )

    valid_df = stage(get_valid_balls(df))
    deduped_df = fold_rare_repeats(valid_df).repartitionByRange(*_SORT_COLUMNS)
    observed_df = deduped_df.observe(
        dedup_metrics, F.sum(F.col(REPEATS) - 1).alias("repeats")
    ).drop(REPEATS)
    table = overwrite_folder(
        observed_df.sortWithinPartitions(*_SORT_COLUMNS), target, ["season"]
    ).select(valid_df.columns)

    result = TypedLoadResult(
        table,
        input_metrics.get["rows"],
        table.count(),
        dedup_metrics.get["repeats"] or 0,
        rejected_df.count(),
    )
    if result.kept + result.repeated + result.rejected != result.input_rows:
        raise RuntimeError(f"rows were lost or doubled: {result}")
    return result


def ball_csv_typed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ball-by-ball CSV into a typed, deduplicated table and quarantine invalid rows."""
    lake = Lake(spark, out_dir)
    raw_df = ball_csv.read_exported_ball_csv(spark, data_dir)
    return load_typed_balls(
        raw_df, lake.folder("typed_balls"), lake.quarantine("ball_rows")
    ).table


def _validate_rows(df: DataFrame) -> DataFrame:
    """Add a ``typed`` struct of parsed values and a rejection ``reason``, which is null for valid rows."""
    typed_struct = F.struct(
        *(expr.alias(name) for name, expr in _typed_columns().items())
    )
    reasons = {name: f"missing {name}" for name in _REQUIRED_STRING_COLUMNS}
    reasons |= {
        name: f"invalid {name}"
        for name in ("start_date", *_REQUIRED_NUMERIC_COLUMNS, *ball_csv.EXTRA_COLUMNS)
    }
    reasons["ball_no"] = "invalid ball"
    reason = F.coalesce(
        *(
            F.when(F.col("typed")[name].isNull(), message)
            for name, message in reasons.items()
        )
    )
    return with_column_evaluated_once(df, "typed", typed_struct).withColumn(
        "reason", reason
    )


def _typed_columns() -> dict[str, Column]:
    """Return the column expressions for the typed table. Unparseable values become null."""
    exprs = {}
    for name in schemas.BALL_ROWS.names:
        text = trim_to_null(F.col(name))
        number = parse_int(F.col(name))
        if name == "ball":
            exprs["over_no"], exprs["ball_no"] = ball_csv.parse_ball_label(text)
        elif name == "start_date":
            exprs[name] = parse_iso_date(text)
        elif name in _REQUIRED_NUMERIC_COLUMNS:
            exprs[name] = number
        elif name in ball_csv.EXTRA_COLUMNS:
            exprs[name] = F.when(text.isNull(), 0).otherwise(number)
        else:
            exprs[name] = text
    return exprs
