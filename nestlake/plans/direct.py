"""Load match files into a ball-by-ball folder in one job, without an intermediate bronze table.

The innings and info sections are flattened separately, so exploding teams and umpires does not
duplicate deliveries.
"""

from pyspark.sql import DataFrame, SparkSession

from nestlake.plans.bronze import flatten_files
from nestlake.plans.silver import innings_facts, join_sections, match_info
from nestlake.sinks.folders import create_folder, require_empty_path
from nestlake.sinks.lake import Lake
from nestlake.sources import landing, match_json

# Match info fields excluded from this load.
EXCLUDED_INFO_FIELDS = (
    "balls_per_over",
    "match_type",
    "gender",
    "team_type",
    "officials_reserve_umpires",
)


def load_sections(
    spark: SparkSession, source: str, target: str, quarantine: str
) -> DataFrame:
    """Load the files at ``source`` into ``target``. Fail without writing if ``target`` is not empty."""
    require_empty_path(spark, target)
    parsed_df = match_json.scan_files(spark, source, quarantine)
    facts_df = innings_facts(flatten_files(parsed_df, "innings"))
    info_df = match_info(flatten_files(parsed_df, "info"), without=EXCLUDED_INFO_FIELDS)
    return create_folder(join_sections(facts_df, info_df), target)


def direct_section_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load match files directly into a ball-by-ball folder, with sections joined and nulls filled."""
    lake = Lake(spark, out_dir)
    source = landing.restore_match_files(spark, data_dir)
    return load_sections(
        spark, source, lake.folder("ball_by_ball"), lake.quarantine("match_files")
    )
