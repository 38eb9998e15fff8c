"""Generate the URLs of all career list pages for an external crawler to fetch."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.operators.flatten import explode_with_position
from nestlake.operators.ordered import with_running_aggregates
from nestlake.sources import tables
from nestlake.workspace import stage_and_measure

# URL template for a list page. The placeholders are format id, page number and stat type.
LINK_TEMPLATE = "https://stats.example/index.html?class=%d;size=200;page=%d;template=results;type=%s"

# Up to this many stat types are indexed in one array and broadcast. Above it, a shuffle join spreads links evenly.
_MAX_BROADCAST_STAT_TYPES = 10_000


def build_link_grid(
    stat_types: DataFrame, formats: int, pages: int, template: str = LINK_TEMPLATE
) -> DataFrame:
    """Return one ``link`` per distinct ``stat_type``, format and page (both 1-based), numbered in that order.

    All three can be derived from the link number, so the grid is generated in parallel from a range.
    """
    types, type_count = stage_and_measure(
        stat_types.select("stat_type").distinct(), F.count("*")
    )
    if type_count <= _MAX_BROADCAST_STAT_TYPES:
        sorted_types = types.agg(
            F.sort_array(F.collect_list(F.struct("stat_type")))["stat_type"].alias(
                "types"
            )
        )
        indexed_types = F.broadcast(
            explode_with_position(
                sorted_types, F.col("types"), "position", "stat_type"
            ).drop("types")
        )
    else:
        indexed_types = with_running_aggregates(types, [], ["stat_type"])
    index = F.col("id")
    grid = stat_types.sparkSession.range(type_count * formats * pages).select(
        (index + 1).alias("link_no"),
        (F.call_function("div", index, F.lit(formats * pages)) + 1).alias("position"),
        (F.call_function("div", index, F.lit(pages)) % formats + 1)
        .cast("int")
        .alias("format_id"),
        (index % pages + 1).cast("int").alias("page_no"),
    )
    link = F.format_string(template, "format_id", "page_no", "stat_type")
    return grid.join(indexed_types, "position").select(
        "stat_type", "format_id", "page_no", link.alias("link"), "link_no"
    )


def compute_fetch_coverage(
    pages: DataFrame, template: str = LINK_TEMPLATE
) -> DataFrame:
    """Return the link grid spanned by ``pages``, with each link's fetch count and latest fetch time."""
    pattern = (
        r"\A"
        + re.escape(template).replace("%d", "([1-9][0-9]*)").replace("%s", "([a-z]+)")
        + r"\z"
    )
    url_params = pages.select(
        F.regexp_extract("url", pattern, 1).try_cast("int").alias("format_id"),
        F.regexp_extract("url", pattern, 2).try_cast("int").alias("page_no"),
        F.regexp_extract("url", pattern, 3).alias("stat_type"),
    ).dropna()
    max_format_id, max_page_no = url_params.agg(
        F.max("format_id"), F.max("page_no")
    ).first()
    fetch_stats = pages.groupBy(F.col("url").alias("link")).agg(
        F.count("*").alias("fetches"), F.max("fetched_at").alias("last_fetched_at")
    )
    grid = build_link_grid(url_params, max_format_id or 1, max_page_no or 1, template)
    return grid.join(fetch_stats, "link", "left").select(
        *grid.columns,
        F.coalesce("fetches", F.lit(0)).alias("fetches"),
        "last_fetched_at",
    )


def page_link_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the URL of every list page and report which were never fetched."""
    return compute_fetch_coverage(tables.read_stat_pages(spark, data_dir))
