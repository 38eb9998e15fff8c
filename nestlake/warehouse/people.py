"""The people register and the match officials table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, matches
from nestlake.operators.joins import salted_join
from nestlake.operators.ordered import with_preceding_count
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import tables
from nestlake.workspace import stage

# Maps each officiating role to the array field that lists its officials.
OFFICIAL_ROLES = {
    "umpire": "info.officials.umpires",
    "reserve_umpire": "info.officials.reserve_umpires",
}


def build_officials(docs: DataFrame) -> DataFrame:
    """Return one row per match, role and official, with a count of their matches in that role on earlier dates."""
    roles = (
        F.struct(F.lit(role).alias("role"), F.col(field).alias("names"))
        for role, field in OFFICIAL_ROLES.items()
    )
    dated_docs = docs.withColumn("match_date", matches.match_date())
    names_by_role = dated_docs.select(
        "match_id", "match_date", "info.registry.people", F.inline(F.array(*roles))
    )
    registry_entries = F.filter(
        "people", lambda person: person["name"] == F.col("name")
    )
    appointments = names_by_role.withColumn(
        "name", F.explode(arrays.distinct_non_null(F.col("names")))
    ).select(
        "match_id",
        "role",
        "name",
        F.array_position("names", F.col("name")).cast("int").alias("position"),
        F.array_min(registry_entries["person_id"]).alias("person_id"),
        "match_date",
    )
    return with_preceding_count(
        stage(appointments), ["role", "name"], ["match_date"], "earlier_matches"
    )


def build_people(docs: DataFrame) -> DataFrame:
    """Return one row per person ID across all match registries, with all known names and the current one.

    The current name comes from the person's latest match. ``has_namesake`` is true if any of their names
    also belongs to another person.
    """
    name_usage = stage(_aggregate_name_usage(docs))
    shared_names = (
        name_usage.groupBy("name")
        .agg((F.count("*") > 1).alias("is_shared"))
        .filter("is_shared")
    )
    newest_first = F.struct(
        F.col("last_date").isNull(), -F.unix_date("last_date"), "name"
    )
    return (
        salted_join(name_usage, shared_names, ["name"], "left")
        .groupBy("person_id")
        .agg(
            F.min_by("name", newest_first).alias("current_name"),
            F.sort_array(F.collect_list("name")).alias("names"),
            F.sum("matches").alias("matches"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            (F.count("is_shared") > 0).alias("has_namesake"),
        )
    )


def match_officials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the officials table, including umpires that do not fit in the two umpire columns of other tables."""
    officials = build_officials(tables.match_docs(spark, data_dir))
    return overwrite_folder(officials, Lake(spark, out_dir).folder("officials"))


def people_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the people table, which tracks name changes and flags people who share a name."""
    return overwrite_folder(
        build_people(tables.match_docs(spark, data_dir)),
        Lake(spark, out_dir).folder("people"),
    )


def _aggregate_name_usage(docs: DataFrame) -> DataFrame:
    """Return one row per person and name, with its date range and its share of the person's ``matches``.

    If a person has several names in one match, the match is attributed to the first only. The counts
    therefore sum to the person's distinct matches without shuffling a row per match.
    """
    id_name_pairs = F.transform(
        "info.registry.people",
        lambda entry: F.struct(entry["person_id"], entry["name"]),
    )
    entries = F.filter(
        F.sort_array(id_name_pairs).cast(
            "array<struct<person_id: string, name: string>>"
        ),
        lambda entry: entry["person_id"].isNotNull() & entry["name"].isNotNull(),
    )
    registries = docs.select(
        matches.match_date().alias("date"), entries.alias("entries")
    )
    exploded = registries.select(
        "*", F.posexplode_outer("entries").alias("index", "entry")
    ).dropna(subset="index")
    is_first_entry = ~F.get("entries", F.col("index") - 1)["person_id"].eqNullSafe(
        F.col("entry.person_id")
    )
    return exploded.groupBy("entry.person_id", "entry.name").agg(
        F.count_if(is_first_entry).alias("matches"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
