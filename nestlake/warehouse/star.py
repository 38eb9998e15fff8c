"""The gold star schema: a delivery fact table of keys and measures, and its four dimensions.

Surrogate keys are hashes of natural keys, so facts get their foreign keys without a join, and keys
are stable across loads.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, matches
from nestlake.operators.joins import salted_join
from nestlake.sinks.catalog import overwrite_table
from nestlake.sinks.lake import Lake
from nestlake.sources import grains, tables
from nestlake.warehouse.match_table import build_matches
from nestlake.warehouse.people import build_people
from nestlake.workspace import stage_and_measure

DELIVERY_FIELDS = ("batter", "bowler", "runs.batter", "runs.total", "wickets.kind")

# Surrogate key of each dimension's unknown member, which represents null and unresolved values.
UNKNOWN_KEY = b""

# Maps each foreign key to its dimension and the role-specific aliases of that dimension's attributes.
FOREIGN_KEYS = {
    "batting_team_key": ("teams", {"team": "batting_team"}),
    "bowling_team_key": ("teams", {"team": "bowling_team"}),
    "venue_key": ("venues", {"venue": "venue"}),
    "batter_key": ("people", {"person_id": "batter_id", "current_name": "batter_name"}),
    "bowler_key": ("people", {"person_id": "bowler_id", "current_name": "bowler_name"}),
    "match_key": ("matches", {"match_id": "match_id"}),
}

_MEASURES = ("runs_batter", "runs_total", "wicket_count")


def build_dimensions(docs: DataFrame) -> dict[str, DataFrame]:
    """Build each dimension with one row per member and a surrogate ``key``. People are keyed by ID, not by name."""
    batting_teams = F.coalesce("innings.team", F.array())
    teams = docs.select(
        F.explode(F.concat(batting_teams, F.coalesce("info.teams", F.array()))).alias(
            "team"
        )
    )
    return {
        "matches": _build_dimension(build_matches(docs), "match_id"),
        "teams": _build_dimension(teams.distinct(), "team"),
        "venues": _build_dimension(
            docs.select(_normalize_venue().alias("venue")).distinct(), "venue"
        ),
        "people": _build_dimension(build_people(docs), "person_id"),
    }


def build_facts(docs: DataFrame) -> DataFrame:
    """Return one fact row per delivery, resolving names against the match's own registry without a join."""
    valid_people = F.filter(
        "info.registry.people",
        lambda p: p["name"].isNotNull() & p["person_id"].isNotNull(),
    )
    innings = grains.innings_rows(
        docs,
        F.sort_array(valid_people).alias("people"),
        _key(F.col("match_id")).alias("match_key"),
        _key(_normalize_venue()).alias("venue_key"),
        matches.season().alias("season"),
        *matches.team_columns(),
    )
    batting_team, (first_team, second_team) = F.col("team"), map(
        F.col, matches.TEAM_COLUMNS
    )
    bowling_team = F.when(batting_team == first_team, second_team).when(
        batting_team == second_team, first_team
    )
    team_keys = {
        "batting_team_key": _key(batting_team),
        "bowling_team_key": _key(bowling_team),
    }
    registry = {
        "names": F.col("people.name"),
        "person_keys": F.transform("people.person_id", _key),
    }
    delivery = F.col("delivery")

    def lookup_person_key(role: str) -> Column:
        position = F.array_position("names", delivery[role]).cast("int")
        return F.coalesce(F.get("person_keys", position - 1), F.lit(UNKNOWN_KEY)).alias(
            f"{role}_key"
        )

    return grains.delivery_rows(innings.withColumns(team_keys | registry)).select(
        "match_key",
        "innings_no",
        "delivery_no",
        "venue_key",
        *team_keys,
        lookup_person_key("batter"),
        lookup_person_key("bowler"),
        delivery["runs"]["batter"].alias("runs_batter"),
        delivery["runs"]["total"].alias("runs_total"),
        arrays.length(delivery["wickets"]).alias("wicket_count"),
        "season",
    )


def join_star(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Join the facts to their dimensions, raising unless every foreign key matches exactly one dimension row.

    The integrity check counts facts per key, which the salted joins reuse to detect skewed teams and venues.
    """
    joined = facts
    for key, (dimension, aliases) in FOREIGN_KEYS.items():
        fact_counts = facts.groupBy(F.col(key).alias("key")).agg(
            F.count("*").alias("facts")
        )
        members = (
            dimensions[dimension]
            .groupBy("key")
            .agg(
                F.count("*").alias("members"),
                *(F.first(name).alias(alias) for name, alias in aliases.items()),
            )
        )
        is_invalid = ~F.col("members").eqNullSafe(1)
        referenced, invalid_count = stage_and_measure(
            fact_counts.join(members, "key", "left"), F.count_if(is_invalid)
        )
        if invalid_count:
            raise RuntimeError(
                f"{invalid_count} values of {key} do not find exactly one member of {dimension}"
            )
        lookup = referenced.withColumnRenamed("key", key)
        salt_cols = ["match_key", "innings_no", "delivery_no"]
        joined = salted_join(
            joined, lookup, [key], spread_by=salt_cols, counted_in="facts"
        ).drop("facts", "members")
    person_cols = (
        f"{role}_{suffix}" for role in ("batter", "bowler") for suffix in ("id", "name")
    )
    context_cols = "match_id", "innings_no", "delivery_no", "season", "venue"
    return joined.select(
        *context_cols, "batting_team", "bowling_team", *person_cols, *_MEASURES
    )


def gold_star_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write delivery facts and their match, team, venue and person dimensions, and return the joined tables."""
    lake = Lake(spark, out_dir)
    docs = tables.match_docs(spark, data_dir, DELIVERY_FIELDS)
    dimensions = {
        name: overwrite_table(df, lake.table("gold", name))
        for name, df in build_dimensions(docs).items()
    }
    facts = overwrite_table(
        build_facts(docs), lake.table("gold", "deliveries"), partition_by=["season"]
    )
    return join_star(facts, dimensions)


def _build_dimension(members: DataFrame, identity: str) -> DataFrame:
    known = members.dropna(subset=identity).select(
        _key(F.col(identity)).alias("key"), "*"
    )
    unknown = members.sparkSession.range(1, numPartitions=1).select(
        F.lit(UNKNOWN_KEY).alias("key")
    )
    return known.unionByName(unknown, allowMissingColumns=True)


def _key(identity: Column) -> Column:
    return F.coalesce(F.unhex(F.md5(identity)), F.lit(UNKNOWN_KEY))


def _normalize_venue() -> Column:
    """Return the venue name without the city that some files append after a comma."""
    return F.trim(F.substring_index("info.venue", ",", 1))
