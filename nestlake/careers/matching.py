"""Join the career lists to the match data by player name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.careers.lists import parse_batting_rows
from nestlake.functions.text import normalize_name, is_full_match
from nestlake.operators.joins import salted_join
from nestlake.operators.latest import latest_per_key
from nestlake.operators.similarity import find_pairs_within_one_edit
from nestlake.sources import ball_csv, tables
from nestlake.workspace import stage


def build_nationality_lookup(career_rows: DataFrame) -> DataFrame:
    """Map each normalized ``name`` with a country code to that code, or to 'ambiguous' if it has several.

    For a player who changed teams, as in 'XY/ZW', the last code is used.
    """
    code = F.substring_index("Nationality", "/", -1)
    player_codes = career_rows.select(
        normalize_name(F.col("Player")).alias("name"), code.alias("code")
    )
    nationality = F.when(F.min("code") == F.max("code"), F.min("code")).otherwise(
        "ambiguous"
    )
    return (
        player_codes.filter(is_full_match(F.col("code"), "[A-Z]+"))
        .groupBy("name")
        .agg(nationality.alias("nationality"))
    )


def aggregate_by_nationality(career_rows: DataFrame, ball_rows: DataFrame) -> DataFrame:
    """Aggregate players, deliveries and runs by season and striker nationality ('unknown' if unmatched).

    Both sides are aggregated by name before the join, so repeated fetches do not cause join fan-out.
    """
    strikers = (
        ball_csv.clean_balls(
            ball_rows.dropna(subset="striker"), "season", "striker", "runs_off_bat"
        )
        .groupBy("season", normalize_name(F.col("striker")).alias("name"))
        .agg(F.count("*").alias("deliveries"), F.sum("runs_off_bat").alias("runs"))
    )
    # Avoid a broadcast join: Spark estimates the lookup's size from the compressed pages, which is unreliable.
    return (
        strikers.join(
            build_nationality_lookup(career_rows).hint("shuffle_merge"), "name", "left"
        )
        .groupBy(
            "season", F.coalesce("nationality", F.lit("unknown")).alias("nationality")
        )
        .agg(
            F.count("*").alias("players"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("runs").alias("runs"),
        )
    )


def fuzzy_match_players(career_rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Match each career list player to the closest registry name within an edit distance of 1.

    Case and surrounding spaces are ignored. ``candidates`` is the number of people at the minimum
    distance; ties are broken by the smallest ``person_id``.
    """
    players = stage(
        career_rows.select(F.trim("Player").alias("player"))
        .filter(F.col("player") != "")
        .distinct()
        .withColumn("listed_as", normalize_name(F.col("player")))
    )
    registry = docs.select(F.inline("info.registry.people")).dropna().distinct()
    people = stage(registry.withColumn("registered_as", normalize_name(F.col("name"))))
    candidate_pairs = find_pairs_within_one_edit(
        players.select("listed_as"), people.select("registered_as")
    )
    candidates_by_distance = (
        salted_join(people, candidate_pairs, ["registered_as"])
        .groupBy("listed_as", "distance")
        .agg(
            F.min(F.struct("person_id", "name")).alias("person"),
            F.count_distinct("person_id").alias("candidates"),
        )
    )
    best_matches = latest_per_key(
        candidates_by_distance, ["listed_as"], [-F.col("distance")]
    )
    return players.join(best_matches, "listed_as", "left").select(
        "player",
        "person.person_id",
        F.col("person.name").alias("registry_name"),
        "distance",
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
    )


def runs_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs by season and striker nationality, as recorded in the career lists."""
    return aggregate_by_nationality(
        parse_batting_rows(tables.read_stat_pages(spark, data_dir)),
        tables.ball_rows(spark, data_dir),
    )


def player_name_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy match career list names to people in the match registries, within an edit distance of 1."""
    return fuzzy_match_players(
        parse_batting_rows(tables.read_stat_pages(spark, data_dir)),
        tables.match_docs(spark, data_dir),
    )
