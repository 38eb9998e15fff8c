"""Match line-ups and the player club spells derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions import arrays, matches
from nestlake.operators.flatten import explode_with_position
from nestlake.operators.ordered import with_running_aggregates
from nestlake.sinks.folders import overwrite_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import match_json, tables


def build_lineups(files: DataFrame) -> DataFrame:
    """Return one row per readable file, team and listed player, with the person ID from that file's registry.

    If a JSON object has duplicate keys, the last entry is used.
    """
    lineups = F.map_entries("info.players")

    def is_last_team_entry(lineup: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(lineups["key"], index + 2, F.size(lineups)), lineup["key"]
        )

    teams = match_json.readable(match_json.parse_files(files)).select(
        "file_path",
        "match_id",
        F.reverse(F.map_entries("info.registry.people")).alias("people"),
        F.inline(F.filter(lineups, is_last_team_entry)).alias("team", "names"),
    )
    players = explode_with_position(teams, F.col("names"), "position", "player").filter(
        F.col("player").isNotNull()
    )
    person_id = F.get(
        "people.value", F.array_position("people.key", F.col("player")).cast("int") - 1
    )
    return players.select(
        "file_path",
        "match_id",
        "team",
        "position",
        "player",
        person_id.alias("person_id"),
    )


def build_spells(docs: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for the same club, in date order, into spells.

    Only club matches with a date are included. Returning to an earlier club starts a new spell.
    """

    def to_player_team_pairs(lineup: Column) -> Column:
        return F.transform(
            lineup["names"],
            lambda name: F.struct(name.alias("player"), lineup["team"].alias("team")),
        )

    club_matches = docs.filter(F.col("info.team_type") == "club")
    appearances = club_matches.select(
        "match_id", matches.match_date().alias("date"), "info.players"
    ).select(
        "match_id",
        "date",
        F.inline(
            F.array_distinct(
                arrays.flatten_arrays(F.transform("players", to_player_team_pairs))
            )
        ),
    )
    numbered = with_running_aggregates(
        appearances.dropna(), ["player"], ["date", "match_id", "team"], runs_of="team"
    )
    spells = numbered.groupBy(
        "player", F.col("run_no").cast("int").alias("spell_no"), "team"
    ).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("matches"),
    )
    next_spells = spells.select(
        "player",
        (F.col("spell_no") - 1).alias("spell_no"),
        F.col("team").alias("next_team"),
    )
    return spells.join(next_spells, ["player", "spell_no"], "left")


def match_lineups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the line-up table, flattening the JSON objects keyed by team and by person into rows."""
    return overwrite_folder(
        build_lineups(tables.read_match_files(spark, data_dir)),
        Lake(spark, out_dir).folder("lineups"),
    )


def player_team_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's club history as spells of consecutive appearances."""
    return build_spells(tables.match_docs(spark, data_dir))
