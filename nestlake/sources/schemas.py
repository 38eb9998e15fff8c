"""Explicit schemas for all inputs, which avoid an extra pass over the data for schema inference."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from nestlake.functions.scoring import EXTRA_KINDS
from nestlake.operators.nested_types import select_fields

_TEXT = StringType()
_TEXTS = ArrayType(_TEXT)
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


def _info_schema(event: StructType, players: DataType, people: DataType) -> StructType:
    return _struct(
        balls_per_over=_LONG,
        city=_TEXT,
        dates=_TEXTS,
        event=event,
        gender=_TEXT,
        match_type=_TEXT,
        officials=_struct(reserve_umpires=_TEXTS, umpires=_TEXTS),
        outcome=_struct(
            by=_struct(runs=_LONG, wickets=_LONG), result=_TEXT, winner=_TEXT
        ),
        overs=_LONG,
        player_of_match=_TEXTS,
        players=players,
        registry=_struct(people=people),
        team_type=_TEXT,
        teams=_TEXTS,
        toss=_struct(decision=_TEXT, winner=_TEXT),
        venue=_TEXT,
    )


_OVERS = _struct_array(
    over=_LONG,
    deliveries=_struct_array(
        batter=_TEXT,
        bowler=_TEXT,
        non_striker=_TEXT,
        runs=_struct(batter=_LONG, extras=_LONG, total=_LONG),
        extras=_struct(**dict.fromkeys(EXTRA_KINDS, _LONG)),
        wickets=_struct_array(
            kind=_TEXT, player_out=_TEXT, fielders=_struct_array(name=_TEXT)
        ),
        replacements=_struct(
            role=_struct_array(**{"in": _TEXT, "out": _TEXT, "reason": _TEXT})
        ),
    ),
)
_POWERPLAYS = _struct_array(**{"from": DoubleType(), "to": DoubleType(), "type": _TEXT})
_TARGET = _struct(overs=_LONG, runs=_LONG)

# Raw landing schema: one JSON file per match.
MATCH_JSON = _struct(
    meta=_struct(created=_TEXT, data_version=_TEXT, revision=_LONG),
    info=_info_schema(
        event=_struct(match_number=_LONG, name=_TEXT, stage=_TEXT),
        players=MapType(_TEXT, _TEXTS),
        people=MapType(_TEXT, _TEXT),
    ),
    innings=_struct_array(
        team=_TEXT,
        super_over=BooleanType(),
        target=_TARGET,
        powerplays=_POWERPLAYS,
        overs=_OVERS,
        miscounted_overs=MapType(_TEXT, _struct(balls=_LONG)),
    ),
)

# JSON objects in a match file that have dynamic keys: team names, person names and over numbers.
DATA_KEYED_FIELDS = ("info.players", "info.registry.people", "innings.miscounted_overs")

# Archive schema, which stores those three maps as arrays of structs.
MATCH_DOCS = _struct(
    match_id=_TEXT,
    meta=_struct(data_version=_TEXT, created=_TEXT, revision=_LONG),
    info=_info_schema(
        event=_struct(name=_TEXT, match_number=_LONG, stage=_TEXT),
        players=_struct_array(team=_TEXT, names=_TEXTS),
        people=_struct_array(name=_TEXT, person_id=_TEXT),
    ),
    innings=_struct_array(
        team=_TEXT,
        overs=_OVERS,
        powerplays=_POWERPLAYS,
        target=_TARGET,
        super_over=BooleanType(),
        miscounted_overs=_struct_array(over=_LONG, balls=_LONG),
    ),
)

MATCH_FILES = _struct(file_path=_TEXT, modified_at=_TIME, content=_TEXT)

BALL_ROWS = _struct(
    match_id=_TEXT,
    season=_TEXT,
    start_date=_TEXT,
    venue=_TEXT,
    innings=_TEXT,
    ball=_TEXT,
    batting_team=_TEXT,
    bowling_team=_TEXT,
    striker=_TEXT,
    non_striker=_TEXT,
    bowler=_TEXT,
    runs_off_bat=_TEXT,
    extras=_TEXT,
    wides=_TEXT,
    noballs=_TEXT,
    byes=_TEXT,
    legbyes=_TEXT,
    penalty=_TEXT,
    wicket_type=_TEXT,
    player_dismissed=_TEXT,
    other_wicket_type=_TEXT,
    other_player_dismissed=_TEXT,
)

BALL_FEED = _struct(
    event_id=_LONG,
    match_id=_TEXT,
    innings_no=_INT,
    over_no=_INT,
    ball_no=_INT,
    revision=_INT,
    voided=BooleanType(),
    bowled_at=_TIME,
    sent_at=_TIME,
    batting_team=_TEXT,
    batter=_TEXT,
    bowler=_TEXT,
    runs_batter=_INT,
    runs_extras=_INT,
    extra_kind=_TEXT,
    wicket_kind=_TEXT,
    player_out=_TEXT,
)

STAT_PAGES = _struct(page_id=_LONG, url=_TEXT, fetched_at=_TIME, html=_TEXT)


def archive_schema(delivery_fields: Sequence[str] | None = None) -> StructType:
    """Return ``MATCH_DOCS`` with deliveries pruned to ``delivery_fields`` (such as 'runs.total'), if given.

    Deliveries account for nearly all of the archive's size, and Spark cannot prune fields nested three
    arrays deep. Reading with this schema skips the other delivery fields entirely.
    """
    if not delivery_fields:
        return MATCH_DOCS
    innings_paths = [
        f"innings.{name}"
        for name in MATCH_DOCS["innings"].dataType.elementType.names
        if name != "overs"
    ]
    delivery_paths = [f"innings.overs.deliveries.{field}" for field in delivery_fields]
    return select_fields(
        MATCH_DOCS,
        [
            "match_id",
            "meta",
            "info",
            *innings_paths,
            "innings.overs.over",
            *delivery_paths,
        ],
    )
