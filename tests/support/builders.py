"""Builders for small test inputs. Each supplies plausible defaults for the fields a test omits."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nestlake.careers.links import LINK_TEMPLATE
from nestlake.sources import schemas
from nestlake.sources.tables import TABLE_NAMES

NOON = datetime(2016, 5, 1, 12)

BATTING_HEADING = (
    "Player",
    "Span",
    "Mat",
    "Inns",
    "NO",
    "Runs",
    "HS",
    "Ave",
    "100",
    "50",
    "0",
    "",
)


def arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows``; fields missing from a mapping are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(rows, struct), struct)


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write every source table to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in TABLE_NAMES:
        pq.write_table(
            arrow_table(rows.get(name, []), getattr(schemas, name.upper())),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_files(base_dir: Path, contents: Mapping[str, str | bytes | Mapping]) -> str:
    """Write files under ``base_dir``; a mapping is written as indented JSON."""
    for name, content in contents.items():
        text = (
            json.dumps(content, indent=1) if isinstance(content, Mapping) else content
        )
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(
            text if isinstance(text, bytes) else text.encode()
        )
    return str(base_dir)


def delivery(
    runs: int = 0,
    batter: str = "Ann",
    bowler: str = "Bea",
    out: str | None = None,
    **extras: int,
) -> dict:
    """Build a delivery with ``runs`` off the bat; ``out`` is the batter's dismissal kind."""
    return {
        "batter": batter,
        "bowler": bowler,
        "non_striker": "Cy",
        "runs": {
            "batter": runs,
            "extras": sum(extras.values()),
            "total": runs + sum(extras.values()),
        },
        "extras": extras or None,
        "wickets": [{"kind": out, "player_out": batter}] if out else None,
    }


def innings(*overs: Sequence[dict], team: str = "Reds", **fields: object) -> dict:
    numbered_overs = [
        {"over": over_no, "deliveries": list(balls)}
        for over_no, balls in enumerate(overs)
    ]
    return {"team": team, "overs": numbered_overs, **fields}


def document(*match_innings: dict, revision: int | None = 1, **info: object) -> dict:
    """Build a match document in the source-file format."""
    default_info = {
        "dates": ["2015-04-01"],
        "teams": ["Reds", "Blues"],
        "venue": "The Green",
    }
    return {
        "meta": {"revision": revision},
        "info": default_info | info,
        "innings": list(match_innings),
    }


def make_docs_df(spark: SparkSession, **documents: dict) -> DataFrame:
    """Create a ``match_docs`` DataFrame from ``documents`` keyed by match id."""
    return make_df(
        spark,
        [{"match_id": match_id, **doc} for match_id, doc in documents.items()],
        schemas.MATCH_DOCS,
    )


def make_files_df(
    spark: SparkSession,
    contents: Mapping[str, str | Mapping | None],
    first_day: int = 0,
) -> DataFrame:
    """Create a ``match_files`` DataFrame with modification times one day apart, in the order given."""
    rows = [
        (
            path,
            NOON + timedelta(days=day),
            json.dumps(content) if isinstance(content, Mapping) else content,
        )
        for day, (path, content) in enumerate(contents.items(), start=first_day)
    ]
    return make_df(spark, rows, schemas.MATCH_FILES)


def ball_row(**overrides: str | None) -> dict:
    defaults = {
        "match_id": "1",
        "season": "2015",
        "start_date": "2015-04-01",
        "innings": "1",
        "ball": "0.1",
    }
    participants = {
        "batting_team": "Reds",
        "bowling_team": "Blues",
        "striker": "Ann",
        "non_striker": "Cy",
        "bowler": "Bea",
    }
    return defaults | participants | {"runs_off_bat": "0", "extras": "0"} | overrides


def message(event_id: int, seconds: float = 0, **overrides: object) -> dict:
    """Build a first-revision feed message for ball number ``event_id``, bowled and sent ``seconds`` after noon."""
    event_time = NOON + timedelta(seconds=seconds)
    keys = {
        "event_id": event_id,
        "match_id": "1",
        "innings_no": 1,
        "over_no": 0,
        "ball_no": event_id,
    }
    payload = {
        "revision": 1,
        "bowled_at": event_time,
        "sent_at": event_time,
        "batting_team": "Reds",
        "runs_batter": 1,
    }
    return keys | payload | overrides


def make_list_html(
    rows: Iterable[Sequence[str]], heading: Sequence[str] = BATTING_HEADING
) -> str:
    """Build an HTML page whose third table holds the stats list."""
    html_rows = ["".join(f"<th>{name}</th>" for name in heading)]
    html_rows += ["".join(f"<td>{cell}</td>" for cell in row) for row in rows]
    table_body = "".join(f"<tr>{html_row}</tr>" for html_row in html_rows)
    return f"<table><tr><td>menu</td></tr></table><table><tr><td>pager</td></tr></table><table>{table_body}</table>"


def page(
    page_id: int,
    html: str | None,
    year: int = 2016,
    link: tuple[int, int, str] = (1, 1, "batting"),
) -> dict:
    return {
        "page_id": page_id,
        "url": LINK_TEMPLATE % link,
        "fetched_at": datetime(year, 1, 1),
        "html": html,
    }
