"""Tests for the CLI commands, run in the shared test SparkSession."""

import pyarrow.parquet as pq
import pytest

from nestlake.cli import main
from nestlake.jobs import JOBS
from nestlake.sources import schemas
from tests.support.builders import (
    arrow_table,
    delivery,
    document,
    innings,
    message,
    read_table,
    write_files,
)
from tests.support.compare import assert_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def source(tmp_path) -> str:
    return write_files(
        tmp_path / "landing", {"1.json": document(innings([delivery(4)]))}
    )


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_run_writes_tables_and_result_to_given_paths(spark, tiny_dir, tmp_path):
    main(
        [
            "run",
            "match_dimension",
            tiny_dir,
            "--out-dir",
            str(tmp_path),
            "--save",
            f"{tmp_path}/result",
        ]
    )
    for folder in ("matches", "result"):
        assert spark.read.parquet(f"{tmp_path}/{folder}").count() == len(
            read_table(tiny_dir, "match_docs")
        )


def test_run_explain_prints_physical_plan(tiny_dir, capsys):
    main(["run", "head_to_head", tiny_dir, "--explain"])
    assert "== Physical Plan ==" in capsys.readouterr().out


def test_run_rejects_option_unsupported_by_job(tiny_dir, tmp_path):
    with pytest.raises(SystemExit, match="--out-dir"):
        main(["run", "innings_totals", tiny_dir, "--out-dir", str(tmp_path)])


def test_load_skips_completed_layers(source, tmp_path, capsys):
    for extra_args in (["--stop-after", "bronze"], [], []):
        main(["load", source, f"{tmp_path}/lake", *extra_args])
    assert capsys.readouterr().out.splitlines() == [
        "loaded bronze",
        "loaded silver",
        "up to date",
    ]


def test_orc_load_with_inferred_schema_converts_to_parquet(spark, tmp_path):
    source = write_files(tmp_path / "landing", {"1.json": document(weather="wet")})
    main(["load", source, f"{tmp_path}/lake", "--infer-schema", "--format", "orc"])
    assert list(tmp_path.glob("lake/silver/matches.orc/season=2015/*.orc"))
    main(["convert", f"{tmp_path}/lake", "parquet", "--format", "orc"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/lake/silver/matches")
        .select("weather")
        .distinct(),
        [("wet",)],
    )


def test_ingest_appends_each_file_once(spark, source, tmp_path):
    for _ in range(2):
        main(["ingest", source, f"{tmp_path}/lake"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/lake/live/match_ingest/deliveries").select(
            "runs_total"
        ),
        [(4,)],
    )


def test_follow_processes_available_feed_messages(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table([message(1), message(2)], schemas.BALL_FEED),
        tmp_path / "inbox/1.parquet",
    )
    main(["follow", "scores", f"{tmp_path}/inbox", f"{tmp_path}/lake"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/lake/live/scores/scores").select("runs"), [(2,)]
    )
