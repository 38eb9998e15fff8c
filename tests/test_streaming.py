"""Test streaming jobs with late and duplicate messages, restarts and replayed batches."""

import os
import random
import uuid
from collections.abc import Callable, Iterable
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from nestlake.crosscheck import load_sql
from nestlake.jobs import JOBS
from nestlake.sources import schemas, tables
from nestlake.streaming import feed
from nestlake.streaming.alerts import WicketAlerts
from nestlake.streaming.balls import CurrentBalls, LiveScores
from nestlake.streaming.enrichment import EnrichedFeed, stream_feed_enrich
from nestlake.streaming.event_time import PlaySessions, TeamRunWindows
from nestlake.streaming.ingest import MatchIngest
from nestlake.streaming.job import StreamJob
from nestlake.workspace import temporary_workspace
from tests.support.builders import (
    NOON,
    arrow_table,
    delivery,
    make_docs_df,
    document,
    make_df,
    innings,
    message,
    read_table,
    write_files,
)
from tests.support.compare import assert_equals_sql, assert_rows

FEED_JOBS = {
    "stream_ball_upsert": CurrentBalls,
    "stream_feed_enrich": EnrichedFeed,
    "stream_live_score": LiveScores,
    "stream_play_sessions": PlaySessions,
    "stream_team_run_windows": TeamRunWindows,
    "stream_wicket_pairs": WicketAlerts,
}
DAY = 24 * 60 * 60
MATCH = document(innings([delivery(4)]))


@pytest.fixture
def arrive(spark, tmp_path) -> Callable:
    """Provide a function that writes messages to a new input file and returns a stream over all input files."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def append_messages(messages: Iterable[dict]):
        pq.write_table(
            arrow_table(messages, schemas.BALL_FEED),
            input_dir / f"{uuid.uuid4().hex}.parquet",
        )
        return feed.read_feed(spark, str(input_dir))

    return append_messages


def stop_before_checkpoint_commit(job: StreamJob, stream_df) -> None:
    """Fail ``job`` after a batch is written but before it is committed to the checkpoint."""
    original_apply_batch = job.apply_batch

    def apply_batch_and_fail(batch_df, batch_id: int) -> None:
        original_apply_batch(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    job.apply_batch = apply_batch_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up(stream_df)


@pytest.mark.parametrize("name", FEED_JOBS)
def test_result_is_independent_of_arrival_order_and_restarts(
    spark, awkward_dir, tmp_path, arrive, name
):
    def create_job() -> StreamJob:
        extra_args = (
            [tables.match_docs(spark, awkward_dir)]
            if FEED_JOBS[name] is EnrichedFeed
            else []
        )
        return FEED_JOBS[name](spark, str(tmp_path / "job"), *extra_args)

    messages = read_table(awkward_dir, "ball_feed")
    random.Random(3).shuffle(messages)
    create_job().catch_up(arrive(messages[:100]))
    stop_before_checkpoint_commit(create_job(), arrive(messages[100:300]))
    resumed_job = create_job()
    resumed_job.catch_up(arrive(messages[250:]))
    assert_equals_sql(resumed_job.result(), load_sql(name), awkward_dir)


@pytest.mark.parametrize("name", FEED_JOBS)
def test_failed_replay_resumes_without_original_workspace(
    spark, tiny_dir, tmp_path, monkeypatch, name
):
    job_class, applied_batch_ids = FEED_JOBS[name], []
    original_apply_batch = job_class.apply_batch

    def apply_batch_and_fail_once(job: StreamJob, batch_df, batch_id: int) -> None:
        original_apply_batch(job, batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(job_class, "apply_batch", apply_batch_and_fail_once)
    with temporary_workspace(spark), pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        JOBS[name](spark, tiny_dir, str(tmp_path))
    assert_equals_sql(
        JOBS[name](spark, tiny_dir, str(tmp_path)), load_sql(name), tiny_dir
    )
    assert applied_batch_ids == [0, 1, 1, 2]


def test_feed_replay_into_same_directory_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        enriched_df = stream_feed_enrich(spark, awkward_dir, str(tmp_path))
    assert_equals_sql(enriched_df, load_sql("stream_feed_enrich"), awkward_dir)


def test_only_higher_revision_restores_voided_ball(spark, tmp_path, arrive):
    job = CurrentBalls(spark, str(tmp_path / "job"))
    steps = [
        ({"revision": 2, "voided": True}, []),
        ({"revision": 1}, []),
        ({"revision": 3}, [(3,)]),
    ]
    for event_id, (overrides, expected) in enumerate(steps):
        job.catch_up(
            arrive([message(event_id, event_id * DAY, ball_no=1, **overrides)])
        )
        assert_rows(job.result().select("revision"), expected)


def test_each_batch_publishes_only_affected_scores(spark, tmp_path, arrive):
    job = LiveScores(spark, str(tmp_path / "job"))
    job.catch_up(
        arrive(
            [
                message(1, runs_batter=6, wicket_kind="bowled"),
                message(2),
                message(3, match_id="2"),
            ]
        )
    )
    job.catch_up(arrive([message(4, 3 * DAY, ball_no=1, revision=2, runs_batter=4)]))
    published_df = job.published.read_batches().select(
        "batch_id", "match_id", "runs", "wickets"
    )
    assert_rows(published_df, [(0, "1", 7, 1), (0, "2", 1, 0), (1, "1", 5, 0)])


def test_late_message_merges_two_sessions(spark, tmp_path, arrive):
    job = PlaySessions(spark, str(tmp_path / "job"))
    job.catch_up(
        arrive(
            [
                message(1, 0),
                message(2, 1200),
                message(3, 1800.001),
                message(4, 400 * DAY),
            ]
        )
    )
    assert job.result().count() == 4
    job.catch_up(arrive([message(5, 600), message(1, 0)]))
    assert job.result().count() == 3
    assert_rows(
        job.result().filter("deliveries > 1"),
        [("1", NOON, NOON + timedelta(minutes=20), 3, 3)],
    )


def test_enrichment_reads_details_only_for_matches_in_batch(spark, tmp_path):
    docs_df = make_docs_df(
        spark, **{str(i): document(venue=f"Ground {i}") for i in range(40)}
    )
    job = EnrichedFeed(spark, str(tmp_path), docs_df, matches_per_bucket=4)
    details_df = job.details_of(
        make_df(spark, [message(1, match_id="7")], schemas.BALL_FEED)
    )
    assert len(details_df.inputFiles()) == 1
    assert_rows(details_df.select("venue"), [("Ground 7",)])


def test_files_are_ingested_exactly_once_regardless_of_age(spark, tmp_path):
    def create_job() -> MatchIngest:
        return MatchIngest(spark, str(tmp_path / "job"), files_per_batch=2)

    landing_dir = write_files(
        tmp_path / "landing",
        {"a/1.json": MATCH, "a/README": "Match files.", "a/none.json": ""},
    )
    interrupted_job = create_job()
    assert interrupted_job.collect(landing_dir) == 3
    stop_before_checkpoint_commit(interrupted_job, interrupted_job.arrivals())

    write_files(tmp_path / "landing", {"b/1.json": MATCH})
    os.utime(f"{landing_dir}/b/1.json", (1, 1))
    resumed_job = create_job()
    resumed_job.follow(landing_dir)
    assert_rows(
        resumed_job.result().select("file_path", "season"),
        [("a/1.json", 2015), ("b/1.json", 2015)],
    )
    quarantined_df = resumed_job.quarantine.read().select("file_path", "status")
    assert_rows(quarantined_df, [("a/README", "malformed"), ("a/none.json", "empty")])


def test_hidden_renamed_and_in_progress_files_are_ingested_exactly_once(
    spark, tmp_path
):
    job = MatchIngest(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    job.follow(
        write_files(landing_dir, {".7.json": MATCH, "8.json._COPYING_": '{"info'})
    )
    (landing_dir / ".7.json").rename(landing_dir / "7.json")
    write_files(landing_dir, {"8.json._COPYING_": MATCH, "_late/9.json": MATCH})
    (landing_dir / "8.json._COPYING_").rename(landing_dir / "8.json")
    job.follow(str(landing_dir))
    assert job.collect(str(landing_dir)) == 0
    assert_rows(
        job.result().select("file_path"), [(".7.json",), ("8.json",), ("_late/9.json",)]
    )
    assert_rows(job.quarantine.read(), [])


def test_running_ingest_polls_for_new_files(spark, tmp_path):
    job = MatchIngest(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "landing"
    original_apply_batch = job.apply_batch

    def apply_batch_then_add_file_or_fail(batch_df, batch_id: int) -> None:
        original_apply_batch(batch_df, batch_id)
        if batch_id:
            raise RuntimeError("stopped by the test")
        Path(write_files(tmp_path / "upload", {".2.json": MATCH})).rename(
            landing_dir / "late"
        )

    job.apply_batch = apply_batch_then_add_file_or_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.follow(write_files(landing_dir, {"1.json": MATCH}), every="1 second")
    assert_rows(job.result().select("file_path"), [("1.json",), ("late/.2.json",)])
