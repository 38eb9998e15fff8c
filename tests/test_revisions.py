"""Tests for match revisions: which revision the archive retains and which files a merge rewrites."""

import pytest

from nestlake.revisions.archive import MatchArchive
from nestlake.revisions.diff import diff_deliveries
from nestlake.revisions.history import build_history
from nestlake.storage import Location
from tests.support.builders import (
    NOON,
    delivery,
    make_docs_df,
    document,
    make_files_df,
    innings,
)
from tests.support.compare import assert_rows


@pytest.fixture
def archive(spark, tmp_path) -> MatchArchive:
    match_archive = MatchArchive(spark, str(tmp_path))
    match_archive.replace_all(
        make_docs_df(
            spark, a=document(dates=["2013-05-01"]), b=document(dates=["2014-05-01"])
        )
    )
    return match_archive


def read_stored_revisions(archive: MatchArchive):
    return archive.read().select("match_id", "revision", "season")


def test_merge_moves_revised_match_without_rewriting_other_seasons(spark, archive):
    unaffected_files = {
        file for file in archive.read().inputFiles() if "season=2013" in file
    }
    files_df = make_files_df(
        spark,
        {
            "x/a.json": document(dates=["2016-05-01"], revision=1),
            "x/b.json": document(
                dates=["2015-05-01"], revision=3, players={"Reds": ["Ann"]}
            ),
            "y/b.json": document(dates=["2016-05-01"], revision=2),
            "x/c.json": document(dates=None, revision=None),
        },
    )
    assert set(archive.merge(files_df)) == {2014, 2015, None}
    assert_rows(
        read_stored_revisions(archive), [("a", 1, 2013), ("b", 3, 2015), ("c", 0, None)]
    )
    assert_rows(archive.read().selectExpr("inline(info.players)"), [("Reds", ["Ann"])])
    assert unaffected_files and unaffected_files <= set(archive.read().inputFiles())

    version = archive.version
    assert archive.merge(files_df) == []
    assert archive.version == version


def test_merging_one_revised_match_rewrites_one_bucket(spark, tmp_path):
    archive = MatchArchive(spark, str(tmp_path), matches_per_bucket=5)
    archive.replace_all(make_docs_df(spark, **{str(i): document() for i in range(50)}))
    initial_files = set(archive.read().inputFiles())
    assert archive.merge(make_files_df(spark, {"7.json": document(revision=2)})) == [
        2015
    ]
    assert (
        len(initial_files) == 10
        and len(initial_files - set(archive.read().inputFiles())) == 1
    )
    assert_rows(
        read_stored_revisions(archive),
        [(str(i), 1 + (i == 7), 2015) for i in range(50)],
    )


def test_interrupted_merge_leaves_archive_unchanged_and_can_be_retried(
    spark, archive, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    files_df = make_files_df(
        spark, {"a.json": document(revision=2), "b.json": document(revision=2)}
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", raise_interrupted)
        archive.merge(files_df)
    assert_rows(read_stored_revisions(archive), [("a", 1, 2013), ("b", 1, 2014)])
    archive.merge(files_df)
    assert_rows(read_stored_revisions(archive), [("a", 2, 2015), ("b", 2, 2015)])


def test_history_drops_only_consecutive_duplicates(spark):
    doc_v1 = document(revision=1)
    doc_v2 = document(revision=2)
    files_df = make_files_df(
        spark,
        {
            "1/m.json": doc_v1,
            "2/m.json": doc_v1,
            "3/m.json": doc_v2,
            "4/m.json": doc_v1,
        },
    )
    timestamps = {day: NOON.replace(day=day) for day in (1, 3, 4)}
    assert_rows(
        build_history(files_df),
        [
            ("m", 1, "1/m.json", 1, timestamps[1], timestamps[3], False),
            ("m", 2, "3/m.json", 2, timestamps[3], timestamps[4], False),
            ("m", 3, "4/m.json", 1, timestamps[4], None, True),
        ],
    )


def test_diff_distinguishes_missing_delivery_from_null_or_empty_delivery(spark):
    docs_df = make_docs_df(
        spark, m=document(innings([delivery(1), delivery(2), None], [delivery(3)]))
    )
    revised_doc = document(innings([delivery(1), delivery(4), {}, None]))
    diff_df = diff_deliveries(
        docs_df,
        make_files_df(spark, {"m.json": revised_doc, "unknown.json": revised_doc}),
    )
    assert_rows(
        diff_df.select("over_pos", "ball_no", "change", "old_runs", "new_runs"),
        [
            (1, 2, "changed", 2, 4),
            (1, 4, "added", None, None),
            (2, 1, "removed", 3, None),
        ],
    )
