"""Tests for validating, deduplicating, sampling and auditing match documents."""

from collections import Counter

import pytest

from nestlake.crosscheck import load_sql
from nestlake.quality import approx_near_duplicate_matches, season_match_sample
from nestlake.quality.duplicates import deduplicate_matches
from nestlake.quality.sampling import sample_seasons
from nestlake.quality.scores import audit_results
from nestlake.quality.validation import validate_matches
from nestlake.sources import tables
from tests.support.builders import delivery, make_docs_df, document, innings
from tests.support.compare import assert_equals_sql, assert_rows


def test_validation_writes_each_match_unchanged_as_accepted_or_quarantined(
    spark, tmp_path
):
    valid_doc = document(innings([delivery(1, wides=1)]), players=[{"names": ["Ann"]}])
    docs_df = make_docs_df(
        spark,
        good=valid_doc,
        bad=document(innings([delivery(), delivery()]), teams=["Reds", "Reds"]),
    )
    assert_rows(
        validate_matches(docs_df, str(tmp_path)),
        [("bad", "teams", 1), ("bad", "unlisted_batter", 2)],
    )
    for verdict, match_id in (("accepted", "good"), ("quarantined", "bad")):
        stored_df = spark.read.parquet(f"{tmp_path}/verdict={verdict}").select(
            docs_df.columns
        )
        assert (
            stored_df.collect()
            == docs_df.filter(docs_df.match_id == match_id).collect()
        )


def test_duplicates_require_identical_innings_and_at_least_one_delivery(
    spark, tmp_path
):
    base_innings = innings([delivery(4)])
    docs_df = make_docs_df(
        spark,
        a=document(base_innings),
        b=document(base_innings, venue="Elsewhere"),
        empty_list=document(base_innings | {"powerplays": []}),
        empty_struct=document(base_innings | {"target": {}}),
        rain_1=document(),
        rain_2=document(),
    )
    report_df = deduplicate_matches(docs_df, str(tmp_path))
    assert_rows(
        report_df.filter("copies > 1"), [("a", "a", 2, True), ("b", "a", 2, False)]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        map(tuple, docs_df.filter("match_id != 'b'").collect()),
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "large_dir"])
def test_near_duplicates_match_brute_force_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_equals_sql(
        approx_near_duplicate_matches(spark, data_dir),
        load_sql("similar_match_pairs"),
        data_dir,
    )


def test_sample_depends_on_fraction_and_seed_but_not_partitioning(spark):
    dates = ["2014-05-01"] * 60 + ["2015-05-01"] * 2 + ["undated"] * 10
    docs_df = make_docs_df(
        spark, **{f"{i:02}": document(dates=[date]) for i, date in enumerate(dates)}
    )

    def collect_sample(df, seed: int) -> set[tuple]:
        return set(
            sample_seasons(df, 0.2, seed)
            .select("match_id", "season", "season_matches")
            .collect()
        )

    sample = collect_sample(docs_df, seed=1)
    assert Counter(row[1:] for row in sample) == {
        (2014, 60): 12,
        (2015, 2): 1,
        (None, 10): 2,
    }
    assert (
        sample
        == collect_sample(docs_df.repartition(5), seed=1)
        != collect_sample(docs_df, seed=2)
    )


def test_sampled_matches_are_written_unchanged(spark, awkward_dir, tmp_path):
    sample_df = season_match_sample(spark, awkward_dir, str(tmp_path))
    docs_df = tables.match_docs(spark, awkward_dir)
    stored_df = spark.read.parquet(f"{tmp_path}/match_sample").select(docs_df.columns)
    assert_rows(
        stored_df,
        map(tuple, docs_df.join(sample_df, "match_id", "left_semi").collect()),
    )


def test_audit_reconciles_recorded_results_with_deliveries(spark):
    def make_match(
        chase_runs: int, target: int | None = None, **outcome: object
    ) -> dict:
        chase = innings(
            [delivery(chase_runs), delivery(out="bowled")],
            team="Blues",
            target={"runs": target},
        )
        return document(
            innings([delivery(4)]),
            chase,
            innings(super_over=True),
            overs=1,
            outcome=outcome,
        )

    docs_df = make_docs_df(
        spark,
        defended=make_match(1, winner="Reds", by={"runs": 3}),
        shortened=make_match(2, target=2, winner="Blues", by={"wickets": 9}),
        tied=make_match(4, result="tie"),
        miscounted=make_match(1, winner="Reds", by={"runs": 2}),
        swapped=make_match(6, winner="Reds"),
        abandoned=make_match(0, result="no result"),
    )
    verdicts = dict(audit_results(docs_df).select("match_id", "verdict").collect())
    passing_verdicts = dict.fromkeys(("defended", "shortened", "tied"), "agrees")
    assert verdicts == passing_verdicts | {
        "miscounted": "other_margin",
        "swapped": "other_winner",
    }
