"""Tests for strict JSON parsing against a schema and for schemaless JSON profiling."""

import json

import pytest
from nestlake.quality.fields import profile_fields, detect_schema_drift
from tests.support.builders import NOON, make_files_df
from tests.support.compare import assert_rows


def with_delivery(delivery_json: str) -> str:
    return f'{{"innings": [{{"overs": [{{"deliveries": [{{"batter": "Ann"}}, {delivery_json}]}}]}}]}}'


# The malformed inputs are synthetic test data.
CONTENTS = {
    "ok": [
        "{}",
        ' \r\n{"meta": null, "info": {"venue": null, "teams": [null]}, "innings": [null]}\n',
        '{"info": {"venue": "12", "city": "true", "gender": "[]", "teams": ["{x}", "\\"q\\""]}}',
        '{"info": {"players": {"A": null}, "registry": {"people": {"A": "1e5", "B": null}}}}',
        '{"new": [1, {"x": 2.5}], "damaged": 1, "info": {"hours lost": "2"}}',
        '{"innings": [{"powerplays": [{"from": 1, "to": 5.6}]}]}',
        with_delivery('{"batter": "7", "wickets": [{"kind": null}]}'),
    ],
    "empty": [None, "", " \t\r\n"],
    "malformed": [
        *(
            "[]",
            "[{}]",
            "null",
            "7",
            '"{}"',
            "<html></html>",
            '{"info": {',
            "{} {}",
            "{}, {}",
            "{} x",
            "{}]",
        ),
        *(
            "{'info': {}}",
            '{"info": {},}',
            '{"new": NaN}',
            '{"new": 01}',
            '{}],"size":14}',
        ),
        *(
            '{"meta": []}',
            '{"meta": ""}',
            '{"innings": {}}',
            '{"innings": [7]}',
            '{"info": {"teams": "A"}}',
        ),
        *(
            '{"meta": {"revision": "2"}}',
            '{"meta": {"revision": 1.5}}',
            '{"meta": {"revision": true}}',
        ),
        *(
            f'{{"info": {{"venue": {value}}}}}'
            for value in ("12", "-0.5e-7", "1e999", "false", "[]", '{"a": 1}')
        ),
        *(
            '{"info": {"players": {"A": [3]}}}',
            '{"info": {"players": []}}',
            '{"info": {"dates": [["2015"]]}}',
        ),
        '{"innings": [{"miscounted_overs": {"3": {"balls": "7"}}}]}',
        '{"innings": [{"super_over": "true"}]}',
        '{"innings": [{"powerplays": [{"from": "0.1"}]}]}',
        with_delivery('{"runs": {"total": "4"}}'),
        with_delivery('{"wickets": [{"fielders": [{"name": 11}]}]}'),
    ],
}


def test_profile_fields_counts_file_once_when_flattened_names_collide(spark):
    files_df = make_files_df(
        spark, {"1": {"a": {"b": 1}, "a_b": [2.0, 3]}, "2": {"a": {"b": 10**30}}}
    )
    assert_rows(profile_fields(files_df), [("a_b", "double", 4, 2, NOON)])


def test_schema_drift_reports_new_fields_and_type_mismatches_but_not_map_keys(spark):
    valid_doc = {
        "info": {"players": {"Reds": ["Ann"]}, "city": None},
        "innings": [{"powerplays": [{"from": 1}]}],
    }
    drifted_doc = {"meta": {"revision": "2"}, "innings": [{"notes": ["wet", "dark"]}]}
    drift_df = detect_schema_drift(
        make_files_df(spark, {"1": drifted_doc, "2": valid_doc, "3": drifted_doc})
    )
    occurrence_stats = (2, NOON, NOON.replace(day=3))
    assert_rows(
        drift_df,
        [
            ("meta.revision", "string", "bigint", *occurrence_stats),
            ("innings.[].notes", "list", None, *occurrence_stats),
            ("innings.[].notes.[]", "string", None, *occurrence_stats),
        ],
    )
