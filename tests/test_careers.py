"""Tests for parsing HTML tables, career stats and player names from stored pages."""

import itertools
from datetime import datetime

from nestlake.careers import career_batting_clean
from nestlake.careers.links import LINK_TEMPLATE, build_link_grid
from nestlake.careers.lists import (
    BATTING_COLUMNS,
    parse_bowling_rows,
    extract_page_cells,
)
from nestlake.careers.snapshots import CareerTable
from nestlake.operators.html_tables import parse_table_rows
from nestlake.sinks.folders import CSV_DIALECT
from nestlake.sources import schemas
from tests.support.builders import make_df, make_list_html, page, write_tables
from tests.support.compare import assert_rows

# Synthetic malformed HTML, mapped to the expected rows of each table it contains.
MARKUP_CASES = {
    "<TABLE><TR><TD> a <b>b</b>\n&nbsp;&amp;lt; </TD><td></td></TR></TABLE>": [
        [["a b &lt;", ""]]
    ],
    "<table><tr><td>1<td>2<tr><th>3</table><p>after": [[["1", "2"], ["3"]]],
    "<!-- <table><tr><td>no --><script>'<table>'</script><table><tr><td>yes<!-- no --></table>": [
        [["yes"]]
    ],
    "<table><tr><td title='a>b'>1 < 2 <img alt=\"<td>\"></td></tr></table>": [
        [["1 < 2"]]
    ],
    "<table><tr><td>out<table><tr><td>in</td></tr></table></td><td>next</table>": [
        [["out", "next"]],
        [["in"]],
    ],
    "<table><caption>c</caption><thead><tr></tr></thead><tr><td>cut off": [
        [[], ["cut off"]]
    ],
    "<td>stray</td><p>no table": [],
}


def test_parses_tables_from_malformed_html(spark):
    pages_df = make_df(
        spark, [(html, html) for html in MARKUP_CASES], "key string, html string"
    )
    expected = [
        (html, table_no, row_no, cells)
        for html, tables in MARKUP_CASES.items()
        for table_no, rows in enumerate(tables)
        for row_no, cells in enumerate(rows)
    ]
    assert_rows(
        parse_table_rows(pages_df, "html", ["key"]).select(
            "key", "table_no", "row_no", "cells"
        ),
        expected,
    )


def test_column_names_come_only_from_first_row_header_cells(spark):
    html = "<table><tr><th>A</th><td>B</td></tr><tr><td>1</td><td>2</td><th>3</th></tr></table>"
    cells_df = extract_page_cells(
        make_df(spark, [page(1, html)], schemas.STAT_PAGES)
    ).filter("row_no = 1")
    result_df = cells_df.select("is_header", "column_name", "cell_text")
    assert_rows(result_df, [(False, "A", "1"), (False, None, "2"), (True, None, "3")])


def test_cleaned_batting_rows_are_appended_to_existing_output(spark, tmp_path):
    html = make_list_html(
        [["104*", "A Bo (XY)", "-"], ["nothing listed"]],
        heading=["HS", "Player", "100"],
    )
    data_dir = write_tables(tmp_path, stat_pages=[page(1, html)])
    for _ in range(2):
        cleaned_df = career_batting_clean(spark, data_dir, str(tmp_path))
    assert_rows(
        cleaned_df.select("Player", "Nationality", "HS", "100", "Span"),
        [("A Bo ", "XY", 104, "-", None)],
    )
    stored_df = spark.read.options(**CSV_DIALECT).csv(f"{tmp_path}/career_batting_csv")
    assert tuple(stored_df.columns) == BATTING_COLUMNS
    assert_rows(stored_df.select("Player", "HS"), [("A Bo ", "104")] * 2)


def test_parses_bowling_figures_as_numbers(spark):
    html = make_list_html(
        [["A Bo (XY)", "4/21", "5.35"], ["K Lu", "-", "-"]],
        heading=["Player", "BBI", "Econ"],
    )
    bowling_df = parse_bowling_rows(
        make_df(spark, [page(1, html, link=(3, 1, "bowling"))], schemas.STAT_PAGES)
    )
    result_df = bowling_df.select(
        "format_id", "player", "best_wickets", "best_runs", "economy"
    )
    assert_rows(result_df, [(3, "A Bo", 4, 21, 5.35), (3, "K Lu", None, None, None)])


def test_stale_or_duplicate_snapshot_does_not_overwrite_newer_stats(spark, tmp_path):
    older = page(
        9,
        make_list_html([["A Bo (XY)", "10"], ["K Lu (XY)", "5"]], ["Player", "Runs"]),
        year=2015,
    )
    newer = page(
        1,
        make_list_html([["A Bo (XY)", "20"], ["A Bo (XY)", "99"]], ["Player", "Runs"]),
        year=2016,
    )
    career_table = CareerTable(spark, str(tmp_path))
    for snapshot in (newer, older, older):
        career_table.merge(make_df(spark, [snapshot], schemas.STAT_PAGES))
    older_time = datetime(2015, 1, 1)
    newer_time = datetime(2016, 1, 1)
    current_df = career_table.read().select("player", "runs", "first_seen", "last_seen")
    assert_rows(
        current_df,
        [("A Bo", 20, older_time, newer_time), ("K Lu", 5, older_time, older_time)],
    )


def test_links_are_numbered_by_type_format_and_page(spark):
    grid_df = build_link_grid(
        make_df(spark, [("bowling",), ("batting",), ("batting",)], "stat_type string"),
        formats=2,
        pages=3,
    )
    numbered_keys = enumerate(
        itertools.product(("batting", "bowling"), (1, 2), (1, 2, 3)), start=1
    )
    assert_rows(
        grid_df,
        [
            (*key, LINK_TEMPLATE % (*key[1:], key[0]), link_no)
            for link_no, key in numbered_keys
        ],
    )
