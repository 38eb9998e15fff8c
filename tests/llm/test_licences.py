"""Test licence detection on synthetic documents."""

import random
import textwrap

import pyarrow.parquet as pq
import pytest

from nestlake import llm
from nestlake.llm.licence_templates import LicenceTemplate, load_standard_templates
from nestlake.llm.licences import find_licences
from tests.llm.support import (
    assert_native_plan,
    make_edge_case_rows,
    generate_prose,
    table,
)
from tests.support.compare import assert_rows


def test_detects_every_template_in_rewrapped_comment_block(spark):
    templates = load_standard_templates()
    comments = (
        textwrap.indent(textwrap.fill(template.text.upper(), 60), " * ")
        for template in templates
    )
    docs_df = table(
        spark,
        enumerate(
            f"{generate_prose(1)}\nCopyright 2020 Nobody\n{comment}\n{generate_prose(2)}"
            for comment in comments
        ),
    )
    matches_df = find_licences(docs_df)
    assert_native_plan(matches_df)
    best_licence_by_doc = {
        row.doc_id: row.licence
        for row in sorted(matches_df.collect(), key=lambda row: row.dice)
    }
    assert best_licence_by_doc == {
        doc_id: template.licence for doc_id, template in enumerate(templates)
    }


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_length_filter_has_no_false_negatives(spark, min_dice):
    def bigrams(words: list[str]) -> set:
        return set(zip(words, words[1:]))

    def max_dice_score(text: list[str], words: list[str]) -> float:
        windows = [text, text[: len(words)]] if len(words) < 20 else [text]
        return max(
            2 * len(bigrams(window) & bigrams(words)) / (len(window) + len(words) - 2)
            for window in windows
        )

    rng = random.Random(11)
    template_words = [
        [f"w{size}x{n}" for n in range(size)] for size in (4, 7, 13, 31, 61, 200)
    ]
    texts = [
        words[: rng.randint(2, len(words))]
        for words in template_words
        for _ in range(25)
    ]
    texts += [
        words + [f"z{n}" for n in range(rng.randrange(len(words)))]
        for words in template_words
        for _ in range(25)
    ]
    scores = [
        (doc_id, words[0], max_dice_score(text, words))
        for doc_id, text in enumerate(texts)
        for words in template_words
    ]
    templates = [LicenceTemplate(words[0], " ".join(words)) for words in template_words]
    matches_df = find_licences(
        table(spark, enumerate(map(" ".join, texts))), templates, min_dice
    )
    assert_rows(matches_df, [score for score in scores if score[2] >= min_dice])


def test_detects_every_statement_inside_long_sentence(spark):
    statements = [
        template for template in load_standard_templates() if "\n" not in template.text
    ]
    texts = [
        f"{generate_prose(1, 28)} {statement.text.rstrip('.')} {generate_prose(2, 28)}"
        for statement in statements
    ]
    expected = [
        (doc_id, statement.licence, 1.0) for doc_id, statement in enumerate(statements)
    ]
    assert_rows(find_licences(table(spark, enumerate(texts))), expected)


def test_inline_statements_allow_wrapping_and_edits_but_require_same_version(spark):
    texts = [
        "This project is licensed under the MIT License.",
        "Copyright 2020 Nobody and friends, all rights reserved worldwide.",
        "Our code is released under the\n# MIT License and our photos are licensed under CC BY-NC-SA 4.0 too.",
        "Our maps are licensed under a Creative Commons Attribution 4.0 International Public License since May.",
        "Our little parser was once licensed under the GNU Lesser General Public License, version 2.1, we hear.",
        "Our little pub is licensed under the town's rules, and this work is hard.",
    ]
    expected = [
        (0, "MIT", 1.0),
        (1, "LicenseRef-All-Rights-Reserved", 1.0),
        (2, "MIT", 1.0),
    ]
    expected += [(2, "CC-BY-NC-SA-4.0", 1.0), (3, "CC-BY-4.0", 8 / 9)]
    assert_rows(find_licences(table(spark, enumerate(texts))), expected)


def test_prefers_longest_statement_at_same_position(spark):
    templates = [
        LicenceTemplate("short", "free for all"),
        LicenceTemplate("long", "free for all but traders"),
    ]
    docs_df = table(
        spark,
        [
            (
                1,
                f"{generate_prose(1, 28)} free for all but traders {generate_prose(2, 28)}",
            )
        ],
    )
    assert_rows(find_licences(docs_df, templates), [(1, "long", 1.0)])


def test_detects_adjacent_statements_and_edited_licence(spark):
    mit_text = max(
        (
            template.text
            for template in load_standard_templates()
            if template.licence == "MIT"
        ),
        key=len,
    )
    texts = [
        "Some words. All rights reserved. Released under the MIT Licence. More words.",
        mit_text.replace("\n\n", "\nOur lawyers insisted on adding something here\n"),
        "The licence of the pub was under review, and all of its rights with it.",
    ]
    matches_df = find_licences(table(spark, enumerate(texts))).drop("dice")
    assert_rows(
        matches_df, [(0, "LicenseRef-All-Rights-Reserved"), (0, "MIT"), (1, "MIT")]
    )


def test_detects_all_concatenated_licences(spark):
    notices = [
        template
        for template in load_standard_templates()
        if len(template.text.split()) >= 30
    ]
    matches_df = find_licences(
        table(spark, [(1, "".join(notice.text for notice in notices))]), min_dice=1.0
    )
    assert_rows(matches_df, {(1, notice.licence, 1.0) for notice in notices})


def test_detects_long_licences_without_appendix(spark):
    names = [
        "Apache-2.0",
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.0",
        "LGPL-2.1",
        "AGPL-3.0",
    ]
    names += ["MPL-1.1", "MPL-2.0", "GFDL-1.2", "GFDL-1.3"]
    texts = [
        max((t.text for t in load_standard_templates() if t.licence == name), key=len)
        for name in names
    ]
    assert all(
        len(text.split()) > 1000 and "how to apply" not in text.lower()
        for text in texts
    )
    untitled_texts = [text.partition("\n\n")[2] for text in texts]
    matches_df = find_licences(table(spark, enumerate(texts + untitled_texts)))
    assert_rows(matches_df.drop("dice"), enumerate(names * 2))


def test_breaks_ties_by_template_order(spark):
    templates = [
        LicenceTemplate("Z", "free for all"),
        LicenceTemplate("A", "Free, for ALL"),
        LicenceTemplate("empty", ""),
    ]
    assert_rows(
        find_licences(table(spark, [(1, "free for all")]), templates), [(1, "Z", 1.0)]
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    notice = "\nLicensed under CC BY-SA 4.0."
    rows = [
        *make_edge_case_rows(),
        (None, notice),
        (200, notice),
        (200, notice),
        (201, generate_prose(3, 100_000) + notice),
    ]
    assert_rows(
        find_licences(table(spark, rows)),
        [(doc_id, "CC-BY-SA-4.0", 1.0) for doc_id in (None, 200, 201)],
    )
    assert_rows(find_licences(table(spark, [])), [])
    assert_rows(find_licences(table(spark, [(1, notice)]), templates=[]), [])


def test_sample_corpus_matches_reference(spark, sample_dir):
    statements = {
        "Apache-2.0": "licensed under the apache license, version 2.0",
        "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
        "GPL-3.0": "licensed under the gnu general public license, version 3",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "released under the mit license",
    }
    expected = [
        (
            doc["doc_id"],
            ",".join(
                name
                for name, phrase in statements.items()
                if phrase in doc["text"].lower()
            )
            or None,
        )
        for doc in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert_rows(
        llm.document_licences(spark, sample_dir).select("doc_id", "all_licences"),
        expected,
    )
