"""Check that every corpus job with a SQL equivalent exactly matches DuckDB on the same tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nestlake import llm
from nestlake.crosscheck import has_sql, load_sql
from tests.llm.support import make_edge_case_rows, generate_prose
from tests.support.compare import assert_equals_sql


@pytest.fixture(scope="module")
def odd_corpus_dir(tmp_path_factory) -> str:
    # The credentials, noisy text and benchmark items are synthetic test data.
    rng = random.Random(21)
    parts = [
        "token=",
        "AKIA",
        "q7Zx2LmN9vB4",
        "9f86d081884c",
        "7D659A2FEAA0",
        "/usr/",
        "the ",
        "FÜR ",
        "a b c ",
    ]
    parts += ["\n• ", "...\r\n", "…  \n", "\x0b", "#", "😀", " "]
    noisy_texts = [
        "".join(rng.choices(parts, [rng.random() for _ in parts], k=n))
        for n in range(200)
    ]
    items = [generate_prose(500 + size, size) for size in (5, 6, 11, 13, 40)]
    leaked_texts = [
        " ".join(word if rng.random() < 0.85 else "other" for word in item.split())
        for item in items * 12
    ]
    rows = [*make_edge_case_rows(5_000), *enumerate(noisy_texts + leaked_texts, 1000)]
    ids, texts = map(list, zip(*rows))
    tables = {
        "documents": {"doc_id": ids, "text": texts},
        "pages": {
            "page_id": ids,
            "url": [f"https://site.example/{n}" for n in ids],
            "html": texts,
        },
        "benchmark": {
            "item_id": [0, 1, None, 3, 4, 4, 5],
            "text": [*items, items[-1], None],
        },
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "sample_dir"])
@pytest.mark.parametrize("name", [name for name in llm.__all__ if has_sql(name)])
def test_job_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = getattr(llm, name)(spark, data_dir)
    assert_equals_sql(
        result_df, load_sql(name), data_dir, tables=["documents", "pages", "benchmark"]
    )
