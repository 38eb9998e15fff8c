"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import get_physical_plan

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "words",
    "row",
    "identity",
    "found",
    "spans",
    "fingerprint",
    "component_id",
    "n_tokens",
    "kept",
    "length",
    "piece",
    "start",
    "ids",
    "seed",
    "item",
    "item_id",
    "passage",
    "licence",
    "digest",
    "payload",
    "node",
    "rank",
    "before",
    "_cell",
    "_weight",
    "_shard",
    "odd.name",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two Words",
    " \tleading and trailing\r\n\x0b\x0c ",
    "It's they're we've I'm you'll he'd 'tis 'Twas 'r 'l ''s don 't",
    "no break em\u0085next\u001cfile​zero﻿mark",
    "ÉCOLE İstanbul ΟΔΟΣ Straße é ́x",
    "日本語のテキスト 中文 한국어 עברית ١٢٣ ½ Ⅷ",
    "😀 𝔘𝔫𝔦 👩‍👩‍👧 \x00 nul",
    "<|endoftext|>a <|endoftext|> b<|startoftext|><|endoftext|  <|ENDOFTEXT|>",
    "a" * 3001,
    "=" * 777 + " " * 333 + "12345" * 99,
]


def generate_prose(seed: int, n_words: int = 80) -> str:
    """Generate synthetic words mixed with real stop words, one sentence per line."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sha",
        "vo",
        "né",
        "dri",
        "pol",
        "zu",
        "ber",
    ]

    def generate_word(index: int) -> str:
        if index % 3 == 0:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(syllables, k=3))

    return "".join(
        generate_word(i) + (".\n" if i % 29 == 28 else " ") for i in range(n_words)
    ).rstrip()


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    extra_ddl = ", ".join(
        f"`{name}` string"
        for name in CLASHING_COLUMNS
        if name not in schema.replace(",", " ").split()
    )
    padded_rows = [(*row, *["extra"] * len(extra_ddl.split(","))) for row in rows]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded_rows, 3), f"{schema}, {extra_ddl}"
    )


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, null and negative IDs, a duplicate row and an ID with two texts."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, generate_prose(100, long_words)),
        (None, generate_prose(101)),
        (-5, generate_prose(102)),
        *[(103, generate_prose(103))] * 2,
        (104, generate_prose(104)),
        (104, generate_prose(105)),
    ]


def assert_native_plan(df: DataFrame) -> None:
    plan = get_physical_plan(df)
    assert not any(
        node in plan
        for node in ("EvalPython", "InPandas", "InArrow", "Cartesian", "NestedLoop")
    )
