"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.llm import corpus
from nestlake.llm.decontamination import drop_contaminated
from nestlake.llm.encoding import resolve_tokenizer_path
from nestlake.llm.packing import tokenize_into_pieces, pack_pieces
from nestlake.llm.quality import drop_low_quality
from nestlake.llm.queries import TRAINING_TOKENIZER_FILE
from nestlake.llm.secret_scan import redact_secrets
from nestlake.llm.simhash import drop_near_duplicates
from nestlake.workspace import stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. There is no maximum length."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus.benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. All rows are kept and null texts stay null."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and pack their ``ids`` into sequences. Null text yields only the EOS token."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER_FILE), end_id=0
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = corpus.documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
