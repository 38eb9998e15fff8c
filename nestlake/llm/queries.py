"""Queries that run each operator on the full corpus in a data directory, replacing large outputs with checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlake.functions.arrays import count_where
from nestlake.llm import corpus
from nestlake.llm.decontamination import find_contamination
from nestlake.llm.encoding import resolve_tokenizer_path
from nestlake.llm.licences import find_licences
from nestlake.llm.packing import tokenize_into_pieces, pack_pieces
from nestlake.llm.quality import BASE_RULES, assess_quality
from nestlake.llm.sharding import assign_shards, build_edges_by_key
from nestlake.llm.simhash import find_near_duplicate_groups
from nestlake.llm.token_counts import count_tokens
from nestlake.llm.token_files import read_token_files, write_token_files
from nestlake.llm.warc import read_warc, write_warc
from nestlake.workspace import scratch_folder, stage

COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
TRAINING_TOKENIZER_FILE = "word_bpe_49k.json"


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than 1,024 tokens."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir)
    return count_tokens(corpus.documents(spark, data_dir), tokenizer_path, limit=1024)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        corpus.documents(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and pack their pieces into 2,048-token training sequences."""
    pieces = tokenize_into_pieces(
        corpus.documents(spark, data_dir),
        resolve_tokenizer_path(TRAINING_TOKENIZER_FILE, tokenizer_dir),
        end_id=0,
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads, then read back and list the records."""
    warc_dir = out_dir or str(scratch_folder(spark, "warc"))
    write_warc(corpus.pages(spark, data_dir), warc_dir, min_revisit_bytes=0)
    headers = F.col("headers")
    revisit_length = F.when(
        headers["warc-type"] == "revisit",
        F.col("http_headers")["content-length"].cast("bigint"),
    )
    return read_warc(spark, warc_dir).select(
        headers["page-id"].cast("bigint").alias("page_id"),
        F.coalesce(revisit_length, F.length("payload")).alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 16 shards balanced by byte size, co-locating identical texts."""
    text = corpus.text_or_empty().cast("binary")
    doc_metadata = stage(
        corpus.documents(spark, data_dir).select(
            "doc_id",
            (F.length(text).cast("bigint") + 1).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.sha1(text)).alias("digest"),
        )
    )
    return assign_shards(
        doc_metadata.drop("digest"),
        build_edges_by_key(doc_metadata, "digest"),
        n_shards=16,
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, along with the best match."""
    docs = corpus.documents(spark, data_dir)
    licence_matches = (
        find_licences(docs)
        .groupBy("doc_id")
        .agg(
            F.min_by("licence", F.struct(-F.col("dice"), "licence")).alias("licence"),
            F.max("dice").alias("dice"),
            F.array_join(F.sort_array(F.collect_list("licence")), ",").alias(
                "all_licences"
            ),
        )
    )
    return docs.select("doc_id").join(licence_matches, "doc_id", "left")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules and report which ones it fails."""
    return assess_quality(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap(
            "failed_rules", F.lit([rule.name for rule in BASE_RULES])
        ).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to binary token files, then read back and list the documents."""
    tokens_dir = out_dir or str(scratch_folder(spark, "tokens"))
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        corpus.documents(spark, data_dir), tokens_dir, tokenizer_path, end_id=2
    )
    return (
        read_token_files(spark, tokens_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark passage, with the matched item and the amount of overlap."""
    return find_contamination(
        corpus.documents(spark, data_dir), corpus.benchmark(spark, data_dir)
    )
