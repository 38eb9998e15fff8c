"""LLM training data preparation: filtering, deduplication, tokenization, archiving and sharding.

Nothing else in the library depends on this package. Its operators take and return DataFrames; the jobs
exported here apply them to the corpus in a data directory.
"""

from nestlake.llm.queries import (
    archived_pages,
    benchmark_leaks,
    document_licences,
    document_quality,
    document_shards,
    document_token_counts,
    near_duplicate_documents,
    packed_documents,
    stored_token_ids,
)

__all__ = [
    "archived_pages",
    "benchmark_leaks",
    "document_licences",
    "document_quality",
    "document_shards",
    "document_token_counts",
    "near_duplicate_documents",
    "packed_documents",
    "stored_token_ids",
]
