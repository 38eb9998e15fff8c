"""Similarity joins for sets and strings that avoid comparing all pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.operators.joins import fan_out_join, salted_join
from nestlake.workspace import stage, stage_and_measure


def find_similar_sets(
    sets_df: DataFrame, threshold: float, bands: int = 32, hashes_per_band: int = 7
) -> DataFrame:
    """Find pairs ``id_a`` < ``id_b`` whose exact Jaccard ``similarity`` is at least ``threshold``.

    ``sets_df`` must have a unique ``id`` and ``items``, a sorted array of distinct bigints. Empty sets
    are ignored. Identical sets are always paired, and are deduplicated before search and scoring.
    Other candidates come from MinHash LSH banding, which misses a pair of similarity s with
    probability (1 - s ** hashes_per_band) ** bands: with the defaults, 1 in 1,800 at 0.8.
    """
    digest = F.unhex(F.sha2(F.col("items").cast("string"), 256))
    staged_df = stage(sets_df.select("id", "items", digest.alias("digest"))).filter(
        F.array_size("items") > 0
    )
    distinct_df = stage(
        staged_df.groupBy("digest").agg(
            F.first("items").alias("items"), F.count("*").alias("copies")
        )
    )

    def add_suffix(df: DataFrame, suffix: str, *names: str) -> DataFrame:
        return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})

    signatures_df = stage(
        distinct_df.select(
            "digest",
            _lsh_band_keys(F.col("items"), bands, hashes_per_band).alias("keys"),
        )
    )
    exploded_df = signatures_df.select(
        "digest", "keys", F.posexplode("keys").alias("band_no", "band")
    )
    bands_df = exploded_df.select(
        "digest", "band", F.slice("keys", 1, F.col("band_no")).alias("earlier")
    )
    collisions_df = fan_out_join(
        *(add_suffix(bands_df, suffix, "digest", "earlier") for suffix in "ab"),
        ["band"],
    )
    # Emit each pair only for its first matching band to avoid duplicate candidates.
    is_first = (F.col("digest_a") < F.col("digest_b")) & ~F.arrays_overlap(
        "earlier_a", "earlier_b"
    )
    candidates_df, count = stage_and_measure(
        collisions_df.filter(is_first).select("digest_a", "digest_b"), F.count("*")
    )

    for suffix in "ab":
        items_df = add_suffix(distinct_df.drop("copies"), suffix, "digest", "items")
        candidates_df = salted_join(
            candidates_df, items_df, [f"digest_{suffix}"], left_rows=count
        )
    intersection_size = F.array_size(F.array_intersect("items_a", "items_b"))
    similarity = intersection_size / (
        F.array_size("items_a") + F.array_size("items_b") - intersection_size
    )
    scored_df = candidates_df.select(
        "digest_a", "digest_b", similarity.alias("similarity")
    )
    identical_df = distinct_df.filter(F.col("copies") > 1).select(
        "digest", "digest", F.lit(1.0)
    )
    pairs_df = stage(
        scored_df.filter(F.col("similarity") >= threshold).union(identical_df)
    )

    for suffix in "ab":
        pairs_df = fan_out_join(
            add_suffix(staged_df.drop("items"), suffix, "id", "digest"),
            pairs_df,
            [f"digest_{suffix}"],
        )
    return pairs_df.filter(
        (F.col("digest_a") != F.col("digest_b")) | (F.col("id_a") < F.col("id_b"))
    ).select(
        F.least("id_a", "id_b").alias("id_a"),
        F.greatest("id_a", "id_b").alias("id_b"),
        "similarity",
    )


def find_pairs_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find all string pairs across two single-column DataFrames with an edit ``distance`` of 0 or 1.

    Uses symmetric deletion: such strings are equal after deleting at most one character from each,
    so joining on those variants finds every pair. Inputs are deduplicated first, which bounds the
    strings per variant by the number of possible single-character insertions.
    """

    def with_variants(df: DataFrame) -> DataFrame:
        text = F.col(df.columns[0])
        deletions = F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )
        variant_hashes = F.array_distinct(
            F.transform(deletions, lambda variant: F.xxhash64(variant))
        )
        return df.distinct().withColumn("variant", F.explode(variant_hashes))

    # Force a sort-merge join: Spark's size estimate ignores the exploded variants, so broadcasting is unsafe.
    candidates_df = (
        with_variants(left)
        .join(with_variants(right).hint("shuffle_merge"), "variant")
        .drop("variant")
    )
    scored_df = candidates_df.withColumn(
        "distance", F.levenshtein(left.columns[0], right.columns[0], 1)
    )
    return scored_df.filter(F.col("distance") >= 0).distinct()


def _lsh_band_keys(items: Column, bands: int, hashes_per_band: int) -> Column:
    """Return one LSH key per band from the MinHash signature of ``items``, which must be well-distributed hashes."""
    rng = np.random.default_rng(0)
    multipliers, offsets = rng.integers(
        2**64, size=(2, bands * hashes_per_band, 1), dtype=np.uint64
    )
    multipliers |= np.uint64(1)

    @F.arrow_udf("array<bigint>")
    def band_keys(batch: pa.Array) -> pa.Array:
        keys = []
        for item_set in batch:
            hashes = multipliers * item_set.values.to_numpy().view(np.uint64) + offsets
            keys.append(
                hashes.min(axis=1)
                .reshape(bands, hashes_per_band)
                .sum(axis=1)
                .view(np.int64)
            )
        return pa.array(keys, pa.list_(pa.int64()))

    return band_keys(items)
