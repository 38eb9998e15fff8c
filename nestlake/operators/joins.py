"""Skew-resistant equi-joins that salt hot keys to spread them across tasks.

One pre-aggregated pass finds every hot key. Its left rows are assigned to shards by a deterministic
hash, so task retries are safe, and its right rows are replicated to every shard. The result matches
that of a plain join, which is used when no key is hot.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestlake.operators.columns import quote_identifier
from nestlake.operators.partitioning import task_count
from nestlake.workspace import stage_and_measure, stage_bucketed

# A key is hot if it produces more output rows than this.
ROWS_PER_SHARD = 50_000

# Minimum target shard size, as a fraction of all hot rows. A key below it fits in a single shard,
# and at most a million keys can exceed it, which bounds the broadcast table of shard counts.
_MIN_KEY_FRACTION = 1e-6

# Shards are hash-partitioned across tasks, and a few per task are enough to balance the load.
_SHARDS_PER_TASK = 4

# Maximum Bloom filter size in 64-bit words; only non-zero words are stored.
_FILTER_WORDS = 1 << 23
_BITS_PER_KEY = 4


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    spread_by: Sequence[str] | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
    counted_in: str | None = None,
    left_rows: float = math.inf,
) -> DataFrame:
    """Join ``left``, which may have hot keys, to ``right``, which has few rows per key.

    The salt is a hash of the ``spread_by`` columns (default: all). The join keys of ``left`` are scanned
    twice, so they should be cheap to compute. If ``counted_in`` names a column of ``right`` that holds
    each key's left row count, ``right`` is scanned twice instead. Skew detection is skipped if
    ``left_rows``, an upper bound on the left row count, is too small for any key to be hot.
    """
    if left_rows <= rows_per_shard:
        return left.join(right, list(keys), how)
    if counted_in:
        key_counts = _count_rows_per_key(
            right.filter(F.col(counted_in) > rows_per_shard), keys, F.col(counted_in)
        )
    else:
        key_counts = _count_rows_per_key(left, keys)
    plan = _SaltingPlan(keys, key_counts, rows_per_shard)
    return plan.join(plan.dealt(left, spread_by), plan.copied(right), how)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    weight: Column | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
    left_source: DataFrame | None = None,
) -> DataFrame:
    """Run an inner join whose output is far larger than its inputs, both of which are scanned twice.

    Keys are sized by their output row count, with each left row counted ``weight`` times. Both sides are
    repartitioned for full parallelism, since Spark would otherwise coalesce small inputs into a few tasks.

    If ``left`` aggregates a materialized ``left_source``, that is counted instead, so ``left`` is computed only once.
    """
    key_counts = _count_rows_per_key(
        left if left_source is None else left_source, keys, weight
    ).union(_count_rows_per_key(right, keys))
    plan = _SaltingPlan(
        keys,
        key_counts.groupBy("key").agg(F.product("rows").alias("rows")),
        rows_per_shard,
    )
    num_partitions = task_count(left.sparkSession)
    return plan.join(
        *(
            side.repartition(num_partitions, *plan.keys)
            for side in (plan.dealt(left), plan.copied(right))
        )
    )


@contextmanager
def reusable_bucketed_join(
    left: DataFrame, keys: Sequence[str], rows_per_shard: int = ROWS_PER_SHARD
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``left`` to a DataFrame with one row per key, for reuse within the block.

    ``left`` is shuffled once into a bucketed table, so each join shuffles only the right side.
    """
    plan = _SaltingPlan(keys, _count_rows_per_key(left, keys), rows_per_shard)
    with stage_bucketed(
        plan.dealt(left), plan.keys, task_count(left.sparkSession)
    ) as bucketed_left:
        yield lambda right: plan.join(
            bucketed_left, plan.copied(right).hint("shuffle_hash")
        )


def bloom_semi_join(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in ``lookup_df``, plus some false positives, without shuffling ``df``.

    Use this to pre-filter wide rows before a join. The keys are broadcast as a fixed-size Bloom filter in
    which each key sets a few bits of one word. With 50 million keys, the false positive rate is under 2%.
    """
    return _bloom_filter_join(df, key, lookup_df, "inner")


def bloom_anti_join(df: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out, without shuffling ``df``."""
    return _bloom_filter_join(df, key, lookup_df, "left_anti")


def _bloom_filter_join(
    df: DataFrame, key: str, lookup_df: DataFrame, how: str
) -> DataFrame:
    hash_cols = {"_hash": F.xxhash64(key)}
    one = F.lit(1).cast("bigint")
    word_index = F.shiftright("_hash", 6 * _BITS_PER_KEY).bitwiseAND(_FILTER_WORDS - 1)
    bit_positions = (
        F.shiftright("_hash", 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = (
        lookup_df.withColumns(hash_cols)
        .groupBy(word_index.alias("_word"))
        .agg(F.bitwise_not(F.bit_or(bitmask)).alias("_unset"))
    )
    all_bits_set = (word_index == F.col("_word")) & (
        F.col("_unset").bitwiseAND(bitmask) == 0
    )
    return (
        df.withColumns(hash_cols)
        .join(F.broadcast(bloom_filter), all_bits_set, how)
        .drop("_hash", "_word", "_unset")
    )


class _SaltingPlan:
    """Shard counts for the hot keys of a join. ``keys`` holds the join keys, plus the salt column if needed."""

    def __init__(self, keys: Sequence[str], key_counts: DataFrame, rows_per_shard: int):
        self._key = F.xxhash64(*keys)
        self._counts = None
        self.keys = list(keys)
        hot_keys, hot_row_count = stage_and_measure(
            key_counts.filter(F.col("rows") > rows_per_shard), F.sum("rows")
        )
        if hot_row_count:
            required_shards = F.ceil(
                F.col("rows") / max(rows_per_shard, hot_row_count * _MIN_KEY_FRACTION)
            )
            num_shards = F.least(
                required_shards,
                F.lit(_SHARDS_PER_TASK * task_count(key_counts.sparkSession)),
            ).cast("int")
            self._counts = hot_keys.filter(required_shards > 1).select(
                F.col("key").alias("_hot_key"), num_shards.alias("_shards")
            )
            self.keys.append("_shard")

    def dealt(self, df: DataFrame, spread_by: Sequence[str] | None = None) -> DataFrame:
        row_hash = F.xxhash64(*map(quote_identifier, spread_by or df.columns))
        return self._with_shard(
            df, lambda num_shards: F.pmod(row_hash, num_shards).cast("int")
        )

    def copied(self, df: DataFrame) -> DataFrame:
        return self._with_shard(
            df, lambda num_shards: F.explode(F.sequence(F.lit(0), num_shards - 1))
        )

    def join(
        self, salted_left: DataFrame, replicated_right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return salted_left.join(replicated_right, self.keys, how).drop("_shard")

    def _with_shard(
        self, df: DataFrame, shard_fn: Callable[[Column], Column]
    ) -> DataFrame:
        if self._counts is None:
            return df
        with_shard_counts = df.join(
            F.broadcast(self._counts), self._key == F.col("_hot_key"), "left"
        )
        return with_shard_counts.withColumn(
            "_shard", shard_fn(F.coalesce("_shards", F.lit(1)))
        ).drop("_hot_key", "_shards")


def _count_rows_per_key(
    df: DataFrame, keys: Sequence[str], weight: Column | None = None
) -> DataFrame:
    row_count = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(F.xxhash64(*keys).alias("key")).agg(row_count.alias("rows"))
