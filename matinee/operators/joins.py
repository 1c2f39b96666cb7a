"""Skew-aware joins and aggregations that salt hot keys and keep partition sizes bounded."""

import math
from collections import defaultdict
from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from matinee.operators.partitioning import (
    explode_block_ids,
    is_large,
    shuffle_partition_count,
    partition_count_for_rows,
)
from matinee.storage.scratch import materialize

HOT_KEY_ROWS = 20_000
HOT_KEYS_PER_TASK = 4
SALT_BUCKETS_PER_TASK = 16
PROBE_FRACTION = 0.002
PROBE_CACHE_SIZE = 64
STREAM_SALT_BUCKETS = 16

_probe_cache: dict[tuple[int, ...], list[Row]] = {}


class Spread:
    """A plan for shuffling by key that scales the partition count with the data and salts hot keys.

    The plan is based on a sample of `df` and can be reused for any DataFrame derived from it.
    Sampling never affects results. Small tables keep Spark's default partitioning.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.keys = list(keys)
        self.n_rows = 0
        self.n_pieces = None
        if not df.isStreaming and not _has_small_input(df):
            self.n_rows, self.n_pieces = _estimate_skew(df, self.keys)
        self.salt = [] if self.n_pieces is None else ["_salt"]

    def with_room_for(self, n_rows: float) -> "Spread":
        """Return a copy of this plan sized for `n_rows` additional rows with no hot keys."""
        resized = copy(self)
        resized.n_rows += n_rows
        return resized

    def deal(self, df: DataFrame) -> DataFrame:
        """Partition by the keys and `salt`. Grouping by a superset of them needs no extra shuffle."""
        if self.salt:
            df = df.withColumn("_salt", _salt(df, self.n_pieces))
        return self.gather(df, *self.salt)

    def gather(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Partition by the keys and `extra_cols` without adding salt. Assumes few rows per key."""
        if not is_large(self.n_rows):
            return df
        return df.repartition(
            partition_count_for_rows(df.sparkSession, self.n_rows),
            *self.keys,
            *extra_cols,
        )

    def totals(
        self, partitioned_df: DataFrame, *extra_cols: str, **sums: Column
    ) -> DataFrame:
        """Compute named sums or counts over the output of `deal`, by the keys and `extra_cols`."""
        agg_exprs = (expr.alias(name) for name, expr in sums.items())
        totals = partitioned_df.groupBy(*self.keys, *extra_cols, *self.salt).agg(
            *agg_exprs
        )
        if not self.salt:
            return totals
        merge_exprs = (F.sum(name).alias(name) for name in sums)
        return (
            self.gather(totals, *extra_cols)
            .groupBy(*self.keys, *extra_cols)
            .agg(*merge_exprs)
        )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Return the same result as `df.join(lookup, on, how)`, handling skewed join keys in `df`.

    If Spark can broadcast `lookup` under the session's threshold, or the total input of `df` is
    below it, this is a plain join. Otherwise the hot keys, including null, are salted: their rows
    are split across partitions and their `lookup` rows are replicated to each. Adaptive query
    execution cannot be relied on here, because it skips skew handling when either side comes
    directly from an aggregate or the next step needs the join's partitioning. A stream's hot keys
    cannot be known in advance, so all its keys are salted. `Spread` adds partitions for large inputs.

    If `df` is itself a join, pass the source table of its join keys as `keys_from`. Hot keys are
    then detected on that table, which avoids recomputing the upstream join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the copies of unmatched lookup rows."
        )
    keys = [on] if isinstance(on, str) else list(on)
    if _is_broadcastable(lookup):
        return df.join(lookup, keys, how)
    if df.isStreaming:
        n_buckets = F.lit(STREAM_SALT_BUCKETS)
        salted = df.withColumn("_salt", _salt(df, n_buckets))
        replicated_lookup = lookup.withColumn("_salt", explode_block_ids(n_buckets))
        return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
    if _has_small_input(df):
        return df.join(lookup, keys, how)
    if _has_small_input(lookup):
        # Spark estimates a join's size as the product of its sides; materialize to get the actual size.
        lookup = materialize(lookup)
        if _is_broadcastable(lookup):
            return df.join(lookup, keys, how)
    shuffle_plan = Spread(df if keys_from is None else keys_from, *keys)
    if shuffle_plan.salt:
        lookup = lookup.withColumn("_salt", explode_block_ids(shuffle_plan.n_pieces))
    # Spark pushes a semi or anti join below a shuffle of its left side, so repartition both sides.
    replicated_lookup = shuffle_plan.gather(lookup, *shuffle_plan.salt)
    return (
        shuffle_plan.deal(df)
        .join(replicated_lookup, [*keys, *shuffle_plan.salt], how)
        .drop(*shuffle_plan.salt)
    )


def _salt(df: DataFrame, n_buckets: Column) -> Column:
    # The partition id separates exact duplicates too, and unlike rand() it is stable across retries.
    return F.pmod(F.xxhash64(*df.columns, F.spark_partition_id()), n_buckets).cast(
        "int"
    )


def _estimate_skew(df: DataFrame, keys: list[str]) -> tuple[float, Column | None]:
    """Return the estimated row count and each key's salt bucket count (None if no key is hot).

    A hot key fills at least a quarter of an average partition, so there are at most four per
    partition. Counts are estimated from a sample, which affects the partitioning but not the result.
    """
    typed_keys = (
        f"CAST({key} AS {df.schema[key].dataType.simpleString()})" for key in keys
    )
    hash_expr = f"xxhash64({', '.join(typed_keys)})"
    sample = df.selectExpr(f"{hash_expr} AS key").sample(
        fraction=PROBE_FRACTION, seed=0
    )
    n_keys = HOT_KEYS_PER_TASK * shuffle_partition_count(df.sparkSession)
    key_counts = dict(_largest_keys(sample, n_keys))
    n_partitions = partition_count_for_rows(df.sparkSession, key_counts.get(None, 0))
    if len(key_counts) > n_keys:
        key_counts = dict(_largest_keys(sample, HOT_KEYS_PER_TASK * n_partitions))
    total_rows = key_counts.pop(None, 0)
    rows_per_partition = total_rows / n_partitions

    keys_by_bucket_count = defaultdict(list)
    for key, count in key_counts.items():
        if count * HOT_KEYS_PER_TASK >= rows_per_partition:
            n_buckets = 2 ** math.ceil(
                math.log2(SALT_BUCKETS_PER_TASK * count / rows_per_partition)
            )
            keys_by_bucket_count[n_buckets].append(f"{key}L")
    cases = " ".join(
        f"WHEN {hash_expr} IN ({', '.join(hot_keys)}) THEN {n}"
        for n, hot_keys in keys_by_bucket_count.items()
    )
    return total_rows, (
        F.expr(f"CASE {cases} ELSE 1 END") if keys_by_bucket_count else None
    )


def _largest_keys(sample: DataFrame, n_keys: int) -> list[Row]:
    """Return estimated row counts for the most frequent keys, with the total under a null key.

    Results are cached per table and key, and recomputed when the table's size changes.
    """
    cache_key = _optimized_plan(sample).semanticHash(), _input_size(sample), n_keys
    top_keys = _probe_cache.get(cache_key)
    if top_keys is None:
        if len(_probe_cache) >= PROBE_CACHE_SIZE:
            _probe_cache.clear()
        key_counts = sample.rollup("key").agg(
            (F.count("*") / PROBE_FRACTION).alias("n_rows")
        )
        frequent_keys = key_counts.filter(F.col("n_rows") >= HOT_KEY_ROWS).orderBy(
            F.desc("n_rows")
        )
        top_keys = _probe_cache[cache_key] = frequent_keys.take(n_keys + 1)
    return top_keys


def _is_broadcastable(df: DataFrame) -> bool:
    return _size(_optimized_plan(df)) <= _broadcast_threshold(df)


def _has_small_input(df: DataFrame) -> bool:
    return _input_size(df) <= _broadcast_threshold(df)


def _input_size(df: DataFrame) -> int:
    scans = _optimized_plan(df).collectLeaves()
    return sum(_size(scans.apply(i)) for i in range(scans.size()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _size(plan) -> int:
    """Return the optimiser's size estimate in bytes, as shown by `explain("cost")`."""
    return int(str(plan.stats().sizeInBytes()))
