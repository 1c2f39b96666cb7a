"""Helpers for sizing partitions and distributing rows across them."""

import math

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

MAX_COPIES_IN_PLACE = 32
MAX_COPIES_PER_ROW = 10_000
ROWS_PER_TASK = 500_000


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_large(n_rows: float) -> bool:
    """Return whether `n_rows` exceeds twice the target number of rows per task."""
    return n_rows > 2 * ROWS_PER_TASK


def partition_count_for_rows(spark: SparkSession, n_rows: float) -> int:
    """Return the shuffle partition count, raised if partitions would exceed `ROWS_PER_TASK` rows."""
    return max(shuffle_partition_count(spark), math.ceil(n_rows / ROWS_PER_TASK))


def hash_block_id(key: Column | str, n_blocks: Column | int, seed: str = "") -> Column:
    """Hash a key to a zero-based block id. Different seeds give independent assignments."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n_blocks)).cast("int")


def explode_block_ids(n_blocks: Column | int) -> Column:
    """Generate one row per block id, from 0 to `n_blocks - 1`."""
    return F.explode(F.sequence(F.lit(0), (F.lit(n_blocks) - 1).cast("int")))


def repartition_for_replication(df: DataFrame, n_copies: int) -> DataFrame:
    """Repartition before a large fan-out, since a small input occupies only a few partitions."""
    if n_copies <= MAX_COPIES_IN_PLACE:
        return df
    return df.repartition(shuffle_partition_count(df.sparkSession))


def deal_out(
    df: DataFrame, group_index: Column, *keys: str, n_rows: float = 0
) -> GroupedData:
    """Group by `keys` for a Python UDF, assigning groups to partitions round-robin by `group_index`.

    Intended for a few expensive groups. Hash partitioning would distribute them unevenly, and
    adaptive query execution would coalesce the partitions because their input is small. If `n_rows`
    is given, the partition count scales with it.
    """
    n_partitions = partition_count_for_rows(df.sparkSession, n_rows)
    assigned = df.withColumn(
        "task", F.pmod(group_index, F.lit(n_partitions)).cast("int")
    )
    return assigned.repartitionById(n_partitions, "task").groupBy("task", *keys)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times (must be positive), splitting large counts across tasks."""
    columns = [name for name in df.columns if name != count_col]
    chunk_starts = F.sequence(F.lit(0), F.col(count_col) - 1, F.lit(MAX_COPIES_PER_ROW))
    chunk_size = F.least(F.col(count_col) - F.col("_start"), F.lit(MAX_COPIES_PER_ROW))
    return (
        df.withColumn("_start", F.explode(chunk_starts))
        .repartition(shuffle_partition_count(df.sparkSession), *columns, "_start")
        .withColumn("_copy", explode_block_ids(chunk_size))
        .select(*columns)
    )
