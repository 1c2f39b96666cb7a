"""Top-k selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so even the largest group shuffles no
    more than `k` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def first_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, partition_by, order_by, 1, "_place").drop("_place")


def collect_list_by_rank(value: Column | str, rank_col: str = "rank") -> Column:
    """Collect a small group, such as `top_k` output, into an array in rank order, keeping nulls."""
    value = F.col(value) if isinstance(value, str) else value
    ranked = F.sort_array(F.collect_list(F.struct(rank_col, value.alias("value"))))
    return ranked["value"]


def rank_distinct_counts(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Return each distinct value of `count_col` with its rank, highest first; ties share a rank.

    Only the distinct values are sorted globally. Counts that sum to N have fewer than
    sqrt(2N) + 1 distinct values, regardless of the number of rows.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_higher = F.coalesce(F.sum("n_rows").over(preceding_window), F.lit(0))
    histogram = df.groupBy(count_col).agg(F.count("*").alias("n_rows"))
    return histogram.select(count_col, (n_higher + 1).cast("int").alias(rank_col))
