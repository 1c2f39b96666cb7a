"""Mergeable sum aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_by(rows: DataFrame, *key: str) -> DataFrame:
    """Group by `key` and sum all other columns. Also merges a union of partial totals."""
    sum_exprs = [F.sum(name).alias(name) for name in rows.columns if name not in key]
    return rows.groupBy(*key).agg(*sum_exprs)
