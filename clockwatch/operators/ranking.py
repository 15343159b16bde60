"""Top-k, overall and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows in ``order``, sorted.

    Planned as ``TakeOrderedAndProject``: each task keeps its own n best rows
    and only those reach the final merge, so nothing is fully sorted.
    """
    return df.orderBy(*order).limit(n)


def top_n_per_group(
    df: DataFrame, group: list[str], n: int, order: list[Column], rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered from 1.

    The ``row_number() <= n`` filter is planned with a partial group limit
    before the shuffle, so a task sends at most n rows per group and a hot
    group costs no more than any other.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
