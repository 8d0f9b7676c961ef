"""Ranking with ties and per-group top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame, partition_cols: Sequence[str], measure: str, out: str = "ranking"
) -> DataFrame:
    """``rank()`` by ``measure`` descending within each partition; ties share a rank, gaps follow.

    NULL measures rank after every value and tie with each other.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(out, F.rank().over(w))


def top_k_with_ties(
    df: DataFrame, partition_cols: Sequence[str], measure: str, k: int, out: str = "ranking"
) -> DataFrame:
    """Rows whose rank is at most ``k``; ties at the cutoff are all kept.

    A filter on ``rank() <= k`` is planned with a partial per-partition group limit before the
    shuffle, so only candidate rows travel to the final window.
    """
    return rank_within(df, partition_cols, measure, out).where(F.col(out) <= k)
