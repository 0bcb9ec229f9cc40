"""Approximate summaries: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, group: str, value: str, k: int = 20) -> DataFrame:
    """Most frequent values per group with their mention counts.

    Counting is a hash aggregate combined map-side, so its shuffle carries one row per distinct
    value and partition rather than one per mention; the counts it returns are exact, which
    meets any error bound a sketch would. The top ``k`` per group use a window whose rank limit
    Spark applies before the shuffle.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("est_mentions"))
    w = Window.partitionBy(group).orderBy(F.desc("est_mentions"), F.asc(value))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(group, F.col("rank").cast("int"), value, "est_mentions")


def approx_distinct_per_key(df: DataFrame, key: str, value: str, count_col: str,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of ``value`` per ``key`` (relative error about ``rsd``)."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias(count_col))


def length_quantiles(df: DataFrame, key: str, length: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and maximum and approximate p50/p90/p99 of ``length`` per ``key``.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    ``1/accuracy`` of the group size), so no group is ever sorted in one task.
    """
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), q.alias("q"),
                              F.max(length).alias("max_len"))
    return out.select(key, "n", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"),
                      F.col("max_len").cast("int").alias("max_len"))
