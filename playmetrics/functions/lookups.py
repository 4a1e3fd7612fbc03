"""Joins against lookup tables, broadcast only behind a size check.

The check reads the optimizer's size estimate of the lookup side (file sizes for a Parquet scan, propagated through
filters and projections), so it costs no job. Below the limit the side is broadcast and the fact side is never
shuffled; above it the join is left to Spark's planner (sort-merge, or AQE's runtime choice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is known and under ``limit``."""
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def lookup_join(facts: DataFrame, lookup: DataFrame, on, how: str = "left") -> DataFrame:
    return facts.join(small(lookup), on, how)


def merge_map(merges: DataFrame) -> DataFrame:
    """``(game_code, sid, merge_id)`` with one target per server (copies collapse; a conflicting pair keeps the
    smallest target)."""
    return (merges.where(F.col("id").isNotNull())
            .groupBy("game_code", F.col("id").alias("_sid")).agg(F.min("merge_id").alias("_merge_id")))


def remap_servers(df: DataFrame, merges: DataFrame, col: str = "sid", out: str | None = None) -> DataFrame:
    """Replace each server by the server it was merged into, following one hop only (exact match)."""
    m = merge_map(merges).withColumnRenamed("game_code", "_g")
    j = lookup_join(df, m, (F.col("game_code") == F.col("_g")) & (F.col(col) == F.col("_sid")), "left")
    return j.withColumn(out or col, F.coalesce(F.col("_merge_id"), F.col(col))).drop("_g", "_sid", "_merge_id")
