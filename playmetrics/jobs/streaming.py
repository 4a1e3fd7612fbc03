"""Streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playmetrics import schemas
from playmetrics.session import scratch_path
from playmetrics.sources.tables import table_path
from playmetrics.streaming import refresh


def _streamed(spark: SparkSession, root: str, name: str) -> str:
    """The table's path as a pattern that matches only itself: Spark streams a single file only by a pattern."""
    path = table_path(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"table {name!r} not found under {root!r}")
    return f"{path[:-1]}[{path[-1]}]"


def intraday_refresh_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Streams the activity and payment files under ``root`` through the intraday refresh and returns the
    refreshed cumulative hourly users. State, output and checkpoint live in ``work`` (a new folder under the
    shared checkpoint folder by default)."""
    work = work or scratch_path(spark, "intraday")
    refresh.refresh_intraday(spark, _streamed(spark, root, "activity_log"), _streamed(spark, root, "payment_log"),
                             schemas.ACTIVITY, schemas.PAYMENT, os.path.join(work, "state"), os.path.join(work, "out"),
                             os.path.join(work, "checkpoint"))
    return refresh.read_result(spark, os.path.join(work, "out"))
