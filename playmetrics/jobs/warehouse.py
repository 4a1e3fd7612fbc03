"""Warehouse jobs: the daily load and history repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.jobs import SPAN
from playmetrics.operators import lifecycle as lc
from playmetrics.plans import ingest as plan
from playmetrics.session import scratch_path
from playmetrics.sources.tables import Tables


def daily_ingest(spark: SparkSession, root: str, span=SPAN, out_root: str | None = None) -> DataFrame:
    """Loads every raw feed for the span into canonical tables (a new folder under the shared checkpoint folder
    unless ``out_root`` is given) and returns the written row counts per table, game and day."""
    t = Tables(spark, root)
    out_root = out_root or scratch_path(spark, "warehouse")
    return plan.daily_ingest(spark, t.raw_lines, t.ccu_docs, t.account_history, t.app_lookup, t.game_lookup,
                             out_root, *span, installs=t.install_events, prices=t.item_prices)


def repair_activity_history(spark: SparkSession, root: str) -> DataFrame:
    return lc.drop_exact_repeats(Tables(spark, root).activity_log)
