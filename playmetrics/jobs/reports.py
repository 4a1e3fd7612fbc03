"""Report jobs: the daily KPI report, a per-dimension report, the marketing report and KPI publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions import dims
from playmetrics.jobs import SPAN
from playmetrics.operators import profiles
from playmetrics.plans import reports
from playmetrics.session import scratch_path
from playmetrics.sources import sinks
from playmetrics.sources.tables import Tables


def daily_kpi_report(spark: SparkSession, root: str, game: str = "lotusgate", day: str = "2026-03-29",
                     closed_only: bool = False, known_path: str | None = None) -> DataFrame:
    """The daily report of one game and day. ``known_path`` names a stored known-accounts table (first_seen,
    first_paid per account), which spares the scan of all history."""
    t = Tables(spark, root)
    known = spark.read.parquet(known_path) if known_path else None
    return reports.daily_kpi_report(t.activity_log, t.payment_log, t.ccu_log, t.account_history, game, day,
                                    closed_only=closed_only, known=known)


def group_kpi_report(spark: SparkSession, root: str, game: str = "lotusgate", day: str = "2026-03-29",
                     timing: str = "a7", by: str = "server", attrs: DataFrame | None = None) -> DataFrame:
    """The report of one game, day and timing by server, os, channel, package or, with the accounts' labels by day in
    ``attrs``, by attribute (``account_countries`` gives such labels)."""
    t = Tables(spark, root)
    return reports.group_kpi_report(t.activity_log, t.payment_log, t.ccu_log, t.account_history, t.server_merges,
                                    game, day, timing, by, attrs)


def marketing_kpi_report(spark: SparkSession, root: str, game: str = "lotusgate", day: str = "2026-03-29") -> DataFrame:
    t = Tables(spark, root)
    return reports.marketing_kpi_report(t.activity_log, t.account_history, t.install_events, t.media_lookup,
                                        t.payment_log, game, day, span_start="2026-01-01")


def replace_kpis(spark: SparkSession, root: str, game: str = "lotusgate", day: str = "2026-03-29",
                 store: str | None = None) -> DataFrame:
    """Publishes the daily report of a game and day to a KPI store and returns the store's rows for that scope.

    The scope is every KPI id the report can produce for the game and day, so ids that vanished in this run are
    removed too. Without ``store`` a new store under the shared checkpoint folder is used.
    """
    store = store or scratch_path(spark, "kpi-store")
    run = daily_kpi_report(spark, root, game, day).where(F.col("kpi_id").isNotNull())
    out = sinks.replace_kpis(spark, run.drop("created"), store, reports.report_scope(spark, game, day))
    return out.where((F.col("game_code") == game) & (F.col("report_date") == F.lit(day).cast("date")))


def account_countries(spark: SparkSession, root: str) -> DataFrame:
    """Each account's latest country by game and day."""
    return profiles.daily_labels(Tables(spark, root).activity_log, dims.country(F.col("channel")))


def country_kpi_report(spark: SparkSession, root: str, span=SPAN, timings=("a1", "a7", "ac30"),
                       countries: DataFrame | None = None) -> DataFrame:
    """Every game's KPIs per country and day. ``countries`` is the stored attribute table, if there is one."""
    t = Tables(spark, root)
    daily = account_countries(spark, root) if countries is None else countries
    return reports.labelled_report(t.activity_log, t.payment_log, t.account_history, daily, list(timings), span).select(
        "game_code", "report_date", F.col("label").alias("country"), "kpi_id", "value")


def device_kpi_report(spark: SparkSession, root: str, span=SPAN, timings=("a1", "a7", "a30", "ac7", "ac30")) -> DataFrame:
    """Every game's KPIs counted by device instead of account, for every day."""
    t = Tables(spark, root)
    return reports.device_report(t.activity_log, t.payment_log, t.account_history, list(timings), span)
