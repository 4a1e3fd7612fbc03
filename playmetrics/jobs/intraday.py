"""Intraday jobs: cumulative users by hour, hourly totals and packed dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import groups, intraday
from playmetrics.sources.tables import Tables


def cumulative_hourly_users(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return intraday.cumulative_active_and_payers(t.activity_log, t.payment_log)


def cumulative_hourly_users_by_server(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    a = groups.merged_server(t.activity_log.select("game_code", "log_date", "id", "sid"), t.server_merges)
    return intraday.cumulative_users(a, ["sid"]).select("game_code", "day", "sid", "hour", "users")


def packed_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return intraday.pack_hours(intraday.cumulative_active_and_payers(t.activity_log, t.payment_log))


def hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return intraday.hourly_totals(t.activity_log, t.payment_log, t.account_history)


def hourly_first_charge_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return intraday.hourly_first_charge_revenue(t.payment_log, t.account_history)


def hourly_server_report(spark: SparkSession, root: str) -> DataFrame:
    """The day so far on every merged server, hour by hour."""
    t = Tables(spark, root)
    return intraday.server_hours(groups.merged_server(t.activity_log, t.server_merges),
                                 groups.merged_server(t.payment_log, t.server_merges), t.account_history)
