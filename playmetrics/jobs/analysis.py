"""Analysis jobs: revenue shares, lapsed users, overlaps, breakdowns, scorecards and retention curves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.jobs import SPAN
from playmetrics.operators import analysis as an
from playmetrics.sources.tables import Tables


def revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return an.revenue_share(Tables(spark, root).payment_log)


def lapsed_users(spark: SparkSession, root: str, cutoff: str = "2026-03-31") -> DataFrame:
    t = Tables(spark, root)
    return an.lapsed_users(t.activity_log, t.payment_log, t.account_history, cutoff)


def platform_overlap(spark: SparkSession, root: str) -> DataFrame:
    return an.platform_overlap(Tables(spark, root).payment_log)


def user_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return an.user_daily_revenue(t.payment_log, t.activity_log, t.account_history)


def monthly_revenue_by_pay_channel(spark: SparkSession, root: str) -> DataFrame:
    return an.monthly_revenue_by_pay_channel(Tables(spark, root).payment_log)


def daily_users_devices_by_os(spark: SparkSession, root: str) -> DataFrame:
    return an.daily_users_devices_by_os(Tables(spark, root).activity_log)


def user_device_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return an.user_device_revenue(t.activity_log, t.payment_log)


def daily_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return an.daily_scorecard(t.activity_log, t.payment_log, t.ccu_log, t.account_history)


def retention_curve(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return an.retention_curve(t.activity_log, t.account_history, span)
