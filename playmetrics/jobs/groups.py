"""KPI jobs by merged server, channel, payment channel and OS."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.functions.lookups import remap_servers as _remap
from playmetrics.jobs import SPAN
from playmetrics.operators import groups
from playmetrics.sources.tables import Tables

REPORT_KEYS = ["game_code", "report_date", "timing"]


def server_concurrency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.server_concurrency(t.ccu_log, t.server_merges)


def active_users_by_server(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return groups.active_users_by_server(t.activity_log, t.server_merges, span).select(
        *REPORT_KEYS, "sid", "active")


def registrations_by_channel(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return groups.registrations_by_channel(t.activity_log, t.account_history, span).select(
        *REPORT_KEYS, "channel", "registered")


def user_retention_by_server(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return groups.user_retention_by_server(t.activity_log, t.server_merges, span).select(
        *REPORT_KEYS, "sid", "cohort", "retained", "rate")


def new_user_retention_by_channel(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return groups.new_user_retention_by_channel(t.activity_log, t.account_history, span).select(
        *REPORT_KEYS, "channel", "cohort", "retained", "rate")


def new_user_revenue_by_channel(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return groups.new_user_revenue_by_channel(t.activity_log, t.account_history, t.payment_log, span).select(
        *REPORT_KEYS, "channel", "payers", "net", "gross")


def revenue_by_pay_channel(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    return groups.revenue_by_pay_channel(Tables(spark, root).payment_log, span).select(
        *REPORT_KEYS, "pay_channel", "payers", "net", "gross")


def first_charge_revenue_by_server(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return groups.first_charge_revenue_by_server(t.payment_log, t.account_history, t.server_merges, span).select(
        *REPORT_KEYS, "sid", "payers", "net", "gross")


def payer_retention_by_server(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return groups.payer_retention_by_server(t.payment_log, t.account_history, t.server_merges, span).select(
        *REPORT_KEYS, "sid", "cohort", "retained", "rate")


def os_active_users(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    return groups.os_active_users(Tables(spark, root).activity_log, span)


def packed_server_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return groups.packed_server_kpis(t.activity_log, t.server_merges)


def remap_servers(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (game, server) of the activity log with the server it was merged into (one hop)."""
    t = Tables(spark, root)
    pairs = t.activity_log.select("game_code", "sid").distinct()
    return _remap(pairs, t.server_merges, "sid", "server")
