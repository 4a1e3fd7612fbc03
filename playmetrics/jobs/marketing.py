"""Marketing attribution jobs over install events, media lookups, accounts and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.jobs import SPAN
from playmetrics.operators import marketing as mk
from playmetrics.sources.tables import Tables


def normalize_installs(spark: SparkSession, root: str) -> DataFrame:
    return mk.normalize_installs(Tables(spark, root).install_events)


def install_ledger(spark: SparkSession, root: str) -> DataFrame:
    return mk.install_ledger(Tables(spark, root).install_events)


def attribute_users(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return mk.attribute_users(t.activity_log, t.account_history, t.install_events, span)


def map_media_sources(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mk.map_media_sources(t.install_events, t.media_lookup)


def extract_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return mk.extract_campaigns(Tables(spark, root).install_events)


def daily_installs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mk.daily_installs(t.install_events, t.media_lookup)


def campaign_registrations(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return mk.campaign_registrations(t.activity_log, t.account_history, t.install_events, t.media_lookup, span)


def campaign_revenue(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return mk.campaign_revenue(t.activity_log, t.account_history, t.install_events, t.media_lookup,
                               t.payment_log, span)


def campaign_report_by_user(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mk.campaign_report_by_user(t.install_events, t.payment_log)


def install_revenue(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return mk.install_revenue(t.install_events, t.payment_log, t.activity_log, t.account_history, span)


def installs_by_month_and_source(spark: SparkSession, root: str) -> DataFrame:
    return mk.installs_by_month_and_source(Tables(spark, root).install_events)
