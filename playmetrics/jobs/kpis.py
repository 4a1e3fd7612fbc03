"""Game KPI jobs over the activity, payment, concurrency and history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.jobs import SPAN
from playmetrics.operators import kpis
from playmetrics.sources.tables import Tables


def active_users_window(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.active_users(t.activity_log, span)


def registrations_window(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.registrations_window(t.activity_log, t.account_history, span)


def revenue_window(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.revenue_window(t.payment_log, span)


def new_user_revenue(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.new_user_revenue(t.activity_log, t.account_history, t.payment_log, span)


def first_charge_revenue(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.first_charge_revenue(t.payment_log, t.account_history, span)


def playing_time(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    return kpis.playing_time(Tables(spark, root).activity_log, span)


def game_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return kpis.game_concurrency(Tables(spark, root).ccu_log)


def user_retention(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    return kpis.user_retention(Tables(spark, root).activity_log, span)


def new_user_retention(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.new_user_retention(t.activity_log, t.account_history, span)


def payer_retention(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.payer_retention(t.payment_log, t.account_history, span)


def cohort_matrix(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return kpis.cohort_matrix(t.activity_log, t.account_history)


def total_users(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.total_users(t.activity_log, t.account_history, span)


def lifetime_revenue(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return kpis.lifetime_revenue(t.activity_log, t.account_history, t.payment_log, span)
