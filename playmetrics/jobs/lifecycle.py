"""Account lifecycle jobs: registrations, first charges, devices and the known-accounts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.jobs import SPAN
from playmetrics.operators import lifecycle as lc
from playmetrics.operators import restatement
from playmetrics.sources.tables import Tables


def new_accounts(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return lc.new_accounts(t.activity_log, t.account_history, span)


def first_charges(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return lc.first_charges(t.payment_log, t.account_history, span)


def new_devices(spark: SparkSession, root: str, span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return lc.new_devices(t.activity_log, t.account_history, span)


def known_accounts_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lc.known_accounts(t.activity_log, t.payment_log, t.account_history)


def bootstrap_known_accounts(spark: SparkSession, root: str, cutoff: str = "2025-12-31") -> DataFrame:
    return lc.bootstrap_known(Tables(spark, root).account_history, cutoff)


def daily_user_levels(spark: SparkSession, root: str) -> DataFrame:
    return lc.daily_user_levels(Tables(spark, root).activity_log)


def declared_role_registrations(spark: SparkSession, root: str) -> DataFrame:
    return lc.declared_role_registrations(Tables(spark, root).activity_log)


def combine_portfolio(spark: SparkSession, root: str, code: str = "portfolio_a",
                      members=("lotusgate", "ironkite"), span=SPAN) -> DataFrame:
    t = Tables(spark, root)
    return lc.combine_portfolio(t.activity_log, t.account_history, code, list(members), span)


def late_data_restatement(spark: SparkSession, root: str) -> DataFrame:
    """The days that late rows changed, with their KPIs as first published and as they are now."""
    t = Tables(spark, root)
    return restatement.changed(restatement.published_and_restated(t.activity_log, t.payment_log, t.account_history))
