"""Enrichment, normalisation and table-reading jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions import timing as tm
from playmetrics.operators import enrich, ingest
from playmetrics.operators.lifecycle import day_of
from playmetrics.sources import tables
from playmetrics.sources.tables import Tables


def enrich_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return enrich.enrich_payments(t.payment_log, t.activity_log).select(
        "game_code", "log_date", "trans_id", "id", "rid", "os", "device", "did", "gross_amt", "net_amt")


def resolve_role_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    charges = ingest.tagged_charge_lines(t.raw_lines).select(
        "game_code", ingest.f(8).alias("trans_id"), ingest.f(5).alias("rid"))
    return enrich.resolve_accounts(charges, t.activity_log).select("game_code", "trans_id", "rid", "account")


def attach_channel(spark: SparkSession, root: str) -> DataFrame:
    """The acquisition channel of every login, through the account bridge and the referral records."""
    t = Tables(spark, root)
    logins = t.activity_log.where("action = 'login'")
    return enrich.attach_channel(logins, t.account_bridge, t.referrals).select(
        "game_code", "log_date", "id", "sid", "acquisition_channel")


def attach_level_attribute(spark: SparkSession, root: str, report_date: str = "2026-03-15",
                           timing: str = "a7") -> DataFrame:
    start = tm.window_start_literal(report_date, timing)
    return enrich.latest_attribute(Tables(spark, root).activity_log, "level", start, report_date)


def enrich_role_list(spark: SparkSession, root: str, start: str = "2026-03-01", end: str = "2026-03-31") -> DataFrame:
    """Enriches the roles active in a month, standing in for an uploaded list."""
    t = Tables(spark, root)
    roles = (t.activity_log.where(F.col("rid").isNotNull()
                                  & day_of("log_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
             .select("game_code", "rid"))
    return enrich.enrich_role_list(roles, t.payment_log, t.activity_log)


def normalize_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return enrich.normalize_dimensions(Tables(spark, root).activity_log)


def classify_brands(spark: SparkSession, root: str) -> DataFrame:
    return enrich.classify_brands(Tables(spark, root).activity_log)


def read_day_window(spark: SparkSession, root: str, report_date: str = "2026-02-15", timing: str = "a7",
                    table: str = "activity_log") -> DataFrame:
    df = tables.read_table(spark, root, table)
    return tables.read_window(df, report_date, timing).select(
        "game_code", "log_date", "ds", "id", "sid", "action", "os")


def read_catalog_partition(spark: SparkSession, root: str, table: str = "payment_log",
                           day: str = "2026-03-02") -> DataFrame:
    """Registers the table in the session catalog, then reads one ``ds`` partition through it."""
    tables.read_table(spark, root, table).createOrReplaceTempView(table)
    return tables.read_catalog(spark, table, day, {"game_code": "game_code", "id": "user_id",
                                                    "trans_id": "transaction_id", "log_date": "event_time",
                                                    "net_amt": "amount"})
