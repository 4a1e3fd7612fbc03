"""Jobs that parse the landed raw feeds into canonical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmetrics.operators import ingest
from playmetrics.sources.tables import Tables


def ingest_tagged_activity(spark: SparkSession, root: str) -> DataFrame:
    return ingest.tagged_activity(Tables(spark, root).raw_lines)


def ingest_tagged_charges(spark: SparkSession, root: str) -> DataFrame:
    return ingest.tagged_charges(Tables(spark, root).raw_lines).drop("role_name")


def conform_tagged_payments(spark: SparkSession, root: str) -> DataFrame:
    return ingest.conform(ingest.tagged_charges(Tables(spark, root).raw_lines), ingest.PAYMENT_NO_DS)


def price_charges_from_catalog(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    lines = ingest.tagged_charge_lines(t.raw_lines)
    charges = lines.select("game_code", ingest.f(8).alias("trans_id"), ingest.f(10).alias("item_id"),
                           (ingest.f(9).try_cast("decimal(38,10)") * 100).cast("double").alias("logged_gross"))
    return ingest.price_from_catalog(charges, t.item_prices).select(
        "game_code", "trans_id", "item_id", "price_gross", "logged_gross")


def sessions_to_activity(spark: SparkSession, root: str) -> DataFrame:
    return ingest.sessions_to_activity(ingest.tagged_sessions(Tables(spark, root).raw_lines))


def ingest_prefixed_logs(spark: SparkSession, root: str) -> DataFrame:
    return ingest.prefixed_records(Tables(spark, root).raw_lines)


def ingest_sdk_logins(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.sdk_activity(t.raw_lines, t.game_lookup)


def ingest_sdk_charges(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.sdk_payments(t.raw_lines, t.game_lookup)


def ingest_gateway_payments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.gateway_payments(t.raw_lines, t.app_lookup)


def archive_gateway_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.archive_gateway(t.raw_lines, t.app_lookup)


def ingest_ccu_documents(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ccu_documents(Tables(spark, root).ccu_docs)


def ingest_packed_ccu(spark: SparkSession, root: str) -> DataFrame:
    return ingest.packed_ccu(Tables(spark, root).raw_lines)


def tagged_drop_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.tagged_drop_report(Tables(spark, root).raw_lines)
