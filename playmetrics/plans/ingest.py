"""The daily load: every raw feed to the canonical tables for a day or a date range.

One plan per table covers all games and days of the range (no day loop): activity from the tagged, prefixed and
SDK feeds; payments from the tagged, prefixed, SDK and gateway feeds, enriched from same-day activity before
defaults are filled, then deduplicated by transaction; CCU from the packed and document feeds; installs from the
attribution feeds; the known-accounts table, registrations and first charges. Tables are written partitioned by game
and event day, and each written (game, day) of the range is replaced wholly, even when it has no rows left.

A load continues from what is stored: accounts and payers known from before the range aren't new again, and a
transaction stored on another day isn't stored twice. When an earlier day is loaded late, the accounts whose first day
moves there leave the later day's registrations or first charges.
"""

from __future__ import annotations

import os
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics import schemas
from playmetrics.functions.parse import path_day
from playmetrics.operators import enrich, ingest, marketing
from playmetrics.operators import lifecycle as lc
from playmetrics.sources import sinks
from playmetrics.sources.feeds import path_exists


def _in_range(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.where(lc.day_of("log_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _with_ds(df: DataFrame) -> DataFrame:
    return df.withColumn("ds", lc.day_of("log_date"))


def parse_activity(raw: DataFrame, games: DataFrame) -> DataFrame:
    tagged = ingest.tagged_activity(raw)
    pref = (ingest.prefixed_records(raw).where(F.col("record") == "login")
            .select("game_code", "log_date", "sid", "id", "os", "level", F.lit("login").alias("action")))
    sdk = ingest.sdk_activity(raw, games)
    return tagged.unionByName(pref, allowMissingColumns=True).unionByName(sdk, allowMissingColumns=True)


def price_unpriced(charges: DataFrame, prices: DataFrame) -> DataFrame:
    """Charges logged with an amount of 0 take their item's list price as gross; their net amount stays as logged."""
    gross = F.when(F.col("gross_amt") == 0, F.col("price_gross")).otherwise(F.col("gross_amt"))
    return ingest.price_from_catalog(charges, prices).withColumn("gross_amt", gross).drop("price_gross")


def parse_payments(raw: DataFrame, games: DataFrame, apps: DataFrame, prices: DataFrame | None = None) -> DataFrame:
    tagged = ingest.tagged_charges(raw)
    if prices is not None:
        tagged = price_unpriced(tagged, prices)
    tagged = tagged.drop("item_id").withColumn("pay_channel", F.lit("ingame"))
    pref = (ingest.prefixed_records(raw).where(F.col("record") == "recharge")
            .select("game_code", "log_date", "sid", "id", "os", "level", F.col("amount").alias("gross_amt"),
                    F.col("amount").alias("net_amt"), F.lit("ingame").alias("pay_channel")))
    sdk = ingest.sdk_payments(raw, games)
    gw = ingest.gateway_payments(raw, apps).withColumn("pay_channel", F.lit("gateway"))
    return (tagged.unionByName(pref, allowMissingColumns=True).unionByName(sdk, allowMissingColumns=True)
            .unionByName(gw, allowMissingColumns=True))


def dedup_payments(payments: DataFrame) -> DataFrame:
    """One row per (game, transaction): the earliest delivery; rows without a transaction id are kept as they are."""
    with_tx = payments.where(F.col("trans_id").isNotNull())
    cols = [c for c in payments.columns if c not in ("game_code", "trans_id", "log_date")]
    pick = F.min(F.struct("log_date", *cols)).alias("_p")
    one = with_tx.groupBy("game_code", "trans_id").agg(pick).select("game_code", "trans_id", "_p.*")
    return one.unionByName(payments.where(F.col("trans_id").isNull()))


def parse_ccu(raw: DataFrame, docs: DataFrame) -> DataFrame:
    return ingest.packed_ccu(raw).unionByName(ingest.ccu_documents(docs))


def parse_installs(events: DataFrame, start: str, end: str) -> DataFrame:
    """Installs and app opens of the range in one schema, each once, under the day of their install time."""
    rows = marketing.normalize_installs(events).withColumn("ds", F.to_date("install_time"))
    return rows.where(F.col("ds").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).distinct()


def landed_since(raw: DataFrame, start: str) -> DataFrame:
    """Lines in folders from the day before ``start`` on; earlier folders hold no line of the range."""
    folder = path_day(F.col("path"))
    return raw.where(folder.isNull() | (folder >= F.date_sub(F.lit(start).cast("date"), 1)))


def build_tables(raw, docs, history, apps, games, start: str, end: str, materialise=lambda df, name: df,
                 stored: dict[str, DataFrame] | None = None, installs: DataFrame | None = None,
                 prices: DataFrame | None = None) -> dict[str, DataFrame]:
    """The canonical tables of the range. ``materialise`` may stage a table so that the tables derived from it
    read it back instead of re-parsing the feeds. ``stored`` holds the payments and known accounts of earlier loads.
    Without ``installs`` there is no install table, and without ``prices`` charges keep their logged amounts.
    """
    stored = stored or {}
    raw = landed_since(raw, start)
    activity = materialise(ingest.conform(_with_ds(_in_range(parse_activity(raw, games), start, end)),
                                          schemas.ACTIVITY), "activity")
    payments = _in_range(parse_payments(raw, games, apps, prices), start, end)
    payments = dedup_payments(enrich.enrich_payments(payments, activity))
    if "payment" in stored:
        other_days = ~F.col("ds").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
        paid = stored["payment"].where(other_days & (F.col("trans_id") != "")).select("game_code", "trans_id")
        payments = payments.join(paid, ["game_code", "trans_id"], "left_anti")
    payment_t = materialise(ingest.conform(_with_ds(payments), schemas.PAYMENT), "payment")
    ccu_t = materialise(ingest.conform(_with_ds(_in_range(parse_ccu(raw, docs), start, end)), schemas.CCU), "ccu")
    known = lc.known_accounts(activity, payment_t, history)
    register = lc.new_accounts(activity, history, (start, end))
    first_charge = lc.first_charges(payment_t, history, (start, end))
    if "known_accounts" in stored:
        before = stored["known_accounts"]
        known = materialise(lc.merge_known(before, known), "known")
        old = lambda day: before.where(F.col(day) < F.lit(start).cast("date")).select("game_code", "id")
        register = register.join(old("first_seen"), ["game_code", "id"], "left_anti")
        first_charge = first_charge.join(old("first_paid"), ["game_code", "id"], "left_anti")
    install = {} if installs is None else {"install": materialise(parse_installs(installs, start, end), "install")}
    return {"activity": activity, "payment": payment_t, "ccu": ccu_t, **install,
            "register": register.withColumn("ds", F.col("reg_date")),
            "first_charge": first_charge.withColumn("ds", F.col("charge_date")),
            "known_accounts": known}  # written last: the two above read the stored one


def daily_ingest(spark: SparkSession, raw, docs, history, apps, games, out_root: str, start: str, end: str,
                 installs: DataFrame | None = None, prices: DataFrame | None = None) -> DataFrame:
    """Parse, enrich, deduplicate and write every canonical table for ``start..end``; returns per-table row counts
    by game and day read back from what was written.

    Activity, payments, CCU and installs are staged once under the shared checkpoint folder, so the derived tables read
    them back and a lost executor never re-parses the raw feeds.
    """
    stored = {name: spark.read.schema(schema).parquet(os.path.join(out_root, name))
              for name, schema in (("payment", schemas.PAYMENT), ("known_accounts", schemas.KNOWN_ACCOUNTS))
              if path_exists(spark, os.path.join(out_root, name))}
    with ExitStack() as stack:
        tables = build_tables(raw, docs, history, apps, games, start, end, stored=stored, installs=installs,
                              prices=prices,
                              materialise=lambda df, name: stack.enter_context(sinks.staged(df, f"ingest-{name}")))
        schema_of = {name: df.schema for name, df in tables.items()}
        for name in ("register", "first_charge"):
            _forget_later(spark, os.path.join(out_root, name), tables[name], end)
        _write_all(spark, tables, out_root, start, end)
    counts = []
    for name in tables:
        if name == "known_accounts":
            continue
        df = spark.read.schema(schema_of[name]).parquet(os.path.join(out_root, name))
        counts.append(df.groupBy("game_code", "ds").agg(F.count(F.lit(1)).alias("rows"))
                      .withColumn("table", F.lit(name)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table", "game_code", "ds", "rows")


def _forget_later(spark: SparkSession, path: str, new: DataFrame, end: str) -> None:
    """Take the accounts of ``new`` out of the stored days after ``end``; only days that hold such accounts change."""
    if not path_exists(spark, path):
        return
    stored = spark.read.schema(new.schema).parquet(path).where(F.col("ds") > F.lit(end).cast("date"))
    with sinks.staged(stored.join(new.select("game_code", "id"), ["game_code", "id"], "left_semi")
                      .select("game_code", "id", "ds"), "moved-accounts") as moved:
        if moved.isEmpty():
            return
        days = moved.select("game_code", "ds").distinct()
        left = stored.join(days, ["game_code", "ds"], "left_semi").join(moved, ["game_code", "id", "ds"], "left_anti")
        sinks.replace_touched(left, path, ["game_code", "ds"], days)


def _write_all(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, start: str, end: str) -> None:
    games_seen = None
    for name in {"activity", "payment", "ccu", "install"} & set(tables):
        g = tables[name].select("game_code").distinct()
        games_seen = g if games_seen is None else games_seen.unionByName(g).distinct()
    scope = games_seen.select("game_code", F.explode(F.sequence(F.lit(start).cast("date"),
                                                                F.lit(end).cast("date"))).alias("ds"))
    for name, df in tables.items():
        path = os.path.join(out_root, name)
        if name == "known_accounts":
            sinks.write_partitions(df, path, ["game_code"])
            continue
        sinks.write_partitions(df, path, ["game_code", "ds"], scope)
