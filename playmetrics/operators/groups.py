"""KPIs by dimension: merged server, channel, payment channel and normalised OS.

These reuse the game-level operators with the group column added to the grouping keys. A null or blank group is
normalised to ``other`` before any join, so such users can be retained like any other. A user can count in
several groups, so groups need not add up to the game total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import dims
from playmetrics.functions.lookups import remap_servers
from playmetrics.operators import kpis
from playmetrics.operators import lifecycle as lc
from playmetrics.operators import windows as win

DIM_TIMINGS = ["a1", "a7", "ac30"]


def merged_server(df: DataFrame, merges: DataFrame) -> DataFrame:
    """Adds the merged server as ``sid`` (one hop), with null or blank servers as ``other``."""
    return remap_servers(df, merges).withColumn("sid", dims.blank_to(F.col("sid")))


def server_concurrency(ccu: DataFrame, merges: DataFrame) -> DataFrame:
    """Mean and peak of the raw CCU samples per game, day and merged server (no per-time summing)."""
    c = merged_server(ccu.where(F.col("ccu").isNotNull()), merges)
    return (c.groupBy("game_code", lc.day_of("log_date").alias("day"), "sid")
            .agg(F.avg("ccu").cast("double").alias("acu"), F.max("ccu").cast("long").alias("pcu")))


def active_users_by_server(activity, merges, span, timings=DIM_TIMINGS) -> DataFrame:
    a = merged_server(activity, merges)
    return kpis.active_users(a, span, timings, groups=["game_code", "sid"], spine=False)


def registrations_by_channel(activity, history, span, timings=DIM_TIMINGS) -> DataFrame:
    """Registrations per channel of the account's rows on its registration day (``other`` if only in history)."""
    reg = lc.registrations(activity, history)
    rows = (activity.where(F.col("id").isNotNull())
            .select("game_code", "id", lc.day_of("log_date").alias("reg_date"),
                    dims.blank_to(F.col("channel")).alias("channel")))
    pairs = reg.join(rows, ["game_code", "id", "reg_date"], "left").select(
        "game_code", "id", "reg_date", F.coalesce("channel", F.lit("other")).alias("channel"))
    return win.distinct_over_windows(pairs, ["game_code", "channel"], "id", "reg_date", timings, span,
                                     value="registered")


def user_retention_by_server(activity, merges, span, lags=kpis.RETENTION_LAGS) -> DataFrame:
    a = merged_server(activity, merges).withColumn("day", lc.day_of("log_date"))
    return win.retention(a, a, ["game_code", "sid"], "id", "day", lags, span)


def new_user_retention_by_channel(activity, history, span, lags=kpis.RETENTION_LAGS) -> DataFrame:
    """The channel at registration must match the channel of the return."""
    reg = lc.registrations(activity, history)
    a = (activity.where(F.col("id").isNotNull())
         .select("game_code", "id", lc.day_of("log_date").alias("day"),
                 dims.blank_to(F.col("channel")).alias("channel")))
    cohort = a.join(reg, ["game_code", "id"], "inner").where(F.col("day") == F.col("reg_date"))
    return win.retention(cohort, a, ["game_code", "channel"], "id", "day", lags, span)


def new_user_revenue_by_channel(activity, history, payments, span, timings=DIM_TIMINGS) -> DataFrame:
    p = payments.withColumn("channel", dims.blank_to(F.col("channel")))
    return kpis.new_user_revenue(activity, history, p, span, timings, groups=["game_code", "channel"],
                                 spine=False)


def revenue_by_pay_channel(payments, span, timings=kpis.ALL_TIMINGS) -> DataFrame:
    p = payments.withColumn("pay_channel", dims.blank_to(F.col("pay_channel")))
    return kpis.revenue_window(p, span, timings, groups=["game_code", "pay_channel"], spine=False)


def first_charge_revenue_by_server(payments, history, merges, span, timings=DIM_TIMINGS) -> DataFrame:
    """First payment judged game-wide; revenue grouped by the payment's merged server."""
    fp = lc.first_paid(payments, history)
    pay = (merged_server(payments.where(F.col("id").isNotNull()), merges)
           .withColumn("day", lc.day_of("log_date")).join(fp, ["game_code", "id"], "inner"))
    out = kpis.revenue_of_selected(pay, "first_paid", ["game_code", "sid"], span, timings, None)
    return out.where(F.col("_rows") > 0).drop("_rows")


def payer_retention_by_server(payments, history, merges, span, lags=kpis.RETENTION_LAGS) -> DataFrame:
    fp = lc.first_paid(payments, history)
    p = merged_server(payments, merges).withColumn("day", lc.day_of("log_date"))
    cohort = p.join(fp, ["game_code", "id"], "inner").where(F.col("day") == F.col("first_paid"))
    return win.retention(cohort, p, ["game_code", "sid"], "id", "day", lags, span)


def os_active_users(activity, span, timings=DIM_TIMINGS) -> DataFrame:
    """Actives per OS keeping one OS per account and window: ios if any row is ios, else android, else blank.

    The accounts whose best OS rank in a window is at least k are a plain distinct count over rows of rank >= k, so
    each row is expanded to the thresholds it reaches and one windowed count gives all three; the count of
    accounts whose best rank is exactly k is the difference of neighbouring thresholds.
    """
    a = (activity.withColumn("_rank", dims.os_rank(dims.os_class(F.col("os"))))
         .select("game_code", "id", lc.day_of("log_date").alias("day"),
                 F.explode(F.sequence(F.lit(0), F.col("_rank"))).alias("k")))
    ge = win.distinct_over_windows(a, ["game_code", "k"], "id", "day", timings, span, value="n")
    keys = ["game_code", "report_date", "timing"]
    wide = ge.groupBy(*keys).agg(*[F.coalesce(F.max(F.when(F.col("k") == k, F.col("n"))), F.lit(0)).alias(f"ge{k}")
                                   for k in (0, 1, 2)])
    out = wide.select(*keys, F.explode(F.array(
        F.struct(F.lit("ios").alias("os"), F.col("ge2").alias("active")),
        F.struct(F.lit("android").alias("os"), (F.col("ge1") - F.col("ge2")).alias("active")),
        F.struct(F.lit("").alias("os"), (F.col("ge0") - F.col("ge1")).alias("active")))).alias("_o"))
    return (out.select(*keys, "_o.os", F.col("_o.active").cast("long").alias("active"))
            .where(F.col("active") > 0))


def packed_server_kpis(activity, merges) -> DataFrame:
    """Daily actives per merged server packed into one JSON object per game and day, keys in code-point order."""
    a = merged_server(activity.where(F.col("id").isNotNull()), merges)
    per = (a.groupBy("game_code", lc.day_of("log_date").alias("day"), "sid")
           .agg(F.count_distinct("id").alias("n")))
    return (per.groupBy("game_code", "day")
            .agg(F.array_sort(F.collect_list(F.struct("sid", "n"))).alias("_e"))
            .select("game_code", "day", F.to_json(F.map_from_entries("_e")).alias("value"),
                    F.size("_e").cast("int").alias("groups")))
