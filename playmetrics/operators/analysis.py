"""Analyses: revenue shares, lapsed users, platform overlap, per-user revenue, period breakdowns, a daily
scorecard and retention curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions import dims
from playmetrics.operators import kpis
from playmetrics.operators import lifecycle as lc


def revenue_share(payments: DataFrame) -> DataFrame:
    """Gross, distinct transactions and percent share per gateway and channel within day and country, plus an
    ``All`` country. Country is the second '_' part of the channel; the two app stores form one gateway."""
    parts = F.split(F.col("channel"), "_", -1)
    p = payments.select(
        "game_code", lc.day_of("log_date").alias("day"),
        F.coalesce(F.get(parts, 1), F.lit("")).alias("country"),
        F.when(F.col("pay_channel").isin("appstore", "playstore"), F.lit("store"))
        .otherwise(F.coalesce("pay_channel", F.lit(""))).alias("gateway"),
        F.coalesce("channel", F.lit("")).alias("channel"), "gross_amt", "trans_id")
    keys = ["game_code", "day", "country", "gateway", "channel"]
    by_country = p.groupBy(*keys).agg(F.sum("gross_amt").alias("gross"),
                                      F.count_distinct("trans_id").alias("transactions"))
    all_c = (p.groupBy("game_code", "day", "gateway", "channel")
             .agg(F.sum("gross_amt").alias("gross"), F.count_distinct("trans_id").alias("transactions"))
             .withColumn("country", F.lit("All")))
    u = by_country.unionByName(all_c)
    total = F.sum("gross").over(Window.partitionBy("game_code", "day", "country"))
    return u.withColumn("_total", total).select(*keys, "gross", "transactions", percent("gross", "_total").alias("pct"))


def percent(part: str, whole: str) -> Column:
    """``100 * part / whole`` with two decimals, half up; null for a whole of 0.

    The half is decided by whole-number division: a decimal quotient keeps few digits, so it would be rounded twice.
    """
    p, w = (F.col(c).cast("decimal(30,8)") for c in (part, whole))
    hundredths = F.call_function("div", F.abs(p) * 20000 + F.abs(w), F.abs(w) * 2)
    return F.when(w != 0, F.signum(p) * F.signum(w) * hundredths / 100)


def lapsed_users(activity: DataFrame, payments: DataFrame, history: DataFrame, cutoff: str) -> DataFrame:
    """Accounts known by ``cutoff`` and not active after it, with revenue, first and last login and last device."""
    c = F.lit(cutoff).cast("date")
    logins = (activity.select("game_code", "id", "log_date", "device", F.lit(True).alias("_act"))
              .unionByName(history.where(F.col("kind") == "login")
                           .select("game_code", "id", "log_date", F.lit(None).cast("string").alias("device"),
                                   F.lit(False).alias("_act")))
              .where(F.col("id").isNotNull()))
    d = lc.day_of("log_date")
    per = (logins.groupBy("game_code", "id")
           .agg(F.min(F.when(d <= c, F.col("log_date"))).alias("first_login"),
                F.max(F.when(d <= c, F.col("log_date"))).alias("last_login"),
                F.max(F.when((d <= c) & F.col("_act"), F.struct("log_date", "device"))).getField("device")
                .alias("last_device"),
                F.max(F.when((d > c) & F.col("_act"), F.lit(1))).alias("_later")))
    lapsed = per.where(F.col("first_login").isNotNull() & F.col("_later").isNull())
    rev = (payments.where(F.col("id").isNotNull() & (lc.day_of("log_date") <= c))
           .groupBy("game_code", "id").agg(F.sum("gross_amt").alias("revenue")))
    return lapsed.join(rev, ["game_code", "id"], "left").select(
        "game_code", "id", "first_login", "last_login", "last_device",
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


PLATFORM_COMBOS = [("android",), ("ios",), ("other",), ("android", "ios"), ("android", "other"), ("ios", "other"),
                   ("android", "ios", "other")]


def platform_overlap(payments: DataFrame) -> DataFrame:
    """Per month and platform combination: accounts that paid on every platform of it, and their whole gross."""
    p = payments.where(F.col("id").isNotNull()).select(
        "game_code", F.trunc(lc.day_of("log_date"), "month").alias("month"), "id", "gross_amt",
        dims.platform(F.col("os")).alias("platform"))
    per = (p.groupBy("game_code", "month", "id")
           .agg(*[F.max(F.when(F.col("platform") == x, 1).otherwise(0)).alias(f"_{x}") for x in
                  ("android", "ios", "other")], F.sum("gross_amt").alias("gross")))
    combos = F.array(*[F.when(_all_flags(c), F.lit("+".join(c))) for c in PLATFORM_COMBOS])
    x = per.select("game_code", "month", "id", "gross", F.explode(F.filter(combos, lambda v: v.isNotNull()))
                   .alias("combo"))
    return x.groupBy("game_code", "month", "combo").agg(F.count(F.lit(1)).alias("users"),
                                                        F.sum("gross").alias("gross"))


def _all_flags(combo):
    cond = None
    for x in combo:
        c = F.col(f"_{x}") == 1
        cond = c if cond is None else cond & c
    return cond


def user_daily_revenue(payments: DataFrame, activity: DataFrame, history: DataFrame) -> DataFrame:
    """Net revenue by account and pay day, with the account's registration day (null if never seen)."""
    reg = lc.registrations(activity, history)
    daily = (payments.where(F.col("id").isNotNull())
             .groupBy("game_code", "id", lc.day_of("log_date").alias("pay_date"))
             .agg(F.sum("net_amt").alias("net")))
    return daily.join(reg, ["game_code", "id"], "left").select("game_code", "id", "reg_date", "pay_date", "net")


def monthly_revenue_by_pay_channel(payments: DataFrame) -> DataFrame:
    return (payments.groupBy("game_code", F.trunc(lc.day_of("log_date"), "month").alias("month"), "pay_channel")
            .agg(F.sum("gross_amt").alias("gross"), F.sum("net_amt").alias("net"),
                 F.count_distinct("id").alias("payers"), F.count(F.lit(1)).alias("rows")))


def daily_users_devices_by_os(activity: DataFrame) -> DataFrame:
    os_key = F.coalesce(F.lower(F.trim("os")), F.lit(""))
    dev = F.when(F.col("did").isNotNull() & (F.trim("did") != ""), F.upper("did"))
    return (activity.groupBy("game_code", lc.day_of("log_date").alias("day"), os_key.alias("os_key"))
            .agg(F.count_distinct("id").alias("users"), F.count_distinct(dev).alias("devices")))


def user_device_revenue(activity: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per account with its distinct device ids (code-point order) and total gross revenue."""
    accounts = activity.where(F.col("id").isNotNull()).select("game_code", "id").distinct()
    devices = (activity.where(F.col("id").isNotNull() & F.col("did").isNotNull() & (F.trim("did") != ""))
               .select("game_code", "id", "did").distinct()
               .groupBy("game_code", "id").agg(F.array_sort(F.collect_list("did")).alias("devices")))
    rev = (payments.where(F.col("id").isNotNull()).groupBy("game_code", "id")
           .agg(F.sum("gross_amt").alias("revenue")))
    out = accounts.join(devices, ["game_code", "id"], "left").join(rev, ["game_code", "id"], "left")
    devs = F.coalesce("devices", F.array().cast("array<string>"))
    return out.select("game_code", "id", devs.alias("devices"), F.size(devs).cast("int").alias("device_count"),
                      F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def daily_scorecard(activity, payments, ccu, history) -> DataFrame:
    """One row per game and day having activity, payments and CCU samples."""
    keys = ["game_code", "day"]
    act = activity.groupBy("game_code", lc.day_of("log_date").alias("day")).agg(
        F.count_distinct("id").alias("active"))
    pay = payments.groupBy("game_code", lc.day_of("log_date").alias("day")).agg(
        F.count_distinct("id").alias("payers"), F.sum("net_amt").alias("net"),
        F.sum("gross_amt").alias("gross"))
    conc = kpis.game_concurrency(ccu)
    nu = (lc.first_seen(activity, history).groupBy("game_code", F.col("first_seen").alias("day"))
          .agg(F.count(F.lit(1)).alias("new_users")))
    npy = (lc.first_paid(payments, history).groupBy("game_code", F.col("first_paid").alias("day"))
           .agg(F.count(F.lit(1)).alias("new_payers")))
    return (act.join(pay, keys).join(conc, keys).join(nu, keys, "left").join(npy, keys, "left")
            .select(*keys, "active", "payers", "net", "gross", "pcu", "acu",
                    F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
                    F.coalesce("new_payers", F.lit(0)).cast("long").alias("new_payers")))


def retention_curve(activity, history, span, lags=(7, 14, 30, 60, 90), by_os: bool = False) -> DataFrame:
    """Per game and registration day: cohort size and, for each lag, cohort accounts active on that later day
    (null when the later day is past the span). With ``by_os`` cohorts are split by the account's OS on its
    registration day (ios over android over blank), wherever it returns."""
    start, end = span
    reg = lc.registrations(activity, history).where(
        F.col("reg_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    keys = ["game_code", "reg_date"]
    if by_os:
        rank = (activity.where(F.col("id").isNotNull())
                .groupBy("game_code", "id", lc.day_of("log_date").alias("reg_date"))
                .agg(F.max(dims.os_rank(dims.os_class(F.col("os")))).alias("_rk")))
        reg = reg.join(rank, ["game_code", "id", "reg_date"], "left").withColumn(
            "os", F.when(F.col("_rk") == 2, "ios").when(F.col("_rk") == 1, "android").otherwise("")).drop("_rk")
        keys = ["game_code", "reg_date", "os"]
    ud = (activity.where(F.col("id").isNotNull())
          .select("game_code", "id", lc.day_of("log_date").alias("day")).distinct())
    back = (reg.select(*keys, "id", F.explode(F.array(*[F.lit(n) for n in lags])).alias("lag"))
            .withColumn("day", F.date_add("reg_date", F.col("lag")))
            .join(ud, ["game_code", "id", "day"], "left_semi"))
    returned = back.groupBy(*keys).agg(*[F.count_if(F.col("lag") == n).alias(f"_r{n}") for n in lags])
    cohort = reg.groupBy(*keys).agg(F.count(F.lit(1)).alias("cohort"))
    out = cohort.join(returned, keys, "left")
    e = F.lit(end).cast("date")
    return out.select("game_code", F.col("reg_date").alias("cohort_date"), *keys[2:], "cohort",
                      *[F.when(F.date_add("reg_date", n) <= e, F.coalesce(F.col(f"_r{n}"), F.lit(0)))
                        .cast("long").alias(f"ret_{n}") for n in lags])


def period_breakdown(df: DataFrame, grain: str, by: list[str], measures: dict, time_col: str = "log_date") -> DataFrame:
    """Measures per game, period (``day``, ``week`` or ``month`` of ``time_col``) and ``by`` columns, e.g. users and
    devices by day and OS, revenue by month and pay channel, installs by month and source."""
    period = F.to_date(F.date_trunc(grain, F.col(time_col)))
    return df.groupBy("game_code", period.alias("period"), *by).agg(*[c.alias(n) for n, c in measures.items()])


def pack_kpis(df: DataFrame, keys: list[str], map_key: str, value: str, out: str = "value") -> DataFrame:
    """One compact JSON object per ``keys`` row group, mapping ``map_key`` (as text, in ascending order) to
    ``value``. Groups are bounded (servers, hours or cohort dates of one KPI), so collecting them is safe."""
    return (df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(map_key, value))).alias("_e"))
            .select(*keys, F.to_json(F.map_from_entries(F.transform("_e", lambda e: F.struct(
                e.getField(map_key).cast("string"), e.getField(value))))).alias(out),
                    F.size("_e").cast("int").alias("entries")))
