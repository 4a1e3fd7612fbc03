"""Game KPIs for every report day of a span and every timing: actives, registrations, revenue, first-charge and
new-user revenue, playing time, concurrency, retention, cohorts, totals and lifetime revenue.

Game, report day and timing are columns, so one plan covers all of them; nothing loops on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import timing as tm
from playmetrics.operators import lifecycle as lc
from playmetrics.operators import windows as win
from playmetrics.operators.day_sets import day_sets

G = ["game_code"]
ALL_TIMINGS = ["a1", "a7", "a30", "ac7", "ac30"]
RETENTION_LAGS = [1, 3, 7, 14, 30]


def _games(*dfs: DataFrame) -> DataFrame:
    out = None
    for df in dfs:
        g = df.select("game_code").where(F.col("game_code").isNotNull()).distinct()
        out = g if out is None else out.unionByName(g).distinct()
    return out


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", lc.day_of("log_date"))


def active_users(activity: DataFrame, span, timings=ALL_TIMINGS, groups=G, spine=True) -> DataFrame:
    """Distinct active accounts (logins and logouts) per window."""
    return win.distinct_over_windows(_with_day(activity), groups, "id", "day", timings, span,
                                     _games(activity) if spine else None, value="active")


def _reg(activity, history, known):
    if known is not None:
        return known.where(F.col("first_seen").isNotNull()).select("game_code", "id",
                                                                   F.col("first_seen").alias("reg_date"))
    return lc.registrations(activity, history)


def _fp(payments, history, known):
    if known is not None:
        return known.where(F.col("first_paid").isNotNull()).select("game_code", "id", "first_paid")
    return lc.first_paid(payments, history)


def registrations_window(activity: DataFrame, history: DataFrame, span, timings=ALL_TIMINGS,
                         known: DataFrame | None = None) -> DataFrame:
    """Distinct accounts whose registration day lies in the window.

    ``known`` (the stored first-seen / first-paid table) replaces the scan of all history when given; the same
    holds for the other operators that take it.
    """
    reg = _reg(activity, history, known)
    return win.distinct_over_windows(reg, G, "id", "reg_date", timings, span, _games(activity), value="registered")


def revenue_window(payments: DataFrame, span, timings=ALL_TIMINGS, groups=G, spine=True) -> DataFrame:
    """Distinct payers, net and gross per window; rows with a null account still add revenue.

    With a row for every window (``spine``), net and gross are 0 where the window has no amounts.
    """
    p = _with_day(payments)
    spine_df = _games(payments) if spine else None
    payers = win.distinct_over_windows(p, groups, "id", "day", timings, span, spine_df, value="payers")
    sums = win.sums_over_windows(p, groups, "day", {"net": F.col("net_amt"), "gross": F.col("gross_amt")},
                                 timings, span, spine_df)
    keys = [*groups, "report_date", "timing"]
    out = sums.join(payers, keys, "left").select(
        *keys, F.coalesce("payers", F.lit(0)).cast("long").alias("payers"), F.col("net").cast("double"),
        F.col("gross").cast("double"), "_rows")
    out = out.fillna(0, ["net", "gross"]) if spine else out.where(F.col("_rows") > 0)
    return out.drop("_rows")


def revenue_of_selected(pay: DataFrame, lo: str, groups, span, timings, spine_df) -> DataFrame:
    """Payers and sums of payments counted in windows containing both the payment day and the ``lo`` day."""
    payers = win.distinct_over_windows(pay, groups, "id", "day", timings, span, spine_df, value="payers", lo=lo)
    sums = win.sums_over_intervals(pay, groups, "day", lo, {"net": F.col("net_amt"), "gross": F.col("gross_amt")},
                                   timings, span, spine_df)
    keys = [*groups, "report_date", "timing"]
    return sums.join(payers, keys, "left").select(
        *keys, F.coalesce("payers", F.lit(0)).cast("long").alias("payers"), "net", "gross", "_rows")


def new_user_revenue(activity, history, payments, span, timings=ALL_TIMINGS, groups=G, spine=True,
                     known: DataFrame | None = None) -> DataFrame:
    """Payers and revenue in the window from accounts registered in that same window (each account once)."""
    reg = _reg(activity, history, known)
    pay = _with_day(payments.where(F.col("id").isNotNull())).join(reg, ["game_code", "id"], "inner")
    out = revenue_of_selected(pay, "reg_date", groups, span, timings, _games(payments) if spine else None)
    out = out.fillna(0, ["net", "gross"]) if spine else out.where(F.col("_rows") > 0)
    return out.drop("_rows")


def first_charge_revenue(payments, history, span, timings=ALL_TIMINGS, known: DataFrame | None = None) -> DataFrame:
    """Accounts whose first payment ever is in the window, and all their window revenue."""
    fp = _fp(payments, history, known)
    spine_df = _games(payments)
    payers = win.distinct_over_windows(fp, G, "id", "first_paid", timings, span, spine_df, value="payers")
    pay = _with_day(payments.where(F.col("id").isNotNull())).join(fp, ["game_code", "id"], "inner")
    sums = win.sums_over_intervals(pay, G, "day", "first_paid",
                                   {"net": F.col("net_amt"), "gross": F.col("gross_amt")}, timings, span, spine_df)
    keys = [*G, "report_date", "timing"]
    return payers.join(sums, keys, "left").select(*keys, "payers", "net", "gross").fillna(0, ["net", "gross"])


def playing_time(activity, span, timings=ALL_TIMINGS) -> DataFrame:
    """Total session seconds and distinct players over logout rows; windows without logouts give no row."""
    lo = _with_day(activity.where(F.col("action") == "logout"))
    sums = win.sums_over_windows(lo, G, "day", {"seconds": F.col("online_time")}, timings, span)
    users = win.distinct_over_windows(lo, G, "id", "day", timings, span, value="users")
    keys = [*G, "report_date", "timing"]
    return (sums.where(F.col("_rows") > 0).join(users, keys, "left")
            .select(*keys, F.col("seconds").cast("long").alias("seconds"),
                    F.coalesce("users", F.lit(0)).cast("long").alias("users")))


def game_concurrency(ccu: DataFrame) -> DataFrame:
    """Per game and day: servers summed at each sample time, then the mean (ACU) and peak (PCU) of those sums."""
    per_time = (ccu.where(F.col("ccu").isNotNull()).groupBy("game_code", "log_date")
                .agg(F.sum("ccu").alias("total")))
    return (per_time.groupBy("game_code", lc.day_of("log_date").alias("day"))
            .agg(F.avg("total").cast("double").alias("acu"), F.max("total").cast("long").alias("pcu")))


def user_retention(activity, span, lags=RETENTION_LAGS) -> DataFrame:
    """Share of a cohort day's actives who are active again on the report day."""
    a = _with_day(activity)
    return win.retention(a, a, G, "id", "day", lags, span, _games(activity))


def new_user_retention(activity, history, span, lags=RETENTION_LAGS, known: DataFrame | None = None) -> DataFrame:
    """Share of a cohort day's registrations who are active on the report day."""
    reg = _reg(activity, history, known).withColumnRenamed("reg_date", "day")
    return win.retention(reg, _with_day(activity), G, "id", "day", lags, span, _games(activity))


def payer_retention(payments, history, span, lags=RETENTION_LAGS, known: DataFrame | None = None) -> DataFrame:
    """Share of a cohort day's first payers who pay again on the report day; empty cohorts give no row."""
    fp = _fp(payments, history, known).withColumnRenamed("first_paid", "day")
    return win.retention(fp, _with_day(payments), G, "id", "day", lags, span)


def cohort_matrix(activity, history, grains=("a1", "ac7", "ac30")) -> DataFrame:
    """Active accounts of each period broken down by the period in which they were first seen.

    One row per account carries its active days and its first one; periods are read from it.
    """
    first, last = activity.agg(F.min("log_date"), F.max("log_date")).first()
    if first is None:
        first = last = dt.datetime(1970, 1, 1)
    day = lc.day_of("log_date")
    rows = (activity.select("game_code", "id", day.alias("day"), day.alias("active"))
            .unionByName(history.where(F.col("kind") == "login")
                         .select("game_code", "id", day.alias("day"), F.lit(None).cast("date").alias("active"))))
    sets = day_sets(rows.where(F.col("id").isNotNull()), ["game_code", "id"], {"days": F.col("active")},
                    str(first.date()), str(last.date()), [F.min("day").alias("first_seen")])

    def label(c, g):
        return c if g == "a1" else tm.period_end(c, tm.CALENDAR_UNITS[g])

    def periods(g):
        ends = F.array_distinct(F.transform("days", lambda d: label(d, g)))
        return F.transform(ends, lambda end: F.struct(F.lit(g).alias("timing"), end.alias("period_end"),
                                                      label(F.col("first_seen"), g).alias("cohort_end")))

    return (sets.select("game_code", F.explode(F.concat(*map(periods, grains))).alias("_p")).select("game_code", "_p.*")
            .groupBy("game_code", "timing", "period_end", "cohort_end").agg(F.count(F.lit(1)).alias("users")))


def total_users(activity, history, span, known: DataFrame | None = None) -> DataFrame:
    """Accounts ever seen per game at the end of each day of the span."""
    start, end = span
    from pyspark.sql import Window
    fs = _reg(activity, history, known).withColumnRenamed("reg_date", "first_seen")
    daily = (fs.groupBy("game_code", F.greatest("first_seen", F.lit(start).cast("date")).alias("report_date"))
             .agg(F.count(F.lit(1)).alias("n")))
    spine = _games(activity, history).select("game_code", F.explode(
        F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("report_date"))
    w = Window.partitionBy("game_code").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(daily, ["game_code", "report_date"], "left")
            .select("game_code", "report_date",
                    F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long").alias("total")))


LIFETIME_HORIZONS = [1, 2, 3, 4, 5, 6, 7, 14, 28, 30, 42, 60]


def lifetime_revenue(activity, history, payments, span, horizons=LIFETIME_HORIZONS) -> DataFrame:
    """Per registered account: gross paid within N days of registration for each horizon, and in total."""
    start, end = span
    reg = lc.registrations(activity, history).where(
        F.col("reg_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    daily = (payments.where(F.col("id").isNotNull())
             .groupBy("game_code", "id", lc.day_of("log_date").alias("pay_date"))
             .agg(F.sum("gross_amt").alias("gross")))
    j = reg.join(daily, ["game_code", "id"], "left").withColumn("age", F.datediff("pay_date", "reg_date"))
    aggs = [F.coalesce(F.sum(F.when((F.col("age") >= 0) & (F.col("age") < n), F.col("gross"))), F.lit(0.0))
            .alias(f"rev{n}") for n in horizons]
    aggs.append(F.coalesce(F.sum(F.when(F.col("age") >= 0, F.col("gross"))), F.lit(0.0)).alias("rev_total"))
    return j.groupBy("game_code", "id", "reg_date").agg(*aggs)
