"""Restating published days that late rows changed.

Every row has two days: the one it happened on and the one it was loaded on. A day's KPIs are first published from what
was loaded by its end. Each account-day keeps its earliest load day, which tells both whether it was known at publication
and whether it is known now, so one pass gives both versions of every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.operators import lifecycle as lc

KPIS = ["active", "registered", "payers", "gross"]
MONEY = "decimal(38,8)"


def account_days(events: DataFrame, amount: Column | None = None) -> DataFrame:
    """``game_code, id, day, loaded, late_rows, gross_published, gross_restated``: accounts by day, each with the earliest
    load day of its rows; rows without an account are one account without id."""
    day = lc.day_of("log_date")
    amount = (amount if amount is not None else F.lit(None)).cast(MONEY)
    return events.groupBy("game_code", "id", day.alias("day")).agg(
        F.min("ds").alias("loaded"), F.count_if(F.col("ds") > day).alias("late_rows"),
        F.sum(F.when(F.col("ds") <= day, amount)).alias("gross_published"), F.sum(amount).alias("gross_restated"))


def published_and_restated(activity: DataFrame, payments: DataFrame, history: DataFrame) -> DataFrame:
    """Both versions of every game and day: ``game_code, day, late_rows`` and each KPI as ``_published`` and ``_restated``.

    An account registers on the earliest of its known days. The historical export counts as loaded from the start. A late
    row can move a registration to an earlier day, so it may change a day that has no late rows itself.
    """
    in_time = F.col("loaded") <= F.col("day")
    counted = F.col("id").isNotNull()
    seen = account_days(activity)
    actives = seen.groupBy("game_code", "day").agg(
        F.sum("late_rows").alias("late_rows"), F.count_if(counted & in_time).alias("active_published"),
        F.count_if(counted).alias("active_restated"))

    always = F.lit("0001-01-01").cast("date")
    old = history.where(F.col("kind") == "login").select("game_code", "id", lc.day_of("log_date").alias("day"),
                                                         always.alias("loaded"))
    days = (seen.select("game_code", "id", "day", "loaded").unionByName(old).where(counted)
            .groupBy("game_code", "id", "day").agg(F.min("loaded").alias("loaded")))
    earlier = F.min("loaded").over(Window.partitionBy("game_code", "id").orderBy("day")
                                   .rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("earlier", earlier)
    # At publication an account was new if this day was known and no earlier one was.
    registered = days.groupBy("game_code", "day").agg(
        F.count_if(in_time & (F.col("earlier").isNull() | (F.col("earlier") > F.col("day")))).alias("registered_published"),
        F.count_if(F.col("earlier").isNull()).alias("registered_restated"))

    paid = account_days(payments, F.col("gross_amt")).groupBy("game_code", "day").agg(
        F.sum("late_rows").alias("late_payments"), F.count_if(counted & in_time).alias("payers_published"),
        F.count_if(counted).alias("payers_restated"), F.sum("gross_published").alias("gross_published"),
        F.sum("gross_restated").alias("gross_restated"))

    both = actives.join(registered, ["game_code", "day"], "full").join(paid, ["game_code", "day"], "full")
    both = both.fillna(0, ["late_rows", "late_payments"])
    return both.select(
        "game_code", "day", (F.col("late_rows") + F.col("late_payments")).alias("late_rows"),
        *[F.coalesce(f"{kpi}_{version}", F.lit(0)).cast("double" if kpi == "gross" else "long").alias(f"{kpi}_{version}")
          for kpi in KPIS for version in ("published", "restated")])


def changed(both: DataFrame) -> DataFrame:
    """The days to restate: those with late rows, or whose registrations moved."""
    return both.where((F.col("late_rows") > 0) | (F.col("registered_published") != F.col("registered_restated")))


def version(both: DataFrame, name: str) -> DataFrame:
    """One version, ``published`` or ``restated``, under the KPIs' plain names."""
    return both.select("game_code", "day", *[F.col(f"{kpi}_{name}").alias(kpi) for kpi in KPIS])
