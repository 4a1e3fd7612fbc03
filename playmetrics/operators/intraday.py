"""Intraday metrics: cumulative distinct users by hour, hourly totals and first-charge revenue by hour.

A cumulative distinct count is a running sum of users counted once at their first hour of the day, so the 24
hourly values come from one aggregation and one running sum instead of 24 separate queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.operators import lifecycle as lc


def first_hours(events: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """``(game_code, day, *groups, id, hour)``: each account's first hour of the day."""
    groups = groups or []
    return (events.where(F.col("id").isNotNull())
            .groupBy("game_code", lc.day_of("log_date").alias("day"), *groups, "id")
            .agg(F.min(F.hour("log_date")).alias("hour")))


def cumulative_from_first_hours(firsts: DataFrame, keys: list[str]) -> DataFrame:
    """Running count of accounts by their first hour, for every hour from the first one to 23."""
    per_hour = firsts.groupBy(*keys, "hour").agg(F.count(F.lit(1)).alias("n"))
    spine = (per_hour.groupBy(*keys).agg(F.min("hour").alias("h0"))
             .select(*keys, F.explode(F.sequence("h0", F.lit(23))).alias("hour")))
    w = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (spine.join(per_hour, [*keys, "hour"], "left")
            .select(*keys, F.col("hour").cast("int"), F.sum(F.coalesce("n", F.lit(0))).over(w).cast("long")
                    .alias("users")))


def cumulative_users(events: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Per ``(game_code, day, *groups)``: distinct non-null ids seen from midnight through each hour ``h``, for ``h``
    from the first hour with rows to 23."""
    groups = groups or []
    return cumulative_from_first_hours(first_hours(events, groups), ["game_code", "day", *groups])


def cumulative_active_and_payers(activity: DataFrame, payments: DataFrame) -> DataFrame:
    a = cumulative_users(activity.select("game_code", "log_date", "id")).withColumn("metric", F.lit("active"))
    p = cumulative_users(payments.select("game_code", "log_date", "id")).withColumn("metric", F.lit("payer"))
    return a.unionByName(p).select("game_code", "day", "metric", "hour", "users")


def pack_hours(cumulative: DataFrame) -> DataFrame:
    """One JSON object per game, day and metric, keyed by hour in ascending numeric order."""
    return (cumulative.groupBy("game_code", "day", "metric")
            .agg(F.array_sort(F.collect_list(F.struct("hour", "users"))).alias("_e"),
                 F.max("users").alias("max_users"))
            .select("game_code", "day", "metric",
                    F.to_json(F.map_from_entries(F.transform("_e", lambda e: F.struct(
                        e.getField("hour").cast("string"), e.getField("users"))))).alias("value"),
                    "max_users"))


def _first_times(rows: DataFrame, groups: list[str]) -> DataFrame:
    """Each account's first time, with the groups of that first row."""
    first = (rows.where(F.col("id").isNotNull()).groupBy("game_code", "id")
             .agg(F.min(F.struct("log_date", *groups)).alias("_f")))
    return first.select("game_code", F.to_date("_f.log_date").alias("day"), F.hour("_f.log_date").alias("hour"),
                        *[F.col(f"_f.{g}").alias(g) for g in groups])


def hourly_totals(activity: DataFrame, payments: DataFrame, history: DataFrame,
                  groups: list[str] | None = None) -> DataFrame:
    """Per hour: net revenue, accounts first seen and accounts first paying in that hour, plus a ``total`` row.

    With ``groups`` (e.g. the merged server) revenue is grouped by the payment's group and new accounts by the
    group of their first row; historical rows carry no group and count under ``other``.
    """
    groups = groups or []

    def hist(kind):
        h = history.where(F.col("kind") == kind).select("game_code", "id", "log_date")
        for g in groups:
            h = h.withColumn(g, F.lit(None).cast("string"))
        return h

    def norm(df):
        for g in groups:
            df = df.withColumn(g, F.coalesce(F.col(g), F.lit("other")))
        return df
    seen = norm(_first_times(activity.select("game_code", "id", "log_date", *groups).unionByName(hist("login")),
                             groups))
    paid = norm(_first_times(payments.select("game_code", "id", "log_date", *groups).unionByName(hist("charge")),
                             groups))
    keys = ["game_code", "day", *groups, "hour"]
    net = (norm(payments).groupBy("game_code", lc.day_of("log_date").alias("day"), *groups,
                                  F.hour("log_date").alias("hour"))
           .agg(F.coalesce(F.sum("net_amt"), F.lit(0.0)).alias("net")))
    nu = seen.groupBy(*keys).agg(F.count(F.lit(1)).alias("new_users"))
    npy = paid.groupBy(*keys).agg(F.count(F.lit(1)).alias("new_payers"))
    days = (activity.select("game_code", lc.day_of("log_date").alias("day"))
            .unionByName(payments.select("game_code", lc.day_of("log_date").alias("day"))).distinct())
    hourly = (net.join(nu, keys, "full").join(npy, keys, "full")
              .join(days, ["game_code", "day"], "left_semi")
              .select(*keys, F.coalesce("net", F.lit(0.0)).alias("net"),
                      F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
                      F.coalesce("new_payers", F.lit(0)).cast("long").alias("new_payers")))
    hourly = hourly.where((F.col("net") != 0) | (F.col("new_users") != 0) | (F.col("new_payers") != 0))
    if groups:
        totals = hourly.groupBy("game_code", "day", *groups).agg(
            F.sum("net").alias("net"), F.sum("new_users").cast("long").alias("new_users"),
            F.sum("new_payers").cast("long").alias("new_payers"))
    else:
        totals = (days.join(hourly, ["game_code", "day"], "left").groupBy("game_code", "day")
                  .agg(F.coalesce(F.sum("net"), F.lit(0.0)).alias("net"),
                       F.coalesce(F.sum("new_users"), F.lit(0)).cast("long").alias("new_users"),
                       F.coalesce(F.sum("new_payers"), F.lit(0)).cast("long").alias("new_payers")))
    totals = totals.withColumn("hour", F.lit("total"))
    return (hourly.withColumn("hour", F.col("hour").cast("string"))
            .unionByName(totals).select("game_code", "day", *groups, "hour", "net", "new_users", "new_payers"))


def hourly_first_charge_revenue(payments: DataFrame, history: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Hourly and daily net revenue of accounts whose first payment ever is on that day, optionally by group."""
    groups = groups or []
    fp = lc.first_paid(payments, history)
    sel = (payments.withColumn("day", lc.day_of("log_date")).join(fp, ["game_code", "id"], "inner")
           .where(F.col("day") == F.col("first_paid")))
    hourly = sel.groupBy("game_code", "day", *groups, F.hour("log_date").cast("string").alias("hour")).agg(
        F.sum("net_amt").alias("net"))
    total = sel.groupBy("game_code", "day", *groups).agg(F.sum("net_amt").alias("net")).withColumn(
        "hour", F.lit("total"))
    return hourly.unionByName(total).select("game_code", "day", *groups, "hour", "net")


def server_hours(activity: DataFrame, payments: DataFrame, history: DataFrame) -> DataFrame:
    """``game_code, day, sid, hour, active, payers, net, new_users, new_payers, first_net``: 24 rows per server and day.

    Actives and payers are counted up from midnight, the rest within the hour. An account is new on the server of its first
    row (the smallest, if several share the time), or on ``other`` if only the history has that row. ``first_net`` is what
    accounts paid on the day of their first payment. Every branch is reduced by hour first, then all are added up at once.
    """
    keys, amounts = ["game_code", "day", "sid", "hour"], ["active", "payers", "net", "new_users", "new_payers", "first_net"]
    money = "decimal(38,8)"
    day, hour = lc.day_of("log_date").alias("day"), F.hour("log_date").alias("hour")

    def counted(rows: DataFrame, name: str) -> DataFrame:
        """Each account at its first hour on the server; rows without one only show that the server had any."""
        return (rows.groupBy("game_code", day, "sid", "id").agg(F.min(F.hour("log_date")).alias("hour"))
                .select(*keys, F.col("id").isNotNull().cast("long").alias(name)))

    def new(rows: DataFrame, kind: str, name: str) -> DataFrame:
        old = history.where(F.col("kind") == kind).select("game_code", "id", "log_date", F.lit(True).alias("old"),
                                                          F.lit("other").alias("sid"))
        every = rows.select("game_code", "id", "log_date", F.lit(False).alias("old"), "sid").unionByName(old)
        first = (every.where(F.col("id").isNotNull()).groupBy("game_code", "id")
                 .agg(F.min(F.struct("log_date", "old", "sid")).alias("_f")).select("game_code", "_f.*"))
        return first.select("game_code", day, "sid", hour, F.lit(1).cast("long").alias(name))

    paid = payments.groupBy("game_code", "id", day, "sid", hour).agg(F.sum(F.col("net_amt").cast(money)).alias("net"))
    first_net = F.when(F.col("day") == F.col("first_paid"), F.col("net")).alias("first_net")
    net = paid.join(lc.first_paid(payments, history), ["game_code", "id"], "left").select(*keys, "net", first_net)
    parts = [counted(activity, "active"), counted(payments, "payers"), net, new(activity, "login", "new_users"),
             new(payments, "charge", "new_payers")]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    hours = every.groupBy(*keys).agg(*[F.sum(a).alias(a) for a in amounts])
    # Days that only the history knows are left out.
    days = activity.select("game_code", day).unionByName(payments.select("game_code", day)).distinct()
    servers = hours.select(*keys[:3]).distinct().join(days, ["game_code", "day"], "left_semi")
    spine = servers.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    so_far = Window.partitionBy(*keys[:3]).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full = spine.join(hours, keys, "left").fillna(0, amounts)
    kind = {a: "double" if a.endswith("net") else "long" for a in amounts}
    return full.select(*keys, *[(F.sum(a).over(so_far) if a in ("active", "payers") else F.coalesce(a, F.lit(0)))
                                .cast(kind[a]).alias(a) for a in amounts])
