"""Who is new: first-seen and first-paid dates, registrations, first charges, devices and snapshots.

Every choice of "the first row" is an aggregate (``max``/``min`` of a struct whose leading fields are the sort
order), not a ranking window: Spark combines it map-side, so an account holding a large share of all rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp without zone (independent of the session time zone)."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), ts)


def day_of(ts: str | Column) -> Column:
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def _seen_rows(activity: DataFrame, history: DataFrame, kind: str) -> DataFrame:
    a = activity.select("game_code", "id", "log_date")
    h = history.where(F.col("kind") == kind).select("game_code", "id", "log_date")
    return a.unionByName(h).where(F.col("id").isNotNull() & F.col("log_date").isNotNull())


def first_seen(activity: DataFrame, history: DataFrame) -> DataFrame:
    """``(game_code, id, first_seen)``: earliest day over activity rows and historical logins."""
    return (_seen_rows(activity, history, "login").groupBy("game_code", "id")
            .agg(F.min(day_of("log_date")).alias("first_seen")))


def first_paid(payments: DataFrame, history: DataFrame) -> DataFrame:
    """``(game_code, id, first_paid)``: earliest day over payments and historical charges."""
    return (_seen_rows(payments, history, "charge").groupBy("game_code", "id")
            .agg(F.min(day_of("log_date")).alias("first_paid")))


def registrations(activity: DataFrame, history: DataFrame) -> DataFrame:
    """``(game_code, id, reg_date)``: an account registers on the day it is first seen."""
    return first_seen(activity, history).withColumnRenamed("first_seen", "reg_date")


def known_accounts(activity: DataFrame, payments: DataFrame, history: DataFrame) -> DataFrame:
    """The cumulative first-seen / first-paid table: the accounts known on day D are ``first_seen <= D``.

    One row per account of any input, replacing daily full copies of the known set.
    """
    def rows(df, seen):
        d = day_of("log_date")
        return df.select("game_code", "id", (d if seen else F.lit(None).cast("date")).alias("s"),
                         (F.lit(None).cast("date") if seen else d).alias("p"))
    parts = [rows(activity, True), rows(history.where(F.col("kind") == "login"), True),
             rows(payments, False), rows(history.where(F.col("kind") == "charge"), False)]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return (u.where(F.col("id").isNotNull()).groupBy("game_code", "id")
            .agg(F.min("s").alias("first_seen"), F.min("p").alias("first_paid")))


def merge_known(previous: DataFrame, increment: DataFrame) -> DataFrame:
    """Fold a day's known-accounts rows into the stored table. ``min`` is associative, so folding day by day gives
    the same table as a bulk rebuild."""
    return (previous.select("game_code", "id", "first_seen", "first_paid")
            .unionByName(increment.select("game_code", "id", "first_seen", "first_paid"))
            .groupBy("game_code", "id")
            .agg(F.min("first_seen").alias("first_seen"), F.min("first_paid").alias("first_paid")))


def _pick_first_by_os(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Per key: the row with the greatest os (null last), then the earliest log_date."""
    order = F.struct(F.col("os").isNotNull().alias("_has"), F.col("os").alias("_os"),
                     (-micros(F.col("log_date"))).alias("_t"), *[F.col(c) for c in payload])
    return df.groupBy(*keys).agg(F.max(order).alias("_p")).select(
        *keys, *[F.col(f"_p.{c}").alias(c) for c in payload])


def new_accounts(activity: DataFrame, history: DataFrame, span: tuple[str, str]) -> DataFrame:
    """Each account's first day in the span, with the attributes of its first activity row that day.

    Within the day the row with the greatest OS wins, then the earliest time. An account first seen only in the
    historical export gets null attributes and its earliest historical time of that day.
    """
    start, end = span
    first = (_seen_rows(activity, history, "login").groupBy("game_code", "id")
             .agg(F.min(F.struct(day_of("log_date").alias("d"), F.col("log_date").alias("t"))).alias("_f"))
             .select("game_code", "id", F.col("_f.d").alias("reg_date"), F.col("_f.t").alias("_first_ts"))
             .where(F.col("reg_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    day_rows = (activity.where(F.col("id").isNotNull())
                .select("game_code", "id", day_of("log_date").alias("reg_date"), "log_date", "os", "sid",
                        "channel", "did"))
    chosen = _pick_first_by_os(day_rows, ["game_code", "id", "reg_date"], ["log_date", "os", "sid", "channel", "did"])
    out = first.join(chosen, ["game_code", "id", "reg_date"], "left")
    return out.select("game_code", "id", "reg_date", F.coalesce("log_date", "_first_ts").alias("log_date"),
                      "os", "sid", "channel", "did")


def first_charges(payments: DataFrame, history: DataFrame, span: tuple[str, str]) -> DataFrame:
    """Each account's first paying day in the span, with the first payment of that day (greatest OS, then
    earliest time).

    Where no payment of that day is stored, time and gross amount are those of its earliest historical charge (the
    greatest amount on a tie), and the rest is null.
    """
    start, end = span
    charges = history.where((F.col("kind") == "charge") & F.col("id").isNotNull())
    old = (charges.groupBy("game_code", "id", day_of("log_date").alias("charge_date"))
           .agg(F.min(F.struct("log_date", F.col("amount").isNull().alias("_none"), (-F.col("amount")).alias("_less"),
                               "amount")).alias("_old")))
    day_rows = (payments.where(F.col("id").isNotNull())
                .select("game_code", "id", day_of("log_date").alias("charge_date"), "log_date", "os",
                        "pay_channel", "gross_amt", "net_amt"))
    chosen = _pick_first_by_os(day_rows, ["game_code", "id", "charge_date"],
                               ["log_date", "os", "pay_channel", "gross_amt", "net_amt"])
    fp = first_paid(payments, history).withColumnRenamed("first_paid", "charge_date").where(
        F.col("charge_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    keys = ["game_code", "id", "charge_date"]
    return fp.join(chosen, keys, "left").join(old, keys, "left").select(
        *keys, F.coalesce("log_date", "_old.log_date").alias("log_date"), "os", "pay_channel",
        F.when(F.col("log_date").isNull(), F.col("_old.amount")).otherwise(F.col("gross_amt")).alias("gross_amt"),
        "net_amt")


def first_charges_from_flag(payments: DataFrame, span: tuple[str, str], flag: str = "first_charge") -> DataFrame:
    """First charges for feeds that mark them themselves (``flag = '1'``): the earliest flagged payment per
    account, by OS descending then time, within the span."""
    start, end = span
    rows = (payments.where((F.col(flag) == "1") & F.col("id").isNotNull())
            .select("game_code", "id", day_of("log_date").alias("charge_date"), "log_date", "os", "pay_channel",
                    "gross_amt", "net_amt"))
    first = rows.groupBy("game_code", "id").agg(F.min("charge_date").alias("charge_date")).where(
        F.col("charge_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    chosen = _pick_first_by_os(rows, ["game_code", "id", "charge_date"],
                               ["log_date", "os", "pay_channel", "gross_amt", "net_amt"])
    return first.join(chosen, ["game_code", "id", "charge_date"], "inner")


def new_devices(activity: DataFrame, history: DataFrame, span: tuple[str, str]) -> DataFrame:
    """Each device's first day in the span, keyed by device id; ``id`` is the account of the device's earliest
    activity row that day (null when that day is only in the historical export)."""
    start, end = span
    ok = F.col("did").isNotNull() & (F.trim(F.col("did")) != "")
    a = activity.where(ok).select("game_code", "did", "id", "log_date", F.lit(True).alias("_act"))
    h = (history.where(ok & (F.col("kind") == "login"))
         .select("game_code", "did", "id", "log_date", F.lit(False).alias("_act")))
    rows = a.unionByName(h).where(F.col("log_date").isNotNull())
    first = (rows.groupBy("game_code", "did").agg(F.min(day_of("log_date")).alias("reg_date"))
             .where(F.col("reg_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))))
    acct = (a.groupBy("game_code", "did", day_of("log_date").alias("reg_date"))
            .agg(F.min(F.struct("log_date", "id")).alias("_m"))
            .select("game_code", "did", "reg_date", F.col("_m.id").alias("id")))
    return first.join(acct, ["game_code", "did", "reg_date"], "left").select("game_code", "did", "reg_date", "id")


def bootstrap_known(history: DataFrame, cutoff: str) -> DataFrame:
    """Seed first-login and first-charge days per account from the historical export, up to ``cutoff``."""
    h = history.where(day_of("log_date") <= F.lit(cutoff).cast("date"))
    d = day_of("log_date")
    return (h.where(F.col("id").isNotNull()).groupBy("game_code", "id")
            .agg(F.min(F.when(F.col("kind") == "login", d)).alias("first_login"),
                 F.min(F.when(F.col("kind") == "charge", d)).alias("first_charge")))


def daily_user_levels(activity: DataFrame) -> DataFrame:
    """Each account's last level per game and day: the level of its latest row (greatest level on a time tie)."""
    return (activity.where(F.col("id").isNotNull() & F.col("level").isNotNull())
            .groupBy("game_code", day_of("log_date").alias("day"), "id")
            .agg(F.max(F.struct("log_date", "level")).alias("_m"))
            .select("game_code", "day", "id", F.col("_m.level").alias("level"), F.col("_m.log_date").alias("log_date")))


def declared_role_registrations(activity: DataFrame) -> DataFrame:
    """Accounts registered on the day their earliest role was created (a role's first activity)."""
    roles = (activity.where(F.col("id").isNotNull() & F.col("rid").isNotNull())
             .groupBy("game_code", "id", "rid").agg(F.min("log_date").alias("created")))
    return (roles.groupBy("game_code", "id")
            .agg(F.min(F.struct("created", "rid")).alias("_m"), F.count(F.lit(1)).alias("role_count"))
            .select("game_code", "id", day_of(F.col("_m.created")).alias("reg_date"),
                    F.col("_m.rid").alias("first_rid"), "role_count"))


def combine_portfolio(activity: DataFrame, history: DataFrame, code: str, members: list[str],
                      span: tuple[str, str]) -> DataFrame:
    """Several games as one portfolio: accounts are new per member game, then counted once per day."""
    start, end = span
    fs = first_seen(activity.where(F.col("game_code").isin(members)),
                    history.where(F.col("game_code").isin(members)))
    return (fs.where(F.col("first_seen").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .groupBy("id", F.col("first_seen").alias("reg_date"))
            .agg(F.count_distinct("game_code").cast("int").alias("member_games"))
            .select(F.lit(code).alias("portfolio"), "id", "reg_date", "member_games"))


def dealt_by_row(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """Deal equal rows to one partition, in partitions of about ``rows`` rows, up to ten times that in large tables.

    Whole rows seldom repeat, so combining them before the shuffle would hold most of an input file in memory. Dealt
    first, a task holds the rows of one partition. Spark writes up to 200 partitions straight to disk but sorts for more
    in memory, so that number is only passed where partitions would grow too large.
    """
    n = df.count()
    return df.repartition(max(1, min(-(-n // rows), 200), -(-n // (10 * rows))), *df.columns)


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Each distinct row once (nulls equal to nulls), every other row untouched."""
    return dealt_by_row(df).distinct()


def pick_one(df: DataFrame, keys: list[str], order: list[tuple[str, str]]) -> DataFrame:
    """The top row per key under an explicit total order, e.g. ``[("os", "desc"), ("log_date", "asc")]``.

    Built as ``min`` of a struct (descending columns negated when numeric, or ranked by a descending flag for
    strings through a two-step aggregate), so it combines map-side; remaining columns break ties, so the survivor
    is deterministic.
    """
    rest = [c for c in df.columns if c not in keys and c not in [o for o, _ in order]]
    fields = []
    for col, how in order:
        c = F.col(col)
        if how == "asc":
            fields += [c.isNull().alias(f"_n_{col}"), c.alias(col)]
        else:
            dt_ = df.schema[col].dataType.simpleString()
            if dt_ in ("string", "binary"):
                raise ValueError("descending string order: use the two-step form of _pick_first_by_os")
            neg = -micros(c) if dt_.startswith("timestamp") else -c
            fields += [c.isNull().alias(f"_n_{col}"), neg.alias(f"_d_{col}"), c.alias(col)]
    packed = F.min(F.struct(*fields, *[F.col(r) for r in rest])).alias("_p")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_p.{c}") for c in [o for o, _ in order] + rest])


def combine_activity(*feeds: tuple[DataFrame, str]) -> DataFrame:
    """Concatenate login and logout feeds, each tagged with its action (``(frame, action)`` pairs)."""
    out = None
    for df, action in feeds:
        tagged = df.withColumn("action", F.lit(action))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out
