"""Marketing attribution: installs from the push, pull and app-open feeds, matched to new accounts by device id,
then installs, registrations and revenue per platform, media source group and campaign.

Matching on "any of several ids" is an ``OR`` join, which Spark can only run as a nested loop; both sides are
unpivoted to ``(game_code, id value)`` rows instead, so matching is one equi-join on the id value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import dims
from playmetrics.functions import parse as P
from playmetrics.functions.lookups import lookup_join
from playmetrics.operators import lifecycle as lc

INSTALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
SHIFTED_FEEDS = ("push", "pull")


def install_time(offset_hours: int = 7):
    """Report-time install time: vendor push and pull times are UTC and shifted; app opens are already local."""
    t = P.to_ntz(F.col("install_time"), INSTALL_TIME_FORMAT)
    return F.when(F.col("feed").isin(*SHIFTED_FEEDS), F.timestamp_add("HOUR", F.lit(offset_hours), t)).otherwise(t)


def _ids():
    """Comparable ids of an install row: upper-cased, '_' as '-', blank as null, the other platform's blanked."""
    plat = F.lower(F.col("platform"))
    ios, android = plat == "ios", plat == "android"
    none = F.lit(None).cast("string")
    return (F.when(android, none).otherwise(dims.device_id(F.col("idfa"))).alias("idfa"),
            F.when(ios, none).otherwise(dims.device_id(F.col("android_id"))).alias("android_id"),
            F.when(ios, none).otherwise(dims.device_id(F.col("advertising_id"))).alias("advertising_id"))


def normalize_installs(events: DataFrame) -> DataFrame:
    """One schema for all feeds: report-time install time, lower-case platform and comparable device ids."""
    return events.select("game_code", "feed", "event_type", "app_id", "tracker_id",
                         F.lower(F.col("platform")).alias("platform"), install_time().alias("install_time"),
                         *_ids(), "media_source", "campaign")


def install_ledger(events: DataFrame) -> DataFrame:
    """Each tracked device once: its earliest primary install or reinstall, else its earliest app open."""
    n = normalize_installs(events)
    primary = F.col("feed").isin(*SHIFTED_FEEDS) & F.col("event_type").isin("install", "reinstall")
    rows = n.where(primary | (F.col("feed") == "open"))
    pick = F.min(F.struct((~primary).alias("_open"), F.col("install_time").isNull().alias("_nt"), "install_time",
                          "feed", "platform", "media_source", "campaign"))
    return (rows.groupBy("game_code", "tracker_id").agg(pick.alias("_p"))
            .select("game_code", "tracker_id", "_p.feed", "_p.install_time", "_p.platform", "_p.media_source",
                    "_p.campaign"))


def append_ledger(stored: DataFrame, ledger: DataFrame) -> DataFrame:
    """Devices of ``ledger`` not yet in ``stored``; appending them keeps each device's first entry."""
    return ledger.join(stored.select("game_code", "tracker_id"), ["game_code", "tracker_id"], "left_anti")


def install_ids(events: DataFrame) -> DataFrame:
    """Installs unpivoted to ``(game_code, match_id, install columns)``, one row per distinct id of a row."""
    ids = F.array_distinct(F.filter(F.array(*_ids(), F.col("tracker_id")), lambda x: x.isNotNull()))
    return events.select("game_code", F.explode(ids).alias("match_id"), "tracker_id",
                         install_time().alias("install_time"), "platform", "media_source", "campaign")


def new_account_devices(activity: DataFrame, history: DataFrame, span: tuple[str, str]) -> DataFrame:
    """New accounts of the span with the comparable ids of their devices on the registration day."""
    start, end = span
    reg = lc.registrations(activity, history).where(
        F.col("reg_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    devs = (activity.where(F.col("id").isNotNull())
            .select("game_code", "id", lc.day_of("log_date").alias("reg_date"),
                    dims.device_id(F.col("did")).alias("match_id"))
            .where(F.col("match_id").isNotNull()).distinct())
    return reg.join(devs, ["game_code", "id", "reg_date"], "inner")


def attribute_users(activity: DataFrame, history: DataFrame, events: DataFrame,
                    span: tuple[str, str]) -> DataFrame:
    """Every distinct install matching a new account on any shared device id."""
    acc = new_account_devices(activity, history, span)
    return (acc.join(install_ids(events), ["game_code", "match_id"], "inner")
            .select("game_code", "id", "reg_date", "tracker_id", "install_time", "platform", "media_source",
                    "campaign").distinct())


def media_groups(df: DataFrame, media: DataFrame, col: str = "media_source") -> DataFrame:
    """Adds ``source``: the media lookup group of the lower-cased, space-free name, else ``others``."""
    m = media.groupBy(F.col("media_source").alias("_key")).agg(F.min("source").alias("_src"))
    j = lookup_join(df, m, dims.media_key(F.col(col)) == F.col("_key"), "left")
    return j.withColumn("source", F.coalesce(F.col("_src"), F.lit("others"))).drop("_key", "_src")


def earliest_install(attributed: DataFrame) -> DataFrame:
    """Per account the matching install with the earliest install time, ties broken by the smallest tracker id."""
    pick = F.min(F.struct(F.col("install_time").isNull().alias("_nt"), "install_time", "tracker_id", "platform",
                          "media_source", "campaign"))
    return (attributed.groupBy("game_code", "id", "reg_date").agg(pick.alias("_p"))
            .select("game_code", "id", "reg_date", "_p.install_time", "_p.tracker_id", "_p.platform",
                    "_p.media_source", "_p.campaign"))


def attributed_accounts(activity, history, events, media, span) -> DataFrame:
    """New accounts credited to their earliest matching install, with report groups."""
    first = earliest_install(attribute_users(activity, history, events, span))
    return (media_groups(first, media)
            .withColumn("platform", F.lower("platform"))
            .withColumn("campaign", dims.campaign_or_others(F.col("campaign"))))


def campaign_registrations(activity, history, events, media, span) -> DataFrame:
    a = attributed_accounts(activity, history, events, media, span)
    same_day = F.to_date("install_time") == F.col("reg_date")
    return (a.groupBy("game_code", "reg_date", "platform", "source", "campaign")
            .agg(F.count(F.lit(1)).alias("nru"), F.count_if(same_day).alias("nru0")))


def campaign_revenue(activity, history, events, media, payments, span, days=(1, 7, 30)) -> DataFrame:
    """Payers and net revenue per campaign from accounts registered in each rolling window, dated by the
    registration day, with the report day kept as ``as_of``.

    A payment of an account registered on R and paid on P counts for the report days ``max(R, P) .. min(R, P)+N-1``
    (at most N of them), so each payer-day is expanded to those days only.
    """
    start, end = span
    a = attributed_accounts(activity, history, events, media, span)
    pay = (payments.where(F.col("id").isNotNull())
           .groupBy("game_code", "id", lc.day_of("log_date").alias("pay_date"))
           .agg(F.sum("net_amt").alias("net")))
    j = a.join(pay, ["game_code", "id"], "inner")
    lo, hi = F.least("reg_date", "pay_date"), F.greatest("reg_date", "pay_date")
    parts = []
    for n in days:
        parts.append(j.where(hi <= F.date_add(lo, n - 1))
                     .select("*", F.lit(f"a{n}").alias("timing"),
                             F.explode(F.sequence(hi, F.date_add(lo, n - 1))).alias("as_of")))
    x = parts[0]
    for p in parts[1:]:
        x = x.unionByName(p)
    x = x.where(F.col("as_of").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return (x.groupBy("game_code", "as_of", "timing", "reg_date", "platform", "source", "campaign")
            .agg(F.count_distinct("id").alias("payers"), F.sum("net").alias("net")))


def install_day(offset_hours: int = 7):
    return F.to_date(install_time(offset_hours))


def campaign_report_by_user(events: DataFrame, payments: DataFrame) -> DataFrame:
    """Installs carrying an account id: installs, new users and the users' whole gross per campaign; every
    matching campaign is credited."""
    e = events.where(F.col("user_id").isNotNull() & F.col("platform").isNotNull()
                     & F.col("media_source").isNotNull() & (F.col("media_source") != ""))
    g = e.select("game_code", install_day().alias("install_day"), F.lower("platform").alias("platform"),
                 "media_source", F.coalesce("campaign", F.lit("others")).alias("campaign"), "tracker_id", "user_id")
    keys = ["game_code", "install_day", "platform", "media_source", "campaign"]
    counts = g.groupBy(*keys).agg(F.count_distinct("tracker_id").alias("installs"),
                                  F.count_distinct("user_id").alias("nru0"))
    rev = (payments.where(F.col("id").isNotNull()).groupBy("game_code", F.col("id").alias("user_id"))
           .agg(F.sum("gross_amt").alias("gross")))
    users = g.select(*keys, "user_id").distinct().join(rev, ["game_code", "user_id"], "left")
    revenue = users.groupBy(*keys).agg(F.coalesce(F.sum("gross"), F.lit(0.0)).alias("revenue"))
    return counts.join(revenue, keys, "left").select(*keys, "installs", "nru0",
                                                     F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def install_revenue(events, payments, activity, history, span, horizon: int = 7) -> DataFrame:
    """Per day, platform and source: install rows, and the net revenue in the next ``horizon`` days of accounts
    that installed and registered that day."""
    start, end = span
    e = events.select("game_code", install_day().alias("day"), F.lower("platform").alias("platform"),
                      F.coalesce("media_source", F.lit("others")).alias("media_source"), "user_id")
    e = e.where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    keys = ["game_code", "day", "platform", "media_source"]
    counts = e.groupBy(*keys).agg(F.count(F.lit(1)).alias("installs"))
    reg = lc.registrations(activity, history).withColumnRenamed("id", "user_id")
    users = (e.where(F.col("user_id").isNotNull()).select(*keys, "user_id").distinct()
             .join(reg, ["game_code", "user_id"], "inner").where(F.col("reg_date") == F.col("day")))
    pay = (payments.where(F.col("id").isNotNull())
           .groupBy("game_code", F.col("id").alias("user_id"), lc.day_of("log_date").alias("pay_date"))
           .agg(F.sum("net_amt").alias("net")))
    rev = (users.join(pay, ["game_code", "user_id"], "inner")
           .where(F.col("pay_date").between(F.col("day"), F.date_add("day", horizon - 1)))
           .groupBy(*keys).agg(F.sum("net").alias("revenue")))
    return counts.join(rev, keys, "left").select(*keys, "installs", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def installs_by_month_and_source(events: DataFrame, offset_hours: int = 7) -> DataFrame:
    e = events.where(F.col("event_type").isin("install", "reinstall"))
    t = F.timestamp_add("HOUR", F.lit(offset_hours), P.to_ntz(F.col("install_time"), INSTALL_TIME_FORMAT))
    src = F.lower(F.trim("media_source"))
    return (e.groupBy("game_code", F.trunc(F.to_date(t), "month").alias("month"),
                      F.when(src.isNull() | (src == ""), F.lit("organic")).otherwise(src).alias("source"))
            .agg(F.count_distinct("tracker_id").alias("installs"), F.count(F.lit(1)).alias("rows")))


def daily_installs(events: DataFrame, media: DataFrame) -> DataFrame:
    e = events.where(F.col("feed").isin(*SHIFTED_FEEDS) & (F.col("event_type") == "install"))
    e = media_groups(e.select("game_code", install_day().alias("day"), F.lower("platform").alias("platform"),
                              "media_source", dims.campaign_or_others(F.col("campaign")).alias("campaign"),
                              "tracker_id"), media)
    return (e.groupBy("game_code", "day", "platform", "source", "campaign")
            .agg(F.count_distinct("tracker_id").alias("installs")))


def map_media_sources(events: DataFrame, media: DataFrame) -> DataFrame:
    names = events.select("media_source").distinct()
    return media_groups(names, media).select("media_source", "source")


def extract_campaigns(events: DataFrame) -> DataFrame:
    """Referrer pairs decoded once: source from the last ``pid`` (or ``utm_medium`` not containing ``(not``),
    campaign from the last ``c``, channel from the last ``utm_source``."""
    e = events.where(F.col("referrer").isNotNull())
    pairs = F.expr("filter(transform(filter(split(try_url_decode(referrer), '&', -1), p -> instr(p, '=') > 0),"
                   " p -> named_struct('k', substring_index(p, '=', 1), 'v', substr(p, instr(p, '=') + 1))),"
                   " x -> x.v <> '')")
    e = e.select("game_code", "tracker_id", pairs.alias("_kv"))

    def last(cond):
        return F.try_element_at(F.filter("_kv", cond), F.lit(-1)).getField("v")

    source = last(lambda x: (x.k == "pid") | ((x.k == "utm_medium") & (F.instr(x.v, "(not") == 0)))
    return e.select("game_code", "tracker_id", F.coalesce(source, F.lit("others")).alias("source"),
                    F.coalesce(last(lambda x: x.k == "c"), F.lit("others")).alias("campaign"),
                    F.coalesce(last(lambda x: x.k == "utm_source"), F.lit("organic")).alias("channel"))
