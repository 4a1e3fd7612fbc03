"""Joins that add attributes to facts: device fields borrowed from activity, role owners, latest attributes,
acquisition channels and uploaded role lists.

Every lookup side is reduced to one row per join key before the join, so no join multiplies revenue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import dims
from playmetrics.functions.lookups import lookup_join
from playmetrics.operators.lifecycle import day_of

BORROWED = ["os", "device", "did"]


def enrich_payments(payments: DataFrame, activity: DataFrame, columns: list[str] = BORROWED) -> DataFrame:
    """Fill missing device columns of each payment from one same-day activity row of the account.

    When the payment names its role, only rows of that role qualify. The chosen row has the greatest ``os``
    (null last). Values the payment already has are kept, so this must run before defaults are filled in.
    """
    def col(c):
        return F.col(c) if c in activity.columns else F.lit(None).cast("string").alias(c)
    pick = F.max(F.struct(col("os").isNotNull().alias("_has"), *[col(c) for c in columns])).alias("_c")
    a = activity.where(F.col("id").isNotNull()).withColumn("_day", day_of("log_date"))
    by_id = a.groupBy("game_code", "_day", "id").agg(pick)
    by_role = a.where(F.col("rid").isNotNull()).groupBy("game_code", "_day", "id", "rid").agg(pick)
    p = payments.withColumn("_day", day_of("log_date"))
    b1 = by_id.select(F.col("game_code").alias("_g1"), F.col("_day").alias("_d1"), F.col("id").alias("_i1"),
                      F.col("_c").alias("_c1"))
    b2 = by_role.select(F.col("game_code").alias("_g2"), F.col("_day").alias("_d2"), F.col("id").alias("_i2"),
                        F.col("rid").alias("_r2"), F.col("_c").alias("_c2"))
    j = p.join(b1, (F.col("game_code") == F.col("_g1")) & (F.col("_day") == F.col("_d1"))
               & (F.col("id") == F.col("_i1")) & F.col("rid").isNull(), "left")
    j = j.join(b2, (F.col("game_code") == F.col("_g2")) & (F.col("_day") == F.col("_d2"))
               & (F.col("id") == F.col("_i2")) & (F.col("rid") == F.col("_r2")), "left")
    chosen = F.coalesce(F.col("_c1"), F.col("_c2"))
    out = j
    for c in columns:
        # A column the payment feed lacks is borrowed whole; a present one only where it is null.
        out = out.withColumn(c, F.coalesce(F.col(c), chosen.getField(c)) if c in payments.columns
                             else chosen.getField(c))
    return out.drop("_day", "_g1", "_d1", "_i1", "_c1", "_g2", "_d2", "_i2", "_r2", "_c2")


def role_owners(activity: DataFrame) -> DataFrame:
    """``(game_code, rid, account)``: the account owning each role (the smallest if a role maps to several)."""
    return (activity.where(F.col("rid").isNotNull() & F.col("id").isNotNull())
            .groupBy("game_code", "rid").agg(F.min("id").alias("account")))


def resolve_accounts(events: DataFrame, activity: DataFrame, how: str = "left") -> DataFrame:
    """Give each event the account that owns its role; ``how='inner'`` drops events of unknown roles."""
    return events.join(role_owners(activity), ["game_code", "rid"], how)


def latest_attribute(df: DataFrame, value: str, start: str, end: str) -> DataFrame:
    """Per account active in ``[start, end]``: ``value`` of its latest row with a non-null value (greatest value on
    a time tie, null if none) and the number of days it was active."""
    w = df.where(F.col("id").isNotNull() & day_of("log_date").between(F.lit(start).cast("date"),
                                                                       F.lit(end).cast("date")))
    best = F.max(F.when(F.col(value).isNotNull(), F.struct("log_date", value)))
    return (w.groupBy("game_code", "id")
            .agg(best.getField(value).alias(value),
                 F.count_distinct(day_of("log_date")).cast("int").alias("active_days")))


def attach_attribute(df: DataFrame, attrs: DataFrame, value: str, start: str, end: str) -> DataFrame:
    """Label every row of ``df`` with its account's latest ``value`` from ``attrs`` within the window."""
    latest = latest_attribute(attrs, value, start, end).drop("active_days")
    return df.join(latest, ["game_code", "id"], "left")


def attach_channel(logins: DataFrame, bridge: DataFrame, referrals: DataFrame) -> DataFrame:
    """Acquisition channel per login: game account -> SDK account (``bridge``: game_code, id, sdk_id, guest) ->
    channel (``referrals``: sdk_id, channel). Blank or ``0`` becomes ``guest`` for guest accounts, else
    ``organic``."""
    b = bridge.groupBy("game_code", "id").agg(F.min("sdk_id").alias("sdk_id"), F.max("guest").alias("guest"))
    r = referrals.groupBy("sdk_id").agg(F.max("channel").alias("_ref_channel"))
    j = logins.join(b, ["game_code", "id"], "left").join(r, "sdk_id", "left")
    ch = F.col("_ref_channel")
    blank = ch.isNull() | (F.trim(ch) == "") | (F.trim(ch) == "0")
    return j.withColumn("acquisition_channel", F.when(blank & F.coalesce(F.col("guest"), F.lit(False)), "guest")
                        .when(blank, "organic").otherwise(ch)).drop("_ref_channel")


def enrich_role_list(roles: DataFrame, payments: DataFrame, activity: DataFrame) -> DataFrame:
    """An uploaded list of ``(game_code, rid)`` with summed gross revenue (0 if none) and last known level."""
    rev = (payments.where(F.col("rid").isNotNull()).groupBy("game_code", "rid")
           .agg(F.sum("gross_amt").alias("revenue")))
    lvl = (activity.where(F.col("rid").isNotNull() & F.col("level").isNotNull()).groupBy("game_code", "rid")
           .agg(F.max(F.struct("log_date", "level")).getField("level").alias("last_level")))
    return (roles.select("game_code", "rid").distinct().join(rev, ["game_code", "rid"], "left")
            .join(lvl, ["game_code", "rid"], "left")
            .select("game_code", "rid", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "last_level"))


def normalize_dimensions(df: DataFrame) -> DataFrame:
    """Distinct ``(os, channel)`` pairs with their report groups."""
    return df.select("os", "channel").distinct().select(
        "os", "channel", dims.os_group(F.col("os")).alias("os_group"),
        dims.channel_group(F.col("channel")).alias("channel_group"))


# Device-name prefixes and the brands they imply, checked in this order (case-sensitive).
BRAND_PREFIXES = [("SM-", "samsung"), ("Redmi", "xiaomi"), ("M2", "xiaomi"), ("CPH", "oppo"), ("RMX", "realme"),
                  ("vivo", "vivo"), ("Pixel", "google"), ("iPhone", "apple"), ("iPad", "apple")]


def classify_brands(df: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Brand per distinct ``(os, device)``: apple for iOS, else ``Build.BRAND=`` in the device text, else a name
    prefix, else the exact model table when given; no match is ''."""
    pairs = df.select("os", "device").distinct()
    dev = F.col("device")
    brand = F.when(F.lower(F.trim(F.col("os"))).isin("ios", "iphone", "iphone os"), F.lit("apple"))
    brand = brand.when(dev.contains("Build.BRAND="),
                       F.lower(F.regexp_extract(dev, r"Build\.BRAND=([^;]*)", 1)))
    for prefix, name in BRAND_PREFIXES:
        brand = brand.when(dev.startswith(prefix), F.lit(name))
    pairs = pairs.withColumn("brand", brand)
    if models is not None:
        m = models.groupBy(F.col("model").alias("_model")).agg(F.min("brand").alias("_mb"))
        pairs = lookup_join(pairs, m, F.col("device") == F.col("_model"), "left").withColumn(
            "brand", F.coalesce("brand", "_mb")).drop("_model", "_mb")
    return pairs.withColumn("brand", F.coalesce(F.col("brand"), F.lit("")))
