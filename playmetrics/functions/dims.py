"""Dimension normalisation as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def blank_to(col: Column, default: str = "other") -> Column:
    """Null, empty or all-space values become ``default``; others stay as stored."""
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(default)).otherwise(col)


def os_group(os: Column) -> Column:
    """Lower-cased trimmed OS containing android -> android, ios or iphone -> ios, blank -> other, else itself."""
    v = F.lower(F.trim(os))
    return (F.when(os.isNull() | (v == ""), F.lit("other"))
            .when(v.contains("android"), F.lit("android"))
            .when(v.contains("ios") | v.contains("iphone"), F.lit("ios"))
            .otherwise(v))


def os_class(os: Column) -> Column:
    """Exact match after lower-casing (no trimming): android, or ios / iphone / iphone os as ios; else ''."""
    v = F.lower(os)
    return (F.when(v == "android", F.lit("android"))
            .when(v.isin("ios", "iphone", "iphone os"), F.lit("ios"))
            .otherwise(F.lit("")))


def os_rank(os_cls: Column) -> Column:
    """Preference when an account keeps one OS: ios over android over blank."""
    return F.when(os_cls == "ios", 2).when(os_cls == "android", 1).otherwise(0)


def platform(os: Column) -> Column:
    """Payment platform: android, ios (ios, iphone, iphone os) or other, after lower-casing."""
    v = F.lower(os)
    return (F.when(v == "android", F.lit("android"))
            .when(v.isin("ios", "iphone", "iphone os"), F.lit("ios"))
            .otherwise(F.lit("other")))


def channel_group(channel: Column) -> Column:
    """Blank -> other; a value with exactly one '.' gives the part before it; else as stored."""
    dots = F.length(channel) - F.length(F.regexp_replace(channel, r"\.", ""))
    return (F.when(channel.isNull() | (F.trim(channel) == ""), F.lit("other"))
            .when(dots == 1, F.substring_index(channel, ".", 1))
            .otherwise(channel))


def device_id(col: Column) -> Column:
    """Comparable device id: upper-cased, '_' as '-', blank as null (blank ids never match)."""
    v = F.upper(F.translate(col, "_", "-"))
    return F.when(col.isNull() | (F.trim(col) == ""), F.lit(None).cast("string")).otherwise(v)


def media_key(media_source: Column) -> Column:
    """Join key for the media lookup: lower-cased with every space removed."""
    return F.regexp_replace(F.lower(media_source), " ", "")


def campaign_or_others(campaign: Column) -> Column:
    return F.when(campaign.isNull() | (campaign == ""), F.lit("others")).otherwise(campaign)


def country(channel: Column) -> Column:
    """The country that a channel such as ``google_vn`` names behind its first ``_``; null if there is none."""
    part = F.get(F.split(channel, "_"), F.lit(1))
    return F.when(F.trim(part) != "", part)
