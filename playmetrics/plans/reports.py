"""KPI reports as long tables of numeric KPI ids.

``kpi_id = family base + timing offset``. The report for a game and day is one plan: each family is computed for
the chosen timings with the window operators (restricted to that report day, with the game filter pushed into the
scans), unpivoted to ``(kpi, value)`` rows and unioned. With ``closed_only`` a calendar timing is reported only on
the last day of its period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions import dims
from playmetrics.functions import timing as tm
from playmetrics.operators import groups as grp
from playmetrics.operators import kpis, marketing
from playmetrics.operators import lifecycle as lc
from playmetrics.operators import profiles as pr
from playmetrics.operators import windows as win

# KPI family base ids; the timing offset is added to each.
KPI_BASE = {
    "active": 10000, "registered": 11000, "total_registered": 61000, "acu": 30000, "pcu": 31000,
    "playing_time": 34000,
    "payers": 15000, "net": 16000, "gross": 52000,
    "first_payers": 19000, "first_net": 20000, "first_gross": 53000,
    "new_payers": 25000, "new_net": 26000, "new_gross": 54000,
    "new_user_retention": 28000, "user_retention": 29000, "payer_retention": 32000, "cohort_map": 35000,
    "mkt_payers": 56000, "mkt_revenue": 57000, "mkt_installs": 58000, "mkt_nru0": 59000, "mkt_nru": 60000,
}

REPORT_FAMILIES = ["active", "registered", "revenue", "first_charge", "new_user_revenue", "playing_time",
                   "concurrency", "user_retention", "new_user_retention", "payer_retention", "total_registered"]


# The KPIs of the families that report more than one, or one of another name.
FAMILY_KPIS = {"revenue": ["payers", "net", "gross"], "first_charge": ["first_payers", "first_net", "first_gross"],
               "new_user_revenue": ["new_payers", "new_net", "new_gross"], "concurrency": ["acu", "pcu"]}


def report_scope(spark: SparkSession, game: str, day: str, timings: list[str] = tm.DEFAULT_TIMINGS,
                 families: list[str] = REPORT_FAMILIES, source: str = "ingame") -> DataFrame:
    """Every ``source, game_code, report_date, kpi_id`` that a report of these families and timings owns, whether or
    not it has rows."""
    ids = [KPI_BASE[k] + tm.TIMING_ID_OFFSET[t] for f in families for k in FAMILY_KPIS.get(f, [f])
           for t in timings if t in tm.TIMING_ID_OFFSET]
    return spark.range(1).select(F.lit(source).alias("source"), F.lit(game).alias("game_code"),
                                 F.lit(day).cast("date").alias("report_date"),
                                 F.explode(F.lit(ids).cast("array<int>")).alias("kpi_id"))


def _long(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """Unpivot measure columns to ``(kpi, kpi_id, value)`` rows."""
    rows = F.explode(F.array(*[F.struct(F.lit(k).alias("kpi"), F.col(c).cast("double").alias("value"))
                               for k, c in measures.items()])).alias("_m")
    out = df.select(*keys, "timing", rows).select(*keys, "timing", "_m.kpi", "_m.value")
    offsets = F.create_map(*[x for t, o in tm.TIMING_ID_OFFSET.items() for x in (F.lit(t), F.lit(o))])
    base = F.create_map(*[x for k, b in KPI_BASE.items() for x in (F.lit(k), F.lit(b))])
    return out.withColumn("kpi_id", (F.element_at(base, F.col("kpi")) + F.try_element_at(offsets, F.col("timing")))
                          .cast("int"))


def profile_kpis(days: DataFrame) -> DataFrame:
    """``profiles.kpi_days`` as rows of ``game_code, label, timing, report_date, kpi, kpi_id, value``; sums of nothing are 0."""
    amounts = {"net": "net", "gross": "gross", "time": "net", "retention": "100.0D * rows / users"}

    def values(family: str) -> str:
        return ", ".join(f"""named_struct('kpi', '{k}', 'base', {KPI_BASE[k]}, 'value',
            cast({amounts.get(k.split("_")[-1], "users")} AS double))""" for k in FAMILY_KPIS.get(family, [family]))

    cases = " ".join(f"WHEN '{f}' THEN array({values(f)})" for f in [*pr.FAMILIES, "playing_time"])
    offsets = F.expr("map(" + ", ".join(f"'{t}', {o}" for t, o in tm.TIMING_ID_OFFSET.items()) + ")")
    keys = ["game_code", "label", "timing", "report_date"]
    return days.select(*keys, F.explode(F.expr(f"CASE family {cases} END")).alias("_k")).select(
        *keys, "_k.kpi", (F.col("_k.base") + F.try_element_at(offsets, F.col("timing"))).alias("kpi_id"), "_k.value")


def with_zeros(found: DataFrame, families: list[str], timings: list[str]) -> DataFrame:
    """A row for every KPI of the games and days in ``found``, 0 if it has none. Playing time and payer retention, which mean
    nothing without logouts or payers, stay out where they are missing."""
    rolling = [t for t in timings if tm.rolling_days(t) is not None]
    def timings_of(family: str) -> list[str]:
        if family == "total_registered":
            return [t for t in timings if t == "a1"]
        return rolling if family.endswith("retention") else timings

    def wanted(family: str, k: str, t: str) -> str:
        number = KPI_BASE[k] + tm.TIMING_ID_OFFSET[t] if t in tm.TIMING_ID_OFFSET else "null"
        none = "null" if family in ("playing_time", "payer_retention") else "0"
        return f"struct('{t}' AS timing, '{k}' AS kpi, cast({number} AS int) AS kpi_id, cast({none} AS double) AS none)"

    every = ", ".join(wanted(f, k, t) for f in families for k in FAMILY_KPIS.get(f, [f]) for t in timings_of(f))
    keys = ["game_code", "report_date"]
    entry = F.struct(F.concat_ws(" ", "kpi", "timing"), "value")
    by_name = found.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias("_values"))
    rows = by_name.select(*keys, "_values", F.explode(F.expr(f"array({every})")).alias("_k"))
    value = F.coalesce(F.try_element_at("_values", F.concat_ws(" ", "_k.kpi", "_k.timing")), F.col("_k.none"))
    return rows.select(*keys, "_k.timing", "_k.kpi", "_k.kpi_id", value.alias("value")).where(F.col("value").isNotNull())


def labelled_report(activity: DataFrame, payments: DataFrame, history: DataFrame, daily: DataFrame, timings: list[str],
                    span: tuple[str, str]) -> DataFrame:
    """Every game's KPIs by a label of its accounts, for all days of the span: ``profile_kpis`` rows with labels.

    ``daily`` holds the accounts' labels by day (``profiles.daily_labels``). In each window an account counts under its latest
    label there, or ``other``, so labels add up to the game.
    """
    first = pr.first_day(span, timings)
    accounts = pr.account_profiles(activity, payments, history, first, span[1])
    accounts = pr.with_labels(accounts, daily.where(F.col("day").between(first, span[1])))
    families = [f for f in pr.FAMILIES if f != "total_registered"]
    return profile_kpis(pr.kpi_days(accounts, timings, span, families))


def device_report(activity: DataFrame, payments: DataFrame, history: DataFrame, timings: list[str],
                  span: tuple[str, str]) -> DataFrame:
    """Every game's KPIs counted by device, as ``game_code, report_date, kpi_id, value`` with a row for every KPI and day.

    Blank device ids don't count, but payments without a device still add revenue.
    """
    def by_device(df: DataFrame) -> DataFrame:
        return df.withColumn("id", F.when(F.trim("did") != "", F.col("did")))

    families = [f for f in pr.FAMILIES if not f.endswith("retention")]
    devices = pr.account_profiles(*map(by_device, (activity, payments, history)), pr.first_day(span, timings), span[1])
    found = profile_kpis(pr.kpi_days(devices, timings, span, families))
    ids = [KPI_BASE[k] + tm.TIMING_ID_OFFSET[t] for f in families for k in FAMILY_KPIS.get(f, [f]) for t in timings
           if f != "total_registered" or t == "a1"]
    games = activity.select("game_code").unionByName(payments.select("game_code")).distinct()
    every = games.select("game_code", tm.report_days(*span).alias("report_date")).select(
        "*", F.explode(F.array(*map(F.lit, ids))).alias("kpi_id"))
    keys = ["game_code", "report_date", "kpi_id"]
    return every.join(found, keys, "left").select(*keys, F.coalesce("value", F.lit(0.0)).alias("value"))


def earliest_day(day: str, timings: list[str]) -> str:
    """The first day any window (or retention cohort day) of ``timings`` ending on ``day`` needs."""
    import datetime as dt
    starts = [tm.window_start_literal(day, t) for t in timings]
    lags = [tm.rolling_days(t) for t in timings if tm.rolling_days(t) is not None]
    if lags:
        starts.append((dt.date.fromisoformat(day) - dt.timedelta(days=max(lags))).isoformat())
    return min(starts + [day])


def pruned(df: DataFrame, day: str, timings: list[str]) -> DataFrame:
    """Rows whose event day can fall in a window of ``timings`` ending on ``day``; the range on ``log_date``
    reaches the Parquet scan. The load day ``ds`` is not used: nothing guarantees a row is loaded on or after its
    event day."""
    lo = F.lit(earliest_day(day, timings)).cast("timestamp_ntz")
    hi = F.lit(day).cast("date")
    return df.where((F.col("log_date") >= lo) & (F.col("log_date") < F.date_add(hi, 1).cast("timestamp_ntz")))


def _closed(timings: list[str], day: str, closed_only: bool) -> list[str]:
    return [t for t in timings if not closed_only or tm.is_period_end(day, t)]


def daily_kpi_report(activity: DataFrame, payments: DataFrame, ccu: DataFrame, history: DataFrame, game: str,
                     day: str, timings: list[str] = tm.DEFAULT_TIMINGS, families: list[str] = REPORT_FAMILIES,
                     closed_only: bool = False, source: str = "ingame", known: DataFrame | None = None) -> DataFrame:
    """Chosen KPI families x timings for one game and day as one long table.

    All families but concurrency come from one row per account, so each fact table is read once. With ``known`` (the
    stored first-seen / first-paid table) the scans are limited to the dates the report's windows need.
    """
    def only(df):
        return df.where(F.col("game_code") == game)
    span, ts = (day, day), _closed(timings, day, closed_only)
    keys = ["game_code", "report_date", "timing", "kpi", "kpi_id", "value"]
    parts = []
    counted = [f for f in families if f != "concurrency"]
    if counted and ts:
        sums, runs = pr.playing_time_runs(ts, day) if "playing_time" in counted else ({}, [])
        accounts = pr.account_profiles(only(activity), only(payments), only(history), pr.first_day(span, ts), day,
                                       only(known) if known is not None else None, sums)
        found = profile_kpis(pr.kpi_days(accounts, ts, span, counted, runs))
        parts.append(with_zeros(found, counted, ts).select(*keys))
    if "concurrency" in families and "a1" in ts:
        conc = (kpis.game_concurrency(only(ccu)).where(F.col("day") == F.lit(day).cast("date"))
                .select("game_code", F.col("day").alias("report_date"), F.lit("a1").alias("timing"), "acu", "pcu"))
        parts.append(_long(conc, ["game_code", "report_date"], {"acu": "acu", "pcu": "pcu"}).select(*keys))
    if not parts:
        raise ValueError(f"no KPI family or timing to report for {day}")
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select(F.lit(source).alias("source"), *keys, F.localtimestamp().alias("created"))


def dimension(df: DataFrame, by: str, merges: DataFrame | None = None) -> DataFrame:
    """Adds the ``grp`` column for a report dimension; null or blank groups become ``other``."""
    if by == "server":
        return grp.merged_server(df, merges).withColumn("grp", F.col("sid"))
    if by == "os":
        return df.withColumn("grp", dims.blank_to(dims.os_class(F.col("os"))))
    if by == "channel":
        return df.withColumn("grp", dims.blank_to(F.col("channel")))
    if by == "package":
        return df.withColumn("grp", dims.blank_to(F.col("package_name")))
    raise ValueError(f"unknown dimension {by!r}")


def group_kpi_report(activity: DataFrame, payments: DataFrame, ccu: DataFrame, history: DataFrame,
                     merges: DataFrame, game: str, day: str, timing: str, by: str = "server",
                     attrs: DataFrame | None = None, source: str = "ingame") -> DataFrame:
    """Per-game KPIs recomputed per server, OS, channel, package or mapped attribute for one game, day and timing.

    The user must come back in the same group to count as retained; first charge and registration are judged
    game-wide and grouped by the row's own group.

    By ``attribute``, every account counts under its latest label in the window. ``attrs`` then holds the labels by day
    (``game_code, day, id, label``).
    """
    def only(df):
        return df.where(F.col("game_code") == game)
    if by == "attribute":
        rows = labelled_report(only(activity), only(payments), only(history), only(attrs), [tm.check(timing)], (day, day))
        return rows.select(F.lit(source).alias("source"), "game_code", "report_date", "timing", F.lit(by).alias("group_dim"),
                           F.col("label").alias("group_value"), "kpi", "kpi_id", "value",
                           F.localtimestamp().alias("created"))
    span, ts, g = (day, day), [tm.check(timing)], ["game_code", "grp"]
    # Registration and first payment need all history; every windowed count only the dates its window reaches.
    a_all, h = only(activity), only(history)
    a = dimension(pruned(a_all, day, ts), by, merges)
    p = dimension(pruned(only(payments), day, ts), by, merges)
    keys = ["game_code", "grp", "report_date"]
    if by == "os":
        # Actives keep one OS per account in the window (ios over android over blank), so OS groups add up.
        act = (grp.os_active_users(pruned(a_all, day, ts), span, ts)
               .withColumn("grp", dims.blank_to(F.col("os"))).drop("os"))
    else:
        act = kpis.active_users(a, span, ts, groups=g, spine=False)
    parts = [_long(act, keys, {"active": "active"})]
    reg = lc.registrations(a_all, h)
    reg_rows = a.where(F.col("id").isNotNull()).select("game_code", "id", lc.day_of("log_date").alias("reg_date"),
                                                        "grp")
    pairs = reg.join(reg_rows, ["game_code", "id", "reg_date"], "left").withColumn(
        "grp", F.coalesce("grp", F.lit("other")))
    pairs = pairs.where(F.col("reg_date") >= F.lit(earliest_day(day, ts)).cast("date"))
    parts.append(_long(win.distinct_over_windows(pairs, g, "id", "reg_date", ts, span, value="registered"), keys,
                       {"registered": "registered"}))
    parts.append(_long(kpis.revenue_window(p, span, ts, groups=g, spine=False), keys,
                       {"payers": "payers", "net": "net", "gross": "gross"}))
    parts.append(_long(kpis.new_user_revenue(a_all, h, p, span, ts, groups=g, spine=False), keys,
                       {"new_payers": "payers", "new_net": "net", "new_gross": "gross"}))
    fp = lc.first_paid(only(payments), h)
    sel = (p.where(F.col("id").isNotNull()).withColumn("day", lc.day_of("log_date"))
           .join(fp, ["game_code", "id"], "inner"))
    fc = kpis.revenue_of_selected(sel, "first_paid", g, span, ts, None).where(F.col("_rows") > 0)
    parts.append(_long(fc, keys, {"first_payers": "payers", "first_net": "net", "first_gross": "gross"}))
    n = tm.rolling_days(timing)
    if n is not None:
        ad = a.withColumn("day", lc.day_of("log_date"))
        parts.append(_long(win.retention(ad, ad, g, "id", "day", [n], span), keys, {"user_retention": "rate"}))
        cohort = ad.join(reg, ["game_code", "id"]).where(F.col("day") == F.col("reg_date"))
        parts.append(_long(win.retention(cohort, ad, g, "id", "day", [n], span), keys,
                           {"new_user_retention": "rate"}))
        pd_ = p.withColumn("day", lc.day_of("log_date"))
        fpc = pd_.join(lc.first_paid(only(payments), h), ["game_code", "id"]).where(
            F.col("day") == F.col("first_paid"))
        parts.append(_long(win.retention(fpc, pd_, g, "id", "day", [n], span), keys,
                           {"payer_retention": "rate"}))
    if by == "server" and timing == "a1":
        conc = (grp.server_concurrency(only(ccu), merges).where(F.col("day") == F.lit(day).cast("date"))
                .select("game_code", F.col("sid").alias("grp"), F.col("day").alias("report_date"),
                        F.lit("a1").alias("timing"), "acu", "pcu"))
        parts.append(_long(conc, keys, {"acu": "acu", "pcu": "pcu"}))
    out = parts[0]
    for x in parts[1:]:
        out = out.unionByName(x)
    return out.select(F.lit(source).alias("source"), "game_code", "report_date", "timing",
                      F.lit(by).alias("group_dim"), F.col("grp").alias("group_value"), "kpi", "kpi_id", "value",
                      F.localtimestamp().alias("created"))


def marketing_kpi_report(activity, history, events, media, payments, game: str, day: str,
                         span_start: str | None = None, source: str = "marketing") -> DataFrame:
    """Installs, new accounts, same-day-install new accounts, payers and revenue per platform, source and
    campaign for one game and day."""
    def only(df):
        return df.where(F.col("game_code") == game)
    d = F.lit(day).cast("date")
    keys = ["game_code", "report_date", "platform", "source", "campaign"]
    inst = (marketing.daily_installs(only(events), media).where(F.col("day") == d)
            .withColumnRenamed("day", "report_date").withColumn("timing", F.lit("a1")))
    span = (span_start or day, day)
    regs = (marketing.campaign_registrations(only(activity), only(history), only(events), media, span)
            .where(F.col("reg_date") == d).withColumnRenamed("reg_date", "report_date")
            .withColumn("timing", F.lit("a1")))
    rev = (marketing.campaign_revenue(only(activity), only(history), only(events), media, only(payments), span)
           .where(F.col("as_of") == d)
           .groupBy("game_code", F.col("as_of").alias("report_date"), "timing", "platform", "source", "campaign")
           .agg(F.sum("payers").alias("payers"), F.sum("net").alias("net")))
    out = (_long(inst, keys, {"mkt_installs": "installs"})
           .unionByName(_long(regs, keys, {"mkt_nru": "nru", "mkt_nru0": "nru0"}))
           .unionByName(_long(rev, keys, {"mkt_payers": "payers", "mkt_revenue": "net"})))
    return out.select(F.lit(source).alias("source"), "game_code", "report_date", "platform",
                      F.col("source").alias("media_group"), "campaign", "timing", "kpi", "kpi_id", "value",
                      F.localtimestamp().alias("created"))
