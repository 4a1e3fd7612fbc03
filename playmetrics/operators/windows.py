"""Exact metrics over rolling and calendar windows for every report day at once.

Distinct counts cannot be summed across days, and ``count(distinct) over (...)`` is not supported, so each metric is
reduced first to one row per ``(groups, key)`` with the key's set of days. From it follow, for every timing, the runs of
report days whose window holds one of these days. The runs of one key never overlap, so the number of keys in a window
equals the number of runs covering the report day: emit +1 and -1 at the runs' ends and take a running sum over a date
spine. Only one row per key is shuffled, for any number of timings and any window length; the deltas are aggregated
map-side before the second, tiny shuffle.

Additive measures (revenue, seconds, rows) are summed per ``(groups, day)`` first, then added at the first report
day whose window holds the day and removed after the last, in decimal, so running totals are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions import timing as tm
from playmetrics.operators import day_sets as ds


def _spine(groups_df: DataFrame, groups: list[str], span: tuple[str, str], timings: list[str]) -> DataFrame:
    return (groups_df.select(*groups).distinct()
            .select(*groups, tm.report_days(*span).alias("report_date"))
            .select(*groups, "report_date", F.explode(F.array(*[F.lit(t) for t in timings])).alias("timing")))


def _covered(lo: Column, hi: Column, timings: list[str]) -> tuple[Column, Column]:
    """Report days ``[start, end)`` whose window of the row's timing contains both days ``lo`` and ``hi``."""
    def cap(t):
        c = tm.coverage_cap(lo, t)
        if t in tm.CALENDAR_UNITS:
            unit = tm.CALENDAR_UNITS[t]
            c = F.when(tm.period_start(lo, unit) == tm.period_start(hi, unit), c).otherwise(hi)
        return c
    return hi, tm.timing_case(F.col("timing"), timings, cap)


def _explode_timings(timings: list[str]) -> Column:
    for t in timings:
        tm.check(t)
    return F.explode(F.array(*[F.lit(t) for t in timings])).alias("timing")


def _running(deltas: DataFrame, groups: list[str], span: tuple[str, str], timings: list[str],
             spine_groups: DataFrame | None, names: list[str]) -> DataFrame:
    spine = _spine(spine_groups if spine_groups is not None else deltas, groups, span, timings)
    run = Window.partitionBy(*groups, "timing").orderBy("report_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    joined = spine.join(deltas, [*groups, "timing", "report_date"], "left")
    return joined.select(*groups, "report_date", "timing",
                         *[F.coalesce(F.sum(F.coalesce(F.col(n), F.lit(0))).over(run), F.lit(0)).alias(n)
                           for n in names])


def _single_day_timings(lo: Column, hi: Column, timings: list[str], day: str) -> Column:
    """The timings whose window ending on ``day`` contains both ``lo`` and ``hi`` (a one-day span)."""
    d = F.lit(day).cast("date")
    arr = F.array(*[F.when((lo >= F.lit(tm.window_start_literal(day, t)).cast("date")) & (hi <= d), F.lit(t))
                    for t in timings])
    return F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("timing")


def _single_day_spine(out: DataFrame, groups: list[str], day: str, timings: list[str],
                      spine_groups: DataFrame | None, names: list[str]) -> DataFrame:
    if spine_groups is None:
        return out
    spine = (spine_groups.select(*groups).distinct()
             .select(*groups, F.lit(day).cast("date").alias("report_date"),
                     F.explode(F.array(*[F.lit(t) for t in timings])).alias("timing")))
    return spine.join(out, [*groups, "report_date", "timing"], "left").select(
        *groups, "report_date", "timing", *[F.coalesce(F.col(n), F.lit(0)).alias(n) for n in names])


def key_runs(df: DataFrame, groups: list[str], key: str, day: str, timings: list[str], span: tuple[str, str],
             lo: str | None = None) -> DataFrame:
    """``groups, key, timing, start, end``: the report days ``[start, end)`` in whose window each key counts.

    The runs of one key and timing are disjoint. With ``lo``, a day that every key has one of (its registration, say), a
    window must hold that day and one of the key's other days.
    """
    for t in timings:
        tm.check(t)
    df = df.where(F.col(key).isNotNull() & F.col(day).isNotNull())
    keys = [*groups, key]
    if lo is None:
        sets = ds.day_sets(df, keys, {"_days": F.col(day)}, ds.first_needed(span[0], timings), span[1])
        per_timing = [(t, ds.runs("_days", t)) for t in timings]
    else:
        # Of the key's other days only the last before its own day and the first from it on can matter.
        own, d = F.col(lo), F.col(day)
        sets = df.where(own.isNotNull()).groupBy(*keys, own.alias("_own")).agg(
            F.max(F.when(d < own, d)).alias("_before"), F.min(F.when(d >= own, d)).alias("_after"))
        per_timing = [(t, ds.runs_with("_own", "_before", "_after", t)) for t in timings]
    found = F.expr("concat(" + ", ".join(
        f"transform({r}, r -> named_struct('timing', '{t}', 'start', r.start, 'end', r.`end`))" for t, r in per_timing) + ")")
    first, last = (F.lit(x).cast("date") for x in span)
    return (sets.select(*keys, F.explode(found).alias("_r"))
            .select(*keys, "_r.timing", F.greatest("_r.start", first).alias("start"),
                    F.least("_r.end", F.date_add(last, 1)).alias("end"))
            .where(F.col("end") > F.col("start")))


def distinct_over_windows(df: DataFrame, groups: list[str], key: str, day: str, timings: list[str],
                          span: tuple[str, str], spine_groups: DataFrame | None = None,
                          value: str = "value", lo: str | None = None) -> DataFrame:
    """Distinct non-null ``key`` per ``groups``, report day in ``span`` and timing.

    A row counts in the windows that contain its ``day``; when ``lo`` names a second day column, of which each key has
    one value, the window must contain both (e.g. a payment and the payer's registration). With ``spine_groups`` every
    group of that frame gets a row for every day and timing (0 when none); without it only windows with at least one key
    are returned.
    """
    return count_runs(key_runs(df, groups, key, day, timings, span, lo), groups, timings, span, spine_groups, value)


def count_runs(found: DataFrame, groups: list[str], timings: list[str], span: tuple[str, str],
               spine_groups: DataFrame | None = None, value: str = "value") -> DataFrame:
    """How many runs cover each report day, per ``groups`` and timing."""
    start, end = span
    if start == end:
        one = (found.groupBy(*groups, "timing").agg(F.count(F.lit(1)).alias(value))
               .select(*groups, F.lit(start).cast("date").alias("report_date"), "timing", value))
        return _single_day_spine(one, groups, start, timings, spine_groups, [value])
    ends = F.explode(F.array(F.struct(F.col("start").alias("report_date"), F.lit(1).alias("d")),
                             F.struct(F.col("end").alias("report_date"), F.lit(-1).alias("d"))))
    deltas = (found.select(*groups, "timing", ends.alias("_ev")).select(*groups, "timing", "_ev.*")
              .groupBy(*groups, "timing", "report_date").agg(F.sum("d").alias(value)))
    out = _running(deltas, groups, span, timings, spine_groups, [value])
    out = out.withColumn(value, F.col(value).cast("long"))
    return out if spine_groups is not None else out.where(F.col(value) > 0)


def _finish(n: str) -> Column:
    """A window sum in SQL terms: 0 for a window without rows, null when every value in it is null."""
    return (F.when(F.col(f"_nn_{n}") > 0, F.col(n)).when(F.col("_rows") == 0, F.lit(0))
            .otherwise(F.lit(None)).alias(n))


def sums_over_intervals(df: DataFrame, groups: list[str], day: str, lo: str, measures: dict[str, Column],
                        timings: list[str], span: tuple[str, str],
                        spine_groups: DataFrame | None = None) -> DataFrame:
    """Window sums of rows counted only in windows containing both ``day`` and ``lo``.

    Each row adds its value at the first such report day and removes it after the last; the deltas are summed in
    decimal so that the running totals are exact, then returned as doubles. A ``_rows`` count is included.
    """
    start, end = span
    dec = "decimal(38,8)"
    counts = [f"_nn_{n}" for n in measures] + ["_rows"]
    names = list(measures) + counts
    lo_c, hi_c = F.least(F.col(lo), F.col(day)), F.greatest(F.col(lo), F.col(day))
    daily = (df.where(F.col(day).isNotNull() & F.col(lo).isNotNull())
             .groupBy(*groups, lo_c.alias("_lo"), hi_c.alias("_hi"))
             .agg(*[F.sum(c.cast(dec)).alias(n) for n, c in measures.items()],
                  *[F.count(c).alias(f"_nn_{n}") for n, c in measures.items()], F.count(F.lit(1)).alias("_rows")))
    if start == end:
        one = (daily.select(*groups, *names, _single_day_timings(F.col("_lo"), F.col("_hi"), timings, start))
               .groupBy(*groups, "timing").agg(*[F.sum(n).alias(n) for n in names])
               .select(*groups, F.lit(start).cast("date").alias("report_date"), "timing", *names))
        out = _single_day_spine(one, groups, start, timings, spine_groups, names)
    else:
        rows = daily.select(*groups, "_lo", "_hi", *names, _explode_timings(timings))
        s_, e_ = _covered(F.col("_lo"), F.col("_hi"), timings)
        iv = (rows.select(*groups, "timing", F.greatest(s_, F.lit(start).cast("date")).alias("_s"), e_.alias("_e"),
                          *names)
              .where((F.col("_e") > F.col("_s")) & (F.col("_s") <= F.lit(end).cast("date"))))
        zero = {n: F.coalesce(F.col(n), F.lit(0).cast(dec)) for n in measures}
        ev = iv.select(*groups, "timing", F.explode(F.array(
            F.struct(F.col("_s").alias("report_date"), *[zero.get(n, F.col(n)).alias(n) for n in names]),
            F.struct(F.col("_e").alias("report_date"), *[(-zero.get(n, F.col(n))).alias(n) for n in names])))
            .alias("_ev"))
        deltas = (ev.select(*groups, "timing", "_ev.*").where(F.col("report_date") <= F.lit(end).cast("date"))
                  .groupBy(*groups, "timing", "report_date").agg(*[F.sum(n).alias(n) for n in names]))
        out = _running(deltas, groups, span, timings, spine_groups, names)
    return out.select(*groups, "report_date", "timing",
                      *[_finish(n).cast("double").alias(n) for n in measures], F.col("_rows").cast("long"))


def sums_over_windows(df: DataFrame, groups: list[str], day: str, measures: dict[str, Column],
                      timings: list[str], span: tuple[str, str],
                      spine_groups: DataFrame | None = None) -> DataFrame:
    """Window sums of additive measures per ``groups``, report day in ``span`` and timing.

    ``measures`` maps output names to per-row expressions. A ``_rows`` count is always included so callers can keep
    only windows that have rows. A window without rows sums to 0; one whose values are all null sums to null.
    """
    # Every day of a window counts, so this is the interval form with both days equal: exact decimal deltas and
    # one running sum, instead of one window pass per timing.
    types = {n: df.select(c.alias(n)).schema[n].dataType for n, c in measures.items()}
    out = sums_over_intervals(df.withColumn("_same_day", F.col(day)), groups, day, "_same_day", measures, timings,
                              span, spine_groups)
    return out.select(*groups, "report_date", "timing",
                      *[F.col(n).cast(types[n] if types[n].typeName() in ("long", "integer") else "double").alias(n)
                        for n in measures], "_rows")


def retention(cohort: DataFrame, returns: DataFrame, groups: list[str], key: str, day: str, lags: list[int],
              span: tuple[str, str], spine_groups: DataFrame | None = None) -> DataFrame:
    """Share of a cohort day's members found again on the report day ``D = cohort day + lag``.

    ``cohort`` and ``returns`` both carry ``groups, key, day``; repeated rows never weight the rate. Both become day sets
    of one row per key, so no join is needed. With ``spine_groups`` empty cohorts give rows of zeros; otherwise only
    non-empty cohorts appear.
    """
    start, end = span
    cols = [*groups, key, day]
    if cohort is returns:
        rows, sets = cohort.select(*cols), {"_from": F.col(day)}
    else:
        rows = (cohort.select(*cols, F.lit(True).alias("_first"))
                .unionByName(returns.select(*cols, F.lit(False).alias("_first"))))
        sets = {"_from": F.when(F.col("_first"), F.col(day)), "_to": F.when(~F.col("_first"), F.col(day))}
    first = (dt.date.fromisoformat(start) - dt.timedelta(days=max(lags))).isoformat()
    sets = ds.day_sets(rows.where(F.col(key).isNotNull()), [*groups, key], sets, first, end)
    back = F.col("_from" if cohort is returns else "_to")

    def members(lag: int):
        return F.transform("_from", lambda d: F.struct(
            F.date_add(d, lag).alias("report_date"), F.lit(f"a{lag}").alias("timing"),
            F.array_contains(back, F.date_add(d, lag)).alias("hit")))
    agg = (sets.select(*groups, F.explode(F.concat(*[members(lag) for lag in lags])).alias("_m"))
           .select(*groups, "_m.*")
           .where(F.col("report_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
           .groupBy(*groups, "report_date", "timing")
           .agg(F.count(F.lit(1)).alias("cohort"), F.count_if("hit").alias("retained")))
    if spine_groups is not None:
        spine = _spine(spine_groups, groups, span, [f"a{n}" for n in lags])
        agg = (spine.join(agg, [*groups, "report_date", "timing"], "left")
               .select(*groups, "report_date", "timing", F.coalesce("cohort", F.lit(0)).alias("cohort"),
                       F.coalesce("retained", F.lit(0)).alias("retained")))
    rate = F.when(F.col("cohort") > 0, F.lit(100.0) * F.col("retained") / F.col("cohort")).otherwise(F.lit(0.0))
    return agg.select(*groups, "report_date", "timing", F.col("cohort").cast("long"),
                      F.col("retained").cast("long"), rate.alias("rate"))
