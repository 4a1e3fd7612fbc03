"""Account profiles: one row per account, from which every KPI family follows.

Each fact table is read once and reduced to what an account did on which day. A KPI is then a set of runs: the report days
on which an account, or a payment, counts for a timing. Adding each run's amounts at its start and taking them off behind its
end gives all report days at once. Accounts can carry a label that changes over time; a run is then cut where it does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions import timing as tm
from playmetrics.operators import day_sets as ds
from playmetrics.operators import lifecycle as lc

MONEY = "decimal(38,8)"
OTHER = "other"
EVER = "DATE'9999-12-31'"
KEYS = ["game_code", "id"]
AMOUNTS = ["users", "net", "gross", "rows"]
FAMILIES = ["active", "registered", "revenue", "first_charge", "new_user_revenue", "total_registered",
            "user_retention", "new_user_retention", "payer_retention"]


def account_profiles(activity: DataFrame, payments: DataFrame, history: DataFrame, first: str, last: str,
                     known: DataFrame | None = None, sums: dict[str, Column] | None = None) -> DataFrame:
    """``game_code, id, days, first_seen, first_paid, pays, pay_days``.

    ``days`` and ``pays`` (one entry per day, with sums and number of payments) cover ``first..last``; the first days are over
    all rows, or those of ``known``, the stored table of first days, which spares the scan of all history. Payments without
    an account share one row per game, which has no other days. ``sums`` adds up further columns of ``activity``.
    """
    day, nothing, sums = lc.day_of("log_date"), F.lit(None).cast("date"), sums or {}
    old = history.where(F.col("id").isNotNull())
    if known is not None:
        inside = (F.col("log_date") >= F.lit(first).cast("timestamp_ntz")) & (day <= F.lit(last).cast("date"))
        activity, payments, old = activity.where(inside), payments.where(inside), old.limit(0)
    if not sums:
        activity = activity.where(F.col("id").isNotNull())
    own_day = F.when(F.col("id").isNotNull(), day)
    seen = (activity.select(*KEYS, own_day.alias("seen"), own_day.alias("active"), *[c.alias(n) for n, c in sums.items()])
            .unionByName(old.where(F.col("kind") == "login").select(*KEYS, day.alias("seen"), nothing.alias("active")),
                         allowMissingColumns=True))
    seen = ds.day_sets(seen, KEYS, {"days": F.col("active")}, first, last,
                       [F.min("seen").alias("first_seen"), *[F.sum(n).alias(n) for n in sums]])
    daily = payments.groupBy(*KEYS, day.alias("day")).agg(
        F.sum(F.col("net_amt").cast(MONEY)).alias("net"), F.sum(F.col("gross_amt").cast(MONEY)).alias("gross"),
        F.count(F.lit(1)).alias("rows"))
    pay = F.struct("day", "net", "gross", "rows")
    paid = (daily.select(*KEYS, "day", F.when(F.col("day").between(first, last), pay).alias("pay"))
            .unionByName(old.where(F.col("kind") == "charge").select(*KEYS, day.alias("day")), allowMissingColumns=True)
            .groupBy(*KEYS).agg(F.min("day").alias("first_paid"), F.array_sort(F.collect_list("pay")).alias("pays")))
    both = seen.join(paid, KEYS, "full")
    if known is not None:
        both = both.drop("first_seen", "first_paid").join(known.select(*KEYS, "first_seen", "first_paid"), KEYS, "full")
    no_pays = F.array().cast(paid.schema["pays"].dataType)
    pay_days = F.when(F.col("id").isNotNull(), F.col("pays.day"))
    return both.select(
        *KEYS, F.coalesce("days", F.array().cast("array<date>")).alias("days"), "first_seen",
        F.when(F.col("id").isNotNull(), F.col("first_paid")).alias("first_paid"), F.coalesce("pays", no_pays).alias("pays"),
        F.coalesce(pay_days, F.array().cast("array<date>")).alias("pay_days"), *sums)


def daily_labels(activity: DataFrame, label: Column) -> DataFrame:
    """``game_code, day, id, label``: each account's latest label of a day (the smallest on a tie); rows without one don't
    count."""
    rows = activity.select(*KEYS, "log_date", label.alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    latest = F.min(F.struct((-lc.micros(F.col("log_date"))).alias("t"), "label"))
    return (rows.groupBy("game_code", lc.day_of("log_date").alias("day"), "id").agg(latest.alias("_l"))
            .select("game_code", "day", "id", F.col("_l.label").alias("label")))


def with_labels(profiles: DataFrame, daily: DataFrame) -> DataFrame:
    """Profiles with ``labels``, the account's daily labels in order."""
    packed = daily.groupBy(*KEYS).agg(F.array_sort(F.collect_list(F.struct("day", "label"))).alias("labels"))
    nothing = F.array().cast(packed.schema["labels"].dataType)
    return profiles.join(packed, KEYS, "left").withColumn("labels", F.coalesce("labels", nothing))


def label_periods(timing: str) -> str:
    """Which label an account has for the window ending on each report day: periods ``start, end, label`` without gaps."""
    def period(start: str, end: str, label: str) -> str:
        return f"named_struct('start', {start}, 'end', {end}, 'label', {label})"

    following = f"coalesce(get(labels, i + 1).day, {EVER})"
    gone = f"least({following}, {tm.gone('x.day', timing)})"
    return f"""concat(array({period("DATE'0001-01-01'", f"coalesce(get(labels, 0).day, {EVER})", f"'{OTHER}'")}),
        flatten(transform(labels, (x, i) -> array({period('x.day', gone, 'x.label')},
                                                  {period(gone, following, f"'{OTHER}'")}))))"""


def _run(family: str, timing: str, start: str, end: str, users: int = 0, net: str = "null", gross: str = "null",
         rows: str = "0", label: str = "null") -> str:
    return f"""named_struct('family', '{family}', 'timing', '{timing}', 'start', {start}, 'end', {end}, 'users', {users}L,
        'net', cast({net} AS {MONEY}), 'gross', cast({gross} AS {MONEY}), 'rows', cast({rows} AS long),
        'label', cast({label} AS string))"""


def _window_runs(timing: str, last: str) -> dict[str, str]:
    """Arrays of runs by family for one timing, as SQL text."""
    def counted(family: str, runs: str) -> str:
        return f"transform({runs}, r -> {_run(family, timing, 'r.start', 'r.`end`', 1)})"

    def amounts(family: str, start: str, end: str) -> str:
        return f"transform(pays, p -> {_run(family, timing, start, end, 0, 'p.net', 'p.gross', 'p.rows')})"

    before, after = "array_max(filter(pay_days, d -> d < first_seen))", "array_min(filter(pay_days, d -> d >= first_seen))"
    paid, seen = tm.gone("first_paid", timing), tm.gone("first_seen", timing)
    both = f"if(first_seen IS NOT NULL, {tm.gone('least(p.day, first_seen)', timing)}, null)"
    out = {
        "active": counted("active", ds.runs("days", timing)),
        "registered": f"array({_run('registered', timing, 'first_seen', seen, 1)})",
        "revenue": f"""concat({counted("revenue", ds.runs("pay_days", timing))},
                              {amounts("revenue", "p.day", tm.gone("p.day", timing))})""",
        "first_charge": f"""concat(array({_run("first_charge", timing, "first_paid", paid, 1)}),
                                   {amounts("first_charge", "p.day", paid)})""",
        "new_user_revenue": f"""concat({counted("new_user_revenue", ds.runs_with("first_seen", before, after, timing))},
                                       {amounts("new_user_revenue", "greatest(p.day, first_seen)", both)})"""}
    if timing == "a1":
        out["total_registered"] = f"array({_run('total_registered', timing, 'first_seen', f'date_add(DATE{last!r}, 1)', 1)})"
    return out


def _retention_runs(timing: str, labelled: bool) -> dict[str, str]:
    """One-day runs on the report day N days after each cohort day; ``rows`` is 1 if the account is back.

    With labels, the cohort's is that of the cohort day alone, and the account must have the same one for the report day's
    window.
    """
    report = tm.gone("c", timing)

    def members(family: str, cohort: str, back: str) -> str:
        hit, label = f"array_contains({back}, {report})", "null"
        if labelled:
            label = f"coalesce(get(filter(labels, x -> x.day = c), 0).label, '{OTHER}')"
            now = f"get(filter(periods_{timing}, x -> x.start <= {report} AND x.`end` > {report}), 0).label"
            hit = f"{hit} AND {now} = {label}"
        run = _run(family, timing, report, f"date_add({report}, 1)", 1, rows=f"({hit})", label=label)
        return f"transform({cohort}, c -> {run})"

    return {"user_retention": members("user_retention", "days", "days"),
            "new_user_retention": members("new_user_retention", "array_compact(array(first_seen))", "days"),
            "payer_retention": members("payer_retention", "array_compact(array(first_paid))", "pay_days")}


def playing_time_runs(timings: list[str], day: str) -> tuple[dict[str, Column], list[str]]:
    """Session seconds of the windows that end on one report day: what to add up per account, and the runs of these sums."""
    report, event = f"DATE'{day}'", lc.day_of("log_date")
    sums, runs = {}, []
    for t in timings:
        counts = (F.col("action") == "logout") & event.between(tm.window_start_literal(day, t), day)
        sums[f"seconds_{t}"] = F.when(counts, F.col("online_time"))
        run = _run("playing_time", t, report, f"date_add({report}, 1)", 0, f"seconds_{t}", rows=f"(seconds_{t} IS NOT NULL)")
        runs.append(f"array({run})")
    return sums, runs


def _cut(runs: str, periods: str) -> str:
    """Runs cut where the account's label changes."""
    same = ", ".join(f"'{a}', r.{a}" for a in AMOUNTS)
    return f"""flatten(transform(filter({runs}, r -> r.start < r.`end`), r -> transform(
        filter({periods}, p -> p.start < r.`end` AND p.`end` > r.start), p -> named_struct(
            'family', r.family, 'timing', r.timing, 'start', greatest(r.start, p.start), 'end', least(r.`end`, p.`end`),
            {same}, 'label', p.label))))"""


def kpi_days(profiles: DataFrame, timings: list[str], span: tuple[str, str],
             families: list[str] = FAMILIES, more: list[str] | None = None) -> DataFrame:
    """``game_code, label, family, timing, report_date, users, net, gross, rows`` for every window with accounts or payments.

    ``users`` counts the family's accounts and ``rows`` its payments; for retention they are the cohort and those who are
    back. ``label`` is null unless the profiles have labels. ``more`` are further arrays of runs, as SQL text.
    """
    labelled = "labels" in profiles.columns
    if labelled:
        profiles = profiles.select("*", *[F.expr(label_periods(t)).alias(f"periods_{t}") for t in timings])
    found = list(more or [])
    for t in timings:
        windows = {f: r for f, r in _window_runs(tm.check(t), span[1]).items() if f in families}
        found += [_cut(r, f"periods_{t}") if labelled else r for r in windows.values()]
        if tm.rolling_days(t) is not None:
            found += [r for f, r in _retention_runs(t, labelled).items() if f in families]
    first, behind = F.lit(span[0]).cast("date"), F.date_add(F.lit(span[1]).cast("date"), 1)
    runs = profiles.select("game_code", F.explode(F.expr(f"concat({', '.join(found)})")).alias("_r")).select("game_code", "_r.*")
    # Runs with a null end don't exist; they must go first, since greatest and least skip nulls.
    runs = (runs.where(F.col("start") < F.col("end")).withColumn("start", F.greatest("start", first)).withColumn("end", F.least("end", behind))
            .where(F.col("start") < F.col("end")))
    keys = ["game_code", "label", "family", "timing"]
    ends = F.explode(F.array(
        F.struct(F.col("start").alias("day"), *AMOUNTS),
        F.struct(F.col("end").alias("day"), *[(-F.col(a)).alias(a) for a in AMOUNTS])))
    changes = (runs.select(*keys, ends.alias("_e")).select(*keys, "_e.*").groupBy(*keys, "day")
               .agg(*[F.sum(a).alias(a) for a in AMOUNTS]))
    order = Window.partitionBy(*keys).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.date_sub(F.coalesce(F.lead("day").over(order), F.col("day")), 1)
    level = changes.select(*keys, "day", until.alias("until"),
                           *[F.coalesce(F.sum(a).over(so_far), F.lit(0)).alias(a) for a in AMOUNTS])
    # A level holds from its day to the next change; the last change only takes away what is left.
    return (level.where((F.col("until") >= F.col("day")) & ((F.col("users") != 0) | (F.col("rows") != 0)))
            .select(*keys, F.explode(F.sequence("day", "until")).alias("report_date"), *AMOUNTS))


def first_day(span: tuple[str, str], timings: list[str]) -> str:
    """The first day that profiles must cover for windows and retention of ``timings`` over ``span``."""
    lags = [n for t in timings if (n := tm.rolling_days(t)) is not None]
    back = (dt.date.fromisoformat(span[0]) - dt.timedelta(days=max(lags, default=0))).isoformat()
    return min(back, ds.first_needed(span[0], timings))
