"""Properties over the real tables: window nesting, cohort totals, hourly end values, incremental snapshots."""

from pyspark.sql import functions as F

from playmetrics.jobs import intraday as ji
from playmetrics.jobs import kpis as jk
from playmetrics.operators import lifecycle as lc
from playmetrics.sources.tables import Tables


def test_windows_nest(spark, root):
    df = jk.active_users_window(spark, root)
    w = df.groupBy("game_code", "report_date").pivot("timing", ["a1", "a7", "a30", "ac7"]).agg(F.first("active"))
    bad = w.where((F.col("a1") > F.col("a7")) | (F.col("a7") > F.col("a30")) | (F.col("ac7") > F.col("a7")))
    assert bad.count() == 0


def test_cohort_matrix_adds_up_to_actives(spark, root):
    cm = jk.cohort_matrix(spark, root).where(F.col("timing") == "a1").groupBy("game_code", "period_end").agg(
        F.sum("users").alias("u"))
    act = (Tables(spark, root).activity_log.where(F.col("id").isNotNull())
           .groupBy("game_code", F.to_date("log_date").alias("period_end")).agg(F.count_distinct("id").alias("a")))
    assert cm.join(act, ["game_code", "period_end"], "full").where(
        F.coalesce("u", F.lit(-1)) != F.coalesce("a", F.lit(-2))).count() == 0


def test_hour_23_equals_daily_actives(spark, root):
    h = ji.cumulative_hourly_users(spark, root).where((F.col("hour") == 23) & (F.col("metric") == "active"))
    a1 = jk.active_users_window(spark, root).where((F.col("timing") == "a1") & (F.col("active") > 0))
    j = h.join(a1.withColumnRenamed("report_date", "day"), ["game_code", "day"], "inner")
    assert j.count() == a1.count() and j.where(F.col("users") != F.col("active")).count() == 0


def test_total_users_never_decrease(spark, root):
    from pyspark.sql import Window
    t = jk.total_users(spark, root)
    w = Window.partitionBy("game_code").orderBy("report_date")
    assert t.withColumn("p", F.lag("total").over(w)).where(F.col("total") < F.col("p")).count() == 0


def test_incremental_known_accounts_equal_bulk(spark, root):
    t = Tables(spark, root)
    bulk = lc.known_accounts(t.activity_log, t.payment_log, t.account_history)
    empty_hist = t.account_history.limit(0)
    state = lc.known_accounts(t.activity_log.limit(0), t.payment_log.limit(0), t.account_history)
    for lo, hi in [("2020-01-01", "2026-01-31"), ("2026-02-01", "2026-03-15"), ("2026-03-16", "2026-12-31")]:
        def part(df):
            return df.where(F.to_date("log_date").between(lo, hi))
        inc = lc.known_accounts(part(t.activity_log), part(t.payment_log), empty_hist)
        state = lc.merge_known(state, inc)
    diff = bulk.exceptAll(state).count() + state.exceptAll(bulk).count()
    assert diff == 0


def test_revenue_window_keeps_every_payment(spark, root):
    rev = jk.revenue_window(spark, root).where(F.col("timing") == "a1").agg(F.sum("gross")).first()[0]
    raw = (Tables(spark, root).payment_log
           .where(F.to_date("log_date").between("2026-01-01", "2026-04-30")).agg(F.sum("gross_amt")).first()[0])
    assert abs(rev - raw) < 1e-6 * max(1.0, abs(raw))


def test_single_day_report_equals_the_span_jobs(spark, root):
    """The one-day report path gives the same values as the all-days jobs on that day."""
    from playmetrics.jobs import reports
    day = "2026-03-29"
    rep = reports.daily_kpi_report(spark, root, game="lotusgate", day=day)
    got = {(r.kpi, r.timing): r.value for r in rep.collect()}
    t = Tables(spark, root)
    checks = [
        (kpis_module().active_users(t.activity_log, ("2026-01-01", "2026-04-30"), ["a1", "a7", "a30", "ac7", "ac30"]),
         {"active": "active"}),
        (kpis_module().revenue_window(t.payment_log, ("2026-01-01", "2026-04-30"), ["a1", "a7", "a30", "ac7", "ac30"]),
         {"payers": "payers", "net": "net", "gross": "gross"}),
        (kpis_module().new_user_revenue(t.activity_log, t.account_history, t.payment_log, ("2026-01-01", "2026-04-30"),
                                        ["a1", "a7", "a30", "ac7", "ac30"]),
         {"new_payers": "payers", "new_net": "net", "new_gross": "gross"}),
        (kpis_module().first_charge_revenue(t.payment_log, t.account_history, ("2026-01-01", "2026-04-30"),
                                            ["a1", "a7", "a30", "ac7", "ac30"]),
         {"first_payers": "payers", "first_net": "net", "first_gross": "gross"}),
        (kpis_module().playing_time(t.activity_log, ("2026-01-01", "2026-04-30"), ["a1", "a7", "a30", "ac7", "ac30"]),
         {"playing_time": "seconds"}),
    ]
    for df, names in checks:
        for r in df.where((F.col("game_code") == "lotusgate") & (F.col("report_date") == day)).collect():
            for kpi, col in names.items():
                assert abs(got[(kpi, r.timing)] - float(r[col])) < 1e-6, (kpi, r.timing)


def kpis_module():
    from playmetrics.operators import kpis
    return kpis


def test_report_from_stored_known_accounts_equals_full_scan(spark, root):
    from playmetrics.plans import reports as rp
    t = Tables(spark, root)
    known = lc.known_accounts(t.activity_log, t.payment_log, t.account_history)
    args = (t.activity_log, t.payment_log, t.ccu_log, t.account_history, "ironkite", "2026-04-12")
    a = {(r.kpi, r.timing): r.value for r in rp.daily_kpi_report(*args).collect()}
    b = {(r.kpi, r.timing): r.value for r in rp.daily_kpi_report(*args, known=known).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-6 for k in a)


def test_group_report_equals_the_span_jobs(spark, root):
    """The one-day server report, with its pruned scans, agrees with the all-days server jobs on that day."""
    from playmetrics.jobs import groups as jg
    from playmetrics.jobs import reports
    day, game = "2026-03-29", "lotusgate"
    rep = reports.group_kpi_report(spark, root, game=game, day=day, timing="a7", by="server")
    got = {(r.kpi, r.group_value): r.value for r in rep.collect()}
    checks = [(jg.active_users_by_server(spark, root), {"active": "active"}),
              (jg.first_charge_revenue_by_server(spark, root),
               {"first_payers": "payers", "first_net": "net", "first_gross": "gross"}),
              (jg.user_retention_by_server(spark, root), {"user_retention": "rate"}),
              (jg.payer_retention_by_server(spark, root), {"payer_retention": "rate"})]
    seen = 0
    for df, names in checks:
        rows = df.where((F.col("game_code") == game) & (F.col("report_date") == day) & (F.col("timing") == "a7"))
        for r in rows.collect():
            for kpi, col in names.items():
                assert abs(got[(kpi, r.sid)] - float(r[col])) < 1e-6, (kpi, r.sid)
                seen += 1
    assert seen > 0


def test_group_report_runs_for_every_dimension(spark, root):
    from playmetrics.jobs import reports
    for by in ("os", "channel", "package"):
        rep = reports.group_kpi_report(spark, root, game="ironkite", day="2026-04-12", timing="a1", by=by)
        rows = rep.collect()
        assert rows and all(r.group_dim == by and r.group_value not in (None, "", " ") for r in rows)
        active = sum(r.value for r in rows if r.kpi == "active")
        assert active >= 1


def test_retention_curve_by_os_adds_up(spark, root):
    from playmetrics.operators import analysis
    t = Tables(spark, root)
    span = ("2026-01-01", "2026-04-30")
    whole = analysis.retention_curve(t.activity_log, t.account_history, span)
    split = (analysis.retention_curve(t.activity_log, t.account_history, span, by_os=True)
             .groupBy("game_code", "cohort_date").agg(F.sum("cohort").alias("c"), F.sum("ret_7").alias("r7")))
    j = whole.join(split, ["game_code", "cohort_date"], "full")
    assert j.where((F.col("c") != F.col("cohort")) | (F.coalesce("r7", F.lit(-1)) != F.coalesce("ret_7", F.lit(-1)))
                   | F.col("c").isNull() | F.col("cohort").isNull()).count() == 0


def test_report_ids_and_remaining_families(spark, root):
    """Every report row carries base + timing offset as its id, and the remaining families agree with the
    all-days jobs."""
    from playmetrics.functions import timing as tmg
    from playmetrics.jobs import reports
    from playmetrics.plans.reports import KPI_BASE
    day, game = "2026-03-29", "lotusgate"
    rep = reports.daily_kpi_report(spark, root, game=game, day=day).collect()
    for r in rep:
        assert r.kpi_id == KPI_BASE[r.kpi] + tmg.TIMING_ID_OFFSET[r.timing]
    got = {(r.kpi, r.timing): r.value for r in rep}
    sel = (F.col("game_code") == game) & (F.col("report_date") == day)
    for r in jk.registrations_window(spark, root).where(sel).collect():
        assert got[("registered", r.timing)] == r.registered
    for job, kpi in ((jk.user_retention, "user_retention"), (jk.new_user_retention, "new_user_retention")):
        for r in job(spark, root).where(sel & F.col("timing").isin("a1", "a3", "a7", "a14", "a30")).collect():
            assert abs(got[(kpi, r.timing)] - r.rate) < 1e-9
    for r in jk.payer_retention(spark, root).where(sel & F.col("timing").isin("a1", "a3", "a7", "a14", "a30")).collect():
        assert abs(got[("payer_retention", r.timing)] - r.rate) < 1e-9
    c = jk.game_concurrency(spark, root).where((F.col("game_code") == game) & (F.col("day") == day)).first()
    if c is not None:
        assert abs(got[("acu", "a1")] - c.acu) < 1e-9 and got[("pcu", "a1")] == c.pcu
    tot = jk.total_users(spark, root).where(sel).first()
    assert got[("total_registered", "a1")] == tot.total


def test_hourly_totals_by_server_add_up(spark, root):
    from playmetrics.operators import groups as og
    from playmetrics.operators import intraday as oi
    t = Tables(spark, root)
    a = og.merged_server(t.activity_log, t.server_merges)
    p = og.merged_server(t.payment_log, t.server_merges)
    whole = oi.hourly_totals(t.activity_log, t.payment_log, t.account_history).where(F.col("hour") == "total")
    split = (oi.hourly_totals(a, p, t.account_history, ["sid"]).where(F.col("hour") == "total")
             .groupBy("game_code", "day").agg(F.sum("net").alias("n"), F.sum("new_users").alias("u")))
    j = whole.join(split, ["game_code", "day"], "inner")
    assert j.count() > 0
    assert j.where((F.abs(F.col("n") - F.col("net")) > 1e-6) | (F.col("u") != F.col("new_users"))).count() == 0


def test_countries_add_up_to_the_game(spark, root):
    """Each account counts under one country per window, and no payment is counted twice."""
    from playmetrics.jobs import reports
    rep = reports.country_kpi_report(spark, root)
    for kpi, whole, column in ((10007, jk.active_users_window(spark, root), "active"),
                               (52007, jk.revenue_window(spark, root), "gross")):
        split = rep.where(F.col("kpi_id") == kpi).groupBy("game_code", "report_date").agg(F.sum("value").alias("v"))
        j = whole.where(F.col("timing") == "a7").join(split, ["game_code", "report_date"], "left")
        assert j.where(F.abs(F.coalesce("v", F.lit(0)) - F.col(column)) > 1e-6).count() == 0


def test_one_day_attribute_report_equals_the_country_report(spark, root):
    from playmetrics.jobs import reports
    day, game = "2026-03-29", "lotusgate"
    one = reports.group_kpi_report(spark, root, game, day, "a7", "attribute", reports.account_countries(spark, root))
    span = reports.country_kpi_report(spark, root, timings=("a7",)).where(
        (F.col("game_code") == game) & (F.col("report_date") == day))
    got = {(r.group_value, r.kpi_id): r.value for r in one.collect()}
    assert got and got == {(r.country, r.kpi_id): r.value for r in span.collect()}
