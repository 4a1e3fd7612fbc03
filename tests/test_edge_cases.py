"""Hand-built cases for window edges, retention, one-OS rules, enrichment and attribution."""

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from playmetrics.operators import enrich, groups, intraday, kpis, lifecycle, marketing
from tests import rows as R

D = "2026-03-15"


def one(df, **where):
    out = df
    for k, v in where.items():
        out = out.where(F.col(k) == v)
    got = out.collect()
    assert len(got) == 1, got
    return got[0]


def test_rolling_window_edge(spark):
    a = R.activity(spark, [{"id": "u1", "log_date": "2026-03-09 10:00:00"},
                           {"id": "u2", "log_date": "2026-03-08 23:59:59"}])
    out = kpis.active_users(a, (D, D), ["a7", "a1", "a30"])
    assert one(out, timing="a7").active == 1
    assert one(out, timing="a1").active == 0
    assert one(out, timing="a30").active == 2


def test_calendar_windows_start_monday_and_first_of_month(spark):
    a = R.activity(spark, [{"id": "u1", "log_date": "2026-03-09 00:00:00"},   # Monday of D's week
                           {"id": "u2", "log_date": "2026-03-08 12:00:00"},   # Sunday before
                           {"id": "u3", "log_date": "2026-02-28 12:00:00"}])  # previous month
    out = kpis.active_users(a, (D, D), ["ac7", "ac30"])
    assert one(out, timing="ac7").active == 1
    assert one(out, timing="ac30").active == 2


def test_user_retention_only_the_two_days_matter(spark):
    a = R.activity(spark, [{"id": "u1", "log_date": "2026-03-08 10:00:00"},
                           {"id": "u1", "log_date": "2026-03-14 10:00:00"}])
    out = kpis.user_retention(a, (D, D), [7])
    r = one(out, timing="a7")
    assert (r.cohort, r.retained, r.rate) == (1, 0, 0.0)


def test_retention_by_server_needs_the_same_server(spark):
    a = R.activity(spark, [{"id": "u1", "sid": "s1", "log_date": "2026-03-14 10:00:00"},
                           {"id": "u1", "sid": "s2", "log_date": "2026-03-15 10:00:00"}])
    merges = spark.createDataFrame([], "game_code string, id string, merge_id string")
    assert one(kpis.user_retention(a, (D, D), [1]), timing="a1").retained == 1
    by_server = groups.user_retention_by_server(a, merges, (D, D), [1])
    assert one(by_server, sid="s1").retained == 0


def test_concurrency_game_sums_servers_group_uses_raw_samples(spark):
    c = R.ccu(spark, [{"sid": "s1", "ccu": 10, "log_date": "2026-03-15 10:00:00"},
                      {"sid": "s2", "ccu": 20, "log_date": "2026-03-15 10:00:00"},
                      {"sid": "s1", "ccu": 30, "log_date": "2026-03-15 10:05:00"},
                      {"sid": "s2", "ccu": 0, "log_date": "2026-03-15 10:05:00"}])
    g = one(kpis.game_concurrency(c))
    assert (g.acu, g.pcu) == (30.0, 30)
    merges = spark.createDataFrame([("g", "s2", "s1")], "game_code string, id string, merge_id string")
    s = one(groups.server_concurrency(c, merges))
    assert (s.sid, s.acu, s.pcu) == ("s1", 15.0, 30)


def test_first_charge_revenue_counts_all_window_payments(spark):
    p = R.payments(spark, [{"id": "u1", "gross_amt": 5.0, "net_amt": 5.0, "log_date": "2026-03-10 10:00:00"},
                           {"id": "u1", "gross_amt": 7.0, "net_amt": 7.0, "log_date": "2026-03-12 10:00:00"}])
    r = one(kpis.first_charge_revenue(p, R.history(spark), (D, D), ["a7"]))
    assert (r.payers, r.gross) == (1, 12.0)


def test_lifetime_revenue_horizons(spark):
    a = R.activity(spark, [{"id": "u1", "log_date": "2026-03-01 08:00:00"}])
    p = R.payments(spark, [{"id": "u1", "gross_amt": g, "log_date": t} for g, t in
                           [(1.0, "2026-03-01 09:00:00"), (2.0, "2026-03-07 09:00:00"), (4.0, "2026-03-08 09:00:00")]])
    r = one(kpis.lifetime_revenue(a, R.history(spark), p, ("2026-01-01", "2026-04-30")))
    assert (r.rev1, r.rev7, r.rev14, r.rev_total) == (1.0, 3.0, 7.0, 7.0)


def test_new_account_prefers_greatest_os_then_earliest(spark):
    a = R.activity(spark, [{"id": "u1", "os": "android", "log_date": "2026-03-01 08:00:00"},
                           {"id": "u1", "os": "ios", "log_date": "2026-03-01 09:00:00"},
                           {"id": "u1", "os": None, "log_date": "2026-03-01 07:00:00"}])
    r = one(lifecycle.new_accounts(a, R.history(spark), ("2026-01-01", "2026-04-30")))
    assert (r.os, r.log_date) == ("ios", dt.datetime(2026, 3, 1, 9))


def test_history_moves_registration_earlier(spark):
    a = R.activity(spark, [{"id": "u1", "log_date": "2026-03-01 08:00:00"}])
    h = R.history(spark, [{"id": "u1", "kind": "login", "log_date": R.ts("2025-12-01 08:00:00")}])
    assert lifecycle.new_accounts(a, h, ("2026-01-01", "2026-04-30")).count() == 0


def test_one_os_per_account(spark):
    a = R.activity(spark, [{"id": "u1", "os": "Android", "log_date": "2026-03-14 08:00:00"},
                           {"id": "u1", "os": "iPhone OS", "log_date": "2026-03-15 08:00:00"},
                           {"id": "u2", "os": " ios", "log_date": "2026-03-15 08:00:00"}])
    out = {r.os: r.active for r in groups.os_active_users(a, (D, D), ["a7"]).collect()}
    assert out == {"ios": 1, "": 1}


def test_enrichment_never_multiplies_payments(spark):
    a = R.activity(spark, [{"id": "u1", "rid": "r1", "os": "android", "did": "d1", "log_date": "2026-03-15 08:00:00"},
                           {"id": "u1", "rid": "r2", "os": "ios", "did": "d2", "log_date": "2026-03-15 09:00:00"}])
    p = R.payments(spark, [{"id": "u1", "gross_amt": 10.0, "log_date": "2026-03-15 10:00:00"},
                           {"id": "u1", "rid": "r1", "gross_amt": 5.0, "log_date": "2026-03-15 11:00:00"},
                           {"id": "u1", "os": "web", "gross_amt": 1.0, "log_date": "2026-03-15 12:00:00"}])
    out = {r.gross_amt: (r.os, r.did) for r in enrich.enrich_payments(p, a).collect()}
    assert out == {10.0: ("ios", "d2"), 5.0: ("android", "d1"), 1.0: ("web", "d2")}


def test_cumulative_hours(spark):
    a = R.activity(spark, [{"id": "A", "log_date": "2026-03-15 01:10:00"}, {"id": "A", "log_date": "2026-03-15 03:00:00"},
                           {"id": "B", "log_date": "2026-03-15 03:59:00"}])
    out = {r.hour: r.users for r in intraday.cumulative_users(a).collect()}
    assert 0 not in out and out[1] == 1 and out[2] == 1 and all(out[h] == 2 for h in range(3, 24))


def test_blank_ids_never_match_and_earliest_install_wins(spark):
    a = R.activity(spark, [{"id": "u1", "did": "dev_1", "log_date": "2026-03-01 08:00:00"},
                           {"id": "u2", "did": " ", "log_date": "2026-03-01 08:00:00"}])
    cols = "game_code string, feed string, log_date timestamp_ntz, event_type string, app_id string, " \
           "tracker_id string, media_source string, platform string, install_time string, idfa string, " \
           "android_id string, advertising_id string, campaign string, referrer string, user_id string"
    ev = spark.createDataFrame([
        ("g", "push", None, "install", "app", "t2", "Kite Network", "android", "2026-02-28 10:00:00.000", "", "",
         "DEV-1", "late", None, None),
        ("g", "push", None, "install", "app", "t1", "sparkmob", "android", "2026-02-27 10:00:00.000", "", "",
         "dev-1", "early", None, None),
        ("g", "push", None, "install", "app", "t3", "x", "ios", "2026-02-27 10:00:00.000", " ", "", "",
         "blank", None, None)], cols)
    att = marketing.attribute_users(a, R.history(spark), ev, ("2026-01-01", "2026-04-30"))
    assert {r.tracker_id for r in att.collect()} == {"t1", "t2"}
    media = spark.createDataFrame([Row(media_source="sparkmob", source="ad_network")])
    reg = marketing.campaign_registrations(a, R.history(spark), ev, media, ("2026-01-01", "2026-04-30"))
    r = one(reg)
    assert (r.campaign, r.source, r.nru, r.nru0) == ("early", "ad_network", 1, 0)


def test_epoch_to_report_time(spark):
    docs = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1), [(1767286800, "G1", "n", [("5", "z", "s1", None)])])],
        "received_at timestamp_ntz, group_server array<struct<unixtime:bigint, product_code:string, "
        "product_name:string, server_list:array<struct<online:string, zone:string, server_id:string, note:string>>>>")
    from playmetrics.operators import ingest
    r = one(ingest.ccu_documents(docs))
    assert r.log_date == dt.datetime(2026, 1, 2, 0, 0) and r.game_code == "g1" and r.ccu == 5


def test_first_charge_flag_feeds(spark):
    p = R.payments(spark, [{"id": "u1", "os": "ios", "log_date": "2026-03-02 10:00:00", "gross_amt": 1.0},
                           {"id": "u1", "os": "ios", "log_date": "2026-03-03 10:00:00", "gross_amt": 2.0}])
    p = p.withColumn("first_charge", F.when(F.col("gross_amt") == 2.0, "1").otherwise("0"))
    r = one(lifecycle.first_charges_from_flag(p, ("2026-01-01", "2026-04-30")))
    assert (r.charge_date, r.gross_amt) == (dt.date(2026, 3, 3), 2.0)


def test_os_report_keeps_one_os_per_account(spark):
    from playmetrics.plans import reports
    a = R.activity(spark, [{"id": "u1", "os": "android", "log_date": "2026-03-14 08:00:00"},
                           {"id": "u1", "os": "ios", "log_date": "2026-03-15 08:00:00"}])
    empty = spark.createDataFrame([], "game_code string, id string, merge_id string")
    rep = reports.group_kpi_report(a, R.payments(spark, []), R.ccu(spark, []), R.history(spark), empty, "g", D, "a7",
                                   by="os")
    act = {r.group_value: r.value for r in rep.where(F.col("kpi") == "active").collect()}
    assert act == {"ios": 1.0}


def test_shares_are_rounded_once(spark):
    """A share just below a half stays below it, and one on the half goes up."""
    from playmetrics.operators.analysis import percent
    rows = [(12.3449999, 100.0), (12.345, 100.0), (1.0, 3.0), (-12.345, 100.0), (0.0, 5.0), (5.0, 0.0), (None, 5.0)]
    df = spark.createDataFrame(rows, "part double, whole double")
    assert [r[0] for r in df.select(percent("part", "whole")).collect()] == [12.34, 12.35, 33.33, -12.35, 0.0, None, None]
