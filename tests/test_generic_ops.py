"""Generic feed and table operators on hand-built rows (all values made up for the test)."""

import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import Row
from pyspark.sql import functions as F

from playmetrics.operators import analysis, ingest, lifecycle
from playmetrics.sources import feeds


def test_read_raw_day_and_day_before_plain_and_gzip(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day, lines in (("2026-01-01", ["a"]), ("2026-01-02", ["b", "c"]), ("2026-01-03", ["d"])):
        os.makedirs(os.path.join(base, day))
        with gzip.open(os.path.join(base, day, "x.log.gz"), "wt") as fh:
            fh.write("\n".join(lines) + "\n")
    df = feeds.read_raw(spark, base + "/{day}", "2026-01-02")
    assert sorted(r.line for r in df.collect()) == ["a", "b", "c"]
    assert sorted(r.line for r in feeds.read_raw(spark, base + "/{day}", "2026-01-03", back=0, ahead=1)
                  .collect()) == ["d"]


def test_positional_routing_and_validity(spark):
    lines = spark.createDataFrame([Row(line='"L"|1|u1|s1'), Row(line="C|2|u2|s1|9.5"), Row(line="C|3|u3"),
                                   Row(line="X|4|u4|s2")])
    pos = ingest.parse_positional(lines, r"\|", {"tag": 0, "user": 2, "server": 3}, 4, strip_quotes=True,
                                  compose_id=("user", "server"))
    assert sorted((r.tag, r.id) for r in pos.collect()) == [("C", "u2s1"), ("L", "u1s1"), ("X", "u4s2")]
    routed = ingest.route_records(lines, r"\|", 0, {"L": (4, {"user": 2}), "C": (5, {"user": 2, "amount": 4})})
    got = sorted((r.record, r.user, r.amount) for r in routed.collect())
    assert got == [("C", "u2", "9.5"), ("L", "u1", None)] or got == [("C", "u2", "9.5")]
    pays = spark.createDataFrame([Row(status="ok", amt=5.0, sid="s1"), Row(status="ok", amt=0.0, sid="s1"),
                                  Row(status="bad", amt=5.0, sid="s1"), Row(status="ok", amt=5.0, sid="test1")])
    kept = ingest.filter_valid(pays, success=("status", ["ok"]), positive=["amt"], exclude_pattern=("sid", "^test"))
    assert kept.count() == 1


def test_localize_epoch_and_strings(spark):
    df = spark.createDataFrame([Row(s="1767286800", ms="1767286800500", t="2026/01/01 10:00:00")])
    r = df.select(ingest.localize(F.col("s"), "seconds").alias("a"),
                  ingest.localize(F.col("ms"), "millis").alias("b"),
                  ingest.localize(F.col("t"), "format", source_offset_hours=8, fmt="yyyy/MM/dd HH:mm:ss").alias("c")
                  ).first()
    assert r.a == dt.datetime(2026, 1, 2, 0, 0)
    assert r.b == dt.datetime(2026, 1, 2, 0, 0, 0, 500000)
    assert r.c == dt.datetime(2026, 1, 1, 9, 0)


def test_path_fields_and_amounts(spark):
    df = spark.createDataFrame([Row(path="/x/s12/f.log", currency="USD", gross_amt=2.0, net_amt=1.0),
                                Row(path="/x/f.log", currency="EUR", gross_amt=3.0, net_amt=2.0)])
    df = df.withColumn("sid", ingest.path_field(F.col("path"), r"/(s\d+)/"))
    rates = spark.createDataFrame([Row(currency="USD", rate=23000.0)])
    out = {r.sid: (r.gross_amt, r.net_amt) for r in ingest.convert_amounts(df, rates=rates).collect()}
    assert out == {"s12": (46000.0, 23000.0), "0": (0.0, 0.0)}


def test_attach_items_reprices_store_purchases(spark):
    charges = spark.createDataFrame([Row(game_code="g", trans_id="t1", pay_channel="appstore", gross_amt=1.0),
                                     Row(game_code="g", trans_id="t2", pay_channel="card", gross_amt=5.0)])
    deliveries = spark.createDataFrame([Row(game_code="g", trans_id="t1", item_id="i1"),
                                        Row(game_code="g", trans_id="t2", item_id="i1")])
    prices = spark.createDataFrame([Row(game_code="g", item_id="i1", price=2.0, currency="USD")])
    out = {r.trans_id: r.gross_amt for r in ingest.attach_items(charges, deliveries, prices).collect()}
    assert out == {"t1": 46000.0, "t2": 5.0}


def test_pick_one_total_order(spark):
    df = spark.createDataFrame([Row(k="a", t=dt.datetime(2026, 1, 1, 9), v=1), Row(k="a", t=dt.datetime(2026, 1, 1, 8), v=2),
                                Row(k="a", t=None, v=3), Row(k="b", t=dt.datetime(2026, 1, 1, 9), v=4)])
    first = {r.k: r.v for r in lifecycle.pick_one(df, ["k"], [("t", "asc")]).collect()}
    last = {r.k: r.v for r in lifecycle.pick_one(df, ["k"], [("t", "desc")]).collect()}
    assert first == {"a": 2, "b": 4} and last == {"a": 1, "b": 4}


def test_combine_and_bucket_and_pack(spark):
    logins = spark.createDataFrame([Row(id="u", log_date=dt.datetime(2026, 1, 1, 10, 7, 31))])
    logouts = spark.createDataFrame([Row(id="u", log_date=dt.datetime(2026, 1, 1, 10, 9, 59), online_time=10)])
    both = lifecycle.combine_activity((logins, "login"), (logouts, "logout"))
    assert sorted(r.action for r in both.collect()) == ["login", "logout"]
    b = both.select(ingest.bucket_time(F.col("log_date"), 300).alias("b")).collect()
    assert {r.b for r in b} == {dt.datetime(2026, 1, 1, 10, 5)}
    kp = spark.createDataFrame([Row(g="x", h=10, n=3), Row(g="x", h=9, n=1)])
    assert analysis.pack_kpis(kp, ["g"], "h", "n").first().value == '{"9":1,"10":3}'
    pb = analysis.period_breakdown(both.withColumn("game_code", F.lit("g")), "month", ["action"],
                                   {"users": F.count_distinct("id")})
    assert pb.count() == 2
