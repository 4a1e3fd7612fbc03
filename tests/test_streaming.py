"""The intraday stream equals the batch job when files arrive across restarts, and replays are idempotent."""

import os
import tempfile

from pyspark.sql import functions as F

from playmetrics import schemas
from playmetrics.operators import intraday
from playmetrics.streaming import refresh

MONTHS = [("2026-01-01", "2026-01-31"), ("2026-02-01", "2026-02-28"), ("2026-03-01", "2026-03-31"),
          ("2026-04-01", "2026-12-31")]


def _land(spark, root, game):
    """Write each table as one file per load month, so late rows arrive in a later file."""
    act = spark.read.parquet(os.path.join(root, "activity_log.parquet")).where(F.col("game_code") == game)
    pay = spark.read.parquet(os.path.join(root, "payment_log.parquet")).where(F.col("game_code") == game)
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = []
    for i, (lo, hi) in enumerate(MONTHS):
        for name, df in (("activity_log", act), ("payment_log", pay)):
            out = os.path.join(staged, f"{name}_{i}")
            df.where(F.col("ds").between(lo, hi)).coalesce(1).write.parquet(out)
            part = [p for p in os.listdir(out) if p.endswith(".parquet")][0]
            files.append((i, os.path.join(out, part), f"{name}_{i}.parquet"))
    return act, pay, files


def _args(feed, work):
    return dict(activity_path=os.path.join(feed, "activity_log*.parquet"),
                payment_path=os.path.join(feed, "payment_log*.parquet"),
                activity_schema=schemas.ACTIVITY, payment_schema=schemas.PAYMENT,
                state_root=os.path.join(work, "state"), out_root=os.path.join(work, "out"),
                checkpoint=os.path.join(work, "ckpt"), max_files=1)


def test_stream_equals_batch_across_restart(spark, root):
    act, pay, files = _land(spark, root, "lotusgate")
    feed, work = tempfile.mkdtemp(prefix="run-", dir="/tmp"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, src, name in files:
        if i < 2:
            os.link(src, os.path.join(feed, name))
    refresh.refresh_intraday(spark, **_args(feed, work))
    for i, src, name in files:
        if i >= 2:
            os.link(src, os.path.join(feed, name))
    refresh.refresh_intraday(spark, **_args(feed, work))
    got = refresh.read_result(spark, os.path.join(work, "out"))
    expected = intraday.cumulative_active_and_payers(act, pay).select(*got.columns)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_replayed_batch_does_not_double_count(spark, root):
    act = spark.read.parquet(os.path.join(root, "activity_log.parquet")).where(F.col("game_code") == "zenfarm")
    batch = act.select("game_code", "log_date", "id").withColumn("metric", F.lit("active"))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state, out = os.path.join(work, "state"), os.path.join(work, "out")
    refresh.land_batch(batch, 0, state, out)
    first = refresh.read_result(spark, out).collect()
    refresh.land_batch(batch, 0, state, out)
    assert sorted(refresh.read_result(spark, out).collect()) == sorted(first)


def test_stream_reads_tables_kept_as_folders(spark):
    from playmetrics.jobs import streaming
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("activity_log", "payment_log"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).where("game_code = 'zenfarm'").repartition(2).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    got = streaming.intraday_refresh_stream(spark, root)
    both = [spark.read.parquet(os.path.join(root, f"{n}.parquet")) for n in ("activity_log", "payment_log")]
    expected = intraday.cumulative_active_and_payers(*both).select(*got.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
