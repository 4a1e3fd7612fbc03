"""Writers: a rerun replaces the days it owns, even with no rows; KPI publishing removes stale ids; CSV export."""

import glob
import os
import tempfile

from pyspark.sql import functions as F

from playmetrics.sources import sinks, tables


def _df(spark, rows):
    return spark.createDataFrame(rows, "game_code string, ds string, v long").withColumn("ds", F.to_date("ds"))


def test_rerun_replaces_owned_days_even_when_empty(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    first = _df(spark, [("g", "2026-01-01", 1), ("g", "2026-01-02", 2), ("h", "2026-01-01", 3)])
    sinks.write_partitions(first, path, ["game_code", "ds"])
    scope = _df(spark, [("g", "2026-01-01", 0), ("g", "2026-01-02", 0)])
    rerun = _df(spark, [("g", "2026-01-01", 10)])
    sinks.write_partitions(rerun, path, ["game_code", "ds"], scope)
    got = sorted((r.game_code, str(r.ds), r.v) for r in spark.read.parquet(path).collect())
    assert got == [("g", "2026-01-01", 10), ("h", "2026-01-01", 3)]


def test_replace_kpis_removes_stale_scope(spark):
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "kpi")
    cols = "source string, game_code string, report_date date, kpi_id int, value double"
    d = F.to_date(F.lit("2026-01-01"))
    run1 = spark.createDataFrame([("s", "g", None, 1, 1.0), ("s", "g", None, 2, 2.0)], cols).withColumn("report_date", d)
    scope1 = run1.select("source", "game_code", "report_date", "kpi_id")
    sinks.replace_kpis(spark, run1, store, scope1)
    run2 = spark.createDataFrame([], cols)
    out = sinks.replace_kpis(spark, run2, store, scope1.where(F.col("kpi_id") == 1))
    assert sorted(r.kpi_id for r in out.collect()) == [2]


def test_missing_table_reads_empty_with_schema(spark):
    df = tables.read_table(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), "activity_log")
    assert df.count() == 0 and "log_date" in df.columns


def test_window_read_prunes_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t")
    sinks.write_partitions(_df(spark, [("g", f"2026-02-{d:02d}", d) for d in range(1, 20)]), path, ["game_code", "ds"])
    df = tables.read_window(spark.read.parquet(path), "2026-02-15", "a7")
    assert sorted(r.v for r in df.collect()) == list(range(9, 16))
    assert "PartitionFilters: [isnotnull(ds" in df._jdf.queryExecution().executedPlan().toString()


def test_sorted_csv_export(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "csv")
    df = spark.createDataFrame([("b", 2), ("a", 1), ("c", 3)], "k string, v long")
    sinks.export_csv(df, path, ["k"])
    back = spark.read.option("header", True).csv(path)
    assert sorted(r.k for r in back.collect()) == ["a", "b", "c"]
    assert glob.glob(os.path.join(path, "part-*"))


def test_large_partition_is_written_by_several_tasks(spark, tmp_path):
    path, size = str(tmp_path / "t"), "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    rows = spark.range(0, 400_000, numPartitions=8).selectExpr(
        "if(id % 100 = 0, 'small', 'large') AS game_code", "date'2026-03-01' AS ds", "sha2(string(id), 256) AS text")
    spark.conf.set(size, "1m")
    try:
        sinks.write_partitions(rows, path, ["game_code", "ds"])
    finally:
        spark.conf.set(size, before)
    files = sinks.stored_files(spark, path, ["game_code", "ds"])
    assert len(files[("large", "2026-03-01")]) > 1 and len(files[("small", "2026-03-01")]) == 1
    assert spark.read.parquet(path).count() == 400_000
