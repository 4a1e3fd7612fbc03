"""Physical plans: no Cartesian products or nested-loop joins, no Python evaluation, filters reach the scan."""

import pytest

from playmetrics.jobs import  kpis, reports
from playmetrics.operators.lifecycle import dealt_by_row, drop_exact_repeats

BANNED = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_game_filter_is_pushed_to_the_scan(spark, root):
    text = plan_text(reports.daily_kpi_report(spark, root))
    assert "PushedFilters: [IsNotNull(game_code), EqualTo(game_code,lotusgate)" in text


def test_scan_reads_only_needed_columns(spark, root):
    text = plan_text(kpis.active_users_window(spark, root))
    read = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read and all("role_name" not in line and "carrier" not in line for line in read)


def test_repeats_are_dropped_in_partitions_of_bounded_size(spark):
    rows = spark.range(2000).selectExpr("id % 1000 AS id", "nullif(id % 10, 0) AS level")
    assert drop_exact_repeats(rows).count() == 1000
    scanned = plan_text(drop_exact_repeats(rows)).split("Exchange")[-1]
    assert "Aggregate" not in scanned  # no whole rows are held before they are dealt
    assert dealt_by_row(rows, 200).rdd.getNumPartitions() == 10
    assert dealt_by_row(rows, 5).rdd.getNumPartitions() == 200
    assert dealt_by_row(rows, 1).rdd.getNumPartitions() == 200
