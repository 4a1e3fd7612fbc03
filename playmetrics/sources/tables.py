"""Reading the warehouse tables.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files) or ``{root}/{name}`` (a partitioned
folder). Only a missing path reads as an empty frame, typed from the canonical schema; any other read error
raises, so a broken snapshot can never make every account look new.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics import schemas
from playmetrics.functions import timing as tm
from playmetrics.sources.feeds import path_exists


def table_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The table's file or folder, looked up through the file system that Spark uses for the path."""
    for cand in (os.path.join(root, f"{name}.parquet"), os.path.join(root, name)):
        if path_exists(spark, cand):
            return cand
    return None


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table; a missing table gives a typed empty frame."""
    schema = schema or schemas.BY_NAME.get(name)
    path = table_path(spark, root, name)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"table {name!r} not found under {root!r} and has no declared schema")
        return empty(spark, schema)
    return spark.read.parquet(path)


class Tables:
    """Lazy access to the tables under one root folder: ``Tables(spark, root).activity_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def read_window(df: DataFrame, report_date: str, timing: str, day_col: str = "ds") -> DataFrame:
    """Rows of a day-partitioned table whose partition day lies in the window of ``timing`` ending on the report day.

    The filter is on the partition column, so Spark prunes partitions (or pushes the range into the scan).
    """
    start = tm.window_start_literal(report_date, timing)
    return df.where(F.col(day_col).between(F.lit(start).cast("date"), F.lit(report_date).cast("date")))



def read_catalog(spark: SparkSession, table: str, day: str, columns: dict[str, str], day_col: str = "ds") -> DataFrame:
    """One day partition of a catalog table, with columns renamed (``{stored: wanted}``)."""
    df = spark.table(table).where(F.col(day_col) == F.lit(day).cast("date"))
    return df.select(*[F.col(k).alias(v) for k, v in columns.items()])
