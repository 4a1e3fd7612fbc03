"""Writers: day-partitioned Parquet tables, staged rewrites, sorted CSV exports, the KPI store and JDBC.

Re-running a day must replace that day, even when the rerun produced no rows. Dynamic partition overwrite only
replaces partitions that receive rows, so every writer takes an explicit scope and writes an empty file into each
scoped partition that got none; Spark's overwrite then clears its previous content.
"""

from __future__ import annotations

from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playmetrics.session import scratch_path


def _partition_path(root: str, cols: list[str], values: tuple) -> str:
    return root.rstrip("/") + "/" + "/".join(f"{c}={v}" for c, v in zip(cols, values))


def stored_files(spark: SparkSession, path: str, partition_cols: list[str]) -> dict[tuple, frozenset]:
    """Files of each stored partition, from the file listing (no data is read)."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return {}
        raise
    out: dict[tuple, set] = {}
    for f in files:
        parts = dict(seg.split("=", 1) for seg in f.split("/") if "=" in seg)
        if all(c in parts for c in partition_cols):
            out.setdefault(tuple(unquote(parts[c]) for c in partition_cols), set()).add(f)
    return {k: frozenset(v) for k, v in out.items()}


def stored_partitions(spark: SparkSession, path: str, partition_cols: list[str]) -> set[tuple]:
    """Partition values already stored under ``path``."""
    return set(stored_files(spark, path, partition_cols))


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], scope: DataFrame | None = None,
                     rebalance: bool = True) -> None:
    """Replace the partitions of ``df`` under ``path`` (dynamic overwrite).

    ``scope`` lists partition values (same columns) that this run owns: any of them that is stored but got no rows
    now is replaced by an empty file, so stale rows never survive a rerun. Which partitions got rows is read from
    the file listing before and after the write (a rewritten partition has new files), so ``df`` is computed once.
    A first load writes no empty files. Rows are rebalanced on the partition columns: small partitions share a task,
    and one that is larger than the advisory partition size is written by several.
    """
    spark = df.sparkSession
    before = stored_files(spark, path, partition_cols) if scope is not None else {}
    # The scope may be derived from the stored table itself, so it is resolved before anything is replaced.
    owned = ({tuple(str(v) for v in r) for r in scope.select(*partition_cols).distinct().collect()}
             if before else set())
    out = df.hint("rebalance", *partition_cols) if rebalance else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    if not before:
        return
    after = stored_files(spark, path, partition_cols)
    stale = sorted(k for k in owned & set(before) if after.get(k) == before[k])
    if not stale:
        return
    data_cols = [f for f in df.schema.fields if f.name not in partition_cols]
    empty = spark.createDataFrame([], T.StructType(data_cols))
    for values in stale:
        empty.write.mode("overwrite").parquet(_partition_path(path, partition_cols, values))


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` under the shared checkpoint folder and read it back, cutting its lineage.

    Needed before replacing partitions that ``df`` itself reads, and to make a long job restartable: a lost
    executor recomputes from the staged files, not from the sources. Prefer :func:`staged`, which also removes
    the folder when the caller is done with it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def staged(df: DataFrame, name: str):
    """Like :func:`stage`, for the duration of a ``with`` block; the staged folder, made by this call, is removed
    afterwards."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        _remove_own(spark, path)


def _remove_own(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def replace_touched(df: DataFrame, path: str, partition_cols: list[str], scope: DataFrame | None = None) -> None:
    """Stage ``df`` first, then replace only the partitions it touches (plus an explicit ``scope``)."""
    with staged(df, "rewrite") as fixed:
        write_partitions(fixed, path, partition_cols, scope if scope is not None else fixed)


def export_csv(df: DataFrame, path: str, order_by: list[str]) -> None:
    """A sorted CSV extract with a header. A global sort range-partitions the rows, so the part files are in order
    and no single task holds the whole extract."""
    df.orderBy(*order_by).write.mode("overwrite").option("header", True).csv(path)


def replace_kpis(spark: SparkSession, kpis: DataFrame, store: str, scope: DataFrame,
                 keys: tuple[str, ...] = ("source", "game_code", "report_date", "kpi_id"),
                 partition_cols: tuple[str, ...] = ("source", "game_code", "report_date")) -> DataFrame:
    """Publish a run's KPI rows: stored rows in the run's scope are removed first, even when the run is empty.

    ``scope`` holds the ``keys`` the run owns (e.g. every KPI id it computes for that game and day). Rows of the
    touched partitions outside the scope are kept. The merged partitions are staged before they replace the
    stored ones, because the merge reads them.
    """
    keys, parts = list(keys), list(partition_cols)
    try:
        stored = spark.read.parquet(store)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        stored = None
    new = kpis.select(*kpis.columns)
    if stored is not None:
        touched = scope.select(*parts).distinct()
        keep = (stored.join(touched, parts, "left_semi")
                .join(scope.select(*keys).distinct(), keys, "left_anti"))
        new = new.unionByName(keep.select(*new.columns))
    with staged(new, "kpi-merge") as merged:
        write_partitions(merged, store, parts, scope.select(*parts).distinct())
    return spark.read.parquet(store)


def read_jdbc(spark: SparkSession, url: str, table: str, predicates: list[str] | None = None,
              properties: dict | None = None) -> DataFrame:
    """Rows of a database table, read in parallel: one partition per predicate (e.g. one per game)."""
    props = dict(properties or {})
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))

