"""Raw text feeds as landed files: selecting one feed's lines and the fields its path carries.

Landed layouts:

* per-game feeds: ``.../{game}/{feed}/{yyyy-mm-dd}/{file}``;
* the payment gateway: ``.../gateway/{yyyy-mm-dd}/{file}``;
* SDK feeds: ``.../sdk/{sdk_login|sdk_charge}/{yyyy-mm-dd}/{file}``.

Lines are read as ``(path, line)`` rows, either from a table of landed lines or from files with
:func:`read_lines`. A substring filter on the path runs first; Parquet can push it into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.parse import path_day

DAY = r"\d{4}-\d{2}-\d{2}"


def read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Plain or gzip text files as ``(path, line)`` rows; the path comes from the file metadata."""
    df = spark.read.text(paths)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))


def game_feed(raw: DataFrame, feed: str) -> DataFrame:
    """Lines of a per-game feed with ``game_code`` from the path and the folder day."""
    pat = rf"/([^/]+)/{feed}/({DAY})/[^/]*$"
    return (raw.where(F.col("path").contains(f"/{feed}/") & F.col("path").rlike(pat))
            .select("path", "line", F.regexp_extract("path", pat, 1).alias("game_code"),
                    path_day(F.col("path")).alias("folder_day")))


def gateway_feed(raw: DataFrame) -> DataFrame:
    pat = rf"/gateway/({DAY})/[^/]*$"
    return (raw.where(F.col("path").contains("/gateway/") & F.col("path").rlike(pat))
            .select("path", "line", path_day(F.col("path")).alias("folder_day")))


def sdk_feed(raw: DataFrame, kind: str) -> DataFrame:
    """``kind`` is ``sdk_login`` or ``sdk_charge``."""
    pat = rf"/sdk/{kind}/({DAY})/[^/]*$"
    return (raw.where(F.col("path").contains(f"/sdk/{kind}/") & F.col("path").rlike(pat))
            .select("path", "line", path_day(F.col("path")).alias("folder_day")))


def raw_paths(template: str, day: str, back: int = 1, ahead: int = 0) -> list[str]:
    """Dated folders to read for a report day: ``template`` holds ``{day}`` (yyyy-mm-dd); by default the day and the
    one before it, because lines logged near midnight land in the neighbouring folder."""
    import datetime as dt
    d = dt.date.fromisoformat(day)
    return [template.format(day=(d + dt.timedelta(days=k)).isoformat()) for k in range(-back, ahead + 1)]


def read_raw(spark: SparkSession, template: str, day: str, back: int = 1, ahead: int = 0) -> DataFrame:
    """Plain or gzip lines of the dated folders around ``day``; missing folders are skipped."""
    paths = [p for p in raw_paths(template, day, back, ahead) if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], "path string, line string")
    return read_lines(spark, paths)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of the path (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_delimited(spark: SparkSession, paths: list[str], sep: str = "\t", header: bool = False,
                   schema=None) -> DataFrame:
    """CSV or TSV, with named columns from a header or a schema, or positional ``_c0..`` columns."""
    reader = spark.read.option("sep", sep).option("header", header).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def read_json(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    """JSON lines with an explicit schema (nested fields included); malformed lines give null fields."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(paths)
