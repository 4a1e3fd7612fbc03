"""Keeping the cumulative hourly users current as activity and payment files arrive.

Streaming aggregations cannot count distinct users exactly, so each micro-batch is landed, idempotently by its
batch id, as each account's first hour per game, day and metric; then only the days the batch touched are
recomputed from everything landed so far and their result partitions replaced. The checkpoint records which
files were processed, so a restart resumes without loss, and a replayed batch overwrites its own landing instead
of adding to it. No watermark is set: late rows are never dropped, they only touch an older day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.operators import intraday

EVENT_COLUMNS = ["game_code", "log_date", "id"]


def _event_schema(full: T.StructType) -> T.StructType:
    return T.StructType([f for f in full.fields if f.name in EVENT_COLUMNS])


def event_stream(spark: SparkSession, path: str, schema: T.StructType, metric: str,
                 max_files: int | None = None) -> DataFrame:
    """New files of a table; ``path`` is its folder or a glob pattern for files or folders."""
    reader = spark.readStream.schema(_event_schema(schema))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path).select(*EVENT_COLUMNS).withColumn("metric", F.lit(metric))


def land_batch(batch: DataFrame, batch_id: int, state_root: str, out_root: str) -> None:
    spark = batch.sparkSession
    firsts = intraday.first_hours(batch, ["metric"])
    landing = os.path.join(state_root, f"batch_id={batch_id}")
    firsts.write.mode("overwrite").partitionBy("day").parquet(landing)
    touched = spark.read.schema(firsts.schema).parquet(landing).select("game_code", "day").distinct()
    days = [r.day for r in touched.select("day").distinct().collect()]  # so that only their folders are read
    if not days:
        return
    state = (spark.read.schema(firsts.schema).parquet(state_root).where(F.col("day").isin(days))
             .join(touched, ["game_code", "day"], "left_semi"))
    best = state.groupBy("game_code", "day", "metric", "id").agg(F.min("hour").alias("hour"))
    result = intraday.cumulative_from_first_hours(best, ["game_code", "day", "metric"])
    (result.repartition("game_code", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("game_code", "day").parquet(out_root))


def refresh_intraday(spark: SparkSession, activity_path: str, payment_path: str, activity_schema: T.StructType,
                     payment_schema: T.StructType, state_root: str, out_root: str, checkpoint: str,
                     max_files: int | None = None, available_now: bool = True):
    """Run the refresh over the files of the activity and payment tables.

    ``available_now`` processes every file present, in batches of at most ``max_files`` files per source, and
    returns when done; otherwise the query keeps running and is returned.
    """
    events = (event_stream(spark, activity_path, activity_schema, "active", max_files)
              .unionByName(event_stream(spark, payment_path, payment_schema, "payer", max_files)))
    def handle(df, batch_id):
        land_batch(df, batch_id, state_root, out_root)

    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def read_result(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(out_root).select("game_code", F.col("day").cast("date").alias("day"), "metric",
                                               "hour", "users")
