"""Exact top-k search by inner product, pruned with segment statistics.

For two vectors cut into equal segments, the distance is at least that of the segments' means and deviations. As
|q - x|^2 = |q|^2 + |x|^2 - 2qx, this lower bound on the distance is an upper bound on the inner product. Bounds go from
one segment to many; only vectors that could still enter a query's list go on, and exact scores are worked out for
those that are left.

Queries and candidates meet in blocks, and each pair of blocks gives the best k of every query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.llm.shared import read, staged

SEGMENTS = (1, 4, 16)
BLOCK = 16_384
QUERIES = 1024


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with their number ``at`` in the given order; equal leading values may span many tasks."""
    rows = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "at", F.monotonically_increasing_id()), "sorted-rows")  # the partition's number, then 33 bits for the row's
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))  # one row a partition
    return (rows.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("at", F.col("start") + F.col("at").bitwiseAND((1 << 33) - 1)).drop("part", "start"))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations per segment, scaled so that the inner product of two rows bounds that of the vectors."""
    parts = vectors.reshape(len(vectors), segments, -1)
    scale = np.sqrt(parts.shape[2])
    return np.hstack([parts.mean(2), parts.std(2)]) * scale


def blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """``id, vector array<long>`` rows packed as ``ids binary, vectors binary``; shorter vectors end in zeros."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_ids, held, n = [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([np.concatenate(held_ids).tobytes()]), pa.array([np.concatenate(held).tobytes()])],
                names=["ids", "vectors"])

        for batch in batches:
            for at in range(0, len(batch), size):
                some = batch.slice(at, size)
                lengths = some.column(1).value_lengths().to_numpy()
                rows = np.zeros((len(some), width), np.int64)
                rows[np.arange(width) < lengths[:, None]] = some.column(1).flatten().to_numpy()
                if n and n + len(some) > size:
                    yield block()
                    held_ids, held, n = [], [], 0
                held_ids.append(some.column(0).to_numpy())
                held.append(rows)
                n += len(some)
        if n:
            yield block()

    return vectors.mapInArrow(work, "ids binary, vectors binary")


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its best ``k`` in one block: ids and scores, ties to the smaller id; not the query's own row."""
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in SEGMENTS]
    slack = 1e-9 * np.sqrt((vectors.astype(float) ** 2).sum(1).max()) + 1e-9
    for row, (own, query) in enumerate(zip(query_ids, queries, strict=True)):
        room = slack * (1 + np.sqrt((query.astype(float) ** 2).sum()))
        alive = np.flatnonzero(ids != own)
        least = -np.inf
        for asked, stored in levels:
            bound = stored[alive] @ asked[row] if len(alive) < len(ids) // 2 else (stored @ asked[row])[alive]
            if len(alive) > k:
                # The exact scores of those that look best give a score to beat.
                top = alive[np.argpartition(-bound, k - 1)[:k]]
                least = max(least, (vectors[top] @ query).min())
            alive = alive[bound + room >= least]
        scores = vectors[alive] @ query
        order = np.lexsort((ids[alive], -scores))[:k]
        yield own, ids[alive][order], scores[order]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of ``vectors`` for each query (all, if there are fewer).

    Both frames hold ``id long, vector array<long>``. Rows with a null in either take no part. Of vectors of different
    lengths the longer one's further components count for nothing. Scores are 64-bit integers.
    """
    valid = "id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    vectors, queries = (df.where(valid).select("id", "vector") for df in (vectors, queries))
    longest = max(df.agg(F.max(F.size("vector"))).first()[0] or 0 for df in (vectors, queries))
    width = max(1, -(-longest // SEGMENTS[-1])) * SEGMENTS[-1]
    asked = staged(blocks(queries, QUERIES, width), "query-blocks")
    # Query blocks are numbered where they lie, and each candidate block is dealt to every number.
    asked = numbered(asked.withColumn("hash", F.xxhash64("ids")), "hash")
    asked = staged(asked.select((F.col("at") + 1).alias("number"), F.col("ids").alias("query_ids"),
                                F.col("vectors").alias("queries")), "queries")
    stored = staged(blocks(vectors, BLOCK, width), "vector-blocks")
    met = (stored.withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(max(1, asked.count())))))
           .join(asked, "number").select("query_ids", "queries", "ids", "vectors"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                q_ids, q, ids, x = (np.frombuffer(c.as_buffer(), np.int64) for c in row)
                found = list(best_of_block(q_ids, q.reshape(-1, width), ids, x.reshape(-1, width), k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found])),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                    names=["query_id", "vec_id", "score"])

    best = met.mapInArrow(work, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest of all embeddings for each whose id is divisible by ``every``.

    Components x become floor(64 x). Embeddings that hold a null, an infinity or NaN take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    vectors = read(spark, root, "embeddings").where(finite).select(F.col("vec_id").cast("long").alias("id"),
                                                                   whole.alias("vector"))
    return top_k(vectors, vectors.where(F.col("id") % every == 0), k)
