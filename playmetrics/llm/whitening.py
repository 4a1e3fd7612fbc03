"""Whitening of embeddings: their main components, uncorrelated and of equal variance.

The covariance comes from each distinct vector once, so that copies carry no weight. Tasks add up their vectors' sums and
products with numpy, Spark adds these up, and only the covariance itself reaches Spark's driver, where contour integration
gives its largest components (see ``contour``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import contour
from playmetrics.llm.shared import read, staged

RESULT = "component int, deviation long, whitened double"
ROWS = 8192


def as_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of lists as rows of one matrix; shorter lists end in zeros."""
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return rows


def added(vectors: DataFrame, width: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of what ``work`` makes of a matrix of them: added per task, then per place by Spark."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = work(as_matrix(batch.column(0).slice(at, ROWS), width)).ravel()
                total = some if total is None else total + some
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    sample = work(np.zeros((0, width), np.int64))
    kind = "long" if sample.dtype == np.int64 else "double"
    sums = vectors.select("vector").mapInArrow(partial, f"at long, value {kind}").groupBy("at").agg(F.sum("value"))
    out = np.zeros(sample.size, sample.dtype)
    for at, value in sums.collect():
        out[at] = value
    return out.reshape(sample.shape)


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for each row and component.

    ``vectors`` holds ``id, vector array<long>``. Rows whose vector is null or holds a null take no part; shorter vectors
    end in zeros; repeated rows and null ids stay. Components are numbered by falling variance; those without variance
    are left out, so vectors that are all equal give no rows. ``n`` counts distinct vectors and ``deviation`` is the sum
    of (n x - S)^2, S being their sum, or null where it exceeds 64 bits. ``explained`` is the component's share of all
    variance, and ``identity_error`` how far the whitened vectors' covariance is from the identity.
    """
    vectors = vectors.where("vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)").select("id", "vector")
    fit = staged(vectors.select("vector").distinct(), "distinct-vectors")
    n, width = fit.agg(F.count("vector"), F.max(F.size("vector"))).first()
    width = width or 0
    sums = added(fit, width, lambda x: x.sum(0))

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / max(n, 1)

    covariance = added(fit, width, lambda x: centred(x).T @ centred(x)) / max(n, 1)
    variances, axes = contour.largest(covariance, components)
    scaled = axes / np.sqrt(variances)
    found = len(variances)
    identity = added(fit, width, lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled)) / max(n, 1)
    error = float(np.abs(identity - np.eye(found)).max(initial=0))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.slice(at, ROWS)
                x = as_matrix(some.column(1), width)
                off = n * x - sums
                too_large = (off.astype(float) ** 2).sum(1) >= 2.0 ** 63
                rows = np.repeat(np.arange(len(x)), found)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(rows)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                     pa.array((off ** 2).sum(1)[rows], mask=too_large[rows]), pa.array((centred(x) @ scaled).ravel())],
                    names=["id", "component", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    shares = F.lit([float(v) for v in variances / max(np.trace(covariance), 1e-300)] or [0.0])
    return vectors.mapInArrow(work, f"id {kind}, {RESULT}").select(
        "id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, root: str, components: int = 4) -> DataFrame:
    """The main components of all embeddings, whose entries c count as floor(256 c).

    Embeddings that hold a null, an infinity or NaN take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = read(spark, root, "embeddings").where(finite).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return whiten(vectors, components).withColumnRenamed("id", "vec_id")
