"""Token counts that are worked out once per distinct text.

Counts live in a cache table, keyed by a digest of the content and a digest of the tokenizer's file. A run joins its
documents to the cache, encodes each distinct text it lacks once, and appends those counts.
"""

from __future__ import annotations

import hashlib
import operator
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.shared import PieceTokenizer, read, slices, staged
from playmetrics.session import scratch_path
from playmetrics.sources.feeds import path_exists

CACHE = "content binary, tokenizer binary, n_tokens long"
_COUNTERS: dict[str, Callable[[list[str]], list[int]]] = {}


def _counter(path: str) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts with one tokenizer file; one per Python worker."""
    if path not in _COUNTERS:
        _COUNTERS.clear()
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            _COUNTERS[path] = lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
        else:
            tokenizer = PieceTokenizer(path, len, operator.add)
            _COUNTERS[path] = lambda texts: [sum(tokenizer(t)) for t in texts]
    return _COUNTERS[path]


def count_texts(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode ``content, text`` rows: ``content, n_tokens``. A ``.model`` file is read by sentencepiece.

    A ``.json`` tokenizer must be one whose tokens never cross a space between words, as byte-level ones are: it works
    piece by piece. A sentencepiece model sees each text whole.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer_file)
        for batch in batches:
            counts: list[int] = []
            for part in slices(batch.column(1).to_pylist()):
                counts += count(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())],
                                             names=["content", "n_tokens"])

    return texts.select("content", "text").mapInArrow(work, "content binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """Tokens of every whole text: ``doc_id, n_bytes, n_tokens``; a null text counts as empty.

    ``cache`` is the cache table's folder, made on first use. Each run adds one batch of files to it. Runs that add
    the same text at the same time leave equal rows, which are read as one.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        version = F.lit(hashlib.sha256(f.read()).digest())
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                        F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"))

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE).parquet(cache)
        return table.where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    misses = keyed.select("content", "text")
    if path_exists(spark, cache):
        misses = misses.join(stored().select("content"), "content", "left_anti")
    fresh = count_texts(misses.dropDuplicates(["content"]), tokenizer_file)
    fresh.select("content", version.alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    # Staged, the counts enter the join as they are, so Spark can split a text that very many documents share.
    return keyed.drop("text").join(staged(stored(), "counts"), "content").drop("content")


def document_token_counts(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                          cache: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    Without ``cache`` the run starts an empty one under the shared checkpoint folder.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read(spark, root, "documents"), path, cache or scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
