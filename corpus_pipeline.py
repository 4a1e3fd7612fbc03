"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets, encode.

Every stage takes the documents that the last one kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.lookups import small
from playmetrics.llm import byte_pairs, decontaminate, near_duplicates, quality, secret_scan
from playmetrics.llm.shared import read, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return quality.keep_good(docs, quality.train(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates (five words, 0.8)."""
    copies = staged(near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id"), "copies")
    return docs.join(small(copies), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    return decontaminate.without_benchmark(spark, docs, read(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Mask credentials in the texts; no document is dropped."""
    return secret_scan.redact(docs, secret_scan.secrets(docs, path="source"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Byte-pair token ids: ``doc_id, ids``."""
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_pairs.encode(docs, ranks)


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", mask_secrets),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each result is written and read again."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
