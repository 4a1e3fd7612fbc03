"""Token ids as raw binary shards with keyed access.

A shard is one file: the ids of its documents back to back, each document closed by the end id, all as little-endian
16-bit integers (32-bit for larger vocabularies); then a footer and once more the end id, which Spark's text writer
puts after every row. Documents ascend by id within a shard and across shards.

The footer holds the document ids in order and a minimal perfect hash index: a document's id leads to one slot, which
stores a fingerprint, the place of the first id and their number. So one lookup reads one slot, and a document that
is not there is told by its fingerprint.
"""

from __future__ import annotations

import operator
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import perfect_hash
from playmetrics.llm.shared import PieceTokenizer, read, slices
from playmetrics.session import scratch_path

ENTRY = np.dtype([("print", "<u4"), ("start", "<u8"), ("count", "<u4")])
TRAILER = np.dtype([("documents", "<u8"), ("seeds", "<u8"), ("ids", "<u8")])
_ENCODERS: dict[tuple[str, str], PieceTokenizer] = {}


def _encoder(path: str, kind: str) -> PieceTokenizer:
    """Raw ids per piece of text; one per Python worker."""
    if (path, kind) not in _ENCODERS:
        _ENCODERS.clear()
        code = "H" if kind == "<u2" else "I"
        _ENCODERS[path, kind] = PieceTokenizer(path, lambda ids: array(code, ids).tobytes(), operator.add)
    return _ENCODERS[path, kind]


def id_type(tokenizer_file: str) -> str:
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else "<u4"


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (perfect_hash.mix(keys ^ np.int64(0x5BD1E995)) >> np.uint64(32)).astype("<u4")


def footer(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """The index of one shard. ``keys`` ascend; of equal keys the first is the one that the index leads to."""
    starts = np.cumsum(counts) - counts
    distinct, first = np.unique(keys, return_index=True)
    hashes = perfect_hash.mix(distinct)
    seeds = perfect_hash.build(hashes)
    entries = np.zeros(len(distinct), ENTRY)
    at = perfect_hash.slots(hashes, seeds, len(distinct))
    entries["print"][at] = _fingerprints(distinct)
    entries["start"][at] = starts[first]
    entries["count"][at] = counts[first]
    trailer = np.array([(len(distinct), len(seeds), counts.sum())], TRAILER)
    return distinct.astype("<i8").tobytes() + seeds.astype("<i8").tobytes() + entries.tobytes() + trailer.tobytes()


class Shard:
    """One shard's bytes: ``find`` gives where documents stand, ``ids`` what they hold."""

    def __init__(self, content: bytes, kind: str):
        self.kind = np.dtype(kind)
        end = len(content) - self.kind.itemsize
        n, seeds, total = np.frombuffer(content, TRAILER, 1, end - TRAILER.itemsize)[0].tolist()
        at = total * self.kind.itemsize
        self.payload = np.frombuffer(content, self.kind, total)
        self.keys = np.frombuffer(content, "<i8", n, at)
        self.seeds = np.frombuffer(content, "<i8", seeds, at + 8 * n)
        self.entries = np.frombuffer(content, ENTRY, n, at + 8 * n + 8 * seeds)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index entries of the keys, and which of the keys are there at all."""
        if not len(self.entries):
            return np.zeros(len(keys), ENTRY), np.zeros(len(keys), bool)
        found = self.entries[perfect_hash.slots(perfect_hash.mix(keys), self.seeds, len(self.entries))]
        return found, found["print"] == _fingerprints(keys)

    def ids(self, entry: np.void) -> np.ndarray:
        return self.payload[int(entry["start"]): int(entry["start"]) + int(entry["count"])]


def write(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, shard_chars: int = 16 << 20) -> None:
    """Encode every whole text and write the shards to a new folder.

    A null text is an empty document. Rows without a ``doc_id`` have no key and are left out. Rows that share one are
    written as one document each, and the index leads to the first. ``shard_chars`` is the text that a shard takes on
    average.
    """
    kind = id_type(tokenizer_file)
    end = np.array([end_id], kind).tobytes()
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    chars = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file, kind)
        keys: list[np.ndarray] = []
        counts: list[int] = []
        for batch in batches:
            keys.append(batch.column(0).to_numpy())
            for texts in slices(batch.column(1).to_pylist()):
                ids = [b"".join(found) for found in encode.many(texts)]
                counts += [len(x) // len(end) + 1 for x in ids]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], names=["value"])
        if counts:
            last = footer(np.concatenate(keys), np.array(counts, np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary())], names=["value"])

    ordered = docs.repartitionByRange(max(1, -(-chars // shard_chars)), "doc_id").sortWithinPartitions("doc_id")
    (ordered.mapInArrow(work, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", end.decode("ascii")).text(path))


def _shards(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    return files.where("length > 0").select("path", "content")


def directory(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """One row per shard: ``path, first_id, last_id, n_ids, start``, where start counts the ids of earlier shards."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [Shard(c.as_buffer(), kind) for c in batch.column(1)]
            yield pa.RecordBatch.from_pydict({
                "path": batch.column(0), "first_id": [int(s.keys[0]) for s in shards],
                "last_id": [int(s.keys[-1]) for s in shards], "n_ids": [len(s.payload) for s in shards]})

    shards = _shards(spark, path).mapInArrow(work, "path string, first_id long, last_id long, n_ids long")
    # One row per file, so the running total is over a short list.
    return shards.selectExpr("*", "sum(n_ids) OVER (ORDER BY first_id, last_id, path) - n_ids AS start")


def fetch(spark: SparkSession, path: str, kind: str, keys: DataFrame | None = None) -> DataFrame:
    """Documents looked up by key: ``doc_id, path, place, n_tokens, ids_crc32, ids binary``.

    ``place`` is where in its shard the document starts, and the checksum is that of the ids as little-endian 32-bit
    integers. Without ``keys`` (a frame with ``doc_id``) every key that the shards list is looked up. Keys that are
    not stored give no row.
    """
    shards = _shards(spark, path).withColumn("wanted", F.lit(None).cast("array<long>"))
    if keys is not None:
        places = directory(spark, path, kind).select("path", "first_id", "last_id")
        wanted = (keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
                  .join(F.broadcast(places), F.col("doc_id").between(F.col("first_id"), F.col("last_id")))
                  .groupBy("path").agg(F.collect_list("doc_id").alias("wanted")))
        shards = shards.drop("wanted").join(wanted, "path")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content, wanted in zip(*batch.columns, strict=True):
                shard = Shard(content.as_buffer(), kind)
                asked = wanted.values.to_numpy() if wanted.is_valid else shard.keys
                for at in range(0, len(asked), 1024):
                    some = asked[at: at + 1024]
                    entries, there = shard.find(some)
                    ids = [shard.ids(e) for e in entries[there]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some[there], pa.int64()), pa.array([name.as_py()] * len(ids), pa.string()),
                         pa.array(entries["start"][there].astype(np.int64)), pa.array(map(len, ids), pa.int64()),
                         pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                         pa.array([x.tobytes() for x in ids], pa.binary())], names=["doc_id", "path", "place", "n_tokens", "ids_crc32", "ids"])

    return shards.select("path", "content", "wanted").mapInArrow(
        work, "doc_id long, path string, place long, n_tokens long, ids_crc32 long, ids binary")


def token_file_contents(spark: SparkSession, root: str, tokenizer_file: str | None = None,
                        path: str | None = None) -> DataFrame:
    """Write all documents as token shards and read them back by key: place, number and checksum of their ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or scratch_path(spark, "token-files")
    write(read(spark, root, "documents"), path, tokenizer_file)
    kind = id_type(tokenizer_file)
    starts = directory(spark, path, kind).select("path", "start")
    return fetch(spark, path, kind).join(F.broadcast(starts), "path").select(
        "doc_id", (F.col("start") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
