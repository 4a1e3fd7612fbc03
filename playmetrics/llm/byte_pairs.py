"""Byte-level byte-pair encoding and decoding.

Encoding has two tiers. A minimal perfect hash resolves every pre-token that is a vocabulary entry as a whole. The
others start as single bytes in a linked list, and a heap gives the pair of lowest rank to merge next.
"""

from __future__ import annotations

import base64
import heapq
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import perfect_hash
from playmetrics.llm.shared import Memo, kept, per_text, pieces, read, slices, split_signs

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class BytePairs:
    """The vocabulary of one rank file, with both lookup tiers."""

    def __init__(self, lines: bytes):
        entries = [line.split() for line in lines.splitlines() if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        tokens = list(self.ranks)
        hashes = self._hashes(tokens)
        self.seeds = perfect_hash.build(hashes)
        self.whole: list[bytes] = [b""] * len(tokens)
        for token, slot in zip(tokens, perfect_hash.slots(hashes, self.seeds, len(tokens)), strict=True):
            self.whole[slot] = token
        by_rank = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            by_rank[rank] = token
        self.bytes_of = pa.array(by_rank, pa.binary())
        self.split = regex.compile(SPLIT)
        self.tokens = Memo(self._encode_tokens, 500_000)
        self.memo = Memo(self._encode_pieces, 300_000)

    @staticmethod
    def _hashes(tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))

    def _encode_pieces(self, parts: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers."""
        words, signs = split_signs(parts)
        found = [([w] if w[1:].isalpha() and w[0] == " " else self.split.findall(w)) + ([s] if s else [])
                 for w, s in zip(words, signs, strict=True)]
        ids = iter(self.tokens([t for tokens in found for t in tokens]))
        return [b"".join([next(ids) for _ in tokens]) for tokens in found]

    def _encode_tokens(self, tokens: list[str]) -> list[bytes]:
        flat = [t.encode("utf-8", "replace") for t in tokens]
        at = perfect_hash.slots(self._hashes(flat), self.seeds, len(self.whole)).tolist()
        found = [[self.ranks[t]] if self.whole[slot] == t else self.merge(t) for t, slot in zip(flat, at, strict=True)]
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

    def merge(self, token: bytes) -> list[int]:
        """Merge a pre-token's bytes, always the leftmost pair of lowest rank, until no pair is in the vocabulary."""
        ranks, n = self.ranks, len(token)
        end = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
        before = list(range(-1, n))
        base = n + 1  # a heap entry is rank, start and end of the merged part, packed into one number
        heap = [(rank * base + i) * base + i + 2 for i in range(n - 1)
                if (rank := ranks.get(token[i: i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            rest, stop = divmod(heapq.heappop(heap), base)
            left = rest % base
            right = end[left]
            if right == 0 or right >= n or end[right] != stop:
                continue  # one of the two has merged since
            end[left], end[right] = stop, 0
            if stop < n:
                before[stop] = left
                if (rank := ranks.get(token[left: end[stop]])) is not None:
                    heapq.heappush(heap, (rank * base + left) * base + end[stop])
            if left:
                at = before[left]
                if (rank := ranks.get(token[at: stop])) is not None:
                    heapq.heappush(heap, (rank * base + at) * base + stop)
        out, i = [], 0
        while i < n:
            out.append(ranks[token[i: end[i]]])
            i = end[i]
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(b"".join(found), "<u4") for found in per_text(self.memo, [pieces(t) for t in texts])]

    def decode(self, ids: pa.ListArray) -> list[bytes]:
        """Taking the ids' tokens from the vocabulary puts their bytes back to back, so each text is one range of them."""
        taken = self.bytes_of.take(ids.flatten())
        places = np.frombuffer(taken.buffers()[1], np.int32, len(taken) + 1, 4 * taken.offset)
        ends = places[np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])].tolist()
        content = memoryview(taken.buffers()[2] or b"")
        return [bytes(content[start:end]) for start, end in zip(ends, ends[1:])]


def load_ranks(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``key, ids array<int>``. A null text gives no ids; repeated rows stay."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    name = xxhash.xxh3_64_hexdigest(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(name, lambda: BytePairs(shared.value))
        for batch in batches:
            done = 0
            for texts in slices((t.as_py() for t in batch.column(1)), 1 << 18):  # few texts are unpacked at a time
                ids = table.encode(texts)
                offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = np.concatenate([np.zeros(0, "<u4"), *ids]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.ListArray.from_arrays(offsets, values)],
                    names=["key", "ids"])
                done += len(texts)

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text)).mapInArrow(
        work, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode(encoded: DataFrame, ranks: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The bytes that ids stand for, beside the ids: ``key, ids, decoded binary``. Null ids give no bytes."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    name = xxhash.xxh3_64_hexdigest(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept(name, lambda: BytePairs(shared.value))
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(table.decode(some.column(1)), pa.binary())],
                                                 names=["key", "ids", "decoded"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids")).mapInArrow(
        work, f"key {kind}, ids array<int>, decoded binary").withColumnRenamed("key", key)


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every document, decode it again, and return digests of both: see ``byte_pair_digests``."""
    return decode(encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_pair_digests(spark: SparkSession, root: str, ranks_file: str | None = None) -> DataFrame:
    """Per document: its token count, and SHA-256 digests of its decimal ids and of the bytes decoded from them."""
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read(spark, root, "documents"), load_ranks(path))
