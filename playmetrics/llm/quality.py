"""A text-quality classifier that needs no hand-made labels.

Heuristic labellers vote on every document. Expectation-maximisation finds how far each can be trusted from how their
votes overlap, and so gives every document a probability of being good. A linear scorer over hashed features learns
these probabilities from a sample, and then decides on all documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.perfect_hash import mix
from playmetrics.llm.shared import free_kept, read

# Features: hashed runs of kinds of bytes, then hashed words, then one for each step of the share that compression saves.
RUNS, WORDS, STEPS = 1024, 1024, 20
FEATURES = RUNS + WORDS + STEPS
# Kinds of bytes: 0 letters (and all bytes beyond ASCII), 1 capitals, 2 digits, 3 spaces, 4 line ends, 5 full stops and
# commas, 6 exclamation and question marks, 7 bars, 8 other signs.
KINDS = 9
_KIND = np.full(256, 8, np.uint8)
_KIND[[*range(97, 123), *range(128, 256)]] = 0
_KIND[65:91] = 1
_KIND[48:58] = 2
_KIND[[9, 32]] = 3
_KIND[[10, 13]] = 4
_KIND[[44, 46]] = 5
_KIND[[33, 63]] = 6
_KIND[124] = 7
_HASHED = (mix(np.arange(KINDS ** 3)) % np.uint64(RUNS)).astype(np.int64)


def saved_by_compression(data: bytes, piece: int = 1 << 16) -> float:
    """The share of a text that compression saves, from 0 to below 1; 0 for texts too short to tell."""
    if len(data) < 200:
        return 0.0
    pack = zlib.compressobj(1)
    packed = sum(len(pack.compress(data[at:at + piece])) for at in range(0, len(data), piece)) + len(pack.flush())
    return max(0.0, 1 - packed / len(data))


@dataclass
class Signals:
    """What labellers and scorer see of one text."""

    data: bytes
    kinds: np.ndarray
    words: list[bytes]
    repeats: float
    again: float
    saved: float

    @classmethod
    def of(cls, text: str | None) -> Signals:
        data = (text or "").encode("utf-8", "replace")
        words = data.split()
        lines = [line for line in data.split(b"\n") if line]
        return cls(data, _KIND[np.frombuffer(data, np.uint8)], words,
                   sum(map(eq, words, words[1:])) / max(1, len(words) - 1), 1 - len(set(lines)) / max(1, len(lines)),
                   saved_by_compression(data))

    def votes(self) -> str:
        """One character per labeller: ``b`` bad, ``g`` good, ``-`` none.

        Each labeller but the last looks for one fault; the last calls texts good that are far from all of them. Texts
        of fewer than two words get no votes.
        """
        share = np.bincount(self.kinds, minlength=KINDS) / max(1, len(self.kinds))
        signs = self.kinds >= 6
        signed_words = np.count_nonzero(signs[1:] & ~signs[:-1]) / max(1, len(self.words))
        levels = [  # value, good up to, bad from
            (share[6:].sum(), 0.005, 0.01), (signed_words, 0.02, 0.08), (share[1], 0.06, 0.12), (share[6], 0.002, 0.01),
            (share[7:].sum(), 0.005, 0.01), (self.repeats, 0.01, 0.05), (self.again, 0.2, 0.4),
            (self.saved, 0.65, 0.75)]
        votes = "".join("b" if v >= high else "-" for v, _, high in levels)
        plain = "g" if all(v <= low for v, low, _ in levels) else "-"
        return votes + plain if len(self.words) > 1 else "-" * (len(votes) + 1)

    def features(self) -> np.ndarray:
        """Shares of hashed runs of three kinds of bytes, of repeated words and lines, and of hashed words, as square
        roots; and which step the share that compression saves is on."""
        codes = self.kinds.astype(np.int16)
        runs = codes[:-2] * KINDS ** 2 + codes[1:-1] * KINDS + codes[2:]
        counts = np.bincount(runs, minlength=KINDS ** 3) / max(1, len(runs))
        features = np.bincount(_HASHED, weights=counts, minlength=FEATURES)
        hashed = np.fromiter(map(zlib.crc32, self.words), np.int64, len(self.words)) % WORDS
        features[RUNS:RUNS + WORDS] = np.bincount(hashed, minlength=WORDS) / max(1, len(self.words))
        features[RUNS + WORDS + int(self.saved * STEPS)] = 1
        for value, name in ((self.repeats, b"repeated word"), (self.again, b"repeated line")):
            features[zlib.crc32(name) % RUNS] += value
        return np.sqrt(features).astype(np.float32)


def trust(patterns: list[tuple[str, int]], rounds: int = 50) -> dict[str, float]:
    """The probability of being good for every pattern of votes, by expectation-maximisation over their counts.

    The unknowns are the share of good documents and each labeller's accuracy: how often its votes are right.
    """
    votes = np.array([[{"b": -1, "-": 0, "g": 1}[v] for v in p] for p, _ in patterns])
    n = np.array([count for _, count in patterns], float)
    accuracy, share = np.full(votes.shape[1], 0.9), 0.8
    for _ in range(rounds):
        logit = np.log(share / (1 - share)) + votes @ np.log(accuracy / (1 - accuracy))
        belief = 1 / (1 + np.exp(-np.clip(logit, -50, 50)))
        share = np.clip((n @ belief + 1) / (n.sum() + 2), 0.5, 0.99)
        right = np.where(votes > 0, belief[:, None], 1 - belief[:, None]) * (votes != 0)
        accuracy = np.clip((n @ right + 8) / (n @ (votes != 0) + 10), 0.55, 0.99)
    return {p: float(b) for (p, _), b in zip(patterns, belief, strict=True)}


@dataclass
class Scorer:
    weights: np.ndarray
    bias: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -50, 50)))


def fit(features: np.ndarray, belief: np.ndarray, rounds: int = 300, rate: float = 0.1) -> Scorer:
    """Logistic regression on probabilities, by Adam over the whole sample."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    belief = belief.astype(np.float32)
    w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for k in range(1, rounds + 1):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ w, -50, 50))) - belief) / np.float32(len(x))
        m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
        w -= rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.999 ** k)) + 1e-8)
    return Scorer(w[:-1], float(w[-1]))


def train(docs: DataFrame, most_training: int = 8000) -> Scorer:
    """Learn a scorer from unlabelled documents.

    Votes are counted over all documents with text. The scorer is fitted on about ``most_training`` of them, taken by a
    hash of id and text, so that copies of a text are drawn one by one. Without documents it calls everything good.
    """
    docs = docs.where("text <> ''")
    hashed = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([Signals.of(t.as_py()).votes() for t in batch.column(0)], pa.string())], names=["votes"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [Signals.of(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([x.votes() for x in seen], pa.string()),
                                              pa.array([x.features().tobytes() for x in seen], pa.binary())],
                                             names=["votes", "features"])

    # At most 3 to the power of the labellers' number of patterns.
    counted = docs.select("text").mapInArrow(votes, "votes string").groupBy("votes").count().orderBy("votes").collect()
    if not counted:
        return Scorer(np.zeros(FEATURES), 1.0)
    belief = trust([tuple(r) for r in counted])
    wanted = most_training / sum(r["count"] for r in counted)
    rows = docs.where(hashed < wanted).select("text").mapInArrow(features, "votes string, features binary").limit(
        2 * most_training).collect()
    rows = rows or docs.select("text").limit(most_training).mapInArrow(
        features, "votes string, features binary").collect()
    return fit(np.stack([np.frombuffer(r["features"], np.float32) for r in rows]),
               np.array([belief[r["votes"]] for r in rows]))


def score(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id, score`` of every whole text: the probability of being good. A null text is an empty one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [float(scorer(Signals.of(t.as_py()).features())) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, scorer: Scorer, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    at = docs.columns.index("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [bool(scorer(Signals.of(t.as_py()).features()) >= least) for t in batch.column(at)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(work, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether it is kept."""
    docs = read(spark, root, "documents")
    return score(docs, train(docs)).withColumn("kept", F.col("score") >= 0.5)
