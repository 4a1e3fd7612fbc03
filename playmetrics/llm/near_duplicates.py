"""Near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets form one class, so that copies cost one row from here on.
2. Each class gets a HyperMinHash sketch: shingles are dealt to buckets, and a bucket's register keeps the leading-zero
   count and the next ten bits of its smallest hash. Bands of registers are the keys under which classes meet.
3. Classes that share a key are compared, first by the registers' estimate, which is corrected for chance collisions,
   then on the full sets. Where many share a key, each is compared with two of them only, its first pivots.
4. Keys that still hold more than one component compare all their classes with a pivot, a class that shares many keys.
   What a class adds to the pivot's set or lacks of it is its difference. Two similar classes that aren't both linked
   to the pivot must share a rare part of their differences, so an index of these finds every pair left to compare.
   Classes near a pivot are then done. Where a key has few others, these are compared with each other; the rest go
   another round with 32 times as many pivots.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.functions.lookups import small
from playmetrics.llm.perfect_hash import mix
from playmetrics.llm.shared import free_kept, read, slices, staged

BANDS, ROWS = 40, 6  # a pair at 0.8 shares no band with a chance of 5 in a million
REGISTERS = BANDS * ROWS
MANTISSA, LOW_BITS = 10, 48
WHOLE = 7  # classes of a key that are all compared at once
FIRST = 2  # pivots of fuller keys in the first comparison: copies of one text meet under many keys, so these few do
FEW = 256  # classes of a key that are all compared if none is near a pivot


def shingles(texts: list[str], width: int) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes; a text of fewer words is one shingle."""
    words = [t.encode("utf-8", "replace").lower().split() for t in texts]
    flat = np.empty(sum(map(len, words)), object)
    flat[:] = [w for some in words for w in some]
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.zeros(0, np.uint64)
    out, at = [], 0
    for some in words:
        own = hashes[at: at + len(some)]
        at += len(some)
        n = min(width, len(own))
        total = np.full(max(0, len(own) - n + 1) if n else 0, n, np.uint64)
        for k in range(n):
            total = mix(total + own[k: k + len(total)])
        out.append(np.unique(total))
    return out


@cache
def _lenders() -> np.ndarray:
    """For each register the order in which it asks the others for a value when it has none."""
    draw = np.random.default_rng(11)
    return np.stack([draw.permutation(REGISTERS) for _ in range(REGISTERS)])


def sketch(hashes: np.ndarray) -> np.ndarray:
    """16-bit registers of a set that is not empty."""
    mixed = mix(hashes)
    low = mixed & np.uint64((1 << LOW_BITS) - 1)
    bucket = (mixed >> np.uint64(LOW_BITS)) % np.uint64(REGISTERS)
    keyed = np.sort((bucket << np.uint64(LOW_BITS)) | low)
    filled, first = np.unique(keyed >> np.uint64(LOW_BITS), return_index=True)
    least = (keyed[first] & np.uint64((1 << LOW_BITS) - 1)).astype(np.float64) + 1
    part, power = np.frexp(least)  # least = part * 2 ** power, with part from 1/2 to 1
    register = ((LOW_BITS + 1 - power) << MANTISSA) | ((part * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    out = np.zeros(REGISTERS, np.uint16)
    there = np.zeros(REGISTERS, bool)
    out[filled.astype(np.int64)], there[filled.astype(np.int64)] = register, True
    empty = np.flatnonzero(~there)
    if len(empty):
        order = _lenders()[empty]
        out[empty] = out[order[np.arange(len(empty)), np.argmax(there[order], axis=1)]]
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers: the share that agree, less what agrees by chance."""
    chance = 2.0 ** -MANTISSA
    return np.clip(((a == b).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def profile(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id, n_shingles, same`` (a digest of the set, null if empty) and ``registers`` of every whole text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1).to_pylist()):
                sets = shingles(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                     pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                    names=["doc_id", "n_shingles", "same", "registers"])
                done += len(texts)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, "doc_id long, n_shingles long, same binary, registers binary")


def band_keys(classes: DataFrame) -> DataFrame:
    """``key, id, size`` for every band of every class."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
            for k in range(ROWS):
                keys = mix(keys + registers[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)),
                 *(pa.array(np.repeat(batch.column(c).to_numpy(), BANDS)) for c in (0, 2))],
                names=["key", "id", "size"])

    return classes.select("id", "registers", "size").mapInArrow(work, "key long, id long, size long")


def _compare(pairs: DataFrame, sides: DataFrame, column: str, test) -> DataFrame:
    """The pairs ``a, b`` whose two values of a binary column pass a test on batches."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.slice(at, 1024)
                good = test(some.column(2).to_pylist(), some.column(3).to_pylist())
                yield pa.RecordBatch.from_arrays([c.filter(pa.array(good, pa.bool_())) for c in some.columns[:2]],
                                                 names=["a", "b"])

    left = sides.select(F.col("id").alias("a"), F.col(column).alias("x"))
    right = sides.select(F.col("id").alias("b"), F.col(column).alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(work, "a long, b long")


def full_sets(ids: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``id, hashes``: the shingles of the documents with these ids."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)),
                     pa.array([s.tobytes() for s in shingles(texts, width)], pa.binary())], names=["id", "hashes"])
                done += len(texts)

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(small(ids), "id", "left_semi")
    return staged(texts.mapInArrow(work, "id long, hashes binary").dropDuplicates(["id"]), "full-sets")


def verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, width: int, percent: int,
             sets: DataFrame | None = None) -> DataFrame:
    """The pairs whose full sets have ``100 * shared >= percent * all``. The estimate first drops those far below.

    ``sets`` are the full sets where they are known already.
    """
    floor = percent / 100 - 0.12  # more than four standard deviations of the estimate

    def close(x: list[bytes], y: list[bytes]) -> np.ndarray:
        rows = [np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (x, y)]
        return estimate(*rows) >= floor

    def linked(x: list[bytes], y: list[bytes]) -> list[bool]:
        out = []
        for a, b in zip(x, y, strict=True):
            both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            out.append(100 * both >= percent * ((len(a) + len(b)) // 8 - both))
        return out

    pairs = staged(_compare(pairs, classes, "registers", close), "close-pairs")
    if sets is None:
        ids = staged(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "close-ids")
        sets = full_sets(ids, docs, width)
    return staged(_compare(pairs, sets, "hashes", linked), "links")


def components(links: DataFrame) -> DataFrame:
    """``id, component`` (the smallest id reachable) of every id in ``a, b`` links that isn't the smallest itself.

    Each round hangs every id's neighbours on the smallest of them, first the larger ones, then the smaller ones, so
    the number of rounds grows with the logarithm of the longest chain. It ends when every id hangs on one other at
    most, and nothing hangs on that id.
    """
    def star(edges: DataFrame, larger: bool) -> DataFrame:
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        keep = F.col("b") > F.col("a") if larger else F.col("b") < F.col("a")
        hung = edges.where(keep).join(least, "a").select(F.col("b").alias("id"), "least")
        if not larger:
            hung = hung.union(least.select(F.col("a").alias("id"), "least"))
        return hung.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()

    both = lambda edges: edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    down = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not (down.union(down.select("b", "b")).groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
               .where("low != high").isEmpty()):
        down = staged(star(star(both(down), larger=True), larger=False), "edges")
    return down.select(F.col("a").alias("id"), F.col("b").alias("component"))


def pairs_within(members: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``a, b`` of different components that share a key.

    Pairs whose set sizes alone rule out the similarity are left out.
    """
    left = members.select("key", F.col("id").alias("a"), F.col("size").alias("a_size"),
                          F.col("component").alias("a_component"))
    return (left.join(members, "key")
            .where((F.col("a") < F.col("id")) & (F.col("a_component") != F.col("component"))
                   & (100 * F.least("size", "a_size") >= percent * F.greatest("size", "a_size")))
            .select("a", F.col("id").alias("b")).distinct())


def chosen_pivots(members: DataFrame, each: int) -> DataFrame:
    """``key, pivot``: up to ``each`` classes of every key, those that stand under the most keys."""
    known = members.groupBy("id").agg(F.count("*").alias("keys"))
    return (members.join(known, "id").groupBy("key", F.pmod(F.xxhash64("id"), F.lit(each)).alias("slot"))
            .agg(F.max_by("id", F.struct("keys", "id")).alias("pivot")).select("key", "pivot"))


def pairs_with_pivots(members: DataFrame, each: int) -> DataFrame:
    """Distinct pairs ``a, b`` of every class and the pivots of its keys, so their number grows with the classes."""
    return (members.join(chosen_pivots(members, each), "key").where("id != pivot")
            .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """How the set of ``id`` differs from that of ``pivot``: ``linked``, ``near``, ``part`` (hashes in one of them).

    With a distance of d for a link, near is up to 2 d, and ``part`` is null beyond 3 d: by the triangle inequality a
    class near the pivot has no link to one that far. For ``first`` and ``weight`` see ``candidates``.
    """
    schema = "pivot long, id long, linked boolean, near boolean, first long, weight long, part array<long>"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                some = batch.slice(at, 256)
                rows = []
                for x, y in zip(some.column(2).to_pylist(), some.column(3).to_pylist(), strict=True):
                    p, own = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                    part = np.setxor1d(p, own, assume_unique=True)
                    total, n = len(p) + len(own), len(part)
                    within = [100 * (total - n) >= (100 - k * (100 - percent)) * (total + n) for k in (1, 2, 3)]
                    weight = n * (100 + percent) - (100 - percent) * len(own)
                    spare = (weight + (100 - percent) * len(p)) // (2 * (100 + percent))
                    rows.append((*within[:2], n - spare, weight, part.view(np.int64) if within[2] else None))
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:2], *(pa.array(c, t) for c, t in zip(
                        zip(*rows, strict=True), (pa.bool_(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64())),
                        strict=True))], names=["pivot", "id", "linked", "near", "first", "weight", "part"])

    left = sets.select(F.col("id").alias("pivot"), F.col("hashes").alias("x"))
    return pairs.join(left, "pivot").join(sets, "id").select("pivot", "id", "x", "hashes").mapInArrow(work, schema)


def candidates(found: DataFrame, component: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of different components that may be linked: ``a`` is near a pivot, ``b`` not linked to it.

    Let A, B and P be the sets, D(x, y) the number of hashes in one set only, and c = (1 - s) / (1 + s) for similarity
    s. A link means D(A, B) <= c (|A| + |B|), and no link of B and P means D(B, P) > c (|B| + |P|). The differences of A
    and B from P share (D(A, P) + D(B, P) - D(A, B)) / 2 hashes, so more than (D(A, P) - c (|A| - |P|)) / 2. Hence one
    of them is among any ``first`` = D(A, P) - floor of that number of A's differences. The rarest are taken.

    For one pair the least number they share is known: their ``weight``, D(X, P) - c |X| in whole numbers, summed and
    halved. The first difference that they share must have as many behind it, itself included, on both sides.
    """
    merged = component.select(F.col("id").alias("pivot"), F.col("component").alias("pivot_component"))
    parts = staged(found.where("part IS NOT NULL").join(component, "id").join(merged, "pivot").select(
        "pivot", "id", "linked", "near", "first", "weight", F.size("part").alias("parts"),
        F.explode("part").alias("part"), "pivot_component",
        F.when(F.col("linked"), F.col("pivot_component")).otherwise(F.col("component")).alias("component")), "parts")
    # One side of every pair is outside the pivot's component, so only parts held there can lead to a pair. The others
    # come first in the order of rarity; they need no rows, as places are counted from the end.
    sought = parts.where("component != pivot_component").groupBy("pivot", "part").agg(F.count("*").alias("n"))
    order = Window.partitionBy("pivot", "id").orderBy(F.desc("n"), F.desc("part"))
    parts = staged(parts.join(sought, ["pivot", "part"]).withColumn("left", F.row_number().over(order))
                   .withColumn("rank", F.col("parts") - F.col("left") + 1), "ranked-parts")
    names = ["id", "component", "weight", "left"]
    left = parts.where("near AND rank <= first").select("pivot", "part", *(F.col(c).alias(f"a_{c}") for c in names))
    return (left.join(parts.where("NOT linked").select("pivot", "part", *names), ["pivot", "part"])
            .where((F.col("component") != F.col("a_component"))
                   & (2 * (100 + percent) * F.least("left", "a_left") >= F.col("weight") + F.col("a_weight")))
            .select(F.least("a_id", "id").alias("a"), F.greatest("a_id", "id").alias("b")).distinct())


def renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows with each ``component`` replaced by the one it was merged into."""
    new = merged.select(F.col("id").alias("component"), F.col("component").alias("into"))
    return (rows.join(small(new), "component", "left")
            .withColumn("component", F.coalesce("into", "component")).drop("into"))


def compared_with_pivots(members: DataFrame, pivots: int, classes: DataFrame, docs: DataFrame, width: int,
                         percent: int) -> tuple[DataFrame, DataFrame]:
    """The links of all classes near a pivot of their key, and the members that are near none."""
    at = staged(members.select("key", "id").join(chosen_pivots(members, pivots), "key"), "pivots")
    sets = full_sets(staged(members.select("id").distinct(), "member-ids"), docs, width)
    apart = staged(differences(at.select("pivot", "id").distinct(), sets, percent), "differences")
    pairs = staged(candidates(apart, members.select("id", "component").distinct(), percent), "pairs")
    links = verified(pairs, classes, docs, width, percent, sets).union(
        apart.where("linked AND id != pivot").select(F.col("pivot").alias("a"), F.col("id").alias("b")))
    done = at.join(apart.where("near").select("pivot", "id"), ["pivot", "id"]).select("key", "id").distinct()
    return links, members.join(done, ["key", "id"], "left_anti")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per document: its group's smallest id, and whether it is that one.

    Texts without words are linked with nothing. Rows without a ``doc_id`` are linked with nothing and kept.
    """
    docs = docs.select("doc_id", "text")
    found = staged(profile(docs, width), "shingle-profiles")
    classes = staged(found.where("doc_id IS NOT NULL AND same IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers")),
        "classes")
    named = classes.select("same", "id", F.col("id").alias("component"))
    keys = staged(band_keys(classes), "bands")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rest = staged(keys.join(shared, "key").withColumn("component", F.col("id")), "band-members")
    pairs = pairs_within(rest.where(F.col("n") <= WHOLE), percent)
    rest = rest.where(F.col("n") > WHOLE).select("key", "id", "size", "component")
    pairs = staged(pairs.union(pairs_with_pivots(rest, FIRST)).distinct(), "pairs")
    links = verified(pairs, classes, docs, width, percent)
    pivots = 1
    while True:
        of = named.select("id", "component")
        merged = components(links.join(of.toDF("a", "a_component"), "a").join(of.toDF("b", "b_component"), "b")
                            .where("a_component != b_component")
                            .select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))
        named, rest = staged(renamed(named, merged), "named-classes"), renamed(rest, merged)
        mixed = rest.groupBy("key").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                        F.max("component").alias("high")).where("low != high").select("key", "n")
        rest = staged(rest.join(mixed, "key"), "band-members")
        if rest.isEmpty():
            break
        links = None
        if pivots > 1:  # only classes far from all pivots are left
            few = rest.where(F.col("n") <= FEW)
            links = verified(staged(pairs_within(few, percent), "pairs"), classes, docs, width, percent)
            rest = staged(rest.where(F.col("n") > FEW), "band-members")
        if pivots == 1 or not rest.isEmpty():
            more, rest = compared_with_pivots(rest.drop("n"), pivots, classes, docs, width, percent)
            links = more if links is None else links.union(more)
        rest = rest.select("key", "id", "size", "component")
        pivots *= 32
    # Staged, the classes enter the join as they are, so Spark can split one that very many documents share.
    named = named.select("same", F.col("component").alias("id"))
    return (found.select("doc_id", "n_shingles", "same").join(named, "same", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("id", "doc_id")).alias(
                "component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, by distinct pairs of words at a similarity of 0.8."""
    return near_duplicates(read(spark, root, "documents"), width=2)
