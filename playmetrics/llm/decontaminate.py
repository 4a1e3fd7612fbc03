"""Finding benchmark passages in training documents with a positional inverted index.

The index stores a posting (term, document, position) for every occurrence of a term that some benchmark item uses.
A window of consecutive item words is looked up from its two rarest terms on: their posting lists, one shifted by the
distance between the terms, are intersected. What is left is compared with the document's own words.

Everything is built from column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.functions.lookups import small
from playmetrics.llm.shared import read, staged
from playmetrics.llm.text_spans import ascii_lower

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-cased runs of digits, a-z and characters beyond ASCII. Null has no words."""
    return F.coalesce(F.array_remove(F.split(ascii_lower(text), BETWEEN_WORDS), ""), F.array().cast("array<string>"))


def windows(items: DataFrame, size: int = 10) -> DataFrame:
    """Windows of ``size`` consecutive words of ``item_id, text``, with a row for each item that holds one.

    An item of fewer words is one window; one without words has none. ``phrase`` is the words joined by spaces.
    """
    item = items.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    cut = item.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("terms"))
    return cut.distinct().select(F.array_join("terms", " ").alias("phrase"), "terms", F.size("terms").alias("length"),
                                 "item_id")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, doc_id, position`` of the given distinct ``term`` rows."""
    found = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("position", "term"))
    return found.join(small(terms), "term")


def anchors(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest terms of each window by their postings: ``phrase, length, term, offset, place`` (0 or 1).

    A window of one distinct term has that one twice. Windows with a term that no document holds are left out.
    """
    counts = index.groupBy("term").agg(F.count("*").alias("postings"))
    terms = wanted.select("phrase", "length", F.posexplode("terms").alias("offset", "term"))
    known = (terms.join(counts, "term").groupBy("phrase", "length", "term")
             .agg(F.min("offset").alias("offset"), F.first("postings").alias("postings"), F.count("*").alias("uses")))
    rare = known.groupBy("phrase", "length").agg(
        F.sum("uses").alias("found"), F.sort_array(F.collect_list(F.struct("postings", "term", "offset"))).alias("by"))
    second = F.get("by", F.least(F.lit(1), F.size("by") - 1))
    return (rare.where(F.col("found") == F.col("length"))
            .select("phrase", "length", F.posexplode(F.array(F.get("by", F.lit(0)), second)).alias("place", "at"))
            .select("phrase", "length", "at.term", "at.offset", "place"))


def anchor_pairs(chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct anchors ``pair, first, second, gap`` (words from the first to the second), and where windows hold them:
    ``pair, phrase, length, offset`` (of the first).

    Windows that overlap mostly have the same anchors, whose posting lists then need to be intersected only once.
    """
    chosen = staged(chosen, "anchors")
    second = chosen.where("place = 1").select("phrase", F.col("term").alias("second"), F.col("offset").alias("at"))
    held = chosen.where("place = 0").withColumnRenamed("term", "first").join(second, "phrase").withColumn(
        "gap", F.col("at") - F.col("offset"))
    anchor = ["first", "second", "gap"]
    pairs = staged(held.select(anchor).distinct().withColumn("pair", F.monotonically_increasing_id()), "anchor-pairs")
    return pairs, staged(held.join(pairs, anchor).select("pair", "phrase", "length", "offset"), "anchor-places")


def occurrences(docs: DataFrame, items: DataFrame, size: int = 10, slack: int = 0) -> DataFrame:
    """Where windows of benchmark items occur: ``doc_id, start, length, phrase, exact``.

    With ``slack`` there are also proximity matches (``exact`` false): the two rarest terms are up to that many words
    off their places in the phrase, and all terms lie in the stretch widened by it on both sides. Rows without a
    ``doc_id`` or words have no matches.
    """
    docs = docs.select("doc_id", "text")
    wanted = staged(windows(items, size).drop("item_id").distinct(), "windows")
    index = staged(build_index(docs, wanted.select(F.explode("terms").alias("term")).distinct()), "postings")
    pairs, places = anchor_pairs(anchors(wanted, index))

    first = index.join(small(pairs.select("pair", F.col("first").alias("term"))), "term").select(
        "doc_id", "pair", "position")
    second = index.join(small(pairs.select("pair", "gap", F.col("second").alias("term"))), "term").select(
        "doc_id", "pair", (F.col("position") - F.col("gap")).alias("position"))
    if slack:
        second = second.select("doc_id", "pair", F.explode(
            F.sequence(F.col("position") - slack, F.col("position") + slack)).alias("position"))
    both = (first.join(second, ["doc_id", "pair", "position"], "left_semi").join(small(places), "pair")
            .select("doc_id", "phrase", "length", (F.col("position") - F.col("offset")).alias("start"))
            .where(F.col("start") >= -slack))
    by_doc = staged(both.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "phrase")).alias("at")),
                    "matches")

    # The documents that are left are read again, and each place is compared with the words that stand there. Places grow
    # with the documents, so they aren't broadcast.
    def exact(at: Column) -> Column:
        return (at["start"] >= 0) & (F.array_join(F.slice("words", F.greatest(at["start"], F.lit(0)) + 1, at["length"]),
                                                  " ") == at["phrase"])

    def near(at: Column) -> Column:
        low = F.greatest(at["start"] - slack, F.lit(0))
        stretch = F.slice("words", low + 1, at["start"] + at["length"] + slack - low)
        return F.size(F.array_except(F.split(at["phrase"], " "), stretch)) == 0

    held = docs.join(by_doc.hint("merge"), "doc_id").select("doc_id", "at", words(F.col("text")).alias("words"))
    checked = F.transform("at", lambda a: F.struct(a["start"].alias("start"), a["length"].alias("length"),
                                                   a["phrase"].alias("phrase"), exact(a).alias("exact"),
                                                   (near(a) if slack else F.lit(False)).alias("near")))
    rows = held.select("doc_id", F.explode(F.filter(checked, lambda a: a["exact"] | a["near"])).alias("at"))
    return rows.select("doc_id", "at.start", "at.length", "at.phrase", "at.exact")


def contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """Per document with matches: ``doc_id, n_hit, n_items, item_list`` (ids sorted as strings, comma-joined).

    ``n_hit`` counts words inside any occurrence of a window, each word once.
    """
    found = staged(occurrences(docs, items, size), "occurrences")
    earlier = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("length")
    spans = found.groupBy("doc_id", "start").agg(F.max("length").alias("length"))
    hit = (spans.withColumn("new", F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))),
                                              F.lit(0)))
           .groupBy("doc_id").agg(F.sum("new").cast("long").alias("n_hit")))
    holders = staged(windows(items, size).where("item_id IS NOT NULL").select("phrase", F.col("item_id").alias("item")),
                     "phrase-items")
    items_of = (found.select("doc_id", "phrase").distinct().join(small(holders), "phrase")
                .select("doc_id", "item").distinct()
                .groupBy("doc_id").agg(F.count("*").alias("n_items"), F.array_join(
                    F.sort_array(F.collect_list(F.col("item").cast("string"))), ",").alias("item_list")))
    return hit.join(items_of, "doc_id")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, the words that lie in benchmark passages, and the items they come from."""
    docs = read(spark, root, "documents")
    found = staged(contamination(docs, read(spark, root, "benchmark")), "contamination")
    sizes = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", zero("n_hit"), zero("n_items"),
        F.sha2(F.coalesce("item_list", F.lit("")), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def without_benchmark(spark: SparkSession, docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns. Rows without a ``doc_id`` stay."""
    found = staged(occurrences(docs, items, size).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
