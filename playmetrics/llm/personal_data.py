"""Finding personal data: fixed patterns first, then contexts learned from what they find.

Matches of the fixed patterns are the seeds. The word before a seed becomes a context pattern. Patterns and the
identifiers that they precede form a graph, over which scores spread in rounds: a pattern scores by the share of all
its occurrences that precede a trusted identifier, an identifier by its best pattern. Patterns that end with a high
score add the other identifiers that follow them. Everything is built from column expressions and joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.lookups import small
from playmetrics.llm import text_spans
from playmetrics.llm.shared import read, staged

# Each pattern starts only where its run of characters starts or the last match ended, and possessive loops never
# give back, so that time follows the text's length. The matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# An identifier in the widest sense: a run of these characters that holds a digit or an @.
IDENTIFIER = r"(?<![A-Za-z0-9@._%+-])[A-Za-z._%+-]*+[0-9@](?:[A-Za-z0-9@._%+-]*[A-Za-z0-9])?"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = F.reverse(_digits(value))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


VALID = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike(
        "^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda v: F.length(_digits(v)).between(13, 19) & _luhn(v),
    "phone": lambda v: F.length(_digits(v)).between(9, 15),
}


def base_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind in a text that is not null; texts without its telling character are not searched."""
    telling = F.contains(text, F.lit("@")) if kind == "email" else text.rlike("[0-9]")
    return F.when(telling, F.filter(text_spans.find(text, PATTERNS[kind]), lambda s: VALID[kind](s["value"]))
                  ).otherwise(text_spans.none())


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of each kind, and ``others``: every identifier in the text. Null texts are empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    others = F.when(text.rlike("[0-9@]"), text_spans.find(text, IDENTIFIER)).otherwise(text_spans.none())
    return docs.select("doc_id", *[base_spans(text, kind).alias(kind) for kind in PATTERNS], others.alias("others"))


def last_word(before: Column) -> Column:
    """The word that ends just before a span, lower-cased, with its punctuation: ``Mail:`` gives ``mail:``."""
    return F.lower(F.regexp_extract(before, r"(\S{1,40})[\s\"'(\[]*$", 1))


def context_scores(found: DataFrame, docs: DataFrame, least_seeds: int = 3, rounds: int = 3,
                   trusted: float = 0.8) -> DataFrame:
    """Patterns whose score reaches ``trusted``: ``context, kind, score``.

    ``least_seeds`` is the number of different seed values that a context needs. Its kind is that of most seeds.
    """
    seeds = reduce(DataFrame.unionByName, [
        found.select(F.lit(kind).alias("kind"), F.explode(kind).alias("span")) for kind in PATTERNS])
    seeds = seeds.select("kind", F.col("span.value").alias("value"), last_word(F.col("span.before")).alias("context"))
    seeds = seeds.where("context != ''").groupBy("context", "kind", "value").agg(F.count("*").alias("uses"))
    kinds = (seeds.groupBy("context", "kind").agg(F.count("*").alias("n")).groupBy("context")
             .agg(F.max(F.struct("n", "kind")).alias("top"), F.sum("n").alias("seeds"))
             .where(F.col("seeds") >= least_seeds).select("context", F.col("top.kind").alias("kind")))
    kinds = staged(kinds, "contexts")
    # How often each context occurs at all: before an ordinary word it speaks against the pattern. Identifiers may touch
    # their context, so they are set apart first; like ``last_word``, this takes the last 40 characters of longer words.
    apart = F.when(F.col("text").rlike("[0-9@]"), F.regexp_replace("text", IDENTIFIER, " $0 ")).otherwise(F.col("text"))
    uses = (docs.select(F.explode(F.split(F.lower(apart), r"\s+")).alias("word"))
            .select(F.right("word", F.lit(40)).alias("context"))
            .join(small(kinds.select("context")), "context").groupBy("context").agg(F.count("*").alias("total")))
    kinds = staged(kinds.join(uses, "context"), "context-uses")
    others = found.select(F.explode("others").alias("span")).select(
        F.col("span.value").alias("value"), last_word(F.col("span.before")).alias("context"))
    links = (others.join(small(kinds.select("context")), "context").groupBy("context", "value")
             .agg(F.count("*").alias("uses")).join(seeds.select("context", "value").distinct(),
                                                   ["context", "value"], "left_anti"))
    sure = seeds.groupBy("context").agg(F.sum("uses").alias("sure"))
    links, kinds = staged(links, "links"), staged(kinds.join(sure, "context"), "context-seeds")
    scores = kinds.withColumn("score", F.least(F.col("sure") / F.col("total"), F.lit(1.0)))
    for _ in range(rounds):
        values = links.join(scores.select("context", "score"), "context").groupBy("value").agg(
            F.max("score").alias("belief"))
        gained = links.join(values, "value").groupBy("context").agg(F.sum(F.col("uses") * F.col("belief")).alias("more"))
        scores = staged(kinds.join(gained, "context", "left").withColumn("score", F.least(
            (F.col("sure") + F.coalesce("more", F.lit(0.0))) / F.col("total"), F.lit(1.0))).drop("more"), "scores")
    return scores.where(F.col("score") >= trusted).select("context", "kind", "score")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: the spans of each kind as arrays, and ``learned``: ``kind, start, end`` of what contexts added.

    Learned spans never overlap those of the fixed patterns and have at least four digits or an @. Rows without a
    ``doc_id`` get the fixed patterns only.
    """
    docs = docs.select("doc_id", "text")
    found = staged(scan(docs), "identifiers")
    patterns = context_scores(found, docs)
    taken = F.concat(*PATTERNS)
    free = F.filter("others", lambda o: ~F.exists(taken, lambda s: (s["start"] < o["end"]) & (o["start"] < s["end"])))
    learned = (found.select("doc_id", F.explode(free).alias("span"))
               .where(F.col("span.value").rlike("@|([0-9].*){4}"))
               .withColumn("context", last_word(F.col("span.before"))).join(small(patterns), "context")
               .groupBy("doc_id").agg(F.collect_set(F.struct("kind", "span.start", "span.end")).alias("learned")))
    return found.drop("others").join(staged(learned, "learned"), "doc_id", "left")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts per kind, a digest of the fixed patterns' spans, and all spans.

    Spans read ``kind:start:end``, in the order email, ip, card, phone and then by start, comma-joined.
    """
    found = find_personal_data(read(spark, root, "documents"))
    order = F.array(*map(F.lit, PATTERNS))

    def placed(spans: str, kind: str | None = None) -> Column:
        name = lambda s: F.lit(kind) if kind else s["kind"]
        return F.transform(spans, lambda s: F.struct(F.array_position(order, name(s)).alias("order"), s["start"].alias(
            "start"), s["end"].alias("end"), name(s).alias("kind")))

    base = F.concat(*[placed(kind, kind) for kind in PATTERNS])
    more = F.coalesce(placed("learned"), F.filter(base, lambda s: F.lit(False)))
    said = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
                        F.sha2(said(base), 256).alias("base_sha256"),
                        said(F.array_sort(F.concat(base, more))).alias("spans"))
