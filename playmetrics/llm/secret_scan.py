"""Finding credentials in text: candidates by shape, then a random forest that removes false positives.

The forest sees a candidate's length, the changes between kinds of characters, how much of it the corpus' own words
cover, the document's path and the words around it. It learns from labelled findings. Everything is built from column
expressions, joins and Spark's own learners.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.lookups import small
from playmetrics.llm import text_spans
from playmetrics.llm.shared import read, staged

# A private key from its first to its last line. Where the last line is missing, all lines of key characters.
KEY_LINE = r"-----{} [A-Z0-9 ]{{0,40}}PRIVATE KEY(?: BLOCK)?-----"
PRIVATE_KEY = (KEY_LINE.format("BEGIN") + r"(?:(?:[^-\x00-\x08]++|-(?!----))*+" + KEY_LINE.format("END")
               + r"|(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{16,}+)++)")
# A private key, or a run of credential characters that holds a digit, or is very long, or is assigned to something.
CANDIDATE = (PRIVATE_KEY + r"|(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9]|[A-Za-z0-9+/_-]{20}|(?<=[=:][ \"']{0,2}))"
             r"(?![A-Za-z0-9+/_-]*-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY)[A-Za-z0-9+/_-]{8,}+=*+")
KEYWORD = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api.?key|access.?key|private.?key|credentials?|auth)"
KNOWN = (r"^(AKIA|ASIA)[A-Z0-9]{12,}$|^gh[pousr]_[A-Za-z0-9]{36}|^xox[abprs]-|^sk_live_|^AIza[A-Za-z0-9_-]{35}$"
         r"|^-----BEGIN ")
FEATURES = ["length", "changes", "variety", "digits", "upper", "coverage", "keyword", "assigned", "quoted", "known",
            "sample_path"]
MASK = "[SECRET]"


def dictionary(docs: DataFrame, least: int = 20) -> DataFrame:
    """Four-letter parts (``part``) of the words that occur at least ``least`` times; at most 26^4 rows."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("length(word) >= 4")
    common = words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    return common.select(F.explode(parts(F.col("word"))).alias("part")).distinct()


def parts(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value) - 3), lambda i: F.substring(value, i, F.lit(4)))


def candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id, start, end, value, before, path`` of every candidate. Null texts have none."""
    spans = F.explode(text_spans.find(F.col("text"), CANDIDATE)).alias("span")
    return (docs.select("doc_id", (F.col(path) if path else F.lit("")).cast("string").alias("path"), spans)
            .select("doc_id", "path", "span.*"))


def describe(found: DataFrame, known_parts: DataFrame) -> DataFrame:
    """The candidates with the columns of ``FEATURES``."""
    value, before = F.col("value"), F.col("before")
    share = lambda pattern: F.length(F.regexp_replace(value, pattern, "")) / F.length(value)
    # Each different value once, so that a value that many documents share costs no more than another.
    covered = (found.select("value").distinct().select("value", F.explode(parts(F.lower("value"))).alias("part"))
               .join(small(known_parts.withColumn("held", F.lit(1))), "part", "left")
               .groupBy("value").agg((F.count("held") / F.count("*")).alias("coverage")))
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return found.join(staged(covered, "coverage"), "value").select(
        *found.columns, "coverage", F.length(value).cast("double").alias("length"),
        (F.length(F.regexp_replace(value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "x")) / F.length(value)).alias("changes"),
        (F.size(F.array_distinct(F.split(value, ""))) / F.length(value)).alias("variety"),
        share("[^0-9]").alias("digits"), share("[^A-Z]").alias("upper"),
        flag(before.rlike(KEYWORD + r"\W{0,6}$")).alias("keyword"), flag(before.rlike(r"[=:]\s*[\"']?$")).alias("assigned"),
        flag(before.rlike("[\"']$")).alias("quoted"), flag(value.rlike(KNOWN)).alias("known"),
        flag(F.col("path").rlike("(?i)test|example|sample|fixture")).alias("sample_path"))


def label_by_rule(described: DataFrame) -> DataFrame:
    """Labels for a corpus without reviewed findings; candidates that the rules leave open are left out.

    A known key format, or a value with digits behind a credential word and an assignment, is a secret. What neither
    follows an assignment nor a credential word, or is covered by ordinary words, is not.
    """
    shown = (F.col("known") == 1) | ((F.col("keyword") == 1) & (F.col("assigned") == 1) & (F.col("digits") > 0))
    plain = (F.col("known") == 0) & (F.col("keyword") == 0) & ((F.col("assigned") == 0) | (F.col("coverage") > 0.6))
    return described.withColumn("label", F.when(shown, 1.0).when(plain, 0.0)).where("label IS NOT NULL")


def training_sample(labelled: DataFrame, most: int, seed: int = 7) -> DataFrame:
    """``FEATURES, label, weight`` of at most ``most`` labelled rows: all, if they fit, or else a share of each label.

    A rare label keeps up to an equal part of the room. Weights restore the labels' true shares. Rows are drawn one by
    one, by their place in the corpus or at random where they have none, so frequent features stay as frequent.
    """
    place = [c for c in ("doc_id", "start", "value") if c in labelled.columns]
    draw = F.pmod(F.xxhash64(*place), F.lit(1 << 30)) / (1 << 30) if "start" in place else F.rand(seed)
    drawn = labelled.select(*FEATURES, "label", draw.alias("draw"))
    counts = sorted((r["count"], r["label"]) for r in labelled.groupBy("label").count().collect())
    sample, room = drawn.limit(0).withColumn("weight", F.lit(1.0)), most
    for left, (n, label) in zip(range(len(counts), 0, -1), counts, strict=True):
        take = min(n, room // left)
        room -= take
        rows = drawn.where(F.col("label") == label)
        if take < n:  # a little more than needed, so that only few rows are sorted
            rows = rows.where(F.col("draw") < (2 * take + 50) / n).orderBy("draw").limit(take)
        sample = sample.union(rows.withColumn("weight", F.lit(n / max(1, take))))
    return staged(sample.drop("draw"), "labelled-sample")


def own_id() -> Column:
    """The document's id, or a hash of its text where it has none."""
    return F.coalesce("doc_id", F.xxhash64("text"))


def secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str | None = None,
            most_labelled: int = 20_000, seed: int = 7) -> DataFrame:
    """All candidates with ``score`` (the forest's probability) and ``secret`` (at least one half).

    ``labelled`` holds reviewed findings: the columns of ``FEATURES`` and ``label`` (1 secret, 0 not). Without it the
    corpus' own candidates are labelled by rule. The forest is fitted on a sample of at most ``most_labelled`` of them.
    Where all labelled rows are of one kind, no forest can be fitted and all candidates are of that kind; without any,
    none is a secret. Private keys always are, with score 1: a corpus may hold too few for the forest to learn them.
    Findings in documents without an id carry a hash of the text instead.
    """
    docs = docs.select(own_id().alias("doc_id"), "text", *([path] if path else []))
    described = staged(describe(staged(candidates(docs, path), "candidates"), dictionary(docs)), "described")
    labelled = label_by_rule(described) if labelled is None else labelled
    sample = training_sample(labelled, most_labelled, seed)
    kinds = [r[0] for r in sample.select("label").distinct().limit(2).collect()]
    key = F.col("value").startswith("-----BEGIN ")
    if len(kinds) < 2:
        score = F.when(key, 1.0).otherwise(F.lit(kinds[0] if kinds else 0.0))
        return described.withColumn("score", score).withColumn("secret", score >= 0.5)
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=seed, weightCol="weight").fit(vector.transform(sample))
    scored = forest.transform(vector.transform(described))
    score = F.when(key, 1.0).otherwise(F.get(vector_to_array("probability"), F.lit(1)))
    return scored.select(*described.columns, score.alias("score")).withColumn("secret", F.col("score") >= 0.5)


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents with every confirmed secret masked, in all places where its document holds it; columns stay."""
    values = staged(found.where("secret").groupBy("doc_id").agg(F.collect_set("value").alias("value")), "secrets")
    rows = docs.select(own_id().alias("doc_id"), F.struct(*docs.columns).alias("row")).join(values, "doc_id", "left")
    # Longer values first: one may hold another.
    longest = F.array_sort("value", lambda a, b: F.length(b) - F.length(a))
    text = F.when(F.col("value").isNull(), F.col("row.text")).otherwise(
        F.aggregate(longest, F.col("row.text"), lambda t, v: F.replace(t, v, F.lit(MASK))))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its number of candidates and secrets, and the secrets' places (``start:end``, joined)."""
    docs = read(spark, root, "documents")
    found = secrets(docs, path="source").groupBy("doc_id").agg(
        F.count("*").alias("n_candidates"), F.count_if("secret").alias("n_secrets"),
        F.sort_array(F.collect_list(F.when(F.col("secret"), F.struct("start", "end")))).alias("places"))
    said = F.array_join(F.transform("places", lambda s: F.concat_ws(
        ":", s["start"].cast("string"), s["end"].cast("string"))), ",")
    return docs.select("doc_id").join(staged(found, "secret-places"), "doc_id", "left").select(
        "doc_id", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        F.coalesce("n_secrets", F.lit(0)).alias("n_secrets"), F.coalesce(said, F.lit("")).alias("secrets"))
