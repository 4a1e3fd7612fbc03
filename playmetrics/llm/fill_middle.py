"""Fill-in-the-middle training texts.

A text of n units is cut at two drawn places into prefix, middle and suffix, and the middle is moved to the end. A
pattern that is made for the row counts the units of the first two parts, so one match captures all three. Its
quantifiers are possessive: a text that is cut once is never cut another way, and long texts need no recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.shared import read

UNIT = "[A-Za-z]++|[^A-Za-z]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"


def draws(key: Column, seed: int, count: int = 4) -> list[Column]:
    """Unsigned 32-bit numbers that depend on the key and seed alone, so that a repeated task draws them again."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)]


def fill_in_middle(docs: DataFrame, seed: int = 1, percent_plain: int = 10, percent_suffix_first: int = 20,
                   key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, n, form, output, prefix_chars, middle_chars`` per document; repeated rows stay and are cut alike.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or ``plain``: the text as it is, for
    ``percent_plain`` of the documents, for empty texts and for texts that hold a mark themselves. A null text is
    empty, and a null key draws like an empty one. ``n`` counts units, the last two columns code points (null if plain).
    """
    first, second, third, fourth = draws(F.col("key"), seed)
    rows = (docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long")))
    one, two = first % (F.col("n") + 1), second % (F.col("n") + 1)
    plain = (F.col("text") == "") | F.col("text").rlike(ANY_MARK) | (third % 100 >= 100 - percent_plain)
    rows = rows.select(
        "key", "text", "n", F.least(one, two).alias("start"), F.greatest(one, two).alias("end"),
        F.when(plain, "plain").when(fourth % 100 < percent_suffix_first, "spm").otherwise("psm").alias("form"))
    counted = F.concat(F.lit(rf"\A((?:{UNIT}){{"), F.col("start"), F.lit(rf"}}+)((?:{UNIT}){{"),
                       F.col("end") - F.col("start"), F.lit("}+)((?s:.*))"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(
        f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    rows = rows.select("key", "n", "form", F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", counted, order)).alias("output"))
    prefix, middle, _ = parts(F.col("output"), F.col("form"))
    return rows.select(F.col("key").alias(key), "n", "form", "output", F.length(prefix).cast("long").alias("prefix_chars"),
                       F.length(middle).cast("long").alias("middle_chars"))


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix, read from an output by its marks; null if it is plain."""
    found = F.when(form != "plain", F.split(output, ANY_MARK))
    psm = form == "psm"
    return F.when(psm, found[1]).otherwise(found[2]), found[3], F.when(psm, found[2]).otherwise(found[1])


def restore(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    return F.coalesce(F.concat(*parts(output, form)), output)


def middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """How each document was cut, with SHA-256 digests of its output and of the text restored from that."""
    return fill_in_middle(read(spark, root, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
