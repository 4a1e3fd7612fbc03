"""Finding pattern matches with their positions, in column expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARK, OTHER = "\x01", "\x02"
SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def find(text: Column, pattern: str) -> Column:
    """All leftmost, non-overlapping matches: ``start`` and ``end`` in code points (end exclusive), ``value``, and up to
    60 characters ``before`` it, back to the previous match.

    The matches are put between marks, so that splitting at the marks gives gaps and matches in turn, and lengths give
    the positions. A mark that the text already holds is swapped for another character first. Time follows the text's
    length, however many matches there are. ``pattern`` must not match control characters. Null gives null.
    """
    clean = F.when(F.contains(text, F.lit(MARK)), F.translate(text, MARK, OTHER)).otherwise(text)
    parts = F.split(F.regexp_replace(clean, pattern, f"{MARK}$0{MARK}"), MARK, -1)

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.length(part)
        match = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("value"), state["gap"].alias("before"))
        return F.struct(
            end.alias("at"), (~state["inside"]).alias("inside"),
            F.when(state["inside"], F.lit("")).otherwise(F.right(part, F.lit(60))).alias("gap"),
            F.when(state["inside"], F.concat(state["found"], F.array(match))).otherwise(state["found"]).alias("found"))

    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("gap"),
                     F.array().cast(SPANS).alias("found"))
    return F.aggregate(parts, start, step, lambda state: state["found"])


def none() -> Column:
    return F.array().cast(SPANS)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
