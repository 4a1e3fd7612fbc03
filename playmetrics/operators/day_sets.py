"""The days on which each account did something, as one row per account.

Days are the bits of 64-bit words, so Spark combines an account's rows before the shuffle into a few numbers, whatever their
count. Windows of any length, returns after any number of days and cohorts are then read from the same row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.functions import timing as tm

WORD = 64


def day_sets(df: DataFrame, keys: list[str], days: dict[str, Column], first: str, last: str,
             others: list[Column] | None = None) -> DataFrame:
    """One row per ``keys``, with a sorted ``array<date>`` for each name in ``days``.

    ``days`` maps names to day columns, null where a row doesn't count. Days outside ``first..last`` are left out.
    ``others`` are further aggregates.
    """
    length = (dt.date.fromisoformat(last) - dt.date.fromisoformat(first)).days + 1
    start = F.lit(first).cast("date")
    words = range(-(-length // WORD))

    def word(day: Column, number: int) -> Column:
        at = F.datediff(day, start)
        inside = at.between(number * WORD, min(length, (number + 1) * WORD) - 1)
        return F.bit_or(F.when(inside, F.call_function("shiftleft", F.lit(1).cast("long"), at - number * WORD)))

    def bits(name: str, number: int) -> Column:
        value = F.col(f"_{name}_{number}")
        set_bits = F.filter(F.sequence(F.lit(0), F.lit(WORD - 1)), lambda bit: F.getbit(value, bit) == 1)
        return F.when(value.isNull(), F.array().cast("array<date>")).otherwise(
            F.transform(set_bits, lambda bit: F.date_add(start, bit + number * WORD)))

    packed = df.groupBy(*keys).agg(*[word(day, n).alias(f"_{name}_{n}") for name, day in days.items() for n in words],
                                   *(others or []))
    made = {f"_{name}_{n}" for name in days for n in words}
    return packed.select(*[c for c in packed.columns if c not in made],
                         *[F.concat(*[bits(name, n) for n in words]).alias(name) for name in days])


def runs(days: str, timing: str) -> str:
    """Report days ``[start, end)`` whose window of ``timing`` holds one of ``days``, as disjoint runs.

    Takes and gives SQL text, like ``runs_with``: expressions of many timings are then built in one step.
    """
    before, after = f"get({days}, i - 1)", f"get({days}, i + 1)"
    return f"""zip_with(filter({days}, (d, i) -> coalesce({tm.gone(before, timing)} < d, true)),
                        filter({days}, (d, i) -> coalesce({tm.gone('d', timing)} < {after}, true)),
                        (s, e) -> named_struct('start', s, 'end', {tm.gone('e', timing)}))"""


def runs_with(own: str, before: str, after: str, timing: str) -> str:
    """Report days whose window holds ``own`` and another day as well: ``before``, the last one before it, or ``after``, the
    first one from it on. Either may be null."""
    def run(start: str, end: str) -> str:
        return f"if({end} > {start}, array(named_struct('start', {start}, 'end', {end})), array())"

    early, late = tm.gone(before, timing), tm.gone(own, timing)
    return f"if({early} >= {after}, {run(own, late)}, concat({run(own, early)}, {run(after, late)}))"


def first_needed(start: str, timings: list[str]) -> str:
    """The first day that a window of ``timings`` ending on ``start`` or later can hold."""
    return min(tm.window_start_literal(start, t) for t in timings)
