"""Report timings.

``aN`` is the rolling window of the N days ending on the report day D (``D-N+1..D``); its cohort day for retention
is ``D-N``. ``ac7`` is the calendar week from Monday to D, labelled by its Sunday; ``ac30`` is the calendar month
from its first day to D, labelled by its last day.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_UNITS = {"ac7": "week", "ac30": "month"}
DEFAULT_TIMINGS = ["a1", "a3", "a7", "a14", "a30", "a60", "ac7", "ac30"]

# Numeric id offsets per timing, added to a KPI family's base id.
TIMING_ID_OFFSET = {"a1": 1, "a3": 3, "a7": 7, "a14": 14, "a30": 30, "a60": 60, "a90": 90, "a180": 180,
                    "ac7": 17, "ac30": 31}

_ROLLING = re.compile(r"^a(\d+)$")


def rolling_days(timing: str) -> int | None:
    m = _ROLLING.match(timing)
    return int(m.group(1)) if m else None


def check(timing: str) -> str:
    if rolling_days(timing) is None and timing not in CALENDAR_UNITS:
        raise ValueError(f"unknown timing {timing!r}")
    return timing


def period_start(day: Column, unit: str) -> Column:
    return F.trunc(day, "week" if unit == "week" else "month")


def period_end(day: Column, unit: str) -> Column:
    if unit == "week":
        return F.date_add(F.trunc(day, "week"), 6)
    return F.last_day(day)


def coverage_cap(day: Column, timing: str) -> Column:
    """First report day (exclusive) whose window no longer contains ``day``."""
    n = rolling_days(timing)
    if n is not None:
        return F.date_add(day, n)
    return F.date_add(period_end(day, CALENDAR_UNITS[timing]), 1)


def gone(day: str, timing: str) -> str:
    """``coverage_cap`` as SQL text, for expressions over arrays of days."""
    n = rolling_days(timing)
    if n is not None:
        return f"date_add({day}, {n})"
    last = f"date_add(trunc({day}, 'week'), 6)" if CALENDAR_UNITS[timing] == "week" else f"last_day({day})"
    return f"date_add({last}, 1)"


def window_start(report_date: Column, timing: str) -> Column:
    n = rolling_days(timing)
    if n is not None:
        return F.date_sub(report_date, n - 1)
    return period_start(report_date, CALENDAR_UNITS[timing])


def window_start_literal(report_date: str, timing: str) -> str:
    d = dt.date.fromisoformat(report_date)
    n = rolling_days(check(timing))
    if n is not None:
        return (d - dt.timedelta(days=n - 1)).isoformat()
    if CALENDAR_UNITS[timing] == "week":
        return (d - dt.timedelta(days=d.weekday())).isoformat()
    return d.replace(day=1).isoformat()


def is_period_end(report_date: str, timing: str) -> bool:
    """True when the report day closes the timing's calendar period (always true for rolling timings)."""
    d = dt.date.fromisoformat(report_date)
    if rolling_days(check(timing)) is not None:
        return True
    if CALENDAR_UNITS[timing] == "week":
        return d.weekday() == 6
    return (d + dt.timedelta(days=1)).day == 1


def timing_case(timing_col: Column, timings: list[str], build) -> Column:
    """A CASE over the timing column, with ``build(timing)`` giving each branch."""
    expr = None
    for t in timings:
        expr = (F.when(timing_col == t, build(t)) if expr is None else expr.when(timing_col == t, build(t)))
    return expr


def report_days(start: str, end: str) -> Column:
    return F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
