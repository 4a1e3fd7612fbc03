"""Parsing helpers for dirty text: times, numbers, delimited fields and JSON objects.

Spark runs in ANSI mode, so every conversion of raw text uses a ``try_`` form or is guarded, and a bad value
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
CORRUPT = "_corrupt"


def to_ntz(text: Column, fmt: str = TIME_FORMAT) -> Column:
    """Parse text as a timestamp without zone; null when it does not match ``fmt``.

    The guard uses ``try_to_timestamp``; the value itself is parsed straight to a zone-less timestamp, so the
    session time zone never shifts it.
    """
    return F.when(F.try_to_timestamp(text, F.lit(fmt)).isNotNull(),
                  F.to_timestamp_ntz(text, F.lit(fmt)))


def epoch_seconds_ntz(seconds: Column, offset_hours: int = 0) -> Column:
    """Epoch seconds (UTC) as a zone-less timestamp in a report time ``offset_hours`` ahead of UTC."""
    return F.timestamp_add("SECOND", seconds.cast("long") + F.lit(offset_hours * 3600), F.expr(EPOCH_NTZ))


def add_hours(ts: Column, hours: Column) -> Column:
    return F.timestamp_add("HOUR", hours.cast("int"), ts)


def fields(line: Column, sep_regex: str) -> Column:
    """Split keeping trailing empty fields, so the field count is the separator count plus one."""
    return F.split(line, sep_regex, -1)


def field(parts: Column, i: int) -> Column:
    """Zero-based field, null when the line is shorter."""
    return F.get(parts, i)


def as_long(text: Column) -> Column:
    return text.try_cast("bigint")


def as_int(text: Column) -> Column:
    return text.try_cast("int")


def as_double(text: Column) -> Column:
    return text.try_cast("double")


def json_object(text: Column, schema: T.StructType) -> Column:
    """Parse a JSON object with an explicit schema plus a corrupt-record column.

    Malformed text, arrays and scalars land in ``_corrupt``; callers keep rows whose struct is not null and whose
    ``_corrupt`` is null.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    return F.from_json(text, full, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def json_ok(parsed: Column) -> Column:
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def path_day(path: Column) -> Column:
    """The ``yyyy-MM-dd`` folder day of a landed file."""
    return F.to_date(F.regexp_extract(path, r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1), "yyyy-MM-dd")
