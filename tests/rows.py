"""Building small canonical frames from a few hand-written rows (every other column null)."""

import datetime as dt

from playmetrics import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def frame(spark, schema, rows: list[dict]):
    names = schema.fieldNames()
    for r in rows:
        for k in r:
            assert k in names, k
    data = [tuple(ts(r[n]) if n == "log_date" and isinstance(r.get(n), str) else
                  (dt.date.fromisoformat(r[n]) if n == "ds" and isinstance(r.get(n), str) else r.get(n))
                  for n in names) for r in rows]
    return spark.createDataFrame(data, schema)


def activity(spark, rows):
    return frame(spark, schemas.ACTIVITY, [{"game_code": "g", "action": "login", **r} for r in rows])


def payments(spark, rows):
    return frame(spark, schemas.PAYMENT, [{"game_code": "g", **r} for r in rows])


def ccu(spark, rows):
    return frame(spark, schemas.CCU, [{"game_code": "g", **r} for r in rows])


def history(spark, rows=()):
    return frame(spark, schemas.ACCOUNT_HISTORY, [{"game_code": "g", **r} for r in rows])
