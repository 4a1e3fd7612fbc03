"""Late rows change published days: which days, by how much, and nothing else."""

import datetime as dt
import tempfile

from playmetrics.jobs import lifecycle
from playmetrics.operators import restatement

ACTIVITY = "game_code string, id string, log_date timestamp_ntz, ds date"


def at(day: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def test_late_row_moves_a_registration(spark):
    """Made up: an account seen on day 5, whose login of day 3 arrives on day 6."""
    rows = [("g", "a", at(5), at(5).date()), ("g", "a", at(3), at(6).date()), ("g", "b", at(3), at(3).date()),
            ("g", None, at(4), at(9).date())]
    activity = spark.createDataFrame(rows, ACTIVITY)
    payments = spark.createDataFrame([("g", "b", at(3), at(4).date(), 10.0), ("g", None, at(3), at(3).date(), 5.0)],
                                     ACTIVITY + ", gross_amt double")
    history = spark.createDataFrame([], "game_code string, id string, kind string, log_date timestamp_ntz")
    got = restatement.changed(restatement.published_and_restated(activity, payments, history))
    assert {r.day.day: tuple(r)[2:] for r in got.collect()} == {
        3: (2, 1, 2, 1, 2, 0, 1, 5.0, 15.0),  # the late login and the late payment
        4: (1, 0, 0, 0, 0, 0, 0, 0.0, 0.0),  # a late row without an account
        5: (0, 1, 1, 1, 0, 0, 0, 0.0, 0.0)}  # no late row, but its registration belongs to day 3


def test_actives_and_payers_never_shrink(spark, root):
    got = lifecycle.late_data_restatement(spark, root)
    assert got.count() > 0
    assert got.where("active_restated < active_published OR payers_restated < payers_published").count() == 0
