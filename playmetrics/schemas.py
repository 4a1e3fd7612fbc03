"""Canonical table schemas, taken from the write side so that every reader sees one schema per table."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, L, I, F = (T.StringType(), T.TimestampNTZType(), T.DateType(), T.LongType(), T.IntegerType(),
                     T.DoubleType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACTIVITY = _struct(
    ("game_code", S), ("log_date", TS), ("ds", D), ("package_name", S), ("sid", S), ("id", S), ("rid", S),
    ("role_name", S), ("did", S), ("action", S), ("channel", S), ("online_time", L), ("level", I), ("ip", S),
    ("device", S), ("os", S), ("os_version", S), ("resolution", S), ("network", S), ("carrier", S))

PAYMENT = _struct(
    ("game_code", S), ("log_date", TS), ("ds", D), ("package_name", S), ("sid", S), ("id", S), ("rid", S),
    ("role_name", S), ("level", I), ("trans_id", S), ("channel", S), ("pay_channel", S), ("gross_amt", F),
    ("net_amt", F), ("xu_instock", L), ("xu_spent", L), ("xu_topup", L), ("ip", S), ("device", S), ("os", S),
    ("os_version", S), ("did", S), ("resolution", S), ("network", S), ("carrier", S), ("power_amt", F))

CCU = _struct(("game_code", S), ("log_date", TS), ("ds", D), ("sid", S), ("os", S), ("channel", S), ("ccu", L))

REGISTER = _struct(
    ("game_code", S), ("id", S), ("reg_date", D), ("log_date", TS), ("os", S), ("sid", S), ("channel", S),
    ("did", S))

FIRST_CHARGE = _struct(
    ("game_code", S), ("id", S), ("charge_date", D), ("log_date", TS), ("os", S), ("pay_channel", S),
    ("gross_amt", F), ("net_amt", F))

KNOWN_ACCOUNTS = _struct(("game_code", S), ("id", S), ("first_seen", D), ("first_paid", D))

KPI = _struct(("source", S), ("game_code", S), ("report_date", D), ("timing", S), ("group_dim", S),
              ("group_value", S), ("kpi", S), ("kpi_id", I), ("value", F), ("created", TS))

ACCOUNT_HISTORY = _struct(("game_code", S), ("id", S), ("did", S), ("kind", S), ("log_date", TS),
                          ("amount", F))

RAW_LINES = _struct(("path", S), ("line", S))

BY_NAME = {
    "activity_log": ACTIVITY,
    "payment_log": PAYMENT,
    "ccu_log": CCU,
    "account_history": ACCOUNT_HISTORY,
    "raw_lines": RAW_LINES,
}
