"""Game analytics on Spark.

Turns login, payment, concurrency, install and raw text logs into canonical tables, works out who is new and who
paid for the first time, and computes activity, retention, revenue, lifetime-value, marketing-attribution, intraday
and data-quality metrics. Every operator is a DataFrame -> DataFrame function built from Spark SQL built-ins, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the shuffles.
"""

__all__ = ["session", "schemas"]
