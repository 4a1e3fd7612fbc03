"""Runnable jobs: each takes ``(spark, root)``, reads the tables under ``root`` and returns the result frame.

The report span and other parameters are keyword arguments with the defaults a daily run uses.
"""

SPAN = ("2026-01-01", "2026-04-30")


def reference_sql(name: str) -> str | None:
    """The brute-force SQL (DuckDB dialect) that states what job ``name`` returns, when there is one.

    Each statement reads the source tables as views under their own names; the tests compare the job with it.
    """
    import os
    path = os.path.join(os.path.dirname(__file__), f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    import os
    here = os.path.dirname(__file__)
    return sorted(f[:-4] for f in os.listdir(here) if f.endswith(".sql"))
