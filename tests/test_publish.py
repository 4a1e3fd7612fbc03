"""Publishing jobs write rerun-safe tables."""

import os
import tempfile
from tests.conftest import data_root

SMALL = data_root("sf0.001")


def _out():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_loads_in_any_order_equal_one_bulk_load(spark):
    """Three ranges, the middle one loaded last, give the tables of one load: no account is new twice, none is
    forgotten, and no transaction is stored twice."""
    from playmetrics.jobs import warehouse
    bulk, split = _out(), _out()
    warehouse.daily_ingest(spark, SMALL, ("2026-03-18", "2026-03-27"), out_root=bulk)
    for span in (("2026-03-18", "2026-03-21"), ("2026-03-25", "2026-03-27"), ("2026-03-22", "2026-03-24")):
        warehouse.daily_ingest(spark, SMALL, span, out_root=split)
    for name in ("activity", "payment", "ccu", "install", "known_accounts", "register", "first_charge"):
        a = spark.read.parquet(os.path.join(bulk, name))
        b = spark.read.parquet(os.path.join(split, name)).select(*a.columns)
        assert a.count() > 0
        assert (name, a.exceptAll(b).count(), b.exceptAll(a).count()) == (name, 0, 0)


def test_empty_kpi_rerun_clears_its_scope_only(spark):
    from playmetrics.jobs import reports
    store = os.path.join(_out(), "kpis")
    other = reports.replace_kpis(spark, SMALL, day="2026-03-28", store=store).count()
    assert other > 0 and reports.replace_kpis(spark, SMALL, day="2026-03-29", store=store).count() > 0
    assert reports.replace_kpis(spark, _out(), day="2026-03-29", store=store).count() == 0
    assert spark.read.parquet(store).count() == other


def test_charges_without_an_amount_take_the_list_price(spark):
    from playmetrics.plans.ingest import price_unpriced
    charges = spark.sql("""SELECT * FROM VALUES ('g', 'a', 0D, 0D), ('g', 'a', 7D, 7D), ('g', 'unlisted', 0D, 0D),
                           ('g', NULL, 0D, 0D) AS t(game_code, item_id, gross_amt, net_amt)""")
    prices = spark.sql("SELECT 'g' AS game_code, 'a' AS item_id, 2D AS price, 'USD' AS currency")
    got = sorted((r.item_id or "", r.gross_amt, r.net_amt) for r in price_unpriced(charges, prices).collect())
    assert got == [("", 0, 0), ("a", 7, 7), ("a", 46000, 0), ("unlisted", 0, 0)]
