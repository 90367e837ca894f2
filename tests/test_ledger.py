"""Lines recorded in many batches give what a single batch and the plain reports give."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import reports, rewards
from shoplake.plans import ledger as ledger_module
from shoplake.plans.ledger import SalesLedger
from shoplake.sources import ShopTables, last_commit
from tests.compare import normalize
from tests.conftest import data_dir


def _rows(df, *columns):
    return normalize(df.select(*(columns or sorted(df.columns))).collect())


def test_batches_continue_from_kept_totals(spark, out_dir, monkeypatch):
    base = data_dir("odd")
    t = ShopTables(spark, base)
    whole = SalesLedger(spark, base, f"{out_dir}/whole")
    whole.record(t.line_requests, 0)
    parts = SalesLedger(spark, base, f"{out_dir}/parts", fan_in=2)
    cuts = [0.0, *t.line_requests.approxQuantile("request_id", [0.25, 0.5, 0.75], 0), float("inf")]

    def batch(k):
        return t.line_requests.where((F.col("request_id") > cuts[k]) & (F.col("request_id") <= cuts[k + 1]))

    parts.record(batch(0), 0)
    # the stored lines are added up once, never again
    monkeypatch.setattr(rewards, "stored_party_state", None)
    monkeypatch.setattr(ledger_module.R, "sales_totals", _only_small(reports.sales_totals, t.sale_items.count()))
    for k in (1, 2, 3):
        parts.record(batch(k), k)
    for name in ledger_module.GROWING:
        assert _rows(parts.read(name)) == _rows(whole.read(name)), name
    balances = ["customer_id", "name", "cashback"]
    assert _rows(parts.read("special_customers"), *balances) == _rows(whole.read("special_customers"), *balances)

    mark, paths = last_commit(spark, parts.root)
    assert mark == 3
    # four additions of two parts to a level leave one part of each table, besides the stored totals
    assert sum(key.startswith("accepted_lines/") for key in paths) == 1
    parts.record(batch(3), 3)
    assert last_commit(spark, parts.root) == (mark, paths)


def _only_small(add_up, limit):
    def checked(heads, lines):
        assert lines.count() < limit
        return add_up(heads, lines)
    return checked


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_statistics_from_totals_equal_those_from_lines(spark, out_dir, dataset):
    base = data_dir(dataset)
    t, ledger = ShopTables(spark, base), SalesLedger(spark, base, out_dir)
    ledger.record(t.line_requests, 20240501)
    lines = ledger.sale_items()
    assert _rows(reports.sales_statistics_of(ledger.read("sales_totals"), t.products, t.employees)) == _rows(
        reports.sales_statistics(t.products, t.employees, t.sale_headers, lines))
    totals = rewards.stored_party_state(t.sale_headers, lines)
    assert _rows(ledger.read("party_totals"), "kind", "party_id", "total") == _rows(totals, "kind", "party_id", "total")


def test_an_interrupted_batch_leaves_the_last_one_and_can_be_repeated(spark, out_dir, monkeypatch):
    base = data_dir("sf0.001")
    t, ledger = ShopTables(spark, base), SalesLedger(spark, base, out_dir)
    ledger.record(t.line_requests.where("request_id % 2 = 0"), 1)
    before = last_commit(spark, out_dir)
    with monkeypatch.context() as broken:
        broken.setattr(rewards, "upsert_members", None)
        with pytest.raises(TypeError):
            ledger.record(t.line_requests.where("request_id % 2 = 1"), 2)
    assert last_commit(spark, out_dir) == before
    ledger.record(t.line_requests.where("request_id % 2 = 1"), 2)
    assert (ledger.read("accepted_lines").count() + ledger.read("rejected_lines").count()) == t.line_requests.count()


def test_a_batch_without_requests_changes_no_total(spark, out_dir):
    base = data_dir("sf0.001")
    t, ledger = ShopTables(spark, base), SalesLedger(spark, base, out_dir)
    before = _rows(ledger.read("party_totals"))
    ledger.record(t.line_requests.where("false"), 1)
    assert _rows(ledger.read("party_totals")) == before
    assert ledger.read("special_customers").count() == t.special_customers.count()
