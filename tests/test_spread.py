"""Large tables are worked on in pieces of bounded size, whatever number of pieces Spark would choose.

The limits are lowered here, so that the small tables count as large."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from shoplake.operators import balances, lookup, mutations, quality, reports, rewards, sketches, spread
from shoplake.plans import ledger, stream_jobs
from shoplake.schema import SPECS
from shoplake.sources import ShopTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duckdb_for
from tests.fixtures import frames

PIECE = 500


@pytest.fixture
def shop(spark, monkeypatch):
    monkeypatch.setattr(spread, "TASK_ROWS", PIECE)
    return ShopTables(spark, data_dir("sf0.01"))


def pieces(df) -> int:
    """The largest number of pieces that the plan of ``df`` asks for by name."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max((int(n) for n in re.findall(r"hashpartitioning\(.*?, (\d+)\), REPARTITION_BY_NUM", plan)), default=0)


def enough(table) -> int:
    return table.count() // PIECE


def test_spread_keeps_rows_and_bounds_pieces(shop):
    dealt = spread.spread(shop.sale_items, "sale_id")
    assert dealt.rdd.getNumPartitions() >= enough(shop.sale_items)
    assert dealt.exceptAll(shop.sale_items).isEmpty() and dealt.count() == shop.sale_items.count()


def test_streamed_cashback_of_a_large_batch(spark, shop, monkeypatch):
    """Pieces and batches over the limits give the same members."""
    for module in (lookup, rewards):
        monkeypatch.setattr(module, "SMALL_BATCH", 10)
    accepted = mutations.classify_line_requests(shop.sale_items, shop.line_requests, shop.sale_headers, shop.products)
    state = rewards.stored_party_state(shop.sale_headers, shop.sale_items)
    events = rewards.continue_rewards(accepted.where("accepted"), shop.sale_headers, state)
    assert pieces(events) >= enough(accepted.where("accepted"))
    base = data_dir("sf0.01")
    assert_same_rows(stream_jobs.stream_customer_cashback(spark, base, run_tag="large-cashback"),
                     duckdb_for(base).execute(stream_jobs.STREAM_CUSTOMER_CASHBACK_SQL).fetchall())


def test_a_seller_whose_goods_came_back_has_crossed(spark):
    """Made-up returns take a seller's total below the threshold again; another never gets there."""
    t = frames(spark)
    heads = spark.createDataFrame([(1, 1, 7, None), (2, 1, 7, None), (3, 1, 8, None), (4, 1, 8, None)], t["sale_headers"].schema)
    lines = spark.sql("""SELECT * FROM VALUES (1L, 1L, 11, 100.00BD), (2L, 1L, -5, 100.00BD), (3L, 1L, -5, 100.00BD),
                         (4L, 1L, 11, 100.00BD) AS t(sale_id, product_id, quantity, unit_price)""")
    got = rewards.stored_party_state(heads, lines).where("kind = 'bonus'").collect()
    assert {(r["party_id"], int(r["total"]), r["crossed"]) for r in got} == {(7, 600, True), (8, 600, False)}


def test_streamed_product_totals_of_a_large_batch(spark, shop, monkeypatch):
    monkeypatch.setattr(lookup, "SMALL_BATCH", 10)
    decided = mutations.classify_line_requests(shop.sale_items, shop.line_requests, shop.sale_headers, shop.products)
    assert pieces(decided) >= enough(shop.sale_items.join(shop.line_requests, ["sale_id", "product_id"], "left_semi"))
    base = data_dir("sf0.01")
    assert_same_rows(stream_jobs.stream_product_sales_totals(spark, base, run_tag="large-totals"),
                     duckdb_for(base).execute(stream_jobs.STREAM_PRODUCT_SALES_TOTALS_SQL).fetchall())


def test_buyers_are_estimated_in_pieces(shop):
    estimated = sketches.approx_distinct_buyers_per_product(shop.sale_headers, shop.sale_items)
    assert pieces(estimated) >= enough(shop.sale_items)
    exact = (shop.sale_items.join(shop.sale_headers, "sale_id").groupBy("product_id")
             .agg(F.countDistinct("customer_id").alias("n")))
    off = estimated.join(exact, "product_id").where("abs(est_buyers - n) > 0.05 * n")
    assert estimated.count() == exact.count() and off.isEmpty()


def test_balance_history_in_pieces(shop, out_dir):
    events = balances.cashback_events(shop.sale_headers, shop.sale_items, shop.line_requests, shop.products,
                                      shop.cashback_updates, shop.cashback_postings)
    events.write.mode("overwrite").parquet(out_dir)
    events = shop.spark.read.parquet(out_dir)
    assert pieces(balances.cashback_balance_changes(events, shop.customers, shop.special_customers)) >= enough(events)


def test_foreign_keys_are_checked_in_pieces(shop):
    found = quality.check_foreign_key(shop.sale_items, "sale_items", ["sale_id", "product_id"], "sale_id",
                                      shop.sale_headers, "sale_id")
    assert pieces(found) >= enough(shop.sale_items)


def test_keys_are_compared_in_pieces(shop):
    assert pieces(quality.check_unique(shop.sale_items, "sale_items", ["sale_id", "product_id"])) >= enough(shop.sale_items)


def test_tables_are_loaded_in_pieces(shop):
    loaded = {"sale_headers": shop.sale_headers, "products": shop.products}
    checked = quality.refusal_reason(shop.sale_items, SPECS["sale_items"], loaded, ("sale_id", "product_id"))
    assert pieces(checked) >= enough(shop.sale_items) and checked.count() == shop.sale_items.count()


def test_notices_in_pieces(shop):
    assert pieces(rewards.reward_notices(shop.sale_headers, shop.sale_items)) >= enough(shop.sale_items)


def test_bonuses_in_pieces(shop):
    found = rewards.bonus_reconciliation(shop.special_employees, shop.employees, shop.sale_headers, shop.sale_items)
    assert pieces(found) >= enough(shop.sale_items)


def test_new_bonuses_in_pieces(shop):
    assert pieces(rewards.seller_bonus(shop.employees, shop.sale_headers, shop.sale_items)) >= enough(shop.sale_items)


def test_bonus_history_in_pieces(shop):
    found = rewards.seller_bonus_history(shop.employees, shop.sale_headers, shop.sale_items, shop.special_employees)
    assert pieces(found) >= enough(shop.sale_items)


def test_streamed_lines_of_a_large_batch(spark, shop, monkeypatch):
    for module in (lookup, rewards):
        monkeypatch.setattr(module, "SMALL_BATCH", 10)
    lines = shop.sale_items.withColumn("request_id", F.monotonically_increasing_id())
    state = rewards.stored_party_state(shop.sale_headers, shop.sale_items)
    assert pieces(rewards.continue_rewards(lines, shop.sale_headers, state)) >= 2 * enough(lines)
    base = data_dir("sf0.01")
    assert_same_rows(stream_jobs.stream_append_line_requests(spark, base, run_tag="large-lines"),
                     duckdb_for(base).execute(stream_jobs.STREAM_APPEND_LINE_REQUESTS_SQL).fetchall())


def test_headers_are_looked_up_once_for_the_rewards_of_a_large_batch(shop, monkeypatch):
    monkeypatch.setattr(rewards, "SMALL_BATCH", 10)
    lines = shop.sale_items.withColumn("request_id", F.monotonically_increasing_id())
    state = shop.spark.createDataFrame([], "kind string, party_id long, total decimal(38,2), crossed boolean")
    events = rewards.continue_rewards(lines, shop.sale_headers, state)
    assert "sale_headers" not in events._jdf.queryExecution().executedPlan().toString()
    assert events.select("request_id").distinct().count() == lines.join(
        shop.sale_headers.where("seller_id IS NOT NULL OR customer_id IS NOT NULL"), "sale_id", "left_semi").count()


def test_rewards_only_read_the_headers_of_the_sales_named(shop):
    lines = shop.sale_items.where("sale_id BETWEEN 100 AND 120").withColumn("request_id", F.monotonically_increasing_id())
    state = shop.spark.createDataFrame([], "kind string, party_id long, total decimal(38,2), crossed boolean")
    plan = rewards.continue_rewards(lines, shop.sale_headers, state)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"sale_id#\d+L <= 120\)", plan) and re.search(r"sale_id#\d+L >= 100\)", plan)


def test_requests_are_decided_in_pieces(shop):
    decided = mutations.classify_line_requests(shop.sale_items, shop.line_requests, shop.sale_headers, shop.products)
    assert pieces(decided) >= enough(shop.line_requests)


def test_sales_are_added_up_in_pieces(shop):
    assert pieces(reports.sales_totals(shop.sale_headers, shop.sale_items)) >= enough(shop.sale_items)


def test_lines_are_moved_once_for_the_kept_sales_totals(shop, out_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(ledger, "write_table", lambda df, *_: plans.append(df._jdf.queryExecution().executedPlan().toString()))
    monkeypatch.setattr(reports, "PIECE_LINES", 50)
    ledger._write_sales_totals(shop.sale_headers, shop.sale_items, out_dir)
    assert plans[0].count("Exchange hashpartitioning") == 2  # the lines and the headers
    assert shop.spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    whole = reports.add_sales_totals(reports.sales_totals(shop.sale_headers, shop.sale_items))
    assert whole.count() == whole.select(*reports.SALES_TOTAL_KEYS).distinct().count()
    assert whole.agg(F.sum("n_lines")).first()[0] == shop.sale_items.count()


def test_streamed_statistics_add_the_kept_totals_up_once(spark):
    plan = stream_jobs.stream_sales_statistics(spark, data_dir("sf0.001"), run_tag="added-once")._jdf.queryExecution().executedPlan()
    assert not re.search(r"keys=\[product_id#\w+, seller_id#\w+, year", plan.toString())
