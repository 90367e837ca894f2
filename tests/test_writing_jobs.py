"""Jobs that write tables: reruns replace rather than duplicate, schemas are enforced, and the
accounting of accepted and rejected rows adds up."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.operators import ids, rewards
from shoplake.plans import change_jobs, quality_jobs, reward_jobs, stream_jobs
from shoplake.plans.ledger import SalesLedger
from shoplake.sources import SchemaMismatch, ShopTables, read_table, write_table
from tests.conftest import data_dir
from tests.fixtures import frames


def test_strict_read_refuses_a_mismatching_file(spark):
    folder = tempfile.mkdtemp(prefix="bad-")
    # made-up table whose age column is text instead of an integer
    pq.write_table(pa.table({"customer_id": [1], "name": ["x"], "sex": ["M"], "age": ["30"],
                             "birth_date": [None]}), os.path.join(folder, "customers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "customers", strict=True)


def test_write_read_round_trip(spark, out_dir):
    t = ShopTables(spark, data_dir("odd"))
    write_table(t.sale_items, f"{out_dir}/sale_items")
    back = spark.read.parquet(f"{out_dir}/sale_items")
    assert back.schema == t.sale_items.schema
    assert back.exceptAll(t.sale_items).count() == 0 and t.sale_items.exceptAll(back).count() == 0


def test_ingest_counts_add_up_and_rerun_overwrites(spark, out_dir):
    base = data_dir("odd")
    first = {r["table_name"]: r for r in quality_jobs.ingest_shop_tables(spark, base, out_dir).collect()}
    second = {r["table_name"]: r for r in quality_jobs.ingest_shop_tables(spark, base, out_dir).collect()}
    assert first == second
    for name, r in first.items():
        assert r["rows_written"] + r["rows_quarantined"] == r["rows_read"]
        assert r["rows_read"] == ShopTables(spark, base).get(name).count()
    cur = spark.read.parquet(f"{out_dir}/curated/customers")
    assert {r["sex"] for r in cur.select("sex").distinct().collect()} <= {"M", "F"}


def test_ingest_sets_aside_exactly_the_rows_that_break_a_rule(spark, out_dir):
    source = f"{out_dir}/raw"
    for name, df in frames(spark).items():
        if name == "customers":  # made-up rows: no name, an unknown sex, and a good one
            df = df.unionByName(spark.createDataFrame(
                [(10, None, "f", 30, None), (11, "B", "x", 30, None), (12, "C", "m", 30, None)], df.schema))
        df.write.parquet(f"{source}/{name}.parquet")
    counts = {r["table_name"]: r[1:] for r in quality_jobs.ingest_shop_tables(spark, source, out_dir).collect()}
    assert counts["customers"] == (7, 5, 2) and counts["special_customers"] == (0, 0, 0)
    aside = spark.read.parquet(f"{out_dir}/quarantine/customers")
    assert {r["id"] for r in aside.select(F.get_json_object("row", "$.customer_id").alias("id")).collect()} == {"10", "11"}
    assert spark.read.parquet(f"{out_dir}/curated/customers").where("customer_id = 12").first()["sex"] == "M"


def test_daily_partitions_rerun_does_not_duplicate(spark, out_dir):
    base = data_dir("odd")
    change_jobs.daily_sales_partitions(spark, base, out_dir).count()
    totals = change_jobs.daily_sales_partitions(spark, base, out_dir)
    t = ShopTables(spark, base)
    joined = t.sale_items.join(t.sale_headers, "sale_id").count()
    assert spark.read.parquet(f"{out_dir}/lines").count() == joined
    assert totals.agg(F.sum("n_lines")).first()[0] == joined


def test_record_lines_and_rewards_accounts_for_every_request(spark, out_dir):
    base = data_dir("odd")
    t = ShopTables(spark, base)
    summary = {r["table_name"]: r["rows_written"]
               for r in reward_jobs.record_lines_and_rewards(spark, base, out_dir).collect()}
    assert summary["accepted_lines"] + summary["rejected_lines"] == t.line_requests.count()
    ledger = SalesLedger(spark, base, out_dir)
    notices, acc = ledger.read("reward_notices"), ledger.read("accepted_lines")
    assert notices.join(acc, "request_id", "left_anti").count() == 0
    assert ledger.sale_items().count() == t.sale_items.count() + acc.count()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_recorded_batch_gives_the_rewards_of_the_stream(spark, out_dir, name):
    base = data_dir(name)
    reward_jobs.record_lines_and_rewards(spark, base, out_dir).count()
    ledger = SalesLedger(spark, base, out_dir)
    rows = lambda df: sorted(map(str, df.select(*sorted(df.columns)).collect()))
    for table, streamed in (("reward_notices", stream_jobs.stream_reward_notices),
                            ("bonus_grants", stream_jobs.stream_seller_bonus)):
        assert rows(ledger.read(table)) == rows(streamed(spark, base))
    members = lambda df: rows(df.select("customer_id", "cashback").where("cashback <> 0"))
    assert members(ledger.read("special_customers")) == members(
        stream_jobs.stream_customer_cashback(spark, base))


def test_new_lines_follow_the_stored_total(spark):
    """Two lines of 300 on a stored total of 900: the first crosses 1000, whatever its sale."""
    heads = spark.createDataFrame([(5, 1, 7), (2, 1, 7)], "sale_id bigint, seller_id bigint, customer_id bigint")
    lines = spark.createDataFrame([(200_001, 5, 9, 1, "300.00"), (200_002, 2, 9, 1, "300.00")],
                                  "request_id bigint, sale_id bigint, product_id bigint, quantity int, p string") \
        .withColumn("unit_price", F.col("p").cast("decimal(10,2)"))
    state = spark.createDataFrame([("bonus", 1, 900, False)], "kind string, party_id bigint, total bigint, crossed boolean")
    got = {r["request_id"]: r for r in rewards.continue_rewards(lines, heads, state).where("kind = 'bonus'").collect()}
    assert [(int(got[k]["total"]), str(got[k]["reward"]), got[k]["first_crossing"]) for k in (200_001, 200_002)] == [
        (1200, "60.00", True), (1500, "75.00", False)]


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_ids_are_unique_when_exchanges_are_not_reused(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        batch = spark.range(200_000).select((F.col("id") * 7 % 1_000_003).alias("k"))
        got = ids.assign_ids(batch, spark.createDataFrame([(10,)], "n bigint"), "n", "k")
        assert got.agg(F.countDistinct("n"), F.min("n"), F.max("n")).first()[:] == (200_000, 11, 200_010)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_register_jobs_split_every_request(spark, out_dir):
    base = data_dir("odd")
    t = ShopTables(spark, base)
    for job, table in ((change_jobs.register_product_requests, "product_requests"),
                       (change_jobs.register_sale_requests, "sale_requests"),
                       (change_jobs.append_line_requests, "line_requests")):
        d = tempfile.mkdtemp(dir=out_dir)
        accepted = job(spark, base, d).count()
        rejected = spark.read.parquet(f"{d}/rejected")
        assert accepted + rejected.count() == t.get(table).count()
        assert rejected.where(F.col("reason").isNull()).count() == 0


def test_accepted_lines_are_read_behind_the_stored_ones(spark, out_dir):
    base = data_dir("odd")
    accepted = change_jobs.append_line_requests(spark, base, out_dir=out_dir)
    accepted = change_jobs.append_line_requests(spark, base, out_dir=out_dir)  # a rerun adds nothing twice
    later = ShopTables(spark, base, {"sale_items": f"{out_dir}/accepted"}).sale_items
    assert later.count() == ShopTables(spark, base).sale_items.count() + accepted.count()
