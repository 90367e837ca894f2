"""Streaming jobs: final results equal independent SQL over the whole request table, and do not
depend on how the requests are split into micro-batches or on a stop and restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplake.operators.mutations import decrement_stock
from shoplake.plans import stream_jobs
from shoplake.sources import ShopTables
from shoplake.streaming import lines
from tests.compare import assert_same_rows, normalize
from tests.conftest import data_dir, duckdb_for

SQL_JOBS = sorted(n[:-4].lower() for n in dir(stream_jobs) if n.endswith("_SQL")
                  and not n.startswith("_"))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_stream_matches_sql(spark, name, dataset):
    base = data_dir(dataset)
    df = getattr(stream_jobs, name)(spark, base)
    rows = duckdb_for(base).execute(getattr(stream_jobs, name.upper() + "_SQL")).fetchall()
    assert_same_rows(df, rows)


def _split(spark, base, table, folder, parts, arrival=None):
    """Write ``table`` as ``parts`` files in request order with rising modification times, or
    arriving in the order that ``arrival`` lists."""
    tbl = pq.read_table(os.path.join(base, f"{table}.parquet")).sort_by("request_id")
    n = tbl.num_rows
    paths = []
    for i in range(parts):
        chunk = tbl.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, p)
        at = 1_700_000_000 + (arrival.index(i) if arrival else i)
        os.utime(p, (at, at))
        paths.append(p)
    return paths


def test_line_pipeline_split_and_restart(spark):
    base = data_dir("sf0.01")
    staging = tempfile.mkdtemp(prefix="req-")
    files = _split(spark, base, "line_requests", staging, 4)
    live = tempfile.mkdtemp(prefix="live-")
    # first run sees half of the files, one per micro-batch, then stops
    for p in files[:2]:
        shutil.copy2(p, live)
    run = stream_jobs.run_line_pipeline(spark, base, requests_path=live, files_per_batch=1,
                                        compact_every=2)
    # the rest arrives later; the restart resumes from the checkpoints
    for p in files[2:]:
        shutil.copy2(p, live)
    run2 = stream_jobs.run_line_pipeline(spark, base, requests_path=live, files_per_batch=1,
                                         compact_every=2)
    assert run == run2
    # the party state was compacted after the second and the fourth micro-batch
    snaps = spark.read.parquet(f"{run}/party_snapshot").select("batch").distinct().collect()
    assert sorted(r["batch"] for r in snaps) == [1, 3]
    decisions = spark.read.parquet(f"{run}/decisions")
    assert decisions.count() == decisions.select("request_id").distinct().count()
    appended = spark.read.parquet(f"{run}/sale_items_appended").count()
    quarantined = spark.read.parquet(f"{run}/quarantine")
    assert appended + quarantined.count() == decisions.count()
    assert quarantined.where("reason IS NULL").count() == 0
    single = stream_jobs.stream_append_line_requests(spark, base)
    assert normalize(decisions.select(single.columns).collect()) == normalize(single.collect())
    events = spark.read.parquet(f"{run}/events").where("notice")
    whole = stream_jobs.stream_reward_notices(spark, base)
    assert events.count() == whole.count()
    got = events.select("request_id", "kind", "party_id",
                        F.col("reward").cast("decimal(18,2)").alias("amount"))
    assert normalize(got.collect()) == normalize(whole.select(got.columns).collect())
    # totals were published after every micro-batch, and the last ones hold all lines
    assert spark.read.parquet(f"{run}/product_totals").select("batch").distinct().count() == 4
    totals = lines.product_totals(spark, run).join(ShopTables(spark, base).products.select("product_id"), "product_id")
    whole_totals = stream_jobs.stream_product_sales_totals(spark, base)
    assert normalize(totals.collect()) == normalize(whole_totals.select(totals.columns).collect())
    # a micro-batch writes the balances of its own customers only
    touched = spark.read.parquet(f"{run}/events").where("kind = 'cashback'").select("batch", "party_id").distinct()
    written = spark.read.parquet(f"{run}/member_balances")
    assert 0 < written.count() <= touched.count()
    t = ShopTables(spark, base)
    members = lines.members(spark, run, t.special_customers, t.customers)
    whole_members = stream_jobs.stream_customer_cashback(spark, base)
    assert normalize(members.collect()) == normalize(whole_members.select(members.columns).collect())


def test_a_replayed_batch_replaces_its_own_outputs(spark):
    base = data_dir("odd")
    t = ShopTables(spark, base)
    run = tempfile.mkdtemp(prefix="replay-")
    intake = lines.LineBatchProcessor(spark, run, t.sale_items, t.sale_headers, t.products, t.customers,
                                      t.employees, t.special_employees)
    intake.prepare()
    half = t.line_requests.agg(F.percentile("request_id", F.lit(0.5))).first()[0]
    outputs = ("decisions", "events", "special_employees_appended", "product_totals", "member_balances")
    rows = lambda: {name: normalize(spark.read.parquet(f"{run}/{name}").collect()) for name in outputs}
    intake(t.line_requests.where(F.col("request_id") <= half), 0)
    intake(t.line_requests.where(F.col("request_id") > half), 1)
    before = rows()
    intake(t.line_requests.where(F.col("request_id") > half), 1)  # as after a crash before the commit
    assert rows() == before


def test_unreadable_state_fails_instead_of_counting_as_none(spark):
    folder = tempfile.mkdtemp(prefix="state-")
    assert lines.read_batches(spark, f"{folder}/absent") is None
    os.mkdir(f"{folder}/batch=0")
    with open(f"{folder}/batch=0/part-0.parquet", "w") as f:
        f.write("deliberately corrupted for the test")
    with pytest.raises(Exception, match="(?i)parquet"):
        lines.read_batches(spark, folder)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("arrival", [[0, 1, 2], [2, 0, 1]])
def test_stock_stream_equals_batch_fold_in_any_arrival_order(spark, dataset, arrival):
    base = data_dir(dataset)
    staging = tempfile.mkdtemp(prefix="stock-")
    _split(spark, base, "stock_requests", staging, 3, arrival)
    t = ShopTables(spark, base)
    streamed = stream_jobs.stream_stock_decrement(spark, base, requests_path=staging,
                                                  files_per_batch=1)
    batch = decrement_stock(t.products, t.stock_requests)
    assert normalize(streamed.collect()) == normalize(batch.select(streamed.columns).collect())
