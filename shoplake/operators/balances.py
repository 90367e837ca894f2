"""History of cashback balances: every value that a purchase or a balance update set.

All three running facts of a customer (spend, membership, position) are taken within ranges of the
history that start from what the earlier ranges left, so a busy customer is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.money import amount, reward
from shoplake.operators.mutations import classify_line_requests
from shoplake.operators.rewards import CASHBACK_RATE, CASHBACK_THRESHOLD, bucket_width, line_steps
from shoplake.operators.spread import spread

_RANGE = ["customer_id", "range"]


def _place(phase: int, at: Column, kind: int, first: Column, second: Column) -> Column:
    """Place in the history: stored lines (phase 0) come before everything with a time."""
    return F.struct(F.lit(phase).alias("phase"), at.cast("timestamp_ntz").alias("at"), F.lit(kind).alias("kind"),
                    first.alias("first"), second.alias("second"))


def _range(phase: int, part: Column) -> Column:
    return F.struct(F.lit(phase).alias("phase"), part.cast("bigint").alias("part")).alias("range")


def _hour(at: str) -> Column:
    return F.datediff(at, F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)


def cashback_events(sale_headers: DataFrame, sale_items: DataFrame, line_requests: DataFrame,
                    products: DataFrame, updates: DataFrame, postings: DataFrame) -> DataFrame:
    """Purchases and posted balance updates of known customers, with their place in the history."""
    none = F.lit(None)
    width = bucket_width(sale_items, "sale_id")
    stored = line_steps(sale_headers, sale_items, "customer_id").select(
        F.col("party_id").alias("customer_id"), _range(0, F.floor(F.col("sale_id") / width)),
        _place(0, none, 0, F.col("sale_id"), F.col("product_id")).alias("place"),
        F.lit("purchase").alias("source"), "sale_id", "product_id", none.cast("bigint").alias("request_id"),
        F.col("step_amount").cast("decimal(38,2)").alias("amount"), none.cast("decimal(18,2)").alias("set_to"))
    requested = (classify_line_requests(sale_items, line_requests, sale_headers, products).where("accepted")
                 .join(sale_headers.select("sale_id", "customer_id").where("customer_id IS NOT NULL"), "sale_id")
                 .select("customer_id", _range(1, _hour("received_at")),
                         _place(1, F.col("received_at"), 0, F.col("request_id"), F.lit(0)).alias("place"),
                         F.lit("purchase").alias("source"), "sale_id", "product_id", "request_id",
                         amount().cast("decimal(38,2)").alias("amount"), none.cast("decimal(18,2)").alias("set_to")))
    posted = (updates.where("customer_id IS NOT NULL").join(postings, "request_id")
              .select("customer_id", _range(1, _hour("posted_at")),
                      _place(1, F.col("posted_at"), 1, F.col("request_id"), F.lit(0)).alias("place"),
                      F.lit("update").alias("source"), none.cast("bigint").alias("sale_id"),
                      none.cast("bigint").alias("product_id"), "request_id",
                      none.cast("decimal(38,2)").alias("amount"), F.col("cashback").alias("set_to")))
    return stored.unionByName(requested).unionByName(posted)


def _with_earlier(events: DataFrame, name: str, of_range: Column, over_ranges, *lookups: DataFrame) -> DataFrame:
    """Add ``name``: an aggregate over all earlier ranges of the customer, and the columns that ``lookups``
    have for the customer.  They are looked up for each range, so the events stay where they are."""
    earlier = Window.partitionBy("customer_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = events.groupBy(*_RANGE).agg(of_range.alias("_t"))
    facts = totals.select(*_RANGE, over_ranges("_t").over(earlier).alias(name))
    for table in lookups:
        facts = facts.join(table, "customer_id", "left")
    return events.join(facts, _RANGE)


def cashback_balance_changes(events: DataFrame, customers: DataFrame, members: DataFrame,
                             threshold=CASHBACK_THRESHOLD, rate=CASHBACK_RATE) -> DataFrame:
    """Every balance set, numbered per customer: ``customer_id, seq, source, sale_id, product_id,
    request_id, cashback``.

    ``events`` comes from :func:`cashback_events`; it is read several times, so pass a stored copy.
    A purchase sets the balance when the spend so far exceeds ``threshold`` and the customer is in
    ``customers``.  An update sets the balance of members only: customers in ``members`` or given a
    balance earlier, unless an update to zero removed them since.
    """
    within = Window.partitionBy(*_RANGE).orderBy("place")
    known = customers.select("customer_id", F.lit(True).alias("_known"))
    member = members.where("customer_id IS NOT NULL").select("customer_id", F.lit(True).alias("_member")).distinct()
    spent = (F.coalesce("_spent", F.lit(0))
             + F.coalesce(F.sum("amount").over(within.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)))
    rewarded = (F.col("source") == "purchase") & F.col("_known").isNotNull() & (
        F.col("spent") > F.lit(str(threshold)).cast("decimal(38,2)"))
    joins = F.when(F.col("rewarded"), True).when(F.col("set_to") == 0, False)
    events = spread(events, *_RANGE)
    steps = (_with_earlier(events, "_spent", F.sum("amount"), F.sum, known, member).withColumn("spent", spent)
             .withColumn("rewarded", rewarded)
             .withColumn("joins", F.when(joins.isNotNull(), F.struct("place", joins.alias("member")))))
    last = F.max("joins").over(within.rowsBetween(Window.unboundedPreceding, -1))
    was_member = F.coalesce(F.col("_last.member"), F.col("_joined.member"), F.col("_member"), F.lit(False))
    changes = (_with_earlier(steps, "_joined", F.max("joins"), F.max).withColumn("_last", last)
               .where(F.col("rewarded") | ((F.col("source") == "update") & was_member)))
    return _with_earlier(changes, "_before", F.count(F.lit(1)), F.sum).select(
        "customer_id", (F.coalesce("_before", F.lit(0)) + F.row_number().over(within)).cast("bigint").alias("seq"),
        "source", "sale_id", "product_id", "request_id",
        F.when(F.col("rewarded"), reward(F.col("spent"), rate)).otherwise(F.col("set_to")).alias("cashback"))
