"""Requests that take goods from stock one after the other, decided side by side.

Whether a request is covered depends on all earlier ones for its product, so a busy product would keep one
task busy alone.  Here the requests are cut into blocks.  Each block is decided from a guess of the stock
it starts with; where the block before ends with another stock, the block is decided again.  A guess hardly
ever matters for long: stock that covers everything gives exact sums, and once it has run out, every
start soon leads to the same few units.  At least one more block is settled each time, so the result is
that of a plain loop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from shoplake.session import reliable_checkpoint

#: A block spans so many consecutive numbers of the order.
BLOCK_IDS = 1 << 17
_BLOCK = ["product_id", "_block"]


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide requests sorted by block and order, adding ``stock_left`` to them.

    Carried along are the stock and the pairs accepted in the block that are requested again.
    """
    block, stock, sold = None, None, set()
    for batch in batches:
        reasons, left = [], []
        columns = (batch[c].to_pylist() for c in (*_BLOCK, "_start", "_pair", "_again", "_taken", "quantity", "reason"))
        for product, number, start, pair, again, taken, quantity, reason in zip(*columns):
            if (product, number) != block:
                block, stock, sold = (product, number), start, set()
            if reason is None:
                if taken or (again and pair in sold):
                    reason = "duplicate_line"
                elif stock is None or quantity is None or stock < quantity:
                    reason = "out_of_stock"
                else:
                    stock -= quantity
                    if again:
                        sold.add(pair)
            reasons.append(reason)
            left.append(stock)
        at = batch.schema.get_field_index("reason")
        yield batch.set_column(at, "reason", pa.array(reasons, pa.string())).append_column("stock_left", pa.array(left, pa.int64()))


def take_in_order(requests: DataFrame, products: DataFrame, order_by: str, pair: str | None = None,
                  block_ids: int = BLOCK_IDS) -> DataFrame:
    """``requests`` with their final ``reason`` and ``stock_left``, the product's stock afterwards.

    ``requests`` has ``product_id``, ``quantity``, ``reason`` and the unique number ``order_by``.  Those with
    a reason change nothing.  The others are taken in order: if ``pair`` names a column, a request is a
    ``duplicate_line`` when an earlier accepted one has the same value for the same product; it is
    ``out_of_stock`` unless the remaining stock is at least its quantity (never so if either is NULL);
    else its quantity leaves the stock.  A negative quantity, a return, adds to it.  Requests for unknown
    products keep their reason and have NULL left.
    """
    names = [*requests.columns, "stock_left"]
    stocks = products.select("product_id", F.col("stock").cast("bigint").alias("_stock"), F.lit(True).alias("_known"))
    again = F.count(F.lit(1)).over(Window.partitionBy("product_id", pair)) > 1 if pair else F.lit(False)
    rows = reliable_checkpoint(requests.join(stocks, "product_id", "left").withColumns({
        "_block": F.floor(F.col(order_by) / block_ids), "_pair": F.col(pair) if pair else F.lit(None).cast("bigint"),
        "_again": again}))
    unknown = rows.where("_known IS NULL").select(*requests.columns, F.lit(None).cast("bigint").alias("stock_left"))
    rows = rows.where("_known").drop("_known")

    def decided(starts: DataFrame, taken: DataFrame | None) -> DataFrame:
        some = rows.join(starts.select(*_BLOCK, "_start"), _BLOCK)
        if taken is None:
            some = some.withColumn("_taken", F.lit(False))
        else:
            some = some.join(taken, ["product_id", "_pair"], "left").withColumn(
                "_taken", F.coalesce(F.col("_again") & (F.col("_since") < F.col("_block")), F.lit(False))).drop("_since")
        schema = StructType([*some.schema, *StructType().add("stock_left", LongType())])
        # dealt by a column of its own: one that a join above has dealt by might be dealt anew at run time
        dealt = some.withColumn("_task", F.xxhash64(*_BLOCK)).repartition("_task").drop("_task")
        return dealt.sortWithinPartitions(*_BLOCK, order_by).mapInArrow(_follow, schema)

    starts, taken = _starting_stocks(rows, order_by, decided)
    return decided(starts, taken).select(*names).unionByName(unknown)


def _starting_stocks(rows: DataFrame, order_by: str,
                     decided: Callable[[DataFrame, DataFrame | None], DataFrame]) -> tuple[DataFrame, DataFrame | None]:
    """The stock that every block starts with, and since which block a repeated pair is taken.

    The first block of a product starts with its stock.  Products with more blocks are followed until every
    block starts as the one before ends, and knows the pairs accepted before it.
    """
    in_order = Window.partitionBy("product_id").orderBy("_block")
    open_quantity = F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("quantity"))), F.lit(0))
    blocks = reliable_checkpoint(rows.groupBy(*_BLOCK, "_stock").agg(open_quantity.alias("_total"))
                                 .withColumns({"_before": F.sum("_total").over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                                               "_blocks": F.count(F.lit(1)).over(Window.partitionBy("product_id"))}))
    guess = F.when(F.col("_before").isNull(), F.col("_stock")).when(
        F.col("_stock").isNotNull(), F.greatest(F.col("_stock") - F.col("_before"), F.lit(0)))
    starts = blocks.select(*_BLOCK, guess.alias("_start"), F.lit(0).cast("bigint").alias("_known"))
    chained = blocks.where("_blocks > 1").select(*_BLOCK, "_stock")
    if chained.isEmpty():
        return starts, None
    repeated = rows.where("_again").join(chained.select(*_BLOCK), _BLOCK, "left_semi").select(*_BLOCK, "_pair")
    todo, ends, taken = starts.join(chained.select(*_BLOCK), _BLOCK, "left_semi"), None, None
    while True:
        done = reliable_checkpoint(decided(todo, taken).groupBy(*_BLOCK).agg(
            F.max_by("stock_left", order_by).alias("_left"),
            F.collect_set(F.when(F.col("reason").isNull() & F.col("_again"), F.col("_pair"))).alias("_sold")))
        ends = done if ends is None else reliable_checkpoint(ends.join(todo, _BLOCK, "left_anti").unionByName(done))
        taken = (ends.select("product_id", "_block", F.explode("_sold").alias("_pair"))
                 .groupBy("product_id", "_pair").agg(F.min("_block").alias("_since")))
        known = (repeated.join(taken, ["product_id", "_pair"]).where("_since < _block").groupBy(*_BLOCK)
                 .agg(F.sum(F.shiftright(F.xxhash64("_pair"), 24)).alias("_known")))
        number = F.lag("_block").over(in_order)
        now = chained.join(ends, _BLOCK).withColumn(
            "_start", F.when(number.isNull(), F.col("_stock")).otherwise(F.lag("_left").over(in_order)))
        now = reliable_checkpoint(now.join(known, _BLOCK, "left").select(*_BLOCK, "_start", F.coalesce("_known", F.lit(0)).alias("_known")))
        before = starts.select(*_BLOCK, F.struct("_start", "_known").alias("_used"))
        todo = reliable_checkpoint(now.join(before, _BLOCK).where(~F.struct("_start", "_known").eqNullSafe(F.col("_used")))
                                   .drop("_used"))
        starts = reliable_checkpoint(starts.join(now.select(*_BLOCK), _BLOCK, "left_anti").unionByName(now))
        if todo.isEmpty():
            return starts, taken
