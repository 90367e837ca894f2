"""Streaming guarded stock decrements.

Each micro-batch applies its requests with the batch rule (:func:`decrement_stock`) to the
products it touches, starting from their state after the earlier micro-batches (or from the
catalogue the first time).  The rule depends on the order of ``request_id``, so every request is
also kept in a log: when a product gets a request older than one already applied, that product is
worked out anew from the catalogue and the log.  The result is therefore the same in whatever
order and in however many micro-batches the requests arrive.

The requests of batch ``n`` are written under ``requests/batch=n`` and the state after it (stock,
running counts and newest request of every touched product) under ``state/batch=n``; a batch reads
only earlier batches, so a replayed batch recomputes and overwrites exactly its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.mutations import decrement_stock
from shoplake.streaming.lines import read_batches


def _latest(state: DataFrame | None) -> DataFrame | None:
    if state is None:
        return None
    return (state.groupBy("product_id")
            .agg(F.max(F.struct("batch", "stock", "n_applied", "n_skipped", "newest")).alias("_l"))
            .select("product_id", F.col("_l.stock").alias("stock"),
                    F.col("_l.n_applied").alias("n_applied"),
                    F.col("_l.n_skipped").alias("n_skipped"), F.col("_l.newest").alias("newest")))


class StockBatchProcessor:
    """The ``foreachBatch`` function of the stock stream."""

    def __init__(self, spark: SparkSession, out: str, products: DataFrame):
        self.spark, self.out, self.products = spark, out.rstrip("/"), products

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, out = self.spark, self.out
        batch.where(F.col("product_id").isNotNull()).select("request_id", "product_id", "quantity") \
            .write.mode("overwrite").parquet(f"{out}/requests/batch={batch_id}")
        requests = spark.read.parquet(f"{out}/requests/batch={batch_id}")
        touched = requests.groupBy("product_id").agg(F.min("request_id").alias("oldest"),
                                                     F.max("request_id").alias("newest_here"))
        start = self.products.join(touched, "product_id").select(
            "product_id", "stock", F.lit(0).cast("bigint").alias("n_applied"),
            F.lit(0).cast("bigint").alias("n_skipped"), F.col("newest_here").alias("newest"))
        prev = _latest(read_batches(spark, f"{out}/state", before=batch_id))
        if prev is not None:
            prev = prev.join(touched, "product_id")
            late = prev.where(F.col("oldest") < F.col("newest")).select("product_id")
            go_on = prev.where(F.col("oldest") > F.col("newest")).select(
                "product_id", "stock", "n_applied", "n_skipped", F.col("newest_here").alias("newest"))
            if not late.isEmpty():
                log = read_batches(spark, f"{out}/requests", before=batch_id)
                requests = requests.unionByName(log.join(late, "product_id", "left_semi").select(*requests.columns))
                start = start.join(prev.select("product_id", F.col("newest").alias("_before")), "product_id", "left") \
                    .withColumn("newest", F.greatest("newest", "_before")).drop("_before")
            start = start.join(go_on.select("product_id"), "product_id", "left_anti").unionByName(go_on)
        applied = decrement_stock(start.select("product_id", "stock"), requests)
        new = (applied.join(start.select("product_id", F.col("n_applied").alias("_a0"),
                                         F.col("n_skipped").alias("_k0"), "newest"), "product_id")
               .select("product_id", F.col("stock").cast("int").alias("stock"),
                       (F.col("_a0") + F.col("n_applied")).alias("n_applied"),
                       (F.col("_k0") + F.col("n_skipped")).alias("n_skipped"), "newest"))
        new.write.mode("overwrite").parquet(f"{out}/state/batch={batch_id}")


def start_stock_decrement(requests: DataFrame, products: DataFrame, out: str, checkpoint: str,
                          available_now=True):
    proc = StockBatchProcessor(requests.sparkSession, out, products)
    q = requests.writeStream.foreachBatch(proc).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()


def current_stock(spark: SparkSession, products: DataFrame, out: str) -> DataFrame:
    """``product_id, stock, n_applied, n_skipped`` for every product after the published
    micro-batches."""
    latest = _latest(read_batches(spark, f"{out.rstrip('/')}/state"))
    if latest is None:
        latest = spark.createDataFrame([], "product_id long, stock int, n_applied long, "
                                          "n_skipped long")
    latest = latest.select("product_id", F.col("stock").alias("_s"), "n_applied", "n_skipped")
    return (products.select("product_id", "stock").join(latest, "product_id", "left")
            .select("product_id",
                    F.when(F.col("n_applied").isNotNull(), F.col("_s"))
                    .otherwise(F.col("stock")).cast("int").alias("stock"),
                    F.coalesce("n_applied", F.lit(0)).cast("bigint").alias("n_applied"),
                    F.coalesce("n_skipped", F.lit(0)).cast("bigint").alias("n_skipped")))
