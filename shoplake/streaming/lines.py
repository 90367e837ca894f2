"""Streaming intake of sale lines and the reward state they drive.

One streaming query reads the line requests; each micro-batch is processed with batch
DataFrame operators inside ``foreachBatch`` (all JVM-side, no per-key Python):

1. **Validation.**  Requests are flagged against the static sale headers and catalogue, and
   against the pairs already taken: the stored lines plus the pairs accepted by earlier
   micro-batches.  Within the batch the first valid request of a pair (by ``request_id``) wins.
   Accepted lines are appended to ``sale_items_appended``, the rest go to ``quarantine``.
2. **Reward state.**  Accepted lines are joined to their sale's seller and customer.  Each
   (kind, party) continues from its state after the previous batches (or, the first time, from
   the stored lines) in ``request_id`` order: the total after each line, the notices above the
   threshold and the first crossing.  New bonus grants go to ``special_employees_appended``.
3. **Product totals.**  The new lifetime units and revenue of every product that the batch's
   accepted lines name.
4. **Members.**  The new cashback balance of every customer that the batch's accepted lines
   name; :func:`members` upserts the latest ones into ``special_customers``.

Every output of batch ``n`` is written under ``batch=n`` and every input from
earlier batches is read with ``batch < n``, so a replayed batch recomputes and overwrites
exactly its own folders: outputs are exactly-once across stops and restarts.  State is kept
as per-batch change rows (one per touched party, pair or product).  Of the stored lines a batch
reads only the keys, to recognise repeated pairs; every ``compact_every`` batches the party state is
compacted into one snapshot, so a batch reads one snapshot and a bounded number of change
folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplake.operators import rewards as W
from shoplake.operators.mutations import classify_line_requests
from shoplake.operators.reports import product_line_totals
from shoplake.schema import SCHEMAS

def read_request_stream(spark: SparkSession, path: str, table: str = "line_requests",
                        files_per_batch: int | None = None) -> DataFrame:
    """A folder of Parquet request files, or one ``*.parquet`` file, as a stream under the
    declared schema.  New files dropped into the folder are picked up in arrival order."""
    r = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", str(files_per_batch))
    p = path.rstrip("/")
    if p.endswith(".parquet"):
        # a file source watches folders; a single file is matched by a pattern in its folder
        return r.option("basePath", p.rsplit("/", 1)[0]).parquet(p + "*")
    return r.parquet(p)


def _read_if_there(spark: SparkSession, path: str, form: str = "parquet") -> DataFrame | None:
    """A Parquet folder (or other ``form``), or None when nothing was written there yet.  Every other error is raised,
    so that unreadable state fails the batch instead of counting as no state."""
    try:
        return spark.read.format(form).load(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_batches(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """Rows written under ``path/batch=<n>``, optionally only batches below ``before``."""
    df = _read_if_there(spark, path)
    if df is None:
        return None
    return df if before is None else df.where(F.col("batch") < before)


def _latest_state(prev: DataFrame | None, base: DataFrame) -> DataFrame:
    """State per (kind, party) after the earlier batches, falling back to the stored lines."""
    if prev is None:
        return base
    last = (prev.groupBy("kind", "party_id")
            .agg(F.max(F.struct("batch", "total", "crossed")).alias("_l"))
            .select("kind", "party_id", F.col("_l.total").alias("total"),
                    F.col("_l.crossed").alias("crossed")))
    return base.join(last, ["kind", "party_id"], "left_anti").unionByName(last)


def product_totals(spark: SparkSession, run: str, before: int | None = None) -> DataFrame:
    """``product_id, units, revenue`` per product with lines after the published micro-batches
    (those below ``before``)."""
    stored = spark.read.parquet(f"{run}/base_product_totals")
    updates = read_batches(spark, f"{run}/product_totals", before=before)
    if updates is None:
        return stored
    last = (updates.groupBy("product_id").agg(F.max(F.struct("batch", "units", "revenue")).alias("_l"))
            .select("product_id", "_l.units", "_l.revenue"))
    return stored.join(last, "product_id", "left_anti").unionByName(last)


def members(spark: SparkSession, run: str, special_customers: DataFrame, customers: DataFrame) -> DataFrame:
    """``special_customers`` after the published micro-batches.

    Ids of new members follow the order of ``customer_id``, so they do not depend on how the
    requests were split; they are final once the stream has taken all requests."""
    changes = read_batches(spark, f"{run}/member_balances")
    if changes is None:
        return special_customers
    last = (changes.groupBy("customer_id").agg(F.max(F.struct("batch", "cashback")).alias("_l"))
            .select("customer_id", "_l.cashback"))
    return W.upsert_balances(special_customers, customers, last)


class LineBatchProcessor:
    """The ``foreachBatch`` function of the line stream (see module docs)."""

    def __init__(self, spark: SparkSession, run: str, sale_items: DataFrame,
                 sale_headers: DataFrame, products: DataFrame, customers: DataFrame,
                 employees: DataFrame, special_employees: DataFrame, compact_every: int = 16):
        self.spark, self.run = spark, run.rstrip("/")
        self.compact_every = compact_every
        self.sale_items, self.sale_headers, self.products = sale_items, sale_headers, products
        self.customers, self.employees, self.special_employees = customers, employees, special_employees

    def prepare(self) -> None:
        """Write the party and product totals of the stored lines unless committed copies exist.
        They are deterministic, so a start after an interrupted write simply writes them again."""
        base = {"base_state": lambda: W.stored_party_state(self.sale_headers, self.sale_items),
                "base_product_totals": lambda: product_line_totals(self.sale_items).drop("n_lines")}
        for name, totals in base.items():
            if _read_if_there(self.spark, f"{self.run}/{name}/_SUCCESS", "text") is None:
                totals().write.mode("overwrite").parquet(f"{self.run}/{name}")

    def state_through(self, last: int) -> DataFrame | None:
        """Latest state of every party touched in batches ``<= last``: the newest compacted
        snapshot at or before ``last`` plus the change rows written after it."""
        spark, run = self.spark, self.run
        snaps = read_batches(spark, f"{run}/party_snapshot", before=last + 1)
        changes = read_batches(spark, f"{run}/party_state", before=last + 1)
        if changes is None:
            return None
        top = snaps.agg(F.max("batch")).first()[0] if snaps is not None else None
        if top is None:
            return changes
        return snaps.where(F.col("batch") == top).unionByName(
            changes.where(F.col("batch") > top))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, run, n = self.spark, self.run, batch_id
        # 1. validation against stored lines and pairs taken by earlier batches
        taken = read_batches(spark, f"{run}/decisions", before=n)
        stored = self.sale_items.select("sale_id", "product_id")
        if taken is not None:
            stored = stored.unionByName(taken.where("accepted").select("sale_id", "product_id"))
        decisions = classify_line_requests(stored, batch, self.sale_headers, self.products) \
            .select("request_id", "sale_id", "product_id", "quantity", "unit_price", "accepted",
                    "reason")
        decisions.write.mode("overwrite").parquet(f"{run}/decisions/batch={n}")
        written = spark.read.parquet(f"{run}/decisions/batch={n}")
        acc = written.where("accepted")
        # the lines appended to sale_items, and the quarantined requests with their reason
        acc.select("sale_id", "product_id", "quantity", "unit_price") \
            .write.mode("overwrite").parquet(f"{run}/sale_items_appended/batch={n}")
        written.where(~F.col("accepted")).drop("accepted") \
            .write.mode("overwrite").parquet(f"{run}/quarantine/batch={n}")

        # 2. reward state: running totals per (kind, party) continuing from earlier batches
        base = spark.read.parquet(f"{run}/base_state")
        start = _latest_state(self.state_through(n - 1), base)
        W.continue_rewards(acc, self.sale_headers, start) \
            .write.mode("overwrite").parquet(f"{run}/events/batch={n}")
        events = spark.read.parquet(f"{run}/events/batch={n}")
        state = (events.groupBy("kind", "party_id")
                 .agg(F.max(F.struct("request_id", "total")).alias("_l"),
                      F.max("notice").alias("_any"))
                 .join(start.select("kind", "party_id", F.col("crossed").alias("_c0")),
                       ["kind", "party_id"], "left")
                 .select("kind", "party_id", F.col("_l.total").alias("total"),
                         (F.coalesce("_c0", F.lit(False)) | F.col("_any")).alias("crossed")))
        state.write.mode("overwrite").parquet(f"{run}/party_state/batch={n}")
        if self.compact_every and n % self.compact_every == self.compact_every - 1:
            # compaction: one row per party touched so far, so later batches read this
            # snapshot and at most ``compact_every`` change folders
            snap = _latest_state(self.state_through(n), base.where(F.lit(False)))
            snap.write.mode("overwrite").parquet(f"{run}/party_snapshot/batch={n}")

        W.grants_of(events, self.employees, self.special_employees) \
            .write.mode("overwrite").parquet(f"{run}/special_employees_appended/batch={n}")

        # 3. new totals of the products sold; NULL only when every term so far is NULL
        sold = product_line_totals(acc).drop("n_lines")
        before = product_totals(spark, run, before=n).join(sold.select("product_id"), "product_id", "left_semi")
        (before.unionByName(sold).groupBy("product_id")
         .agg(F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
         .write.mode("overwrite").parquet(f"{run}/product_totals/batch={n}"))

        # 4. new balances of the batch's customers; NULL when their spend earns none (any more)
        spend = (spark.read.parquet(f"{run}/party_state/batch={n}").where("kind = 'cashback'")
                 .select(F.col("party_id").alias("customer_id"), "total"))
        W.earned_cashback(self.customers, spend) \
            .write.mode("overwrite").parquet(f"{run}/member_balances/batch={n}")


def start_line_stream(requests: DataFrame, processor: LineBatchProcessor, checkpoint: str,
                      available_now: bool = True):
    processor.prepare()
    q = requests.writeStream.foreachBatch(processor).option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="10 seconds")
    return q.start()
