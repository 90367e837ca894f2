"""Sale lines recorded batch after batch, with all totals kept up to date.

The first use adds up the stored lines once.  From then on a batch of line requests costs what its own
lines, products and parties cost: stored and recorded lines are only searched for the pairs that the
batch names, rewards continue from the kept totals, and the new amounts are added to those totals.
All tables of a batch are published at once together with the batch's number, so a batch that was
interrupted is simply recorded again, and one that comes a second time changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import mutations as M
from shoplake.operators import reports as R
from shoplake.operators import rewards as W
from shoplake.operators.lookup import key_ranges, rows_named_by
from shoplake.sources import ShopTables, last_commit, publish, write_table
from shoplake.sources.parts import FAN_IN, add_part, read_parts
from shoplake.sources.tables import table_path

_LINE = "request_id long, sale_id long, product_id long, quantity int, unit_price decimal(10,2)"
#: The tables that grow with every batch.
GROWING = {
    "accepted_lines": _LINE,
    "rejected_lines": f"{_LINE}, reason string",
    "reward_notices": "request_id long, kind string, party_id long, amount decimal(18,2), message string",
    "bonus_grants": "name string, role string, employee_id long, bonus decimal(18,2)",
    "party_totals": "kind string, party_id long, total decimal(38,2), crossed boolean",
    "sales_totals": "product_id long, seller_id long, year int, month int, in_sale boolean, units long, "
                    "revenue decimal(38,2), n_lines long",
}


def _add_party_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("kind", "party_id").agg(
        F.sum("total").cast("decimal(38,2)").alias("total"), F.max("crossed").alias("crossed"))


def _by_sale(parts: DataFrame) -> DataFrame:
    """Lines in ranges of sales, so that a search for a few sales skips most of the files."""
    return parts.repartitionByRange("sale_id").sortWithinPartitions("sale_id", "product_id")


def _write_sales_totals(sale_headers: DataFrame, lines: DataFrame, path: str) -> str:
    """Write the totals of ``lines``, which are moved once only: to where their sales are looked up."""
    conf = lines.sparkSession.conf
    before = conf.get(R.ALL_JOIN_KEYS)
    conf.set(R.ALL_JOIN_KEYS, "false")
    try:
        return write_table(R.sales_totals(sale_headers, lines), path, "error")
    finally:
        conf.set(R.ALL_JOIN_KEYS, before)


_TOGETHER = {"accepted_lines": _by_sale, "party_totals": _add_party_totals, "sales_totals": R.add_sales_totals}


class SalesLedger:
    """The recorded lines of the shop in ``base`` and what follows from them, kept below ``root``.

    One job at a time may record; others may read meanwhile and see the last complete batch.
    """

    def __init__(self, spark: SparkSession, base: str, root: str, fan_in: int = FAN_IN):
        self.spark, self.root, self.fan_in = spark, root.rstrip("/"), fan_in
        self.base, self.shop = base, ShopTables(spark, base)

    def read(self, name: str) -> DataFrame:
        """``special_customers`` or one of :data:`GROWING` after the last batch."""
        return self._read(self._state()[1], name)

    def parts(self, name: str) -> DataFrame:
        """A table of totals as it was written, for those who add it up by fewer keys: one with later amounts has several rows."""
        return read_parts(self.spark, self._state()[1], name, GROWING[name])

    def sale_items(self) -> DataFrame:
        """The stored lines and all that were recorded since."""
        stored = self.shop.sale_items
        return stored.unionByName(self.read("accepted_lines").select(*stored.columns))

    def _read(self, paths: dict[str, str], name: str) -> DataFrame:
        if name == "special_customers":
            return self.spark.read.schema(self.shop.special_customers.schema).parquet(paths[name])
        rows = read_parts(self.spark, paths, name, GROWING[name])
        return _TOGETHER[name](rows) if name.endswith("_totals") else rows

    def _state(self) -> tuple[int | None, dict[str, str]]:
        """Number of the last batch, None before the first, and all tables; begins with the stored lines."""
        batch, paths = last_commit(self.spark, self.root)
        if not paths:
            t, out = self.shop, f"{self.root}/versions/{uuid.uuid4().hex}"
            paths = {
                "party_totals/stored": write_table(W.stored_party_state(t.sale_headers, t.sale_items), f"{out}/party_totals"),
                "sales_totals/stored": _write_sales_totals(t.sale_headers, t.sale_items, f"{out}/sales_totals"),
                "special_customers": table_path(self.base, "special_customers")}
            publish(self.spark, self.root, paths)
        return batch, paths

    def record(self, requests: DataFrame, batch: int) -> None:
        """Decide the line requests of one batch and bring all tables up to date.

        Batches are numbered upwards; one that is not above the last recorded number is skipped.  Requests are
        decided as by :func:`shoplake.operators.mutations.classify_line_requests`, and rewards follow the
        order of ``request_id`` within a batch.  Can be given to ``foreachBatch`` as it is.
        """
        spark, t = self.spark, self.shop
        last, paths = self._state()
        if last is not None and batch <= last:
            return
        out = f"{self.root}/versions/{uuid.uuid4().hex}"

        def put(df: DataFrame, name: str) -> DataFrame:
            return spark.read.schema(df.schema).parquet(write_table(df, f"{out}/{name}", "error"))

        pair = ["sale_id", "product_id"]
        seen = t.sale_items.select(*pair).unionByName(self._read(paths, "accepted_lines").select(*pair))
        decided = put(M.classify_line_requests(seen, requests, t.sale_headers, t.products), "decisions")
        accepted = put(decided.where("accepted").select("request_id", *pair, "quantity", "unit_price").sort(*pair),
                       "accepted_lines")
        put(decided.where("NOT accepted").select("request_id", *pair, "quantity", "unit_price", "reason"), "rejected_lines")

        heads = put(rows_named_by(t.sale_headers, accepted, ["sale_id"], key_ranges(accepted, "sale_id")), "sales")
        party = ["kind", "party_id"]
        parties = heads.select(F.explode(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(column).alias("party_id")) for kind, column, _, _ in W.KINDS
        ])).alias("p")).select("p.*").where("party_id IS NOT NULL").distinct()
        kept = read_parts(spark, paths, "party_totals", GROWING["party_totals"])
        before = put(_add_party_totals(rows_named_by(kept, parties, party, key_ranges(parties, *party))), "totals_before")
        events = put(W.continue_rewards(accepted, heads, before), "reward_events")
        put(W.notices_of(events), "reward_notices")
        put(W.grants_of(events, t.employees, t.special_employees), "bonus_grants")

        after = events.groupBy(*party).agg(F.max_by("total", "request_id").alias("now"), F.max("notice").alias("crossed"))
        added = F.col("now") - F.coalesce("total", F.lit(0))
        put(after.join(before.drop("crossed"), party, "left")
            .select(*party, added.cast("decimal(38,2)").alias("total"), "crossed"), "party_totals")
        _write_sales_totals(heads, accepted, f"{out}/sales_totals")

        spend = after.where("kind = 'cashback'").select(F.col("party_id").alias("customer_id"), F.col("now").alias("total"))
        customers = rows_named_by(t.customers, spend, ["customer_id"], key_ranges(spend, "customer_id"))
        put(W.upsert_members(self._read(paths, "special_customers"), customers, spend), "special_customers")

        for name, schema in GROWING.items():
            paths = add_part(spark, paths, name, schema, f"{out}/{name}", out,
                             _TOGETHER.get(name, lambda parts: parts), self.fan_in)
        publish(spark, self.root, paths | {"special_customers": f"{out}/special_customers"}, batch)
