"""Shuffled training shards: scatter rows into memory-sized buckets, then shuffle each bucket."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Text bytes of one bucket, which a single task shuffles in memory.
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash of the key is largest.

    Key and shard count alone decide; one more shard takes rows from all others and moves none
    between them.
    """
    scores = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(k)).alias("h"), F.lit(k).alias("k"))
              for k in range(shards)]
    return (F.greatest(*scores) if shards > 1 else scores[0])["k"]


def write_shuffled(docs: DataFrame, path: str, shards: int = 8, seed: int = 0,
                   id_col: str = "doc_id", text: str = "text",
                   bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` in random order into ``shard=N`` folders below ``path`` and return that table.

    First pass: a row's id decides its shard (``shard_of``); a seeded hash of the row scatters it
    over the shard's buckets, whose number follows from the size of the table.  Second pass: every
    bucket is shuffled in memory by Fisher and Yates' method and written.  ``path`` must not
    exist yet.  Only one attempt of a task is ever written, so a lost executor leaves no gaps.

    The table has the columns of ``docs`` plus ``shard``, ``slot`` (gapless from 0 in each shard),
    ``size`` (UTF-8 bytes of the text plus one) and ``grown_shard`` (where the row would be with
    one more shard); columns of ``docs`` with these names are replaced.  A null text has no bytes;
    a null id hashes like any other value.  Copies of a whole row stay separate rows.
    """
    made = {"shard", "slot", "size", "grown_shard"}
    kept = [c for c in docs.columns if c.lower() not in made]
    key, body = F.col(f"`{id_col}`"), F.col(f"`{text}`").cast("string")
    total = docs.agg(F.sum(F.coalesce(F.octet_length(body), F.lit(0)) + 1)).first()[0] or 0
    buckets = max(1, -(-int(total) // (shards * bucket_bytes)))

    place = [shard_of(key, shards, seed).alias("shard"),
             F.pmod(F.xxhash64(key, body, F.lit(seed + 1)), F.lit(buckets)).alias("bucket")]
    rows = docs.select(
        *place,
        F.struct(F.xxhash64(key, body).alias("__order"), *[F.col(f"`{c}`") for c in kept],
                 (F.coalesce(F.octet_length(body), F.lit(0)) + 1).cast("long").alias("size"),
                 shard_of(key, shards + 1, seed).alias("grown_shard")).alias("row"))
    counts = docs.groupBy(*place).count()
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket",
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    full = rows.groupBy("shard", "bucket").agg(F.sort_array(F.collect_list("row")).alias("held"))
    dealt = full.join(offsets, ["shard", "bucket"]).select(
        "shard", "offset", F.posexplode(F.shuffle("held", F.lit(seed + 2))).alias("at", "row"))
    table = dealt.select(*[F.col(f"row.`{c}`") for c in kept], "row.size", "row.grown_shard",
                         (F.col("offset") + F.col("at")).alias("slot"), "shard")
    table.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(table.schema).parquet(path)
