"""Connected components of a table of links."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as ``id, component``.

    ``links`` has two columns of ids; direction, repeats and links of an id with itself do not
    matter.  Every round ties the larger neighbours of an id to its smallest neighbour, and then
    the smaller ones, until each component is a star around its smallest id; the number of rounds
    grows with the logarithm of the components' size.  Ids without links are absent.
    """
    path = f"{job_dir(links.sparkSession, 'components')}/{uuid.uuid4().hex}"

    def stored(df: DataFrame, rounds: int) -> DataFrame:
        """Each round is written to the shared folder, so that a lost executor costs one round."""
        df.write.parquet(f"{path}/{rounds}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{rounds}")

    a, b = links.columns
    rounds = 0
    edges = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), rounds)
    while True:
        rounds += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest.select("u", F.col("m").alias("v"))).distinct())
        edges = stored(small, rounds)
        # stars only: no id is tied to two centres, or both a centre and tied to another one
        places = edges.select("u").union(edges.select("v").distinct())
        if places.groupBy("u").count().where("count > 1").isEmpty():
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
