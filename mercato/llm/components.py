"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for every node with a smaller one in its component, which is named by its smallest node.

    ``edges`` has two columns of one orderable type; direction, repeated edges
    and loops don't matter.  Each round points every node to the smallest known
    node around it, first from its larger, then from its smaller neighbours;
    the number of rounds grows with the logarithm of the longest path.  Rounds
    are cut by ``checkpoint()``, and only a count and a checksum reach the driver.
    """
    a, b = edges.columns
    stars = edges.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id <> to").distinct().checkpoint()
    before = None
    while True:
        size = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()
        if size == before:
            return stars.withColumnRenamed("to", "component")
        before = size
        both = stars.union(stars.select("to", "id"))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.first("id")).alias("least"))
        larger = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        joined = larger.join(least, "id")
        stars = (
            joined.select(F.when(F.col("to") == F.col("least"), F.col("id")).otherwise(F.col("to")).alias("id"), F.col("least").alias("to"))
            .distinct()
            .checkpoint()
        )
