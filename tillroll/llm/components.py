"""Connected components of a link table, found with joins and grouped minima.

Each pass points every node closer to the smallest node it can reach (the
alternating star method), so the number of passes grows with the logarithm of
the longest chain. Links are never gathered: a node with very many links costs
one partial minimum per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import fresh_folder, remove_folder


class _Links:
    """Stores the links of each pass, and removes those that no later pass reads."""

    def __init__(self) -> None:
        self.stored: list[str] = []

    def store(self, links: DataFrame) -> DataFrame:
        spark = links.sparkSession
        self.stored.append(fresh_folder(spark, "links"))
        links.where("hi > lo").distinct().write.parquet(self.stored[-1])
        if len(self.stored) > 1:
            remove_folder(spark, self.stored.pop(0))
        return spark.read.parquet(self.stored[-1])


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every linked node but the smallest of each component.

    ``component`` is the smallest node reachable. A node that isn't in the
    result is its own component. Links with a NULL end and links from a node to
    itself count for nothing.
    """
    kept = _Links()
    stars = kept.store(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(f"{a} is not null and {b} is not null"))
    before, now = None, _signature(stars)
    while now != before:
        ends = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
            stars.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
        )
        nearest = ends.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        # larger neighbours of a node move to the smallest node beside it
        stars = kept.store(ends.where("other > node").join(nearest, "node").select(F.col("other").alias("hi"), F.col("least").alias("lo")))
        # smaller neighbours of a node move to the smallest of them, and so does the node
        nearest = stars.groupBy("hi").agg(F.min("lo").alias("least"))
        moved = stars.join(nearest, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
        stars = kept.store(moved.unionByName(nearest.select("hi", F.col("least").alias("lo"))))
        before, now = now, _signature(stars)
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
