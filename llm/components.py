"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbor.session import run_dir


def _stars(links: DataFrame) -> DataFrame:
    """Link every node to the lowest node among its neighbours, first upwards then
    downwards; each step only takes minima, so no neighbourhood is gathered."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    large = (both.join(least, "node").where("other > node")
             .select(F.col("other").alias("node"), F.col("least").alias("other")))
    least = large.groupBy("node").agg(F.min("other").alias("least"))
    small = large.join(least, "node").where("other <> least").select("other", "least")
    return small.union(least).toDF("high", "low").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the lowest node reachable) of every node that is
    not itself the lowest of its component, from links in the first two columns.

    The links of each round are stored, which cuts the lineage.
    """
    spark, folder = links.sparkSession, run_dir(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low")
    before, turn = None, 0
    while True:
        links.distinct().write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % 1_000_003)).first()
        if now == before or not now[0]:
            return links.toDF("node", "component")
        before, turn = now, turn + 1
        links = _stars(links)
