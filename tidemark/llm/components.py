"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import landed


def _stars(links: DataFrame) -> DataFrame:
    """Each node's neighbours next to the smallest id among the node and its neighbours."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("of"), F.least("a", "low").alias("low"))
    return links.join(smallest, F.col("a") == F.col("of"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) for every node in ``links`` (a, b: long).

    Every round first hangs each node's larger neighbours on its smallest one, then does the same for
    smaller neighbours; long chains shrink exponentially and the rounds end when nothing moves. Each
    round aggregates before it shuffles, joins may be split by key, and lands in the shared folder.
    """
    links = landed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = found
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _stars(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _stars(large)
        links = landed(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .unionByName(small.select("a", F.col("low").alias("b"))).filter("a <> b").distinct())
