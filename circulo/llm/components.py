"""Connected components of a table of links, computed by Spark in rounds.

Each round lets every node point its larger neighbours, and then its smaller
ones, to the smallest node it knows (the alternating star method). A path of
length ``n`` settles in about ``log n`` rounds. Nothing is collected but one
count and one checksum per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulo.sources.storage import Scratch


def _round(edges: DataFrame) -> DataFrame:
    """``edges`` are (node, root) with ``root < node``; the result has the same form."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.min("root").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    larger = both.filter("root > node").join(smallest, "node")
    larger = larger.select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
    lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
    own = lowest.select("node", F.col("low").alias("root"))
    smaller = larger.join(lowest, "node").filter("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
    return own.unionByName(smaller).distinct()


def components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, root) for every linked node other than its component's smallest.

    ``links`` has two columns of ids; self-links and repeats are ignored.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).filter("node > root").distinct()
    edges = scratch.write(edges, f"{name}-0")
    seen, turn = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges
        seen, turn = state, turn + 1
        edges = scratch.write(_round(edges), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
