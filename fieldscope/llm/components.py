"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldscope.session import stage_table


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction and
    repeats do not matter. Returns ``node`` and ``root`` for every node that is
    not itself the smallest of its component. Each pass hangs neighbours on
    smaller nodes, first the larger ones, then the smaller ones, so the table
    never grows and long chains shrink by a factor in every pass; it is stored
    in the shared folder between passes.
    """
    edges = stage_table(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        again = hung.join(least, "a")
        edges = stage_table(
            again.select("a", F.col("low").alias("b"))
            .union(again.where("b > low").select("b", "low")).distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
