"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import keep


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``low``, the smallest node that its links lead to, for every node of ``links`` but the smallest ones.

    ``links`` has two columns of numbers, ``a`` and ``b``. Each round hangs every
    node's neighbours on the smallest of them, first the larger neighbours,
    then the smaller ones, until all hang on the smallest node of their
    component. The number of rounds grows with the logarithm of the longest
    chain. No neighbour list is ever gathered.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        parents = edges.groupBy("a").agg(F.count("*").alias("n"))
        open_ends = parents.where("n > 1").select("a").union(edges.select(F.col("b").alias("a")).join(parents, "a", "left_semi"))
        if open_ends.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("low"))
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hung.groupBy("a").agg(F.min("b").alias("low"))
        down = hung.join(low, "a")
        edges = keep(down.select("b", "low").union(down.select("a", "low")).toDF("a", "b").where("a <> b").distinct(), "links")
