"""Mixing sources of a corpus to target weights, with DataFrame functions only.

Each source gets a budget of words. Whole passes over the source come first;
the rest of its budget is a weighted sample without replacement after
Efraimidis and Spirakis: every document draws an exponential number, divided by
its quality weight, and documents are taken in ascending order until the
budget is filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.storage import keep
from shelfwise.llm.words import WORD

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_PASSES = 2
KEY_RANGES = 4096


def quality_weight(text: Column | str) -> Column:
    """Between 0.1 and 1: less for a text with many signs that prose hardly uses."""
    text = F.col(text) if isinstance(text, str) else text
    signs = F.length(text) - F.length(F.translate(text, "#$%&*!|=<>{}[]\\^~_", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 4.0 * signs / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to a table of ``source`` and ``source_size``, one row for each source.

    Sources in code point order, a missing one last, take the ``weights`` in
    turn and share ``share`` times the total size. No target exceeds ``most``
    times its source's size; what is above is shared out again by weight. That
    settles where every source gets the same amount for each unit of weight or
    its limit, so it is solved by one pass in order of limit per weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                                                      (turn % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # what a unit of weight gets if exactly the sources before this one are at their limits
    level = ((share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(onward))
    limit = most * F.col("source_size")
    # levels rise up to the first source that stays within its limit and fall after it, tied or not
    levelled = weighed.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything))
    return levelled.select("source", "source_size", F.coalesce(F.least(F.col("level") * F.col("weight"), limit), limit)
                           .cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: int = MOST_PASSES, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id``, ``copy`` (a hash of the text), ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``. A source's taken words come within half a document of its target. Documents
    without words are taken as often as their source has whole passes. Draws
    depend on ``doc_id``, the text and ``seed`` alone, so reruns agree; rows
    that are equal in both share a draw and are taken in any order.

    The running sum over a source is cut into ranges of the drawn keys: their
    sums give the range in which the budget ends, and only that range is sorted.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = keep(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "source",
                             F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                             (-F.log(uniform) / quality_weight("text")).alias("key")), "draws")
    part = F.floor(KEY_RANGES * (1 - F.exp(-F.col("key")))).alias("part")
    parts = drawn.groupBy("source", part).agg(F.sum("size").alias("words"))
    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    budget = F.col("target") - F.col("passes") * F.col("source_size")
    targets = (targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(F.lit(1)))
               .withColumn("budget", budget))
    upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0))).alias("p")
             .join(targets.alias("t"), same("p", "t"))
             .select("p.source", "part", "before", "words", "source_size", "target", "passes", "budget"))
    # a range is taken whole, left whole, or holds the end of the budget; with less than half a word to spend, nothing is taken
    parts = keep(parts.withColumn("whole", F.when(F.col("budget") < 0.5, 0).when(F.col("before") + F.col("words") <= F.col("budget"), 1)
                                  .when(F.col("before") >= F.col("budget"), 0)), "ranges")
    placed = (drawn.withColumn("part", part).alias("d")
              .join(parts.alias("p"), same("d", "p") & (F.col("d.part") == F.col("p.part")))
              .select("doc_id", "copy", "d.source", "size", "key", "d.part", "before", "source_size", "target", "passes", "budget", "whole"))
    running = Window.partitionBy("source", "part").orderBy("key", "doc_id", "copy").rowsBetween(Window.unboundedPreceding, -1)
    edge = (placed.where("whole IS NULL")
            .withColumn("at", F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0)))
            # the document on the edge goes in if that brings the source nearer to its target
            .withColumn("whole", (F.col("at") + F.col("size") / 2 <= F.col("budget")).cast("int")).drop("at"))
    return (placed.where("whole IS NOT NULL").union(edge)
            .select("doc_id", "copy", "source", "size", "source_size", "target", (F.col("passes") + F.col("whole")).cast("int").alias("copies")))
