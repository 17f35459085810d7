"""Exact search for the vectors with the highest inner products.

Vectors are grouped by length. In a group whose longest vector has length l, a
query of length q can only reach a score s at a cosine of s / (q * l) or more.
With the query's score so far as s, that local threshold decides how a group is
searched: not at all above 1; by length alone when it is low; and by single
coordinates when it is high, since a vector that points nearly the same way as
the query must be close to it in the query's largest coordinates. What is left
is verified by its full product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.storage import keep

BLOCK = 4096
QUERY_BLOCK = 512
GROUPS = 16
FOCUS = 4
HIGH_COSINE = 0.6
SCORES = "query_id long, vec_id long, score long"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the vectors of one block into one row."""
    t = pa.Table.from_batches(list(batches))
    column = lambda x: t.column(x).combine_chunks()
    yield pa.RecordBatch.from_pydict({
        "block": t.column("block")[:1].to_pylist(), "width": t.column("width")[:1].to_pylist(),
        "ids": [column("vec_id").to_numpy().astype("<i8").tobytes()], "least": [column("least").to_numpy().astype("<f8").tobytes()],
        "v": [column("v").flatten().to_numpy().astype("<i8").tobytes()]})


def _products(query: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Exact whole-number products; in floating point where no sum can reach 2**53."""
    if bound < 2**52:
        return (vectors.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    return vectors @ query


def search_block(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int) -> list[tuple[int, int, int]]:
    """The best ``k`` of a block's vectors for each query, among those that reach its score so far (``least``)."""
    lengths = np.sqrt((vectors.astype(np.float64)**2).sum(1))
    unit = vectors / np.maximum(lengths, 1e-300)[:, None]
    longest, out = float(lengths.max()), []
    for query, own, least_score in zip(queries, query_ids, least):
        size = float(np.sqrt((query.astype(np.float64)**2).sum()))
        found = ids != own
        cosine = least_score / max(size * longest, 1e-300)
        if least_score > 0:
            if cosine > 1 + 1e-9:
                continue
            found &= lengths * size >= least_score * (1 - 1e-9)
            if cosine >= HIGH_COSINE:
                turn = np.arccos(min(1.0, cosine)) + 1e-6
                for at in np.argsort(-np.abs(query))[:FOCUS]:
                    own_turn = np.arccos(np.clip(query[at] / size, -1, 1))
                    low, high = np.cos(min(np.pi, own_turn + turn)), np.cos(max(0.0, own_turn - turn))
                    found &= (unit[:, at] >= low - 1e-9) & (unit[:, at] <= high + 1e-9)
        at = np.flatnonzero(found)
        if not len(at):
            continue
        scores = _products(query, vectors if len(at) > len(ids) // 2 else vectors[at], size * longest)
        scores = scores[at] if len(scores) == len(ids) else scores
        if len(at) > k:  # ties with the k-th stay until ids decide
            keep_from = np.partition(scores, -k)[-k]
            at, scores = at[scores >= keep_from], scores[scores >= keep_from]
        best = np.lexsort((ids[at], -scores))[:k]
        out += [(int(own), int(ids[at[i]]), int(scores[i])) for i in best if scores[i] >= least_score]
    return out


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            table = lambda x: np.frombuffer(row[x], "<i8").reshape(-1, row["width"])
            found = search_block(table("q_v"), np.frombuffer(row["q_ids"], "<i8"), np.frombuffer(row["q_least"], "<f8"),
                                 table("v"), np.frombuffer(row["ids"], "<i8"), k)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], ["query_id", "vec_id", "score"])


def _blocks(vectors: DataFrame) -> DataFrame:
    return vectors.select("block", "width", "vec_id", "least", "v").groupBy("block", "width").applyInArrow(
        _pack, "block long, width long, ids binary, least binary, v binary")


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` highest inner products of each query.

    ``vectors`` has ``vec_id`` and ``v``, an array of whole numbers; the rows for
    which the SQL condition ``is_query`` holds are also queries, and meet every
    vector but their own. Equal scores rank by smaller ``vec_id``. Vectors of
    another number of components don't meet. Missing and empty vectors take no part.

    The longest sixteenth of the vectors is searched first; its k-th score
    is what the other groups must reach. Queries and vectors meet in blocks.
    """
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    vectors = keep(vectors.where("vec_id IS NOT NULL AND size(v) > 0").select(
        F.col("vec_id").cast("long").alias("vec_id"), "v", F.size("v").cast("long").alias("width"), length.alias("length"),
        F.lit(float("-inf")).alias("least")), "vectors")
    edges = sorted(set(vectors.approxQuantile("length", [i / GROUPS for i in range(1, GROUPS)], 0.005)))
    group = sum((F.when(F.col("length") >= e, 1).otherwise(0) for e in edges), F.lit(0))
    vectors = vectors.withColumn("group", group)
    sizes = {r.group: r.n for r in vectors.groupBy("group").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)
    # a group is cut into blocks of about BLOCK vectors; its first number is the sum of those before
    block, first = F.lit(0).cast("long"), 0
    for number, n in sorted(sizes.items()):
        cuts = -(-n // BLOCK)
        block = F.when(F.col("group") == number, first + F.pmod(F.xxhash64("vec_id"), F.lit(cuts))).otherwise(block)
        first += cuts
    blocks = keep(_blocks(vectors.withColumn("block", block)), "vector-blocks")
    longest = first - -(-sizes[max(sizes)] // BLOCK)
    queries = vectors.where(is_query)
    query_block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(max(1, queries.count() // QUERY_BLOCK)))

    def search(queries: DataFrame, low: int, high: int) -> DataFrame:
        asked = (_blocks(queries.withColumn("block", query_block))
                 .select("width", F.col("ids").alias("q_ids"), F.col("least").alias("q_least"), F.col("v").alias("q_v"),
                         F.explode(F.sequence(F.lit(low).cast("long"), F.lit(high - 1).cast("long"))).alias("block")))
        # repeated for every block, the queries outgrow any estimate of their size: too much to broadcast
        return asked.hint("merge").join(blocks.drop("least").hint("merge"), ["block", "width"]).select(
            "width", "q_ids", "q_least", "q_v", "ids", "v").mapInArrow(lambda it: _search(it, k), SCORES)

    start = keep(_best(search(queries, longest, first), k), "first-scores")
    if not longest:
        return start.select("query_id", "rank", "vec_id", "score")
    reached = start.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("reached"))
    queries = queries.join(reached, "vec_id", "left").withColumn("least", F.coalesce("reached", "least"))
    return _best(start.drop("rank").union(search(queries, 0, longest)), k).select("query_id", "rank", "vec_id", "score")
