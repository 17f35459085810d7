"""Fingerprints that tell what two versions of a document differ in.

A text is cut into passages: lines, and long lines further where a word's hash
says so (every eight words or so), so that an edit moves no later cut. The
passages' digests go into an invertible Bloom lookup table, each into one cell of
three parts. A cell holds a count and the exclusive or of its digests and
of their check values. Subtracting one version's cells from another's leaves the
digests they don't share; a cell with one digest gives it away, and taking it
out of its other cells frees more. If some stay tangled, both versions are
laid out in eight times the cells.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.words import as_bytes, hash_words, mix, pieces

CELLS = 24
GROWTH = 8
PASSAGE_WORDS = 8
RANGES = 256


@dataclass
class Digests:
    """The passage digests of several texts, and where each text's digests begin."""

    values: np.ndarray
    first: np.ndarray

    def document(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def take(self, rows: np.ndarray) -> Digests:
        size = np.diff(self.first)[rows]
        first = np.r_[0, np.cumsum(size)]
        at = np.arange(first[-1]) - np.repeat(first[:-1] - self.first[rows], size)
        return Digests(self.values[at], first)


def passages(texts: list[bytes | None]) -> Digests:
    """Digests of each text's passages; one that occurs again counts as another."""
    words = hash_words(texts)
    n, doc = len(words.hashes), words.document()
    if not n:
        return Digests(np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    line = np.searchsorted(np.flatnonzero(np.frombuffer(words.data, np.uint8) == 10), words.start)
    last = words.hashes % np.uint64(PASSAGE_WORDS) == 0
    last[:-1] |= (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])
    last[-1] = True
    end = np.flatnonzero(last) + 1
    start = np.r_[0, end[:-1]]
    place = (np.arange(n) - np.repeat(start, end - start)).astype(np.uint64)
    value = mix(np.add.reduceat(mix(words.hashes + place * np.uint64(0x9E3779B97F4A7C15)), start))
    owner = doc[start]
    order = np.lexsort((value, owner))
    same = np.r_[False, (value[order][1:] == value[order][:-1]) & (owner[order][1:] == owner[order][:-1])]
    run = np.arange(len(order)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    value[order] = mix(value[order] + run.astype(np.uint64))
    return Digests(value, np.searchsorted(owner, np.arange(len(texts) + 1)))


def _cells_of(values: np.ndarray, doc: np.ndarray, cells: int) -> np.ndarray:
    third = cells // 3
    return np.stack([doc * cells + i * third + (mix(values + np.uint64(i + 1)) % np.uint64(third)).astype(np.int64) for i in range(3)])


class Table:
    """Invertible Bloom lookup tables of ``cells`` cells each, for several texts side by side."""

    def __init__(self, digests: Digests, cells: int) -> None:
        self.cells, self.rows = cells, len(digests.first) - 1
        self.count = np.zeros(self.rows * cells, np.int32)
        self.value = np.zeros(self.rows * cells, np.uint64)
        self.check = np.zeros(self.rows * cells, np.uint32)
        self._change(digests.values, digests.document(), np.ones(len(digests.values), np.int32))

    def _change(self, values: np.ndarray, doc: np.ndarray, count: np.ndarray) -> None:
        check = (mix(values) >> np.uint64(32)).astype(np.uint32)
        for at in _cells_of(values, doc, self.cells):
            np.add.at(self.count, at, count)
            np.bitwise_xor.at(self.value, at, values)
            np.bitwise_xor.at(self.check, at, check)

    def subtract(self, other: Table) -> None:
        self.count -= other.count
        self.value ^= other.value
        self.check ^= other.check

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Takes out all digests that can be told: their texts, the digests, +1 or -1 for the side, and which texts are done."""
        found = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int32))]
        at = np.flatnonzero(np.abs(self.count) == 1)
        while len(at):
            at = at[(np.abs(self.count[at]) == 1) & ((mix(self.value[at]) >> np.uint64(32)).astype(np.uint32) == self.check[at])]
            doc, value, side = at // self.cells, self.value[at], self.count[at]
            _, one = np.unique(mix(value) + doc.astype(np.uint64), return_index=True)
            doc, value, side = doc[one], value[one], side[one]
            found.append((doc, value, side))
            self._change(value, doc, -side)
            at = np.unique(_cells_of(value, doc, self.cells))
        left = (self.count != 0) | (self.value != 0) | (self.check != 0)
        return *(np.concatenate(x) for x in zip(*found)), ~left.reshape(self.rows, self.cells).any(1)

    def text(self) -> list[str]:
        """Each table as base64 text."""
        parts = [x.reshape(self.rows, self.cells).astype(t).view(np.uint8).reshape(self.rows, -1)
                 for x, t in ((self.count, "<i4"), (self.value, "<u8"), (self.check, "<u4"))]
        return [base64.b64encode(x.tobytes()).decode() for x in np.hstack(parts)]


def differences(a: Digests, b: Digests, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What each pair of texts doesn't share: pair, digest, and +1 if the first has it or -1 if the second."""
    rows, found = np.arange(len(a.first) - 1), []
    while len(rows):
        table = Table(a.take(rows), cells)
        table.subtract(Table(b.take(rows), cells))
        doc, value, side, done = table.peel()
        good = done[doc]
        found.append((rows[doc[good]], value[good], side[good]))
        rows, cells = rows[~done], cells * GROWTH
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int32))


def likeness(a: Digests, b: Digests) -> np.ndarray:
    """Shared passages by all passages of each pair of texts; 1 for two without words."""
    n = len(a.first) - 1
    apart = np.bincount(differences(a, b)[0], minlength=n)
    both = np.diff(a.first) + np.diff(b.first)
    return np.where(both > 0, (both - apart) / np.maximum(both + apart, 1), 1.0)


def _compare(columns: tuple[pa.Array, ...]) -> pa.Array:
    prints, near = [], []
    names = [str(i) for i in range(len(columns))]
    rows = pa.RecordBatch.from_arrays(list(columns), names)
    for part in pieces(rows, "0"):
        found = [passages(as_bytes(part.column(x))) for x in names]
        prints += zip(*(Table(x, CELLS).text() for x in found))
        near += zip(*(likeness(found[0], x).tolist() for x in found[1:])) if len(found) > 1 else [()] * part.num_rows
    return pa.StructArray.from_arrays([pa.array(prints, pa.list_(pa.string())), pa.array(near, pa.list_(pa.float64()))],
                                      ["fingerprints", "likeness"])


def compare_versions(text: Column | str, *others: Column | str) -> Column:
    """Struct of ``fingerprints`` (of every text) and ``likeness`` (of the first text to each other one, 0 to 1).

    Equal texts have equal fingerprints and a likeness of 1. White space inside
    a line doesn't count. A missing text counts as empty, and two empty texts are alike.
    """
    return F.arrow_udf(lambda *x: _compare(x), "fingerprints array<string>, likeness array<double>")(text, *others)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``: the text of the row with the next smaller ``doc_id``.

    The row with the smallest one gets the text of the largest. Rows that repeat a
    ``doc_id`` follow each other by their texts' hashes; rows without one come last.

    Rows are dealt out by ranges of ``doc_id``, and the first row of each range
    also goes to the range before it, so no task needs the whole order.
    """
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    edges = np.unique(ids.approxQuantile("doc_id", [i / RANGES for i in range(1, RANGES)], 0.2 / RANGES))
    part = F.arrow_udf(lambda x: pa.array(np.searchsorted(edges, x.to_numpy(zero_copy_only=False), "right"), pa.int64()), "long")("doc_id")
    ids = ids.withColumn("part", part)
    heads = sorted(ids.groupBy("part").agg(F.max("doc_id").alias("doc_id")).collect())
    # the range with larger numbers that comes before each range's first row; before the very first comes the last
    goes_to = [F.struct(F.lit(h.doc_id).alias("head"), F.lit(before.part).cast("long").alias("part"))
               for h, before in zip(heads, heads[1:] + heads[:1])]
    if not heads:
        return ids.select("doc_id", "text", F.col("text").alias("next_text"))
    also = F.transform(F.filter(F.array(*goes_to), lambda x: x["head"] == F.col("doc_id")), lambda x: F.struct(x["part"].alias("part"), F.lit(1).alias("edge")))
    dealt = (ids.withColumn("to", F.explode(F.concat(F.array(F.struct(F.col("part"), F.lit(0).alias("edge"))), also)))
             .select("doc_id", "text", "to.*"))
    order = Window.partitionBy("part").orderBy("edge", F.desc("doc_id"), F.xxhash64("text"))
    return (dealt.withColumn("next_text", F.lead("text").over(order)).where("edge = 0")
            .select(F.when(F.col("doc_id") > -2**63, F.col("doc_id")).alias("doc_id"), "text", "next_text"))
