"""Packing documents into training sequences of near-equal length.

Every full sequence that a document fills alone is cut off first. What remains
is packed by Karmarkar and Karp's differencing for many ways: each piece starts
as a partition of its own over all windows; the two partitions with the widest
spread are merged so that the fullest windows of one meet the emptiest of the
other, until one is left. If a window then holds more than a sequence may, it
is done again with one more window.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tokens import TEXT_BYTES, encoder
from shelfwise.llm.words import pieces

LENGTH = 2048
TOGETHER = 800
CUTS = 3


def _difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by largest differencing over a fixed number of windows."""
    n = len(sizes)
    spread = np.zeros((2 * n - 1, windows), np.int64)  # each partition's windows, fullest first
    spread[:n, 0] = sizes
    joined: list[tuple[int, int, np.ndarray]] = []
    heap = [(-int(s), i) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    for new in range(n, 2 * n - 1):
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = spread[a] + spread[b, ::-1]
        order = np.argsort(-total, kind="stable")
        spread[new] = total[order] - total[order[-1]]
        joined.append((a, b, order))
        heapq.heappush(heap, (-int(spread[new, 0]), new))
    place = np.zeros((2 * n - 1, windows), np.int32)
    place[-1] = np.arange(windows)
    for new in range(2 * n - 2, n - 1, -1):
        a, b, order = joined[new - n]
        place[a, order] = place[new]
        place[b] = place[a, ::-1]
    return place[:n, 0]


def equal_windows(sizes: np.ndarray, capacity: int = LENGTH) -> np.ndarray:
    """Window numbers from 0 for pieces of up to ``capacity``, so that no window holds more."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = _difference(sizes, windows)
        if np.bincount(found, sizes, windows).max() <= capacity:
            return found
        windows += 1


def _pack(batches: Iterator[pa.RecordBatch], definition: str, end: int, length: int) -> Iterator[pa.RecordBatch]:
    tool = encoder(definition)
    number = TaskContext.get().partitionId() << 40
    held: list[tuple] = []
    rows: list[tuple] = []

    def place() -> None:
        nonlocal number
        found = equal_windows(np.array([x[2] for x in held]), length)
        used = np.zeros(int(found.max()) + 1, np.int64)
        for piece, window in zip(held, found):
            rows.append((*piece, number + int(window), int(used[window])))
            used[window] += piece[2]
        number += len(used)
        held.clear()

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        for part in pieces(batch, most=TEXT_BYTES):
            texts = [x or "" for x in part.column("text").to_pylist()]
            for doc, ids in zip(part.column("doc_id").to_pylist(), tool.encode(texts)):
                ids = np.append(ids, np.uint32(end))
                whole = len(ids) // length * length
                for at in range(0, whole, length):
                    rows.append((doc, at, length, ids[at:at + length].tobytes(), len(ids), number, 0))
                    number += 1
                # thirds give the differencing more to balance with
                step = -(-(len(ids) - whole) // CUTS) if len(ids) - whole > length // 8 else length
                for at in range(whole, len(ids), step):
                    to = min(at + step, len(ids))
                    held.append((doc, at, to - at, ids[at:to].tobytes(), len(ids)))
                if len(held) >= TOGETHER:
                    place()
                if len(rows) >= 2 * TOGETHER:
                    yield batch_of(rows)
                    rows = []
    if held:
        place()
    if rows:
        yield batch_of(rows)


def pack_documents(docs: DataFrame, definition: str, end: int, length: int = LENGTH) -> DataFrame:
    """Every document's ids, in pieces that fill sequences of ``length``.

    ``definition`` is the text of a tokenizer file; ``end`` is put after each
    document. Returns a row for each piece: ``doc_id``, ``start`` (place in its
    document), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, ``sequence_id``, and ``offset`` (place in its sequence).

    A missing text counts as empty and so is its end id alone. Rows that repeat
    a document are packed each time, and a missing ``doc_id`` stays missing.
    Sequences are made where the documents are read, about 800 pieces
    at a time, so nothing is shuffled and memory doesn't depend on the input.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        lambda it: _pack(it, definition, end, length),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
