"""Removal of long passages that an earlier document already has.

Two passes over the texts. The first counts windows in a count-min sketch;
the second looks only at windows that the sketch calls repeated and groups
those exactly by a 128-bit hash. A sketch only ever overestimates, so no
repeated window is lost.

A window is not counted itself but through its rarest-looking part: the run of
``GRAM`` words inside it with the smallest hash. Equal windows have the same
such run, so its count is never below the window's, and as neighbouring
windows mostly share it, the sketch gets about one entry for every 20 words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import keep
from shelfwise.llm.words import as_bytes, hash_words, mix, pieces, rolling, spans_within

WINDOW = 50
GRAM = 8
ROWS = 2
BYTES_PER_CELL = 8
CELL_BITS = range(16, 30)
SLICES = 64
WHOLE = -1


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For every window, the smallest hash of a run of words inside it."""
    gram = min(GRAM, window)
    return _smallest(rolling(hashes, gram), window - gram + 1)


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The sketch's cell of each anchor in each row, rows one after the other."""
    shift = np.uint64(64 - bits)
    return np.stack([(mix(anchors + np.uint64(row + 1)) >> shift) + np.uint64(row << bits) for row in range(ROWS)])


def _window_anchors(part: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, document number and first word of every window of the texts."""
    words = hash_words(as_bytes(part.column("text")))
    if len(words.hashes) < window:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 2
    anchors = _anchors(words.hashes, window)
    at = np.flatnonzero(spans_within(words.first, window, len(anchors)))
    doc = words.document()[at]
    return anchors[at], doc, at - words.first[doc]


def _count_cells(batches: Iterator[pa.RecordBatch], window: int, bits: int) -> Iterator[pa.RecordBatch]:
    """One partition's sketch: the cells it touched, with counts up to 2, by slice of the sketch."""
    found = [np.empty(0, np.uint64)]
    for batch in batches:
        for part in pieces(batch):
            anchors, doc, _ = _window_anchors(part, window)
            if not len(anchors):
                continue
            new = np.ones(len(anchors), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
            anchors, doc = anchors[new], doc[new]
            # copies inside one document count once
            found.append(anchors[np.unique(anchors + mix(doc.astype(np.uint64)), return_index=True)[1]])
    cells, counts = np.unique(_cells(np.concatenate(found), bits), return_counts=True)
    edges = np.searchsorted(cells, np.arange(SLICES + 1, dtype=np.uint64) * np.uint64((ROWS << bits) // SLICES))
    shrink = zstandard.ZstdCompressor(level=1).compress
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a:
            steps = np.diff(cells[a:b], prepend=np.uint64(i * ((ROWS << bits) // SLICES))).astype("<u4")
            twice = np.minimum(counts[a:b], 2).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "steps": [shrink(steps.tobytes())],
                                              "counts": [shrink(twice.tobytes())]})


def _merge_slice(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Adds the partitions' counts of one slice; a set bit marks a cell of count 2 or more."""
    total, number = np.zeros((ROWS << bits) // SLICES, np.uint8), 0
    grow = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row in batch.to_pylist():
            number = row["slice"]
            at = np.cumsum(np.frombuffer(grow(row["steps"]), "<u4").astype(np.int64))
            total[at] = np.minimum(total[at] + np.frombuffer(grow(row["counts"]), np.uint8), 2)
    yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "bits": [np.packbits(total > 1).tobytes()]})


def _repeated(batches: Iterator[pa.RecordBatch], window: int, bits: int, sketch) -> Iterator[pa.RecordBatch]:
    """Windows whose estimated count is 2 or more, with both halves of their exact hash."""
    seen = np.frombuffer(sketch.value, np.uint8)
    for batch in batches:
        for part in pieces(batch):
            anchors, doc, at = _window_anchors(part, window)
            twice = np.ones(len(anchors), bool)
            for cells in _cells(anchors, bits):
                cells = cells.astype(np.int64)
                twice &= (seen[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1
            if not twice.any():
                continue
            doc, at = doc[twice], at[twice]
            rows, doc = np.unique(doc, return_inverse=True)
            part = part.take(pa.array(rows))
            texts = as_bytes(part.column("text"))
            halves = []
            for seed in (1, 2):
                words = hash_words(texts, seed=seed)
                halves.append(rolling(words.hashes, window, seed)[words.first[doc] + at].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[0]), pa.array(halves[1]), part.column("doc_id").take(pa.array(doc)),
                 part.column("copy").take(pa.array(doc)), pa.array(at.astype(np.int32))],
                ["h1", "h2", "doc_id", "copy", "at"])


def _cut(texts: pa.Array, starts: pa.Array, window: int) -> pa.Array:
    """Takes the words under the windows at ``starts`` out of each text."""
    kept, total, removed = [], [], []
    for text, at in zip(as_bytes(texts), starts.to_pylist()):
        if not at:
            kept.append(text)
            total.append(len((text or b"").split()))
            removed.append(0)
            continue
        words = hash_words([text])
        n = len(words.hashes)
        if at == [WHOLE]:
            at = range(max(0, n - window + 1))
        edges = np.zeros(n + 1, np.int64)
        np.add.at(edges, np.asarray(at, np.int64), 1)
        np.add.at(edges, np.asarray(at, np.int64) + window, -1)
        out = np.cumsum(edges[:-1]) > 0
        turns = np.flatnonzero(np.diff(np.r_[True, out, True]))
        kept.append(b"\n".join(text[words.start[a]:words.end[b - 1]] for a, b in zip(turns[::2], turns[1::2])))
        total.append(n)
        removed.append(int(out.sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()),
                                       pa.array(removed, pa.int64())], ["kept_text", "n_words", "n_removed"])


def sketch_bits(text_bytes: int) -> int:
    """Size of a sketch row for so much text, as a power of two: a cell for every ``BYTES_PER_CELL`` bytes.

    That is about 16 cells an entry, so under 1 % of unrepeated windows pass.
    The largest sketch, 128 MB once merged, is reached at 4 GB of text; about
    12 % pass at 30 GB, and nearly all far above that. The exact pass sorts them out.
    """
    return min(max((text_bytes // BYTES_PER_CELL).bit_length(), CELL_BITS[0]), CELL_BITS[-1])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, cell_bits: int | None = None) -> DataFrame:
    """Every document, without the words of passages that a smaller ``doc_id`` has too.

    A passage is ``window`` consecutive words or more. Adds ``kept_text`` (the
    runs of words that stay, joined by line ends; the text itself when nothing
    goes), ``n_words`` and ``n_removed``; such columns of the input are
    replaced, all others pass through.

    Passages are judged on the input, not on what other removals leave. Rows
    with the same ``doc_id`` don't count against each other. A missing text has
    no words and stays missing; a row without ``doc_id`` is left whole.

    The sketch has 2 x 2**cell_bits cells, a bit each once merged; by default
    ``sketch_bits`` chooses from the amount of text. The result is the same for any size.
    """
    spark = docs.sparkSession
    narrow = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text"))
    # exact copies lose all their windows to the first one; they need no search
    texts = narrow.select("doc_id", "copy", F.xxhash64(F.lit(1), "text").alias("copy2"))
    copies = (texts.join(texts.groupBy("copy", "copy2").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"),
                         ["copy", "copy2"]).where("doc_id > first").select("doc_id", "copy").distinct())
    copies = keep(copies, "copies")
    narrow = narrow.join(copies, ["doc_id", "copy"], "left_anti")
    if cell_bits is None:
        cell_bits = sketch_bits(docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0)
    slices = (narrow.select("text")
              .mapInArrow(lambda it: _count_cells(it, window, cell_bits), "slice int, steps binary, counts binary")
              .groupBy("slice").applyInArrow(_slice_merger(cell_bits), "slice int, bits binary")).collect()
    size = (ROWS << cell_bits) // SLICES // 8
    merged = bytearray(size * SLICES)
    for row in slices:
        merged[row.slice * size:(row.slice + 1) * size] = row.bits
    sketch = spark.sparkContext.broadcast(bytes(merged))
    windows = keep(narrow.mapInArrow(lambda it: _repeated(it, window, cell_bits, sketch),
                                     "h1 long, h2 long, doc_id long, copy long, at int"), "windows")
    first = (windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").drop("last"))
    starts = (windows.join(first, ["h1", "h2"]).where("doc_id > first")
              .groupBy("doc_id", "copy").agg(F.collect_list("at").alias("at"))
              .union(copies.select("doc_id", "copy", F.array(F.lit(WHOLE)).alias("at"))))
    # as if its results could vary, so that a filter on them doesn't make Spark cut every text twice
    cut = F.arrow_udf(lambda text, at: _cut(text, at, window), "kept_text string, n_words long, n_removed long").asNondeterministic()
    rest = [c for c in docs.columns if c not in ("kept_text", "n_words", "n_removed")]
    d = docs.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                    F.xxhash64("text").alias("copy"))
    return (d.join(starts, ["doc_id", "copy"], "left").select("doc", cut("doc.text", "at").alias("cut"))
            .select("doc.*", "cut.*"))


def _slice_merger(bits: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge_slice(batches, bits)
    return merge
