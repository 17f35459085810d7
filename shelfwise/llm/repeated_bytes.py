"""Removal of long byte strings that occur earlier in a corpus, with suffix arrays.

A suffix array shows repeats only among the texts that it covers, so equal
strings must meet in one. Every window of ``length`` bytes has an anchor, the run of
``GRAM`` bytes inside it with the smallest hash; equal windows have equal
anchors. Neighbouring windows with one anchor form a region, and regions are
dealt out by their anchors. Only those with an anchor that occurs again are looked at.

Regions that are equal as a whole are counted by Spark: all but the first go. The
different regions of an anchor, which can still share windows, are put into
arrays of a few megabytes: induced sorting orders their suffixes, and the common
prefixes of neighbours tell which windows repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import keep
from shelfwise.llm.suffix_sort import common_prefixes, suffix_array
from shelfwise.llm.words import RangeHashes, as_bytes, mix, pieces, smallest

LENGTH = 100
GRAM = 32
SHARD_BYTES = 1 << 20
CROWD = 5_000
BITMAP_BITS = 15  # of one row of Spark's bitmap functions
MOST_BITS = 30
PLACE = ["doc_id", "copy", "start"]
LOW = np.uint64(0xFFFFFFFF)


def _regions(texts: list[bytes | None], length: int) -> tuple[np.ndarray, RangeHashes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes and their hashes, and of each region the anchor, first byte, end, and text number."""
    data = np.frombuffer(b"".join(x or b"" for x in texts), np.uint8)
    hashes = RangeHashes(data)
    gram = min(GRAM, length)
    if len(data) < length:
        return data, hashes, np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 3
    grams = hashes.of(slice(0, len(data) - gram + 1), slice(gram, None))
    at = np.arange(len(grams), dtype=np.uint64)
    anchor = (smallest((grams & ~LOW) | (at & LOW), length - gram + 1) & LOW).astype(np.int64)  # the first of equal ones
    ends = np.cumsum([len(x or b"") for x in texts])
    doc = np.searchsorted(ends, np.arange(len(anchor)), "right")
    inside = np.arange(len(anchor)) + length <= ends[doc]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])] & inside
    first = np.flatnonzero(new)
    stop = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside) + length
    # the smallest hashes crowd at the low end; mixed again, they spread evenly
    return data, hashes, mix(grams[anchor[first]]), first, stop, doc[first]


def _anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch):
            _, hashes, anchor, first, stop, _ = _regions(as_bytes(part.column("text")), length)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(hashes.of(first, stop).view(np.int64))],
                                             ["anchor", "content"])


def _is_set(bits: np.ndarray, anchor: np.ndarray, log: int) -> np.ndarray:
    cell = (anchor >> np.uint64(64 - log)).astype(np.int64)
    return (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1


def _repeated(batches: Iterator[pa.RecordBatch], length: int, log: int, marks) -> Iterator[pa.RecordBatch]:
    """Regions whose anchor occurs again; with their bytes if the anchor's regions differ."""
    again, differ = (np.frombuffer(x, np.uint8) for x in marks.value)
    for batch in batches:
        for part in pieces(batch):
            data, _, anchor, first, stop, doc = _regions(as_bytes(part.column("text")), length)
            hit = _is_set(again, anchor, log)
            if not hit.any():
                continue
            anchor, first, stop, doc = (x[hit] for x in (anchor, first, stop, doc))
            begin = np.cumsum([0, *(len(x or b"") for x in as_bytes(part.column("text")))])
            plain = data.tobytes()
            text = [plain[a:b] if x else None for a, b, x in zip(first, stop, _is_set(differ, anchor, log))]
            rows = pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(RangeHashes(data, 1).of(first, stop).view(np.int64)), part.column("doc_id").take(rows), part.column("copy").take(rows),
                 pa.array(first - begin[doc]), pa.array((stop - first).astype(np.int32)), pa.array(text, pa.binary())],
                ["anchor", "content", *PLACE, "size", "bytes"])


def _in_order(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Regions by document and place, without those of rows that occur twice."""
    rows = pa.Table.from_batches(list(batches)).sort_by([(x, "ascending") for x in PLACE])
    keys = np.stack([rows.column(x).to_numpy() for x in PLACE])
    return rows.filter(pa.array(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(0)]))


def _search_shard(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows in the regions of one shard that occur earlier in it."""
    rows = _in_order(batches)
    texts = as_bytes(rows.column("bytes"))
    # bytes start at 2: 1 ends a region and 0 the whole text
    size = np.array([len(x) + 1 for x in texts])
    text = np.frombuffer(b"\0".join(texts) + b"\0\0", np.uint8).astype(np.int16) + 2
    begin = np.r_[0, np.cumsum(size)]
    text[begin[1:] - 1], text[-1] = 1, 0
    order = suffix_array(text, 258)
    shared = common_prefixes(text, order)
    group = np.cumsum(shared[order] < length)
    # the texts stand in the corpus's order, so the smallest position of a group is its first occurrence
    least = np.minimum.reduceat(order, np.flatnonzero(np.diff(group, prepend=-1)))
    later = np.zeros(len(text), bool)
    later[order] = order > least[group - group[0]]
    region = np.repeat(np.arange(len(texts)), size)
    at = np.flatnonzero(later[:begin[-1]])
    at = at[at + length < begin[region[at] + 1]]
    if len(at):
        new = np.r_[True, (np.diff(at) > 1) | (np.diff(region[at]) > 0)]
        first, last = at[new], at[np.r_[new[1:], True]]
        yield _spans(rows, region[first], first - begin[region[first]], last - first + length)


def _spans(rows: pa.Table, region: np.ndarray, offset: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    take = lambda x: rows.column(x).to_numpy()[region]
    return pa.RecordBatch.from_arrays([pa.array(take("doc_id")), pa.array(take("copy")), pa.array(take("start") + offset),
                                       pa.array(size.astype(np.int32))], [*PLACE, "size"])


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every single window of the given regions, with two hashes of its bytes."""
    for batch in batches:
        for part in pieces(batch, "bytes"):
            texts = as_bytes(part.column("bytes"))
            size = np.array([len(x) for x in texts])
            number = size - length + 1
            region = np.repeat(np.arange(len(texts)), number)
            offset = np.arange(len(region)) - np.repeat(np.cumsum(number) - number, number)
            at = (np.cumsum(size) - size)[region] + offset
            data = np.frombuffer(b"".join(texts), np.uint8)
            halves = [pa.array(RangeHashes(data, seed).of(at, at + length).view(np.int64)) for seed in (0, 1)]
            place = _spans(pa.Table.from_batches([part]), region, offset, np.full(len(region), length))
            yield pa.RecordBatch.from_arrays([*halves, *place.columns], ["anchor", "content", *PLACE, "size"])


def _first(rows: DataFrame) -> DataFrame:
    """The first place of each string; two independent hashes, of the anchor and of the whole, tell strings apart."""
    return rows.groupBy("anchor", "content", "size").agg(F.min(F.struct(*PLACE)).alias("first")).select("first.*")


def _later(rows: DataFrame) -> DataFrame:
    """All places of equal strings but the first. Joined by place, so a string that is everywhere crowds no task."""
    return rows.select(*PLACE, "size").join(_first(rows), PLACE, "left_anti")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Takes spans, which may overlap, out of each text."""
    kept, counts = [], []
    for text, found in zip(as_bytes(texts), spans.to_pylist()):
        text, at, removed, runs, out = text or b"", 0, 0, 0, []
        end = -1
        for span in sorted((x["start"], x["start"] + x["size"]) for x in found or ()):
            if span[0] > end:  # runs that touch are one
                runs += 1
                out.append(text[at:span[0]])
                removed -= span[0]
                removed += span[1]
            elif span[1] > end:
                removed += span[1] - end
            end = at = max(end, span[1])
        kept.append(b"".join(out) + text[at:])
        counts.append((len(text), removed, runs))
    columns = zip(*counts) if counts else [()] * 3
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in columns)],
                                      ["kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document, without the bytes of strings of ``length`` bytes or more that occur earlier.

    Earlier is in a smaller ``doc_id``, or before in the same document; strings may
    overlap, don't run on from one document to the next, and are judged on the
    input. Adds ``kept`` (binary, as a cut can fall inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs taken out); such columns of the input are
    replaced, all others pass through.

    Rows equal in ``doc_id`` and text are one document and fare alike; of different
    texts with one ``doc_id``, that with the smaller hash is the earlier. A missing
    text counts as empty. Rows without ``doc_id`` stay whole and don't count against others.
    """
    spark = docs.sparkSession
    narrow = (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text"))
    anchors = keep(narrow.select("text").mapInArrow(lambda it: _anchors(it, length), "anchor long, content long").groupBy("anchor")
                   .agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high")).where("n > 1")
                   .select("anchor", (F.col("low") < F.col("high")).alias("differ")), "anchors")
    # a bit for each range of anchors lets only repeated ones through, and now and then another, which does no harm
    log = min(MOST_BITS, max(BITMAP_BITS, (16 * anchors.count()).bit_length()))
    cell = F.shiftrightunsigned("anchor", 64 - log) + 1
    bit = F.bitmap_bit_position(cell)
    maps = (anchors.groupBy(F.bitmap_bucket_number(cell).alias("part"))
            .agg(F.bitmap_construct_agg(bit).alias("again"), F.bitmap_construct_agg(F.when(F.col("differ"), bit)).alias("differ")).collect())
    marks = [bytearray(1 << (log - 3)) for _ in range(2)]
    for row in maps:
        at = (row.part - 1) << (BITMAP_BITS - 3)
        for mark, part in zip(marks, (row.again, row.differ)):
            mark[at:at + len(part)] = part
    marks = spark.sparkContext.broadcast([bytes(x) for x in marks])
    regions = keep(narrow.mapInArrow(lambda it: _repeated(it, length, log, marks), "anchor long, content long, doc_id long, copy long, "
                                     "start long, size int, bytes binary"), "regions")
    copies = _later(regions)
    apart = keep(regions.where("bytes IS NOT NULL").select("anchor", *PLACE, "bytes").join(_first(regions), PLACE, "left_semi"), "different-regions")
    # stored, so that the planner knows how few there are before it moves any text
    crowds = keep(apart.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > CROWD).select("anchor"), "crowds")
    total = apart.agg(F.sum(F.length("bytes"))).first()[0] or 0
    shards = total // SHARD_BYTES + 1
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    spans = "doc_id long, copy long, start long, size int"
    sorted_out = (apart.join(crowds, "anchor", "left_anti").select(shard, *PLACE, "bytes").repartition(shards, "shard").groupBy("shard")
                  .applyInArrow(_shard_search(length), spans))
    # an anchor with very many different regions is too much for one array: its windows are counted one by one
    crowded = _later(apart.join(crowds, "anchor", "left_semi").select(*PLACE, "bytes")
                     .mapInArrow(lambda it: _windows(it, length), f"anchor long, content long, {spans}"))
    found = (copies.union(sorted_out).union(crowded).groupBy("doc_id", "copy")
             .agg(F.collect_list(F.struct("start", "size")).alias("spans")))
    # as if its results could vary, so that a filter on them doesn't make Spark cut every text twice
    cut = F.arrow_udf(_cut, "kept binary, n_bytes long, n_removed long, n_spans long").asNondeterministic()
    rest = [c for c in docs.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    d = docs.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                    F.xxhash64("text").alias("copy"))
    return d.join(found, ["doc_id", "copy"], "left").select("doc", cut("doc.text", "spans").alias("cut")).select("doc.*", "cut.*")


def _shard_search(length: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_shard(batches, length)
    return search
