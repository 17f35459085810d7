"""Files of token ids from which single documents can be read.

A file holds one zstandard frame for each document, in order: its ids as
little-endian unsigned 32-bit integers, with the frame's own checksum. Two
skippable frames follow: the documents' numbers (64-bit integers), and the
seek table of the public seekable zstandard format, which has the compressed
size, plain size and checksum of every frame before it. Any zstandard tool can
unpack the whole file; a reader with the table unpacks only what it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.storage import keep
from shelfwise.llm.tokens import TEXT_BYTES, encoder
from shelfwise.llm.words import pieces

TABLE_MAGIC = 0x184D2A5E
NUMBERS_MAGIC = 0x184D2A50
SEEKABLE_MAGIC = 0x8F92EAB1
MANIFEST = "part int, path string, documents long, tokens long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class TokenFileWriter:
    """Appends documents to one file; ``close`` writes its tables."""

    def __init__(self, path: str) -> None:
        system, plain = _open(path)
        system.create_dir(plain.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(plain, compression=None)
        self.shrink = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        self.numbers: list[int] = []
        self.frames: list[tuple[int, int, int]] = []

    def _frame(self, frame: bytes, plain: int, check: int) -> None:
        self.out.write(frame)
        self.frames.append((len(frame), plain, check))

    def add(self, number: int, ids: np.ndarray) -> None:
        data = ids.astype("<u4").tobytes()
        self._frame(self.shrink(data), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF)
        self.numbers.append(number)

    def close(self) -> None:
        numbers = np.array(self.numbers, "<i8").tobytes()
        self._frame(np.array([NUMBERS_MAGIC, len(numbers)], "<u4").tobytes() + numbers, 0, 0)
        table = np.array(self.frames, "<u4").tobytes()
        self.out.write(np.array([TABLE_MAGIC, len(table) + 9], "<u4").tobytes() + table
                       + np.array([len(self.frames)], "<u4").tobytes() + b"\x80" + np.array([SEEKABLE_MAGIC], "<u4").tobytes())
        self.out.close()


class TokenFile:
    """Random access to one file's documents by their place in it."""

    def __init__(self, path: str) -> None:
        system, plain = _open(path)
        self.file = system.open_input_file(plain)
        end = self.file.size()
        foot = self.file.read_at(9, end - 9)
        count, magic = int.from_bytes(foot[:4], "little"), int.from_bytes(foot[5:], "little")
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        self.frames = np.frombuffer(self.file.read_at(12 * count, end - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.begin = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]
        self.numbers = np.frombuffer(self.file.read_at(int(self.frames[-1, 0]) - 8, int(self.begin[-1]) + 8), "<i8")
        # ids of the documents before each one, known without unpacking anything
        self.start = (np.cumsum(self.frames[:, 1]) - self.frames[:, 1]) // 4
        self.grow = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return len(self.numbers)

    def ids(self, place: int) -> np.ndarray:
        size, plain, check = map(int, self.frames[place])
        data = self.grow(self.file.read_at(size, int(self.begin[place])), max_output_size=plain)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"document {self.numbers[place]} is damaged")
        return np.frombuffer(data, "<u4")


def _write(batches: Iterator[pa.RecordBatch], folder: str, definition: str, end: int) -> Iterator[pa.RecordBatch]:
    part, tool, out, tokens = TaskContext.get().partitionId(), encoder(definition), None, 0
    # a task that runs again writes another file; only the one listed counts
    path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex[:8]}.ids.zst"
    for batch in batches:
        for rows in pieces(batch, most=TEXT_BYTES):
            out = out or TokenFileWriter(path)
            for number, ids in zip(rows.column("doc_id").to_pylist(), tool.encode([x or "" for x in rows.column("text").to_pylist()])):
                out.add(number, np.append(ids, np.uint32(end)))
                tokens += len(ids) + 1
    if out:
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "documents": [len(out.numbers)],
                                          "tokens": [tokens]})


def write_token_files(docs: DataFrame, folder: str, definition: str, end: int) -> DataFrame:
    """Writes all documents' ids to ``folder`` in ascending ``doc_id`` order and returns the list of files.

    ``end`` is put after each document; a missing text counts as empty. Rows
    without ``doc_id`` are left out; rows that repeat one stand side by side, in
    order of their texts' hashes. ``folder`` must be a place that all machines
    can write to. The list has ``part`` (the files' order), ``path``,
    ``documents`` and ``tokens``; files it doesn't name come from tasks that
    were run again.
    """
    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return keep(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
                .mapInArrow(lambda it: _write(it, folder, definition, end), MANIFEST), "token-file-list")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["path"])
            for at in range(0, len(file), 256):
                places = range(at, min(at + 256, len(file)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(file.numbers[at:at + 256]), "start": pa.array(file.start[at:at + 256][:len(places)] + row["before"]),
                    "ids": pa.array([file.ids(i).tobytes() for i in places], pa.binary())})


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document in the listed files."""
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.cast("long").alias("before"))
    # a file for each task, however short the list is
    return placed.repartition(max(1, files.count()), "path").mapInArrow(_read, "doc_id long, start long, ids binary")
