"""Scoring texts with an interpolated modified Kneser-Ney model of word pairs.

Spark counts words and pairs in packed, sorted arrays of hashes, by ranges of
the hash, and writes each range to a file. The files are the model: workers map
them into memory and look pairs up by binary search, so that a worker holds no
more than the pages it reads.

Words are lower-cased (A-Z) runs of bytes without white space; each text ends in
an end sign, which is scored like a word. In pairs a word is its hash's upper
32 bits; single words are told apart by all 64.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import keep
from shelfwise.llm.words import as_bytes, hash_words, pieces
from shelfwise.session import run_folder

BEGIN, END = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
HALF = np.uint64(32)
FLUSH_TOKENS = 8_000_000
TEXT_BYTES = 4 << 20
# The arrays of each kind of file, one after the other: sorted keys, then their values.
KINDS = {
    "words": ("<u8", "<u4"),  # word, count
    "once": ("<u8",),  # pairs seen once
    "often": ("<u8", "<u4"),  # other pairs, count
    "first": ("<u4", "<u4", "<u4", "<u4", "<u4"),  # first word, its pairs' total, how many were seen once, twice, more often
    "second": ("<u4", "<u4"),  # second word, how many words it follows
}
PACKED = "kind string, part int, keys binary, counts binary, path string, size long, stats array<long>"


def _squeeze(values: np.ndarray) -> bytes:
    """Packs whole numbers by planes of bytes, which compresses sorted ones' differences well."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes())


def _expand(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _count(values: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and their counts' sums."""
    if counts is None:
        values, counts = np.unique(values, return_counts=True)
        return values, counts.astype(np.uint32)
    order = np.argsort(values, kind="stable")
    values = values[order]
    edge = np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.empty(0, np.int64)
    return values[edge], np.add.reduceat(counts[order].astype(np.uint32), edge) if len(values) else counts


def _row(kind: str, part: int, keys=None, counts=None, path=None, size=0, stats=()) -> dict:
    return {"kind": kind, "part": part, "keys": keys, "counts": counts, "path": path, "size": size, "stats": list(stats)}


_SCHEMA = pa.schema([("kind", pa.string()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()),
                     ("path", pa.string()), ("size", pa.int64()), ("stats", pa.list_(pa.int64()))])


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _SCHEMA)


def _parts(kind: str, keys: np.ndarray, counts: np.ndarray, bits: int) -> Iterator[dict]:
    """Cuts sorted keys by their upper bits and packs each range."""
    top = keys >> keys.dtype.type(keys.dtype.itemsize * 8 - bits)
    edges = np.searchsorted(top, np.arange((1 << bits) + 1, dtype=keys.dtype))
    for part, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        if b > a:
            yield _row(kind, part, _squeeze(np.diff(keys[a:b], prepend=keys.dtype.type(0))), _squeeze(counts[a:b].astype("<u4")))


def _tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all texts' words and end signs, the hash before each, and where each text begins."""
    words = hash_words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END)
    inner = np.ones(len(tokens), bool)
    inner[first[1:] - 1] = False
    tokens[inner] = words.hashes
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[first[:-1]] = BEGIN
    return tokens, before, first


def _pairs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    return (before >> HALF << HALF) | (tokens >> HALF)


def _count_texts(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    words: list[np.ndarray] = []
    pairs: list[np.ndarray] = []

    def flush() -> Iterator[pa.RecordBatch]:
        if words:
            for kind, found in (("words", words), ("pairs", pairs)):
                for row in _parts(kind, *_count(np.concatenate(found)), bits):
                    yield _batch([row])
                found.clear()

    for batch in batches:
        for part in pieces(batch):
            tokens, before, _ = _tokens(as_bytes(part.column("text")))
            words.append(tokens)
            pairs.append(_pairs(tokens, before))
            if sum(map(len, words)) > FLUSH_TOKENS:
                yield from flush()
    yield from flush()


def _store(folder: str, kind: str, part: int, stats: tuple, *arrays: np.ndarray) -> dict:
    """Writes one range's arrays. A task that runs again writes another file; the list names the one that counts."""
    path = f"{folder}/{kind}-{part:05d}-{uuid.uuid4().hex[:8]}.bin"
    system, plain = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    system.create_dir(plain.rpartition("/")[0], recursive=True)
    with system.open_output_stream(plain, compression=None) as out:
        for values, dtype in zip(arrays, KINDS[kind]):
            out.write(values.astype(dtype).tobytes())
    return _row(kind, part, path=path, size=len(arrays[0]), stats=stats)


def _gathered(batches: Iterator[pa.RecordBatch], dtypes: dict[str, str]) -> tuple[str, int, np.ndarray, np.ndarray]:
    kind, part, keys, counts = "", 0, [], []
    for batch in batches:
        for row in batch.to_pylist():
            kind, part = row["kind"], row["part"]
            keys.append(np.cumsum(_expand(row["keys"], dtypes[kind]), dtype=dtypes[kind]))
            counts.append(_expand(row["counts"], "<u4"))
    return kind, part, *_count(np.concatenate(keys), np.concatenate(counts))


def _of_counts(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()


def _merger(folder: str, bits: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, part, keys, counts = _gathered(batches, {"words": "<u8", "pairs": "<u8", "second": "<u4"})
        if kind == "words":
            yield _batch([_store(folder, kind, part, (int(counts.sum(dtype=np.int64)), len(keys)), keys, counts)])
        elif kind == "second":
            yield _batch([_store(folder, kind, part, (int(counts.sum(dtype=np.int64)), len(keys), *_of_counts(counts)), keys, counts)])
        else:
            once = counts == 1
            first = (keys >> HALF).astype(np.uint32)
            edge = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
            total = lambda x: np.add.reduceat(x.astype(np.uint32), edge)
            yield _batch([_store(folder, "once", part, _of_counts(counts), keys[once]),
                          _store(folder, "often", part, (), keys[~once], counts[~once]),
                          _store(folder, "first", part, (), first[edge], total(counts), total(once), total(counts == 2), total(counts > 2))])
            for row in _parts("second", *_count((keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)), bits):
                yield _batch([row])
    return merge


def _discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2, and 3 or more."""
    n1, n2, n3, n4 = (max(1, x) for x in n)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.1, 0.1], [0, 0.99, 1.9, 2.9])


@dataclass(frozen=True)
class NgramModel:
    """The files of a trained model, by kind and range, and its totals."""

    files: tuple[tuple[str, int, str, int], ...]
    bits: int
    tokens: int
    distinct: int
    followers: int
    seconds: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]
    discounted: float


def train(texts: DataFrame) -> NgramModel:
    """Counts all rows' ``text`` (a missing one is empty) and stores the model in the cluster's shared folder.

    The number of ranges grows with the input's partitions, so one range stays
    small enough for a task. With no rows the model knows nothing.
    """
    texts = texts.select("text")
    folder = run_folder(texts.sparkSession, "ngrams")
    bits = max(6, (2 * texts.rdd.getNumPartitions() - 1).bit_length())
    merge = _merger(folder, bits)

    def merged(packed: DataFrame) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from merge(batches)
        return keep(packed.groupBy("kind", "part").applyInArrow(run, PACKED), "ngram-parts")

    found = merged(texts.mapInArrow(lambda it: _count_texts(it, bits), PACKED))
    seconds = merged(found.where("kind = 'second'"))
    rows = found.where("path IS NOT NULL").drop("keys", "counts").union(seconds.drop("keys", "counts")).collect()
    total = lambda kind, i: sum(r.stats[i] for r in rows if r.kind == kind)
    word_discounts = _discounts([total("second", i) for i in (2, 3, 4, 5)])
    n = [total("second", i) for i in (2, 3)]
    return NgramModel(tuple(sorted((r.kind, r.part, r.path, r.size) for r in rows)), bits, total("words", 0), total("words", 1),
                      total("second", 0), total("second", 1), tuple(_discounts([total("once", i) for i in range(4)])), tuple(word_discounts),
                      float(np.dot(word_discounts[1:], [*n, total("second", 1) - sum(n)])))


@lru_cache(maxsize=4096)
def _mapped(path: str, kind: str, size: int) -> list[np.ndarray]:
    """A range's arrays, mapped from its file; from a store that can't be mapped, by way of an unnamed local copy."""
    system, plain = fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)
    if isinstance(system, fs.LocalFileSystem):
        file = plain
    else:
        file = tempfile.TemporaryFile()
        with system.open_input_stream(plain) as source:
            while data := source.read(1 << 20):
                file.write(data)
        file.flush()
    out, at = [], 0
    for dtype in KINDS[kind]:
        out.append(np.asarray(np.memmap(file, dtype, "r", at, (size,))) if size else np.empty(0, dtype))
        at += size * np.dtype(dtype).itemsize
    return out


def _look_up(model: NgramModel, kind: str, keys: np.ndarray) -> list[np.ndarray]:
    """The values of sorted keys, 0 where the model doesn't have them; for pairs seen once, whether it has them."""
    out = [np.zeros(len(keys), np.int64) for _ in KINDS[kind][1:] or (0,)]
    shift = keys.dtype.type(keys.dtype.itemsize * 8 - model.bits)
    edges = np.searchsorted(keys >> shift, np.arange((1 << model.bits) + 1, dtype=keys.dtype))
    for name, part, path, size in model.files:
        a, b = edges[part], edges[part + 1]
        if name != kind or a == b or not size:
            continue
        known, *values = _mapped(path, kind, size)
        at = np.minimum(np.searchsorted(known, keys[a:b]), size - 1)
        hit = known[at] == keys[a:b]
        for column, value in zip(out, values or [np.ones(1, np.int64)]):
            column[a:b][hit] = value[at[hit]] if values else 1
    return out


def _score(texts: pa.Array, model: NgramModel) -> pa.Array:
    parts = []
    for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), most=TEXT_BYTES):
        tokens, before, first = _tokens(as_bytes(part.column("text")))
        words, word = np.unique(tokens, return_inverse=True)
        count = _look_up(model, "words", words)[0]
        base = np.log10((count + 0.5) / (model.tokens + 0.5 * (model.distinct + 1)))

        seconds, second = np.unique((words >> HALF).astype(np.uint32), return_inverse=True)
        follows = _look_up(model, "second", seconds)[0]
        # a word's own share of all distinct pairs; what was taken off is spread over all words and one unknown
        taken = np.array(model.word_discounts)[np.minimum(follows, 3)]
        alone = (follows - taken + model.discounted / (model.seconds + 1)) / max(1, model.followers) if model.followers else np.ones(len(follows))

        pairs, pair = np.unique(_pairs(tokens, before), return_inverse=True)
        seen = _look_up(model, "once", pairs)[0] + _look_up(model, "often", pairs)[0]
        firsts, start = np.unique((pairs >> HALF).astype(np.uint32), return_inverse=True)
        total, *kinds = _look_up(model, "first", firsts)
        off = np.array(model.pair_discounts)
        spare = np.where(total > 0, np.dot(off[1:], kinds) / np.maximum(total, 1), 1.0)[start]
        low = alone[second[np.searchsorted(words >> HALF, pairs & np.uint64(0xFFFFFFFF))]]
        chance = (seen - off[np.minimum(seen, 3)]) / np.maximum(total, 1)[start] + spare * low
        by_text = lambda x: np.add.reduceat(x, first[:-1])
        parts.append((np.diff(first), by_text((count > 0)[word].astype(np.int64)), by_text(base[word]), by_text(np.log10(chance)[pair])))
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0, np.int64)] * 2 + [np.empty(0)] * 2
    return pa.StructArray.from_arrays([pa.array(x) for x in columns], ["n_tokens", "n_known", "base_score", "score"])


def log_probability(text: Column | str, model: NgramModel) -> Column:
    """Struct of ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for a text column.

    ``score`` is the model's log10 probability of the whole text and
    its end sign; ``base_score`` that of single words with 0.5 added to every
    count. Perplexity is ``10 ** (-score / n_tokens)``. A missing text counts as empty.
    """
    return F.arrow_udf(lambda x: _score(x, model), "n_tokens long, n_known long, base_score double, score double")(text)
