"""Quality of documents: random-indexing word vectors and a small network.

Random indexing gives every word a fixed random vector with a few non-zero
places. A word's context vector is the sum of its neighbours' random vectors
over the whole corpus. A document is the mean of its words' context vectors,
and a two-layer network turns that into a probability, calibrated by a
temperature that is fitted on rows the network didn't train on.

Words enter twice: as themselves and as their form (case, length, last
character, whether the word before is the same), as most words of a large
corpus are rare and junk shows in the form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import keep
from shelfwise.llm.words import Words, as_bytes, hash_words, mix, pieces

WORD_ROWS = 1 << 12
FORM_ROWS = 1 << 10
WIDTH = 32
SLICES = 32
SAMPLE = 20_000
HIDDEN = 32


def _rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The context-vector rows of each word and of its form."""
    h, data = words.hashes, np.frombuffer(words.data, np.uint8)
    first, second, last = data[words.start], data[np.minimum(words.start + 1, words.end - 1)], data[words.end - 1]
    upper = lambda x: (x >= 65) & (x <= 90)
    size = words.end - words.start
    again = np.zeros(len(h), np.uint64)
    again[1:] = h[1:] == h[:-1]
    letter = ((last | 32) >= 97) & ((last | 32) <= 122) | (last > 127)
    form = (np.where(letter, 0, last).astype(np.uint64) * np.uint64(64) + again * np.uint64(32)
            + (upper(first) * 16 + upper(second) * 8 + np.minimum(size // 4, 7)).astype(np.uint64))
    return ((h % np.uint64(WORD_ROWS)).astype(np.int64),
            (mix(form + np.uint64(1)) % np.uint64(FORM_ROWS)).astype(np.int64) + WORD_ROWS)


def _random_vectors() -> np.ndarray:
    """Four places of +1 or -1 for each row."""
    draw = np.random.default_rng(7)
    out = np.zeros((WORD_ROWS + FORM_ROWS, WIDTH), np.float32)
    for _ in range(4):
        out[np.arange(len(out)), draw.integers(0, WIDTH, len(out))] += draw.choice([-1, 1], len(out))
    return out


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each form stands beside each word or form, as sums of random vectors."""
    vectors = _random_vectors()
    seen = np.zeros((len(vectors), WIDTH), np.float64)
    for batch in batches:
        for part in pieces(batch):
            words = hash_words(as_bytes(part.column("text")))
            if len(words.hashes) < 2:
                continue
            word, form = _rows(words)
            doc = words.document()
            near = doc[1:] == doc[:-1]
            for own in (word, form):
                for a, b in ((own[1:][near], slice(None, -1)), (own[:-1][near], slice(1, None))):
                    for other in (form, word):
                        pairs, n = np.unique(a * len(vectors) + other[b][near], return_counts=True)
                        order = pairs // len(vectors)
                        edge = np.flatnonzero(np.diff(order, prepend=-1))
                        seen[order[edge]] += np.add.reduceat(vectors[pairs % len(vectors)] * n[:, None], edge)
    for i, part in enumerate(np.split(seen, SLICES)):
        yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()), "sums": [part.tobytes()]})


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, number = 0, 0
    for batch in batches:
        for row in batch.to_pylist():
            number, total = row["slice"], total + np.frombuffer(row["sums"])
    yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "sums": [total.tobytes()]})


def learn_word_vectors(texts: DataFrame) -> np.ndarray:
    """Context vectors of all texts' words, of length 1. The table has a fixed size of under 1 MB."""
    rows = (texts.where("text IS NOT NULL").select("text").mapInArrow(_contexts, "slice int, sums binary")
            .groupBy("slice").applyInArrow(_add, "slice int, sums binary").collect())
    out = np.zeros((WORD_ROWS + FORM_ROWS, WIDTH))
    for row in rows:
        step = len(out) // SLICES
        out[row.slice * step:(row.slice + 1) * step] = np.frombuffer(row.sums).reshape(step, WIDTH)
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)).astype(np.float32)


def _pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word and form vectors, and the log of the number of words, of each text."""
    out = [np.zeros((0, 2 * WIDTH + 1), np.float32)]
    for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"])):
        words = hash_words(as_bytes(part.column("text")))
        n = np.diff(words.first)
        mean = np.zeros((len(n), 2 * WIDTH + 1), np.float32)
        if len(words.hashes):
            begin = words.first[:-1][n > 0]
            for i, rows in enumerate(_rows(words)):
                mean[n > 0, i * WIDTH:(i + 1) * WIDTH] = np.add.reduceat(vectors[rows], begin) / n[n > 0, None]
        mean[:, -1] = np.log1p(n) / 10
        out.append(mean)
    return np.concatenate(out)


@dataclass
class Network:
    """A hidden layer and a logistic output, over standardised inputs."""

    centre: np.ndarray
    scale: np.ndarray
    first: np.ndarray
    second: np.ndarray
    temperature: float = 1.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.centre) / self.scale, -8, 8)
        hidden = np.tanh(x @ self.first[:-1] + self.first[-1])
        return (hidden @ self.second[:-1] + self.second[-1]) / self.temperature

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x), -40, 40)))


def train(x: np.ndarray, y: np.ndarray, steps: int = 3000, seed: int = 3) -> Network:
    """Fits the network by Adam on four fifths of the rows, its temperature on the rest."""
    draw = np.random.default_rng(seed)
    held = np.arange(len(x)) % 5 == 4 if len(x) >= 50 else np.zeros(len(x), bool)
    net = Network(x[~held].mean(0), x[~held].std(0) + 1e-3, draw.normal(0, 0.1, (x.shape[1] + 1, HIDDEN)), np.zeros(HIDDEN + 1))
    own, want = np.clip((x[~held] - net.centre) / net.scale, -8, 8), y[~held].astype(float)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (net.first, net.second)]
    for step in range(1, steps + 1):
        at = draw.integers(0, len(own), 256)
        hidden = np.tanh(own[at] @ net.first[:-1] + net.first[-1])
        out = 1 / (1 + np.exp(-np.clip(hidden @ net.second[:-1] + net.second[-1], -40, 40)))
        off = (out - want[at]) / len(at)
        back = np.outer(off, net.second[:-1]) * (1 - hidden**2)
        slopes = (np.vstack([own[at].T @ back, back.sum(0)]), np.append(hidden.T @ off, off.sum()))
        for weights, slope, m in zip((net.first, net.second), slopes, moments):
            slope = slope + 1e-4 * weights
            m[0] = 0.9 * m[0] + 0.1 * slope
            m[1] = 0.999 * m[1] + 0.001 * slope**2
            weights -= 0.005 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.999**step)) + 1e-8)
    if held.any():
        z, want = net.logit(x[held]), y[held]
        loss = lambda t: np.logaddexp(0, np.where(want == 1, -z, z) / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 10, 60), key=loss))
    return net


def draw_labelled(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """About ``sample`` distinct rows of ``text`` and ``quality`` (0 or 1), for texts labelled by ``doc_id``.

    Each distinct text and label counts once, however often it is repeated; a
    missing text is a text like others. Texts are drawn by their hash, so reruns
    agree. Rows without a label are left out. Labels meet the texts' hashes
    only, and the texts of those drawn are fetched afterwards.
    """
    copy = F.xxhash64("text").alias("copy")
    known = keep(docs.select("doc_id", copy).join(labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality")), "doc_id")
                 .select("copy", "quality").distinct(), "labelled-hashes")
    share = min(1.0, sample / max(1, known.count()))
    drawn = lambda c: F.pmod(F.xxhash64(c, F.lit(5)), F.lit(1 << 30)) / (1 << 30) <= share
    chosen = F.broadcast(known.where(drawn("copy")))  # about `sample` pairs of numbers
    return (docs.select("text", copy).where(drawn("copy")).join(chosen, "copy")
            .groupBy("copy", "quality").agg(F.max("text").alias("text")).select("text", "quality"))


def learn_quality(labelled: DataFrame, vectors: np.ndarray) -> Network | None:
    """A network from rows of ``text`` and ``quality`` (0 or 1), such as ``draw_labelled`` gives; None without rows."""
    pool = F.arrow_udf(lambda x: pa.array(list(_pool(x, vectors)), pa.list_(pa.float32())), "array<float>")
    rows = labelled.where("quality IN (0, 1)").select(pool("text").alias("x"), F.col("quality").cast("int").alias("quality")).collect()
    if not rows:
        return None
    rows.sort()
    order = np.random.default_rng(1).permutation(len(rows))
    return train(np.array([r.x for r in rows])[order], np.array([r.quality for r in rows])[order])


def quality(text: Column | str, vectors: np.ndarray, network: Network | None) -> Column:
    """Probability (0 to 1) that a text is of good quality; 0.5 without a network. A missing text counts as empty."""
    def score(x: pa.Array) -> pa.Array:
        pooled = _pool(x, vectors)
        return pa.array(network.probability(pooled) if network else np.full(len(pooled), 0.5), pa.float64())
    return F.arrow_udf(score, "double")(text)
