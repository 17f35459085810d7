"""Whole corpus jobs against plain Python versions, on a small made-up corpus with odd rows."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import merkle, mixing, queries, repeated_bytes, tokens, whitening

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(["the", "Ing", "er", "é", "st"], k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, shared passages, runs of one letter, missing and empty texts, and a special token's name in a text."""
    passage = _text(60, 1)
    texts = [passage, passage, _text(40, 2) + passage + _text(9, 3), None, "", "x" * 700, "ab" * 300 + passage[:150],
             "a <|endoftext|>b  c", "A", _text(3000, 4), passage.upper()] + [_text(30, 50 + i) for i in range(30)]
    return [(3 * i, x, None if i % 5 == 0 else "en", None if i % 9 == 0 else "é" if i == 4 else f"s{i % 2}", None if i == 7 else len(x or ""))
            for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def root(spark, rows, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{out}/documents.parquet")
    draw = np.random.default_rng(5)
    vectors = [(i, v.tolist()) for i, v in enumerate((draw.normal(size=(300, 20)) * np.geomspace(3, 1, 20)).astype("float32"))]
    vectors += [(900, vectors[0][1]), (901, None), (902, [None, *vectors[0][1][1:]]), (903, [float("nan")] * 20)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{out}/embeddings.parquet")
    return out


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_token_files_hold_what_the_library_gives(spark, root, rows):
    tool = Tokenizer.from_str(tokens.vocabulary("byte_bpe_50k.json"))
    start, want = 0, []
    for doc, text, *_ in rows:
        ids = np.array(tool.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_output(spark, root).collect())) == want


def test_packed_pieces_hold_what_the_library_gives(spark, root, rows):
    tool = Tokenizer.from_str(tokens.vocabulary("word_bpe_49k.json"))
    ids = {doc: np.array(tool.encode(text or "", add_special_tokens=False).ids + [1], "<u4") for doc, text, *_ in rows}
    found = queries.packed_sequences(spark, root).collect()
    for r in found:
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    assert sum(r.length for r in found) == sum(map(len, ids.values()))


def _without_repeats(rows, length):
    seen, out = set(), {}
    for doc, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            gone.update(range(i, i + length) if data[i:i + length] in seen else ())
            seen.add(data[i:i + length])
        kept = bytes(x for i, x in enumerate(data) if i not in gone)
        out[doc] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("crowd", [repeated_bytes.CROWD, 1])
def test_repeated_bytes_go(spark, root, rows, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    assert {r[0]: tuple(r[1:]) for r in queries.repeated_bytes(spark, root).collect()} == _without_repeats(rows, 100)


def test_repeated_bytes_of_odd_tables(spark):
    # made-up rows that repeat a number, lack one, or have a column of the result's name
    text = _text(80, 6)
    docs = spark.createDataFrame([(1, text, 0), (1, text, 1), (2, text, 2), (None, text, 3)], "doc_id long, text string, n_spans int")
    found = repeated_bytes.remove_repeated_bytes(docs)
    assert sorted((str(r.doc_id), r.n_removed) for r in found.collect()) == [("1", 0), ("1", 0), ("2", len(text.encode())), ("None", 0)]
    assert repeated_bytes.remove_repeated_bytes(docs.limit(0)).count() == 0


def _proofs(rows):
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf, seen, by = {}, {}, {}
    for doc, text, lang, source, n in rows:
        changed = text.translate(lower) if text and zlib.crc32(str(doc).encode()) % 5 == 0 else text
        leaf[doc], seen[doc] = (_sha(*map(value, (doc, source, lang, n, t))) for t in (text, changed))
        by.setdefault(source, []).append(doc)

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([_sha(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
        return levels

    def climb(levels, at, own):
        proof = []
        for nodes in levels[:-1]:
            run, slot = nodes[at // 16 * 16:at // 16 * 16 + 16], at % 16
            proof += run[:slot] + run[slot + 1:]
            own, at = _sha(*run[:slot], own, *run[slot + 1:]), at // 16
        return proof, own

    order = sorted(by, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([leaf[d] for d in by[x]]) for x in order}
    top, out = tree([trees[x][-1][0] for x in order]), {}
    for k, x in enumerate(order):
        for at, doc in enumerate(by[x]):
            low, own = climb(trees[x], at, seen[doc])
            high, own = climb(top, k, own)
            out[doc] = (leaf[doc], trees[x][-1][0], top[-1][0], _sha(*low, *high), own, own == top[-1][0])
    return out


def test_manifest_proves_every_row(spark, root, rows, tmp_path):
    want = _proofs(rows)
    assert {r[0]: tuple(r[1:]) for r in queries.dataset_manifest(spark, root).collect()} == want
    assert 0 < sum(not x[-1] for x in want.values()) < len(want)


@pytest.mark.parametrize("number", [0, 1, 5])
def test_manifest_of_few_rows(spark, tmp_path, rows, number):
    part = [(d, t, lang, "one", n) for d, t, lang, _, n in rows[:number]]
    spark.createDataFrame(part, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    assert {r[0]: tuple(r[1:]) for r in queries.dataset_manifest(spark, str(tmp_path)).collect()} == _proofs(part)


def test_digests_tell_missing_from_empty(spark):
    row = spark.createDataFrame([(None, "")], "a string, b string").select(merkle.digest(F.col("a"), F.col("b"))).first()
    assert row[0] == _sha("-", "0:")


def test_whitening_matches_a_direct_solution(spark, root):
    table = spark.read.parquet(f"{root}/embeddings.parquet").where("vec_id < 901").orderBy("vec_id").collect()
    x = np.floor(64 * np.array([r.embedding for r in table], float)) + 1_000_000
    fit = np.unique(x, axis=0)
    off = fit - fit.mean(0)
    values, directions = np.linalg.eigh(off.T @ off / len(fit))
    values, directions = values[::-1][:16], directions[:, ::-1][:, :16]
    want = (x - fit.mean(0)) @ directions / np.sqrt(values)
    got = sorted(queries.whitened_vectors(spark, root).collect())
    assert len(got) == 16 * len(table) and {r.n for r in got} == {len(fit)} and got[0].identity_error < 1e-9
    np.testing.assert_allclose(np.abs([r.whitened for r in got]).reshape(-1, 16), np.abs(want), atol=1e-7)
    np.testing.assert_allclose([r.explained for r in got[:16]], values / np.trace(off.T @ off / len(fit)), rtol=1e-9)
    exact = [sum((len(fit) * int(a) - int(s))**2 for a, s in zip(v, fit.sum(0))) for v in x]
    assert [r.deviation for r in got[::16]] == exact


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, None), (4, [])], "k long, v array<long>")
    assert len(whitening.learn_whitening(same).values) == 0
    assert whitening.learn_whitening(same.where("k > 2")) is None


def _targets(sizes: list[int]) -> list[float]:
    """Shares by weight, where what is above a source's limit is shared out again until nothing is."""
    weight = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    full, rest = set(), 1.5 * sum(sizes)
    while True:
        left = rest - sum(2 * sizes[i] for i in full)
        share = {i: left * weight[i] / sum(weight[j] for j in range(len(sizes)) if j not in full) for i in range(len(sizes)) if i not in full}
        over = {i for i, x in share.items() if x > 2 * sizes[i] + 1e-9}
        if not over:
            return [2 * s if i in full else share[i] for i, s in enumerate(sizes)]
        full |= over


@pytest.mark.parametrize("sizes", [[100, 40, 20], [10, 10, 10], [1, 400, 3, 1, 400, 3], [50, 20, 10, 500, 7], [30]])
def test_targets_with_ties(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    got = [r.target for r in mixing.source_targets(table).orderBy("source").collect()]
    np.testing.assert_allclose(got, _targets(sizes))


def test_no_document_is_taken_more_than_twice(spark):
    # made-up sources; the first is small for its weight, and one of its texts is empty
    rows = [(1, "", "a"), (2, "one two", "a"), (3, _text(500, 7), "b"), (4, _text(500, 8), "b")]
    found = {r.doc_id: r.copies for r in mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found[1] == found[2] == 2 and max(found.values()) <= 2


def test_words_of_repeated_passages_go(spark, root, rows):
    split = {r[0]: (r[1] or "").encode().split() for r in rows}
    first = {}
    for doc, words in split.items():
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), doc)
    for r in queries.substring_dedup(spark, root).collect():
        words = split[r.doc_id]
        gone = {i + j for i in range(len(words) - 49) if first[tuple(words[i:i + 50])] < r.doc_id for j in range(50)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def test_edited_texts_of_fingerprints(spark, root, rows):
    order = sorted(rows, key=lambda r: -r[0])
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, root).collect()}
    for (doc, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        assert found[doc].edited_sha256 == _sha(text[:len(text) - half] + after[:half])
        assert 0 <= found[doc].near_next <= 1 and (text != after or found[doc].near_next == 1)
