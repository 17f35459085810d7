"""The corpus operators against plain Python versions, round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import collections
import math
import random
import string
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import (fingerprints, language_id, minhash_dedup, mixing, ngram_model, packing, quality, substring_dedup,
                           token_files, tokens, topk)
from shelfwise.llm.storage import keep

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, at string, `group` string"
SYLLABLES = {"en": "the ing er th and", "xx": "ka zu mo ri pe"}


def words(n: int, seed: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return " ".join("".join(draw.choices(parts, k=draw.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a shared passage, missing, empty and long ones, and clashing columns."""
    shared, base = words(60, 1), words(300, 2)
    texts = [base, base, base.replace("the", "THE", 1), base + " one more", shared + "\n" + words(30, 3), words(80, 4) + " " + shared,
             None, "", " \t\n ", "12 34 !!", "a", words(20000, 5), "x" * 5000, "a  b   c é́ <|endoftext|>"]
    texts += [words(150, 100 + i, "xx" if i % 2 else "en") for i in range(24)]
    return [(i, t, None if i == 3 else "xx" if i > 13 and i % 2 else "en", None if i % 7 == 0 else f"s{i % 3}",
             len(t or ""), "kept", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_a_filter_on_the_result_cuts_texts_once(empty, capsys):
    substring_dedup.remove_repeated_passages(empty).where("n_removed < n_words").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_passages_of_earlier_documents_go(docs, rows, empty):
    split = {r[0]: (r[1] or "").encode().split() for r in rows}
    first = {}
    for i, w in split.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    found = substring_dedup.remove_repeated_passages(docs)
    assert set(docs.columns) < set(found.columns)
    for r in found.collect():
        w = split[r.doc_id]
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < r.doc_id for j in range(50)}
        assert (r.kept_text or "").encode().split() == [x for j, x in enumerate(w) if j not in gone]
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_sketch_grows_with_the_text():
    assert [substring_dedup.sketch_bits(n) for n in (0, 500_000_000, 5_000_000_000, 10**14)] == [16, 26, 29, 29]


@pytest.mark.parametrize("width,percent", [(3, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, rows, empty, width, percent):
    sets = {}
    for r in rows:
        w = (r[1] or "").encode().lower().split()
        sets[r[0]] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    low = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a & b and 100 * len(a & b) >= percent * len(a | b):
                    low[i] = min(low[i], low[j])
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in minhash_dedup.near_duplicates(docs, width, percent).collect()}
    assert got == {i: (low[i], len(s)) for i, s in sets.items()}
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_a_crowd_of_near_copies_is_linked_as_by_all_pairs(spark):
    # made-up copies of one text, each with a few words of its own, so that many lie about the limit
    base = words(120, 9).split()
    def copy(i):
        draw, out = random.Random(i), list(base)
        for at in draw.sample(range(120), draw.randint(1, 6)):
            out[at] = f"own{i}x{at}"
        return " ".join(out)
    texts = {i: copy(i) for i in range(150)}
    test_near_duplicates_match_all_pairs(spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
                                         list(texts.items()), spark.createDataFrame([], "doc_id long, text string"), 3, 85)


def test_mix_reaches_targets(docs, empty):
    found = mixing.mix_sources(docs).toPandas()
    assert len(found) == docs.count() and found.copies.between(0, 2).all()
    by = found.assign(taken=found["size"] * found.copies).groupby(found.source.fillna("~")).agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    assert math.isclose(by.target.sum(), 1.5 * by["size"].sum())
    assert (by.target <= 2 * by["size"] + 1e-6).all() and ((by.taken - by.target).abs() <= by.most).all()
    assert found.sort_values("doc_id").equals(mixing.mix_sources(docs).toPandas().sort_values("doc_id").set_index(found.sort_values("doc_id").index))
    assert mixing.mix_sources(empty).count() == 0


def test_token_files_round_trip(docs, rows, tmp_path):
    definition = tokens.vocabulary("byte_bpe_50k.json")
    whole = tokens.Encoder(definition)._raw([r[1] or "" for r in rows])
    files = token_files.write_token_files(docs, str(tmp_path / "ids"), definition, end=2)
    start = 0
    for r, want in zip(token_files.read_token_files(files).orderBy("doc_id").collect(), whole):
        assert (r.start, bytes(r.ids)) == (start, want + b"\2\0\0\0")
        start += len(r.ids) // 4
    path = files.first().path
    file = token_files.TokenFile(path)
    plain = zstandard.ZstdDecompressor().stream_reader(open(path, "rb"), read_across_frames=True).read()
    assert plain == b"".join(file.ids(i).tobytes() for i in range(len(file)))


def test_packing_keeps_every_id(docs, rows, empty):
    definition = tokens.vocabulary("word_bpe_49k.json")
    found = packing.pack_documents(docs, definition, end=1).toPandas()
    want = tokens.Encoder(definition)._raw([r[1] or "" for r in rows])
    for i, part in found.sort_values("start").groupby("doc_id"):
        assert b"".join(part.ids) == want[i] + b"\1\0\0\0"
    for _, part in found.sort_values("offset").groupby("sequence_id"):
        assert part.length.sum() <= 2048 and list(part.offset) == list(part.length.cumsum() - part.length)
    assert packing.pack_documents(empty, definition, end=1).count() == 0
    sizes = np.random.default_rng(1).integers(1, 2048, 500)
    filled = np.bincount(packing.equal_windows(sizes), sizes)
    assert filled.max() <= 2048 and filled.mean() > 0.93 * 2048


def test_fingerprints_tell_what_differs(docs, rows):
    a = [words(400, 1).encode(), b"", None, b"one line\nanother\none line", b"same"]
    b = [words(200, 1).encode() + b"\n" + words(200, 8).encode(), b"", b"x", b"one line\nanother", b"same"]
    x, y = fingerprints.passages(a), fingerprints.passages(b)
    doc, value, side = fingerprints.differences(x, y, cells=6)
    for i in range(len(a)):
        own, other = (collections.Counter(d.values[d.first[i]:d.first[i + 1]].tolist()) for d in (x, y))
        assert collections.Counter(value[(doc == i) & (side == 1)].tolist()) == own - other
        assert collections.Counter(value[(doc == i) & (side == -1)].tolist()) == other - own
    near = fingerprints.likeness(x, y)
    assert near[1] == near[4] == 1 and near[2] == 0 and 0.2 < near[0] < 0.6
    order = sorted((r[0] for r in rows), reverse=True)
    text = {r[0]: r[1] or "" for r in rows}
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert got == {i: text[j] for i, j in zip(order, order[1:] + order[:1])}


def test_language_of_unseen_texts(spark, docs, empty):
    known = language_id.learn_languages(docs)
    new = spark.createDataFrame([(k, words(60, 900 + i, k)) for i in range(20) for k in SYLLABLES] + [("und", x) for x in (None, "", "12 !")],
                                "want string, text string")
    assert new.where(language_id.language("text", known)["lang"] != F.col("want")).count() == 0
    assert language_id.learn_languages(empty) == {}


def test_letters_have_one_blank_between_words():
    for text in (None, "", " 12 ", "a", "  Ab,\tC 1 d\n", "é  É!x", "x" * 9 + "  "):
        plain = "".join(c if c.isalpha() or ord(c) > 127 else " " for c in (text or "").lower())
        assert language_id._letters(text and text.encode()).decode().split(" ") == (plain.split() or [""])


def test_languages_are_learnt_from_all_extracts(spark):
    # made-up texts of random letters, which only compress next to themselves
    draw = random.Random(5)
    texts = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=300)) for _ in range(290)]
    known = language_id.learn_languages(spark.createDataFrame([("zz", x) for x in texts], "lang string, text string"))
    assert sorted(known["zz"].decode().split()) == sorted(texts)
    shrink = language_id._compressors(tuple(known.items()))[0].compress
    assert max(len(shrink(x.encode())) for x in texts) < 60


def test_quality_of_unseen_texts(spark, docs, empty):
    # made-up junk: capitals with signs
    rows = [(words(60, i).upper().replace(" ", "!! ") if i % 3 == 0 else words(60, i), int(i % 3 != 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows + [("unlabelled", None)], "text string, quality int")
    vectors = quality.learn_word_vectors(labelled)
    network = quality.learn_quality(labelled.limit(200), vectors)
    score = labelled.where("quality IS NOT NULL").select("quality", quality.quality("text", vectors, network).alias("s")).toPandas()
    assert ((score.s > 0.5) == (score.quality == 1)).mean() > 0.97
    assert docs.select(quality.quality("text", vectors, network).alias("s")).where("s BETWEEN 0 AND 1").count() == docs.count()
    assert quality.learn_quality(empty.withColumn("quality", F.lit(1)), vectors) is None


def test_quality_learns_from_each_text_once(spark, monkeypatch):
    # made-up texts, most rows being missing or copies
    texts = [words(20 + i, i) for i in range(400)]
    rows = [(x, i % 2) for i, x in enumerate(texts)] + [(None, 0)] * 3000 + [(x, 1) for x in texts[:20] for _ in range(100)]
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, quality int")
    monkeypatch.setattr(quality, "train", lambda x, y: np.c_[x, y])
    vectors = quality.learn_word_vectors(labelled)
    for sample, least, most in ((100, 60, 140), (1000, 411, 411)):
        taught = quality.learn_quality(quality.draw_labelled(labelled.drop("quality"), labelled.drop("text"), sample), vectors)
        assert least <= len(taught) <= most and len(np.unique(taught, axis=0)) == len(taught)


def test_pair_model_is_a_probability(spark, docs, rows):
    model = ngram_model.train(docs)
    count = collections.Counter(w for r in rows for w in [*(r[1] or "").encode().lower().split(), None])
    assert (model.tokens, model.distinct) == (sum(count.values()), len(count))
    # after one word, the chances of all words and of one unknown word add up to one
    vocabulary = [w.decode() for w in count if w] + ["neverseen"]
    for first in ("the", "neverseen"):
        both = spark.createDataFrame([(first,)] + [(f"{first} {w}",) for w in vocabulary], "text string")
        score = [r.s for r in both.select(ngram_model.log_probability("text", model)["score"].alias("s")).collect()]
        end = {w: s for w, s in zip(vocabulary, spark.createDataFrame([(w,) for w in vocabulary], "text string").select(
            ngram_model.log_probability("text", model)["score"].alias("s")).toPandas().s)}
        assert all(s < 0 for s in score) and all(s < 0 for s in end.values())
    found = docs.select(ngram_model.log_probability("text", model).alias("p")).select(F.sum("p.base_score"), F.sum("p.score")).first()
    assert found[1] > found[0]


def test_top_products_match_a_full_search(spark):
    draw = np.random.default_rng(3)
    table = draw.integers(-90, 90, (400, 12)) * draw.integers(1, 5, (400, 1))
    table[100:200] = table[100]  # ties
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)] + [(900, None), (901, [])], "vec_id long, v array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_products(vectors, "vec_id % 50 = 0").collect()}
    scores = table @ table.T
    for q in range(0, 400, 50):
        best = [i for i in np.lexsort((np.arange(400), -scores[q])) if i != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, scores[q, i]) for i in best]


def test_repeated_queries_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 64)
    vectors = spark.createDataFrame([(i, [i % 7 + 1, i % 5 + 1]) for i in range(400)], "vec_id long, v array<long>")
    found = topk.top_products(vectors, "vec_id % 50 = 0")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [block" in plan and "BroadcastHashJoin [block" not in plan


def test_one_row_of_each_group_stays(spark):
    # made-up rows that repeat a doc_id, with equal and with different texts
    base, other, third = words(200, 1), words(200, 2), words(200, 3)
    rows = [(5, base, "a"), (5, base, "a"), (5, base, "b"), (7, base + " more", "a"), (7, other, "a"), (8, third, "a"),
            (8, third + " more", "a"), (9, "", "a"), (9, "", "a"), (10, "", "a"), (None, base, "a"), (None, base, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `group` string").repartition(3)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert sorted(x for x in kept if x[0] == 8) in ([(8, third)], [(8, third + " more")])
    assert collections.Counter(x for x in kept if x[0] != 8) == {(5, base): 1, (7, other): 1, (9, ""): 1, (10, ""): 1, (None, base): 2}


def test_stages_run_in_turn(spark, docs, empty, rows):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "")
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & {1, 2, 3, 6, 7, 8, 9}
    assert corpus_pipeline.STAGES[-1][1](spark, kept, "").count() > 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_are_remembered_without_the_marks_around_them(name):
    tool = tokens.Encoder(tokens.vocabulary(name))
    texts = ["One blue sea, (one) blue; sea.\nBlue\n\nsea: can't, 3,5 é\u0301. ÷.Ça?", "", "blue sea", " sea,\n", "a  sea.\n", "a <|endoftext|>,b"]
    assert [x.tolist() for x in tool.encode(texts)] == [x.ids for x in tool.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert {" blue", " sea", ",", ";"} <= set(tool.known) and not {" sea,", "blue;", " blue;", " sea.\nBlue"} & set(tool.known)


def test_many_new_words_are_encoded_in_groups(monkeypatch):
    tool = tokens.Encoder(tokens.vocabulary("word_bpe_49k.json"))
    seen, encode = [], tool.merges.encode
    monkeypatch.setattr(tool.merges, "encode", lambda parts: seen.append(len(parts)) or encode(parts))
    text = "".join(f" {a}{b}{c}" for a in string.ascii_letters for b in string.ascii_letters for c in string.ascii_lowercase[:8])
    assert tool.encode([text])[0].tolist() == tool.tokenizer.encode(text, add_special_tokens=False).ids
    assert max(seen) <= 8192 and sum(seen) == 52 * 52 * 8


def test_words_of_the_latest_texts_stay_remembered(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED", 10)
    tool = tokens.Encoder(tokens.vocabulary("byte_bpe_50k.json"))
    for text in ("one two three four five six", "seven eight one", "nine ten one"):
        tool.encode([text])
    assert {"nine", " ten", " one"} <= set(tool.known) and " two" not in tool.known


def test_kept_texts_take_less_room_than_usual(spark, tmp_path):
    docs = spark.createDataFrame([(i, words(3000, i)) for i in range(40)], "doc_id long, text string").coalesce(1)
    docs.write.parquet(str(tmp_path / "usual"))
    kept = keep(docs, "texts")
    size = lambda files: sum(Path(unquote(urlparse(x).path)).stat().st_size for x in files)
    assert size(kept.inputFiles()) < 0.8 * size(spark.read.parquet(str(tmp_path / "usual")).inputFiles())
    assert sorted(kept.collect()) == sorted(docs.collect())
