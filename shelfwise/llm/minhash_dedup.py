"""Near-duplicate groups by circulant MinHash and exact Jaccard similarity.

A document is the set of its distinct shingles. Circulant MinHash takes all
coordinates of a signature from two permutations: the first scatters the
shingles over a circle of places, the second gives each place a value, and
coordinate k is the smallest value after turning the circle by k places. The
values a shingle contributes therefore lie side by side in memory.

Documents that agree in a band of coordinates are candidates. Links are then
confirmed on the full sets. Members of a large group are never all paired: each
document meets the most central one of its bands first. Two that both
met the same one, and aren't linked by it, can only be alike if they differ from
it in the same way, so they are looked up by those edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.components import connected
from shelfwise.llm.storage import keep
from shelfwise.llm.words import as_bytes, hash_words, mix, pieces, rolling
from shelfwise.llm.worker_cache import stage_cache

PLACES = 1 << 21
ROWS, BANDS = 8, 40
BROADCAST_IDS = 1_000_000


@stage_cache(maxsize=1)
def _circle() -> np.ndarray:
    """The second permutation's values, with the start repeated so that turns need no wrap."""
    values = np.random.default_rng(11).permutation(PLACES).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.r_[values, values[:ROWS * BANDS]], ROWS * BANDS)


def shingle_sets(texts: list[bytes | None], width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, or none without words."""
    words = hash_words(texts, lower=True)
    all_hashes = rolling(words.hashes, width)
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= width:
            out.append(np.unique(all_hashes[a:b - width + 1]))
        else:  # its length keeps a short text apart from a longer one's shingle
            out.append(rolling(words.hashes[a:b], b - a, seed=int(b - a)) if b > a else np.empty(0, np.uint64))
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest values of a non-empty set under all turns of the circle."""
    places = (mix(shingles) % np.uint64(PLACES)).astype(np.int64)
    low = None
    for i in range(0, len(places), 2048):
        part = _circle()[places[i:i + 2048]].min(0)
        low = part if low is None else np.minimum(low, part)
    return low


def _sketch(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Size, two hashes of the whole set, and band hashes of each document's shingle set."""
    for batch in batches:
        for part in pieces(batch):
            sets = shingle_sets(as_bytes(part.column("text")), width)
            size = np.array([len(x) for x in sets])
            signs = np.stack([signature(x) if len(x) else np.zeros(ROWS * BANDS, np.uint32) for x in sets])
            bands = np.zeros((len(sets), BANDS), np.uint64)
            for row in range(ROWS):
                bands = mix(bands + signs[:, row::ROWS].astype(np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(1 << 40) + np.uint64(1))
            total = [np.array([int(f(x).sum(dtype=np.uint64)) if len(x) else 0 for x in sets], np.uint64).view(np.int64)
                     for f in (lambda x: x, mix)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("copy"), pa.array(size), pa.array(total[0]), pa.array(total[1]),
                 pa.array([list(b) if n else [] for b, n in zip(bands.view(np.int64), size)], pa.list_(pa.int64()))],
                ["doc_id", "copy", "n_shingles", "h1", "h2", "bands"])


def _compare(hubs: pa.Array, others: pa.Array, width: int, percent: int) -> pa.Array:
    """Whether each pair of texts has 100 * shared shingles >= percent * all, and the other text's edits.

    Edits are the shingles that only one of the two has, those the hub lacks
    first. Two texts with one hub that are alike, though one of them isn't like
    the hub, have more than ``common`` edits in common. So one of those is among
    any ``telling = edits - common`` of either. Texts that share less than
    half with the hub have no edits here.
    """
    alike, all_edits, telling, last = [], [], [], (None, None)
    slack = (100 - percent) / (100 + percent)
    for x, y in zip(as_bytes(hubs), as_bytes(others)):
        if x != last[0]:
            last = (x, shingle_sets([x], width)[0])
        hub, own = last[1], shingle_sets([y], width)[0]
        shared = len(np.intersect1d(hub, own, assume_unique=True))
        union = len(hub) + len(own) - shared
        alike.append(shared > 0 and 100 * shared >= percent * union)
        if 2 * shared < union:
            all_edits.append(None)
            telling.append(0)
            continue
        edits = np.r_[np.setdiff1d(own, hub, True), np.setdiff1d(hub, own, True)]
        common = int(np.floor((len(edits) + slack * (len(hub) - len(own))) / 2 + 1e-6))
        all_edits.append(edits.view(np.int64))
        telling.append(len(edits) - common)
    return pa.StructArray.from_arrays([pa.array(alike, pa.bool_()), pa.array(all_edits, pa.list_(pa.int64())), pa.array(telling, pa.int32())],
                                      ["alike", "edits", "telling"])


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of documents with the comparison of their whole texts."""
    side = lambda x: texts.select(F.col("doc_id").alias(x), F.col("copy").alias(f"{x}_copy"), F.col("text").alias(f"{x}_text"))
    compare = F.arrow_udf(lambda a, b: _compare(a, b, width, percent), "alike boolean, edits array<long>, telling int")
    return (pairs.join(side("other"), ["other", "other_copy"]).join(side("hub"), ["hub", "hub_copy"])
            .withColumn("found", compare("hub_text", "other_text")).drop("hub_text", "other_text"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups after those that ``links`` connect became one."""
    found = connected(links.select(F.col("hub_group").alias("a"), F.col("other_group").alias("b")))
    return keep(groups.join(found, F.col("group") == F.col("node"), "left").withColumn("group", F.coalesce("low", "group"))
                .drop("node", "low"), "groups")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of ``width``-word shingles (words as
    bytes without white space, A-Z in lower case) share at least ``percent``
    per cent of their union; ``component_id`` is the smallest ``doc_id`` that
    links lead to. Documents without words link to nothing. Rows without
    ``doc_id`` get no row; rows that repeat a ``doc_id`` give one row each and
    share a group.

    The chance that two documents alike by 85 per cent never share a band is
    3 in a million, at 80 per cent 6 in 10,000.
    """
    texts = (docs.where("doc_id IS NOT NULL")
             .select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("copy"), "text"))
    sketches = keep(texts.mapInArrow(lambda it: _sketch(it, width), "doc_id long, copy long, n_shingles long, "
                                     "h1 long, h2 long, bands array<long>"), "sketches")
    # documents with equal sets are one from here on: the smallest doc_id stands for them
    same = ["n_shingles", "h1", "h2"]
    sets = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("doc_id", "copy", "bands")).alias("s"))
    band = sets.select("s.doc_id", "s.copy", "n_shingles", F.explode("s.bands").alias("band"))
    crowds = band.groupBy("band").agg(F.count("*").alias("crowd")).where("crowd > 1")
    band = keep(band.join(crowds, "band"), "bands")
    # a document whose bands are crowded lies in the middle of its group and is like most of it
    member = keep(band.groupBy("doc_id", "copy", "n_shingles").agg(F.sum("crowd").alias("weight")), "members")
    small = member.count() <= BROADCAST_IDS
    texts = keep(texts.join(F.broadcast(member) if small else member, ["doc_id", "copy"], "left_semi").distinct(), "texts")

    # first every document meets the most central one that it shares a band with
    named = lambda x, *more: [F.col("doc_id").alias(x), F.col("copy").alias(f"{x}_copy"), F.col("n_shingles").alias(f"{x}_n"),
                              *(F.col(c).alias(f"{x}_{c}") for c in more)]
    placed = band.select("band", "doc_id", "copy", "n_shingles").join(member.drop("n_shingles"), ["doc_id", "copy"])
    hubs = placed.groupBy("band").agg(F.max(F.struct("weight", *named("hub"))).alias("h"))
    fits = lambda a, b: f"100 * least({a}_n, {b}_n) >= {percent} * greatest({a}_n, {b}_n)"
    pairs = (placed.select("band", *named("other")).join(hubs, "band").select("other", "other_copy", "other_n", "h")
             .groupBy("other", "other_copy").agg(F.max("h").alias("h")).select("other", "other_copy", "h.*")
             .where("hub <> other").drop("weight", "hub_n"))
    first = keep(_compared(pairs, texts, width, percent).select("other", "other_copy", "hub", "found.*"), "first-links")
    links = first.where("alike").select(F.col("hub").alias("hub_group"), F.col("other").alias("other_group"))
    groups = _merged(member.withColumn("group", F.col("doc_id")), links)

    # then the rest: documents of different groups that share a band or, where both met one hub, edits
    marks = first.select(F.col("other").alias("doc_id"), F.col("other_copy").alias("copy"), "alike", "edits", "telling",
                         F.when(F.col("edits").isNotNull(), F.col("hub")).alias("met"))
    groups = keep(groups.join(marks, ["doc_id", "copy"], "left"), "marked")
    both = ["hub", "hub_copy", "hub_group", "other", "other_copy", "other_group"]
    open_bands = (band.join(groups.select("doc_id", "copy", "group", "met"), ["doc_id", "copy"]))
    mixed = open_bands.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("band")
    open_bands = open_bands.join(mixed, "band", "left_semi")
    apart = f"hub_group < other_group AND {fits('hub', 'other')}"
    by_band = (open_bands.select("band", *named("hub", "group", "met")).join(open_bands.select("band", *named("other", "group", "met")), "band")
               .where(f"{apart} AND coalesce(hub_met <> other_met, true)"))
    # any `telling` edits of a document hit a shared one, so its rarest are looked up; those it has alone match nobody
    edited = groups.where("met IS NOT NULL")
    edits = edited.select("met", F.explode("edits").alias("edit"), "telling", *named("hub", "group"))
    spread = edits.groupBy("met", "edit").agg(F.count("*").alias("n"))
    rarest = F.row_number().over(Window.partitionBy("hub", "hub_copy").orderBy("n", "edit"))
    by_edit = (edits.join(spread, ["met", "edit"]).withColumn("place", rarest).where("place <= telling AND n > 1").drop("place", "telling", "n")
               .join(edited.where("NOT alike").select("met", F.explode("edits").alias("edit"), *named("other", "group")), ["met", "edit"])
               .where(f"hub_group <> other_group AND {fits('hub', 'other')}"))
    rest = _compared(by_band.select(*both).union(by_edit.select(*both)).distinct(), texts, width, percent)
    groups = _merged(groups.select("doc_id", "group").distinct(), rest.where("found.alike"))

    stand = sets.select(*same, F.col("s.doc_id").alias("doc_id")).join(groups, "doc_id", "left").select(
        *same, F.coalesce("group", "doc_id").alias("found")).groupBy(*same).agg(F.min("found").alias("found"))
    return (sketches.drop("bands", "copy").join(stand, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id")))
