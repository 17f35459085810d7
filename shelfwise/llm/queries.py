"""The corpus operators applied to whole tables of documents and embeddings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import fingerprints, language_id, merkle, ngram_model, packing, quality, token_files, tokens, topk, whitening
from shelfwise.llm.minhash_dedup import near_duplicates
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.repeated_bytes import remove_repeated_bytes
from shelfwise.llm.storage import documents
from shelfwise.llm.substring_dedup import remove_repeated_passages
from shelfwise.session import run_folder

SPACE = r"[\x20\x09-\x0D]+"


def _share(parts: int) -> Column:
    """A number from 0 to ``parts`` - 1 that splits documents for training and testing."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Words that every document keeps once passages of smaller ``doc_id``s are gone, as counts and a digest."""
    kept = remove_repeated_passages(documents(spark, root).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), SPACE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return mix_sources(documents(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_output(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token ids written to seekable files and read back: place, number and checksum."""
    files = token_files.write_token_files(documents(spark, root), run_folder(spark, "token-files"),
                                          tokens.vocabulary("byte_bpe_50k.json"), end=2)
    return token_files.read_token_files(files).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edit that ends in the next document's beginning."""
    docs = fingerprints.with_next_text(documents(spark, root))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    found = fingerprints.compare_versions("text", "edited", "next_text")
    return docs.withColumn("edited", edited).withColumn("found", found).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.col("found.fingerprints")[0].alias("fingerprint"), F.col("found.fingerprints")[1].alias("edited_fingerprint"),
        F.col("found.likeness")[0].alias("near_edited"), F.col("found.likeness")[1].alias("near_next"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of good quality for every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where("quality IS NOT NULL").select("doc_id", "quality")
    vectors = quality.learn_word_vectors(docs)
    network = quality.learn_quality(quality.draw_labelled(docs.where(_share(5) != 0), labels), vectors)
    return (docs.select("doc_id", (_share(5) == 0).alias("held_out"), quality.quality("text", vectors, network).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a word-pair model of four fifths of them."""
    docs = documents(spark, root).select("doc_id", "text")
    model = ngram_model.train(docs.where(_share(5) != 1))
    found = ngram_model.log_probability("text", model)
    return docs.select("doc_id", (_share(5) == 1).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.n_tokens", "found.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "found.base_score", "found.score")


def text_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = documents(spark, root)
    languages = language_id.learn_languages(docs.where(_share(4) != 2))
    return docs.select("doc_id", (_share(4) == 2).alias("held_out"), language_id.language("text", languages).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85 per cent or more."""
    found = near_duplicates(documents(spark, root), width=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with checksums."""
    found = packing.pack_documents(documents(spark, root), tokens.vocabulary("word_bpe_49k.json"), end=1)
    return found.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    return topk.top_products(vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("v")), "vec_id % 50 = 0")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's 16 leading components, scaled to unit variance, with the fit's quality."""
    vectors = spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")
    sound = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long") + 1_000_000)
    vectors = vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", whole.alias("v"))
    fit = whitening.learn_whitening(vectors)
    if fit is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double")
    explained = F.array(*(F.lit(float(e / fit.trace)) for e in fit.values)).cast("array<double>")
    found = vectors.select("vec_id", whitening.whitened("v", fit).alias("w")).where("w IS NOT NULL")
    return found.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(fit.identity_error).alias("identity_error"))


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle proof of every document, checked against a copy in which every fifth text lost its capitals."""
    docs = documents(spark, root)
    fields = lambda text: merkle.digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars")), text)
    tampered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaves = docs.select("doc_id", "source", fields(F.col("text")).alias("leaf"),
                         F.when(_share(5) == 0, fields(tampered)).otherwise(fields(F.col("text"))).alias("seen"))
    return merkle.prove(leaves, "doc_id", "leaf").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.lower(F.hex("proof")), 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that every document keeps once strings of 100 bytes that occur earlier are gone, as counts and a digest."""
    kept = remove_repeated_bytes(documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
