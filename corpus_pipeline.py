"""From raw documents to packed training sequences, stage by stage.

    python corpus_pipeline.py FOLDER_WITH_DOCUMENTS

Each stage's result is written as Parquet to the cluster's shared folder, and
the next stage starts from there.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import tokens
from shelfwise.llm.language_id import language, learn_languages
from shelfwise.llm.minhash_dedup import near_duplicates
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.storage import documents, keep
from shelfwise.llm.substring_dedup import remove_repeated_passages


def _small_batches(spark: SparkSession) -> None:
    """Has Spark hand texts to its Python workers 4 MB at a time instead of 64.

    Rows are long here, and a batch is held several times over: by Spark, by the
    worker, and as its result. The setting stays with the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents whose language can't be told, such as those without letters.

    Languages are learnt from the documents that name one; if none does, all stay.
    """
    _small_batches(spark)
    languages = learn_languages(docs)
    if not languages:
        return docs
    return docs.where(language("text", languages)["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row, that with the smallest ``doc_id``, of each group of near duplicates.

    Rows are judged one by one, so different texts that share a ``doc_id`` can
    be in different groups. Repeated rows of a text without words are a group,
    too. Rows without ``doc_id`` can't be in a group and stay.
    """
    _small_batches(spark)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    # numbers are written with the rows, as a second reading could number them otherwise
    rows = keep(docs.select(F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("copy"),
                            F.xxhash64(F.to_json(F.struct(*others))).alias("rest"), F.struct(*columns).alias("doc")), "rows")
    named = rows.where("doc.doc_id IS NOT NULL")
    found = near_duplicates(named.select(F.col("row").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row")
    wordless = F.col("n_shingles") == 0
    first = (named.select("row", "copy", "rest", "doc.doc_id").join(found, "row")
             .groupBy(F.when(~wordless, F.col("component_id")).alias("group"), F.when(wordless, F.struct("doc_id", "copy")).alias("same"))
             .agg(F.min(F.struct("doc_id", "copy", "rest", "row")).alias("first")).select("first.row"))
    return named.join(first, "row", "left_semi").union(rows.where("doc.doc_id IS NULL")).select("doc.*")


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes passages of 50 words or more out of all documents but the first that has them.

    A document of which nothing stays goes.
    """
    _small_batches(spark)
    cut = remove_repeated_passages(docs)
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return (cut.where("n_removed = 0 OR n_removed < n_words")
            .select(*(F.when(F.col("n_removed") > 0, changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(f"`{c}`")
                      for c in docs.columns)))


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats or leaves out documents so that sources have their shares of the words."""
    copies = mix_sources(docs).where("copies > 0").select("doc_id", "copy", "source", "copies").distinct()
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))  # whatever its columns are called
    same = (F.col("doc.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("doc.text") == F.col("c.copy"))
            & F.col("doc.source").eqNullSafe(F.col("c.source")))
    return rows.join(copies.alias("c"), same).select("doc", F.explode(F.sequence(F.lit(1), F.col("c.copies")))).select("doc.*")


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048."""
    _small_batches(spark)
    return pack_documents(docs, tokens.vocabulary("word_bpe_49k.json"), end=1)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", new_passages),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    from shelfwise.session import build_session

    run(build_session("corpus"), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
