"""Intermediate tables and files that every machine of the cluster can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.session import run_folder


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Writes a table to the cluster's shared folder and reads it back.

    What follows starts from these files, so a lost executor costs no
    recomputation of the steps before. They stay on disk beside what later
    steps shuffle, so they are compressed with zstandard, which takes a third
    off texts compared with Parquet's usual way.
    """
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
