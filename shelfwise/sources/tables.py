"""Readers for the retail tables.

Landed tables are Parquet files named ``<table>.parquet`` under one root
folder. CSV extracts carry no types, so they are read as text and cast by
column name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schemas import TABLE_SCHEMAS

TABLES = (
    "txn_lines", "stock_snapshots", "products", "shops", "fiscal_days",
    "landed_files", "feed_lines", "drop_controls", "store_plans",
)


def table_path(root: str, name: str) -> str:
    """The Parquet file of a landed table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table; Catalyst prunes its columns and pushes filters into the scan.

    Tables with a known layout are read with it, columns matched by name, so
    no job is spent inferring the schema from file footers.
    """
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   null_value: str | None = None, optional: tuple[str, ...] = ()) -> DataFrame:
    """A headered CSV extract typed by column name.

    Every column is read as text, then matched to ``schema`` by name without
    regard to case or order; one that is missing and not ``optional`` is an
    error. Text is kept as it is. Other values that do not parse become NULL; flags
    spelled ``TRUE``/``FALSE`` become 1/0 for integer columns. Columns the
    schema does not name pass through as text.
    """
    reader = spark.read.option("header", "true").option("inferSchema", "false").option("escape", '"')
    # an empty field is NULL and a quoted one ("") an empty text, unless a spelling for NULL is given
    reader = reader.option("nullValue", "\x01" if null_value is None else null_value)
    raw = reader.csv(path)
    by_name = {c.lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_name and f.name not in optional]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = by_name.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        if isinstance(field.dataType, T.StringType):
            cols.append(F.col(f"`{src}`").alias(field.name))
            continue
        text = F.trim(F.col(f"`{src}`"))
        if isinstance(field.dataType, (T.IntegerType, T.LongType)):
            flag = F.lower(text)
            value = (F.when(flag == "true", F.lit(1)).when(flag == "false", F.lit(0))
                     .otherwise(text.try_cast(field.dataType)))
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(text.try_cast(field.dataType).alias(field.name))
    named = {f.name.lower() for f in schema.fields}
    extra = [F.col(f"`{c}`") for c in raw.columns if c.lower() not in named]
    return raw.select(*cols, *extra)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Exposes DataFrames to SQL under the given names (session temporary views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def register_table_views(spark: SparkSession, root: str) -> list[str]:
    """Every landed table under ``root`` as a temporary view named like the table."""
    return register_views(spark, {name: read_table(spark, root, name) for name in TABLES})
