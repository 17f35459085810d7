"""Sinks: the published fact, dimension snapshots, dated exports and upserts.

Published tables are Parquet folders partitioned by column value, so a
rerun replaces only its own partitions (dynamic partition overwrite) and a
reader filtering on the partition column reads only matching folders.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import yyyymmdd

# Headered CSV that reads back as it was: nothing is trimmed, quotes are doubled, timestamps keep their microseconds.
CSV_OPTIONS = {"header": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "escape": '"', "compression": "none"}
PIECE_ROWS = 1_000_000  # a compressed piece is read by one task


def write_fact(fact: DataFrame, root: str, run_date: dt.date | str, files: int | None = None) -> str:
    """Writes the fact as gzip Parquet under ``root/date=yyyyMMdd``; other dates are kept.

    Rows are sorted by week and store inside each file so that readers
    filtering on them skip row groups. ``files`` caps the file count when a
    consumer needs few files; by default every task writes its own.
    """
    out = fact.withColumn("date", F.lit(yyyymmdd(run_date)))
    if files:
        out = out.repartition(files)
    (out.sortWithinPartitions("yr_num", "wk_num", "store_key")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "gzip").partitionBy("date").parquet(root))
    return f"{root}/date={yyyymmdd(run_date)}"


def write_dimension(df: DataFrame, root: str, name: str, run_date: dt.date | str) -> int:
    """Writes a dimension unchanged as headered CSV under ``root/name/date=yyyyMMdd``.

    Returns the number of data rows written, observed during the write.
    """
    path = f"{root}/{name}/date={yyyymmdd(run_date)}"
    return _write_counted(df, lambda out: out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def _write_counted(df: DataFrame, write) -> int:
    """Runs ``write`` on ``df`` and returns the rows it wrote, counted in the same pass."""
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
    return int(seen.get["rows"])


def export_csv(df: DataFrame, root: str, name: str, as_of: dt.date | str,
               single_file: bool = True, compression: str = "none") -> int:
    """Writes ``root/<name>_<yyyyMMdd>.csv`` as headered CSV, by default uncompressed, replacing it.

    Spark writes a folder of that name. With ``single_file`` it holds one
    data file, written by one task, which suits dimensions. Pass
    ``single_file=False`` for tables that grow, so that every task writes a
    piece, or several of a million rows (the daily gate accepts both). Returns the number of data rows
    written, observed during the write.
    """
    path = f"{root}/{name}_{yyyymmdd(as_of)}.csv"

    def write(out: DataFrame) -> None:
        out = out.repartition(1) if single_file else out
        options = CSV_OPTIONS | {"compression": compression, "maxRecordsPerFile": 0 if single_file else PIECE_ROWS}
        out.write.mode("overwrite").options(**options).csv(path)
    return _write_counted(df, write)


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    as_of: dt.date | str, date_columns: dict[str, str] | None = None,
                    single_file: bool = False, compression: str = "none") -> DataFrame:
    """Exports named tables as of a cut-off into ``<name>_<yyyyMMdd>.csv`` each.

    Tables named in ``date_columns`` keep rows dated on or before ``as_of``
    (NULL dates drop, filter pushed into the source) and are written in pieces
    by all tasks, unless ``single_file``; the others go whole, in one file each.
    Returns ``(table_name, row_count)``, one row per export.
    """
    cut = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    counts = []
    for name, df in tables.items():
        col = (date_columns or {}).get(name)
        if col:
            df = df.where(F.col(col) <= F.lit(cut))
        counts.append((name, export_csv(df, root, name, cut, single_file or not col, compression)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def register_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                   partition_col: str = "date") -> DataFrame:
    """Registers the folder as an external table partitioned by ``partition_col``.

    The partition column is declared as text, so ``date=20240105`` is never
    read as a number. A registered table stays as it is and gets the partitions
    written since. A name that belongs to another folder is an error.
    """
    if spark.catalog.tableExists(name):
        about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if _plain(about.get("Location", "")) != _plain(path):
            raise ValueError(f"table {name} already stands for {about.get('Location')}, not {path}")
        spark.catalog.recoverPartitions(name)
        return spark.table(name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                     if f.name != partition_col)
    spark.sql(f"CREATE TABLE {name} ({cols}, `{partition_col}` string) USING parquet "
              f"PARTITIONED BY (`{partition_col}`) LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _plain(path: str) -> str:
    """A folder's address without the ways to write a local one."""
    return re.sub(r"^file:/*", "/", path).rstrip("/")


def partition_values(spark: SparkSession, name: str, partition_col: str = "date") -> DataFrame:
    """The partition values of a registered table, from the catalog, without reading data."""
    return spark.sql(f"SHOW PARTITIONS {name}").select(
        F.regexp_extract("partition", f"{partition_col}=([^/]*)", 1).alias(partition_col))


def read_published(spark: SparkSession, name: str, date: dt.date | str | None = None,
                   partition_col: str = "date") -> DataFrame:
    """One partition of a registered table: ``date``, or the latest one when omitted.

    Every partition holds the full history up to its run date, so reading
    one partition counts each row once. The latest value is taken from the
    catalog; the filter on it prunes all other partitions.
    """
    if date is None:
        latest = partition_values(spark, name, partition_col).agg(
            F.max(partition_col).alias("d")).first()["d"]
        if latest is None:
            return spark.table(name).limit(0)
        value = latest
    else:
        value = yyyymmdd(date)
    return spark.table(name).where(F.col(partition_col) == F.lit(value))


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Writes rows to a new folder and reads them back, so that what follows doesn't compute them again."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def delete_path(spark: SparkSession, path: str) -> None:
    """Removes a folder this library wrote earlier in the same run (a stage)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the session can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system the session can reach."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def write_partitions(df: DataFrame, table_path: str, partition_cols: list[str],
                     compression: str | None = None) -> None:
    """Overwrites the partitions present in ``df``, leaving the others untouched.

    Rows are rebalanced by partition value first, so each partition is
    written by few tasks instead of a file from every task; adaptive
    execution splits a partition that is too large and packs small ones.
    """
    writer = (df.hint("rebalance", *partition_cols).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic"))
    if compression:
        writer = writer.option("compression", compression)
    writer.partitionBy(*partition_cols).parquet(table_path)


def partition_filter(partition_cols: list[str], values: list[tuple]):
    """A filter on partition columns matching any of ``values``, NULL-safe.

    Built from literals, so Spark prunes the scan to exactly those partition
    folders. The values are the partitions one merge touches (weeks or
    months), a short list however large the table.
    """
    cond = F.lit(False)
    for row in values:
        match = F.lit(True)
        for c, v in zip(partition_cols, row):
            match = match & F.col(c).eqNullSafe(F.lit(v))
        cond = cond | match
    return cond


def upsert_partitions(spark: SparkSession, updates: DataFrame, table_path: str,
                      keys: list[str], partition_cols: list[str], schema: T.StructType) -> None:
    """Merges ``updates`` into a partitioned Parquet table, rewriting only touched partitions.

    Rows of touched partitions whose key is not in ``updates`` are kept;
    rows with an updated key are replaced; other partitions are not read or
    written: the touched partition values (a short list) come to the driver
    and prune the scan. ``updates`` is computed once and kept (memory, then
    disk) for the merge; a lost executor's share is recomputed from lineage.
    Keys compare NULL-safely. The merged partitions are first staged
    in a hidden folder of this run, so the overwrite never reads what it
    replaces; the stage is removed afterwards. Re-running the same merge
    gives the same table.
    """
    cols = [f.name for f in schema.fields]
    updates = updates.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if path_exists(spark, table_path):
            touched = [tuple(r) for r in updates.select(*partition_cols).distinct().collect()]
            if not touched:
                return
            in_touched = spark.read.schema(schema).parquet(table_path).where(
                partition_filter(partition_cols, touched))
            upd_keys = updates.select(*keys)
            kept = in_touched.join(upd_keys, [in_touched[c].eqNullSafe(upd_keys[c]) for c in keys],
                                   "left_anti")
            merged = kept.unionByName(updates)
        else:
            merged = updates
        stage = f"{table_path}/_staging/{uuid.uuid4().hex}"
        merged.write.mode("overwrite").parquet(stage)
    finally:
        updates.unpersist()
    write_partitions(spark.read.schema(schema).parquet(stage), table_path, partition_cols)
    delete_path(spark, stage)


def write_marker(spark: SparkSession, path: str, value: str) -> None:
    """Records a small text value (such as a high-water mark) as a one-row table."""
    spark.createDataFrame([(value,)], "value string").coalesce(1).write.mode("overwrite").json(path)


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The value recorded by ``write_marker``, or None when none was written."""
    if not path_exists(spark, path):
        return None
    row = spark.read.schema("value string").json(path).first()
    return None if row is None else row["value"]
