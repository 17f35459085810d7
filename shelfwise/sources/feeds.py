"""Raw CSV drops, one physical line per row, parsed by header name into typed rows.

Store groups send ``sales_<yyyyMMdd>.csv`` and ``inventory_<yyyyMMdd>.csv``
files whose header order, case, line endings and quoting vary. Parsing is
built from column expressions: each line is cleaned (byte-order mark and
carriage return dropped), split on commas outside double quotes, and each
field is found by the position of its name in the file's own header. The
header is joined to its file's lines by file name, so a file never has to
sit in one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    blank_to_null,
    parse_date,
    parse_decimal,
    parse_flag,
    parse_integer,
)
from shelfwise.schemas import INVENTORY_FEED_COLUMNS, SALES_FEED_COLUMNS
from shelfwise.sources.publish import delete_path, path_exists

KINDS = {"sales": SALES_FEED_COLUMNS, "inventory": INVENTORY_FEED_COLUMNS}


def file_pattern(kind: str) -> str:
    """File names of one kind of drop, ``<kind>_<yyyyMMdd>.csv``, capturing the date."""
    return rf"{kind}_([0-9]{{8}})\.csv$"


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r\\z", "")


def split_fields(text: Column) -> Column:
    """Comma-separated fields, commas inside double quotes kept, quotes dropped.

    Splitting on the quote character gives pieces that alternate outside and
    inside quotes (a quote left open runs to the end of the line). Folding
    over them, an inside piece extends the current field, and an outside
    piece is split on commas: its first part extends the current field and
    each further part starts a new one. This is linear in the line length,
    so even very long junk lines parse without deep regex backtracking.
    Lines without a quote, most of them, take a plain comma split.
    """
    pieces = F.split(text, '"', -1)
    indexed = F.transform(pieces, lambda p, i: F.struct(p.alias("p"), i.alias("i")))

    def fold(acc, x):
        head = F.slice(acc, 1, F.size(acc) - 1)
        last = F.element_at(acc, -1)
        parts = F.split(x["p"], ",", -1)
        inside = F.concat(head, F.array(F.concat(last, x["p"])))
        outside = F.concat(head, F.array(F.concat(last, F.element_at(parts, 1))),
                           F.slice(parts, 2, F.size(parts) - 1))
        return F.when(x["i"] % 2 == 1, inside).otherwise(outside)

    quoted = F.aggregate(indexed, F.array(F.lit("")), fold)
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(quoted)


def _typed(kind: str, name: str, value: Column) -> Column:
    if name in ("trans_id", "prod_key", "store_key"):
        return parse_integer(value)
    if name in ("trans_dt", "cal_dt", "next_delivery_dt"):
        return parse_date(value)
    if name == "trans_time":
        return value
    if name == "out_of_stock_flg":
        return parse_flag(value).cast("int")
    if name == "promotion_flg":
        return parse_flag(value)
    return parse_decimal(value)


def parse_feed(feed_lines: DataFrame, kind: str) -> DataFrame:
    """Every line of the ``kind`` drops with its outcome.

    Columns: ``source_file``, ``line_no``, ``line`` (raw), ``header_ok``,
    ``status`` (``header``, ``blank``, ``loaded`` or ``quarantined``),
    ``reason`` for quarantined lines (``bad_header``, ``field_count``), the
    typed columns (set for loaded lines) and ``null_cells``.
    """
    columns = KINDS[kind]
    expected = F.array(*[F.lit(c) for c in sorted(columns)])
    raw = feed_lines.where(F.col("source_file").rlike(file_pattern(kind)))
    split = lambda df: (df.withColumn("_text", clean_line(F.col("line")))
                        .withColumn("_fields", split_fields(F.col("_text"))))
    headers = (split(raw.where(F.col("line_no") == 1))
               .select("source_file",
                       F.transform("_fields", lambda x: F.lower(F.trim(x))).alias("_names")))
    headers = headers.withColumn("_header_ok", F.array_sort("_names") == expected)
    # lines meet their header as they came and are split afterwards, so a shuffle moves each text once
    joined = split(raw.join(headers, "source_file", "left"))
    header_ok = F.coalesce(F.col("_header_ok"), F.lit(False))
    blank = F.col("_text") == ""
    wrong_count = F.size("_fields") != F.size("_names")
    status = (F.when(F.col("line_no") == 1, F.lit("header"))
              .when(blank, F.lit("blank"))
              .when(~header_ok | wrong_count, F.lit("quarantined"))
              .otherwise(F.lit("loaded")))
    reason = (F.when(F.col("line_no") == 1, F.when(~header_ok, F.lit("bad_header")))
              .when(blank, F.lit(None))
              .when(~header_ok, F.lit("bad_header"))
              .when(wrong_count, F.lit("field_count")))
    staged = joined.select("source_file", "line_no", "line", header_ok.alias("header_ok"),
                           status.alias("status"), reason.alias("reason"), "_fields", "_names")
    loaded = F.col("status") == "loaded"
    values = []
    for name in columns:
        raw = blank_to_null(F.element_at("_fields", F.array_position("_names", F.lit(name)).cast("int")))
        values.append(F.when(loaded, _typed(kind, name, raw)).alias(name))
    typed = staged.select("source_file", "line_no", "line", "header_ok", "status", "reason", *values)
    nulls = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    return typed.withColumn("null_cells", F.when(loaded, nulls).otherwise(F.lit(0)))


def typed_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """The loaded lines as typed rows: file, line number and the feed's columns."""
    return (parsed.where(F.col("status") == "loaded")
            .select("source_file", "line_no", *KINDS[kind]))


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines sent to quarantine, a bad header included, with the raw text and reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("source_file", "line_no", F.col("line").alias("raw_text"), "reason"))


def quality_report(feed_lines: DataFrame) -> DataFrame:
    """Per drop file: lines read, loaded, quarantined and blank, header state, NULL cells."""
    reports = []
    for kind in KINDS:
        parsed = parse_feed(feed_lines, kind)
        reports.append(
            parsed.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.bool_or(F.col("header_ok")).alias("header_ok"),
                 F.count(F.when(F.col("status") == "loaded", 1)).alias("loaded"),
                 F.count(F.when((F.col("status") == "quarantined"), 1)).alias("quarantined"),
                 F.count(F.when(F.col("status") == "blank", 1)).alias("blank"),
                 F.sum("null_cells").cast("bigint").alias("null_cells"))
            .select("source_file", F.lit(kind).alias("kind"),
                    F.try_to_date(F.regexp_extract("source_file", file_pattern(kind), 1), "yyyyMMdd")
                    .alias("file_date"),
                    "n_lines", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
                    "loaded", "quarantined", "blank", "null_cells"))
    return reports[0].unionByName(reports[1])


def load_feed(spark: SparkSession, feed_lines: DataFrame, kind: str, staging_root: str,
              quarantine_root: str, load_id: str | None = None) -> DataFrame:
    """Appends the typed rows of a load to the staging table and its rejects to quarantine.

    Each load writes under its own ``load_id`` partition, so appending is
    safe to retry: a rerun of the same ``load_id`` replaces its partition.
    Returns the rows staged by this load, read back from the staging table.
    """
    load_id = load_id or uuid.uuid4().hex
    parsed = parse_feed(feed_lines, kind)
    stage = f"{staging_root}/_parsed/{load_id}"
    parsed.write.mode("overwrite").parquet(stage)
    parsed = spark.read.parquet(stage)
    (quarantined_lines(parsed).withColumn("load_id", F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(quarantine_root))
    (typed_rows(parsed, kind).withColumn("load_id", F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_id").parquet(staging_root))
    delete_path(spark, stage)
    schema = typed_rows(parsed, kind).schema.add("load_id", "string")  # a load without rows leaves no file to read it from
    staged = spark.read.schema(schema).parquet(staging_root).where(F.col("load_id") == load_id)
    return staged.select("source_file", "line_no", *KINDS[kind])


def drop_status(feed_lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Per drop: rows received against the count that its sender declared last, and what follows."""
    row = (F.col("line_no") > 1) & (F.regexp_replace("line", "\r\\z", "") != "")
    received = feed_lines.groupBy("source_file").agg(F.count(F.when(row, 1)).alias("received_rows"))
    declared = (controls.groupBy("source_file")
                .agg(F.max(F.struct("exported_at", "row_count"))["row_count"].alias("declared_rows")))
    got, said = F.col("received_rows"), F.col("declared_rows")
    return (received.join(declared, "source_file", "full")
            .select("source_file", "declared_rows", "received_rows",
                    F.when(got.isNull(), "not_arrived").when(said.isNull(), "no_count")
                    .when(got < said, "short").when(got > said, "over").otherwise("complete").alias("status")))


def load_complete_drops(spark: SparkSession, feed_lines: DataFrame, controls: DataFrame, out: str) -> DataFrame:
    """Loads the drops that arrived whole and holds the others back.

    Typed rows go to ``<out>/<kind>/staging``. A drop that is there already, or
    was loaded without giving a row, is not loaded again, so the job can be run after
    every arrival. The outcome of every drop is stored in ``<out>/drops`` and returned.
    """
    status = drop_status(feed_lines, controls).persist()
    complete = status.where("status = 'complete'").select("source_file")
    if path_exists(spark, f"{out}/drops"):
        done = spark.read.schema("source_file string, status string").parquet(f"{out}/drops").where("status = 'complete'")
        complete = complete.join(done, "source_file", "left_anti")
    counts = []
    for kind in KINDS:
        staging = f"{out}/{kind}/staging"
        staged = lambda: spark.read.schema("source_file string").parquet(staging)
        wanted = complete
        if path_exists(spark, staging):
            wanted = complete.join(staged().distinct(), "source_file", "left_anti")
        load_feed(spark, feed_lines.join(wanted, "source_file", "left_semi"), kind, staging, f"{out}/{kind}/quarantine")
        counts.append(staged().groupBy("source_file").agg(F.count("*").alias("n")))
    loaded = F.when(F.col("status") == "complete", F.col("n"))
    (status.join(counts[0].union(counts[1]), "source_file", "left")
     .select(*status.columns, F.coalesce(loaded, F.lit(0)).cast("long").alias("loaded_rows"))
     .write.mode("overwrite").parquet(f"{out}/drops"))
    status.unpersist()
    return spark.read.parquet(f"{out}/drops")
