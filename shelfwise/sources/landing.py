"""The landing area of daily extracts: file manifest and the daily readiness gate.

Each day should bring five extracts, ``landing/daily/<t>_<date>.csv``, as a
file or as a folder of that name holding CSV pieces. The listing is a
table of paths, so both steps are ordinary DataFrame work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.schemas import EXTRACTS

# landing/daily/<extract>_<date>.csv, optionally followed by /<file> for a folder.
# The date is yyyyMMdd (compact) or yyyy-MM-d with the day not padded (dashed).
EXTRACT_PATTERN = (r"^landing/daily/(calendar|inventory|product|sales|store)_"
                   r"([0-9]{8}|[0-9]{4}-[0-9]{2}-[1-9][0-9]?)\.csv(/([^/]+))?$")


def list_files(spark: SparkSession, base: str) -> DataFrame:
    """The files under ``base`` as a listing: path relative to ``base``, size, modification time.

    Uses Spark's binary-file source without reading file contents, so the
    listing is spread over the cluster. Zero-byte files are not listed by
    that source, so they can never count toward the gate.
    """
    prefix = base.split(":", 1)[-1].rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
             .select("path", "length", "modificationTime"))
    start = F.instr("path", prefix) + len(prefix)
    return files.select(F.col("path").substr(start, F.length("path")).alias("path"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").alias("modified_at"))


def file_manifest(listing: DataFrame, *also: str) -> DataFrame:
    """Maps every listed path to its extract and date, and whether it counts toward the gate.

    A file inside an extract folder counts unless its name starts with
    ``_`` or ``.``; zero-byte entries never count. Columns named in ``also`` are kept.
    """
    path = F.col("path")
    matched = path.rlike(EXTRACT_PATTERN)
    raw_date = F.regexp_extract(path, EXTRACT_PATTERN, 2)
    compact = F.length(raw_date) == 8
    parsed = F.when(compact, F.try_to_date(raw_date, "yyyyMMdd")).otherwise(
        F.try_to_date(raw_date, "yyyy-MM-d"))
    valid = matched & parsed.isNotNull()
    inner = F.regexp_extract(path, EXTRACT_PATTERN, 4)
    in_folder = valid & (inner != "")
    counts = (valid & (F.col("size_bytes") > 0)
              & (~in_folder | ~(inner.startswith("_") | inner.startswith("."))))
    return listing.select(
        "path", "size_bytes",
        F.when(valid, F.regexp_extract(path, EXTRACT_PATTERN, 1)).alias("extract"),
        F.when(valid, parsed).alias("extract_date"),
        F.when(valid, F.when(compact, F.lit("compact")).otherwise(F.lit("dashed"))).alias("name_form"),
        F.coalesce(in_folder, F.lit(False)).alias("in_folder"),
        F.coalesce(counts, F.lit(False)).alias("counts"), *also,
    )


def feed_readiness(manifest: DataFrame) -> DataFrame:
    """Per extract date from the first to the last one seen: ready, missing extracts, paths.

    A date is ready when all five extracts count. ``table_paths`` maps each
    present extract to its file or folder, preferring the compact name when
    both forms are present. Every date in the span appears, even with nothing.
    """
    unit = F.regexp_extract("path", r"^(landing/daily/[^/]+\.csv)", 1)
    counted = manifest.where("counts").select(
        F.col("extract_date").alias("run_date"), "extract",
        F.struct(F.when(F.col("name_form") == "compact", 0).otherwise(1).alias("rank"),
                 unit.alias("path")).alias("choice"))
    per_extract = (counted.groupBy("run_date", "extract")
                   .agg(F.min("choice").getField("path").alias("path")))
    present = per_extract.groupBy("run_date").agg(
        F.collect_list(F.struct("extract", "path")).alias("entries"))
    span = counted.agg(F.min("run_date").alias("d0"), F.max("run_date").alias("d1"))
    days = span.where(F.col("d0").isNotNull()).select(
        F.explode(F.sequence("d0", "d1")).alias("run_date"))
    all_names = F.array(*[F.lit(n) for n in EXTRACTS])
    names = F.coalesce(F.transform("entries", lambda e: e["extract"]),
                       F.array().cast("array<string>"))
    paths = F.coalesce(F.map_from_entries("entries"), F.create_map().cast("map<string,string>"))
    return (days.join(present, "run_date", "left")
            .select("run_date",
                    (F.size(names) == len(EXTRACTS)).alias("ready"),
                    F.array_sort(F.array_except(all_names, names)).alias("missing_tables"),
                    paths.alias("table_paths")))


def gate_decisions(readiness: DataFrame) -> DataFrame:
    """Per date, what the gate does: ``launch`` with the paths as JSON, or ``alert``.

    The alert message names the missing extracts of that date.
    """
    message = F.concat(F.lit("Daily extracts for "), F.date_format("run_date", "yyyy-MM-dd"),
                       F.lit(" are incomplete; missing: "), F.array_join("missing_tables", ", "))
    return readiness.select(
        "run_date",
        F.when(F.col("ready"), F.lit("launch")).otherwise(F.lit("alert")).alias("action"),
        F.when(F.col("ready"), F.to_json("table_paths")).otherwise(message).alias("payload"))


def dispatch_gate(readiness: DataFrame, run_date: dt.date | str,
                  launch: Callable[[str], None], alert: Callable[[str], None]) -> str:
    """Runs the gate for one date: calls ``launch(json_paths)`` or ``alert(message)``.

    Only the one decision row of ``run_date`` reaches the driver. A date
    outside the listing's span has no extracts at all and raises an alert.
    """
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    row = gate_decisions(readiness).where(F.col("run_date") == F.lit(day)).first()
    if row is None:
        alert(f"Daily extracts for {day.isoformat()} are incomplete; missing: {', '.join(EXTRACTS)}")
        return "alert"
    (launch if row["action"] == "launch" else alert)(row["payload"])
    return row["action"]


def arrival_lateness(manifest: DataFrame, listing: DataFrame, deadline_hour: int = 3) -> DataFrame:
    """When each extract of each day landed, against a deadline hour on its own date (UTC).

    An extract landed when its last counting file did (a folder lands with
    its last piece); ``minutes_late`` is 0 for an extract on time.
    """
    unit = F.regexp_extract("path", r"^(landing/daily/[^/]+\.csv)", 1)
    counted = (manifest.where("counts").join(listing.select("path", "modified_at"), "path")
               .select(F.col("extract_date").alias("run_date"), "extract", "name_form",
                       unit.alias("unit"), "modified_at"))
    per_unit = counted.groupBy("run_date", "extract", "name_form", "unit").agg(
        F.max("modified_at").alias("landed_at"))
    chosen = (per_unit.groupBy("run_date", "extract")
              .agg(F.min(F.struct(F.when(F.col("name_form") == "compact", 0).otherwise(1),
                                  "unit", "landed_at")).alias("_c"))
              .select("run_date", "extract", F.col("_c.unit").alias("path"),
                      F.col("_c.landed_at").alias("landed_at")))
    deadline = F.unix_date("run_date") * F.lit(86_400_000_000) + deadline_hour * 3_600_000_000  # microseconds, UTC
    late = F.floor((F.unix_micros("landed_at") - deadline) / 60_000_000)
    return chosen.select("run_date", "extract", "path", "landed_at",
                         F.greatest(late, F.lit(0)).cast("bigint").alias("minutes_late"),
                         (F.unix_micros("landed_at") <= deadline).alias("on_time"))


def decisions_at_deadline(manifest: DataFrame, listing: DataFrame, deadline_hour: int = 3) -> DataFrame:
    """The gate's action for each date, by what had landed at the deadline hour (UTC) of that date.

    One row per date from the first to the last with any landed extract:
    ``launch`` with the extracts' paths as JSON when all five were there,
    else ``alert`` with the missing ones. Later arrivals change nothing.
    """
    deadline = F.unix_date("extract_date") * F.lit(86_400_000_000) + deadline_hour * 3_600_000_000
    seen = (manifest.join(listing.select("path", "modified_at"), "path")
            .where(F.unix_micros("modified_at") <= deadline).drop("modified_at"))
    ready = feed_readiness(seen).select("run_date", "ready", "missing_tables", "table_paths")
    days = feed_readiness(manifest).select("run_date").join(ready, "run_date", "left")
    launched = F.coalesce("ready", F.lit(False))
    paths = F.struct(*(F.col("table_paths")[name].alias(name) for name in sorted(EXTRACTS)))
    return days.select(
        "run_date", F.when(launched, "launch").otherwise("alert").alias("action"),
        F.coalesce("missing_tables", F.array(*(F.lit(x) for x in sorted(EXTRACTS)))).alias("missing_tables"),
        F.when(launched, F.to_json(F.struct(paths.alias("conf")))).alias("launch_conf"))
