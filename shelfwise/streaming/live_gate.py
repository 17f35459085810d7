"""Gate on a stream of landed files: launch a date's build with its last extract, alert at 03:00 UTC if one is missing.

Spark keeps the earliest landing of every extract and date as the state of a
streaming aggregation, so neither the order of arrival nor a restart changes
it. A launch request or an alert is written once: each write is one file, and
dates that have theirs are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.schemas import EXTRACTS
from shelfwise.sources.landing import file_manifest
from shelfwise.sources.publish import path_exists, write_partitions

DAY, HOUR = 86_400_000_000, 3_600_000_000  # microseconds
LANDINGS = "run_date date, extract string, landed_at timestamp, path string, batch_id long, slot int"
MESSAGES = {"launch": "run_date date, launched_at timestamp, paths map<string,string>",
            "alert": "run_date date, alerted_at timestamp, missing_tables array<string>"}


def landings(listing: DataFrame) -> DataFrame:
    """When and where each extract of each date landed first; a landing after its date has ended is NULL."""
    counted = file_manifest(listing, "modified_at").where("counts")
    in_time = F.unix_micros("modified_at") < (F.unix_date("extract_date") + 1) * F.lit(DAY)
    unit = F.regexp_extract("path", r"^(landing/daily/[^/]+\.csv)", 1)
    first = F.min(F.when(in_time, F.struct("modified_at", unit.alias("path"))))
    return (counted.groupBy(F.col("extract_date").alias("run_date"), "extract").agg(first.alias("first"))
            .select("run_date", "extract", F.col("first.modified_at").alias("landed_at"), "first.path"))


def outcomes(landed: DataFrame, now: dt.datetime | None = None, deadline_hour: int = 3) -> DataFrame:
    """Per date, when its alert was due and for which extracts, and when its build could start.

    Covers the dates from the first to the last seen, and on to that of ``now`` (UTC) if given.
    """
    due = lambda: F.unix_date("run_date") * F.lit(DAY) + deadline_hour * HOUR
    found = landed.groupBy("run_date").agg(
        F.collect_list(F.when(F.unix_micros("landed_at") <= due(), F.col("extract"))).alias("on_time"),
        F.count("landed_at").alias("n"), F.max("landed_at").alias("last"),
        F.map_from_entries(F.collect_list(F.when(F.col("landed_at").isNotNull(), F.struct("extract", "path")))).alias("paths"))
    span = landed.agg(F.min("run_date").alias("a"), F.max("run_date").alias("b")).where("a IS NOT NULL")
    end = F.greatest("b", F.lit(now.date())) if now else F.col("b")
    names = F.array(*(F.lit(x) for x in sorted(EXTRACTS)))
    missing = F.array_except(names, F.coalesce("on_time", F.array().cast("array<string>")))
    return (span.select(F.explode(F.sequence("a", end)).alias("run_date")).join(found, "run_date", "left")
            .select("run_date", F.when(F.size(missing) > 0, F.timestamp_micros(due())).alias("alerted_at"),
                    missing.alias("missing_tables"), F.when(F.col("n") == len(EXTRACTS), F.col("last")).alias("launched_at"), "paths"))


def send(spark: SparkSession, found: DataFrame, out: str, now: dt.datetime | None = None) -> None:
    """Writes the launch requests and alerts that are due and haven't been written yet.

    With ``now`` (UTC), alerts wait for their hour. There is one row a date at most, so one file holds them;
    only these rows meet in one task, the joins before it are spread.
    """
    for kind, schema in MESSAGES.items():
        when = f"{kind}ed_at"
        due = found.where(F.col(when).isNotNull())
        if now:
            due = due.where(F.unix_micros(when) <= int(now.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000))
        path = f"{out}/{kind}"
        if not path_exists(spark, path):
            spark.createDataFrame([], schema).write.parquet(path)
        new = due.join(spark.read.schema(schema).parquet(path).select("run_date"), "run_date", "left_anti")
        rows = new.select(*spark.createDataFrame([], schema).columns).repartition(1).persist()
        if not rows.isEmpty():
            rows.write.mode("append").parquet(path)
        rows.unpersist()


def read_landings(spark: SparkSession, out: str) -> DataFrame:
    """The landings as of the last finished batch."""
    kept = spark.read.schema(LANDINGS).parquet(f"{out}/landings")
    last = kept.agg(F.max("batch_id")).first()[0]
    return kept.where(F.col("batch_id") == last).drop("batch_id", "slot")


def start(spark: SparkSession, listing: DataFrame, out: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Starts the gate on a stream of landed files.

    With ``every`` (such as ``1 minute``) it runs on and sends messages by the
    clock, also when nothing lands. Otherwise it takes in what has arrived and stops; then call ``send``.
    """
    if every:  # a clock's rows match no extract, but they start a batch
        tick = spark.readStream.format("rate").load()
        listing = listing.unionByName(tick.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in listing.schema)))

    def process(batch: DataFrame, batch_id: int) -> None:
        # two places by turns: the last finished state stays readable while the next is written
        write_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")).withColumn("slot", F.lit(batch_id % 2)),
                         f"{out}/landings", ["slot"])
        if every:
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            send(batch.sparkSession, outcomes(read_landings(batch.sparkSession, out), now), out, now)

    writer = landings(listing).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(process)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
