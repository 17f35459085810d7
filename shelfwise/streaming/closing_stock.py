"""Streaming weekly closing stock and out-of-stock days per fiscal week, store and product.

Snapshots arrive as a stream, corrections and repeats included, in any
order. Which version of a store-product-day wins depends on every version
ever seen, and the weekly values on every kept day of the week, so the
stream keeps that state in a table of the current version per day,
bucketed by calendar week (see ``merge_snapshots``), rather than in
operator state. Each micro-batch merges its rows, recomputes the week keys it
touched from the current table and upserts them into a week-partitioned
sink. Every step is a max or a replace, so replaying a batch after a
failure changes nothing; the checkpoint records which input was consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.metrics import stock_by_week
from shelfwise.operators.prepare import reduce_snapshots, with_week
from shelfwise.plans.publishing import bucket_of, merge_snapshots, read_current_snapshots
from shelfwise.schemas import WEEK_KEY
from shelfwise.sources.publish import upsert_partitions

K = WEEK_KEY

SINK_SCHEMA = T.StructType([
    T.StructField("yr_num", T.IntegerType()),
    T.StructField("wk_num", T.IntegerType()),
    T.StructField("store_key", T.LongType()),
    T.StructField("prod_key", T.LongType()),
    T.StructField("closing_dt", T.DateType()),
    T.StructField("inventory_on_hand_qty", T.DecimalType(18, 2)),
    T.StructField("inventory_on_order_qty", T.DecimalType(18, 2)),
    T.StructField("no_stock_instances", T.LongType()),
])


def _process(state_root: str, sink_path: str, calendar: DataFrame):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        merge_snapshots(spark, batch, state_root, keep_versions=False)
        touched = with_week(batch.select("cal_dt", "store_key", "prod_key"), calendar,
                            "cal_dt").select(*K).distinct()
        buckets = _buckets_of_touched_weeks(batch, calendar)
        current = with_week(read_current_snapshots(spark, state_root, batch.schema, buckets),
                            calendar, "cal_dt")
        in_touched = current.join(touched, [current[c].eqNullSafe(touched[c]) for c in K], "left_semi")
        weekly = stock_by_week(in_touched).select(*[f.name for f in SINK_SCHEMA])
        upsert_partitions(spark, weekly, sink_path, K, ["yr_num", "wk_num"], SINK_SCHEMA)
        batch.unpersist()
    return process


def _buckets_of_touched_weeks(batch: DataFrame, calendar: DataFrame) -> list:
    """Storage buckets holding any day of a fiscal week the batch touched.

    A short list (a batch touches a few weeks), used to prune the read of
    the current-state table to the partitions those weeks can live in. Days
    outside the calendar keep their own bucket.
    """
    days = batch.select("cal_dt").distinct()
    weeks = with_week(days, calendar, "cal_dt")
    known = (weeks.where(F.col("yr_num").isNotNull()).select("yr_num", "wk_num").distinct()
             .join(calendar.select("cal_dt", "yr_num", "wk_num"), ["yr_num", "wk_num"])
             .select("cal_dt"))
    unknown = weeks.where(F.col("yr_num").isNull()).select("cal_dt")
    buckets = known.unionByName(unknown).select(bucket_of(F.col("cal_dt")).alias("b")).distinct()
    return [r["b"] for r in buckets.collect()]


def start(spark: SparkSession, snapshot_stream: DataFrame, calendar: DataFrame, sink_path: str,
          state_root: str, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None) -> StreamingQuery:
    """Starts the stream; ``available_now`` processes what has arrived, then stops."""
    writer = (snapshot_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_process(state_root, sink_path, calendar)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current weekly closing stock in the sink table."""
    return spark.read.schema(SINK_SCHEMA).parquet(sink_path).select(*[f.name for f in SINK_SCHEMA])


def weekly_closing_state(snapshots: DataFrame, calendar: DataFrame) -> DataFrame:
    """The same weekly values computed in one batch, for comparison and backfills."""
    return stock_by_week(with_week(reduce_snapshots(snapshots), calendar, "cal_dt")).select(
        *[f.name for f in SINK_SCHEMA])
