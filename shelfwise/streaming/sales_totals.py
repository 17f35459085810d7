"""Streaming weekly sales totals per fiscal week, store and product.

Sale lines arrive as a stream. A line re-sent later, identical but for
``loaded_at``, must count once however late it comes. Every micro-batch is
appended to a table of lines, partitioned by week and batch, and only the week
keys it touches are summed again from that table and upserted into the sink.
The stream itself keeps no lines in memory or in operator state. A batch that
is replayed after a failure replaces its own partitions, so nothing is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.columns import ratio
from shelfwise.operators.prepare import with_week
from shelfwise.schemas import WEEK_KEY
from shelfwise.sources.publish import partition_filter, upsert_partitions, write_partitions

K = WEEK_KEY

SINK_SCHEMA = T.StructType([
    T.StructField("yr_num", T.IntegerType()),
    T.StructField("wk_num", T.IntegerType()),
    T.StructField("store_key", T.LongType()),
    T.StructField("prod_key", T.LongType()),
    T.StructField("total_sales_qty", T.DecimalType(28, 2)),
    T.StructField("total_sales_amt", T.DecimalType(28, 2)),
    T.StructField("avg_sales_price", T.DoubleType()),
    T.StructField("n_lines", T.LongType()),
])


def weekly_totals(lines: DataFrame) -> DataFrame:
    """Distinct lines, which have their week, summed per week key."""
    return (lines.dropDuplicates([c for c in lines.columns if c != "loaded_at"]).groupBy(*K)
            .agg(F.sum("sales_qty").alias("total_sales_qty"),
                 F.sum("sales_amt").alias("total_sales_amt"),
                 F.count(F.lit(1)).alias("n_lines"))
            .withColumn("avg_sales_price", ratio("total_sales_amt", "total_sales_qty")))


def _process(sink_path: str, lines_path: str, calendar: DataFrame):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrived = with_week(batch, calendar, "trans_dt").withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitions(arrived, lines_path, ["yr_num", "wk_num", "batch_id"])
        stored = spark.read.schema(arrived.schema).parquet(lines_path)
        arrived = stored.where(F.col("batch_id") == batch_id)  # as written, so that only the columns needed are read again
        touched = arrived.select(*K).distinct()
        weeks = [tuple(r) for r in arrived.select("yr_num", "wk_num").distinct().collect()]
        if weeks:
            lines = stored.where(partition_filter(["yr_num", "wk_num"], weeks)).drop("batch_id")
            lines = lines.join(touched, [lines[c].eqNullSafe(touched[c]) for c in K], "left_semi")
            upsert_partitions(spark, weekly_totals(lines), sink_path, K, ["yr_num", "wk_num"], SINK_SCHEMA)
    return process


def start(spark: SparkSession, lines_stream: DataFrame, calendar: DataFrame, sink_path: str,
          checkpoint: str, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Starts the stream; ``available_now`` processes what has arrived, then stops.

    The lines received so far are kept beside the sink, in ``<sink_path>_lines``.
    """
    writer = (lines_stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(_process(sink_path, f"{sink_path}_lines", calendar)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_sink(spark: SparkSession, sink_path: str) -> DataFrame:
    """The current weekly totals in the sink table."""
    return spark.read.schema(SINK_SCHEMA).parquet(sink_path).select(*[f.name for f in SINK_SCHEMA])
