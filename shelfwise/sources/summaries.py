"""One small summary per store and day, from which any period is answered.

A summary holds two HyperLogLog sketches, of baskets and of products. Sketches
of different days and stores merge without counting anything twice, and adding
a line again changes nothing, so late and repeated lines are simply merged in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.sources.publish import partition_filter, path_exists, upsert_partitions

REGISTERS = 14  # log2; a standard error of 0.8 per cent, and exact for small counts
KEY = ["store_key", "trans_dt"]
SKETCHES = ["baskets", "products"]
SCHEMA = T.StructType([T.StructField("store_key", T.LongType()), T.StructField("trans_dt", T.DateType()), T.StructField("baskets", T.BinaryType()),
                       T.StructField("products", T.BinaryType()), T.StructField("month", T.StringType())])


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def add_lines(spark: SparkSession, path: str, lines: DataFrame) -> None:
    """Merges sale lines into the summaries of their days; other days are neither read nor written, but for their month."""
    new = (lines.where("trans_dt IS NOT NULL").groupBy(*KEY)
           .agg(F.hll_sketch_agg("trans_id", F.lit(REGISTERS)).alias("baskets"), F.hll_sketch_agg("prod_key", F.lit(REGISTERS)).alias("products"))
           .withColumn("month", F.date_format("trans_dt", "yyyy-MM")))
    if path_exists(spark, path):
        months = [tuple(r) for r in lines.where("trans_dt IS NOT NULL").select(F.date_format("trans_dt", "yyyy-MM")).distinct().collect()]
        stored = _read(spark, path).where(partition_filter(["month"], months))
        touched = stored.join(new.select(*KEY), KEY, "left_semi").select(*new.columns)
        new = new.union(touched).groupBy(*KEY, "month").agg(*(F.hll_union_agg(c).alias(c) for c in SKETCHES))
    upsert_partitions(spark, new, path, KEY, ["month"], SCHEMA)


def any_period(spark: SparkSession, path: str, shops: DataFrame, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Estimated baskets and distinct products per region for each period, from the summaries alone."""
    asked = spark.createDataFrame(periods, "period_start date, period_end date")
    days = _read(spark, path).join(F.broadcast(asked), F.expr("trans_dt BETWEEN period_start AND period_end"))  # a few periods
    count = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c)).cast("double").alias(f"approx_{c}")
    return (days.join(shops.select("store_key", "region"), "store_key", "left")
            .groupBy("period_start", "period_end", "region").agg(*(count(c) for c in SKETCHES)))
