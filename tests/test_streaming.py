"""Streaming jobs fed in batches, with restarts and late re-sends, against batch results."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.operators.prepare import distinct_lines
from shelfwise.operators import metrics as M
from shelfwise.plans.common import prepared
from shelfwise.sources.tables import read_table
from shelfwise.streaming import closing_stock, sales_totals
from tests.oracle import assert_same_rows, spark_rows


def _chunks(df, order_col, n):
    """Rows split into ``n`` arrival batches by ``order_col`` rank."""
    ranked = df.withColumn("_chunk", F.ntile(n).over(Window.orderBy(order_col)))
    return [ranked.where(F.col("_chunk") == i + 1).drop("_chunk") for i in range(n)]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sales_stream_restarts_and_resends(spark, small_root, odd_root, tmp_path, which):
    root = small_root if which == "small" else odd_root
    sales = read_table(spark, root, "txn_lines")
    cal = read_table(spark, root, "fiscal_days")
    source, sink, ck = (str(tmp_path / p) for p in ("in", "sink", "ck"))
    batches = _chunks(sales, "loaded_at", 3)
    # Copies of early lines sent again much later, differing only in loaded_at.
    resent = batches[0].limit(50).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 40 DAYS"))
    batches.append(resent)
    for i, batch in enumerate(batches):
        batch.write.mode("append").parquet(source)
        stream = spark.readStream.schema(sales.schema).parquet(source)
        query = sales_totals.start(spark, stream, cal, sink, ck)
        query.awaitTermination()
        if i == 1:
            again = sales_totals.start(spark, spark.readStream.schema(sales.schema).parquet(source),
                                       cal, sink, ck)
            again.awaitTermination()
    got = sales_totals.read_sink(spark, sink)
    want = M.sales_totals(prepared(spark, root)[0])
    assert_same_rows(spark_rows(got), spark_rows(want.select(*got.columns)))


def test_snapshot_stream_corrections_in_any_order(spark, small_root, tmp_path):
    snaps = read_table(spark, small_root, "stock_snapshots")
    cal = read_table(spark, small_root, "fiscal_days")
    source, sink, state, ck = (str(tmp_path / p) for p in ("in", "sink", "state", "ck"))
    # Newest rows first, so older versions of a day arrive after newer ones.
    batches = list(reversed(_chunks(snaps, "snapshot_ts", 3)))
    # A stale correction: an old timestamp with another on-hand value arrives last.
    stale = batches[0].limit(20).withColumn(
        "snapshot_ts", F.col("snapshot_ts") - F.expr("INTERVAL 30 DAYS")).withColumn(
        "inventory_on_hand_qty", (F.col("inventory_on_hand_qty") + 1000).cast("decimal(18,2)"))
    batches.append(stale)
    for batch in batches:
        batch.write.mode("append").parquet(source)
        query = closing_stock.start(spark, spark.readStream.schema(snaps.schema).parquet(source),
                                    cal, sink, state, ck)
        query.awaitTermination()
    got = closing_stock.read_sink(spark, sink)
    want = closing_stock.weekly_closing_state(snaps.unionByName(stale), cal)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_distinct_lines_keep_earliest_load(spark):
    t = dt.datetime(2024, 1, 5, 3, 0)
    rows = [(1, 1, None, t), (1, 1, None, t + dt.timedelta(days=3)), (1, 2, 5, t)]
    df = spark.createDataFrame(rows, "trans_id long, line_no int, prod_key long, loaded_at timestamp")
    got = sorted(tuple(r) for r in distinct_lines(df).collect())
    assert got == [(1, 1, None, t), (1, 2, 5, t)]


def test_sales_stream_keeps_no_whole_batch(spark, small_root, tmp_path, monkeypatch):
    written, write = [], sales_totals.write_partitions

    def record(df, *args):
        written.append(df._jdf.queryExecution().withCachedData().toString())
        write(df, *args)
    monkeypatch.setattr(sales_totals, "write_partitions", record)
    sales = read_table(spark, small_root, "txn_lines")
    sales.write.parquet(str(tmp_path / "in"))
    sales_totals.start(spark, spark.readStream.schema(sales.schema).parquet(str(tmp_path / "in")), read_table(spark, small_root, "fiscal_days"),
                       str(tmp_path / "sink"), str(tmp_path / "ck")).awaitTermination()
    assert written and not any("InMemoryRelation" in plan for plan in written)
