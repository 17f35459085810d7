"""Streaming jobs run over the landed tables: read as a stream, then stopped when caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.feeds import FEED_FILE_MANIFEST_SQL
from shelfwise.session import run_folder
from shelfwise.sources.publish import is_folder
from shelfwise.sources.tables import read_table, table_path
from shelfwise.streaming import closing_stock, live_gate as gate, sales_totals


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table as a stream source, whether it is one file or a folder of parts."""
    stream = spark.readStream.schema(read_table(spark, root, name).schema)
    if is_folder(spark, table_path(root, name)):
        return stream.parquet(table_path(root, name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def sales_stream_weekly_totals(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Weekly totals kept current by a stream of sale lines; returns the sink once caught up."""
    out = out_root or run_folder(spark, "sales_stream")
    query = sales_totals.start(spark, _stream(spark, root, "txn_lines"),
                               read_table(spark, root, "fiscal_days"), f"{out}/sink",
                               f"{out}/checkpoint")
    query.awaitTermination()
    return sales_totals.read_sink(spark, f"{out}/sink")


def snapshot_stream_closing_stock(spark: SparkSession, root: str,
                                  out_root: str | None = None) -> DataFrame:
    """Weekly closing stock kept current by a stream of snapshots; returns the sink once caught up."""
    out = out_root or run_folder(spark, "snapshot_stream")
    query = closing_stock.start(spark, _stream(spark, root, "stock_snapshots"),
                                read_table(spark, root, "fiscal_days"), f"{out}/sink",
                                f"{out}/state", f"{out}/checkpoint")
    query.awaitTermination()
    return closing_stock.read_sink(spark, f"{out}/sink")


def live_gate(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Launches and alerts of every date, from the stream of landed files once caught up.

    Each launch request and alert is also written once, under ``launch`` and ``alert`` of the output folder.
    """
    out = out_root or run_folder(spark, "live_gate")
    gate.start(spark, _stream(spark, root, "landed_files"), out, f"{out}/checkpoint").awaitTermination()
    found = gate.outcomes(gate.read_landings(spark, out))
    gate.send(spark, found, out)
    return found.drop("paths")


LIVE_GATE_SQL = f"""
WITH man AS ({FEED_FILE_MANIFEST_SQL}), e AS (
  SELECT extract_date AS run_date, extract, min(modified_at) AS t
  FROM man JOIN landed_files USING (path) WHERE counts GROUP BY ALL
), p AS (
  SELECT d.run_date, x.extract, CASE WHEN t < CAST(d.run_date + 1 AS TIMESTAMPTZ) THEN t END AS t,
         CAST(d.run_date AS TIMESTAMPTZ) + INTERVAL 3 HOUR AS due
  FROM (SELECT CAST(unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM e) d
  CROSS JOIN (SELECT unnest(['calendar', 'inventory', 'product', 'sales', 'store']) AS extract) x LEFT JOIN e USING (run_date, extract)
)
SELECT run_date, CASE WHEN count(*) FILTER (t IS NULL OR t > due) > 0 THEN any_value(due) END AS alerted_at,
       coalesce(list(extract ORDER BY extract) FILTER (t IS NULL OR t > due), []) AS missing_tables,
       CASE WHEN count(t) = 5 THEN max(t) END AS launched_at
FROM p GROUP BY run_date
"""
