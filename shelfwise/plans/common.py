"""Shared loading for the jobs, and the SQL text of the shared preparation steps.

The SQL constants state, in DuckDB's dialect over views named like the
tables, what the Spark operators compute. Tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.fact import prepared_inputs
from shelfwise.sources.tables import read_table, register_table_views, register_views


def register_prepared_views(spark: SparkSession, root: str) -> list[str]:
    """The landed tables plus ``sales`` (distinct lines with week) and ``inventory``
    (reduced snapshots with week) as temporary views, for SQL users."""
    lines, snaps = prepared(spark, root)
    register_table_views(spark, root)
    return register_views(spark, {"sales": lines, "inventory": snaps})


def prepared(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Distinct sale lines and reduced snapshots of ``root``, each with its week."""
    return prepared_inputs(read_table(spark, root, "txn_lines"),
                           read_table(spark, root, "stock_snapshots"),
                           read_table(spark, root, "fiscal_days"))


# Common table expressions: distinct lines (``lines``) and with their week
# (``wlines``); reduced snapshots (``snaps``) and with their week
# (``wsnaps``); and each line of a known week matched to its day's snapshot
# (``matched``, with ``low`` 1 when on-hand is below the quantity).
PREPARED_SQL = """
WITH lines AS (
  SELECT trans_id, line_no, prod_key, store_key, trans_dt, trans_time, sales_qty,
         sales_price, sales_amt, discount, sales_cost, sales_mgrn, ship_cost,
         min(loaded_at) AS loaded_at
  FROM txn_lines GROUP BY ALL
), wlines AS (
  SELECT l.*, c.yr_num, c.wk_num
  FROM lines l LEFT JOIN fiscal_days c ON c.cal_dt = l.trans_dt
), snaps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cal_dt, store_key, prod_key
      ORDER BY snapshot_ts DESC, inventory_on_hand_qty DESC NULLS LAST,
               inventory_on_order_qty DESC NULLS LAST, out_of_stock_flg DESC NULLS LAST,
               waste_qty DESC NULLS LAST, promotion_flg DESC NULLS LAST,
               next_delivery_dt DESC NULLS LAST) AS rn
    FROM stock_snapshots) t
  WHERE rn = 1
), wsnaps AS (
  SELECT s.*, c.yr_num, c.wk_num
  FROM snaps s LEFT JOIN fiscal_days c ON c.cal_dt = s.cal_dt
), matched AS (
  SELECT l.*, s.inventory_on_hand_qty, s.out_of_stock_flg,
         CASE WHEN s.inventory_on_hand_qty < l.sales_qty THEN 1 ELSE 0 END AS low
  FROM wlines l
  JOIN snaps s ON s.cal_dt = l.trans_dt AND s.store_key = l.store_key AND s.prod_key = l.prod_key
  WHERE l.yr_num IS NOT NULL
)
"""
