"""Feed quality jobs: re-sends, conflicts, gaps and contradictions in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import checks as C
from shelfwise.plans.common import PREPARED_SQL, prepared
from shelfwise.sources.tables import read_table


def duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines received more than once, with how many copies and when they came."""
    return C.duplicate_sales_lines(read_table(spark, root, "txn_lines"))


DUPLICATE_SALES_LINES_SQL = """
SELECT trans_id, line_no, store_key, trans_dt, count(*) AS copies,
       count(DISTINCT loaded_at) AS distinct_loads, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at
FROM txn_lines
GROUP BY trans_id, line_no, prod_key, store_key, trans_dt, trans_time, sales_qty, sales_price,
         sales_amt, discount, sales_cost, sales_mgrn, ship_cost
HAVING count(*) > 1
"""


def conflicting_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines that arrived in more than one version."""
    return C.conflicting_sale_lines(read_table(spark, root, "txn_lines"))


CONFLICTING_SALE_LINES_SQL = PREPARED_SQL + """
SELECT trans_id, line_no, count(*) AS versions, min(sales_amt) AS min_amt, max(sales_amt) AS max_amt
FROM lines GROUP BY trans_id, line_no HAVING count(*) > 1
"""


def conflicting_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store-product days with differing snapshots and the version that wins."""
    return C.conflicting_snapshots(read_table(spark, root, "stock_snapshots"))


CONFLICTING_SNAPSHOTS_SQL = PREPARED_SQL + """
, v AS (SELECT DISTINCT * FROM stock_snapshots)
SELECT v.cal_dt, v.store_key, v.prod_key, count(*) AS versions,
       min(v.inventory_on_hand_qty) AS min_on_hand, max(v.inventory_on_hand_qty) AS max_on_hand,
       min(v.snapshot_ts) AS first_ts, max(v.snapshot_ts) AS last_ts,
       any_value(s.inventory_on_hand_qty) AS winning_on_hand
FROM v JOIN snaps s USING (cal_dt, store_key, prod_key)
GROUP BY v.cal_dt, v.store_key, v.prod_key HAVING count(*) > 1
"""


def sales_outside_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sale lines whose date is NULL or absent from the fiscal calendar."""
    return C.sales_outside_calendar(read_table(spark, root, "txn_lines"),
                                    read_table(spark, root, "fiscal_days"))


SALES_OUTSIDE_CALENDAR_SQL = PREPARED_SQL + """
SELECT trans_id, line_no, store_key, prod_key, trans_dt, sales_amt, loaded_at,
       CASE WHEN trans_dt IS NULL THEN 'null_date' ELSE 'not_in_calendar' END AS reason
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM fiscal_days c WHERE c.cal_dt = l.trans_dt)
"""


def sales_without_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Sale lines with no same-day snapshot: never stocked there, or a missing day."""
    lines, _ = prepared(spark, root)
    return C.sales_without_snapshot(lines, read_table(spark, root, "stock_snapshots"))


SALES_WITHOUT_SNAPSHOT_SQL = PREPARED_SQL + """
, u AS (
  SELECT l.* FROM wlines l
  WHERE l.yr_num IS NOT NULL AND l.store_key IS NOT NULL AND l.prod_key IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stock_snapshots s WHERE s.cal_dt = l.trans_dt
                    AND s.store_key = l.store_key AND s.prod_key = l.prod_key)
)
SELECT store_key, prod_key,
       CASE WHEN EXISTS (SELECT 1 FROM stock_snapshots s WHERE s.store_key = u.store_key
                         AND s.prod_key = u.prod_key) THEN 'missing_day' ELSE 'not_stocked' END
         AS reason,
       count(*) AS n_lines, sum(sales_amt) AS amount, min(trans_dt) AS first_dt,
       max(trans_dt) AS last_dt
FROM u GROUP BY ALL
"""


def unknown_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales of product keys missing from the product master, or with no key."""
    return C.unknown_product_sales(read_table(spark, root, "txn_lines"),
                                   read_table(spark, root, "products"))


UNKNOWN_PRODUCT_SALES_SQL = PREPARED_SQL + """
SELECT prod_key, count(*) AS n_lines, count(DISTINCT store_key) AS n_stores,
       sum(sales_amt) AS amount, min(trans_dt) AS first_dt, max(trans_dt) AS last_dt
FROM lines l WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.prod_key = l.prod_key)
GROUP BY prod_key
"""


def stock_flag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Reduced snapshots whose flag contradicts on-hand, or with negative on-hand."""
    _, snaps = prepared(spark, root)
    return C.stock_flag_mismatch(snaps)


STOCK_FLAG_MISMATCH_SQL = PREPARED_SQL + """
SELECT * FROM (
  SELECT cal_dt, store_key, prod_key, inventory_on_hand_qty, out_of_stock_flg,
         CASE WHEN inventory_on_hand_qty < 0 THEN 'negative_on_hand'
              WHEN out_of_stock_flg = 1 AND inventory_on_hand_qty > 0 THEN 'flag_but_stock'
              WHEN out_of_stock_flg = 0 AND inventory_on_hand_qty = 0 THEN 'stock_out_unflagged'
         END AS reason
  FROM snaps) t
WHERE reason IS NOT NULL
"""


def snapshot_coverage_by_store_day(spark: SparkSession, root: str) -> DataFrame:
    """Per store and day of its span, reported products over carried products."""
    return C.snapshot_coverage(read_table(spark, root, "stock_snapshots"))


SNAPSHOT_COVERAGE_BY_STORE_DAY_SQL = """
WITH span AS (
  SELECT store_key, min(cal_dt) AS d0, max(cal_dt) AS d1, count(DISTINCT prod_key) AS n_carried
  FROM stock_snapshots GROUP BY store_key
), days AS (
  SELECT store_key, n_carried, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS cal_dt
  FROM span
), daily AS (
  SELECT store_key, cal_dt, count(DISTINCT prod_key) AS n FROM stock_snapshots GROUP BY ALL
)
SELECT d.store_key, d.cal_dt, coalesce(x.n, 0) AS n_reported, d.n_carried,
       coalesce(x.n, 0) / d.n_carried AS coverage, coalesce(x.n, 0) = 0 AS outage
FROM days d LEFT JOIN daily x ON x.store_key = d.store_key AND x.cal_dt = d.cal_dt
"""


def out_of_stock_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive out-of-stock days per store and product."""
    _, snaps = prepared(spark, root)
    return C.out_of_stock_streaks(snaps)


OUT_OF_STOCK_STREAKS_SQL = PREPARED_SQL + """
, o AS (
  SELECT store_key, prod_key, cal_dt,
         cal_dt - CAST(row_number() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt) AS INT) AS g
  FROM snaps WHERE out_of_stock_flg = 1
)
SELECT store_key, prod_key, min(cal_dt) AS start_dt, max(cal_dt) AS end_dt,
       CAST(max(cal_dt) - min(cal_dt) + 1 AS INT) AS days
FROM o GROUP BY store_key, prod_key, g
"""
