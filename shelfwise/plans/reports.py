"""Dashboard and report jobs: revenue and expense, scorecards, rankings, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import metrics as M
from shelfwise.operators import reports as R
from shelfwise.operators.fact import weekly_fact
from shelfwise.operators.prepare import distinct_lines, stock_matches, with_week
from shelfwise.plans.common import PREPARED_SQL, prepared
from shelfwise.plans.publishing import SALES_DRIVEN_FACT_SQL
from shelfwise.sources.tables import read_table


def _weekly(spark: SparkSession, root: str) -> DataFrame:
    lines, _ = prepared(spark, root)
    return M.sales_totals(lines)


# Weekly revenue and cost rows shared by the revenue and expense reports.
WEEKLY_ROWS_SQL = PREPARED_SQL + """
, weekly AS (
  SELECT yr_num, wk_num, store_key, prod_key, sum(sales_amt) AS total_sales_amt,
         sum(sales_cost) + sum(ship_cost) AS total_weekly_cost
  FROM wlines GROUP BY ALL
)
"""


def revenue_expense_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, expense and profit by year, week and store with subtotals and a grand total."""
    return R.revenue_expense_rollup(_weekly(spark, root))


REVENUE_EXPENSE_ROLLUP_SQL = WEEKLY_ROWS_SQL + """
SELECT yr_num, wk_num, store_key,
       CAST(grouping(yr_num) + grouping(wk_num) + grouping(store_key) AS INT) AS grouping_level,
       sum(total_sales_amt) AS revenue, sum(total_weekly_cost) AS expense,
       sum(total_sales_amt) - sum(total_weekly_cost) AS profit
FROM weekly GROUP BY ROLLUP (yr_num, wk_num, store_key)
"""


def revenue_expense_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, expense and profit per brand (spellings unified) and fiscal year."""
    return R.revenue_expense_by_brand(_weekly(spark, root), read_table(spark, root, "products"))


REVENUE_EXPENSE_BY_BRAND_SQL = WEEKLY_ROWS_SQL + """
, b AS (
  SELECT prod_key, nullif(lower(regexp_replace(brand, '^\\s+|\\s+$', '', 'g')), '') AS brand
  FROM products
)
SELECT b.brand, w.yr_num, sum(total_sales_amt) AS revenue, sum(total_weekly_cost) AS expense,
       sum(total_sales_amt) - sum(total_weekly_cost) AS profit,
       count(DISTINCT w.prod_key) AS n_products
FROM weekly w LEFT JOIN b ON b.prod_key = w.prod_key
GROUP BY b.brand, w.yr_num
"""


def revenue_expense_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, expense and profit per store region and fiscal quarter."""
    return R.revenue_expense_by_region(_weekly(spark, root), read_table(spark, root, "shops"),
                                       read_table(spark, root, "fiscal_days"))


REVENUE_EXPENSE_BY_REGION_SQL = WEEKLY_ROWS_SQL + """
, q AS (SELECT yr_num, wk_num, max(qtr_num) AS qtr_num FROM fiscal_days GROUP BY ALL)
SELECT s.region, w.yr_num, q.qtr_num, sum(total_sales_amt) AS revenue,
       sum(total_weekly_cost) AS expense, sum(total_sales_amt) - sum(total_weekly_cost) AS profit,
       count(DISTINCT w.store_key) AS n_stores
FROM weekly w
LEFT JOIN q ON q.yr_num = w.yr_num AND q.wk_num = w.wk_num
LEFT JOIN shops s ON s.store_key = w.store_key
GROUP BY s.region, w.yr_num, q.qtr_num
"""


def store_scorecard(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n stores most likely mismanaged, by low-stock impact then revenue lost to stock-outs."""
    fact = weekly_fact(read_table(spark, root, "txn_lines"),
                       read_table(spark, root, "stock_snapshots"),
                       read_table(spark, root, "fiscal_days"))
    return R.store_scorecard(fact, read_table(spark, root, "shops"), n)


def product_stockout_ranking(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Products losing most revenue to stock-outs across stores, with their out days."""
    lines, snaps = prepared(spark, root)
    return R.product_stockout_ranking(stock_matches(lines, snaps), snaps,
                                      read_table(spark, root, "products"), n)


PRODUCT_STOCKOUT_RANKING_SQL = PREPARED_SQL + """
, lost AS (
  SELECT prod_key, sum(sales_amt) AS lost_revenue FROM matched
  WHERE out_of_stock_flg = 1 GROUP BY prod_key HAVING sum(sales_amt) > 0
), od AS (
  SELECT prod_key, count(*) AS n FROM snaps WHERE out_of_stock_flg = 1 GROUP BY prod_key
), r AS (
  SELECT l.prod_key, l.lost_revenue, coalesce(od.n, 0) AS out_of_stock_days,
         row_number() OVER (ORDER BY l.lost_revenue DESC, coalesce(od.n, 0) DESC, l.prod_key) AS rank
  FROM lost l LEFT JOIN od USING (prod_key)
)
SELECT CAST(rank AS INT) AS rank, r.prod_key, p.prod_name, lost_revenue, out_of_stock_days
FROM r LEFT JOIN products p USING (prod_key) WHERE rank <= 20
"""


def category_weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Weekly quantity, revenue and baskets per product category."""
    lines, _ = prepared(spark, root)
    return R.category_weekly_sales(lines, read_table(spark, root, "products"))


CATEGORY_WEEKLY_SALES_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, p.category, sum(sales_qty) AS total_sales_qty,
       sum(sales_amt) AS total_sales_amt, count(DISTINCT trans_id) AS n_baskets
FROM wlines l LEFT JOIN products p ON p.prod_key = l.prod_key
GROUP BY yr_num, wk_num, p.category
"""


def dead_stock_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which a store held stock of a product at the close but sold none."""
    lines, snaps = prepared(spark, root)
    return R.dead_stock_weeks(lines, M.stock_by_week(snaps))


DEAD_STOCK_WEEKS_SQL = PREPARED_SQL + """
, closing AS (
  SELECT yr_num, wk_num, store_key, prod_key, max(cal_dt) AS closing_dt,
         arg_max_null(inventory_on_hand_qty, cal_dt) AS inventory_on_hand_qty,
         arg_max_null(inventory_on_order_qty, cal_dt) AS inventory_on_order_qty,
         count(*) AS snapshot_days
  FROM wsnaps WHERE yr_num IS NOT NULL GROUP BY ALL
)
SELECT * FROM closing c
WHERE inventory_on_hand_qty > 0
  AND NOT EXISTS (SELECT 1 FROM wlines l WHERE l.yr_num = c.yr_num AND l.wk_num = c.wk_num
                  AND l.store_key = c.store_key AND l.prod_key = c.prod_key)
"""


def returns_by_store_week(spark: SparkSession, root: str) -> DataFrame:
    """Returned quantity and refunded amount per store and fiscal week."""
    lines, _ = prepared(spark, root)
    return R.returns_by_store_week(lines)


RETURNS_BY_STORE_WEEK_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, count(*) FILTER (WHERE sales_qty < 0) AS return_lines,
       sum(-sales_qty) FILTER (WHERE sales_qty < 0) AS return_qty,
       sum(-sales_amt) FILTER (WHERE sales_qty < 0) AS refund_amt,
       (count(*) FILTER (WHERE sales_qty < 0))::DOUBLE / count(*) AS return_rate
FROM wlines GROUP BY yr_num, wk_num, store_key
HAVING count(*) FILTER (WHERE sales_qty < 0) > 0
"""


def basket_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction with its store, day, time, lines, quantity and amount."""
    return R.basket_summary(distinct_lines(read_table(spark, root, "txn_lines")))


BASKET_SUMMARY_SQL = PREPARED_SQL + """
SELECT trans_id, min(store_key) AS store_key, min(trans_dt) AS trans_dt,
       min(trans_time) AS trans_time, count(DISTINCT line_no) AS n_lines,
       sum(sales_qty) AS total_qty, sum(sales_amt) AS total_amt, bool_or(sales_qty < 0) AS has_return
FROM lines GROUP BY trans_id
"""


def daily_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue, cost, lines and baskets per store."""
    return R.daily_store_sales(distinct_lines(read_table(spark, root, "txn_lines")))


DAILY_STORE_SALES_SQL = PREPARED_SQL + """
SELECT trans_dt, store_key, sum(sales_amt) AS revenue, sum(sales_cost) AS cost,
       count(*) AS n_lines, count(DISTINCT trans_id) AS n_baskets
FROM lines GROUP BY trans_dt, store_key
"""


def top_products_per_store(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best-selling products by revenue per store and fiscal year."""
    lines = distinct_lines(read_table(spark, root, "txn_lines"))
    return R.top_products_per_store(lines, read_table(spark, root, "fiscal_days"), k)


TOP_PRODUCTS_PER_STORE_SQL = PREPARED_SQL + """
, p AS (
  SELECT store_key, yr_num, prod_key, sum(sales_amt) AS revenue, sum(sales_qty) AS qty
  FROM wlines WHERE prod_key IS NOT NULL AND yr_num IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY store_key, yr_num
                               ORDER BY revenue DESC NULLS LAST, prod_key) AS rank
  FROM p
)
SELECT store_key, yr_num, CAST(rank AS INT) AS rank, prod_key, revenue, qty FROM r WHERE rank <= 10
"""


def store_week_stock_health(spark: SparkSession, root: str) -> DataFrame:
    """Per store and week: products tracked, out-of-stock days and rate, revenue on them."""
    lines, snaps = prepared(spark, root)
    return R.store_week_stock_health(snaps, stock_matches(lines, snaps))


STORE_WEEK_STOCK_HEALTH_SQL = PREPARED_SQL + """
, h AS (
  SELECT yr_num, wk_num, store_key, count(DISTINCT prod_key) AS n_products,
         count(*) AS product_days, count(*) FILTER (WHERE out_of_stock_flg = 1) AS out_days
  FROM wsnaps WHERE yr_num IS NOT NULL GROUP BY ALL
), l AS (
  SELECT yr_num, wk_num, store_key, sum(sales_amt) AS lost FROM matched
  WHERE out_of_stock_flg = 1 GROUP BY ALL
)
SELECT h.*, out_days::DOUBLE / product_days AS out_rate, coalesce(l.lost, 0) AS lost_revenue
FROM h LEFT JOIN l USING (yr_num, wk_num, store_key)
"""


def late_sales_restatement(spark: SparkSession, root: str, grace_days: int = 2) -> DataFrame:
    """Per store and week, revenue first reported versus after late lines arrived."""
    lines, _ = prepared(spark, root)
    return R.late_sales_restatement(lines, read_table(spark, root, "fiscal_days"), grace_days)


LATE_SALES_RESTATEMENT_SQL = PREPARED_SQL + """
, ends AS (SELECT yr_num, wk_num, max(cal_dt) AS last_dt FROM fiscal_days GROUP BY ALL)
, x AS (
  SELECT l.*, CAST(e.last_dt + 3 AS TIMESTAMPTZ) AS cutoff,
         l.loaded_at >= CAST(e.last_dt + 3 AS TIMESTAMPTZ) AS late
  FROM wlines l JOIN ends e USING (yr_num, wk_num)
)
SELECT yr_num, wk_num, store_key,
       coalesce(sum(sales_amt) FILTER (WHERE NOT late), 0) AS on_time_amt,
       coalesce(sum(sales_amt), 0) AS final_amt,
       coalesce(sum(sales_amt), 0) - coalesce(sum(sales_amt) FILTER (WHERE NOT late), 0) AS late_amt,
       count(*) FILTER (WHERE late) AS late_lines,
       CAST(max(floor(epoch(loaded_at - cutoff) / 86400)) FILTER (WHERE late) AS INT) AS max_delay_days
FROM x GROUP BY yr_num, wk_num, store_key HAVING count(*) FILTER (WHERE late) > 0
"""


def _with_week_only(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """Raw sale lines reduced to ``cols`` with their fiscal week; repeats are harmless here."""
    return with_week(read_table(spark, root, "txn_lines").select(*cols),
                     read_table(spark, root, "fiscal_days"), "trans_dt")


def approx_baskets_per_store_week(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct transactions per store and fiscal week, for a live dashboard."""
    return R.approx_baskets_per_store_week(
        _with_week_only(spark, root, ["trans_id", "store_key", "trans_dt"]))


EXACT_BASKETS_PER_STORE_WEEK_SQL = """
SELECT c.yr_num, c.wk_num, s.store_key, count(DISTINCT s.trans_id) AS approx_baskets
FROM txn_lines s LEFT JOIN fiscal_days c ON c.cal_dt = s.trans_dt
GROUP BY c.yr_num, c.wk_num, s.store_key
"""


def approx_distinct_products_per_store_week(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products sold per store and fiscal week."""
    return R.approx_distinct_products_per_store_week(
        _with_week_only(spark, root, ["prod_key", "store_key", "trans_dt"]))


EXACT_DISTINCT_PRODUCTS_PER_STORE_WEEK_SQL = """
SELECT c.yr_num, c.wk_num, s.store_key, count(DISTINCT s.prod_key) AS approx_products
FROM txn_lines s LEFT JOIN fiscal_days c ON c.cal_dt = s.trans_dt
GROUP BY c.yr_num, c.wk_num, s.store_key
"""


def approx_basket_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of basket value per store and fiscal year."""
    lines = distinct_lines(read_table(spark, root, "txn_lines"))
    return R.approx_basket_value_percentiles(
        R.basket_values(lines, read_table(spark, root, "fiscal_days")))


BASKET_VALUES_SQL = PREPARED_SQL + """
, b AS (
  SELECT trans_id, sum(sales_amt) AS value, min(store_key) AS store_key, min(trans_dt) AS first_dt
  FROM lines GROUP BY trans_id
)
SELECT b.store_key, c.yr_num, b.value FROM b JOIN fiscal_days c ON c.cal_dt = b.first_dt
"""


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return weekly_fact(read_table(spark, root, "txn_lines"),
                       read_table(spark, root, "stock_snapshots"),
                       read_table(spark, root, "fiscal_days"))


def weekly_region_category(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue, cost, out-of-stock days and lost revenue per region and category."""
    return R.weekly_region_category(_fact(spark, root), read_table(spark, root, "shops"),
                                    read_table(spark, root, "products"))


def stock_cover_alerts(spark: SparkSession, root: str, max_weeks: float = 1.0) -> DataFrame:
    """Store-product weeks closing with under ``max_weeks`` of supply and nothing on order."""
    return R.stock_cover_alerts(_fact(spark, root), max_weeks)


WEEKLY_REGION_CATEGORY_SQL = f"""
WITH f AS ({SALES_DRIVEN_FACT_SQL})
SELECT f.yr_num, f.wk_num, s.region, p.category, sum(total_sales_amt) AS revenue,
       sum(total_weekly_cost) AS cost, sum(no_stock_instances) AS out_of_stock_days,
       sum(no_stock_impact) AS lost_revenue, count(DISTINCT f.store_key) AS n_stores,
       count(DISTINCT f.prod_key) AS n_products
FROM f LEFT JOIN shops s ON s.store_key = f.store_key
LEFT JOIN products p ON p.prod_key = f.prod_key
GROUP BY f.yr_num, f.wk_num, s.region, p.category
"""

STOCK_COVER_ALERTS_SQL = f"""
WITH f AS ({SALES_DRIVEN_FACT_SQL})
SELECT yr_num, wk_num, store_key, prod_key, total_sales_qty, inventory_on_hand_qty,
       inventory_on_order_qty, weeks_on_hand_supply
FROM f WHERE weeks_on_hand_supply < 1.0 AND inventory_on_order_qty = 0 AND total_sales_qty > 0
"""
