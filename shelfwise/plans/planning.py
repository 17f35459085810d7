"""Planning jobs over the landed tables: targets, growth, lost demand, orders, forecasts, baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import planning as N
from shelfwise.operators.prepare import distinct_lines, reduce_snapshots
from shelfwise.plans.common import PREPARED_SQL, prepared
from shelfwise.sources.tables import read_table


def store_week_sales_vs_plan(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue of each store against its latest plan."""
    return N.sales_vs_plan(prepared(spark, root)[0], read_table(spark, root, "store_plans")).select(
        "store_key", "yr_num", "wk_num", "revenue", "planned_revenue", "variance", "attainment_pct")


STORE_WEEK_SALES_VS_PLAN_SQL = PREPARED_SQL + """
, r AS (SELECT store_key, yr_num, wk_num, sum(sales_amt) AS revenue FROM wlines WHERE yr_num IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT store_key, yr_num, wk_num, planned_revenue FROM store_plans s
      WHERE planned_at = (SELECT max(planned_at) FROM store_plans t
                          WHERE t.store_key = s.store_key AND t.yr_num = s.yr_num AND t.wk_num = s.wk_num))
SELECT store_key, yr_num, wk_num, revenue, planned_revenue, revenue - planned_revenue AS variance,
       100 * CAST(revenue AS DOUBLE) / nullif(CAST(planned_revenue AS DOUBLE), 0) AS attainment_pct
FROM r FULL JOIN p USING (store_key, yr_num, wk_num)
"""


def comparable_store_growth(spark: SparkSession, root: str) -> DataFrame:
    """Weekly revenue growth over a year earlier, for stores that traded in both weeks."""
    return N.comparable_growth(prepared(spark, root)[0])


COMPARABLE_STORE_GROWTH_SQL = PREPARED_SQL + """
, r AS (SELECT store_key, yr_num, wk_num, sum(sales_amt) AS revenue FROM wlines WHERE yr_num IS NOT NULL GROUP BY ALL),
g AS (
  SELECT a.yr_num, a.wk_num, sum(a.revenue) AS revenue, count(b.store_key) AS n_comparable,
         sum(a.revenue) FILTER (WHERE b.store_key IS NOT NULL) AS comparable_revenue, sum(b.revenue) AS prior_revenue
  FROM r a LEFT JOIN r b ON b.store_key = a.store_key AND b.wk_num = a.wk_num AND b.yr_num = a.yr_num - 1
  GROUP BY ALL
)
SELECT *, 100 * CAST(comparable_revenue - prior_revenue AS DOUBLE) / nullif(CAST(prior_revenue AS DOUBLE), 0) AS growth_pct
FROM g
"""


def lost_demand_estimate(spark: SparkSession, root: str, window_days: int = 28) -> DataFrame:
    """Quantity and revenue that each out-of-stock day prevented, from the days in stock before it."""
    return N.lost_demand(distinct_lines(read_table(spark, root, "txn_lines")),
                         reduce_snapshots(read_table(spark, root, "stock_snapshots")),
                         read_table(spark, root, "products"), window_days)


LOST_DEMAND_ESTIMATE_SQL = PREPARED_SQL + """
, q AS (SELECT trans_dt, store_key, prod_key, sum(sales_qty) AS qty FROM lines GROUP BY ALL),
d AS (SELECT s.cal_dt, s.store_key, s.prod_key, s.out_of_stock_flg, coalesce(q.qty, 0) AS qty
      FROM snaps s LEFT JOIN q ON q.trans_dt = s.cal_dt AND q.store_key = s.store_key AND q.prod_key = s.prod_key),
e AS (
  SELECT o.cal_dt, o.store_key, o.prod_key, count(i.cal_dt) AS in_stock_days,
         CAST(sum(i.qty) AS DOUBLE) / nullif(count(i.cal_dt), 0) AS expected_qty, o.qty AS sold_qty
  FROM d o LEFT JOIN d i ON i.store_key = o.store_key AND i.prod_key = o.prod_key AND i.out_of_stock_flg = 0
                        AND i.cal_dt BETWEEN o.cal_dt - 28 AND o.cal_dt - 1
  WHERE o.out_of_stock_flg = 1 GROUP BY o.cal_dt, o.store_key, o.prod_key, o.qty
), l AS (SELECT *, CASE WHEN expected_qty - sold_qty < 0.000001 THEN 0 ELSE expected_qty - sold_qty END AS lost_qty FROM e)
SELECT cal_dt, store_key, prod_key, in_stock_days, expected_qty, sold_qty, lost_qty,
       lost_qty * CAST(list_price AS DOUBLE) AS lost_revenue
FROM l LEFT JOIN products USING (prod_key)
"""


def replenishment_orders(spark: SparkSession, root: str, cover_weeks: int = 2) -> DataFrame:
    """Orders per store and product as of the latest day with stock counts."""
    snaps = read_table(spark, root, "stock_snapshots")
    return N.order_proposal(distinct_lines(read_table(spark, root, "txn_lines")), reduce_snapshots(snaps),
                            read_table(spark, root, "products"), read_table(spark, root, "shops"),
                            snaps.agg(F.max("cal_dt")).first()[0], cover_weeks)


REPLENISHMENT_ORDERS_SQL = PREPARED_SQL + """
, t AS (SELECT max(cal_dt) AS d FROM stock_snapshots),
s AS (SELECT store_key, prod_key, inventory_on_hand_qty, coalesce(inventory_on_order_qty, 0) AS inventory_on_order_qty
      FROM snaps WHERE inventory_on_hand_qty IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt DESC) = 1),
w AS (SELECT store_key, prod_key, sum(sales_qty) * 0.25 AS weekly_qty FROM lines, t
      WHERE trans_dt BETWEEN d - 27 AND d GROUP BY ALL),
n AS (SELECT s.*, coalesce(weekly_qty, 0) AS weekly_qty,
             2 * coalesce(weekly_qty, 0) - inventory_on_hand_qty - inventory_on_order_qty AS need_qty
      FROM s LEFT JOIN w USING (store_key, prod_key))
SELECT n.*, CAST(ceil(need_qty / greatest(coalesce(case_pack, 1), 1)) * greatest(coalesce(case_pack, 1), 1) AS BIGINT) AS order_qty
FROM n JOIN products USING (prod_key) JOIN shops USING (store_key), t
WHERE need_qty > 0 AND coalesce(closed_dt > d, true) AND NOT coalesce(discontinued_flg, false)
"""


def product_affinity(spark: SparkSession, root: str, min_baskets: int = 2) -> DataFrame:
    """Products bought together more often than chance."""
    return N.bought_together(read_table(spark, root, "txn_lines"), min_baskets)


PRODUCT_AFFINITY_SQL = """
WITH h AS (SELECT DISTINCT trans_id, prod_key FROM txn_lines WHERE prod_key IS NOT NULL AND sales_qty > 0),
c AS (SELECT prod_key, count(*) AS n FROM h GROUP BY ALL),
p AS (SELECT a.prod_key AS prod_a, b.prod_key AS prod_b, count(*) AS n_baskets
      FROM h a JOIN h b ON a.trans_id = b.trans_id AND a.prod_key < b.prod_key GROUP BY ALL HAVING count(*) >= 2),
t AS (SELECT count(DISTINCT trans_id) AS n FROM h)
SELECT prod_a, prod_b, n_baskets, n_baskets / a.n AS confidence_ab, n_baskets / b.n AS confidence_ba,
       n_baskets * t.n / (a.n * b.n) AS lift
FROM p JOIN c a ON a.prod_key = prod_a JOIN c b ON b.prod_key = prod_b, t
WHERE n_baskets * t.n > a.n * b.n
"""


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Demand forecast for the next four fiscal weeks, with its test on the last four full ones."""
    return N.demand_forecast(prepared(spark, root)[0], read_table(spark, root, "fiscal_days"))
