"""Jobs on stock balances and trading patterns over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import stock as S
from shelfwise.operators import trading as T
from shelfwise.operators.prepare import distinct_lines, reduce_snapshots
from shelfwise.plans.common import PREPARED_SQL, prepared
from shelfwise.sources.tables import read_table


def _lines_and_snapshots(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (distinct_lines(read_table(spark, root, "txn_lines")), reduce_snapshots(read_table(spark, root, "stock_snapshots")))


def asof_stock_match(spark: SparkSession, root: str, max_age_days: int = 7) -> DataFrame:
    """Every day's sales against the latest stock known by then."""
    return S.latest_known_stock(*_lines_and_snapshots(spark, root), max_age_days)


ASOF_STOCK_MATCH_SQL = PREPARED_SQL + """
, d AS (SELECT store_key, prod_key, trans_dt, sum(sales_qty) AS sold_qty, max(sales_qty) AS largest FROM lines
        WHERE store_key IS NOT NULL AND prod_key IS NOT NULL AND trans_dt IS NOT NULL GROUP BY ALL),
k AS (SELECT store_key, prod_key, cal_dt, inventory_on_hand_qty FROM snaps WHERE inventory_on_hand_qty IS NOT NULL)
SELECT d.store_key, d.prod_key, trans_dt, sold_qty, cal_dt AS stock_dt, trans_dt - cal_dt AS stock_age_days, inventory_on_hand_qty,
       CASE WHEN cal_dt IS NOT NULL THEN CAST(inventory_on_hand_qty < largest AS INT) END AS low_stock_flg
FROM d LEFT JOIN k ON k.store_key = d.store_key AND k.prod_key = d.prod_key AND cal_dt = (
  SELECT max(cal_dt) FROM k x WHERE x.store_key = d.store_key AND x.prod_key = d.prod_key AND x.cal_dt BETWEEN trans_dt - 7 AND trans_dt)
"""


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each day's change in stock, explained by sales, waste, deliveries and losses."""
    return S.reconcile_stock(*_lines_and_snapshots(spark, root))


STOCK_RECONCILIATION_SQL = PREPARED_SQL + """
, sold AS (SELECT store_key, prod_key, trans_dt AS cal_dt, sum(sales_qty) AS qty FROM lines GROUP BY ALL),
k AS (SELECT cal_dt, store_key, prod_key, inventory_on_hand_qty AS closing, coalesce(waste_qty, 0) AS waste,
             cal_dt - CAST(row_number() OVER (PARTITION BY store_key, prod_key ORDER BY cal_dt) AS INT) AS island
      FROM snaps WHERE inventory_on_hand_qty IS NOT NULL),
g AS (SELECT b.cal_dt, b.store_key, b.prod_key, a.closing AS opening, coalesce(qty, 0) AS sold, b.waste, b.closing, b.island,
             b.closing - (a.closing - coalesce(qty, 0) - b.waste) AS gap
      FROM k b JOIN k a ON a.store_key = b.store_key AND a.prod_key = b.prod_key AND a.cal_dt = b.cal_dt - 1
      LEFT JOIN sold s ON s.store_key = b.store_key AND s.prod_key = b.prod_key AND s.cal_dt = b.cal_dt)
SELECT cal_dt, store_key, prod_key, opening, sold, waste, greatest(gap, 0) AS delivered, greatest(-gap, 0) AS lost, closing,
       min(cal_dt) OVER (PARTITION BY store_key, prod_key, island) - 1 AS chain_start,
       sum(greatest(-gap, 0)) OVER (PARTITION BY store_key, prod_key, island ORDER BY cal_dt) AS chain_lost
FROM g
"""

# Full weeks, with the number of those that follow.
FULL_WEEKS_SQL = PREPARED_SQL + """
, sp AS (SELECT min(trans_dt) AS low, max(trans_dt) AS high FROM wlines WHERE yr_num IS NOT NULL),
full_weeks AS (SELECT yr_num, wk_num, row_number() OVER (ORDER BY min(cal_dt) DESC) - 1 AS later FROM fiscal_days
      GROUP BY ALL HAVING count(*) = 7 AND min(cal_dt) >= (SELECT low FROM sp) AND max(cal_dt) <= (SELECT high FROM sp))
"""


def reorder_levels(spark: SparkSession, root: str, decay: float = 0.9, cover: int = 95) -> DataFrame:
    """Expected weekly demand and the stock that covers it, for products that sell now and then."""
    return T.occasional_demand(prepared(spark, root)[0], read_table(spark, root, "fiscal_days"), decay, cover)


REORDER_LEVELS_SQL = FULL_WEEKS_SQL + """
, d AS (SELECT store_key, prod_key, later, sum(sales_qty) AS qty FROM wlines JOIN full_weeks USING (yr_num, wk_num)
        WHERE sales_qty > 0 AND prod_key IS NOT NULL GROUP BY ALL),
s AS (SELECT store_key, max(later) AS first FROM d GROUP BY ALL),
w AS (SELECT store_key, later FROM s JOIN full_weeks ON later <= first),
p AS (SELECT store_key, prod_key, later, coalesce(qty, 0) AS qty, pow(0.9, later) AS weight
      FROM (SELECT DISTINCT store_key, prod_key FROM d) JOIN w USING (store_key) LEFT JOIN d USING (store_key, prod_key, later))
SELECT store_key, prod_key, sum(weight) FILTER (WHERE qty > 0) / sum(weight) AS sale_chance,
       sum(weight * qty) / sum(weight) FILTER (WHERE qty > 0) AS mean_size, sum(weight * qty) / sum(weight) AS expected_qty,
       quantile_disc(qty, 0.95) AS cover_qty
FROM p GROUP BY ALL
"""


def price_response(spark: SparkSession, root: str) -> DataFrame:
    """Per category, how the quantity sold follows the price."""
    return T.price_response(prepared(spark, root)[0], read_table(spark, root, "products"))


PRICE_RESPONSE_SQL = PREPARED_SQL + """
, o AS (SELECT category, store_key, prod_key, ln(sum(sales_amt)::DOUBLE / sum(sales_qty)::DOUBLE) AS x, ln(sum(sales_qty)::DOUBLE) AS y
        FROM wlines JOIN products USING (prod_key) WHERE yr_num IS NOT NULL AND sales_qty > 0 AND sales_amt > 0
        GROUP BY category, store_key, prod_key, yr_num, wk_num),
c AS (SELECT category, store_key, prod_key, x - avg(x) OVER p AS x, y - avg(y) OVER p AS y FROM o WINDOW p AS (PARTITION BY store_key, prod_key)),
e AS (SELECT category, count(*) AS n, count(DISTINCT (store_key, prod_key)) AS pairs, sum(x * x) AS xx, sum(x * y) / sum(x * x) AS slope
      FROM c GROUP BY ALL)
SELECT category, any_value(n), any_value(pairs), any_value(slope),
       CASE WHEN any_value(n - pairs) >= 2 THEN sqrt(sum((y - slope * x) ** 2) / any_value(n - pairs - 1) / any_value(xx)) END
FROM c JOIN e USING (category) GROUP BY ALL
"""


def store_performance_breaks(spark: SparkSession, root: str, alpha: float = 0.05) -> DataFrame:
    """The week in which each store's revenue against plan shifted to another level."""
    return T.performance_breaks(prepared(spark, root)[0], read_table(spark, root, "fiscal_days"), read_table(spark, root, "store_plans"), alpha)


STORE_PERFORMANCE_BREAKS_SQL = FULL_WEEKS_SQL + """
, r AS (SELECT store_key, yr_num, wk_num, sum(sales_amt) AS revenue FROM wlines WHERE yr_num IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT store_key, yr_num, wk_num, planned_revenue FROM store_plans s
      WHERE planned_at = (SELECT max(planned_at) FROM store_plans t
                          WHERE t.store_key = s.store_key AND t.yr_num = s.yr_num AND t.wk_num = s.wk_num)),
a AS (SELECT store_key, yr_num, wk_num, row_number() OVER (PARTITION BY store_key ORDER BY later DESC) AS i,
             100 * CAST(revenue AS DOUBLE) / CAST(planned_revenue AS DOUBLE) AS x
      FROM r JOIN p USING (store_key, yr_num, wk_num) JOIN full_weeks USING (yr_num, wk_num)
      WHERE revenue IS NOT NULL AND planned_revenue <> 0),
u AS (SELECT t.store_key, t.i - 1 AS t, t.yr_num, t.wk_num, sum(sign(b.x - a.x)) AS score, avg(a.x) AS low, avg(b.x) AS high
      FROM a t JOIN a ON a.store_key = t.store_key AND a.i < t.i JOIN a b ON b.store_key = t.store_key AND b.i >= t.i GROUP BY ALL),
n AS (SELECT store_key, count(*) AS n FROM a GROUP BY ALL)
SELECT store_key, n, yr_num, wk_num, CAST(score AS BIGINT), low, high, least(1, 2 * exp(-6.0 * score ** 2 / (n ** 3 + n ** 2))) AS p,
       least(1, 2 * exp(-6.0 * score ** 2 / (n ** 3 + n ** 2))) <= 0.05
FROM u JOIN n USING (store_key) QUALIFY row_number() OVER (PARTITION BY store_key ORDER BY abs(score) DESC, t) = 1
"""


def assortment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Products that a store doesn't sell although similar stores do, and the revenue to expect from them."""
    return T.assortment_gaps(distinct_lines(read_table(spark, root, "txn_lines")), read_table(spark, root, "products"),
                             read_table(spark, root, "shops"))


ASSORTMENT_GAPS_SQL = PREPARED_SQL + """
, r AS (SELECT store_key AS s, prod_key AS p, CAST(sum(sales_amt) AS DOUBLE) AS amt FROM lines
        WHERE sales_amt > 0 AND prod_key IS NOT NULL AND store_key IS NOT NULL GROUP BY ALL),
t AS (SELECT s, sum(amt) AS revenue, sqrt(sum(amt * amt)) AS size FROM r GROUP BY ALL),
dots AS (SELECT a.s, b.s AS o, sum(a.amt * b.amt) AS dot FROM r a JOIN r b ON a.p = b.p AND a.s <> b.s GROUP BY ALL),
alike AS (SELECT d.s, o, dot / (x.size * y.size) AS similarity, x.revenue, y.revenue AS other_revenue
          FROM dots d JOIN t x ON x.s = d.s JOIN t y ON y.s = o),
total AS (SELECT s, sum(similarity) AS total FROM alike GROUP BY ALL)
SELECT a.s, r.p, count(*), any_value(revenue) * sum(similarity * amt / other_revenue) / any_value(total)
FROM alike a JOIN total USING (s) JOIN r ON r.s = a.o
WHERE NOT EXISTS (SELECT 1 FROM r own WHERE own.s = a.s AND own.p = r.p)
  AND a.s IN (SELECT store_key FROM shops WHERE closed_dt IS NULL)
  AND r.p IN (SELECT prod_key FROM products WHERE NOT coalesce(discontinued_flg, false))
GROUP BY a.s, r.p
"""
