"""Weekly metric jobs: each reads the tables under ``root`` and returns one metric.

Each job states its row set and NULL rules in its docstring; the matching
``*_SQL`` constant says the same in SQL over views named like the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import metrics as M
from shelfwise.operators.fact import fact_as_coded, weekly_fact
from shelfwise.operators.prepare import distinct_lines, low_stock, stock_matches, with_week
from shelfwise.plans.common import PREPARED_SQL, prepared
from shelfwise.schemas import SALE_COLUMNS, SNAPSHOT_COLUMNS, WEEK_KEY
from shelfwise.session import run_folder
from shelfwise.sources.publish import stored
from shelfwise.sources.tables import read_table

K = WEEK_KEY


def sales_with_week(spark: SparkSession, root: str) -> DataFrame:
    """Every sale line, repeats included, with the fiscal week of its date (NULL if none)."""
    sales = read_table(spark, root, "txn_lines")
    out = with_week(sales, read_table(spark, root, "fiscal_days"), "trans_dt")
    cols = SALE_COLUMNS[:5] + ["yr_num", "wk_num"] + SALE_COLUMNS[5:]
    return out.select(*cols)


SALES_WITH_WEEK_SQL = """
SELECT s.trans_id, s.line_no, s.prod_key, s.store_key, s.trans_dt, c.yr_num, c.wk_num,
       s.trans_time, s.sales_qty, s.sales_price, s.sales_amt, s.discount, s.sales_cost,
       s.sales_mgrn, s.ship_cost, s.loaded_at
FROM txn_lines s LEFT JOIN fiscal_days c ON c.cal_dt = s.trans_dt
"""


def inventory_with_week(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row, repeats and corrections included, with its fiscal week."""
    snaps = read_table(spark, root, "stock_snapshots")
    out = with_week(snaps, read_table(spark, root, "fiscal_days"), "cal_dt")
    return out.select("cal_dt", "yr_num", "wk_num", *SNAPSHOT_COLUMNS[1:])


INVENTORY_WITH_WEEK_SQL = """
SELECT s.cal_dt, c.yr_num, c.wk_num, s.store_key, s.prod_key, s.inventory_on_hand_qty,
       s.inventory_on_order_qty, s.out_of_stock_flg, s.waste_qty, s.promotion_flg,
       s.next_delivery_dt, s.snapshot_ts
FROM stock_snapshots s LEFT JOIN fiscal_days c ON c.cal_dt = s.cal_dt
"""


def fiscal_week_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day and day count of every fiscal week, to spot partial weeks."""
    cal = read_table(spark, root, "fiscal_days")
    return (cal.groupBy("yr_num", "wk_num")
            .agg(F.min("cal_dt").alias("first_dt"), F.max("cal_dt").alias("last_dt"),
                 F.count_distinct("cal_dt").alias("n_days"))
            .withColumn("full_week", (F.col("n_days") == 7)
                        & (F.datediff("last_dt", "first_dt") == 6)))


FISCAL_WEEK_BOUNDS_SQL = """
SELECT yr_num, wk_num, min(cal_dt) AS first_dt, max(cal_dt) AS last_dt,
       count(DISTINCT cal_dt) AS n_days,
       count(DISTINCT cal_dt) = 7 AND max(cal_dt) - min(cal_dt) = 6 AS full_week
FROM fiscal_days GROUP BY yr_num, wk_num
"""


def weekly_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    """Quantity, revenue and quantity-weighted price per week key with sale lines."""
    lines, _ = prepared(spark, root)
    return M.sales_totals(lines).select(*K, "total_sales_qty", "total_sales_amt", "avg_sales_price")


WEEKLY_SALES_TOTALS_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key,
       sum(sales_qty) AS total_sales_qty, sum(sales_amt) AS total_sales_amt,
       CAST(sum(sales_amt) AS DOUBLE) / nullif(CAST(sum(sales_qty) AS DOUBLE), 0) AS avg_sales_price
FROM wlines GROUP BY yr_num, wk_num, store_key, prod_key
"""


def weekly_cost(spark: SparkSession, root: str) -> DataFrame:
    """Cost of goods plus shipping per week key; NULL when either sum is NULL."""
    lines, _ = prepared(spark, root)
    return M.sales_totals(lines).select(*K, "total_weekly_cost")


WEEKLY_COST_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key, sum(sales_cost) + sum(ship_cost) AS total_weekly_cost
FROM wlines GROUP BY yr_num, wk_num, store_key, prod_key
"""


def weekly_closing_stock(spark: SparkSession, root: str) -> DataFrame:
    """On-hand and on-order of each week's last recorded day, for every week with a snapshot."""
    _, snaps = prepared(spark, root)
    return M.stock_by_week(snaps).select(*K, "closing_dt", "inventory_on_hand_qty",
                                         "inventory_on_order_qty")


WEEKLY_CLOSING_STOCK_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key, max(cal_dt) AS closing_dt,
       arg_max_null(inventory_on_hand_qty, cal_dt) AS inventory_on_hand_qty,
       arg_max_null(inventory_on_order_qty, cal_dt) AS inventory_on_order_qty
FROM wsnaps GROUP BY yr_num, wk_num, store_key, prod_key
"""


def weekly_out_of_stock_percent(spark: SparkSession, root: str) -> DataFrame:
    """100 x out-of-stock days / 7 per week key with a snapshot."""
    _, snaps = prepared(spark, root)
    return M.stock_by_week(snaps).select(*K, "store_in_stock_percent")


WEEKLY_OUT_OF_STOCK_PERCENT_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key,
       100.0 * CAST(sum(out_of_stock_flg) AS DOUBLE) / 7.0 AS store_in_stock_percent
FROM wsnaps GROUP BY yr_num, wk_num, store_key, prod_key
"""


def no_stock_instances(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-stock days per week key with a snapshot; NULL when every flag is NULL."""
    _, snaps = prepared(spark, root)
    return M.stock_by_week(snaps).select(*K, "no_stock_instances")


NO_STOCK_INSTANCES_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key, CAST(sum(out_of_stock_flg) AS BIGINT) AS no_stock_instances
FROM wsnaps GROUP BY yr_num, wk_num, store_key, prod_key
"""


def weekly_closing_stock_ties(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshot rows on each week key's latest recorded day; ties and repeats all kept."""
    snaps = with_week(read_table(spark, root, "stock_snapshots"),
                      read_table(spark, root, "fiscal_days"), "cal_dt")
    return M.closing_stock_ties(snaps).select(*K, "cal_dt", "inventory_on_hand_qty",
                                              "inventory_on_order_qty")


WEEKLY_CLOSING_STOCK_TIES_SQL = """
WITH w AS (
  SELECT c.yr_num, c.wk_num, s.store_key, s.prod_key, s.cal_dt, s.inventory_on_hand_qty,
         s.inventory_on_order_qty,
         rank() OVER (PARTITION BY c.yr_num, c.wk_num, s.store_key, s.prod_key
                      ORDER BY s.cal_dt DESC) AS r
  FROM stock_snapshots s LEFT JOIN fiscal_days c ON c.cal_dt = s.cal_dt)
SELECT yr_num, wk_num, store_key, prod_key, cal_dt, inventory_on_hand_qty, inventory_on_order_qty
FROM w WHERE r = 1
"""


def _low_by_week(spark: SparkSession, root: str) -> DataFrame:
    lines, snaps = prepared(spark, root)
    return M.low_stock_by_week(stock_matches(lines, snaps))


def potential_low_stock_impact(spark: SparkSession, root: str) -> DataFrame:
    """Whether any matched sale exceeded the day's stock, and the summed shortfall.

    One row per week key with a sale line matched to a same-day snapshot.
    """
    return _low_by_week(spark, root).select(*K, "low_stock_flg", "potential_low_stock_impact")


POTENTIAL_LOW_STOCK_IMPACT_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key, max(low) AS low_stock_flg,
       CASE WHEN max(low) = 1
            THEN sum(CASE WHEN low = 1 THEN sales_amt - inventory_on_hand_qty END)
            ELSE 0 END AS potential_low_stock_impact
FROM matched GROUP BY yr_num, wk_num, store_key, prod_key
"""


def no_stock_impact(spark: SparkSession, root: str) -> DataFrame:
    """Revenue taken on out-of-stock days per week key with a matched line."""
    return _low_by_week(spark, root).select(*K, "no_stock_impact")


NO_STOCK_IMPACT_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key,
       coalesce(sum(CASE WHEN out_of_stock_flg = 1 THEN sales_amt END), 0) AS no_stock_impact
FROM matched GROUP BY yr_num, wk_num, store_key, prod_key
"""


def low_stock_instances(spark: SparkSession, root: str) -> DataFrame:
    """Days per week key with at least one sale above that day's stock."""
    return _low_by_week(spark, root).select(*K, "low_stock_instance")


LOW_STOCK_INSTANCES_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key,
       count(DISTINCT CASE WHEN low = 1 THEN trans_dt END) AS low_stock_instance
FROM matched GROUP BY yr_num, wk_num, store_key, prod_key
"""


def total_low_stock_impact(spark: SparkSession, root: str) -> DataFrame:
    """Low-stock sale days plus out-of-stock days per week key with a snapshot."""
    lines, snaps = prepared(spark, root)
    low = M.low_stock_by_week(stock_matches(lines, snaps))
    stock = M.stock_by_week(snaps)
    return (stock.join(low, K, "left")
            .select(*K, M.total_low_stock_impact(F.col("low_stock_instance"),
                                                 F.col("no_stock_instances"))
                    .alias("total_low_stock_impact")))


TOTAL_LOW_STOCK_IMPACT_SQL = PREPARED_SQL + """
, low AS (
  SELECT yr_num, wk_num, store_key, prod_key,
         count(DISTINCT CASE WHEN low = 1 THEN trans_dt END) AS low_days
  FROM matched GROUP BY ALL
), stock AS (
  SELECT yr_num, wk_num, store_key, prod_key, sum(out_of_stock_flg) AS out_days
  FROM wsnaps GROUP BY ALL
)
SELECT s.yr_num, s.wk_num, s.store_key, s.prod_key,
       CAST(coalesce(l.low_days, 0) + s.out_days AS BIGINT) AS total_low_stock_impact
FROM stock s LEFT JOIN low l
  ON l.yr_num = s.yr_num AND l.wk_num = s.wk_num AND l.store_key = s.store_key
 AND l.prod_key = s.prod_key
"""


def weeks_of_supply(spark: SparkSession, root: str) -> DataFrame:
    """Closing on-hand over the week's quantity sold, per week key with sale lines."""
    lines, snaps = prepared(spark, root)
    sales = M.sales_totals(lines)
    stock = M.stock_by_week(snaps).where(F.col("yr_num").isNotNull())
    return (sales.join(stock, K, "left")
            .select(*K, M.weeks_of_supply(F.col("inventory_on_hand_qty"), F.col("total_sales_qty"))
                    .alias("weeks_on_hand_supply")))


WEEKS_OF_SUPPLY_SQL = PREPARED_SQL + """
, sales AS (
  SELECT yr_num, wk_num, store_key, prod_key, sum(sales_qty) AS qty FROM wlines GROUP BY ALL
), closing AS (
  SELECT yr_num, wk_num, store_key, prod_key,
         arg_max_null(inventory_on_hand_qty, cal_dt) AS on_hand
  FROM wsnaps WHERE yr_num IS NOT NULL GROUP BY ALL
)
SELECT s.yr_num, s.wk_num, s.store_key, s.prod_key,
       CAST(c.on_hand AS DOUBLE) / nullif(CAST(s.qty AS DOUBLE), 0) AS weeks_on_hand_supply
FROM sales s LEFT JOIN closing c
  ON c.yr_num = s.yr_num AND c.wk_num = s.wk_num AND c.store_key = s.store_key
 AND c.prod_key = s.prod_key
"""


def sale_stock_match(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct sale line of a known week with its same-day snapshot, low flag and gap."""
    lines, snaps = prepared(spark, root)
    stock = snaps.select(F.col("cal_dt").alias("trans_dt"), "store_key", "prod_key",
                         "inventory_on_hand_qty", "out_of_stock_flg")
    m = lines.where(F.col("yr_num").isNotNull()).join(stock, ["trans_dt", "store_key", "prod_key"])
    return m.select("trans_id", "line_no", "trans_dt", "yr_num", "wk_num", "store_key", "prod_key",
                    "sales_qty", "sales_amt", "inventory_on_hand_qty", "out_of_stock_flg",
                    low_stock("inventory_on_hand_qty", "sales_qty").alias("low_stock_flg"),
                    (F.col("sales_amt") - F.col("inventory_on_hand_qty")).alias("stock_gap"))


SALE_STOCK_MATCH_SQL = PREPARED_SQL + """
SELECT trans_id, line_no, trans_dt, yr_num, wk_num, store_key, prod_key, sales_qty, sales_amt,
       inventory_on_hand_qty, out_of_stock_flg, low AS low_stock_flg,
       sales_amt - inventory_on_hand_qty AS stock_gap
FROM matched
"""


# Per-flag forms.

def _matches(spark: SparkSession, root: str):
    lines, snaps = prepared(spark, root)
    return stock_matches(lines, snaps), snaps, lines


def potential_low_stock_impact_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """One row per week key and low-stock flag among matched lines, in its per-flag form."""
    matches, _, _ = _matches(spark, root)
    return M.potential_low_stock_impact_by_flag(matches)


POTENTIAL_LOW_STOCK_IMPACT_BY_FLAG_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key, low AS low_stock_flg,
       CASE WHEN low = 1 THEN sum(sales_amt - inventory_on_hand_qty) ELSE 0 END
         AS potential_low_stock_impact
FROM matched GROUP BY yr_num, wk_num, store_key, prod_key, low
"""


def total_low_stock_impact_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Each week's low flag rows paired with every snapshot day, summed per flag pair."""
    matches, snaps, _ = _matches(spark, root)
    return M.total_low_stock_impact_by_flag(M.potential_low_stock_impact_by_flag(matches), snaps)


TOTAL_LOW_STOCK_IMPACT_BY_FLAG_SQL = PREPARED_SQL + """
, flags AS (
  SELECT DISTINCT yr_num, wk_num, store_key, prod_key, low FROM matched
)
SELECT f.yr_num, f.wk_num, f.store_key, f.prod_key, f.low AS low_stock_flg,
       s.out_of_stock_flg, CAST(sum(f.low + s.out_of_stock_flg) AS BIGINT) AS total_low_stock_impact
FROM flags f JOIN wsnaps s
  ON s.yr_num = f.yr_num AND s.wk_num = f.wk_num AND s.store_key = f.store_key
 AND s.prod_key = f.prod_key
GROUP BY f.yr_num, f.wk_num, f.store_key, f.prod_key, f.low, s.out_of_stock_flg
"""


def no_stock_impact_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """One row per week key and out-of-stock flag of matched lines, in its per-flag form."""
    matches, _, _ = _matches(spark, root)
    return M.no_stock_impact_by_flag(matches)


NO_STOCK_IMPACT_BY_FLAG_SQL = PREPARED_SQL + """
SELECT yr_num, wk_num, store_key, prod_key, out_of_stock_flg,
       CASE WHEN out_of_stock_flg = 1 THEN sum(sales_amt) ELSE 0 END AS no_stock_impact
FROM matched GROUP BY yr_num, wk_num, store_key, prod_key, out_of_stock_flg
"""


def low_stock_instances_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Per week key and low flag, the flag itself (0 or 1), ordered by week key."""
    matches, _, _ = _matches(spark, root)
    flags = M.potential_low_stock_impact_by_flag(matches)
    return M.low_stock_instances_by_flag(flags).orderBy(*K)


LOW_STOCK_INSTANCES_BY_FLAG_SQL = PREPARED_SQL + """
, flags AS (
  SELECT DISTINCT yr_num, wk_num, store_key, prod_key, low FROM matched
)
SELECT yr_num, wk_num, store_key, prod_key, low AS low_stock_flg,
       CAST(sum(low) AS BIGINT) AS low_stock_instance
FROM flags GROUP BY yr_num, wk_num, store_key, prod_key, low
"""


def no_stock_instances_by_flag(spark: SparkSession, root: str) -> DataFrame:
    """Total-impact flag rows, each with the sum of out flags over its key's rows."""
    matches, snaps, _ = _matches(spark, root)
    total = M.total_low_stock_impact_by_flag(M.potential_low_stock_impact_by_flag(matches), snaps)
    return M.no_stock_instances_by_flag(total)


NO_STOCK_INSTANCES_BY_FLAG_SQL = PREPARED_SQL + """
, flags AS (
  SELECT DISTINCT yr_num, wk_num, store_key, prod_key, low FROM matched
), total AS (
  SELECT f.yr_num, f.wk_num, f.store_key, f.prod_key, f.low AS low_stock_flg,
         s.out_of_stock_flg,
         CAST(sum(f.low + s.out_of_stock_flg) AS BIGINT) AS total_low_stock_impact
  FROM flags f JOIN wsnaps s
    ON s.yr_num = f.yr_num AND s.wk_num = f.wk_num AND s.store_key = f.store_key
   AND s.prod_key = f.prod_key
  GROUP BY f.yr_num, f.wk_num, f.store_key, f.prod_key, f.low, s.out_of_stock_flg
)
SELECT *, CAST(sum(out_of_stock_flg) OVER (PARTITION BY yr_num, wk_num, store_key, prod_key)
               AS BIGINT) AS no_stock_instances
FROM total
"""


def weeks_of_supply_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """Closing rows, ties included, joined to the week's lines; one row per on-hand value."""
    snaps = with_week(read_table(spark, root, "stock_snapshots"),
                      read_table(spark, root, "fiscal_days"), "cal_dt")
    lines = with_week(distinct_lines(read_table(spark, root, "txn_lines")),
                      read_table(spark, root, "fiscal_days"), "trans_dt")
    return M.weeks_of_supply_as_coded(M.closing_stock_ties(snaps), lines)


WEEKS_OF_SUPPLY_AS_CODED_SQL = PREPARED_SQL + """
, ws AS (
  SELECT s.*, c.yr_num, c.wk_num
  FROM stock_snapshots s LEFT JOIN fiscal_days c ON c.cal_dt = s.cal_dt
), closing AS (
  SELECT * FROM (
    SELECT yr_num, wk_num, store_key, prod_key, inventory_on_hand_qty,
           rank() OVER (PARTITION BY yr_num, wk_num, store_key, prod_key ORDER BY cal_dt DESC) AS r
    FROM ws WHERE yr_num IS NOT NULL) t WHERE r = 1
)
SELECT c.yr_num, c.wk_num, c.store_key, c.prod_key, c.inventory_on_hand_qty,
       CAST(c.inventory_on_hand_qty AS DOUBLE) / nullif(CAST(sum(l.sales_qty) AS DOUBLE), 0)
         AS weeks_on_hand_supply
FROM closing c JOIN wlines l
  ON l.yr_num = c.yr_num AND l.wk_num = c.wk_num AND l.store_key = c.store_key
 AND l.prod_key = c.prod_key
GROUP BY c.yr_num, c.wk_num, c.store_key, c.prod_key, c.inventory_on_hand_qty
"""


def weekly_fact_all_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The weekly fact plus every week key that only has snapshots."""
    return weekly_fact(read_table(spark, root, "txn_lines"),
                       read_table(spark, root, "stock_snapshots"),
                       read_table(spark, root, "fiscal_days"), all_weeks=True)


def weekly_fact_as_coded(spark: SparkSession, root: str) -> DataFrame:
    """The fact as first built: per-flag branches joined on the week key alone.

    A key fans out to one row per combination of its branches' flag rows,
    so summing its columns overstates them; this form exists to reproduce
    and explain the original dashboard. The closing-stock branches use one
    snapshot per day, so the fan-out stays bounded by the flag values: at
    most two low flags, three out flags in the week and three on sale days.
    """
    return fact_as_coded(read_table(spark, root, "txn_lines"),
                         read_table(spark, root, "stock_snapshots"),
                         read_table(spark, root, "fiscal_days"),
                         lambda df: stored(df, run_folder(spark, "fact-as-coded")))
