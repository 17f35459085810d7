"""Dashboard reports over the weekly rows and the prepared lines and snapshots.

Dimension tables (products, shops, calendar) are small and joined by key;
the planner broadcasts them when their size is under the broadcast
threshold and falls back to a shuffle join otherwise. Rankings use a
window over already-aggregated rows, or an ordered limit, so no group of raw
rows is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import normalize_brand, ratio
from shelfwise.schemas import WEEK, WEEK_KEY


def _profit():
    return (F.col("revenue") - F.col("expense")).alias("profit")


def revenue_expense_rollup(weekly: DataFrame,
                           by: tuple[str, ...] = ("yr_num", "wk_num", "store_key")) -> DataFrame:
    """Revenue, expense and profit rolled up over ``by``, with every subtotal level.

    By default: per year, week and store, then per week, per year and a grand
    total. ``grouping_level`` counts the rolled-up columns (0 for the finest
    rows), which tells a subtotal from a group whose key is NULL.
    """
    level = sum((F.grouping(c) for c in by[1:]), F.grouping(by[0]))
    return (weekly.rollup(*by)
            .agg(F.sum("total_sales_amt").alias("revenue"),
                 F.sum("total_weekly_cost").alias("expense"),
                 level.cast("int").alias("grouping_level"))
            .select(*by, "grouping_level", "revenue", "expense", _profit()))


def revenue_expense_by_brand(weekly: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, expense and profit per unified brand spelling and fiscal year."""
    brands = products.select("prod_key", normalize_brand("brand").alias("brand"))
    return (weekly.join(brands, "prod_key", "left")
            .groupBy("brand", "yr_num")
            .agg(F.sum("total_sales_amt").alias("revenue"),
                 F.sum("total_weekly_cost").alias("expense"),
                 F.count_distinct("prod_key").alias("n_products"))
            .select("brand", "yr_num", "revenue", "expense", _profit(), "n_products"))


def revenue_expense_by_region(weekly: DataFrame, shops: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue, expense and profit per store region and fiscal quarter.

    A week's quarter is the largest quarter number among its days.
    """
    quarters = calendar.groupBy(*WEEK).agg(F.max("qtr_num").alias("qtr_num"))
    regions = shops.select("store_key", "region")
    return (weekly.join(quarters, WEEK, "left").join(regions, "store_key", "left")
            .groupBy("region", "yr_num", "qtr_num")
            .agg(F.sum("total_sales_amt").alias("revenue"),
                 F.sum("total_weekly_cost").alias("expense"),
                 F.count_distinct("store_key").alias("n_stores"))
            .select("region", "yr_num", "qtr_num", "revenue", "expense", _profit(), "n_stores"))


def ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n; ties broken by ``order`` itself."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def store_scorecard(fact: DataFrame, shops: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stores most likely mismanaged: most low-stock impact, then most revenue lost."""
    per_store = (fact.groupBy("store_key")
                 .agg(F.sum("total_low_stock_impact").alias("low_stock_impact"),
                      F.sum("no_stock_impact").cast("decimal(38,2)").alias("lost_revenue")))
    order = [F.col("low_stock_impact").desc_nulls_last(), F.col("lost_revenue").desc_nulls_last(),
             F.col("store_key").asc()]
    names = shops.select("store_key", F.rtrim("store_name").alias("store_name"))
    return (ranked(per_store, order, n).join(names, "store_key", "left")
            .select("rank", "store_key", "store_name", "low_stock_impact", "lost_revenue"))


def product_stockout_ranking(matches: DataFrame, snaps: DataFrame, products: DataFrame,
                             n: int = 20) -> DataFrame:
    """Products losing the most revenue on out-of-stock days, with their out days."""
    lost = (matches.where(F.col("out_of_stock_flg") == 1).groupBy("prod_key")
            .agg(F.sum("amt_sum").cast("decimal(38,2)").alias("lost_revenue"))
            .where(F.col("lost_revenue") > 0))
    out_days = (snaps.where(F.col("out_of_stock_flg") == 1).groupBy("prod_key")
                .agg(F.count(F.lit(1)).alias("out_of_stock_days")))
    scored = lost.join(out_days, "prod_key", "left").withColumn(
        "out_of_stock_days", F.coalesce("out_of_stock_days", F.lit(0)).cast("bigint"))
    order = [F.col("lost_revenue").desc(), F.col("out_of_stock_days").desc(), F.col("prod_key").asc()]
    return (ranked(scored, order, n).join(products.select("prod_key", "prod_name"), "prod_key", "left")
            .select("rank", "prod_key", "prod_name", "lost_revenue", "out_of_stock_days"))


def category_weekly_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly quantity, revenue and basket count per product category."""
    cats = products.select("prod_key", "category")
    return (lines.join(cats, "prod_key", "left").groupBy(*WEEK, "category")
            .agg(F.sum("sales_qty").alias("total_sales_qty"),
                 F.sum("sales_amt").alias("total_sales_amt"),
                 F.count_distinct("trans_id").alias("n_baskets")))


def dead_stock_weeks(lines: DataFrame, stock_k: DataFrame) -> DataFrame:
    """Weeks where the closing snapshot held stock of a product the store did not sell."""
    sold = lines.where(F.col("yr_num").isNotNull()).select(*WEEK_KEY).distinct()
    held = stock_k.where(F.col("yr_num").isNotNull() & (F.col("inventory_on_hand_qty") > 0))
    return (held.join(sold, WEEK_KEY, "left_anti")
            .select(*WEEK_KEY, "closing_dt", "inventory_on_hand_qty", "inventory_on_order_qty",
                    "snapshot_days"))


def returns_by_store_week(lines: DataFrame) -> DataFrame:
    """Returned quantity, refunds and the share of return lines per store and week."""
    ret = F.col("sales_qty") < 0
    return (lines.groupBy(*WEEK, "store_key")
            .agg(F.count(F.when(ret, F.lit(1))).alias("return_lines"),
                 F.sum(F.when(ret, -F.col("sales_qty"))).alias("return_qty"),
                 F.sum(F.when(ret, -F.col("sales_amt"))).alias("refund_amt"),
                 F.count(F.lit(1)).alias("_lines"))
            .where(F.col("return_lines") > 0)
            .select(*WEEK, "store_key", "return_lines", "return_qty", "refund_amt",
                    ratio("return_lines", "_lines").alias("return_rate")))


def basket_summary(lines: DataFrame) -> DataFrame:
    """One row per basket: store, day, time, line count, quantity, amount, any return."""
    return (lines.groupBy("trans_id")
            .agg(F.min("store_key").alias("store_key"), F.min("trans_dt").alias("trans_dt"),
                 F.min("trans_time").alias("trans_time"),
                 F.count_distinct("line_no").alias("n_lines"),
                 F.sum("sales_qty").alias("total_qty"), F.sum("sales_amt").alias("total_amt"),
                 F.bool_or(F.col("sales_qty") < 0).alias("has_return")))


def daily_store_sales(lines: DataFrame) -> DataFrame:
    """Daily revenue, cost, lines and baskets per store, undated days included."""
    return (lines.groupBy("trans_dt", "store_key")
            .agg(F.sum("sales_amt").alias("revenue"), F.sum("sales_cost").alias("cost"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("trans_id").alias("n_baskets")))


def top_products_per_store(lines: DataFrame, calendar: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most revenue per store and fiscal year.

    Revenue is summed per store, year and product first, so each window
    partition holds at most one row per product of the assortment.
    """
    years = calendar.select(F.col("cal_dt").alias("trans_dt"), "yr_num")
    sold = lines.drop("yr_num", "wk_num").where(F.col("prod_key").isNotNull()).join(years, "trans_dt")
    per_product = (sold.groupBy("store_key", "yr_num", "prod_key")
                   .agg(F.sum("sales_amt").alias("revenue"), F.sum("sales_qty").alias("qty")))
    w = Window.partitionBy("store_key", "yr_num").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("prod_key").asc())
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("store_key", "yr_num", "rank", "prod_key", "revenue", "qty"))


def store_week_stock_health(snaps: DataFrame, matches: DataFrame) -> DataFrame:
    """Per store and week: products tracked, out-of-stock product-days and their revenue."""
    known = snaps.where(F.col("yr_num").isNotNull())
    health = (known.groupBy(*WEEK, "store_key")
              .agg(F.count_distinct("prod_key").alias("n_products"),
                   F.count(F.lit(1)).alias("product_days"),
                   F.count(F.when(F.col("out_of_stock_flg") == 1, F.lit(1))).alias("out_days")))
    lost = (matches.where(F.col("out_of_stock_flg") == 1).groupBy(*WEEK, "store_key")
            .agg(F.sum("amt_sum").alias("_lost")))
    return (health.join(lost, [*WEEK, "store_key"], "left")
            .select(*WEEK, "store_key", "n_products", "product_days", "out_days",
                    ratio("out_days", "product_days").alias("out_rate"),
                    F.coalesce("_lost", F.lit(0)).cast("decimal(28,2)").alias("lost_revenue")))


def late_sales_restatement(lines: DataFrame, calendar: DataFrame, grace_days: int = 2) -> DataFrame:
    """How much each store-week's revenue changed after it was first reported.

    A week's cutoff is midnight UTC on its last calendar day plus 1 +
    ``grace_days`` days; a line loaded at or after it is late.
    """
    ends = calendar.groupBy(*WEEK).agg(F.max("cal_dt").alias("_last"))
    dated = lines.where(F.col("yr_num").isNotNull()).join(ends, WEEK)
    cutoff_day = F.date_add("_last", 1 + grace_days)
    # whole days since 1970 in UTC, whatever the session's time zone
    loaded_day = F.floor(F.unix_micros("loaded_at") / 86_400_000_000)
    late = loaded_day >= F.unix_date(cutoff_day)
    zero = F.lit(0)
    out = (dated.withColumn("_late", late).withColumn("_loaded_day", loaded_day).withColumn("_cutoff_day", cutoff_day)
           .groupBy(*WEEK, "store_key")
           .agg(F.coalesce(F.sum(F.when(~F.col("_late"), F.col("sales_amt"))), zero).alias("on_time_amt"),
                F.coalesce(F.sum("sales_amt"), zero).alias("final_amt"),
                F.count(F.when(F.col("_late"), F.lit(1))).alias("late_lines"),
                F.max(F.when(F.col("_late"), F.col("_loaded_day") - F.unix_date("_cutoff_day")))
                .cast("int").alias("max_delay_days"))
           .where(F.col("late_lines") > 0))
    return out.select(*WEEK, "store_key",
                      F.col("on_time_amt").cast("decimal(28,2)").alias("on_time_amt"),
                      F.col("final_amt").cast("decimal(28,2)").alias("final_amt"),
                      (F.col("final_amt") - F.col("on_time_amt")).cast("decimal(28,2)").alias("late_amt"),
                      "late_lines", "max_delay_days")


SKETCH_BITS = 14


def _distinct(column: str) -> Column:
    """Estimated distinct values: exact for small groups, within about a per cent or two for large ones.

    The sketch starts as a list and grows to 2^14 registers only in large
    groups. Partial sketches merge across tasks, so a hot store never
    gathers its values in one place.
    """
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(SKETCH_BITS))), F.lit(0)).cast("double")


def approx_baskets_per_store_week(lines_with_week: DataFrame) -> DataFrame:
    """Estimated distinct baskets per store and week."""
    return lines_with_week.groupBy(*WEEK, "store_key").agg(_distinct("trans_id").alias("approx_baskets"))


def approx_distinct_products_per_store_week(lines_with_week: DataFrame) -> DataFrame:
    """Estimated distinct products sold per store and week."""
    return lines_with_week.groupBy(*WEEK, "store_key").agg(_distinct("prod_key").alias("approx_products"))


def basket_values(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per basket: value, store (smallest key) and fiscal year of its first day."""
    baskets = (lines.groupBy("trans_id")
               .agg(F.sum("sales_amt").alias("value"), F.min("store_key").alias("store_key"),
                    F.min("trans_dt").alias("_first")))
    years = calendar.select(F.col("cal_dt").alias("_first"), "yr_num")
    return baskets.join(years, "_first").drop("_first")


def approx_basket_value_percentiles(baskets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of basket value per store and year (rank error 1/accuracy)."""
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], accuracy)
    return (baskets.groupBy("store_key", "yr_num")
            .agg(F.count(F.lit(1)).alias("n_baskets"), q.alias("_q"))
            .select("store_key", "yr_num", "n_baskets", F.col("_q")[0].alias("p50_basket_amt"),
                    F.col("_q")[1].alias("p90_basket_amt")))



def weekly_region_category(fact: DataFrame, shops: DataFrame, products: DataFrame) -> DataFrame:
    """Weekly revenue, cost and stock-out figures per store region and product category.

    The drill-down above store and product: summed fact rows, with the
    number of stores and products behind each cell. Unknown stores or
    products fall into a NULL region or category.
    """
    regions = shops.select("store_key", "region")
    cats = products.select("prod_key", "category")
    return (fact.join(regions, "store_key", "left").join(cats, "prod_key", "left")
            .groupBy(*WEEK, "region", "category")
            .agg(F.sum("total_sales_amt").cast("decimal(38,2)").alias("revenue"),
                 F.sum("total_weekly_cost").cast("decimal(38,2)").alias("cost"),
                 F.sum("no_stock_instances").alias("out_of_stock_days"),
                 F.sum("no_stock_impact").cast("decimal(38,2)").alias("lost_revenue"),
                 F.count_distinct("store_key").alias("n_stores"),
                 F.count_distinct("prod_key").alias("n_products")))


def stock_cover_alerts(fact: DataFrame, max_weeks: float = 1.0) -> DataFrame:
    """Store-product weeks that sold but close with less than ``max_weeks`` of supply
    and nothing on order, for replenishment."""
    return (fact.where((F.col("weeks_on_hand_supply") < max_weeks)
                       & (F.col("inventory_on_order_qty") == 0)
                       & (F.col("total_sales_qty") > 0))
            .select(*WEEK_KEY, "total_sales_qty", "inventory_on_hand_qty",
                    "inventory_on_order_qty", "weeks_on_hand_supply"))
