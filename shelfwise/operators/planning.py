"""Planning and trading performance: plans, growth, lost demand, orders, forecasts, baskets.

``lines`` are distinct sale lines (with their week where one is needed) and
``snapshots`` reduced snapshots, one per store, product and day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio
from shelfwise.operators.prepare import cut_off
from shelfwise.schemas import DAY_KEY, WEEK

STORE_WEEK = ["store_key", *WEEK]
PAIR = ["store_key", "prod_key"]


def _store_weeks(lines: DataFrame) -> DataFrame:
    return (lines.where("yr_num IS NOT NULL").groupBy(*STORE_WEEK)
            .agg(F.sum("sales_amt").alias("revenue")))


def sales_vs_plan(lines: DataFrame, plans: DataFrame) -> DataFrame:
    """Revenue of each store and week beside its latest plan; weeks with only one of them stay."""
    latest = (plans.groupBy(*STORE_WEEK)
              .agg(F.max(F.struct("planned_at", "planned_revenue"))["planned_revenue"].alias("planned_revenue")))
    return (_store_weeks(lines).join(latest, STORE_WEEK, "full")
            .withColumn("variance", F.col("revenue") - F.col("planned_revenue"))
            .withColumn("attainment_pct", ratio(100 * F.col("revenue"), "planned_revenue")))


def comparable_growth(lines: DataFrame) -> DataFrame:
    """Weekly revenue against the same fiscal week a year earlier, over stores that traded in both."""
    now = _store_weeks(lines)
    before = now.select("store_key", (F.col("yr_num") + 1).alias("yr_num"), "wk_num",
                        F.col("revenue").alias("earlier"), F.lit(True).alias("comparable"))
    total = lambda value: F.sum(value).cast("decimal(28,2)")
    return (now.join(before, STORE_WEEK, "left").groupBy(*WEEK)
            .agg(total("revenue").alias("revenue"), F.count("comparable").alias("n_comparable"),
                 total(F.when(F.col("comparable"), F.col("revenue"))).alias("comparable_revenue"),
                 total("earlier").alias("prior_revenue"))
            .withColumn("growth_pct", ratio(100 * (F.col("comparable_revenue") - F.col("prior_revenue")), "prior_revenue")))


def lost_demand(lines: DataFrame, snapshots: DataFrame, products: DataFrame, window_days: int = 28) -> DataFrame:
    """Sales that each out-of-stock day prevented.

    What a day would have sold is the mean of the days in stock among the
    ``window_days`` before it. The window runs over one row a day, so even the
    busiest product of a store is a short partition.
    """
    sold = (lines.groupBy(F.col("trans_dt").alias("cal_dt"), *PAIR).agg(F.sum("sales_qty").alias("sold_qty")))
    recent = (Window.partitionBy(*PAIR).orderBy(F.unix_date("cal_dt")).rangeBetween(-window_days, -1))
    in_stock = F.col("out_of_stock_flg") == 0
    days = (snapshots.select(*DAY_KEY, "out_of_stock_flg").join(sold, DAY_KEY, "left")
            .withColumn("sold_qty", F.coalesce("sold_qty", F.lit(0)).cast("decimal(28,2)"))
            .withColumn("in_stock_days", F.count(F.when(in_stock, 1)).over(recent))
            .withColumn("expected_qty", ratio(F.sum(F.when(in_stock, F.col("sold_qty"))).over(recent), "in_stock_days"))
            .where("out_of_stock_flg = 1"))
    lost = F.col("expected_qty") - F.col("sold_qty").cast("double")
    return (days.withColumn("lost_qty", F.when(lost < 1e-6, 0.0).otherwise(lost))
            .join(products.select("prod_key", "list_price"), "prod_key", "left")
            .select(*DAY_KEY, "in_stock_days", "expected_qty", "sold_qty", "lost_qty",
                    (F.col("lost_qty") * F.col("list_price").cast("double")).alias("lost_revenue")))


def order_proposal(lines: DataFrame, snapshots: DataFrame, products: DataFrame, shops: DataFrame,
                   day, cover_weeks: int = 2) -> DataFrame:
    """What to order on ``day`` so that stock and open orders last ``cover_weeks`` weeks.

    Sales of the last four weeks give the weekly quantity; orders are whole cases.
    """
    today = F.lit(day).cast("date")
    stock = (snapshots.where("inventory_on_hand_qty IS NOT NULL").groupBy(*PAIR)
             .agg(F.max(F.struct("cal_dt", "inventory_on_hand_qty", "inventory_on_order_qty")).alias("s"))
             .select(*PAIR, "s.inventory_on_hand_qty",
                     F.coalesce("s.inventory_on_order_qty", F.lit(0)).cast("decimal(18,2)").alias("inventory_on_order_qty")))
    sold = (cut_off(lines, "trans_dt", day).where(F.col("trans_dt") >= F.date_sub(today, 27)).groupBy(*PAIR)
            .agg((F.sum("sales_qty") * F.lit(Decimal("0.25"))).alias("weekly_qty")))
    open_shops = shops.where(F.coalesce(F.col("closed_dt") > today, F.lit(True))).select("store_key")
    case = F.greatest(F.coalesce("case_pack", F.lit(1)), F.lit(1)).cast("long").alias("case")
    kept = products.where("NOT coalesce(discontinued_flg, false)").select("prod_key", case)
    need = cover_weeks * F.col("weekly_qty") - F.col("inventory_on_hand_qty") - F.col("inventory_on_order_qty")
    # in ten-thousandths, so that rounding up to whole cases is exact
    order = F.expr("(CAST(need_qty * 10000 AS BIGINT) + case * 10000 - 1) DIV (case * 10000) * case")
    return (stock.join(sold, PAIR, "left")
            .withColumn("weekly_qty", F.coalesce("weekly_qty", F.lit(0)).cast("decimal(30,4)"))
            .withColumn("need_qty", need.cast("decimal(32,4)")).where("need_qty > 0")
            .join(open_shops, "store_key").join(kept, "prod_key")
            .select(*PAIR, "inventory_on_hand_qty", "inventory_on_order_qty", "weekly_qty", "need_qty",
                    order.alias("order_qty")))


def bought_together(lines: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Pairs of products that share at least ``min_baskets`` baskets, more than chance would give.

    Products in fewer baskets than that can't be in a pair and go before the
    pairs are made. A basket's pairs are bounded by the products that it holds.
    """
    held = lines.where("prod_key IS NOT NULL AND sales_qty > 0").select("trans_id", "prod_key").distinct()
    baskets = held.select("trans_id").distinct().count()
    sizes = held.groupBy("prod_key").agg(F.count("*").alias("n")).where(F.col("n") >= min_baskets)
    common = held.join(sizes.select("prod_key"), "prod_key", "left_semi")
    side = lambda df, x: df.withColumnRenamed("prod_key", f"prod_{x}").withColumnRenamed("n", f"n_{x}")
    pairs = (side(common, "a").join(side(common, "b"), "trans_id").where("prod_a < prod_b")
             .groupBy("prod_a", "prod_b").agg(F.count("*").alias("n_baskets")).where(F.col("n_baskets") >= min_baskets)
             .join(side(sizes, "a"), "prod_a").join(side(sizes, "b"), "prod_b"))
    whole = lambda c: c.cast("decimal(18,0)")
    together = whole(F.col("n_baskets")) * whole(F.lit(baskets))
    chance = whole(F.col("n_a")) * whole(F.col("n_b"))
    return pairs.where(together > chance).select(
        "prod_a", "prod_b", "n_baskets", ratio("n_baskets", "n_a").alias("confidence_ab"),
        ratio("n_baskets", "n_b").alias("confidence_ba"), ratio(together, chance).alias("lift"))


def _forecast(recent: str, weeks: int):
    """The median of ``weeks`` weekly quantities, of which ``recent`` lists those with sales; at least 0."""
    if not weeks:
        return F.lit(0.0)
    filled = F.array_sort(F.concat(F.col(recent), F.array_repeat(F.lit(0.0), F.lit(weeks) - F.size(recent))))
    middle = (F.element_at(filled, (weeks + 1) // 2) + F.element_at(filled, weeks // 2 + 1)) / 2
    return F.greatest(middle, F.lit(0.0))


def demand_forecast(lines: DataFrame, calendar: DataFrame, ahead: int = 4, history: int = 13) -> DataFrame:
    """Weekly demand per store and product: the next ``ahead`` weeks, and a test on the last full ones.

    The forecast is the median of the last ``history`` full weeks, weeks without
    sales included: of all constants it has the smallest absolute error, and
    one big order doesn't move it. Test weeks are forecast from earlier weeks
    only. A week is full when all of its seven days lie within the dates sold.

    The weeks, a short list, come to the driver; all demand is summed in one
    shuffle to one row a store and product, from which its weeks are unfolded.
    """
    sold = lines.where("yr_num IS NOT NULL AND prod_key IS NOT NULL")
    span = lines.where("yr_num IS NOT NULL").agg(F.min("trans_dt").alias("low"), F.max("trans_dt").alias("high")).first()
    weeks = (calendar.groupBy(*WEEK).agg(F.count("*").alias("days"), F.min("cal_dt").alias("low"), F.max("cal_dt").alias("high"))
             .orderBy("low").collect())
    full = [i for i, w in enumerate(weeks) if span.low and w.days == 7 and span.low <= w.low and w.high <= span.high]
    tests, earlier = full[-ahead:], full[:-ahead]
    future = list(range(full[-1] + 1, min(full[-1] + 1 + ahead, len(weeks)))) if full else []

    numbered = lines.sparkSession.createDataFrame(
        [(w.yr_num, w.wk_num, i) for i, w in enumerate(weeks)], "yr_num int, wk_num int, week int")
    demand = (sold.groupBy(*WEEK, *PAIR).agg(F.sum("sales_qty").alias("qty")).join(numbered, WEEK)
              .where(F.col("week").isin(full)))
    within = lambda chosen: F.collect_list(F.when(F.col("week").isin(chosen), F.col("qty").cast("double")))
    pairs = demand.groupBy(*PAIR).agg(
        F.bool_or(F.col("week").isin(earlier)).alias("known"),
        within(earlier[-history:]).alias("before"), within(full[-history:]).alias("latest"),
        *(F.sum(F.when(F.col("week") == i, F.col("qty"))).cast("decimal(28,2)").alias(f"sold_{i}") for i in tests))

    def row(i: int, kind: str, forecast, actual):
        return F.struct(F.lit(weeks[i].yr_num).cast("int").alias("yr_num"), F.lit(weeks[i].wk_num).cast("int").alias("wk_num"),
                        F.lit(kind).alias("kind"), forecast.alias("forecast_qty"), actual.cast("decimal(28,2)").alias("actual_qty"))

    tested = [row(i, "test", _forecast("before", len(earlier[-history:])), F.coalesce(f"sold_{i}", F.lit(0))) for i in tests]
    coming = [row(i, "future", _forecast("latest", len(full[-history:])), F.lit(None)) for i in future]
    if not tested:
        return lines.sparkSession.createDataFrame([], "yr_num int, wk_num int, store_key long, prod_key long, kind string, "
                                                      "forecast_qty double, actual_qty decimal(28,2)")
    rows = F.filter(F.array(*tested, *coming), lambda r: F.col("known") | (r["kind"] == "future"))
    return (pairs.select(*PAIR, F.explode(rows).alias("r"))
            .select("r.yr_num", "r.wk_num", *PAIR, "r.kind", "r.forecast_qty", "r.actual_qty"))
