"""Stock carried along a store-product's days: the latest known count, and what explains each change.

``lines`` are distinct sale lines, ``snapshots`` reduced ones (one per store,
product and day). Lines are summed per day before anything is ordered, so the
windows run over at most one row a day of each store and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.prepare import low_stock
from shelfwise.schemas import DAY_KEY

PAIR = ["store_key", "prod_key"]


def _sold_by_day(lines: DataFrame, *more) -> DataFrame:
    return (lines.where("trans_dt IS NOT NULL AND store_key IS NOT NULL AND prod_key IS NOT NULL")
            .groupBy(F.col("trans_dt").alias("cal_dt"), *PAIR).agg(F.sum("sales_qty").alias("sold_qty"), *more))


def latest_known_stock(lines: DataFrame, snapshots: DataFrame, max_age_days: int = 7) -> DataFrame:
    """Each day's sales of a store and product beside the latest stock count known by then.

    An as-of join: days with sales and days with a count are put in one order,
    and every day takes over the last count before or on it, unless that is
    more than ``max_age_days`` old. ``low_stock_flg`` is 1 when that count is below the
    quantity of any of the day's lines.
    """
    counts = snapshots.where("inventory_on_hand_qty IS NOT NULL").select(*DAY_KEY, F.struct("cal_dt", "inventory_on_hand_qty").alias("count"))
    sold = _sold_by_day(lines, F.max("sales_qty").alias("largest_qty"))
    so_far = Window.partitionBy(*PAIR).orderBy("cal_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (sold.join(counts, DAY_KEY, "full").withColumn("known", F.last("count", ignorenulls=True).over(so_far))
            .where("sold_qty IS NOT NULL"))
    fresh = F.date_diff("cal_dt", F.col("known.cal_dt")) <= max_age_days
    known = lambda c: F.when(fresh, c)
    return days.select(
        *PAIR, F.col("cal_dt").alias("trans_dt"), "sold_qty", known(F.col("known.cal_dt")).alias("stock_dt"),
        known(F.date_diff("cal_dt", F.col("known.cal_dt"))).alias("stock_age_days"),
        known(F.col("known.inventory_on_hand_qty")).alias("inventory_on_hand_qty"),
        known(low_stock(F.col("known.inventory_on_hand_qty"), "largest_qty")).alias("low_stock_flg"))


def reconcile_stock(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What explains each day's change in stock: sales, waste, a delivery, or else a loss.

    A day is compared with the day before; where that has no count, a new chain
    of days begins. Stock above what sales and waste leave was delivered, stock
    below it was lost. ``chain_lost_qty`` adds up the losses since the chain began.
    """
    days = Window.partitionBy(*PAIR).orderBy("cal_dt")
    chain = Window.partitionBy(*PAIR, "chain_start").orderBy("cal_dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = snapshots.where("inventory_on_hand_qty IS NOT NULL").select(
        *DAY_KEY, F.col("inventory_on_hand_qty").alias("closing_qty"), F.coalesce("waste_qty", F.lit(0)).cast("decimal(18,2)").alias("waste_qty"))
    follows = F.coalesce(F.lag("cal_dt").over(days) == F.date_sub("cal_dt", 1), F.lit(False))
    gap = F.col("closing_qty") - (F.col("opening_qty") - F.col("sold_qty") - F.col("waste_qty"))
    amount = lambda value, kind="decimal(31,2)": F.greatest(value, F.lit(0)).cast(kind)
    return (counted.join(_sold_by_day(lines), DAY_KEY, "left")
            .withColumn("sold_qty", F.coalesce("sold_qty", F.lit(0)).cast("decimal(28,2)"))
            .withColumn("opening_qty", F.when(follows, F.lag("closing_qty").over(days)))
            .withColumn("chain_start", F.max(F.when(F.col("opening_qty").isNull(), F.col("cal_dt"))).over(days))
            .withColumn("delivered_qty", amount(gap)).withColumn("lost_qty", amount(-gap))
            .withColumn("chain_lost_qty", F.sum(F.when(F.col("opening_qty").isNotNull(), F.col("lost_qty"))).over(chain).cast("decimal(38,2)"))
            .where("opening_qty IS NOT NULL")
            .select(*DAY_KEY, "opening_qty", "sold_qty", "waste_qty", "delivered_qty", "lost_qty", "closing_qty", "chain_start", "chain_lost_qty"))
