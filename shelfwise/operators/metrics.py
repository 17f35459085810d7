"""The thirteen weekly metrics per fiscal week, store and product.

Inputs are prepared once (see ``prepare``): ``lines`` are distinct sale lines
with their week, ``snaps`` reduced snapshots with their week and ``matches``
the output of ``stock_matches``. Each metric is a grouped aggregate on the
week key, so Spark combines partial sums on the map side before the shuffle.

Metrics 8 to 12 also exist in their original per-flag form (``*_by_flag``),
where a week key has one row per value of a low-stock or out-of-stock flag.
Those rows must never be joined to one-row-per-key results on the key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ratio
from shelfwise.operators.prepare import MATCH_KEY
from shelfwise.operators.windows import last_in_period, partition_total
from shelfwise.schemas import WEEK, WEEK_KEY

K = WEEK_KEY


def sales_totals(lines: DataFrame) -> DataFrame:
    """Quantity, revenue, average price and cost per week key (metrics 1, 2, 3, 6).

    Cost is the cost of goods plus shipping, NULL when either sum is NULL.
    The average price is quantity-weighted: revenue over quantity.
    """
    return (lines.groupBy(*K)
            .agg(F.sum("sales_qty").alias("total_sales_qty"),
                 F.sum("sales_amt").alias("total_sales_amt"),
                 (F.sum("sales_cost") + F.sum("ship_cost")).alias("total_weekly_cost"),
                 F.count(F.lit(1)).alias("n_lines"))
            .withColumn("avg_sales_price", ratio("total_sales_amt", "total_sales_qty")))


def stock_by_week(snaps: DataFrame) -> DataFrame:
    """Closing stock and out-of-stock days per week key (metrics 4, 5, 7, 12).

    Closing values are those of the latest recorded day of the week, NULL
    kept as NULL. ``store_in_stock_percent`` is 100 times the out-of-stock
    days over seven, whatever the number of recorded days: despite the name,
    higher means more days out of stock.
    """
    return (snaps.groupBy(*K)
            .agg(F.max("cal_dt").alias("closing_dt"),
                 F.max_by("inventory_on_hand_qty", "cal_dt").alias("inventory_on_hand_qty"),
                 F.max_by("inventory_on_order_qty", "cal_dt").alias("inventory_on_order_qty"),
                 F.sum("out_of_stock_flg").alias("no_stock_instances"),
                 F.count(F.lit(1)).alias("snapshot_days"))
            .withColumn("store_in_stock_percent",
                        F.col("no_stock_instances").cast("double") * 100.0 / 7.0))


def matched_days(matches: DataFrame) -> DataFrame:
    """Matched sale lines summed per store, product and day.

    The join output is already partitioned by the day key, so this step adds
    no shuffle.
    """
    return (matches.groupBy(*MATCH_KEY, *WEEK)
            .agg(F.max("low_stock_flg").alias("day_low"),
                 F.sum(F.when(F.col("low_stock_flg") == 1, F.col("gap_sum"))).alias("day_gap"),
                 F.sum(F.when(F.col("out_of_stock_flg") == 1, F.col("amt_sum"))).alias("day_out_amt"),
                 F.sum("n_lines").alias("day_lines")))


def low_stock_by_week(matches: DataFrame) -> DataFrame:
    """Low-stock and out-of-stock sale metrics per week key (metrics 8, 10, 11).

    Only keys with a line matched to a same-day snapshot appear.
    ``low_stock_flg`` is 1 when any line sold more than the stock on hand;
    ``potential_low_stock_impact`` sums revenue minus on-hand over those low
    lines (0 when none is low); ``low_stock_instance`` counts days with a low
    line; ``no_stock_impact`` is revenue on out-of-stock days (0 when none).
    """
    days = matched_days(matches)
    return (days.groupBy(*K)
            .agg(F.max("day_low").alias("low_stock_flg"),
                 F.sum("day_gap").alias("_gap"),
                 F.coalesce(F.sum("day_out_amt"), F.lit(0)).cast("decimal(28,2)").alias("no_stock_impact"),
                 F.sum("day_low").cast("bigint").alias("low_stock_instance"),
                 F.sum("day_lines").alias("matched_lines"))
            .withColumn("potential_low_stock_impact",
                        F.when(F.col("low_stock_flg") == 1, F.col("_gap"))
                        .otherwise(F.lit(0)).cast("decimal(29,2)"))
            .drop("_gap"))


def sold_by_day(groups_with_stock: DataFrame) -> DataFrame:
    """Sales and same-day stock metrics per store, product and day, from ``with_same_day_stock`` rows.

    Those rows are partitioned by day key, so this step adds no shuffle.
    """
    g = groups_with_stock
    matched = F.col("matched")
    return (g.groupBy(*MATCH_KEY, *WEEK)
            .agg(F.sum(F.col("sales_qty") * F.col("n_lines")).alias("qty"),
                 F.sum("amt_sum").alias("amt"),
                 F.sum("cost_sum").alias("cost"),
                 F.sum("ship_sum").alias("ship"),
                 F.sum("n_lines").alias("n_lines"),
                 F.sum(F.when(matched, F.col("n_lines"))).alias("matched_lines"),
                 F.max("low_stock_flg").alias("day_low"),
                 F.sum(F.when(F.col("low_stock_flg") == 1, F.col("gap_sum"))).alias("day_gap"),
                 F.sum(F.when(matched & (F.col("out_of_stock_flg") == 1), F.col("amt_sum")))
                 .alias("day_out_amt")))


def sold_by_flags(groups_with_stock: DataFrame) -> DataFrame:
    """``with_same_day_stock`` rows summed per week key and flag values, with the columns of sale lines.

    A sum over these rows is the sum over the lines, so every metric by week or by
    flag can start from them. ``matched`` tells the lines that had a same-day snapshot.
    """
    total = lambda value, name: F.sum(value).cast("decimal(28,2)").alias(name)
    return (groups_with_stock.groupBy(*K, "matched", "low_stock_flg", "out_of_stock_flg")
            .agg(total(F.col("sales_qty") * F.col("n_lines"), "sales_qty"), total("amt_sum", "sales_amt"),
                 total("cost_sum", "sales_cost"), total("ship_sum", "ship_cost"), F.sum("gap_sum").alias("gap_sum"))
            .withColumn("amt_sum", F.col("sales_amt")))


def sold_by_week(days: DataFrame) -> DataFrame:
    """Sales totals and same-day stock metrics per week key, from ``sold_by_day`` rows.

    The stock metrics (low flag, potential impact, low days, revenue on
    out-of-stock days) are NULL for a key with no line matched to a
    same-day snapshot.
    """
    flag = F.max("day_low")
    return (days.groupBy(*K)
            .agg(F.sum("qty").cast("decimal(28,2)").alias("total_sales_qty"),
                 F.sum("amt").cast("decimal(28,2)").alias("total_sales_amt"),
                 (F.sum("cost") + F.sum("ship")).cast("decimal(29,2)").alias("total_weekly_cost"),
                 F.sum("n_lines").alias("n_lines"),
                 F.sum("matched_lines").alias("matched_lines"),
                 flag.alias("low_stock_flg"),
                 F.when(flag == 1, F.sum("day_gap")).when(flag == 0, F.lit(0))
                 .cast("decimal(29,2)").alias("potential_low_stock_impact"),
                 F.when(F.sum("matched_lines") > 0, F.coalesce(F.sum("day_out_amt"), F.lit(0)))
                 .cast("decimal(28,2)").alias("no_stock_impact"),
                 F.sum("day_low").cast("bigint").alias("low_stock_instance"))
            .withColumn("avg_sales_price", ratio("total_sales_amt", "total_sales_qty")))


def total_low_stock_impact(low_days, out_days):
    """Days with a low-stock sale plus days out of stock (metric 9)."""
    return (F.coalesce(low_days, F.lit(0)).cast("bigint") + out_days).cast("bigint")


def weeks_of_supply(on_hand, qty):
    """Closing stock over the week's quantity sold (metric 13)."""
    return ratio(on_hand, qty)


# Per-flag forms: one row per flag value within a week key.

def potential_low_stock_impact_by_flag(matches: DataFrame) -> DataFrame:
    """One row per week key and low-stock flag value among matched lines.

    For flag 1 the sum of revenue minus on-hand over the group's lines (NULL
    when every term is NULL); for flag 0 it is 0.
    """
    return (matches.groupBy(*K, "low_stock_flg")
            .agg(F.sum("gap_sum").alias("_gap"))
            .select(*K, "low_stock_flg",
                    F.when(F.col("low_stock_flg") == 1, F.col("_gap")).otherwise(F.lit(0))
                    .cast("decimal(29,2)").alias("potential_low_stock_impact")))


def total_low_stock_impact_by_flag(low_flags: DataFrame, snaps: DataFrame) -> DataFrame:
    """Each (week key, low flag) row paired with every snapshot day of its week.

    Summed per (low flag, out flag) pair, the value is (low + out) times the
    number of days with that out flag, NULL for the NULL-flag group. The
    snapshots are first counted per key and flag value, so the pairing joins
    at most two low flags with three out flags per key, never day by day.
    """
    flags = low_flags.select(*K, "low_stock_flg")
    days = snaps.where(F.col("yr_num").isNotNull()).groupBy(*K, "out_of_stock_flg").agg(
        F.count(F.lit(1)).alias("_days"))
    return (flags.join(days, K, "inner")
            .select(*K, "low_stock_flg", "out_of_stock_flg",
                    ((F.col("low_stock_flg") + F.col("out_of_stock_flg")) * F.col("_days"))
                    .cast("bigint").alias("total_low_stock_impact")))


def no_stock_impact_by_flag(matches: DataFrame) -> DataFrame:
    """One row per week key and out-of-stock flag of matched lines.

    For flag 1 the revenue of the group (NULL if every amount is NULL); for
    flag 0 or NULL it is 0.
    """
    return (matches.groupBy(*K, "out_of_stock_flg")
            .agg(F.sum("amt_sum").alias("_amt"))
            .select(*K, "out_of_stock_flg",
                    F.when(F.col("out_of_stock_flg") == 1, F.col("_amt")).otherwise(F.lit(0))
                    .cast("decimal(28,2)").alias("no_stock_impact")))


def low_stock_instances_by_flag(low_flags: DataFrame) -> DataFrame:
    """Per (week key, low flag): the sum of the flag over the group's one row."""
    return (low_flags.groupBy(*K, "low_stock_flg")
            .agg(F.sum("low_stock_flg").cast("bigint").alias("low_stock_instance")))


def no_stock_instances_by_flag(total_by_flag: DataFrame) -> DataFrame:
    """Each total-impact flag row with the sum of out flags over its key's rows."""
    return partition_total(total_by_flag, K, "out_of_stock_flg", "no_stock_instances")


def closing_stock_ties(snapshots_with_week: DataFrame) -> DataFrame:
    """All snapshot rows on the latest recorded day of each week key, ties and repeats kept."""
    return last_in_period(snapshots_with_week, K, "cal_dt")


def weeks_of_supply_as_coded(closing_rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Closing rows paired with the week's sale lines, one row per distinct on-hand.

    Pairing ``c`` closing rows holding the same on-hand with the week's lines
    sums ``c`` times the week's quantity, so the pairs are never built: the
    closing rows are counted per on-hand value and the lines summed per key.
    """
    closing = (closing_rows.where(F.col("yr_num").isNotNull())
               .groupBy(*K, "inventory_on_hand_qty").agg(F.count(F.lit(1)).alias("_rows")))
    qty = (lines.where(F.col("yr_num").isNotNull()).groupBy(*K)
           .agg(F.sum("sales_qty").alias("_qty")))
    return (closing.join(qty, K, "inner")
            .select(*K, "inventory_on_hand_qty",
                    ratio(F.col("inventory_on_hand_qty"), F.col("_qty") * F.col("_rows"))
                    .alias("weeks_on_hand_supply")))
