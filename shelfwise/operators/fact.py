"""The weekly sales and stock fact: one row per fiscal week, store and product.

Two pipelines and one join replace a chain of per-metric branches:

1. Sales side: distinct lines summed per day key and quantity, left-joined
   to that day's reduced snapshot, summed per day (no shuffle) and then per
   week key. This gives metrics 1-3 and 6 over all lines and 8, 10 and 11 over
   lines with a same-day snapshot.
2. Stock side: reduced snapshots summed per week key (4, 5, 7, 12).
3. The two are joined on the week key; 9 and 13 are derived from them.

Both sides are hash-partitioned on the week key by their own aggregation,
so the final join needs no further shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import metrics as M
from shelfwise.operators.metrics import stock_by_week, total_low_stock_impact, weeks_of_supply
from shelfwise.operators.prepare import (
    distinct_lines,
    line_groups,
    reduce_snapshots,
    with_same_day_stock,
    with_week,
)
from shelfwise.schemas import DAY_KEY, FACT_COLUMNS, WEEK, WEEK_KEY

K = WEEK_KEY
STOCK_COLUMNS = ["inventory_on_hand_qty", "inventory_on_order_qty",
                 "store_in_stock_percent", "no_stock_instances"]


def prepared_inputs(sales: DataFrame, snapshots: DataFrame,
                    calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct sale lines and reduced snapshots, each with its fiscal week."""
    lines = with_week(distinct_lines(sales), calendar, "trans_dt")
    snaps = with_week(reduce_snapshots(snapshots), calendar, "cal_dt")
    return lines, snaps


def assemble_fact(sold_k: DataFrame, stock_k: DataFrame, all_weeks: bool = False) -> DataFrame:
    """Joins the per-week sales side and stock side and derives the combined metrics.

    By default the fact is driven by sales: a week key without sale lines has
    no row, and weeks unknown to the calendar keep their sales totals with
    NULL stock columns. With ``all_weeks`` every key with a snapshot is added
    too, with NULL sales columns; keys compare NULL-safely, so a NULL-week key
    is still one row.
    """
    sold = sold_k.withColumn("_sold", F.lit(True))
    if not all_weeks:
        fact = sold.join(stock_k.where(F.col("yr_num").isNotNull()), K, "left")
        stock = {c: F.col(c) for c in STOCK_COLUMNS}
    else:
        s, st = sold.alias("s"), stock_k.alias("st")
        cond = [F.col(f"s.{c}").eqNullSafe(F.col(f"st.{c}")) for c in K]
        fact = s.join(st, cond, "full").select(
            *[F.coalesce(F.col(f"s.{c}"), F.col(f"st.{c}")).alias(c) for c in K],
            *[F.col(f"s.{c}") for c in sold.columns if c not in K],
            *[F.col(f"st.{c}") for c in STOCK_COLUMNS])
        hidden = F.col("_sold") & F.col("yr_num").isNull()
        stock = {c: F.when(~F.coalesce(hidden, F.lit(False)), F.col(c)) for c in STOCK_COLUMNS}
    on_hand, out_days = stock["inventory_on_hand_qty"], stock["no_stock_instances"]
    return fact.select(
        *K,
        "total_sales_qty",
        "total_sales_amt",
        "avg_sales_price",
        on_hand.alias("inventory_on_hand_qty"),
        stock["inventory_on_order_qty"].alias("inventory_on_order_qty"),
        "total_weekly_cost",
        stock["store_in_stock_percent"].alias("store_in_stock_percent"),
        "low_stock_flg",
        "potential_low_stock_impact",
        total_low_stock_impact(F.col("low_stock_instance"), out_days).alias("total_low_stock_impact"),
        "no_stock_impact",
        "low_stock_instance",
        out_days.alias("no_stock_instances"),
        weeks_of_supply(on_hand, F.col("total_sales_qty")).alias("weeks_on_hand_supply"),
    ).select(*FACT_COLUMNS)


def weekly_fact(sales: DataFrame, snapshots: DataFrame, calendar: DataFrame,
                all_weeks: bool = False) -> DataFrame:
    """The weekly fact from raw sale lines, raw snapshots and the fiscal calendar.

    One pipeline per input: lines are deduplicated, summed per day key and
    quantity, matched to the day's snapshot and summed per day and week;
    snapshots are reduced once and summed per week. The reduction's shuffle
    is shared by the match and the weekly stock sums.
    """
    lines, snaps = prepared_inputs(sales, snapshots, calendar)
    sold = M.sold_by_week(M.sold_by_day(with_same_day_stock(line_groups(lines), snaps)))
    return assemble_fact(sold, stock_by_week(snaps), all_weeks)


def fact_as_coded(sales: DataFrame, snapshots: DataFrame, calendar: DataFrame,
                  store: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The fact as first built: per-flag branches joined on the week key alone.

    Each week key fans out to one row per combination of its branches' flag
    rows (low flag; low and out flags; out flag of sale days), so its
    columns must not be summed. The closing-stock branches use one snapshot
    per day, which bounds the fan-out by the flag values alone.

    All branches start from the same snapshots and sums of lines. ``store`` writes these and
    reads them back, so that they are computed once, not for each branch.
    """
    lines, snaps = prepared_inputs(sales, snapshots, calendar)
    snaps = store(snaps.select(*DAY_KEY, *WEEK, "inventory_on_hand_qty", "inventory_on_order_qty", "out_of_stock_flg"))
    lines = store(M.sold_by_flags(with_same_day_stock(line_groups(lines), snaps)))
    matches = lines.where("matched")
    sales_k = M.sales_totals(lines).withColumns({
        c: F.col(c).cast(kind) for c, kind in (("total_sales_qty", "decimal(28,2)"), ("total_sales_amt", "decimal(28,2)"),
                                               ("total_weekly_cost", "decimal(29,2)"))})
    stock = M.stock_by_week(snaps).where(F.col("yr_num").isNotNull())
    low = M.potential_low_stock_impact_by_flag(matches)
    total = M.total_low_stock_impact_by_flag(low, snaps)
    no_stock = M.no_stock_impact_by_flag(matches)
    instances = M.low_stock_instances_by_flag(low)
    no_stock_inst = M.no_stock_instances_by_flag(total)
    supply = M.weeks_of_supply_as_coded(
        snaps.select(*K, "inventory_on_hand_qty", "cal_dt").join(
            stock.select(*K, F.col("closing_dt").alias("cal_dt")), [*K, "cal_dt"]),
        lines)
    fact = (sales_k.select(*K, "total_sales_qty", "total_sales_amt", "avg_sales_price",
                         "total_weekly_cost")
            .join(stock.select(*K, "inventory_on_hand_qty", "inventory_on_order_qty",
                               "store_in_stock_percent"), K, "left")
            .join(low, K, "left")
            .join(total.select(*K, "total_low_stock_impact"), K, "left")
            .join(no_stock.select(*K, "no_stock_impact"), K, "left")
            .join(instances.select(*K, "low_stock_instance"), K, "left")
            .join(no_stock_inst.select(*K, "no_stock_instances"), K, "left")
            .join(supply.select(*K, "weeks_on_hand_supply"), K, "left"))
    return fact.select(*FACT_COLUMNS)
