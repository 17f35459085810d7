"""Cleaning and matching steps that every weekly metric starts from.

- ``distinct_lines``: a sale line sent more than once counts once.
- ``reduce_snapshots``: one stock snapshot per store, product and day.
- ``with_week``: the fiscal week of a date, from the calendar only.
- ``cut_off``: rows dated on or before a run date.
- ``stock_matches``: sale lines of a fiscal week paired with the same-day
  snapshot (inner join), for the per-metric jobs.
- ``line_groups`` and ``with_same_day_stock``: all lines summed per day key
  and quantity, left-joined to the day's snapshot, for the weekly fact.

All of them aggregate with map-side partial aggregation, so repeated rows
collapse before they are shuffled and a hot key never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.schemas import DAY_KEY, SNAPSHOT_PRIORITY, WEEK


def distinct_lines(sales: DataFrame) -> DataFrame:
    """Sale lines with re-sent copies folded together.

    Rows equal in every column but ``loaded_at`` are one line; it keeps the
    earliest ``loaded_at``. NULLs compare equal, as in DISTINCT.
    """
    if "loaded_at" not in sales.columns:
        return sales.distinct()
    keys = [c for c in sales.columns if c != "loaded_at"]
    return (sales.groupBy(*keys).agg(F.min("loaded_at").alias("loaded_at"))
            .select(*sales.columns))


def snapshot_order(columns: list[str]) -> list[str]:
    """Snapshot columns in the order that decides which version is kept."""
    values = [c for c in columns if c not in DAY_KEY]
    return [c for c in SNAPSHOT_PRIORITY if c in values] + [
        c for c in values if c not in SNAPSHOT_PRIORITY]


def reduce_snapshots(snapshots: DataFrame, with_versions: bool = False) -> DataFrame:
    """One snapshot per day key: latest ``snapshot_ts``, then greatest values.

    ``max`` over a struct compares field by field and ranks NULL lowest, which
    is "latest, then greatest on-hand, on-order and flag, NULLs last". The
    remaining columns break any further tie, so the pick is deterministic.
    With ``with_versions`` the result also counts the distinct rows per key.
    A snapshot without a full day key cannot be placed and is left out; the
    filter is stated here so that every consumer of the reduction plans the
    same scan and Spark shares one shuffle between them.
    """
    order = snapshot_order(snapshots.columns)
    keyed = snapshots.where(F.col("cal_dt").isNotNull() & F.col("store_key").isNotNull()
                            & F.col("prod_key").isNotNull())
    source = keyed.distinct() if with_versions else keyed
    aggs = [F.max(F.struct(*order)).alias("_kept")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    kept = source.groupBy(*DAY_KEY).agg(*aggs)
    values = [F.col("_kept").getField(c).alias(c)
              for c in snapshots.columns if c not in DAY_KEY]
    extra = ["versions"] if with_versions else []
    return kept.select(*DAY_KEY, *values, *extra).select(*snapshots.columns, *extra)


def with_week(df: DataFrame, calendar: DataFrame, date_col: str) -> DataFrame:
    """Adds ``yr_num`` and ``wk_num`` of the calendar row whose ``cal_dt`` equals ``date_col``.

    A left join: unknown and NULL dates keep a NULL week, and no row is lost
    or repeated because the calendar holds each date once. The calendar is a
    few hundred rows a year, so the planner broadcasts it by its size.
    """
    cal = calendar.select(F.col("cal_dt").alias("_week_dt"), *WEEK)
    return df.join(cal, df[date_col] == cal["_week_dt"], "left").drop("_week_dt")


def cut_off(df: DataFrame, date_col: str, as_of: dt.date | str) -> DataFrame:
    """Rows dated on or before ``as_of``; NULL dates drop. Pushed into the scan."""
    return df.where(F.col(date_col) <= F.lit(as_of).cast("date"))


def low_stock(on_hand: Column | str, qty: Column | str) -> Column:
    """1 when stock on hand is below the quantity sold, else 0 (NULL on-hand is 0)."""
    oh = F.col(on_hand) if isinstance(on_hand, str) else on_hand
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.coalesce(oh < q, F.lit(False)).cast("int")


MATCH_KEY = ["trans_dt", "store_key", "prod_key"]


def stock_matches(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Sale lines of a fiscal week joined to their same-day reduced snapshot.

    ``lines`` are distinct lines with their week, ``snapshots`` reduced
    snapshots. Lines are first summed per day key and quantity (``amt_sum``,
    ``amt_n`` non-NULL amounts, ``n_lines``): every line of such a group
    compares the same quantity with the same on-hand, so the group is low
    or not as a whole. This pre-aggregation shrinks the join's shuffle and
    turns a hot store-product-day into a few rows. The snapshot side keeps its
    day-key partitioning, so only the line side is shuffled for the join.
    Output: one row per day key, week and quantity with ``low_stock_flg``,
    ``inventory_on_hand_qty``, ``out_of_stock_flg`` and ``gap_sum``, the sum of
    ``sales_amt - inventory_on_hand_qty`` over the group's lines, NULL terms
    skipped.
    """
    groups = (lines.where(F.col("yr_num").isNotNull())
              .groupBy(*MATCH_KEY, *WEEK, "sales_qty")
              .agg(F.sum("sales_amt").alias("amt_sum"),
                   F.count("sales_amt").alias("amt_n"),
                   F.count(F.lit(1)).alias("n_lines")))
    stock = snapshots.select(F.col("cal_dt").alias("trans_dt"), "store_key", "prod_key",
                             "inventory_on_hand_qty", "out_of_stock_flg")
    matched = groups.join(stock, MATCH_KEY, "inner")
    gap = F.when(F.col("amt_n") > 0,
                 F.col("amt_sum") - F.col("inventory_on_hand_qty") * F.col("amt_n"))
    return (matched
            .withColumn("low_stock_flg", low_stock("inventory_on_hand_qty", "sales_qty"))
            .withColumn("gap_sum", gap))


def line_groups(lines: DataFrame) -> DataFrame:
    """Distinct lines (with their week) summed per day key, week and quantity.

    Every line of a group compares the same quantity with the same day's
    stock, so the group is low or not as a whole, and its sums give both the
    week's sales totals and its stock-match metrics. Map-side partial
    aggregation turns a hot store-product-day into a few rows before any
    shuffle.
    """
    return (lines.groupBy(*MATCH_KEY, *WEEK, "sales_qty")
            .agg(F.sum("sales_amt").alias("amt_sum"),
                 F.count("sales_amt").alias("amt_n"),
                 F.sum("sales_cost").alias("cost_sum"),
                 F.sum("ship_cost").alias("ship_sum"),
                 F.count(F.lit(1)).alias("n_lines")))


def with_same_day_stock(groups: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Line groups left-joined to the reduced snapshot of their day.

    Only groups in a fiscal week match; the others keep NULL stock columns
    and ``matched`` false. The join keeps the groups' day-key partitioning,
    so per-day sums after it need no shuffle.
    """
    stock = snapshots.select(F.col("cal_dt").alias("_dt"), F.col("store_key").alias("_sk"),
                             F.col("prod_key").alias("_pk"), "inventory_on_hand_qty",
                             "out_of_stock_flg")
    cond = [groups["trans_dt"] == stock["_dt"], groups["store_key"] == stock["_sk"],
            groups["prod_key"] == stock["_pk"], groups["yr_num"].isNotNull()]
    joined = groups.join(stock, cond, "left")
    matched = F.col("_dt").isNotNull()
    gap = F.when(F.col("amt_n") > 0,
                 F.col("amt_sum") - F.col("inventory_on_hand_qty") * F.col("amt_n"))
    return (joined.withColumn("matched", matched)
            .withColumn("low_stock_flg", F.when(matched, low_stock("inventory_on_hand_qty", "sales_qty")))
            .withColumn("gap_sum", gap)
            .drop("_dt", "_sk", "_pk"))
