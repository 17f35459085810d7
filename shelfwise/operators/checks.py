"""Feed quality checks over sale lines and stock snapshots.

Each check returns the offending rows or groups, so an empty result means a
clean feed. They share the preparation steps of the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.prepare import DAY_KEY, distinct_lines, snapshot_order


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Lines that arrived more than once, with copy count and load times."""
    keys = [c for c in sales.columns if c != "loaded_at"]
    return (sales.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("loaded_at").alias("distinct_loads"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(F.col("copies") > 1)
            .select("trans_id", "line_no", "store_key", "trans_dt", "copies", "distinct_loads",
                    "first_loaded_at", "last_loaded_at"))


def conflicting_sale_lines(sales: DataFrame) -> DataFrame:
    """Line identifiers (basket, line number) that arrived with differing contents."""
    return (distinct_lines(sales).groupBy("trans_id", "line_no")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("sales_amt").alias("min_amt"), F.max("sales_amt").alias("max_amt"))
            .where(F.col("versions") > 1))


def conflicting_snapshots(snapshots: DataFrame) -> DataFrame:
    """Store-product days with several differing snapshots, their spread and the kept on-hand."""
    order = snapshot_order(snapshots.columns)
    return (snapshots.distinct().groupBy(*DAY_KEY)
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.min("inventory_on_hand_qty").alias("min_on_hand"),
                 F.max("inventory_on_hand_qty").alias("max_on_hand"),
                 F.min("snapshot_ts").alias("first_ts"),
                 F.max("snapshot_ts").alias("last_ts"),
                 F.max(F.struct(*order)).getField("inventory_on_hand_qty").alias("winning_on_hand"))
            .where(F.col("versions") > 1))


def sales_outside_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct lines whose date is NULL or missing from the fiscal calendar."""
    lines = distinct_lines(sales)
    days = calendar.select(F.col("cal_dt").alias("_dt"))
    out = lines.join(days, lines["trans_dt"] == days["_dt"], "left_anti")
    return out.select("trans_id", "line_no", "store_key", "prod_key", "trans_dt", "sales_amt",
                      "loaded_at",
                      F.when(F.col("trans_dt").isNull(), F.lit("null_date"))
                      .otherwise(F.lit("not_in_calendar")).alias("reason"))


def sales_without_snapshot(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Lines of known weeks with no same-day snapshot, by store, product and reason.

    ``lines`` are distinct lines with their week. The reason is
    ``not_stocked`` when the store never reported the product, else
    ``missing_day``.
    """
    known = lines.where(F.col("yr_num").isNotNull() & F.col("store_key").isNotNull()
                        & F.col("prod_key").isNotNull())
    days = snapshots.select(F.col("cal_dt").alias("trans_dt"), "store_key", "prod_key").distinct()
    unmatched = known.join(days, ["trans_dt", "store_key", "prod_key"], "left_anti")
    pairs = snapshots.select("store_key", "prod_key").distinct().withColumn("_stocked", F.lit(True))
    return (unmatched.join(pairs, ["store_key", "prod_key"], "left")
            .withColumn("reason", F.when(F.col("_stocked"), F.lit("missing_day"))
                        .otherwise(F.lit("not_stocked")))
            .groupBy("store_key", "prod_key", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("sales_amt").alias("amount"),
                 F.min("trans_dt").alias("first_dt"), F.max("trans_dt").alias("last_dt")))


def unknown_product_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct lines with no product key or a key missing from the product master."""
    lines = distinct_lines(sales)
    known = products.select(F.col("prod_key").alias("_pk"))
    unknown = lines.join(known, lines["prod_key"] == known["_pk"], "left_anti")
    return (unknown.groupBy("prod_key")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("store_key").alias("n_stores"),
                 F.sum("sales_amt").alias("amount"), F.min("trans_dt").alias("first_dt"),
                 F.max("trans_dt").alias("last_dt")))


def stock_flag_mismatch(snaps: DataFrame) -> DataFrame:
    """Reduced snapshots whose flag contradicts on-hand, or whose on-hand is negative."""
    oh, flag = F.col("inventory_on_hand_qty"), F.col("out_of_stock_flg")
    reason = (F.when(oh < 0, F.lit("negative_on_hand"))
              .when((flag == 1) & (oh > 0), F.lit("flag_but_stock"))
              .when((flag == 0) & (oh == 0), F.lit("stock_out_unflagged")))
    return (snaps.select(*DAY_KEY, "inventory_on_hand_qty", "out_of_stock_flg", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def snapshot_coverage(snapshots: DataFrame) -> DataFrame:
    """Per store and every day of its reporting span, how many of its products reported.

    A store's span runs from its first to its last snapshot day; its carried
    products are all it ever reported. Days inside the span without any
    snapshot appear with ``n_reported`` 0 and ``outage`` true.
    """
    reported = snapshots.select("store_key", "cal_dt", "prod_key").distinct()
    daily = reported.groupBy("store_key", "cal_dt").agg(F.count(F.lit(1)).alias("n_reported"))
    span = (snapshots.groupBy("store_key")
            .agg(F.min("cal_dt").alias("_from"), F.max("cal_dt").alias("_to"),
                 F.count_distinct("prod_key").alias("n_carried")))
    days = span.select("store_key", "n_carried",
                       F.explode(F.sequence("_from", "_to")).alias("cal_dt"))
    return (days.join(daily, ["store_key", "cal_dt"], "left")
            .select("store_key", "cal_dt",
                    F.coalesce("n_reported", F.lit(0)).cast("bigint").alias("n_reported"),
                    "n_carried",
                    (F.coalesce("n_reported", F.lit(0)) / F.col("n_carried")).cast("double")
                    .alias("coverage"),
                    (F.coalesce("n_reported", F.lit(0)) == 0).alias("outage")))


def out_of_stock_streaks(snaps: DataFrame) -> DataFrame:
    """Runs of consecutive out-of-stock days per store and product.

    Gaps and islands: among a pair's out days in date order, the date minus
    its row number is constant along a run of consecutive days. A pair holds
    at most one reduced snapshot per day, so its window is bounded by the
    calendar span.
    """
    out = snaps.where(F.col("out_of_stock_flg") == 1).select("store_key", "prod_key", "cal_dt")
    w = Window.partitionBy("store_key", "prod_key").orderBy("cal_dt")
    runs = out.withColumn("_run", F.date_sub("cal_dt", F.row_number().over(w)))
    return (runs.groupBy("store_key", "prod_key", "_run")
            .agg(F.min("cal_dt").alias("start_dt"), F.max("cal_dt").alias("end_dt"))
            .select("store_key", "prod_key", "start_dt", "end_dt",
                    (F.datediff("end_dt", "start_dt") + 1).cast("int").alias("days")))
