"""Jobs that keep published tables: releases of the fact with its dimensions, period summaries, and SQL over prepared tables."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import yyyymmdd
from shelfwise.operators.fact import weekly_fact
from shelfwise.operators.prepare import cut_off, distinct_lines, reduce_snapshots, with_week
from shelfwise.plans.common import PREPARED_SQL
from shelfwise.plans.publishing import DIMENSIONS, default_run_dates, facts_as_of
from shelfwise.session import run_folder
from shelfwise.sources import summaries
from shelfwise.sources.releases import Release, current_release, read_release
from shelfwise.sources.tables import read_table, register_views

TABLES = ("fact", *DIMENSIONS)


def release_fact(spark: SparkSession, root: str, run_date: dt.date | str, out: str, only: tuple[str, ...] = TABLES,
                 fact: DataFrame | None = None) -> Release:
    """Writes the tables of a run date's release, which ``commit`` then makes visible together.

    The fact, unless given, is built from lines and snapshots dated on or before ``run_date``; dimensions are released unchanged.
    """
    release = Release(spark, out, run_date, TABLES)
    if "fact" in only:
        if fact is None:
            fact = weekly_fact(cut_off(read_table(spark, root, "txn_lines"), "trans_dt", run_date),
                               cut_off(read_table(spark, root, "stock_snapshots"), "cal_dt", run_date), read_table(spark, root, "fiscal_days"))
        release.write("fact", fact)
    for name, table in DIMENSIONS.items():
        if name in only:
            release.write(name, read_table(spark, root, table))
    return release


def all_or_nothing_publish(spark: SparkSession, root: str, run_dates: list[dt.date] | None = None, out_root: str | None = None) -> DataFrame:
    """Publishes two run dates, the second only after an attempt that breaks off, and reports what readers find each time."""
    sales, snapshots, calendar = (read_table(spark, root, name) for name in ("txn_lines", "stock_snapshots", "fiscal_days"))
    first, second = run_dates or default_run_dates(spark, snapshots, 2)
    out, found = out_root or run_folder(spark, "releases"), []

    def look(attempt: int) -> None:
        run_date = current_release(spark, out)["run_date"]
        found.extend((attempt, name, run_date, df.count()) for name, df in read_release(spark, out).items())

    with facts_as_of(sales, snapshots, calendar, min(first, second, key=yyyymmdd)) as fact:
        release_fact(spark, root, first, out, fact=fact(first)).commit()
        look(1)
        again = fact(second).persist(StorageLevel.MEMORY_AND_DISK)  # both attempts write it
        try:
            release_fact(spark, root, second, out, only=("fact",), fact=again)  # breaks off: no dimensions, no commit
            look(2)
            release_fact(spark, root, second, out, fact=again).commit()
            look(3)
        finally:
            again.unpersist()
    return spark.createDataFrame(found, "attempt int, table_name string, run_date string, row_count long")


def dashboard_any_period(spark: SparkSession, root: str, periods: list[tuple[dt.date, dt.date]] | None = None,
                         out_root: str | None = None) -> DataFrame:
    """Baskets and products sold per region for any period, from stored summaries of each store and day."""
    lines, out = read_table(spark, root, "txn_lines"), out_root or run_folder(spark, "store-days")
    summaries.add_lines(spark, out, lines)
    if periods is None:
        known = read_table(spark, root, "fiscal_days").select(F.col("cal_dt").alias("trans_dt"))
        last = lines.select("trans_dt").distinct().join(known, "trans_dt").agg(F.max("trans_dt")).first()[0]
        periods = [(last - dt.timedelta(days=n - 1), last) for n in (7, 28, 91, 364)] if last else []
    return summaries.any_period(spark, out, read_table(spark, root, "shops"), periods)


CATEGORY_BY_PROMOTION = """
SELECT category, promotion_flg, count(*) AS product_days,
       CAST(coalesce(sum(qty), 0) AS DECIMAL(38,2)) AS sold_qty, CAST(coalesce(sum(amt), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(amt), 0) AS DOUBLE) / count(*) AS revenue_per_day
FROM inventory JOIN product USING (prod_key)
LEFT JOIN (SELECT store_key, prod_key, trans_dt AS cal_dt, sum(sales_qty) AS qty, sum(sales_amt) AS amt
           FROM sales GROUP BY store_key, prod_key, trans_dt) s USING (store_key, prod_key, cal_dt)
GROUP BY category, promotion_flg
"""


def sql_over_tables(spark: SparkSession, root: str, statement: str = CATEGORY_BY_PROMOTION) -> DataFrame:
    """The result of one SQL query over ``sales``, ``inventory``, ``store``, ``product`` and ``calendar``.

    ``sales`` has every line once and ``inventory`` one snapshot per store, product and
    day, both with their fiscal week. The names become views of the session.
    """
    calendar = read_table(spark, root, "fiscal_days")
    register_views(spark, {
        "sales": with_week(distinct_lines(read_table(spark, root, "txn_lines").drop("loaded_at")), calendar, "trans_dt"),
        "inventory": with_week(reduce_snapshots(read_table(spark, root, "stock_snapshots")), calendar, "cal_dt"),
        **{name: read_table(spark, root, table) for name, table in DIMENSIONS.items()}})
    return spark.sql(statement)


SQL_OVER_TABLES_SQL = PREPARED_SQL + """
, s AS (SELECT store_key, prod_key, trans_dt, sum(sales_qty) AS qty, sum(sales_amt) AS amt FROM lines GROUP BY ALL)
SELECT category, promotion_flg, count(*), coalesce(sum(qty), 0), coalesce(sum(amt), 0), coalesce(sum(amt), 0)::DOUBLE / count(*)
FROM snaps i JOIN products p ON p.prod_key = i.prod_key
LEFT JOIN s ON s.store_key = i.store_key AND s.prod_key = i.prod_key AND s.trans_dt = i.cal_dt GROUP BY ALL
"""
