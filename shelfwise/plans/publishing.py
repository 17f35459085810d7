"""Daily publishing jobs: the weekly fact, dimensions, exports, history and refreshes.

Output folders are arguments; when omitted, a new folder for the run is
taken under the cluster's shared root (``spark.checkpoint.dir``, else the
warehouse folder), never a machine-local one.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import metrics as M
from shelfwise.operators.fact import assemble_fact, prepared_inputs, weekly_fact
from shelfwise.operators.prepare import (
    cut_off,
    line_groups,
    reduce_snapshots,
    with_same_day_stock,
    with_week,
)
from shelfwise.functions.columns import yyyymmdd
from shelfwise.plans.common import PREPARED_SQL
from shelfwise.schemas import DAY_KEY, EXTRACT_TABLES, FACT_COLUMNS, TABLE_SCHEMAS, WEEK, WEEK_KEY
from shelfwise.session import run_folder
from shelfwise.sources import publish as P
from shelfwise.sources.tables import read_csv_table, read_table

K = WEEK_KEY
FACT_TABLE = "weekly_fact"
DIMENSIONS = {"store": "shops", "product": "products", "calendar": "fiscal_days"}

FACT_SCHEMA = T.StructType([
    T.StructField("yr_num", T.IntegerType()),
    T.StructField("wk_num", T.IntegerType()),
    T.StructField("store_key", T.LongType()),
    T.StructField("prod_key", T.LongType()),
    T.StructField("total_sales_qty", T.DecimalType(28, 2)),
    T.StructField("total_sales_amt", T.DecimalType(28, 2)),
    T.StructField("avg_sales_price", T.DoubleType()),
    T.StructField("inventory_on_hand_qty", T.DecimalType(18, 2)),
    T.StructField("inventory_on_order_qty", T.DecimalType(18, 2)),
    T.StructField("total_weekly_cost", T.DecimalType(29, 2)),
    T.StructField("store_in_stock_percent", T.DoubleType()),
    T.StructField("low_stock_flg", T.IntegerType()),
    T.StructField("potential_low_stock_impact", T.DecimalType(29, 2)),
    T.StructField("total_low_stock_impact", T.LongType()),
    T.StructField("no_stock_impact", T.DecimalType(28, 2)),
    T.StructField("low_stock_instance", T.LongType()),
    T.StructField("no_stock_instances", T.LongType()),
    T.StructField("weeks_on_hand_supply", T.DoubleType()),
])
PUBLISHED_SCHEMA = T.StructType(FACT_SCHEMA.fields + [T.StructField("date", T.StringType())])


def fact_table(fact_root: str) -> str:
    """The table name for a folder that isn't given one: its own, so trial runs leave other tables alone."""
    return f"{FACT_TABLE}_{hashlib.md5(fact_root.encode()).hexdigest()[:12]}"


def _today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _fact_inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "txn_lines"), read_table(spark, root, "stock_snapshots"),
            read_table(spark, root, "fiscal_days"))


def run_daily(spark: SparkSession, sales: DataFrame, snapshots: DataFrame, calendar: DataFrame,
              shops: DataFrame, products: DataFrame, fact_root: str, dim_root: str,
              run_date: dt.date | str, table: str | None = None) -> DataFrame:
    """The daily job: build the fact, publish it and the three dimensions for ``run_date``.

    Returns the published partition, read back through the registered table.
    """
    fact = weekly_fact(sales, snapshots, calendar)
    P.write_fact(fact, fact_root, run_date)
    for name, df in (("store", shops), ("product", products), ("calendar", calendar)):
        P.write_dimension(df, dim_root, name, run_date)
    table = table or fact_table(fact_root)
    P.register_table(spark, table, fact_root, PUBLISHED_SCHEMA)
    return P.read_published(spark, table, run_date).select(*FACT_COLUMNS, "date")


def run_from_extracts(spark: SparkSession, table_paths: dict[str, str], fact_root: str,
                      dim_root: str, run_date: dt.date | str, base: str = "",
                      table: str | None = None) -> DataFrame:
    """The daily job over the five CSV extracts the gate handed over.

    ``table_paths`` maps extract names (calendar, inventory, product, sales,
    store) to a file or a folder of pieces, relative to ``base``. Each is
    read as text and typed by column name, then built and published as in
    ``run_daily``.
    """
    prefix = base.rstrip("/") + "/" if base else ""
    tables = {table: read_csv_table(spark, prefix + table_paths[name], TABLE_SCHEMAS[table])
              for name, table in EXTRACT_TABLES.items()}
    return run_daily(spark, tables["txn_lines"], tables["stock_snapshots"], tables["fiscal_days"],
                     tables["shops"], tables["products"], fact_root, dim_root, run_date, table)


def daily_run_from_extracts(spark: SparkSession, root: str, run_date: dt.date | str | None = None,
                            out_root: str | None = None) -> DataFrame:
    """The whole daily cycle through files: export five CSV extracts, check them, build and publish from them.

    The extracts are compressed. Rows dated after ``run_date`` (by default today,
    UTC) or not at all stay out. If an extract is missing, or lacks a column, nothing is published.
    """
    out, day = out_root or run_folder(spark, "daily"), run_date or _today()
    snapshot_export(spark, root, day, f"{out}/extracts", single_file=False, compression="gzip")
    paths = {name: f"{name}_{yyyymmdd(day)}.csv" for name in EXTRACT_TABLES}
    missing = [p for p in paths.values() if not P.path_exists(spark, f"{out}/extracts/{p}")]
    if missing:
        raise FileNotFoundError(f"extracts have not landed: {', '.join(missing)}")
    return run_from_extracts(spark, paths, f"{out}/fact", f"{out}/dim", day, f"{out}/extracts")


def daily_weekly_fact(spark: SparkSession, root: str, run_date: dt.date | str | None = None,
                      out_root: str | None = None) -> DataFrame:
    """Builds and publishes the weekly fact with its dimensions for one run date.

    One row per fiscal week, store and product with sale lines; the
    ``date`` column is the run date as ``yyyyMMdd``.
    """
    out = out_root or run_folder(spark, "daily")
    sales, snaps, cal = _fact_inputs(spark, root)
    return run_daily(spark, sales, snaps, cal, read_table(spark, root, "shops"),
                     read_table(spark, root, "products"), f"{out}/fact", f"{out}/dim",
                     run_date or _today())


# The weekly fact over the prepared views; ``FULL`` joins in snapshot-only weeks.
WEEKLY_FACT_SQL = PREPARED_SQL + """
, sales AS (
  SELECT yr_num, wk_num, store_key, prod_key, sum(sales_qty) AS q, sum(sales_amt) AS a,
         sum(sales_cost) + sum(ship_cost) AS cost
  FROM wlines GROUP BY ALL
), stock AS (
  SELECT yr_num, wk_num, store_key, prod_key,
         arg_max_null(inventory_on_hand_qty, cal_dt) AS oh,
         arg_max_null(inventory_on_order_qty, cal_dt) AS oo, sum(out_of_stock_flg) AS outd
  FROM wsnaps WHERE yr_num IS NOT NULL GROUP BY ALL
), low AS (
  SELECT yr_num, wk_num, store_key, prod_key, max(low) AS lf,
         CASE WHEN max(low) = 1
              THEN sum(CASE WHEN low = 1 THEN sales_amt - inventory_on_hand_qty END)
              ELSE 0 END AS pot,
         coalesce(sum(CASE WHEN out_of_stock_flg = 1 THEN sales_amt END), 0) AS nsi,
         count(DISTINCT CASE WHEN low = 1 THEN trans_dt END) AS ldays
  FROM matched GROUP BY ALL
), keyed AS (
  SELECT coalesce(s.yr_num, st.yr_num) AS yr_num, coalesce(s.wk_num, st.wk_num) AS wk_num,
         coalesce(s.store_key, st.store_key) AS store_key,
         coalesce(s.prod_key, st.prod_key) AS prod_key,
         s.q, s.a, s.cost, st.oh, st.oo, st.outd
  FROM sales s {join} stock st
    ON st.yr_num = s.yr_num AND st.wk_num = s.wk_num AND st.store_key = s.store_key
   AND st.prod_key = s.prod_key
)
SELECT k.yr_num, k.wk_num, k.store_key, k.prod_key, q AS total_sales_qty, a AS total_sales_amt,
       CAST(a AS DOUBLE) / nullif(CAST(q AS DOUBLE), 0) AS avg_sales_price,
       oh AS inventory_on_hand_qty, oo AS inventory_on_order_qty, cost AS total_weekly_cost,
       100.0 * CAST(outd AS DOUBLE) / 7.0 AS store_in_stock_percent,
       lf AS low_stock_flg, pot AS potential_low_stock_impact,
       CAST(coalesce(ldays, 0) + outd AS BIGINT) AS total_low_stock_impact,
       nsi AS no_stock_impact, ldays AS low_stock_instance,
       CAST(outd AS BIGINT) AS no_stock_instances,
       CAST(oh AS DOUBLE) / nullif(CAST(q AS DOUBLE), 0) AS weeks_on_hand_supply
FROM keyed k LEFT JOIN low l
  ON l.yr_num = k.yr_num AND l.wk_num = k.wk_num AND l.store_key = k.store_key
 AND l.prod_key = k.prod_key
"""
SALES_DRIVEN_FACT_SQL = WEEKLY_FACT_SQL.replace("{join}", "LEFT JOIN")
# The published fact of today's run: the run date as yyyyMMdd text.
DAILY_WEEKLY_FACT_SQL = (f"SELECT *, strftime(current_date, '%Y%m%d') AS date "
                         f"FROM ({SALES_DRIVEN_FACT_SQL}) f")
WEEKLY_FACT_ALL_WEEKS_SQL = WEEKLY_FACT_SQL.replace("{join}", "FULL JOIN")


def dimension_publish(spark: SparkSession, root: str, run_date: dt.date | str | None = None,
                      out_root: str | None = None) -> DataFrame:
    """Writes store, product and calendar unchanged as dated CSV; reports rows written.

    The counts are observed while the files are written, so the report
    costs no second pass over the data.
    """
    out = out_root or run_folder(spark, "dimensions")
    day = run_date or _today()
    counts = [(name, P.write_dimension(read_table(spark, root, table), out, name, day))
              for name, table in DIMENSIONS.items()]
    return spark.createDataFrame(counts, "dimension string, row_count bigint")


def snapshot_export(spark: SparkSession, root: str, as_of: dt.date | str | None = None,
                    out_root: str | None = None, single_file: bool = True, compression: str = "none") -> DataFrame:
    """Exports the five source tables as of a cut-off into dated CSV files; reports rows written.

    Each table is one file, as its receivers expect, so one task writes it.
    ``single_file=False`` writes sales and inventory in pieces by all tasks, for receivers that accept folders.

    Sale lines and snapshots dated after ``as_of`` (or undated) are left
    out; the three dimensions go whole. Rows are copied as they are.
    """
    out = out_root or run_folder(spark, "export")
    tables = {name: read_table(spark, root, table) for name, table in EXTRACT_TABLES.items()}
    return P.export_snapshot(spark, tables, out, as_of or _today(),
                             {"sales": "trans_dt", "inventory": "cal_dt"}, single_file, compression)


def default_run_dates(spark: SparkSession, snapshots: DataFrame, count: int = 3,
                      step_days: int = 7) -> list[dt.date]:
    """``count`` run dates a week apart, ending on the latest snapshot day."""
    latest = snapshots.agg(F.max("cal_dt")).first()[0]
    return [latest - dt.timedelta(days=step_days * i) for i in reversed(range(count))]


def _days_of_past_weeks(calendar: DataFrame, day: dt.date | str) -> list[dt.date]:
    """Calendar days of the weeks that were over by ``day``; the calendar's few days come to the driver."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    rows = calendar.select("cal_dt", *WEEK).dropna().collect()
    going_on = {(r.yr_num, r.wk_num) for r in rows if r.cal_dt > day}
    return [r.cal_dt for r in rows if (r.yr_num, r.wk_num) not in going_on]


@contextmanager
def facts_as_of(sales: DataFrame, snapshots: DataFrame, calendar: DataFrame,
                first: dt.date | str) -> Iterator[Callable[[dt.date | str], DataFrame]]:
    """Gives a function that builds the fact as of a run date, ``first`` or later, from the rows dated on or before it.

    Lines meet the stock of their day once for all run dates, and the sums per store,
    product and day are kept in executor storage (memory, then disk) until the block
    ends. Weeks that were over by ``first`` are the same for all run dates, so their
    part of the fact is built once and kept in files. Each run date sums the other
    days, among them those that the calendar lacks.
    """
    spark, folder = sales.sparkSession, run_folder(sales.sparkSession, "past-weeks")
    past = _days_of_past_weeks(calendar, first)
    lines, snaps = prepared_inputs(sales, snapshots, calendar)
    stock = snaps.select(*DAY_KEY, *WEEK, "inventory_on_hand_qty", "inventory_on_order_qty", "out_of_stock_flg").persist(StorageLevel.MEMORY_AND_DISK)
    sold = M.sold_by_day(with_same_day_stock(line_groups(lines), stock)).persist(StorageLevel.MEMORY_AND_DISK)
    sold_past, stock_past = F.col("trans_dt").isin(past), F.col("cal_dt").isin(past)
    try:
        old = P.stored(assemble_fact(M.sold_by_week(sold.where(sold_past)), M.stock_by_week(stock.where(stock_past))), folder)
        yield lambda day: old.unionByName(assemble_fact(M.sold_by_week(cut_off(sold.where(~sold_past), "trans_dt", day)),
                                                        M.stock_by_week(cut_off(stock.where(~stock_past), "cal_dt", day))))
    finally:
        sold.unpersist()
        stock.unpersist()
        P.delete_path(spark, folder)


def publish_history(spark: SparkSession, sales: DataFrame, snapshots: DataFrame,
                    calendar: DataFrame, fact_root: str, run_dates: list,
                    table: str | None = None) -> DataFrame:
    """Publishes the fact as of each run date (rows dated on or before it) as its partition."""
    days = sorted(run_dates, key=yyyymmdd)
    with facts_as_of(sales, snapshots, calendar, days[0]) as fact:
        for day in days:
            P.write_fact(fact(day), fact_root, day)
    return P.register_table(spark, table or fact_table(fact_root), fact_root, PUBLISHED_SCHEMA)


HISTORY_COLUMNS = ["date", "yr_num", "wk_num", "store_key", "prod_key", "total_sales_qty",
                   "total_sales_amt", "inventory_on_hand_qty", "no_stock_instances"]


def published_fact_history(spark: SparkSession, root: str, run_dates: list | None = None,
                           out_root: str | None = None) -> DataFrame:
    """The fact published for several run dates, read back across all partitions."""
    out = out_root or run_folder(spark, "history")
    sales, snaps, cal = _fact_inputs(spark, root)
    dates = run_dates or default_run_dates(spark, snaps)
    return publish_history(spark, sales, snaps, cal, f"{out}/fact", dates).select(*HISTORY_COLUMNS)


def published_fact_latest(spark: SparkSession, root: str, requested: dt.date | str | None = None,
                          run_dates: list | None = None, out_root: str | None = None) -> DataFrame:
    """The published fact of the requested run date, or of the latest one; no double counting."""
    out = out_root or run_folder(spark, "latest")
    sales, snaps, cal = _fact_inputs(spark, root)
    dates = run_dates or default_run_dates(spark, snaps)
    publish_history(spark, sales, snaps, cal, f"{out}/fact", dates)
    return P.read_published(spark, fact_table(f"{out}/fact"), requested).select(*HISTORY_COLUMNS)


# Fact as of a cut-off date: the fact SQL over rows dated on or before it.
def fact_as_of_sql(day: str) -> str:
    """The daily fact SQL restricted to rows dated on or before ``day`` (ISO text)."""
    sql = SALES_DRIVEN_FACT_SQL.replace(
        "FROM txn_lines GROUP BY ALL", f"FROM txn_lines WHERE trans_dt <= DATE '{day}' GROUP BY ALL")
    return sql.replace("FROM stock_snapshots) t",
                       f"FROM stock_snapshots WHERE cal_dt <= DATE '{day}') t")


# Incremental refresh of a stored fact keyed by week, store and product.

def _same_key(a: DataFrame, b: DataFrame) -> list:
    """NULL-safe equality on the week key, so NULL-week keys match themselves."""
    return [a[c].eqNullSafe(b[c]) for c in K]


def build_fact_table(spark: SparkSession, sales: DataFrame, snapshots: DataFrame,
                     calendar: DataFrame, table_path: str, high_water: dt.datetime) -> None:
    """Stores the fact of rows loaded by ``high_water``, partitioned by week, and records the mark."""
    fact = weekly_fact(sales.where(F.col("loaded_at") <= F.lit(high_water)),
                       snapshots.where(F.col("snapshot_ts") <= F.lit(high_water)), calendar)
    P.write_partitions(fact, table_path, ["yr_num", "wk_num"])
    P.write_marker(spark, f"{table_path}/_high_water_mark", high_water.isoformat())


def _days_of_touched_weeks(df: DataFrame, day: str, touched: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows dated in a touched week, by a literal date filter that reaches the scan.

    The weeks, a short list, and their calendar days come to the driver. Rows without a
    week stay when the touched keys include such ones.
    """
    weeks = touched.select("yr_num", "wk_num").distinct().withColumn("hit", F.lit(True))
    marked = calendar.select("cal_dt", "yr_num", "wk_num").join(weeks, ["yr_num", "wk_num"], "left").select("cal_dt", "hit").collect()
    if weeks.where("yr_num IS NULL").isEmpty():
        return df.where(F.col(day).isin([r.cal_dt for r in marked if r.hit]))
    return df.where(F.coalesce(~F.col(day).isin([r.cal_dt for r in marked if not r.hit]), F.lit(True)))


def refresh_fact_table(spark: SparkSession, sales: DataFrame, snapshots: DataFrame,
                       calendar: DataFrame, table_path: str, until: dt.datetime) -> bool:
    """Upserts the stored fact with rows that arrived after its mark, up to ``until``.

    Every week key touched by a new sale line or snapshot is recomputed from
    all of its rows loaded by ``until``, so late lines and corrections land in
    their own week however old it is. Only the touched week partitions are
    rewritten; keys are added, never removed. The new mark is ``until``; a
    rerun with the same ``until`` finds nothing new and changes nothing.
    Returns False when there was nothing to merge.
    """
    mark = P.read_marker(spark, f"{table_path}/_high_water_mark")
    since = dt.datetime.fromisoformat(mark) if mark else None
    if since is not None and since >= until:
        return False
    arrived_sales = sales.where(F.col("loaded_at") <= F.lit(until))
    arrived_snaps = snapshots.where(F.col("snapshot_ts") <= F.lit(until))
    new_sales = arrived_sales if since is None else arrived_sales.where(F.col("loaded_at") > F.lit(since))
    new_snaps = arrived_snaps if since is None else arrived_snaps.where(F.col("snapshot_ts") > F.lit(since))
    touched = (with_week(new_sales.select("trans_dt", "store_key", "prod_key"), calendar, "trans_dt")
               .select(*K)
               .unionByName(with_week(new_snaps.select("cal_dt", "store_key", "prod_key"), calendar,
                                      "cal_dt").select(*K))
               .distinct()
               .persist(StorageLevel.MEMORY_AND_DISK))
    arrived_sales = _days_of_touched_weeks(arrived_sales, "trans_dt", touched, calendar)
    arrived_snaps = _days_of_touched_weeks(arrived_snaps, "cal_dt", touched, calendar)
    sales_k = with_week(arrived_sales, calendar, "trans_dt")
    snaps_k = with_week(arrived_snaps, calendar, "cal_dt")
    sales_t = sales_k.join(touched, _same_key(sales_k, touched), "left_semi").drop("yr_num", "wk_num")
    snaps_t = snaps_k.join(touched, _same_key(snaps_k, touched), "left_semi").drop("yr_num", "wk_num")
    recomputed = weekly_fact(sales_t, snaps_t, calendar)
    try:
        P.upsert_partitions(spark, recomputed, table_path, K, ["yr_num", "wk_num"], FACT_SCHEMA)
    finally:
        touched.unpersist()
    P.write_marker(spark, f"{table_path}/_high_water_mark", until.isoformat())
    return True


def fact_incremental_refresh(spark: SparkSession, root: str, t0: dt.datetime | None = None,
                             t1: dt.datetime | None = None, out_root: str | None = None) -> DataFrame:
    """Stores the fact as of ``t0``, refreshes it with rows that arrived by ``t1``, reads it back.

    By default ``t1`` is the latest arrival in the tables and ``t0`` a week
    earlier, so the refresh carries a week of new and late rows.
    """
    out = out_root or run_folder(spark, "refresh")
    sales, snaps, cal = _fact_inputs(spark, root)
    if t1 is None or t0 is None:
        last = sales.agg(F.max("loaded_at")).first()[0]
        t1 = t1 or last
        t0 = t0 or (t1 - dt.timedelta(days=7))
    table = f"{out}/fact"
    build_fact_table(spark, sales, snaps, cal, table, t0)
    refresh_fact_table(spark, sales, snaps, cal, table, t1)
    return spark.read.schema(FACT_SCHEMA).parquet(table).select(*FACT_COLUMNS)


# Current state of stock snapshots: one kept version per store, product and day.

VERSIONS_KEY = ["cal_dt", "store_key", "prod_key"]
BUCKET = "cal_week"


def bucket_of(day_col) -> "F.Column":
    """The storage bucket of a snapshot day: the Monday of its calendar week.

    Only a layout for the state tables; fiscal weeks still come from the
    calendar. A fiscal week spans at most two buckets.
    """
    return F.date_trunc("week", day_col).cast("date")


def _bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col("cal_dt")))


def merge_snapshots(spark: SparkSession, incoming: DataFrame, table_root: str,
                    keep_versions: bool = True) -> None:
    """Upserts snapshot rows into ``versions`` (every distinct row) and ``current`` tables.

    Both are partitioned by calendar week of ``cal_dt``; only weeks with
    incoming rows are read and rewritten, which holds a daily batch with
    late days to a few small partitions. ``current`` keeps, per day key, the
    version with the latest ``snapshot_ts`` (then the greatest on-hand,
    on-order and flag, NULLs last) and the count of distinct versions.
    Union, distinct and max are order-free, so merging rows in any order,
    in any batches, or more than once gives the same tables, and an older
    version arriving late never wins. Without ``keep_versions`` only
    ``current`` is kept: its kept version is merged with the incoming rows
    by the same max, and ``versions`` stays NULL.
    """
    source = f"{table_root}/versions" if keep_versions else f"{table_root}/current"
    current_path = f"{table_root}/current"
    schema = incoming.schema
    stored = T.StructType(schema.fields + [T.StructField(BUCKET, T.DateType())])
    incoming = _bucket(incoming)
    if P.path_exists(spark, source):
        buckets = [tuple(r) for r in incoming.select(BUCKET).distinct().collect()]
        old = spark.read.schema(stored).parquet(source).where(P.partition_filter([BUCKET], buckets))
        merged = old.unionByName(incoming).distinct()
    else:
        merged = incoming.distinct()
    stage = f"{table_root}/_staging/{uuid.uuid4().hex}"
    merged.write.parquet(stage)
    staged = spark.read.schema(stored).parquet(stage)
    if keep_versions:
        P.write_partitions(staged, source, [BUCKET])
        current = reduce_snapshots(staged.drop(BUCKET), with_versions=True)
    else:
        current = reduce_snapshots(staged.drop(BUCKET)).withColumn(
            "versions", F.lit(None).cast("bigint"))
    P.write_partitions(_bucket(current), current_path, [BUCKET])
    P.delete_path(spark, stage)


def read_current_snapshots(spark: SparkSession, table_root: str, schema: T.StructType,
                           buckets: list | None = None) -> DataFrame:
    """The current-state table: one kept version per store, product and day.

    ``buckets`` (Mondays of calendar weeks, see ``bucket_of``) limits the
    read to those partitions.
    """
    full = T.StructType(schema.fields + [T.StructField("versions", T.LongType()),
                                         T.StructField(BUCKET, T.DateType())])
    current = spark.read.schema(full).parquet(f"{table_root}/current")
    if buckets is not None:
        current = current.where(P.partition_filter([BUCKET], [(b,) for b in buckets]))
    return current.drop(BUCKET)


def snapshot_current_state(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Merges every snapshot row into a current-state table and reads it back."""
    out = out_root or run_folder(spark, "current_state")
    snaps = read_table(spark, root, "stock_snapshots")
    merge_snapshots(spark, snaps, out)
    cols = snaps.columns + ["versions"]
    return read_current_snapshots(spark, out, snaps.schema).select(*cols)


SNAPSHOT_CURRENT_STATE_SQL = PREPARED_SQL + """
, v AS (SELECT cal_dt, store_key, prod_key, count(*) AS versions
        FROM (SELECT DISTINCT * FROM stock_snapshots) d GROUP BY ALL)
SELECT s.*, v.versions FROM snaps s JOIN v USING (cal_dt, store_key, prod_key)
"""
