"""The weekly fact on hand-worked rows, its invariants, and the publishing jobs."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import metrics as M
from shelfwise.operators.fact import fact_as_coded, prepared_inputs, weekly_fact
from shelfwise.operators.prepare import stock_matches, with_week
from shelfwise.plans import publishing as P
from shelfwise.plans.feeds import feed_readiness
from shelfwise.plans import weekly as W
from shelfwise.schemas import FACT_COLUMNS, TABLE_SCHEMAS, WEEK_KEY
from shelfwise.sources import landing as L
from shelfwise.sources.publish import read_published
from shelfwise.sources.tables import read_csv_table, read_table
from tests.oracle import assert_same_rows, check_against_sql, duck_rows, spark_rows

D = Decimal

# Ten sale lines and eleven snapshots in 2024, weeks 1 (01-01..01-07) and 2.
SALES = [
    (1, 1, "2024-01-01", 2, 20, 12, 1), (1, 1, "2024-01-02", 4, 40, 24, 2),
    (1, 1, "2024-01-02", 5, 50, 30, 2), (1, 1, "2024-01-03", 1, 10, 6, 1),
    (1, 2, "2024-01-01", 10, 100, 60, 5), (1, 3, "2024-01-01", 20, 200, 120, 5),
    (2, 1, "2024-01-02", 3, 30, 18, 1), (2, 1, "2024-01-03", -3, -30, -18, 1),
    (2, 3, "2024-02-01", 1, 10, 6, 1), (3, 1, "2024-01-08", 2, 20, 12, None),
]
SNAPSHOTS = [
    (1, 1, "2024-01-01", 20, 0, 0), (1, 1, "2024-01-02", 3, 10, 0), (1, 1, "2024-01-03", 0, 10, 1),
    (1, 1, "2024-01-04", 0, 10, 1), (1, 1, "2024-01-05", 30, 0, 0), (1, 1, "2024-01-06", 25, 0, 0),
    (1, 1, "2024-01-07", 18, 5, 0), (1, 2, "2024-01-01", 9, 0, 0), (1, 3, "2024-01-01", 100, 0, 0),
    (2, 1, "2024-01-07", 6, 0, 0), (2, 2, "2024-01-08", 7, 0, 0),
]
# Week, store, product, then the 14 metrics in fact order after the key.
EXPECTED = [
    (2024, 1, 1, 1, 12, 120, 10.0, 18, 5, 78, 200 / 7, 1, 94, 4, 10, 2, 2, 1.5),
    (2024, 1, 1, 2, 10, 100, 10.0, 9, 0, 65, 0.0, 1, 91, 1, 0, 1, 0, 0.9),
    (2024, 1, 1, 3, 20, 200, 10.0, 100, 0, 125, 0.0, 0, 0, 0, 0, 0, 0, 5.0),
    (2024, 1, 2, 1, 0, 0, None, 6, 0, 2, 0.0, None, None, 0, None, None, 0, None),
    (None, None, 2, 3, 1, 10, 10.0, None, None, 7, None, None, None, None, None, None, None, None),
    (2024, 2, 3, 1, 2, 20, 10.0, None, None, None, None, None, None, None, None, None, None, None),
]


def _day(s):
    return dt.date.fromisoformat(s)


@pytest.fixture(scope="module")
def golden(spark):
    sales = spark.createDataFrame(
        [(i, s, p, _day(t), D(q), D(a), D(c), None if sh is None else D(sh))
         for i, (s, p, t, q, a, c, sh) in enumerate(SALES)],
        "trans_id long, store_key long, prod_key long, trans_dt date, sales_qty decimal(18,2), "
        "sales_amt decimal(18,2), sales_cost decimal(18,2), ship_cost decimal(18,2)")
    snaps = spark.createDataFrame(
        [(s, p, _day(t), D(h), D(o), f) for s, p, t, h, o, f in SNAPSHOTS],
        "store_key long, prod_key long, cal_dt date, inventory_on_hand_qty decimal(18,2), "
        "inventory_on_order_qty decimal(18,2), out_of_stock_flg int")
    cal = spark.createDataFrame(
        [(dt.date(2024, 1, 1) + dt.timedelta(days=i), 2024, 1 + i // 7) for i in range(14)],
        "cal_dt date, yr_num int, wk_num int")
    return sales, snaps, cal


def test_golden_fact(golden):
    fact = weekly_fact(*golden)
    assert fact.columns == FACT_COLUMNS
    assert_same_rows(spark_rows(fact), [tuple(r) for r in EXPECTED])


def test_golden_fact_keeps_ties_out(spark, golden):
    sales, snaps, cal = golden
    tie = spark.createDataFrame([(1, 1, _day("2024-01-07"), D(17), D(5), 0)], snaps.schema)
    assert_same_rows(spark_rows(weekly_fact(sales, snaps.unionByName(tie), cal)),
                     [tuple(r) for r in EXPECTED])
    ties = M.closing_stock_ties(with_week(snaps.unionByName(tie), cal, "cal_dt"))
    assert ties.where("store_key = 1 AND prod_key = 1 AND wk_num = 1").count() == 2


def test_golden_flag_rows(golden):
    sales, snaps, cal = golden
    lines, snaps_k = prepared_inputs(sales, snaps, cal)
    matches = stock_matches(lines, snaps_k)
    key = "store_key = 1 AND prod_key = 1 AND wk_num = 1"
    low = M.potential_low_stock_impact_by_flag(matches)
    assert sorted((r[0], float(r[1])) for r in low.where(key).select(
        "low_stock_flg", "potential_low_stock_impact").collect()) == [(0, 0.0), (1, 94.0)]
    total = M.total_low_stock_impact_by_flag(low, snaps_k)
    assert sorted(tuple(r) for r in total.where(key).select(
        "low_stock_flg", "out_of_stock_flg", "total_low_stock_impact").collect()) == [
        (0, 0, 0), (0, 1, 2), (1, 0, 5), (1, 1, 4)]
    no_stock = M.no_stock_impact_by_flag(matches)
    assert sorted((r[0], float(r[1])) for r in no_stock.where(key).select(
        "out_of_stock_flg", "no_stock_impact").collect()) == [(0, 0.0), (1, 10.0)]
    inst = M.low_stock_instances_by_flag(low)
    assert sorted(tuple(r) for r in inst.where(key).select(
        "low_stock_flg", "low_stock_instance").collect()) == [(0, 0), (1, 1)]
    nsi = M.no_stock_instances_by_flag(total)
    assert [r[0] for r in nsi.where(key).select("no_stock_instances").collect()] == [2, 2, 2, 2]
    assert fact_as_coded(*golden).where(key).count() == 2 * 4 * 2 * 2 * 4


def test_fact_invariants(spark, odd_root):
    fact = W.weekly_fact_all_weeks(spark, odd_root).where("total_sales_qty IS NOT NULL")
    assert fact.groupBy(*WEEK_KEY).count().where("count > 1").count() == 0
    assert fact.where("low_stock_instance > 7 OR no_stock_instances > 7").count() == 0
    totals = fact.agg(F.sum("total_sales_amt")).first()[0]
    lines = duck_rows(odd_root, "SELECT sum(sales_amt) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) "
                                "FROM txn_lines) t")[0][0]
    assert float(totals) == pytest.approx(lines)
    sales = read_table(spark, odd_root, "txn_lines")
    snaps = read_table(spark, odd_root, "stock_snapshots")
    cal = read_table(spark, odd_root, "fiscal_days")
    one = weekly_fact(sales.repartition(1), snaps.repartition(1), cal)
    many = weekly_fact(sales.repartition(7, "trans_id").orderBy(F.rand(1)), snaps.repartition(5), cal)
    assert_same_rows(spark_rows(one), spark_rows(many))


def test_fact_plan_stays_in_the_jvm(spark, small_root):
    sales, snaps, cal = (read_table(spark, small_root, t)
                         for t in ("txn_lines", "stock_snapshots", "fiscal_days"))
    plan = weekly_fact(sales, snaps, cal)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "SinglePartition"):
        assert bad not in plan


def test_daily_job_publishes_and_reruns(spark, small_root, tmp_path):
    out = str(tmp_path / "daily")
    first = P.daily_weekly_fact(spark, small_root, "2024-01-05", out)
    check_against_sql(first.drop("date"), small_root, P.SALES_DRIVEN_FACT_SQL)
    assert {r[0] for r in first.select("date").distinct().collect()} == {"20240105"}
    assert dict(first.dtypes)["date"] == "string"
    P.daily_weekly_fact(spark, small_root, "2024-01-06", out)
    before = sorted(os.path.getmtime(f) for f in glob.glob(f"{out}/fact/date=20240105/*"))
    P.daily_weekly_fact(spark, small_root, "2024-01-06", out)
    after = sorted(os.path.getmtime(f) for f in glob.glob(f"{out}/fact/date=20240105/*"))
    assert before == after
    assert sorted(os.listdir(f"{out}/fact")) == ["date=20240105", "date=20240106"]
    for dim in ("store", "product", "calendar"):
        assert os.path.isdir(f"{out}/dim/{dim}/date=20240106")
    table = P.fact_table(f"{out}/fact")
    assert spark.table(table).count() == 2 * first.count()
    assert read_published(spark, table).count() == first.count()


def test_dimension_publish_counts(spark, small_root, tmp_path):
    out = str(tmp_path / "dims")
    got = dict(P.dimension_publish(spark, small_root, "2024-01-05", out).collect())
    assert got == {"store": read_table(spark, small_root, "shops").count(),
                   "product": read_table(spark, small_root, "products").count(),
                   "calendar": read_table(spark, small_root, "fiscal_days").count()}
    again = dict(P.dimension_publish(spark, small_root, "2024-01-05", out).collect())
    assert again == got


def test_snapshot_export_cut_off(spark, small_root, tmp_path):
    out = str(tmp_path / "export")
    as_of = "2024-12-01"
    got = dict(P.snapshot_export(spark, small_root, as_of, out).collect())
    want = dict(duck_rows(small_root, f"""
        SELECT 'sales', count(*) FROM txn_lines WHERE trans_dt <= DATE '{as_of}'
        UNION ALL SELECT 'inventory', count(*) FROM stock_snapshots WHERE cal_dt <= DATE '{as_of}'
        UNION ALL SELECT 'store', count(*) FROM shops
        UNION ALL SELECT 'product', count(*) FROM products
        UNION ALL SELECT 'calendar', count(*) FROM fiscal_days"""))
    assert got == want
    for name in want:
        files = [f for f in os.listdir(f"{out}/{name}_20241201.csv") if f.endswith(".csv")]
        assert len(files) == 1 or name in ("sales", "inventory")
    P.snapshot_export(spark, small_root, "2024-11-01", out)
    assert dict(P.snapshot_export(spark, small_root, as_of, out).collect()) == want
    assert os.path.isdir(f"{out}/sales_20241101.csv")


def test_published_history_and_latest(spark, small_root, tmp_path):
    dates = ["2024-12-10", "2024-12-20", "2024-12-31"]
    hist = P.published_fact_history(spark, small_root, dates, str(tmp_path / "h"))
    for day in dates:
        part = hist.where(F.col("date") == day.replace("-", "")).drop("date")
        want = duck_rows(small_root, f"""
            SELECT yr_num, wk_num, store_key, prod_key, total_sales_qty, total_sales_amt,
                   inventory_on_hand_qty, no_stock_instances FROM ({P.fact_as_of_sql(day)}) f""")
        assert_same_rows(spark_rows(part), want)
    latest = P.published_fact_latest(spark, small_root, None, dates, str(tmp_path / "l"))
    assert {r[0] for r in latest.select("date").distinct().collect()} == {"20241231"}
    chosen = P.published_fact_latest(spark, small_root, "2024-12-20", dates, str(tmp_path / "m"))
    assert chosen.count() == hist.where("date = '20241220'").count()
    none = P.published_fact_latest(spark, small_root, "2024-12-21", dates, str(tmp_path / "n"))
    assert none.count() == 0


def test_incremental_refresh_equals_full_build(spark, odd_root, tmp_path):
    sales, snaps, cal = (read_table(spark, odd_root, t)
                         for t in ("txn_lines", "stock_snapshots", "fiscal_days"))
    t1 = sales.agg(F.max("loaded_at")).first()[0] - dt.timedelta(days=3)
    t0 = t1 - dt.timedelta(days=10)
    got = P.fact_incremental_refresh(spark, odd_root, t0, t1, str(tmp_path / "r"))
    full = weekly_fact(sales.where(F.col("loaded_at") <= t1),
                       snaps.where(F.col("snapshot_ts") <= t1), cal)
    assert_same_rows(spark_rows(got), spark_rows(full))
    table = str(tmp_path / "r" / "fact")
    assert P.refresh_fact_table(spark, sales, snaps, cal, table, t1) is False


def test_current_state_is_order_free(spark, small_root, tmp_path):
    snaps = read_table(spark, small_root, "stock_snapshots")
    once = str(tmp_path / "once")
    P.merge_snapshots(spark, snaps, once)
    want = P.read_current_snapshots(spark, once, snaps.schema)
    check_against_sql(want.select(*snaps.columns, "versions"), small_root, P.SNAPSHOT_CURRENT_STATE_SQL)
    parts = snaps.withColumn("_b", (F.abs(F.hash("store_key", "prod_key", "snapshot_ts")) % 3))
    batched = str(tmp_path / "batched")
    order = [2, 0, 1, 0]
    random.Random(7).shuffle(order)
    for b in order:
        P.merge_snapshots(spark, parts.where(F.col("_b") == b).drop("_b"), batched)
    got = P.read_current_snapshots(spark, batched, snaps.schema)
    assert_same_rows(spark_rows(got), spark_rows(want))


def test_gate_dispatch(spark, small_root):
    ready = feed_readiness(spark, small_root)
    first_ready = ready.where("ready").orderBy("run_date").first()["run_date"]
    first_missing = ready.where("NOT ready").orderBy("run_date").first()
    launched, alerts = [], []
    assert L.dispatch_gate(ready, first_ready, launched.append, alerts.append) == "launch"
    assert L.dispatch_gate(ready, first_missing["run_date"], launched.append, alerts.append) == "alert"
    assert launched and '"sales"' in launched[0]
    assert all(t in alerts[0] for t in first_missing["missing_tables"])


def test_csv_extract_typed_by_name(spark, tmp_path):
    path = tmp_path / "inventory_20240105.csv"
    # Columns out of order, a junk quantity and a flag spelled as text, as extracts arrive.
    path.write_text("out_of_stock_flg,prod_key,cal_dt,store_key,inventory_on_hand_qty\n"
                    "TRUE,1,2024-01-05,1,abc\n0,2,2024-01-05,1, 7.50\n")
    schema = T.StructType([
        T.StructField("cal_dt", T.DateType()), T.StructField("store_key", T.LongType()),
        T.StructField("prod_key", T.LongType()),
        T.StructField("inventory_on_hand_qty", T.DecimalType(18, 2)),
        T.StructField("out_of_stock_flg", T.IntegerType())])
    rows = sorted(tuple(r) for r in read_csv_table(spark, str(path), schema).collect())
    assert rows == [(dt.date(2024, 1, 5), 1, 1, None, 1), (dt.date(2024, 1, 5), 1, 2, D("7.50"), 0)]


def test_null_closing_stock_stays_null(spark, golden):
    sales, snaps, cal = golden
    blanked = snaps.withColumn("inventory_on_hand_qty", F.when(
        (F.col("store_key") == 1) & (F.col("prod_key") == 1) & (F.col("cal_dt") == _day("2024-01-07")),
        F.lit(None)).otherwise(F.col("inventory_on_hand_qty")))
    row = weekly_fact(sales, blanked, cal).where(
        "store_key = 1 AND prod_key = 1 AND wk_num = 1").first()
    assert row["inventory_on_hand_qty"] is None and row["weeks_on_hand_supply"] is None


def test_cut_off_keeps_rows_on_or_before(golden):
    from shelfwise.operators.prepare import cut_off
    sales, snaps, _ = golden
    assert cut_off(sales, "trans_dt", "2024-01-02").count() == 6
    assert cut_off(snaps, "cal_dt", "2024-01-02").count() == 4


def test_manifest_names_and_incomplete_drops(spark):
    listing = spark.createDataFrame([
        ("landing/daily/sales_2024-01-5.csv", 10), ("landing/daily/store_20240105.csv", 0),
        ("landing/daily/calendar_20240105.csv", 5), ("landing/daily/inventory_20240105.csv", 5),
        ("landing/daily/product_20240105.csv/part-0.csv", 5),
        ("landing/daily/product_20240105.csv/_SUCCESS", 0),
        ("landing/daily/Sales_20240105.CSV", 5), ("landing/daily/sales_20240105.csv.tmp", 5),
        ("landing/archive/sales_20240105.csv", 5), ("landing/daily/sales_2024-01-05.csv", 5),
    ], "path string, size_bytes long")
    manifest = {r["path"]: r for r in L.file_manifest(listing).collect()}
    dashed = manifest["landing/daily/sales_2024-01-5.csv"]
    assert (dashed["extract"], dashed["extract_date"], dashed["name_form"]) == (
        "sales", dt.date(2024, 1, 5), "dashed")
    assert manifest["landing/daily/product_20240105.csv/part-0.csv"]["in_folder"]
    assert not manifest["landing/daily/product_20240105.csv/_SUCCESS"]["counts"]
    for stray in ("landing/daily/Sales_20240105.CSV", "landing/daily/sales_20240105.csv.tmp",
                  "landing/archive/sales_20240105.csv", "landing/daily/sales_2024-01-05.csv"):
        assert manifest[stray]["extract"] is None and not manifest[stray]["counts"]
    ready = L.feed_readiness(L.file_manifest(listing)).collect()
    assert len(ready) == 1 and not ready[0]["ready"]
    assert ready[0]["missing_tables"] == ["store"]
    assert ready[0]["table_paths"]["product"] == "landing/daily/product_20240105.csv"


def test_export_gate_and_build_round_trip(spark, small_root, tmp_path):
    """Export as CSV, list and gate the landing area, build from the extracts."""
    base = str(tmp_path / "area")
    as_of = "2024-12-20"
    P.snapshot_export(spark, small_root, as_of, f"{base}/landing/daily", single_file=False)
    listing = L.list_files(spark, base)
    ready = L.feed_readiness(L.file_manifest(listing))
    handed = []
    action = L.dispatch_gate(ready, as_of, handed.append, handed.append)
    assert action == "launch"
    paths = json.loads(handed[0])
    got = P.run_from_extracts(spark, paths, str(tmp_path / "fact"), str(tmp_path / "dim"),
                              as_of, base=base).drop("date")
    sales, snaps, cal = (read_table(spark, small_root, t)
                         for t in ("txn_lines", "stock_snapshots", "fiscal_days"))
    want = weekly_fact(sales.where(F.col("trans_dt") <= as_of), snaps.where(F.col("cal_dt") <= as_of), cal)
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert set(TABLE_SCHEMAS) == {"txn_lines", "stock_snapshots", "products", "shops", "fiscal_days"}


def test_command_line_gate_alerts_on_missing_extracts(spark, tmp_path, capsys):
    from shelfwise.__main__ import main
    area = tmp_path / "area" / "landing" / "daily"
    area.mkdir(parents=True)
    # Made-up extract files: three of the five names, with a line of text each.
    for name in ("calendar", "sales", "store"):
        (area / f"{name}_20240105.csv").write_text("a\n1\n")
    code = main(["gate", "--landing", str(tmp_path / "area"), "--out", str(tmp_path / "out"),
                 "--run-date", "2024-01-05"])
    assert code == 1
    assert "inventory, product" in capsys.readouterr().err


def test_fact_ignores_resent_lines_and_repeated_snapshots(spark, small_root):
    sales, snaps, cal = (read_table(spark, small_root, t)
                         for t in ("txn_lines", "stock_snapshots", "fiscal_days"))
    resent = sales.withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 9 DAYS"))
    noisy = weekly_fact(sales.unionByName(resent), snaps.unionByName(snaps), cal)
    assert_same_rows(spark_rows(noisy), spark_rows(weekly_fact(sales, snaps, cal)))


def test_past_weeks_are_built_once_for_all_run_dates(spark, small_root, monkeypatch):
    tables = [P.read_table(spark, small_root, name) for name in ("txn_lines", "stock_snapshots", "fiscal_days")]
    days, total, seen = ["2024-12-10", "2024-12-20"], P.M.sold_by_week, []
    want = [spark_rows(P.weekly_fact(P.cut_off(tables[0], "trans_dt", day), P.cut_off(tables[1], "cal_dt", day), tables[2])) for day in days]
    monkeypatch.setattr(P.M, "sold_by_week", lambda sold: seen.append(sold.count()) or total(sold))
    with P.facts_as_of(*tables, days[0]) as fact:
        for day, rows in zip(days, want):
            assert_same_rows(spark_rows(fact(day)), rows)
    assert len(seen) == 3 and max(seen[1:]) < seen[0]  # all days before, then the last weeks of each run date


def test_coded_fact_sums_lines_once(spark, small_root):
    tables = [P.read_table(spark, small_root, name) for name in ("txn_lines", "stock_snapshots", "fiscal_days")]
    kept = []
    fact = fact_as_coded(*tables, store=lambda df: kept.append(df.localCheckpoint()) or kept[-1])
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert len(kept) == 2 and "trans_id" not in plan and "snapshot_ts" not in plan


def test_daily_run_compresses_its_extracts(spark, small_root, tmp_path):
    P.daily_run_from_extracts(spark, small_root, "2024-12-01", str(tmp_path))
    for name in ("sales", "inventory"):
        pieces = [f for f in os.listdir(f"{tmp_path}/extracts/{name}_20241201.csv") if f.startswith("part-")]
        assert pieces and all(f.endswith(".csv.gz") for f in pieces)
