"""Published files, table names, stored streams and odd feed values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import normalize_brand, parse_decimal
from shelfwise.operators import reports
from shelfwise.plans import feeds, publishing, streams
from shelfwise.schemas import EXTRACTS
from shelfwise.sources import feeds as FD
from shelfwise.sources import landing, publish, tables
from tests.oracle import assert_same_rows, spark_rows


def test_dimension_reads_back_value_by_value(spark, tmp_path):
    # made-up names with padding, quotes, commas and a missing value
    rows = [(1, "  padded\t"), (2, 'say "hi", twice'), (3, None), (4, ""), (5, "Öl")]
    df = spark.createDataFrame(rows, "k long, name string")
    publish.write_dimension(df, str(tmp_path), "product", "2024-01-05")
    back = tables.read_csv_table(spark, f"{tmp_path}/product/date=20240105", df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_exports_keep_microseconds(spark, tmp_path):
    at = dt.datetime(2024, 1, 5, 3, 4, 5, 123456)
    df = spark.createDataFrame([(1, at)], "k long, loaded_at timestamp")
    publish.export_csv(df, str(tmp_path), "sales", "2024-01-05")
    assert len(list((tmp_path / "sales_20240105.csv").glob("*.csv"))) == 1
    assert tables.read_csv_table(spark, f"{tmp_path}/sales_20240105.csv", df.schema).first().loaded_at == at


def test_a_drop_without_rows_is_quarantined_once(spark, tmp_path):
    name = "incoming/grp001/sales_20240101.csv"
    lines = spark.createDataFrame([(name, 1, "no,header"), (name, 2, "1,2")], "source_file string, line_no long, line string")
    controls = spark.createDataFrame([(name, 1, dt.datetime(2024, 1, 2))], "source_file string, row_count long, exported_at timestamp")
    for _ in range(2):
        assert [r.status for r in FD.load_complete_drops(spark, lines, controls, str(tmp_path)).collect()] == ["complete"]
        assert spark.read.parquet(f"{tmp_path}/sales/quarantine").count() == 2


def test_one_late_extract_turns_a_launch_into_an_alert(spark):
    # made-up listing: five extracts on each of two days, one of them half an hour late
    rows = [(f"landing/daily/{name}_2024010{day}.csv", 10, dt.datetime(2024, 1, day, 3 if (day, name) == (2, "sales") else 2, 30))
            for day in (1, 2) for name in EXTRACTS]
    listing = spark.createDataFrame(rows, "path string, size_bytes long, modified_at timestamp")
    found = landing.decisions_at_deadline(landing.file_manifest(listing), listing).orderBy("run_date").collect()
    assert [(r.action, r.missing_tables) for r in found] == [("launch", []), ("alert", ["sales"])]


def test_missing_extract_column_is_an_error(spark, tmp_path):
    spark.createDataFrame([(1,)], "k long").write.option("header", True).csv(str(tmp_path / "x"))
    with pytest.raises(ValueError, match="qty"):
        tables.read_csv_table(spark, str(tmp_path / "x"), T.StructType.fromDDL("k long, qty long"))


def test_table_name_of_another_folder_is_refused(spark, small_root, tmp_path):
    schema = T.StructType.fromDDL("k long, date string")
    for name in ("a", "b"):
        spark.createDataFrame([(1, name)], schema).write.partitionBy("date").parquet(str(tmp_path / name))
    publish.register_table(spark, "edge_fact", str(tmp_path / "a"), schema)
    assert publish.register_table(spark, "edge_fact", str(tmp_path / "a"), schema).count() == 1
    with pytest.raises(ValueError, match="edge_fact"):
        publish.register_table(spark, "edge_fact", str(tmp_path / "b"), schema)


@pytest.mark.parametrize("folder", [False, True])
def test_streams_read_files_and_folders(spark, small_root, tmp_path, folder):
    root = small_root
    if folder:
        root = str(tmp_path / "tables")
        for name in ("txn_lines", "stock_snapshots", "fiscal_days"):
            tables.read_table(spark, small_root, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    got = streams.sales_stream_weekly_totals(spark, root, str(tmp_path / "s"))
    from shelfwise.plans.weekly import weekly_sales_totals
    want = weekly_sales_totals(spark, small_root)
    same = [c for c in want.columns if c in got.columns]
    assert_same_rows(spark_rows(got.select(*same)), spark_rows(want.select(*same)))
    assert streams.snapshot_stream_closing_stock(spark, root, str(tmp_path / "c")).count() > 0


def test_feed_values_and_loads_without_rows(spark, tmp_path):
    texts = spark.createDataFrame([("0.00499999999999",), ("0.005",), ("-1.115",)], "x string")
    assert [str(r[0]) for r in texts.select(parse_decimal("x")).collect()] == ["0.00", "0.01", "-1.12"]
    brand = spark.createDataFrame([("\tAcme \n",)], "x string").select(normalize_brand("x")).first()[0]
    assert brand == "acme"
    line = spark.createDataFrame([("a\r\r",)], "x string").select(FD.clean_line(F.col("x"))).first()[0]
    assert line == "a\r"
    bad = spark.createDataFrame([("sales_20240101.csv", 1, "no,header"), ("sales_20240101.csv", 2, "1,2")],
                                "source_file string, line_no int, line string")
    assert FD.load_feed(spark, bad, "sales", str(tmp_path / "s"), str(tmp_path / "q")).count() == 0


def test_small_groups_are_counted_exactly(spark):
    rows = (spark.range(4000).select(F.col("id").alias("store_key"), F.explode(F.sequence(F.lit(0), F.col("id") % 19)).alias("n"))
            .select(F.lit(2024).alias("yr_num"), F.lit(1).alias("wk_num"), "store_key", F.hash("store_key", "n").cast("long").alias("trans_id")))
    got = reports.approx_baskets_per_store_week(rows)
    assert got.where("approx_baskets <> store_key % 19 + 1").count() == 0


def test_deadlines_ignore_the_session_time_zone(spark, small_root):
    from shelfwise.plans.reports import late_sales_restatement
    here = [spark_rows(q(spark, small_root)) for q in (late_sales_restatement, feeds.feed_arrival_lateness)]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        there = [q(spark, small_root).drop("landed_at") for q in (late_sales_restatement, feeds.feed_arrival_lateness)]
        assert [x.count() for x in there] == [len(x) for x in here]
        late = there[0].agg(F.sum("late_lines")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert late == late_sales_restatement(spark, small_root).agg(F.sum("late_lines")).first()[0]


def test_daily_cycle_through_extracts(spark, small_root, tmp_path):
    day = dt.date(2025, 1, 5)
    got = publishing.daily_run_from_extracts(spark, small_root, day, str(tmp_path / "x"))
    want = publishing.daily_weekly_fact(spark, small_root, day, str(tmp_path / "y"))
    # rows without a date aren't exported
    assert_same_rows(spark_rows(got.where("yr_num IS NOT NULL")), spark_rows(want.where("yr_num IS NOT NULL")))


def test_gate_decides_by_what_had_landed_in_time(spark, small_root, tmp_path):
    found = feeds.gate_decisions(spark, small_root, str(tmp_path))
    assert found.where("(action = 'launch') <> (size(missing_tables) = 0)").count() == 0
    assert found.where("(action = 'launch') <> (launch_conf IS NOT NULL)").count() == 0
    launched = found.where("action = 'launch'")
    assert launched.join(feeds.feed_readiness(spark, small_root).where("ready"), "run_date", "left_anti").count() == 0
