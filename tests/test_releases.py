"""Releases, dimension histories, period summaries and SQL over prepared tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import releases as R
from shelfwise.plans import publishing
from shelfwise.plans.publishing import published_fact_history
from shelfwise.sources import history, summaries
from shelfwise.sources.releases import Release, current_release, read_release
from tests.oracle import check_against_sql, duck_rows, spark_rows


def test_readers_never_see_half_a_release(spark, small_root, tmp_path):
    rows = spark_rows(R.all_or_nothing_publish(spark, small_root, out_root=str(tmp_path)))
    by = {(a, name): (day, n) for a, name, day, n in rows}
    assert {name for _, name in by} == {"fact", "store", "product", "calendar"} and len(by) == 12
    for name in R.TABLES:
        assert by[1, name] == by[2, name]
        assert by[3, name][0] > by[1, name][0]
    history_rows = {r[0]: r[1] for r in published_fact_history(spark, small_root).groupBy("date").count().collect()}
    assert by[3, "fact"] == (max(history_rows), history_rows[max(history_rows)])
    # the same date again replaces its own release only
    before = len(list(tmp_path.glob("commits/*.json")))
    day = dt.datetime.strptime(by[1, "fact"][0], "%Y%m%d").date()
    R.release_fact(spark, small_root, day, str(tmp_path)).commit()
    assert len(list(tmp_path.glob("commits/*.json"))) == before + 1
    assert current_release(spark, str(tmp_path))["run_date"] == by[3, "fact"][0]
    assert read_release(spark, str(tmp_path), day)["fact"].count() == by[1, "fact"][1]


@pytest.mark.parametrize("job", [R.all_or_nothing_publish, publishing.published_fact_history, publishing.published_fact_latest])
def test_lines_meet_stock_once_for_all_run_dates(spark, small_root, tmp_path, monkeypatch, job):
    met, match = [], publishing.with_same_day_stock
    monkeypatch.setattr(publishing, "with_same_day_stock", lambda *tables: met.append(tables) or match(*tables))
    assert job(spark, small_root, out_root=str(tmp_path)).count() and len(met) == 1


def test_commits(spark, tmp_path):
    assert read_release(spark, str(tmp_path)) == {}
    release = Release(spark, str(tmp_path), "2024-01-05", ("a", "b"))
    release.write("a", spark.range(3))
    with pytest.raises(ValueError, match="lacks b"):
        release.commit()
    release.write("b", spark.range(2))
    assert release.commit() == 1
    (tmp_path / "commits" / "0000000002.json").write_text('{"run_date": "2024')  # a commit that was cut off
    assert current_release(spark, str(tmp_path))["run_date"] == "20240105"
    other = Release(spark, str(tmp_path), "2024-01-05", ("a",))
    other.write("a", spark.range(1))
    assert other.commit() == 3 and read_release(spark, str(tmp_path))["a"].count() == 1


def test_history_by_hand(spark, tmp_path):
    # made-up prices: 1 changes and returns, 2 is missing once, 3 stays, 4 has none
    listed = {"2024-01-01": {1: 5, 2: 7, 3: 1, 4: None}, "2024-02-01": {1: 6, 3: 1, 4: None}, "2024-03-01": {1: 5, 2: 7, 3: 1}}
    days = {k: dt.date.fromisoformat(k) for k in listed}
    table = spark.createDataFrame([(days[d], k, p) for d, x in listed.items() for k, p in x.items()], "snapshot_dt date, k long, price int")
    want = {(1, 5, "2024-01-01", "2024-01-31"), (1, 6, "2024-02-01", "2024-02-29"), (1, 5, "2024-03-01", "None"),
            (2, 7, "2024-01-01", "2024-01-31"), (2, 7, "2024-03-01", "None"), (3, 1, "2024-01-01", "None"), (4, None, "2024-01-01", "2024-02-29")}
    rows = lambda df: sorted((r.k, r.price, str(r.valid_from), str(r.valid_to)) for r in df.collect())
    key = lambda x: sorted(x, key=str)
    assert key(rows(history.load_snapshots(spark, str(tmp_path / "all"), table, "k"))) == key(want)
    for day in ["2024-01-01", "2024-02-01", "2024-02-01", "2024-01-01", "2024-03-01", "2024-01-01"]:  # in turn, some again
        found = history.load_snapshots(spark, str(tmp_path / "turn"), table.where(F.col("snapshot_dt") == days[day]), "k")
    assert key(rows(found)) == key(want)


EXACT_SQL = """
SELECT '{low}'::DATE, '{high}'::DATE, region, count(DISTINCT trans_id), count(DISTINCT prod_key)
FROM txn_lines LEFT JOIN shops USING (store_key) WHERE trans_dt BETWEEN '{low}' AND '{high}' GROUP BY region
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_any_period_however_days_were_stored(spark, small_root, odd_root, tmp_path, which):
    root = small_root if which == "small" else odd_root
    got = spark_rows(R.dashboard_any_period(spark, root, out_root=str(tmp_path / "once")))
    lines = R.read_table(spark, root, "txn_lines")
    for part in (1, 0, 1, 2):  # in three parts, one of them twice
        summaries.add_lines(spark, str(tmp_path / "parts"), lines.where(F.abs(F.hash("trans_id", "line_no")) % 3 == part))
    periods = sorted({r[:2] for r in got})
    again = spark_rows(summaries.any_period(spark, str(tmp_path / "parts"), R.read_table(spark, root, "shops"), periods))
    want = {r[:3]: r[3:] for low, high in periods for r in duck_rows(root, EXACT_SQL.format(low=low, high=high))}
    for rows in (got, again):
        assert {r[:3] for r in rows} == set(want) and len(rows) == len(want)
        for r in rows:
            for estimate, exact in zip(r[3:], want[r[:3]]):
                assert estimate == exact if exact < 20 else abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sql_over_prepared_tables(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    check_against_sql(R.sql_over_tables(spark, root), root, R.SQL_OVER_TABLES_SQL)
    assert R.sql_over_tables(spark, root, "SELECT count(*) FROM Store WHERE STORE_KEY > 0").first()[0] > 0
