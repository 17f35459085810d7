"""Weekly metric jobs compared with equivalent SQL on the small and odd tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from shelfwise.operators.fact import fact_as_coded
from shelfwise.plans import weekly as W
from shelfwise.schemas import TABLE_SCHEMAS, WEEK_KEY
from tests.oracle import check_against_sql, duck_rows, spark_rows

CASES = [
    (W.sales_with_week, W.SALES_WITH_WEEK_SQL),
    (W.inventory_with_week, W.INVENTORY_WITH_WEEK_SQL),
    (W.fiscal_week_bounds, W.FISCAL_WEEK_BOUNDS_SQL),
    (W.weekly_sales_totals, W.WEEKLY_SALES_TOTALS_SQL),
    (W.weekly_cost, W.WEEKLY_COST_SQL),
    (W.weekly_closing_stock, W.WEEKLY_CLOSING_STOCK_SQL),
    (W.weekly_out_of_stock_percent, W.WEEKLY_OUT_OF_STOCK_PERCENT_SQL),
    (W.no_stock_instances, W.NO_STOCK_INSTANCES_SQL),
    (W.weekly_closing_stock_ties, W.WEEKLY_CLOSING_STOCK_TIES_SQL),
    (W.potential_low_stock_impact, W.POTENTIAL_LOW_STOCK_IMPACT_SQL),
    (W.no_stock_impact, W.NO_STOCK_IMPACT_SQL),
    (W.low_stock_instances, W.LOW_STOCK_INSTANCES_SQL),
    (W.total_low_stock_impact, W.TOTAL_LOW_STOCK_IMPACT_SQL),
    (W.weeks_of_supply, W.WEEKS_OF_SUPPLY_SQL),
    (W.sale_stock_match, W.SALE_STOCK_MATCH_SQL),
    (W.potential_low_stock_impact_by_flag, W.POTENTIAL_LOW_STOCK_IMPACT_BY_FLAG_SQL),
    (W.total_low_stock_impact_by_flag, W.TOTAL_LOW_STOCK_IMPACT_BY_FLAG_SQL),
    (W.no_stock_impact_by_flag, W.NO_STOCK_IMPACT_BY_FLAG_SQL),
    (W.low_stock_instances_by_flag, W.LOW_STOCK_INSTANCES_BY_FLAG_SQL),
    (W.no_stock_instances_by_flag, W.NO_STOCK_INSTANCES_BY_FLAG_SQL),
    (W.weeks_of_supply_as_coded, W.WEEKS_OF_SUPPLY_AS_CODED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    check_against_sql(job(spark, root), root, sql)


def test_prepared_views_answer_sql(spark, small_root):
    from shelfwise.plans.common import register_prepared_views
    register_prepared_views(spark, small_root)
    got = spark.sql("SELECT count(*) FROM sales").first()[0]
    assert got == W.prepared(spark, small_root)[0].count()
    assert spark.sql("SELECT count(*) FROM inventory WHERE yr_num IS NOT NULL").first()[0] > 0
    assert spark.sql("SELECT count(*) FROM txn_lines").first()[0] > got


FLAG_ROWS = [
    (W.POTENTIAL_LOW_STOCK_IMPACT_BY_FLAG_SQL, "potential_low_stock_impact"),
    (W.TOTAL_LOW_STOCK_IMPACT_BY_FLAG_SQL, "total_low_stock_impact"),
    (W.NO_STOCK_IMPACT_BY_FLAG_SQL, "no_stock_impact"),
    (W.LOW_STOCK_INSTANCES_BY_FLAG_SQL, "low_stock_instance"),
    (W.NO_STOCK_INSTANCES_BY_FLAG_SQL, "no_stock_instances"),
]


def test_fact_as_coded_pairs_all_flag_rows_of_a_key(spark, odd_root):
    """Each key has every combination of its flag rows, and no value that those lack."""
    fact = W.weekly_fact_as_coded(spark, odd_root).persist()
    rows = Counter(tuple(r) for r in fact.select(*WEEK_KEY).collect())
    expected = dict.fromkeys(rows, 1)
    for sql, column in FLAG_ROWS:
        flags = duck_rows(odd_root, f"SELECT {', '.join(WEEK_KEY)}, {column} FROM ({sql})")
        for key, n in Counter(r[:4] for r in flags).items():
            expected[key] *= n
        got = {r for r in spark_rows(fact.select(*WEEK_KEY, column).distinct()) if r[4] is not None}
        assert got == {r for r in flags if r[4] is not None}
    assert rows == expected
    fact.unpersist()


def test_fact_as_coded_of_a_week_worked_by_hand(spark):
    """Made-up rows: a low-stock sale of 5 on the first day, a sale of 1 on the second, flagged out of stock."""
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    table = lambda name, rows: spark.createDataFrame(
        [tuple(r.get(f.name) for f in TABLE_SCHEMAS[name]) for r in rows], TABLE_SCHEMAS[name])
    key = {"store_key": 1, "prod_key": 2}
    sales = table("txn_lines", [
        {**key, "trans_id": 1, "line_no": 1, "trans_dt": d1, "sales_qty": Decimal(5), "sales_amt": Decimal(50)},
        {**key, "trans_id": 2, "line_no": 1, "trans_dt": d2, "sales_qty": Decimal(1), "sales_amt": Decimal(10)}])
    stock = table("stock_snapshots", [
        {**key, "cal_dt": d1, "inventory_on_hand_qty": Decimal(3), "out_of_stock_flg": 0},
        {**key, "cal_dt": d2, "inventory_on_hand_qty": Decimal(4), "out_of_stock_flg": 1}])
    days = table("fiscal_days", [{"cal_dt": d, "yr_num": 2024, "wk_num": 1} for d in (d1, d2)])
    rows = [r.asDict() for r in fact_as_coded(sales, stock, days).collect()]
    values = {c: {r[c] for r in rows} for c in rows[0]}
    assert len(rows) == 2 * 4 * 2 * 2 * 4
    assert values["total_sales_qty"] == {6} and values["inventory_on_hand_qty"] == {4}
    assert {(r["low_stock_flg"], r["potential_low_stock_impact"]) for r in rows} == {(1, 47), (0, 0)}
    assert values["total_low_stock_impact"] == {0, 1, 2}
    assert values["no_stock_impact"] == {0, 10}
    assert values["low_stock_instance"] == {0, 1}
    assert values["no_stock_instances"] == {2}
