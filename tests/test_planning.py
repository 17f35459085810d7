"""Planning jobs compared with equivalent SQL, and the forecast with its baseline."""

from __future__ import annotations

import pytest

from shelfwise.plans import feeds as FP
from shelfwise.plans import planning as N
from tests.oracle import check_against_sql, duck_rows, spark_rows

CASES = [
    (N.store_week_sales_vs_plan, N.STORE_WEEK_SALES_VS_PLAN_SQL),
    (N.comparable_store_growth, N.COMPARABLE_STORE_GROWTH_SQL),
    (N.lost_demand_estimate, N.LOST_DEMAND_ESTIMATE_SQL),
    (N.replenishment_orders, N.REPLENISHMENT_ORDERS_SQL),
    (N.product_affinity, N.PRODUCT_AFFINITY_SQL),
    (FP.drop_completeness_gate, FP.DROP_COMPLETENESS_GATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert check_against_sql(job(spark, root), root, sql)


def test_a_second_run_loads_no_drop_twice(spark, small_root, tmp_path):
    first = spark_rows(FP.drop_completeness_gate(spark, small_root, str(tmp_path)))
    again = spark_rows(FP.drop_completeness_gate(spark, small_root, str(tmp_path)))
    assert sorted(first, key=str) == sorted(again, key=str)
    assert sum(r[4] for r in first) > 0


# mean weekly demand in the four full weeks before the test weeks, against what was sold
BASELINE_ERROR_SQL = N.PREPARED_SQL + """
, sp AS (SELECT min(trans_dt) AS low, max(trans_dt) AS high FROM wlines WHERE yr_num IS NOT NULL),
f AS (SELECT yr_num, wk_num, row_number() OVER (ORDER BY min(cal_dt) DESC) AS back FROM fiscal_days
      GROUP BY ALL HAVING count(*) = 7 AND min(cal_dt) >= (SELECT low FROM sp) AND max(cal_dt) <= (SELECT high FROM sp)),
d AS (SELECT store_key, prod_key, back, sum(sales_qty) AS qty FROM wlines JOIN f USING (yr_num, wk_num)
      WHERE prod_key IS NOT NULL GROUP BY ALL),
p AS (SELECT store_key, prod_key, greatest(coalesce(sum(qty) FILTER (WHERE back <= 8), 0) / 4, 0) AS mean
      FROM d WHERE back > 4 GROUP BY ALL)
SELECT count(*), sum(abs(coalesce(qty, 0) - mean)), sum(coalesce(qty, 0))
FROM p CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS back) t LEFT JOIN d USING (store_key, prod_key, back)
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_forecast_is_no_worse_than_recent_means(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    rows = N.demand_forecast(spark, root).collect()
    tested = [r for r in rows if r.kind == "test"]
    (n, baseline, sold), = duck_rows(root, BASELINE_ERROR_SQL)
    assert len(tested) == n
    assert sum(float(r.actual_qty) for r in tested) == pytest.approx(sold)
    assert sum(abs(r.forecast_qty - float(r.actual_qty)) for r in tested) <= baseline
    assert all(r.forecast_qty >= 0 for r in rows)
    assert all(r.actual_qty is None for r in rows if r.kind == "future")
    assert len({(r.yr_num, r.wk_num, r.store_key, r.prod_key) for r in rows}) == len(rows)
