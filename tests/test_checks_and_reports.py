"""Quality checks and reports compared with equivalent SQL."""

from __future__ import annotations

import math

import pytest

from shelfwise.plans import publishing as P
from shelfwise.plans import quality as Q
from shelfwise.plans import reports as R
from tests.oracle import check_against_sql, duck_rows, spark_rows

CASES = [
    (Q.duplicate_sales_lines, Q.DUPLICATE_SALES_LINES_SQL),
    (Q.conflicting_sale_lines, Q.CONFLICTING_SALE_LINES_SQL),
    (Q.conflicting_snapshots, Q.CONFLICTING_SNAPSHOTS_SQL),
    (Q.sales_outside_calendar, Q.SALES_OUTSIDE_CALENDAR_SQL),
    (Q.sales_without_snapshot, Q.SALES_WITHOUT_SNAPSHOT_SQL),
    (Q.unknown_product_sales, Q.UNKNOWN_PRODUCT_SALES_SQL),
    (Q.stock_flag_mismatch, Q.STOCK_FLAG_MISMATCH_SQL),
    (Q.snapshot_coverage_by_store_day, Q.SNAPSHOT_COVERAGE_BY_STORE_DAY_SQL),
    (Q.out_of_stock_streaks, Q.OUT_OF_STOCK_STREAKS_SQL),
    (R.revenue_expense_rollup, R.REVENUE_EXPENSE_ROLLUP_SQL),
    (R.revenue_expense_by_brand, R.REVENUE_EXPENSE_BY_BRAND_SQL),
    (R.revenue_expense_by_region, R.REVENUE_EXPENSE_BY_REGION_SQL),
    (R.product_stockout_ranking, R.PRODUCT_STOCKOUT_RANKING_SQL),
    (R.category_weekly_sales, R.CATEGORY_WEEKLY_SALES_SQL),
    (R.dead_stock_weeks, R.DEAD_STOCK_WEEKS_SQL),
    (R.returns_by_store_week, R.RETURNS_BY_STORE_WEEK_SQL),
    (R.basket_summary, R.BASKET_SUMMARY_SQL),
    (R.daily_store_sales, R.DAILY_STORE_SALES_SQL),
    (R.top_products_per_store, R.TOP_PRODUCTS_PER_STORE_SQL),
    (R.store_week_stock_health, R.STORE_WEEK_STOCK_HEALTH_SQL),
    (R.late_sales_restatement, R.LATE_SALES_RESTATEMENT_SQL),
    (R.weekly_region_category, R.WEEKLY_REGION_CATEGORY_SQL),
    (R.stock_cover_alerts, R.STOCK_COVER_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    check_against_sql(job(spark, root), root, sql)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_weekly_fact_all_weeks(spark, small_root, odd_root, which):
    from shelfwise.plans.weekly import weekly_fact_all_weeks
    root = small_root if which == "small" else odd_root
    check_against_sql(weekly_fact_all_weeks(spark, root), root, P.WEEKLY_FACT_ALL_WEEKS_SQL)


def test_store_scorecard_ranks_fact_totals(spark, odd_root):
    got = spark_rows(R.store_scorecard(spark, odd_root, n=10))
    fact = P.SALES_DRIVEN_FACT_SQL
    want = duck_rows(odd_root, f"""
        WITH f AS ({fact}), s AS (
          SELECT store_key, sum(total_low_stock_impact) AS low, sum(no_stock_impact) AS lost
          FROM f GROUP BY store_key)
        SELECT row_number() OVER (ORDER BY low DESC NULLS LAST, lost DESC NULLS LAST, store_key),
               s.store_key, rtrim(sh.store_name), low, lost
        FROM s LEFT JOIN shops sh USING (store_key) ORDER BY 1 LIMIT 10""")
    assert [r[:4] for r in sorted(got)] == [r[:4] for r in sorted(want)]
    assert all(math.isclose(a[4], b[4]) for a, b in zip(sorted(got), sorted(want)))


@pytest.mark.parametrize("job,sql,col", [
    (R.approx_baskets_per_store_week, R.EXACT_BASKETS_PER_STORE_WEEK_SQL, "approx_baskets"),
    (R.approx_distinct_products_per_store_week, R.EXACT_DISTINCT_PRODUCTS_PER_STORE_WEEK_SQL,
     "approx_products"),
])
def test_approx_counts_within_bounds(spark, odd_root, job, sql, col):
    got = {r[:3]: r[3] for r in spark_rows(job(spark, odd_root))}
    want = {r[:3]: r[3] for r in duck_rows(odd_root, sql)}
    assert set(got) == set(want)
    for key, exact in want.items():
        est = got[key]
        if exact < 20:
            assert est == exact, (key, est, exact)
        else:
            assert abs(est - exact) <= 0.05 * exact, (key, est, exact)


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q * n:
            return v
    return values[-1]


def test_basket_percentiles_within_rank_bound(spark, odd_root):
    got = {(r[0], r[1]): r[2:] for r in spark_rows(R.approx_basket_value_percentiles(spark, odd_root))}
    groups = {}
    for store, year, value in duck_rows(odd_root, R.BASKET_VALUES_SQL):
        groups.setdefault((store, year), []).append(value)
    assert set(got) == set(groups)
    for key, values in groups.items():
        n, p50, p90 = got[key]
        assert n == len(values)
        present = [v for v in values if v is not None]
        for q, est in ((0.5, p50), (0.9, p90)):
            lo = _exact_quantile(present, max(q - 0.01, 0))
            hi = _exact_quantile(present, min(q + 0.01, 1))
            assert lo - 1e-6 <= est <= hi + 1e-6, (key, q, est, lo, hi)


def test_rollup_over_other_dimensions(spark, odd_root):
    from shelfwise.operators import reports as RO
    from shelfwise.plans.reports import _weekly
    got = RO.revenue_expense_rollup(_weekly(spark, odd_root), by=("yr_num", "store_key"))
    sql = R.WEEKLY_ROWS_SQL + """
        SELECT yr_num, store_key, CAST(grouping(yr_num) + grouping(store_key) AS INT),
               sum(total_sales_amt), sum(total_weekly_cost),
               sum(total_sales_amt) - sum(total_weekly_cost)
        FROM weekly GROUP BY ROLLUP (yr_num, store_key)"""
    check_against_sql(got, odd_root, sql)
