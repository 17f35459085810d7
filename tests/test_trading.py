"""Stock balances and trading patterns, compared with equivalent SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.trading import assortment_gaps
from shelfwise.plans import trading as T
from tests.oracle import check_against_sql

CASES = [
    (T.asof_stock_match, T.ASOF_STOCK_MATCH_SQL),
    (T.stock_reconciliation, T.STOCK_RECONCILIATION_SQL),
    (T.reorder_levels, T.REORDER_LEVELS_SQL),
    (T.price_response, T.PRICE_RESPONSE_SQL),
    (T.store_performance_breaks, T.STORE_PERFORMANCE_BREAKS_SQL),
    (T.assortment_gaps, T.ASSORTMENT_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    assert check_against_sql(job(spark, root), root, sql)


def test_gaps_of_three_stores(spark):
    """Store 1 sells only product 1; store 2 sells both products equally; store 3 shares nothing with them."""
    lines = spark.createDataFrame([(1, 1, 100), (2, 1, 30), (2, 2, 30), (3, 3, 50), (2, 4, -5), (None, 2, 9)],
                                  "store_key long, prod_key long, sales_amt long").withColumn("sales_amt", F.col("sales_amt").cast("decimal(18,2)"))
    products = spark.createDataFrame([(1, None), (2, False), (3, False), (4, False)], "prod_key long, discontinued_flg boolean")
    shops = spark.createDataFrame([(1, None), (2, None), (3, None)], "store_key long, closed_dt date")
    found = assortment_gaps(lines, products, shops).collect()
    assert [(r.store_key, r.prod_key, r.n_stores) for r in found] == [(1, 2, 1)]
    assert found[0].expected_revenue == pytest.approx(50)
    assert assortment_gaps(lines, products.where("prod_key <> 2"), shops).count() == 0
    assert assortment_gaps(lines, products, shops.where("store_key <> 1")).count() == 0
    assert assortment_gaps(lines.limit(0), products, shops).count() == 0
