"""Landing gate and raw CSV loads compared with equivalent SQL."""

from __future__ import annotations

import pytest

from shelfwise.plans import feeds as FE
from tests.oracle import check_against_sql


@pytest.mark.parametrize("which", ["small", "odd"])
def test_manifest(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    check_against_sql(FE.feed_file_manifest(spark, root), root, FE.FEED_FILE_MANIFEST_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_readiness(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    check_against_sql(FE.feed_readiness(spark, root), root, FE.FEED_READINESS_SQL)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_arrival_lateness(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    check_against_sql(FE.feed_arrival_lateness(spark, root), root, FE.FEED_ARRIVAL_LATENESS_SQL)


@pytest.mark.parametrize("job,sql", [
    (FE.sales_feed_load, FE.SALES_FEED_LOAD_SQL),
    (FE.inventory_feed_load, FE.INVENTORY_FEED_LOAD_SQL),
    (FE.feed_quality_report, FE.FEED_QUALITY_REPORT_SQL),
], ids=["sales", "inventory", "report"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_feed_loads(spark, small_root, odd_root, job, sql, which):
    root = small_root if which == "small" else odd_root
    check_against_sql(job(spark, root), root, sql)
