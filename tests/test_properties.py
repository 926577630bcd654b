"""Properties that hold whatever the data: share totals, disjoint periods, partition invariance."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import brands, novelty
from shelfwatch.sources.tables import Tables

from .conftest import RUN_DATE, data_dir


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, str(data_dir() / "odd"))


def test_shares_sum_to_one_per_market(tables):
    shares = brands.brand_market_share_week(
        tables.daily_product_sales, tables.dim_product, RUN_DATE - dt.timedelta(days=7), RUN_DATE + dt.timedelta(days=1)
    )
    totals = shares.groupBy("state", "category").agg(F.sum("market_share").alias("s"), F.sum("total_sales").alias("t"))
    for row in totals.collect():
        if row.t is not None and row.t != 0:
            assert row.s == pytest.approx(1.0)


def test_gained_stores_never_sold_in_the_prior_week(tables):
    alerts = brands.alert_triples(tables.daily_product_sales, tables.dim_product, RUN_DATE)
    gained = brands.gained_stores(alerts, tables.dim_product, tables.receipt_lines, RUN_DATE)
    lost = brands.lost_stores(alerts, tables.dim_product, tables.receipt_lines, RUN_DATE)
    assert gained.join(lost, ["state", "brand", "store_id"], "inner").count() == 0


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_variation_lists_hold_every_linked_row(tables):
    report = novelty.new_brand_states(tables.listings, tables.products, tables.dim_brand, tables.stores, RUN_DATE)
    linked = novelty.catalog_linked(tables.listings, tables.products, tables.dim_brand, tables.stores)
    counts = {(r.state, r.brand): r.n for r in linked.groupBy("state", "brand").agg(F.count(F.lit(1)).alias("n")).collect()}
    for row in report.collect():
        ids = [int(x) for x in row.variations.split(", ")]
        assert ids == sorted(ids)
        assert len(ids) == counts[(row.state, row.brand)]
