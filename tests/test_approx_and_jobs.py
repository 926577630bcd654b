"""Approximate analytics against exact counts, and the exporting jobs."""

import datetime as dt
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfwatch import runs
from shelfwatch.jobs import weekly
from shelfwatch.plans import brands, quality, sales
from shelfwatch.sources.tables import Tables

from .conftest import INTERNAL_DOMAIN, RUN_DATE, URL_PREFIX, data_dir

D = RUN_DATE


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, str(data_dir() / "sf0.01"))


def _within(pairs, close=0.05, worst=0.20, share=0.99):
    errors = [abs(est - exact) / exact for est, exact in pairs]
    assert errors, "no rows"
    assert max(errors) <= worst
    assert sum(e <= close for e in errors) >= share * len(errors)


def test_approx_receipts_per_store(tables):
    approx = {r.store_id: (r.receipts_estimate, r.line_count) for r in sales.approx_receipts_per_store(tables.receipt_lines, D).collect()}
    window = tables.receipt_lines.where(
        F.col("store_id").isNotNull()
        & (F.col("transaction_date_local") >= F.lit(dt.datetime(2024, 12, 14)))
        & (F.col("transaction_date_local") <= F.lit(dt.datetime(2025, 1, 12)))
    )
    exact = {
        r.store_id: (r.n, r.lines)
        for r in window.groupBy("store_id").agg(F.count_distinct("receipt_id").alias("n"), F.count(F.lit(1)).alias("lines")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(approx[k][1] == exact[k][1] and approx[k][0] >= 1 for k in exact)
    _within([(approx[k][0], exact[k][0]) for k in exact])


def test_approx_shoppers_per_state_week(tables):
    approx = {(r.week_start, r.state): r.shoppers_estimate for r in sales.approx_shoppers_per_state_week(tables.receipt_lines).collect()}
    lines = tables.receipt_lines.where(F.col("state").isNotNull() & F.col("customer_key").isNotNull())
    exact = {
        (r.w, r.state): r.n
        for r in lines.groupBy(F.trunc(F.to_date("transaction_date_local"), "week").alias("w"), "state")
        .agg(F.count_distinct("customer_key").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    _within([(approx[k], exact[k]) for k in exact])


def test_approx_brand_store_reach(tables):
    exact = {(r.week_start, r.state, r.brand): r.store_count for r in brands.brand_store_reach(tables.receipt_lines, tables.dim_product).collect()}
    approx = {
        (r.week_start, r.state, r.brand): r.stores_estimate
        for r in brands.approx_brand_store_reach(tables.receipt_lines, tables.dim_product).collect()
    }
    assert approx.keys() == exact.keys()
    _within([(approx[k], exact[k]) for k in exact])


def test_approx_receipt_value_quantiles(tables):
    out = {r.state: r for r in sales.approx_receipt_value_quantiles(tables.receipt_lines, D).collect()}
    window = tables.receipt_lines.where(
        F.col("state").isNotNull()
        & (F.col("transaction_date_local") >= F.lit(dt.datetime(2024, 12, 14)))
        & (F.col("transaction_date_local") <= F.lit(dt.datetime(2025, 1, 12)))
    )
    values = {}
    for r in window.groupBy("state", "receipt_id").agg(F.sum(F.col("base_price") - F.col("discount")).alias("v")).collect():
        if r.v is not None:
            values.setdefault(r.state, []).append(float(r.v))
    assert out.keys() == values.keys()
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        assert out[state].receipts == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, out[state].p50), (0.9, out[state].p90)):
            target = math.ceil(q * n)
            lo, hi = vals[max(0, target - 1 - slack)], vals[min(n - 1, target - 1 + slack)]
            assert lo <= got <= hi


def test_quarantine_and_clean_lines_partition_the_input(tables):
    quarantined = quality.receipt_line_quarantine(tables.receipt_lines, tables.stores, tables.dim_product)
    clean = quality.clean_receipt_lines(tables.receipt_lines, tables.stores, tables.dim_product)
    both = quarantined.drop("reason").unionByName(clean)
    assert both.exceptAll(tables.receipt_lines).count() == 0
    assert tables.receipt_lines.exceptAll(both).count() == 0
    reasons = {r.reason for r in quarantined.select("reason").distinct().collect()}
    assert reasons <= set(quality.QUARANTINE_REASONS) and "duplicate" in reasons


def test_weekly_batch_exports_all_reports_and_reruns_cleanly(spark, tables, tmp_path):
    out = str(tmp_path / "exports")
    first = {r.report: (r.row_count, r.has_rows) for r in weekly.weekly_monitoring_batch(
        spark, tables, out, D, INTERNAL_DOMAIN, URL_PREFIX).collect()}
    assert list(first) == list(weekly._REPORT_ORDER)
    again = {r.report: (r.row_count, r.has_rows) for r in weekly.weekly_monitoring_batch(
        spark, tables, out, D, INTERNAL_DOMAIN, URL_PREFIX).collect()}
    assert first == again
    for name, (count, _) in first.items():
        files = list(Path(out, name, f"run_date={D.isoformat()}").glob("*.csv"))
        assert len(files) == 1
    lazy = {r.report: (r.row_count, r.has_rows) for r in weekly.report_manifest(tables, D, INTERNAL_DOMAIN, URL_PREFIX).collect()}
    assert lazy == first


def test_failing_group_is_skipped_and_later_groups_run(spark, tables, tmp_path, monkeypatch):
    def broken(*args, **kwargs):
        raise RuntimeError("made-up failure for the test")

    monkeypatch.setattr(weekly, "audit_group", broken)
    manifest = [r.report for r in weekly.weekly_monitoring_batch(
        spark, tables, str(tmp_path), D, INTERNAL_DOMAIN, URL_PREFIX).collect()]
    assert "auto_link_audit_sample" not in manifest
    assert manifest[-1] == "new_store_alerts" and len(manifest) == 7


def test_brand_job_without_alerts_exports_header_only(spark, tables, tmp_path):
    far_future = dt.date(2031, 1, 6)
    manifest = {r.report: r.row_count for r in weekly.brand_monitoring_job(spark, tables, str(tmp_path), far_future).collect()}
    assert manifest == {"brand_share_alerts": 0, "gained_stores": 0}
    header = next(Path(tmp_path, "gained_stores", "run_date=2031-01-06").glob("*.csv")).read_text().strip()
    assert header == "state,brand,store_id,new_sales"


def test_backfill_rerun_replaces_only_its_weeks(spark, tmp_path):
    src = str(data_dir() / "sf0.01")
    out = str(tmp_path / "bf")
    stored_rows = runs.brand_share_alerts_backfill(spark, src, first="2024-12-16", last="2025-01-13", out_dir=out)
    full = spark.createDataFrame(stored_rows.collect(), stored_rows.schema)
    weeks = {r.week for r in full.select("week").distinct().collect()}
    assert weeks == {dt.date(2024, 12, 16) + dt.timedelta(days=7 * i) for i in range(5)}
    single = runs.brand_share_alerts_backfill(spark, src, first="2025-01-06", last="2025-01-06", out_dir=out)
    assert single.count() == full.where(F.col("week") == dt.date(2025, 1, 6)).count()
    assert spark.read.parquet(out).count() == full.count()
    # Each backfilled week equals the weekly alerts computed from the data known at that date.
    t = Tables(spark, src)
    for week in sorted(weeks):
        known = t.daily_product_sales.where(F.col("sold_on") <= F.lit(week))
        one = brands.brand_share_alerts(known, t.dim_product, week)
        got = full.where(F.col("week") == F.lit(week))
        assert got.exceptAll(one).count() == 0 and one.exceptAll(got).count() == 0
