"""Results that depend on what an earlier run left behind, or on files that change while a process lives."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwatch import runs
from shelfwatch.jobs.weekly import Exporter, run_groups
from shelfwatch.plans.quality import RELATIONS, join_coverage_audit
from shelfwatch.sources.remote import first_integer_column
from shelfwatch.sources.schemas import SCHEMAS
from shelfwatch.sources.tables import SchemaMismatch, declared_table_counts

from .conftest import data_dir, make


def _copy(spark, folder, changed):
    """A folder with the smallest tables, some of them changed."""
    for name in SCHEMAS:
        df = spark.read.parquet(str(data_dir() / "sf0.001" / f"{name}.parquet"))
        changed.get(name, lambda x: x)(df).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_merging_a_later_batch_keeps_what_is_stored(spark, tmp_path):
    whole = str(data_dir() / "sf0.001")
    late = _copy(spark, tmp_path / "late", {
        "listings": lambda x: x.where("link_date >= '2025-01-01'"),
        "daily_product_sales": lambda x: x.where("sold_on >= '2025-01-01'"),
        "link_events": lambda x: x.where("eventdatepst < '2024-09-01'"),
    })
    for name in ("brand_state_first_link_merge", "brand_activity_span_merge", "listing_link_state_merge"):
        merge, out = getattr(runs, name), str(tmp_path / name)
        first = sorted(map(str, merge(spark, whole, out_dir=out).collect()))
        assert sorted(map(str, merge(spark, late, out_dir=out).collect())) == first


def test_backfills_return_only_their_own_run_dates(spark, tmp_path):
    source, column = str(data_dir() / "sf0.001"), {"brand_share_alerts_backfill": "week", "new_store_alerts_backfill": "run_date"}
    for name, day in column.items():
        backfill, out = getattr(runs, name), str(tmp_path / name)
        backfill(spark, source, first="2024-12-16", last="2025-01-13", out_dir=out)
        found = {r[0] for r in backfill(spark, source, first="2024-12-18", last="2025-01-08", out_dir=out).select(day).distinct().collect()}
        assert found <= {dt.date(2024, 12, 18) + dt.timedelta(days=7 * i) for i in range(4)}


def test_schema_faults_are_found_in_files_that_change(spark, tmp_path):
    folder = _copy(spark, tmp_path / "t", {})
    assert runs.chain_sizes(spark, folder).count() >= 0
    _copy(spark, tmp_path / "t", {"stores": lambda x: x.drop("company_id")})
    with pytest.raises(SchemaMismatch, match="stores"):
        runs.chain_sizes(spark, folder).count()
    _copy(spark, tmp_path / "t", {"categories": lambda x: x.withColumn("category_id", F.lit("x7"))})
    with pytest.raises(Exception, match="categories"):
        declared_table_counts(spark, folder).collect()


def test_no_report_of_a_failed_group_is_listed(spark, tmp_path):
    exporter = Exporter(spark, str(tmp_path), dt.date(2025, 1, 13))
    exporter.export = lambda name, df: exporter._open.append((name, df))

    def failing():
        exporter.export("first", 1)
        raise ValueError("made up for the test")

    assert [name for name, _ in run_groups(exporter, [("a", failing), ("b", lambda: exporter.export("second", 2))])] == ["a"]
    assert [r.report for r in exporter.manifest().collect()] == ["second"]


def test_every_relation_has_a_row(spark):
    empty = {name: make(spark, name, []) for name in SCHEMAS}
    rows = join_coverage_audit(empty).collect()
    assert len(rows) == len(RELATIONS) and all(tuple(r)[1:] == (0, 0, 0) for r in rows)


def test_integer_column_to_split_reads_by():
    assert first_integer_column("daily_product_sales") == "insights_product_key"
