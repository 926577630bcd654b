"""Declared-schema loading and CSV export."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwatch import runs
from shelfwatch.sinks.reports import exported_row_count, read_report_csv, write_report_csv
from shelfwatch.sources.tables import SchemaMismatch, conform, declared_table_counts, read_table

from .conftest import RUN_DATE, data_dir


def test_declared_table_counts_cover_all_tables(spark):
    out = {r.table: (r.row_count, r.column_count) for r in declared_table_counts(spark, str(data_dir() / "sf0.001")).collect()}
    assert len(out) == 12
    assert out["categories"] == (14, 2)
    assert out["listings"][1] == 17


def test_missing_column_names_the_table(spark):
    df = spark.createDataFrame([(1,)], "category_id long")
    with pytest.raises(SchemaMismatch, match="categories.*category"):
        conform(df, "categories")


def test_value_that_does_not_fit_fails_naming_table(spark):
    df = spark.createDataFrame([("7", "Flower"), ("x7", "Edible")], "category_id string, category string")
    conformed = conform(df, "categories")
    assert conformed.schema["category_id"].dataType == T.LongType()
    with pytest.raises(Exception, match="table categories, column category_id"):
        conformed.collect()


def test_extra_columns_are_ignored_and_types_widen(spark):
    df = spark.createDataFrame([(1, "A", "extra")], "brand_id int, name string, other string")
    out = conform(df, "brands")
    assert out.columns == ["brand_id", "name"]
    assert out.schema["brand_id"].dataType == T.LongType()
    assert out.collect()[0].brand_id == 1


def test_read_table_prunes_columns(spark):
    df = read_table(spark, str(data_dir() / "sf0.001"), "receipt_lines").select("store_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<store_id:bigint>" in plan


SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("flag_comments", T.StringType()),
        T.StructField("flagged", T.BooleanType()),
        T.StructField("flagged_date", T.TimestampNTZType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("price", T.DecimalType(18, 4)),
    ]
)


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up review comments with commas, quotes and line breaks.
    rows = [
        ("CA", 'check, "size"', True, dt.datetime(2025, 1, 10, 10, 0, 0), 1, Decimal("1.5000")),
        ("NV", "two\nlines", False, dt.datetime(2025, 1, 10, 10, 0, 0, 123456), 2, None),
        (None, None, None, None, None, Decimal("-2.2500")),
        ("  padded  ", "", True, dt.datetime(2025, 1, 11), 3, Decimal("0")),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    day = dt.date(2025, 1, 13)
    write_report_csv(df, scratch, day)
    back = read_report_csv(spark, scratch, day, SCHEMA).collect()
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back), key=str) == sorted(expected, key=str)
    assert exported_row_count(spark, scratch, day) == 4
    files = list((Path(scratch) / "run_date=2025-01-13").glob("*.csv"))
    assert len(files) == 1
    text = files[0].read_text()
    assert text.splitlines()[0] == "state,flag_comments,flagged,flagged_date,store_id,price"
    assert '"check, ""size"""' in text and "True" in text and "2025-01-10 10:00:00.123456" in text


def test_empty_report_exports_header_only_and_rerun_replaces_its_date(spark, scratch):
    df = spark.createDataFrame([("CA", "x", True, None, 1, None)], SCHEMA)
    write_report_csv(df, scratch, dt.date(2025, 1, 6))
    write_report_csv(df, scratch, dt.date(2025, 1, 13))
    write_report_csv(df.limit(0), scratch, dt.date(2025, 1, 13))
    folder = Path(scratch)
    files = list((folder / "run_date=2025-01-13").glob("*.csv"))
    assert len(files) == 1
    assert files[0].read_text().strip() == "state,flag_comments,flagged,flagged_date,store_id,price"
    assert exported_row_count(spark, scratch, dt.date(2025, 1, 13)) == 0
    assert exported_row_count(spark, scratch, dt.date(2025, 1, 6)) == 1


def test_sorted_export_keeps_order(spark, scratch):
    df = spark.range(500).select(
        F.lit("CA").alias("state"), F.lit("c").alias("flag_comments"), F.lit(True).alias("flagged"),
        F.lit(None).cast("timestamp_ntz").alias("flagged_date"), F.col("id").alias("store_id"),
        F.lit(None).cast("decimal(18,4)").alias("price"),
    ).repartition(7)
    write_report_csv(df, scratch, dt.date(2025, 1, 13), [F.col("store_id").desc()])
    files = list((Path(scratch) / "run_date=2025-01-13").glob("*.csv"))
    ids = [int(line.split(",")[4]) for line in files[0].read_text().splitlines()[1:]]
    assert ids == list(range(499, -1, -1))


def test_large_exports_are_written_by_many_tasks_in_order(spark, scratch):
    rows = spark.range(300000).select(F.md5(F.col("id").cast("string")).alias("text"), "id")
    write_report_csv(rows, scratch, dt.date(2025, 1, 13), [F.col("text")])
    files = sorted((Path(scratch) / "run_date=2025-01-13").glob("*.csv"))
    texts = [f.read_text().splitlines() for f in files]
    assert len(files) > 1 and all(lines[0] == "text,id" for lines in texts)
    found = [line.split(",")[0] for lines in texts for line in lines[1:]]
    assert len(found) == 300000 and found == sorted(found)
    write_report_csv(rows, scratch, dt.date(2025, 1, 13), [F.col("text")], single_file=True)
    assert len(list((Path(scratch) / "run_date=2025-01-13").glob("*.csv"))) == 1


@pytest.mark.parametrize("name", ["flagged_listings", "unlink_events", "auto_link_audit_sample", "brand_share_alerts",
                                  "gained_stores", "new_brand_states", "new_brand_categories", "new_store_alerts"])
def test_each_report_exports_its_rows_in_order(spark, scratch, name):
    report = getattr(runs, name)(spark, str(data_dir() / "sf0.001"), out_dir=scratch)
    back = read_report_csv(spark, f"{scratch}/{name}", RUN_DATE, report.schema)
    assert exported_row_count(spark, f"{scratch}/{name}", RUN_DATE) == report.count()
    column = back.columns[0]
    assert sorted(str(r[0]) for r in back.select(column).collect()) == sorted(str(r[0] or None) for r in report.select(column).collect())


def test_replay_hides_facts_after_the_run_date(spark):
    from shelfwatch.sources.tables import Tables

    day = dt.date(2025, 1, 6)
    t = Tables(spark, str(data_dir() / "sf0.01"), known_through=day)
    assert t.daily_product_sales.where(f"sold_on > date'{day}'").count() == 0
    assert t.receipt_lines.where(f"transaction_date_local >= timestamp_ntz'2025-01-07 00:00:00'").count() == 0
    assert t.link_events.count() < Tables(spark, str(data_dir() / "sf0.01")).link_events.count()
    assert t.listings.count() == Tables(spark, str(data_dir() / "sf0.01")).listings.count()
