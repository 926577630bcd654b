"""Size-checked broadcast of derived join sides."""

import pytest

from shelfwatch import runs
from shelfwatch.operators.broadcast import checked_broadcast, measured_bytes, merged, parse_bytes
from shelfwatch.plans import brands
from shelfwatch.sources.tables import Tables

from .conftest import RUN_DATE, data_dir


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


@pytest.mark.parametrize(
    "text,value",
    [("10485760", 10485760), ("10MB", 10 << 20), ("32m", 32 << 20), ("1g", 1 << 30), ("-1", -1), ("512b", 512)],
)
def test_parse_bytes(text, value):
    assert parse_bytes(text) == value


def test_parse_bytes_rejects_unknown_units():
    with pytest.raises(ValueError):
        parse_bytes("10 parsecs")


def test_measured_bytes_counts_words_and_string_lengths(spark):
    # Odd rows: NULL strings, an empty string, multi-byte characters.
    rows = [("ab", 1), (None, 2), ("", None), ("ééé", 4), ("x" * 17, 5)]
    df = spark.createDataFrame(rows, "s string, n bigint")
    by_hand = 0
    for s, _ in rows:
        size = len(s.encode()) if s is not None else 0
        by_hand += 8 + 8 * 2 + -(-size // 8) * 8
    assert measured_bytes(df) == by_hand
    assert measured_bytes(df.where("false")) == 0


def test_checked_broadcast_hints_only_under_the_limit(spark):
    df = spark.range(1000).selectExpr("id", "cast(id as string) as s")
    small = checked_broadcast(df)
    assert _hinted(small)
    large = checked_broadcast(df, max_bytes=1000)
    assert not _hinted(large)
    assert sorted(large.collect()) == sorted(df.collect()) == sorted(small.collect())


def test_gained_and_lost_stores_agree_with_and_without_the_measured_side(spark):
    source = str(data_dir() / "sf0.01")
    t = Tables(spark, source)
    alerts = brands.alert_triples(t.daily_product_sales, t.dim_product, RUN_DATE)
    lazy_gained = brands.gained_stores(alerts, t.dim_product, t.receipt_lines, RUN_DATE)
    lazy_lost = brands.lost_stores(alerts, t.dim_product, t.receipt_lines, RUN_DATE)
    measured_gained = runs.gained_stores(spark, source, as_of=RUN_DATE)
    measured_lost = runs.lost_stores(spark, source, as_of=RUN_DATE)
    assert sorted(measured_gained.collect()) == sorted(lazy_gained.collect())
    assert sorted(measured_lost.collect()) == sorted(lazy_lost.collect())
    assert lazy_gained.count() > 0 and lazy_lost.count() > 0


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_merged_sides_are_joined_without_a_broadcast(spark, how):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, x string")
    other = spark.createDataFrame([(1,), (3,), (None,)], "k long")
    got, plain = merged(df, other, "k", how), df.join(other, "k", how)
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.collect()))
    assert "Broadcast" not in got._jdf.queryExecution().executedPlan().toString()
