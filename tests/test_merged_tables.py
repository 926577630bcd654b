"""Stored tables after batches that are empty, late, repeated, small or interrupted."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators import merge
from shelfwatch.plans import stored
from shelfwatch.plans.shoppers import brand_lines
from shelfwatch.sources.tables import Tables

from .conftest import data_dir

SCHEMA = "k long, day int"


def _merge(spark, path, rows, **more):
    merge.merge_batch(spark.createDataFrame(rows, SCHEMA), path, merge.bucket("k"), merge.by_key(["k"], merge.earliest("day")), **more)


def _read(spark, path, **more):
    return {tuple(r) for r in merge.read_stored(spark, path, SCHEMA, **more).collect()}


def _files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_empty_batches_change_nothing(spark, scratch):
    path = f"{scratch}/t"
    assert _read(spark, path) == set() and merge.unused_folders(spark, path) == []
    _merge(spark, path, [])
    assert _read(spark, path) == set()
    _merge(spark, path, [(1, 5), (2, 5)])
    _merge(spark, path, [])
    assert _read(spark, path) == {(1, 5), (2, 5)}


def test_small_batch_leaves_other_files_alone(spark, scratch):
    path = f"{scratch}/t"
    _merge(spark, path, [(k, 5) for k in range(1000)])
    before = _files(f"{path}/parts")
    _merge(spark, path, [(7, 3), (8, 9)])
    assert _read(spark, path) == {(k, 3 if k == 7 else 5) for k in range(1000)}
    assert before <= _files(f"{path}/parts") and 1 <= len(_files(f"{path}/parts") - before) <= 2
    assert merge.unused_folders(spark, path) == []
    _merge(spark, path, [(k, 5) for k in range(1000)])
    assert len(merge.unused_folders(spark, path)) == 2 and (7, 3) in _read(spark, path)


def test_interrupted_merge_can_be_repeated(spark, scratch):
    path = f"{scratch}/t"

    def fails(rows):
        raise RuntimeError("made up for the test")

    for known in (set(), {(1, 5)}):
        # The merged rows are written by then, but not published.
        with pytest.raises(RuntimeError):
            _merge(spark, path, [(1, 4), (2, 4)], summary=fails)
        assert _read(spark, path) == known
        os.makedirs(f"{path}/log/_temporary/0", exist_ok=True)
        assert _read(spark, path) == known
        _merge(spark, path, [(1, 5)])
    _merge(spark, path, [(1, 4), (2, 4)])
    assert _read(spark, path) == {(1, 4), (2, 4)}


def _batches(lines):
    """Lines in shuffled batches, some of them sent twice."""
    part = F.pmod(F.xxhash64(*lines.columns, F.lit(1)), F.lit(3))
    return [lines.where(part == 2), lines.where(part == 0), lines.where(part == 2), lines.where((part == 1) | (F.col("receipt_id") % 5 == 0))]


def test_lines_in_any_batches_give_the_same_tables(spark, scratch):
    t = Tables(spark, str(data_dir() / "sf0.001"))
    lines = t.receipt_lines
    stored.merge_daily_sales(lines, f"{scratch}/whole_sales")
    stored.merge_shopper_profiles(lines, f"{scratch}/whole_profiles")
    for batch in _batches(lines):
        stored.merge_daily_sales(batch, f"{scratch}/sales")
        stored.merge_shopper_profiles(batch, f"{scratch}/profiles")
    for read in (
        lambda name: stored.daily_sales(spark, f"{scratch}/{name}sales"),
        lambda name: stored.shopper_profiles(spark, t.shoppers, f"{scratch}/{name}profiles"),
    ):
        whole, merged = read("whole_"), read("")
        assert whole.count() == merged.count() > 0 and whole.exceptAll(merged).count() == 0


def test_late_lines_restate_their_own_day_only(spark, scratch):
    lines = Tables(spark, str(data_dir() / "sf0.001")).receipt_lines
    day = F.to_date("transaction_date_local") == F.lit(dt.date(2024, 12, 2))
    stored.merge_daily_sales(lines.where(~day), scratch)
    before = _files(f"{scratch}/parts")
    stored.merge_daily_sales(lines.where(day), scratch)
    new = _files(f"{scratch}/parts") - before
    assert new and all("_part=2024-12-02" in f for f in new)


def test_reach_of_any_range_from_daily_sketches(spark, scratch):
    t = Tables(spark, str(data_dir() / "sf0.01"))
    for batch in [*_batches(t.receipt_lines), t.receipt_lines.limit(0)]:
        stored.merge_brand_reach(batch, t.dim_product, scratch)
    bought = brand_lines(t.receipt_lines.where("customer_key is not null"), t.dim_product).withColumn("day", F.to_date("transaction_date_local"))
    for start, end in ((dt.date(2025, 1, 6), dt.date(2025, 1, 7)), (dt.date(2024, 11, 20), dt.date(2025, 1, 3)), (dt.date(2000, 1, 1), dt.date(2100, 1, 1))):
        got = {(r.state, r.brand): r.shoppers_estimate for r in stored.brand_reach(spark, scratch, start, end).collect()}
        exact = bought.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end))).groupBy("state", "brand").agg(F.count_distinct("customer_key").alias("n"))
        want = {(r.state, r.brand): r.n for r in exact.collect()}
        assert got.keys() == want.keys() and want
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
