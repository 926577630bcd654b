"""Streams over split input with restarts, and stored tables merged in batches."""

import datetime as dt
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfwatch.plans import novelty, reviews, stored
from shelfwatch.plans import brands as brand_plans
from shelfwatch.sources.tables import Tables
from shelfwatch.streaming import jobs as streaming

from .conftest import data_dir, make


def _split_table(table: str, folder: Path, parts: int, seed: int = 7, repeat_some: bool = False) -> None:
    """Write the sf0.01 rows of ``table`` as ``parts`` shuffled files in ``folder``."""
    rows = pq.read_table(data_dir() / "sf0.01" / f"{table}.parquet")
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    chunk = (len(order) + parts - 1) // parts
    folder.mkdir(parents=True, exist_ok=True)
    for i in range(parts):
        idx = order[i * chunk:(i + 1) * chunk]
        if repeat_some and i > 0:
            idx = idx + order[: 50]  # lines re-sent from the first file
        pq.write_table(rows.take(idx), folder / f"{table}-{i:03d}.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is None, str(v)) for v in row])


def test_unlink_counts_survive_restart_without_double_counting(spark, tmp_path):
    src = tmp_path / "in"
    _split_table("link_events", src, 6)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    first = sorted(src.glob("*.parquet"))
    # The stream first sees half of the files, stops, and restarts after the rest land.
    hidden = tmp_path / "later"
    hidden.mkdir()
    for f in first[3:]:
        f.rename(hidden / f.name)
    events = streaming.read_stream(spark, str(src), "link_events", max_files_per_trigger=1)
    streaming.start_unlink_daily_counts(events, sink, ckpt).awaitTermination()
    for f in hidden.iterdir():
        f.rename(src / f.name)
    events = streaming.read_stream(spark, str(src), "link_events", max_files_per_trigger=1)
    streaming.start_unlink_daily_counts(events, sink, ckpt).awaitTermination()
    events = streaming.read_stream(spark, str(src), "link_events", max_files_per_trigger=1)
    streaming.start_unlink_daily_counts(events, sink, ckpt).awaitTermination()

    got = _rows(streaming.unlink_daily_counts(spark, sink))
    table = Tables(spark, str(data_dir() / "sf0.01")).link_events
    want = _rows(
        table.where(F.col("action") == "Unlink")
        .groupBy(F.to_date("eventdatepst").alias("d"), "unlinksource")
        .agg(F.count(F.lit(1)))
    )
    assert got == want
    assert spark.read.parquet(sink).select("batch_id").distinct().count() == 6


def test_unlink_enrichment_stream_writes_each_row_once(spark, tmp_path):
    src = tmp_path / "in"
    _split_table("link_events", src, 3)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    t = Tables(spark, str(data_dir() / "sf0.01"))
    for _ in range(2):
        events = streaming.read_stream(spark, str(src), "link_events", max_files_per_trigger=1)
        streaming.start_unlink_enrichment(
            events, t.listings, t.products, t.app_users, t.brands, t.stores, sink, ckpt
        ).awaitTermination()
    got = _rows(spark.read.parquet(sink).select(*reviews.UNLINK_COLUMNS))
    want = _rows(reviews.enrich_unlinks(t.link_events, t.listings, t.products, t.app_users, t.brands, t.stores))
    assert got == want


def _brute_sessions(events, gap):
    by_user = {}
    for user, time, action in events:
        if user is not None:
            by_user.setdefault(user, []).append((time, action))
    out = set()
    for user, items in by_user.items():
        items.sort(key=lambda item: item[0])
        start = last = items[0][0]
        count = unlinks = 0
        for time, action in items:
            if time - last > gap:
                out.add((user, start, last, count, unlinks))
                start, count, unlinks = time, 0, 0
            last = time
            count += 1
            unlinks += action == "Unlink"
        out.add((user, start, last, count, unlinks))
    return out


def test_sessions_match_a_brute_force_walk(spark):
    base = dt.datetime(2025, 1, 6, 9)
    gap = dt.timedelta(minutes=30)
    rows = []
    rng = random.Random(3)
    for i in range(400):
        user = rng.choice([1, 2, 3, None])
        minutes = rng.choice([0, 5, 29, 30, 31, 45, 90, 600])
        base = base + dt.timedelta(minutes=minutes, seconds=rng.choice([0, 0, 1]))
        rows.append({"id": i, "userid": user, "eventdatepst": base, "importedproductid": 1,
                     "action": rng.choice(["Link", "Unlink", None])})
    # Exact gaps of 30 minutes continue a session; equal times share one; one event before 1970.
    rows.append({"id": 900, "userid": 1, "eventdatepst": dt.datetime(1969, 12, 31, 23, 50), "importedproductid": 1, "action": "Link"})
    rows.append({"id": 901, "userid": 1, "eventdatepst": dt.datetime(1970, 1, 1, 0, 20), "importedproductid": 1, "action": "Link"})
    rng.shuffle(rows)
    events = make(spark, "link_events", rows)
    got = {tuple(r) for r in streaming.reviewer_work_sessions(events, 30).collect()}
    want = _brute_sessions([(r["userid"], r["eventdatepst"], r["action"]) for r in rows], gap)
    assert got == want


def test_sessions_from_stream_chunks_equal_batch_sessions(spark, tmp_path):
    src = tmp_path / "in"
    _split_table("link_events", src, 5)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    events = streaming.read_stream(spark, str(src), "link_events", max_files_per_trigger=1)
    streaming.start_session_chunks(events, sink, ckpt).awaitTermination()
    got = _rows(streaming.sessions_from_sink(spark, sink))
    want = _rows(streaming.reviewer_work_sessions(Tables(spark, str(data_dir() / "sf0.01")).link_events))
    assert got == want


def _batches(df, n, key):
    return [df.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]


def test_first_link_store_merges_batches_in_any_order(spark, tmp_path):
    t = Tables(spark, str(data_dir() / "sf0.01"))
    path = str(tmp_path / "first_links")
    parts = _batches(t.listings, 4, "imported_product_id")
    for i in (2, 0, 3, 1, 2):
        stored.merge_first_links(parts[i], t.products, t.dim_brand, t.stores, path)
    got = _rows(stored.first_links(spark, path))
    want = _rows(novelty.brand_state_first_link(t.listings, t.products, t.dim_brand, t.stores).select(
        "state", "brand", "first_link_date"))
    assert got == want
    stored.merge_first_links(parts[1], t.products, t.dim_brand, t.stores, path)
    assert _rows(stored.first_links(spark, path)) == want


def test_activity_span_store_takes_late_batches(spark, tmp_path):
    t = Tables(spark, str(data_dir() / "sf0.01"))
    path = str(tmp_path / "spans")
    daily = t.daily_product_sales
    recent = daily.where(F.col("sold_on") >= F.lit(dt.date(2024, 12, 1)))
    old = daily.where(F.col("sold_on") < F.lit(dt.date(2024, 12, 1)))
    stored.merge_activity_span(recent, t.dim_product, path)
    stored.merge_activity_span(old, t.dim_product, path)
    stored.merge_activity_span(recent, t.dim_product, path)
    got = _rows(stored.activity_spans(spark, path))
    want = _rows(brand_plans.brand_activity_span(daily, t.dim_product).drop("days_sold"))
    assert got == want


def test_link_state_ignores_late_older_events(spark, tmp_path):
    t = Tables(spark, str(data_dir() / "sf0.01"))
    path = str(tmp_path / "link_state")
    events = t.link_events
    newest_first = _batches(events, 3, "id")
    for i, part in enumerate(reversed(newest_first)):
        stored.merge_link_state(part, path)
    got = _rows(stored.link_states(spark, path))
    want = _rows(reviews.listing_last_action(events).drop("event_count", "unlink_count"))
    assert got == want


def test_default_stream_state_is_kept_per_source(spark):
    from shelfwatch import runs

    small = _rows(runs.unlink_stream_daily_counts(spark, str(data_dir() / "sf0.001")))
    larger = _rows(runs.unlink_stream_daily_counts(spark, str(data_dir() / "sf0.01")))
    again = _rows(runs.unlink_stream_daily_counts(spark, str(data_dir() / "sf0.01")))
    table = Tables(spark, str(data_dir() / "sf0.01")).link_events
    want = _rows(streaming.count_unlinks_per_day(table))
    assert larger == want and again == want and small != larger


def test_streams_read_directory_tables_and_start_empty(spark, tmp_path):
    from shelfwatch import runs

    source = tmp_path / "tables"
    events = Tables(spark, str(data_dir() / "sf0.01")).link_events
    events.repartition(4).write.parquet(str(source / "link_events.parquet"))
    got = _rows(runs.unlink_stream_daily_counts(spark, str(source), out_dir=str(tmp_path / "state")))
    assert got == _rows(streaming.count_unlinks_per_day(events))

    empty = tmp_path / "empty"
    events.limit(0).write.parquet(str(empty / "link_events.parquet"))
    counts = runs.unlink_stream_daily_counts(spark, str(empty), out_dir=str(tmp_path / "empty_state"))
    assert counts.count() == 0 and counts.columns == ["event_date", "unlinksource", "unlink_events"]
    sessions = runs.reviewer_work_sessions(spark, str(empty), out_dir=str(tmp_path / "empty_sessions"))
    assert sessions.count() == 0
