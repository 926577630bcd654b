"""Link and flag states of listings replayed from snapshots and events, worked out by hand."""

from shelfwatch.plans.history import listing_flag_periods, listing_state_as_of

from .conftest import d, make, ts


def _snapshot(day, listing, product=None, flagged=None, at=None):
    return {"snapshot_date": d(day), "imported_product_id": listing, "store_id": 1, "product_id": product, "flagged": flagged, "flagged_date": at and ts(at)}


def _event(number, at, listing, action, product=None):
    return {"id": number, "eventdatepst": ts(at), "importedproductid": listing, "action": action, "productid": product}


SNAPSHOTS = [
    _snapshot("2025-01-01", 1, 10), _snapshot("2025-01-01", 2, 20), _snapshot("2025-01-01", 3, 30), _snapshot("2025-01-01", 3, 31),
    _snapshot("2025-01-01", 3, None), _snapshot("2025-01-01", 4, 40), _snapshot("2024-12-25", 9, 90), _snapshot("2025-01-08", 1, 99), _snapshot("2025-01-08", 8, 80),
]
EVENTS = [
    _event(1, "2024-12-31 23:59:59", 1, "Unlink"),  # before the snapshot
    _event(2, "2025-01-01 00:00:00", 2, "Unlink", 20),
    _event(3, "2025-01-05 23:59:59", 4, "Link", 41),
    _event(4, "2025-01-05 23:59:59", 4, "Link", 42),  # same time, later id
    _event(5, "2025-01-06 00:00:00", 4, "Unlink"),  # after the day
    _event(6, "2025-01-02 00:00:00", 1, "unlink"),  # not an action that counts
    _event(7, "2025-01-02 00:00:00", 1, None),
    _event(8, "2025-01-03 00:00:00", 5, "Link", 50),  # in no snapshot
]


def _states(spark, snapshots, events, day):
    out = listing_state_as_of(make(spark, "listing_snapshots", snapshots), make(spark, "link_events", events), d(day)).collect()
    return {r.imported_product_id: (r.product_id, r.linked, r.last_event_time) for r in out}


def test_state_is_the_last_snapshot_with_later_events_replayed(spark):
    expected = {
        1: (10, True, None), 2: (None, False, ts("2025-01-01 00:00:00")), 3: (31, True, None),
        4: (42, True, ts("2025-01-05 23:59:59")), 5: (50, True, ts("2025-01-03 00:00:00")),
    }
    assert _states(spark, SNAPSHOTS, EVENTS, "2025-01-05") == expected
    known = [s for s in SNAPSHOTS if s["snapshot_date"] <= d("2025-01-05")], [e for e in EVENTS if e["eventdatepst"] < ts("2025-01-06")]
    assert _states(spark, *known, "2025-01-05") == expected
    assert _states(spark, SNAPSHOTS[::-1] * 2, EVENTS[::-1], "2025-01-05") == expected


def test_state_without_an_earlier_snapshot(spark):
    assert _states(spark, SNAPSHOTS, EVENTS, "2024-12-24") == {}
    late = [s for s in SNAPSHOTS if s["snapshot_date"] > d("2025-01-05")]
    assert _states(spark, late, EVENTS, "2025-01-02") == {1: (None, False, ts("2024-12-31 23:59:59")), 2: (None, False, ts("2025-01-01 00:00:00"))}
    assert _states(spark, [], [], "2025-01-02") == {}


def test_flag_periods_follow_the_snapshots_not_the_days(spark):
    days = ["2025-01-01", "2025-01-02", "2025-01-20", "2025-01-21"]
    rows = [_snapshot(day, 99) for day in days]
    rows += [_snapshot(days[0], 1, flagged=True, at="2024-12-30 10:00"), _snapshot(days[1], 1, flagged=True, at="2024-12-30 09:00"),
             _snapshot(days[1], 1, flagged=True, at="2024-12-30 09:00"), _snapshot(days[2], 1, flagged=True), _snapshot(days[3], 1, flagged=False)]
    # Listing 2 is missing from one snapshot, 3 has a null flag in one, 4 is flagged by one of two rows.
    rows += [_snapshot(days[0], 2, flagged=True), _snapshot(days[2], 2, flagged=True), _snapshot(days[3], 2, flagged=True)]
    rows += [_snapshot(days[0], 3, flagged=None), _snapshot(days[3], 3, flagged=True)]
    rows += [_snapshot(days[1], 4, flagged=False, at="2024-01-01 00:00"), _snapshot(days[1], 4, flagged=True, at="2025-01-01 00:00")]
    out = sorted(map(tuple, listing_flag_periods(make(spark, "listing_snapshots", rows)).collect()))
    day = [d(x) for x in days]
    assert out == [
        (1, day[0], day[2], day[3], ts("2024-12-30 09:00")),
        (2, day[0], day[0], day[1], None),
        (2, day[2], day[3], None, None),
        (3, day[3], day[3], None, None),
        (4, day[1], day[1], day[2], ts("2025-01-01 00:00")),
    ]
