"""Baskets, trials, switches, store origins and feed gaps, worked out by hand or by brute force."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from shelfwatch.operators.share import activity_span
from shelfwatch.plans import brands, shoppers

from .conftest import RUN_DATE, make

D = RUN_DATE
PRODUCTS = [{"insights_product_key": i, "category": "Flower", "brand": b} for i, b in enumerate(["A", "B", "a", "A ", "House Brand", None, "Z"])]


def _line(receipt, product, day=-1, hour=12, **other):
    at = dt.datetime.combine(D + dt.timedelta(days=day), dt.time(hour))
    base = {"receipt_id": receipt, "insights_product_key": product, "transaction_date_local": at, "state": "CA", "store_id": 1, "customer_key": 1,
            "base_price": Decimal(10), "discount": Decimal(0), "exclude_from_insights": 0}
    return base | other


def test_affinity_of_hand_made_baskets(spark):
    rows = [_line(1, 0), _line(1, 1), _line(1, 1), _line(1, 4), _line(1, 5), _line(2, 0), _line(3, 1), _line(4, 2), _line(4, 3),
            _line(1, 6, state="NV"), _line(5, 0, exclude_from_insights=1), _line(5, 1), _line(6, 0, state=None), _line(7, 0, exclude_from_insights=None)]
    out = shoppers.brand_affinity(make(spark, "receipt_lines", rows), make(spark, "dim_product", PRODUCTS)).collect()
    # Five baskets in CA: {A, B}, {A}, {B}, {"a", "A "}, {B}.
    assert sorted(map(tuple, out)) == [("CA", "A", "B", 1, 2, 3, pytest.approx(5 / 6)), ("CA", "A ", "a", 1, 1, 1, 5.0)]


def test_affinity_with_a_basket_that_holds_a_third_of_all_lines(spark):
    draw = random.Random(2)
    products = [{"insights_product_key": i, "category": "Oil", "brand": f"b{i}"} for i in range(120)]
    rows = [_line(0, i % 120) for i in range(700)] + [_line(draw.randrange(1, 300), int(draw.paretovariate(0.5)) % 120) for _ in range(1400)]
    held = defaultdict(set)
    for r in rows:
        held[r["receipt_id"]].add(f"b{r['insights_product_key']}")
    both = Counter(pair for basket in held.values() for pair in combinations(sorted(basket), 2))
    out = shoppers.brand_affinity(make(spark, "receipt_lines", rows).repartition(6), make(spark, "dim_product", products), wide_basket=10).collect()
    assert {(r.brand_a, r.brand_b): r.baskets_both for r in out} == both and len(out) == len(both)


def test_repeats_count_from_the_day_after_the_trial(spark):
    known = make(spark, "shoppers", [{"customer_key": i} for i in range(1, 9)])
    rows = [
        _line(1, 0, -60, 9, customer_key=1), _line(2, 0, -60, 18, customer_key=1),  # again on the same day
        _line(3, 0, -60, customer_key=2), _line(4, 0, -32, customer_key=2),  # 28 days later
        _line(5, 0, -60, customer_key=3), _line(6, 0, -31, customer_key=3),  # 29 days later
        _line(7, 0, -29, customer_key=4), _line(8, 0, -1, customer_key=4),  # trial + 28 days is the day before
        _line(9, 0, -28, customer_key=5), _line(10, 0, -2, customer_key=5),  # not yet over
        _line(11, 0, -60, customer_key=6), _line(12, 0, -50, customer_key=6, state="NV"),
        _line(13, 0, -60, customer_key=77), _line(14, 0, -60, customer_key=None),
    ]
    out = shoppers.brand_trial_repeat(make(spark, "receipt_lines", rows * 2), make(spark, "dim_product", PRODUCTS), known, D).collect()
    assert sorted(map(tuple, out)) == [("CA", "A", 5, 2, 0.4)] + [("NV", "A", 1, 0, 0.0)]


def test_switching_between_main_brands(spark):
    known = make(spark, "shoppers", [{"customer_key": i} for i in range(1, 6)])
    rows = [
        _line(1, 0, -40, customer_key=1), _line(2, 1, -40, customer_key=1, base_price=Decimal(11)), _line(3, 0, -3, customer_key=1),  # B to A
        _line(4, 1, -29, customer_key=2), _line(5, 0, -29, customer_key=2), _line(6, 0, -28, 0, customer_key=2),  # a tie, then A
        _line(7, 6, -5, customer_key=3, discount=None),  # new, and adds nothing
        _line(8, 6, -56, 0, customer_key=4), _line(9, 6, -57, customer_key=5), _line(10, 6, 0, 0, customer_key=5),  # left; outside both periods
    ]
    out = shoppers.brand_switching(make(spark, "receipt_lines", rows), make(spark, "dim_product", PRODUCTS), known, D).collect()
    assert {(r.from_brand, r.to_brand): r.shoppers for r in out} == {("B", "A"): 1, ("A", "A"): 1, (None, "Z"): 1, ("Z", None): 1}


def test_origins_are_the_last_store_before_the_first_visit(spark):
    opened = dt.datetime.combine(D - dt.timedelta(days=5), dt.time())
    shops = [{"store_id": 9, "active": 1, "date_created": opened}, {"store_id": 8, "active": 0, "date_created": opened}]
    known = make(spark, "shoppers", [{"customer_key": i} for i in range(1, 5)])
    rows = [
        _line(1, 0, -9, customer_key=1, store_id=3), _line(2, 0, -8, customer_key=1, store_id=5), _line(3, 0, -8, customer_key=1, store_id=4),
        _line(4, 0, -4, customer_key=1, store_id=9), _line(5, 0, -3, customer_key=1, store_id=2), _line(6, 0, -2, customer_key=1, store_id=9),
        _line(7, 0, -4, customer_key=2, store_id=9), _line(8, 0, -4, customer_key=2, store_id=3),  # at the same time, so not before
        _line(9, 0, -4, customer_key=3, store_id=8), _line(10, 0, 0, customer_key=3, store_id=9), _line(11, 0, -4, customer_key=None, store_id=9),
    ]
    out = shoppers.new_store_origins(make(spark, "stores", shops), make(spark, "receipt_lines", rows * 2), known, D).collect()
    assert sorted(map(tuple, out), key=str) == [(9, 4, 1, 0.5), (9, None, 1, 0.5)]


def test_drivers_add_up_to_the_change_of_each_alert(spark):
    draw = random.Random(4)
    products = [{"insights_product_key": i, "category": "Flower", "brand": f"b{i % 4}" if i % 9 else "House Brand"} for i in range(40)]
    daily = [{"state": "CA", "insights_product_key": draw.randrange(42), "sold_on": D - dt.timedelta(days=draw.randrange(16)),
              "sales": draw.choice((None, Decimal(draw.randrange(-5, 90)))), "quantity": 1} for _ in range(300)]
    tables = make(spark, "daily_product_sales", daily), make(spark, "dim_product", products)
    changes = {r.brand: r.brand_category_share_change for r in brands.brand_share_alerts(*tables, D).collect()}
    sums = defaultdict(float)
    for r in brands.brand_share_alert_drivers(*tables, D).collect():
        sums[r.brand] += r.contribution
    assert changes and sums == pytest.approx(changes)


def test_history_is_read_for_alerted_brands_only(spark):
    rows = spark.createDataFrame([("CA", 1), ("CA", 5), ("NV", 2)], "state string, day int")
    only = spark.createDataFrame([("CA", "x"), ("CA", "y")], "state string, other string")
    assert [tuple(r) for r in activity_span(rows, ["state"], "day", only=only).collect()] == [("CA", 1, 5)]
