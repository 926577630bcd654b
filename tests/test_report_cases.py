"""Hand-built edge cases of the weekly reports: windows, joins, tiers, sentinels, thresholds."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwatch.plans import autolinks, brands, novelty, reviews

from .conftest import INTERNAL_DOMAIN, RUN_DATE, URL_PREFIX, make

D = RUN_DATE


def _day(offset):
    return D + dt.timedelta(days=offset)


def _at(offset, hour=0, minute=0):
    base = dt.datetime.combine(_day(offset), dt.time())
    return base + dt.timedelta(hours=hour, minutes=minute)


# Flagged listings ---------------------------------------------------------------


def test_flag_window_starts_at_midnight_of_d_minus_7(spark):
    listings = make(
        spark,
        "listings",
        [
            {"imported_product_id": 1, "store_id": 5, "flagged": True, "flagged_date": _at(-8, 23, 59), "flagged_by": "a@vendor.example"},
            {"imported_product_id": 2, "store_id": 5, "flagged": True, "flagged_date": _at(-7), "flagged_by": "a@vendor.example"},
        ],
    )
    stores_df = make(spark, "stores", [{"store_id": 5, "state": "CA"}])
    out = reviews.flagged_listings(listings, stores_df, D, INTERNAL_DOMAIN, URL_PREFIX).collect()
    assert [r.imported_product_id for r in out] == [2]
    assert out[0].link_to_imported_product == URL_PREFIX + "2"


def test_flags_from_own_reviewers_and_unknown_reviewers_drop(spark):
    rows = [
        {"imported_product_id": 1, "store_id": 5, "flagged": True, "flagged_date": _at(-1), "flagged_by": "ann@OPS.Example"},
        {"imported_product_id": 2, "store_id": 5, "flagged": True, "flagged_date": _at(-1), "flagged_by": None},
        {"imported_product_id": 3, "store_id": 5, "flagged": True, "flagged_date": _at(-1), "flagged_by": "bo@vendor.example"},
        {"imported_product_id": 4, "store_id": 6, "flagged": True, "flagged_date": _at(-1), "flagged_by": "bo@vendor.example"},
        {"imported_product_id": 5, "store_id": 5, "flagged": None, "flagged_date": _at(-1), "flagged_by": "bo@vendor.example"},
    ]
    out = reviews.flagged_listings(
        make(spark, "listings", rows), make(spark, "stores", [{"store_id": 5, "state": "CA"}]), D, INTERNAL_DOMAIN, URL_PREFIX
    ).collect()
    assert [r.imported_product_id for r in out] == [3]


def test_flagged_listings_newest_first(spark):
    rows = [
        {"imported_product_id": i, "store_id": 5, "flagged": True, "flagged_date": _at(-i), "flagged_by": "x@vendor.example"}
        for i in range(1, 6)
    ]
    out = reviews.flagged_listings(
        make(spark, "listings", rows), make(spark, "stores", [{"store_id": 5, "state": "CA"}]), D, INTERNAL_DOMAIN, URL_PREFIX
    ).collect()
    assert [r.imported_product_id for r in out] == [1, 2, 3, 4, 5]


# Unlink events ------------------------------------------------------------------


def _unlink_tables(spark):
    listings = make(
        spark,
        "listings",
        [
            {"imported_product_id": 1, "store_id": 5, "link_date": _at(-3)},
            {"imported_product_id": 2, "store_id": 5, "link_date": _at(-2)},
            {"imported_product_id": 3, "store_id": 5, "link_date": None},
        ],
    )
    products = make(spark, "products", [{"product_id": 70, "brand_id": 9, "product": "Gummies"}])
    users = make(spark, "app_users", [{"id": 100, "name": "reviewer"}])
    brand_rows = make(spark, "brands", [{"brand_id": 9, "name": "Acme"}])
    stores_df = make(spark, "stores", [{"store_id": 5, "state": "CA"}])
    return listings, products, users, brand_rows, stores_df


def test_unlink_joins_keep_unknown_product_and_drop_unknown_user(spark):
    listings, products, users, brand_rows, stores_df = _unlink_tables(spark)
    events = make(
        spark,
        "link_events",
        [
            {"id": 1, "action": "Unlink", "eventdatepst": _at(-1), "importedproductid": 1, "productid": 999, "userid": 100},
            {"id": 2, "action": "Unlink", "eventdatepst": _at(-1), "importedproductid": 1, "productid": 70, "userid": 555},
            {"id": 3, "action": "unlink", "eventdatepst": _at(-1), "importedproductid": 1, "productid": 70, "userid": 100},
            {"id": 4, "action": "Unlink", "eventdatepst": _at(-9), "importedproductid": 1, "productid": 70, "userid": 100},
        ],
    )
    out = reviews.unlink_events(events, listings, products, users, brand_rows, stores_df, D).collect()
    assert len(out) == 1
    assert out[0].catalog_product is None and out[0].catalog_brand is None
    assert out[0].user_name == "reviewer"


def test_link_first_flag(spark):
    listings, products, users, brand_rows, stores_df = _unlink_tables(spark)
    events = make(
        spark,
        "link_events",
        [
            {"id": 1, "action": "Unlink", "eventdatepst": _at(-1), "importedproductid": 1, "productid": 70, "userid": 100},
            {"id": 2, "action": "Unlink", "eventdatepst": _at(-2), "importedproductid": 2, "productid": 70, "userid": 100},
            {"id": 3, "action": "Unlink", "eventdatepst": _at(-1), "importedproductid": 3, "productid": 70, "userid": 100},
        ],
    )
    out = reviews.unlink_events(events, listings, products, users, brand_rows, stores_df, D).collect()
    flags = {r.importedproductid: r.link_first_flag for r in out}
    assert flags == {1: 1, 2: 0, 3: 0}
    assert [r.eventdatepst for r in out] == sorted(r.eventdatepst for r in out)
    assert {r.catalog_brand for r in out} == {"Acme"}


# Automatic-link audit ---------------------------------------------------------


def _autolink_tables(spark, population, trait_name="g"):
    listings = make(
        spark,
        "listings",
        [
            {
                "imported_product_id": i,
                "store_id": 1,
                "product_id": 7,
                "predicted_category_id": 1,
                "linked_by": "AutoLinker v3" if i % 2 else "auto LINKER x autolinker",
                "link_date_filled": _at(-7),
            }
            for i in range(1, population + 1)
        ]
        + [{"imported_product_id": 10_000, "store_id": 1, "product_id": 7, "predicted_category_id": 1,
            "linked_by": "analyst@ops.example", "link_date_filled": _at(-1)}],
    )
    categories = make(spark, "categories", [{"category_id": 1, "category": "Flower"}])
    products = make(
        spark,
        "products",
        [{"product_id": 7, "product": "OG", "category": "Flower", "original_brand_id": 42,
          "primary_trait_value_number": Decimal("3.5"), "primary_trait_name": trait_name}],
    )
    return listings, categories, products


@pytest.mark.parametrize("population,expected", [(0, 0), (40, 40), (500, 100)])
def test_sample_size_is_min_of_n_and_population(spark, population, expected):
    out = autolinks.auto_link_audit_sample(*_autolink_tables(spark, population), D, n=100)
    rows = out.collect()
    assert len(rows) == expected
    assert len({r.imported_product_id for r in rows}) == expected


def test_sample_is_repeatable_and_a_subset(spark):
    tables = _autolink_tables(spark, 500)
    first = {r.imported_product_id for r in autolinks.hash_sample_auto_links(*tables, D, n=50).collect()}
    again = {r.imported_product_id for r in autolinks.hash_sample_auto_links(*tables, D, n=50).collect()}
    other = {r.imported_product_id for r in autolinks.hash_sample_auto_links(*tables, D, n=50, seed="x").collect()}
    assert first == again and first <= set(range(1, 501)) and first != other


def test_package_size_text(spark):
    rows = autolinks.recent_auto_links(*_autolink_tables(spark, 2), D).collect()
    assert {r.tagged_package_size for r in rows} == {"3.50 g"}
    assert {r.tagged_brand for r in rows} == {42}
    rows = autolinks.recent_auto_links(*_autolink_tables(spark, 2, trait_name=None), D).collect()
    assert {r.tagged_package_size for r in rows} == {None}


# Brand share alerts ----------------------------------------------------------------


def _daily(spark, rows):
    """rows: (state, product key, day offset, sales, quantity)."""
    return make(
        spark,
        "daily_product_sales",
        [
            {"state": s, "insights_product_key": k, "sold_on": _day(o), "sales": Decimal(str(v)), "quantity": q}
            for s, k, o, v, q in rows
        ],
    )


def _products(spark, mapping):
    """mapping: product key -> (category, brand)."""
    return make(
        spark,
        "dim_product",
        [{"insights_product_key": k, "category": c, "brand": b} for k, (c, b) in mapping.items()],
    )


def _tier_edge(spark, category):
    mapping = {i: (category, f"b{i:02d}") for i in range(1, 11)}
    prior = [("CA", i, -10, 100, 20 - i) for i in range(1, 11)]
    current = [("CA", 10, -1, 150, 1)] + [("CA", i, -1, 94, 1) for i in range(1, 9)] + [("CA", 9, -1, 98, 1)]
    return _daily(spark, prior + current), _products(spark, mapping)


def test_tier_edge_alerts_in_major_not_minor(spark):
    daily, dim = _tier_edge(spark, "Flower")
    out = brands.brand_share_alerts(daily, dim, D).collect()
    assert [r.brand for r in out] == ["b10"]
    assert out[0].brand_category_share_change == pytest.approx(0.05)
    daily, dim = _tier_edge(spark, "Oil")
    assert brands.brand_share_alerts(daily, dim, D).count() == 0


def test_prior_rank_limit_of_second_major_tier(spark):
    mapping = {}
    rows = []
    for state, leaders, lead_sales in (("AA", 29, 300), ("BB", 30, 290)):
        for i in range(leaders):
            mapping[len(mapping) + 1] = ("Flower", f"lead{i}")
            rows.append((state, len(mapping), -10, lead_sales, 1))
        mapping[len(mapping) + 1] = ("Flower", "target")
        target = len(mapping)
        rows.append((state, target, -10, 100, 1))
        rows.append((state, target, -1, 1100, 1))
        for i in range(15):
            mapping[len(mapping) + 1] = ("Flower", f"tail{i}")
            rows.append((state, len(mapping), -10, 80, 1))
        rows.append((state, target - 1, -1, 8900, 1))
    out = brands.brand_share_alerts(_daily(spark, rows), _products(spark, mapping), D)
    targets = {(r.state, r.brand) for r in out.collect() if r.brand == "target"}
    assert targets == {("AA", "target")}


def test_rank_ties_share_a_rank(spark):
    daily = _daily(spark, [("CA", 1, -1, 50, 5), ("CA", 2, -1, 50, 5), ("CA", 3, -1, 10, 1)])
    dim = _products(spark, {1: ("Flower", "a"), 2: ("Flower", "b"), 3: ("Flower", "c")})
    out = brands.brand_market_share_week(daily, dim, _day(-7), _day(1)).collect()
    assert sorted(r.market_rank for r in out) == [1, 1, 3]
    assert sum(r.market_share for r in out) == pytest.approx(1.0)


def test_entrant_counts_in_shares_but_never_alerts(spark):
    daily = _daily(spark, [("CA", 1, -10, 100, 1), ("CA", 1, -1, 100, 1), ("CA", 2, -1, 100, 1)])
    dim = _products(spark, {1: ("Edible", "A"), 2: ("Edible", "B")})
    out = brands.brand_share_alerts(daily, dim, D).collect()
    assert [(r.brand, r.brand_category_share_change) for r in out] == [("A", -0.5)]
    assert out[0].first_sale == _day(-10) and out[0].last_sale == _day(-1)


def test_house_brand_leaves_the_market(spark):
    rows = [("CA", 1, -10, 100, 1), ("CA", 1, -1, 100, 1), ("CA", 2, -1, 100, 1)]
    dim = _products(spark, {1: ("Edible", "A"), 2: ("Edible", "B"), 3: ("Edible", "House Brand")})
    plain = brands.brand_share_alerts(_daily(spark, rows), dim, D).collect()
    house = rows + [("CA", 3, -10, 100000, 9), ("CA", 3, -1, 100000, 9)]
    with_house = brands.brand_share_alerts(_daily(spark, house), dim, D).collect()
    assert plain == with_house


def test_zero_quantity_gives_null_average_price(spark):
    daily = _daily(spark, [("CA", 1, -1, 100, 0)])
    out = brands.brand_market_share_week(daily, _products(spark, {1: ("Flower", "A")}), _day(-7), _day(1)).collect()
    assert out[0].aip is None


# Gained stores --------------------------------------------------------------------


def _lines(spark, rows):
    """rows: (store, product key, day offset, price, discount, exclude, state)."""
    return make(
        spark,
        "receipt_lines",
        [
            {"receipt_id": i, "state": st, "store_id": s, "insights_product_key": k, "transaction_date_local": _at(o, 10),
             "base_price": Decimal(str(p)), "discount": None if dis is None else Decimal(str(dis)),
             "exclude_from_insights": ex, "customer_key": 1}
            for i, (s, k, o, p, dis, ex, st) in enumerate(rows)
        ],
    )


def test_gained_stores_returner_nulls_and_empty(spark):
    alerts = spark.createDataFrame([("CA", "Flower", "A")], "state string, category string, brand string")
    dim = _products(spark, {1: ("Flower", "A"), 2: ("Edible", "A")})
    lines = _lines(
        spark,
        [
            (10, 1, -20, 5, 1, 0, "CA"),
            (10, 1, -2, 5, 1, 0, "CA"),
            (11, 1, -2, 5, 0, None, "CA"),
            (None, 1, -2, 5, 0, 0, "CA"),
            (12, 1, -10, 5, 0, 0, "CA"),
            (12, 1, -1, 5, 0, 0, "CA"),
            (13, 2, -1, 5, 0, 0, "CA"),
            (14, 1, -1, 5, 0, 0, "NV"),
            (15, 1, -1, 5, None, 0, "CA"),
            (15, 1, -1, 7, 2, 0, "CA"),
        ],
    )
    out = brands.gained_stores(alerts, dim, lines, D).collect()
    assert {(r.store_id, r.new_sales) for r in out} == {(10, Decimal("4")), (15, Decimal("5"))}
    empty = brands.gained_stores(alerts.where("false"), dim, lines, D)
    assert empty.columns == ["state", "brand", "store_id", "new_sales"] and empty.count() == 0
    lost = brands.lost_stores(alerts, dim, lines, D).collect()
    assert lost == []


# New brand pairs ----------------------------------------------------------------


def _novelty_tables(spark, rows):
    """rows: (listing id, store id, product id, link offset or None)."""
    listings = make(
        spark,
        "listings",
        [
            {"imported_product_id": i, "store_id": s, "product_id": p, "link_date": None if o is None else _at(o, 8)}
            for i, s, p, o in rows
        ],
    )
    products = make(spark, "products", [{"product_id": 1, "brand_id": 7, "category": "Flower"},
                                         {"product_id": 2, "brand_id": 8, "category": "Flower"}])
    dim_brand = make(spark, "dim_brand", [{"brand_id": 7, "name": "Acme"}, {"brand_id": 8, "name": "Acme"}])
    stores_df = make(spark, "stores", [{"store_id": 1, "state": "CA"}, {"store_id": 2, "state": "NV"}])
    return listings, products, dim_brand, stores_df


def test_old_pair_is_never_new(spark):
    tables = _novelty_tables(spark, [(1, 1, 1, -100), (2, 1, 1, -1)])
    assert novelty.new_brand_states(*tables, D).count() == 0


def test_variations_ascending_with_repeats_and_null_dates(spark):
    tables = _novelty_tables(spark, [(10, 1, 1, -1), (9, 1, 2, None), (10, 1, 1, -1), (11, 2, 1, -3)])
    out = {(r.state, r.brand): r.variations for r in novelty.new_brand_states(*tables, D).collect()}
    assert out == {("CA", "Acme"): "9, 10, 10", ("NV", "Acme"): "11"}


def test_category_pair_lists_listings_without_a_known_store(spark):
    tables = _novelty_tables(spark, [(5, 1, 1, -2), (3, 99, 2, -400)])
    out = novelty.new_brand_categories(*tables, D).collect()
    assert [(r.category, r.brand, r.variations) for r in out] == [("Flower", "Acme", "3, 5")]
    state_out = novelty.new_brand_states(*tables, D).collect()
    assert [r.variations for r in state_out] == ["5"]


# New stores ---------------------------------------------------------------------


def _store_case(spark, lines, shoppers_rows, store_rows=None):
    store_rows = store_rows or [
        {"store_id": 1, "state": "CA", "company_id": 100, "active": 1, "date_created": _at(-3)},
        {"store_id": 2, "state": "CA", "company_id": 200, "active": 1, "date_created": _at(-400)},
    ]
    return (
        make(spark, "stores", store_rows),
        make(spark, "receipt_lines", lines),
        make(spark, "shoppers", shoppers_rows),
    )


def _line(receipt, store, customer, price, offset=-2, delivery=0, state="CA", company=100):
    return {"receipt_id": receipt, "state": state, "company_id": company, "store_id": store, "customer_key": customer,
            "insights_product_key": 1, "base_price": Decimal(str(price)), "discount": Decimal("0"),
            "transaction_date_local": _at(offset, 12), "is_delivery": delivery}


# Receipt counts --------------------------------------------------------------------


def _receipt_rows(spark):
    # Made-up lines: receipt 1 has two lines (one a delivery), receipt 2 one line,
    # and one delivery line carries no receipt id.
    at = dt.datetime(2025, 1, 7, 10, 0)
    rows = [(1, "9.50", 1), (1, "3.00", 0), (2, "4.25", 0), (None, "1.00", 1)]
    return make(
        spark,
        "receipt_lines",
        [
            {"receipt_id": r, "state": "CA", "store_id": 7, "insights_product_key": 1, "transaction_date_local": at,
             "base_price": Decimal(p), "discount": Decimal("0"), "is_delivery": dl, "exclude_from_insights": 0}
            for r, p, dl in rows
        ],
    )
