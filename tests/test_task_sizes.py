"""Reports whose lines could meet in one task, or be copied for each count, deal them out instead."""

import re
from decimal import Decimal

from shelfwatch.plans import brands, sales, shoppers

from .conftest import d, make, ts

AT = ts("2025-01-08T10:00:00")


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_lines_without_a_shopper_stay_out_of_the_join(spark):
    lines = [
        {"receipt_id": 1, "state": "OR", "customer_key": None},
        {"receipt_id": 1, "state": "OR", "customer_key": 7},
        {"receipt_id": 2, "state": "OR", "customer_key": 8},
        {"receipt_id": 3, "state": "OR", "customer_key": 9},
        {"receipt_id": 4, "state": "OR", "customer_key": None},
        {"receipt_id": 5, "state": None, "customer_key": 7},
    ]
    shoppers = [{"customer_key": 7, "gender": "F", "dob": d("1990-01-01")}, {"customer_key": 8, "gender": "X", "dob": d("1990-01-01")}]
    out = sales.demographic_coverage_by_state(
        make(spark, "receipt_lines", [{**r, "transaction_date_local": AT} for r in lines]), make(spark, "shoppers", shoppers))
    assert list(map(tuple, out.collect())) == [(d("2025-01-06"), "OR", 4, 2, 1, 0.25)]
    assert "isnull(customer_key" in _plan(out)


def test_reach_counts_stores_and_receipts_without_copying_lines(spark):
    products = [{"insights_product_key": k, "brand": b} for k, b in ((1, "A"), (2, "A"), (3, "B"))]
    sold = [(1, 10, 1), (1, 10, 2), (1, 11, 1), (2, 10, 1), (2, 10, 1), (2, 10, 3), (None, 12, 1)]
    lines = [
        {"receipt_id": r, "store_id": s, "insights_product_key": k, "state": "OR", "exclude_from_insights": 0,
         "base_price": Decimal("2.0000"), "discount": Decimal("0.5000"), "transaction_date_local": AT}
        for r, s, k in sold
    ]
    out = brands.brand_store_reach(make(spark, "receipt_lines", lines), make(spark, "dim_product", products))
    assert sorted(map(tuple, out.drop("week_start").collect())) == [("OR", "A", 3, 2, Decimal("9.0000")), ("OR", "B", 1, 1, Decimal("1.5000"))]
    assert "Expand" not in _plan(out)


def test_more_lines_of_shoppers_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(shoppers, "LINES_PER_TASK", 2)
    lines = [
        {"receipt_id": i, "customer_key": i, "insights_product_key": 1, "state": "OR", "exclude_from_insights": 0,
         "base_price": Decimal("2.0000"), "discount": Decimal("0.5000"), "transaction_date_local": AT}
        for i in range(60)
    ]
    products = make(spark, "dim_product", [{"insights_product_key": 1, "category": "Flower", "brand": "A"}])
    known = make(spark, "shoppers", [{"customer_key": i} for i in range(60)])
    out = shoppers.brand_switching(make(spark, "receipt_lines", lines), products, known, d("2025-01-13"))
    assert list(map(tuple, out.collect())) == [("OR", "Flower", None, "A", 60)]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(state#\d+, category#\d+, customer_key#\w+, (\d+)\)", plan)[0] == "31"
