"""Categories predicted for listings, from a model that is kept."""

import pytest
from pyspark.sql import functions as F

from shelfwatch import runs
from shelfwatch.plans import categories
from shelfwatch.sources.tables import Tables

from .conftest import data_dir, make


def _share(predictions):
    return predictions.where("held_out and actual_category is not null").agg(F.avg((F.col("predicted_category") == F.col("actual_category")).cast("int"))).first()[0]


def _lookup_share(rows, listings):
    """What the commonest category among linked listings with the same store category gets right."""
    rows = rows.join(listings.select("imported_product_id", F.coalesce("category", F.lit("none")).alias("own")).distinct(), "imported_product_id")
    known = rows.where("actual_category is not null and not held_out")
    table = known.groupBy("own").agg(F.mode("actual_category", True).alias("guess"))
    common = known.agg(F.mode("actual_category", True)).first()[0]
    return _share(rows.join(table, "own", "left").withColumn("predicted_category", F.coalesce("guess", F.lit(common))))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_as_good_as_looking_up_the_store_category(spark, size, scratch):
    t = Tables(spark, str(data_dir() / size))
    out = runs.predict_listing_categories(spark, str(data_dir() / size), out_dir=scratch)
    assert out.count() == out.select("imported_product_id").distinct().count() == t.listings.select("imported_product_id").distinct().count()
    assert out.where("predicted_category is null").isEmpty()
    assert _share(out) >= _lookup_share(categories.described(t.listings, t.products), t.listings)


PRODUCTS = [{"product_id": 1, "category": "Flower"}, {"product_id": 2, "category": "Edible"}]
LISTINGS = [
    {"imported_product_id": i, "store_id": 1, "name": f"{('Kush bud', 'Sour gummies')[i % 2]} {i}", "product_id": i % 2 + 1} for i in range(1, 40)
]


def test_neither_case_nor_held_out_links_change_predictions(spark):
    products = make(spark, "products", PRODUCTS)
    changed = [{**r, "product_id": None} if r["imported_product_id"] % 7 == 0 else r for r in LISTINGS] + [LISTINGS[0]]
    changed += [{"imported_product_id": 100, "store_id": 1, "name": "KUSH BUD"}, {"imported_product_id": 101, "store_id": 1, "name": "kush bud"},
                {"imported_product_id": 102, "store_id": 1}]
    got = []
    for listings in (LISTINGS, changed):
        rows = categories.described(make(spark, "listings", listings), products)
        got.append({r.imported_product_id: r.predicted_category for r in categories.predict(categories.learn(rows), rows).collect()})
    assert got[0] == {i: ("Flower", "Edible")[i % 2] for i in range(1, 40)}
    assert got[1].items() >= got[0].items() and got[1][100] == got[1][101] == "Flower" and got[1][102]


def test_kept_model_serves_later_listings(spark, scratch):
    products = make(spark, "products", PRODUCTS)
    assert categories.newest_model(spark, scratch) is None
    rows = categories.described(make(spark, "listings", LISTINGS), products)
    model = categories.learn(rows)
    categories.keep(model, categories.predict(model, rows), scratch)
    later = categories.described(make(spark, "listings", [{"imported_product_id": 700, "store_id": 2, "name": "gummies"}]), products)
    assert categories.predict(categories.newest_model(spark, scratch), later).first().predicted_category == "Edible"
    log = categories.learned_models(spark, scratch).first()
    assert (log.listings, log.predicted_right, log.share_right) == (5, 5, 1.0)


def test_nothing_to_learn_from(spark):
    rows = categories.described(make(spark, "listings", [{"imported_product_id": 1, "store_id": 1}]), make(spark, "products", []))
    with pytest.raises(ValueError):
        categories.learn(rows)
