"""Brands linked to the catalog for the first time in a state or a category.

Brands are grouped by their ``dim_brand`` name, so ids sharing a name
merge.  First link dates are taken over all history (``min`` combines
map-side); the long listing-id lists are built only for the pairs found
new in the last week.
"""

from __future__ import annotations

import datetime as dt
from typing import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import current_week
from ..operators.novelty import first_and_count, first_seen, list_members


def catalog_linked(
    listings: DataFrame,
    products: DataFrame,
    dim_brand: DataFrame,
    stores: DataFrame | None,
) -> DataFrame:
    """Listing rows joined (inner) to their product, its brand and, if given, the store.

    Columns: imported_product_id, link_date, category (the product's),
    brand (the brand name) and, with stores, state.
    """
    rows = listings.select("imported_product_id", "store_id", "product_id", "link_date")
    rows = rows.join(products.select("product_id", "brand_id", "category"), "product_id", "inner")
    rows = rows.join(dim_brand.select("brand_id", F.col("name").alias("brand")), "brand_id", "inner")
    if stores is not None:
        rows = rows.join(stores.select("store_id", "state"), "store_id", "inner")
    return rows


def detect_new_pairs(
    listings: DataFrame,
    products: DataFrame,
    dim_brand: DataFrame,
    stores: DataFrame,
    as_of: dt.date,
    keys: Sequence[str],
) -> DataFrame:
    """Key combinations whose first link (over all history, known store) is since ``D-7``.

    One row per key with ``link_dt``; old keys are never new, and keys whose
    link dates are all NULL or with a NULL part drop.
    """
    detection = catalog_linked(listings, products, dim_brand, stores)
    return first_seen(detection, keys, "link_date", current_week(as_of).contains("link_dt"), name="link_dt")


def list_pair_listings(
    pairs: DataFrame,
    listings: DataFrame,
    products: DataFrame,
    dim_brand: DataFrame,
    stores: DataFrame | None,
    keys: Sequence[str],
) -> DataFrame:
    """Every linked listing id of each detected pair, ascending, as ``variations``.

    With ``stores`` the listings need a known store; without, listings of
    unknown stores are listed too.
    """
    members = catalog_linked(listings, products, dim_brand, stores)
    return list_members(pairs, members, keys, "imported_product_id").select(*keys, "link_dt", "variations")


def new_brand_combinations(
    listings: DataFrame,
    products: DataFrame,
    dim_brand: DataFrame,
    stores: DataFrame,
    as_of: dt.date,
    keys: Sequence[str],
    list_without_store: bool = False,
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Detected new key combinations, and the report with their listing ids.

    Detection always requires a known store.  With ``list_without_store``
    the id list also takes listings whose store is unknown.  ``store``, if
    given, is applied to the detected pairs before their listings are
    gathered (for example :func:`~shelfwatch.operators.broadcast.checked_broadcast`,
    so the few new pairs meet the listings without shuffling them).
    """
    pairs = detect_new_pairs(listings, products, dim_brand, stores, as_of, keys)
    if store is not None:
        pairs = store(pairs)
    report = list_pair_listings(pairs, listings, products, dim_brand, None if list_without_store else stores, keys)
    return pairs, report


def new_brand_states(listings, products, dim_brand, stores, as_of: dt.date, store=None) -> DataFrame:
    """Brands first linked in a state during the last week, with their listing ids."""
    _, report = new_brand_combinations(
        listings, products, dim_brand, stores, as_of, ["state", "brand"], store=store
    )
    return report.orderBy("state")


def new_brand_categories(listings, products, dim_brand, stores, as_of: dt.date, store=None) -> DataFrame:
    """Brands first linked in a catalog category during the last week, with their listing ids.

    Detection needs a known store; the id list also names listings of
    the pair whose store is unknown.
    """
    _, report = new_brand_combinations(
        listings, products, dim_brand, stores, as_of, ["category", "brand"], list_without_store=True, store=store
    )
    return report.orderBy("category")


def new_brand_state_category(listings, products, dim_brand, stores, as_of: dt.date, store=None) -> DataFrame:
    """Brands first linked in a (state, category) during the last week, with listing ids."""
    _, report = new_brand_combinations(
        listings, products, dim_brand, stores, as_of, ["state", "category", "brand"], store=store
    )
    return report


def brand_state_first_link(listings, products, dim_brand, stores) -> DataFrame:
    """Per (state, brand): first link date, linked rows and distinct listings."""
    rows = catalog_linked(listings, products, dim_brand, stores)
    return first_and_count(rows, ["state", "brand"], "link_date", "imported_product_id")


def brand_category_first_link(listings, products, dim_brand, stores) -> DataFrame:
    """Per (category, brand): first link date, linked rows and distinct listings."""
    rows = catalog_linked(listings, products, dim_brand, stores)
    return first_and_count(rows, ["category", "brand"], "link_date", "imported_product_id")


def brand_name_collisions(dim_brand: DataFrame) -> DataFrame:
    """Brand names held by two or more brand ids, with those ids listed."""
    ids = dim_brand.where(F.col("name").isNotNull()).select("name", "brand_id").distinct()
    shared = (
        ids.groupBy("name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("id_count"))
        .where(F.col("id_count") > 1)
    )
    return list_members(shared, ids, ["name"], "brand_id", name="brand_ids")
