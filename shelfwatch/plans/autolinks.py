"""Automatic-linking audits: recent automatic links, their sample, and quality measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import contains_ignoring_case, ratio
from ..functions.periods import Period, days_before, since
from ..operators.audit import recent_links, sample_rows

AUTOLINKER = "autolinker"


def recent_auto_links(listings: DataFrame, categories: DataFrame, products: DataFrame, as_of: dt.date) -> DataFrame:
    """Listings linked by the automatic linker since midnight of ``D-7``, beside catalog detail."""
    return recent_links(listings, categories, products, AUTOLINKER, since(as_of, 7))


def hash_sample_auto_links(
    listings: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    as_of: dt.date,
    n: int = 100,
    seed: str | None = None,
) -> DataFrame:
    """The ``n`` recent automatic links with the smallest seeded MD5 of their listing id.

    The seed defaults to the run date (``yyyy-MM-dd``), so a rerun for the
    same date draws the same rows.
    """
    population = recent_auto_links(listings, categories, products, as_of)
    return sample_rows(population, n, "imported_product_id", seed if seed is not None else as_of.isoformat())


def auto_link_audit_sample(
    listings: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    as_of: dt.date,
    n: int = 100,
    seed: str | None = None,
) -> DataFrame:
    """Audit sample of up to ``n`` recent automatic links.

    Any population row can be drawn; the draw is the seeded hash sample,
    which is uniform over listings and repeatable for a given seed.
    """
    return hash_sample_auto_links(listings, categories, products, as_of, n, seed)


def autolinker_unlink_rate(
    listings: DataFrame, link_events: DataFrame, products: DataFrame, as_of: dt.date, days: int = 28
) -> DataFrame:
    """Per catalog category, automatic links of the last ``days`` days and how many were undone."""
    window = Period(days_before(as_of, days), as_of + dt.timedelta(days=1))
    linked = (
        listings.where(contains_ignoring_case("linked_by", AUTOLINKER) & window.contains("link_date_filled"))
        .select("imported_product_id", "product_id", "link_date_filled")
        .distinct()
    )
    # Events before the window can't undo links made within it.
    since = Period(days_before(as_of, days), None).contains("eventdatepst")
    unlinks = link_events.where((F.col("action") == "Unlink") & since).select(
        F.col("importedproductid").alias("imported_product_id"), "eventdatepst"
    )
    undoes = F.when(F.col("eventdatepst") >= F.col("link_date_filled"), F.lit(1)).otherwise(F.lit(0))
    per_listing = (
        linked.join(unlinks, "imported_product_id", "left")
        .groupBy("imported_product_id", "product_id")
        .agg(F.max(undoes).alias("undone"))
        .join(products.select("product_id", "category"), "product_id", "left")
    )
    return per_listing.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("autolinked"),
        F.sum("undone").cast("bigint").alias("undone"),
    ).withColumn("undone_share", ratio("undone", "autolinked"))


def category_prediction_mismatch(listings: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """Per predicted category, linked listings whose catalog product has another category."""
    rows = (
        listings.select("imported_product_id", "predicted_category_id", "product_id")
        .join(
            categories.select(
                F.col("category_id").alias("predicted_category_id"), F.col("category").alias("predicted_category")
            ),
            "predicted_category_id",
            "inner",
        )
        .join(products.select("product_id", F.col("category").alias("product_category")), "product_id", "inner")
    )
    mismatch = F.coalesce(F.col("product_category") != F.col("predicted_category"), F.lit(True))
    per_listing = rows.groupBy("predicted_category", "imported_product_id").agg(
        F.max(mismatch.cast("int")).alias("mismatched")
    )
    return per_listing.groupBy("predicted_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("linked_listings"),
        F.sum("mismatched").cast("bigint").alias("mismatched"),
    ).withColumn("mismatch_share", ratio("mismatched", "linked_listings"))


def link_coverage_by_store(listings: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
    """Per store with listings: distinct listings, linked ones and ones linked to a known product."""
    rows = listings.select("imported_product_id", "store_id", "product_id").join(
        stores.select("store_id", "state"), "store_id", "inner"
    )
    known = products.select("product_id").withColumn("in_catalog", F.lit(1))
    rows = rows.join(known, "product_id", "left")
    per_listing = rows.groupBy("store_id", "state", "imported_product_id").agg(
        F.max(F.col("product_id").isNotNull().cast("int")).alias("linked"),
        F.max(F.coalesce("in_catalog", F.lit(0))).alias("catalog_linked"),
    )
    return per_listing.groupBy("store_id", "state").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.sum("linked").cast("bigint").alias("linked"),
        F.sum("catalog_linked").cast("bigint").alias("catalog_linked"),
    ).withColumn("linked_share", ratio("linked", "listings"))
