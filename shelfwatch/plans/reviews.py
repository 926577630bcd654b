"""Review extracts and link-event analytics: flagged listings and unlink actions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import contains_ignoring_case, email_domain, flag, ratio, week_start
from ..functions.periods import since

FLAGGED_COLUMNS = (
    "state",
    "product_name",
    "brand",
    "vendor",
    "category",
    "product_type",
    "unit",
    "flagged_date",
    "flag_comments",
    "flagged_by",
    "link_to_imported_product",
    "imported_product_id",
    "store_id",
    "flagged",
)

UNLINK_COLUMNS = (
    "user_name",
    "action",
    "eventdatepst",
    "unlinksource",
    "importedproductid",
    "state",
    "imported_product_name",
    "ip_vendor",
    "ip_product_type",
    "ip_category",
    "ip_brand",
    "ip_unit",
    "link_date",
    "linked_by",
    "catalog_product",
    "catalog_brand",
    "primary_trait_value",
    "catalog_category",
    "catalog_segment",
    "link_first_flag",
)

UNLINK = "Unlink"


def flagged_listings(
    listings: DataFrame,
    stores: DataFrame,
    as_of: dt.date,
    internal_domain: str,
    url_prefix: str,
) -> DataFrame:
    """Listings flagged since midnight of ``D-7`` by reviewers outside ``internal_domain``.

    Rows with a NULL reviewer drop, as the negated pattern test is NULL
    for them.  Newest flag first.
    """
    recent = listings.where(
        (F.col("flagged") == F.lit(True))
        & since(as_of, 7).contains("flagged_date")
        & ~contains_ignoring_case("flagged_by", internal_domain)
    )
    joined = recent.join(stores.select("store_id", "state"), "store_id", "inner")
    return joined.select(
        "state",
        F.col("name").alias("product_name"),
        "brand",
        "vendor",
        "category",
        "product_type",
        "unit",
        "flagged_date",
        "flag_comments",
        "flagged_by",
        F.concat(F.lit(url_prefix), F.col("imported_product_id").cast("string")).alias("link_to_imported_product"),
        "imported_product_id",
        "store_id",
        "flagged",
    ).orderBy(F.col("flagged_date").desc_nulls_first())


def enrich_unlinks(
    events: DataFrame,
    listings: DataFrame,
    products: DataFrame,
    app_users: DataFrame,
    brands: DataFrame,
    stores: DataFrame,
) -> DataFrame:
    """Attach listing, store, user and catalog detail to unlink events.

    The listing, its store and the user must exist; repeated listing rows
    repeat the event.  The catalog product is the event's own product id
    (not the listing's current link) and, with its brand, is optional.
    """
    unlinks = events.where(F.col("action") == UNLINK).select(
        "action", "eventdatepst", "unlinksource", "importedproductid", "productid", "userid"
    )
    listing = listings.select(
        F.col("imported_product_id").alias("importedproductid"),
        "store_id",
        F.col("name").alias("imported_product_name"),
        F.col("vendor").alias("ip_vendor"),
        F.col("product_type").alias("ip_product_type"),
        F.col("category").alias("ip_category"),
        F.col("brand").alias("ip_brand"),
        F.col("unit").alias("ip_unit"),
        "link_date",
        "linked_by",
    )
    users = app_users.select(F.col("id").alias("userid"), F.col("name").alias("user_name"))
    catalog = products.select(
        F.col("product_id").alias("productid"),
        F.col("product").alias("catalog_product"),
        "primary_trait_value",
        F.col("category").alias("catalog_category"),
        F.col("segment").alias("catalog_segment"),
        F.col("brand_id").alias("catalog_brand_id"),
    )
    brand_names = brands.select(F.col("brand_id").alias("catalog_brand_id"), F.col("name").alias("catalog_brand"))
    joined = (
        unlinks.join(listing, "importedproductid", "inner")
        .join(users, "userid", "inner")
        .join(stores.select("store_id", "state"), "store_id", "inner")
        .join(catalog, "productid", "left")
        .join(brand_names, "catalog_brand_id", "left")
    )
    return joined.select(
        *[c for c in UNLINK_COLUMNS if c != "link_first_flag"],
        flag(F.col("link_date") < F.col("eventdatepst")).alias("link_first_flag"),
    )


def unlink_events(
    link_events: DataFrame,
    listings: DataFrame,
    products: DataFrame,
    app_users: DataFrame,
    brands: DataFrame,
    stores: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Unlink actions since midnight of ``D-8`` with their detail, oldest first."""
    recent = link_events.where(since(as_of, 8).contains("eventdatepst"))
    return enrich_unlinks(recent, listings, products, app_users, brands, stores).orderBy(
        F.col("eventdatepst").asc_nulls_last()
    )


def flagged_listing_backlog(listings: DataFrame, stores: DataFrame, as_of: dt.date) -> DataFrame:
    """Per state: flagged listings, those flagged in the last week, and the oldest flag."""
    flagged = listings.where(F.col("flagged") == F.lit(True)).select(
        "imported_product_id", "store_id", "flagged_date"
    )
    joined = flagged.join(stores.select("store_id", "state"), "store_id", "inner")
    recent = since(as_of, 7).contains("flagged_date")
    per_listing = joined.groupBy("state", "imported_product_id").agg(
        F.max(F.when(recent, F.lit(1)).otherwise(F.lit(0))).alias("recent"),
        F.min("flagged_date").alias("oldest"),
    )
    return per_listing.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("flagged_listings"),
        F.sum("recent").cast("bigint").alias("flagged_last_week"),
        F.min("oldest").alias("oldest_flag"),
    )


def flags_by_reviewer_domain(listings: DataFrame) -> DataFrame:
    """Weekly flagged listings per reviewer organisation (mail domain, case-folded)."""
    flagged = listings.where((F.col("flagged") == F.lit(True)) & F.col("flagged_date").isNotNull())
    return (
        flagged.select(
            week_start("flagged_date").alias("week_start"),
            email_domain("flagged_by").alias("domain"),
            "imported_product_id",
        )
        .groupBy("week_start", "domain")
        .agg(F.count_distinct("imported_product_id").cast("bigint").alias("flagged_listings"))
    )


def unlink_rate_by_user(link_events: DataFrame, app_users: DataFrame, as_of: dt.date) -> DataFrame:
    """Per user, links, unlinks and other actions since midnight of ``D-8``, and the unlink share."""
    recent = link_events.where(since(as_of, 8).contains("eventdatepst"))
    action = F.col("action")
    per_user = recent.groupBy("userid").agg(
        F.sum(F.when(action == "Link", F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("link_count"),
        F.sum(F.when(action == UNLINK, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("unlink_count"),
        F.sum(
            F.when(action.isNull() | ~action.isin("Link", UNLINK), F.lit(1)).otherwise(F.lit(0))
        ).cast("bigint").alias("other_count"),
    )
    users = app_users.select(F.col("id").alias("userid"), F.col("name").alias("user_name"))
    return per_user.join(users, "userid", "inner").select(
        F.col("userid").alias("user_id"),
        "user_name",
        "link_count",
        "unlink_count",
        "other_count",
        ratio("unlink_count", F.col("link_count") + F.col("unlink_count")).alias("unlink_share"),
    )


def unlinks_by_source_week(link_events: DataFrame) -> DataFrame:
    """Weekly unlinks per source, with distinct listings and users involved.

    One aggregate: Spark removes duplicate (key, listing) and (key, user)
    pairs within each task before the shuffle, which is keyed by the
    counted value, so the service account's events spread over many tasks.
    """
    unlinks = link_events.where(F.col("action") == UNLINK).withColumn("week_start", week_start("eventdatepst"))
    return unlinks.groupBy("week_start", "unlinksource").agg(
        F.count(F.lit(1)).cast("bigint").alias("unlink_events"),
        F.count_distinct("importedproductid").cast("bigint").alias("listings"),
        F.count_distinct("userid").cast("bigint").alias("users"),
    )


def listing_last_action(link_events: DataFrame) -> DataFrame:
    """Latest event of every listing (greatest time, then greatest id) and its event counts.

    ``max_by`` over a (time, id) struct picks the latest event in one
    aggregate that combines map-side, so file order and late arrivals do
    not matter and a busy listing is never gathered in one place.
    """
    order = F.struct("eventdatepst", "id")
    latest = F.max_by(F.struct("id", "action", "eventdatepst", "productid", "userid"), order)
    per_listing = link_events.groupBy("importedproductid").agg(
        latest.alias("last"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"),
        F.sum(F.when(F.col("action") == UNLINK, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("unlink_count"),
    )
    return per_listing.select(
        "importedproductid",
        F.col("last.id").alias("last_event_id"),
        F.col("last.action").alias("last_action"),
        F.col("last.eventdatepst").alias("last_event_time"),
        F.col("last.productid").alias("last_productid"),
        F.col("last.userid").alias("last_userid"),
        "event_count",
        "unlink_count",
    )
