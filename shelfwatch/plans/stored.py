"""Stored tables kept current by batch merges: links, sale spans, daily sales, shopper profiles and brand reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import SUM_MONEY, calendar_date, net_amount
from ..operators import merge
from .novelty import catalog_linked
from .shoppers import brand_lines

FIRST_LINK_KEYS = ("state", "brand")
SPAN_KEYS = ("state", "category", "brand")
FIRST_LINKS = "state string, brand string, first_link_date timestamp_ntz"
SPANS = "state string, category string, brand string, first_sale date, last_sale date"
LINK_STATES = (
    "importedproductid long, last_event_id long, last_action string, last_event_time timestamp_ntz, last_productid long, last_userid long"
)
LINK_STATE_VALUES = ("last_event_id", "last_action", "last_event_time", "last_productid", "last_userid")


def merge_first_links(
    listings_batch: DataFrame,
    products: DataFrame,
    dim_brand: DataFrame,
    stores: DataFrame,
    store_path: str,
) -> None:
    """Merge a batch of listing rows into the stored first link date per (state, brand)."""
    rows = catalog_linked(listings_batch, products, dim_brand, stores)
    partial = (
        rows.where(F.col("state").isNotNull() & F.col("brand").isNotNull())
        .groupBy(*FIRST_LINK_KEYS)
        .agg(F.min("link_date").alias("first_link_date"))
    )
    merge.merge_batch(partial, store_path, merge.bucket(*FIRST_LINK_KEYS), merge.by_key(FIRST_LINK_KEYS, merge.earliest("first_link_date")))


def first_links(spark: SparkSession, store_path: str) -> DataFrame:
    return merge.read_stored(spark, store_path, FIRST_LINKS)


def merge_activity_span(daily_batch: DataFrame, dim_product: DataFrame, store_path: str) -> None:
    """Merge a batch of daily rows into the stored first and last sale day per triple."""
    rows = daily_batch.select("state", "insights_product_key", "sold_on").join(
        dim_product.select("insights_product_key", "category", "brand"), "insights_product_key", "inner"
    )
    partial = (
        rows.where(F.col("state").isNotNull() & F.col("category").isNotNull() & F.col("brand").isNotNull())
        .groupBy(*SPAN_KEYS)
        .agg(F.min("sold_on").alias("first_sale"), F.max("sold_on").alias("last_sale"))
    )
    merge.merge_batch(partial, store_path, merge.bucket(*SPAN_KEYS), merge.by_key(SPAN_KEYS, merge.span("first_sale", "last_sale")))


def activity_spans(spark: SparkSession, store_path: str) -> DataFrame:
    return merge.read_stored(spark, store_path, SPANS)


def _latest_events(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("importedproductid").agg(
        *merge.latest_by(["last_event_time", "last_event_id"], LINK_STATE_VALUES)()
    )
    return merge.unpack(best, ["importedproductid"], LINK_STATE_VALUES)


def merge_link_state(events_batch: DataFrame, store_path: str) -> None:
    """Merge a batch of link events into the stored latest event per listing.

    The latest event has the greatest time, then the greatest id, so a
    late-arriving older event never replaces a newer one.
    """
    renamed = events_batch.select(
        "importedproductid",
        F.col("id").alias("last_event_id"),
        F.col("action").alias("last_action"),
        F.col("eventdatepst").alias("last_event_time"),
        F.col("productid").alias("last_productid"),
        F.col("userid").alias("last_userid"),
    )
    partial = _latest_events(renamed)
    merge.merge_batch(partial, store_path, merge.bucket("importedproductid"), _latest_events)


def link_states(spark: SparkSession, store_path: str) -> DataFrame:
    return merge.read_stored(spark, store_path, LINK_STATES)


# Tables derived from receipt lines ------------------------------------------------
#
# A line that was sent again must not count twice, in whichever batch it comes, so these
# keep the distinct lines beside what they derive from them.

DAILY_SALES = "state string, insights_product_key long, sold_on date, sales decimal(38,4), quantity long"


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def merge_daily_sales(lines_batch: DataFrame, store_path: str) -> None:
    """Take a batch of receipt lines into the stored daily product sales, restating the days it touches."""
    counted = lines_batch.where(F.col("state").isNotNull() & (F.col("exclude_from_insights") != 1))
    lines = counted.withColumn("sold_on", calendar_date("transaction_date_local"))

    def sales(rows: DataFrame) -> DataFrame:
        return rows.groupBy("state", "insights_product_key", "sold_on").agg(
            F.sum(net_amount()).cast(SUM_MONEY).alias("sales"), F.count(F.lit(1)).alias("quantity"))

    merge.merge_batch(lines, store_path, F.col("sold_on").cast("string"), _distinct, sales)


def daily_sales(spark: SparkSession, store_path: str) -> DataFrame:
    """Sales and number of lines per state, product and day; sales are null where no line has both price and discount."""
    return merge.read_stored(spark, store_path, DAILY_SALES, "summary")


PROFILES = "customer_key long, first_purchase timestamp_ntz, last_purchase timestamp_ntz, receipts long, net_sales decimal(38,4), main_store_id long"


def _profiles(lines: DataFrame) -> DataFrame:
    """One row per customer; lines are reduced per receipt first, so that one with very many spreads over tasks."""
    at = "transaction_date_local"
    visits = lines.groupBy("customer_key", "receipt_id", "store_id").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.sum(net_amount()).alias("net"))
    totals = visits.groupBy("customer_key").agg(
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
        F.count_distinct("receipt_id").alias("receipts"),
        F.sum("net").cast(SUM_MONEY).alias("net_sales"),
    )
    by_store = visits.where(F.col("store_id").isNotNull()).groupBy("customer_key", "store_id").agg(F.count(F.lit(1)).alias("n"))
    main = by_store.groupBy("customer_key").agg(F.max(F.struct("n", (-F.col("store_id")).alias("id")))["id"].alias("id"))
    return totals.join(main, "customer_key", "left").select(*totals.columns, (-F.col("id")).alias("main_store_id"))


def merge_shopper_profiles(lines_batch: DataFrame, store_path: str) -> None:
    """Take a batch of receipt lines into the stored profiles of the customers it names."""
    named = lines_batch.where(F.col("customer_key").isNotNull())
    merge.merge_batch(named, store_path, merge.bucket("customer_key"), _distinct, _profiles)


def shopper_profiles(spark: SparkSession, shoppers: DataFrame, store_path: str) -> DataFrame:
    """The stored profiles of loyalty shoppers; ties for the main store go to the smallest id."""
    return merge.read_stored(spark, store_path, PROFILES, "summary").join(shoppers.select("customer_key"), "customer_key", "left_semi")


# Distinct counts are kept as sketches of 2**14 cells, with an error of about 0.8 %; small ones take a few bytes.
SKETCH_BITS = 14
REACH = "state string, brand string, day date, shoppers binary"


def merge_brand_reach(lines_batch: DataFrame, dim_product: DataFrame, store_path: str) -> None:
    """Take a batch of receipt lines into the stored sketches of each brand's shoppers by state and day."""
    lines = brand_lines(lines_batch.where(F.col("customer_key").isNotNull()), dim_product)
    keys = ["state", "brand", "day"]
    daily = lines.withColumn("day", calendar_date("transaction_date_local")).groupBy(*keys).agg(
        F.hll_sketch_agg("customer_key", SKETCH_BITS).alias("shoppers"))
    union = merge.by_key(keys, lambda: [F.hll_union_agg("shoppers").alias("shoppers")])
    merge.merge_batch(daily, store_path, F.date_format("day", "yyyy-MM"), union)


def brand_reach(spark: SparkSession, store_path: str, start: dt.date, end: dt.date) -> DataFrame:
    """About how many different shoppers each brand had in each state from ``start`` up to, not including, ``end``.

    Only the months of the range are read, and none of the receipt lines.
    """
    first, last = f"{start:%Y-%m}", f"{end:%Y-%m}"
    days = merge.read_stored(spark, store_path, REACH, wanted=lambda month: first <= month <= last)
    inside = days.where((F.col("day") >= F.lit(start)) & (F.col("day") < F.lit(end)))
    return inside.groupBy("state", "brand").agg(F.hll_sketch_estimate(F.hll_union_agg("shoppers")).alias("shoppers_estimate"))
