"""Recent links beside catalog attributes, and repeatable hash sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import contains_ignoring_case, package_size
from ..functions.periods import Period

RECENT_LINK_COLUMNS = (
    "imported_product_id",
    "pos_product_name",
    "pos_category",
    "predicted_category",
    "pos_brand",
    "pos_vendor",
    "pos_package_size",
    "tagged_product_name",
    "tagged_category",
    "tagged_brand",
    "tagged_package_size",
    "linked_by",
    "link_date_filled",
)


def recent_links(
    listings: DataFrame,
    categories: DataFrame,
    products: DataFrame,
    actor: str,
    period: Period,
) -> DataFrame:
    """Listings linked in ``period`` by an actor whose name contains ``actor``.

    Each listing is shown beside its predicted category and the catalog
    product it was linked to; both must exist.  Repeated listing rows
    repeat.
    """
    recent = listings.where(
        contains_ignoring_case("linked_by", actor) & period.contains("link_date_filled")
    )
    cats = categories.select(
        F.col("category_id").alias("predicted_category_id"), F.col("category").alias("predicted_category")
    )
    prods = products.select(
        "product_id",
        F.col("product").alias("tagged_product_name"),
        F.col("category").alias("tagged_category"),
        F.col("original_brand_id").alias("tagged_brand"),
        package_size("primary_trait_value_number", "primary_trait_name").alias("tagged_package_size"),
    )
    joined = recent.join(cats, "predicted_category_id", "inner").join(prods, "product_id", "inner")
    return joined.select(
        "imported_product_id",
        F.col("name").alias("pos_product_name"),
        F.col("category").alias("pos_category"),
        "predicted_category",
        F.col("brand").alias("pos_brand"),
        F.col("vendor").alias("pos_vendor"),
        F.col("unit").alias("pos_package_size"),
        "tagged_product_name",
        "tagged_category",
        "tagged_brand",
        "tagged_package_size",
        "linked_by",
        "link_date_filled",
    )


def sample_key(seed: str, key: "Column | str") -> Column:
    """Lower-case hex MD5 of ``seed + ':' + key`` in decimal: a portable sample order."""
    k = F.col(key) if isinstance(key, str) else key
    return F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))


def sample_rows(df: DataFrame, n: int, key: str, seed: str) -> DataFrame:
    """The ``min(n, count)`` rows with the smallest seeded hash of ``key``.

    The same seed always draws the same rows in any engine that has MD5.
    Spark plans this as a top-k (each task keeps its best ``n``), never a
    full sort.
    """
    ordered = df.withColumn("_sample_key", sample_key(seed, key))
    return ordered.orderBy("_sample_key", key).limit(int(n)).drop("_sample_key")
