"""Source data quality: orphan keys, repeated rows, line validation and snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.schemas import TABLE_NAMES

# Each foreign key between source tables: (table, column, referenced table, referenced column).
RELATIONS = (
    ("listings", "store_id", "stores", "store_id"),
    ("listings", "product_id", "products", "product_id"),
    ("listings", "predicted_category_id", "categories", "category_id"),
    ("link_events", "importedproductid", "listings", "imported_product_id"),
    ("link_events", "productid", "products", "product_id"),
    ("link_events", "userid", "app_users", "id"),
    ("products", "brand_id", "dim_brand", "brand_id"),
    ("products", "brand_id", "brands", "brand_id"),
    ("receipt_lines", "store_id", "stores", "store_id"),
    ("receipt_lines", "customer_key", "shoppers", "customer_key"),
    ("receipt_lines", "insights_product_key", "dim_product", "insights_product_key"),
    ("daily_product_sales", "insights_product_key", "dim_product", "insights_product_key"),
)


def _relation_name(left, column, right, target) -> str:
    return f"{left}.{column}->{right}.{target}"


def join_coverage_audit(tables) -> DataFrame:
    """Per foreign key: rows checked, rows with a NULL key, and rows whose key has no partner.

    ``tables`` maps table names to DataFrames.  Each referencing table is
    scanned once: its key columns are unpivoted into (relation, key) pairs
    and counted per pair, which combines map-side, so a hot key is one row
    per task.  One join against the referenced keys of every relation then
    finds the orphans.
    """
    by_left: dict[str, list[tuple[str, str]]] = {}
    for left, column, right, target in RELATIONS:
        by_left.setdefault(left, []).append((_relation_name(left, column, right, target), column))
    keyed = None
    for left, rels in by_left.items():
        pairs = F.explode(
            F.array(*[F.struct(F.lit(name).alias("relation"), F.col(c).cast("bigint").alias("k")) for name, c in rels])
        )
        part = tables[left].select(pairs.alias("p")).select("p.relation", "p.k")
        keyed = part if keyed is None else keyed.unionByName(part)
    counts = keyed.groupBy("relation", "k").agg(F.count(F.lit(1)).alias("n"))

    partners = None
    for left, column, right, target in RELATIONS:
        part = (
            tables[right]
            .select(F.lit(_relation_name(left, column, right, target)).alias("relation"), F.col(target).cast("bigint").alias("k"))
            .where(F.col("k").isNotNull())
        )
        partners = part if partners is None else partners.unionByName(part)
    partners = partners.distinct().withColumn("found", F.lit(1))

    checked = counts.join(partners, ["relation", "k"], "left").withColumn("here", F.lit(True))
    # A relation whose table is empty still has its row.
    names = tables["listings"].sparkSession.createDataFrame([(_relation_name(*r),) for r in RELATIONS], "relation string")
    return names.join(checked, "relation", "left").withColumn("n", F.when(F.col("here"), F.col("n"))).groupBy("relation").agg(
        F.coalesce(F.sum(F.when(F.col("k").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("rows_null"),
        F.coalesce(F.sum(F.when(F.col("k").isNotNull() & F.col("found").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("rows_orphan"),
    )


def staging_duplicate_audit(tables, names=TABLE_NAMES) -> DataFrame:
    """Per table: rows, distinct rows, and first-column values repeated across rows."""
    parts = []
    for name in names:
        df = tables[name]
        key = df.columns[0]
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = distinct_rows.groupBy(key).agg(
            F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_row_count"),
                F.sum(F.when(F.col(key).isNotNull() & (F.col("rows") > 1), F.lit(1)).otherwise(F.lit(0)))
                .cast("bigint")
                .alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table"),
                F.lit(key).alias("key_column"),
                "row_count",
                "distinct_row_count",
                F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


QUARANTINE_REASONS = ("duplicate", "null_store", "unknown_store", "unknown_product", "negative_net")


def validate_receipt_lines(receipt_lines: DataFrame, stores: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every line with the first reason it fails (NULL when it is clean).

    Order of checks: an extra copy of an identical line, a NULL store, an
    unknown store, an unknown product, a discount above the price.
    Identical lines (NULLs equal) are grouped once with their copy count;
    the first copy is checked further and the others are duplicates.
    """
    cols = receipt_lines.columns
    copies = receipt_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    known_stores = stores.select(F.col("store_id").alias("_sid")).distinct().withColumn("_store_ok", F.lit(True))
    known_products = (
        dim_product.select(F.col("insights_product_key").alias("_pid")).distinct().withColumn("_product_ok", F.lit(True))
    )
    checked = copies.join(known_stores, F.col("store_id") == F.col("_sid"), "left").join(
        known_products, F.col("insights_product_key") == F.col("_pid"), "left"
    )
    first_reason = (
        F.when(F.col("store_id").isNull(), F.lit("null_store"))
        .when(F.col("_store_ok").isNull(), F.lit("unknown_store"))
        .when(F.col("_product_ok").isNull(), F.lit("unknown_product"))
        .when(F.col("discount") > F.col("base_price"), F.lit("negative_net"))
    )
    # One output row per copy: the first copy carries the line's own
    # reason, the others are duplicates.  The copy count of one line is
    # expanded with a generator, never gathered.
    expanded = checked.select(
        *cols,
        first_reason.alias("_first_reason"),
        F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    )
    return expanded.select(
        *cols,
        F.when(F.col("_copy") > 1, F.lit("duplicate")).otherwise(F.col("_first_reason")).alias("reason"),
    )


def receipt_line_quarantine(receipt_lines: DataFrame, stores: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines that fail validation, with the first reason each fails."""
    return validate_receipt_lines(receipt_lines, stores, dim_product).where(F.col("reason").isNotNull())


def clean_receipt_lines(receipt_lines: DataFrame, stores: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines that pass validation, columns unchanged."""
    return (
        validate_receipt_lines(receipt_lines, stores, dim_product)
        .where(F.col("reason").isNull())
        .drop("reason")
    )


def listings_daily_snapshot(listings: DataFrame, as_of: dt.date) -> DataFrame:
    """Every distinct listing row once, stamped with ``snapshot_date = D``."""
    return listings.distinct().select(F.lit(as_of).alias("snapshot_date"), *listings.columns)
