"""Declared schemas of the twelve source tables and of two kept beside them.

Timestamps are wall-clock local times without zone (``timestamp_ntz``)
and money is ``decimal(18,4)``.  The first column of each dimension is
its key.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "categories": _schema(("category_id", T.LongType()), ("category", T.StringType())),
    "stores": _schema(
        ("store_id", T.LongType()),
        ("name", T.StringType()),
        ("state", T.StringType()),
        ("company_id", T.LongType()),
        ("active", T.IntegerType()),
        ("date_created", TS),
    ),
    "shoppers": _schema(
        ("customer_key", T.LongType()), ("gender", T.StringType()), ("dob", T.DateType())
    ),
    "dim_brand": _schema(("brand_id", T.LongType()), ("name", T.StringType())),
    "brands": _schema(("brand_id", T.LongType()), ("name", T.StringType())),
    "products": _schema(
        ("product_id", T.LongType()),
        ("brand_id", T.LongType()),
        ("product", T.StringType()),
        ("category", T.StringType()),
        ("original_brand_id", T.LongType()),
        ("primary_trait_value_number", T.DecimalType(10, 2)),
        ("primary_trait_name", T.StringType()),
        ("primary_trait_value", T.StringType()),
        ("segment", T.StringType()),
    ),
    "dim_product": _schema(
        ("insights_product_key", T.LongType()),
        ("category", T.StringType()),
        ("brand", T.StringType()),
    ),
    "app_users": _schema(("id", T.LongType()), ("name", T.StringType())),
    "listings": _schema(
        ("imported_product_id", T.LongType()),
        ("store_id", T.LongType()),
        ("product_id", T.LongType()),
        ("predicted_category_id", T.LongType()),
        ("name", T.StringType()),
        ("vendor", T.StringType()),
        ("product_type", T.StringType()),
        ("category", T.StringType()),
        ("brand", T.StringType()),
        ("unit", T.StringType()),
        ("link_date", TS),
        ("linked_by", T.StringType()),
        ("link_date_filled", TS),
        ("flagged", T.BooleanType()),
        ("flagged_date", TS),
        ("flag_comments", T.StringType()),
        ("flagged_by", T.StringType()),
    ),
    "link_events": _schema(
        ("id", T.LongType()),
        ("action", T.StringType()),
        ("eventdatepst", TS),
        ("unlinksource", T.StringType()),
        ("importedproductid", T.LongType()),
        ("productid", T.LongType()),
        ("userid", T.LongType()),
    ),
    "receipt_lines": _schema(
        ("receipt_id", T.LongType()),
        ("state", T.StringType()),
        ("company_id", T.LongType()),
        ("store_id", T.LongType()),
        ("customer_key", T.LongType()),
        ("insights_product_key", T.LongType()),
        ("base_price", MONEY),
        ("discount", MONEY),
        ("transaction_date_local", TS),
        ("is_delivery", T.IntegerType()),
        ("exclude_from_insights", T.IntegerType()),
    ),
    "daily_product_sales": _schema(
        ("state", T.StringType()),
        ("insights_product_key", T.LongType()),
        ("sold_on", T.DateType()),
        ("sales", MONEY),
        ("quantity", T.LongType()),
    ),
    "dim_product_brand": _schema(("insights_product_key", T.LongType()), ("brand_id", T.LongType())),
    "listing_snapshots": _schema(
        ("snapshot_date", T.DateType()),
        ("imported_product_id", T.LongType()),
        ("store_id", T.LongType()),
        ("product_id", T.LongType()),
        ("flagged", T.BooleanType()),
        ("flagged_date", TS),
        ("flagged_by", T.StringType()),
    ),
}

# Tables that only some analytics need; a source may lack them.
EXTRA_TABLES = ("dim_product_brand", "listing_snapshots")
TABLE_NAMES: tuple[str, ...] = tuple(name for name in SCHEMAS if name not in EXTRA_TABLES)

# The time column of each fact table, used to replay a past run date by
# cutting facts at the end of that day.
FACT_TIME_COLUMNS = {
    "receipt_lines": "transaction_date_local",
    "daily_product_sales": "sold_on",
    "link_events": "eventdatepst",
}
