"""Receipt-level and weekly sales analytics, exact and approximate.

Distinct receipt counts are taken from one row per receipt (lines are
first combined per receipt, keyed by receipt id so a busy store spreads
over many tasks).  The approximate versions use HyperLogLog++ and the
Greenwald-Khanna quantile sketch, which merge partial results and never
gather a group in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SUM_MONEY, calendar_date, net_amount, ratio, week_start
from ..functions.periods import Period, trailing_days
from ..operators.stores import demographic_line

# Relative standard deviation asked of the distinct-count sketches; it
# keeps nearly all estimates within a few percent of the exact count.
APPROX_RSD = 0.01
# Rank accuracy of the quantile sketch: error at most n / accuracy ranks.
QUANTILE_ACCURACY = 10000


def receipt_totals(receipt_lines: DataFrame) -> DataFrame:
    """One row per receipt: store, shopper, first time, lines, net total, delivery."""
    delivery = F.col("is_delivery")
    return receipt_lines.groupBy("receipt_id").agg(
        F.min("store_id").alias("store_id"),
        F.min("customer_key").alias("customer_key"),
        F.min("transaction_date_local").alias("first_time"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.sum(net_amount()).cast(SUM_MONEY).alias("net_total"),
        F.when(F.max((delivery == 1).cast("int")) == 1, F.lit(True))
        .when(F.max((delivery == 0).cast("int")) == 1, F.lit(False))
        .alias("is_delivery"),
    )


def daily_fact_reconciliation(
    daily: DataFrame, receipt_lines: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Daily product fact against receipt lines per (state, product, day) in ``[start, end)``."""
    keys = ["state", "insights_product_key", "sold_on"]
    period = Period(start, end)
    fact = (
        daily.where(period.contains("sold_on", "date"))
        .groupBy(*keys)
        .agg(
            F.sum("sales").cast(SUM_MONEY).alias("fact_sales"),
            F.count(F.lit(1)).cast("bigint").alias("fact_rows"),
        )
    )
    lines = (
        receipt_lines.where(F.col("state").isNotNull() & period.contains("transaction_date_local"))
        .withColumn("sold_on", calendar_date("transaction_date_local"))
        .groupBy(*keys)
        .agg(
            F.sum(net_amount()).cast(SUM_MONEY).alias("line_sales"),
            F.count(F.lit(1)).cast("bigint").alias("line_rows"),
        )
    )
    joined = fact.join(lines, keys, "full_outer")
    gap = (F.coalesce("fact_sales", F.lit(0)) - F.coalesce("line_sales", F.lit(0))).cast(SUM_MONEY)
    return joined.select(*keys, "fact_sales", "fact_rows", "line_sales", "line_rows", gap.alias("sales_gap"))


def _weekly_receipts(receipt_lines: DataFrame) -> DataFrame:
    return receipt_lines.where(F.col("state").isNotNull()).withColumn(
        "week_start", week_start("transaction_date_local")
    )


def _receipts_with(flag: str) -> Column:
    """Receipts (with an id) whose 0/1 ``flag`` is 1; lines without a receipt id are no receipt."""
    return F.coalesce(
        F.sum(F.when(F.col("receipt_id").isNotNull(), F.col(flag))), F.lit(0)
    ).cast("bigint")


def delivery_share_by_state_week(receipt_lines: DataFrame) -> DataFrame:
    """Weekly share of receipts per state that include a delivery line."""
    keys = ["week_start", "state"]
    per_receipt = _weekly_receipts(receipt_lines).groupBy(*keys, "receipt_id").agg(
        F.max(F.coalesce(F.col("is_delivery") == 1, F.lit(False)).cast("int")).alias("delivery")
    )
    return per_receipt.groupBy(*keys).agg(
        F.count("receipt_id").cast("bigint").alias("receipts"),
        _receipts_with("delivery").alias("delivery_receipts"),
    ).withColumn("delivery_share", ratio("delivery_receipts", "receipts"))


def demographic_coverage_by_state(receipt_lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Weekly share of receipts per state with a known shopper of usable gender and birth date.

    Lines without a customer key stay out of the join with shoppers, where they would all meet in one task.
    """
    keys = ["week_start", "state"]
    lines = _weekly_receipts(receipt_lines).select(*keys, "receipt_id", "customer_key")
    known = shoppers.select("customer_key", F.lit(1).alias("known"), demographic_line().cast("int").alias("demo"))
    keyed = lines.where(F.col("customer_key").isNotNull()).join(known, "customer_key", "left")
    anonymous = lines.where(F.col("customer_key").isNull()).withColumns({"known": F.lit(0), "demo": F.lit(0)})
    per_receipt = keyed.unionByName(anonymous).groupBy(*keys, "receipt_id").agg(
        F.max(F.coalesce("known", F.lit(0))).alias("known"),
        F.max(F.coalesce("demo", F.lit(0))).alias("demo"),
    )
    return per_receipt.groupBy(*keys).agg(
        F.count("receipt_id").cast("bigint").alias("receipts"),
        _receipts_with("known").alias("known_receipts"),
        _receipts_with("demo").alias("demographic_receipts"),
    ).withColumn("demographic_share", ratio("demographic_receipts", "receipts"))


def approx_receipts_per_store(receipt_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Approximate distinct receipts per store over ``[D-30, D-1]``, with exact line counts."""
    lines = receipt_lines.where(
        F.col("store_id").isNotNull() & trailing_days(as_of, 30).contains("transaction_date_local")
    )
    return lines.groupBy("store_id").agg(
        F.greatest(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("receipt_id", 14)), F.lit(0)), F.lit(1)).cast("bigint").alias("receipts_estimate"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
    )


def approx_shoppers_per_state_week(receipt_lines: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct identified shoppers per state and week."""
    lines = receipt_lines.where(F.col("state").isNotNull() & F.col("customer_key").isNotNull())
    return (
        lines.groupBy(week_start("transaction_date_local").alias("week_start"), "state")
        .agg(F.approx_count_distinct("customer_key", rsd).cast("bigint").alias("shoppers_estimate"))
    )


def approx_receipt_value_quantiles(
    receipt_lines: DataFrame, as_of: dt.date, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median and 90th percentile of receipt value per state over ``[D-30, D-1]``."""
    lines = receipt_lines.where(
        F.col("state").isNotNull() & trailing_days(as_of, 30).contains("transaction_date_local")
    )
    receipts = (
        lines.groupBy("state", "receipt_id")
        .agg(F.sum(net_amount()).alias("value"))
        .where(F.col("value").isNotNull())
        .withColumn("value", F.col("value").cast("double"))
    )
    return receipts.groupBy("state").agg(
        F.count(F.lit(1)).cast("bigint").alias("receipts"),
        F.percentile_approx("value", 0.5, accuracy).alias("p50"),
        F.percentile_approx("value", 0.9, accuracy).alias("p90"),
    )
