"""What shoppers buy together, come back for and switch between, and where they came from.

All reports here read receipt lines that count for insights, of named brands other than
the house brand.  Lines are first reduced to one row per receipt and brand, or per shopper,
brand and day, so repeated lines change nothing and a busy store costs little more than others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import calendar_date, net_amount, ratio
from ..functions.periods import Period, created_last_week, days_before
from ..operators.stores import created_in
from ..session import materialize
from .brands import reportable_products

WINDOW_DAYS = 28
# Baskets of more brands than this have their pairs made by a join instead of in one row.
WIDE_BASKET = 64
WIDE_PARTS = 32
# Lines of a period for each task that sums up shoppers: more lines make more tasks, not larger ones.
LINES_PER_TASK = 100_000


def brand_lines(receipt_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Lines with a state that count for insights, with the ``category`` and ``brand`` of their product."""
    lines = receipt_lines.where(F.col("state").isNotNull() & (F.col("exclude_from_insights") != 1))
    return lines.join(reportable_products(dim_product), "insights_product_key", "inner")


def known_shoppers(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Lines whose ``customer_key`` is that of a loyalty shopper."""
    return lines.join(shoppers.select("customer_key"), "customer_key", "left_semi")


# Baskets -------------------------------------------------------------------------


def _wide_pairs(baskets: DataFrame) -> DataFrame:
    """Pairs of brands within baskets that hold very many, made by a join over parts of each basket."""
    numbered = materialize(baskets.withColumn("basket", F.monotonically_increasing_id()))
    brands = numbered.select("basket", "state", "baskets", F.explode("brands").alias("brand"))
    own = brands.withColumnRenamed("brand", "brand_a").withColumn("part", F.pmod(F.xxhash64("brand_a"), F.lit(WIDE_PARTS)))
    other = brands.select("basket", F.col("brand").alias("brand_b"), F.explode(F.array(*map(F.lit, range(WIDE_PARTS)))).alias("part"))
    return own.join(other, ["basket", "part"]).where("brand_a < brand_b").select("state", "brand_a", "brand_b", "baskets")


def brand_affinity(receipt_lines: DataFrame, dim_product: DataFrame, wide_basket: int = WIDE_BASKET) -> DataFrame:
    """For each state and pair of brands bought together: baskets with both, with each, and the lift over chance.

    A basket is a receipt in a state.  Baskets with the same brands are counted before any pair is made, so pairs
    are made once per distinct set of brands; sets of more than ``wide_basket`` brands are spread over many tasks.
    """
    lines = brand_lines(receipt_lines, dim_product)
    sets = lines.groupBy("state", "receipt_id").agg(F.array_sort(F.collect_set("brand")).alias("brands"))
    baskets = materialize(sets.groupBy("state", "brands").agg(F.count(F.lit(1)).alias("baskets")))
    wide = F.size("brands") > wide_basket
    beside = F.transform("brands", lambda a, i: F.transform(F.slice("brands", i + 2, F.size("brands")), lambda b: F.struct(a.alias("brand_a"), b.alias("brand_b"))))
    pairs = baskets.where(~wide).select("state", F.explode(F.flatten(beside)).alias("p"), "baskets").select("state", "p.*", "baskets")
    pairs = pairs.unionByName(_wide_pairs(baskets.where(wide)))
    both = pairs.groupBy("state", "brand_a", "brand_b").agg(F.sum("baskets").alias("baskets_both"))
    each = baskets.select("state", F.explode("brands").alias("brand"), "baskets").groupBy("state", "brand").agg(F.sum("baskets").alias("n"))
    totals = baskets.groupBy("state").agg(F.sum("baskets").alias("total"))
    found = (
        both.join(each.select("state", F.col("brand").alias("brand_a"), F.col("n").alias("baskets_a")), ["state", "brand_a"])
        .join(each.select("state", F.col("brand").alias("brand_b"), F.col("n").alias("baskets_b")), ["state", "brand_b"])
        .join(totals, "state")
    )
    chance = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return found.select(
        "state", "brand_a", "brand_b", "baskets_both", "baskets_a", "baskets_b",
        (F.col("baskets_both").cast("double") * F.col("total") / chance).alias("lift"))


# Loyalty -------------------------------------------------------------------------


def brand_trial_repeat(
    receipt_lines: DataFrame, dim_product: DataFrame, shoppers: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per state and brand: shoppers who tried it, and those who bought it again on one of the next ``days`` days.

    A trial is a shopper's first day with the brand in the state, over all history before ``D``; it counts
    once all its ``days`` days lie before ``D``.
    """
    lines = known_shoppers(receipt_lines.where(Period(None, as_of).contains("transaction_date_local")), shoppers)
    keys = ["state", "brand", "customer_key"]
    bought = brand_lines(lines, dim_product).select(*keys, calendar_date("transaction_date_local").alias("day")).distinct()
    # Whether somebody came back in time shows on the second day alone.
    in_order = Window.partitionBy(*keys).orderBy("day")
    trials = bought.select(
        "state", "brand", "day", F.row_number().over(in_order).alias("number"), F.lead("day").over(in_order).alias("next")
    ).where((F.col("number") == 1) & (F.col("day") < F.lit(days_before(as_of, days))))
    counted = trials.groupBy("state", "brand").agg(
        F.count(F.lit(1)).alias("trial_shoppers"), F.count_if(F.col("next") <= F.date_add("day", days)).alias("repeat_shoppers"))
    return counted.withColumn("repeat_share", ratio("repeat_shoppers", "trial_shoppers"))


def brand_switching(
    receipt_lines: DataFrame, dim_product: DataFrame, shoppers: DataFrame, as_of: dt.date, days: int = WINDOW_DAYS
) -> DataFrame:
    """Per market, how many shoppers moved from one main brand to another between two periods of ``days`` days.

    A main brand is the one a shopper spent most on, the first by name if equal; it is null in a
    period without purchases.  Each shopper counts once in each market they bought in.
    """
    current, prior = Period(days_before(as_of, days), as_of), Period(days_before(as_of, 2 * days), days_before(as_of, days))
    recent = receipt_lines.where(current.union(prior).contains("transaction_date_local"))
    lines = brand_lines(known_shoppers(recent, shoppers), dim_product).where(F.col("category").isNotNull())
    shopper = ["state", "category", "customer_key"]
    spent = lines.select(
        *shopper, "brand", current.contains("transaction_date_local").alias("is_current"), F.coalesce(net_amount(), F.lit(0)).alias("spent"))
    # Dealt out once by shopper, lines need no other shuffle for the sums by brand and the choice among them.
    spent = spent.repartition(max(2, 1 + recent.count() // LINES_PER_TASK), *shopper)
    per_brand = spent.groupBy(*shopper, "brand").agg(
        F.sum(F.when(F.col("is_current"), F.col("spent"))).alias("current"), F.sum(F.when(~F.col("is_current"), F.col("spent"))).alias("prior"))

    def main_brand(period: str):
        return F.min(F.when(F.col(period).isNotNull(), F.struct((-F.col(period)).alias("spent"), "brand")))["brand"]

    moves = per_brand.groupBy(*shopper).agg(main_brand("prior").alias("from_brand"), main_brand("current").alias("to_brand"))
    return moves.groupBy("state", "category", "from_brand", "to_brand").agg(F.count(F.lit(1)).alias("shoppers"))


def new_store_origins(stores: DataFrame, receipt_lines: DataFrame, shoppers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per new store, the stores its shoppers last bought at before their first purchase there, with their shares.

    A shopper without an earlier purchase has a null origin.
    """
    opened = created_in(stores, created_last_week(as_of)).select("store_id")
    lines = receipt_lines.where(Period(None, as_of).contains("transaction_date_local") & F.col("store_id").isNotNull())
    lines = known_shoppers(lines, shoppers).select("customer_key", "store_id", F.col("transaction_date_local").alias("at"))
    firsts = lines.join(opened, "store_id", "left_semi").groupBy("store_id", "customer_key").agg(F.min("at").alias("first"))
    visits = lines.select("customer_key", F.col("store_id").alias("origin"), "at")
    earlier = firsts.join(visits, "customer_key").where(F.col("at") < F.col("first"))
    latest = earlier.groupBy("store_id", "customer_key").agg(F.max(F.struct("at", (-F.col("origin")).alias("origin")))["origin"].alias("origin"))
    origins = firsts.join(latest, ["store_id", "customer_key"], "left").groupBy("store_id", (-F.col("origin")).alias("origin_store_id"))
    counted = origins.agg(F.count(F.lit(1)).alias("shoppers"))
    return counted.withColumn("share", ratio("shoppers", F.sum("shoppers").over(Window.partitionBy("store_id"))))
