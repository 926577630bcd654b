"""Brand market share in state and category markets, and its weekly alerts.

Daily product facts are aggregated per (state, product) before they meet
``dim_product``, so the join sees one row per product and state rather
than one per day, and the rank and share windows see one row per brand.
The current and prior weeks come from one scan labelled by period.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import SUM_MONEY, net_amount, ratio, week_start
from ..functions.periods import Period, current_week, days_before, prior_week
from ..operators.novelty import compare_periods, gained_members, lost_members
from ..operators.share import DEFAULT_TIERS, Tier, activity_span, market_share, period_change, tier_condition

MARKET = ("state", "category")
TRIPLE = ("state", "category", "brand")
HOUSE_BRAND = "House Brand"

ALERT_COLUMNS = (
    "week",
    "state",
    "category",
    "brand",
    "current_sales",
    "current_quantity",
    "current_brand_category_share",
    "brand_category_share_change",
    "current_aip",
    "first_sale",
    "last_sale",
)


def reportable_products(dim_product: DataFrame) -> DataFrame:
    """Analytics products of named brands other than the house brand."""
    return dim_product.where(F.col("brand") != HOUSE_BRAND).select(
        "insights_product_key", "category", "brand"
    )


def _brand_facts(rows: DataFrame, dim_product: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Sum daily rows per (extra, state, product), then attach category and brand."""
    per_product = rows.groupBy(*extra, "state", "insights_product_key").agg(
        F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity")
    )
    return per_product.join(reportable_products(dim_product), "insights_product_key", "inner")


def _shares(facts: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return market_share(facts, [*extra, *MARKET], ["brand"], "sales", "quantity")


def brand_market_share_week(
    daily: DataFrame, dim_product: DataFrame, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    """Each brand's totals, average price, rank and share in its market for ``[start, end)``."""
    rows = daily.where(Period(start, end).contains("sold_on", "date"))
    return _shares(_brand_facts(rows, dim_product)).select(
        "state", "category", "brand", "total_sales", "total_quantity", "aip", "market_rank", "market_share"
    )


SHARE_VALUES = ("total_sales", "total_quantity", "aip", "market_rank", "market_share")


def weekly_shares(daily: DataFrame, dim_product: DataFrame, as_of: dt.date) -> DataFrame:
    """Shares of the current and prior weeks, paired for brands present in both.

    One scan of the two weeks, labelled by period; shares and ranks are
    computed per period and market, then the weeks are paired by key.
    """
    cur, pri = current_week(as_of), prior_week(as_of)
    rows = daily.where(cur.union(pri).contains("sold_on", "date")).withColumn(
        "period",
        F.when(cur.contains("sold_on", "date"), F.lit("current")).otherwise(F.lit("prior")),
    )
    shares = _shares(_brand_facts(rows, dim_product, ["period"]), ["period"])
    return period_change(shares, TRIPLE, "market_share", SHARE_VALUES)


def brand_share_change_all(daily: DataFrame, dim_product: DataFrame, as_of: dt.date) -> DataFrame:
    """Week-over-week share change of every brand present in both weeks."""
    return weekly_shares(daily, dim_product, as_of).select(
        "state",
        "category",
        "brand",
        F.col("prior_total_sales").alias("prior_sales"),
        F.col("current_total_sales").alias("current_sales"),
        F.col("prior_market_share").alias("prior_share"),
        F.col("current_market_share").alias("current_share"),
        F.col("market_share_change").alias("share_change"),
        F.col("prior_market_rank").alias("prior_rank"),
        F.col("current_market_rank").alias("current_rank"),
    )


def _alert_rows(changes: DataFrame, tiers: Sequence[Tier]) -> DataFrame:
    return changes.where(
        tier_condition(tiers, "category", "market_share_change", "prior_market_rank")
    )


def brand_share_alerts(
    daily: DataFrame,
    dim_product: DataFrame,
    as_of: dt.date,
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Brands whose market share moved sharply from the prior to the current week.

    ``first_sale`` and ``last_sale`` span the whole history of the alerted
    triples alone.  A tier admits only so many ranks of each market, so there
    are few alerts however much is sold, and they are broadcast to that scan.
    """
    alerts = _alert_rows(weekly_shares(daily, dim_product, as_of), tiers)
    sold = daily.select("state", "insights_product_key", "sold_on").join(reportable_products(dim_product), "insights_product_key")
    span = activity_span(sold, TRIPLE, "sold_on", only=F.broadcast(alerts.select(*TRIPLE)))
    return (
        alerts.join(span, list(TRIPLE), "inner")
        .select(
            F.lit(as_of).alias("week"),
            "state",
            "category",
            "brand",
            F.col("current_total_sales").alias("current_sales"),
            F.col("current_total_quantity").alias("current_quantity"),
            F.col("current_market_share").alias("current_brand_category_share"),
            F.col("market_share_change").alias("brand_category_share_change"),
            F.col("current_aip"),
            F.col("first").alias("first_sale"),
            F.col("last").alias("last_sale"),
        )
        .orderBy(F.abs(F.col("brand_category_share_change")).desc_nulls_first())
    )


def alert_triples(
    daily: DataFrame, dim_product: DataFrame, as_of: dt.date, tiers: Sequence[Tier] = DEFAULT_TIERS
) -> DataFrame:
    """The (state, category, brand) keys that alert for ``as_of``, without the history span.

    Every alerted key has sales in the current week, so it always has a
    span; follow-up reports that need only the keys skip the full-history scan.
    """
    return _alert_rows(weekly_shares(daily, dim_product, as_of), tiers).select(*TRIPLE)


def _triple_span(daily: DataFrame, dim_product: DataFrame) -> DataFrame:
    """First and last sale day of every (state, category, brand), all history.

    Days are reduced per (state, product) with ``min``/``max`` that combine
    map-side, so the full-history scan ships one row per state and product
    from each task; the result is bounded by states times products.
    """
    per_product = daily.groupBy("state", "insights_product_key").agg(
        F.min("sold_on").alias("first"), F.max("sold_on").alias("last")
    )
    return (
        per_product.join(reportable_products(dim_product), "insights_product_key", "inner")
        .groupBy(*TRIPLE)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def brand_share_alert_drivers(
    daily: DataFrame, dim_product: DataFrame, as_of: dt.date, tiers: Sequence[Tier] = DEFAULT_TIERS
) -> DataFrame:
    """How much each product of an alerted brand added to, or took from, the brand's change in market share.

    A product's part is its sales over the market's in the current week, less the same for the prior
    week; the parts of an alert add up to its change.  Products without a row in either week have none.
    """
    cur, pri = current_week(as_of), prior_week(as_of)
    in_current = cur.contains("sold_on", "date")
    per_product = daily.where(cur.union(pri).contains("sold_on", "date")).groupBy("state", "insights_product_key").agg(
        F.sum(F.when(in_current, F.col("sales"))).alias("current_sales"), F.sum(F.when(~in_current, F.col("sales"))).alias("prior_sales"))
    facts = per_product.join(reportable_products(dim_product), "insights_product_key", "inner")
    totals = facts.groupBy(*MARKET).agg(F.sum("current_sales").alias("current_total"), F.sum("prior_sales").alias("prior_total"))
    found = facts.join(alert_triples(daily, dim_product, as_of, tiers), list(TRIPLE)).join(totals, list(MARKET))
    sales = {c: F.coalesce(F.col(c), F.lit(0)).cast(SUM_MONEY) for c in ("prior_sales", "current_sales")}
    part = ratio(sales["current_sales"], "current_total") - ratio(sales["prior_sales"], "prior_total")
    return found.select(*TRIPLE, "insights_product_key", *[c.alias(name) for name, c in sales.items()], part.alias("contribution"))


def brand_share_alerts_by_id(
    daily: DataFrame, dim_product: DataFrame, dim_product_brand: DataFrame, dim_brand: DataFrame, as_of: dt.date
) -> DataFrame:
    """Brand share alerts with brands told apart by id, so that those that share a name are watched separately.

    Products without a brand id drop, also from the market totals.  ``brand`` is the id's name, null if unknown.
    """
    ids = dim_product_brand.where(F.col("brand_id").isNotNull()).select("insights_product_key", F.col("brand_id").cast("string").alias("brand"))
    by_id = reportable_products(dim_product).drop("brand").join(ids, "insights_product_key")
    alerts = brand_share_alerts(daily, by_id, as_of).withColumn("brand_id", F.col("brand").cast("long")).drop("brand")
    named = alerts.join(dim_brand.select("brand_id", F.col("name").alias("brand")), "brand_id", "left")
    columns = [c for name in ALERT_COLUMNS for c in (("brand_id", "brand") if name == "brand" else (name,))]
    return named.select(*columns).orderBy(F.abs("brand_category_share_change").desc_nulls_first())


def alerted_products(alerts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """(state, brand, insights_product_key) for every product of an alerted brand in its alerted state.

    Its size is bounded by the alerted triples times their products, far
    below the sales it filters; callers may store and measure it with
    :func:`~shelfwatch.operators.broadcast.checked_broadcast` so the sales
    lines are joined without a shuffle.
    """
    triples = alerts.select(*TRIPLE).distinct()
    return (
        dim_product.select("insights_product_key", "category", "brand")
        .join(triples, ["category", "brand"], "inner")
        .select("state", "brand", "insights_product_key")
        .distinct()
    )


def _alerted_lines(products: DataFrame, receipt_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales lines of alerted brands in their alerted states, both weeks."""
    both = current_week(as_of).union(prior_week(as_of))
    lines = receipt_lines.where(
        (F.col("exclude_from_insights") != 1)
        & F.col("store_id").isNotNull()
        & both.contains("transaction_date_local")
    ).select("state", "insights_product_key", "store_id", "transaction_date_local", "base_price", "discount")
    return lines.join(products, ["state", "insights_product_key"], "inner")


def _store_comparison(alerts, dim_product, receipt_lines, as_of, products) -> DataFrame:
    if products is None:
        products = alerted_products(alerts, dim_product)
    lines = _alerted_lines(products, receipt_lines, as_of)
    return compare_periods(
        lines,
        ["state", "brand", "store_id"],
        current=current_week(as_of).contains("transaction_date_local"),
        prior=prior_week(as_of).contains("transaction_date_local"),
        amount=net_amount(),
    )


def gained_stores(
    alerts: DataFrame,
    dim_product: DataFrame,
    receipt_lines: DataFrame,
    as_of: dt.date,
    products: DataFrame | None = None,
) -> DataFrame:
    """Stores selling an alerted brand in its alerted state this week and not the prior week.

    ``products`` is :func:`alerted_products` of ``alerts``, when the caller
    has already computed it.
    """
    return (
        gained_members(_store_comparison(alerts, dim_product, receipt_lines, as_of, products))
        .select("state", "brand", "store_id", F.col("current_amount").alias("new_sales"))
        .orderBy("state", "brand")
    )


def lost_stores(
    alerts: DataFrame,
    dim_product: DataFrame,
    receipt_lines: DataFrame,
    as_of: dt.date,
    products: DataFrame | None = None,
) -> DataFrame:
    """Stores that sold an alerted brand in its alerted state in the prior week only."""
    return (
        lost_members(_store_comparison(alerts, dim_product, receipt_lines, as_of, products))
        .select("state", "brand", "store_id", F.col("prior_amount").alias("prior_sales"))
        .orderBy("state", "brand")
    )


def brand_activity_span(daily: DataFrame, dim_product: DataFrame) -> DataFrame:
    """First and last sale day and number of selling days per (state, category, brand)."""
    days = daily.select("state", "insights_product_key", "sold_on")
    joined = days.join(
        dim_product.select("insights_product_key", "category", "brand"), "insights_product_key", "inner"
    ).where(F.col("state").isNotNull() & F.col("category").isNotNull() & F.col("brand").isNotNull())
    return activity_span(joined, TRIPLE, "sold_on", count_days=True).select(
        *TRIPLE,
        F.col("first").alias("first_sale"),
        F.col("last").alias("last_sale"),
        F.col("days").cast("bigint").alias("days_sold"),
    )


def top_brands_current_week(
    daily: DataFrame, dim_product: DataFrame, as_of: dt.date, k: int = 10
) -> DataFrame:
    """Brands ranked within the top ``k`` of their market this week, ties kept."""
    rows = daily.where(current_week(as_of).contains("sold_on", "date"))
    return (
        _shares(_brand_facts(rows, dim_product))
        .where(F.col("market_rank") <= k)
        .select("state", "category", "brand", "total_sales", "total_quantity", "market_rank", "market_share")
    )


def weekly_brand_share_history(daily: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every brand's weekly sales, share and rank in its market, over all weeks."""
    rows = daily.withColumn("week_start", week_start("sold_on"))
    return _shares(_brand_facts(rows, dim_product, ["week_start"]), ["week_start"]).select(
        "week_start", "state", "category", "brand", "total_sales", "total_quantity", "market_share", "market_rank"
    )


def run_dates(first: dt.date, last: dt.date, step_days: int = 7) -> list[dt.date]:
    """``first, first + step, ...`` up to and including ``last``."""
    out, day = [], first
    while day <= last:
        out.append(day)
        day += dt.timedelta(days=step_days)
    return out


def _covering_run_dates(day: Column, first: dt.date, last: dt.date, reach_days: int, step_days: int = 7) -> Column:
    """Run dates ``D`` on the weekly grid with ``day <= D <= day + reach_days``.

    A row belongs to at most ``reach_days // step + 1`` run dates; they are
    generated arithmetically, so no join against the list of dates is needed.
    """
    offset = F.datediff(day, F.lit(first))
    first_index = F.greatest(F.ceil(offset / F.lit(step_days)), F.lit(0)).cast("int")
    count = reach_days // step_days + 1
    candidates = F.array(
        *[F.date_add(F.lit(first), (first_index + i) * step_days) for i in range(count)]
    )
    return F.filter(
        candidates, lambda d: (d <= F.lit(last)) & (d <= F.date_add(day, reach_days)) & (d >= day)
    )


def brand_share_alerts_backfill(
    daily: DataFrame,
    dim_product: DataFrame,
    first: dt.date,
    last: dt.date,
    tiers: Sequence[Tier] = DEFAULT_TIERS,
) -> DataFrame:
    """Weekly brand share alerts for every run date from ``first`` to ``last``.

    Each run date ``D`` sees only rows with ``sold_on <= D``.  Every daily
    row is attached to the (at most three) run dates whose two weeks it
    falls in, and all run dates are computed together with the run date as
    one more grouping key, in a single pass.
    """
    span_start = days_before(first, 14)
    rows = daily.where(Period(span_start, last, end_inclusive=True).contains("sold_on", "date"))
    rows = rows.withColumn("week", F.explode(_covering_run_dates(F.col("sold_on"), first, last, 14)))
    rows = rows.withColumn(
        "period",
        F.when(F.col("sold_on") >= F.date_sub(F.col("week"), 7), F.lit("current")).otherwise(F.lit("prior")),
    )
    facts = _brand_facts(rows, dim_product, ["week", "period"])
    shares = _shares(facts, ["week", "period"])
    keys = ("week", *TRIPLE)
    alerts = _alert_rows(period_change(shares, keys, "market_share", SHARE_VALUES), tiers)

    last_current = (
        rows.where(F.col("period") == "current")
        .groupBy("week", "state", "insights_product_key")
        .agg(F.max("sold_on").alias("last"))
        .join(reportable_products(dim_product), "insights_product_key", "inner")
        .groupBy(*keys)
        .agg(F.max("last").alias("last_sale"))
    )
    first_ever = _triple_span(daily, dim_product).select(*TRIPLE, F.col("first").alias("first_sale"))
    return alerts.join(last_current, list(keys), "inner").join(first_ever, list(TRIPLE), "inner").select(
        "week",
        "state",
        "category",
        "brand",
        F.col("current_total_sales").alias("current_sales"),
        F.col("current_total_quantity").alias("current_quantity"),
        F.col("current_market_share").alias("current_brand_category_share"),
        F.col("market_share_change").alias("brand_category_share_change"),
        "current_aip",
        "first_sale",
        "last_sale",
    )


def _reach_lines(receipt_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    lines = receipt_lines.where(
        (F.col("exclude_from_insights") != 1) & F.col("state").isNotNull() & F.col("store_id").isNotNull()
    )
    products = dim_product.where(F.col("brand").isNotNull()).select("insights_product_key", "brand")
    return lines.join(products, "insights_product_key", "inner").withColumn(
        "week_start", week_start("transaction_date_local")
    )


def brand_store_reach(receipt_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per week, state and brand: stores selling it, receipts and net sales.

    One line of each receipt is marked, so receipts are counted by adding up marks while lines are
    combined per store.  Lines are dealt out by receipt for that, so a busy store spreads over many tasks.
    """
    keys = ["week_start", "state", "brand"]
    lines = _reach_lines(receipt_lines, dim_product).select(*keys, "store_id", "receipt_id", net_amount().alias("net"))
    in_receipt = Window.partitionBy(*keys, "receipt_id").orderBy("store_id")
    first = (F.row_number().over(in_receipt) == 1) & F.col("receipt_id").isNotNull()
    per_store = lines.withColumn("first", first.cast("int")).groupBy(*keys, "store_id").agg(
        F.sum("net").alias("net"), F.sum("first").alias("receipts"))
    return per_store.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("store_count"),
        F.sum("receipts").alias("receipt_count"),
        F.sum("net").cast(SUM_MONEY).alias("net_sales"),
    )


def approx_brand_store_reach(receipt_lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Approximate distinct stores per week, state and brand; sketches of small groups stay small."""
    return (
        _reach_lines(receipt_lines, dim_product)
        .groupBy("week_start", "state", "brand")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("store_id", 14)).cast("bigint").alias("stores_estimate"))
    )
