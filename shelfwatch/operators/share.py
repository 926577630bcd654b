"""Market share, period-over-period change, activity spans and tiered alerts.

Facts are aggregated before anything is windowed: the rank and share
windows only ever see one row per entity in a market, never raw facts,
so a hot market costs one row per brand rather than one per sale.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import RATIO_DIGITS, SUM_MONEY, ratio, rounded


def market_share(
    facts: DataFrame,
    market: Sequence[str],
    entity: Sequence[str],
    amount: str,
    quantity: str,
    amount_name: str = "total_sales",
    quantity_name: str = "total_quantity",
) -> DataFrame:
    """Totals, average price, rank and share of each entity within its market.

    One row per ``market + entity`` (NULL keys are values of their own).
    ``rank`` has gaps and orders by amount, then quantity, both descending
    with NULLs first; ``share`` is the entity's amount over the market
    total, NULL when that total is zero or NULL.
    """
    keys = list(market) + list(entity)
    totals = facts.groupBy(*keys).agg(
        F.sum(amount).cast(SUM_MONEY).alias(amount_name),
        F.sum(quantity).cast("bigint").alias(quantity_name),
    )
    in_market = Window.partitionBy(*market)
    ranked = in_market.orderBy(
        F.col(amount_name).desc_nulls_first(), F.col(quantity_name).desc_nulls_first()
    )
    return totals.select(
        *keys,
        amount_name,
        quantity_name,
        ratio(amount_name, quantity_name).alias("aip"),
        F.rank().over(ranked).alias("market_rank"),
        ratio(F.col(amount_name), F.sum(amount_name).over(in_market)).alias("market_share"),
    )


def period_change(
    labelled: DataFrame,
    keys: Sequence[str],
    measure: str = "market_share",
    values: Sequence[str] = (),
    period: str = "period",
    current: str = "current",
    prior: str = "prior",
) -> DataFrame:
    """Pair each entity's current and prior rows and add ``<measure>_change``.

    ``labelled`` holds at most one row per key and period, marked in the
    ``period`` column.  Pairing is a conditional aggregation over the keys
    (one shuffle, NULL keys grouped as values) rather than a self-join,
    so the rows feeding both periods are computed once.  Only keys present
    in both periods remain; columns are prefixed ``current_`` and ``prior_``.
    """
    wanted = list(dict.fromkeys([measure, *values]))
    aggs = []
    for label in (current, prior):
        is_label = F.col(period) == F.lit(label)
        aggs.append(F.max(is_label.cast("int")).alias(f"_has_{label}"))
        aggs.extend(F.max(F.when(is_label, F.col(v))).alias(f"{label}_{v}") for v in wanted)
    paired = labelled.groupBy(*keys).agg(*aggs)
    paired = paired.where((F.col(f"_has_{current}") == 1) & (F.col(f"_has_{prior}") == 1))
    return paired.drop(f"_has_{current}", f"_has_{prior}").withColumn(
        f"{measure}_change", F.col(f"{current}_{measure}") - F.col(f"{prior}_{measure}")
    )


def activity_span(
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    only: DataFrame | None = None,
    count_days: bool = False,
) -> DataFrame:
    """First and last ``time`` per key over all rows, optionally for selected keys.

    ``only`` restricts the scan to its keys with a semi join before the
    aggregate.  Min and max combine map-side, so a hot key costs one
    partial row per task.
    """
    rows = facts
    if only is not None:
        rows = rows.join(only.select(*keys), list(keys), "left_semi")
    aggs = [F.min(time).alias("first"), F.max(time).alias("last")]
    if count_days:
        aggs.append(F.count_distinct(time).alias("days"))
    return rows.groupBy(*keys).agg(*aggs)


@dataclass(frozen=True)
class Tier:
    """Alert when the category is listed, |change| >= ``min_change`` and rank <= ``max_rank``."""

    categories: tuple[str, ...]
    min_change: float
    max_rank: int


MAJOR_CATEGORIES = ("Flower", "Edible", "Pre-Roll", "Concentrates", "Vapor Pens")
MINOR_CATEGORIES = ("Oil", "Tincture & Sublingual", "Topical", "Beverage", "Capsules")

# Brand share alert tiers: large moves among a market's top brands.
# Major categories alert on a 5-point move within the prior top 10 or a
# 10-point move within the prior top 30; minor categories on a 10-point
# move within the prior top 10.
DEFAULT_TIERS = (
    Tier(MAJOR_CATEGORIES, 0.05, 10),
    Tier(MAJOR_CATEGORIES, 0.10, 30),
    Tier(MINOR_CATEGORIES, 0.10, 10),
)


def tier_condition(
    tiers: Sequence[Tier],
    category: str = "category",
    change: str = "market_share_change",
    rank: str = "prior_market_rank",
) -> Column:
    """One OR over all tiers, so a row meeting several tiers is kept once."""
    size = F.abs(rounded(F.col(change), RATIO_DIGITS))
    condition = None
    for tier in tiers:
        test = (
            F.col(category).isin(list(tier.categories))
            & (size >= F.lit(tier.min_change))
            & (F.col(rank) <= F.lit(tier.max_rank))
        )
        condition = test if condition is None else (condition | test)
    return condition if condition is not None else F.lit(False)


def tiered_alerts(df: DataFrame, tiers: Sequence[Tier] = DEFAULT_TIERS, **names: str) -> DataFrame:
    return df.where(tier_condition(tiers, **names))
