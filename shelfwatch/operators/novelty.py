"""What is new: first appearances, members gained or lost between periods.

Detection aggregates first (``min`` per key, combined map-side), and
per-member detail such as the list of listing ids is built only for the
detected keys, which a semi join selects.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import SUM_MONEY, ordered_id_list


def drill_down(facts: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Facts whose ``keys`` occur in ``keys_df`` (a filter; facts are not repeated)."""
    return facts.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def compare_periods(
    facts: DataFrame,
    keys: Sequence[str],
    current: Column,
    prior: Column,
    amount: "Column | None" = None,
) -> DataFrame:
    """Per key: whether it has rows in each period, and the amount summed per period.

    One pass with conditional aggregation replaces a scan per period plus a
    set difference.  Rows with a NULL key drop.
    """
    rows = facts.where(F.lit(True) if not keys else _all_not_null(keys))
    aggs = [
        F.max(F.when(current, F.lit(1)).otherwise(F.lit(0))).alias("in_current"),
        F.max(F.when(prior, F.lit(1)).otherwise(F.lit(0))).alias("in_prior"),
    ]
    if amount is not None:
        aggs.append(F.sum(F.when(current, amount)).cast(SUM_MONEY).alias("current_amount"))
        aggs.append(F.sum(F.when(prior, amount)).cast(SUM_MONEY).alias("prior_amount"))
    return rows.groupBy(*keys).agg(*aggs)


def gained_members(comparison: DataFrame) -> DataFrame:
    """Keys present in the current period and absent from the prior one."""
    return comparison.where((F.col("in_current") == 1) & (F.col("in_prior") == 0))


def lost_members(comparison: DataFrame) -> DataFrame:
    """Keys present in the prior period and absent from the current one."""
    return comparison.where((F.col("in_prior") == 1) & (F.col("in_current") == 0))


def _all_not_null(keys: Sequence[str]) -> Column:
    test = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        test = test & F.col(k).isNotNull()
    return test


def first_seen(rows: DataFrame, keys: Sequence[str], time: str, since: Column, name: str = "first_time") -> DataFrame:
    """Key combinations whose earliest ``time`` over all rows passes ``since``.

    ``since`` is a predicate on the column ``name``.  The filter runs after
    the aggregate: filtering rows by date first would make old keys look
    new.  Keys with a NULL part and keys whose times are all NULL drop.
    """
    firsts = rows.where(_all_not_null(keys)).groupBy(*keys).agg(F.min(time).alias(name))
    return firsts.where(since)


def first_and_count(rows: DataFrame, keys: Sequence[str], time: str, member: str) -> DataFrame:
    """Per key: earliest ``time``, number of rows, and distinct ``member`` values."""
    return (
        rows.where(_all_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.min(time).alias("first_link_date"),
            F.count(F.lit(1)).cast("bigint").alias("linked_rows"),
            F.count_distinct(member).cast("bigint").alias("distinct_listings"),
        )
    )


def list_members(
    groups: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    member: str,
    name: str = "variations",
    sep: str = ", ",
) -> DataFrame:
    """Attach to each group every ``member`` of its rows, ascending, joined by ``sep``.

    ``groups`` holds one row per key.  Rows are joined to it first, which
    keeps only the detected groups and carries their columns along, so
    lists are built only where they are reported and ``groups`` is used once.
    """
    selected = rows.select(*keys, member).join(groups, list(keys), "inner")
    return selected.groupBy(*groups.columns).agg(ordered_id_list(member, sep).alias(name))
