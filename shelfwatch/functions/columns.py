"""Column expressions shared by the reports.

All are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUM_MONEY = T.DecimalType(38, 4)

# Decimals of a ratio that take part in a threshold test.  Shares are
# differences of doubles, and 0.15 - 0.10 is just below 0.05; rounding
# before comparing keeps exact tier edges on the right side.
RATIO_DIGITS = 12


def col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(base: "Column | str" = "base_price", discount: "Column | str" = "discount") -> Column:
    """Net sale of a line: price minus discount; NULL when the discount is NULL."""
    return col(base) - col(discount)


def money_sum(c: "Column | str") -> Column:
    """Sum of money as ``decimal(38,4)``; NULLs add nothing, all-NULL gives NULL."""
    return F.sum(col(c)).cast(SUM_MONEY)


def ratio(numerator: "Column | str", denominator: "Column | str") -> Column:
    """Double division with NULL for a zero or NULL divisor."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def rounded(c: "Column | str", digits: int = RATIO_DIGITS) -> Column:
    return F.round(col(c), digits)


def week_start(c: "Column | str") -> Column:
    """The Monday on or before the date of ``c`` (a date or timestamp)."""
    return F.trunc(F.to_date(col(c)), "week")


def calendar_date(c: "Column | str") -> Column:
    return F.to_date(col(c))


def email_domain(c: "Column | str") -> Column:
    """Text after the last ``@``, trimmed and lower-cased; NULL without an ``@``."""
    text = col(c)
    return F.when(text.contains("@"), F.lower(F.trim(F.substring_index(text, "@", -1))))


def contains_ignoring_case(c: "Column | str", needle: str) -> Column:
    """Literal substring test ignoring case; NULL input gives NULL."""
    return F.lower(col(c)).contains(needle.lower())


def package_size(number: "Column | str", name: "Column | str") -> Column:
    """Trait number with its two decimals, a blank, then the trait name ('3.50 g')."""
    return F.concat(col(number).cast(T.DecimalType(38, 2)).cast("string"), F.lit(" "), col(name))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0 (also when it is NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def ordered_id_list(c: "Column | str", sep: str = ", ") -> Column:
    """All values of an integer column in ascending numeric order, joined by ``sep``.

    Duplicates are kept.  The aggregate merges partial buffers, so a
    group is assembled only once, where its string is produced.
    """
    name = c if isinstance(c, str) else None
    if name is None:
        raise TypeError("ordered_id_list takes a column name")
    escaped = sep.replace("'", "''")
    return F.expr(f"listagg(cast(`{name}` as string), '{escaped}') within group (order by `{name}`)")
