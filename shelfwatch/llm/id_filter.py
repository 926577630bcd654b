"""A filter that drops most rows whose id is not wanted where they are read, before a join decides exactly.

The wanted ids set bits in a table of fixed size, so that it can go to every task
however many they are.  With very many of them it lets more rows pass, never fewer.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def maybe_in(ids: DataFrame, column: str) -> Column:
    """Whether ``column`` may be among that of ``ids``: always true if it is, mostly false if not; false for null."""
    bit = F.pmod(F.xxhash64(column), F.lit(BITS))
    words = ids.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()

    @F.pandas_udf("boolean")
    def is_set(bits: pd.Series) -> pd.Series:
        places = bits.to_numpy()
        return pd.Series((table[places >> 6] >> (places & 63)) & 1 == 1)

    return F.col(column).isNotNull() & is_set(bit)
