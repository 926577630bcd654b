"""Places of matches equal those that Python's expressions give, also when there are very many."""

import re
import time

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.matches import BLOCK, match_spans


@pytest.mark.parametrize("count", [0, 1, BLOCK - 1, BLOCK, BLOCK + 1, 5 * BLOCK])
@pytest.mark.parametrize("ends", ["", " é😀 "])
def test_many_matches(spark, count, ends):
    text = ends + " 😀x ".join("ab" * (i % 4 + 1) for i in range(count)) + ends
    row = spark.createDataFrame([(text,)], "t string").select(match_spans(F.col("t"), "((?:ab)+)", 1, 4).alias("s")).first()
    assert [tuple(s) for s in row.s] == [m.span() for m in re.finditer("((?:ab)+)", text) if len(m[1]) >= 4]


def test_time_grows_with_the_matches(spark):
    """Eight times the text takes nowhere near 64 times as long."""

    def seconds(count):
        docs = spark.createDataFrame([("ab 12345678 " * count,)], "t string")
        begin = time.monotonic()
        assert docs.select(F.size(match_spans(F.col("t"), "[0-9]+"))).first()[0] == count
        return time.monotonic() - begin

    seconds(100)
    assert seconds(32000) < 16 * max(seconds(4000), 0.2)
