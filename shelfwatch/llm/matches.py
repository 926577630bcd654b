"""Places of regular-expression matches in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int>>"
BLOCK = 128


def match_spans(text: Column, pattern: str | Column, group: int = 0, least: int = 0) -> Column:
    """Start and end (code points, end exclusive) of each match whose ``group`` has at least ``least`` characters.

    Matches are leftmost and don't overlap; too short ones are dropped after
    matching, so they still use up their text.  What lies between matches tells
    where they stand.
    """
    found = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.arrays_zip(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, found, F.lit(0)),
        F.regexp_extract_all(text, found, F.lit(group)),
    ).cast("array<struct<gap:string,match:string,group:string>>")
    # As the only element of an array, the pieces are found once however often they are used.
    return F.flatten(F.transform(F.array(pieces), lambda found: _placed(found, least)))


def _placed(pieces: Column, least: int) -> Column:
    """Where the matches among ``pieces`` stand.  Lists grow within blocks only, since each step copies its list."""
    count = F.ceil(F.size(pieces) / F.lit(BLOCK)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda b: F.slice(pieces, b * BLOCK + 1, F.lit(BLOCK)))

    def end(begin: Column, piece: Column) -> Column:
        return begin + F.coalesce(F.length(piece["match"]), F.lit(0))

    def step(past: Column, piece: Column) -> Column:
        begin = past["at"] + F.length(piece["gap"])
        span = F.array(F.struct(begin.alias("start"), end(begin, piece).alias("end")))
        spans = F.when(F.length(piece["group"]) >= least, F.concat(past["spans"], span)).otherwise(past["spans"])
        return F.struct(end(begin, piece).alias("at"), spans.alias("spans"))

    def within(block: Column, at: Column) -> Column:
        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(SPANS).alias("spans")), step, lambda past: past["spans"])

    def starts(blocks: Column) -> Column:
        """Where each block starts, and where the last one ends."""
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda at, piece: end(at + F.length(piece["gap"]), piece)))
        return F.aggregate(lengths, F.array(F.lit(0)), lambda past, length: F.concat(past, F.array(F.element_at(past, -1) + length)))

    many = F.flatten(F.transform(F.array(blocks), lambda b: F.flatten(F.transform(F.array(starts(b)), lambda at: F.transform(
        b, lambda block, i: within(block, at[i]))))))
    return F.when(count > 1, F.flatten(many)).otherwise(within(pieces, F.lit(0)))
