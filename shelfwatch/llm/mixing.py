"""Mixes sources of documents to target weights by repeating or leaving out whole documents.

A source's target over its size is how often each of its documents should come.  The
whole part is the same for all; what is left over is rounded by pivotal sampling: of two
documents one gains the words that the other loses, in a direction drawn so that no
document is favoured, until one of them is wholly in or out.  The other goes on to the
next pair.  Blocks of documents do this side by side, and their remainders meet in
blocks again, so that a source of any size ends with a single open document and all
its taken words add up to the target but for that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.broadcast import checked_broadcast
from ..session import materialize

FAN = 64
# Parts of a copy below this are rounding.
SETTLED = 1e-9


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``number``, from 0 in the given order, without bringing them into one task."""
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id holds the partition above its lowest 33 bits and the row's place below.
    placed = materialize(ranged.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).select(
        "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    # One row for each partition.
    found = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    place = F.col("_id") - F.shiftleft("_part", 33)
    return found.select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("_start") + place).alias("number"))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (source_size, weight, ...) with ``target``: together ``share`` of all sizes, split by weight.

    None is above ``most`` times its size; what a source can't take goes to the others by weight.
    """
    capped = F.col("source_size") * F.lit(float(most))

    def totals(at_cap: Column):
        return sources.agg(
            F.sum("source_size"),
            F.coalesce(F.sum(F.when(at_cap, capped)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~at_cap, F.col("weight").cast("double"))), F.lit(0.0)),
            F.count_if(at_cap),
        ).first()

    level, before = 0.0, -1
    while True:
        size, held, weights, count = totals(F.col("weight") * F.lit(level) > capped)
        if count == before or not weights:
            break
        level, before = ((size or 0) * share - held) / weights, count
    wanted = F.col("weight") * F.lit(level) if weights else capped
    return sources.withColumn("target", F.least(wanted, capped))


def _draw(seed: int, *columns: str) -> Column:
    """A number from 0 to 1 that only depends on the columns."""
    return F.xxhash64(F.lit(seed), *columns).bitwiseAND((1 << 53) - 1) / float(1 << 53)


def _transfer(state: Column, other: Column) -> Column:
    """Moves words between the open document and another one until one is settled."""
    own = state["open"]
    room, held = (1 - own["rest"]) * own["size"], own["rest"] * own["size"]
    other_room, other_held = (1 - other["rest"]) * other["size"], other["rest"] * other["size"]
    gain, loss = F.least(room, other_held), F.least(held, other_room)
    gains = other["draw"] * (gain + loss) < loss
    own_settled = F.when(gains, room <= other_held).otherwise(held <= other_room)
    moved = F.when(gains, gain).otherwise(-loss)

    def settled(document: Column, up: Column) -> Column:
        return F.struct(document["doc_id"].alias("doc_id"), document["size"].alias("size"), up.cast("int").alias("up"))

    def still_open(document: Column, change: Column) -> Column:
        rest = F.greatest(F.lit(0.0), F.least(F.lit(1.0), document["rest"] + change / document["size"]))
        return document.withField("rest", rest)

    return F.struct(
        F.when(own_settled, still_open(other, -moved)).otherwise(still_open(own, moved)).alias("open"),
        F.concat(state["done"], F.array(F.when(own_settled, settled(own, gains)).otherwise(settled(other, ~gains)))).alias("done"),
    )


def round_copies(rows: DataFrame, seed: int = 0, fan: int = FAN) -> DataFrame:
    """``source``, ``doc_id``, ``size`` and ``up`` (0 or 1) for rows with a ``rest`` between 0 and 1 and a size above 0.

    Within a source the sum of size * up is that of size * rest, but for one document, whose
    ``rest`` goes to the nearer of 0 and 1.  Large documents are settled first, so it is mostly a small one.
    """
    left = numbered(rows.select("source", "doc_id", F.col("size").cast("double").alias("size"), "rest"),
                    F.asc_nulls_last("source"), F.desc("size"), F.asc("doc_id"))
    left = materialize(left)
    blocks, level, settled = left.count(), 0, []
    none = F.array().cast(f"array<struct<doc_id:{rows.schema['doc_id'].dataType.simpleString()},size:double,up:int>>")
    while True:
        blocks, level = -(-blocks // fan), level + 1
        item = F.struct("number", "doc_id", "size", "rest", _draw(seed + level, "doc_id", "number").alias("draw"))
        grouped = left.groupBy("source", F.floor(F.col("number") / fan).alias("block")).agg(F.sort_array(F.collect_list(item)).alias("items"))
        state = F.aggregate(F.slice("items", 2, fan), F.struct(F.col("items")[0].alias("open"), none.alias("done")), _transfer)
        solved = materialize(grouped.select("source", "block", state.alias("state")))
        settled.append(solved.select("source", F.explode("state.done").alias("d")).select("source", "d.*"))
        left = solved.select("source", F.col("block").alias("number"), "state.open.doc_id", "state.open.size", "state.open.rest")
        if blocks <= 1:
            break
    out = left.select("source", "doc_id", "size", (F.col("rest") >= 0.5).cast("int").alias("up"))
    for part in settled:
        out = out.unionByName(part)
    return out.withColumn("size", F.col("size").cast("long"))


def mix(docs: DataFrame, weights: DataFrame, share: float = 1.0, most: float = 2.0, seed: int = 0, fan: int = FAN) -> DataFrame:
    """How many ``copies`` of each row of ``docs`` (doc_id, source, size) a mix takes, beside source_size and target.

    ``weights`` has one ``weight`` above 0 for each source; sources without one, and rows of theirs,
    are left out.  Null is a source like any other, a null size is 0, a size of 0 is taken whole
    times only, repeated rows count each, and other columns are not used.  The same rows
    give the same copies, however they are stored.
    """
    docs = materialize(docs.select("doc_id", "source", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.select(F.col("source").alias("_source"), "weight")
    sizes = materialize(sizes.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    whole = F.floor(rate + SETTLED)
    targets = checked_broadcast(source_targets(sizes, share, most).select(
        F.col("source").alias("_source"), "source_size", "target", whole.alias("whole"), F.greatest(rate - whole, F.lit(0.0)).alias("rest")))

    def with_target(rows: DataFrame) -> DataFrame:
        return rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    rated = with_target(docs)
    is_open = (F.col("rest") > SETTLED) & (F.col("size") > 0)
    rounded = with_target(round_copies(rated.where(is_open), seed, fan))
    return rated.where(~is_open).withColumn("up", F.lit(0)).unionByName(rounded.select(*rated.columns, "up")).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("whole") + F.col("up")).alias("copies"))
