"""Structured Streaming jobs over arriving link events and receipt lines.

Each job reads new Parquet files of a table as they land in a folder,
processes them in micro-batches and writes to a sink that tolerates
replays: either Spark's file sink (exactly-once through its commit log)
or ``foreachBatch`` writing the batch's partial result into its own
``batch_id`` partition with dynamic overwrite, so a batch replayed after
a restart replaces its own output.  Progress and any state live under the
checkpoint folder, so a restart neither loses nor double-counts input.
Final results combine the partials with the same aggregate, which makes
them independent of how the input was split into batches and of late
arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import SUM_MONEY, calendar_date, net_amount
from ..plans.reviews import UNLINK, enrich_unlinks
from ..sinks.reports import write_partitioned
from ..sources.schemas import SCHEMAS
from ..sources.tables import conform

BATCH = "batch_id"


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``table`` landing in ``folder``.

    Files are matched by ``glob`` (default ``<table>*.parquet``), so one
    folder can receive several tables; with ``glob=""`` every file in the
    folder belongs to the table.  The declared schema is imposed.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", "false")
    if glob != "":
        reader = reader.option("pathGlobFilter", glob or f"{table}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return conform(reader.parquet(folder), table)


def read_table_stream(
    spark: SparkSession,
    source_folder: str,
    table: str,
    pattern: str = "{name}.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a source table, whichever way it is laid out in ``source_folder``.

    A table stored as a directory of part files is streamed from that
    directory (new part files arrive inside it); a table stored as single
    files is streamed from the source folder, matching ``<table>*.parquet``.
    The layout is told from one of the table's current files; only that
    file's path comes back to the driver.
    """
    name = pattern.format(name=table)
    path = f"{source_folder.rstrip('/')}/{name}"
    one = spark.read.format("binaryFile").load(path).select("path").head(1)
    if one and f"/{name}/" in one[0]["path"]:
        return read_stream(spark, path, table, glob="", max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, source_folder, table, max_files_per_trigger=max_files_per_trigger)


def _sink_schema(spark: SparkSession, build, table: str) -> T.StructType:
    """Schema of a per-batch partial: ``build`` applied to an empty batch, plus the batch id."""
    empty = spark.createDataFrame([], SCHEMAS[table])
    return build(empty).withColumn(BATCH, F.lit(0).cast("bigint")).schema


def _read_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows in ``sink``; empty (with ``schema``) before any batch produced output."""
    try:
        return spark.read.schema(schema).parquet(sink)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _partial_writer(sink: str, build):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_partitioned(build(batch).withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")), sink, BATCH)

    return write


# Unlink counts per day and source ------------------------------------------------


def count_unlinks_per_day(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("action") == UNLINK)
        .groupBy(calendar_date("eventdatepst").alias("event_date"), "unlinksource")
        .agg(F.count(F.lit(1)).cast("bigint").alias("unlink_events"))
    )


def start_unlink_daily_counts(
    events: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per-batch unlink counts per (day, source) in ``sink`` as events arrive."""
    return _run(events.writeStream.foreachBatch(_partial_writer(sink, count_unlinks_per_day)), checkpoint, available_now)


def unlink_daily_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Running unlink counts per (event_date, unlinksource) from the sink."""
    return (
        _read_sink(spark, sink, _sink_schema(spark, count_unlinks_per_day, "link_events"))
        .groupBy("event_date", "unlinksource")
        .agg(F.sum("unlink_events").cast("bigint").alias("unlink_events"))
    )


# Daily store sales with re-sent lines dropped ----------------------------------


def _receipt_partials(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("store_id").isNotNull())
        .groupBy("store_id", calendar_date("transaction_date_local").alias("sale_date"), "receipt_id")
        .agg(F.sum(net_amount()).alias("net"), F.count(F.lit(1)).cast("bigint").alias("lines"))
    )


def start_store_daily_sales(
    lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Daily store sales from arriving lines; a line identical to one already seen is dropped.

    Deduplication is Spark's stateful ``dropDuplicates`` over all columns
    (NULLs equal), held in the state store under the checkpoint and
    partitioned by line, so a re-sent line is dropped however late it
    comes.  Each batch stores per-receipt partial sums.
    """
    distinct_lines = lines.dropDuplicates()
    return _run(
        distinct_lines.writeStream.foreachBatch(_partial_writer(sink, _receipt_partials)), checkpoint, available_now
    )


def store_daily_sales_from_sink(spark: SparkSession, sink: str) -> DataFrame:
    per_receipt = (
        _read_sink(spark, sink, _sink_schema(spark, _receipt_partials, "receipt_lines"))
        .groupBy("store_id", "sale_date", "receipt_id")
        .agg(F.sum("net").alias("net"), F.sum("lines").alias("lines"))
    )
    return per_receipt.groupBy("store_id", "sale_date").agg(
        F.sum("net").cast(SUM_MONEY).alias("net_sales"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.count("receipt_id").cast("bigint").alias("receipt_count"),
    )


# Unlink enrichment ---------------------------------------------------------------


def start_unlink_enrichment(
    events: DataFrame,
    listings: DataFrame,
    products: DataFrame,
    app_users: DataFrame,
    brands: DataFrame,
    stores: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every unlink, enriched by stream-static joins, to a Parquet sink (exactly once)."""
    enriched = enrich_unlinks(events, listings, products, app_users, brands, stores)
    writer = enriched.writeStream.format("parquet").option("path", sink).outputMode("append")
    return _run(writer, checkpoint, available_now)


# Reviewer work sessions ------------------------------------------------------------

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _micros(column: str) -> Column:
    return F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, `{column}`)")


def _slot(column: str, width: int) -> Column:
    """Exact floor division of the time in microseconds by ``width``, also before 1970."""
    micros = f"timestampdiff(MICROSECOND, {_EPOCH}, `{column}`)"
    return F.expr(f"({micros} - pmod({micros}, {int(width)})) div {int(width)}")


def session_chunks(events: DataFrame, gap_minutes: float) -> DataFrame:
    """Per user and time slot of width ``gap``: first and last event time and counts.

    Events of one slot are less than ``gap`` apart, so each slot lies inside
    one session; this plain aggregate combines map-side, so a user with a
    huge share of events is still spread over many tasks.
    """
    gap = int(gap_minutes * 60 * 1_000_000)
    return (
        events.where(F.col("userid").isNotNull())
        .groupBy("userid", _slot("eventdatepst", gap).alias("slot"))
        .agg(
            F.min("eventdatepst").alias("first"),
            F.max("eventdatepst").alias("last"),
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.sum(F.when(F.col("action") == UNLINK, F.lit(1)).otherwise(F.lit(0))).cast("bigint").alias("unlinks"),
        )
    )


def sessions_from_chunks(chunks: DataFrame, gap_minutes: float) -> DataFrame:
    """Join time slots into sessions: a new session starts after an idle gap above ``gap``.

    The window runs over slot summaries, at most one per ``gap`` of a
    user's active time, never over raw events.
    """
    gap = int(gap_minutes * 60 * 1_000_000)
    slots = chunks.groupBy("userid", "slot").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("events").alias("events"),
        F.sum("unlinks").alias("unlinks"),
    )
    in_time = Window.partitionBy("userid").orderBy("first")
    previous = F.lag("last").over(in_time)
    idle = F.expr(f"timestampdiff(MICROSECOND, _previous, first)")
    starts = slots.withColumn("_previous", previous).withColumn(
        "_start", F.when(F.col("_previous").isNull() | (idle > F.lit(gap)), F.lit(1)).otherwise(F.lit(0))
    )
    numbered = starts.withColumn(
        "_session", F.sum("_start").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("userid", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("events").cast("bigint").alias("event_count"),
        F.sum("unlinks").cast("bigint").alias("unlink_count"),
    ).drop("_session")


def reviewer_work_sessions(events: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each user's work sessions from a table of link events."""
    return sessions_from_chunks(session_chunks(events, gap_minutes), gap_minutes)


def start_session_chunks(
    events: DataFrame, sink: str, checkpoint: str, gap_minutes: float = 30, available_now: bool = True
) -> StreamingQuery:
    """Keep per-batch time-slot summaries of arriving events in ``sink``."""
    return _run(
        events.writeStream.foreachBatch(_partial_writer(sink, lambda b: session_chunks(b, gap_minutes))),
        checkpoint,
        available_now,
    )


def sessions_from_sink(spark: SparkSession, sink: str, gap_minutes: float = 30) -> DataFrame:
    schema = _sink_schema(spark, lambda batch: session_chunks(batch, gap_minutes), "link_events")
    return sessions_from_chunks(_read_sink(spark, sink, schema).drop(BATCH), gap_minutes)


def enriched_unlinks_from_sink(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The enriched unlinks appended so far (empty before the first one)."""
    return _read_sink(spark, sink, schema)
