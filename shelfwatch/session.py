"""Spark session defaults and the shared folder for checkpoints and outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from
# runtime sizes (broadcasting a side only when its measured size is under
# the threshold) and splits skewed shuffle partitions; ANSI mode makes bad
# casts fail instead of turning into NULL.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    # Stream state (the set of receipt lines already seen) lives in RocksDB on
    # executor disks and in checkpoints, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpointed intermediates are deleted from the shared folder once
    # nothing refers to them, so repeated weekly runs do not pile them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shelfwatch",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Intermediates, stream checkpoints and default export folders live
    there, never on a machine-local disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the stored copy.

    Used where one result must feed several outputs unchanged (an alert
    set reused by a follow-up report) and to cut long lineages.  A
    reliable checkpoint survives the loss of the executors that computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_measured(df: DataFrame, **measures: Column) -> tuple[DataFrame, dict]:
    """The stored copy of ``df`` and the aggregates ``measures`` of its rows, taken while they are written.

    Spares the driver the plan, and the cluster the shuffle, of a second query that only counts.
    """
    seen = Observation()
    stored = materialize(df.observe(seen, *[measure.alias(name) for name, measure in measures.items()]))
    return stored, seen.get
