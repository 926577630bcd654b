"""The past of listings, which the listings table does not keep: link and flag states from snapshots and events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.periods import Period


def listing_state_as_of(listing_snapshots: DataFrame, link_events: DataFrame, day: dt.date) -> DataFrame:
    """Which product each listing was linked to at the end of ``day``.

    The last snapshot up to ``day`` is the base, and the link and unlink events since then are replayed on
    it: of each listing only the latest event counts.  Without a snapshot all events up to ``day`` count.
    The date of that snapshot is looked up first, so that both tables are read from it on.
    """
    since = listing_snapshots.where(F.col("snapshot_date") <= F.lit(day)).agg(F.max("snapshot_date")).first()[0]
    at_start = listing_snapshots.where(F.col("snapshot_date") == F.lit(since).cast("date"))
    happened = F.col("action").isin("Link", "Unlink") & Period(since, day + dt.timedelta(days=1)).contains("eventdatepst")
    to = F.when(F.col("action") == "Link", F.col("productid"))
    event = F.struct(F.col("eventdatepst").alias("at"), "id", to.alias("product_id"))
    changes = link_events.where(happened).select(F.col("importedproductid").alias("imported_product_id"), event.alias("event"))
    both = at_start.select("imported_product_id", "product_id").unionByName(changes, allowMissingColumns=True)
    latest = both.groupBy("imported_product_id").agg(F.max("product_id").alias("base"), F.max("event").alias("event"))
    product = F.when(F.col("event").isNull(), F.col("base")).otherwise(F.col("event.product_id"))
    return latest.select(
        "imported_product_id", product.alias("product_id"), product.isNotNull().alias("linked"), F.col("event.at").alias("last_event_time"))


def listing_flag_periods(listing_snapshots: DataFrame) -> DataFrame:
    """Every stretch of successive snapshots in which a listing was flagged, and the snapshot that shows it cleared.

    Snapshots may lie any number of days apart.  A listing that is missing from one was not flagged then.
    """
    # One row per snapshot date, however many listings there are.
    calendar = Window.orderBy("snapshot_date")
    dates = listing_snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(calendar).alias("number"), F.lead("snapshot_date").over(calendar).alias("next"))
    flagged = listing_snapshots.where("flagged").groupBy("imported_product_id", "snapshot_date").agg(F.min("flagged_date").alias("flagged_date"))
    own = Window.partitionBy("imported_product_id").orderBy("snapshot_date")
    # Successive snapshots share the difference between their number and the flag's.
    runs = flagged.join(dates, "snapshot_date").withColumn("run", F.col("number") - F.row_number().over(own))
    return runs.groupBy("imported_product_id", "run").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.max_by("next", "snapshot_date").alias("cleared_by"),
        F.min("flagged_date").alias("flagged_date"),
    ).drop("run")
