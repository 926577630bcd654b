"""Weekly jobs: compute the monitoring reports for a run date, export, and report a manifest.

The eight reports run in fixed groups: review extracts (flagged listings,
unlink events), the automatic-link audit sample, brand monitoring (share
alerts, then stores gained by alerted brands), novelty (new brand-state
and brand-category pairs) and new-store alerts.  A failing group is
logged and skipped; later groups still run and the manifest lists only
what was exported.  Intermediates that feed a second report (the alert
set, the detected pairs) are checkpointed to the shared folder, so the
follow-up uses exactly the rows exported and survives executor loss.
"""

from __future__ import annotations

import datetime as dt
import logging
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.broadcast import checked_broadcast
from ..plans import autolinks, brands, novelty, reviews, stores
from ..session import materialize
from ..sinks.reports import exported_row_count, manifest, write_report_csv
from ..sources.tables import Tables

log = logging.getLogger(__name__)

# Delivered order of each exported report.
_REPORT_ORDER: dict[str, Callable[[], Sequence[Column]]] = {
    "flagged_listings": lambda: (F.col("flagged_date").desc_nulls_first(),),
    "unlink_events": lambda: (F.col("eventdatepst").asc_nulls_last(),),
    "auto_link_audit_sample": lambda: (F.col("imported_product_id"),),
    "brand_share_alerts": lambda: (F.abs(F.col("brand_category_share_change")).desc_nulls_first(),),
    "gained_stores": lambda: (F.col("state"), F.col("brand"), F.col("store_id")),
    "new_brand_states": lambda: (F.col("state"), F.col("brand")),
    "new_brand_categories": lambda: (F.col("category"), F.col("brand")),
    "new_store_alerts": lambda: (F.col("avg_daily_store_sales").desc_nulls_first(),),
}


def report_order(name: str) -> Sequence[Column]:
    order = _REPORT_ORDER.get(name)
    return order() if order else ()


class Exporter:
    """Exports reports of one run date under one folder and remembers their row counts."""

    def __init__(self, spark: SparkSession, out_dir: str, run_date: dt.date):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.run_date = run_date
        self.counts: list[tuple[str, int]] = []
        self._open: list[tuple[str, int]] = []

    def export(self, name: str, df: DataFrame) -> int:
        folder = f"{self.out_dir}/{name}"
        write_report_csv(df, folder, self.run_date, report_order(name))
        n = exported_row_count(self.spark, folder, self.run_date)
        self._open.append((name, n))
        return n

    def close_group(self, whole: bool = True) -> None:
        """Take the reports exported since the last group into the manifest, or leave them out."""
        if whole:
            self.counts += self._open
        self._open = []

    def manifest(self) -> DataFrame:
        self.close_group()
        return manifest(self.spark, self.counts)


def review_group(t: Tables, ex: Exporter, as_of, internal_domain: str, url_prefix: str) -> None:
    ex.export(
        "flagged_listings",
        reviews.flagged_listings(t.listings, t.stores, as_of, internal_domain, url_prefix),
    )
    ex.export(
        "unlink_events",
        reviews.unlink_events(t.link_events, t.listings, t.products, t.app_users, t.brands, t.stores, as_of),
    )


def audit_group(t: Tables, ex: Exporter, as_of, n: int) -> None:
    ex.export(
        "auto_link_audit_sample",
        autolinks.auto_link_audit_sample(t.listings, t.categories, t.products, as_of, n),
    )


def brand_group(t: Tables, ex: Exporter, as_of) -> None:
    alerts = materialize(brands.brand_share_alerts(t.daily_product_sales, t.dim_product, as_of))
    ex.export("brand_share_alerts", alerts)
    products = checked_broadcast(brands.alerted_products(alerts, t.dim_product))
    ex.export("gained_stores", brands.gained_stores(alerts, t.dim_product, t.receipt_lines, as_of, products=products))


def novelty_group(t: Tables, ex: Exporter, as_of) -> None:
    # The detected pairs are stored and measured once; each export lists exactly them.
    state_keys, category_keys = ["state", "brand"], ["category", "brand"]
    state_pairs = checked_broadcast(
        novelty.detect_new_pairs(t.listings, t.products, t.dim_brand, t.stores, as_of, state_keys)
    )
    category_pairs = checked_broadcast(
        novelty.detect_new_pairs(t.listings, t.products, t.dim_brand, t.stores, as_of, category_keys)
    )
    ex.export(
        "new_brand_states",
        novelty.list_pair_listings(state_pairs, t.listings, t.products, t.dim_brand, t.stores, state_keys),
    )
    ex.export(
        "new_brand_categories",
        novelty.list_pair_listings(category_pairs, t.listings, t.products, t.dim_brand, None, category_keys),
    )


def store_group(t: Tables, ex: Exporter, as_of) -> None:
    ex.export("new_store_alerts", stores.new_store_alerts(t.stores, t.receipt_lines, t.shoppers, as_of))


def run_groups(ex: Exporter, groups: Sequence[tuple[str, Callable[[], None]]]) -> list[tuple[str, Exception]]:
    """Run groups in order; a failing group is logged and the next one still runs.

    None of a failed group's reports reach the manifest.
    """
    failures = []
    for name, group in groups:
        try:
            group()
            ex.close_group()
        except Exception as exc:
            log.exception("report group %s failed", name)
            ex.close_group(whole=False)
            failures.append((name, exc))
    return failures


def weekly_monitoring_batch(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    as_of: dt.date,
    internal_domain: str,
    url_prefix: str,
    n: int = 100,
) -> DataFrame:
    """All eight weekly reports for ``as_of`` in their fixed order, exported; returns the manifest."""
    ex = Exporter(spark, out_dir, as_of)
    run_groups(
        ex,
        [
            ("review", lambda: review_group(tables, ex, as_of, internal_domain, url_prefix)),
            ("audit", lambda: audit_group(tables, ex, as_of, n)),
            ("brands", lambda: brand_group(tables, ex, as_of)),
            ("novelty", lambda: novelty_group(tables, ex, as_of)),
            ("stores", lambda: store_group(tables, ex, as_of)),
        ],
    )
    return ex.manifest()


def review_extracts_job(spark, tables: Tables, out_dir: str, as_of, internal_domain: str, url_prefix: str) -> DataFrame:
    """Flagged listings and unlink events exported for reviewers; manifest of both."""
    ex = Exporter(spark, out_dir, as_of)
    review_group(tables, ex, as_of, internal_domain, url_prefix)
    return ex.manifest()


def brand_monitoring_job(spark, tables: Tables, out_dir: str, as_of) -> DataFrame:
    """Brand share alerts and the stores alerted brands gained, exported; manifest of both."""
    ex = Exporter(spark, out_dir, as_of)
    brand_group(tables, ex, as_of)
    return ex.manifest()


def new_brand_combos_job(spark, tables: Tables, out_dir: str, as_of) -> DataFrame:
    """New brand-state and brand-category pairs with their listing ids, exported; manifest of both."""
    ex = Exporter(spark, out_dir, as_of)
    novelty_group(tables, ex, as_of)
    return ex.manifest()


def report_manifest(tables: Tables, as_of, internal_domain: str, url_prefix: str, n: int = 100) -> DataFrame:
    """Which of the eight weekly reports have rows for ``as_of``, without exporting.

    A lazy union of one count per report.
    """
    from ..sinks.reports import count_manifest

    t = tables
    alerts = brands.brand_share_alerts(t.daily_product_sales, t.dim_product, as_of)
    return count_manifest(
        [
            ("flagged_listings", reviews.flagged_listings(t.listings, t.stores, as_of, internal_domain, url_prefix)),
            (
                "unlink_events",
                reviews.unlink_events(t.link_events, t.listings, t.products, t.app_users, t.brands, t.stores, as_of),
            ),
            ("auto_link_audit_sample", autolinks.auto_link_audit_sample(t.listings, t.categories, t.products, as_of, n)),
            ("brand_share_alerts", alerts),
            ("gained_stores", brands.gained_stores(alerts, t.dim_product, t.receipt_lines, as_of)),
            ("new_brand_states", novelty.new_brand_states(t.listings, t.products, t.dim_brand, t.stores, as_of)),
            (
                "new_brand_categories",
                novelty.new_brand_categories(t.listings, t.products, t.dim_brand, t.stores, as_of),
            ),
            ("new_store_alerts", stores.new_store_alerts(t.stores, t.receipt_lines, t.shoppers, as_of)),
        ]
    )
