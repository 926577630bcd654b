"""One runnable query per report or analytic: ``query(spark, source, **params)``.

``source`` is a folder of Parquet tables or ``catalog:<database>``.
Parameters left out come from :mod:`shelfwatch.settings` (the run date,
reviewer domain and listing URL prefix), so a scheduler can run any query
with only a session and a source.  Outputs that are written (exports,
partitioned result tables) go under ``out_dir``, by default a folder in
the shared ``spark.checkpoint.dir``.  The eight weekly reports are exported as CSV
only when given an ``out_dir``.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession

from . import settings
from .jobs import weekly
from .operators.broadcast import checked_broadcast
from .streaming import jobs as streaming
from .plans import autolinks, brands, catalog, categories, history, novelty, quality, reviews, sales, shoppers, stored, stores
from .session import materialize, shared_folder
from .sinks.reports import read_report_csv, write_partitions, write_report_csv
from .sources.remote import import_table
from .sources.tables import Tables, declared_table_counts


def _date(spark, as_of) -> dt.date:
    return settings.run_date(spark, as_of)


def _source_key(source) -> str:
    """A short stable name for a source, so default outputs of different sources never mix."""
    return hashlib.sha1(str(source).rstrip("/").encode("utf-8")).hexdigest()[:12]


def _out(spark: SparkSession, out_dir: str | None, name: str, source=None) -> str:
    """``out_dir``, or a folder for ``name`` under the shared folder, per source."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_folder(spark)}/shelfwatch/{_source_key(source)}/{name}"


def _exported(report: DataFrame, name: str, run_date: dt.date, out_dir: str | None) -> DataFrame:
    """The report; with an ``out_dir`` also written there as CSV, from the very rows that are returned."""
    if not out_dir:
        return report
    report = materialize(report)
    write_report_csv(report, f"{out_dir.rstrip('/')}/{name}", run_date, weekly.report_order(name))
    return report


# Review extracts -------------------------------------------------------------


def flagged_listings(spark, source, as_of=None, internal_domain=None, url_prefix=None, out_dir=None) -> DataFrame:
    """Listings flagged since midnight of ``D-7`` by reviewers outside ``internal_domain``."""
    t = Tables(spark, source)
    report = reviews.flagged_listings(
        t.listings,
        t.stores,
        _date(spark, as_of),
        settings.internal_domain(spark, internal_domain),
        settings.url_prefix(spark, url_prefix),
    )
    return _exported(report, "flagged_listings", _date(spark, as_of), out_dir)


def unlink_events(spark, source, as_of=None, out_dir=None) -> DataFrame:
    """Unlink actions since midnight of ``D-8`` with their detail, oldest first."""
    t = Tables(spark, source)
    report = reviews.unlink_events(
        t.link_events, t.listings, t.products, t.app_users, t.brands, t.stores, _date(spark, as_of)
    )
    return _exported(report, "unlink_events", _date(spark, as_of), out_dir)


def flagged_listing_backlog(spark, source, as_of=None) -> DataFrame:
    """Per state: flagged listings, those flagged in the last week, and the oldest flag."""
    t = Tables(spark, source)
    return reviews.flagged_listing_backlog(t.listings, t.stores, _date(spark, as_of))


def flags_by_reviewer_domain(spark, source) -> DataFrame:
    """Weekly flagged listings per reviewer organisation (mail domain, case-folded)."""
    return reviews.flags_by_reviewer_domain(Tables(spark, source).listings)


def unlink_rate_by_user(spark, source, as_of=None) -> DataFrame:
    """Per user, links, unlinks and other actions since midnight of ``D-8``, and the unlink share."""
    t = Tables(spark, source)
    return reviews.unlink_rate_by_user(t.link_events, t.app_users, _date(spark, as_of))


def unlinks_by_source_week(spark, source) -> DataFrame:
    """Weekly unlinks per source, with distinct listings and users involved."""
    return reviews.unlinks_by_source_week(Tables(spark, source).link_events)


def listing_last_action(spark, source) -> DataFrame:
    """Latest event of every listing (greatest time, then greatest id) and its event counts."""
    return reviews.listing_last_action(Tables(spark, source).link_events)


def listing_state_as_of(spark, source, as_of=None) -> DataFrame:
    """Which product each listing was linked to at the end of ``as_of``, from snapshots and link events."""
    t = Tables(spark, source)
    return history.listing_state_as_of(t.listing_snapshots, t.link_events, _date(spark, as_of))


def listing_flag_periods(spark, source) -> DataFrame:
    """When each listing was flagged and when the flag was cleared, as far as snapshots tell."""
    return history.listing_flag_periods(Tables(spark, source).listing_snapshots)


# Automatic links -------------------------------------------------------------


def recent_auto_links(spark, source, as_of=None) -> DataFrame:
    """Listings linked by the automatic linker since midnight of ``D-7``, beside catalog detail."""
    t = Tables(spark, source)
    return autolinks.recent_auto_links(t.listings, t.categories, t.products, _date(spark, as_of))


def hash_sample_auto_links(spark, source, as_of=None, n=None, seed=None) -> DataFrame:
    """The ``n`` recent automatic links with the smallest seeded MD5 of their listing id."""
    t = Tables(spark, source)
    return autolinks.hash_sample_auto_links(
        t.listings, t.categories, t.products, _date(spark, as_of), settings.sample_size(spark, n), seed
    )


def auto_link_audit_sample(spark, source, as_of=None, n=None, seed=None, out_dir=None) -> DataFrame:
    """Audit sample of up to ``n`` recent automatic links."""
    t = Tables(spark, source)
    report = autolinks.auto_link_audit_sample(
        t.listings, t.categories, t.products, _date(spark, as_of), settings.sample_size(spark, n), seed
    )
    return _exported(report, "auto_link_audit_sample", _date(spark, as_of), out_dir)


def autolinker_unlink_rate(spark, source, as_of=None, days: int = 28) -> DataFrame:
    """Per catalog category, automatic links of the last ``days`` days and how many were undone."""
    t = Tables(spark, source)
    return autolinks.autolinker_unlink_rate(t.listings, t.link_events, t.products, _date(spark, as_of), days)


def category_prediction_mismatch(spark, source) -> DataFrame:
    """Per predicted category, linked listings whose catalog product has another category."""
    t = Tables(spark, source)
    return autolinks.category_prediction_mismatch(t.listings, t.categories, t.products)


def link_coverage_by_store(spark, source) -> DataFrame:
    """Per store with listings: distinct listings, linked ones and ones linked to a known product."""
    t = Tables(spark, source)
    return autolinks.link_coverage_by_store(t.listings, t.stores, t.products)


def catalog_link_suggestions(spark, source, likeness: float = catalog.LIKENESS) -> DataFrame:
    """A catalog product for each unlinked listing, by the words that their names share."""
    t = Tables(spark, source)
    return catalog.catalog_link_suggestions(t.listings, t.products, likeness)


def link_size_conflicts(spark, source) -> DataFrame:
    """Linked listings whose package weight contradicts that of their catalog product."""
    t = Tables(spark, source)
    return catalog.link_size_conflicts(t.listings, t.products)


def catalog_duplicate_groups(spark, source, likeness: float = catalog.DUPLICATE_LIKENESS) -> DataFrame:
    """Catalog products entered several times, and the one of each group to keep."""
    t = Tables(spark, source)
    return catalog.catalog_duplicate_groups(t.products, t.listings, likeness)


def predict_listing_categories(spark, source, out_dir=None, relearn: bool = True) -> DataFrame:
    """A catalog category for every listing, learned from linked ones.

    The model is kept under ``out_dir``.  Without ``relearn`` the newest one there is used as it is, if there is any.
    """
    t = Tables(spark, source)
    folder = _out(spark, out_dir, "listing_categories", source)
    rows = categories.described(t.listings, t.products)
    model = None if relearn else categories.newest_model(spark, folder)
    if model is None:
        rows = materialize(rows)
        model = categories.learn(rows)
        categories.keep(model, categories.predict(model, rows), folder)
    return categories.predict(model, rows)


def listing_category_accuracy(spark, source, out_dir=None) -> DataFrame:
    """How often the newest model predicts the category of linked listings that it did not learn from."""
    return categories.accuracy(predict_listing_categories(spark, source, out_dir, relearn=False))


# Brand share -------------------------------------------------------------------


def brand_market_share_week(spark, source, start=None, end=None) -> DataFrame:
    """Defaults to the current week of the run date: ``[D-7, D+1)``."""
    t = Tables(spark, source)
    as_of = _date(spark, None)
    start = settings.to_date(start) if start else as_of - dt.timedelta(days=7)
    end = settings.to_date(end) if end else as_of + dt.timedelta(days=1)
    return brands.brand_market_share_week(t.daily_product_sales, t.dim_product, start, end)


def brand_share_change_all(spark, source, as_of=None) -> DataFrame:
    """Week-over-week share change of every brand present in both weeks."""
    t = Tables(spark, source)
    return brands.brand_share_change_all(t.daily_product_sales, t.dim_product, _date(spark, as_of))


def brand_share_alerts(spark, source, as_of=None, out_dir=None) -> DataFrame:
    """Brands whose market share moved sharply from the prior to the current week."""
    t = Tables(spark, source)
    report = brands.brand_share_alerts(t.daily_product_sales, t.dim_product, _date(spark, as_of))
    return _exported(report, "brand_share_alerts", _date(spark, as_of), out_dir)


def gained_stores(spark, source, as_of=None, out_dir=None) -> DataFrame:
    """Stores selling an alerted brand in its alerted state this week and not the prior week.

    The alerted brands' products are stored and measured first, and broadcast to
    the sales lines only when they fit under the broadcast threshold.
    """
    t = Tables(spark, source)
    d = _date(spark, as_of)
    alerts = brands.alert_triples(t.daily_product_sales, t.dim_product, d)
    products = checked_broadcast(brands.alerted_products(alerts, t.dim_product))
    report = brands.gained_stores(alerts, t.dim_product, t.receipt_lines, d, products=products)
    return _exported(report, "gained_stores", _date(spark, as_of), out_dir)


def lost_stores(spark, source, as_of=None) -> DataFrame:
    """Stores that sold an alerted brand in its alerted state in the prior week only.

    The alerted brands' products are stored and measured first, and broadcast to
    the sales lines only when they fit under the broadcast threshold.
    """
    t = Tables(spark, source)
    d = _date(spark, as_of)
    alerts = brands.alert_triples(t.daily_product_sales, t.dim_product, d)
    products = checked_broadcast(brands.alerted_products(alerts, t.dim_product))
    return brands.lost_stores(alerts, t.dim_product, t.receipt_lines, d, products=products)


def brand_activity_span(spark, source) -> DataFrame:
    """First and last sale day and number of selling days per (state, category, brand)."""
    t = Tables(spark, source)
    return brands.brand_activity_span(t.daily_product_sales, t.dim_product)


def top_brands_current_week(spark, source, as_of=None, k: int = 10) -> DataFrame:
    """Brands ranked within the top ``k`` of their market this week, ties kept."""
    t = Tables(spark, source)
    return brands.top_brands_current_week(t.daily_product_sales, t.dim_product, _date(spark, as_of), k)


def weekly_brand_share_history(spark, source) -> DataFrame:
    """Every brand's weekly sales, share and rank in its market, over all weeks."""
    t = Tables(spark, source)
    return brands.weekly_brand_share_history(t.daily_product_sales, t.dim_product)


def brand_store_reach(spark, source) -> DataFrame:
    """Per week, state and brand: stores selling it, receipts and net sales."""
    t = Tables(spark, source)
    return brands.brand_store_reach(t.receipt_lines, t.dim_product)


def approx_brand_store_reach(spark, source) -> DataFrame:
    """Approximate distinct stores per week, state and brand (HyperLogLog++)."""
    t = Tables(spark, source)
    return brands.approx_brand_store_reach(t.receipt_lines, t.dim_product)


def brand_share_alert_drivers(spark, source, as_of=None) -> DataFrame:
    """What each product of an alerted brand added to the brand's change in market share."""
    t = Tables(spark, source)
    return brands.brand_share_alert_drivers(t.daily_product_sales, t.dim_product, _date(spark, as_of))


def brand_share_alerts_by_id(spark, source, as_of=None) -> DataFrame:
    """Brand share alerts with brands told apart by id instead of name."""
    t = Tables(spark, source)
    return brands.brand_share_alerts_by_id(t.daily_product_sales, t.dim_product, t.dim_product_brand, t.dim_brand, _date(spark, as_of))


def _backfill_range(spark, first, last, weeks: int = 4) -> tuple[dt.date, dt.date]:
    last_d = settings.to_date(last) if last else _date(spark, None)
    first_d = settings.to_date(first) if first else last_d - dt.timedelta(days=7 * weeks)
    return first_d, last_d


def brand_share_alerts_backfill(spark, source, first=None, last=None, out_dir=None) -> DataFrame:
    """Alerts for weekly run dates ``first..last``, written partitioned by week.

    Rerunning a week replaces only that week's partition.  Returns the
    stored rows of the requested weeks.
    """
    t = Tables(spark, source)
    first_d, last_d = _backfill_range(spark, first, last)
    path = _out(spark, out_dir, "brand_share_alerts_backfill", source)
    result = brands.brand_share_alerts_backfill(t.daily_product_sales, t.dim_product, first_d, last_d)
    write_partitions(result, path, "week", brands.run_dates(first_d, last_d))
    stored = spark.read.parquet(path)
    return stored.where(stored.week.isin(brands.run_dates(first_d, last_d))).select(*result.columns)


# Novelty -----------------------------------------------------------------------


def new_brand_states(spark, source, as_of=None, out_dir=None) -> DataFrame:
    """Brands first linked in a state during the last week, with their listing ids.

    The new pairs are stored and measured before their listings are gathered.
    """
    t = Tables(spark, source)
    report = novelty.new_brand_states(
        t.listings, t.products, t.dim_brand, t.stores, _date(spark, as_of), store=checked_broadcast
    )
    return _exported(report, "new_brand_states", _date(spark, as_of), out_dir)


def new_brand_categories(spark, source, as_of=None, out_dir=None) -> DataFrame:
    """Brands first linked in a catalog category during the last week, with their listing ids.

    The new pairs are stored and measured before their listings are gathered.
    """
    t = Tables(spark, source)
    report = novelty.new_brand_categories(
        t.listings, t.products, t.dim_brand, t.stores, _date(spark, as_of), store=checked_broadcast
    )
    return _exported(report, "new_brand_categories", _date(spark, as_of), out_dir)


def new_brand_state_category(spark, source, as_of=None) -> DataFrame:
    """Brands first linked in a (state, category) during the last week, with listing ids.

    The new pairs are stored and measured before their listings are gathered.
    """
    t = Tables(spark, source)
    return novelty.new_brand_state_category(
        t.listings, t.products, t.dim_brand, t.stores, _date(spark, as_of), store=checked_broadcast
    )


def brand_state_first_link(spark, source) -> DataFrame:
    """Per (state, brand): first link date, linked rows and distinct listings."""
    t = Tables(spark, source)
    return novelty.brand_state_first_link(t.listings, t.products, t.dim_brand, t.stores)


def brand_category_first_link(spark, source) -> DataFrame:
    """Per (category, brand): first link date, linked rows and distinct listings."""
    t = Tables(spark, source)
    return novelty.brand_category_first_link(t.listings, t.products, t.dim_brand, t.stores)


def brand_name_collisions(spark, source) -> DataFrame:
    """Brand names held by two or more brand ids, with those ids listed."""
    return novelty.brand_name_collisions(Tables(spark, source).dim_brand)


# Stores ------------------------------------------------------------------------


def chain_sizes(spark, source) -> DataFrame:
    """Active stores (and all stores) per company with at least one active store."""
    return stores.chain_sizes(Tables(spark, source).stores)


def new_stores(spark, source, as_of=None) -> DataFrame:
    """Active stores created from midnight of ``D-7`` to midnight of ``D-1``."""
    return stores.new_stores(Tables(spark, source).stores, _date(spark, as_of))


def state_trailing_sales(spark, source, as_of=None) -> DataFrame:
    """Net sales per state over ``[D-30, D-1]``, total and per day, with line counts."""
    return stores.state_trailing_sales(Tables(spark, source).receipt_lines, _date(spark, as_of))


def store_activity_30d(spark, source, as_of=None) -> DataFrame:
    """Trailing-month figures of every store from lines of known shoppers."""
    t = Tables(spark, source)
    return stores.store_activity_30d(t.receipt_lines, t.shoppers, _date(spark, as_of))


def new_store_alerts(spark, source, as_of=None, out_dir=None) -> DataFrame:
    """New stores that are large for their state, chained, or rich in demographic or delivery data."""
    t = Tables(spark, source)
    report = stores.new_store_alerts(t.stores, t.receipt_lines, t.shoppers, _date(spark, as_of))
    return _exported(report, "new_store_alerts", _date(spark, as_of), out_dir)


def new_store_scorecard(spark, source, as_of=None) -> DataFrame:
    """Every new store's trailing-month figures against its state and chain."""
    t = Tables(spark, source)
    return stores.new_store_scorecard(t.stores, t.receipt_lines, t.shoppers, _date(spark, as_of))


def new_store_alerts_true_demo(spark, source, as_of=None) -> DataFrame:
    """New store alerts with the demographic share counted without the stand-in value."""
    t = Tables(spark, source)
    return stores.new_store_alerts_true_demo(t.stores, t.receipt_lines, t.shoppers, _date(spark, as_of))


def new_store_alerts_backfill(spark, source, first=None, last=None, out_dir=None) -> DataFrame:
    """New store alerts for weekly run dates ``first..last``, written partitioned by run date."""
    t = Tables(spark, source)
    first_d, last_d = _backfill_range(spark, first, last)
    path = _out(spark, out_dir, "new_store_alerts_backfill", source)
    result = stores.new_store_alerts_backfill(t.stores, t.receipt_lines, t.shoppers, first_d, last_d)
    write_partitions(result, path, "run_date", brands.run_dates(first_d, last_d))
    stored = spark.read.parquet(path)
    return stored.where(stored.run_date.isin(brands.run_dates(first_d, last_d))).select(*result.columns)


def store_onboarding_lag(spark, source) -> DataFrame:
    """Per store: first sale time, days from creation to it, and lines predating creation."""
    t = Tables(spark, source)
    return stores.store_onboarding_lag(t.stores, t.receipt_lines)


def store_weekly_sales_change(spark, source, as_of=None) -> DataFrame:
    """Each store's net sales this week against the prior week."""
    return stores.store_weekly_sales_change(Tables(spark, source).receipt_lines, _date(spark, as_of))


def store_daily_sales(spark, source) -> DataFrame:
    """Net sales, lines and distinct receipts per store and calendar day, all history."""
    return stores.store_daily_sales(Tables(spark, source).receipt_lines)


def store_feed_gaps(spark, source, as_of=None, least_days: int = 7) -> DataFrame:
    """Stretches of days on which an active store sent no receipt lines."""
    t = Tables(spark, source)
    return stores.store_feed_gaps(t.stores, t.receipt_lines, _date(spark, as_of), least_days)


# Shoppers ----------------------------------------------------------------------


def brand_affinity(spark, source) -> DataFrame:
    """Brands bought together in each state, and how much more often than by chance."""
    t = Tables(spark, source)
    return shoppers.brand_affinity(t.receipt_lines, t.dim_product)


def brand_trial_repeat(spark, source, as_of=None, days: int = shoppers.WINDOW_DAYS) -> DataFrame:
    """Shoppers who tried a brand in a state, and how many of them came back for it."""
    t = Tables(spark, source)
    return shoppers.brand_trial_repeat(t.receipt_lines, t.dim_product, t.shoppers, _date(spark, as_of), days)


def brand_switching(spark, source, as_of=None, days: int = shoppers.WINDOW_DAYS) -> DataFrame:
    """Which brands the shoppers of a market left and took up between two periods."""
    t = Tables(spark, source)
    return shoppers.brand_switching(t.receipt_lines, t.dim_product, t.shoppers, _date(spark, as_of), days)


def new_store_origins(spark, source, as_of=None) -> DataFrame:
    """Where the shoppers of each new store bought before."""
    t = Tables(spark, source)
    return shoppers.new_store_origins(t.stores, t.receipt_lines, t.shoppers, _date(spark, as_of))


# Sales -------------------------------------------------------------------------


def receipt_totals(spark, source) -> DataFrame:
    """One row per receipt: store, shopper, first time, lines, net total, delivery."""
    return sales.receipt_totals(Tables(spark, source).receipt_lines)


def daily_fact_reconciliation(spark, source, start=None, end=None) -> DataFrame:
    """Defaults to the 28 days before the run date: ``[D-28, D)``."""
    t = Tables(spark, source)
    as_of = _date(spark, None)
    start = settings.to_date(start) if start else as_of - dt.timedelta(days=28)
    end = settings.to_date(end) if end else as_of
    return sales.daily_fact_reconciliation(t.daily_product_sales, t.receipt_lines, start, end)


def delivery_share_by_state_week(spark, source) -> DataFrame:
    """Weekly share of receipts per state that include a delivery line."""
    return sales.delivery_share_by_state_week(Tables(spark, source).receipt_lines)


def demographic_coverage_by_state(spark, source) -> DataFrame:
    """Weekly share of receipts per state with a known shopper of usable gender and birth date."""
    t = Tables(spark, source)
    return sales.demographic_coverage_by_state(t.receipt_lines, t.shoppers)


def approx_receipts_per_store(spark, source, as_of=None) -> DataFrame:
    """Approximate distinct receipts per store over ``[D-30, D-1]``, with exact line counts."""
    return sales.approx_receipts_per_store(Tables(spark, source).receipt_lines, _date(spark, as_of))


def approx_shoppers_per_state_week(spark, source) -> DataFrame:
    """Approximate distinct identified shoppers per state and week."""
    return sales.approx_shoppers_per_state_week(Tables(spark, source).receipt_lines)


def approx_receipt_value_quantiles(spark, source, as_of=None) -> DataFrame:
    """Approximate median and 90th percentile of receipt value per state over ``[D-30, D-1]``."""
    return sales.approx_receipt_value_quantiles(Tables(spark, source).receipt_lines, _date(spark, as_of))


# Data quality ------------------------------------------------------------------


def load_declared_tables(spark, source) -> DataFrame:
    """Row counts of the declared tables, each read and checked against its declared schema."""
    return declared_table_counts(spark, source)


def join_coverage_audit(spark, source) -> DataFrame:
    """Per foreign key: rows checked, rows with a NULL key, and rows whose key has no partner."""
    return quality.join_coverage_audit(Tables(spark, source))


def staging_duplicate_audit(spark, source) -> DataFrame:
    """Per table: rows, distinct rows, and first-column values repeated across rows."""
    return quality.staging_duplicate_audit(Tables(spark, source))


def receipt_line_quarantine(spark, source, batch=None, out_dir=None) -> DataFrame:
    """Validate lines; write clean and quarantined lines; return the quarantined ones.

    Both outputs are partitioned by ``batch`` (default: the run date), so
    rerunning the same batch replaces exactly its rows.
    """
    t = Tables(spark, source)
    batch = str(batch or _date(spark, None).isoformat())
    root = _out(spark, out_dir, "receipt_line_validation", source)
    checked = quality.validate_receipt_lines(t.receipt_lines, t.stores, t.dim_product)
    from pyspark.sql import functions as F

    stamped = materialize(checked.withColumn("batch", F.lit(batch)))
    write_partitions(stamped.where(F.col("reason").isNull()).drop("reason"), f"{root}/clean", "batch", [batch])
    write_partitions(stamped.where(F.col("reason").isNotNull()), f"{root}/quarantine", "batch", [batch])
    stored = spark.read.parquet(f"{root}/quarantine")
    return stored.where(F.col("batch") == batch).select(*checked.columns)


def listings_daily_snapshot(spark, source, as_of=None, out_dir=None) -> DataFrame:
    """Write today's deduplicated listings as the ``snapshot_date`` partition; return it."""
    from pyspark.sql import functions as F

    d = _date(spark, as_of)
    path = _out(spark, out_dir, "listings_snapshot", source)
    snap = quality.listings_daily_snapshot(Tables(spark, source).listings, d)
    write_partitions(snap, path, "snapshot_date", [d])
    stored = spark.read.parquet(path)
    return stored.where(F.col("snapshot_date") == F.lit(d)).select(*snap.columns)


def remote_table_import(spark, source, table: str = "stores", jdbc: dict | None = None) -> DataFrame:
    """Import one declared table from a SQL warehouse over JDBC; without options, from ``source``."""
    return import_table(spark, table, jdbc, fallback_source=source)


# Weekly jobs -------------------------------------------------------------------


def weekly_monitoring_batch(spark, source, as_of=None, out_dir=None, internal_domain=None, url_prefix=None, n=None):
    """All eight weekly reports for ``as_of`` in their fixed order, exported; returns the manifest."""
    return weekly.weekly_monitoring_batch(
        spark,
        Tables(spark, source),
        _out(spark, out_dir, "exports", source),
        _date(spark, as_of),
        settings.internal_domain(spark, internal_domain),
        settings.url_prefix(spark, url_prefix),
        settings.sample_size(spark, n),
    )


def review_extracts_job(spark, source, as_of=None, out_dir=None, internal_domain=None, url_prefix=None):
    """Flagged listings and unlink events exported for reviewers; manifest of both."""
    return weekly.review_extracts_job(
        spark,
        Tables(spark, source),
        _out(spark, out_dir, "exports", source),
        _date(spark, as_of),
        settings.internal_domain(spark, internal_domain),
        settings.url_prefix(spark, url_prefix),
    )


def brand_monitoring_job(spark, source, as_of=None, out_dir=None):
    """Brand share alerts and the stores alerted brands gained, exported; manifest of both."""
    return weekly.brand_monitoring_job(spark, Tables(spark, source), _out(spark, out_dir, "exports", source), _date(spark, as_of))


def new_brand_combos_job(spark, source, as_of=None, out_dir=None):
    """New brand-state and brand-category pairs with their listing ids, exported; manifest of both."""
    return weekly.new_brand_combos_job(spark, Tables(spark, source), _out(spark, out_dir, "exports", source), _date(spark, as_of))


def report_manifest(spark, source, as_of=None, internal_domain=None, url_prefix=None, n=None) -> DataFrame:
    """Which of the eight weekly reports have rows for ``as_of``, without exporting."""
    return weekly.report_manifest(
        Tables(spark, source),
        _date(spark, as_of),
        settings.internal_domain(spark, internal_domain),
        settings.url_prefix(spark, url_prefix),
        settings.sample_size(spark, n),
    )


def report_csv_round_trip(spark, source, as_of=None, internal_domain=None, url_prefix=None, out_dir=None) -> DataFrame:
    """Export the flagged listings as one CSV file and read the rows back from it."""
    report = flagged_listings(spark, source, as_of, internal_domain, url_prefix)
    d = _date(spark, as_of)
    folder = _out(spark, out_dir, "round_trip", source) + "/flagged_listings"
    write_report_csv(report, folder, d, weekly.report_order("flagged_listings"), single_file=True)
    return read_report_csv(spark, folder, d, report.schema)


# Stored tables and streams -------------------------------------------------------


def _state(spark, out_dir, name, source) -> str:
    return _out(spark, out_dir, f"state/{name}", source)


def brand_state_first_link_merge(spark, source, out_dir=None) -> DataFrame:
    """Merge the current listings, as one batch, into the stored first link dates; return the table."""
    t = Tables(spark, source)
    path = _state(spark, out_dir, "brand_state_first_link", source)
    stored.merge_first_links(t.listings, t.products, t.dim_brand, t.stores, path)
    return stored.first_links(spark, path)


def brand_activity_span_merge(spark, source, out_dir=None) -> DataFrame:
    """Merge the daily product sales, as one batch, into the stored sale spans; return the table."""
    t = Tables(spark, source)
    path = _state(spark, out_dir, "brand_activity_span", source)
    stored.merge_activity_span(t.daily_product_sales, t.dim_product, path)
    return stored.activity_spans(spark, path)


def listing_link_state_merge(spark, source, out_dir=None) -> DataFrame:
    """Merge the link events, as one batch, into the stored latest event per listing; return the table."""
    path = _state(spark, out_dir, "listing_link_state", source)
    stored.merge_link_state(Tables(spark, source).link_events, path)
    return stored.link_states(spark, path)


def build_daily_product_sales(spark, source, out_dir=None) -> DataFrame:
    """Take the receipt lines, as one batch, into the stored daily product sales; return the table."""
    path = _state(spark, out_dir, "daily_product_sales", source)
    stored.merge_daily_sales(Tables(spark, source).receipt_lines, path)
    return stored.daily_sales(spark, path)


def shopper_profiles_merge(spark, source, out_dir=None) -> DataFrame:
    """Take the receipt lines, as one batch, into the stored shopper profiles; return the profiles."""
    t = Tables(spark, source)
    path = _state(spark, out_dir, "shopper_profiles", source)
    stored.merge_shopper_profiles(t.receipt_lines, path)
    return stored.shopper_profiles(spark, t.shoppers, path)


def brand_shopper_reach(spark, source, start=None, end=None, out_dir=None) -> DataFrame:
    """Take the receipt lines into the stored daily sketches; return each brand's shoppers in ``[start, end)``.

    Defaults to the 28 days before the run date.
    """
    t = Tables(spark, source)
    end = settings.to_date(end) if end else _date(spark, None)
    start = settings.to_date(start) if start else end - dt.timedelta(days=28)
    path = _state(spark, out_dir, "brand_shopper_reach", source)
    stored.merge_brand_reach(t.receipt_lines, t.dim_product, path)
    return stored.brand_reach(spark, path, start, end)


def _stream_folder(source) -> str:
    from .sources.tables import Source

    src = Source.parse(source)
    if src.folder is None:
        raise ValueError("streams read Parquet files from a folder")
    return src.folder


def unlink_stream_daily_counts(spark, source, out_dir=None) -> DataFrame:
    """Process the link event files available in ``source`` and return the running counts."""
    root = _state(spark, out_dir, "unlink_daily_counts", source)
    events = streaming.read_table_stream(spark, _stream_folder(source), "link_events")
    streaming.start_unlink_daily_counts(events, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return streaming.unlink_daily_counts(spark, f"{root}/sink")


def store_daily_sales_stream(spark, source, out_dir=None) -> DataFrame:
    """Process the receipt line files available in ``source``; return daily store sales."""
    root = _state(spark, out_dir, "store_daily_sales", source)
    lines = streaming.read_table_stream(spark, _stream_folder(source), "receipt_lines")
    streaming.start_store_daily_sales(lines, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return streaming.store_daily_sales_from_sink(spark, f"{root}/sink")


def reviewer_work_sessions(spark, source, gap_minutes: float = 30, out_dir=None) -> DataFrame:
    """Process the link event files available in ``source`` into time-slot summaries; return sessions.

    Progress is checkpointed, so a restart resumes and gives the same sessions.
    """
    root = _state(spark, out_dir, f"work_sessions_{int(gap_minutes * 60)}s", source)
    events = streaming.read_table_stream(spark, _stream_folder(source), "link_events")
    streaming.start_session_chunks(events, f"{root}/sink", f"{root}/checkpoint", gap_minutes).awaitTermination()
    return streaming.sessions_from_sink(spark, f"{root}/sink", gap_minutes)


def unlink_enrichment_stream(spark, source, out_dir=None) -> DataFrame:
    """Append enriched unlinks of the available link event files to a sink; return the sink."""
    t = Tables(spark, source)
    root = _state(spark, out_dir, "unlink_enrichment", source)
    events = streaming.read_table_stream(spark, _stream_folder(source), "link_events")
    streaming.start_unlink_enrichment(
        events, t.listings, t.products, t.app_users, t.brands, t.stores, f"{root}/sink", f"{root}/checkpoint"
    ).awaitTermination()
    from .sources.schemas import SCHEMAS

    no_events = spark.createDataFrame([], SCHEMAS["link_events"])
    schema = reviews.enrich_unlinks(no_events, t.listings, t.products, t.app_users, t.brands, t.stores).schema
    return streaming.enriched_unlinks_from_sink(spark, f"{root}/sink", schema)
