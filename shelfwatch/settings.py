"""Run parameters: run date, reviewer domain, listing URL prefix, sample size.

A value passed to a report runner wins.  Otherwise the Spark session
configuration is consulted (``spark.shelfwatch.runDate``,
``spark.shelfwatch.internalDomain``, ``spark.shelfwatch.urlPrefix``,
``spark.shelfwatch.sampleSize``), then the process defaults set with
:func:`configure`.  With none of these the run date is today, as for a
scheduled weekly run.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunSettings:
    run_date: dt.date | None = None
    internal_domain: str | None = None
    url_prefix: str | None = None
    sample_size: int = 100


_defaults = RunSettings()

_CONF_KEYS = {
    "run_date": "spark.shelfwatch.runDate",
    "internal_domain": "spark.shelfwatch.internalDomain",
    "url_prefix": "spark.shelfwatch.urlPrefix",
    "sample_size": "spark.shelfwatch.sampleSize",
}


def configure(**values) -> RunSettings:
    """Set process-wide defaults, for example ``configure(run_date='2025-01-13')``."""
    global _defaults
    if "run_date" in values and values["run_date"] is not None:
        values["run_date"] = to_date(values["run_date"])
    _defaults = replace(_defaults, **values)
    return _defaults


def defaults() -> RunSettings:
    return _defaults


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _from_conf(spark: SparkSession | None, name: str):
    if spark is None:
        return None
    return spark.conf.get(_CONF_KEYS[name], None)


def run_date(spark: SparkSession | None = None, value=None) -> dt.date:
    if value is not None:
        return to_date(value)
    conf = _from_conf(spark, "run_date")
    if conf:
        return to_date(conf)
    if _defaults.run_date is not None:
        return _defaults.run_date
    return dt.date.today()


def internal_domain(spark: SparkSession | None = None, value: str | None = None) -> str:
    found = value or _from_conf(spark, "internal_domain") or _defaults.internal_domain
    if not found:
        raise ValueError(
            "internal_domain is required: pass it or set spark.shelfwatch.internalDomain"
        )
    return found


def url_prefix(spark: SparkSession | None = None, value: str | None = None) -> str:
    found = value if value is not None else (_from_conf(spark, "url_prefix") or _defaults.url_prefix)
    if found is None:
        raise ValueError("url_prefix is required: pass it or set spark.shelfwatch.urlPrefix")
    return found


def sample_size(spark: SparkSession | None = None, value: int | None = None) -> int:
    if value is not None:
        return int(value)
    conf = _from_conf(spark, "sample_size")
    return int(conf) if conf else _defaults.sample_size
