"""Each exact query stated in plain SQL, independently of its Spark plan.

Each ``<query>.sql`` file beside the plan modules computes one query's
rows in plain SQL over tables named like the sources, with the run
parameters as ``{as_of}``, ``{internal_domain}`` and ``{url_prefix}``
placeholders; ``{name}`` of another file stands for that query.  The test suite runs them in DuckDB and compares the rows
with the Spark plans.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


class _Parameters(dict):
    """The parameters of a query; the name of another query gives its SQL with the same parameters."""

    def __missing__(self, name: str) -> str:
        return (_HERE / f"{name}.sql").read_text().format_map(self)


def render(name: str, as_of, internal_domain: str = "", url_prefix: str = "", **extra) -> str:
    """SQL of query ``name`` with its parameters filled in."""
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    text = (_HERE / f"{name}.sql").read_text()
    params = {
        "as_of": day.isoformat(),
        "internal_domain": internal_domain.replace("'", "''"),
        "url_prefix": url_prefix.replace("'", "''"),
    }
    params.update(extra)
    return text.format_map(_Parameters(params))


# Manifests count the rows of the reports they cover.
MANIFESTS = {
    "review_extracts_job": ("flagged_listings", "unlink_events"),
    "brand_monitoring_job": ("brand_share_alerts", "gained_stores"),
    "new_brand_combos_job": ("new_brand_states", "new_brand_categories"),
}


def manifest_sql(reports, as_of, internal_domain: str = "", url_prefix: str = "") -> str:
    """One row per report with its row count and whether it has rows."""
    parts = [
        f"SELECT '{name}' AS report, CAST(COUNT(*) AS BIGINT) AS row_count, COUNT(*) > 0 AS has_rows\n"
        f"FROM (\n{render(name, as_of, internal_domain, url_prefix)}\n) AS report_rows"
        for name in reports
    ]
    return "\nUNION ALL\n".join(parts)


def render_all(as_of, internal_domain: str = "", url_prefix: str = "") -> dict[str, str]:
    out = {name: render(name, as_of, internal_domain, url_prefix) for name in names()}
    for name, reports in MANIFESTS.items():
        out[name] = manifest_sql(reports, as_of, internal_domain, url_prefix)
    return out
