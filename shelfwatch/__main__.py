"""Command line: run one query or the weekly batch on a Spark session.

    python -m shelfwatch --run-date 2025-01-13 --internal-domain ops.example \\
        --url-prefix https://catalog.example/importedproducts/ weekly --source s3://bucket/tables
    python -m shelfwatch --conf spark.checkpoint.dir=hdfs:///shared/shelfwatch \
        query brand_share_alerts --source /data/tables --output /data/out/alerts

``weekly`` exports the eight reports and prints the manifest.  ``query``
writes the query's rows as Parquet to ``--output``, which must not exist
yet, or, without it, prints the first rows.  ``--conf KEY=VALUE`` (repeatable)
sets Spark options, as ``spark-submit --conf`` does; queries that store
intermediates need ``spark.checkpoint.dir`` pointing at a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from . import runs, settings
from .session import build_session


def _query_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfwatch")
    parser.add_argument("--run-date", help="run date D (yyyy-MM-dd); default today")
    parser.add_argument("--internal-domain", help="mail domain of the operator's own reviewers")
    parser.add_argument("--url-prefix", help="prefix of links to listings")
    parser.add_argument(
        "--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark option (repeatable)"
    )
    sub = parser.add_subparsers(dest="command", required=True)
    weekly = sub.add_parser("weekly", help="export the eight weekly reports")
    weekly.add_argument("--source", required=True)
    weekly.add_argument("--out", help="export folder; default under spark.checkpoint.dir")
    one = sub.add_parser("query", help="run one query")
    one.add_argument("name", choices=_query_names())
    one.add_argument("--source", required=True)
    one.add_argument("--output", help="Parquet folder for the rows")
    args = parser.parse_args(argv)

    conf = {}
    for item in args.conf:
        key, sep, value = item.partition("=")
        if not sep or not key:
            parser.error(f"--conf takes KEY=VALUE, got {item!r}")
        conf[key.strip()] = value
    spark = build_session(conf=conf)
    settings.configure(
        **{
            k: v
            for k, v in {
                "run_date": args.run_date,
                "internal_domain": args.internal_domain,
                "url_prefix": args.url_prefix,
            }.items()
            if v is not None
        }
    )
    if args.command == "weekly":
        runs.weekly_monitoring_batch(spark, args.source, out_dir=args.out).show(truncate=False)
        return
    result = getattr(runs, args.name)(spark, args.source)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
