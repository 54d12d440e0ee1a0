"""Command line for the daily jobs.

    python -m tallyhouse refresh --warehouse ROOT --landing DIR [--as-of TS] [--run-key KEY]
    python -m tallyhouse refresh --warehouse ROOT --generate ORDERS [--as-of TS]
    python -m tallyhouse stage   --warehouse ROOT --tables DIR
    python -m tallyhouse marts   --warehouse ROOT
    python -m tallyhouse check   --warehouse ROOT

``refresh`` lands the files found under ``DIR`` (``customers/``, ``products/``
and ``shipping/`` as CSV, ``web_events/`` as JSON Lines, ``payments.txt``
listing ``URL<TAB>load time`` lines, ``orders/`` as a Parquet extract of the
shop's order table), then loads, stages, publishes and tests; it exits with
status 1 when a constraint test fails or a file was rejected. A rejected file
keeps no other out; mend it and run again, which loads only what isn't in yet.
With ``--generate N`` the feeds are generated instead (N orders and
proportionate customers, products, events). ``stage`` rebuilds staging from a
folder of stored input tables; ``marts`` publishes views and marts;
``check`` runs the constraint tests on what is published. The catalog must
persist between runs (a Hive metastore), as each command is its own process.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.plans import jobs, marts, quality, staging
from tallyhouse.plans.landing import land_files
from tallyhouse.session import prepare
from tallyhouse.sources import files
from tallyhouse.sources.tables import load_inputs
from tallyhouse.sources.warehouse import Warehouse, setup_warehouse
from tallyhouse.streaming import payments

def _land(wh: Warehouse, landing: str, now: dt.datetime, null_markers: tuple[str, ...] = (),
          multi_line: bool = False) -> list[str]:
    """Load what lies in the landing folder, on any file system that Spark reads; returns the rejected files and URLs.

    Feeds without a folder are left as they are; a missing landing folder is
    an error. No file is ever loaded twice, nor is a payment URL with its load time.
    """
    spark, landing = wh.spark, landing.rstrip("/")
    setup_warehouse(wh)
    report = land_files(wh, landing, default_time=now, multi_line=multi_line, null_markers=null_markers)
    rejected = []
    for row in report.where("outcome = 'failed'").collect():
        print(f"{row.path}: {row.reason}", file=sys.stderr)
        rejected.append(row.path)
    if files.exists(spark, orders := f"{landing}/orders"):
        wh.replace(spark.read.schema(schemas.SOURCE_ORDERS).parquet(orders), "source", "orders")
    if files.exists(spark, listing := f"{landing}/payments.txt"):
        lines = [row.value for row in spark.read.text(listing).collect() if row.value.strip()]

        def source(line: str) -> tuple[str, dt.datetime]:
            url, _, when = line.partition("\t")
            return url, dt.datetime.fromisoformat(when) if when else now

        for (url, _), reason in payments.take_in(wh, list(map(source, lines))).items():
            print(f"{url}: {reason}", file=sys.stderr)
            rejected.append(url)
    return rejected


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyhouse")
    parser.add_argument("command", choices=["refresh", "stage", "marts", "check"])
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--landing")
    parser.add_argument("--tables")
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--run-key", default=None)
    parser.add_argument("--generate", type=int, default=None)
    parser.add_argument("--null-markers", default="",
                        help="comma-separated CSV field values that mean NULL, such as NA,N/A")
    parser.add_argument("--multi-line", action="store_true", help="CSV fields may span lines inside quotes")
    parser.add_argument("--catalog-prefix", default="",
                        help="prefix of the layer databases, to keep several warehouses in one catalog")
    args = parser.parse_args(argv)

    # Tables must outlive the process, so the session uses a persistent
    # catalog: the cluster's metastore, or a local one in the working folder.
    spark = prepare(SparkSession.builder.appName("tallyhouse").enableHiveSupport().getOrCreate())
    wh = Warehouse(spark, args.warehouse, prefix=args.catalog_prefix)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # The run clock is fixed once per run: the given time, else now (UTC).
    as_of = dt.datetime.fromisoformat(args.as_of) if args.as_of else now
    rejected = []
    try:
        if args.command == "refresh" and args.generate:
            n = args.generate
            jobs.generate_and_refresh(wh, as_of, customers=max(1, n // 5), products=max(1, n // 20),
                                      orders=n, events=2 * n, run_key=args.run_key).show(truncate=False)
        elif args.command == "refresh":
            if args.landing:
                markers = tuple(m for m in args.null_markers.split(",") if m)
                rejected = _land(wh, args.landing, now, markers, args.multi_line)
            # Steps done without the rejected files aren't recorded: a rerun does them again.
            jobs.full_refresh(wh, [], as_of, run_key=None if rejected else args.run_key).show(truncate=False)
        elif args.command == "stage":
            staging.rebuild_staging(wh, load_inputs(spark, args.tables)).show(truncate=False)
        elif args.command == "marts":
            marts.build_marts(wh).show(truncate=False)
        else:
            quality.check_published(wh).show(truncate=False)
    except quality.ConstraintTestsFailed as failed:
        failed.report.show(truncate=False)
        print(failed, file=sys.stderr)
        return 1
    return 1 if rejected else 0


if __name__ == "__main__":
    sys.exit(main())
