"""The command line for scheduled runs: ``python -m hailstone COMMAND``, or through spark-submit.

The exit status is 1 if a data test or a model contract ended in an error, and 2 if an argument is
wrong or an input is missing.
"""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hailstone.incremental import warehouse, zones
from hailstone.models.catalog import UNTESTED, Relations
from hailstone.plans import build, ingest
from hailstone.plans.dashboard import publish_dashboard
from hailstone.plans.refresh import refresh
from hailstone.quality import stored
from hailstone.quality.rules import ERROR, PASS
from hailstone.settings import TRIP_FILE_TEMPLATE, WEATHER_SITE, Settings
from hailstone.sources.seed import read_seed
from hailstone.sources.store import TableStore
from hailstone.sources.tables import ZONE_SCHEMA
from hailstone.sources.trip_files import MonthRange, read_months
from hailstone.sources.weather import read_responses


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("hailstone").setLevel(logging.INFO)
    spark = SparkSession.builder.getOrCreate()
    try:
        return int(args.run(TableStore(spark, args.target), args) == ERROR)
    except (ValueError, FileNotFoundError) as exc:
        parser.exit(2, f"hailstone: {exc}\n")


def _ingest(store: TableStore, args: argparse.Namespace) -> str:
    """Replace the raw tables and the zone seed from landed files."""
    template = args.trip_file_names
    ingest.load_raw_sources(
        store, args.landing, *args.months, template, args.weather_site
    )
    ingest.load_zones(store, args.landing)
    return PASS


def _build(store: TableStore, args: argparse.Namespace) -> str:
    """Build and test every layer, skipping what depends on a failed test."""
    if args.source:
        relations = Relations.over(store.spark, args.source, _settings(args))
    else:
        relations = Relations.over_loaded(store, _settings(args))
    if args.untested:
        build.publish_layers(relations, store)
        return UNTESTED
    return build.publish_tested_layers(relations, store).verdict


def _refresh(store: TableStore, args: argparse.Namespace) -> str:
    """Ingest, then build."""
    return refresh(store, args.landing, *args.months, _settings(args)).verdict


def _deliver(store: TableStore, args: argparse.Namespace) -> str:
    """Move the run date, and take in new or republished months and the landed weather."""
    trips = _read_landed_trips(store, args)
    responses = read_responses(store.spark, f"{args.landing}/weather")
    with store.transaction():
        warehouse.move_run_date(store, args.run_date)
        warehouse.apply_delivery(store, trips)
        warehouse.revise_weather(store, responses)
    return UNTESTED


def _backfill(store: TableStore, args: argparse.Namespace) -> str:
    """Add older months file by file. After a stop, run it again."""
    warehouse.backfill(store, _read_landed_trips(store, args))
    return UNTESTED


def _rezone(store: TableStore, args: argparse.Namespace) -> str:
    """Publish a new zone list, and restate the names in the fact and the zone mart."""
    draft = read_seed(store.spark, args.draft, ZONE_SCHEMA)
    if bad_row := draft.rejected.first():
        raise ValueError(
            f"{args.draft} has a line with {bad_row.reason}: {bad_row.line}"
        )
    zones.apply_draft(store, draft.rows, args.effective)
    return UNTESTED


def _test(store: TableStore, args: argparse.Namespace) -> str:
    """Check the data tests and the model contracts on the warehouse as it stands; store the findings."""
    stored.run_suite(store)
    stored.verify_contracts(store)
    return (
        ERROR
        if ERROR in (store.notes["verdict"], store.notes["contract_verdict"])
        else PASS
    )


def _dashboard(store: TableStore, args: argparse.Namespace) -> str:
    """Publish the dashboard's data from the warehouse as it stands."""
    publish_dashboard(Relations.as_stored(store), store)
    return PASS


def _settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings(**{name: value for name, value in overrides.items() if value})


def _read_landed_trips(store: TableStore, args: argparse.Namespace) -> DataFrame:
    months = MonthRange(*args.months)
    return read_months(
        store.spark, f"{args.landing}/trips", months, args.trip_file_names
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hailstone", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    for handler in (
        _ingest,
        _build,
        _refresh,
        _deliver,
        _backfill,
        _rezone,
        _test,
        _dashboard,
    ):
        subparser = subparsers.add_parser(
            handler.__name__.removeprefix("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        add_arg = subparser.add_argument
        add_arg("--target", required=True, help="the folder of the warehouse")
        if handler in (_ingest, _refresh, _deliver, _backfill):
            add_arg("--landing", required=True, help="the folder of the landed files")
            add_arg(
                "--months",
                required=True,
                nargs=2,
                metavar="YYYY-MM",
                help="the first and the last",
            )
            add_arg(
                "--trip-file-names",
                default=TRIP_FILE_TEMPLATE,
                help="instead of %(default)s",
            )
        if handler in (_ingest, _refresh):
            add_arg(
                "--weather-site", default=WEATHER_SITE, help="instead of %(default)s"
            )
        if handler in (_build, _refresh, _deliver):
            add_arg(
                "--run-date",
                required=True,
                help="later pickups are rejected",
                **date_kwargs,
            )
        if handler in (_build, _refresh):
            add_arg("--calendar-start", help="the calendar's first day", **date_kwargs)
            add_arg("--calendar-end", help="the day after its last", **date_kwargs)
        if handler is _build:
            add_arg(
                "--source", help="a folder of source tables, instead of the loaded ones"
            )
            add_arg(
                "--untested", action="store_true", help="run no tests, and skip nothing"
            )
        if handler is _rezone:
            add_arg("--draft", required=True, help="a CSV file laid out like zones.csv")
            add_arg(
                "--effective",
                required=True,
                help="the day from which the history has it",
                **date_kwargs,
            )
    return parser


if __name__ == "__main__":
    sys.exit(main())
