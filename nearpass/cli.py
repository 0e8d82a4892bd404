"""Command-line interface with one subcommand per job. Exits with code 1 if the job or any of its daily runs fails."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from nearpass import plans
from nearpass.errors import NearpassError
from nearpass.motion.grid import TimeGrid
from nearpass.plans.browse.dashboard import build_dashboard
from nearpass.plans.browse.files import load_events
from nearpass.plans.browse.filters import EventFilter
from nearpass.plans.catalog.ingest import write_catalogs
from nearpass.plans.catalog.outages import FallbackCatalog, OutageRules
from nearpass.plans.catalog.registry import write_country_lookup
from nearpass.plans.daily.chain import DailyChain
from nearpass.plans.daily.publishing import published_dates
from nearpass.plans.screening.events import write_events
from nearpass.plans.screening.rules import STANDARD_RULES, ScreeningRules
from nearpass.plans.states.propagation import MODELS, write_states
from nearpass.schemas import RUN_LOG
from nearpass.session import build_session
from nearpass.sources.owners import read_owners
from nearpass.sources.parquet import overwrite_and_verify
from nearpass.streaming.alerts import OwnerAlerts
from nearpass.streaming.close_approaches import StreamingScreening
from nearpass.streaming.element_sets import LatestElementSets
from nearpass.streaming.encounters import StreamingEncounters
from nearpass.streaming.hourly_hits import HourlyHits
from nearpass.streaming.key_figures import StreamingKeyMetrics

log = logging.getLogger(__name__)

STREAMS = {
    "element-sets": LatestElementSets,
    "close-approaches": StreamingScreening,
    "encounters": StreamingEncounters,
    "hourly-hits": HourlyHits,
    "key-figures": StreamingKeyMetrics,
    "alerts": OwnerAlerts,
}

# Maps each report-specific parameter to its CLI flag, type and help text.
_REPORT_SETTINGS = {
    "store": (
        "--store",
        str,
        "folder for the tables that the report keeps (default: a new scratch folder)",
    ),
    "start": (
        "--start",
        datetime.fromisoformat,
        "first instant of the states (default: now)",
    ),
    "now": (
        "--now",
        datetime.fromisoformat,
        "start of the upcoming 24 hours (default: now)",
    ),
    "train_before": (
        "--train-before",
        date.fromisoformat,
        "first run to predict (default: five days ago)",
    ),
    "model": ("--model", str, "motion model"),
    "days": ("--days", float, "horizon"),
    "step_minutes": ("--step", float, "minutes between instants"),
}
_TESTED_PERIOD = timedelta(days=5)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the process exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nearpass").setLevel(logging.INFO)
    try:
        args.run(
            SparkSession.getActiveSession()
            or build_session(f"nearpass {args.command}"),
            args,
        )
    except (NearpassError, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Discover the jobs in :mod:`nearpass.plans` that run on a directory of standard tables, keyed by name."""
    modules = (
        importlib.import_module(info.name)
        for info in pkgutil.walk_packages(plans.__path__, "nearpass.plans.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith(("_", "read_"))
        and [*inspect.signature(function).parameters][:2] == ["spark", "tables_dir"]
    }


def _build_catalog(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn folders of element files, one per day, into daily catalogs."""
    report = write_catalogs(spark, args.input, args.output, args.date, args.expect)
    if report.failed or not report.written:
        raise NearpassError(
            f"no records for {', '.join(map(str, report.failed)) or 'any day'}"
        )


def _build_catalog_with_fallback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a day's catalog, with the last sound copy in place of each missing, empty or cut-short file."""
    catalog = FallbackCatalog(
        spark, args.store, OutageRules(args.max_age_days, args.min_share)
    )
    if empty_dates := [
        str(day)
        for day, row_count in catalog.run_all(args.input, args.date).items()
        if not row_count
    ]:
        raise NearpassError(
            f"no records and no recent copies for {', '.join(empty_dates)}"
        )


def _propagate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Expand a stored catalog into positions and velocities."""
    write_states(
        spark,
        args.input,
        args.output,
        TimeGrid(args.start, args.days, args.step),
        MODELS[args.model],
    )


def _screen(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find, rank and store the close approaches among stored states."""
    write_events(
        spark,
        args.states,
        args.catalog,
        args.owners,
        args.output,
        _build_screening_rules(args),
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one day from element files to published events."""
    report = _build_daily_pipeline(spark, args).run(args.date)
    if report.error:
        raise NearpassError(
            f"the run of {args.date} failed in its {report.failed_stage} stage"
        )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish every day that is not published, without redoing finished stages."""
    published = (
        published_dates(spark.read.schema(RUN_LOG).parquet(args.run_log))
        if args.run_log
        else []
    )
    if failed_dates := [
        str(report.run_date)
        for report in _build_daily_pipeline(spark, args).catch_up(published)
        if report.error
    ]:
        raise NearpassError(f"these runs failed: {', '.join(failed_dates)}")


def _load_owners(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the owner list from CSV into a lookup table."""
    write_country_lookup(spark, args.input, args.output)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Filter events, and show or store the dashboard's tables."""
    events_df = (
        load_events(spark, args.events)
        if args.events
        else DailyChain(spark, args.base).events.read_latest()
    )
    event_filter = EventFilter(
        **{field.name: getattr(args, field.name) for field in fields(EventFilter)}
    )
    dashboard = build_dashboard(events_df, event_filter, args.now)
    if args.output:
        dashboard.save(args.output)
    else:
        dashboard.panels["key_figures"].show()
        dashboard.panels["report"].orderBy("row_no").show(
            args.top_n or 20, truncate=False
        )


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the reports over a folder of the standard tables."""
    report_fn = reports()[args.name]
    now = datetime.now(UTC)
    params = inspect.signature(report_fn).parameters
    overrides = {
        name: value
        for name in _REPORT_SETTINGS
        if (value := getattr(args, name)) is not None
    }
    if unknown := overrides.keys() - params.keys():
        raise NearpassError(
            f"{args.name} has no use for {', '.join(_REPORT_SETTINGS[name][0] for name in unknown)}"
        )
    settings = {
        "start": now,
        "now": now,
        "train_before": now.date() - _TESTED_PERIOD,
        **overrides,
    }
    if "model" in settings:
        settings["model"] = MODELS[settings["model"]]
    result_df = report_fn(
        spark,
        args.tables,
        **{name: value for name, value in settings.items() if name in params},
    )
    if args.output:
        log.info(
            "wrote %d rows to %s",
            overwrite_and_verify(result_df, args.output)["rows"],
            args.output,
        )
    else:
        result_df.show(truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored table current from the files that land in a folder."""
    if (STREAMS[args.name] is OwnerAlerts) != bool(args.owners):
        raise NearpassError("--owners goes with the alerts stream, and only with that")
    extra_args = [read_owners(spark, args.owners)] if args.owners else []
    job = STREAMS[args.name](spark, args.folder, *extra_args)
    job.start(
        args.landing, keep_running=not args.once, files_per_batch=args.files_per_batch
    ).awaitTermination()


def _build_screening_rules(args: argparse.Namespace) -> ScreeningRules:
    return ScreeningRules(args.limit_km, args.min_speed, round(args.gap_minutes * 60))


def _build_daily_pipeline(spark: SparkSession, args: argparse.Namespace) -> DailyChain:
    motion_options = {
        "model": MODELS[args.model],
        "days": args.days,
        "step_minutes": args.step,
    }
    return DailyChain(
        spark,
        args.base,
        args.owners,
        rules=_build_screening_rules(args),
        **motion_options,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="nearpass",
        description="Close-approach analytics for objects in Earth orbit.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    now = datetime.now(UTC)

    def add_command(
        name: str, handler: Command, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    catalog = add_command(
        "build-catalog",
        _build_catalog,
        input="folder with one folder per day",
        output="folder of catalogs",
    )
    catalog.add_argument(
        "--date",
        type=date.fromisoformat,
        nargs="+",
        help="default: every day that has a folder",
    )
    catalog.add_argument(
        "--expect",
        nargs="+",
        help="names of the files to expect (default: those of the day before)",
    )

    fallback = add_command(
        "bridge-catalog",
        _build_catalog_with_fallback,
        input="folder with one folder per day",
        store="folder of outputs",
    )
    fallback.add_argument(
        "--date",
        type=date.fromisoformat,
        nargs="+",
        default=[now.date()],
        help="default: today, UTC",
    )
    for option, arg_type, default, help_text in (
        (
            "--max-age-days",
            int,
            OutageRules.max_age_days,
            "an older copy does not stand in",
        ),
        (
            "--min-share",
            float,
            OutageRules.min_share,
            "a file with less of its last copy's objects is cut short",
        ),
    ):
        fallback.add_argument(
            option,
            type=arg_type,
            default=default,
            help=f"{help_text} (default: %(default)s)",
        )

    propagate = add_command(
        "propagate", _propagate, input="stored catalog", output="table of states"
    )
    propagate.add_argument(
        "--start",
        type=datetime.fromisoformat,
        default=now,
        help="first instant (default: now)",
    )
    _add_motion_options(propagate)

    inputs = {
        "states": "stored states",
        "catalog": "stored catalog",
        "owners": "owner list in CSV",
    }
    _add_rule_options(
        add_command("screen", _screen, **inputs, output="table of events")
    )

    daily = add_command("daily", _run_daily, base="folder of raw files and outputs")
    daily.add_argument(
        "--date",
        type=date.fromisoformat,
        default=now.date(),
        help="run date (default: today, UTC)",
    )
    backfill = add_command(
        "catch-up", _backfill, base="folder of raw files and outputs"
    )
    backfill.add_argument(
        "--run-log", help="table of earlier runs, whose published dates are left alone"
    )
    for subparser in (daily, backfill):
        subparser.add_argument(
            "--owners",
            help="owner list in CSV (default: owners.csv in the base folder)",
        )
        _add_motion_options(subparser)
        _add_rule_options(subparser)

    add_command(
        "load-owners", _load_owners, input="owner list in CSV", output="lookup table"
    )
    _add_dashboard_options(add_command("dashboard", _run_dashboard))

    report = add_command("report", _run_report, tables="folder of the standard tables")
    report.add_argument(
        "name", choices=sorted(reports()), metavar="name", help="one of: %(choices)s"
    )
    report.add_argument(
        "--output", help="store the result here instead of showing its first rows"
    )
    for name, (option, arg_type, help_text) in _REPORT_SETTINGS.items():
        report.add_argument(
            option,
            dest=name,
            type=arg_type,
            choices=MODELS if name == "model" else None,
            help=help_text,
        )

    stream = add_command(
        "stream",
        _run_stream,
        landing="folder in which files land",
        folder="folder for tables and progress",
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("--owners", help="owner list in CSV, for the alerts")
    stream.add_argument(
        "--once", action="store_true", help="stop when the landed files are done"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def _add_motion_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--model", choices=MODELS, default="sgp4", help="default: %(default)s"
    )
    parser.add_argument(
        "--days", type=float, default=7, help="horizon (default: %(default)s)"
    )
    parser.add_argument(
        "--step",
        type=float,
        default=10,
        help="minutes between instants (default: %(default)s)",
    )


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    for option, default, help_text in (
        ("--limit-km", STANDARD_RULES.limit_km, "a hit is closer than this"),
        (
            "--min-speed",
            STANDARD_RULES.min_speed_km_s,
            "a hit is faster than this, in km/s",
        ),
        (
            "--gap-minutes",
            STANDARD_RULES.gap_seconds / 60,
            "a longer pause between hits starts a new event",
        ),
    ):
        parser.add_argument(
            option,
            type=float,
            default=default,
            help=f"{help_text} (default: %(default)s)",
        )


def _add_dashboard_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--base",
        help="base folder of the daily runs, whose latest published events are shown",
    )
    source_group.add_argument(
        "--events", help="a CSV file, a Parquet file or a folder of such files"
    )
    parser.add_argument(
        "--output", help="store all tables here instead of showing two of them"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="start of the upcoming 24 hours (default: now)",
    )
    parser.add_argument("--types", dest="object_types", nargs="*")
    parser.add_argument("--countries", nargs="*")
    parser.add_argument(
        "--with-unowned",
        dest="require_country",
        action="store_false",
        help="keep events without a country",
    )
    parser.add_argument(
        "--search", dest="search_text", help="regular expression to find in either name"
    )
    parser.add_argument(
        "--literal",
        dest="literal_search",
        action="store_true",
        help="take the search as plain text",
    )
    parser.add_argument("--start-date", type=date.fromisoformat)
    parser.add_argument("--end-date", type=date.fromisoformat)
    parser.add_argument("--max-distance", dest="max_distance_km", type=float)
    parser.add_argument("--max-speed", dest="max_speed_km_s", type=float)
    parser.add_argument("--max-rank", type=int)
    parser.add_argument("--top", dest="top_n", type=int)
