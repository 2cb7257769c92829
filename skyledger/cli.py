"""Run the weather jobs on a workspace, or any named query on a folder of input tables."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.utc import from_micros, to_micros
from skyledger.operators.analyses import standard_analyses
from skyledger.plans import corrections, maintenance, recovery
from skyledger.plans.analyse import ExportFailed, Results, export_analyses
from skyledger.plans.gaps import fill_gaps
from skyledger.plans.run import RunAborted, run_job
from skyledger.plans.transform import MalformedInput
from skyledger.queries.catalogue import discover_queries
from skyledger.schemas import LOCATIONS_SCHEMA
from skyledger.session import build_session
from skyledger.settings import (
    DEFAULT_ENDPOINT,
    REFRESH_INTERVAL,
    WIDE_RANGE_C,
    Bounds,
    RequestSettings,
    Settings,
    Workspace,
)
from skyledger.sources.archive import Archive
from skyledger.sources.exports import FORMATS, read_csv, write_export
from skyledger.sources.history import HistoryTable
from skyledger.sources.loose_files import LooseFiles
from skyledger.sources.service import HttpService
from skyledger.sources.snapshots import read_snapshot_files
from skyledger.sources.tables import default_locations
from skyledger.streaming.ingest import ingest_payload_files
from skyledger.streaming.runner import Schedule

log = logging.getLogger(__name__)

_POLL_INTERVAL_SECONDS = 60


def run(spark: SparkSession, args: Namespace) -> int:
    """fetch or replay payloads, load their readings and export the analyses"""
    report = run_job(
        spark,
        args.workspace,
        fetch=args.fetch,
        analyse=args.analyse,
        locations=_load_locations(spark, args),
        service=HttpService(args.endpoint, args.connections),
        replay_day=args.day,
        settings=_build_settings(args),
    )
    return _exit_code(report.exports)


def backfill(spark: SparkSession, args: Namespace) -> int:
    """fetch only the locations with missing hours, each as far back as it needs"""
    service = HttpService(args.endpoint, args.connections)
    fill_gaps(
        _load_locations(spark, args),
        args.workspace,
        service,
        settings=_build_settings(args),
    ).show()
    return 0


def analyse(spark: SparkSession, args: Namespace) -> int:
    """export the analyses of the history as it stands"""
    history = HistoryTable(spark, args.workspace.history).read()
    return _exit_code(
        export_analyses(history, args.workspace.exports, _build_settings(args))
    )


def follow(spark: SparkSession, args: Namespace) -> int:
    """load payload files as they arrive in a folder, at once and then at an interval"""
    settings = _build_settings(args)
    schedule = Schedule(
        f"{args.workspace.checkpoints}/follow", None if args.once else args.every
    )
    analyses = standard_analyses(settings.wide_range_c) if args.analyse else None
    files = LooseFiles(
        spark, args.landing, "*.json", f"{args.workspace.checkpoints}/copies"
    )
    stream = ingest_payload_files(
        files.follow(), args.workspace, schedule, analyses, settings
    )
    while not stream.awaitTermination(_POLL_INTERVAL_SECONDS):
        files.copy_hidden()
    return 0


def rebuild(spark: SparkSession, args: Namespace) -> int:
    """restore the history from every archived day"""
    payloads = Archive(spark, args.workspace.archive).payloads()
    recovery.rebuild_history(payloads, args.workspace, _build_settings(args))
    return 0


def resume(spark: SparkSession, args: Namespace) -> int:
    """load the snapshots of runs that stopped before loading"""
    files = read_snapshot_files(spark, args.workspace.snapshots)
    recovery.resume_from_snapshots(files, args.workspace)
    return 0


def reflag(spark: SparkSession, args: Namespace) -> int:
    """apply the given temperature bounds to the whole history"""
    changes = maintenance.reflag(
        HistoryTable(spark, args.workspace.history), Bounds(*args.bounds)
    )
    log.info("Changed the flag of %d readings", changes.count())
    return 0


def compact(spark: SparkSession, args: Namespace) -> int:
    """merge the small files of the history"""
    maintenance.compact(
        HistoryTable(spark, args.workspace.history), args.megabytes * 2**20
    )
    return 0


def undo(spark: SparkSession, args: Namespace) -> int:
    """take the loads of a period out of the history and export again"""
    history = HistoryTable(spark, args.workspace.history)
    corrections.undo_loads(
        history, args.workspace, args.start, args.end, _build_settings(args)
    ).show()
    return 0


def respell(spark: SparkSession, args: Namespace) -> int:
    """store each place under a single spelling"""
    corrections.merge_spellings(
        HistoryTable(spark, args.workspace.history), args.workspace
    )
    return 0


def query(spark: SparkSession, args: Namespace) -> int:
    """run a named query on a folder of input tables"""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_export(result, args.output, args.name, args.format)
    else:
        result.show(truncate=False)
    return 0


def build_parser() -> ArgumentParser:
    """The commands and their options."""
    groups = (ArgumentParser(add_help=False) for _ in range(6))
    place, bounds, cleaning, exports, switch, requests = groups
    place.add_argument(
        "workspace", type=Workspace.under, help="folder of the installation"
    )
    bounds.add_argument(
        "--bounds",
        type=float,
        nargs=2,
        default=(Bounds.low, Bounds.high),
        help="plausible °C",
    )
    cleaning.add_argument(
        "--strict", action="store_true", help="stop at malformed input"
    )
    exports.add_argument(
        "--wide-range", type=float, default=WIDE_RANGE_C, help="°C within a day"
    )
    exports.add_argument(
        "--formats", nargs="+", choices=FORMATS, default=Settings.export_formats
    )
    switch.add_argument(
        "--no-analyse", "--no-analyze", dest="analyse", action="store_false"
    )
    add = requests.add_argument
    add("--locations", help="CSV with the header location_id,name,latitude,longitude")
    add("--endpoint", default=DEFAULT_ENDPOINT)
    add(
        "--connections",
        type=int,
        default=HttpService.connections,
        help="requests at a time",
    )
    add(
        "--variables",
        nargs="+",
        default=RequestSettings.variables,
        help="hourly variables",
    )
    add("--past-days", type=int, default=RequestSettings.past_days)
    add(
        "--forecast-days",
        type=int,
        default=RequestSettings.forecast_days,
        help="today included",
    )

    parser = ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *shared_options: ArgumentParser) -> Callable:
        name, purpose = action.__name__, action.__doc__
        sub = commands.add_parser(
            name, parents=shared_options, help=purpose, description=purpose
        )
        sub.set_defaults(action=action)
        return sub.add_argument

    add = command(run, place, bounds, cleaning, exports, switch, requests)
    add(
        "--no-fetch",
        "--no-extract",
        dest="fetch",
        action="store_false",
        help="replay the archive",
    )
    add(
        "--day",
        type=date.fromisoformat,
        help="the archived day to replay; by default today",
    )

    add = command(follow, place, bounds, cleaning, exports, switch)
    add("landing", help="folder into which <slug>_<yyyyMMdd>.json files are moved")
    add(
        "--every", default=REFRESH_INTERVAL, help="the interval; by default %(default)s"
    )
    add("--once", action="store_true", help="stop after the files that are waiting")

    command(backfill, place, bounds, cleaning, requests)
    command(analyse, place, exports)
    command(rebuild, place, bounds, cleaning)
    command(resume, place)
    command(reflag, place, bounds)
    command(respell, place)

    add = command(compact, place)
    add(
        "--megabytes",
        type=int,
        default=maintenance.TARGET_FILE_BYTES // 2**20,
        help="per file",
    )

    add = command(undo, place, exports)
    add(
        "start",
        type=_instant,
        help="the first load time to undo, in UTC unless it has an offset",
    )
    add("end", type=_instant, help="the first load time to keep")

    add = command(query)
    add(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add("data_dir", help="folder of the input tables")
    add("--output", help="folder to export to; without it the first rows are shown")
    add("--format", choices=FORMATS, default="parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if a run was aborted or an export failed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return args.action(SparkSession.getActiveSession() or build_session(), args)
    except (RunAborted, MalformedInput, ExportFailed) as stop:
        log.error("Stopped: %s", stop)
        return 1


def _build_settings(args: Namespace) -> Settings:
    """The defaults, changed by the groups of options that the command has."""
    chosen = {}
    if "bounds" in args:
        chosen.update(bounds=Bounds(*args.bounds), strict=args.strict)
    if "formats" in args:
        chosen.update(wide_range_c=args.wide_range, export_formats=tuple(args.formats))
    if "variables" in args:
        request = RequestSettings(
            tuple(args.variables), args.past_days, args.forecast_days
        )
        chosen.update(request=request)
    return Settings(**chosen)


def _load_locations(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.locations:
        return read_csv(spark, args.locations, LOCATIONS_SCHEMA)
    return default_locations(spark)


def _instant(text: str) -> datetime:
    return from_micros(to_micros(datetime.fromisoformat(text)))


def _exit_code(exports: Results) -> int:
    return int(any(export.status != "ok" for export in exports))
