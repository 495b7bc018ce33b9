"""Command-line interface. Arguments are validated before a Spark session is started."""

from __future__ import annotations

import argparse
import logging
import re
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from roamlens import catalog
from roamlens.events import intake
from roamlens.events.locate import Zones, located_events
from roamlens.events.time_zones import zones_with_clocks
from roamlens.functions.times import DateRange
from roamlens.plans import backfill, erasure, marts_job
from roamlens.plans.incremental import IncrementalUserMart, IncrementalZoneMart
from roamlens.plans.nightly import NightlyJob
from roamlens.scratch import staging_scope
from roamlens.session import build_session
from roamlens.sources import directory, files, schemas, sinks
from roamlens.sources.day_folders import DatePartitionedTable
from roamlens.streaming import complete, timely
from roamlens.streaming.job import DAYS_PER_BATCH
from roamlens.visits.homes import HOME_DAYS

Command = Callable[[SparkSession], DataFrame | None]

# Maps each ingestion step to its job function and input schema.
INTAKE_STEPS = {
    "validate": (intake.validate, schemas.EVENTS),
    "deduplicate": (intake.deduplicate, schemas.EVENTS),
    "normalize": (intake.normalize, schemas.TEXT_EVENTS),
}

STREAMS = {
    "located-events": complete.LocatedEvents,
    "user-cities": complete.UserCities,
    "friend-suggestions": complete.FriendSuggestions,
    "zone-counts": timely.ZoneCounts,
    "user-sessions": timely.UserSessions,
    "message-replies": timely.MessageReplies,
}

_PUBLISH_HELP = "also write the whole result to this path, as plain Parquet"


def day(text: str) -> date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a date of the form YYYY-MM-DD"
        )
    return date.fromisoformat(text)


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("the number must be at least 1")
    return int(text)


def _build_marts_command(args: argparse.Namespace) -> Command:
    job = marts_job.MartsJob(
        args.date,
        args.days_count,
        args.home_days,
        args.events_path,
        args.output_path,
        args.cities,
        args.time_zones,
        strict=not args.borrow_time_zones,
        by_year=args.by_year,
    )

    def run(spark: SparkSession) -> DataFrame:
        marts = job.run(spark)
        marts_job.preview(marts)
        return marts_job.summarize(marts)

    return run


def _build_nightly_command(args: argparse.Namespace) -> Command:
    job = NightlyJob(
        args.date,
        args.events_path,
        args.output_path,
        args.cities,
        args.time_zones,
        args.home_days,
    )
    return lambda spark: marts_job.summarize(job.run(spark))


def _build_erase_command(args: argparse.Namespace) -> Command:
    def run(spark: SparkSession) -> DataFrame:
        job = erasure.ErasureJob(
            DatePartitionedTable(spark, args.events_path), args.output_path
        )
        return job.run(args.date, args.keep_days)

    return run


def _build_update_command(args: argparse.Namespace) -> Command:
    def run(spark: SparkSession) -> None:
        source, zones = _load_inputs(spark, args)
        if args.mart == "zone":
            mart = IncrementalZoneMart(source, zones, args.output_path)
        else:
            time_zones = directory.load_time_zones(spark, args.time_zones)
            zones = zones_with_clocks(zones.table, time_zones)
            mart = IncrementalUserMart(source, zones, args.output_path, args.home_days)
        (mart.load if args.first_load else mart.update)(args.date)
        if args.publish:
            sinks.overwrite(mart.read(), args.publish)

    return run


def _build_backfill_command(args: argparse.Namespace) -> Command:
    marts_job.validate_window(args.days_count, args.home_days)
    if args.last_date < args.first_date:
        raise ValueError("last_date must not be before first_date")
    run_dates = DateRange(args.first_date, args.last_date)

    def run(spark: SparkSession) -> None:
        source, zones = _load_inputs(spark, args)
        user_cities = backfill.backfill_user_cities(
            source.read(), zones, run_dates, args.days_count, args.home_days
        )
        backfill.write_run_dates(user_cities, args.output_path, run_dates)

    return run


def _build_rezone_command(args: argparse.Namespace) -> Command:
    def run(spark: SparkSession) -> DataFrame:
        source, zones = _load_inputs(spark, args)
        new_zones = Zones(directory.load_zones(spark, args.new_cities))
        rezoned = backfill.rezone(located_events(source.read(), zones), new_zones)
        return backfill.build_rezoning_report(sinks.publish(rezoned, args.output_path))

    return run


def _build_intake_command(args: argparse.Namespace) -> Command:
    job, schema = INTAKE_STEPS[args.name]

    def run(spark: SparkSession) -> DataFrame:
        files.validate_paths(spark, [args.events_path], [args.output_path])
        return job(
            DatePartitionedTable(spark, args.events_path, schema).read(),
            args.output_path,
        )

    return run


def _build_stream_command(args: argparse.Namespace) -> Command:
    def run(spark: SparkSession) -> None:
        job = STREAMS[args.name](
            *_load_inputs(spark, args), args.output_path, args.days_per_batch
        )
        job.catch_up()
        if args.publish:
            sinks.overwrite(job.read(), args.publish)
        if args.every:
            job.start(processingTime=args.every)
            spark.streams.awaitAnyTermination()

    return run


def _build_report_command(args: argparse.Namespace) -> Command:
    query = catalog.queries()[args.name]
    table_path = f"{args.output_path}/{args.name}"

    def run(spark: SparkSession) -> DataFrame:
        files.validate_paths(spark, [args.snapshot_path], [table_path])
        return sinks.publish(query(spark, args.snapshot_path), table_path)

    return run


def _load_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DatePartitionedTable, Zones]:
    """Load events and zones after checking that all inputs exist and none will be overwritten."""
    input_paths = map(
        vars(args).get, ("events_path", "cities", "new_cities", "time_zones")
    )
    output_paths = map(vars(args).get, ("output_path", "publish"))
    files.validate_paths(spark, input_paths, filter(None, output_paths))
    return DatePartitionedTable(spark, args.events_path), Zones(
        directory.load_zones(spark, args.cities)
    )


def _check_paths_differ(events_path: str, output_path: str) -> None:
    if PurePosixPath(events_path) == PurePosixPath(output_path):
        raise ValueError(
            "output_path must differ from events_path, which it would replace"
        )


def _add_window_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("days_count", type=int, help="day folders that a run reads")
    parser.add_argument(
        "home_days", type=int, help="days in a row that make a city a home"
    )


def _add_path_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "events_path", help="folder that holds the folders date=YYYY-MM-DD"
    )
    parser.add_argument("output_path")


def _add_cities_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--cities", required=True, help="the ';' city file")


def _add_time_zones_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--time-zones", help="Parquet table of tz_name (default: all IANA names)"
    )


def _add_home_days_arg(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--home-days", type=positive, default=HOME_DAYS, help="days in a row"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roamlens")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    marts_cmd = subparsers.add_parser(
        "marts", help="rebuild the user, zone and pair marts"
    )
    marts_cmd.add_argument("date", type=day, help="the last day folder to read")
    _add_window_args(marts_cmd)
    _add_path_args(marts_cmd)
    marts_cmd.add_argument(
        "--cities", help="the ';' city file (default: geo.csv in output_path)"
    )
    _add_time_zones_arg(marts_cmd)
    marts_cmd.add_argument(
        "--borrow-time-zones",
        action="store_true",
        help="keep cities without a time zone of their own, and place each user once",
    )
    marts_cmd.add_argument(
        "--by-year", action="store_true", help="keep years apart in the zone mart"
    )
    marts_cmd.set_defaults(build=_build_marts_command)

    nightly_cmd = subparsers.add_parser(
        "nightly", help="take in new folders and publish all three marts"
    )
    nightly_cmd.add_argument("date", type=day, help="the last day folder to take in")
    _add_path_args(nightly_cmd)
    _add_cities_arg(nightly_cmd)
    _add_time_zones_arg(nightly_cmd)
    _add_home_days_arg(nightly_cmd)
    nightly_cmd.set_defaults(build=_build_nightly_command)

    erase_cmd = subparsers.add_parser(
        "erase", help="erase dormant accounts from the folders, for good"
    )
    erase_cmd.add_argument(
        "date", type=day, help="the last of the days that keep an account"
    )
    erase_cmd.add_argument(
        "events_path", help="the day folders, which are rewritten in place"
    )
    erase_cmd.add_argument(
        "output_path", help="folder for the job's journal and report"
    )
    erase_cmd.add_argument("--keep-days", type=positive, default=erasure.RETENTION_DAYS)
    erase_cmd.set_defaults(build=_build_erase_command)

    update_cmd = subparsers.add_parser(
        "update", help="merge one day folder into a stored mart"
    )
    update_cmd.add_argument("mart", choices=["user", "zone"])
    update_cmd.add_argument("date", type=day)
    _add_path_args(update_cmd)
    _add_cities_arg(update_cmd)
    _add_time_zones_arg(update_cmd)
    update_cmd.add_argument(
        "--first-load", action="store_true", help="read all folders up to the date"
    )
    _add_home_days_arg(update_cmd)
    update_cmd.add_argument("--publish", help=_PUBLISH_HELP)
    update_cmd.set_defaults(build=_build_update_command)

    backfill_cmd = subparsers.add_parser(
        "backfill", help="latest and home cities for past run dates"
    )
    backfill_cmd.add_argument("first_date", type=day)
    backfill_cmd.add_argument("last_date", type=day)
    _add_window_args(backfill_cmd)
    _add_path_args(backfill_cmd)
    _add_cities_arg(backfill_cmd)
    backfill_cmd.set_defaults(build=_build_backfill_command)

    rezone_cmd = subparsers.add_parser(
        "rezone", help="store the events under a new city directory"
    )
    _add_path_args(rezone_cmd)
    _add_cities_arg(rezone_cmd)
    rezone_cmd.add_argument(
        "--new-cities", required=True, help="the next edition of the city file"
    )
    rezone_cmd.set_defaults(build=_build_rezone_command)

    intake_cmd = subparsers.add_parser(
        "intake", help="write checked, unique or typed day folders"
    )
    intake_cmd.add_argument("name", choices=INTAKE_STEPS)
    _add_path_args(intake_cmd)
    intake_cmd.set_defaults(build=_build_intake_command)

    stream_cmd = subparsers.add_parser("stream", help="start or resume a streaming job")
    stream_cmd.add_argument("name", choices=STREAMS)
    _add_path_args(stream_cmd)
    _add_cities_arg(stream_cmd)
    stream_cmd.add_argument("--days-per-batch", type=positive, default=DAYS_PER_BATCH)
    mode_group = stream_cmd.add_mutually_exclusive_group()
    mode_group.add_argument("--publish", help=_PUBLISH_HELP)
    mode_group.add_argument(
        "--every", help="keep running, with a batch every e.g. '5 minutes'"
    )
    stream_cmd.set_defaults(build=_build_stream_command)

    report_cmd = subparsers.add_parser(
        "report", help="run a query on a snapshot and store its result"
    )
    report_cmd.add_argument(
        "name", choices=catalog.queries(), metavar="name", help="%(choices)s"
    )
    report_cmd.add_argument(
        "snapshot_path", help="folder with one Parquet table per input"
    )
    report_cmd.add_argument("output_path")
    report_cmd.set_defaults(build=_build_report_command)
    return parser


def parse(argv: Sequence[str] | None = None) -> Command:
    """Parse the arguments into a command, exiting with a usage message if they are invalid."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        if "events_path" in args:
            _check_paths_differ(args.events_path, args.output_path)
        return args.build(args)
    except ValueError as exc:
        parser.error(str(exc))


def main(argv: Sequence[str] | None = None) -> None:
    command = parse(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("roamlens").setLevel(logging.INFO)
    with build_session("roamlens") as spark, staging_scope(spark):
        result = command(spark)
        if result is not None:
            result.show(marts_job.PREVIEW_ROWS)
