"""Hotspots, forecasts and patrol plans from geotagged parking violations."""

import argparse
import datetime
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kerbwatch.errors import ConfigurationError, KerbwatchError
from kerbwatch.operators import hotspots, updates
from kerbwatch.operators.forecast.boosting import BoostingSettings
from kerbwatch.plans import exports, profiling, refreshing, tracking, upkeep
from kerbwatch.plans.run import Inputs, Run, Settings, Table
from kerbwatch.plans.stages import STAGES, run_stages, select_stages
from kerbwatch.queries.catalog import QUERIES
from kerbwatch.session import build_session
from kerbwatch.sources import files
from kerbwatch.sources.csv_tables import write_csv
from kerbwatch.sources.tables import TableStore, read_geo_cache, read_parquet
from kerbwatch.streaming import jobs
from kerbwatch.streaming.feeds import Feed

STREAMING_JOBS = {
    "violations": jobs.follow_violations,
    "exports": jobs.follow_exports,
    "hourly-counts": jobs.follow_hourly_counts,
    "named-hotspots": jobs.follow_named_hotspots,
    "station-load": jobs.follow_station_load,
    "surges": jobs.follow_surges,
    "weekly-heat": jobs.follow_weekly_heat,
    "violation-states": jobs.follow_violation_states,
    "lookups": jobs.follow_lookups,
}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the stages from raw violations to the dashboard document."""
    settings = Settings(
        zone=args.zone,
        closed_column=args.closed_column,
        hotspots=hotspots.HotspotRules(
            args.radius_m, args.min_neighbours, args.min_violations
        ),
        cluster_sample=args.cluster_sample,
        forecast_junctions=args.forecast_junctions or None,
        as_of=args.as_of,
        boosting=BoostingSettings(trees=args.trees, depth=args.depth),
    )
    inputs = Inputs(args.violations, args.geo_cache, args.csv)
    job = Run(TableStore(spark, args.output), inputs, settings)
    for stage, outcome in run_stages(
        job, select_stages(args.stages), args.resume
    ).items():
        print(f"{stage}: {outcome}")


def clean_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a folder of CSV exports, and account for every file."""
    exports.clean_exports(args.input, TableStore(spark, args.output)).show(
        truncate=False
    )


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check raw violations, and quarantine the rows that break a rule."""
    raw = read_parquet(spark, args.input)
    upkeep.validate(raw, TableStore(spark, args.output)).show(truncate=False)


def merge_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge later versions of tickets into a stored raw table."""
    table = upkeep.open_violation_table(spark, args.output)
    if args.start_from and not table.exists():
        table.replace(updates.to_versioned(read_parquet(spark, args.start_from)))
    upkeep.merge_updates(table, read_parquet(spark, args.input))


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take new exports, updates and lookups into a stored run, and renew its decisions."""
    if args.start_from:
        raw = read_parquet(spark, args.start_from)
        cache = read_geo_cache(spark, args.geo_cache)
        refreshing.start_run(raw, cache, args.output)
    tables = [
        read_parquet(spark, path) if path else None
        for path in (args.updates, args.lookups)
    ]
    deliveries = refreshing.Deliveries(args.exports, *tables)
    refreshing.refresh_run(spark, args.output, deliveries).groupBy(
        "event"
    ).count().show()


def track(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the hotspots of a run's clean table under ids that last from run to run."""
    stored_run = profiling.create_run_from_stored_config(TableStore(spark, args.input))
    found, members = profiling.find_hotspots(stored_run)
    tracking.track_run(found, members, args.output, args.run_date).groupBy(
        "event"
    ).count().show()


def export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hand the stored tables of a run over as CSV."""
    store = TableStore(spark, args.input)
    for name in args.tables or filter(store.has, Table):
        write_csv(store.read(name), files.join(args.output, f"{name}.csv"))


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a landing folder."""
    if (args.job == "surges") != bool(args.thresholds):
        raise ConfigurationError("The surges job, and no other, takes --thresholds")
    further = [read_parquet(spark, args.thresholds)] if args.thresholds else []
    feed = Feed(spark, args.input, args.checkpoint, args.files_per_batch, args.interval)
    STREAMING_JOBS[args.job](feed, args.output, *further).query.awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one ready-made query on a data folder, and store its result under its name."""
    result = QUERIES[args.name](spark, args.input)
    TableStore(spark, args.output).write(args.name, result).show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="kerbwatch", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, reads: str | None, writes: str
    ) -> argparse.ArgumentParser:
        purpose = inspect.getdoc(action)
        added = commands.add_parser(action.__name__.replace("_", "-"), help=purpose)
        added.description = purpose
        added.set_defaults(action=action)
        if reads:
            added.add_argument("--input", required=True, help=reads)
        added.add_argument("--output", required=True, help=writes)
        return added

    _add_run_options(command(run, None, "folder of the run's tables and documents"))
    command(clean_exports, "folder of CSV exports", "folder for the tables")
    command(validate, "raw violations as Parquet", "folder for the quarantine table")

    merging = command(
        merge_updates, "updates as Parquet", "folder of the stored raw table"
    )
    merging.add_argument(
        "--start-from", help="raw violations to begin a new table with"
    )

    renewing = command(refresh, None, "folder of the run's editions")
    renewing.add_argument("--start-from", help="raw violations to begin a new run with")
    renewing.add_argument(
        "--geo-cache", help="road attributes to begin it with, as Parquet"
    )
    renewing.add_argument("--exports", help="folder of CSV exports")
    renewing.add_argument("--updates", help="later versions of tickets, as Parquet")
    renewing.add_argument("--lookups", help="answers of the map service, as Parquet")

    tracker = command(track, "output folder of a run", "folder of the hotspot registry")
    tracker.add_argument("--run-date", required=True, type=datetime.date.fromisoformat)

    exporting = command(
        export_csv, "output folder of a run", "folder for the CSV tables"
    )
    exporting.add_argument("--tables", nargs="+", help="by default all that are stored")

    following = command(follow, "landing folder", "folder of the table to keep")
    following.add_argument("job", choices=STREAMING_JOBS)
    following.add_argument(
        "--checkpoint", required=True, help="shared folder to resume from"
    )
    following.add_argument(
        "--interval", help="such as '1 minute'; else catch up and end"
    )
    following.add_argument("--files-per-batch", type=int)
    following.add_argument(
        "--thresholds", help="alert_threshold per junction_name, as Parquet"
    )

    querying = command(query, "folder of the input tables", "folder for the result")
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those below"
    )
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}: {inspect.getdoc(q)}" for name, q in QUERIES.items()
    )
    return parser


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    usual = Settings()
    stage_names = [stage.name for stage in STAGES]
    parser.add_argument(
        "--violations", help="raw violations; needed by the clean stage"
    )
    parser.add_argument(
        "--csv", action="store_true", help="they are CSV exports, not Parquet"
    )
    parser.add_argument(
        "--geo-cache", help="road attributes, as Parquet or one .json file"
    )
    parser.add_argument("--stages", nargs="+", choices=stage_names, default=stage_names)
    parser.add_argument(
        "--resume", action="store_true", help="reuse stages that are up to date"
    )
    parser.add_argument("--zone", default=usual.zone, help="clock for hours and dates")
    parser.add_argument("--closed-column", default=usual.closed_column)
    parser.add_argument("--radius-m", type=float, default=usual.hotspots.radius_m)
    parser.add_argument(
        "--min-neighbours", type=int, default=usual.hotspots.min_neighbours
    )
    parser.add_argument(
        "--min-violations", type=int, default=usual.hotspots.min_violations
    )
    parser.add_argument(
        "--cluster-sample", type=int, help="cluster only this many unnamed rows"
    )
    parser.add_argument(
        "--forecast-junctions",
        type=int,
        default=usual.forecast_junctions,
        help="0 for all",
    )
    parser.add_argument(
        "--as-of", type=datetime.date.fromisoformat, help="forecast from this day"
    )
    parser.add_argument("--trees", type=int, default=usual.boosting.trees)
    parser.add_argument("--depth", type=int, default=usual.boosting.depth)


def main(argv: Sequence[str] | None = None) -> int:
    """Carry out one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("kerbwatch").setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except KerbwatchError as error:
        print(f"kerbwatch: {error}", file=sys.stderr)
        return 1
    return 0
