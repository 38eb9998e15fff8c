"""Command-line interface to list and run jobs, load a landing directory or start a streaming job."""

import argparse
import inspect
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import SparkSession

from nestlake.jobs import JOBS, PACKAGES, Job
from nestlake.plans.bronze import bronze_table
from nestlake.plans.layers import LoadSettings, convert_layers, load_layers
from nestlake.plans.silver import silver_table
from nestlake.session import build_session, local_session
from nestlake.sinks.folders import create_folder
from nestlake.sinks.lake import Lake
from nestlake.sources import tables
from nestlake.streaming import feed
from nestlake.streaming.alerts import WicketAlerts
from nestlake.streaming.balls import CurrentBalls, LiveScores
from nestlake.streaming.enrichment import EnrichedFeed
from nestlake.streaming.event_time import PlaySessions, TeamRunWindows
from nestlake.streaming.ingest import MatchIngest

FEED_JOBS = {
    "current_balls": CurrentBalls,
    "enriched_feed": EnrichedFeed,
    "play_sessions": PlaySessions,
    "scores": LiveScores,
    "team_windows": TeamRunWindows,
    "wicket_alerts": WicketAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def add_run_options(parser: argparse.ArgumentParser, jobs: Collection[str]) -> None:
    parser.add_argument("job", choices=jobs, metavar="job", help="the name of a job")
    parser.add_argument("data_dir", help="the folder with the raw tables")
    parser.add_argument(
        "--out-dir",
        help="where the job keeps its tables; without this they last only for the run",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="store the result in this unused folder, as Parquet",
    )
    parser.add_argument(
        "--explain", action="store_true", help="also print the plan of the result"
    )


def run_job(job: Job, options: argparse.Namespace) -> None:
    result = job(
        _get_or_create_session(options),
        options.data_dir,
        **_resolve_job_kwargs(job, out_dir=options.out_dir),
    )
    if options.explain:
        result.explain("formatted")
    (create_folder(result, options.save) if options.save else result).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="nestlake", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _cmd_list)
    add_run_options(add_command("run", _cmd_run), JOBS)

    load_parser = add_command("load", _cmd_load)
    load_parser.add_argument("source", help="one match file or a tree of folders")
    load_parser.add_argument(
        "out_dir", help="where the tables and the quarantine are kept"
    )
    load_parser.add_argument(
        "--stop-after", choices=("bronze", "silver"), default="silver"
    )
    load_parser.add_argument(
        "--infer-schema",
        action="store_true",
        help="load every field found, declared or not",
    )

    convert_parser = add_command("convert", _cmd_convert)
    convert_parser.add_argument(
        "out_dir", help="the folder that the tables were loaded into"
    )
    convert_parser.add_argument(
        "new_format", help="any table format that the session has, such as orc"
    )
    for table_parser in (load_parser, convert_parser):
        table_parser.add_argument(
            "--format",
            default="parquet",
            help="the format in which the tables are kept",
        )

    ingest_parser = add_command("ingest", _cmd_ingest)
    follow_parser = add_command("follow", _cmd_follow)
    follow_parser.add_argument("job", choices=FEED_JOBS)
    follow_parser.add_argument(
        "--data-dir", help="the folder with the archive, for enriched_feed"
    )
    for stream_parser in (ingest_parser, follow_parser):
        stream_parser.add_argument("source", help="the folder in which files arrive")
        stream_parser.add_argument(
            "out_dir", help="where the checkpoint and the output are kept"
        )
        stream_parser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '10 seconds'",
        )
        stream_parser.add_argument("--files-per-batch", type=int, default=10_000)
    return parser


def _cmd_list(_: argparse.Namespace) -> None:
    """List all jobs with their descriptions."""
    for package in PACKAGES:
        print(f"\n{package.__doc__}")
        for name in package.__all__:
            print(f"  {name:30} {inspect.getdoc(JOBS[name]).splitlines()[0]}")


def _cmd_run(options: argparse.Namespace) -> None:
    """Run a job on a data directory and show the first rows of its result."""
    run_job(JOBS[options.job], options)


def _cmd_load(options: argparse.Namespace) -> None:
    """Update the bronze and silver tables from a landing directory, resuming any interrupted load."""
    spark = _get_or_create_session(options)
    settings = LoadSettings.in_lake(
        options.source,
        Lake(spark, options.out_dir, options.format),
        options.infer_schema,
    )
    loaded_layers = load_layers(spark, settings, options.stop_after)
    print(f"loaded {' and '.join(loaded_layers)}" if loaded_layers else "up to date")


def _cmd_convert(options: argparse.Namespace) -> None:
    """Convert the bronze and silver tables to another format, keeping their names and resuming if interrupted."""
    spark = _get_or_create_session(options)
    lake = Lake(spark, options.out_dir, options.format)
    for table in convert_layers(
        spark, bronze_table(lake), silver_table(lake), options.new_format
    ):
        print(f"{table.identifier} is in {table.folder}")


def _cmd_ingest(options: argparse.Namespace) -> None:
    """Append deliveries from match files as they arrive, processing each file once."""
    spark = _get_or_create_session(options)
    job = MatchIngest(
        spark,
        Lake(spark, options.out_dir).folder("live/match_ingest"),
        options.files_per_batch,
    )
    job.follow(options.source, options.every)


def _cmd_follow(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a live table from the ball feed."""
    spark = _get_or_create_session(options)
    job_class = FEED_JOBS[options.job]
    if (job_class is EnrichedFeed) != bool(options.data_dir):
        raise SystemExit("enriched_feed needs --data-dir, and no other job takes it")
    docs = options.data_dir and tables.match_docs(spark, options.data_dir)
    job_dir = Lake(spark, options.out_dir).folder(f"live/{options.job}")
    job = job_class(spark, job_dir, **_resolve_job_kwargs(job_class, docs=docs))
    job.start(
        feed.read_feed(spark, options.source, options.files_per_batch), options.every
    ).awaitTermination()


def _resolve_job_kwargs(job: Callable, **kwargs: object) -> dict[str, object]:
    """Return the ``kwargs`` that are not None, exiting with an error if ``job`` does not accept one of them."""
    provided = {name: value for name, value in kwargs.items() if value is not None}
    if unsupported := provided.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"this job takes no --{min(unsupported).replace('_', '-')}")
    return provided


def _get_or_create_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or (
        local_session(options.local) if options.local else build_session()
    )
