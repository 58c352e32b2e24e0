"""Command-line interface: ``python -m scoreloom COMMAND``."""

import argparse
import inspect
from dataclasses import fields

from pyspark.sql import SparkSession

from scoreloom.functions.scoring import Weights
from scoreloom.league import League
from scoreloom.plans.catalog import JOBS
from scoreloom.plans.publishing import (
    MANIFEST,
    REPORTS,
    VALUE_REPORTS,
    OnFault,
    publish_player_values,
    publish_reports,
)
from scoreloom.session import build_session
from scoreloom.sources.landing import InvalidInputError
from scoreloom.sources.tables import save_table
from scoreloom.stores.warehouse import Warehouse
from scoreloom.streaming.monitoring import HourlyFetches, MatchCompleteness, MatchStatus
from scoreloom.streaming.routing import FeedRouter
from scoreloom.streaming.scoring import MapPoints, WeeklyBest

LIVE_JOBS = {
    "feed_ingest": FeedRouter,
    "match_status": MatchStatus,
    "match_completeness": MatchCompleteness,
    "hourly_fetches": HourlyFetches,
    "map_points": MapPoints,
    "weekly_best": WeeklyBest,
}


def main(argv: list[str] | None = None) -> None:
    """Run one command. Exit with an error message and status 2 on invalid arguments or input."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except (InvalidInputError, argparse.ArgumentError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")


def _publish_reports(args: argparse.Namespace) -> None:
    options = {"max_broken": args.max_broken, "on_fault": args.on_fault}
    store = publish_reports(
        _get_spark_session(), args.input, args.output, _weights(args), **options
    )
    print(*map(store.path, [*REPORTS, MANIFEST]), sep="\n")


def _publish_value_reports(args: argparse.Namespace) -> None:
    store = publish_player_values(
        _get_spark_session(), args.input, args.output, args.owner, _weights(args)
    )
    print(*map(store.path, VALUE_REPORTS), sep="\n")


def _weights(args: argparse.Namespace) -> Weights:
    return Weights(
        **{weight.name: getattr(args, weight.name) for weight in fields(Weights)}
    )


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    cli_options = {name: vars(args)[name] for name in ("owner", "weeks", "output")}
    cli_options = {
        name: value for name, value in cli_options.items() if value is not None
    }
    if unsupported := sorted(cli_options.keys() - job_params - {"output"}):
        raise argparse.ArgumentError(None, f"{args.job} takes no --{unsupported[0]}")
    job_kwargs = {
        name: value for name, value in cli_options.items() if name in job_params
    }
    result_df = job(_get_spark_session(), args.data, **job_kwargs)
    if args.output and "output" not in job_params:
        result_df = save_table(result_df, args.output)
    result_df.show(truncate=False)


def _refresh_warehouse(args: argparse.Namespace) -> None:
    batch = League.from_tables(_get_spark_session(), args.arrived)
    _build_warehouse(args).apply(batch).orderBy("tag").show(100)


def _backfill_warehouse(args: argparse.Namespace) -> None:
    uploads_df = League.from_tables(_get_spark_session(), args.arrived).table(
        "sheet_uploads"
    )
    changes_df = (
        _build_warehouse(args).apply_uploads(uploads_df).where("change != 'kept'")
    )
    changes_df.groupBy("tag", "change").count().orderBy("tag", "change").show(100)


def _refresh_lists(args: argparse.Namespace) -> None:
    responses_df = League.from_tables(_get_spark_session(), args.arrived).table(
        "feed_responses"
    )
    _build_warehouse(args).apply_lists(responses_df).orderBy("tag").show(100)


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    spark = _get_spark_session()
    warehouse = Warehouse(spark, args.store, League.from_tables(spark, args.data))
    if not warehouse.facts.exists():
        warehouse.start()
    return warehouse


def _run_live_job(args: argparse.Namespace) -> None:
    job_class = LIVE_JOBS[args.job]
    if (job_class is WeeklyBest) != bool(args.data):
        raise argparse.ArgumentError(
            None, "weekly_best needs --data, and no other job takes it"
        )
    spark = _get_spark_session()
    static_inputs = [League.from_tables(spark, args.data)] if args.data else []
    job = job_class(spark, args.store, *static_inputs)
    job.follow(args.inbox, args.every).awaitTermination()
    job.read().show(truncate=False)


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scoreloom", description="Fantasy e-sports analytics."
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="name and describe the batch jobs").set_defaults(
        command=_list_jobs
    )

    publish = commands.add_parser(
        "publish", help="publish the four reports from landed files"
    )
    publish.set_defaults(command=_publish_reports)
    publish.add_argument(
        "--max-broken",
        type=int,
        default=0,
        help="broken responses to put up with (%(default)s)",
    )
    publish.add_argument(
        "--on-fault",
        type=OnFault,
        choices=list(OnFault),
        default=OnFault.GUARD,
        help="refuse broken responses, publish despite any fault, or fail on any (%(default)s)",
    )
    value = commands.add_parser(
        "value", help="publish the player values from landed files"
    )
    value.set_defaults(command=_publish_value_reports)
    value.add_argument("--owner", required=True, help="whose available players to list")
    for command in (publish, value):
        command.add_argument(
            "--input", required=True, help="landing folder of JSON and CSV files"
        )
        command.add_argument(
            "--output", required=True, help="folder to publish the reports in"
        )
        for weight in fields(Weights):
            command.add_argument(
                f"--{weight.name}",
                type=float,
                default=weight.default,
                help="weight (%(default)s)",
            )

    run = commands.add_parser("run", help="run one batch job and show its first rows")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=JOBS, metavar="JOB", help="a name from 'list'")
    run.add_argument(
        "--data", required=True, help="folder of the season's Parquet tables"
    )
    run.add_argument("--output", help="folder to overwrite with the job's output")
    run.add_argument("--owner", help="the owner, for available_players")
    run.add_argument(
        "--weeks", type=int, help="the weeks still to come, for owner_title_odds"
    )

    refresh = commands.add_parser(
        "refresh", help="bring the stored facts up to date with a batch"
    )
    refresh.set_defaults(command=_refresh_warehouse)
    refresh.add_argument(
        "--arrived", required=True, help="folder of new match_details, map_stats"
    )
    backfill = commands.add_parser(
        "backfill", help="carry calendar corrections into stored facts"
    )
    backfill.set_defaults(command=_backfill_warehouse)
    backfill.add_argument(
        "--arrived", required=True, help="folder of new sheet_uploads"
    )
    relist = commands.add_parser(
        "relist", help="carry changed lists into the stored facts"
    )
    relist.set_defaults(command=_refresh_lists)
    relist.add_argument("--arrived", required=True, help="folder of new feed_responses")
    for command in (refresh, backfill, relist):
        command.add_argument(
            "--data", required=True, help="folder of the season's Parquet tables"
        )
        command.add_argument(
            "--store", required=True, help="folder for the facts and downloads"
        )

    follow = commands.add_parser(
        "follow", help="keep a live table current from arriving files"
    )
    follow.set_defaults(command=_run_live_job)
    follow.add_argument("job", choices=LIVE_JOBS)
    follow.add_argument(
        "--inbox", required=True, help="folder with a subfolder per input table"
    )
    follow.add_argument(
        "--store", required=True, help="folder for the job's tables and progress"
    )
    follow.add_argument("--data", help="folder of the static tables, for weekly_best")
    follow.add_argument(
        "--every", help="interval such as '1 minute'; else catch up and stop"
    )
    return parser
