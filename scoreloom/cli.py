"""Load inputs, run the monthly batch, publish and inspect its results, and run any named query."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc

from scoreloom.as_of import AsOf
from scoreloom.named_queries import discover_queries
from scoreloom.plans.monthly_run import Deadline, run_monthly, run_step
from scoreloom.plans.revisions import restate_month
from scoreloom.plans.run_log import RunLog
from scoreloom.plans.steps import STEP_NAMES, copy_to_warehouse
from scoreloom.scoring.reasons import ENGLISH, ReasonLocale
from scoreloom.session import DEFAULT_WORKERS, build_session
from scoreloom.sources.catalog import MissingTableError, Sources
from scoreloom.sources.ingest import ingest, summarize_ingest, read_export
from scoreloom.sources.sheets import find_coverage_gaps, read_cards
from scoreloom.sources.store import TableStore
from scoreloom.sources.warehouse import Warehouse

DEFAULT_DEADLINE_HOURS = 5.5

# Spark config keys with this prefix become JDBC connection properties, which keeps passwords off the command line.
JDBC_CONF_PREFIX = "spark.scoreloom.jdbc."


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 2 if a run stopped at its deadline, else 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoreloom").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except MissingTableError as error:
        raise SystemExit(str(error)) from None


def _cmd_run(args: argparse.Namespace) -> int:
    deadline = (
        Deadline.in_hours(args.deadline_hours) if args.deadline_hours > 0 else None
    )
    spark = build_session()
    result = run_monthly(
        _build_sources(spark, args),
        TableStore(spark, args.store),
        args.as_of,
        run_month=args.run_month,
        deadline=deadline,
        force_rerun=args.force_rerun,
        resume_only=args.resume_only,
        wording=_load_wording(args),
        workers=args.workers,
    )
    print(result.status, result.run_id or "")
    return result.exit_code


def _cmd_step(args: argparse.Namespace) -> None:
    store = TableStore(build_session(), args.store)
    options = {
        "run_month": args.run_month,
        "wording": _load_wording(args),
        "workers": args.workers,
    }
    run_step(args.name, _build_sources(store.spark, args), store, args.as_of, **options)


def _cmd_restate(args: argparse.Namespace) -> None:
    store = TableStore(build_session(), args.store)
    restated_df = restate_month(
        _build_sources(store.spark, args), store, args.run_month, _load_wording(args)
    )
    changes_by_bin = restated_df.filter(col("changed_features") > 0).groupBy(
        "old_score_bin", "score_bin"
    )
    _show_report(
        changes_by_bin.agg(count("*").alias("restated_rows")).orderBy(
            desc("restated_rows")
        )
    )


def _cmd_publish(args: argparse.Namespace) -> None:
    spark = build_session()
    copy_to_warehouse(
        TableStore(spark, args.store),
        args.run_month,
        _build_warehouse(spark, args.warehouse),
    )


def _cmd_log(args: argparse.Namespace) -> None:
    _show_report(
        RunLog(TableStore(build_session(), args.store), args.run_month).to_frame()
    )


def _cmd_ingest(args: argparse.Namespace) -> None:
    store = TableStore(build_session(), args.store)
    ingest(read_export(store.spark, args.export), store)
    _show_report(summarize_ingest(store).orderBy(desc("row_count")))


def _cmd_check_cards(args: argparse.Namespace) -> None:
    _show_report(
        find_coverage_gaps(read_cards(build_session(), args.cards)).orderBy(
            "model_group", "variable"
        )
    )


def _cmd_retired(args: argparse.Namespace) -> None:
    for folder in TableStore(build_session(), args.store).retired_folders():
        print(folder)


def _cmd_list(_args: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def _cmd_query(args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    cli_flags = {
        "as_of": ("--as-of", args.as_of),
        "output_dir": ("--store", args.store),
    }
    options = {name: value for name, (_, value) in cli_flags.items() if value}
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} does not take {cli_flags[name][0]}")
    result = query(build_session(), args.data, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


def _show_report(report: DataFrame) -> None:
    """Print the header and all rows of a report as tab-separated values."""
    for row in [report.columns, *report.collect()]:
        print(*("" if value is None else value for value in row), sep="\t")


def _load_wording(args: argparse.Namespace) -> ReasonLocale:
    return (
        ReasonLocale(**json.loads(args.wording.read_bytes()))
        if args.wording
        else ENGLISH
    )


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    if args.data:
        src = Sources.parquet(spark, args.data)
    elif args.database:
        src = Sources.catalog(spark, args.database)
    elif args.warehouse:
        src = _build_warehouse(spark, args.warehouse).sources()
    else:
        src = Sources.of()
    return (
        src.replacing(scorecards=read_cards(spark, args.cards)) if args.cards else src
    )


def _build_warehouse(spark: SparkSession, url: str) -> Warehouse:
    settings = spark.conf.getAll.items()
    properties = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in settings
        if key.startswith(JDBC_CONF_PREFIX)
    }
    return Warehouse(spark, url, properties)


def _build_parser() -> argparse.ArgumentParser:
    data_kwargs = {"help": "folder with the source tables, each as <name>.parquet"}
    store_kwargs = {
        "required": True,
        "help": "folder of the result tables, histories and run log",
    }
    date_kwargs = {"type": AsOf.parse, "metavar": "YYYY-MM-DD"}
    month_kwargs = {"type": int, "metavar": "YYYYMM"}
    parser = argparse.ArgumentParser(prog="scoreloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_input_arguments(
        subparser: argparse.ArgumentParser, needs_sources: bool
    ) -> None:
        source_group = subparser.add_mutually_exclusive_group(required=needs_sources)
        source_group.add_argument("--data", **data_kwargs)
        source_group.add_argument(
            "--database",
            help="database of the session's catalog with the source tables",
        )
        source_group.add_argument(
            "--warehouse",
            metavar="JDBC_URL",
            help="SQL warehouse with the source tables",
        )
        subparser.add_argument(
            "--cards",
            help="folder with the sheets 'bins' and 'reasons', in place of scorecards",
        )
        subparser.add_argument(
            "--wording",
            type=Path,
            help="JSON file with the fields of Wording, if not English",
        )
        subparser.add_argument("--store", **store_kwargs)

    run_parser = subparsers.add_parser(
        "run", help="score a month, resuming its unfinished run if there is one"
    )
    run_parser.set_defaults(command=_cmd_run)
    add_input_arguments(run_parser, needs_sources=True)
    run_parser.add_argument(
        "--as-of",
        **date_kwargs,
        help="default: the day of the resumed run, else yesterday",
    )
    run_parser.add_argument(
        "--run-month",
        **month_kwargs,
        help="names the snapshots; default: the as-of month",
    )
    run_parser.add_argument(
        "--deadline-hours",
        type=float,
        default=DEFAULT_DEADLINE_HOURS,
        help="0 for no deadline",
    )
    run_parser.add_argument(
        "--workers",
        type=int,
        default=DEFAULT_WORKERS,
        help="tables built at the same time",
    )
    mode_group = run_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--force-rerun",
        action="store_true",
        help="start a new run even if one is unfinished",
    )
    mode_group.add_argument(
        "--resume-only",
        action="store_true",
        help="do nothing unless a run is unfinished",
    )

    step_parser = subparsers.add_parser(
        "step", help="take one step alone, on the stored tables of the step before"
    )
    step_parser.set_defaults(command=_cmd_step)
    step_parser.add_argument("name", choices=STEP_NAMES)
    add_input_arguments(step_parser, needs_sources=False)
    step_parser.add_argument(
        "--as-of",
        **date_kwargs,
        help="default: the day of the stored tables, else yesterday",
    )
    step_parser.add_argument(
        "--run-month", **month_kwargs, help="default: the as-of month"
    )
    step_parser.add_argument(
        "--workers",
        type=int,
        default=DEFAULT_WORKERS,
        help="tables built at the same time",
    )

    restate_parser = subparsers.add_parser(
        "restate", help="publish the latest month again after transactions arrived late"
    )
    restate_parser.set_defaults(command=_cmd_restate)
    add_input_arguments(restate_parser, needs_sources=True)
    restate_parser.add_argument("--run-month", **month_kwargs, required=True)

    publish_parser = subparsers.add_parser(
        "publish", help="copy a month's features and scores to a SQL warehouse"
    )
    publish_parser.set_defaults(command=_cmd_publish)
    publish_parser.add_argument("--store", **store_kwargs)
    publish_parser.add_argument("--run-month", **month_kwargs, required=True)
    publish_parser.add_argument("--warehouse", metavar="JDBC_URL", required=True)

    log_parser = subparsers.add_parser(
        "log", help="show the status and duration of a month's runs, steps and tasks"
    )
    log_parser.set_defaults(command=_cmd_log)
    log_parser.add_argument("--store", **store_kwargs)
    log_parser.add_argument("--run-month", **month_kwargs, required=True)

    ingest_parser = subparsers.add_parser(
        "ingest", help="load a feed export into typed tables and a quarantine"
    )
    ingest_parser.set_defaults(command=_cmd_ingest)
    ingest_parser.add_argument(
        "--export", required=True, help="JSON-lines file or folder of feed records"
    )
    ingest_parser.add_argument("--store", **store_kwargs)

    check_parser = subparsers.add_parser(
        "check-cards", help="report gaps in the bins and reasons of card sheets"
    )
    check_parser.set_defaults(command=_cmd_check_cards)
    check_parser.add_argument(
        "--cards", required=True, help="folder with the sheets 'bins' and 'reasons'"
    )

    retired_parser = subparsers.add_parser(
        "retired", help="list the data folders that no table uses any more"
    )
    retired_parser.set_defaults(command=_cmd_retired)
    retired_parser.add_argument("--store", **store_kwargs)

    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=_cmd_list
    )

    query_parser = subparsers.add_parser("query", help="run a named query")
    query_parser.set_defaults(command=_cmd_query)
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument("--data", **data_kwargs, required=True)
    query_parser.add_argument(
        "--store", help="folder for the tables that the query writes"
    )
    query_parser.add_argument("--as-of", **date_kwargs)
    query_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser
