"""Command-line interface for running pipeline stages, queries, loads and streams, and maintaining the warehouse."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from areashift.errors import CheckFailed, InputError, StageFailed
from areashift.jobs import loading
from areashift.jobs.full_run import STAGES, FullRun
from areashift.jobs.lineage import LAYER_INPUTS, Lineage
from areashift.jobs.revisions import Revision
from areashift.periods import PERIOD_CONF_KEY, study_calendar
from areashift.plans.registry import QUERIES
from areashift.session import build_session, local_session
from areashift.sources.tables import RawTables, write_table
from areashift.sources.warehouse import Warehouse
from areashift.streaming import census as streams
from areashift.streaming.upserts import FileStreamSource

log = logging.getLogger("areashift")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if an input is invalid or a job fails, otherwise 0."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = (
        local_session(options.local_cores) if options.local_cores else build_session()
    )
    if options.period:
        spark.conf.set(PERIOD_CONF_KEY, options.period)
    try:
        options.action(spark, options)
    except (InputError, CheckFailed, StageFailed) as error:
        log.error("%s", error)
        return 1
    return 0


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    raw = RawTables(spark, options.data)
    warehouse = Warehouse(spark, options.warehouse)
    pipeline = FullRun(raw, warehouse, options.census_files, study_calendar(spark))
    pipeline.run(options.start, options.until, options.resume)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    cli_values = {
        name: getattr(options, name)
        for name in ("cutoff", "late_from", "search", "precision", "recall")
    }
    query_kwargs = {
        name: value for name, value in cli_values.items() if value is not None
    }
    if unsupported := query_kwargs.keys() - inspect.signature(query).parameters.keys():
        raise InputError(
            f"{options.name} has no setting {', '.join(sorted(unsupported))}"
        )
    result_df = query(spark, options.data, options.warehouse, **query_kwargs)
    if options.output:
        write_table(result_df, options.output)
    else:
        result_df.show(truncate=40)


def _cmd_load(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    if options.kind == "census":
        loading.load_census(options.files, warehouse, study_calendar(spark))
    elif options.kind == "census-changes":
        loading.update_census(options.files, warehouse, study_calendar(spark))
    else:
        loading.load_reference_tables(options.files, warehouse).show()


def _cmd_harmonize(spark: SparkSession, options: argparse.Namespace) -> None:
    loading.harmonize_year_schemas(Warehouse(spark, options.warehouse)).filter(
        "NOT present"
    ).show()


def _cmd_type(spark: SparkSession, options: argparse.Namespace) -> None:
    loading.store_typed_census(Warehouse(spark, options.warehouse)).filter(
        "stored_type != 'string'"
    ).show()


def _cmd_status(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    lineage = Lineage(RawTables(spark, options.data), warehouse, study_calendar(spark))
    for layer in LAYER_INPUTS:
        print(f"{layer}: {lineage.state(layer)}")


def _cmd_diff(spark: SparkSession, options: argparse.Namespace) -> None:
    revision = Revision.of(
        Warehouse(spark, options.warehouse), options.name, options.before, options.after
    )
    changed = (
        "unknown"
        if revision.changed_inputs is None
        else ", ".join(revision.changed_inputs) or "none"
    )
    print(
        f"{options.name}: version {revision.before.number} to {revision.after.number}; changed inputs: {changed}"
    )
    comparison = revision.compare(options.keys)
    if options.output:
        write_table(comparison.cells(), options.output)
    else:
        comparison.summary().show(
            len(comparison.pairs.select("old.*").columns), truncate=40
        )


def _cmd_unused(spark: SparkSession, options: argparse.Namespace) -> None:
    for folder in Warehouse(spark, options.warehouse).unused_folders(options.keep):
        print(folder)


def _cmd_restore(spark: SparkSession, options: argparse.Namespace) -> None:
    restored = (
        Warehouse(spark, options.warehouse)
        .history(options.name)
        .restore(options.version)
    )
    log.info(
        "%s: version %d is the latest again, as number %d",
        options.name,
        options.version,
        restored.number,
    )


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    source = FileStreamSource(options.inbox, poll_interval=options.every)
    warehouse = Warehouse(spark, options.warehouse)
    calendar = study_calendar(spark)
    if options.table == "venue-counts":
        query = streams.stream_venue_counts(source, warehouse, calendar)
    elif options.table == "latest-premises":
        query = streams.stream_latest_premises(source, warehouse, calendar)
    elif options.data:
        query = streams.stream_panel(
            source, RawTables(spark, options.data)["activities"], warehouse, calendar
        )
    else:
        raise InputError("the panel needs --data, the folder that holds the activities")
    query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="areashift", description="Measure and score how a city's areas change."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the configured cluster",
    )
    parser.add_argument("--period", help="the months to study, like 202202-202606")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all queries")

    run = subparsers.add_parser(
        "run", help="run the stages from raw inputs to scored areas"
    )
    run.add_argument("--data", required=True, help="folder of the raw Parquet tables")
    run.add_argument("--census-files", help="folder of delivered census CSV files")
    run.add_argument("--from", dest="start", choices=STAGES, default=STAGES[0])
    run.add_argument("--until", choices=STAGES, default=STAGES[-1])
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that are already finished",
    )
    run.set_defaults(action=_cmd_run)

    query = subparsers.add_parser("query", help="run one named query")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="folder of the raw Parquet tables")
    query.add_argument(
        "--warehouse", help="folder of stored tables to reuse and add to"
    )
    query.add_argument(
        "--output",
        help="where to write the result, as CSV if it ends in .csv; else it is shown",
    )
    query.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="for gold_as_of: the last day whose data counts",
    )
    query.add_argument(
        "--late-from",
        type=date.fromisoformat,
        help="for rebuild_late_years: the first late load day",
    )
    query.add_argument("--search", help="for rankings: a piece of an area's name")
    query.add_argument(
        "--precision",
        type=float,
        help="for choose_threshold: the gate that precision must exceed",
    )
    query.add_argument(
        "--recall",
        type=float,
        help="likewise; for similar_areas, the share of true neighbours to find",
    )
    query.set_defaults(action=_cmd_query)

    load = subparsers.add_parser("load", help="load CSV files into the warehouse")
    load.add_argument("kind", choices=["census", "census-changes", "side-tables"])
    load.add_argument("--files", required=True, help="folder of the CSV files")
    load.set_defaults(action=_cmd_load)

    harmonize = subparsers.add_parser(
        "harmonize", help="give all loaded census years the same columns"
    )
    harmonize.set_defaults(action=_cmd_harmonize)

    type_ = subparsers.add_parser(
        "type",
        help="store the loaded census years with their numeric columns as numbers",
    )
    type_.set_defaults(action=_cmd_type)

    status = subparsers.add_parser(
        "status", help="say which stored layers are current, and why others are not"
    )
    status.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    status.set_defaults(action=_cmd_status)

    diff = subparsers.add_parser(
        "diff",
        help="show what changed between two versions of a table, and which inputs did",
    )
    diff.add_argument("name")
    diff.add_argument(
        "--before",
        type=int,
        help="the earlier version; by default the one before the later",
    )
    diff.add_argument(
        "--after", type=int, help="the later version; by default the latest"
    )
    diff.add_argument(
        "--keys",
        nargs="+",
        default=(),
        help="the columns that tell rows apart, if not the layer's own",
    )
    diff.add_argument(
        "--output",
        help="where to write every changed cell; else a summary per column is shown",
    )
    diff.set_defaults(action=_cmd_diff)

    unused = subparsers.add_parser(
        "unused", help="list the folders that recent versions do not need"
    )
    unused.add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many versions of each table count as recent",
    )
    unused.set_defaults(action=_cmd_unused)

    restore = subparsers.add_parser(
        "restore", help="make an earlier version of a table or model the latest again"
    )
    restore.add_argument("name")
    restore.add_argument("version", type=int)
    restore.set_defaults(action=_cmd_restore)

    stream = subparsers.add_parser(
        "stream", help="keep a table current as files arrive"
    )
    stream.add_argument("table", choices=["panel", "venue-counts", "latest-premises"])
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--data", help="folder of the raw Parquet tables, for the panel"
    )
    stream.add_argument(
        "--every",
        help="poll at this interval, such as '10 minutes'; else stop when done",
    )
    stream.set_defaults(action=_cmd_stream)

    for subparser in (
        run,
        load,
        harmonize,
        type_,
        status,
        diff,
        unused,
        restore,
        stream,
    ):
        subparser.add_argument(
            "--warehouse", required=True, help="folder for the results"
        )
    return parser
