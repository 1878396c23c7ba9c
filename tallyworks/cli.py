"""Run the library's jobs from the command line."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.layout import with_partition_id
from tallyworks.plans.activity.all_fields import read_pushes
from tallyworks.plans.activity.report import run_push_report
from tallyworks.plans.ingest import catalog, daily_sales, history, loading, warehouse
from tallyworks.plans.lists import placement, words
from tallyworks.plans.retail import backfill, cube, price_check, report
from tallyworks.plans.retail.promotions import Promotions
from tallyworks.plans.retail.queries import products_not_sold
from tallyworks.registry import QUERIES
from tallyworks.session import get_session
from tallyworks.sources.archive import build_hourly_glob, read_employees
from tallyworks.sources.feeds import open_feed
from tallyworks.sources.store import Store
from tallyworks.sources.tables import SCHEMAS, read_table, stream_parquet
from tallyworks.streaming import activity, retail

LOAD_JOBS = {
    "load-purchases": loading.ingest_purchases,
    "load-products": loading.ingest_products,
    "load-events": loading.ingest_events,
}
MERGE_JOBS = {
    "merge-catalog": catalog.upsert_catalog,
    "merge-events": history.merge_events,
    "merge-daily-sales": daily_sales.update_daily_sales,
}
EVENT_STREAM_JOBS = {
    "stream-hourly-counts": activity.keep_hourly_counts,
    "stream-sessions": activity.keep_push_sessions,
    "stream-pull-requests": activity.keep_pull_request_pushes,
}

Job = Callable[[SparkSession, Namespace], DataFrame]
AddCommand = Callable[..., ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show or save its result, and return the exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:36}{_get_docstring_summary(query)}")
        return 0
    spark = get_session(args.master)
    spark.sparkContext.setLogLevel(args.log_level)
    try:
        result = args.job(spark, args)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.rows, truncate=args.width)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        print(f"tallyworks: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the CLI parser, using each job's docstring summary as its subcommand's help text."""
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, if spark-submit does not give one"
    )
    common.add_argument(
        "--log-level", default="ERROR", help="Spark's log level, such as INFO"
    )
    common.add_argument(
        "--rows", type=int, default=40, help="rows of the result to show"
    )
    common.add_argument(
        "--width", type=int, default=200, help="characters per cell, 0 for all"
    )
    common.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser = ArgumentParser(prog="tallyworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, help_source: Callable, job: Job, *path_args: str
    ) -> ArgumentParser:
        summary = _get_docstring_summary(help_source)
        command = subparsers.add_parser(
            name, parents=[common], help=summary, description=summary
        )
        command.set_defaults(job=job)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    _add_report_commands(add_command)
    _add_load_commands(add_command)
    _add_stream_commands(add_command)
    _add_maintenance_commands(add_command)
    return parser


def _add_report_commands(add_command: AddCommand) -> None:
    command = add_command("query", _run_query, _run_query)
    command.add_argument("name", choices=QUERIES, metavar="name")
    command.add_argument("data_dir")

    command = add_command(
        "retail-report",
        _run_retail_report,
        _run_retail_report,
        "catalog",
        "purchases",
        "output",
    )
    _add_strict_option(command)
    _add_promotion_options(command)

    command = add_command(
        "backfill", backfill.backfill_daily_report, _run_backfill, "data_dir", "output"
    )
    command.add_argument(
        "--days", nargs="+", type=date.fromisoformat, help="replace only these"
    )
    _add_promotion_options(command)

    add_command(
        "price-check",
        price_check.run_price_check,
        _run_price_check,
        "catalog",
        "purchases",
        "output",
    )
    _add_promotion_options(
        add_command(
            "sales-cube", cube.store_sales_cube, _run_sales_cube, "purchases", "output"
        )
    )

    command = add_command("pushes", read_pushes, _pushes, "archive")
    command.add_argument(
        "--values", action="store_true", help="give a row per value instead"
    )

    command = add_command(
        "not-sold", products_not_sold, _run_unsold_products, "data_dir"
    )
    command.add_argument("--day", type=date.fromisoformat, help="the report day")

    command = add_command(
        "push-report", _run_push_report, _run_push_report, "archive", "employees"
    )
    command.add_argument(
        "--hours",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("FIRST", "LAST"),
        help="read only these hours of the archive folder, such as 2024-04-22T00 2024-04-22T23",
    )

    command = add_command("word-summary", words.summarize_words, _run_word_summary)
    command.add_argument(
        "words", help="a .parquet table of (pos, word), or words such as a,b,a"
    )
    command.add_argument(
        "numbers", help="a .parquet table of (pos, num), or numbers such as 1,2,3"
    )

    for name, help_source, job, table_arg, default_partitions in [
        ("key-layout", placement.lay_out_by_key, _run_key_layout, "pairs", 4),
        ("even-layout", placement.lay_out_evenly, _run_even_layout, "numbers", 12),
    ]:
        command = add_command(name, help_source, job, table_arg)
        command.add_argument("--partitions", type=int, default=default_partitions)
        command.add_argument(
            "--contents", action="store_true", help="give the placed rows instead"
        )
        if job is _run_key_layout:
            command.add_argument(
                "--lists", action="store_true", help="give the gathered lists"
            )


def _add_load_commands(add_command: AddCommand) -> None:
    for name, job in LOAD_JOBS.items():
        _add_strict_option(add_command(name, job, _run_load, "feed", "output"))
    add_command(
        "load-warehouse",
        warehouse.load_warehouse,
        _run_warehouse_load,
        "events",
        "output",
    )
    for name, job in MERGE_JOBS.items():
        command = add_command(name, job, _run_merge, "feed", "output")
        command.add_argument(
            "--initial", help="the Parquet table that a new output starts from"
        )
        _add_strict_option(command)


def _add_stream_commands(add_command: AddCommand) -> None:
    def add_stream(
        name: str, help_source: Callable, job: Job, *input_args: str
    ) -> ArgumentParser:
        command = add_command(name, help_source, job, *input_args, "output")
        command.add_argument(
            "--every", help="keep running and poll, such as every '5 minutes'"
        )
        return command

    _add_promotion_options(
        add_stream(
            "stream-promotions",
            retail.promote_purchases,
            _run_promotions_stream,
            "feed",
        )
    )
    _add_promotion_options(
        add_stream(
            "stream-customers",
            retail.keep_customer_totals,
            _run_customer_totals_stream,
            "purchases",
        )
    )
    add_stream(
        "stream-revenue",
        retail.keep_daily_revenue,
        _run_daily_revenue_stream,
        "purchases",
        "products",
    )
    add_stream(
        "stream-employees",
        activity.keep_employee_pushes,
        _run_employee_pushes_stream,
        "feed",
        "employees",
    )
    for name, job in EVENT_STREAM_JOBS.items():
        add_stream(name, job, _run_event_stream, "events")


def _add_maintenance_commands(add_command: AddCommand) -> None:
    add_command("table", _read_output_table, _read_output_table, "output", "name")
    command = add_command(
        "compact", _compact_output_table, _compact_output_table, "output", "name"
    )
    command.add_argument(
        "--partitions", nargs="+", help="only these, such as 2024-04-22"
    )
    add_command("unused", _list_unused_folders, _list_unused_folders, "output")


def _add_strict_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="stop on a malformed line"
    )


def _add_promotion_options(command: ArgumentParser) -> None:
    for field in fields(Promotions):
        option = f"--{field.name.replace('_', '-')}"
        default = field.default
        command.add_argument(
            option,
            type=type(default),
            default=default,
            metavar="N",
            help=f"default: {default}",
        )


def _promotions_from_args(args: Namespace) -> Promotions:
    return Promotions(
        **{field.name: getattr(args, field.name) for field in fields(Promotions)}
    )


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query on a data folder."""
    return QUERIES[args.name](spark, args.data_dir)


def _run_retail_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report on promotions, best customers, and sold and unsold products, from the '#' feeds."""
    sections = report.run_retail_report(
        spark,
        args.catalog,
        args.purchases,
        args.output,
        _promotions_from_args(args),
        args.strict,
    )
    return report.sort_report(sections)


def _run_backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    tables = (
        read_table(spark, args.data_dir, name) for name in ("purchases", "products")
    )
    daily_report = backfill.backfill_daily_report(
        *tables, args.output, args.days, _promotions_from_args(args)
    )
    return daily_report.orderBy("txn_date", ascending=False)


def _run_price_check(spark: SparkSession, args: Namespace) -> DataFrame:
    return price_check.run_price_check(spark, args.catalog, args.purchases, args.output)


def _run_sales_cube(spark: SparkSession, args: Namespace) -> DataFrame:
    return cube.store_sales_cube(
        spark.read.parquet(args.purchases), args.output, _promotions_from_args(args)
    )


def _pushes(spark: SparkSession, args: Namespace) -> DataFrame:
    pushes = read_pushes(spark, args.archive)
    return pushes.values() if args.values else pushes.nested()


def _run_warehouse_load(spark: SparkSession, args: Namespace) -> DataFrame:
    return warehouse.load_warehouse(spark.read.parquet(args.events), args.output)


def _run_unsold_products(spark: SparkSession, args: Namespace) -> DataFrame:
    return products_not_sold(spark, args.data_dir, args.day)


def _run_push_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Preview ten pushes of the event archive, and rank its pushers overall and among employees."""
    archive_path = (
        build_hourly_glob(args.archive, *args.hours) if args.hours else args.archive
    )
    preview, leaderboards = run_push_report(spark, archive_path, args.employees)
    preview.show(truncate=args.width)
    return leaderboards.orderBy("board", "place")


def _run_word_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    def load_input(arg: str, element_type: type) -> DataFrame | list:
        if arg.rstrip("/").endswith(".parquet"):
            return spark.read.parquet(arg)
        return [element_type(value) for value in arg.split(",")]

    return words.summarize_words(
        spark, load_input(args.words, str), load_input(args.numbers, int)
    )


def _run_key_layout(spark: SparkSession, args: Namespace) -> DataFrame:
    layout = placement.lay_out_by_key(spark.read.parquet(args.pairs), args.partitions)
    if args.lists:
        return layout.gathered_contents()
    return with_partition_id(layout.pairs) if args.contents else layout.report


def _run_even_layout(spark: SparkSession, args: Namespace) -> DataFrame:
    layout = placement.lay_out_evenly(spark.read.parquet(args.numbers), args.partitions)
    return with_partition_id(layout.numbers) if args.contents else layout.report


def _run_load(spark: SparkSession, args: Namespace) -> DataFrame:
    return LOAD_JOBS[args.command](spark, args.feed, args.output, args.strict)


def _run_merge(spark: SparkSession, args: Namespace) -> DataFrame:
    initial_df = spark.read.parquet(args.initial) if args.initial else None
    return MERGE_JOBS[args.command](
        spark, args.feed, args.output, initial_df, args.strict
    )


def _run_promotions_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    lines = open_feed(spark, args.feed).stream()
    return retail.promote_purchases(
        lines, args.output, _promotions_from_args(args), args.every
    )


def _run_customer_totals_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    purchases = stream_parquet(spark, args.purchases, SCHEMAS["purchases"])
    return retail.keep_customer_totals(
        purchases, args.output, _promotions_from_args(args), args.every
    )


def _run_daily_revenue_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    purchases = stream_parquet(spark, args.purchases, SCHEMAS["purchases"])
    products = spark.read.parquet(args.products)
    return retail.keep_daily_revenue(purchases, products, args.output, args.every)


def _run_employee_pushes_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    lines = open_feed(spark, args.feed).stream()
    employees = read_employees(spark, args.employees)
    return activity.keep_employee_pushes(lines, employees, args.output, args.every)


def _run_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    events = stream_parquet(spark, args.events, SCHEMAS["repo_events"])
    return EVENT_STREAM_JOBS[args.command](events, args.output, every=args.every)


def _read_output_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table of a job's output folder, such as its quarantine."""
    store = Store(spark, args.output)
    return store.read(store.table(args.name))


def _compact_output_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the small files of a table in a job's output folder."""
    store = Store(spark, args.output)
    table = store.table(args.name)
    store.compact(table, args.partitions)
    return store.read(table, args.partitions)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the folders of a job's output that no table needs any more."""
    folders = Store(spark, args.output).unused_folders()
    return spark.createDataFrame([(folder,) for folder in folders], "folder string")
