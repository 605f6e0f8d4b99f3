"""Command-line interface: `python -m fundtide daily|forecast|lifecycle|watch|query ...`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from fundtide.operators.daily.forecast import DEFAULT_HORIZON
from fundtide.operators.daily.periods import (
    CONTINUOUS_NAME,
    DEFAULT_START,
    Period,
    as_date,
)
from fundtide.operators.holdings.family import DEFAULT_FAMILY
from fundtide.operators.holdings.movements import DEFAULT_CUTOFF
from fundtide.plans.daily_report import run_daily_report, run_forecast_report
from fundtide.plans.lifecycle_report import DEFAULT_NAME, run_lifecycle_report
from fundtide.queries.catalogue import list_queries
from fundtide.queries.funds import PAGED
from fundtide.queries.inputs import covering
from fundtide.session import build_session
from fundtide.sinks.report import Report, restore_write_order
from fundtide.sources.files import watch_folder
from fundtide.sources.workbooks import STANDARD_LAYOUT, SheetLayout
from fundtide.streaming.daily import WorkbookIngest


def _build_sheet_layout(args: argparse.Namespace) -> SheetLayout:
    return SheetLayout(args.pattern, args.columns, args.skip_rows)


def _build_workbook_settings(args: argparse.Namespace) -> dict:
    return {
        "start": args.start,
        "end": args.end,
        "continuous_name": args.name,
        "layout": _build_sheet_layout(args),
        "horizon": args.horizon,
    }


def _daily(spark: SparkSession, args: argparse.Namespace) -> str:
    result = run_daily_report(
        spark,
        args.input,
        args.output,
        evolution_funds=args.evolution,
        forecast_funds=args.forecast,
        with_csv=args.csv,
        omit_absent=args.omit_absent,
        **_build_workbook_settings(args),
    )
    return f"Tables: {result.report.path}" if result else "No data in the period."


def _forecast(spark: SparkSession, args: argparse.Namespace) -> str:
    settings = _build_workbook_settings(args)
    forecast_df = run_forecast_report(
        spark, args.input, args.output, args.funds, **settings
    )
    return f"Forecast rows: {forecast_df.count()}"


def _lifecycle(spark: SparkSession, args: argparse.Namespace) -> str:
    report, _ = run_lifecycle_report(
        spark,
        args.input,
        args.output,
        name=args.name,
        cutoff=args.cutoff,
        family_text=args.family,
        pattern=args.pattern,
        refresh_id=args.refresh_id,
    )
    return f"Tables: {report.path}\nCSV: {report.csv_path}"


def _watch(spark: SparkSession, args: argparse.Namespace) -> str:
    job = WorkbookIngest(spark, args.output, layout=_build_sheet_layout(args))
    job.start(
        watch_folder(spark, args.input, args.pattern), args.every
    ).awaitTermination()
    return f"History rows: {job.result().count()}"


def _query(spark: SparkSession, args: argparse.Namespace) -> str:
    report = Report(spark, args.output, args.name)
    name = args.query.__name__
    period_params = {"start", "end"} & inspect.signature(args.query).parameters.keys()
    options = {
        param: getattr(args, param) for param in period_params if getattr(args, param)
    }
    with covering(spark, Period.of(args.start, args.end)):
        result = PAGED.get(name, args.query)(spark, args.input, **options)
    pages = report.write_pages(name, result if name in PAGED else [result])
    if args.csv:
        for page, page_df in pages.items():
            report.export_csv(page, restore_write_order(page_df))
    return "\n".join(
        f"Table: {report.path}/{page}/{report.version(page)}" for page in pages
    )


def build_parser() -> argparse.ArgumentParser:
    common_args = argparse.ArgumentParser(add_help=False)
    add = common_args.add_argument
    add("input", help="input folder, on any file system that Spark reads")
    add("output", help="folder in which the result is created or refreshed")
    add(
        "--master",
        help="Spark master; by default the one given to spark-submit, or local",
    )
    add(
        "--log-level",
        type=str.upper,
        default="WARNING",
        help="level of the job's own messages",
    )

    sheet_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    add = sheet_args.add_argument
    add("--pattern", default=STANDARD_LAYOUT.pattern, help="which file names to read")
    add(
        "--columns", default=STANDARD_LAYOUT.columns, help="which sheet columns to read"
    )
    add(
        "--skip-rows",
        type=int,
        default=STANDARD_LAYOUT.skip_rows,
        help="rows above the header",
    )

    date_args = argparse.ArgumentParser(add_help=False)
    add = date_args.add_argument
    add(
        "--start",
        type=as_date,
        help=f"first trade date, as yyyy-MM-dd (default: {DEFAULT_START})",
    )
    add("--end", type=as_date, help="last trade date, as yyyy-MM-dd (default: today)")

    workbook_args = argparse.ArgumentParser(
        add_help=False, parents=[sheet_args, date_args]
    )
    add = workbook_args.add_argument
    add(
        "--name",
        default=CONTINUOUS_NAME,
        help="name of a report from the default start",
    )
    add(
        "--horizon", type=int, default=DEFAULT_HORIZON, help="business days to forecast"
    )

    parser = argparse.ArgumentParser(
        prog="fundtide", description="Fund and client reports."
    )
    jobs = parser.add_subparsers(required=True, metavar="JOB")

    daily = jobs.add_parser(
        "daily", parents=[workbook_args], help="the daily fund report"
    )
    daily.set_defaults(job=_daily)
    daily.add_argument(
        "--evolution", nargs="+", metavar="FUND", help="funds to list day by day"
    )
    daily.add_argument(
        "--forecast", nargs="+", metavar="FUND", help="funds to forecast"
    )
    daily.add_argument(
        "--csv", action="store_true", help="also export every table as CSV"
    )
    daily.add_argument(
        "--omit-absent", action="store_true", help="drop measures that no file has"
    )

    forecast = jobs.add_parser(
        "forecast", parents=[workbook_args], help="only its forecast table"
    )
    forecast.set_defaults(job=_forecast)
    forecast.add_argument("funds", nargs="+", metavar="FUND", help="funds to forecast")

    lifecycle = jobs.add_parser(
        "lifecycle", parents=[common_args], help="the client life-cycle report"
    )
    lifecycle.set_defaults(job=_lifecycle)
    add = lifecycle.add_argument
    add("--name", default=DEFAULT_NAME, help="name of the report")
    add(
        "--cutoff",
        type=as_date,
        default=DEFAULT_CUTOFF,
        help="first snapshot on record",
    )
    add(
        "--family",
        default=DEFAULT_FAMILY,
        help="text in the names of the fund family to describe",
    )
    add("--pattern", default="*", help="which file names to read")
    add(
        "--refresh-id",
        help="name of this refresh; repeat it to resume one that was stopped",
    )

    watch = jobs.add_parser(
        "watch", parents=[sheet_args], help="fold new workbooks into a history"
    )
    watch.set_defaults(job=_watch)
    watch.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    query = jobs.add_parser("query", help="one ready-made query over the landed tables")
    queries = query.add_subparsers(required=True, metavar="QUERY")
    for name, query_fn in list_queries().items():
        help_text = query_fn.__doc__.replace("%", "%%")
        subparser = queries.add_parser(
            name, parents=[common_args, date_args], help=help_text
        )
        subparser.set_defaults(job=_query, query=query_fn)
        subparser.add_argument(
            "--name", default="queries", help="name of the report to store it in"
        )
        subparser.add_argument(
            "--csv", action="store_true", help="also export it as CSV"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("fundtide").setLevel(args.log_level)
    print(args.job(build_session(args.master), args))
