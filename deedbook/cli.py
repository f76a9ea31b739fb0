"""Command-line interface: ``python -m deedbook COMMAND --input PATH --output PATH``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from deedbook.errors import DeedbookError
from deedbook.jobs import (
    analysis_table,
    cleaning,
    dashboard_export,
    dashboard_panels,
    exploration,
    extraction,
    load_extracts,
    market_study,
    price_scoring,
    sales_etl,
    staged_refresh,
    statistics,
    typed_sales,
    validation,
)
from deedbook.jobs.settings import Settings
from deedbook.plans.exploration import compute_price_fences
from deedbook.plans.market import get_market_sales
from deedbook.queries.catalog import discover_queries
from deedbook.schemas import SALE_FEED
from deedbook.session import build_session
from deedbook.sources.tables import OutputFolder, read_parquet
from deedbook.streaming import ingest, monthly, notices
from deedbook.streaming.current_sales import CurrentSalesStore
from deedbook.streaming.runner import TriggerConfig

log = logging.getLogger("deedbook")

JOBS = {
    "validate": validation,
    "load": load_extracts,
    "extract": extraction,
    "etl": sales_etl,
    "clean": cleaning,
    "analysis-table": analysis_table,
    "typed-sales": typed_sales,
    "explore": exploration,
    "statistics": statistics,
    "export": dashboard_export,
    "panels": dashboard_panels,
    "refresh": staged_refresh,
    "study": market_study,
}

# CLI flag and argparse options for each setting, followed by the settings each job accepts.
SETTINGS = {
    "min_price": ("--min-price", {"type": float, "help": "in dollars"}),
    "min_volume": ("--min-volume", {"type": int, "help": "sales per published group"}),
    "date_formats": ("--date-format", {"action": "append", "help": "such as M/d/yyyy"}),
}
JOB_SETTINGS = {
    "etl": ("min_price", "min_volume", "date_formats"),
    "clean": ("min_price", "date_formats"),
    "export": ("min_volume",),
}

STREAMS = {
    "stream-ingest": ingest.start_extract_ingest,
    "stream-clean": notices.start_clean_sales,
    "stream-totals": monthly.start_monthly_totals,
    "stream-outliers": notices.start_price_outliers,
}

LOADS = {
    "upsert": "Merge one load of notices into the current sales.",
    "update-kpis": "Merge one load of notices and restate the monthly KPIs that it touches.",
}


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    JOBS[options.command].run(spark, options.input, options.output)


def _run_job_with_settings(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = Settings(
        **{name: getattr(options, name) for name in SETTINGS if name in options}
    )
    JOBS[options.command].run(spark, options.input, options.output, settings)


def _run_fit(spark: SparkSession, options: argparse.Namespace) -> None:
    price_scoring.fit(spark, options.input, options.output)


def _run_valuation(spark: SparkSession, options: argparse.Namespace) -> None:
    price_scoring.value(spark, options.input, options.model, options.output)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    kwargs = {"pace": TriggerConfig(options.max_files, options.interval)}
    if "market" in options:
        sales_df = read_parquet(
            spark, options.market, dashboard_export.REQUIRED_COLUMNS
        )
        kwargs["fences"] = compute_price_fences(get_market_sales(sales_df))
    STREAMS[options.command](
        spark, options.input, options.output, **kwargs
    ).awaitTermination()


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    batch_df = read_parquet(spark, options.input, SALE_FEED)
    if options.command == "upsert":
        CurrentSalesStore(spark, options.output).apply(batch_df, options.load_id)
    else:
        monthly.IncrementalReport(spark, options.output, monthly.MONTHLY_KPIS).apply(
            batch_df, options.load_id
        )


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop superseded versions from the current sales table and list unused directories."""
    store = CurrentSalesStore(spark, options.output)
    log.info("compacted %d months", len(store.compact()))
    print(*store.table.unused_folders(), sep="\n")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](spark, options.input)
    if options.output:
        OutputFolder(spark, options.output, options.input).write_parquet(
            options.name, result_df
        )
    else:
        result_df.show(options.rows, truncate=False)


def _add_settings(subparser: argparse.ArgumentParser, names: Sequence[str]) -> None:
    for name in names:
        flag, kwargs = SETTINGS[name]
        subparser.add_argument(flag, dest=name, default=argparse.SUPPRESS, **kwargs)
    subparser.set_defaults(handler=_run_job_with_settings)


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, using the first line of each command's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="deedbook", description="Property-sales analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler: Callable
    ) -> argparse.ArgumentParser:
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help="the file or folder to read"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the tables"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    job_parsers = {
        name: add_command(name, job.__doc__, _run_job) for name, job in JOBS.items()
    }
    for name, settings in JOB_SETTINGS.items():
        _add_settings(job_parsers[name], settings)
    add_command("fit-model", price_scoring.fit.__doc__, _run_fit)
    subparser = add_command("value", price_scoring.value.__doc__, _run_valuation)
    subparser.add_argument(
        "--model", required=True, help="the output folder of fit-model"
    )
    for name, start_stream in STREAMS.items():
        subparser = add_command(name, start_stream.__doc__, _run_stream)
        subparser.add_argument(
            "--max-files", type=int, default=TriggerConfig.max_files, help="per batch"
        )
        subparser.add_argument(
            "--interval", help="keep running, with a batch every '1 minute', say"
        )
        if start_stream is notices.start_price_outliers:
            subparser.add_argument(
                "--market", required=True, help="the sales that set the fences"
            )
    for name, description in LOADS.items():
        subparser = add_command(name, description, _run_load)
        subparser.add_argument(
            "--load-id", type=int, required=True, help="the same on a rerun"
        )
    subparser = subparsers.add_parser("compact", help=_run_compaction.__doc__)
    subparser.add_argument(
        "--output", required=True, help="the output folder of upsert"
    )
    subparser.set_defaults(handler=_run_compaction)

    queries = discover_queries()
    subparser = subparsers.add_parser(
        "query",
        help="Show or store one named query.",
        epilog="\n".join(f"{name}: {query.__doc__}" for name, query in queries.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    subparser.add_argument(
        "--input", required=True, help="the folder of the Parquet input tables"
    )
    subparser.add_argument(
        "--output", help="store the result as Parquet below this folder"
    )
    subparser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )
    subparser.set_defaults(handler=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    active_session = SparkSession.getActiveSession()
    with (
        nullcontext(active_session)
        if active_session
        else build_session(f"deedbook {options.command}")
    ) as spark:
        try:
            options.handler(spark, options)
        except DeedbookError as error:
            log.error("%s", error)
            return 1
    return 0
