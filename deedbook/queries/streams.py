"""Streaming queries and incremental loads, run by replaying the archive in several batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans.exploration import compute_price_fences
from deedbook.queries.inputs import restore_extract_folder, load_market
from deedbook.sources.archive import split_feed
from deedbook.sources.tables import load_table
from deedbook.storage.location import Location
from deedbook.storage.scratch import new_scratch_path
from deedbook.streaming import ingest, monthly, notices
from deedbook.streaming.current_sales import CurrentSalesStore
from deedbook.streaming.runner import TriggerConfig

N_DELIVERIES = 3


def _prepare_feed_folder(spark: SparkSession, data_dir: str) -> str:
    return split_feed(load_table(spark, data_dir, "sale_feed"), N_DELIVERIES)


def _read_feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    folder = _prepare_feed_folder(spark, data_dir)
    batch_names = sorted(Location(spark, folder).names())
    return [spark.read.parquet(f"{folder}/{batch_name}") for batch_name in batch_names]


def _build_replay_trigger(spark: SparkSession, folder: str) -> TriggerConfig:
    """Build a trigger that reads the folder's files in up to ``N_DELIVERIES`` micro-batches."""
    n_files = Location(spark, folder).listing().count()
    return TriggerConfig(max_files=max(1, math.ceil(n_files / N_DELIVERIES)))


def stream_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV extracts as a stream, and return the typed table."""
    source = restore_extract_folder(spark, data_dir)
    target = new_scratch_path(spark, "ingest")
    trigger = _build_replay_trigger(spark, source)
    ingest.start_extract_ingest(spark, source, target, trigger).awaitTermination()
    return ingest.read_ingested(spark, target)


def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed, and return the valid, deduplicated records."""
    source = _prepare_feed_folder(spark, data_dir)
    target = new_scratch_path(spark, "clean")
    trigger = _build_replay_trigger(spark, source)
    notices.start_clean_sales(spark, source, target, trigger).awaitTermination()
    return notices.read_clean_sales(spark, target)


def stream_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed notices priced outside the outlier fences fitted on stored market sales."""
    source = _prepare_feed_folder(spark, data_dir)
    target = new_scratch_path(spark, "outliers")
    fences = compute_price_fences(load_market(spark, data_dir))
    trigger = _build_replay_trigger(spark, source)
    notices.start_price_outliers(
        spark, source, target, fences, trigger
    ).awaitTermination()
    return notices.read_price_outliers(spark, target)


def stream_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full feed, and return the resulting totals per borough and month."""
    source = _prepare_feed_folder(spark, data_dir)
    target = new_scratch_path(spark, "totals")
    trigger = _build_replay_trigger(spark, source)
    monthly.start_monthly_totals(spark, source, target, trigger).awaitTermination()
    return monthly.IncrementalReport(spark, target, monthly.MONTHLY_TOTALS).read()


def upsert_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed batch by batch, and return the latest version of each sale."""
    store = CurrentSalesStore(spark, new_scratch_path(spark, "current"))
    for batch_id, batch_df in enumerate(_read_feed_batches(spark, data_dir)):
        store.apply(batch_df, batch_id)
    return store.read()


def incremental_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the monthly KPI table incrementally for each feed batch, and return it."""
    report = monthly.IncrementalReport(
        spark, new_scratch_path(spark, "kpis"), monthly.MONTHLY_KPIS
    )
    for batch_id, batch_df in enumerate(_read_feed_batches(spark, data_dir)):
        report.apply(batch_df, batch_id)
    return report.read()
