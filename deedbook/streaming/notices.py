"""Streams that evaluate each notice independently: row-level cleaning and price outlier alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log10, sha2, struct, to_json, unhex, when
from pyspark.sql.streaming import StreamingQuery

from deedbook.functions.numeric import double, exp10
from deedbook.operators.cleaning import Fences
from deedbook.plans.cleaning import parse_sales, filter_valid_sales
from deedbook.plans.market import is_market_sale
from deedbook.schemas import PARSED_SALES, to_ddl
from deedbook.sources.tables import OutputFolder
from deedbook.streaming.runner import TriggerConfig, append_deduplicated, read_feed

CLEAN_SALES = "clean_sales"
PRICE_OUTLIERS = "price_outliers"

_OUTLIER_SCHEMA = (
    "notice_id bigint, published_at timestamp_ntz, borough int, neighborhood string, "
    "address string, sale_date date, sale_price double, side string, fence_price double"
)


def start_clean_sales(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that appends valid, deduplicated records. Corrections become new records.

    Build year imputation and area outlier trimming are skipped because they need the full table.
    """
    valid_sales = filter_valid_sales(parse_sales(read_feed(spark, source, pace)))
    row_hash = unhex(sha2(to_json(struct(*valid_sales.columns)), 256))
    return append_deduplicated(
        valid_sales, row_hash, OutputFolder(spark, target, source), CLEAN_SALES, pace
    )


def read_clean_sales(spark: SparkSession, target: str) -> DataFrame:
    """Read the records committed by :func:`start_clean_sales`."""
    return spark.read.schema(to_ddl(PARSED_SALES)).parquet(f"{target}/{CLEAN_SALES}")


def detect_price_outliers(notices: DataFrame, fences: Fences) -> DataFrame:
    """Return market sale notices with a log10 price outside ``fences``, and the bound crossed."""
    log_price = log10("sale_price")
    is_low = fences.is_below(log_price)
    crossed_bound = when(is_low, double(fences.lower)).otherwise(double(fences.upper))
    return (
        parse_sales(notices, keep=["notice_id", "published_at"])
        .filter(is_market_sale() & ~fences.contains(log_price))
        .select(
            "notice_id",
            "published_at",
            "borough",
            "neighborhood",
            "address",
            "sale_date",
            "sale_price",
            when(is_low, "low").otherwise("high").alias("side"),
            exp10(crossed_bound).alias("fence_price"),
        )
    )


def start_price_outliers(
    spark: SparkSession,
    source: str,
    target: str,
    fences: Fences,
    pace: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that appends notices priced outside fixed ``fences``, deduplicated by ID."""
    outliers = detect_price_outliers(read_feed(spark, source, pace), fences)
    output = OutputFolder(spark, target, source)
    return append_deduplicated(outliers, col("notice_id"), output, PRICE_OUTLIERS, pace)


def read_price_outliers(spark: SparkSession, target: str) -> DataFrame:
    """Read the notices committed by :func:`start_price_outliers`."""
    return spark.read.schema(_OUTLIER_SCHEMA).parquet(f"{target}/{PRICE_OUTLIERS}")
