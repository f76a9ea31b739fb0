"""Incrementally update monthly aggregates as late notices and corrections arrive.

A correction can retract a sale, and medians cannot be updated incrementally, so the months
affected by a load are recomputed from the current sales. All other months are left unchanged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import StreamingQuery

from deedbook.functions import features
from deedbook.operators.quantiles import aggregate
from deedbook.plans import kpis
from deedbook.plans.market import is_market_sale, unit_price
from deedbook.schemas import Schema
from deedbook.sources.monthly_table import MonthlyTable
from deedbook.sources.tables import OutputFolder
from deedbook.storage.scratch import short_lived_scratch, stage_to_parquet
from deedbook.streaming.current_sales import CurrentSalesStore
from deedbook.streaming.runner import TriggerConfig, read_feed, start

# Reports read their sales after every load, so compact any month that exceeds this many folders.
MAX_FOLDERS_PER_MONTH = 64


@dataclass(frozen=True)
class MonthlyReport:
    """A report definition: a schema with a ``period`` column and an aggregation of market sales."""

    name: str
    columns: Schema
    inputs: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]


def _compute_monthly_kpis(sales: DataFrame) -> DataFrame:
    # Stage the input: exact medians take multiple passes, and deduplicating versions is expensive.
    prices = sales.select(
        "sale_date", "sale_price", unit_price().alias("price_per_sqft")
    )
    return kpis.compute_monthly_kpis(stage_to_parquet(prices))


def _compute_monthly_totals(sales: DataFrame) -> DataFrame:
    group_keys = {
        "borough_name": features.borough_name(col("borough")),
        "period": features.month_start("sale_date"),
    }
    return aggregate(
        sales.withColumns(group_keys),
        list(group_keys),
        total_transactions=count("*"),
        total_sales_value=F.sum("sale_price"),
        avg_sale_price=avg("sale_price"),
    )


MONTHLY_KPIS = MonthlyReport(
    "monthly_kpis",
    {
        "period": "date",
        "median_sale_price": "double",
        "median_price_per_sqft": "double",
        "transaction_volume": "bigint",
        "total_value": "double",
    },
    ["sale_price", "gross_square_feet"],
    _compute_monthly_kpis,
)

MONTHLY_TOTALS = MonthlyReport(
    "monthly_totals",
    {
        "borough_name": "string",
        "period": "date",
        "total_transactions": "bigint",
        "total_sales_value": "double",
        "avg_sale_price": "double",
    },
    ["sale_price"],
    _compute_monthly_totals,
)


class IncrementalReport:
    """A monthly report stored under ``folder``, along with its underlying current sales table."""

    def __init__(self, spark: SparkSession, folder: str, report: MonthlyReport):
        report_path = f"{folder}/{report.name}"
        self._report = report
        self.sales = CurrentSalesStore(spark, report_path, report.inputs)
        self.table = MonthlyTable(
            spark, f"{report_path}/figures", report.columns, "period"
        )

    def read(self) -> DataFrame:
        """Read the report as of the last completed load."""
        return self.table.read()

    def apply(self, notices: DataFrame, load_id: int) -> None:
        """Upsert notices and recompute the affected months. On failure, retry the same load."""
        affected_months = self.sales.apply(notices, load_id)
        market_sales = self.sales.read(affected_months).filter(is_market_sale())
        with short_lived_scratch(notices.sparkSession):
            self.table.replace(affected_months, self._report.compute(market_sales))
        self.sales.compact(MAX_FOLDERS_PER_MONTH)


def start_monthly_totals(
    spark: SparkSession, source: str, target: str, pace: TriggerConfig = TriggerConfig()
) -> StreamingQuery:
    """Start a stream that updates sale counts and values by borough and month after each batch."""
    output = OutputFolder(spark, target, source)
    report = IncrementalReport(spark, target, MONTHLY_TOTALS)
    writer = read_feed(spark, source, pace).writeStream.foreachBatch(report.apply)
    return start(writer, output, MONTHLY_TOTALS.name, pace)
