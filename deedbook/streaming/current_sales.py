"""Maintain the latest version of each sale by upserting batches of notices.

Sales have no ID, so versions are matched on a natural key of parcel, apartment and sale date.
Because the key includes the date, a sale never moves between monthly partitions, and a load
affects only the months it contains.

The table is merge-on-read: loads only append, so their cost is independent of table size. Reads
select the latest version of each sale, and :meth:`CurrentSalesStore.compact` permanently drops
superseded versions.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, max_by, struct

from deedbook.functions.parsing import parse_day
from deedbook.functions.text import strip
from deedbook.limits import max_broadcast_rows
from deedbook.plans.cleaning import parse_sales
from deedbook.schemas import PARSED_SALES, SALE_FEED
from deedbook.sources.monthly_table import MonthlyTable, cluster_by_month
from deedbook.sources.tables import replace_table

SALE_KEY = ("borough", "block", "lot", "apartment_number", "sale_date")

# Ordering columns for the versions of a sale. The version that sorts highest is current.
VERSION_COLUMNS = ("published_at", "notice_id")

_NOTICE_COLUMNS = ("notice_id", "published_at", "apartment_number")
COLUMNS = {name: SALE_FEED[name] for name in _NOTICE_COLUMNS} | dict(PARSED_SALES)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each sale's latest version. Partial aggregation deduplicates before the shuffle."""
    payload = struct(*(name for name in versions.columns if name not in SALE_KEY))
    latest = versions.groupBy(*SALE_KEY).agg(
        max_by(payload, struct(*VERSION_COLUMNS)).alias("latest")
    )
    return latest.select(*SALE_KEY, "latest.*").selectExpr(*versions.columns)


class CurrentSalesStore:
    """A merge-on-read table of current sales, stored under ``folder``.

    ``value_columns`` limits the columns stored in addition to the key and version columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        value_columns: Sequence[str] | None = None,
    ):
        selected_columns = (
            COLUMNS
            if value_columns is None
            else (*SALE_KEY, *VERSION_COLUMNS, *value_columns)
        )
        self._columns = {
            name: dtype for name, dtype in COLUMNS.items() if name in selected_columns
        }
        self._spark = spark
        self._rejects = f"{folder}/rejected_notices"
        self.table = MonthlyTable(
            spark, f"{folder}/current_sales", self._columns, "sale_date"
        )

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the latest version of each sale, optionally limited to ``months``."""
        partitions = self.table.folders(months).values()
        base = self.table.read_folders([folders[0] for folders in partitions])
        deltas = self.table.read_folders(
            [folder for folders in partitions for folder in folders[1:]]
        )
        if deltas.count() > max_broadcast_rows(self._spark):
            return get_latest_versions(base.unionByName(deltas))
        # Keys are unique within a folder, so base rows with no matching delta can skip the shuffle.
        join_keys = list(SALE_KEY)
        delta_keys = broadcast(deltas.select(*SALE_KEY))
        merged = get_latest_versions(
            deltas.unionByName(base.join(delta_keys, join_keys, "left_semi"))
        )
        return merged.unionByName(base.join(delta_keys, join_keys, "left_anti"))

    def rejected(self) -> DataFrame:
        """Read notices rejected for a missing parcel or invalid date, with their ``load_id``."""
        return self._spark.read.parquet(self._rejects)

    def apply(self, notices: DataFrame, load_id: int) -> set[date]:
        """Idempotently upsert a batch of notices and return the affected months."""
        self._set_rejects_aside(notices, load_id)
        apartment = coalesce(strip(col("apartment_number")), lit(""))
        versions = parse_sales(notices, _NOTICE_COLUMNS).withColumn(
            "apartment_number", apartment
        )
        valid_versions = versions.selectExpr(*self._columns).dropna(subset=SALE_KEY)
        return self.table.append(
            cluster_by_month(get_latest_versions(valid_versions), "sale_date")
        )

    def compact(self, max_folders: int = 1) -> set[date]:
        """Compact partitions with more than ``max_folders`` folders and return their months."""
        months = {
            month
            for month, folders in self.table.folders().items()
            if len(folders) > max_folders
        }
        if months:
            self.table.replace(months, cluster_by_month(self.read(months), "sale_date"))
        return months

    def _set_rejects_aside(self, notices: DataFrame, load_id: int) -> None:
        is_missing_parcel = (
            col("borough").isNull() | col("block").isNull() | col("lot").isNull()
        )
        rejects = notices.filter(
            is_missing_parcel | parse_day(col("sale_date")).isNull()
        )
        replace_table(rejects, f"{self._rejects}/load_id={load_id:d}")
