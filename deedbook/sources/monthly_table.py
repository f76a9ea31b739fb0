"""A Parquet table partitioned by month, with atomic appends and partition overwrites.

Spark's partition overwrite deletes the old partition before moving the new one into place, so a
failure in between loses data. Here each change is written to a new folder and then committed by
publishing a small manifest that lists each month's current folders. Assumes a single writer.
"""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.features import month_start
from deedbook.operators.reshape import create_literal_df
from deedbook.schemas import Schema, to_ddl
from deedbook.storage.journal import Journal
from deedbook.storage.location import Location, NewFolder


def cluster_by_month(rows: DataFrame, date_column: str) -> DataFrame:
    """Rebalance rows by month to avoid small files. Spark splits oversized partitions."""
    with_month = rows.withColumn("month", month_start(date_column))
    return with_month.hint("rebalance", "month").drop("month")


class MonthlyTable:
    """A table stored at ``path`` and partitioned by the month of ``date_column``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, date_column: str
    ):
        self._spark = spark
        self._changes = Location(spark, path) / "changes"
        self._manifests = Journal(Location(spark, path) / "manifests")
        self._schema = schema
        self._date_column = date_column
        self._own_changes: list[NewFolder] = []

    def folders(self, months: Collection[date] | None = None) -> dict[date, list[str]]:
        """Return the current data folders for each month, oldest first."""
        _, manifest = self._manifests.latest()
        partitions = {
            date.fromisoformat(month): folders for month, folders in manifest.items()
        }
        return {
            month: partitions[month]
            for month in partitions
            if months is None or month in months
        }

    def read(self, months: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to ``months``. Empty if never written."""
        return self.read_folders(list(chain(*self.folders(months).values())))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read a subset of the data folders returned by :meth:`folders`."""
        if not folders:
            return create_literal_df(self._spark, [], to_ddl(self._schema))
        changes_path = str(self._changes)
        paths = (f"{changes_path}/{folder}" for folder in folders)
        return self._spark.read.schema(to_ddl(self._schema)).parquet(*paths)

    def append(self, rows: DataFrame) -> set[date]:
        """Append ``rows`` without rewriting existing data and return the months written."""
        return self.replace((), rows)

    def replace(self, months: Collection[date], rows: DataFrame) -> set[date]:
        """Atomically clear ``months`` and append ``rows``. Return the months written.

        Change folders written by this instance are deleted once neither of the last two manifests
        references them, which gives in-flight readers a grace period of one commit.
        """
        version, old_manifest = self._manifests.latest()
        change_folder = NewFolder(self._spark, str(self._changes), f"{version + 1:08d}")
        with_month = rows.selectExpr(*self._schema).withColumn(
            "month", month_start(self._date_column)
        )
        with_month.write.partitionBy("month").parquet(str(change_folder), mode="append")

        new_manifest = {
            m: folders
            for m, folders in old_manifest.items()
            if date.fromisoformat(m) not in months
        }
        written_months = [name.removeprefix("month=") for name in change_folder.names()]
        new_manifest |= {
            m: [*new_manifest.get(m, []), f"{change_folder.name}/month={m}"]
            for m in written_months
        }
        self._manifests.append(version, new_manifest)

        referenced = {
            folder.partition("/")[0]
            for folder in chain(*old_manifest.values(), *new_manifest.values())
        }
        owned_folders, self._own_changes = [*self._own_changes, change_folder], []
        for owned_folder in owned_folders:
            if owned_folder.name in referenced:
                self._own_changes.append(owned_folder)
            else:
                owned_folder.remove()
        return set(map(date.fromisoformat, written_months))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by overwrites or failed writes. Delete only while no job runs."""
        all_folders = (
            f"{change}/{month}"
            for change in self._changes.names()
            for month in (self._changes / change).names()
        )
        orphaned = set(all_folders) - set(chain(*self.folders().values()))
        return sorted(f"{self._changes}/{name}" for name in orphaned)
