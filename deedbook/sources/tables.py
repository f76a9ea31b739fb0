"""Read and write Parquet and CSV tables, and manage job output folders."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, to_json, when
from pyspark.sql.types import StructType

from deedbook import schemas
from deedbook.errors import ConfigurationError, MissingColumnsError, MissingInputError
from deedbook.operators.cleaning import normalise_names
from deedbook.storage.location import Location

_NO_DATA_CONDITIONS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# RFC 4180, preserving whitespace. By default Spark escapes with backslashes and trims on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_parquet(
    spark: SparkSession, path: str, required_columns: Iterable[str]
) -> DataFrame:
    """Read a Parquet table, failing fast if it or any of ``required_columns`` is missing.

    Column names are normalised, so original source headers such as ``SALE PRICE`` also work.
    """
    try:
        df = normalise_names(spark.read.parquet(str(path)))
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_CONDITIONS:
            raise MissingInputError(f"no Parquet table at {path}") from error
        raise
    missing = [name for name in required_columns if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"{path} lacks the columns {', '.join(missing)}")
    return df


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`deedbook.schemas.TABLES` from ``data_dir``."""
    columns = list(schemas.TABLES[name])
    return read_parquet(spark, table_path(data_dir, name), columns).selectExpr(*columns)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read :meth:`OutputFolder.write_csv` output. Without a schema, all columns are strings."""
    # Use a null sentinel that never occurs in the data, so quoted empty fields stay empty strings.
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\uffff",
    }
    return spark.read.options(**options).csv(str(path), schema)


def replace_table(
    rows: DataFrame, path: str, file_format: str = "parquet", **options
) -> None:
    """Overwrite the table at ``path``. Raise if it has visible entries other than part files."""
    if not all(
        name.startswith("part-") for name in Location(rows.sparkSession, path).names()
    ):
        raise ConfigurationError(f"{path} holds files that no earlier run has written")
    rows.write.save(path, file_format, mode="overwrite", **options)


def _format_csv_field(name: str, dtype: str) -> Column:
    """Format arrays as JSON and large doubles without scientific notation such as ``2.5E7``."""
    value = col(name)
    if dtype.startswith("array"):
        return to_json(value).alias(name)
    if dtype != "double":
        return value
    fixed_point = regexp_replace(
        value.try_cast("decimal(38, 12)").cast("string"), r"(?<!\.)0+$", ""
    )
    return coalesce(when(F.abs(value) >= 1e7, fixed_point), value.cast("string")).alias(
        name
    )


class OutputFolder:
    """A job's output folder, with one named subfolder per table.

    Writing a table overwrites any complete or partial output under that name and leaves the rest
    of the folder untouched. The write fails if the table's path overlaps the job's ``source`` or
    contains files that Spark did not write.
    """

    def __init__(self, spark: SparkSession, path: str, source: str):
        self._spark = spark
        self._folder = Location(spark, path)
        self._source = Location(spark, source)
        if self._source.contains(self._folder):
            raise ConfigurationError(
                f"the output {path} lies inside the input {source}"
            )

    def path(self, name: str) -> str:
        """Return the output path of the table ``name``."""
        location = self._folder / name
        if location.contains(self._source):
            raise ConfigurationError(
                f"writing {location} would replace the input {self._source}"
            )
        return str(location)

    def is_complete(self, name: str) -> bool:
        """Return whether the table's last write completed, based on its ``_SUCCESS`` marker."""
        return (self._folder / name / "_SUCCESS").exists()

    def write_parquet(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table as Parquet and return a DataFrame backed by the written files."""
        path = self.path(name)
        replace_table(rows, path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def write_csv(self, name: str, rows: DataFrame) -> None:
        """Write a table as CSV with headers. Reading files in name order preserves row order."""
        formatted = rows.select(
            *(_format_csv_field(column, dtype) for column, dtype in rows.dtypes)
        )
        replace_table(formatted, self.path(name), "csv", **_CSV_OPTIONS)
