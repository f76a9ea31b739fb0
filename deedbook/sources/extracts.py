"""Read CSV extracts into the fixed raw schema, mapping columns by each file's header.

Spark's CSV source applies one header to all files and cannot distinguish a truncated line from
one with too few fields. Files are therefore read as text, which still splits large files across
tasks, and each line is joined to its own file's header. Multiline records are not supported.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rtrim,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from deedbook.errors import MissingInputError
from deedbook.functions.numeric import first_match, sum_or_zero
from deedbook.functions.parsing import parse_integer
from deedbook.functions.text import snake_case
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup
from deedbook.operators.reshape import evaluate_once, create_literal_df
from deedbook.schemas import RETAINED_COLUMNS, RAW_SALES
from deedbook.storage.location import Location
from deedbook.storage.scratch import stage_to_parquet

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Normalised header names of the row index column left by earlier exports.
INDEX_HEADERS = ("", "unnamed:_0")

# Sort keys that restore the original delivery order of records.
DELIVERY_ORDER = ("file_id", "file_path", "line_no")

TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

_TEXT_COLUMNS = [name for name, dtype in RAW_SALES.items() if dtype == "string"]
_INTEGER_COLUMNS = [name for name, dtype in RAW_SALES.items() if dtype != "string"]

_ACCEPTED_STATUSES = ("complete", "short")
_REJECTED_STATUSES = ("surplus", "unclosed")

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_FILE_ID_PATTERN = (
    r"(?<=/file_id=)-?[0-9]+(?=/)|(?<=/|/extract[-_])[0-9]+(?=\.[^/0-9]+$)"
)

# A large file may be split into parts under e.g. ``file_id=7/``, each with its own line offset.
_PART_PATH_PATTERN = r"(/file_id=-?[0-9]+)/.*"
_SKIPPED_COUNT_PATTERN = r"/file_id=.*/skipped=([0-9]+)/"


@dataclass(frozen=True)
class Extracts:
    """Parsed CSV extracts: each file's ``headings``, and each line's fields and status.

    ``text`` is the original batch source, whose input file list also includes empty files.
    """

    files: DataFrame
    lines: DataFrame
    text: DataFrame | None = None

    def records(self) -> DataFrame:
        """Return accepted records with delivery order keys and raw columns (null if missing)."""
        accepted = self.lines.filter(col("status").isin(*_ACCEPTED_STATUSES))
        # One transform per type keeps the generated code small enough for the JVM to compile.
        typed = accepted.select(
            *DELIVERY_ORDER,
            transform(
                "text_places", lambda pos: _nullify_tokens(get("fields", pos))
            ).alias("texts"),
            transform(
                "integer_places",
                lambda pos: parse_integer(get("fields", pos), "bigint"),
            ).alias("integers"),
        )
        column_exprs = {name: f"texts[{i}]" for i, name in enumerate(_TEXT_COLUMNS)} | {
            name: f"try_cast(integers[{i}] AS {RAW_SALES[name]})"
            for i, name in enumerate(_INTEGER_COLUMNS)
        }
        columns = (f"{column_exprs[name]} AS {name}" for name in RAW_SALES)
        return typed.selectExpr(*DELIVERY_ORDER, *columns)

    def rejects(self) -> DataFrame:
        """Return lines with an unclosed quote or more fields than their header."""
        # Apply a cheap prefilter to avoid splitting most lines a second time.
        may_be_malformed = (_count_char('"') % 2 == 1) | (
            _count_char(",") >= col("n_columns")
        )
        rejected = self.lines.filter(
            may_be_malformed & col("status").isin(*_REJECTED_STATUSES)
        )
        return rejected.select(
            *DELIVERY_ORDER, col("status").alias("reason"), "line_text"
        )

    def validation(self) -> DataFrame:
        """Report each file's line counts by status and its missing or unknown columns.

        Paths count as one file only if they share a folder such as ``file_id=7/``. An empty file
        is reported as missing all columns.
        """
        count_columns = {
            f"n_{status}": status
            for status in (*_ACCEPTED_STATUSES, *_REJECTED_STATUSES, "empty")
        }
        counts_by_path = self.lines.groupBy("file_path").agg(
            *(
                count_if(col("status") == status).alias(name)
                for name, status in count_columns.items()
            )
        )
        paths = [(path,) for path in self.text.inputFiles()] if self.text else []
        input_files = create_literal_df(
            self.files.sparkSession, paths, "file_path string"
        )
        path = regexp_replace("file_path", "^file:/+", "file:/")
        file_stats = (
            counts_by_path.join(self.files.select("file_path", "headings"), "file_path")
            .unionByName(input_files, allowMissingColumns=True)
            .groupBy(regexp_replace(path, _PART_PATH_PATTERN, "$1"))
            .agg(
                F.min(path).alias("file_path"),
                coalesce(F.min("headings"), array()).alias("headings"),
                *(sum_or_zero(name).alias(name) for name in count_columns),
            )
        )
        missing_columns = array_except(lit(list(RETAINED_COLUMNS)), "headings")
        unknown_columns = array_except("headings", lit(list(RAW_SALES)))
        n_malformed = col("n_short") + col("n_surplus") + col("n_unclosed")
        return file_stats.select(
            _parse_file_id(col("file_path")).alias("file_id"),
            "file_path",
            size("headings").alias("n_columns"),
            *count_columns,
            sort_array(missing_columns).alias("missing_columns"),
            sort_array(unknown_columns).alias("unknown_columns"),
            ((size(missing_columns) == 0) & (n_malformed == 0)).alias("is_valid"),
        )


def require_extracts(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is a file or a folder with visible entries or a ``_SUCCESS`` marker."""
    location = Location(spark, path)
    if not (location.has_entries() or (location / "_SUCCESS").exists()):
        raise MissingInputError(f"no CSV extracts at {path}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Compute a digest of the files' paths, sizes, modification times and lines.

    A changed file can keep its size and modification time when copied, so the content is also
    hashed, in a single parallel scan.
    """
    require_extracts(spark, path)
    metadata_hashes = (
        Location(spark, path)
        .listing()
        .select(xxhash64("path", "length", "modificationTime"))
    )
    text_df = spark.read.options(**TEXT_OPTIONS).text(str(path))
    hashes = metadata_hashes.union(
        text_df.select(xxhash64("_metadata.file_path", "value"))
    ).toDF("hash")
    return hashes.selectExpr(
        "concat_ws(':', count(*), sum(hash::decimal(20)))"
    ).first()[0]


def open_extracts(spark: SparkSession, path: str) -> Extracts:
    """Read a CSV file, or all files under a folder, in one scan without modifying them."""
    require_extracts(spark, path)
    text_df = spark.read.options(**TEXT_OPTIONS).text(str(path))
    return replace(parse_lines(with_source_metadata(text_df)), text=text_df)


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path and split offset."""
    return text_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        rtrim("value", lit("\r")).alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> Extracts:
    """Parse and classify lines from :func:`with_source_metadata`. Input must not be shuffled."""
    numbered = _with_line_numbers(lines)
    headers = numbered.filter("split_start = 0 AND line_no = 1").select(
        "file_path",
        _parse_file_id(col("file_path")).alias("file_id"),
        transform(_split_csv_line(col("line_text")), _normalise_header).alias(
            "headings"
        ),
        col("n_lines").alias(KEY_COUNT_COLUMN),
    )
    layouts = headers.withColumns(
        {
            "n_columns": size("headings"),
            "text_places": _find_column_positions(_TEXT_COLUMNS),
            "integer_places": _find_column_positions(_INTEGER_COLUMNS),
        }
    )
    file_lookup = Lookup.of(layouts, ["file_path"])
    joined = file_lookup.attach(numbered.select("file_path", "line_no", "line_text"))
    parsed = evaluate_once(
        joined.withColumn("fields", _split_csv_line(col("line_text"))), ["fields"]
    )
    return Extracts(file_lookup.table, parsed.withColumn("status", _classify_line()))


def _count_char(character: str) -> Column:
    return octet_length("line_text") - octet_length(
        F.replace("line_text", lit(character))
    )


def _classify_line() -> Column:
    n_fields = size("fields")
    n_columns = col("n_columns")
    return first_match(
        [
            (col("line_no") == 1, "header"),
            (col("line_text") == "", "empty"),
            (_count_char('"') % 2 == 1, "unclosed"),
            (n_fields > n_columns, "surplus"),
            (n_fields < n_columns, "short"),
        ],
        default="complete",
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file ``line_no``, derived from the cumulative line counts of the file's splits."""
    # Row IDs are consecutive within a split but can differ between scans, so materialise them.
    staged = stage_to_parquet(lines.withColumn("row_id", monotonically_increasing_id()))
    split_stats = staged.groupBy("file_path", "split_start").agg(
        count("*").alias(KEY_COUNT_COLUMN), F.max("row_id").alias("last_id")
    )
    file_window = Window.partitionBy("file_path")
    last_line_no = F.sum(KEY_COUNT_COLUMN).over(file_window.orderBy("split_start"))
    n_skipped = regexp_extract("file_path", _SKIPPED_COUNT_PATTERN, 1).try_cast(
        "bigint"
    )
    offsets = split_stats.withColumns(
        {
            "shift": last_line_no - col("last_id"),
            "skipped": coalesce(n_skipped, lit(0)),
            "n_lines": F.sum(KEY_COUNT_COLUMN).over(file_window),
        }
    )
    joined = Lookup.of(offsets, ["file_path", "split_start"]).attach(staged)
    position = col("row_id") + col("shift")
    return joined.withColumn(
        "line_no", when(position > 1, position + col("skipped")).otherwise(1)
    )


def _parse_file_id(path: Column) -> Column:
    """Extract the ID from ``file_id=7/``, ``7.csv`` or ``extract_7.csv``, else hash the path."""
    file_id = regexp_substr(path, lit(_FILE_ID_PATTERN)).try_cast("bigint")
    return coalesce(file_id, xxhash64(path))


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, using a plain comma split for the common unquoted case."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def _normalise_header(heading: Column) -> Column:
    name = snake_case(heading)
    return when(name.isin(*INDEX_HEADERS), "export_index").otherwise(name)


def _find_column_positions(columns: list[str]) -> Column:
    """Return each column's zero-based index in the header, or -1 if it is missing."""
    return transform(
        lit(columns), lambda name: (array_position("headings", name) - 1).cast("int")
    )


def _nullify_tokens(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)
