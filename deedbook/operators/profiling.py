"""Column profiles and duplicate counts for any table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sort_array,
    spark_partition_id,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from deedbook.functions.numeric import sum_or_zero
from deedbook.functions.text import strip
from deedbook.operators.quantiles import Metric, Quantile, summarise_items
from deedbook.operators.ranking import get_top_k_per_group
from deedbook.operators.reshape import (
    align_to_domain,
    explode_records,
    create_literal_df,
    union_all,
)
from deedbook.storage.scratch import checkpoint

# A sketch of 2^14 registers has a relative standard error of 0.8%.
_SKETCH_LOG2_SIZE = 14

# Sketches are merged in two stages, first into this many groups, so no task receives them all.
_SKETCH_GROUPS = 1024

_HEAD_ROWS = 16


def _get_columns_by_type(df: DataFrame, data_type: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per numeric column."""

    def build_metrics(name: str) -> dict[str, Metric]:
        value = col(name).cast("double")
        return {
            "n_values": count(value),
            "mean_value": avg(value),
            "std_value": stddev_samp(value),
            "min_value": F.min(value),
            "p25": Quantile(name, 0.25),
            "p50": Quantile(name, 0.5),
            "p75": Quantile(name, 0.75),
            "max_value": F.max(value),
        }

    return summarise_items(
        df, "column_name", _get_columns_by_type(df, NumericType), build_metrics
    )


def value_counts(df: DataFrame, columns: Sequence[str], label_column: str) -> DataFrame:
    """Return the ``count`` of each non-null ``value`` per column.

    The columns must share a type. ``label_column`` holds the source column name in the output.
    """
    unpivoted_df = df.unpivot([], list(columns), label_column, "value")
    return (
        unpivoted_df.filter(col("value").isNotNull())
        .groupBy(label_column, "value")
        .count()
    )


def compute_column_modes(
    df: DataFrame, columns: Sequence[str], label_column: str
) -> DataFrame:
    """Compute the non-null count, cardinality and mode of each column that has values.

    Ties resolve to the smallest value. Spark's ``mode`` is avoided because it would hold all
    distinct values of a column in one task.
    """
    mode = F.min(struct((-col("count")).alias("rarity"), "value"))
    return (
        value_counts(df, columns, label_column)
        .groupBy(label_column)
        .agg(
            F.sum("count").alias("n_values"),
            count("*").alias("n_unique"),
            mode["value"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def describe_text(df: DataFrame) -> DataFrame:
    """Compute the count, exact cardinality and mode of each string column."""
    columns = _get_columns_by_type(df, StringType)
    names_df = create_literal_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    modes_df = compute_column_modes(df, columns, "column_name")
    return align_to_domain(modes_df, names_df, ["column_name"]).fillna(0)


def count_missing_values(df: DataFrame, placeholder: str = "-") -> DataFrame:
    """Count missing values per column: nulls, blank strings and placeholders."""
    string_columns = _get_columns_by_type(df, StringType)

    def build_metrics(name: str) -> dict[str, Column]:
        stripped = (
            strip(col(name)) if name in string_columns else lit(None).cast("string")
        )
        counts = {
            "n_null": count_if(col(name).isNull()),
            "n_blank": count_if(stripped == ""),
            "n_dash": count_if(stripped == placeholder),
        }
        missing_share = try_divide(sum(counts.values()), count("*"))
        return {"n_rows": count("*"), **counts, "missing_share": missing_share}

    return summarise_items(df, "column_name", df.columns, build_metrics)


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Compute exact row and null counts and a HyperLogLog cardinality estimate per column."""

    def build_partial_metrics(name: str) -> Column:
        # Hash each value first because the sketch ignores empty strings.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        sketch = hll_sketch_agg(hashed, _SKETCH_LOG2_SIZE).alias("sketch")
        return struct(count("*").alias("n_rows"), count(name).alias("n_values"), sketch)

    def build_metrics(name: str) -> dict[str, Column]:
        n_rows = sum_or_zero(col(name)["n_rows"])
        n_values = sum_or_zero(col(name)["n_values"])
        estimate = hll_sketch_estimate(hll_union_agg(col(name)["sketch"]))
        return {
            "n_rows": n_rows,
            "n_null": n_rows - n_values,
            "approx_unique": least(estimate, n_values),
        }

    groups = df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS).groupBy(
        "_group"
    )
    partial_df = groups.agg(
        *(build_partial_metrics(name).alias(name) for name in df.columns)
    )
    return summarise_items(partial_df, "column_name", df.columns, build_metrics)


def audit_schema(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], n_samples: int = 2
) -> DataFrame:
    """Report each column's data type, null count, exact cardinality and sample values.

    The samples are the first non-null values when sorted by ``order_by``.
    """
    dtypes = dict(df.dtypes)
    schema_df = create_literal_df(
        df.sparkSession,
        [
            (name, position, dtypes[name])
            for position, name in enumerate(columns, start=1)
        ],
        "column_name string, column_position int, data_type string",
    )
    counts_df = (
        _unpivot_as_strings(df, columns, [])
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("n_null"),
            count("value").alias("n_unique"),
        )
    )
    samples_df = _get_first_non_null_values(df, columns, order_by, n_samples)
    audit_df = align_to_domain(
        counts_df.join(samples_df, "column_name", "left"), schema_df, ["column_name"]
    )
    empty_array = array().cast("array<string>")
    return audit_df.fillna(0).withColumn("samples", coalesce("samples", empty_array))


def _unpivot_as_strings(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    string_columns = [col(name).cast("string").alias(name) for name in columns]
    return df.unpivot(list(id_columns), string_columns, "column_name", "value")


def _get_first_non_null_values(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], n_values: int
) -> DataFrame:
    """Return the first ``n_values`` non-null values of each column, sorted by ``order_by``.

    The first few rows are enough for most columns; only the remaining columns need a sort.
    """
    head_df = checkpoint(df.orderBy(*order_by).limit(n_values + _HEAD_ROWS))
    non_null_counts = head_df.agg(
        *(count(name).alias(name) for name in columns)
    ).first()
    sources = [
        (head_df, [name for name in columns if non_null_counts[name] >= n_values]),
        (df, [name for name in columns if non_null_counts[name] < n_values]),
    ]
    unpivoted_df = union_all(
        _unpivot_as_strings(source_df, names, order_by)
        for source_df, names in sources
        if names
    )
    return (
        get_top_k_per_group(
            unpivoted_df.dropna(subset=["value"]),
            ["column_name"],
            order_by,
            n_values,
            "place",
        )
        .groupBy("column_name")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias("samples")
        )
    )


def count_duplicates(
    df: DataFrame, transforms: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Count duplicate rows under successively looser match criteria, one row per ``basis``.

    Each transform is applied to the deduplicated output of the previous one and must pass through
    unknown columns. The table is therefore scanned once, and a heavily duplicated row is shuffled
    as a single count.
    """
    deduped_df = df.withColumn("_copies", lit(1))
    count_columns = ["_copies"]
    records = []
    for basis, transform in transforms.items():
        transformed_df = transform(deduped_df)
        dedup_keys = [
            name for name in transformed_df.columns if name not in count_columns
        ]
        n_distinct_column = f"_sets_{basis}"
        n_repeated_column = f"_repeated_{basis}"
        deduped_df = (
            transformed_df.groupBy(*dedup_keys)
            .agg(*(F.sum(name).alias(name) for name in count_columns))
            .withColumns(
                {
                    n_distinct_column: lit(1),
                    n_repeated_column: (col("_copies") > 1).cast("int"),
                }
            )
        )
        count_columns += [n_distinct_column, n_repeated_column]
        records.append(
            {
                "basis": basis,
                "n_columns": len(dedup_keys),
                "n_rows": col("_copies"),
                "n_duplicates": col("_copies") - col(n_distinct_column),
                "n_repeated_sets": col(n_repeated_column),
            }
        )
    return deduped_df.agg(
        *(sum_or_zero(name).alias(name) for name in count_columns)
    ).select(explode_records(records))
