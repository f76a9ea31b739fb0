"""Tests for running totals, ranks, top-k selection and lookup joins."""

from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    spark_partition_id,
    when,
)

from deedbook.operators import ranking
from deedbook.operators.lookup import KEY_COUNT_COLUMN, Lookup
from deedbook.operators.reshape import create_literal_df
from tests.builders import values


def test_running_totals_reset_per_group(spark, any_size):
    df = (
        spark.range(300)
        .withColumn("group", (col("id") % 10 > 0).cast("int"))
        .repartition(4)
    )
    totals_df = ranking.with_running_totals(
        df, ["id"], {"reached": col("id")}, by=["group"]
    )
    for group in (0, 1):
        ids = [i for i in range(300) if (i % 10 > 0) == group]
        actual = values(totals_df.filter(col("group") == group), "reached", by="id")
        assert actual == list(accumulate(ids))


def test_row_numbers_are_consecutive_across_range_partitions(spark, any_size):
    df = spark.range(200).withColumn("score", when(col("id") > 4, col("id") % 7))
    numbered_df = ranking.with_row_number(df, [desc_nulls_last("score"), "id"])
    expected_ids = sorted(
        range(200), key=lambda i: (i <= 4, -(i % 7) if i > 4 else 0, i)
    )
    assert values(numbered_df, "sort_rank", "id") == list(
        enumerate(expected_ids, start=1)
    )


def test_row_number_distributes_large_input_across_partitions(
    spark, tight_limits, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_df = ranking.with_row_number(spark.range(4000), [desc("id")])
    assert (
        max(values(numbered_df.groupBy(spark_partition_id()).count(), "count")) < 1000
    )


def test_ties_get_average_rank_within_each_cohort(spark):
    df = create_literal_df(
        spark, [(10, 1), (20, 1), (20, 0), (30, 1), (None, 1)], "x int, flag int"
    )
    ranks_df = ranking.compute_average_ranks(df, "x", [lit(True), col("flag") == 1])
    assert values(ranks_df, "x", "ties", "ranks") == [
        (10, [1, 1], [1, 1]),
        (20, [2, 1], [2.5, 2]),
        (30, [1, 1], [4, 3]),
    ]


def test_top_categories_break_ties_by_code_point(spark):
    names = ["b", "b", "a", "Z", "é", None, None, None]
    df = create_literal_df(spark, [(name,) for name in names], "name string")
    assert ranking.collect_top_categories(df, "name", 3) == ["b", "Z", "a"]
    assert values(ranking.filter_top_categories(df, "name", 2), "name") == [
        "Z",
        "b",
        "b",
    ]


def _build_skewed_rows(spark):
    """Build a skewed DataFrame where a third of the keys are 0 and another third are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(0, 6000, numPartitions=40).select(key.alias("key"))


def _build_doubled_key_lookup(df) -> Lookup:
    counts_df = (
        df.filter("key < 3000").groupBy("key").agg(count("*").alias(KEY_COUNT_COLUMN))
    )
    return Lookup.of(counts_df.withColumn("double", 2 * col("key")), ["key"])


def test_lookup_has_left_join_semantics(spark, any_size):
    df = _build_skewed_rows(spark)
    expected = [
        (k, 2 * k if k is not None and k < 3000 else None) for k in values(df, "key")
    ]
    assert values(_build_doubled_key_lookup(df).attach(df), "key", "double") == expected


def test_large_lookup_avoids_skew_from_hot_and_null_keys(
    spark, tight_limits, configure
):
    configure("spark.sql.adaptive.enabled", False)
    df = _build_skewed_rows(spark)
    joined_df = _build_doubled_key_lookup(df).attach(df)
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n"), F.max("double")
    )
    assert max(row["n"] for row in partition_sizes_df.collect()) < 1500
