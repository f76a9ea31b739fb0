"""Tests for concurrent aggregations against hand-computed values and standalone runs."""

from pyspark.sql.functions import col, count, lit, when

from deedbook.operators.groupings import AggregationSpec, aggregate_concurrently
from deedbook.operators.quantiles import Quantile, aggregate, median


def groupings() -> dict[str, AggregationSpec]:
    return {
        "sides": AggregationSpec(
            {"key": col("side")},
            {"n": count("*"), "middle": median("id")},
            pooled="key",
        ),
        "parity": AggregationSpec(
            {"key": col("id") % 2},
            {
                "n": count("small"),
                "middle": median("small"),
                "top": Quantile("id", 1.0),
            },
            derived={"small": when(col("id") < 10, col("id"))},
        ),
    }


def test_concurrent_aggregations_match_standalone_results(spark, any_size):
    side_expr = "CASE WHEN id < 40 THEN 'low' WHEN id >= 50 THEN 'high' END AS side"
    df = spark.range(100).selectExpr("id", side_expr)
    expected = {
        "sides": [("ALL", 100, 49.5), ("high", 50, 74.5), ("low", 40, 19.5)],
        "parity": [(0, 5, 4.0, 98.0), (1, 5, 5.0, 99.0)],
    }
    for name, concurrent_df in aggregate_concurrently(df, groupings()).items():
        standalone_df = groupings()[name].of(df)
        assert concurrent_df.dtypes == standalone_df.dtypes
        assert (
            sorted(concurrent_df.collect())
            == sorted(standalone_df.collect())
            == expected[name]
        )


def test_each_aggregation_receives_only_its_own_rows(spark, monkeypatch):
    row_counts = []

    def aggregate_spy(df, keys, **metrics):
        row_counts.append(df.count())
        return aggregate(df, keys, **metrics)

    monkeypatch.setattr("deedbook.operators.groupings.aggregate", aggregate_spy)
    aggregate_concurrently(spark.range(100).withColumn("side", lit("low")), groupings())
    assert sorted(row_counts) == [100, 200]


def test_empty_input_produces_no_groups(spark):
    empty_df = spark.range(0).withColumn("side", lit("low"))
    assert [
        df.count() for df in aggregate_concurrently(empty_df, groupings()).values()
    ] == [0, 0]
