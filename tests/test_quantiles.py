"""Tests for exact quantiles, computed by direct aggregation and by bracket search."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from deedbook.limits import MAX_TASK_ROWS
from deedbook.operators import distributions, quantiles
from deedbook.operators.brackets import find_brackets
from deedbook.operators.quantiles import Quantile, aggregate, median, collect_quantiles
from deedbook.operators.reshape import create_literal_df

FRACTIONS = (0, 0.01, 0.25, 0.5, 0.99, 1)

random = np.random.default_rng(3)
GROUPS = {
    "heavy tail": random.lognormal(13, 2, 700),
    "both signs": np.r_[random.normal(0, 50, 300), np.zeros(40)],
    "hot value": np.r_[np.full(400, 650_000.0), random.normal(650_000, 900, 800)],
    "narrow range": 1e9 + random.random(500) / 1000,
    "adjacent doubles": np.repeat([1.0, np.nextafter(1.0, 2), 1.0000000000000004], 100),
    "two far values": np.repeat([1.0, 1e12], 50),
    "constant": np.full(90, 7.0),
    "thin": np.array([5.0, 1.0]),
    "single": np.array([3.0]),
}


def test_grouped_quantiles_match_numpy_on_edge_cases(spark, any_size):
    records = [
        (name, value) for name, group in GROUPS.items() for value in group.tolist()
    ]
    records += [("heavy tail", None), (None, 1.0)] + [("no values", None)] * 40
    df = create_literal_df(spark, records, "name string, x double").repartition(5)
    metrics = {
        f"q{index}": Quantile("x", fraction) for index, fraction in enumerate(FRACTIONS)
    }

    result = aggregate(df, ["name"], **metrics, n=count("x")).collect()

    actual = {name: stats for name, *stats in result}
    assert actual.pop("no values") == [None] * len(FRACTIONS) + [0]
    assert set(actual) == set(GROUPS)
    for name, group in GROUPS.items():
        assert actual[name] == pytest.approx(
            [*np.quantile(group, FRACTIONS), len(group)], rel=1e-14
        )


def test_collects_global_quantiles_for_multiple_columns(spark, any_size):
    df = spark.range(1, 102).withColumn("square", when(col("id") > 1, F.pow("id", 2)))
    actual = collect_quantiles(
        df, Quantile("id", 0.01), Quantile("id", 0.99), median("square")
    )
    assert actual == (2, 100, (51**2 + 52**2) / 2)


def test_empty_input_returns_null_quantiles(spark):
    assert collect_quantiles(spark.range(0), median("id")) == (None,)


def test_infinity_does_not_affect_finite_quantiles(spark, any_size):
    df = create_literal_df(
        spark, [(x,) for x in [*map(float, range(99)), math.inf]], "x double"
    )
    assert collect_quantiles(df, median("x"), Quantile("x", 1)) == (49.5, math.inf)


def test_bracket_size_does_not_exceed_task_row_limit(spark, configure):
    configure(MAX_TASK_ROWS, 50)
    value = when(col("id") % 3 == 0, 1e6 + 0.5).otherwise(1e6 + col("id") / 60_000)
    df = spark.range(60_000).select(value.alias("x"))
    brackets = find_brackets(df, [], [median("x"), Quantile("x", 0.9)])
    hot_value_bracket, p90_bracket = brackets.table.first()[1:]
    assert (hot_value_bracket["low"], hot_value_bracket["n_held"]) == (1e6 + 0.5, 0)
    assert p90_bracket["n_held"] <= 50


def test_bracket_search_runs_only_for_groups_above_task_limit(
    spark, tight_limits, monkeypatch
):
    row_counts = []

    def find_brackets_spy(input_df, *args):
        row_counts.append(input_df.count())
        return find_brackets(input_df, *args)

    monkeypatch.setattr(quantiles, "find_brackets", find_brackets_spy)
    df = spark.range(160).selectExpr(
        "if(id < 100, 0, id div 20) AS key", "greatest(id, 99) AS x"
    )
    result_df = aggregate(df, ["key"], n=count("*"), middle=median("x"), top=F.max("x"))
    assert sorted(result_df.collect()) == [
        (0, 100, 99, 99),
        (5, 20, 109.5, 119),
        (6, 20, 129.5, 139),
        (7, 20, 149.5, 159),
    ]
    assert row_counts == [100]


def test_profile_aggregate_count_is_independent_of_column_count(spark, capsys):
    df = spark.range(10).selectExpr("id AS a", "id * id AS b", "double(NULL) AS c")

    def count_aggregates(columns):
        distributions.profile(df, columns, ["std_value"]).explain()
        return capsys.readouterr().out.count("stddev_samp(")

    assert count_aggregates(["a", "b", "c"]) == count_aggregates(["a"]) > 0


def test_profile_includes_all_null_and_empty_columns(spark, any_size):
    df = spark.range(101).selectExpr("id AS a", "double(NULL) AS b")
    metrics = ["mean_value", "p25", "max_value"]
    null_stats = (None, None, None)
    for input_df, expected_a in ((df, (50, 25, 100)), (df.filter("a < 0"), null_stats)):
        actual = distributions.profile(input_df, ["a", "b"], metrics).collect()
        assert sorted(actual) == [("a", *expected_a), ("b", *null_stats)]


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.floats(-1e15, 1e15), min_size=5, max_size=40), st.floats(0, 1))
def test_quantile_matches_numpy_for_arbitrary_inputs(
    spark, configure, numbers, fraction
):
    configure(MAX_TASK_ROWS, 2)
    df = create_literal_df(spark, [(number,) for number in numbers], "x double")
    (actual,) = collect_quantiles(df, Quantile("x", fraction))
    tolerance = 1e-14 * max(map(abs, numbers))
    assert actual == pytest.approx(np.quantile(numbers, fraction), abs=tolerance)


def test_rejects_fraction_outside_unit_interval():
    with pytest.raises(ValueError, match="from 0 to 1"):
        Quantile("x", 99)
