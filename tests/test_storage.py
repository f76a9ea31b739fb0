"""Tests for output tables, scratch storage and the month-partitioned table."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from deedbook.errors import ConfigurationError, MissingColumnsError, MissingInputError
from deedbook.operators.reshape import create_literal_df
from deedbook.sources.monthly_table import MonthlyTable
from deedbook.sources.tables import OutputFolder, read_csv, read_parquet
from deedbook.storage import scratch
from deedbook.storage.journal import Journal
from deedbook.storage.location import Location
from tests.builders import read_csv_folder, values

JANUARY = date(2022, 1, 1)
FEBRUARY = date(2022, 2, 1)


def test_csv_round_trip_preserves_whitespace_quotes_and_empty_strings(spark, tmp_path):
    texts = [
        "  padded \t",
        'say "hi", twice',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "#1",
        "",
        None,
    ]
    records = [(text, index, 2.711e9 / 7, JANUARY) for index, text in enumerate(texts)]
    df = create_literal_df(
        spark, records, "text string, place int, amount double, day date"
    )
    output = OutputFolder(spark, tmp_path / "out", tmp_path / "in")

    output.write_csv("table", df.orderBy("place"))

    reloaded_df = read_csv(spark, output.path("table"), df.schema)
    assert values(reloaded_df, *df.columns, by="place") == records
    assert list(read_csv_folder(tmp_path / "out" / "table").text) == [*texts[:-1], ""]


def test_csv_amounts_avoid_scientific_notation_except_extreme_values(spark, tmp_path):
    amounts = {
        -2.5e7: "-25000000.0",
        0.5: "0.5",
        2786899396.5: "2786899396.5",
        1e300: "1.0E300",
    }
    df = create_literal_df(spark, [(amount,) for amount in amounts], "amount double")
    OutputFolder(spark, tmp_path / "out", tmp_path / "in").write_csv(
        "sums", df.orderBy("amount")
    )
    assert list(read_csv_folder(tmp_path / "out" / "sums").amount) == list(
        amounts.values()
    )


def test_rejects_output_path_overlapping_input(spark, tmp_path):
    with pytest.raises(ConfigurationError):
        OutputFolder(spark, tmp_path / "in" / "out", tmp_path / "in")
    output = OutputFolder(spark, tmp_path, tmp_path / "sales" / "2022")
    assert output.path("sales_cleaned")
    with pytest.raises(ConfigurationError):
        output.write_parquet("sales", spark.range(1))


def test_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "out" / "summary" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("mine")
    output = OutputFolder(spark, tmp_path / "out", tmp_path / "in")
    with pytest.raises(ConfigurationError):
        output.write_csv("summary", spark.range(1))
    assert unrelated_file.read_text() == "mine"


def test_read_parquet_raises_on_missing_table_or_column(spark, tmp_path):
    for missing_table_path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            read_parquet(spark, missing_table_path, [])
    spark.range(1).write.parquet(str(tmp_path / "table"))
    with pytest.raises(MissingColumnsError, match="sale_price"):
        read_parquet(spark, tmp_path / "table", ["id", "sale_price"])


def test_read_parquet_normalizes_source_column_names(spark, tmp_path):
    spark.range(1).toDF("SALE PRICE").write.parquet(str(tmp_path / "table"))
    assert (
        read_parquet(spark, tmp_path / "table", ["sale_price"]).first()["sale_price"]
        == 0
    )


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    shared_dir = Location(spark, spark.conf.get(scratch.CHECKPOINT_DIR))
    staged_df = scratch.stage_to_parquet(spark.range(3))
    assert all(
        shared_dir.contains(Location(spark, path)) for path in staged_df.inputFiles()
    )
    assert shared_dir.contains(Location(spark, spark.sparkContext.getCheckpointDir()))
    assert scratch.checkpoint_and_count(spark.range(3).filter("id > 5"))[1] == 0


def test_short_lived_scratch_deletes_only_files_staged_in_context(spark):
    outer_df = scratch.stage_to_parquet(spark.range(3))
    with scratch.short_lived_scratch(spark):
        temp_files = scratch.stage_to_parquet(outer_df).inputFiles()
    assert temp_files and not any(Location(spark, path).exists() for path in temp_files)
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_outside_local_mode():
    def build_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert scratch.get_shared_folder(build_stub_session("local[8]")).startswith("file:")
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(build_stub_session("yarn"))


def test_journal_rejects_append_with_stale_version(spark, tmp_path):
    journal = Journal(Location(spark, tmp_path / "journal"))
    assert journal.latest() == (0, {})
    journal.append(0, {"writer": "first"})
    with pytest.raises(FileExistsError):
        journal.append(0, {"writer": "second"})
    assert journal.latest() == (1, {"writer": "first"})


@pytest.fixture
def months(spark, tmp_path):
    monthly_table = MonthlyTable(spark, tmp_path, {"day": "date", "n": "int"}, "day")
    df = create_literal_df(
        spark, [(date(2022, 1, 9), 1), (FEBRUARY, 2)], "day date, n int"
    )
    assert monthly_table.read().count() == 0
    monthly_table.replace({JANUARY, FEBRUARY}, df)
    return monthly_table


def test_replace_does_not_rewrite_other_partitions(months):
    january_files = months.read({JANUARY}).inputFiles()
    months.replace({FEBRUARY}, months.read({FEBRUARY}).withColumn("n", lit(5)))
    assert values(months.read(), "n") == [1, 5]
    assert months.read({JANUARY}).inputFiles() == january_files
    assert [Path(folder).name for folder in months.unused_folders()] == [
        "month=2022-02-01"
    ]


def test_replace_with_empty_input_drops_partition(months):
    months.replace({JANUARY}, months.read().limit(0))
    assert values(months.read(), "n") == [2]


def test_failed_replace_leaves_table_unchanged(months):
    failing_df = months.read().withColumn("n", expr("int(1 / (n - 2))"))
    with pytest.raises(PySparkException):
        months.replace({JANUARY, FEBRUARY}, failing_df)
    assert values(months.read(), "n") == [1, 2]
