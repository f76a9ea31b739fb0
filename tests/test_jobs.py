"""End-to-end tests for batch jobs: outputs, logging, input validation and resumption."""

import logging
from pathlib import Path

import pytest

from deedbook import cli
from deedbook.jobs import (
    analysis_table,
    dashboard_export,
    sales_etl,
    staged_refresh,
)
from deedbook.plans import etl_kpis, kpis
from deedbook.queries import sql
from deedbook.schemas import RAW_SALES
from tests.builders import (
    RAW_SALE,
    build_notice,
    build_notices,
    read_csv_folder,
    typed_sales,
    values,
    write_extract,
)
from tests.comparison import connect_duckdb

SPECIAL_CHARS_ADDRESS = ' 5 "A", REAR\\ '


@pytest.fixture
def extracts(tmp_path) -> Path:
    folder = tmp_path / "extracts"
    write_extract(
        folder / "1.csv",
        [{"address": SPECIAL_CHARS_ADDRESS}, {"sale_price": "0"}, '1,"cut'],
    )
    write_extract(
        folder / "2.csv", [{"borough": 1, "sale_price": "900,000", "lot": 7}] * 2
    )
    return folder


@pytest.fixture
def target(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def run(spark, target, caplog):
    caplog.set_level(logging.INFO, "deedbook")
    return lambda job, source: cli.main(
        [job, "--input", str(source), "--output", str(target)]
    )


def files(folder: Path) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.mark.parametrize("job", cli.JOBS)
def test_missing_input_fails_and_writes_nothing(run, job, tmp_path, target):
    assert run(job, tmp_path / "absent") == 1
    assert not target.exists()


@pytest.mark.parametrize("job", ["explore", "statistics", "export"])
def test_missing_column_fails_and_writes_nothing(
    spark, run, job, tmp_path, target, caplog
):
    typed_sales(spark, [{}]).drop("year_built").write.parquet(str(tmp_path / "sales"))
    assert run(job, tmp_path / "sales") == 1
    assert "year_built" in caplog.text and not target.exists()


def test_etl_writes_outputs_and_overwrites_on_rerun(run, extracts, target, caplog):
    original_files = files(extracts)
    assert run("etl", extracts) == 0

    assert files(extracts) == original_files
    cleaned_pdf = read_csv_folder(target / "sales_cleaned")
    assert cleaned_pdf.shape == (2, 26) and SPECIAL_CHARS_ADDRESS in set(
        cleaned_pdf.address
    )
    assert list(read_csv_folder(target / "kpi_borough").borough_name) == [
        "Manhattan",
        "Brooklyn",
    ]
    assert list(read_csv_folder(target / "kpi_monthly").period) == ["2022-03-01"]
    assert read_csv_folder(target / "kpi_neighborhood").shape == (0, 9)
    assert (
        tuple(read_csv_folder(target / "dashboard_extract")) == etl_kpis.EXTRACT_COLUMNS
    )
    assert list(read_csv_folder(target / "rejected_lines").line_text) == ['1,"cut']
    assert "reason=duplicate, step_no=7, rows_in=3, rows_out=2" in caplog.text
    assert "borough_name=ALL, n_sales=2" in caplog.text

    write_extract(extracts / "2.csv", [])
    assert run("etl", extracts) == 0
    assert list(read_csv_folder(target / "sales_cleaned").address) == [
        SPECIAL_CHARS_ADDRESS
    ]


def test_clean_job_logs_stats_before_and_after_cleaning(run, extracts, target, caplog):
    assert run("clean", extracts) == 0
    assert read_csv_folder(target / "sales_cleaned").shape == (3, 23)
    assert "before cleaning: n_columns=22, n_rows=4, n_duplicates=1" in caplog.text
    assert "Fences(lower=1000.0, upper=1000.0)" in caplog.text
    assert (
        "n_rows=3, n_duplicates=1, min_price=500000.0, max_price=900000.0"
        in caplog.text
    )


def test_validation_reports_invalid_file(spark, run, extracts, target, caplog):
    assert run("validate", extracts) == 0
    invalid_df = spark.read.parquet(str(target / "file_validation")).filter(
        "NOT is_valid"
    )
    assert [Path(path).name for path in values(invalid_df, "file_path")] == ["1.csv"]
    assert "checked=2, valid=1" in caplog.text


def test_each_stage_reads_previous_stage_output(spark, run, extracts, target, caplog):
    assert run("extract", extracts) == 0
    snapshot_df = spark.read.parquet(str(target / "raw_snapshot"))
    assert snapshot_df.dtypes == list(RAW_SALES.items())
    first_row = snapshot_df.filter("lot = 0").first()
    assert first_row.asDict() == RAW_SALE | {"lot": 0, "address": SPECIAL_CHARS_ADDRESS}
    assert "borough_name=Manhattan, n_rows=2" in caplog.text

    assert run("analysis-table", target / "raw_snapshot") == 0
    assert run("typed-sales", target / "analysis_table") == 0
    assert run("export", target / "typed_sales") == 0
    extract_pdf = read_csv_folder(target / "dashboard_extract")
    assert tuple(extract_pdf) == kpis.EXTRACT_COLUMNS and len(extract_pdf) == 3
    assert "market_rows=3, transfer_rows=1" in caplog.text


def test_named_query_prints_or_writes_result(spark, small_data_dir, target, capsys):
    command = ["query", "borough_breakdown", "--input", small_data_dir]
    assert cli.main(command) == 0
    assert "Staten Island" in capsys.readouterr().out
    assert cli.main([*command, "--output", str(target)]) == 0
    assert spark.read.parquet(str(target / "borough_breakdown")).count() == 5


def test_refresh_resumes_and_reruns_stale_stages(
    spark, extracts, target, caplog, monkeypatch
):
    caplog.set_level(logging.INFO, "deedbook")

    def run_refresh() -> tuple[list, list]:
        caplog.clear()
        volumes = values(
            staged_refresh.run(spark, extracts, target), "transaction_volume"
        )
        return volumes, [
            line.split()[-1] for line in caplog.messages if line.startswith("running")
        ]

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard_export, "run", raise_interrupted)
        run_refresh()
    assert run_refresh() == ([1, 2], ["dashboard"])
    assert run_refresh() == ([1, 2], [])

    (target / analysis_table.TABLE / "_SUCCESS").unlink()
    assert run_refresh() == ([1, 2], ["analysis", "dashboard"])

    write_extract(extracts / "3.csv", [{}] * 4)
    assert run_refresh() == ([2, 5], ["snapshot", "analysis", "dashboard"])


def test_etl_applies_options_and_audits_blanks_before_cleaning(spark, tmp_path, target):
    sales = [
        {"sale_price": "100", "sale_date": " 7/19/2022"},
        {"sale_price": "300"},
        {"sale_price": "500", "neighborhood": "THIN", "sale_date": "19/7/2022"},
        {"sale_price": "99", "address": "\u00a0"},
    ]
    write_extract(tmp_path / "in" / "1.csv", sales)
    io_args = ["--input", str(tmp_path / "in"), "--output", str(target)]
    options = ["--min-price", "100", "--min-volume", "2", "--date-format", "M/d/yyyy"]
    assert cli.main(["etl", *io_args, *options]) == 0
    report_df = sales_etl.report(spark, target)
    assert values(report_df, *report_df.columns) == [
        ("blanks", "ALL", "address", 1, None),
        ("month", "ALL", "2022-03", 1, 300),
        ("month", "ALL", "2022-07", 1, 100),
        ("neighborhood", "Brooklyn", "ELM PARK", 2, 200),
    ]


def test_clean_job_applies_min_price_and_date_format(spark, tmp_path, target):
    sales = [{"sale_price": "100", "sale_date": "7/19/2022"}, {"sale_price": "99"}]
    write_extract(tmp_path / "in" / "1.csv", sales)
    io_args = ["--input", str(tmp_path / "in"), "--output", str(target)]
    assert (
        cli.main(["clean", *io_args, "--min-price", "100", "--date-format", "M/d/yyyy"])
        == 0
    )
    assert list(read_csv_folder(target / "sales_cleaned").sale_date) == ["2022-07-19"]


def test_export_applies_min_volume(spark, tmp_path, target):
    sales = [{"neighborhood": name} for name in ("BUSY", "BUSY", "THIN")]
    typed_sales(spark, sales).write.parquet(str(tmp_path / "in"))
    io_args = ["--input", str(tmp_path / "in"), "--output", str(target)]
    assert cli.main(["export", *io_args, "--min-volume", "2"]) == 0
    assert list(read_csv_folder(target / "kpi_neighborhood").neighborhood) == ["BUSY"]
    assert len(read_csv_folder(target / "kpi_building_class")) == 1


def test_valuation_scores_notices_using_only_saved_model(spark, run, tmp_path, target):
    sales = [
        {
            "borough_name": borough,
            "gross_square_feet": area,
            "sale_price": price_per_sqft * area,
        }
        for borough, price_per_sqft in (("Brooklyn", 500), ("Queens", 250))
        for area in (1000.0, 4000.0)
    ]
    typed_sales(spark, sales).write.parquet(str(tmp_path / "sales"))
    notices = [
        *[build_notice(1, gross_square_feet="2,000")] * 2,
        build_notice(2, borough=4, sale_price="99"),
        build_notice(3, borough=2, gross_square_feet=None),
        build_notice(4, gross_square_feet="100", year_built=0),
        build_notice(5, year_built=2023),
    ]
    build_notices(spark, notices).write.parquet(str(tmp_path / "feed"))
    valuation_args = [
        "value",
        "--input",
        tmp_path / "feed",
        "--model",
        target,
        "--output",
        target,
    ]

    assert cli.main([*map(str, valuation_args)]) == 1 and not target.exists()
    assert run("fit-model", tmp_path / "sales") == 0
    assert cli.main([*map(str, valuation_args)]) == 0

    valuations_df = spark.read.parquet(str(target / "valuations"))
    assert values(
        valuations_df, "status", "predicted_price", "price_ratio", by="notice_id"
    ) == [
        ("valued", pytest.approx(1_000_000), pytest.approx(0.5)),
        ("valued", pytest.approx(250_000), None),
        ("no_borough", None, None),
        ("no_area", None, None),
        ("no_age", None, None),
    ]


def test_study_writes_findings(spark, run, tmp_path, target):
    expensive_sale = {
        "borough": 1,
        "sale_price": "4000000",
        "gross_square_feet": "2000",
    }
    write_extract(tmp_path / "in" / "1.csv", [{}] * 100 + [expensive_sale] * 99)
    assert run("study", tmp_path / "in") == 0

    findings_df = spark.read.parquet(str(target / "findings"))
    assert values(findings_df.dropna(), *findings_df.columns) == [
        ("best_value", 1, "Brooklyn/ELM PARK", 500, 100),
        ("borough_price", 1, "Manhattan", 4_000_000, 99),
        ("borough_price", 2, "Brooklyn", 500_000, 100),
        ("price_driver", 1, "gross_square_feet", 1, 199),
        ("price_driver", 2, "price_per_sqft", 1, 199),
        ("price_effect", 1, "borough", pytest.approx(1), 199),
    ]
    assert findings_df.count() == 1 + 2 + 7 + 2
