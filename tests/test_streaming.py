"""Tests for streaming and incremental loads: late data, duplicates, corrections and recovery."""

import os
from datetime import date
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deedbook import cli
from deedbook.operators.cleaning import Fences
from deedbook.sources.monthly_table import MonthlyTable
from deedbook.storage.location import Location
from deedbook.streaming import ingest, monthly
from deedbook.streaming import notices as streams
from deedbook.streaming.current_sales import CurrentSalesStore
from deedbook.streaming.runner import TriggerConfig
from tests.builders import (
    build_notice,
    build_notices,
    typed_sales,
    values,
    write_extract,
)

MARCH, APRIL = date(2022, 3, 1), date(2022, 4, 1)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def target(tmp_path):
    return tmp_path / "target"


@pytest.fixture
def deliver(spark, source):
    """Provide a function that writes notices to one new source file and returns its folder."""
    batch_ids = count()

    def write_batch(*records):
        folder = str(source / str(next(batch_ids)))
        build_notices(spark, records).coalesce(1).write.parquet(folder)
        return folder

    return write_batch


def stop_after(func):
    def wrapper(*args):
        func(*args)
        raise InterruptedError

    return wrapper


stop = stop_after(lambda *args: None)


def test_ingest_loads_each_file_exactly_once_after_failure(
    spark, source, target, monkeypatch
):
    def ingest_all():
        ingest.start_extract_ingest(
            spark, source, target, TriggerConfig(max_files=1)
        ).awaitTermination()
        return values(ingest.read_ingested(spark, target), "file_id", "sale_price")

    write_extract(source / "1.csv", [{"lot": 1}, {"lot": 1}, '"cut'])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "write_tables", stop_after(ingest.write_tables))
        ingest_all()

    write_extract(
        source / "2.csv", [{"sale_price": "7"}], columns=["sale_price", "lot"]
    )
    assert ingest_all() == [(1, 500_000), (1, 500_000), (2, 7)]
    assert len(ingest_all()) == 3
    rejected_df = spark.read.parquet(str(target / "rejected_lines"))
    assert values(rejected_df, "file_id", "line_text") == [(1, '"cut')]


def counted_in_totals(spark, target):
    totals_df = monthly.IncrementalReport(spark, target, monthly.MONTHLY_TOTALS).read()
    return totals_df.selectExpr("explode(sequence(1, total_transactions))")


@pytest.mark.parametrize(
    "start, read",
    [
        (ingest.start_extract_ingest, ingest.read_ingested),
        (streams.start_clean_sales, streams.read_clean_sales),
        (
            partial(streams.start_price_outliers, fences=Fences(2, 3)),
            streams.read_price_outliers,
        ),
        (monthly.start_monthly_totals, counted_in_totals),
    ],
)
def test_file_with_old_mtime_is_processed_once(
    spark, source, target, deliver, start, read
):
    def write_input(file_id: int) -> list[Path]:
        if start is ingest.start_extract_ingest:
            write_extract(source / f"{file_id}.csv", [{"lot": file_id}])
            return [source / f"{file_id}.csv"]
        return list(Path(deliver(build_notice(file_id, lot=file_id))).iterdir())

    def run_stream() -> int:
        start(spark, source, target).awaitTermination()
        return read(spark, target).count()

    write_input(1)
    assert run_stream() == 1
    for file in write_input(2):
        os.utime(file, (0, file.stat().st_mtime - 200 * 86_400))
    write_input(3)
    assert [run_stream(), run_stream()] == [3, 3]


def test_ingest_splits_large_file(spark, source, target, configure):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    write_extract(source / "1.csv", [{}] * 300)
    ingest.start_extract_ingest(spark, source, target).awaitTermination()
    assert values(ingest.read_ingested(spark, target), "lot") == list(range(300))


def test_interval_trigger_keeps_processing_new_files(spark, source, target, deliver):
    deliver(build_notice(1))
    query = streams.start_clean_sales(
        spark, source, target, TriggerConfig(interval="1 second")
    )
    try:
        query.processAllAvailable()
        deliver(build_notice(2, lot=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(streams.read_clean_sales(spark, target), "lot") == [1, 2]


def test_clean_sales_stream_drops_late_duplicates(spark, source, target, deliver):
    def run_stream():
        assert (
            cli.main(["stream-clean", "--input", str(source), "--output", str(target)])
            == 0
        )
        return values(streams.read_clean_sales(spark, target), "sale_price")

    deliver(
        build_notice(1, zip_code=None),
        build_notice(1, zip_code=None),
        build_notice(2, sale_price="10"),
    )
    assert run_stream() == [500_000]
    deliver(
        build_notice(3, day=30, zip_code=None, sale_price="500,000"),
        build_notice(4, sale_price="510000"),
    )
    assert run_stream() == [500_000, 510_000]
    deliver(build_notice(5, land_square_feet="0"))
    deliver(build_notice(6, land_square_feet="-0"))
    assert run_stream() == run_stream() == [500_000, 500_000, 510_000]


def test_each_outlier_notice_is_flagged_once(spark, source, target, deliver, tmp_path):
    baseline_sales = [{"sale_price": 10.0**power} for power in (4, 5, 5, 6, 7)]
    typed_sales(spark, baseline_sales).write.parquet(str(tmp_path / "market"))
    deliver(
        build_notice(1, sale_price="100"),
        build_notice(2, sale_price="99"),
        build_notice(3),
    )
    deliver(
        build_notice(1, sale_price="100"),
        build_notice(4, sale_price="1e9", sale_date=None),
    )

    path_args = ["--input", source, "--output", target, "--market", tmp_path / "market"]
    assert cli.main(["stream-outliers", *map(str, path_args), "--max-files", "1"]) == 0

    outliers_df = streams.read_price_outliers(spark, target)
    assert values(outliers_df, "notice_id", "side") == [(1, "low"), (4, "high")]
    assert values(outliers_df, "fence_price") == pytest.approx([10**3.5, 10**7.5])


def test_totals_reflect_corrections_across_restarts(spark, source, target, deliver):
    def run_stream():
        monthly.start_monthly_totals(spark, source, target).awaitTermination()
        totals_df = monthly.IncrementalReport(
            spark, target, monthly.MONTHLY_TOTALS
        ).read()
        return values(
            totals_df, "borough_name", "total_transactions", "total_sales_value"
        )

    deliver(build_notice(1), build_notice(2, borough=1), build_notice(3, borough=9))
    assert run_stream() == [("Brooklyn", 1, 500_000), ("Manhattan", 1, 500_000)]
    void_notice = build_notice(5, day=2, borough=1, sale_price="-")
    deliver(build_notice(4, day=2, sale_price="700"), void_notice, build_notice(1))
    assert run_stream() == [("Brooklyn", 1, 700)]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_upsert_keeps_latest_version_regardless_of_load_order(
    spark, target, order, any_size
):
    loads = [
        [
            build_notice(9, sale_price="1"),
            build_notice(3, day=2, sale_price="3"),
            build_notice(7, lot=None),
        ],
        [
            build_notice(4, day=2, sale_price=None, apartment_number=None),
            build_notice(5, apartment_number=" 4a"),
            build_notice(6, apartment_number="4A"),
            build_notice(8, sale_date="2022-02-30"),
        ],
    ]
    store = CurrentSalesStore(spark, target)
    for load_id in order:
        assert store.apply(build_notices(spark, loads[load_id]), load_id) == {MARCH}

    current_rows = values(store.read(), "notice_id", "apartment_number", "sale_price")
    assert current_rows == [(4, "", None), (5, "4a", 500_000), (6, "4A", 500_000)]
    assert values(store.rejected(), "notice_id") == [7, 8]


def count_stored_rows(folder: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in folder.rglob("part-*.parquet")
    )


def test_load_appends_only_incoming_rows_and_compaction_drops_old_versions(
    spark, target
):
    def build_load(n_sales: int, day: int):
        sales = (
            {"lot": n, "sale_date": f"2022-{n % 12 + 1:02d}-01"} for n in range(n_sales)
        )
        return build_notices(
            spark, [build_notice(n, day, **sale) for n, sale in enumerate(sales)]
        )

    store = CurrentSalesStore(spark, target)
    store.apply(build_load(3000, day=1), 0)
    assert len(store.apply(build_load(100, day=2), 1)) == 12
    assert count_stored_rows(target) == 3100

    current_rows = values(store.read(), "lot", "published_at")
    assert [published_at.day for _, published_at in current_rows] == [2] * 100 + [
        1
    ] * 2900
    assert len(store.compact()) == 12 and not store.compact()
    store.apply(build_load(5, day=1), 2)
    assert count_stored_rows(target) == 3005 and store.table.unused_folders() == []
    assert values(store.read(), "lot", "published_at") == current_rows


def test_compaction_lists_but_keeps_folders_from_earlier_runs(
    spark, target, deliver, capsys
):
    for day in (1, 2):
        CurrentSalesStore(spark, target).apply(
            build_notices(spark, [build_notice(day, day)]), day
        )
    assert cli.main(["compact", "--output", str(target)]) == 0
    store = CurrentSalesStore(spark, target)
    assert capsys.readouterr().out.split() == store.table.unused_folders()
    assert (
        values(store.table.read(), "notice_id") == [2]
        and count_stored_rows(target) == 3
    )


def test_interrupted_load_leaves_table_unchanged(spark, target, deliver, monkeypatch):
    def upsert(folder, load_id):
        cli.main(
            ["upsert", "--input", folder, "--output", str(target), "--load-id", load_id]
        )

    upsert(deliver(build_notice(1)), "1")
    correction_path = deliver(build_notice(2, day=2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "publish_text", stop)
        upsert(correction_path, "2")
    assert values(CurrentSalesStore(spark, target).read(), "notice_id") == [1]
    upsert(correction_path, "2")
    assert values(CurrentSalesStore(spark, target).read(), "notice_id") == [2]


def test_fully_rejected_load_leaves_report_unchanged(spark, target, deliver):
    for load_id, record in enumerate(
        [build_notice(1), build_notice(2, day=2, block=None)]
    ):
        path_args = ["--input", deliver(record), "--output", str(target)]
        assert cli.main(["update-kpis", *path_args, "--load-id", str(load_id)]) == 0
    report = monthly.IncrementalReport(spark, target, monthly.MONTHLY_KPIS)
    assert values(report.read(), "period", "transaction_volume") == [(MARCH, 1)]
    assert values(report.sales.rejected(), "load_id", "notice_id") == [(1, 2)]


def test_only_affected_months_are_recomputed(spark, target, monkeypatch):
    report = monthly.IncrementalReport(spark, target, monthly.MONTHLY_KPIS)
    report.apply(
        build_notices(
            spark, [build_notice(1), build_notice(2, sale_date="2022-04-02")]
        ),
        0,
    )
    april_files = report.table.read({APRIL}).inputFiles()

    late_df = build_notices(spark, [build_notice(3, lot=2, sale_price="100001")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MonthlyTable, "replace", stop_after(MonthlyTable.replace))
        report.apply(late_df, 1)
    report.apply(late_df, 1)
    medians = values(report.read(), "period", "median_sale_price")
    assert medians == [(MARCH, 300_000.5), (APRIL, 500_000)]

    void_notices = [
        build_notice(4, day=5, sale_price="0"),
        build_notice(5, day=5, lot=2, sale_price="0"),
    ]
    report.apply(build_notices(spark, void_notices), 2)
    assert values(report.read(), "period") == [APRIL]
    assert report.table.read({APRIL}).inputFiles() == april_files
