"""Test reading and validating CSV extracts. All malformed lines are synthetic."""

import gzip
import os
import random

import pytest

from deedbook.errors import MissingInputError
from deedbook.operators.reshape import create_literal_df
from deedbook.schemas import EXTRACT_LINES, RETAINED_COLUMNS, RAW_SALES, to_ddl
from deedbook.sources.archive import restore_extracts
from deedbook.sources.extracts import NULL_TOKENS, fingerprint, open_extracts
from tests.builders import RAW_SALE, values, write_extract


def test_columns_are_mapped_by_each_files_header(spark, tmp_path):
    write_extract(tmp_path / "1.csv", [{"lot": 1}])
    write_extract(
        tmp_path / "extract_2.csv", [{"lot": 1}], columns=list(reversed(RAW_SALES))
    )
    (tmp_path / "file_id=3").mkdir()
    (tmp_path / "file_id=3" / "x.csv").write_text(
        '" Sale Price ",NOTE, Unnamed: 0\n"5",hi,"9"\n'
    )

    records_df = open_extracts(spark, tmp_path).records()

    partial_sale = dict.fromkeys(RAW_SALES) | {"sale_price": "5", "export_index": 9}
    expected = [tuple(sale.values()) for sale in (RAW_SALE, RAW_SALE, partial_sale)]
    assert values(records_df, *RAW_SALES, by="file_id") == expected
    assert values(records_df, "file_id") == [1, 2, 3]
    assert dict(records_df.select(*RAW_SALES).dtypes) == RAW_SALES


def test_quoted_text_round_trips(spark, tmp_path):
    addresses = [
        '5 "A", REAR',
        '"',
        '""',
        "  padded\t",
        "back\\",
        '\\"',
        ",",
        'x,"' * 5000,
        " NA",
    ]
    write_extract(
        tmp_path / "1.csv", [{"address": text} for text in [*addresses, *NULL_TOKENS]]
    )
    actual = values(open_extracts(spark, tmp_path).records(), "address", by="line_no")
    assert actual == addresses + [None] * len(NULL_TOKENS)


def test_random_text_from_standard_csv_writer_round_trips(spark, tmp_path):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(' ",\\é\t;a', k=rng.randint(1, 6))) for _ in range(900)
    ]
    columns = ["address", "neighborhood", "sale_price"]
    sales = [
        dict(zip(columns, texts[start : start + 3]))
        for start in range(0, len(texts), 3)
    ]
    write_extract(tmp_path / "1.csv", sales, columns)
    actual = values(open_extracts(spark, tmp_path).records(), *columns, by="line_no")
    assert actual == [tuple(sale.values()) for sale in sales]


def test_invalid_integers_are_read_as_null(spark, tmp_path):
    raw_values = [" +4 ", "4.0", "x", "3000000000", "9" * 20]
    write_extract(
        tmp_path / "1.csv", [{"block": text, "zip_code": text} for text in raw_values]
    )
    actual = values(
        open_extracts(spark, tmp_path).records(), "block", "zip_code", by="line_no"
    )
    assert actual == [
        (4, 4),
        (None, None),
        (None, None),
        (3_000_000_000, None),
        (None, None),
    ]


def test_malformed_lines_are_counted_and_rejected(spark, tmp_path):
    lines = [
        "1,a",
        "",
        "2",
        " ",
        "3,a,b",
        '4,"cut, here',
        '5,a,"cut',
        "LOT,ADDRESS",
        "1,a",
    ]
    write_extract(tmp_path / "1.csv", lines, columns=["lot", "address"])
    extracts = open_extracts(spark, tmp_path)

    assert values(extracts.records(), "line_no", "lot", "address") == [
        (2, 1, "a"),
        (4, 2, None),
        (5, None, None),
        (9, None, "ADDRESS"),
        (10, 1, "a"),
    ]
    assert values(extracts.rejects(), "file_id", "line_no", "reason", "line_text") == [
        (1, 6, "surplus", "3,a,b"),
        (1, 7, "unclosed", '4,"cut, here'),
        (1, 8, "unclosed", '5,a,"cut'),
    ]
    count_columns = [
        "n_columns",
        "n_complete",
        "n_short",
        "n_surplus",
        "n_unclosed",
        "n_empty",
    ]
    assert values(extracts.validation(), *count_columns) == [(2, 3, 2, 1, 2, 1)]


def test_validation_reports_missing_and_unknown_columns(spark, tmp_path):
    write_extract(
        tmp_path / "1.csv", [], columns=[*RETAINED_COLUMNS, "zone", "agent_note"]
    )
    write_extract(tmp_path / "2.csv", [{}], columns=RETAINED_COLUMNS[:-2])
    report_df = open_extracts(spark, tmp_path).validation()
    assert values(
        report_df, "missing_columns", "unknown_columns", "is_valid", by="file_id"
    ) == [
        ([], ["agent_note", "zone"], True),
        (["sale_date", "sale_price"], [], False),
    ]


def test_same_named_files_and_empty_files_are_validated_separately(spark, tmp_path):
    write_extract(tmp_path / "jan" / "1.csv", [{}] * 3)
    write_extract(tmp_path / "feb 100%" / "1.csv", [{}, '"cut'])
    (tmp_path / "jan" / "2.csv").touch()
    report_df = open_extracts(spark, tmp_path).validation()
    columns = "file_id", "n_columns", "n_complete", "n_unclosed", "is_valid"
    assert values(report_df, *columns, by="file_path") == [
        (1, 22, 1, 1, False),
        (1, 22, 3, 0, True),
        (2, 0, 0, 0, False),
    ]


def test_handles_bom_crlf_and_gzip(spark, tmp_path):
    content = "LOT,ADDRESS\r\n7,a\r\n".encode("utf-8-sig")
    (tmp_path / "bronx_2022.csv").write_bytes(content)
    (tmp_path / "queens_2022.csv.gz").write_bytes(gzip.compress(content))
    records_df = open_extracts(spark, tmp_path).records()
    assert values(records_df, "lot", "address") == [(7, "a"), (7, "a")]
    assert len(set(values(records_df, "file_id"))) == 2


def test_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, configure, any_size
):
    configure("spark.sql.files.maxPartitionBytes", 4000)
    write_extract(tmp_path / "1.csv", [{}] * 300)
    records_df = open_extracts(spark, tmp_path / "1.csv").records()
    assert values(records_df, "line_no", "lot") == [
        (lot + 2, lot) for lot in range(300)
    ]


def test_restored_files_contain_archived_lines(spark, any_size):
    lines = (
        [(7, 10, "LOT")]
        + [(7, 3 * n, str(n)) for n in range(4, 60)]
        + [(8, 1, "BLOCK")]
    )
    archive_df = create_literal_df(spark, lines[::-1], to_ddl(EXTRACT_LINES))
    extracts = open_extracts(spark, restore_extracts(archive_df))
    sorted_records = (
        extracts.records().orderBy("file_id", "file_path", "line_no").collect()
    )
    assert [record["lot"] for record in sorted_records] == list(range(4, 60))
    assert [record["line_no"] for record in sorted_records] == list(range(2, 58))
    assert values(extracts.validation(), "file_id", "n_complete") == [(7, 56), (8, 0)]


@pytest.mark.parametrize("name", ["absent", "."])
def test_missing_or_empty_directory_raises(spark, tmp_path, name):
    with pytest.raises(MissingInputError):
        open_extracts(spark, tmp_path / name)


def test_fingerprint_detects_content_change_with_same_size_and_mtime(spark, tmp_path):
    write_extract(tmp_path / "1.csv", [{}])
    original_fingerprint = fingerprint(spark, tmp_path)
    assert fingerprint(spark, tmp_path) == original_fingerprint
    original_stat = (tmp_path / "1.csv").stat()
    write_extract(tmp_path / "1.csv", [{"sale_price": "600000"}])
    os.utime(
        tmp_path / "1.csv", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns)
    )
    assert (tmp_path / "1.csv").stat().st_size == original_stat.st_size
    assert fingerprint(spark, tmp_path) != original_fingerprint
