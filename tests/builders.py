"""Builders for small synthetic inputs. Tests override only the fields they care about."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from deedbook.functions.features import BOROUGH_REPORT_ORDER
from deedbook.operators.reshape import create_literal_df
from deedbook.plans.market import get_market_sales
from deedbook.schemas import RAW_SALES, SALE_FEED, TYPED_SALES, Schema, to_ddl

RAW_SALE = {
    "export_index": 0,
    "borough": 3,
    "neighborhood": "ELM PARK",
    "building_class_category": "01 HOMES  ",
    "tax_class_at_present": "1",
    "block": 10,
    "lot": 1,
    "ease_ment": " ",
    "building_class_at_present": "A1",
    "address": "1 ELM STREET",
    "apartment_number": " ",
    "zip_code": 11111,
    "residential_units": 1,
    "commercial_units": 0,
    "total_units": 1,
    "land_square_feet": "2000",
    "gross_square_feet": "1000",
    "year_built": 1950,
    "tax_class_at_time_of_sale": 1,
    "building_class_at_time_of_sale": "A1",
    "sale_price": "500000",
    "sale_date": "2022-03-15 00:00:00",
}

TYPED_SALE = RAW_SALE | {
    "borough_name": "Brooklyn",
    "land_square_feet": 2000.0,
    "gross_square_feet": 1000.0,
    "year_built": 1950.0,
    "sale_price": 500_000.0,
    "sale_date": datetime(2022, 3, 15),
}


def table(spark: SparkSession, schema: Schema, records: Iterable[Mapping]) -> DataFrame:
    return create_literal_df(
        spark, [[r[name] for name in schema] for r in records], to_ddl(schema)
    )


def build_raw_sales(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build raw sales, each on a distinct lot by default."""
    return table(
        spark,
        RAW_SALES,
        (RAW_SALE | {"lot": i} | override for i, override in enumerate(overrides)),
    )


def typed_sales(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build typed sales with sequential ``sale_id`` values starting at 0."""
    records = (
        TYPED_SALE | {"sale_id": i} | override for i, override in enumerate(overrides)
    )
    return table(spark, TYPED_SALES, records)


def market(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    return get_market_sales(typed_sales(spark, overrides))


def build_notice(notice_id: int, day: int = 1, **overrides) -> dict:
    """Build a notice published on the given day of October 2022."""
    return (
        RAW_SALE
        | {"notice_id": notice_id, "published_at": datetime(2022, 10, day)}
        | overrides
    )


def build_notices(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return table(spark, SALE_FEED, records)


def generate_random_sales(n_sales: int, seed: int = 7) -> list[dict]:
    """Generate typed sales with many ties and nulls in every measure; about a third share one price."""
    rng = np.random.default_rng(seed)

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    sales = []
    for _ in range(n_sales):
        borough = int(rng.integers(5))
        area = float(rng.integers(0, 40) * 100)
        price = round((area + 500) * (borough + 1) * rng.lognormal(5, 0.5), -3)
        sales.append(
            {
                "borough_name": maybe_null(BOROUGH_REPORT_ORDER[borough]),
                "gross_square_feet": maybe_null(area),
                "land_square_feet": maybe_null(float(rng.integers(0, 5000))),
                "year_built": maybe_null(float(rng.choice([0, *range(1880, 2030, 3)]))),
                "residential_units": maybe_null(int(rng.poisson(1.5))),
                "commercial_units": maybe_null(int(rng.random() < 0.05)),
                "total_units": maybe_null(int(rng.integers(-1, 5))),
                "sale_price": maybe_null(650_000.0 if rng.random() < 1 / 3 else price),
                "sale_date": maybe_null(datetime(2022, int(rng.integers(1, 13)), 5)),
            }
        )
    return sales


def format_csv_line(values: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def write_extract(
    path: Path,
    overrides: Iterable[Mapping | str],
    columns: Sequence[str] = tuple(RAW_SALES),
) -> None:
    """Write a CSV extract of raw sales on distinct lots. Strings are written verbatim as lines."""
    headers = (
        name.upper().replace("_", " ").replace("EXPORT INDEX", "") for name in columns
    )
    lines = [format_csv_line(headers)]
    for lot, override in enumerate(overrides):
        sale = None if isinstance(override, str) else RAW_SALE | {"lot": lot} | override
        lines.append(
            override
            if sale is None
            else format_csv_line(sale[name] for name in columns)
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read CSV part files as strings in filename order, using pandas as an independent parser."""
    part_files = sorted(folder.glob("*.csv"))
    return pd.concat(
        pd.read_csv(path, dtype=str, keep_default_na=False) for path in part_files
    )


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect values (tuples for multiple columns), sorted on ``by`` if given, else on ``columns``."""
    rows = df.orderBy(*([by] if by else columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]
