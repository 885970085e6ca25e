"""Test data builders for feed lines and archives. All names, IDs and prices in the tests are synthetic."""

from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

STATUSES = [("ACTV", "Active"), ("INAC", "Inactive")]
INDUSTRIES = [("SW", "Software"), ("BK", "Banking")]

_LINES_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "batch_no": pa.int64(),
        "line_no": pa.int64(),
        "line": pa.string(),
    }
)
_BAR_NUMERIC_FIELDS = dict.fromkeys(
    ("dm_close", "dm_high", "dm_low", "dm_vol"), pa.float64()
)
ARROW_SCHEMAS = {
    "finwire": _LINES_SCHEMA,
    "price_lines": _LINES_SCHEMA,
    "daily_market": pa.schema(
        {"dm_date": pa.date32(), "dm_s_symb": pa.string(), **_BAR_NUMERIC_FIELDS}
    ),
    "status_type": pa.schema({"st_id": pa.string(), "st_name": pa.string()}),
    "industry": pa.schema({"in_id": pa.string(), "in_name": pa.string()}),
}


def make_company_line(
    pts,
    name,
    cik,
    rating="AA",
    status="ACTV",
    industry="SW",
    founded="19990315",
    city="Aldwick",
) -> str:
    """Build a fixed-width company (CMP) line."""
    address = f"{'1 Main Road':80}{'':80}{'12345':12}{city:25}{'North':20}{'Utopia':24}"
    return f"{pts}CMP{name:60}{cik:10}{status:4}{industry:2}{rating:4}{founded:8}{address}{'A. Chief':46}Makes things."


def make_security_line(
    pts, symbol, issuer, exchange="NYSE", shares=1000, dividend="2.00", status="ACTV"
) -> str:
    """Build a fixed-width security (SEC) line."""
    listing_fields = f"{exchange:6}{shares:>13}2019010220190103{dividend:>12}"
    return f"{pts}SEC{symbol:15}COMMON{status:4}{'Common stock':70}{listing_fields}{issuer}"


def make_filing_line(
    pts, filer, quarter_start="20200101", eps="1.00", revenue="100.5", period=None
) -> str:
    """Build a fixed-width filing (FIN) line. ``period`` (year and quarter) defaults to that of ``quarter_start``."""
    period = period or f"{quarter_start[:4]}{(int(quarter_start[4:6]) + 2) // 3}"
    financial_fields = f"{revenue:>17}{'10':>17}{eps:>12}{eps:>12}{'0.1':>12}{'5':>17}{'400':>17}{'150':>17}"
    return f"{pts}FIN{period}{quarter_start}{pts[:8]}{financial_fields}{1000:>13}{1100:>13}{filer}"


def make_upload_rows(
    file_name: str, batch_no: int, lines: Iterable[str | None]
) -> list[tuple]:
    """Build the archive rows for one uploaded file."""
    return [
        (file_name, batch_no, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def _to_arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def write_archive(
    folder: Path, base_archive: str | None = None, **tables: Iterable[tuple]
) -> str:
    """Write the five input tables with the given rows, appended to those of ``base_archive`` if provided."""
    tables = {"status_type": STATUSES, "industry": INDUSTRIES, **tables}
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in ARROW_SCHEMAS.items():
        table = _to_arrow_table(tables.get(name, ()), schema)
        if base_archive:
            table = pa.concat_tables(
                [pq.read_table(f"{base_archive}/{name}.parquet", schema=schema), table]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
