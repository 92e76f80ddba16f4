"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame

TABLES = [
    "receipt_header",
    "receipt_line",
    "item",
    "item_group",
    "item_uom",
    "uom",
    "uom_conversion",
    "transfer_runs",
    "sync_state",
    "stored_request",
    "item_change",
    "group_change",
]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, Decimal)):
        return format(Decimal(value).normalize(), "f")
    if isinstance(value, float):
        return format(Decimal(repr(value)).normalize(), "f")
    if isinstance(value, datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, date):
        return value.isoformat()
    return value


def as_multiset(columns: list[str], rows: list[tuple]) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(df: DataFrame, folder: str, sql: str) -> int:
    """Assert ``df`` equals the SQL result as a multiset (column names too)."""
    columns, expected = duckdb_rows(folder, sql)
    assert df.columns == columns, (df.columns, columns)
    got = as_multiset(df.columns, [tuple(r) for r in df.collect()])
    want = as_multiset(columns, expected)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
    return sum(got.values())


def make_tables(spark, **rows_by_table):
    """Tables built from small lists of dicts; missing columns are NULL."""
    from packshift.schemas import INPUT_SCHEMAS
    from packshift.sources.tables import tables_from_frames

    frames = {}
    for name, schema in INPUT_SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        data = [tuple(_coerce(row.get(f.name), f.dataType) for f in schema.fields) for row in rows]
        frames[name] = spark.createDataFrame(data, schema)
    return tables_from_frames(frames)


def make_frame(spark, schema, rows):
    return spark.createDataFrame(
        [tuple(_coerce(row.get(f.name), f.dataType) for f in schema.fields) for row in rows], schema
    )


def _coerce(value, dtype):
    from pyspark.sql.types import DateType, DecimalType, TimestampType

    if value is None:
        return None
    if isinstance(dtype, DecimalType):
        return Decimal(str(value))
    if isinstance(dtype, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(dtype, TimestampType) and isinstance(value, str):
        return datetime.fromisoformat(value)
    return value
