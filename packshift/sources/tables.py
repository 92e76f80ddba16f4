"""Schema-checked loading of the input tables.

Each table is one Parquet dataset ``<folder>/<table>.parquet``. A table is read
with its stored schema and then checked against the declared one, so a missing
column or a column of another type fails the load instead of silently reading
NULLs or rounded decimals. Only declared columns are kept; Catalyst prunes the
rest again at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from packshift.schemas import CHANGE_SCHEMAS, INPUT_SCHEMAS, RUN_SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Return ``df`` restricted to the declared columns, or raise SchemaMismatch."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table; its stored schema is checked at every load."""
    declared = {**INPUT_SCHEMAS, **RUN_SCHEMAS, **CHANGE_SCHEMAS}[table]
    return check_schema(spark.read.parquet(table_path(folder, table)), declared, table)


@dataclass(frozen=True)
class Tables:
    """The seven input tables of the transfer query."""

    receipt_header: DataFrame
    receipt_line: DataFrame
    item: DataFrame
    item_group: DataFrame
    item_uom: DataFrame
    uom: DataFrame
    uom_conversion: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in INPUT_SCHEMAS}


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build Tables from DataFrames of any origin, checking every schema."""
    return Tables(**{name: check_schema(frames[name], schema, name) for name, schema in INPUT_SCHEMAS.items()})


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the seven input tables from ``folder``."""
    return Tables(**{name: read_table(spark, folder, name) for name in INPUT_SCHEMAS})


def load_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "transfer_runs")


def load_sync_state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sync_state")


def load_stored_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stored_request")


def load_report(tables: Tables) -> DataFrame:
    """One row per input table: rows read (copies included) and rows whose
    first column is NULL. All counts come from a single scan per table."""
    parts = []
    for name, schema in INPUT_SCHEMAS.items():
        key = schema.fields[0].name
        parts.append(
            getattr(tables, name)
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col(key).isNull()).alias("null_keys"),
            )
            .select(F.lit(name).alias("table_name"), "rows", "null_keys")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
