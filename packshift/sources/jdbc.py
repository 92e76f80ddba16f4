"""Reading the seven input tables straight from the ERP's SQL database.

Each table is read with Spark's JDBC source. Large tables are split into
``num_partitions`` parallel range reads on a numeric key (receipt keys for
headers and lines), so no single connection pulls a whole table; the day and
warehouse filters of the transfer query are pushed into each read's WHERE
clause by Spark. Columns are renamed and cast to the declared schemas, so
the rest of the job cannot tell files from the database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packshift.schemas import INPUT_SCHEMAS
from packshift.sources.tables import SchemaMismatch, Tables, check_schema

# ERP tables and columns behind each input table, in declared column order:
# goods receipt headers and lines, items, item groups, item units, units and
# unit group members. Columns the ERP lacks (such as the extract time
# exported_at) are read as NULL.
ERP_COLUMNS: dict[str, tuple[str, dict[str, str]]] = {
    "receipt_header": (
        "OPDN",
        {
            "doc_entry": "DocEntry",
            "doc_num": "DocNum",
            "create_date": "CreateDate",
            "doc_date": "DocDate",
            "card_code": "CardCode",
            "doc_status": "DocStatus",
            "canceled": "CANCELED",
            "comments": "Comments",
        },
    ),
    "receipt_line": (
        "PDN1",
        {
            "doc_entry": "DocEntry",
            "line_num": "LineNum",
            "item_code": "ItemCode",
            "dscription": "Dscription",
            "quantity": "Quantity",
            "unit_msr": "unitMsr",
            "price": "Price",
            "currency": "Currency",
            "whs_code": "WhsCode",
            "free_txt": "FreeTxt",
        },
    ),
    "item": (
        "OITM",
        {
            "item_code": "ItemCode",
            "item_name": "ItemName",
            "group_code": "ItmsGrpCod",
            "override_pct": "U_TaxEU",
            "frozen": "frozenFor",
            "create_date": "CreateDate",
            "update_ts": "UpdateTS",
        },
    ),
    "item_group": ("OITB", {"group_code": "ItmsGrpCod", "group_name": "ItmsGrpNam", "markup_pct": "U_DSS_StoreMarkup"}),
    "item_uom": ("ITM12", {"item_code": "ItemCode", "uom_entry": "UomEntry", "uom_type": "UomType"}),
    "uom": ("OUOM", {"uom_entry": "UomEntry", "uom_code": "UomCode", "uom_name": "UomName", "locked": "Locked"}),
    "uom_conversion": (
        "UGP1",
        {"ugp_entry": "UgpEntry", "uom_entry": "UomEntry", "alt_qty": "AltQty", "base_qty": "BaseQty"},
    ),
}


# Columns of input tables that the ERP does not have.
NOT_IN_ERP = {"exported_at"}


@dataclass(frozen=True)
class RangeSplit:
    """Parallel range reads of one table on a numeric column."""

    column: str
    lower: int
    upper: int
    partitions: int


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    schema: str | None = None,
    split: RangeSplit | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """One ERP table as an input table with the declared schema."""
    erp_table, _ = ERP_COLUMNS[table]
    qualified = f"{schema}.{erp_table}" if schema else erp_table
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", qualified).option("fetchsize", fetch_size)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if split is not None:
        reader = (
            reader.option("partitionColumn", split.column)
            .option("lowerBound", split.lower)
            .option("upperBound", split.upper)
            .option("numPartitions", split.partitions)
        )
    return as_input_table(reader.load(), table)


def as_input_table(raw: DataFrame, table: str) -> DataFrame:
    """An ERP table with the names and types of input table ``table``.

    Column names match in any case. A missing column fails, unless the ERP is
    known to lack it (``NOT_IN_ERP``); those read as NULL.
    """
    _, columns = ERP_COLUMNS[table]
    stored = {name.lower(): name for name in raw.columns}
    declared = INPUT_SCHEMAS[table]
    missing = [f.name for f in declared.fields if f.name not in NOT_IN_ERP and columns[f.name].lower() not in stored]
    if missing:
        raise SchemaMismatch(f"{table}: missing column " + ", ".join(columns[name] for name in missing))
    value = lambda name: F.lit(None) if name in NOT_IN_ERP else raw[stored[columns[name].lower()]]
    return check_schema(raw.select(*[value(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]), declared, table)


def load_tables_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    schema: str | None = None,
    splits: dict[str, RangeSplit] | None = None,
) -> Tables:
    """The seven input tables from the ERP database; ``splits`` parallelizes large ones."""
    splits = splits or {}
    return Tables(
        **{name: read_jdbc_table(spark, url, name, properties, schema, splits.get(name)) for name in INPUT_SCHEMAS}
    )
