"""Declared schemas of the input tables and of the job's own tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MEASURE = DecimalType(19, 6)
OUTPUT_QTY = DecimalType(19, 2)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RECEIPT_HEADER = _schema(
    ("doc_entry", LongType()),
    ("doc_num", LongType()),
    ("create_date", DateType()),
    ("doc_date", DateType()),
    ("card_code", StringType()),
    ("doc_status", StringType()),
    ("canceled", StringType()),
    ("comments", StringType()),
    ("exported_at", TimestampType()),
)

RECEIPT_LINE = _schema(
    ("doc_entry", LongType()),
    ("line_num", IntegerType()),
    ("item_code", StringType()),
    ("dscription", StringType()),
    ("quantity", MEASURE),
    ("unit_msr", StringType()),
    ("price", MEASURE),
    ("currency", StringType()),
    ("whs_code", StringType()),
    ("free_txt", StringType()),
)

# Receipt lines with the time at which each reached the extract.
RECEIPT_LINE_FEED = _schema(
    ("doc_entry", LongType()),
    ("line_num", IntegerType()),
    ("item_code", StringType()),
    ("quantity", MEASURE),
    ("whs_code", StringType()),
    ("arrived_at", TimestampType()),
)

ITEM = _schema(
    ("item_code", StringType()),
    ("item_name", StringType()),
    ("group_code", IntegerType()),
    ("override_pct", MEASURE),
    ("frozen", StringType()),
    ("create_date", DateType()),
    ("update_ts", TimestampType()),
)

ITEM_GROUP = _schema(
    ("group_code", IntegerType()),
    ("group_name", StringType()),
    ("markup_pct", MEASURE),
)

ITEM_UOM = _schema(
    ("item_code", StringType()),
    ("uom_entry", IntegerType()),
    ("uom_type", StringType()),
)

UOM = _schema(
    ("uom_entry", IntegerType()),
    ("uom_code", StringType()),
    ("uom_name", StringType()),
    ("locked", StringType()),
)

UOM_CONVERSION = _schema(
    ("ugp_entry", IntegerType()),
    ("uom_entry", IntegerType()),
    ("alt_qty", MEASURE),
    ("base_qty", MEASURE),
)

TRANSFER_RUNS = _schema(
    ("run_id", LongType()),
    ("date_from", StringType()),
    ("date_to", StringType()),
    ("from_whs", StringType()),
    ("to_whs", StringType()),
    ("mode", StringType()),
    ("requested_at", TimestampType()),
)

SYNC_STATE = _schema(
    ("state_id", LongType()),
    ("from_whs", StringType()),
    ("to_whs", StringType()),
    ("target_date", DateType()),
    ("line_count", LongType()),
    ("payload", StringType()),
    ("written_at", TimestampType()),
)

# Transfer requests as the receiver holds them.
STORED_REQUEST = _schema(
    ("request_id", LongType()),
    ("target_date", DateType()),
    ("from_whs", StringType()),
    ("to_whs", StringType()),
    ("comments", StringType()),
    ("created_at", TimestampType()),
    (
        "lines",
        ArrayType(_schema(("line_num", IntegerType()), ("item_code", StringType()), ("quantity", MEASURE))),
    ),
)

# Change logs: an item's or a group's settings after each change.
ITEM_CHANGE = _schema(
    ("change_id", LongType()),
    ("item_code", StringType()),
    ("changed_at", TimestampType()),
    ("change_type", StringType()),
    ("group_code", IntegerType()),
    ("override_pct", MEASURE),
)

GROUP_CHANGE = _schema(
    ("change_id", LongType()),
    ("group_code", IntegerType()),
    ("changed_at", TimestampType()),
    ("markup_pct", MEASURE),
)

# The seven tables the transfer query reads, in load order.
INPUT_SCHEMAS: dict[str, StructType] = {
    "receipt_header": RECEIPT_HEADER,
    "receipt_line": RECEIPT_LINE,
    "item": ITEM,
    "item_group": ITEM_GROUP,
    "item_uom": ITEM_UOM,
    "uom": UOM,
    "uom_conversion": UOM_CONVERSION,
}

# Tables that describe the job's own runs.
RUN_SCHEMAS: dict[str, StructType] = {
    "transfer_runs": TRANSFER_RUNS,
    "sync_state": SYNC_STATE,
    "stored_request": STORED_REQUEST,
}

CHANGE_SCHEMAS: dict[str, StructType] = {"item_change": ITEM_CHANGE, "group_change": GROUP_CHANGE}

REQUEST_LINE = StructType(
    [
        StructField("LineNum", IntegerType(), True),
        StructField("ItemCode", StringType(), True),
        StructField("Quantity", DoubleType(), True),
        StructField("FromWarehouseCode", StringType(), True),
        StructField("WarehouseCode", StringType(), True),
    ]
)

REQUEST_LINES = ArrayType(REQUEST_LINE, True)

# Outbox of created requests: one row per stored request document.
OUTBOX = _schema(
    ("target_date", DateType()),
    ("Comments", StringType()),
    ("FromWarehouse", StringType()),
    ("ToWarehouse", StringType()),
    ("StockTransferLines", REQUEST_LINES),
    ("batch_id", StringType()),
)

# Ledger rows appended by production runs.
LEDGER = _schema(
    ("target_date", DateType()),
    ("from_whs", StringType()),
    ("to_whs", StringType()),
    ("line_count", LongType()),
    ("completed_at", TimestampNTZType()),
    ("last_sync", StringType()),
    ("batch_id", StringType()),
)

# Delivery log: one status row per delivery attempt of a stored request.
DELIVERY = _schema(
    ("target_date", DateType()),
    ("from_whs", StringType()),
    ("to_whs", StringType()),
    ("batch_id", StringType()),
    ("status", IntegerType()),
    ("accepted", BooleanType()),
    ("message", StringType()),
)

# Job report: one row per production run and job start, with what it did.
REPORT = _schema(
    ("target_date", DateType()),
    ("from_whs", StringType()),
    ("to_whs", StringType()),
    ("action", StringType()),
    ("line_count", LongType()),
    ("batch_id", StringType()),
)
