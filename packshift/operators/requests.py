"""Stock-transfer request documents built from transfer rows.

A run's transfer rows become numbered request lines (request order, numbers
0, 1, 2, ... without gaps) and then one nested document per run. The document
is one row by definition, so it is the only place where a run's lines meet;
the flat numbered lines stay available as their own table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packshift.operators.ordering import case_free, number_rows, request_order
from packshift.policy import Policy

RUN_KEY = ["target_date", "from_whs", "to_whs"]
REQUEST_KEY = ["target_date", "FromWarehouse", "ToWarehouse"]


def request_lines(rows: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Numbered request lines per run, from transfer rows of many runs.

    Lines with quantity <= 0 never appear and take no number; copies of a
    line are separate lines with consecutive numbers. A run's lines all end
    up in one request document, so its table of block sizes is summed in
    one pass per run rather than split by key ranges.
    """
    ordering = request_order(policy)
    numbered = number_rows(rows, RUN_KEY, ordering.within, ordering.buckets, "LineNum", where=F.col("quantity") > 0)
    return numbered.select(
        *RUN_KEY,
        F.col("LineNum").cast("int").alias("LineNum"),
        F.col("item_code").alias("ItemCode"),
        F.col("quantity").cast("double").alias("Quantity"),
        F.col("from_whs").alias("FromWarehouseCode"),
        F.col("to_whs").alias("WarehouseCode"),
    )


def build_requests(rows: DataFrame, comment: str) -> DataFrame:
    """One request document per run that has lines, from transfer rows.

    A run's lines meet in its document anyway, so they are collected there,
    sorted and numbered by place: one shuffle of the rows. A line is its own sort
    key in request order; the destination is left out, as a run has only one.
    """
    line = F.struct(case_free(F.col("item_code")).alias("item_key"), "doc_entry", "line_num", "item_code", "quantity")
    grouped = rows.where(F.col("quantity") > 0).groupBy(*RUN_KEY).agg(F.sort_array(F.collect_list(line)).alias("lines"))
    numbered = F.transform(
        "lines",
        lambda x, i: F.struct(
            i.cast("int").alias("LineNum"),
            x["item_code"].alias("ItemCode"),
            x["quantity"].cast("double").alias("Quantity"),
            F.col("from_whs").alias("FromWarehouseCode"),
            F.col("to_whs").alias("WarehouseCode"),
        ),
    )
    return grouped.select(
        "target_date",
        F.lit(comment).alias("Comments"),
        F.col("from_whs").alias("FromWarehouse"),
        F.col("to_whs").alias("ToWarehouse"),
        numbered.alias("StockTransferLines"),
    )


def request_json(requests: DataFrame) -> DataFrame:
    """Each request as the JSON document the receiver accepts."""
    body = F.struct("Comments", "FromWarehouse", "ToWarehouse", "StockTransferLines")
    return requests.select(
        "target_date",
        F.col("FromWarehouse").alias("from_whs"),
        F.col("ToWarehouse").alias("to_whs"),
        F.to_json(body).alias("payload"),
    )


def dry_run_summary(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Test mode report: every run's line count (0 when none) and route.

    Counts transfer rows; nothing is numbered, written or sent.
    """
    counts = rows.where(F.col("quantity") > 0).groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("line_count"))
    return runs.join(counts, RUN_KEY, "left").select(
        *RUN_KEY,
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        "date_defaulted",
    )
