"""Checks of sent transfer requests and of receipts about to be sent.

Stored requests are what the receiver holds: one row per request with its lines
as an array. A run is one (target_date, from_whs, to_whs); requests of a run
with the same ``created_at`` are one sending. Codes compare exactly. Lines are
unnested once and then only counted and summed, so a request or an item with
very many lines never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packshift.operators.allocation import lookup_sizes
from packshift.operators.joins import join_lookup
from packshift.plans.runs import RUN_KEY, transfer_rows_for_runs
from packshift.plans.transfer import apply_rules, moves, receipt_lines, within_keys
from packshift.policy import Policy
from packshift.sources.tables import Tables

QUANTITY = "decimal(38,6)"


def _or_zero(value: Column, dtype: str = QUANTITY) -> Column:
    return F.coalesce(value, F.lit(0)).cast(dtype)


def _item_lines(stored: DataFrame, *columns: str) -> DataFrame:
    """Lines that name an item, with ``columns`` of their request; a NULL quantity is 0."""
    lines = stored.select(*columns, F.explode("lines").alias("line")).where("line.item_code IS NOT NULL")
    return lines.select(*columns, "line.item_code", _or_zero(F.col("line.quantity")).alias("quantity"))


def sent_request_audit(stored: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Per run in either table: sendings, stamps, the first finding that applies
    and the quantity that sendings after the earliest asked for again.

    Findings: sent_twice, unstamped, ok, missing (stamped with lines, but no
    request) and empty.
    """
    sendings = (
        stored.select(*RUN_KEY, "created_at", F.explode_outer("lines").alias("line"))
        .groupBy(*RUN_KEY, "created_at")
        .agg(_or_zero(F.sum("line.quantity")).alias("asked"))
    )
    sent = sendings.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("sendings"), (F.sum("asked") - F.min_by("asked", "created_at")).alias("repeated")
    )
    stamped = sync_state.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("stamps"), F.max(F.col("line_count") > 0).alias("had_lines")
    )
    finding = (
        F.when(F.col("sendings") > 1, "sent_twice")
        .when(F.col("sendings").isNotNull() & F.col("stamps").isNull(), "unstamped")
        .when(F.col("sendings").isNotNull(), "ok")
        .when(F.col("had_lines"), "missing")
        .otherwise("empty")
    )
    return sent.join(stamped, RUN_KEY, "full").select(
        *RUN_KEY,
        _or_zero(F.col("sendings"), "long").alias("sendings"),
        _or_zero(F.col("stamps"), "long").alias("stamps"),
        finding.alias("finding"),
        _or_zero(F.col("repeated")).alias("repeat_quantity"),
    )


def source_shortages(stored: DataFrame, tables: Tables) -> DataFrame:
    """Items of which a day's requests ask for more than their source received.

    All destinations and sendings add up. Copies of a receipt line count once
    and returns subtract.
    """
    item_key = ["target_date", "from_whs", "item_code"]
    requested = (
        _item_lines(stored, "request_id", "target_date", "from_whs")
        .groupBy(*item_key)
        .agg(F.count_distinct("request_id").alias("requests"), F.sum("quantity").cast(QUANTITY).alias("requested_quantity"))
    )
    days = stored.select(F.col("target_date").alias("create_date")).distinct()
    headers = tables.receipt_header.select("doc_entry", "create_date").join(days, "create_date", "left_semi")
    received = (
        within_keys(tables, headers)
        .receipt_line.select("doc_entry", "line_num", "item_code", "quantity", "whs_code")
        .join(headers, "doc_entry")
        .dropDuplicates(["doc_entry", "line_num"])
        .groupBy(F.col("create_date").alias("target_date"), F.col("whs_code").alias("from_whs"), "item_code")
        .agg(F.sum("quantity").alias("received"))
    )
    compared = requested.join(received, item_key, "left").withColumn("received_quantity", _or_zero(F.col("received")))
    return compared.where("requested_quantity > received_quantity").select(
        *item_key,
        "requests",
        "received_quantity",
        "requested_quantity",
        (F.col("requested_quantity") - F.col("received_quantity")).cast(QUANTITY).alias("shortage"),
    )


def request_line_changes(stored: DataFrame, tables: Tables, policy: Policy = Policy()) -> DataFrame:
    """Items whose lines in a run's last sending differ from what it would send now.

    The quantities of both sides are compared with their repeats, in any order:
    each distinct quantity must occur equally often.
    """
    last = stored.groupBy(*RUN_KEY).agg(F.max("created_at").alias("created_at"))
    sent = _item_lines(stored.join(last, [*RUN_KEY, "created_at"], "left_semi"), *RUN_KEY)
    rows = transfer_rows_for_runs(tables, last.select(*RUN_KEY), policy)
    current = rows.select(*RUN_KEY, "item_code", F.col("quantity").cast(QUANTITY).alias("quantity"))
    both = sent.withColumn("is_sent", F.lit(True)).unionByName(current.withColumn("is_sent", F.lit(False)))
    by_quantity = both.groupBy(*RUN_KEY, "item_code", "quantity").agg(
        F.count_if("is_sent").alias("stored"), F.count_if(~F.col("is_sent")).alias("current")
    )
    units = lambda side: F.sum(F.col("quantity") * F.col(side).cast("decimal(19,0)"))
    changes = by_quantity.groupBy(*RUN_KEY, "item_code").agg(
        F.bool_or(F.col("stored") != F.col("current")).alias("differs"),
        F.sum("stored").alias("stored_lines"),
        F.sum("current").alias("current_lines"),
        units("stored").cast(QUANTITY).alias("stored_quantity"),
        units("current").cast("decimal(38,2)").alias("current_quantity"),
    )
    return changes.where("differs").drop("differs")


def usual_quantities(receipt_line: DataFrame) -> DataFrame:
    """Exact median of each item's positive received quantities, the lower of two.

    Equal quantities are counted before they are ordered, so what an item brings
    to one task is its distinct quantities, not its lines.
    """
    counted = (
        receipt_line.where("quantity > 0")
        .select("doc_entry", "line_num", "item_code", "quantity")
        .dropDuplicates(["doc_entry", "line_num"])
        .groupBy("item_code", "quantity")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    item = Window.partitionBy("item_code")
    upto = item.orderBy("quantity").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = counted.select("item_code", "quantity", F.sum("n").over(upto).alias("upto"), F.sum("n").over(item).alias("total"))
    return placed.where("2 * upto >= total").groupBy("item_code").agg(F.min("quantity").alias("usual_quantity"))


def outsized_receipt_quantities(tables: Tables, source: str, policy: Policy = Policy(), times: int = 20) -> DataFrame:
    """Transfer rows whose received quantity is over ``times`` the item's usual one."""
    sizes = lookup_sizes(tables, policy)
    rounded = apply_rules(receipt_lines(tables, None, source), tables, policy, sizes).where(moves())
    rows = rounded.select(
        F.col("create_date").alias("target_date"),
        "doc_entry",
        "line_num",
        "item_code",
        F.col("received_qty").cast("decimal(19,6)").alias("received_qty6"),
        "quantity",
    )
    # Only known items transfer, so the item table's checked size bounds this one.
    usual = usual_quantities(tables.receipt_line).join(tables.item.select("item_code"), "item_code", "left_semi")
    joined = join_lookup(rows, usual, "item_code", broadcastable=sizes.item, salt_buckets=policy.salt_buckets)
    return joined.where(F.col("received_qty6") > times * F.col("usual_quantity")).select(
        "target_date", "doc_entry", "line_num", "item_code", "received_qty6", "usual_quantity", "quantity"
    )
