"""Reports on the allocation: where lines go, and where they drop out.

Every report is one pass over the rule-evaluated lines followed by an
aggregate or a filter; aggregates are partial before the shuffle, so a hot
item or a busy day costs one row per task, not one task for all its lines.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packshift.operators.allocation import LookupSizes, item_profile, lookup_sizes
from packshift.plans.runs import bind_runs, run_headers
from packshift.plans.transfer import apply_rules, moves, receipt_lines, to_transfer_rows, within_keys
from packshift.policy import Policy
from packshift.sources.tables import Tables

RUN_KEY = ["target_date", "from_whs", "to_whs"]


def enriched_receipt_lines(tables: Tables, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Every line with its receipt day, item and group, before any rule."""
    lines = receipt_lines(tables)
    rounded = apply_rules(lines, tables, policy, sizes)
    return rounded.select(
        "doc_entry",
        "line_num",
        "item_code",
        "create_date",
        "whs_code",
        "received_qty",
        "markup_pct",
        "override_pct",
    )


def line_factors(tables: Tables, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Lines with the chosen allocation percentage; only factors above 0."""
    rounded = apply_rules(receipt_lines(tables), tables, policy, sizes)
    return rounded.where(F.col("factor") > 0).select(
        "doc_entry", "line_num", "item_code", "create_date", "whs_code", "received_qty", "factor"
    )


def allocated_quantities(tables: Tables, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Lines with the unrounded quantity to move, exact to six decimals."""
    rounded = apply_rules(receipt_lines(tables), tables, policy, sizes)
    return rounded.where(F.col("factor") > 0).select(
        "doc_entry", "line_num", "item_code", "create_date", "whs_code", "received_qty", "factor", "calc_qty"
    )


def rounded_quantities(tables: Tables, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Lines with pack sizes, the pack-rounded quantity and the rule used."""
    rounded = apply_rules(receipt_lines(tables), tables, policy, sizes)
    return rounded.where(F.col("factor") > 0).select(
        "doc_entry",
        "line_num",
        "item_code",
        "create_date",
        "whs_code",
        "calc_qty",
        "inner_pack",
        "outer_pack",
        "quantity",
        "pack_rule",
    )


def allocation_funnel(tables: Tables, source: str, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Per receipt day at ``source``: lines reaching each stage and rounding branch."""
    lines = receipt_lines(tables, None, source)
    rounded = apply_rules(lines, tables, policy, sizes, keep_unmatched=True)
    joined = F.col("group_found")
    has_factor = joined & F.coalesce(F.col("factor") > 0, F.lit(False))
    moved = has_factor & (F.col("quantity") > 0)
    inner, outer, rule = F.col("inner_pack"), F.col("outer_pack"), F.col("pack_rule")
    out = rounded.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(joined).alias("joined"),
        F.count_if(joined & ~has_factor).alias("no_factor"),
        F.count_if(has_factor & (F.col("quantity") <= 0)).alias("no_quantity"),
        F.count_if(moved & (inner == 1) & (outer == 1)).alias("single_units"),
        F.count_if(moved & (inner == 1) & (outer > 1) & (rule == "inner")).alias("below_outer"),
        F.count_if(moved & (inner > 1)).alias("inner_packs"),
        F.count_if(moved & (rule == "outer")).alias("outer_packs"),
        F.count_if(moved).alias("transfer_rows"),
        F.coalesce(F.sum(F.when(moved, F.col("quantity"))), F.lit(0)).cast("decimal(38,2)").alias("total_quantity"),
    )
    return out.select(
        "create_date",
        *[
            F.col(c).cast("long").alias(c)
            for c in [
                "received",
                "joined",
                "no_factor",
                "no_quantity",
                "single_units",
                "below_outer",
                "inner_packs",
                "outer_packs",
                "transfer_rows",
            ]
        ],
        "total_quantity",
    )


def excluded_receipt_lines(tables: Tables, source: str, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Lines at ``source`` that produce no transfer row, with the first reason."""
    lines = receipt_lines(tables, None, source, how="left")
    rounded = apply_rules(lines, tables, policy, sizes, keep_unmatched=True)
    has_factor = F.coalesce(F.col("factor") > 0, F.lit(False))
    reason = (
        F.when(F.col("create_date").isNull(), F.lit("no_header"))
        .when(~F.col("item_found"), F.lit("no_item"))
        .when(~F.col("group_found"), F.lit("no_group"))
        .when(~has_factor, F.lit("no_factor"))
        .when(F.col("quantity") <= 0, F.lit("no_quantity"))
    )
    return (
        rounded.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("doc_entry", "line_num", "item_code", "create_date", "reason")
    )


def overallocated_lines(tables: Tables, source: str, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Transfer rows moving more than was received (full six-decimal precision)."""
    lines = receipt_lines(tables, None, source).withColumnRenamed("create_date", "target_date")
    rounded = apply_rules(lines, tables, policy, sizes)
    moved = rounded.where(moves())
    return moved.where(F.col("quantity") > F.col("received_qty")).select(
        "target_date",
        "doc_entry",
        "line_num",
        "item_code",
        F.col("received_qty").alias("received_qty6"),
        "quantity",
        (F.col("quantity") - F.col("received_qty")).cast("decimal(20,6)").alias("excess"),
    )


def outer_pack_promotions(tables: Tables, source: str, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Lines rounded up to outer packs, and the units the promotion added."""
    rounded = apply_rules(receipt_lines(tables, None, source), tables, policy, sizes)
    return rounded.where((F.col("factor") > 0) & (F.col("pack_rule") == "outer")).select(
        "create_date",
        "doc_entry",
        "line_num",
        "item_code",
        "calc_qty",
        "outer_pack",
        "quantity",
        (F.col("quantity") - F.ceil(F.col("calc_qty"))).cast("decimal(20,2)").alias("added_units"),
    )


def item_allocation_profile(tables: Tables, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Per item: group found, percentage, pack sizes and whether it can transfer."""
    profile = item_profile(tables, policy, sizes)
    return profile.select(
        "item_code",
        "group_found",
        "factor",
        (F.col("group_found") & F.coalesce(F.col("factor") > 0, F.lit(False))).alias("eligible"),
        "inner_pack",
        "outer_pack",
    )


def zero_override_impact(tables: Tables, source: str, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Transfer rows that exist only because an override of 0 falls back to
    the group markup; the documented rule would drop them."""
    fallback = policy.with_(zero_override="fallback")
    lines = receipt_lines(tables, None, source).withColumnRenamed("create_date", "target_date")
    rounded = apply_rules(lines, tables, fallback, sizes)
    return rounded.where(
        (F.col("override_pct") == 0) & moves()
    ).select(
        "target_date",
        "doc_entry",
        "line_num",
        "item_code",
        "markup_pct",
        F.col("quantity").alias("quantity_fallback"),
    )


def cancelled_receipt_transfers(tables: Tables, source: str, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Transfer rows whose receipt is cancelled or still open (status ignored)."""
    lines = receipt_lines(tables, None, source, header_cols=["canceled", "doc_status"]).withColumnRenamed(
        "create_date", "target_date"
    )
    rounded = apply_rules(lines, tables, policy, sizes)
    flagged = (F.col("canceled") != "N") | (F.col("doc_status") != "C")
    return rounded.where(moves() & flagged).select(
        "target_date", "doc_entry", "line_num", "item_code", "quantity", "canceled", "doc_status"
    )


def transfer_records(rows: DataFrame) -> DataFrame:
    """Transfer rows as plain records with float numbers (NULL as 0)."""
    def as_float(name: str):
        return F.coalesce(F.col(name), F.lit(0)).cast("double")

    records = rows.select(
        "target_date",
        F.col("item_code").alias("ItemCode"),
        as_float("quantity").alias("Quantity"),
        F.col("from_whs").alias("FromWarehouseCode"),
        F.col("to_whs").alias("WarehouseCode"),
        as_float("received_qty").alias("ReceivedQty"),
        as_float("factor_used").alias("FactorUsed"),
    )
    return records.where(F.col("Quantity") > 0)


def transfer_totals_by_run(runs: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run: lines, distinct items and units to move; empty runs show zeros."""
    totals = rows.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("item_code").alias("distinct_items"),
        F.sum("quantity").alias("total_quantity"),
    )
    return runs.select(*RUN_KEY).join(totals, RUN_KEY, "left").select(
        *RUN_KEY,
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.coalesce(F.col("distinct_items"), F.lit(0)).cast("long").alias("distinct_items"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("decimal(38,2)").alias("total_quantity"),
    )


def item_transfer_totals(rows: DataFrame) -> DataFrame:
    """Per item over all days: lines, days, units, first and last day.

    Count, sum, min and max combine per task before the shuffle, and the
    distinct day count is planned as a two-level aggregate over (item, day),
    so the hot item never gathers its lines in one task.
    """
    return rows.groupBy("item_code").agg(
        F.count(F.lit(1)).cast("long").alias("line_count"),
        F.count_distinct("target_date").cast("long").alias("days"),
        F.sum("quantity").cast("decimal(38,2)").alias("total_quantity"),
        F.min("target_date").alias("first_date"),
        F.max("target_date").alias("last_date"),
    )



def late_transfer_rows(tables: Tables, stamped: DataFrame, policy: Policy) -> DataFrame:
    """Transfer rows whose receipt reached the extract after their run's last
    stamp (``stamped`` has RUN_KEY and written_at), with target_date.

    Receipts exported before any stamp of their day are left out first, so only
    lines near late receipts are read.
    """
    keys = stamped.select(*RUN_KEY)
    first = stamped.groupBy(F.col("target_date").alias("create_date")).agg(F.min("written_at").alias("first_stamp"))
    headers = tables.receipt_header.join(first, "create_date").where("exported_at > first_stamp")
    tables = replace(tables, receipt_header=headers)
    sizes = lookup_sizes(tables, policy, keys, run_headers(tables, keys))
    needed = within_keys(tables, run_headers(tables, keys, sizes.runs))
    bound = bind_runs(needed, keys, sizes.runs, header_cols=["exported_at"], headers_small=sizes.headers)
    late = bound.join(stamped.select(*RUN_KEY, "written_at"), RUN_KEY).where("exported_at > written_at")
    rounded = apply_rules(late.drop("exported_at", "written_at"), tables, policy, sizes)
    return to_transfer_rows(rounded, F.col("from_whs"), F.col("to_whs"), policy, keep=["target_date"])


def late_receipts(tables: Tables, stamped: DataFrame, policy: Policy) -> DataFrame:
    """Per stamped run, how much its late transfer rows are: what a rerun would
    add. Runs without late lines do not appear."""
    late = late_transfer_rows(tables, stamped, policy)
    return late.groupBy(*RUN_KEY).agg(
        F.count_distinct("doc_entry").cast("long").alias("late_receipts"),
        F.count(F.lit(1)).cast("long").alias("late_lines"),
        F.sum("quantity").cast("decimal(38,2)").alias("late_quantity"),
    )


def daily_transfer_summary(rows: DataFrame) -> DataFrame:
    """Per receipt day: receipts, lines, items, received and transferred units."""
    return rows.groupBy("target_date").agg(
        F.count_distinct("doc_entry").cast("long").alias("receipts"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("item_code").cast("long").alias("items"),
        F.sum("received_qty").cast("decimal(38,2)").alias("received_units"),
        F.sum("quantity").cast("decimal(38,2)").alias("transfer_units"),
    )


def supplier_transfer_share(tables: Tables, source: str, policy: Policy, sizes: LookupSizes) -> DataFrame:
    """Per supplier: lines and units received at ``source`` and how much of it
    the transfer sends on. Suppliers are heavily skewed; every sum is
    combined per task before the shuffle, so the largest supplier costs one
    row per task."""
    lines = receipt_lines(tables, None, source, header_cols=["card_code"])
    rounded = apply_rules(lines, tables, policy, sizes, keep_unmatched=True)
    moved = F.col("group_found") & F.coalesce(F.col("factor") > 0, F.lit(False)) & (F.col("quantity") > 0)
    return rounded.groupBy("card_code").agg(
        F.count(F.lit(1)).cast("long").alias("received_lines"),
        F.count_if(moved).cast("long").alias("transfer_lines"),
        F.sum("received_qty").cast("decimal(38,6)").alias("received_units"),
        F.coalesce(F.sum(F.when(moved, F.col("quantity"))), F.lit(0)).cast("decimal(38,2)").alias("transfer_units"),
    )
