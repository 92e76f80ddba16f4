"""The transfer query: receipt lines to pack-rounded transfer rows.

Plan shape (all built-in operators, no Python in the row path)::

    receipt_line (whs filter pushed to the scan)
      JOIN receipt_header (day filter pushed to the scan)  -- broadcast when the needed headers
                                                              are checked few, else shuffle on doc_entry
      JOIN item profile                                    -- broadcast when checked small,
                                                              else salted shuffle on item_code
      -> factor, exact allocation, pack rounding           -- one codegen stage

The item profile (item + group + pack sizes, one row per item) is small next to
the receipt lines, so the lines never shuffle by item code and a hot item
costs nothing extra.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.functions.numeric import narrow
from packshift.operators.allocation import LookupSizes, allocated, item_profile, lookup_sizes
from packshift.operators.joins import join_lookup
from packshift.operators.packs import pack_rounding
from packshift.policy import Policy
from packshift.sources.tables import Tables

TRANSFER_COLUMNS = [
    "doc_entry",
    "line_num",
    "item_code",
    "quantity",
    "from_whs",
    "to_whs",
    "received_qty",
    "factor_used",
]

SOURCE_ORDER = ["doc_entry", "line_num", "item_code"]


def _as_date(day: dt.date | str):
    return F.lit(str(day)).cast("date")


def day_headers(tables: Tables, day: dt.date | str | None = None, header_cols: list[str] = ()) -> DataFrame:
    """Receipt keys and days (plus ``header_cols``), of one day when given."""
    header = tables.receipt_header.select("doc_entry", "create_date", *header_cols)
    if day is not None:
        header = header.where(F.col("create_date") == _as_date(day))
    return header


def within_keys(tables: Tables, headers: DataFrame) -> Tables:
    """``tables`` with receipt lines cut to the range of receipt keys in ``headers``.

    Receipt keys mostly rise with time, so the range bounds the part of the line
    table that holds the lines of these receipts, and it reaches the scan.
    """
    keys = headers.agg(F.min("doc_entry").alias("low"), F.max("doc_entry").alias("high")).first()
    return replace(tables, receipt_line=tables.receipt_line.where(F.col("doc_entry").between(keys["low"], keys["high"])))


def receipt_lines(
    tables: Tables,
    day: dt.date | str | None = None,
    source: str | None = None,
    header_cols: list[str] = (),
    how: str = "inner",
    headers_small: bool = False,
) -> DataFrame:
    """Receipt lines joined to their receipt header (lines without one drop out).

    ``day`` keeps receipts created that day and ``source`` lines received at
    that warehouse (exact match: case and spaces matter); both filters reach
    the Parquet scans. ``header_cols`` carries more header columns along;
    ``how="left"`` keeps lines whose header is missing (with NULL header
    columns), for reports about them. With ``headers_small`` (a checked
    bound) the headers are broadcast and the lines never shuffle.
    """
    header = day_headers(tables, day, header_cols)
    lines = tables.receipt_line.select("doc_entry", "line_num", "item_code", "quantity", "whs_code")
    if source is not None:
        lines = lines.where(F.col("whs_code") == F.lit(source))
    return lines.join(F.broadcast(header) if headers_small else header, "doc_entry", how)


def apply_rules(
    lines: DataFrame,
    tables: Tables,
    policy: Policy = Policy(),
    sizes: LookupSizes | None = None,
    keep_unmatched: bool = False,
) -> DataFrame:
    """Attach the item profile and evaluate every rule on each line.

    Adds override_pct, markup_pct, factor, received_qty (six decimals, NULL as
    0), calc_qty, inner_pack, outer_pack, quantity and pack_rule. Lines whose
    item or group is missing drop out, unless ``keep_unmatched`` keeps them
    with ``item_found`` and ``group_found`` flags for reports. Callers keep
    the lines that ``moves()`` as their query requires.
    """
    sizes = sizes or lookup_sizes(tables, policy)
    profile = item_profile(tables, policy, sizes).withColumn("item_found", F.lit(True))
    if not keep_unmatched:
        profile = profile.where("group_found")
    joined = join_lookup(
        lines,
        profile,
        "item_code",
        broadcastable=sizes.item,
        salt_buckets=policy.salt_buckets,
        how="left" if keep_unmatched else "inner",
    )
    if keep_unmatched:
        joined = joined.withColumn("item_found", F.coalesce(F.col("item_found"), F.lit(False))).withColumn(
            "group_found", F.coalesce(F.col("group_found"), F.lit(False))
        )
    return with_quantities(joined, policy)


def with_quantities(lines: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Evaluate allocation and pack rounding on lines that have their factor,
    inner_pack and outer_pack."""
    received, calc = allocated(F.col("quantity"), F.col("factor"), policy)
    with_calc = lines.withColumn("received_qty", received).withColumn(
        "calc_qty", F.when(F.col("factor") > 0, calc)
    )
    quantity, rule = pack_rounding(F.col("calc_qty"), F.col("inner_pack"), F.col("outer_pack"), policy)
    return with_calc.withColumn("quantity", quantity).withColumn("pack_rule", rule)


def moves() -> Column:
    """Lines that transfer: a factor above 0 and a positive rounded quantity.

    Pack sizes are at least 1, so the rounded quantity is positive exactly
    when calc_qty is. Testing calc_qty gives the same rows, and when the
    optimizer pushes this filter into the item join it carries only the
    allocation there, not the pack rounding, which the projection above the
    join then computes once for the surviving lines.
    """
    return (F.col("factor") > 0) & (F.col("calc_qty") > 0)


def to_transfer_rows(
    rounded: DataFrame,
    from_whs: Column | str,
    to_whs: Column | str,
    policy: Policy = Policy(),
    keep: list[str] = (),
) -> DataFrame:
    """Keep lines with a factor and a positive quantity, in transfer-row form.

    ``from_whs`` and ``to_whs`` are warehouse codes or columns; ``keep`` lists
    extra leading columns to carry along (such as target_date).
    """
    from_col = F.lit(from_whs) if isinstance(from_whs, str) else from_whs
    to_col = F.lit(to_whs) if isinstance(to_whs, str) else to_whs
    return rounded.where(moves()).select(
        *keep,
        "doc_entry",
        "line_num",
        "item_code",
        "quantity",
        from_col.alias("from_whs"),
        to_col.alias("to_whs"),
        narrow(F.col("received_qty"), 19, 2, policy.narrowing).alias("received_qty"),
        F.col("factor").alias("factor_used"),
    )


def transfer_rows(
    tables: Tables,
    day: dt.date | str,
    source: str | None = None,
    destination: str | None = None,
    policy: Policy = Policy(),
) -> DataFrame:
    """What moves from ``source`` to ``destination`` for receipts entered on ``day``.

    One row per surviving receipt line (copies stay copies, equal items are
    never merged), ordered by receipt, line number and item code.
    """
    source = policy.source_whs if source is None else source
    destination = policy.destination_whs if destination is None else destination
    sizes = lookup_sizes(tables, policy, headers=day_headers(tables, day))
    lines = receipt_lines(within_keys(tables, day_headers(tables, day)), day, source, headers_small=sizes.headers)
    rounded = apply_rules(lines, tables, policy, sizes)
    return (
        to_transfer_rows(rounded, source, destination, policy)
        .select(*TRANSFER_COLUMNS)
        .orderBy(*SOURCE_ORDER)
    )


def transfer_rows_all_dates(
    tables: Tables,
    source: str | None = None,
    destination: str | None = None,
    policy: Policy = Policy(),
) -> DataFrame:
    """Backfill: transfer rows of every receipt day at once, with target_date.

    Equal to running ``transfer_rows`` day by day: every rule is per line, so
    the days share one scan, one join and one pass.
    """
    source = policy.source_whs if source is None else source
    destination = policy.destination_whs if destination is None else destination
    lines = receipt_lines(tables, None, source).withColumnRenamed("create_date", "target_date")
    rounded = apply_rules(lines, tables, policy)
    return to_transfer_rows(rounded, source, destination, policy, keep=["target_date"]).select(
        "target_date", *TRANSFER_COLUMNS
    )


def transfer_rows_by_route_day(tables: Tables, routes: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Transfer rows of every receipt day on every route (from_whs, to_whs) in ``routes``.

    The rules do not depend on the destination, so they run once per line; the
    rows then meet the routes that start at their warehouse.
    """
    routes = routes.select("from_whs", "to_whs").distinct()
    sources = routes.select(F.col("from_whs").alias("whs_code")).distinct()
    lines = receipt_lines(tables).join(sources, "whs_code", "left_semi").withColumnRenamed("create_date", "target_date")
    rounded = apply_rules(lines, tables, policy)
    rows = to_transfer_rows(rounded, F.col("whs_code"), F.lit(None).cast("string"), policy, keep=["target_date"])
    return rows.drop("to_whs").join(routes, "from_whs").select("target_date", *TRANSFER_COLUMNS)
