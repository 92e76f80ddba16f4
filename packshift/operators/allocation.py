"""Allocation rule: which percentage of a received line is transferred.

The percentage (factor) is a property of the item: its own override when
positive, else its group's markup. It is therefore computed once per item in
an *item profile* (item, group and pack sizes folded into one row per item),
and receipt lines pick it up with a single lookup join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.functions.numeric import narrow, percent_of
from packshift.operators.joins import bounded_row_counts, join_small
from packshift.operators.packs import pack_sizes
from packshift.policy import Policy
from packshift.schemas import MEASURE
from packshift.sources.tables import Tables


@dataclass(frozen=True)
class LookupSizes:
    """Which lookup tables are small enough to broadcast (checked, not assumed)."""

    item: bool = False
    item_group: bool = False
    uom: bool = False
    uom_conversion: bool = False
    runs: bool = False
    headers: bool = False


def lookup_sizes(
    tables: Tables,
    policy: Policy = Policy(),
    runs: DataFrame | None = None,
    headers: DataFrame | None = None,
) -> LookupSizes:
    """Check every lookup table against ``policy.max_broadcast_rows`` in one job.

    ``headers`` are the receipt headers a job actually needs (one day's, or
    the requested runs' days); when they are few, lines join them by
    broadcast and never shuffle.
    """
    frames = {
        "item": tables.item,
        "item_group": tables.item_group,
        "uom": tables.uom,
        "uom_conversion": tables.uom_conversion,
    }
    if runs is not None:
        frames["runs"] = runs
    if headers is not None:
        frames["headers"] = headers
    return LookupSizes(**bounded_row_counts(frames, policy.max_broadcast_rows))


def choose_factor(override: Column, markup: Column, policy: Policy = Policy()) -> Column:
    """The item override when above 0, else the group markup (NULL as 0).

    With ``zero_override="exclude"`` an override of exactly 0 gives no factor,
    which drops the item; NULL and negative overrides still fall back.
    """
    fallback = F.coalesce(markup, F.lit(0).cast(MEASURE))
    factor = F.when(override > 0, override).otherwise(fallback)
    if policy.zero_override == "exclude":
        factor = F.when(override == 0, F.lit(None).cast(MEASURE)).otherwise(factor)
    return factor.cast(MEASURE)


def item_profile(tables: Tables, policy: Policy = Policy(), sizes: LookupSizes = LookupSizes()) -> DataFrame:
    """One row per item: override, markup, factor, packs and whether its group exists.

    ``factor`` is the override when above 0, else the group markup (NULL as
    0); it is NULL when the group is missing and the override is not above 0.
    Items without a group never transfer (``group_found`` is false), even with
    a positive override; the transfer path filters them out.
    """
    items = tables.item.select("item_code", "group_code", "override_pct")
    groups = tables.item_group.select(
        "group_code", F.coalesce(F.col("markup_pct"), F.lit(0).cast(MEASURE)).alias("markup_pct"), F.lit(True).alias("group_found")
    )
    grouped = join_small(items, groups, "group_code", "left", broadcastable=sizes.item_group)
    packs = pack_sizes(tables.item_uom, tables.uom, tables.uom_conversion, policy, sizes.uom, sizes.uom_conversion)
    found = F.coalesce(F.col("group_found"), F.lit(False))
    factor = choose_factor(F.col("override_pct"), F.col("markup_pct"), policy)
    return grouped.join(packs, "item_code", "left").select(
        "item_code",
        "group_code",
        "override_pct",
        "markup_pct",
        found.alias("group_found"),
        F.when(found | (F.col("override_pct") > 0), factor).alias("factor"),
        F.coalesce(F.col("inner_pack"), F.lit(1)).alias("inner_pack"),
        F.coalesce(F.col("outer_pack"), F.lit(1)).alias("outer_pack"),
    )


def allocated(quantity: Column, factor: Column, policy: Policy = Policy()) -> tuple[Column, Column]:
    """(received_qty, calc_qty): the received quantity with NULL as 0, and the
    factor's percentage of it, narrowed to six decimals."""
    received = F.coalesce(quantity, F.lit(0)).cast(MEASURE)
    return received, narrow(percent_of(received, factor), 19, 6, policy.narrowing)
