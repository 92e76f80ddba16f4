"""Purchasing pack sizes and the pack rounding rule.

An item is bought in units listed in ``item_uom`` with the purchasing type. A
unit whose code contains the inner marker is an inner pack, one containing
the outer marker an outer pack (a code may be both). The pack size of a class
is the largest base quantity over every conversion row of every unit of that
class, cut to an integer; a missing or non-positive size means 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.functions.numeric import narrow_to_int, round_up_to
from packshift.operators.joins import join_small
from packshift.policy import Policy


def uom_pack_classes(uom: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """One row per unit: whether its code marks an inner and/or an outer pack.

    Matching is case-sensitive; a NULL code is neither.
    """
    code = F.col("uom_code")
    return uom.select(
        "uom_entry",
        "uom_code",
        F.coalesce(code.contains(policy.inner_marker), F.lit(False)).alias("is_inner"),
        F.coalesce(code.contains(policy.outer_marker), F.lit(False)).alias("is_outer"),
    )


def _default_pack(size: Column) -> Column:
    return F.when(size > 0, size).otherwise(F.lit(1)).cast("int")


def pack_sizes(
    item_uom: DataFrame,
    uom: DataFrame,
    uom_conversion: DataFrame,
    policy: Policy = Policy(),
    small_uom: bool = False,
    small_conversion: bool = False,
) -> DataFrame:
    """Inner and outer pack size per item that has purchasing units.

    One aggregate by item code computes both classes (instead of one lookup
    per class), partially aggregated before the shuffle. Repeated unit rows
    change nothing because the aggregate is a maximum. Items without any
    purchasing pack unit are absent; see ``item_pack_sizes`` for the defaults.
    """
    classes = uom_pack_classes(uom, policy).where(F.col("is_inner") | F.col("is_outer")).drop("uom_code")
    conversions = uom_conversion.select("uom_entry", F.coalesce(F.col("base_qty"), F.lit(0)).alias("size"))
    units = item_uom.where(F.col("uom_type") == policy.purchase_uom_type).select("item_code", "uom_entry")
    sized = join_small(
        join_small(units, classes, "uom_entry", broadcastable=small_uom),
        conversions,
        "uom_entry",
        broadcastable=small_conversion,
    )
    agg = sized.groupBy("item_code").agg(
        F.max(F.when(F.col("is_inner"), F.col("size"))).alias("inner_max"),
        F.max(F.when(F.col("is_outer"), F.col("size"))).alias("outer_max"),
    )
    return agg.select(
        "item_code",
        _default_pack(narrow_to_int(F.col("inner_max"), policy.narrowing)).alias("inner_pack"),
        _default_pack(narrow_to_int(F.col("outer_max"), policy.narrowing)).alias("outer_pack"),
    )


def item_pack_sizes(
    item: DataFrame,
    item_uom: DataFrame,
    uom: DataFrame,
    uom_conversion: DataFrame,
    policy: Policy = Policy(),
    small_uom: bool = False,
    small_conversion: bool = False,
) -> DataFrame:
    """Inner and outer pack size of every item row, 1 where it has none."""
    sizes = pack_sizes(item_uom, uom, uom_conversion, policy, small_uom, small_conversion)
    return item.select("item_code").join(sizes, "item_code", "left").select(
        "item_code",
        F.coalesce(F.col("inner_pack"), F.lit(1)).alias("inner_pack"),
        F.coalesce(F.col("outer_pack"), F.lit(1)).alias("outer_pack"),
    )


def pack_rounding(calc: Column, inner: Column, outer: Column, policy: Policy = Policy()) -> tuple[Column, Column]:
    """(quantity, pack_rule) for an allocated quantity and its pack sizes.

    Non-positive quantities give 0 ('none'). With no real inner pack (inner 1)
    and an outer pack above 1, a quantity whose rounded-up unit count is
    strictly above 7/10 of an outer pack rounds up to whole outer packs
    ('outer'); the test looks at the whole quantity, not the remainder.
    Everything else rounds up to whole inner packs ('inner').
    """
    units = F.ceil(calc)
    promote = (
        (inner == 1)
        & (outer > 1)
        & (units * policy.promote_denominator > outer.cast("long") * policy.promote_numerator)
    )
    quantity = (
        F.when(calc <= 0, F.lit(0))
        .when(promote, round_up_to(calc, outer))
        .otherwise(round_up_to(calc, inner))
        .cast("decimal(19,2)")
    )
    rule = F.when(calc <= 0, F.lit("none")).when(promote, F.lit("outer")).otherwise(F.lit("inner"))
    return quantity, rule
