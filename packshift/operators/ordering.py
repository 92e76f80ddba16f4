"""Orderings of transfer rows and gap-free numbering within a group.

``number_rows`` numbers rows 0, 1, 2, ... inside each group without a window
over the whole group: one day or one run may hold millions of lines, and a
plain ``row_number().over(partitionBy(day))`` would sort them all in one task.
Instead the ordering is cut into buckets along a leading prefix of the sort
key (for example blocks of consecutive receipt keys). The rows are written once
to the shared checkpoint folder, bucket sizes are counted from them (a small,
map-side combined aggregate), turned into starting offsets by a running sum
over the table of bucket sizes (itself split into key ranges, see
``prefix_offsets``), and each row's number is its bucket's offset plus its rank
inside the bucket, in one shuffle of the rows. Every window spans one bucket
or one key range only, and the input is evaluated once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packshift.policy import Policy
from packshift.session import materialize

_BUCKET = "_bucket"
_OFFSET = "_offset"
_COUNT = "_count"
_RANGE = "_range"
_LOCAL = "_local"
_TOTAL = "_total"
_START = "_start"


class Ordering(NamedTuple):
    """An ordering cut for numbering.

    ``order`` is the full ordering. ``buckets`` coarsens a leading prefix of
    it. ``within`` orders rows inside one bucket: ordering by the buckets and
    then by ``within`` equals ordering by ``order``. Keys that a bucket fixes
    are left out of ``within``, so the bucket sort does not compare them
    again on every pair of rows.
    """

    order: list[Column]
    buckets: list[Column]
    within: list[Column]


def case_free(col: Column) -> Column:
    """Sort key that ignores case: full Unicode upper case, NULL as empty text."""
    return F.upper(F.coalesce(col, F.lit("")))


def doc_block(doc_entry: Column, policy: Policy = Policy()) -> Column:
    """Block of ``policy.number_bucket_docs`` consecutive receipt keys."""
    return F.floor(doc_entry / F.lit(policy.number_bucket_docs))


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    bucket_cols: list[Column],
    name: str = "position",
    offset_ranges: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Add ``name`` (BIGINT): the 0-based position of each row inside its group.

    Only rows matching ``where`` (all when None) are kept and numbered. The
    test runs on the written rows, so it reads stored columns and is never
    pushed back into the plan that produced them.

    ``order_cols`` is the full ordering. ``bucket_cols`` must be a coarsening
    of a leading prefix of it: ordering by the buckets and then by
    ``order_cols`` has to equal ordering by ``order_cols``. Rows that tie on
    every order column get consecutive numbers in an unspecified order.

    The bucket sizes become offsets by one running sum per group, or, with
    ``offset_ranges``, by ``prefix_offsets`` over that many key ranges; the
    latter costs a sampling pass but never holds a group's size table in one
    task, for groups as large as a whole day.
    """
    keyed = materialize(
        df.withColumn(_BUCKET, F.struct(*[c.alias(f"b{i}") for i, c in enumerate(bucket_cols)])), "numbering"
    )
    if where is not None:
        keyed = keyed.where(where)
    bucket = [*group_cols, _BUCKET]
    sizes = keyed.groupBy(*bucket).agg(F.count(F.lit(1)).alias(_COUNT))
    if offset_ranges:
        offsets = prefix_offsets(sizes, group_cols, _BUCKET, _COUNT, offset_ranges)
    else:
        before = Window.partitionBy(*group_cols).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        offsets = sizes.select(*bucket, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).cast("long").alias(_OFFSET))
    placed = keyed.join(offsets, bucket)
    rank = F.row_number().over(Window.partitionBy(*bucket).orderBy(*order_cols))
    return placed.withColumn(name, F.col(_OFFSET) + rank - 1).drop(_BUCKET, _OFFSET)


def prefix_offsets(sizes: DataFrame, group_cols: list[str], key: str, count: str, ranges: int) -> DataFrame:
    """Exclusive running sum of ``count`` per group in ``key`` order, as _offset.

    The size table can still be long (one row per bucket), so it is split
    into ``ranges`` contiguous key ranges: each range is summed on its own,
    the range totals (at most ``ranges`` rows per group) are summed in range
    order, and the two sums are added. No task ever holds a whole group.

    Range limits come from a random sample, so the ranged table is written
    once: both sums must see the same ranges.
    """
    ranged = materialize(
        sizes.repartitionByRange(ranges, *group_cols, key).withColumn(_RANGE, F.spark_partition_id()), "ranges"
    )
    within = Window.partitionBy(*group_cols, _RANGE).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(_LOCAL, F.coalesce(F.sum(count).over(within), F.lit(0)))
    totals = ranged.groupBy(*group_cols, _RANGE).agg(F.sum(count).alias(_TOTAL))
    earlier = Window.partitionBy(*group_cols).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*group_cols, _RANGE, F.coalesce(F.sum(_TOTAL).over(earlier), F.lit(0)).alias(_START))
    return local.join(starts, [*group_cols, _RANGE]).select(
        *group_cols, key, (F.col(_START) + F.col(_LOCAL)).cast("long").alias(_OFFSET)
    )


def source_order(policy: Policy = Policy()) -> Ordering:
    """Source order: receipt, line number, item code, in blocks of receipts."""
    order = [F.col("doc_entry"), F.col("line_num"), F.col("item_code")]
    return Ordering(order, [doc_block(F.col("doc_entry"), policy)], order)


def request_order(policy: Policy = Policy()) -> Ordering:
    """Request order.

    Destination, then item code, both ignoring case, then source order; a hot
    item is still split into blocks of receipt keys. A bucket fixes both
    case-free keys, so inside it only the source order is sorted.
    """
    to_key, item_key = case_free(F.col("to_whs")), case_free(F.col("item_code"))
    source = [F.col("doc_entry"), F.col("line_num"), F.col("item_code"), F.col("quantity")]
    return Ordering([to_key, item_key, *source], [to_key, item_key, doc_block(F.col("doc_entry"), policy)], source)


def sort_source_order(
    rows: DataFrame, group_cols: list[str], policy: Policy = Policy(), offset_ranges: int | None = 64
) -> DataFrame:
    """Number transfer rows per group (such as a whole day) in source order."""
    ordering = source_order(policy)
    return number_rows(rows, group_cols, ordering.within, ordering.buckets, "position", offset_ranges)


def sort_request_order(
    rows: DataFrame, group_cols: list[str], policy: Policy = Policy(), offset_ranges: int | None = 64
) -> DataFrame:
    """Number transfer rows per group (such as a whole day) in request order."""
    ordering = request_order(policy)
    return number_rows(rows, group_cols, ordering.within, ordering.buckets, "position", offset_ranges)
