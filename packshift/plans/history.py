"""Transfer rows of past receipt days at the percentages that applied then.

The change logs say what an item's or a group's settings were after each change.
They become periods of days, at most one per day with a change, and a receipt line
picks up the period that holds its receipt day. Lines are read and joined once,
whatever the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packshift.functions.dates import instant_to_utc_wall_clock, local_wall_clock
from packshift.operators.allocation import choose_factor
from packshift.operators.joins import bounded_row_counts, join_lookup
from packshift.operators.packs import pack_sizes
from packshift.plans.transfer import TRANSFER_COLUMNS, receipt_lines, to_transfer_rows, with_quantities
from packshift.policy import Policy
from packshift.sources.tables import Tables

FIRST_DAY = "0001-01-01"
LAST_DAY = "9999-12-31"


def settings_by_period(changes: DataFrame, key: str, settings: list[str], zone: str) -> DataFrame:
    """Each key's settings with the days, valid_from to valid_to, on which they applied.

    A day has the settings of its end, by the last change before midnight in
    ``zone``. Days before the first change have what that change set. Among
    changes at one instant the greatest change_id counts.
    """
    local_day = F.to_date(local_wall_clock(instant_to_utc_wall_clock(F.col("changed_at")), zone))
    state = F.struct(*settings)
    daily = changes.groupBy(key, local_day.alias("day")).agg(
        F.min_by(state, F.struct("changed_at", -F.col("change_id"))).alias("opening"),
        F.max_by(state, F.struct("changed_at", "change_id")).alias("closing"),
    )
    days = Window.partitionBy(key).orderBy("day")
    neighbours = daily.withColumn("next", F.lead("day").over(days)).withColumn("is_first", F.lag("day").over(days).isNull())

    def period(start, end, state):
        return F.struct(start.cast("date").alias("valid_from"), end.cast("date").alias("valid_to"), state.alias("state"))

    before = period(F.lit(FIRST_DAY), F.date_sub("day", 1), F.col("opening"))
    since = period(F.col("day"), F.coalesce(F.date_sub("next", 1), F.lit(LAST_DAY).cast("date")), F.col("closing"))
    periods = F.when(F.col("is_first"), F.array(before, since)).otherwise(F.array(since))
    return neighbours.select(key, F.inline(periods)).select(key, "valid_from", "valid_to", "state.*")


def transfer_rows_at_old_percentages(
    tables: Tables, item_change: DataFrame, group_change: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Transfer rows of every receipt day with the settings of that day.

    An item transfers on days before it was deleted, and not while it is deleted.
    Lines of items or groups that no change names drop out. Pack sizes are today's.
    """
    small = bounded_row_counts(
        {"item": item_change, "group": group_change, "uom": tables.uom, "conversion": tables.uom_conversion},
        policy.max_broadcast_rows // 2,  # a change gives up to two periods
    )
    packs = pack_sizes(tables.item_uom, tables.uom, tables.uom_conversion, policy, small["uom"], small["conversion"])
    items = settings_by_period(item_change, "item_code", ["change_type", "group_code", "override_pct"], policy.zone)
    items = items.where("change_type <> 'D'").drop("change_type").join(packs, "item_code", "left")
    items = items.fillna(1, ["inner_pack", "outer_pack"])
    groups = settings_by_period(group_change, "group_code", ["markup_pct"], policy.zone)

    def on_its_day(lines: DataFrame, periods: DataFrame, key: str, broadcastable: bool) -> DataFrame:
        joined = join_lookup(lines, periods, key, broadcastable=broadcastable, salt_buckets=policy.salt_buckets)
        return joined.where(F.col("target_date").between(F.col("valid_from"), F.col("valid_to"))).drop("valid_from", "valid_to")

    lines = receipt_lines(tables, None, policy.source_whs).withColumnRenamed("create_date", "target_date")
    lines = on_its_day(lines, items, "item_code", small["item"])
    lines = on_its_day(lines, groups, "group_code", small["group"])
    factor = choose_factor(F.col("override_pct"), F.col("markup_pct"), policy)
    rounded = with_quantities(lines.withColumn("factor", factor), policy)
    rows = to_transfer_rows(rounded, policy.source_whs, policy.destination_whs, policy, keep=["target_date"])
    return rows.select("target_date", *TRANSFER_COLUMNS)
