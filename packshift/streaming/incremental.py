"""Incremental job: add transfer rows for receipts exported since the last run.

Each run handles the receipts exported after the last recorded cut-off, up to
its own, and appends their transfer rows tagged ``new_in_run``. The start comes
from what is stored, never from the caller's list of cut-offs, so a changed list
neither skips nor repeats a receipt. The export-time window and the range of
receipt keys in it reach the Parquet scans. Receipts exported late stretch that range
over much of the table, so lines of other receipts are left out before any shuffle.

Every run is safe to repeat. Its rows go into a folder of their own, and only the
record written afterwards, with the run's cut-off, makes it count as done and its
rows readable. What a stopped run left behind is never read; the next start does
that run anew, and repeating a finished run adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from packshift.operators.allocation import LookupSizes, lookup_sizes
from packshift.operators.joins import mark_possible
from packshift.plans.transfer import TRANSFER_COLUMNS, apply_rules, to_transfer_rows, within_keys
from packshift.policy import Policy
from packshift.sinks.runs import RunTables
from packshift.sources.tables import Tables

def period_cutoffs(receipt_header: DataFrame, months: int = 1) -> list[datetime]:
    """Month starts every ``months`` months after the earliest export, through
    the first one after the latest export, so the last run covers all.

    Instants are naive datetimes in the Python process's clock, the same
    convention PySpark uses to collect and to pass timestamp literals.
    """
    bounds = receipt_header.agg(F.min("exported_at").alias("lo"), F.max("exported_at").alias("hi")).first()
    if bounds["lo"] is None:
        return []
    hi = bounds["hi"]
    year, month = bounds["lo"].year, bounds["lo"].month
    cutoffs: list[datetime] = []
    while not cutoffs or cutoffs[-1] <= hi:
        index = year * 12 + (month - 1) + months
        year, month = index // 12, index % 12 + 1
        cutoffs.append(datetime(year, month, 1))
    return cutoffs


def rows_exported_between(
    tables: Tables,
    after: datetime | None,
    upto: datetime,
    policy: Policy = Policy(),
    sizes: LookupSizes | None = None,
) -> DataFrame:
    """Transfer rows (all days, default route) of receipts exported in (after, upto]."""
    header = tables.receipt_header.select("doc_entry", "create_date", "exported_at")
    window = F.col("exported_at") <= F.lit(upto)
    if after is not None:
        window = window & (F.col("exported_at") > F.lit(after))
    header = header.where(window).select("doc_entry", F.col("create_date").alias("target_date"))
    lines = within_keys(tables, header).receipt_line.where(F.col("whs_code") == F.lit(policy.source_whs)).select(
        "doc_entry", "line_num", "item_code", "quantity"
    )
    lines = mark_possible(lines, header, "doc_entry", "maybe_new").where("maybe_new").drop("maybe_new")
    rounded = apply_rules(lines.join(header, "doc_entry"), tables, policy, sizes or lookup_sizes(tables, policy))
    return to_transfer_rows(rounded, policy.source_whs, policy.destination_whs, policy, keep=["target_date"]).select(
        "target_date", *TRANSFER_COLUMNS
    )


def last_cutoff(runs: RunTables) -> tuple[int, datetime | None]:
    """The last finished run and the cut-off up to which receipts are handled."""
    finished = runs.finished()
    return (finished[-1].number, datetime.fromisoformat(finished[-1].note)) if finished else (0, None)


def run_upto(
    tables: Tables, cutoff: datetime, runs: RunTables, policy: Policy = Policy(), sizes: LookupSizes | None = None
) -> bool:
    """Handle receipts exported since the last run, up to ``cutoff``.

    False when none can be new, or when another job finished this run first.
    """
    last, after = last_cutoff(runs)
    if after is not None and cutoff <= after:
        return False
    folder = runs.new_folder(last + 1)
    rows = rows_exported_between(tables, after, cutoff, policy, sizes)
    rows.withColumn("new_in_run", F.lit(last + 1)).write.parquet(f"{folder}/rows")
    return runs.finish(last + 1, folder, cutoff.isoformat())


def run_all(
    spark: SparkSession, tables: Tables, cutoffs: list[datetime], root: str, policy: Policy = Policy()
) -> DataFrame:
    """Run every cut-off in order, skipping those already covered; return the table."""
    runs, sizes = RunTables(spark, root), lookup_sizes(tables, policy)
    for cutoff in sorted(cutoffs):
        run_upto(tables, cutoff, runs, policy, sizes)
    schema = rows_exported_between(tables, None, datetime(1970, 1, 2), policy, sizes).schema
    return runs.read("rows", schema.add("new_in_run", IntegerType()))
