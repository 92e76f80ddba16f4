"""Run requests: resolving their dates and binding them to receipt lines.

A run is one (target_date, from_whs, to_whs). Requests for runs arrive as rows
of ``transfer_runs`` with the date as typed; an unusable date falls back to
yesterday in the warehouse's time zone. Many runs are handled by one join
instead of one query per run, and a run requested twice counts once, so its
lines are never doubled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packshift.functions.dates import instant_to_utc_wall_clock, local_yesterday, parse_iso_date, utc_wall_clock
from packshift.operators.allocation import LookupSizes, lookup_sizes
from packshift.operators.joins import join_small
from packshift.plans.transfer import TRANSFER_COLUMNS, apply_rules, moves, to_transfer_rows, within_keys
from packshift.policy import Policy
from packshift.sources.tables import Tables

RUN_KEY = ["target_date", "from_whs", "to_whs"]


def resolve_runs(transfer_runs: DataFrame, now: datetime | str, policy: Policy = Policy()) -> DataFrame:
    """Each requested run with its receipt date and whether it fell back.

    ``date_from`` is used exactly as stored; ``date_to`` is ignored.
    """
    parsed = parse_iso_date(F.col("date_from"))
    fallback = local_yesterday(utc_wall_clock(now), policy.zone)
    return transfer_runs.select(
        "run_id",
        F.coalesce(parsed, fallback).alias("target_date"),
        parsed.isNull().alias("date_defaulted"),
        "from_whs",
        "to_whs",
        "mode",
    )


def invalid_run_dates(transfer_runs: DataFrame, now: datetime | str, policy: Policy = Policy()) -> DataFrame:
    """Run requests whose date text was unusable, with the date used instead."""
    resolved = resolve_runs(transfer_runs, now, policy).where("date_defaulted")
    return transfer_runs.select("run_id", "date_from").join(resolved, "run_id").select(
        "run_id", "date_from", "target_date", "mode"
    )


def run_start_report(transfer_runs: DataFrame, now: datetime | str | None = None, policy: Policy = Policy()) -> DataFrame:
    """What each run reports when it starts: mode and dates as asked, the day it
    uses, and whether a date was given that could not be used.

    Runs start at ``now``, or at their own ``requested_at`` without it. A NULL or
    empty ``date_from`` asks for yesterday and gives no warning.
    """
    parsed = parse_iso_date(F.col("date_from"))
    started = instant_to_utc_wall_clock(F.col("requested_at")) if now is None else utc_wall_clock(now)
    return transfer_runs.select(
        "run_id",
        "mode",
        "date_from",
        "date_to",
        F.coalesce(parsed, local_yesterday(started, policy.zone)).alias("receipt_date"),
        ((F.coalesce("date_from", F.lit("")) != "") & parsed.isNull()).alias("date_warning"),
    )


def distinct_runs(resolved: DataFrame) -> DataFrame:
    """One row per run, with what its request rows say about it."""
    return resolved.groupBy(*RUN_KEY).agg(
        F.bool_or("date_defaulted").alias("date_defaulted"),
        F.bool_or(F.col("mode") == "prod").alias("has_prod"),
        F.count(F.lit(1)).alias("request_rows"),
    )


def run_headers(tables: Tables, runs: DataFrame, runs_small: bool = False, header_cols: list[str] = ()) -> DataFrame:
    """Receipt headers entered on any day of ``runs``."""
    days = runs.select(F.col("target_date").alias("create_date")).distinct()
    return join_small(
        tables.receipt_header.select("doc_entry", "create_date", *header_cols),
        days,
        "create_date",
        "left_semi",
        runs_small,
    )


def bind_runs(
    tables: Tables,
    runs: DataFrame,
    runs_small: bool = False,
    header_cols: list[str] = (),
    headers_small: bool = False,
) -> DataFrame:
    """Receipt lines covered by each run: received at its source warehouse on
    receipts entered on its date. A line covered by two runs (two destinations)
    appears once per run.

    Headers and lines are first cut to the requested days and sources by
    semi-joins against the (size-checked) run keys, so only relevant rows
    reach the doc_entry join; with ``headers_small`` (a checked bound on the
    requested days' headers) that join is a broadcast and lines never shuffle.
    """
    keys = runs.select(*RUN_KEY).distinct()
    sources = keys.select(F.col("from_whs").alias("whs_code")).distinct()
    header = run_headers(tables, keys, runs_small, header_cols)
    lines = join_small(
        tables.receipt_line.select("doc_entry", "line_num", "item_code", "quantity", "whs_code"),
        sources,
        "whs_code",
        "left_semi",
        runs_small,
    )
    route = keys.select(
        F.col("target_date").alias("create_date"), F.col("from_whs").alias("whs_code"), "to_whs"
    )
    joined = lines.join(F.broadcast(header) if headers_small else header, "doc_entry")
    bound = join_small(joined, route, ["create_date", "whs_code"], "inner", runs_small)
    return bound.select(
        F.col("create_date").alias("target_date"),
        F.col("whs_code").alias("from_whs"),
        "to_whs",
        "doc_entry",
        "line_num",
        "item_code",
        "quantity",
        *header_cols,
    )


def transfer_rows_for_runs(
    tables: Tables,
    runs: DataFrame,
    policy: Policy = Policy(),
    sizes: LookupSizes | None = None,
) -> DataFrame:
    """Transfer rows of every run in ``runs`` (columns target_date, from_whs,
    to_whs) in one job. Runs sharing a day and source each get the full
    allocation; nothing splits stock between destinations."""
    sizes = sizes or lookup_sizes(tables, policy, runs, run_headers(tables, runs))
    needed = within_keys(tables, run_headers(tables, runs, sizes.runs))
    bound = bind_runs(needed, runs, sizes.runs, headers_small=sizes.headers)
    rounded = apply_rules(bound, tables, policy, sizes)
    return to_transfer_rows(rounded, F.col("from_whs"), F.col("to_whs"), policy, keep=["target_date"]).select(
        "target_date", *TRANSFER_COLUMNS
    )


def empty_runs(tables: Tables, runs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Runs without any transfer row, with how many lines they received.

    One pass over the lines counts both what a run received and what moves.
    """
    sizes = lookup_sizes(tables, policy, runs, run_headers(tables, runs))
    needed = within_keys(tables, run_headers(tables, runs, sizes.runs))
    bound = bind_runs(needed, runs, sizes.runs, headers_small=sizes.headers)
    counted = (
        apply_rules(bound, tables, policy, sizes, keep_unmatched=True)
        .groupBy(*RUN_KEY)
        .agg(F.count(F.lit(1)).alias("received"), F.count_if(F.col("group_found") & moves()).alias("moving"))
    )
    return (
        runs.select(*RUN_KEY)
        .distinct()
        .join(counted, RUN_KEY, "left")
        .where(F.coalesce("moving", F.lit(0)) == 0)
        .select(*RUN_KEY, F.coalesce("received", F.lit(0)).cast("long").alias("received_lines"))
    )


def stamped_runs(*ledgers: DataFrame) -> DataFrame:
    """Runs with at least one completion stamp, and how many, over ledgers."""
    stamps = None
    for ledger in ledgers:
        part = ledger.select(*RUN_KEY)
        stamps = part if stamps is None else stamps.unionByName(part)
    return stamps.groupBy(*RUN_KEY).agg(F.count(F.lit(1)).alias("stamps"))


def run_plan(runs: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Production runs before sending: which are pending and which stamped."""
    prod = runs.where("has_prod")
    stamps = stamped_runs(*ledgers)
    return prod.join(stamps, RUN_KEY, "left").select(
        *RUN_KEY,
        F.col("stamps").isNotNull().alias("already_done"),
        F.coalesce(F.col("stamps"), F.lit(0)).cast("long").alias("stamps"),
        F.col("request_rows").cast("long").alias("request_rows"),
    )
