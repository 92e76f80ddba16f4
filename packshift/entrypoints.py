"""Named jobs: each reads the tables from one folder and runs with defaults.

Every function takes ``(spark, folder)`` where ``folder`` holds one Parquet
dataset per table (``<folder>/<table>.parquet``) and returns a DataFrame. The
defaults describe the daily job: the clock ``DEFAULT_NOW``, whose day before
in Oslo (``DEFAULT_DAY``) is the flagship receipt day, the route 999 to 221
and the standard request comment. Jobs that write (outbox, ledger, stream
output) write below a fresh folder under ``spark.checkpoint.dir`` and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packshift.operators import audit, quality, reports
from packshift.operators.allocation import lookup_sizes
from packshift.operators.ordering import sort_request_order as number_in_request_order
from packshift.operators.ordering import sort_source_order as number_in_source_order
from packshift.operators.packs import item_pack_sizes as pack_sizes_per_item
from packshift.operators.packs import uom_pack_classes as classify_units
from packshift.operators.requests import build_requests as nest_requests
from packshift.operators.requests import request_json as serialize_requests
from packshift.operators.requests import request_lines as number_request_lines
from packshift.operators.requests import dry_run_summary as summarize_runs
from packshift.plans import amends, history, job, runs
from packshift.plans.transfer import receipt_lines
from packshift.plans.transfer import transfer_rows as transfer_rows_for_day
from packshift.plans.transfer import transfer_rows_all_dates as backfill_rows
from packshift.plans.transfer import transfer_rows_by_route_day as rows_by_route_day
from packshift.policy import Policy
from packshift.session import ensure_shared_dir, fresh_dir, materialize
from packshift.sinks import ledger
from packshift.sinks.delivery import AcceptingReceiver, deliver
from packshift.sinks.store import JobStore
from packshift.sources.tables import load_report, load_runs, load_stored_requests, load_sync_state, load_tables, read_table
from packshift.streaming import incremental, stream

# Clock of the default daily job (UTC) and the receipt day it handles.
DEFAULT_NOW = "2026-12-31T06:00:00Z"
DEFAULT_DAY = "2026-12-30"
# Clock of the start that brings the route up to date after an outage (UTC).
CATCH_UP_NOW = "2027-01-01T05:00:00Z"
POLICY = Policy()


def _backfill(spark: SparkSession, folder: str, policy: Policy = POLICY) -> DataFrame:
    ensure_shared_dir(spark)
    return backfill_rows(load_tables(spark, folder), policy.source_whs, policy.destination_whs, policy)


def _run_keys(spark: SparkSession, folder: str) -> DataFrame:
    return runs.distinct_runs(runs.resolve_runs(load_runs(spark, folder), DEFAULT_NOW, POLICY))


def _rows_for_runs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    ensure_shared_dir(spark)
    keys = _run_keys(spark, folder)
    return keys, runs.transfer_rows_for_runs(load_tables(spark, folder), keys, POLICY)


# Rule stages --------------------------------------------------------------


def enriched_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every receipt line with its day, item, group and normalized measures."""
    tables = load_tables(spark, folder)
    return reports.enriched_receipt_lines(tables, POLICY, lookup_sizes(tables, POLICY))


def receipt_lines_on_date(spark: SparkSession, folder: str) -> DataFrame:
    """Lines received at 999 on receipts entered on the default day."""
    lines = receipt_lines(load_tables(spark, folder), DEFAULT_DAY, POLICY.source_whs)
    return lines.select("doc_entry", "line_num", "item_code", "quantity", "whs_code")


def line_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The allocation percentage chosen for each receipt line."""
    tables = load_tables(spark, folder)
    return reports.line_factors(tables, POLICY, lookup_sizes(tables, POLICY))


def allocated_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """The exact unrounded quantity to transfer for each receipt line."""
    tables = load_tables(spark, folder)
    return reports.allocated_quantities(tables, POLICY, lookup_sizes(tables, POLICY))


def uom_pack_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit code classed as inner pack, outer pack, both or neither."""
    return classify_units(load_tables(spark, folder).uom, POLICY)


def item_pack_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Inner and outer purchasing pack size of every item."""
    t = load_tables(spark, folder)
    sizes = lookup_sizes(t, POLICY)
    return pack_sizes_per_item(t.item, t.item_uom, t.uom, t.uom_conversion, POLICY, sizes.uom, sizes.uom_conversion)


def rounded_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Each allocated quantity rounded up to whole packs, with the rule used."""
    tables = load_tables(spark, folder)
    return reports.rounded_quantities(tables, POLICY, lookup_sizes(tables, POLICY))


# Transfer rows ------------------------------------------------------------


def transfer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: what moves from 999 to 221 for the receipts of the default day."""
    return transfer_rows_for_day(load_tables(spark, folder), DEFAULT_DAY, "999", "221", POLICY)


def transfer_rows_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill: transfer rows of every receipt day, route 999 to 221."""
    return _backfill(spark, folder)


def transfer_rows_for_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer rows of every requested run, many days and routes in one job."""
    return _rows_for_runs(spark, folder)[1]


def transfer_rows_by_route_day(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer rows of every receipt day on every route that runs were requested for."""
    return rows_by_route_day(load_tables(spark, folder), load_runs(spark, folder), POLICY)


def transfer_rows_readme_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill under the documented rule that an override of 0 excludes the item."""
    return _backfill(spark, folder, POLICY.with_(zero_override="exclude"))


def transfer_rows_half_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill with every narrowing rounding half away from zero."""
    return _backfill(spark, folder, POLICY.with_(narrowing="half_up"))


def transfer_rows_at_old_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill with the percentages that applied on each receipt day."""
    changes = [read_table(spark, folder, name) for name in ("item_change", "group_change")]
    return history.transfer_rows_at_old_percentages(load_tables(spark, folder), *changes, POLICY)


def transfer_records(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill rows as plain float records, as handed to request building."""
    return reports.transfer_records(_backfill(spark, folder))


def sort_source_order(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill rows numbered per day in receipt, line and item order."""
    numbered = number_in_source_order(_backfill(spark, folder), ["target_date"], POLICY)
    return numbered.select("target_date", "position", "doc_entry", "line_num", "item_code", "quantity")


def sort_request_order(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill rows numbered per day in request order (case-free keys)."""
    numbered = number_in_request_order(_backfill(spark, folder), ["target_date"], POLICY)
    return numbered.select("target_date", "position", "doc_entry", "line_num", "item_code", "quantity")


# Runs and requests ---------------------------------------------------------


def resolve_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each requested run with its receipt date (given, else yesterday in Oslo)."""
    return runs.resolve_runs(load_runs(spark, folder), DEFAULT_NOW, POLICY)


def invalid_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Run requests whose date text was unusable and fell back to yesterday."""
    return runs.invalid_run_dates(load_runs(spark, folder), DEFAULT_NOW, POLICY)


def bind_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines covered by each requested run."""
    keys = _run_keys(spark, folder)
    tables = load_tables(spark, folder)
    sizes = lookup_sizes(tables, POLICY, keys, runs.run_headers(tables, keys))
    return runs.bind_runs(tables, keys, sizes.runs, headers_small=sizes.headers)


def empty_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that would create no request, with how many lines they received."""
    return runs.empty_runs(load_tables(spark, folder), _run_keys(spark, folder), POLICY)


def run_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """What each requested run reports at its start, unusable dates included."""
    return runs.run_start_report(load_runs(spark, folder), policy=POLICY)


def run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Production runs before sending: pending or already stamped."""
    return runs.run_plan(_run_keys(spark, folder), load_sync_state(spark, folder))


def request_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered request lines of every requested run, in request order."""
    return number_request_lines(_rows_for_runs(spark, folder)[1], POLICY)


def build_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One nested transfer request per requested run that has lines."""
    return nest_requests(_rows_for_runs(spark, folder)[1], POLICY.request_comment)


def request_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each request serialized as the JSON document the receiver accepts."""
    return serialize_requests(build_requests(spark, folder))


def dry_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Test mode: every run's request size and route; nothing is written."""
    keys, rows = _rows_for_runs(spark, folder)
    return summarize_runs(keys, rows)


def transfer_totals_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per requested run: lines, distinct items and units to move."""
    keys, rows = _rows_for_runs(spark, folder)
    return reports.transfer_totals_by_run(keys, rows)


# Production: outbox, delivery, ledger --------------------------------------


def _production(spark: SparkSession, folder: str, force: bool = False) -> tuple[JobStore, DataFrame]:
    ensure_shared_dir(spark)
    store = JobStore(spark, fresh_dir(spark, "transfer-job"))
    report = job.production_run(
        spark,
        load_tables(spark, folder),
        load_runs(spark, folder),
        load_sync_state(spark, folder),
        store,
        DEFAULT_NOW,
        POLICY,
        force=force,
        receiver=AcceptingReceiver(),
    )
    return store, report


def production_run(spark: SparkSession, folder: str) -> DataFrame:
    """Production mode: one request per pending run, stamps, skipped stamped runs."""
    return _production(spark, folder)[1]


def forced_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Production mode without the stamp check: stamped runs are sent again."""
    return _production(spark, folder, force=True)[1]


def late_receipt_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Additional requests for receipts that came after their day's run; their lines."""
    ensure_shared_dir(spark)
    store = JobStore(spark, fresh_dir(spark, "late-receipts"))
    return amends.send_late_receipts(
        spark, load_tables(spark, folder), load_sync_state(spark, folder), store, DEFAULT_NOW, POLICY, receiver=AcceptingReceiver()
    )


def catch_up_run(spark: SparkSession, folder: str) -> DataFrame:
    """After an outage: every receipt day on route 999 to 221, and what was done about it."""
    ensure_shared_dir(spark)
    return amends.catch_up(
        spark,
        load_tables(spark, folder),
        load_sync_state(spark, folder),
        load_stored_requests(spark, folder),
        JobStore(spark, fresh_dir(spark, "catch-up")),
        CATCH_UP_NOW,
        POLICY,
        receiver=AcceptingReceiver(),
    )


def run_ledger_append(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows a production run appends, one per created or empty run."""
    store, _ = _production(spark, folder)
    return store.ledger().select("target_date", "from_whs", "to_whs", "line_count", "completed_at", "last_sync")


def request_outbox_insert(spark: SparkSession, folder: str) -> DataFrame:
    """The outbox after merging the production requests into it twice.

    The batch is written before the merges, so its requests are built once.
    """
    ensure_shared_dir(spark)
    store = JobStore(spark, fresh_dir(spark, "outbox"))
    keys = _run_keys(spark, folder).where("has_prod")
    rows = runs.transfer_rows_for_runs(load_tables(spark, folder), keys, POLICY)
    batch = nest_requests(rows, POLICY.request_comment).withColumn(
        "batch_id", F.lit(job.default_batch_id(DEFAULT_NOW))
    )
    batch = materialize(batch, "requests")
    store.insert_requests(batch)
    store.insert_requests(batch)
    return store.outbox().drop("batch_id")


def request_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver every stored production request once; one status per request."""
    ensure_shared_dir(spark)
    store = JobStore(spark, fresh_dir(spark, "delivery"))
    keys = _run_keys(spark, folder).where("has_prod")
    rows = runs.transfer_rows_for_runs(load_tables(spark, folder), keys, POLICY)
    batch = nest_requests(rows, POLICY.request_comment).withColumn(
        "batch_id", F.lit(job.default_batch_id(DEFAULT_NOW))
    )
    store.insert_requests(batch)
    store.append("deliveries", deliver(store.outbox(), AcceptingReceiver()), store.deliveries().schema)
    return store.deliveries()


# Stamps --------------------------------------------------------------------


def parse_sync_stamps(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored completion stamp with its readable time, or NULL."""
    return ledger.parse_sync_stamps(load_sync_state(spark, folder))


def run_ledger_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Last completion stamp per route."""
    return ledger.run_ledger_latest(load_sync_state(spark, folder))


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each stamped run's recorded line count against today's transfer rows."""
    stamped = ledger.latest_stamp_per_run(load_sync_state(spark, folder))
    rows = runs.transfer_rows_for_runs(load_tables(spark, folder), stamped.select(*runs.RUN_KEY), POLICY)
    current = rows.groupBy(*runs.RUN_KEY).agg(F.count(F.lit(1)).alias("current"))
    joined = stamped.join(current, runs.RUN_KEY, "left")
    now_count = F.coalesce(F.col("current"), F.lit(0)).cast("long")
    return joined.select(
        *runs.RUN_KEY,
        F.col("recorded").cast("long").alias("recorded"),
        now_count.alias("current"),
        (F.col("recorded") != now_count).alias("differs"),
    )


def late_receipts_to_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Stamped runs that missed receipts exported after their last stamp."""
    stamped = ledger.latest_stamp_per_run(load_sync_state(spark, folder))
    return reports.late_receipts(load_tables(spark, folder), stamped, POLICY)


# Audits of sent requests -----------------------------------------------------


def sent_request_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Runs sent twice, sent without a stamp, or stamped without a request."""
    return audit.sent_request_audit(load_stored_requests(spark, folder), load_sync_state(spark, folder))


def source_shortages(spark: SparkSession, folder: str) -> DataFrame:
    """Items of which requests ask for more than the source received that day."""
    return audit.source_shortages(load_stored_requests(spark, folder), load_tables(spark, folder))


def request_line_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose request lines would differ if a stored run were sent again now."""
    return audit.request_line_changes(load_stored_requests(spark, folder), load_tables(spark, folder), POLICY)


def outsized_receipt_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer rows received in over 20 times the item's usual quantity."""
    return audit.outsized_receipt_quantities(load_tables(spark, folder), POLICY.source_whs, POLICY)


# Data quality --------------------------------------------------------------


def source_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULL keys of the seven input tables, read with declared schemas."""
    return load_report(load_tables(spark, folder))


def validate_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and quarantined lines apart from each other; return the quarantine."""
    ensure_shared_dir(spark)
    tables = load_tables(spark, folder)
    sizes = lookup_sizes(tables, POLICY)
    judged = quality.judge_receipt_lines(tables, POLICY, sizes.item, sizes.item_group)
    return quality.write_validated(judged, f"{fresh_dir(spark, 'validated')}/lines")[1]


def receipt_line_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of receipt lines per kind of data-quality issue."""
    tables = load_tables(spark, folder)
    sizes = lookup_sizes(tables, POLICY)
    return quality.receipt_line_issues(tables, POLICY, sizes.item, sizes.item_group)


def repeated_receipt_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Receipt lines delivered more than once."""
    return quality.repeated_receipt_lines(load_tables(spark, folder).receipt_line)


def unknown_item_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Line item codes matching no item, with the item they likely meant."""
    t = load_tables(spark, folder)
    return quality.unknown_item_codes(t.receipt_line, t.item)


def items_without_group(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose group is missing, with how many lines name them."""
    t = load_tables(spark, folder)
    return quality.items_without_group(t.item, t.item_group, t.receipt_line)


def uom_conversion_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose base quantity differs between unit groups."""
    t = load_tables(spark, folder)
    return quality.uom_conversion_conflicts(t.uom, t.uom_conversion)


# Allocation reports ---------------------------------------------------------


def _report(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        tables = load_tables(spark, folder)
        return getattr(reports, name)(tables, POLICY.source_whs, POLICY, lookup_sizes(tables, POLICY))

    run.__name__ = name
    run.__doc__ = getattr(reports, name).__doc__
    return run


allocation_funnel = _report("allocation_funnel")
excluded_receipt_lines = _report("excluded_receipt_lines")
overallocated_lines = _report("overallocated_lines")
outer_pack_promotions = _report("outer_pack_promotions")
zero_override_impact = _report("zero_override_impact")
cancelled_receipt_transfers = _report("cancelled_receipt_transfers")


def item_allocation_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: percentage, pack sizes and whether it can transfer at all."""
    tables = load_tables(spark, folder)
    return reports.item_allocation_profile(tables, POLICY, lookup_sizes(tables, POLICY))


def item_transfer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per item over all days on route 999 to 221: lines, days and units."""
    return reports.item_transfer_totals(_backfill(spark, folder))


def daily_transfer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per receipt day on route 999 to 221: receipts, lines, items and units."""
    return reports.daily_transfer_summary(_backfill(spark, folder))


supplier_transfer_share = _report("supplier_transfer_share")


# Continuous and incremental ------------------------------------------------


def streaming_transfer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer rows produced by a stream over the receipt tables, read back."""
    ensure_shared_dir(spark)
    root = fresh_dir(spark, "stream")
    return stream.run_to_completion(spark, folder, root, POLICY)


def live_transfer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer rows as headers and lines arrive up to 7 days apart, and those that came later."""
    ensure_shared_dir(spark)
    return stream.run_live(spark, folder, fresh_dir(spark, "live"), POLICY)


def incremental_transfer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly incremental runs by export time; the table after the last run."""
    ensure_shared_dir(spark)
    root = fresh_dir(spark, "incremental")
    tables = load_tables(spark, folder)
    cutoffs = incremental.period_cutoffs(tables.receipt_header, months=3)
    return incremental.run_all(spark, tables, cutoffs, root, POLICY)
