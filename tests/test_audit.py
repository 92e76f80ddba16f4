"""Audits, run reports and empty runs on small tables with known answers."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from packshift.operators import audit, reports
from packshift.plans import runs
from packshift.plans.transfer import transfer_rows_by_route_day
from packshift.policy import Policy
from packshift.schemas import STORED_REQUEST, SYNC_STATE, TRANSFER_RUNS
from support import make_frame, make_tables

DAY = date(2026, 3, 2)
ROUTE = {"target_date": DAY, "from_whs": "999", "to_whs": "221"}


def receipts(spark, quantities, item="A", whs="999"):
    """One receipt on DAY with a line per quantity; half of item A moves on."""
    return make_tables(
        spark,
        receipt_header=[{"doc_entry": 1, "create_date": DAY}],
        receipt_line=[
            {"doc_entry": 1, "line_num": n, "item_code": item, "quantity": q, "whs_code": whs} for n, q in enumerate(quantities)
        ],
        item=[{"item_code": "A", "group_code": 1, "override_pct": 50}, {"item_code": "B", "group_code": 9, "override_pct": 50}],
        item_group=[{"group_code": 1, "markup_pct": 10}],
    )


def requests(spark, *sendings):
    """Requests on one route; each sending is (created_at, [(item, quantity), ...])."""
    rows = [
        {**ROUTE, "request_id": n, "created_at": at, "lines": lines and [(i, item, q and Decimal(q)) for i, (item, q) in enumerate(lines)]}
        for n, (at, lines) in enumerate(sendings)
    ]
    return make_frame(spark, STORED_REQUEST, rows)


def test_audit_finds_repeats_and_missing_requests(spark):
    stored = requests(spark, ("2026-03-03", [("A", 4)]), ("2026-03-05", [("A", 6), ("A", None)]), ("2026-03-05", None))
    stamp = {"target_date": DAY, "from_whs": "999"}
    stamps = make_frame(
        spark, SYNC_STATE, [{**stamp, "to_whs": "300", "line_count": 2}, {**stamp, "to_whs": "400", "line_count": 0}]
    )
    got = {r.to_whs: (r.sendings, r.stamps, r.finding, r.repeat_quantity) for r in audit.sent_request_audit(stored, stamps).collect()}
    assert got == {"221": (2, 0, "sent_twice", 6), "300": (0, 1, "missing", 0), "400": (0, 1, "empty", 0)}


def test_shortage_counts_copies_once_and_subtracts_returns(spark):
    tables = receipts(spark, [10, -3])
    tables = type(tables)(**{**tables.as_dict(), "receipt_line": tables.receipt_line.unionByName(tables.receipt_line)})
    stored = requests(spark, ("2026-03-03", [("A", 5)]), ("2026-03-04", [("A", 4), ("C", 1), (None, 9)]))
    got = {r.item_code: (r.requests, r.received_quantity, r.requested_quantity, r.shortage) for r in audit.source_shortages(stored, tables).collect()}
    assert got == {"A": (2, 7, 9, 2), "C": (1, 0, 1, 1)}


def test_changes_compare_each_quantity_of_the_last_sending(spark):
    tables = receipts(spark, [8, 16])  # sends 4 and 8 today
    change = lambda *lines: audit.request_line_changes(requests(spark, ("2026-03-03", [("A", 1)]), ("2026-03-04", list(lines))), tables)
    assert change(("A", 8), ("A", 4)).count() == 0
    row = change(("A", 6), ("A", 6)).first()
    assert (row.stored_lines, row.current_lines, row.stored_quantity, row.current_quantity) == (2, 2, 12, 12)


def test_usual_quantity_is_the_lower_middle_value(spark):
    usual = audit.usual_quantities(receipts(spark, [1, 2, 3, 100, 0, -5, None]).receipt_line).first()
    assert usual.usual_quantity == 2
    found = audit.outsized_receipt_quantities(receipts(spark, [1, 2, 3, 40, 41]), "999", times=10).collect()
    assert [(r.received_qty6, r.usual_quantity) for r in found] == [(40, 3), (41, 3)]


def test_route_days_repeat_rows_per_destination(spark):
    routes = spark.createDataFrame([("999", "221"), ("999", "300"), ("999", "300"), ("999 ", "221")], "from_whs string, to_whs string")
    rows = transfer_rows_by_route_day(receipts(spark, [8]), routes).collect()
    assert sorted((r.from_whs, r.to_whs, r.quantity) for r in rows) == [("999", "221", 4), ("999", "300", 4)]


def test_empty_runs_count_lines_whose_item_has_no_group(spark):
    keys = spark.createDataFrame([(DAY, "999", "221"), (DAY, "100", "221")], "target_date date, from_whs string, to_whs string")
    got = lambda tables: {(r.from_whs, r.received_lines) for r in runs.empty_runs(tables, keys).collect()}
    assert got(receipts(spark, [8, 8])) == {("100", 0)}
    assert got(receipts(spark, [8, 8], item="B")) == {("999", 2), ("100", 0)}


def test_start_report_warns_of_unusable_dates_only(spark):
    asked = [None, "", " ", "2026-02-26", "2026-02-30"]
    rows = [{"run_id": n, "date_from": text, "mode": "prod"} for n, text in enumerate(asked)]
    report = runs.run_start_report(make_frame(spark, TRANSFER_RUNS, rows), "2026-03-01T23:30:00Z").orderBy("run_id").collect()
    assert [r.date_warning for r in report] == [False, False, True, False, True]
    yesterday = date(2026, 3, 1)  # half past midnight on 2 March in Oslo
    assert [r.receipt_date for r in report] == [yesterday] * 3 + [date(2026, 2, 26), yesterday]


def test_lines_are_bound_to_every_run_of_their_day_and_source(spark):
    keys = spark.createDataFrame(
        [(DAY, "999", "221"), (DAY, "999", "300"), (DAY, "100", "221"), (date(2026, 3, 3), "999", "221")],
        "target_date date, from_whs string, to_whs string",
    )
    bound = runs.bind_runs(receipts(spark, [8, None]), keys).collect()
    got = sorted(((r.to_whs, r.line_num, r.quantity) for r in bound), key=lambda r: r[:2])
    assert got == [("221", 0, Decimal(8)), ("221", 1, None), ("300", 0, Decimal(8)), ("300", 1, None)]
    assert {(r.target_date, r.from_whs, r.doc_entry, r.item_code) for r in bound} == {(DAY, "999", 1, "A")}


def test_unusable_run_dates_are_listed_with_the_day_used(spark):
    rows = [{"run_id": n, "date_from": text, "mode": "prod"} for n, text in enumerate(["2026-02-26", "26.02.2026", None])]
    listed = runs.invalid_run_dates(make_frame(spark, TRANSFER_RUNS, rows), "2026-03-03T12:00:00Z").collect()
    assert {tuple(r) for r in listed} == {(1, "26.02.2026", DAY, "prod"), (2, None, DAY, "prod")}


def test_totals_and_late_receipts_of_runs(spark):
    keys = spark.createDataFrame([(DAY, "999", "221"), (DAY, "100", "221")], "target_date date, from_whs string, to_whs string")
    tables = receipts(spark, [8, 3, 0])  # half of each, rounded up to whole units: 4, 2 and nothing
    totals = reports.transfer_totals_by_run(keys, runs.transfer_rows_for_runs(tables, keys)).collect()
    assert {tuple(r)[1:] for r in totals} == {("999", "221", 2, 1, Decimal(6)), ("100", "221", 0, 0, Decimal(0))}
    exported = tables.receipt_header.withColumn("exported_at", F.lit("2026-03-05 10:00:00").cast("timestamp"))
    stamped = lambda at: keys.withColumn("written_at", F.lit(at).cast("timestamp"))
    late = lambda at: [tuple(r)[1:] for r in reports.late_receipts(replace(tables, receipt_header=exported), stamped(at), Policy()).collect()]
    assert late("2026-03-05 09:59:59") == [("999", "221", 1, 2, Decimal(6))]
    assert late("2026-03-05 10:00:00") == []
