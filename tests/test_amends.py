"""Late receipts, days missed in an outage, and past percentages, on small made-up tables."""

from __future__ import annotations

import sys
import tempfile
from dataclasses import replace
from datetime import date

import pytest
from pyspark import cloudpickle
from packshift.plans.history import transfer_rows_at_old_percentages
from packshift.schemas import GROUP_CHANGE, ITEM_CHANGE, SYNC_STATE
from support import make_frame, make_tables

NOW = "2026-03-06T06:00:00Z"
ROUTE = {"from_whs": "999", "to_whs": "221"}

# The receiver defined here runs in Python workers, which cannot import this file.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def receipts(spark, days, exported="2026-03-03 10:00:00"):
    """One receipt of 10 units of item A per day; half of it moves on."""
    return make_tables(
        spark,
        receipt_header=[{"doc_entry": n, "create_date": day, "exported_at": exported} for n, day in enumerate(days)],
        receipt_line=[{"doc_entry": n, "line_num": 0, "item_code": "A", "quantity": 10, "whs_code": "999"} for n, _ in enumerate(days)],
        item=[{"item_code": "A", "group_code": 1, "override_pct": 50}],
        item_group=[{"group_code": 1, "markup_pct": 10}],
    )


def stamp(spark, day, at):
    return make_frame(spark, SYNC_STATE, [{**ROUTE, "target_date": day, "written_at": at, "line_count": 1}])


def test_each_day_has_the_percentages_of_its_end(spark):
    tables = receipts(spark, ["2026-03-01", "2026-03-02", "2026-03-03", "2026-03-04"])
    change = lambda n, at, pct, kind="U": {"change_id": n, "item_code": "A", "changed_at": at, "change_type": kind, "group_code": 1, "override_pct": pct}
    # Midnight in Oslo is 23:00 UTC the day before.
    items = [change(1, "2026-03-02 08:00:00", 10, "A"), change(3, "2026-03-02 22:59:59", 30), change(2, "2026-03-02 22:59:59", 20),
             change(4, "2026-03-02 23:00:00", None), change(5, "2026-03-04 08:00:00", None, "D")]
    groups = [{"change_id": 1, "group_code": 1, "changed_at": "2026-03-09 08:00:00", "markup_pct": 70}]
    rows = transfer_rows_at_old_percentages(tables, make_frame(spark, ITEM_CHANGE, items), make_frame(spark, GROUP_CHANGE, groups))
    assert {(r.target_date, r.factor_used, r.quantity) for r in rows.collect()} == {
        (date(2026, 3, 1), 10, 1), (date(2026, 3, 2), 30, 3), (date(2026, 3, 3), 70, 7)
    }
