"""Physical plans: no Python in the rule path, filters at the scan, bounded windows."""

from __future__ import annotations

import contextlib
import io
from datetime import datetime

from packshift.entrypoints import DEFAULT_DAY
from packshift.operators.ordering import sort_request_order
from packshift.plans.transfer import transfer_rows, transfer_rows_all_dates
from packshift.policy import Policy
from packshift.sources.tables import load_tables
from packshift.streaming.incremental import rows_exported_between


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_transfer_plan_has_no_python_and_pushes_filters(spark, sf001):
    plan = plan_text(transfer_rows(load_tables(spark, sf001), DEFAULT_DAY))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "EqualTo(whs_code,999)" in plan
    assert "EqualTo(create_date," in plan
    assert plan.count("item_uom.parquet") == 1


def test_lookups_are_broadcast_when_small_and_salted_when_not(spark, sf001):
    tables = load_tables(spark, sf001)
    small = plan_text(transfer_rows_all_dates(tables))
    assert "BroadcastHashJoin" in small
    big = plan_text(transfer_rows_all_dates(tables, policy=Policy(max_broadcast_rows=0, salt_buckets=8)))
    assert "xxhash64" in big


def test_numbering_windows_are_partitioned_by_block(spark, sf001):
    numbered = sort_request_order(transfer_rows_all_dates(load_tables(spark, sf001)), ["target_date"])
    plan = plan_text(numbered)
    windows = [line for line in plan.splitlines() if line.startswith("Arguments:") and "windowspecdefinition" in line]
    assert windows
    assert all("_bucket" in line or "target_date" in line for line in windows)
    assert "SinglePartition" not in plan


def test_flagship_broadcasts_a_small_day_of_headers(spark, sf001):
    tables = load_tables(spark, sf001)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = plan_text(transfer_rows(tables, DEFAULT_DAY))
        assert "hashpartitioning(doc_entry" not in checked
        unbounded = plan_text(transfer_rows(tables, DEFAULT_DAY, policy=Policy(max_broadcast_rows=0)))
        assert "hashpartitioning(doc_entry" in unbounded
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_incremental_run_reads_only_the_keys_of_new_receipts(spark, sf0001):
    plan = plan_text(rows_exported_between(load_tables(spark, sf0001), datetime(2026, 6, 1), datetime(2026, 6, 8)))
    assert "GreaterThanOrEqual(doc_entry," in plan and "LessThanOrEqual(doc_entry," in plan
