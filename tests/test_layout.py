"""Co-bucketed receipt tables join without a shuffle and change no result."""

from __future__ import annotations

import contextlib
import io
import tempfile
import uuid

from packshift.plans.transfer import transfer_rows_all_dates
from packshift.sources.layout import load_tables_from_catalog, write_receipt_layout
from packshift.sources.tables import load_tables
from support import as_multiset


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def rows_of(df):
    return as_multiset(df.columns, [tuple(r) for r in df.collect()])


def test_bucketed_receipts_join_without_shuffling_lines(spark, sf001):
    tables = load_tables(spark, sf001)
    database = f"receipts_{uuid.uuid4().hex[:8]}"
    write_receipt_layout(tables, database, tempfile.mkdtemp(prefix="packshift-layout-"), buckets=8)
    stored = load_tables_from_catalog(spark, database)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucketed = transfer_rows_all_dates(stored)
        plan = plan_text(bucketed)
        assert "SortMergeJoin [doc_entry" in plan
        assert "hashpartitioning(doc_entry" not in plan
        assert rows_of(bucketed) == rows_of(transfer_rows_all_dates(tables))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
