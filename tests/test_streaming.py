"""The stream and the incremental job equal the backfill, also after restarts."""

from __future__ import annotations

import tempfile
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from packshift.plans.transfer import transfer_rows_all_dates
from packshift.schemas import RECEIPT_HEADER, RECEIPT_LINE_FEED
from packshift.sources.tables import load_tables
from packshift.streaming import incremental, stream
from support import as_multiset, make_frame, make_tables


def rows_of(df):
    cols = ["target_date", "doc_entry", "line_num", "item_code", "quantity", "from_whs", "to_whs", "received_qty", "factor_used"]
    return as_multiset(cols, [tuple(r) for r in df.select(*cols).collect()])


def test_stream_equals_backfill_across_a_restart(spark, sf0001):
    tables = load_tables(spark, sf0001)
    expected = rows_of(transfer_rows_all_dates(tables))
    scratch = tempfile.mkdtemp(prefix="packshift-stream-")
    headers_dir, lines_dir = f"{scratch}/headers", f"{scratch}/lines"
    # Headers arrive in export order in four files; lines arrive in four
    # files that do not line up with their headers.
    ordered = tables.receipt_header.withColumn("part", F.ntile(4).over(Window.orderBy("exported_at", "doc_entry")))
    line_parts = tables.receipt_line.withColumn("part", (F.abs(F.xxhash64("doc_entry", "line_num")) % 4) + 1)

    def publish(parts):
        for p in parts:
            ordered.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(headers_dir)
            line_parts.where(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(lines_dir)

    root = f"{scratch}/stream"
    publish([1, 2])
    stream.start(spark, headers_dir, lines_dir, tables, root, files_per_trigger=1).awaitTermination()
    first = stream.streamed_rows(spark, root).count()
    publish([3, 4])
    stream.start(spark, headers_dir, lines_dir, tables, root, files_per_trigger=1).awaitTermination()
    got = rows_of(stream.streamed_rows(spark, root))
    assert 0 < first < sum(got.values())
    assert got == expected


HOUR = 3600
# Seconds from the header's export to the line's arrival, and what becomes of the line.
GAPS = {1: (0, "live"), 2: (168 * HOUR, "live"), 3: (-168 * HOUR, "live"), 4: (168 * HOUR + 1, "late"), 5: (-168 * HOUR - 1, "late"), 6: (-1400 * HOUR, "late"), 7: (None, None)}


@pytest.mark.parametrize("order", ["as they come", "headers first", "lines first", "at once"])
def test_halves_within_seven_days_are_live_however_they_are_cut(spark, order):
    base = datetime(2026, 3, 2, 12)
    tables = make_tables(
        spark,
        item=[{"item_code": "A", "group_code": 1, "override_pct": "100"}],
        item_group=[{"group_code": 1, "markup_pct": "0"}],
    )
    headers = [(base, {"doc_entry": k, "create_date": "2026-03-02", "exported_at": base}) for k in GAPS if k != 7]
    lines = []
    for k, (gap, _) in GAPS.items():
        at = base + timedelta(seconds=gap or 0)
        line = {"doc_entry": k, "line_num": 0, "item_code": "A", "quantity": k, "whs_code": "999", "arrived_at": at}
        lines += [(at, line)] * (2 if k == 2 else 1) + [(at, {**line, "whs_code": "100"})]
    scratch = tempfile.mkdtemp(prefix="packshift-live-")
    paths = [f"{scratch}/headers", f"{scratch}/lines"]
    halves = [(at, row, paths[0], RECEIPT_HEADER) for at, row in headers] + [(at, row, paths[1], RECEIPT_LINE_FEED) for at, row in lines]
    key = {"as they come": lambda h: h[0], "headers first": lambda h: h[2], "lines first": lambda h: h[2] == paths[0], "at once": lambda h: 0}[order]
    groups = [list(g) for _, g in groupby(sorted(halves, key=key), key)]
    for path, schema in zip(paths, (RECEIPT_HEADER, RECEIPT_LINE_FEED)):
        make_frame(spark, schema, []).write.parquet(path)
    for i, group in enumerate(groups):
        for path, schema in zip(paths, (RECEIPT_HEADER, RECEIPT_LINE_FEED)):
            rows = [row for _, row, where, _ in group if where == path]
            if rows:
                make_frame(spark, schema, rows).coalesce(1).write.mode("append").parquet(path)
        stream.start(spark, *paths, tables, f"{scratch}/out", within=stream.LIVE_WAIT).awaitTermination()
        if i % 2:
            stream.late_rows(spark, tables, f"{scratch}/out")  # listing in between changes nothing
    found = [(r.doc_entry, r.ready_at, "live") for r in stream.streamed_rows(spark, f"{scratch}/out").collect()]
    found += [(r.doc_entry, r.ready_at, "late") for r in stream.late_rows(spark, tables, f"{scratch}/out").collect()]
    expected = [(k, base + timedelta(seconds=max(gap, 0)), outcome) for k, (gap, outcome) in GAPS.items() if outcome]
    assert Counter(found) == Counter([*expected, expected[1]])
