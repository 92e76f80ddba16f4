"""Run dates: ISO 8601 forms, fallback to yesterday in Oslo, stamps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from packshift.functions.dates import format_stamp, parse_iso_date, utc_wall_clock
from packshift.plans.runs import resolve_runs
from packshift.schemas import TRANSFER_RUNS
from support import make_frame

# 22:30 UTC on 29 March 2026 is 00:30 on 30 March in Oslo, the night after
# daylight saving time starts.
CLOCK = "2026-03-29T22:30:00Z"
YESTERDAY = dt.date(2026, 3, 29)

CASES = [
    (None, YESTERDAY, True),
    ("", YESTERDAY, True),
    ("2026-02-26", dt.date(2026, 2, 26), False),
    ("2026-02-26T23:30:00-05:00", dt.date(2026, 2, 26), False),
    ("20260226", dt.date(2026, 2, 26), False),
    ("2026-02-26 08:00", dt.date(2026, 2, 26), False),
    ("2026-W09-4", dt.date(2026, 2, 26), False),
    ("2026-02", YESTERDAY, True),
    ("2026-2-6", YESTERDAY, True),
    ("2026-02-30", YESTERDAY, True),
    ("2026-02-26 junk", YESTERDAY, True),
    (" 2026-02-26", YESTERDAY, True),
    ("26.02.2026", YESTERDAY, True),
    ("tomorrow", YESTERDAY, True),
    ("2025-W53-1", YESTERDAY, True),
    ("2026-02-26T25:00", YESTERDAY, True),
]


def test_resolve_runs_golden(spark):
    runs = make_frame(
        spark,
        TRANSFER_RUNS,
        [{"run_id": i, "date_from": text, "from_whs": "999", "to_whs": "221", "mode": "prod"} for i, (text, _, _) in enumerate(CASES)],
    )
    got = {r.run_id: (r.target_date, r.date_defaulted) for r in resolve_runs(runs, CLOCK).collect()}
    for i, (text, day, defaulted) in enumerate(CASES):
        assert got[i] == (day, defaulted), text


@pytest.mark.parametrize("text", ["2024-02-29", "2020-W53-7", "2026-12-31T23:59:59.999999+14:00", "20260101T0800"])
def test_valid_forms_agree_with_python(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(parse_iso_date(F.col("t"))).first()[0]
    assert got == dt.datetime.fromisoformat(text).date()


def test_stamp_text_is_oslo_time_with_milliseconds_cut(spark):
    now = dt.datetime(2026, 7, 1, 10, 15, 30, 987654, tzinfo=dt.timezone.utc)
    got = spark.range(1).select(format_stamp(utc_wall_clock(now), "Europe/Oslo")).first()[0]
    assert got == "2026-07-01T12:15:30.987"
