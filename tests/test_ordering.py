"""Request order, source order and gap-free numbering."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from packshift.operators.ordering import number_rows, request_order, source_order
from packshift.operators.requests import build_requests, request_lines
from packshift.policy import Policy

ROW = "target_date date, from_whs string, to_whs string, doc_entry bigint, line_num int, item_code string, quantity decimal(19,2)"


def rows(spark, data):
    return spark.createDataFrame([(*row[:-1], Decimal(row[-1])) for row in data], ROW)


def test_request_order_ignores_case_and_keeps_source_order(spark):
    import datetime as dt

    day = dt.date(2026, 1, 5)
    # Fed in scrambled order on purpose.
    data = [
        (day, "999", "221", 1, 2, "_x", 1),
        (day, "999", "221", 2, 0, "b", 1),
        (day, "999", "221", 1, 0, "a", 1),
        (day, "999", "221", 3, 0, "A", 1),
        (day, "999", "221", 1, 1, "B", 1),
    ]
    lines = request_lines(rows(spark, data), Policy()).orderBy("LineNum").collect()
    assert [(r.LineNum, r.ItemCode) for r in lines] == [(0, "a"), (1, "A"), (2, "B"), (3, "b"), (4, "_x")]


def test_sharp_s_upper_cases_like_python(spark):
    got = spark.createDataFrame([("straße",)], "s string").select(F.upper("s")).first()[0]
    assert got == "straße".upper() == "STRASSE"


def test_requests_hold_lines_in_order_and_skip_non_positive(spark):
    import datetime as dt

    day = dt.date(2026, 1, 5)
    data = [(day, "999", "221", d, 0, f"SKU{d % 7}", q) for d, q in [(1, 3), (2, 0), (3, 5), (4, -1), (5, 2)]]
    requests = build_requests(rows(spark, data), "tag").collect()
    assert len(requests) == 1
    numbers = [line.LineNum for line in requests[0].StockTransferLines]
    assert numbers == [0, 1, 2]
    assert requests[0].Comments == "tag"


@pytest.mark.parametrize("ranges", [None, 1, 5])
def test_bucketed_numbering_equals_a_plain_window(spark, ranges):
    rng = random.Random(7)
    import datetime as dt

    data = []
    for _ in range(3000):
        day = dt.date(2026, 1, rng.randint(1, 4))
        doc = rng.randint(1, 400)
        item = rng.choice(["SKU1", "sku1", "SKU2", "_z", "a", "A ", "SKU1"])
        data.append((day, "999", rng.choice(["221", "300"]), doc, rng.randint(0, 5), item, rng.randint(1, 9)))
    data += data[:200]  # copies of lines
    df = rows(spark, data)
    for order_of in (source_order, request_order):
        order, buckets, within = order_of(Policy(number_bucket_docs=16))
        numbered = number_rows(df, ["target_date"], within, buckets, "position", offset_ranges=ranges)
        plain = df.withColumn("position", F.row_number().over(Window.partitionBy("target_date").orderBy(*order)) - 1)
        # Rows tying on every order key may take their numbers in any order,
        # so compare (order keys, position) pairs rather than whole rows.
        keys = [F.col("target_date"), *[c.alias(f"k{i}") for i, c in enumerate(order)], F.col("position")]
        got = sorted(tuple(r) for r in numbered.select(*keys).collect())
        want = sorted(tuple(r) for r in plain.select(*keys).collect())
        assert got == want


def test_numbering_has_no_gaps_per_group(spark):
    import datetime as dt

    data = [(dt.date(2026, 1, 1 + i % 3), "999", "221", i, 0, f"S{i % 11}", 1) for i in range(500)]
    lines = request_lines(rows(spark, data), Policy(number_bucket_docs=8))
    per_run = lines.groupBy("target_date").agg(
        F.min("LineNum").alias("lo"), F.max("LineNum").alias("hi"), F.count("*").alias("n"),
        F.count_distinct("LineNum").alias("distinct"),
    )
    for r in per_run.collect():
        assert r.lo == 0 and r.hi == r.n - 1 and r.distinct == r.n
