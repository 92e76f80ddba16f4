"""Telling by bits which lines cannot match, and what relies on it."""

from __future__ import annotations

from pyspark.sql import functions as F
from packshift.operators import quality
from packshift.operators.joins import mark_possible
from packshift.sources.tables import load_tables


def test_marks_leave_out_most_others_and_never_a_match(spark):
    numbers = spark.range(-5_000, 20_000).select((F.col("id") * 1_000_003).alias("k")).unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS k"))
    for facts in (numbers, numbers.select(F.col("k").cast("string").alias("k"))):
        keys = facts.where(F.expr("CAST(k AS BIGINT) DIV 1000003 % 100 = 0") | F.col("k").isNull())
        marked = mark_possible(facts, keys, "k", "maybe")
        assert marked.columns == ["k", "maybe"] and marked.count() == 25_001
        possible = marked.where("maybe").select("k")
        assert keys.exceptAll(possible).count() == 0
        assert possible.count() < keys.count() + 50
        assert mark_possible(facts, keys.limit(0), "k", "maybe").where("maybe").count() == 1


def test_only_lines_that_may_lack_something_are_looked_up(spark, sf0001, monkeypatch):
    tables, flag, looked_up = load_tables(spark, sf0001), quality._flag_lines, []

    def watched(given, *options):
        looked_up.append(given.receipt_line.count())
        return flag(given, *options)

    monkeypatch.setattr(quality, "_flag_lines", watched)
    assert quality.judge_receipt_lines(tables).count() == tables.receipt_line.count() > 10 * looked_up[0] > 0
