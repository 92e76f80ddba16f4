"""Input that must not pass: broken dates and stamps, missing columns."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from packshift.functions.dates import parse_iso_date
from packshift.functions.numeric import narrow, percent_of
from packshift.operators.ordering import prefix_offsets
from packshift.session import ensure_shared_dir
from packshift.sources.jdbc import as_input_table
from packshift.sources.tables import SchemaMismatch, read_table


def test_a_date_before_a_line_break_is_unusable(spark):
    df = spark.createDataFrame([("2026-02-26",), ("2026-02-26\n",), ("20260226\n",)], "d string")
    assert [r[0] is not None for r in df.select(parse_iso_date(F.col("d"))).collect()] == [True, False, False]


def test_percentages_over_a_billion_are_exact(spark):
    df = spark.createDataFrame([(Decimal("0.000003"), Decimal("9999999999.999999"))], "q decimal(19,6), p decimal(19,6)")
    assert df.select(narrow(percent_of(F.col("q"), F.col("p")), 19, 6)).first()[0] == Decimal("299.999999")


def test_erp_columns_match_in_any_case_and_may_not_be_missing(spark):
    rows = spark.createDataFrame([(1, "STK", None, "N")], "uomentry int, UOMCODE string, UomName string, Locked string")
    assert as_input_table(rows, "uom").first()["uom_code"] == "STK"
    with pytest.raises(SchemaMismatch, match="UomCode"):
        as_input_table(rows.drop("UOMCODE"), "uom")


def test_a_column_dropped_after_the_first_read_fails(spark, tmp_path):
    rows = spark.createDataFrame([(1, "STK", None, "N")], "uom_entry int, uom_code string, uom_name string, locked string")
    rows.write.parquet(f"{tmp_path}/uom.parquet")
    assert read_table(spark, str(tmp_path), "uom").count() == 1
    rows.drop("uom_code").write.mode("overwrite").parquet(f"{tmp_path}/uom.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "uom")


def test_offsets_do_not_depend_on_exchange_reuse(spark):
    ensure_shared_dir(spark)
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        sizes = spark.range(20_000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"), (F.col("id") % 7 + 1).alias("n"))
        got = {(r["g"], r["k"]): r["_offset"] for r in prefix_offsets(sizes, ["g"], "k", "n", 16).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    seen = {0: 0, 1: 0, 2: 0}
    for k in range(20_000):
        assert got[k % 3, k] == seen[k % 3]
        seen[k % 3] += k % 7 + 1
