"""Schema checks on load, and the quarantine split of receipt lines."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from packshift.operators.quality import judge_receipt_lines, write_validated
from packshift.sources.tables import SchemaMismatch, load_tables, read_table


def test_missing_column_fails_the_load(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="packshift-schema-")
    spark.read.parquet(f"{sf0001}/uom.parquet").drop("locked").write.parquet(f"{folder}/uom.parquet")
    with pytest.raises(SchemaMismatch, match="missing column locked"):
        read_table(spark, folder, "uom")


def test_column_of_another_type_fails_the_load(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="packshift-schema-")
    spark.read.parquet(f"{sf0001}/item_group.parquet").withColumn(
        "markup_pct", F.col("markup_pct").cast("double")
    ).write.parquet(f"{folder}/item_group.parquet")
    with pytest.raises(SchemaMismatch, match="markup_pct is double"):
        read_table(spark, folder, "item_group")


def test_valid_and_quarantined_rows_add_up(spark, odd):
    tables = load_tables(spark, odd)
    judged = judge_receipt_lines(tables)
    folder = tempfile.mkdtemp(prefix="packshift-valid-")
    valid, quarantine = write_validated(judged, f"{folder}/lines")
    assert valid.count() + quarantine.count() == tables.receipt_line.count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"no_header", "no_item", "no_group", "null_quantity", "non_positive_quantity"}
    assert valid.where(F.col("quantity").isNull() | (F.col("quantity") <= 0)).count() == 0
