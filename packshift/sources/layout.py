"""Storage layout for repeated jobs: receipts co-bucketed by receipt key.

Every transfer job joins receipt lines, the largest table, to receipt
headers on ``doc_entry``. Written once as catalog tables bucketed by
``doc_entry`` into the same number of buckets (sorted within each bucket),
both tables are read already partitioned alike, and the join shuffles
neither side. Headers can also be partitioned by ``create_date`` so a
one-day job reads only that day's files. The code tables are small and are
stored plainly.

Tables are external: their files live below ``root`` (shared storage), and
the catalog only records where they are and how they are bucketed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from packshift.schemas import INPUT_SCHEMAS
from packshift.sources.tables import Tables, check_schema

RECEIPT_TABLES = ("receipt_header", "receipt_line")


def write_receipt_layout(
    tables: Tables,
    database: str,
    root: str,
    buckets: int,
    partition_headers_by_day: bool = True,
) -> None:
    """Store the seven tables as catalog tables below ``root``.

    ``buckets`` should give buckets of a few hundred megabytes of receipt
    lines; headers and lines must use the same number to join without a
    shuffle. Existing tables of the same name are an error.
    """
    spark = tables.receipt_header.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    root = root.rstrip("/")
    for name, df in tables.as_dict().items():
        writer = df.write.mode("errorifexists").format("parquet").option("path", f"{root}/{name}")
        if name in RECEIPT_TABLES:
            writer = writer.bucketBy(buckets, "doc_entry").sortBy("doc_entry")
        if name == "receipt_header" and partition_headers_by_day:
            writer = writer.partitionBy("create_date")
        writer.saveAsTable(f"`{database}`.`{name}`")


def load_tables_from_catalog(spark: SparkSession, database: str) -> Tables:
    """The seven tables from catalog ``database``, checked against their schemas."""
    return Tables(
        **{
            name: check_schema(spark.table(f"`{database}`.`{name}`"), schema, name)
            for name, schema in INPUT_SCHEMAS.items()
        }
    )
