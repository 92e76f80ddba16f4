"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packshift.session import ensure_shared_dir, materialize

# Words are runs of anything but ASCII white space: space, tab, line feed,
# vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A plain column used twice, or inside a lambda, may be evaluated at every
    use after the optimizer merges projections; a lambda variable is not.
    """
    return F.transform(F.array(value), body)[0]


def text_of(docs: DataFrame, text: str = "text") -> Column:
    """The text column, null read as empty."""
    return F.coalesce(docs[text], F.lit(""))


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then read files that any executor can reach, so a lost
    executor repeats no earlier work, and AQE knows the true size.
    """
    ensure_shared_dir(df.sparkSession)
    return materialize(df, purpose)


def stage_rows(df: DataFrame, purpose: str) -> DataFrame:
    """``stage`` with a unique ``row_id`` per row.

    Ids of documents may be null or repeat, so steps that bring rows together
    again use this one. It is fixed by the write; readers never recompute it.
    """
    return stage(df.withColumn("row_id", F.monotonically_increasing_id()), purpose)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")
