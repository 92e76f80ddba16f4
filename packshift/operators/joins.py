"""Join helpers: broadcast only behind a size check, salted shuffle otherwise.

A set of keys of any size is broadcast as bits instead, which tell what cannot match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
# Bits that stand for a set of keys: a prime, so that regular gaps between keys
# spread, and small enough that all of them, 64 to a row, can be broadcast.
KEY_BITS = 67_108_859


def bounded_row_counts(frames: dict[str, DataFrame], limit: int) -> dict[str, bool]:
    """For each frame, whether it has at most ``limit`` rows.

    Each task counts its own rows, so no row moves; all frames are counted in
    a single Spark job. Unfiltered tables are counted from file footers.
    """
    if not frames:
        return {}
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n")
        for name, df in frames.items()
    ]
    counts = {row["name"]: row["n"] for row in reduce(DataFrame.unionByName, parts).collect()}
    return {name: counts[name] <= limit for name in frames}


def join_small(facts: DataFrame, small: DataFrame, on, how: str = "inner", broadcastable: bool = True) -> DataFrame:
    """Join a table whose size was checked: broadcast when bounded, else let
    the planner (and AQE at runtime) choose the method."""
    return facts.join(F.broadcast(small) if broadcastable else small, on, how)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    *,
    broadcastable: bool,
    salt_buckets: int,
    how: str = "inner",
) -> DataFrame:
    """Join a fact table to a lookup holding at most one row per ``on`` key.

    A bounded lookup is broadcast, so facts never shuffle. An unbounded one is
    joined by shuffle; because one key (a hot item) may carry a third of all
    facts, each fact gets a deterministic salt in ``[0, salt_buckets)`` and the
    lookup is replicated once per salt, so a hot key spreads over
    ``salt_buckets`` tasks. The salt is a hash of the fact row, so a retried
    task routes every row exactly as before.
    """
    if broadcastable:
        return facts.join(F.broadcast(lookup), on, how)
    if salt_buckets <= 1:
        return facts.join(lookup, on, how)
    salted_lookup = lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    salted_facts = facts.withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in facts.columns]), F.lit(salt_buckets)))
    return salted_facts.join(salted_lookup, [on, SALT], how).drop(SALT)


def _slot(df: DataFrame, on: str) -> Column:
    """The bit of a key. Keys that are numbers in a row share few rows of bits."""
    number = F.xxhash64(on) if dict(df.dtypes)[on] == "string" else F.col(on)
    return F.pmod(number.cast("long"), F.lit(KEY_BITS).cast("long"))


def mark_possible(facts: DataFrame, keys: DataFrame, on: str, name: str) -> DataFrame:
    """Add ``name``: false for facts whose key is certainly not in ``keys``.

    It is true for all others, a few that are not in ``keys`` and those without a
    key included, so an exact join must follow for these. The facts do not shuffle.
    """
    slots = keys.where(F.col(on).isNotNull()).select(_slot(keys, on).alias("_slot"))
    bits = slots.groupBy(F.expr("_slot DIV 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(_slot % 64 AS INT)))").alias("_bits")
    )
    placed = facts.withColumn("_slot", _slot(facts, on)).withColumn("_word", F.expr("_slot DIV 64"))
    found = F.expr("getbit(_bits, CAST(_slot % 64 AS INT)) = 1")
    marked = placed.join(F.broadcast(bits), "_word", "left")
    return marked.withColumn(name, F.col(on).isNull() | F.coalesce(found, F.lit(False))).drop("_slot", "_word", "_bits")
