"""Drawing the documents that resemble a target collection.

Every run of one to ``longest`` words is a feature, filed under one of
``buckets`` by its CRC-32. A bucket's gain says how much more often it occurs in
the target than in the documents. A document's weight is its mean gain, and
random noise on top of it turns picking the highest scores into a draw without
replacement. The texts are scanned once; what they leave is bucket numbers.

Defined results: null text has no words. Documents without words weigh 0. Only
those of ``min_words`` words or more can be drawn. The noise comes from the id,
so reruns agree and rows with one id get the same; a null id counts as empty.
Equal scores go to the smaller id, nulls first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packshift.llm.common import stage
from packshift.session import ship_package

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
# A-Z are lower-cased; every other byte separates.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def ngram_pattern(longest: int) -> regex.Pattern:
    """From the start of a word, it and up to ``longest - 1`` more, one group each."""
    return regex.compile(rb"(?<![^ ])([^ ]++)" + rb"( [^ ]++)?" * (longest - 1))


def ngram_hashes(text: str, pattern: regex.Pattern) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of words the pattern spans."""
    line = b" ".join(text.encode().translate(WORD_BYTES).split())
    words, out = 0, []
    for match in pattern.finditer(line, overlapped=True):
        words, crc = words + 1, 0
        for more in match.groups():
            if more is None:
                break
            crc = crc32(more, crc)
            out.append(crc)
    return words, out


def _features(longest: int, buckets: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = ngram_pattern(longest)
        for batch in batches:
            words, found = [], []
            for text in batch.column("text"):
                n, hashes = ngram_hashes(text.as_py(), pattern)
                words.append(n)
                found.append(np.array(hashes, np.int64) % buckets)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), lists], ["doc_id", "n_words", "features"])

    return features


def bucket_features(docs: DataFrame, id_column: str, text: str, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of every feature, repeats included."""
    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    return rows.mapInArrow(_features(longest, buckets), f"doc_id {kind}, n_words bigint, features array<int>")


def bucket_counts(rows: DataFrame, buckets: int) -> np.ndarray:
    """Features per bucket. Every task sums its own, so few rows move."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("features").flatten().to_numpy(), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in rows.select("features").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """1,000 times the log of how much likelier each bucket is in the target."""
    size, all_target, all_source = len(source), float(target.sum()), float(source.sum())
    gain = lambda t, s: math.floor(1000 * math.log((t + 1) * (all_source + size) / ((s + 1) * (all_target + size))))
    return np.array([gain(float(t), float(s)) for t, s in zip(target, source, strict=True)], np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("features")
            size = np.diff(lists.offsets.to_numpy())
            upto = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            end = np.cumsum(size)
            weight = (upto[end] - upto[end - size]) // np.maximum(size, 1)
            columns = [batch.column("doc_id"), batch.column("n_words"), pa.array(size.astype(np.int64)), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return weigh


def noise(id_column: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with ``place`` from 1 on in ``order``.

    Each task sorts one range of the order; the sizes of the ranges before it,
    one number per task, tell where its own places begin.
    """
    cut = stage(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranked-ranges")
    before = F.coalesce(F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = cut.groupBy("range").agg(F.count("*").alias("n")).select("range", before.alias("before"))
    within = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return cut.join(F.broadcast(sizes), "range").withColumn("place", F.col("before") + within).drop("range", "before")


def draw_by_importance(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
    id_column: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    The best ``percent`` of the documents that can be drawn have a rank.
    """
    rows = stage(bucket_features(docs, id_column, text, longest, buckets), "bucketed-features")
    wanted = bucket_features(target.select(F.lit(0).alias("doc_id"), target[target_text].alias("text")), "doc_id", "text", longest, buckets)
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(rows, buckets))
    kind = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(_weigh(gains), f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    able = F.col("n_words") >= min_words
    drawn = rows.where(able).count() * percent // 100
    placed = ranked(scored.withColumn("able", able), F.desc("able"), F.desc("score"), F.asc("doc_id"))
    rank = F.when(F.col("able") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))
