"""Every corpus operator applied to a folder of tables.

Each function takes the session and a folder with ``documents.parquet``,
``labels.parquet`` for toxicity and ``benchmark.parquet`` as the target of a
draw. Most return one row per document, or per piece of one, over whole tables
and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packshift.llm import (
    collocations,
    exact_dedup,
    importance,
    language_id,
    line_dedup,
    packing,
    passage_dedup,
    quality_rules,
    secret_scan,
    simhash,
    source_mixing,
    suffix_dedup,
    toxicity,
)
from packshift.llm.common import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"


def fold(parts: int) -> Column:
    """Which of ``parts`` folds a document is in, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which one stays."""
    return exact_dedup.deduplicate(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 100-byte strings seen earlier."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents"), length=100)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes."""
    mixed = source_mixing.mix_sources(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5)
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1,024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return packing.pack(read_table(spark, folder, "documents"), vocabulary, capacity=1024, end=2)


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of three or more lines seen earlier."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and its group of near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, radius=3)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by format, and all places."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    names = F.array(*[F.lit(kind) for kind, *_ in secret_scan.FORMATS], F.lit("random"))
    label = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    last = len(secret_scan.FORMATS)
    extra = F.transform("random", lambda s: F.struct(s["start"].alias("start"), F.lit(last).alias("kind"), s["end"].alias("end")))
    many = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[many(order).alias(f"n_{kind}") for order, (kind, *_) in enumerate(secret_scan.FORMATS)],
        F.sha2(F.array_join(F.transform("known", label), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(F.sort_array(F.concat("known", extra)), label), ",").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of five is never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return toxicity.score_toxicity(docs, labels, held_out=fold(5) == 0)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and failed rules of every document, and whether it stays."""
    ledger = quality_rules.quality_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id",
        *[F.col("quality")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v1").alias("kept"),
        "failed_bits",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of four is never learned from."""
    return language_id.identify_languages(read_table(spark, folder, "documents"), held_out=fold(4) == 2)


def collocations_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.mine_collocations(read_table(spark, folder, "documents"), longest=3, least=10, best=2000)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return importance.draw_by_importance(docs, target, percent=25, min_words=20, longest=2, buckets=10_000, seed=7)


def without_shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50 words that an earlier one has."""
    kept = passage_dedup.remove_shared_passages(read_table(spark, folder, "documents"), words=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
