"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns the columns of the
documents table; the last one returns the place of every piece in a sequence.
``run`` writes each result to the shared folder and reads it again, so a stage
never repeats the work of an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packshift.llm import line_dedup, packing, quality_rules, simhash, source_mixing
from packshift.llm.common import read_table, stage
from packshift.llm.queries import VOCABULARY


def set_apart(docs: DataFrame) -> DataFrame:
    """The text and its id under their names, all but the text in ``doc``.

    Steps add columns of their own; a document may have some of the same name.
    """
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"))


def put_back(docs: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The ``columns`` that documents had before, but for the ``new`` ones."""
    new = {"text": F.col("text"), **new}
    return docs.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return put_back(quality_rules.quality_ledger(set_apart(docs)).where(quality_rules.passes("v1")), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier passage."""
    cleaned = line_dedup.drop_repeated_lines(set_apart(docs))
    new = {}
    if "n_chars" in docs.columns:
        changed = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("doc.n_chars"))
        new["n_chars"] = changed.cast(docs.schema["n_chars"].dataType)
    return put_back(cleaned, docs.columns, **new)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.one_of_each_group(docs, shingle=3, radius=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them: not at all, once or twice."""
    return source_mixing.mixed_documents(docs, weights=(3, 1, 2), share=1.5)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1,024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), capacity=1024, end=2)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of ``documents.parquet`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
