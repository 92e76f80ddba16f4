"""Exact deduplication by recipes of content-defined chunks.

A text without its white space is cut into chunks at places that its content
decides, so equal texts give equal chunks. A chunk is known by a 64-bit hash,
checked against SHA-256: where one hash stands for several contents, a counter
tells them apart. A document becomes the ordered list of its chunks' ids, and
documents are equal when the lists are. Texts are read once and never shuffled.

Defined results: null text counts as empty, and all empty texts are equal. The
longest original text stays (code points), then the smallest id, nulls first.
Rows repeated in full are separate members of their group; of equal ones that
would all stay, exactly one is marked as kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.llm.common import SPACE, let, stage, stage_rows

# A chunk ends at the first sentence mark after 512 characters, else at 4096.
CHUNK = r"(?s).{512,4095}?[.!?。]|.{1,4096}"


def chunks_of(squeezed: Column, hash_bits: int) -> Column:
    """Hash and digest of each chunk, in order."""
    return F.transform(
        F.regexp_extract_all(squeezed, F.lit(CHUNK), F.lit(0)),
        lambda c: F.struct(
            F.shiftright(F.xxhash64(c), 64 - hash_bits).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest")
        ),
    )


def shared_hashes(chunks: DataFrame) -> DataFrame:
    """``hash`` and sorted ``digests`` of every hash that has several contents.

    All other hashes identify their chunk on their own.
    """
    seen = chunks.groupBy("hash").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
    doubted = stage(seen.where("low <> high").select("hash"), "doubted-hashes")
    return chunks.join(doubted, "hash", "left_semi").groupBy("hash").agg(F.sort_array(F.collect_set("digest")).alias("digests"))


def deduplicate(docs: DataFrame, id_column: str = "doc_id", text: str = "text", hash_bits: int = 64) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256`` of the text without white space."""

    def digest(t: Column) -> Column:
        return F.struct(F.sha2(t, 256).alias("sha"), chunks_of(t, hash_bits).alias("chunks"))

    body = F.coalesce(docs[text], F.lit(""))
    rows = stage_rows(
        docs.select(
            docs[id_column].alias("id"), F.length(body).alias("n_chars"), let(F.regexp_replace(body, SPACE, ""), digest).alias("t")
        ).select("id", "n_chars", F.col("t.sha").alias("text_sha256"), "t.chunks"),
        "chunked-texts",
    )
    chunks = rows.select("row_id", F.posexplode("chunks").alias("pos", "c")).select("row_id", "pos", "c.*")
    shared = stage(shared_hashes(chunks), "shared-hashes")
    number = F.array_position("digests", F.col("digest")).cast("int")
    numbers = (
        chunks.join(shared, "hash")
        .groupBy("row_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("pos", number))).alias("numbers"))
    )
    chunk_id = lambda c, i: F.struct(c["hash"].alias("hash"), F.coalesce(F.try_element_at(F.col("numbers"), i), F.lit(0)).alias("number"))
    recipes = stage(
        rows.join(numbers, "row_id", "left").select(
            "row_id", "id", "n_chars", "text_sha256", F.transform("chunks", chunk_id).alias("recipe")
        ),
        "recipes",
    )
    order = F.struct((-F.col("n_chars")).alias("longest"), "id", "row_id")
    groups = recipes.groupBy("recipe").agg(F.count("*").alias("n"), F.min(order).alias("best")).where("n > 1")
    repeated = F.col("n").isNotNull()
    return recipes.join(stage(groups, "equal-recipes"), "recipe", "left").select(
        F.col("id").alias("doc_id"),
        F.when(repeated, F.col("best.id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.when(repeated, F.col("best.row_id") == F.col("row_id")).otherwise(True).alias("kept"),
        "text_sha256",
    )
