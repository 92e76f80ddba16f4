"""Mixing sources to target weights by pivotal dependent rounding.

A source that should give 1.3 times its words gives every document once and
three documents in ten twice. Which ones is settled by pivotal rounding: of two
documents with open probabilities, words move from one to the other, in a
random direction that keeps both expectations, until one is settled at 0 or 1.
The words taken from a source therefore stay within one document of its target.

Blocks of some tens of documents are rounded at a time. Each leaves at most one
open document; those form the blocks of the next level, up to one per source.

Defined results: a null source is a source of its own, last in order. Documents
without words take nothing. Random choices depend on ids and texts only, so
reruns agree. Repeated rows are separate documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packshift.llm.common import WORD, let, stage, stage_rows

BLOCK = 64
MOST_COPIES = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float) -> DataFrame:
    """Target words per source from its ``source`` and ``source_size``.

    Sources in code-point order take the weights in turn. No target exceeds
    twice its source; what is cut off goes to the others by weight. With
    sources ordered by the level at which they fill up, that level follows from
    running sums. One row per source enters the ordering window, no document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    caps = sizes.select(
        "source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight")
    ).withColumn("cap", MOST_COPIES * F.col("source_size"))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = filled.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("cap").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - before) / rest
    levels = caps.withColumn("level", level).withColumn("fits", F.col("level") <= F.col("cap") / F.col("weight"))
    final = F.first(F.when(F.col("fits"), F.col("level")), ignorenulls=True).over(everything)
    return levels.select("source", "source_size", F.coalesce(F.least("cap", final * F.col("weight")), "cap").alias("target"))


def _round_block(items: Column) -> Column:
    """Settle all but one item of a block; items have key, row_id, size, words.

    ``words`` is the item's size times its open probability.
    """

    def pair(state: Column, item: Column) -> Column:
        held = state["held"]
        up = F.least(held["size"] - held["words"], item["words"])
        down = F.least(held["words"], item["size"] - item["words"])
        chance = F.pmod(F.xxhash64(held["key"], item["key"], held["words"]), F.lit(1 << 30)) / float(1 << 30)

        def settle(move: Column) -> Column:
            # The held item is settled if the move filled or emptied it.
            rises = move["rises"]
            step = F.when(rises, up).otherwise(-down)
            done = F.when(rises, up == held["size"] - held["words"]).otherwise(down == held["words"])
            left = lambda x, words: F.struct(x["key"].alias("key"), x["row_id"].alias("row_id"), x["size"].alias("size"), words.alias("words"))
            chosen = F.when(done, F.struct(held["row_id"].alias("row_id"), rises.alias("up"))).otherwise(
                F.struct(item["row_id"].alias("row_id"), (~rises).alias("up"))
            )
            return F.struct(
                F.when(done, left(item, item["words"] - step)).otherwise(left(held, held["words"] + step)).alias("held"),
                F.concat(state["settled"], F.array(chosen)).alias("settled"),
            )

        return let(F.struct((chance * (up + down) < down).alias("rises")), settle)

    nothing = F.array().cast("array<struct<row_id:bigint,up:boolean>>")
    start = F.struct(F.get(items, F.lit(0)).alias("held"), nothing.alias("settled"))
    return F.aggregate(F.slice(items, 2, F.size(items)), start, pair)


def _pivotal_rounding(items: DataFrame, largest: int) -> DataFrame:
    """``row_id`` and ``up`` for items of (source, n, key, row_id, size, words);
    ``n`` is the number of items of the source, at most ``largest``."""
    settled = None
    while True:
        blocks = F.ceil(F.col("n") / BLOCK)
        grouped = items.groupBy("source", blocks.alias("n"), F.pmod(F.xxhash64("key", "n"), blocks).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("key", "row_id", "size", "words"))).alias("items")
        )
        level = stage(grouped.select("source", "n", _round_block(F.col("items")).alias("r")).select("source", "n", "r.*"), "rounding")
        done = level.select(F.explode("settled").alias("s")).select("s.*")
        settled = done if settled is None else settled.unionByName(done)
        items = level.select("source", "n", "held.*")
        largest = -(-largest // BLOCK)
        if largest <= 1:
            # One document per source is still open; the nearer side costs least.
            return settled.unionByName(items.select("row_id", (2 * F.col("words") >= F.col("size")).alias("up")))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    share: float = 1.5,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Every document as ``doc`` (columns ``keep``) with ``size`` in words,
    ``source_size``, ``target`` of its source, ``copies`` and ``taken`` words."""
    rows = stage_rows(
        docs.select(
            F.struct(*[docs[c] for c in keep]).alias("doc"),
            docs[source].alias("source"),
            F.xxhash64(docs[id_column], docs[text]).alias("key"),
            F.coalesce(F.regexp_count(docs[text], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    sizes = stage(sizes, "source-sizes")
    targets = source_targets(sizes, weights, share).join(sizes.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stage(targets.withColumn("whole", F.floor(rate)).withColumn("open", rate - F.col("whole")), "source-targets")
    placed = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    items = placed.where("size > 0 and open > 0").select(
        "source", "n", "key", "row_id", F.col("size").cast("double").alias("size"), (F.col("size") * F.col("open")).alias("words")
    )
    largest = sizes.agg(F.max("n")).first()[0] or 0
    ups = stage(_pivotal_rounding(items, largest).where("up").select("row_id", F.lit(1).alias("extra")), "rounded-up")
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0))).otherwise(0)
    return (
        placed.join(ups, "row_id", "left")
        .withColumn("copies", copies.cast("int"))
        .select("doc", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
    )


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    mixed = mix_sources(docs, weights, share, keep=docs.columns)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
