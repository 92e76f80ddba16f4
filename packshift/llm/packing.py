"""Packing of tokenized documents into sequences by best fit.

Documents are tokenized once. What packing needs of them is their length, and
lengths are bounded by the sequence: equally long pieces are interchangeable,
and so are sequences with equal gaps. Best fit therefore works on sorted runs:
each sweep takes the longest pieces left, finds the smallest gap that holds
them, fills as many such gaps as there are pieces, by rank, and files what is
left of the gaps again. Every piece then finds its place from its rank among the
pieces of its length, which tasks count for themselves and one small table of
counts makes global.

Defined results: null text counts as empty and gives its end mark alone. Tokens
that the vocabulary adds whole, such as ``<|endoftext|>``, get their one id. Texts
longer than a sequence are cut so that only the first piece may be shorter.
Repeated rows and null ids are packed like all others.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packshift.llm.common import stage
from packshift.session import ship_package

# How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE_BEFORE_SPACE = re.compile(r" (?:\s|$)")
REMEMBERED_WORDS = 600_000


class WordCache(dict):
    """Token ids, as bytes, of words that follow a space, computed at first use.

    The split pattern never joins a space before a word to what precedes it, so
    a text's ids are those of its parts between such places. Added tokens are
    cut out first; the text on either side is split for itself.
    """

    def __init__(self, vocabulary: bytes, added: tuple[tuple[str, int], ...]):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.added = {token: array("I", [i]).tobytes() for token, i in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cuts = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None

    def encode(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def tokens(self, text: str) -> bytes:
        if self.cuts and self.cuts.search(text):
            return b"".join(self.added.get(part) or self.plain_tokens(part) for part in self.cuts.split(text))
        return self.plain_tokens(text)

    def plain_tokens(self, text: str) -> bytes:
        if SPACE_BEFORE_SPACE.search(text):
            return self.encode(text)
        first, *rest = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=1)
def word_cache(vocabulary: bytes, added: tuple[tuple[str, int], ...]) -> WordCache:
    """The cache of this Python worker, kept from task to task."""
    return WordCache(vocabulary, added)


def added_tokens(vocabulary: str | Path) -> tuple[tuple[str, int], ...]:
    """Tokens that are never split, from the JSON file beside the vocabulary."""
    described = json.loads(Path(vocabulary).with_suffix(".json").read_text("utf-8"))
    return tuple((t["content"], t["id"]) for t in described["added_tokens"])


def token_pieces(
    docs: DataFrame, vocabulary: str | Path, id_column: str = "doc_id", text: str = "text", capacity: int = 1024, end: int = 2
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, piece, start, length, CRC-32 of
    the ids, and ``task`` with the piece's ``place`` among equally long ones."""
    ship_package(docs.sparkSession)
    ranks, added = Path(vocabulary).read_bytes(), added_tokens(vocabulary)
    rows = docs.select(docs[id_column].alias("doc_id"), docs[text].alias("text"))
    mark = array("I", [end]).tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, task, seen = word_cache(ranks, added), TaskContext.get().partitionId(), defaultdict(int)
        names = ["piece", "start", "length", "ids_crc32", "task", "place"]
        for batch in batches:
            owner, out = [], []
            for row, value in enumerate(batch.column("text")):
                ids = cache.tokens(value.as_py() or "") + mark
                size = len(ids) // 4
                cuts = [0, *range(size % capacity or capacity, size + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    owner.append(row)
                    out.append((piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner, pa.int64())), *columns], ["doc_id", *names])

    kind = rows.schema["doc_id"].dataType.simpleString()
    numbers = "piece bigint, start bigint, length bigint, ids_crc32 bigint, task bigint, place bigint"
    return rows.mapInArrow(pieces, f"doc_id {kind}, {numbers}")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where runs of equally long pieces go.

    Rows: length, first rank, last rank, pieces per sequence, first sequence,
    offset. Their number is bounded by the capacity, not by the pieces.
    """
    gaps: list[tuple[int, int, int]] = []  # sorted (gap, first sequence, sequences)
    placed, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, n = gaps.pop(at)
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            each = gap // length
            full = min(n, left // each)
            if not full:
                each, full = left, 1
            placed.append((length, rank, rank + full * each - 1, each, first, capacity - gap))
            rank, left = rank + full * each, left - full * each
            for rest, start, many in ((gap - each * length, first, full), (gap, first + full, n - full)):
                if rest and many:
                    insort(gaps, (rest, start, many))
    return placed


def pack(
    docs: DataFrame, vocabulary: str | Path, id_column: str = "doc_id", text: str = "text", capacity: int = 1024, end: int = 2
) -> DataFrame:
    """The pieces of ``token_pieces`` with ``sequence_id`` and ``offset``."""
    spark = docs.sparkSession
    pieces = stage(token_pieces(docs, vocabulary, id_column, text, capacity, end), "token-pieces")
    by_task = stage(pieces.groupBy("length", "task").count(), "piece-counts")
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    # At most one row per possible length.
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(
        best_fit(counts, capacity), "length bigint, low bigint, high bigint, each bigint, first bigint, filled bigint"
    )
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    inside = F.col("rank") - F.col("low")
    return ranked.join(F.broadcast(runs), (ranked["length"] == runs["length"]) & F.col("rank").between(F.col("low"), F.col("high"))).select(
        "doc_id",
        F.col("piece").cast("int").alias("piece"),
        "start",
        ranked["length"],
        "ids_crc32",
        (F.col("first") + F.floor(inside / F.col("each"))).alias("sequence_id"),
        (F.col("filled") + inside % F.col("each") * ranked["length"]).alias("offset"),
    )
