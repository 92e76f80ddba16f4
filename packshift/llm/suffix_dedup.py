"""Removal of long byte strings that occur earlier in the corpus.

A string of ``length`` bytes is known by its anchor, the short substring with
the least hash: equal strings have equal anchors. Consecutive strings with one
anchor form a piece of text. Pieces meet by anchor, first as hashes: an anchor
that occurs once is done, and pieces equal in full repeat the first of them.
Where an anchor has different pieces around it, their texts are gathered in
shards. Each shard gets a suffix array and its common prefixes, which show equal
strings. Anchors that a sample finds crowded are spread over all tasks. Where an
anchor has more than one shard, each writes the strings it saw first, and these
are merged by string. At the end every document learns which bytes to drop.

Defined results: null text counts as empty. Documents come in order of their id,
nulls first; of rows with one id, the text hash decides. Rows equal in id and
text are one document and lose the same bytes. Ids are integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packshift.llm.common import stage
from packshift.llm.suffix_array import common_prefixes, suffix_array
from packshift.session import ship_package

GRAM = 24
CHUNK_BYTES = 1 << 19
SHARD_BYTES = 1 << 21
NULL_ID = -(1 << 63)
# One text in so many is searched for crowded anchors. Any anchor beyond the
# most crowded ones has less than one in MOST_CROWDED of all pieces.
SAMPLED = 64
MOST_CROWDED = 100_000
STRING_ROWS = 1 << 16

PIECES = "anchor bigint, id bigint, piece bigint, digest bigint, repeats boolean, crowded boolean"

# A piece's key holds 24 bits of the text hash, 32 of its start, 7 of its strings.
_SIG, _START, _COUNT = 39, 7, (1 << 7) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def anchored_pieces(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, anchor place, first start and number of strings per piece."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 3
    grams, size = data.astype(np.uint64) + np.uint64(1), 1
    eight = None
    while size < 16:
        grams = _mixed(grams[:-size] * np.uint64(0x9E3779B97F4A7C15) + grams[size:])
        size *= 2
        eight = grams if size == 8 else eight
    grams = _mixed(grams[: len(data) - GRAM + 1] * np.uint64(0x94D049BB133111EB) + eight[16:])
    # Least hash, then leftmost place, of the grams inside each string.
    least = (grams & ~np.uint64((1 << 24) - 1)) | np.arange(len(grams), dtype=np.uint64)
    window, span = length - GRAM + 1, 1
    while span * 2 <= window:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[:n], least[window - span : window - span + n])
    place = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return grams[place[first]], place[first], first, np.diff(np.append(first, n))


def _pieces(length: int, crowded: np.ndarray):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], [], []]
            for key, sig, text in zip(batch.column("id").to_numpy(), batch.column("sig").to_numpy(), batch.column("text"), strict=True):
                raw = memoryview(text.as_py().encode())
                # Long texts go in overlapping chunks; a piece cut in two is two pieces.
                for at in range(0, max(1, len(raw) - length + 1), CHUNK_BYTES):
                    part = raw[at : at + CHUNK_BYTES + length - 1]
                    anchor, place, first, count = anchored_pieces(np.frombuffer(part, np.uint8), length)
                    if not len(anchor):
                        continue
                    digest = xxhash.xxh3_64_intdigest
                    ends = (first + count + length - 1).tolist()
                    whole = np.array([digest(part[a:b], o) for a, b, o in zip(first.tolist(), ends, (place - first).tolist(), strict=True)], np.uint64)
                    out[0].append(anchor.view(np.int64))
                    out[1].append(np.full(len(anchor), key))
                    out[2].append((int(sig) << _SIG) | (first + at) << _START | count)
                    out[3].append(whole.view(np.int64))
            if out[0]:
                columns = [np.concatenate(c) for c in out]
                columns += [_repeats_here(*columns), np.isin(columns[0], crowded)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "id", "piece", "digest", "repeats", "crowded"])

    return pieces


def _repeats_here(anchor: np.ndarray, key: np.ndarray, piece: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which pieces equal an earlier one of the same batch.

    They are settled where they are, so a piece that fills a large part of the
    corpus reaches the task of its anchor about once a batch.
    """
    both = anchor * 31 + digest
    order = np.argsort(both)
    same = both[order][1:] == both[order][:-1]
    order = order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
    order = order[np.lexsort((piece[order], key[order], digest[order], anchor[order]))]
    repeats = np.zeros(len(anchor), bool)
    repeats[order] = _equal_an_earlier(*(c[order] for c in (anchor, key, piece, digest)))[1]
    return repeats


def _equal_an_earlier(anchor: np.ndarray, key: np.ndarray, piece: np.ndarray, digest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sorted pieces: the first of each content, and those that repeat it.

    A document that is there twice does not repeat itself.
    """
    first = np.ones(len(anchor), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])
    start = np.maximum.accumulate(np.where(first, np.arange(len(anchor)), 0))
    return first, (key != key[start]) | (piece != piece[start])


def _sort_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the pieces in a partition: which repeat another, which are still open.

    Other pieces of a crowded anchor are in other partitions, so it stays open.
    """
    names, parts = ["anchor", "id", "piece", "repeats", "crowded"], []
    for batch in batches:
        settled = pa.compute.filter(batch, batch.column("repeats"))
        yield settled.select(names)
        left = pa.compute.filter(batch, pa.compute.invert(batch.column("repeats")))
        parts.append([left.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "id", "piece", "digest", "crowded")])
    if not sum(len(p[0]) for p in parts):
        return
    anchor, key, piece, digest, crowded = (np.concatenate(c) for c in zip(*parts, strict=True))
    del parts
    order = np.lexsort((piece, key, digest, anchor))
    anchor, key, piece, digest, crowded = anchor[order], key[order], piece[order], digest[order], crowded[order]
    first, again = _equal_an_earlier(anchor, key, piece, digest)
    group = np.cumsum(np.concatenate([[True], anchor[1:] != anchor[:-1]])) - 1
    keep = again | first & (crowded | (np.bincount(group, weights=first)[group] > 1))
    yield pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (anchor, key, piece, again, crowded)], names)


def _shard_repeats(length: int, shard_bytes: int):
    names = ["id", "sig", "start", "stop", "string"]

    def search(shard: list[tuple[int, int, int, bytes, bool]], before: int | None, after: int | None) -> Iterator[pa.RecordBatch]:
        """Ranges that strings seen earlier in the shard cover, without ``string``.

        Strings seen first follow with their bytes if other shards have the same
        anchor: crowded ones, and those of the rows ``before`` and ``after``.
        """
        texts = [row[3] for row in shard]
        codes, array, rank = suffix_array(texts)
        shared = common_prefixes(codes, array, rank)
        sizes = np.array([len(t) + 1 for t in texts])
        owner = np.repeat(np.arange(len(texts)), sizes)
        inside = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        usable = inside < sizes[owner] - length
        keys, places = np.array([s[1] for s in shard]), np.array([s[2] for s in shard])
        sig, start = places >> _SIG, ((places >> _START) & 0xFFFFFFFF)
        group = np.empty(len(codes), np.int64)
        group[array] = np.cumsum(shared[array] < length)
        at = np.flatnonzero(usable)
        who = owner[at]
        order = np.lexsort((start[who] + inside[at], sig[who], keys[who], group[at]))
        at, ordered = at[order], group[at][order]
        repeated = np.concatenate([[False], ordered[1:] == ordered[:-1]])
        gone = at[repeated]
        who = owner[gone]
        yield covered(keys[who], sig[who], start[who] + inside[gone])
        elsewhere = np.array([s[4] or s[0] in (before, after) for s in shard])
        fresh = np.sort(at[~repeated & elsewhere[owner[at]]])
        data = np.lib.stride_tricks.sliding_window_view(np.frombuffer(b"\0".join(texts) + b"\0", np.uint8), length)
        for k in range(0, len(fresh), STRING_ROWS):
            part = fresh[k : k + STRING_ROWS]
            who = owner[part]
            begin = start[who] + inside[part]
            ends = np.arange(len(part) + 1, dtype=np.int32) * length
            strings = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(data[part].tobytes())])
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in (keys[who], sig[who], begin, begin + length)), strings], names)

    def covered(*found: np.ndarray) -> pa.RecordBatch:
        key, sig, start = (c[o] for o in [np.lexsort(found[::-1])] for c in found)
        fresh = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (sig[1:] != sig[:-1]) | (start[1:] != start[:-1] + 1)])[: len(key)])
        last = np.append(fresh[1:], len(key))[: len(fresh)] - 1
        columns = [pa.array(c) for c in (key[fresh], sig[fresh], start[fresh], start[last] + length)]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(fresh), pa.binary())], names)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size, before = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "id", "piece", "text", "crowded")), strict=True):
                if shard and row[:3] == shard[-1][:3]:
                    continue  # the same document again
                if size >= shard_bytes:
                    yield from search(shard, before, row[0])
                    shard, size, before = [], 0, shard[-1][0]
                shard.append(row)
                size += len(row[3])
        if shard:
            yield from search(shard, before, None)

    return repeats


def crowded_anchors(rows: DataFrame, length: int, shard_bytes: int, sampled: int = SAMPLED) -> np.ndarray:
    """Anchors whose different pieces fill about half a shard or more.

    They are estimated from one text in ``sampled``. A wrong guess costs time,
    not results.
    """
    pieces = rows.where(F.col("sig") % sampled == 0).mapInArrow(_pieces(length, np.empty(0, np.int64)), PIECES)
    contents = pieces.where("not repeats").groupBy("anchor").agg(F.countDistinct("digest").alias("n"))
    many = contents.where(F.col("n") * (sampled * length) > shard_bytes / 2).where("n > 1")
    return np.array([r["anchor"] for r in many.orderBy(F.desc("n"), "anchor").limit(MOST_CROWDED).collect()], np.int64)


def repeated_ranges(rows: DataFrame, length: int, shard_bytes: int = SHARD_BYTES, sampled: int = SAMPLED) -> DataFrame:
    """Byte ranges (id, sig, start, stop) that strings seen earlier cover."""
    pieces = rows.mapInArrow(_pieces(length, crowded_anchors(rows, length, shard_bytes, sampled)), PIECES)
    meets = F.when(F.col("repeats"), F.xxhash64("id", "piece")).when(F.col("crowded"), F.xxhash64("anchor", "digest")).otherwise(F.col("anchor"))
    sorted_out = stage(
        pieces.repartition(meets).mapInArrow(_sort_out, "anchor bigint, id bigint, piece bigint, repeats boolean, crowded boolean"),
        "repeated-pieces",
    )
    sig = F.shiftright("piece", _SIG)
    start = F.shiftright("piece", _START).bitwiseAND(F.lit(0xFFFFFFFF))
    stop = start + F.col("piece").bitwiseAND(F.lit(_COUNT)) + (length - 1)
    equal = sorted_out.where("repeats").select("id", sig.alias("sig"), start.alias("start"), stop.alias("stop"))
    place = F.struct("anchor", "piece", "crowded", start.alias("start"), stop.alias("stop"))
    wanted = sorted_out.where("not repeats").groupBy("id", sig.alias("sig")).agg(F.collect_list(place).alias("open"))
    bytes_of = lambda p: F.substring(F.col("raw"), (p["start"] + 1).cast("int"), (p["stop"] - p["start"]).cast("int"))
    cut = F.transform("open", lambda p: F.struct(p["anchor"].alias("anchor"), p["piece"].alias("piece"), p["crowded"].alias("crowded"), bytes_of(p).alias("text")))
    around = rows.withColumn("raw", F.encode("text", "UTF-8")).join(wanted, ["id", "sig"]).select("id", F.explode(cut).alias("p")).select("id", "p.*")
    searched = stage(
        around.repartition(F.when(F.col("crowded"), F.xxhash64("id", "piece")).otherwise(F.col("anchor")))
        .sortWithinPartitions("anchor", "id", "piece")
        .mapInArrow(_shard_repeats(length, shard_bytes), "id bigint, sig bigint, start bigint, stop bigint, string binary"),
        "searched-shards",
    )
    # A string is there once per shard at most; all but the first repeat it.
    nth = F.rank().over(Window.partitionBy("string").orderBy("id", "sig", "start"))
    merged = searched.where("string is not null").withColumn("nth", nth).where("nth > 1")
    ranges = ["id", "sig", "start", "stop"]
    return equal.unionByName(searched.where("string is null").select(ranges)).unionByName(merged.select(ranges))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, removed bytes and runs, and hash of what is left of each document."""
    for batch in batches:
        out = []
        for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
            raw = text.as_py().encode()
            left, removed, spans, at = hashlib.sha256(), 0, 0, 0
            end = -1
            for r in sorted(gone.as_py() or [], key=lambda r: r["start"]):
                if r["start"] > end:
                    left.update(raw[at : r["start"]])
                    spans, at, end = spans + 1, r["start"], r["start"]
                removed += max(0, r["stop"] - end)
                at = end = max(end, r["stop"])
            left.update(raw[at:])
            out.append((len(raw), removed, spans, left.hexdigest()))
        columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64()] * 3 + [pa.string()], strict=True)]
        if out:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_strings(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    sampled: int = SAMPLED,
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    ``shard_bytes`` is about how much text one suffix array covers; one text in
    ``sampled`` is searched for anchors that need more than one.
    """
    if not 2 * GRAM <= length <= GRAM + 126:
        raise ValueError(f"length must be {2 * GRAM} to {GRAM + 126} bytes")
    ship_package(docs.sparkSession)
    body = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(
        docs[id_column].alias("doc_id"),
        F.coalesce(docs[id_column], F.lit(NULL_ID)).cast("long").alias("id"),
        F.shiftrightunsigned(F.xxhash64(body), 40).alias("sig"),
        body.alias("text"),
    )
    ranges = stage(repeated_ranges(rows.drop("doc_id"), length, shard_bytes, sampled), "repeated-ranges")
    gone = ranges.groupBy("id", "sig").agg(F.collect_list(F.struct("start", "stop")).alias("gone"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return (
        rows.join(gone, ["id", "sig"], "left")
        .select("doc_id", "text", "gone")
        .mapInArrow(_without, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    )
