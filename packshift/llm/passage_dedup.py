"""Removal of passages that an earlier document already has.

A passage is ``words`` or more consecutive words. Every run of that many words
has a seed, its ``SEED`` consecutive words with the least hash, so equal runs have
equal seeds. Documents meet where they share a seed. From there the match with
the earliest of them is extended word by word in both directions, and what is
long enough goes. Runs that differ from that document may still equal each
other: they meet again by the first word that differs, and are extended against
the earliest of these, until no two documents are left together. So no pairs of
a group are ever listed.

Defined results: null text has no words. Documents come in order of their id,
which is an integer, nulls first. Only another id counts as earlier, so neither a
document's own repetitions nor rows with one id remove anything from each other.
Words compare by 64-bit hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from packshift.llm.common import WORD, stage, words_of
from packshift.session import ship_package

SEED = 16
CHUNK = 1 << 21
NULL_ID = -(1 << 63)
# Seeds that many different texts surround are looked for in one text of so many,
# and the matches around them spread over all tasks. It changes no result.
SAMPLED = 64
CROWDED = 10_000
MOST_CROWDED = 100_000

MATCH = "seed bigint, id bigint, sig int, at int, first int, last int, digest bigint, repeats boolean, crowded boolean"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n, factor)]))


def seeded_runs(hashes: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Runs of ``words`` words by seed: its hash and place, and the first and last
    start of the consecutive runs that have it, with a hash of all their words.

    ``owner`` numbers the document of each word; runs stay inside one.
    """
    n = len(hashes) - words + 1
    if n <= 0:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int64, np.uint64))
    upto = np.concatenate([[np.uint64(0)], np.cumsum(hashes * _powers(_FACTOR, len(hashes) - 1))])
    back = _powers(_INVERSE, len(hashes))
    grams = _mixed((upto[SEED:] - upto[:-SEED]) * back[: len(hashes) - SEED + 1])
    # The leftmost of the least hashes in each run, by doubling the span.
    least, span, width = np.arange(len(grams)), 1, words - SEED + 1

    def lesser(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(grams[b] < grams[a], b, a)

    while span * 2 <= width:
        least, span = lesser(least[:-span], least[span:]), span * 2
    least = lesser(least[:n], least[width - span : width - span + n])
    inside = np.flatnonzero(owner[:n] == owner[words - 1 :])
    place = least[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1] + 1)
    first = inside[new]
    last = inside[np.append(np.flatnonzero(new)[1:], len(inside)) - 1] if len(inside) else first
    place = place[new]
    whole = (upto[last + words] - upto[first]) * back[first]
    return grams[place], place, first, last, _mixed(whole + (place - first).astype(np.uint64))


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All word hashes of a batch, the row of each, and where each row begins."""
    lists = batch.column("words")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    return lists.flatten().to_numpy().view(np.uint64), np.repeat(np.arange(len(sizes)), sizes), offsets[:-1] - offsets[0]


def _seeds(words: int, crowded: np.ndarray):
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owner, begins = _flat(batch)
            ids, sigs = batch.column("id").to_numpy(), batch.column("sig").to_numpy()
            for start in range(0, max(1, len(hashes) - words + 1), CHUNK):
                part = slice(start, start + CHUNK + words - 1)
                seed, at, first, last, digest = seeded_runs(hashes[part], owner[part], words)
                row = owner[part][first]
                shift = start - begins[row]
                seed, digest = seed.view(np.int64), digest.view(np.int64)
                columns = [seed, ids[row], sigs[row], *((x + shift).astype(np.int32) for x in (at, first, last)), digest]
                columns += [_repeats_here(seed, ids[row], digest), np.isin(seed, crowded)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in MATCH.split(", ")])

    return seeds


def _repeats_here(seed: np.ndarray, ids: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which runs equal those of an earlier document in the same batch.

    They are settled where they are, so what fills a large part of the corpus
    reaches the task of its seed about once a batch.
    """
    order = np.lexsort((ids, digest, seed))
    new = np.ones(len(order), bool)
    new[1:] = (seed[order][1:] != seed[order][:-1]) | (digest[order][1:] != digest[order][:-1])
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    repeats = np.empty(len(order), bool)
    repeats[order] = ids[order] > ids[order][start]
    return repeats


def crowded_seeds(rows: DataFrame, words: int, sampled: int = SAMPLED, crowded: int = CROWDED) -> np.ndarray:
    """Seeds in about ``crowded`` or more different texts, judged by a sample."""
    some = rows.where(F.col("sig") % sampled == 0).mapInArrow(_seeds(words, np.empty(0, np.int64)), MATCH)
    many = some.groupBy("seed").agg(F.countDistinct("digest").alias("n")).where((F.col("n") > 1) & (F.col("n") * sampled >= crowded))
    return np.array([r["seed"] for r in many.orderBy(F.desc("n"), "seed").limit(MOST_CROWDED).collect()], np.int64)


def _contexts(words: int):
    """The words around each open seed, as bytes with the seed at a fixed place."""
    before = words - SEED
    span = np.arange(-before, words)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, _, begins = _flat(batch)
            places = batch.column("open")
            row = np.repeat(np.arange(batch.num_rows), np.diff(places.offsets.to_numpy()))
            seed, at, first, last = (places.flatten().field(c).to_numpy() for c in ("seed", "at", "first", "last"))
            # Many places at once would take much memory where texts are long.
            for k in range(0, len(row), 1 << 14):
                part = slice(k, k + (1 << 14))
                where = at[part, None].astype(np.int64) + span
                known = (where >= first[part, None]) & (where < last[part, None] + words)
                around = np.where(known, hashes[np.where(known, where + begins[row[part], None], 0)], np.uint64(0))
                size = around.shape[1] * 8
                ends = pa.py_buffer(np.arange(len(around) + 1, dtype=np.int32) * size)
                binary = pa.Array.from_buffers(pa.binary(), len(around), [None, ends, pa.py_buffer(around.tobytes())])
                columns = [seed[part], batch.column("id").to_numpy()[row[part]], batch.column("sig").to_numpy()[row[part]]]
                columns += [at[part], first[part] - at[part], last[part] - at[part]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), binary], ["meet", "id", "sig", "at", "low", "high", "around"])

    return contexts


def _extend(words: int):
    """Extend each match with the earliest document of its group both ways.

    Yields the words to remove (``meet`` null), and the starts of runs that
    differ from that document, under the word where they do.
    """
    before = words - SEED
    names = ["meet", "id", "sig", "at", "low", "high", "around"]

    def equal_from_seed(same: np.ndarray) -> np.ndarray:
        return np.argmin(np.column_stack([same, np.zeros(len(same), bool)]), axis=1)

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for c in ("around", "earliest"))
            meet, ids, sigs, at, low, high, rival = (batch.column(c).to_numpy() for c in [*names[:6], "earliest_id"])
            same = (own == other) & (own != 0)
            left, right = equal_from_seed(same[:, :before][:, ::-1]), equal_from_seed(same[:, words:])
            # Runs start from ``low`` to ``high``; those within the match are alike.
            begin, end = np.maximum(low, -left), np.minimum(high, right - before)
            gone = np.flatnonzero((begin <= end) & (ids > rival))
            nothing = pa.nulls(len(gone), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(gone), pa.int64()), *(pa.array(c[gone].astype(t)) for c, t in ((ids, np.int64), (sigs, np.int32), (at, np.int32), (begin, np.int32), (end, np.int32))), nothing], names
            )
            rows = np.arange(len(own))
            padded = np.column_stack([own, np.zeros(len(own), np.uint64)])
            for side, low_, high_, place, word in (
                (1, low, np.minimum(high, -left - 1), left, padded[rows, before - 1 - left]),
                (2, np.maximum(begin, right - before + 1), high, right, padded[rows, words + right]),
            ):
                still = np.flatnonzero(low_ <= high_)
                under = _mixed(meet.view(np.uint64) * _FACTOR + word + (place * 4 + side).astype(np.uint64))[still].view(np.int64)
                columns = [under, ids[still], sigs[still], at[still], low_[still].astype(np.int32), high_[still].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column("around").take(pa.array(still))], names)

    return extend


def shared_ranges(rows: DataFrame, words: int, sampled: int = SAMPLED, crowded: int = CROWDED) -> DataFrame:
    """Word ranges (id, sig, start, stop) that earlier documents have."""
    found = rows.mapInArrow(_seeds(words, crowded_seeds(rows, words, sampled, crowded)), MATCH)
    meet = F.when(F.col("repeats"), F.xxhash64("id", "at")).when(F.col("crowded"), F.xxhash64("seed", "digest")).otherwise(F.col("seed"))
    met, alike = Window.partitionBy("meet"), Window.partitionBy("meet", "digest")
    met_again = found.withColumn("meet", meet).select(
        "*",
        F.min("id").over(alike).alias("earliest"),
        (F.col("crowded") | (F.min("digest").over(met) < F.max("digest").over(met))).alias("open"),
    )
    repeated = F.col("repeats") | (F.col("id") > F.col("earliest"))
    settled = stage(
        met_again.select("seed", "id", "sig", "at", "first", "last", repeated.alias("repeated"), "open").where("repeated or open"), "settled-runs"
    )
    ranges = [settled.where("repeated").select("id", "sig", F.col("first").alias("start"), (F.col("last") + words).alias("stop"))]
    wanted = settled.where("not repeated").groupBy("id", "sig").agg(F.collect_list(F.struct("seed", "at", "first", "last")).alias("open"))
    group = "meet bigint, id bigint, sig int, at int, low int, high int, around binary"
    left = stage(rows.join(wanted, ["id", "sig"]).mapInArrow(_contexts(words), group), "open-matches")
    while True:
        place = F.struct("id", "at", "around")
        groups = left.where("meet is not null").groupBy("meet").agg(F.min(place).alias("e"), F.max("id").alias("latest"))
        earliest = stage(groups.where("latest > e.id").select("meet", F.col("e.id").alias("earliest_id"), F.col("e.around").alias("earliest")), "earliest-matches")
        if earliest.isEmpty():
            return _union(ranges)
        left = stage(left.join(earliest, "meet").mapInArrow(_extend(words), group), "open-matches")
        gone = left.where("meet is null")
        ranges.append(gone.select("id", "sig", (F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high") + words).alias("stop")))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each text that no range covers, joined by one space."""
    word = re.compile(WORD)
    for batch in batches:
        sizes, removed, kept = [], [], []
        for text, gone in zip(batch.column("text"), batch.column("gone"), strict=True):
            words, left, at = word.findall(text.as_py()), [], 0
            for r in sorted(gone.as_py() or [], key=lambda r: r["start"]):
                left += words[at : r["start"]]
                at = max(at, r["stop"])
            left += words[at:]
            sizes.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(" ".join(left))
        columns = [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept"])


def remove_shared_passages(
    docs: DataFrame, words: int = 50, id_column: str = "doc_id", text: str = "text", sampled: int = SAMPLED, crowded: int = CROWDED
) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay."""
    if words < SEED:
        raise ValueError(f"words must be {SEED} or more")
    ship_package(docs.sparkSession)
    body = F.coalesce(docs[text], F.lit(""))
    texts = docs.select(
        docs[id_column].alias("doc_id"),
        F.coalesce(docs[id_column], F.lit(NULL_ID)).cast("long").alias("id"),
        F.shiftrightunsigned(F.xxhash64(body), 33).cast("int").alias("sig"),
        body.alias("text"),
    )
    rows = texts.select("id", "sig", F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    ranges = stage(shared_ranges(rows, words, sampled, crowded), "shared-ranges")
    gone = ranges.groupBy("id", "sig").agg(F.collect_list(F.struct("start", "stop")).alias("gone"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(gone, ["id", "sig"], "left").select("doc_id", "text", "gone").mapInArrow(
        _without, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string"
    )
