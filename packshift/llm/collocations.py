"""Phrases whose words occur together far more often than their parts would.

Phrases are counted length by length. Only those whose shorter parts are all
frequent can be frequent themselves, which a bit sketch of the parts tells. Of
these candidates, a sample nominates the commonest for a trie, kept as a double
array: one array holds where a state's followers begin, the other whose follower
each slot is. Tasks advance the states of all text positions at once, word by
word, and add up how often each is reached, so the occurrences of common
phrases, most of all, never leave their task. Candidates outside the trie are
added up per slice of text and meet by phrase. Every count is exact.

Defined results: null text is empty, null language is ``und``. A-Z are
lower-cased. Phrases never cross line ends or any of ``.,;:!?``. Repeated rows count as
often as they occur. Words compare by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from packshift.llm.common import stage
from packshift.session import ship_package

# A-Z become lower case, marks that no phrase crosses a line feed, tabs a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))
# The trie holds at most so many phrases, nominated by about so many pieces of text.
# Both change only how much is added up outside it.
TRIE_PHRASES = 1 << 16
NOMINATORS = 160_000
# Bits of a sketch, in words of 64. One that fills up lets more candidates
# through; their counts decide in any case.
SKETCH_WORDS = 1 << 20
# Texts that are encoded together, and text positions a task looks at together.
TEXTS = 2000
SLICE = 1 << 19
# Words of a stored row, up to the next mark. Spark hands rows to Python in batches
# of a fixed number, so short rows bound a batch's memory however long the texts are.
PIECE = 64
BREAK = np.int64(0)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the texts, with ``BREAK`` at marks and text ends, in pieces that
    end there; after a few texts, one row with their distinct words and how often these occur."""
    kind = pa.struct([("hash", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("n", pa.int64())])
    names = ["words", "seen"]
    for batch in (b.slice(k, TEXTS) for b in batches for k in range(0, b.num_rows, TEXTS)):
        known, texts = {}, []
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            words = text.as_py().encode().translate(LETTERS).replace(b"\n", b" . ").split(b" ")
            words.append(b".")
            hashes = known.setdefault(lang, {b".": int(BREAK), b"": -1})
            for word in set(words):
                if word not in hashes:
                    hashes[word] = xxh3_64_intdigest(word, seed=xxh3_64_intdigest(lang)) >> 1 or 1
            codes = np.fromiter(map(hashes.__getitem__, words), np.int64, len(words))
            texts.append(codes[codes >= 0])
        flat = np.concatenate([*texts, np.empty(0, np.int64)])
        lists = pa.ListArray.from_arrays(pa.array(piece_ends(flat)), pa.array(flat))
        yield pa.RecordBatch.from_arrays([lists, pa.nulls(len(lists), pa.list_(kind))], names)
        kinds, counts = np.unique(flat, return_counts=True)
        seen = [(h, lang, w.decode()) for lang, hashes in known.items() for w, h in hashes.items() if h > 0]
        hashes, langs, words = zip(*seen, strict=True) if seen else ((), (), ())
        n = counts[np.searchsorted(kinds, np.array(hashes, np.int64))]
        columns = [pa.array(c, t) for c, t in ((hashes, pa.int64()), (langs, pa.string()), (words, pa.string()), (n, pa.int64()))]
        table = pa.ListArray.from_arrays(pa.array([0, len(seen)], pa.int32()), pa.StructArray.from_arrays(columns, fields=list(kind)))
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.list_(pa.int64())), table], names)


def piece_ends(words: np.ndarray) -> np.ndarray:
    """0 and the ends of pieces of about ``PIECE`` words, each behind a ``BREAK``."""
    breaks = np.flatnonzero(words == BREAK) + 1
    chosen = np.unique(np.searchsorted(breaks, np.arange(PIECE, len(words) + PIECE, PIECE)))
    return np.concatenate([[0], breaks[np.unique(np.minimum(chosen, len(breaks) - 1))]]).astype(np.int32)


def together(batches: Iterator[pa.RecordBatch], least: int = SLICE) -> Iterator[np.ndarray]:
    """The words of so many batches at a time that there are ``least`` or more."""
    held, size = [], 0
    for batch in batches:
        held.append(batch.column("words").flatten().to_numpy())
        size += len(held[-1])
        if size >= least:
            yield np.concatenate(held)
            held, size = [], 0
    if held:
        yield np.concatenate(held)


def phrase_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each row of word hashes."""
    out = np.zeros(len(words), np.uint64)
    for column in words.T:
        out = (out + column.view(np.uint64)) * _FACTOR
        out ^= out >> np.uint64(29)
    return out


@dataclass(frozen=True)
class Trie:
    """Phrases of equal length as a double array. A word is spelled by its number
    in the alphabet, as two digits, so a state has at most ``radix`` followers."""

    alphabet: np.ndarray
    radix: int
    base: np.ndarray
    check: np.ndarray
    phrases: np.ndarray
    state: np.ndarray

    def spell(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both digits of each word, and whether the trie has it."""
        at = np.minimum(np.searchsorted(self.alphabet, words), max(0, len(self.alphabet) - 1)).astype(np.int32)
        known = self.alphabet[at] == words if len(self.alphabet) else np.zeros(len(words), bool)
        return np.stack(np.divmod(at, np.int32(self.radix))), known

    def reach(self, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a phrase of the trie starts, and the states these end in."""
        digits, known = self.spell(words)
        at = np.flatnonzero(known[: len(words) - length + 1])
        states = np.ones(len(at), np.int32)
        for k in range(length):
            alive = known[at + k]
            at, states = at[alive], states[alive]
            for digit in digits:
                slots = self.base[states] + digit[at + k]
                alive = self.check[slots] == states
                at, states = at[alive], slots[alive]
        return at, states


def build_trie(phrases: np.ndarray) -> Trie:
    """The trie of ``phrases``, a row of word hashes each.

    States with many followers are placed first, in gaps if a few tries find one,
    else at the end; those with one follower fill whatever slots are left.
    """
    alphabet = np.unique(phrases)
    radix = int(len(alphabet) ** 0.5) + 1
    digits = np.stack(np.divmod(np.searchsorted(alphabet, phrases), radix), axis=2).reshape(len(phrases), 2 * phrases.shape[1])
    prefixes = [np.unique(digits[:, : k + 1], axis=0) for k in range(digits.shape[1])] if len(phrases) else []
    parent = [np.cumsum((np.diff(rows[:, :k], axis=0, prepend=-1) != 0).any(axis=1)) - 1 if k else np.zeros(len(rows), int) for k, rows in enumerate(prefixes)]
    sizes = [np.bincount(p) for p in parent]
    place = [np.zeros(len(s), np.int64) for s in sizes]
    crowds = sorted(((-n, k, i) for k, s in enumerate(sizes) for i, n in enumerate(s.tolist()) if n > 1))
    # Slot 0 stays empty, slot 1 is the root.
    top, rng = 2 + radix, np.random.default_rng(1)
    used = np.zeros(top + radix * (len(crowds) + 1) + sum(map(len, prefixes)), bool)
    begins = [np.cumsum(s) - s for s in sizes]
    for n, k, i in crowds:
        followers = prefixes[k][begins[k][i] : begins[k][i] - n, k]
        for at in rng.integers(2, top - radix + 1, 8):
            if not used[at + followers].any():
                break
        else:
            at, top = top, top + radix
        used[at + followers] = True
        place[k][i] = at
    free = np.flatnonzero(~used[2 + radix :]) + 2 + radix
    for k, rows in enumerate(prefixes):
        lone = np.flatnonzero(sizes[k] == 1)
        place[k][lone] = free[: len(lone)] - rows[begins[k][lone], k]
        used[free[: len(lone)]] = True
        free = free[len(lone) :]
    size = int(np.flatnonzero(used)[-1]) + 1 + radix if len(phrases) else 2 + radix
    base, check, state = np.zeros(size, np.int32), np.zeros(size, np.int32), np.ones(1, np.int64)
    for k, rows in enumerate(prefixes):
        base[state] = place[k]
        slots = place[k][parent[k]] + rows[:, k]
        check[slots] = state[parent[k]]
        state = slots
    whole = prefixes[-1].reshape(len(prefixes[-1]), -1, 2) if prefixes else np.empty((0, phrases.shape[1], 2), int)
    return Trie(alphabet, radix, base, check, alphabet[whole[:, :, 0] * radix + whole[:, :, 1]], state[: len(whole)])


def _count(length: int, trie: Trie, sketch: np.ndarray):
    """Occurrences of the phrases of ``length`` words whose parts may be frequent."""

    def rows(phrases: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        ends = np.arange(len(phrases) + 1, dtype=np.int32) * length
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases.ravel()))
        return pa.RecordBatch.from_arrays([lists, pa.array(n.astype(np.int64))], ["phrase", "n"])

    def may_be_frequent(parts: np.ndarray) -> np.ndarray:
        bit = phrase_hashes(parts) % np.uint64(len(sketch) * 64)
        return (sketch[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) > 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = np.zeros(len(trie.base), np.int64)
        for flat in together(batches):
            for start in range(0, len(flat) - length + 1, SLICE):
                words = flat[start : start + SLICE + length - 1]
                at, states = trie.reach(words, length)
                reached += np.bincount(states, minlength=len(reached))
                usable = np.ones(len(words) - length + 1, bool)
                usable[at] = False
                for k in range(length):
                    usable &= words[k : k + len(usable)] != BREAK
                others = np.lib.stride_tricks.sliding_window_view(words, length)[usable]
                others = others[may_be_frequent(others[:, :-1])]
                others = others[may_be_frequent(others[:, 1:])]
                _, one, sums = np.unique(phrase_hashes(others), return_index=True, return_counts=True)
                yield rows(others[one], sums)
        seen = reached[trie.state] > 0
        yield rows(trie.phrases[seen], reached[trie.state[seen]])

    return count


def sketch_of(phrases: DataFrame, size: int = SKETCH_WORDS) -> np.ndarray:
    """A bit per phrase hash, as 64-bit words: never more than ``size`` of them."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lists = batch.column("phrase")
                bit = phrase_hashes(lists.flatten().to_numpy().reshape(len(lists), -1)) % np.uint64(size * 64)
                value = np.uint64(1) << (bit & np.uint64(63))
                yield pa.RecordBatch.from_arrays([pa.array((bit >> np.uint64(6)).astype(np.int64)), pa.array(value.view(np.int64))], ["at", "bits"])

    table = phrases.select("phrase").mapInArrow(bits, "at bigint, bits bigint").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    sketch = np.zeros(size, np.uint64)
    sketch[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return sketch


def nominated(some: DataFrame, length: int, sketch: np.ndarray, most: int) -> np.ndarray:
    """The commonest candidates of a few documents, ``most`` at most."""
    nothing = build_trie(np.empty((0, length), np.int64))
    counts = some.mapInArrow(_count(length, nothing, sketch), "phrase array<bigint>, n bigint").groupBy("phrase").agg(F.sum("n").alias("n"))
    best = counts.where("n > 1").orderBy(F.desc("n"), "phrase").limit(most).select("phrase").toArrow()["phrase"].combine_chunks()
    return best.flatten().to_numpy().reshape(-1, length)


def frequent_phrases(texts: DataFrame, words: DataFrame, longest: int, least: int, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``phrase`` (word hashes) and ``n`` of all with 1 to ``longest`` words that
    occur ``least`` times or more. ``words`` holds those of one word."""
    share = NOMINATORS / max(NOMINATORS, texts.count())
    some = texts.sample(share, seed=1) if share < 1 else texts
    found = shorter = words
    for length in range(2, longest + 1):
        sketch = sketch_of(shorter)
        trie = build_trie(nominated(some, length, sketch, trie_phrases))
        counts = texts.mapInArrow(_count(length, trie, sketch), "phrase array<bigint>, n bigint")
        shorter = stage(counts.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), f"phrases-of-{length}")
        found = found.unionByName(shorter)
    return found


def scored(found: DataFrame, scale: int) -> DataFrame:
    """Each phrase with the cut at which its parts explain it best."""
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    phrases = found.where(F.size("phrase") > 1).withColumnRenamed("n", "a")
    cuts = phrases.select("phrase", "a", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    parts = cuts.withColumn("left", F.slice("phrase", 1, F.col("k"))).withColumn("right", F.slice("phrase", F.col("k") + 1, F.size("phrase")))
    for side, n in (("left", "l"), ("right", "r")):
        parts = parts.join(found.select(F.col("phrase").alias(side), F.col("n").alias(n)), side)
    parts = parts.withColumn("a2", exact("a") * exact("a") * F.lit(scale).cast("decimal(10,0)")).withColumn("lr", exact("l") * exact("r"))
    return parts.withColumn("score", F.expr("a2 div lr")).groupBy("phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))


def explained(found: DataFrame, percent: int) -> DataFrame:
    """Phrases that a longer one contains in at least ``percent`` of their places."""
    size = F.size("phrase")
    inner = F.flatten(
        F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n)))
    )
    longer = found.where(size > 2).select(F.col("n").alias("longer"), F.explode(inner).alias("phrase")).groupBy("phrase").agg(F.max("longer").alias("longer"))
    return found.join(longer, "phrase").where(100 * F.col("longer") >= percent * F.col("n")).select("phrase")


def mine_collocations(
    docs: DataFrame,
    longest: int = 3,
    least: int = 10,
    best: int = 2000,
    percent: int = 50,
    lang: str = "lang",
    text: str = "text",
    trie_phrases: int = TRIE_PHRASES,
) -> DataFrame:
    """The ``best`` collocations of each language: ``lang``, ``rank``, ``phrase``,
    its count ``a``, those of its parts ``l`` and ``r``, all words ``n``, ``score``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(docs[lang], F.lit("und")).alias("lang"), F.coalesce(docs[text], F.lit("")).alias("text"))
    encoded = stage(
        rows.mapInArrow(_encode, "words array<bigint>, seen array<struct<hash: bigint, lang: string, word: string, n: bigint>>"), "encoded-words"
    )
    seen = encoded.select(F.explode("seen").alias("s")).groupBy("s.hash", "s.lang", "s.word").agg(F.sum("s.n").alias("n"))
    seen = stage(seen, "counted-words")
    sizes = seen.groupBy("lang").agg(F.sum("n").alias("n"))
    known = seen.where(F.col("n") >= least)
    texts = encoded.where("words is not null").select("words")
    found = frequent_phrases(texts, known.select(F.array("hash").alias("phrase"), "n"), longest, least, trie_phrases)
    left = scored(found, 1_000_000).join(explained(found, percent), "phrase", "left_anti")
    spelled = (
        left.select("phrase", "a", "cut", F.posexplode("phrase").alias("at", "hash"))
        .join(known.select("hash", "lang", "word"), "hash")
        .groupBy("phrase", "a", "cut", "lang")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
        .select("lang", F.array_join("words.word", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return top.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
