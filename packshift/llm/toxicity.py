"""Toxicity scores that see through disguised spelling.

Words with digits or signs for letters, dots or spaces between letters, or
letters written twice are read as a noisy channel: every character may stand for
several letters or none. One Viterbi search over this lattice, under a character
language model counted over the whole corpus, finds the likeliest reading; another,
over a trie, the terms that mark toxic documents. A term is restored if it is
about as likely as the likeliest reading. In runs of single letters the model
also tells where words may begin and end. Documents are scored by their terms.

Defined results: words of digits and signs alone are numbers and never read. A
doubled spelling that clean labelled texts use is a word of its own ("good" is
not "god"). A null or empty text has no terms and gets the score of a
document without evidence. Without labelled rows of both kinds every score is 0.
"""

from __future__ import annotations

import math
import re
from collections.abc import Container, Iterable, Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.llm.common import stage
from packshift.session import ship_package

# Letters that each sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "*": "aeiou", "#": "h",
}
BETWEEN = set("!?.-_*'`~,:;/\\|+")
EDGES = ".,;:!?\"'()[]{}<>*#%&|$-_/\\=~`"
LETTERS = 27  # 0 is the word's edge, 1 to 26 are a to z
SHORTEST_TERM = 3  # letters of a term that disguised words are searched for
UNLIKELY_READING = -8.0  # log odds of a term against the likeliest reading
UNLIKELY_BREAK = -6.0  # log odds of a word's edge against none
SPACED = re.compile(r"(?<!\S)(?:[^\s\w]?[\w@$!|+*][ ._*-]+){2,}[\w@$!|+*](?!\w)")
DOUBLED = re.compile(r"(.)\1")
NUMBER = re.compile(r"[^a-z]*[0-9][^a-z]*")

_CODES = np.zeros(256, np.int64)
_CODES[ord("a") : ord("z") + 1] = _CODES[ord("A") : ord("Z") + 1] = np.arange(1, 27)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LETTERS**3, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            if text.is_valid:
                c = _CODES[np.frombuffer(b"  " + text.as_py().encode() + b" ", np.uint8)]
                total += np.bincount((c[:-2] * LETTERS + c[1:-1]) * LETTERS + c[2:], minlength=LETTERS**3)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["gram", "n"])


def language_model(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log probability of a letter after the two before it, over all texts.

    Counts meet in one row per three letters, 19,683 at most.
    """
    ship_package(docs.sparkSession)
    grams = docs.select(docs[text].alias("text")).mapInArrow(_count_trigrams, "gram bigint, n bigint")
    table = grams.groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(LETTERS**3, 0.5)
    counts[table["gram"].to_numpy(np.int64)] += table["n"].to_numpy(np.float64)
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    # Half the weight on the two letters next to each other: rare words need it.
    pairs = counts.sum(axis=0)
    near = pairs / pairs.sum(axis=1, keepdims=True)
    return np.log(0.5 * counts / counts.sum(axis=2, keepdims=True) + 0.5 * near[None])


def letters_of(sign: str) -> str:
    return sign if "a" <= sign <= "z" else STANDS_FOR.get(sign, "")


def split_words(lowered: str) -> tuple[set[str], set[str]]:
    """Distinct plain words, and words with signs that may stand for letters."""
    words = set(lowered.split())
    plain = {w for w in words if w.isalpha()}
    disguised = set()
    for word in words - plain:
        bare = word.strip(EDGES)
        if bare.isalpha():
            plain.add(bare)
            if word[0] not in STANDS_FOR and word[-1] not in STANDS_FOR:
                continue
        if not NUMBER.fullmatch(word):
            disguised.add(word)
    return plain, disguised


class Restorer:
    """Finds terms in texts, disguised ones too."""

    def __init__(self, model: np.ndarray, terms: Iterable[str], own: Container[str] = ()):
        """``own`` are doubled spellings that are words of their own."""
        self.model, self.terms, self.own = model.tolist(), set(terms), own
        # The trie: followers of each node, its last two letters, the term it ends.
        self.next: list[dict[str, int]] = [{}]
        self.last, self.ends = [(0, 0)], {}
        usual = sorted(t for t in self.terms if len(t) >= SHORTEST_TERM and all("a" <= c <= "z" for c in t))
        for term in usual:
            self._add(term, term)
        for term in usual:
            if len(squeezed(term)) > SHORTEST_TERM:
                self._add(squeezed(term), term)
        self.whole_word = lru_cache(maxsize=200_000)(lambda word: self._search(word, {0, len(word)}))

    def _add(self, spelling: str, term: str) -> None:
        node = 0
        for letter in spelling:
            if letter not in self.next[node]:
                self.next[node][letter] = len(self.next)
                self.next.append({})
                self.last.append((self.last[node][1], ord(letter) - 96))
            node = self.next[node][letter]
        self.ends.setdefault(node, term)

    def _likeliest(self, signs: str) -> float:
        """Score of the likeliest reading; a state is the last two letters."""
        states = {(0, 0): 0.0}
        for sign in signs:
            letters, after = letters_of(sign), {}
            cost = 0.0 if letters == sign else -1.0
            for (a, b), score in states.items():
                if sign in BETWEEN or not letters or (b and chr(96 + b) in letters):
                    after[a, b] = max(score - 1.0, after.get((a, b), -math.inf))
                for letter in letters:
                    c = ord(letter) - 96
                    after[b, c] = max(score + self.model[a][b][c] + cost, after.get((b, c), -math.inf))
            states = after
        return max(score + self.model[a][b][0] for (a, b), score in states.items())

    def _search(self, signs: str, edges: Container[int]) -> frozenset[str]:
        """Terms that signs between two ``edges`` can stand for; a state is a node of the trie."""
        states: dict[int, tuple[float, int]] = {}
        found: dict[tuple[str, int], tuple[int, float]] = {}
        for i, sign in enumerate(signs):
            if i in edges:
                states[0] = (0.0, i)
            elif not states:
                continue
            letters, after = letters_of(sign), {}
            cost = 0.0 if letters == sign else -1.0
            for node, (score, start) in states.items():
                a, b = self.last[node]
                steps = [(node, -1.0)] if sign in BETWEEN or not letters or (b and chr(96 + b) in letters) else []
                steps += [(self.next[node][x], self.model[a][b][ord(x) - 96] + cost) for x in letters if x in self.next[node]]
                for to, step in steps:
                    after[to] = max((score + step, start), after.get(to, (-math.inf, 0)))
            states = after
            if i + 1 in edges:
                for node in states.keys() & self.ends.keys():
                    (score, start), (a, b) = states[node], self.last[node]
                    found.setdefault((self.ends[node], start), (i + 1, score + self.model[a][b][0]))
        return frozenset(
            term for (term, start), (end, score) in found.items() if score - self._likeliest(signs[start:end]) > UNLIKELY_READING
        )

    def _edges(self, run: str) -> set[int]:
        """Places in a run of single letters where a word may begin or end."""
        m = self.model
        odds = lambda a, b, x, y: m[a][b][0] + m[b][0][x] + m[0][x][y] - m[a][b][x] - m[b][x][y]
        codes = [[0], *([ord(x) - 96 for x in letters_of(sign)] or [0] for sign in run), [0]]
        inside = (i for i in range(1, len(run)) if max(odds(*c) for c in product(*codes[i - 1 : i + 3])) > UNLIKELY_BREAK)
        return {0, *inside, len(run)}

    def find(self, text: str | None) -> set[str]:
        """The distinct terms of a text."""
        lowered = (text or "").lower()
        plain, disguised = split_words(lowered)
        found = self.terms & plain
        for word in [*disguised, *(w for w in plain - found if DOUBLED.search(w) and w not in self.own)]:
            found |= self.whole_word(word)
        for spaced in SPACED.finditer(lowered):
            run = "".join(c for c in spaced[0] if letters_of(c))
            found |= self._search(run, self._edges(run))
        return found


def squeezed(word: str) -> str:
    """The word with doubled letters written once."""
    return re.sub(r"(.)\1+", r"\1", word)


def learn_terms(labelled: DataFrame, evidence: float = 25.0) -> tuple[dict[str, float], set[str], float, float]:
    """Weights of terms that mark toxic documents, clean words that differ from
    these in doubled letters only, and the log odds with no evidence and with no term.

    ``labelled`` has ``text`` and ``toxic``. A term needs a likelihood-ratio
    statistic over ``evidence``, which chance words do not reach. A document
    with one term gets the odds of labelled documents with that term; further
    terms multiply them.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True)
            found = [(w, t) for x, t in rows for w in split_words((x or "").lower())[0]]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()), pa.array([t for _, t in found], pa.int32())], ["term", "toxic"])

    total = labelled.agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good")).first()
    bad, good = total["bad"], total["good"]
    if not bad or not good:
        return {}, set(), -math.inf, -math.inf
    seen = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(terms, "term string, toxic int")
    counted = stage(seen.groupBy("term").agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")), "labelled-words")
    n, row = bad + good, F.col("a") + F.col("b")
    part = lambda seen, size: F.when(seen > 0, seen * F.log(seen * n / (row * size))).otherwise(0.0)
    strength = 2 * (part(F.col("a"), bad) + part(F.col("b"), good))
    marked = counted.where(F.col("a") * good > F.col("b") * bad).withColumn("strength", strength).where(F.col("strength") > evidence)
    weights, prior, without = {}, math.log(bad / good), 0.0
    for r in marked.collect():
        p, q = (r["a"] + 0.5) / (bad + 1), (r["b"] + 0.5) / (good + 1)
        weights[r["term"]] = math.log(p / q)
        without = min(without, math.log((1 - p) / (1 - q)))
    alike = F.regexp_replace("term", r"(.)\1+", "$1").isin(sorted({squeezed(w) for w in weights}))
    own = {r["term"] for r in counted.where((F.col("b") > 0) & alike).select("term").collect()} - weights.keys()
    return weights, own, prior, prior + without


def score_toxicity(
    docs: DataFrame, labels: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text", sample_rows: int = 20_000
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every document.

    Terms are learned from about ``sample_rows`` labelled documents at most that
    are not held out, picked by a hash of their id; all else covers every text.
    """
    rows = docs.select(docs[id_column].alias("id"), docs[text].alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    known = labels.select(F.col("doc_id").alias("id"), "toxic").where("id is not null and toxic is not null").dropDuplicates(["id"])
    share = min(1.0, sample_rows / max(1, labels.count()))
    picked = F.broadcast(known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)))
    model = language_model(docs, text)
    weights, own, prior, without = learn_terms(rows.where("not held_out").join(picked, "id").select("text", "toxic"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model, weights, own)
        for batch in batches:
            scores = []
            for value in batch.column("text"):
                found = restorer.find(value.as_py())
                odds = prior + math.fsum(weights[w] for w in found) if found else without
                scores.append(1 / (1 + math.exp(-max(-700.0, odds))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32())],
                ["doc_id", "held_out", "score", "predicted"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, predicted int")
