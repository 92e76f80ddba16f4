"""Shared passages, collocations and the draw by importance against plain models."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import VOCABULARY, WORD, documents, null_first, prose

from packshift.llm.collocations import BREAK, PIECE, _encode, build_trie, mine_collocations
from packshift.llm.importance import draw_by_importance
from packshift.llm.passage_dedup import remove_shared_passages

ROWS = documents()
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_passages(rows: list[tuple], length: int) -> Counter:
    """Words, removed words and rest of each row, window by window."""
    first = {}
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        for i in range(len(words) - length + 1):
            window = tuple(words[i : i + length])
            first[window] = min(first.get(window, null_first(doc_id)), null_first(doc_id))
    out = Counter()
    for doc_id, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i : i + length])] < null_first(doc_id):
                gone.update(range(i, i + length))
        out[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    return out


@pytest.mark.parametrize("length, sampled, crowded", [(50, 64, 10_000), (20, 1, 2)])
def test_words_in_passages_of_earlier_documents_go(docs, length, sampled, crowded):
    got = remove_shared_passages(docs, length, sampled=sampled, crowded=crowded)
    assert Counter(tuple(r) for r in got.collect()) == plain_passages([r[:2] for r in ROWS], length)


def test_matches_are_extended_past_every_document_that_differs(spark):
    # One passage in many surroundings, with single words changed here and there.
    rng, passage, rows = random.Random(5), prose(90, 77).split(), []
    for i in range(120):
        words = list(passage)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(90)] = rng.choice(VOCABULARY[:3])
        cut = rng.randrange(40)
        rows.append((rng.randrange(80), " ".join([rng.choice("ab"), *words[cut:], *rng.choices("cd", k=5)])))
    got = remove_shared_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), 20)
    expected = plain_passages(rows, 20)
    assert Counter(tuple(r) for r in got.collect()) == expected
    assert sum(n for (_, _, removed, _), n in expected.items() if removed) > 50


def plain_collocations(rows: list[tuple], least: int, best: int) -> set[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 2 * a >= count[part]}
        found = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return out


@pytest.mark.parametrize("trie_phrases, best", [(1 << 16, 2000), (3, 20)])
def test_collocations_are_counted_exactly_inside_and_outside_the_trie(spark, docs, trie_phrases, best):
    rng = random.Random(3)
    chatter = [(i, " ".join(rng.choices(["New", "york", "city", "hall,", "été", "of", "the"], k=300)), rng.choice(["en", None]), None, None, None) for i in range(9)]
    both = docs.unionByName(spark.createDataFrame(chatter, docs.schema))
    got = mine_collocations(both, least=10, best=best, trie_phrases=trie_phrases)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == plain_collocations(ROWS + chatter, 10, best)


def test_long_texts_are_stored_in_short_rows_that_end_at_marks():
    texts = [", ".join(f"w{i} x{i % 7}" for i in range(n)) for n in (5000, 0, 3)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 3, "text": texts})
    rows = [row for out in _encode([batch]) for row in out.column("words").to_pylist() if row is not None]
    assert max(map(len, rows)) <= PIECE + 3 and all(row[-1] == BREAK for row in rows)
    assert sum(word != BREAK for row in rows for word in row) == 2 * 5003


def test_a_trie_reaches_its_phrases_and_no_others():
    rng = np.random.default_rng(2)
    alphabet = rng.integers(1, 1 << 62, 500)
    phrases = np.unique(alphabet[np.minimum(rng.zipf(1.3, (4000, 3)), 500) - 1], axis=0)
    trie = build_trie(phrases)
    words = np.concatenate([phrases.ravel(), rng.choice(alphabet, 5000)])
    at, state = trie.reach(words, 3)
    known = {tuple(p): s for p, s in zip(trie.phrases.tolist(), trie.state.tolist(), strict=True)}
    spans = [tuple(words[i : i + 3].tolist()) for i in range(len(words) - 2)]
    assert len(known) == len(phrases) == len(set(known.values()))
    assert dict(zip(at.tolist(), state.tolist(), strict=True)) == {i: known[s] for i, s in enumerate(spans) if s in known}


def test_documents_like_the_target_are_drawn(spark, docs):
    target = [(i, t) for i, t in enumerate([*(prose(60, 500 + i) for i in range(5)), None, ROWS[7][1]])]
    got = draw_by_importance(docs, spark.createDataFrame(target, "item_id int, text string"))

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [crc32(g.encode()) % 10_000 for g in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    source, wanted = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in ROWS], [t for _, t in target]))
    odds = lambda b: (wanted[b] + 1) * (source.total() + 10_000) / ((source[b] + 1) * (wanted.total() + 10_000))
    scored = []
    for doc_id, text, *_ in ROWS:
        n, buckets = features(text)
        weight = sum(math.floor(1000 * math.log(odds(b))) for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((n >= 20, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), doc_id, len(buckets), weight))
    scored.sort(key=lambda s: (not s[0], -s[1], null_first(s[2])))
    drawn = sum(s[0] for s in scored) // 4
    expected = Counter((i, n, w, score, k if k <= drawn else None) for k, (_, score, i, n, w) in enumerate(scored, 1))
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_empty_tables_give_empty_results(spark, no_docs):
    target = spark.createDataFrame([("some words",)], "text string")
    assert remove_shared_passages(no_docs).count() == mine_collocations(no_docs).count() == draw_by_importance(no_docs, target).count() == 0
