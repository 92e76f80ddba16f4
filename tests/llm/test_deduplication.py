"""Exact, near, line and string deduplication against plain models."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from corpus_rows import WORD, documents, null_first, prose
from pyspark.sql import functions as F

from packshift.llm.components import connected_components, smallest_reachable
from packshift.llm.exact_dedup import deduplicate
from packshift.llm.line_dedup import drop_repeated_lines
from packshift.llm.simhash import fingerprint_links, near_duplicates, one_of_each_group
from packshift.llm.suffix_array import common_prefixes, suffix_array
from packshift.llm.suffix_dedup import PIECES, SHARD_BYTES, _pieces, _shard_repeats, crowded_anchors, remove_repeated_strings

ROWS = documents()


@pytest.mark.parametrize("hash_bits", [64, 4])
def test_equal_texts_keep_the_longest_whatever_the_hashes_share(docs, hash_bits):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, len(text or "")))
    expected = Counter()
    for text, members in groups.items():
        keep = min(members, key=lambda m: (-m[1], null_first(m[0])))[0]
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update((doc_id, keep, len(members), digest) for doc_id, _ in members)
    got = deduplicate(docs, hash_bits=hash_bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def test_later_occurrences_of_three_lines_go(docs):
    spaced = "\n\n".join(ROWS[8][1].split("\n")[:4])
    extra = [(7000, f"one\n\ntwo\n\n{spaced}\n \nthree\n\n\nfour\n", None, None, None, None)]
    rows, seen, expected = ROWS + extra, set(), {}
    for doc_id, text in sorted({r[:2] for r in rows}, key=lambda r: (null_first(r[0]), r[1] or "")):
        lines, gone = (text or "").split("\n"), set()
        worded = [i for i, line in enumerate(lines) if WORD.search(line)]
        for k in range(len(worded) - 2):
            window = tuple(lines[i].strip(" \t\n\v\f\r") for i in worded[k : k + 3])
            gone |= set(range(worded[k], worded[k + 2] + 1)) if window in seen else set()
            seen.add(window)
        expected[doc_id, text] = ("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text, len(gone & set(worded)))
    assert expected[extra[0][:2]] == ("one\n\ntwo\n\n \nthree\n\n\nfour\n", 4)
    got = drop_repeated_lines(docs.unionByName(docs.sparkSession.createDataFrame(extra, docs.schema)))
    assert got.columns == ["doc_id", "text", "lang", "source", "row_id", "removed_lines"]
    assert Counter((r.doc_id, r.text, r.removed_lines) for r in got.collect()) == Counter((r[0], *expected[r[:2]]) for r in rows)


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def test_fingerprints_within_three_bits_are_linked(docs):
    prints = [plain_fingerprint(r[1]) for r in ROWS]
    values = np.array(prints, np.uint64)
    label = smallest_reachable(*np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 3), len(ROWS))
    first = {k: min(r[0] for r, other in zip(ROWS, label, strict=True) if other == k and r[0] is not None) for k in set(label)}
    got = near_duplicates(docs).collect()
    expected = Counter((r[0], f"{p:016x}", first[k]) for r, p, k in zip(ROWS, prints, label, strict=True))
    assert Counter(tuple(r) for r in got) == expected
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(first)


def test_links_count_the_highest_bit_like_all_others(spark):
    rng = random.Random(9)
    values = [rng.getrandbits(64) for _ in range(200)]
    values += [v ^ 1 << 63 ^ 1 << rng.randrange(63) ^ rng.choice([0, 1 << rng.randrange(63)]) for v in values]
    prints = np.array(values, np.uint64)
    label = smallest_reachable(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3), len(values))
    links = fingerprint_links(spark.createDataFrame([(v,) for v in prints.view(np.int64).tolist()], "print bigint"), radius=3)
    component = {r.vertex: r.component for r in connected_components(links).collect()}
    got = [component.get(v, v) for v in prints.view(np.int64).tolist()]
    assert len(set(label.tolist())) == 200 and len(set(got)) == 200
    assert len(set(zip(label.tolist(), got, strict=True))) == 200


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(5)
    names = rng.sample(range(10_000), 400)
    links = [(names[i], names[i + 1]) for i in range(150)] + [(names[200], names[i]) for i in range(201, 400)] + [(7, 7)]
    got = {r.vertex: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: min(names[:151]) for n in names[:151]} | {n: min(names[200:]) for n in names[200:]}


def test_suffix_arrays_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(20):
        pieces = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(1, 9))] + [b"abab" * 5] * 2
        codes, array, rank = suffix_array(pieces)
        text = codes.tolist()
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = common_prefixes(codes, array, rank)
        for before, at in zip(array, array[1:], strict=False):
            n = int(shared[at])
            assert text[before : before + n] == text[at : at + n] and text[before : before + n + 1] != text[at : at + n + 1]


# Small shards split anchors; a full sample finds the crowded ones.
@pytest.mark.parametrize(("shard_bytes", "sampled"), [(SHARD_BYTES, 64), (300, 1 << 24), (300, 1)])
def test_strings_seen_earlier_are_removed(docs, shard_bytes, sampled):
    seen, expected = set(), {}
    order = lambda r: (null_first(r[0]), r[1] or "")
    for doc_id, text in sorted({r[:2] for r in ROWS}, key=order):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(raw[i : i + 100])
        left = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
        expected[doc_id, text] = (len(raw), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest())
    got = Counter(tuple(r) for r in remove_repeated_strings(docs, shard_bytes=shard_bytes, sampled=sampled).collect())
    assert got == Counter((r[0], *expected[r[:2]]) for r in ROWS)


def test_texts_around_a_common_passage_are_searched_in_many_tasks(spark):
    passage = prose(40, 1)
    docs = spark.createDataFrame([(i, f"{prose(20, 100 + i)} {passage} {prose(20, 900 + i)}") for i in range(300)], "id bigint, text string")
    rows = docs.select("id", F.lit(0).cast("bigint").alias("sig"), "text")
    crowded = crowded_anchors(rows, 100, 3000, sampled=1)
    pieces = rows.mapInArrow(_pieces(100, crowded), PIECES).where("not repeats")
    largest = pieces.where("not crowded").groupBy("anchor").agg(F.countDistinct("digest").alias("n")).agg(F.max("n")).first()[0]
    assert len(crowded) and largest * 100 <= 3000
    texts = [(7, i, i << 7 | 1, prose(40, i).encode()[:120], True) for i in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*texts, strict=True)], ["anchor", "id", "piece", "text", "crowded"])
    strings = [s for b in _shard_repeats(100, 1000)(iter([batch])) for s in b.column("string").to_pylist() if s]
    assert sorted(strings) == sorted(t[k : k + 100] for *_, t, _ in texts for k in range(21))


def test_empty_tables_give_empty_results(no_docs):
    for operator in (deduplicate, drop_repeated_lines, near_duplicates, remove_repeated_strings):
        assert operator(no_docs).count() == 0
