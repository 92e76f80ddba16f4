"""Language identification by naive Bayes over hashed character n-grams.

Letters count in either case; every character adds its one-, two- and
three-character suffix to the evidence. The matrix of log probabilities has one
column per language and a fixed number of rows, so it is small enough to send
to every task. Texts are scored whole with numpy, long ones part by part.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
so is every text if there is nothing to learn from. Rows without an id or a
language are never learned from. Repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.session import ship_package

BUCKETS = 1 << 16
UNKNOWN = "und"
CHARS_AT_ONCE = 1 << 18


def gram_buckets(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram, shape (orders, characters), and where parts start.

    The first two characters of a part only lead up to the others. They get the
    extra bucket, which has no weight.
    """
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.concatenate([[0], np.cumsum([len(t) for t in parts])])[:-1]
    one = codes * np.uint32(0x9E3779B1)
    two, three = one.copy(), one.copy()
    two[1:] += codes[:-1] * np.uint32(0x85EBCA6B)
    three[2:] = two[2:] + codes[:-2] * np.uint32(0xC2B2AE35)
    grams = np.stack([one, two ^ np.uint32(0x5BD1E995), three ^ np.uint32(0x27D4EB2F)])
    grams = (grams * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    grams[:, starts] = grams[:, starts + 1] = BUCKETS
    return grams, starts


def in_parts(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """Lists of about CHARS_AT_ONCE characters: which text each part is of, and
    the part in lower case after the two characters (or line breaks) before it."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        padded = "\n\n" + text.lower()
        for at in range(2, len(padded), CHARS_AT_ONCE):
            owners.append(i)
            parts.append(padded[at - 2 : at + CHARS_AT_ONCE])
            size += len(parts[-1])
            if size >= CHARS_AT_ONCE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """n-gram counts of a task: lang, bucket, n."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            for _, parts in in_parts(texts):
                total += np.bincount(gram_buckets(parts)[0].ravel(), minlength=BUCKETS + 1)
    for lang, total in counts.items():
        found = np.flatnonzero(total[:BUCKETS])
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found), pa.array(total[found])], ["lang", "bucket", "n"]
        )


def learn(labelled: DataFrame, sample_rows: int = 40_000, smoothing: float = 0.1) -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities from ``id``, ``text`` and ``lang``.

    Learns from about ``sample_rows`` documents at most, shared evenly between
    languages and picked by a hash of id and text.
    """
    ship_package(labelled.sparkSession)
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((BUCKETS + 1, 0), np.float32)
    each = sample_rows / len(sizes)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))])
    picked = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    grams = labelled.where(picked).select("lang", "text").mapInArrow(_count, "lang string, bucket bigint, n bigint")
    languages = sorted(sizes)
    counts = np.full((BUCKETS + 1, len(languages)), smoothing)
    # At most one row per language and bucket.
    table = grams.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[table["bucket"].to_numpy(), [languages.index(x) for x in table["lang"]]] += table["n"].to_numpy()
    weights = np.log(counts / counts[:BUCKETS].sum(axis=0))
    weights[BUCKETS] = 0
    return languages, weights.astype(np.float32)


def predict(texts: list[str | None], languages: list[str], weights: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Language and its posterior probability for each text."""
    best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
    known = [i for i, t in enumerate(texts) if t and languages and any(map(str.isalpha, t))]
    if not known:
        return best, score
    total = np.zeros((len(known), len(languages)))
    for owners, parts in in_parts([texts[i] for i in known]):
        grams, starts = gram_buckets(parts)
        np.add.at(total, owners, sum(np.add.reduceat(weights[order], starts, axis=0, dtype=np.float64) for order in grams))
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    for i, top in zip(known, chance.argmax(axis=1), strict=True):
        best[i] = languages[top]
    score[known] = chance.max(axis=1)
    return best, score


def identify_languages(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Learns from the rows that have an id, a text and a language and are not
    held out.
    """
    rows = docs.select(
        docs[id_column].alias("id"), docs[text].alias("text"), docs[lang].alias("lang"), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    languages, weights = learn(rows.where("not held_out and id is not null and text is not null and lang is not null"))
    matrix = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, chance = predict(batch.column("text").to_pylist(), languages, matrix.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(best, pa.string()), pa.array(chance)],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.drop("lang").mapInArrow(score, f"doc_id {kind}, held_out boolean, lang_pred string, score double")
