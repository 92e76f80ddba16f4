"""Small made-up documents with odd rows, and plain models of the operators."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, row_id string, removed_lines int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

rng = random.Random(11)
VOCABULARY = ["".join(rng.choice("abdegilnorstu") for _ in range(rng.randint(2, 9))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    r = random.Random(seed)
    words = [r.choice(VOCABULARY) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 12]) for i in range(0, n, 12))


def documents() -> list[tuple]:
    """Prose, copies, near copies, shared passages, nulls, empty and long texts.

    The last two columns clash with names that operators use themselves.
    """
    shared = prose(60, 1000)
    texts = [prose(80 + i, i) for i in range(30)]
    texts += [texts[3], texts[3].replace("\n", "  \n"), texts[4] + " end", texts[5].replace("a", "A", 1)]
    texts += [f"{prose(40, 50 + i)}\n{shared}\n{prose(30, 90 + i)}" for i in range(6)]
    texts += [None, "", " \t\n", "one", "two words", "été à Zürich 日本語 🙂 " * 9, "ab " * 5000, prose(12_000, 7), "#$% " * 70]
    rows = [(i, t, "en", f"s{i % 4}" if i % 9 else None, "x", 1) for i, t in enumerate(texts)]
    return rows + [rows[2], rows[2], (None, texts[6], None, None, None, None)]


def null_first(value) -> tuple:
    return (value is not None, value)
