"""Removal of passages that repeat line by line, within and across documents.

Every three consecutive lines with words form a window. Of windows with equal
lines, the one that comes first stays: smallest id, then first place in the
text. The lines of all later ones go, overlapping windows merged.

Defined results: null text counts as empty. Fewer than three lines with words
have no window and stay. White space around a line is ignored when comparing.
Blank lines go only where the lines with words before and after them both do.
A null id comes before all others. Rows equal in id and text are
one document, so all of them lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.llm.common import WORD, let, stage

WINDOW = 3


def worded_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _windows(lines: Column) -> Column:
    """Two 64-bit hashes per window: one alone would collide in a large corpus."""
    stripped = F.transform(lines, lambda line: F.regexp_replace(line, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""))

    def hashes(ls: Column) -> Column:
        window = lambda line, i: [line, *(F.get(ls, i + k) for k in range(1, WINDOW))]
        return F.transform(
            F.slice(ls, 1, F.greatest(F.size(ls) - (WINDOW - 1), F.lit(0))),
            lambda line, i: F.struct(
                F.xxhash64(*window(line, i)).alias("h1"), F.xxhash64(F.lit("second"), *window(line, i)).alias("h2")
            ),
        )

    return let(stripped, hashes)


def repeated_line_positions(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document with repeats: id, text hash ``sig``, and positions ``gone``
    (among its lines with words) that later occurrences cover."""
    body = F.coalesce(docs[text], F.lit(""))
    windows = stage(
        docs.select(
            docs[id_column].alias("id"), F.xxhash64(body).alias("sig"), F.posexplode(_windows(worded_lines(body))).alias("pos", "w")
        ).select("id", "sig", "pos", "w.h1", "w.h2"),
        "line-windows",
    )
    place = F.struct("id", "sig", "pos")
    first = stage(
        windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"),
        "repeated-windows",
    )
    later = windows.join(first, ["h1", "h2"]).where(place > F.col("first"))
    covered = F.explode(F.sequence(F.col("pos"), F.col("pos") + (WINDOW - 1)))
    return later.select("id", "sig", covered.alias("line")).groupBy("id", "sig").agg(F.collect_set("line").alias("gone"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, and ``removed_lines``.

    Only the window hashes are shuffled to find repeats; texts move once, to
    meet the positions they lose. That table grows with the corpus, so it is
    never broadcast.
    """
    gone = stage(repeated_line_positions(docs, id_column, text), "covered-lines")
    columns = [c for c in docs.columns if c != "removed_lines"]
    rows = docs.select(F.struct(*columns).alias("doc"))
    body = F.coalesce(F.col("doc")[text], F.lit(""))
    joined = rows.join(gone.hint("merge"), rows["doc"][id_column].eqNullSafe(gone["id"]) & (F.xxhash64(body) == gone["sig"]), "left")

    def without(lines: Column, worded: Column, gone: Column) -> Column:
        """The lines but for those at places ``gone`` of ``worded``, and blanks between them."""

        def passage(g: Column, i: Column) -> Column:
            end = F.when(F.get(gone, i + 1) == g + 1, F.get(worded, g + 1) - 1).otherwise(F.get(worded, g))
            return F.sequence(F.get(worded, g), end)

        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.flatten(F.transform(gone, passage)))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    def clean(lines: Column) -> Column:
        worded = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(WORD), i)), lambda i: i.isNotNull())
        return let(worded, lambda w: let(F.sort_array("gone"), lambda gone: without(lines, w, gone)))

    cleaned = F.when(F.col("gone").isNull(), F.col("doc")[text]).otherwise(let(F.split(body, "\n"), clean))
    return joined.select(
        *[(cleaned if c == text else F.col("doc")[c]).alias(c) for c in columns],
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("removed_lines"),
    )
