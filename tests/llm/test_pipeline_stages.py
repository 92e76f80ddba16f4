"""Pipeline stages hand on every column that documents came with."""

from __future__ import annotations

from corpus_rows import prose

from corpus_pipeline import drop_repeated_lines, keep_good_documents


def test_stages_leave_columns_named_like_their_own_alone(spark):
    schema = "doc_id bigint, quality string, text string, removed_lines int, failed_bits int, n_chars bigint"
    rows = [(1, "mine", prose(90, 1), -5, -6, 7), (2, None, prose(90, 2) + "\n" + prose(90, 1), -5, -6, 7), (3, "x", None, 1, 1, 1)]
    docs = spark.createDataFrame(rows, schema)
    kept = keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == set(rows[:2])
    cleaned = {r.doc_id: r for r in drop_repeated_lines(spark, kept, "").collect()}
    assert tuple(cleaned[1]) == rows[0]
    assert cleaned[2][:2] == (2, None) and cleaned[2][3:] == (-5, -6, len(prose(90, 2))) and cleaned[2].text == prose(90, 2)
