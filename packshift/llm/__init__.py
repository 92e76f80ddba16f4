"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. ``queries`` applies each one to a
folder of tables; ``corpus_pipeline`` at the top of the repository chains five.
"""
