"""Near duplicates by SimHash fingerprints, searched with BK-trees.

Two fingerprints that differ in few bits agree in most of five bit blocks, so
each fingerprint is filed under every pair of blocks; any two within three bits
meet under at least one. Each file drawer is a BK-tree: a child hangs on the
edge numbered with its distance to the parent, and a search follows only edges
within the radius. Tasks hold the trees of their own drawers, so no tree has to
reach all machines, whatever the corpus size.

Defined results: null text counts as empty; its fingerprint is zero and links
like any other. Null ids never name a component unless it has no other id.
Equal fingerprints are searched once, however many documents carry them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packshift.llm.common import stage, stage_rows
from packshift.llm.components import connected_components, smallest_reachable
from packshift.session import ship_package

BLOCKS = (13, 13, 13, 13, 12)
DRAWER_ROWS = 1 << 18
SEARCH_ROWS = 1 << 14


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash over XXH64 of word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)), strict=False))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, 42) for g in grams), np.uint64)
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def with_fingerprints(docs: DataFrame, id_column: str, text: str, shingle: int) -> DataFrame:
    """``id`` and ``print`` of every document, written once."""
    ship_package(docs.sparkSession)
    rows = docs.select(docs[id_column].alias("id"), docs[text].alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), values], ["id", "print"])

    return stage(rows.mapInArrow(prints, f"id {rows.schema['id'].dataType.simpleString()}, print bigint"), "fingerprints")


class Forest:
    """BK-trees over the distinct values of many drawers, built together."""

    def __init__(self, values: np.ndarray, drawers: np.ndarray):
        # Unsigned: bit counts of negative numbers are those of their absolute value.
        self.values = values = values.view(np.uint64)
        _, first, where = np.unique(drawers, return_index=True, return_inverse=True)
        self.root = first[where]
        at, active = self.root.copy(), np.flatnonzero(self.root != np.arange(len(values)))
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while len(active):
            apart = np.bitwise_count(values[active] ^ values[at[active]]).astype(np.int64)
            edge, first, where = np.unique(at[active] * 65 + apart, return_index=True, return_inverse=True)
            edges.append(edge)
            children.append(active[first])
            at[active] = active[first][where]
            active = active[at[active] != active]
        order = np.argsort(edges := np.concatenate(edges))
        self.edges, self.children = edges[order], np.concatenate(children)[order]

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions at most ``radius`` bits apart, each pair once."""
        for start in range(0, len(self.values), SEARCH_ROWS):
            query = np.arange(start, min(start + SEARCH_ROWS, len(self.values)))
            node = self.root[query]
            while len(query):
                apart = np.bitwise_count(self.values[query] ^ self.values[node]).astype(np.int64)
                hit = (apart <= radius) & (node < query)
                if hit.any():
                    yield query[hit], node[hit]
                low = np.searchsorted(self.edges, node * 65 + np.maximum(apart - radius, 0))
                high = np.searchsorted(self.edges, node * 65 + np.minimum(apart + radius, 64), "right")
                n = high - low
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                query, node = np.repeat(query, n), self.children[np.repeat(low, n) + step]


def _drawer_links(radius: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Star-shaped links of each component inside each drawer.

        Rows come sorted by drawer; full drawers are searched as soon as enough
        rows are there.
        """

        def search(drawers: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            pairs = [(np.empty(0, np.int64),) * 2]
            for a, b in Forest(values, drawers).within(radius):
                pairs.append((a, b))
                if sum(len(x) for x, _ in pairs) > 1 << 22:
                    pairs = [self_links(pairs, len(values))]
            a, label = self_links(pairs, len(values))
            return pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[label])], ["a", "b"])

        def self_links(pairs: list, n: int) -> tuple[np.ndarray, np.ndarray]:
            label = smallest_reachable(*(np.concatenate(x) for x in zip(*pairs, strict=True)), n)
            linked = np.flatnonzero(label != np.arange(n))
            return linked, label[linked]

        drawers, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            drawers = np.concatenate([drawers, batch.column("drawer").to_numpy()])
            values = np.concatenate([values, batch.column("print").to_numpy()])
            if len(values) >= DRAWER_ROWS and drawers[0] != drawers[-1]:
                full = np.searchsorted(drawers, drawers[-1])
                yield search(drawers[:full], values[:full])
                drawers, values = drawers[full:], values[full:]
        if len(values):
            yield search(drawers, values)

    return links


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``print`` within ``radius`` bits."""
    if radius > len(BLOCKS) - 2:
        raise ValueError(f"a radius over {len(BLOCKS) - 2} needs more bit blocks")
    starts = np.concatenate([[0], np.cumsum(BLOCKS)])
    masks = [((1 << w) - 1) << int(s) for w, s in zip(BLOCKS, starts, strict=False)]
    signed = lambda x: x - (1 << 64) if x >= 1 << 63 else x
    # Drawers that share a hash only share a tree; that costs time, not links.
    drawers = F.array(
        *[F.xxhash64(F.lit(k), F.col("print").bitwiseAND(F.lit(signed(a | b)))) for k, (a, b) in enumerate(combinations(masks, 2))]
    )
    filed = prints.select(F.explode(drawers).alias("drawer"), "print")
    return filed.repartition("drawer").sortWithinPartitions("drawer").mapInArrow(_drawer_links(radius), "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document:
    the smallest id reachable over links of at most ``radius`` bits."""
    rows = with_fingerprints(docs, id_column, text, shingle)
    prints = stage(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(prints, radius)).withColumnRenamed("vertex", "print")
    named = prints.join(found, "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    named = stage(named, "fingerprint-components")
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = stage(named.join(smallest, "component").select("print", "component_id"), "component-ids")
    return rows.join(by_print, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(docs: DataFrame, text: str = "text", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates."""
    rows = stage_rows(docs.select(F.struct(*docs.columns).alias("doc")), "documents")
    groups = near_duplicates(rows.select("row_id", F.col("doc")[text].alias("text")), "row_id", "text", shingle, radius)
    return rows.join(groups.where("doc_id = component_id").select(F.col("doc_id").alias("row_id")), "row_id", "left_semi").select("doc.*")
