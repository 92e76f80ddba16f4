"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packshift.llm.common import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` for every vertex of ``links`` (a, b).

    Each pass points every vertex at its smallest neighbour, if that is smaller
    than itself, and merges it into where the pointers lead. Vertices that stay
    are linked again until no link is left; a pass removes most of them. All
    state is written tables, so nothing grows on the driver.
    """
    edges = stage(links.where("a <> b").select("a", "b").distinct(), "links")
    merged = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = stage(both.groupBy(F.col("a").alias("vertex")).agg(F.least("a", F.min("b")).alias("parent")), "parents")
        jump = parent.select(F.col("vertex").alias("parent"), F.col("parent").alias("next"))
        parent = stage(parent.join(jump, "parent").select("vertex", F.col("next").alias("parent")), "parents")
        if merged is None:
            merged = parent.withColumnRenamed("parent", "component")
        else:
            onward = parent.select(F.col("vertex").alias("component"), "parent")
            merged = stage(
                merged.join(onward, "component", "left").select("vertex", F.coalesce("parent", "component").alias("component")),
                "components",
            )
        for end in ("a", "b"):
            moved = parent.select(F.col("vertex").alias(end), "parent")
            edges = edges.join(moved, end).drop(end).withColumnRenamed("parent", end)
        edges = stage(edges.where("a <> b").select("a", "b").distinct(), "links")
    if merged is None:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return merged


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For vertices 0 to n-1 with links a-b, the smallest one reachable."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, before[a], low)
        np.minimum.at(label, before[b], low)
        while (label[label] != label).any():
            label = label[label]
        if (label == before).all():
            return label
