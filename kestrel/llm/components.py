"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.batches import lean
from kestrel.llm.storage import stored

#: Edges contracted at once inside a task.
BLOCK_EDGES = 1_000_000


def smallest_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 and edges (a, b): the smallest node reachable from each."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while (jumped := new[new]).tobytes() != new.tobytes():
            new = jumped
        label = new
        open_edges = label[a] != label[b]
        a, b = a[open_edges], b[open_edges]
    return label


def labels_of_blocks(blocks: Iterable[tuple[np.ndarray, np.ndarray]], n: int) -> np.ndarray:
    """As ``smallest_labels``, for edges that come in blocks; they are never held all at once."""
    label, held, size = np.arange(n), [], 0

    def contracted() -> np.ndarray:
        moved = np.flatnonzero(label != np.arange(n))
        return smallest_labels(np.concatenate([moved, *(x[0] for x in held)]), np.concatenate([label[moved], *(x[1] for x in held)]), n)

    for block in blocks:
        held.append(block)
        size += len(block[0])
        if size >= BLOCK_EDGES:
            label, held, size = contracted(), [], 0
    return contracted()


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each block of edges by one edge from every node to the smallest it reaches there."""
    def forest(held):
        nodes, ends = np.unique(np.concatenate([*(x[0] for x in held), *(x[1] for x in held)]), return_inverse=True)
        label = smallest_labels(ends[:len(ends) // 2], ends[len(ends) // 2:], len(nodes))
        keep = label != np.arange(len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes[keep]), pa.array(nodes[label[keep]])], ["a", "b"])

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            size += batch.num_rows
        if size >= BLOCK_EDGES:
            yield forest(held)
            held, size = [], 0
    if held:
        yield forest(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b: long, not null).

    ``component`` is the smallest node reachable. Loops and repeated edges do not matter; no
    edges give no rows. Tasks first contract the edges they hold; then every node's edges are
    moved to the smallest neighbour, larger neighbours and smaller ones in turn, until each
    component is a star. Smallest neighbours are found by aggregation and joined back, so a
    node with very many edges is never gathered in one task. Each pass is checkpointed.
    """
    def tied(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").distinct()

    stars = edges.select("a", "b").where("a <> b").mapInArrow(lean(_contract), "a long, b long")
    stars = stored(tied(stars))
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = tied(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        down = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        stars = stored(tied(down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(low.select("a", F.col("low").alias("b")))))
