"""Large groups of near copies are joined without holding all their pairs."""

import tracemalloc

import numpy as np

from kestrel.llm import vector_links
from kestrel.llm.components import labels_of_blocks, smallest_labels
from kestrel.llm.shingle_join import linked_pairs


def test_labels_of_blocks_equal_those_of_all_edges(monkeypatch):
    monkeypatch.setattr("kestrel.llm.components.BLOCK_EDGES", 50)
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 600, (2, 500))
    blocks = [(a[i:i + 7], b[i:i + 7]) for i in range(0, 500, 7)]
    assert (labels_of_blocks(blocks, 600) == smallest_labels(a, b, 600)).all()
    assert labels_of_blocks([], 3).tolist() == [0, 1, 2]


def test_near_copies_of_a_text():
    common = np.arange(100, dtype=np.uint64)
    sets = [np.sort(np.append(common, np.uint64(1000 + i))) for i in range(2500)]
    tracemalloc.start()
    labels = labels_of_blocks(linked_pairs(sets), len(sets))
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()
    assert not labels.any()


def test_near_copies_of_a_vector():
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=16) + rng.normal(size=(3000, 16)) * 0.02
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = rng.permutation(3000) + 5
    shard = vector_links._Shard([(ids, np.ones(3000, np.int64), vectors)], 0.93)
    tracemalloc.start()
    found = shard.own()
    assert tracemalloc.get_traced_memory()[1] < 300 << 20
    tracemalloc.stop()
    assert found.column(1).to_pylist() == [2999] * 3000 and set(found.column(2).to_pylist()) == {5}
