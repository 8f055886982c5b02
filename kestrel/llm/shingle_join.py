"""Documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at least 0.8. The join works in
families of documents that may be linked: min-hash bands bring documents with a common band together, and
families are the connected components of that. Within a family an inverted index is searched for all documents
that share enough shingles with a given one (a T-occurrence search): a document's short lists are merged, its
long ones are only probed for the candidates (DivideSkip). Overlaps are exact; the bands miss a pair at a
similarity of exactly 0.8 about once in 100,000 times and closer pairs far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import BASE, lean, mix, random_words, span_hashes, text_blocks
from kestrel.llm.components import connected_components, labels_of_blocks
from kestrel.llm.storage import stored

WORDS = 5
#: Link when PERCENT of the union's size is reached by the intersection's times 100.
PERCENT = 80
HASHES, BAND_HASHES, BANDS = 144, 6, 48
#: Shingles of a family that one task holds; larger families are joined block by block.
FAMILY_SHINGLES = 2_000_000
#: Weight of a list's length in the choice of how many long lists are probed rather than merged.
SKIP_WEIGHT = 0.01

BYTE_CODES = random_words(256, 11)
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z
SPACES = np.zeros(256, bool)
SPACES[[32, *range(9, 14)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of each text's words: runs of anything but space, tab and line breaks, A-Z in lower case."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = SPACES[data]
    before, after = np.concatenate([[True], gap[:-1]]), np.concatenate([gap[1:], [True]])
    full = np.flatnonzero(np.diff(offsets))
    before[offsets[full]] = True
    after[offsets[full + 1] - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return span_hashes(data, starts, ends, BYTE_CODES), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``words`` words; of all its words if it has fewer."""
    hashes, at = word_hashes(data, offsets)
    codes = random_words(words, 29)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i:i + len(runs)] * codes[i]
    runs, out = mix(runs), []
    for start, stop in zip(at[:-1].tolist(), at[1:].tolist()):
        if stop - start >= words:
            own = np.sort(runs[start:stop - words + 1])
            out.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            whole = (hashes[start:stop] * codes[:stop - start]).sum(dtype=np.uint64) + np.uint64(stop - start)
            out.append(mix(np.array([whole] * (stop > start), np.uint64)))
    return out


def bands(sets: list[np.ndarray]) -> np.ndarray:
    """For each (not empty) set the hashes of its min-hash bands."""
    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    low = (flat >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(sets), HASHES), np.uint64)
    for i, factor in enumerate(random_words(HASHES, 47)):
        turned = low * np.uint32(factor & np.uint64(0xFFFFFFFF)) + np.uint32(factor >> np.uint64(32))
        least[:, i] = np.minimum.reduceat(turned ^ turned >> np.uint32(15), starts)
    rng, codes = np.random.default_rng(3), random_words(BAND_HASHES, 71)
    rows = np.concatenate([rng.permutation(HASHES) for _ in range(BANDS * BAND_HASHES // HASHES)]).reshape(BANDS, BAND_HASHES)
    return mix((least[:, rows] * codes).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).astype(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n, key_a, key_b, bands) of each text; equal sets have equal keys."""
    for rows, data, offsets in text_blocks(batches):
        sets = shingle_sets(data, offsets)
        n = np.array([len(s) for s in sets])
        full = np.flatnonzero(n)
        found = np.zeros((len(sets), BANDS), np.int64)
        if len(full):
            found[full] = bands([sets[i] for i in full])
        keys = np.array([(s.sum(dtype=np.uint64), mix(s ^ BASE).sum(dtype=np.uint64)) for s in sets], np.uint64).astype(np.int64)
        width = np.where(n > 0, BANDS, 0)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0), pa.array(n), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
             pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(width)]).astype(np.int32), found[full].ravel())],
            ["id", "n", "key_a", "key_b", "bands"])


def linked_pairs(sets: list[np.ndarray], percent: int = PERCENT) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of sets whose Jaccard similarity is at least ``percent`` / 100 (T-occurrence search), those of one set at a time."""
    sets_n = np.array([len(s) for s in sets])
    order = np.argsort(sets_n, kind="stable")  # each set looks for smaller ones
    size = sets_n[order]
    flat, owner = np.concatenate([sets[i] for i in order]), np.repeat(np.arange(len(order)), size)
    sorted_ = np.lexsort((owner, flat))
    _, first, token = np.unique(flat[sorted_], return_index=True, return_inverse=True)
    lists = owner[sorted_]  # list of token t: lists[first[t]:last[t]]
    last = np.append(first[1:], len(lists))
    keys = token * len(order) + lists
    tokens = np.empty(len(flat), np.int64)
    tokens[sorted_] = token
    ends = np.cumsum(size)
    smallest = np.searchsorted(size, -(-size * percent // 100))

    def merged(some: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of the lists hold each set from low to high - 1."""
        lengths = last[some] - first[some]
        at = np.repeat(first[some] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        found = lists[at]
        return np.bincount(found[(found >= low) & (found < high)] - low, minlength=high - low)

    for q in range(1, len(order)):
        low = int(smallest[q])
        if low >= q:
            continue
        own = tokens[ends[q] - size[q]:ends[q]]
        lengths = last[own] - first[own]
        own = own[np.argsort(lengths, kind="stable")]
        least = -(-int(size[q]) * percent // 100)
        longest = int(lengths.max())
        aside = min(least - 1, int(least / (SKIP_WEIGHT * np.log2(longest + 1) + 1))) if longest > 8 else 0
        short, long = own[:len(own) - aside], own[len(own) - aside:]
        shared = merged(short, low, q)
        near = np.flatnonzero(shared >= max(1, least - aside))
        if not len(near):
            continue
        shared = shared[near]
        if aside:
            if len(near) * aside * 8 < (last[long] - first[long]).sum():
                probes = (long[:, None] * len(order) + near + low).ravel()
                at = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
                shared = shared + (keys[at] == probes).reshape(aside, -1).sum(0)
            else:
                shared = shared + merged(long, low, q)[near]
        near += low
        good = near[shared * 100 >= percent * (size[q] + size[near] - shared)]
        yield order[good], np.full(len(good), order[q])


def _join_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (family, block, other, id, text), sorted by the first three; gives edges (a, b)."""
    def joined(ids, sets):
        ids = np.array(ids)
        order = np.argsort(ids)
        ids = ids[order]
        label = labels_of_blocks(linked_pairs([sets[i] for i in order]), len(ids))
        far = np.flatnonzero(label != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[far]), pa.array(ids[label[far]])], ["a", "b"])

    key, ids, sets = None, [], []
    for rows, data, offsets in text_blocks(batches):
        for own, id_, found in zip(zip(*(rows.column(i).to_pylist() for i in range(3))), rows.column(3).to_pylist(),
                                   shingle_sets(data, offsets)):
            if own != key:
                if len(ids) > 1:
                    yield joined(ids, sets)
                key, ids, sets = own, [], []
            ids.append(id_)
            sets.append(found)
    if len(ids) > 1:
        yield joined(ids, sets)


def shingle_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       family_shingles: int = FAMILY_SHINGLES) -> DataFrame:
    """For every row: id, n_shingles (size of its set), component_id (smallest id reachable over links, or its own).

    A text of fewer than five words has one shingle, all its words; null texts and texts without words have
    none and link with nothing. Equal sets are linked whatever their texts are, so repeated rows are too. Rows
    with a null id are returned with a null component. Documents with equal sets are joined as one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    signed = stored(rows.mapInArrow(lean(_signatures), "id long, n long, key_a long, key_b long, bands array<long>"))
    keys = ["key_a", "key_b", "n"]
    groups = signed.where("n > 0 and id is not null").groupBy(*keys).agg(
        F.min("id").alias("first"), F.any_value("bands").alias("bands"))
    banded = groups.select("first", F.explode("bands").alias("band"))
    met = banded.groupBy("band").agg(F.min("first").alias("b"), F.max("first").alias("top")).where("b < top").select("band", "b")
    families = connected_components(banded.join(met, "band").select(F.col("first").alias("a"), "b"))
    families = families.join(signed.select(F.col("id").alias("node"), "n"), "node").distinct()
    blocks = families.groupBy("component").agg(F.ceil(F.sum("n") / family_shingles).cast("int").alias("blocks"))
    dealt = families.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).select(
        "component", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
    dealt = dealt.select("component", F.least("own", "with").alias("block"), F.greatest("own", "with").alias("other"), "node")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = dealt.join(rows, F.col("node") == F.col("id")).select("component", "block", "other", "id", "text")
    edges = texts.repartition(parts, "component", "block", "other").sortWithinPartitions("component", "block", "other").mapInArrow(
        lean(_join_families), "a long, b long")
    found = connected_components(edges)
    first = signed.where("n > 0 and id is not null").groupBy(*keys).agg(F.min("id").alias("node"))
    named = first.join(found, "node", "left").select(*keys, F.coalesce("component", "node").alias("component"))
    return signed.select("id", *keys).join(named, keys, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce(F.when(F.col("n") > 0, F.col("component")), F.col("id"))).alias("component_id"))


def join_document_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shingle counts and components of all ``documents``."""
    return shingle_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
