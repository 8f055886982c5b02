"""Near-duplicate vectors by graph search.

Vectors are compared within their label. Each label is cut into shards of bounded size; a task builds a
hierarchical navigable small-world graph over a shard and searches it for the shard's own vectors
and for those of the label's later shards. Searches keep a beam of the best vectors met. Beams are
widened while they are full of links, and for all vectors until an audit against brute force finds enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components, labels_of_blocks
from kestrel.llm.storage import stored

LEAST_COSINE = 0.93
#: Vectors of a label that are indexed together.
SHARD_ROWS = 8192
#: Graph neighbours of a vector, twice as many on the lowest layer.
NEIGHBOURS = 12
BEAM = 32
#: Share of an audited vector's links that a search must find on average, and how many vectors with links are audited.
LEAST_RECALL, AUDITED = 0.98, 64
BATCH = 256


class SmallWorld:
    """A layered graph over unit vectors; each layer holds about a sixteenth of the one below."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n = len(vectors)
        self.order = np.random.default_rng(7).permutation(n)  # the first ones make up the higher layers
        self.sizes = [n]
        while self.sizes[-1] > 64:
            self.sizes.append(self.sizes[-1] // 16)
        self.layers = [np.full((n, NEIGHBOURS * (2 if level == 0 else 1)), -1, np.int32) for level in range(len(self.sizes))]
        start = 0
        while start < n:
            stop = min(n, start + max(32, min(BATCH, start)))
            self._insert(start, stop)
            start = stop

    def _insert(self, start: int, stop: int) -> None:
        """Link the vectors in places start to stop of the order to earlier ones and to each other."""
        for level, size in enumerate(self.sizes):
            new = self.order[start:min(stop, size)]
            if not len(new):
                continue
            own = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(own, -np.inf)
            near = min(BEAM, len(new))
            top = np.argpartition(-own, near - 1, 1)[:, :near]
            found, close = np.where(np.take_along_axis(own, top, 1) > -np.inf, new[top], -1), np.take_along_axis(own, top, 1)
            if start:
                ids, sims = self.search(self.vectors[new], BEAM, level, start)
                found, close = np.hstack([ids, found]), np.hstack([sims, close])
            width = self.layers[level].shape[1]
            chosen = self._spread(found, close, width // 2 if level == 0 else width)
            self.layers[level][new, :chosen.shape[1]] = chosen
            self._link_back(level, new, chosen)

    def _spread(self, found: np.ndarray, close: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` neighbours for each row: the closest first, but none that is closer to a chosen one."""
        order = np.argsort(-close, 1, kind="stable")
        found, close = np.take_along_axis(found, order, 1), np.take_along_axis(close, order, 1)
        vectors = self.vectors[found]
        between = vectors @ vectors.transpose(0, 2, 1)
        free, taken = found >= 0, np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            take = free[:, i] & (taken.sum(1) < most)
            taken[take, i] = True
            free &= ~(take[:, None] & (between[:, i] > close))
        rest = (found >= 0) & ~taken & (np.arange(found.shape[1]) < most // 2)  # a few of the very closest always stay
        rank = np.where(taken, 0, np.where(rest, 1, 2))
        best = np.argsort(rank, 1, kind="stable")[:, :most]
        return np.where(np.take_along_axis(rank, best, 1) < 2, np.take_along_axis(found, best, 1), -1)

    def _link_back(self, level: int, new: np.ndarray, chosen: np.ndarray) -> None:
        graph = self.layers[level]
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        for start in range(0, len(nodes), BATCH):
            part, size = nodes[start:start + BATCH], count[start:start + BATCH]
            more = np.full((len(part), size.max()), -1, np.int32)
            filled = np.arange(size.max()) < size[:, None]
            more[filled] = source[first[start]:first[start] + size.sum()]
            both = np.hstack([graph[part], more])
            both = np.sort(both, 1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = -1
            close = np.where(both >= 0, np.einsum("qcd,qd->qc", self.vectors[both], self.vectors[part]), -np.inf)
            room = (both >= 0).sum(1) <= graph.shape[1]
            packed = np.take_along_axis(both, np.argsort(-close, 1, kind="stable")[:, :graph.shape[1]], 1)
            graph[part[room], :packed.shape[1]] = packed[room]
            if not room.all():
                kept = self._spread(both[~room], close[~room], graph.shape[1])
                graph[part[~room]] = -1
                graph[part[~room], :kept.shape[1]] = kept

    def search(self, queries: np.ndarray, beam: int, level: int = 0, inserted: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """(vectors, cosines) of the ``beam`` best vectors met for each query; -1 where there are fewer."""
        inserted = len(self.order) if inserted is None else inserted
        top = max(i for i, size in enumerate(self.sizes) if i == 0 or min(size, inserted) > 0)
        entry = np.full((len(queries), 1), self.order[0])
        for layer in range(top, level, -1):
            entry = self._walk(queries, entry, 4, layer)[0]
        return self._walk(queries, entry, beam, level)

    def _walk(self, queries: np.ndarray, entry: np.ndarray, beam: int, level: int) -> tuple[np.ndarray, np.ndarray]:
        graph, n = self.layers[level], len(queries)
        ids, sims = np.full((n, beam), -1, np.int32), np.full((n, beam), -np.inf, np.float32)
        width = min(beam, entry.shape[1])
        ids[:, :width] = entry[:, :width]
        sims[:, :width] = np.where(ids[:, :width] >= 0, np.einsum("qcd,qd->qc", self.vectors[ids[:, :width]], queries), -np.inf)
        opened, seen = ids < 0, np.zeros((n, len(self.vectors)), bool)
        rows = np.arange(n)
        seen[rows[:, None], ids[:, :width]] = True
        active = rows
        while len(active):
            near = np.where(opened[active], -np.inf, sims[active])
            pick = np.argpartition(-near, min(3, beam - 1), 1)[:, :4]
            good = np.take_along_axis(near, pick, 1) > -np.inf
            going = good.any(1)
            active, pick, good = active[going], pick[going], good[going]
            if not len(active):
                break
            opened[active[:, None], pick] = True
            next_ = np.where(good[:, :, None], graph[ids[active[:, None], pick]], -1).reshape(len(active), -1)
            next_ = np.sort(next_, 1)
            fresh = (next_ >= 0) & ~seen[active[:, None], next_]
            fresh[:, 1:] &= next_[:, 1:] != next_[:, :-1]
            row, col = np.nonzero(fresh)
            found = next_[row, col]
            seen[active[row], found] = True
            close = np.full(next_.shape, -np.inf, np.float32)
            close[row, col] = np.einsum("cd,cd->c", self.vectors[found], queries[active[row]])
            all_sims = np.hstack([sims[active], close])
            best = np.argpartition(-all_sims, beam - 1, 1)[:, :beam]
            ids[active] = np.take_along_axis(np.hstack([ids[active], np.where(fresh, next_, -1)]), best, 1)
            opened[active] = np.take_along_axis(np.hstack([opened[active], ~fresh]), best, 1)
            sims[active] = np.take_along_axis(all_sims, best, 1)
        return np.where(sims > -np.inf, ids, -1), sims


def audit_sample(exact: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Queries drawn at random until ``AUDITED`` of them have links, and those links by brute force.

    A query's link to itself doesn't count."""
    order, chosen, truth = np.random.default_rng(len(queries)).permutation(len(queries)), [], []
    for start in range(0, len(order), AUDITED):
        part = order[start:start + AUDITED]
        links = queries[part] @ exact.T >= least
        if queries is exact:
            links[np.arange(len(part)), part] = False
        some = links.any(1)
        chosen.append(part[some])
        truth.append(links[some])
        if sum(map(len, chosen)) >= AUDITED:
            break
    return np.concatenate(chosen), np.concatenate(truth)


def linked(world: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float) -> np.ndarray:
    """Boolean matrix: which indexed vectors each query (double precision, unit length) is linked to.

    Starts with narrow beams. A query whose beam holds nothing but links is searched again with a wider one;
    all are when the audited queries miss too many of the links that brute force finds.
    """
    n, out = len(exact), np.zeros((len(queries), len(exact)), bool)
    audited, truth = audit_sample(exact, queries, least)
    beam, open_ = BEAM, np.arange(len(queries))
    floor = least - 1e-4  # single precision while searching
    while True:
        if beam * 8 >= n:  # a beam this wide would meet most of the shard, one vector at a time
            for start in range(0, len(open_), BATCH):
                part = open_[start:start + BATCH]
                out[part] = queries[part] @ exact.T >= least
            return out
        full = []
        for start in range(0, len(open_), BATCH):
            part = open_[start:start + BATCH]
            ids, sims = world.search(queries[part].astype(np.float32), beam)
            row, col = np.nonzero(sims >= floor)
            found = ids[row, col]
            good = np.einsum("cd,cd->c", exact[found], queries[part[row]]) >= least
            out[part[row[good]], found[good]] = True
            full.append(part[(sims >= floor).all(1)])
        open_, beam = np.concatenate(full), beam * 4
        if not len(open_):
            if not len(audited) or ((out[audited] & truth).sum(1) / truth.sum(1)).mean() >= LEAST_RECALL:
                return out  # the audit is passed
            open_ = np.arange(len(queries))


def _unit(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)  # very large or small components must not overflow
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def weighed(links: np.ndarray, columns: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each row is linked to, and each column; ``columns`` and ``rows`` say how many each stands for."""
    parts = [slice(start, start + BATCH) for start in range(0, len(links), BATCH)]  # numpy would widen the whole matrix
    return np.concatenate([links[p] @ columns for p in parts]), sum(rows[p] @ links[p] for p in parts)


def _found(ids: np.ndarray, counts: np.ndarray, links: np.ndarray, first: int = 0) -> pa.RecordBatch:
    """Rows (id, links, low) of the linked vectors; ``counts`` are their links, ``low`` is the smallest id reached over them.

    ``links`` is a matrix whose columns are the first ids and whose rows are those from ``first`` on."""
    order = np.argsort(ids, kind="stable")
    rank = np.argsort(order, kind="stable")

    def pairs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(links), BATCH):
            row, column = np.nonzero(links[start:start + BATCH])
            yield rank[row + start + first], rank[column]

    low = ids[order][labels_of_blocks(pairs(), len(ids))][rank]
    keep = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(ids[keep]), pa.array(counts[keep]), pa.array(low[keep])], ["id", "links", "low"])


class _Shard:
    """The graph over one shard, and the links found between its vectors and others."""

    def __init__(self, held: list[tuple], least: float):
        self.ids, self.copies, self.exact = (np.concatenate(x) for x in zip(*held))
        self.world, self.least = SmallWorld(self.exact.astype(np.float32)), least

    def own(self) -> pa.RecordBatch:
        links = linked(self.world, self.exact, self.exact, self.least)
        links |= links.T
        np.fill_diagonal(links, False)
        return _found(self.ids, weighed(links, self.copies, self.copies)[0], links)

    def guests(self, ids: np.ndarray, copies: np.ndarray, vectors: np.ndarray) -> pa.RecordBatch:
        links = linked(self.world, self.exact, vectors, self.least)
        of_guests, of_own = weighed(links, self.copies, copies)
        return _found(np.concatenate([self.ids, ids]), np.concatenate([of_own, of_guests]), links, len(self.ids))


def _search_shards(least: float):
    """For rows (group, shard, guest, id, copies, vector), sorted so that a shard's own vectors come first."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, shard = None, [], None
        for batch in batches:
            keys = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            cuts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]] + [len(keys)]
            for start, stop in zip(cuts, cuts[1:]):
                if keys[start][:2] != key:
                    if held:
                        yield _Shard(held, least).own()
                    key, held, shard = keys[start][:2], [], None
                part = batch.slice(start, stop - start)
                rows = part.column(3).to_numpy(), part.column(4).to_numpy(), _unit(part.column(5))
                if not keys[start][2]:
                    held.append(rows)
                    continue
                if held:
                    shard, held = _Shard(held, least), []
                    yield shard.own()
                yield shard.guests(*rows)
        if held:
            yield _Shard(held, least).own()

    return work


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 least: float = LEAST_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """For every row: id, n_links (other vectors of its label at a cosine of ``least`` or more), component_id, kept.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks the vector that has it. Vectors
    that are null, empty or all zero, that hold a null or non-finite component, or whose label is null link
    with nothing; neither do vectors of different lengths. Rows with a null id are returned unlinked. Equal
    vectors of a label are searched once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("_sound", sound)
    groups = rows.where("_sound").groupBy("label", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    groups = stored(groups.withColumn("group", F.xxhash64("label", F.size("vector"))))
    shards = groups.groupBy("group").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("shards"))
    dealt = groups.join(shards, "group").withColumn("home", F.pmod(F.xxhash64("first"), F.col("shards")).cast("int"))
    dealt = dealt.withColumn("shard", F.explode(F.sequence(F.lit(0), "home")))  # a shard also sees the vectors of later ones
    dealt = dealt.select("group", "shard", (F.col("shard") != F.col("home")).alias("guest"), "first", "copies", "vector")
    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(dealt.repartition(parts, "group", "shard").sortWithinPartitions("group", "shard", "guest").mapInArrow(
        _search_shards(least), "id long, links long, low long"))
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    known = groups.join(links, "first", "left").join(joined.withColumnRenamed("node", "first"), "first", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first").alias("component"))
    out = rows.where("_sound").join(known, ["label", "vector"]).select("id", "links", "component").unionByName(
        rows.where("not _sound").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component")))
    return out.select(F.col("id").alias(id_col), F.col("links").alias("n_links"), F.col("component").alias("component_id"),
                      F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def link_embedding_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all ``embeddings``."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
