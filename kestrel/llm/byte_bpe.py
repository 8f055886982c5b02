"""Byte-level BPE encoding and decoding with public rank files.

Texts are split by the vocabulary's pattern. The distinct pieces of a batch are encoded
together: pieces of similar length form one padded matrix of token ids, and in every round each
row merges its leftmost pair of lowest rank. Pair ranks come from a hash table in numpy arrays;
finished rows leave the matrix and merged cells are closed up.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import give_back, mix

#: Split pattern of the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces longer than this are merged one by one with a heap: a matrix row would need as many rounds as it
#: has bytes.
MATRIX_WIDTH = 64
#: Encoded pieces remembered by a task.
CACHE_PIECES = 200_000
#: Characters of text whose new pieces are encoded together.
BLOCK_CHARS = 1_000_000
NONE = np.int32(2**31 - 1)


class ByteBpe:
    """Encoder and decoder for one rank file (lines of base64 token and rank)."""

    def __init__(self, lines: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines()) if a}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.single = np.array([self.ranks[bytes([i])] for i in range(256)], np.int32)
        self._build_pairs()
        self.cache: dict[str, tuple[int, str, bytes]] = {}

    def _build_pairs(self) -> None:
        """Open-addressing table: (left id, right id) -> rank of the joined token."""
        get = self.ranks.get
        found = [(left << 32 | right, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
                 if (left := get(token[:cut])) is not None and (right := get(token[cut:])) is not None]
        keys, ranks = np.array(found, np.int64).reshape(-1, 2).T
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, size = np.uint64(64 - bits), 1 << bits
        self.keys, self.values = np.full(size, -1, np.int64), np.full(size, NONE, np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            first = np.unique(np.where(free, slots, -1 - np.arange(len(slots))), return_index=True)[1]
            first = first[free[first]]
            self.keys[slots[first]], self.values[slots[first]] = keys[first], ranks[first]
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, ranks, slots = keys[rest], ranks[rest], (slots[rest] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys.astype(np.uint64)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's joined token, ``NONE`` where there is no such token or a side is -1."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        out = np.full(keys.shape, NONE, np.int32)
        todo = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        keys, flat = keys.ravel(), out.ravel()
        slots = self._slot(keys[todo])
        while len(todo):
            there = self.keys[slots]
            hit = there == keys[todo]
            flat[todo[hit]] = self.values[slots[hit]]
            on = ~hit & (there != -1)
            todo, slots = todo[on], (slots[on] + 1) % len(self.keys)
        return flat.reshape(out.shape)

    def _encode_matrix(self, pieces: list[bytes]) -> list[list[int]]:
        """Encode pieces of 2 to ``MATRIX_WIDTH`` bytes whose lengths are alike."""
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        ids = np.full(filled.shape, -1, np.int32)
        ids[filled] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        rows, out = np.arange(len(pieces)), [[]] * len(pieces)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            done = best == NONE
            for row, line in zip(rows[done].tolist(), ids[done]):
                out[row] = line[line >= 0].tolist()
            rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                break
            each = np.arange(len(rows))
            ids[each, at] = best
            keep = np.ones(ids.shape, bool)
            keep[each, at + 1] = False  # the merged pair's second cell closes up
            ids = ids[keep].reshape(len(rows), -1)
            keep = np.ones(ranks.shape, bool)
            keep[each, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                ranks[near, side[near]] = self.pair_ranks(ids[near, side[near]], ids[near, side[near] + 1])
        return out

    def _encode_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece: a heap of pairs by (rank, position) over linked cells."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                j = after[i]
                rank = self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[j]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [i for i in ids if i >= 0]

    def encode_pieces(self, pieces: list[bytes]) -> list[list[int]]:
        """Token ids of each piece, in the order given."""
        out: list[list[int]] = [[]] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = [self.ranks[piece]]
            elif len(piece) > MATRIX_WIDTH:
                out[i] = self._encode_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for rows in buckets.values():
            for start in range(0, len(rows), 20_000):
                part = rows[start:start + 20_000]
                for i, ids in zip(part, self._encode_matrix([pieces[i] for i in part])):
                    out[i] = ids
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces; keep their token count, ids as text, and the bytes that the ids decode to."""
        new = list(pieces)
        for piece, ids in zip(new, self.encode_pieces([p.encode() for p in new])):
            self.cache[piece] = len(ids), ",".join(map(str, ids)), self.decode(ids)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def encode(self, text: str) -> list[int]:
        return [i for ids in self.encode_pieces([p.encode() for p in self.split(text)]) for i in ids]

    def code(self, texts: list[str]) -> Iterator[tuple[int, str, bytes]]:
        """For each text: number of tokens, ids joined by commas, and the bytes decoded from the ids."""
        start = 0
        while start < len(texts):
            split, size = [], 0
            while start + len(split) < len(texts) and (not split or size < BLOCK_CHARS):
                split.append(self.split(texts[start + len(split)]))
                size += len(texts[start + len(split) - 1])
            start += len(split)
            new = set().union(*split).difference(self.cache)
            if new and len(self.cache) + len(new) > CACHE_PIECES:
                self.cache.clear()
                new = set().union(*split)
            self._learn(new)
            for pieces in split:
                counts, ids, raw = zip(*map(self.cache.__getitem__, pieces)) if pieces else ((), (), ())
                yield sum(counts), ",".join(ids), b"".join(raw)

    def forget(self) -> None:
        """Give back the memory of remembered pieces; a worker process outlives its task."""
        self.cache.clear()
        give_back()


_LOADED: dict[str, ByteBpe] = {}


def _loaded(name: str) -> ByteBpe:
    if name not in _LOADED:
        with open(SparkFiles.get(name), "rb") as handle:
            _LOADED[name] = ByteBpe(handle.read())
    return _LOADED[name]


def _ship(spark: SparkSession, rank_path: str) -> str:
    """Give every executor the rank file once; returns the name it has there."""
    spark.sparkContext.addFile(rank_path)
    return os.path.basename(rank_path)


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id with ``ids``, the token ids of its whole text.

    A null text counts as empty and gives no ids. Repeated rows are encoded each for itself; other
    columns are not read. No shuffle is needed.
    """
    name = _ship(docs.sparkSession, rank_path)

    def work(batches):
        bpe = _loaded(name)
        for batch in batches:
            ids = [np.fromstring(text, np.int32, sep=",") for _, text, _ in bpe.code(batch.column(1).to_pylist())]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))], ["id", "ids"])
        bpe.forget()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_documents(coded: DataFrame, rank_path: str, ids_col: str = "ids", out: str = "text") -> DataFrame:
    """``coded`` with the text of each row's token ids in column ``out``; null ids give a null text."""
    name = _ship(coded.sparkSession, rank_path)

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        decode = _loaded(name).decode
        return pa.array([None if x is None else decode(x).decode(errors="replace") for x in ids.to_pylist()], pa.string())

    return coded.withColumn(out, text_of(ids_col))


def token_digests(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As ``encode_documents``, with digests in place of the ids and bytes, taken as they are made.

    Columns: id, n_tokens, ids_sha256 (of the decimal ids joined by commas), decoded_sha256.
    """
    name = _ship(docs.sparkSession, rank_path)

    def work(batches):
        bpe = _loaded(name)
        for batch in batches:
            n, ids, raw = [], [], []
            for count, text, decoded in bpe.code(batch.column(1).to_pylist()):
                n.append(count)
                ids.append(hashlib.sha256(text.encode()).hexdigest())
                raw.append(hashlib.sha256(decoded).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(raw, pa.string())],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"])
        bpe.forget()

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(work, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)


def encode_document_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every text in ``documents``, by the rank file in ``$TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
