"""Arrow batches of texts as flat numpy byte arrays, and hashes of their spans."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once inside a task; bounds the temporary arrays and keeps them in a
#: processor's cache.
BLOCK_BYTES = 1 << 19
#: Base of the polynomial hashes of spans, and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of whole rows with about ``block_bytes`` of text each.

    Yields (rows, bytes, offsets): text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``.
    A longer text is a slice of its own; texts are never cut. The column must not hold nulls.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        array = batch.column(batch.schema.get_field_index(column))
        wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
        offsets = offsets[array.offset:array.offset + len(array) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(array):
            stop = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
            stop = min(max(stop, start + 1), len(array))
            own = offsets[start:stop + 1]
            yield batch.slice(start, stop - start), data[own[0]:own[-1]], own - own[0]
            start = stop


def give_back() -> None:
    """Return freed memory to the system: a worker process outlives its task, and others need the room."""
    _powers.cache_clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def lean(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``work`` as a task's function that gives back its memory at the end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        give_back()

    return run


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly over their range (splitmix64's last steps)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_words(count: int, seed: int) -> np.ndarray:
    """``count`` fixed pseudo-random odd 64-bit integers."""
    base = np.arange(1, count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(base + np.uint64(seed)) | np.uint64(1)


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse."""
    out = []
    for base in (BASE, INVERSE):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of each span's bytes, whatever its place; ``codes`` has a random number for each byte value."""
    powers, inverse = _powers(max(2 * BLOCK_BYTES, 1 << int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
