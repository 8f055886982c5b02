"""Removal of long byte strings that occur more than once in a corpus.

A byte is removed if it lies in a string of 200 bytes that also starts anywhere else. Each such window has an
anchor: the smallest hash among its 32-byte substrings. Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so texts fall into short segments of windows with one anchor. Segments whose
anchor occurs once hold no repeats, those that are all alike hold nothing else. Only the others are compared:
the segments of some anchors at a time are put into suffix order, and their common prefixes are derived from
the Burrows-Wheeler transform.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.batches import lean, mix, random_words, span_hashes, text_blocks
from kestrel.llm.storage import stored

SPAN = 200
GRAM = 32
#: Bytes by which common prefixes grow in a round.
SYMBOL = 8
#: Windows of a segment at most.
SEGMENT_WINDOWS = 512
#: Bytes of segments that are put into suffix order together.
SORT_BYTES = 1 << 19
#: Bytes of text cut into segments at a time; larger arrays would not stay in a processor's cache.
CUT_BYTES = 1 << 17
#: Segments with an anchor that occurs more often are compared window by window instead.
COMMON_ANCHOR = 10_000
BYTE_CODES = random_words(256, 5)


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """Smallest (or largest) of each ``width`` neighbours, from those of ever more neighbours."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = choose(values[:-step], values[step:])
        reach += step
    return values


def _own_repeats(grams: np.ndarray, low: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether a segment holds its anchor more than once, so that its windows may repeat each other."""
    width, found = SPAN - GRAM + 1, np.zeros(len(starts), bool)
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, low, edge]), width, np.maximum) == grams)
    first, second = chosen[:-1], chosen[1:]
    twice = (grams[first] == grams[second]) & (second - first < width)
    first, second = first[twice], second[twice]
    segment = np.maximum(np.searchsorted(starts, second - width + 1, "right") - 1, 0)
    last = np.searchsorted(starts, first, "right") - 1
    while len(segment):  # of the segments whose windows hold both places, the one with this anchor
        found[segment[low[starts[segment]] == grams[first]]] = True
        on = segment < last
        segment, last, first = segment[on] + 1, last[on], first[on]
    return found


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text number, start, windows, anchor, content, own repeats) of all segments; starts count from the text's start."""
    none = np.zeros(0, np.int64)
    if len(data) < SPAN:
        return (none,) * 6
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    count = len(data) - GRAM + 1
    codes = random_words(GRAM // 8, 83)
    grams = mix(sum(eight[8 * i:8 * i + count] * codes[i] for i in range(GRAM // 8)))
    low = _sliding(grams, SPAN - GRAM + 1, np.minimum)
    whole = np.zeros(len(low) + 2, bool)  # windows within one text, and a gap at either end
    for start, stop in zip(offsets[:-1].tolist(), (offsets[1:] - SPAN + 1).tolist()):
        if stop > start:
            whole[start + 1:stop + 1] = True
    edge = whole[1:] != whole[:-1]
    edge[1:-1] |= low[1:] != low[:-1]
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    inside = whole[starts + 1]
    starts, windows = starts[inside], (ends - starts)[inside]
    parts = -(-windows // SEGMENT_WINDOWS)
    if len(parts) and parts.max() > 1:
        turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts, left = np.repeat(starts, parts) + turn * SEGMENT_WINDOWS, np.repeat(windows, parts) - turn * SEGMENT_WINDOWS
        windows = np.minimum(left, SEGMENT_WINDOWS)
    text = np.searchsorted(offsets, starts, "right") - 1
    content = span_hashes(data, starts, starts + windows + SPAN - 1, BYTE_CODES)
    own = _own_repeats(grams, low, starts) if len(starts) else np.zeros(0, bool)
    return text, starts - offsets[text], windows, low[starts].astype(np.int64), content.astype(np.int64), own


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes, sorted by their first 256 bytes, by doubling the length compared."""
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    keys = np.ndarray((n,), ">u8", padded, strides=(1,)).astype(np.uint64)
    length = 8
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if length >= 256 or rank[order[-1]] == n - 1:
            return order
        keys = rank * (n + 1)
        keys[:-length] += rank[length:] + 1
        length *= 2


def short_prefixes(text: np.ndarray, order: np.ndarray, least: int = SPAN) -> np.ndarray:
    """Whether each suffix in order has a common prefix of less than ``least`` bytes with the one before it.

    Breadth-first over the Burrows-Wheeler transform of the text in symbols of eight bytes: intervals of
    suffixes with a common prefix are extended backwards by one symbol in each round, which yields the places
    where common prefixes of less than 8, 16, 24, ... bytes end. The rounds stop at ``least``, a multiple of
    eight.
    """
    around = np.concatenate([text[-SYMBOL:], text])  # the text follows its own end
    symbols = np.ndarray((len(text),), ">u8", around, strides=(1,)).astype(np.uint64)
    before = symbols[order]  # the transform: what stands before each suffix
    back = np.argsort(before, kind="stable").astype(np.int32)  # from a suffix to the one without its first symbol
    first = before[back]
    cut = np.ones(len(text), bool)
    cut[1:] = first[1:] != first[:-1]
    open_ = np.flatnonzero(~cut)
    above, below = back[open_ - 1], back[open_]
    for _ in range(SYMBOL, least, SYMBOL):
        if not len(open_):
            break
        cuts = np.cumsum(cut, dtype=np.int32)
        ends = cuts[below] != cuts[above]
        cut[open_[ends]] = True
        open_, above, below = open_[~ends], above[~ends], below[~ends]
    return cut


def repeated_windows(contents: list[bytes]) -> list[np.ndarray]:
    """For each segment, which of its windows also start elsewhere in the given segments."""
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8)
    sizes = np.array([len(c) for c in contents])
    starts = np.cumsum(sizes + 1) - sizes - 1
    order = suffix_order(text)
    whole = np.zeros(len(text), bool)
    for start, size in zip(starts.tolist(), sizes.tolist()):
        whole[start:start + size - SPAN + 1] = True
    group = np.cumsum(short_prefixes(text, order)) - 1
    often = np.bincount(group, weights=whole[order]) > 1
    found = np.zeros(len(text), bool)
    found[order] = often[group]
    return [found[start:start + size - SPAN + 1] for start, size in zip(starts.tolist(), sizes.tolist())]


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """(start, length) of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, data, offsets in text_blocks(batches, block_bytes=CUT_BYTES):
        _, _, _, anchor, content, own = segments(data, offsets)
        anchor, content = np.concatenate([anchor, anchor[own]]), np.concatenate([content, ~content[own]])  # these need comparing
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content)], ["anchor", "content"])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches, block_bytes=CUT_BYTES):
        text, start, windows, anchor, content, _ = segments(data, offsets)
        text = pa.array(text)
        yield pa.RecordBatch.from_arrays(
            [rows.column(0).take(text), rows.column(1).take(text), pa.array(start), pa.array(windows), pa.array(anchor), pa.array(content)],
            ["id", "print", "start", "windows", "anchor", "content"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (text, parts) to the bytes of each part."""
    for rows, data, offsets in text_blocks(batches):
        out = [(p["anchor"], p["content"], data[at + p["start"]:at + p["start"] + p["windows"] + SPAN - 1].tobytes())
               for at, parts in zip(offsets.tolist(), rows.column(1).to_pylist()) for p in parts]
        anchor, content, own = zip(*out)
        yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(own, pa.binary())], ["anchor", "content", "bytes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, content, bytes), sorted by anchor, to the runs of repeated windows in each segment."""
    def compared(held):
        out = [(a, c, start, size) for (a, c, _), flags in zip(held, repeated_windows([h[2] for h in held])) for start, size in _runs(flags)]
        columns = list(zip(*out)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "content", "skip", "run"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if size >= SORT_BYTES and row[0] != held[-1][0]:
                yield compared(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield compared(held)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (text, parts, id, print) to one row for each window: its place and two hashes."""
    codes = random_words(256, 131)
    for rows, data, offsets in text_blocks(batches):
        parts = [(i, p["start"], p["windows"]) for i, own in enumerate(rows.column(1).to_pylist()) for p in own]
        text, start, windows = np.array(parts).T
        turn = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        text, start = np.repeat(text, windows), np.repeat(start, windows) + turn
        at = offsets[text] + start
        keys = [pa.array(span_hashes(data, at, at + SPAN, c).astype(np.int64)) for c in (BYTE_CODES, codes)]
        yield pa.RecordBatch.from_arrays([rows.column(2).take(pa.array(text)), rows.column(3).take(pa.array(text)), pa.array(start), *keys],
                                         ["id", "print", "start", "key_a", "key_b"])


def with_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", common_anchor: int = COMMON_ANCHOR) -> DataFrame:
    """``docs`` with the column ``__repeats``: array of (start, windows), in bytes of the UTF-8 text; null for none.

    Every byte from ``start`` on for ``windows`` + 199 bytes lies in a string of 200 bytes that also starts
    elsewhere, in another row or in the same one. Null texts and texts of less than 200 bytes have none.
    Repeated rows are copies of each other. Segments of anchors that occur very often are spread over tasks by
    the hash of each window.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    base = docs.withColumn("__print", F.xxhash64(F.coalesce(text_col, F.lit(""))))
    rows = base.select(F.col(id_col).alias("id"), F.col("__print").alias("print"), F.coalesce(text_col, F.lit("")).alias("text"))
    place = ["id", "print", "start", "windows"]

    def by_text(parts: DataFrame, *columns: str) -> DataFrame:
        """The given parts of each text as a list, each once, however often its row repeats.

        Every use below joins it to the same exchange of the documents."""
        return parts.groupBy(F.col("id").alias("__id"), F.col("print").alias("__of")).agg(F.collect_set(F.struct(*columns)).alias("__parts"))

    def same_text(docs: DataFrame, parts: DataFrame, how: str) -> DataFrame:
        return docs.join(parts, F.col(id_col).eqNullSafe(F.col("__id")) & (F.col("__print") == F.col("__of")), how)

    anchors = (
        rows.select("text").mapInArrow(lean(_anchors), "anchor long, content long")
        .groupBy("anchor").agg(F.count("*").alias("n"), F.min("content").alias("low"), F.max("content").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") == F.col("high")).alias("alike"), (F.col("n") > common_anchor).alias("common"))
    )
    found_segments = rows.mapInArrow(
        lean(_segments), f"id {kind}, print long, start long, windows long, anchor long, content long")
    met = stored(found_segments.join(anchors, "anchor"))

    # Of anchors whose segments differ, one copy of each segment is compared with the others.
    mixed = met.where("not alike and not common")
    once = mixed.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct(*place)).alias("at"))
    copied = once.where("n > 1").select("anchor", "content")
    open_ = once.where("n = 1").select("anchor").distinct()  # the other anchors' segments all have copies
    chosen = once.join(open_, "anchor").select("anchor", "content", "at.*", F.lit(False).alias("common"))
    common = met.where("not alike and common").select("anchor", "content", *place, F.lit(True).alias("common"))

    wanted = by_text(chosen.unionByName(common), "anchor", "content", "start", "windows", "common")
    picked = same_text(base, wanted, "inner").select(
        F.coalesce(text_col, F.lit("")).alias("text"), "__parts", F.col(id_col).alias("id"), F.col("__print").alias("print"))

    def parts_of(common: bool) -> DataFrame:
        own = F.filter("__parts", lambda x: x["common"] == common)
        return picked.withColumn("__parts", own).where(F.size("__parts") > 0)

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    compared = (
        parts_of(False).select("text", "__parts").mapInArrow(lean(_contents), "anchor long, content long, bytes binary")
        .repartition(tasks, "anchor").sortWithinPartitions("anchor")
        .mapInArrow(lean(_compare), "anchor long, content long, skip long, run long")
    )
    repeated = mixed.join(compared, ["anchor", "content"]).select(
        "id", "print", (F.col("start") + F.col("skip")).alias("start"), F.col("run").alias("windows"))
    found = [met.where("alike").select(*place), mixed.join(copied, ["anchor", "content"]).select(*place), repeated]
    if not common.isEmpty():
        windows = parts_of(True).mapInArrow(lean(_windows), f"id {kind}, print long, start long, key_a long, key_b long")
        often = windows.groupBy("key_a", "key_b").agg(F.count("*").alias("n")).where("n > 1")
        found.append(windows.join(often, ["key_a", "key_b"]).select(
            "id", "print", "start", F.lit(1).cast("long").alias("windows")))
    spans = by_text(reduce(DataFrame.unionByName, found), "start", "windows")
    return same_text(base, spans, "left").select(*docs.columns, F.col("__parts").alias("__repeats"))


def cut(text: bytes, repeats: list[dict] | None) -> tuple[bytes, int]:
    """(the bytes that are left, number of removed runs)."""
    kept, at, runs = [], 0, 0
    end = -1
    for start, windows in sorted((r["start"], r["windows"]) for r in repeats or ()):
        if start > end:
            runs += 1
            kept.append(text[max(end, 0):start])
            end = start
        end = max(end, start + windows + SPAN - 1)
    kept.append(text[max(end, 0):])
    return b"".join(kept), runs


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated strings cut out of the text; a character that is cut in part goes as a whole.

    All columns and rows stay. A null text stays null.
    """
    @F.arrow_udf("string")
    def left(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        return pa.array([t if t is None or not r else cut(t.encode(), r)[0].decode(errors="ignore")
                         for t, r in zip(texts.to_pylist(), repeats.to_pylist())], pa.string())

    return with_repeats(docs, id_col, text_col).withColumn(text_col, left(text_col, "__repeats")).drop("__repeats")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, gone, spans, digest = [], [], [], []
        for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data = text.encode()
            kept, runs = cut(data, repeats)
            size.append(len(data))
            gone.append(len(data) - len(kept))
            spans.append(runs)
            digest.append(hashlib.sha256(kept).hexdigest())
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (size, gone, spans)), pa.array(digest, pa.string())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def cut_document_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each text in ``documents``: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return with_repeats(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "__repeats").mapInArrow(
        _digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
