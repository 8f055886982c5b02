"""Items of JSON documents, read in parallel from any split of a file.

A document cannot be parsed from its middle, but its nesting can be followed. Files are read as pieces that end with a
closing brace. A first scan notes what each split does to the nesting: whether it leaves a string open, and how
many brackets stay open, for a split that begins inside a string and for one that does not. Summed up in the order of a
file's splits this tells the state in which each split begins, so a second scan can cut out the items. Only items that
run over the end of a split are put together across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.session import materialize

ESCAPED = re.compile(r"\\.", re.DOTALL)
#: What may follow a file's last item, without its braces and spaces: closing brackets and empty arrays.
REST = r'^(\{?"[^"]*":\[|\],"[^"]*":\[|\[)*\]$'
#: Texts handed on at once.
BATCH_CHARS = 4 << 20


def nesting(piece: str, inside: bool) -> tuple[bool, int]:
    """(whether a string is open, change of depth) after ``piece`` and the brace that ends it.

    ``inside`` tells whether a string is open before it. A brace never follows a backslash, so no escape is cut."""
    parts = (ESCAPED.sub("", piece) if "\\" in piece else piece).split('"')
    plain = "".join(parts[inside::2])
    inside ^= len(parts) % 2 == 0
    return inside, plain.count("{") + plain.count("[") - plain.count("]") - (not inside)


def _splits(batches: Iterator[pa.RecordBatch], own: int) -> Iterator[tuple[tuple, str | None]]:
    """Pieces with the first ``own`` columns of their rows; a null piece ends each split."""
    last = None
    for batch in batches:
        for *key, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if last is not None and key != last:
                yield last, None
            last = key
            yield key, piece
    if last is not None:
        yield last, None


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(file, block, whether it turns the string state, depth gained from outside a string, and from inside)."""
    rows, states, depths = [], [False, True], [0, 0]
    for (file, block), piece in _splits(batches, 2):
        if piece is None:
            rows.append((file, block, states[0], *depths))
            states, depths = [False, True], [0, 0]
            continue
        for i in (0, 1):
            states[i], more = nesting(piece, states[i])
            depths[i] += more
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["file", "block", "turns", "outer", "inner"])


def _items(level: int):
    """Items at depth ``level``: (file, block, part, pos, ended, text).

    ``part`` is 0 for the text up to a split's first item end, 1 for whole items and 2 for what follows the last."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held, depth, inside, at, part = [], None, False, 0, 0
        for (file, block, open_, start), piece in _splits(batches, 4):
            if depth is None:
                depth, inside = start, open_
            if piece is None:
                yield file, block, 2 if part else 0, block + at, False, "".join(held)
                held, depth, at, part = [], None, 0, 0
                continue
            held.append(piece + "}")
            inside, more = nesting(piece, inside)
            depth += more
            if depth == level and not inside:
                yield file, block, part, block + at, True, "".join(held)
                held, part = [], 1
            at += len(piece) + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in found(batches):
            rows.append(row)
            size += len(row[-1])
            if size > BATCH_CHARS:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    names = ["file", "block", "part", "pos", "ended", "text"]
    return work


def json_items(spark: SparkSession, path: str, level: int = 1) -> DataFrame:
    """Every object at depth ``level`` of the JSON files in ``path``: file, pos, lead, text.

    Level 1 means the objects of a top-level array, level 2 those of arrays within a top-level object. ``pos`` orders a
    file's items, ``lead`` is what stands before an item: a comma, or the beginning of its array. The read fails for
    files that end early. The items are cut out at once and kept, so looking at them several times reads no file again.
    """
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")
    splits = pieces.mapInArrow(_summaries, "file string, block long, turns boolean, outer long, inner long")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("inside", F.coalesce(F.sum(F.col("turns").cast("int")).over(earlier), F.lit(0)) % 2 == 1)
    gained = F.when(F.col("inside"), F.col("inner")).otherwise(F.col("outer"))
    splits = splits.select("file", "block", "inside", F.coalesce(F.sum(gained).over(earlier), F.lit(0)).alias("depth"))
    # one row for each split of a file; sent to all tasks, as a shuffle would take the pieces out of their order
    found = pieces.join(F.broadcast(splits), ["file", "block"]).select("file", "block", "inside", "depth", "value").mapInArrow(
        _items(level), "file string, block long, part long, pos long, ended boolean, text string")
    found = materialize(found)  # whole items and cut ones go different ways from here

    whole = (F.col("part") == 1) | (F.col("ended") & (F.col("block") == 0))
    order = Window.partitionBy("file").orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    cut = found.where(~whole).withColumn("item", F.coalesce(F.sum(F.col("ended").cast("int")).over(order), F.lit(0)))
    joined = cut.groupBy("file", "item").agg(
        F.max("pos").alias("pos"), F.max("ended").alias("ended"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "part", "text"))), lambda x: x["text"]), "").alias("text"))
    rest = F.regexp_replace("text", r"[\s}]", "")
    joined = joined.where(F.when(F.col("ended") | rest.rlike(REST), F.col("ended")).otherwise(
        F.raise_error(F.concat(F.lit("not a complete JSON document: "), "file")).cast("boolean")))
    joined = materialize(joined.select("file", "pos", "ended", "text"))  # one or two for each split
    items = found.where(whole).select("file", "pos", whole.alias("ended"), "text").unionByName(joined)
    # the item begins at its first brace; before the first item of an inner array stands the brace of the document
    lead = F.regexp_extract("text", r'^(\s*(?:(?:(?:\{|\]\s*,)\s*"(?:[^"\\]|\\.)*"\s*:\s*\[\s*)+|[\[,]\s*))\{', 1)
    # A caller's filters may look at rows that are no whole items before those are gone, so they have no text and fail nothing.
    lead = F.when((lead != "") | ~F.col("ended"), lead).otherwise(
        F.raise_error(F.concat(F.lit("no array of JSON objects: "), "file")).cast("string"))
    return items.withColumn("lead", lead).select("file", "pos", "lead", F.expr("CASE WHEN ended THEN substring(text, length(lead) + 1) END").alias("text"))
