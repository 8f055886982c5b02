"""Shards whose documents lie close together in several metadata columns at once.

Each column is cut into ranges of about equally many rows. The ranges are the axes of a grid, and
documents follow the Hilbert curve through it, so that a run of the curve spans a small range
of every column. Shards are equally long runs; a filter on any of the columns then skips most of them by
the smallest and largest values in their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.storage import shared_folder
from kestrel.operators.topk import numbered

#: Ranges per column are 2 to this power, fewer with more than three columns.
BITS = 4
GRID_BITS = 12


def hilbert_position(cell: list[int], bits: int) -> int:
    """Position on the Hilbert curve of a grid cell (Skilling's transposition of the axes)."""
    x, top = list(cell), 1 << bits - 1
    q = top
    while q > 1:
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= q - 1
            else:
                swap = (x[0] ^ x[i]) & q - 1
                x[0], x[i] = x[0] ^ swap, x[i] ^ swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = 0, top
    while q > 1:
        flip ^= q - 1 if x[-1] & q else 0
        q >>= 1
    position = 0
    for bit in reversed(range(bits)):
        for axis in x:
            position = position << 1 | (axis ^ flip) >> bit & 1
    return position


def _ordinal(df: DataFrame, column: str) -> Column:
    """A number in the order of the column's values; of texts, the first seven bytes count."""
    if isinstance(df.schema[column].dataType, T.StringType):
        head = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return F.col(column).cast("double")


def _ranges(df: DataFrame, columns: list[str], bits: int) -> list[list[float]]:
    """For each column, the values that cut it into 2**bits ranges of about equally many rows."""
    cuts = [i / (1 << bits) for i in range(1, 1 << bits)]
    found = df.agg(*[F.percentile_approx(_ordinal(df, c), cuts, 1000).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return [sorted(set(x or [])) for x in found]


def curve_position(df: DataFrame, columns: list[str]) -> Column:
    """Each row's position on the Hilbert curve through the ranges of ``columns``; nulls count as lowest."""
    bits = max(1, min(BITS, GRID_BITS // len(columns)))
    cell = F.lit(0)
    for column, cuts in zip(columns, _ranges(df, columns, bits)):
        value = _ordinal(df, column)
        place = sum((F.coalesce((value > cut).cast("int"), F.lit(0)) for cut in cuts), F.lit(0))
        cell = F.shiftleft(cell, bits) + place
    mask, n = (1 << bits) - 1, len(columns)
    curve = [hilbert_position([i >> bits * (n - 1 - d) & mask for d in range(n)], bits) for i in range(1 << bits * n)]
    return F.get(F.expr(f"array({','.join(map(str, curve))})"), cell)


def hilbert_shards(docs: DataFrame, shards: int = 24, columns: tuple[str, ...] = ("lang", "source", "n_chars"),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every row to a shard by its place on the Hilbert curve; shards differ by one row at most.

    Returns id, size (bytes of the text, null: none, plus 8), text_crc32, shard (from 0) and slot (place in
    the shard, from 0). Rows of one grid cell are ordered by their text's hash and then by id, so that copies
    lie together; repeated rows each get a slot. No rows give no shards.
    """
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), curve_position(docs, list(columns)).alias("_curve"),
                       F.xxhash64(text).alias("_text"))
    shared_folder(docs.sparkSession)  # the sorted rows are kept there
    placed = numbered(rows, ["_curve", "_text", "id"])
    total = max(1, placed.count())
    placed = placed.withColumn("_shard", F.expr(f"(place * {shards}) div {total}"))
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return placed.select(F.col("id").alias(id_col), "size", "text_crc32", F.col("_shard").cast("int").alias("shard"),
                         (F.col("place") - first).alias("slot"))


def write_shards(docs: DataFrame, assigned: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write ``docs`` in folders by shard, in the order of their slots; ids must be unique."""
    rows = docs.join(assigned.select(id_col, "shard", "slot"), id_col)
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shard_document_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` in 24 shards of equally many rows, along language, source and length."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return hilbert_shards(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))
