"""What each document filter takes away, in every order in which the filters could run.

Filters are letters; a document fails some of them. Whatever the order, a filter meets the documents that fail none of
the filters before it, so only the set of those matters. The sets form a lattice whose edges each add a filter. Counts
are taken once for every edge; an order is a path, and its steps are read from the edges that it takes. A filter's
Shapley sum weights its edges by the number of paths that reach an edge's start and lead on from its end.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import stored

FILTERS = "ABCDE"
CAPITALS = bytes(range(65, 91))
MARKUP = b"#$%&*|"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(text: str) -> int:
    """Which filters a text fails by itself, as a sum of 1 (A), 2 (B), 4 (C) and 8 (D).

    A: fewer than 200 words. B: under half of the words differ. C: more than 3% of the characters are capitals A-Z.
    D: any of #$%&*| occurs. Words are parted by spaces, tabs and line breaks; their case matters.
    """
    raw = text.encode()
    words = raw.split()
    return ((len(words) < 200) + 2 * (100 * len(set(words)) < 50 * len(words))
            + 4 * (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 3 * len(text))
            + 8 * (len(raw.translate(None, MARKUP)) < len(raw)))


def _judged(texts: pa.Array) -> pa.Array:
    fails, digests = [], []
    for text in texts:
        text = text.as_py() or ""
        fails.append(failed_filters(text))
        digests.append(hashlib.sha256(text.encode()).digest())
    return pa.StructArray.from_arrays([pa.array(fails, pa.int32()), pa.array(digests, pa.binary())], ["fails", "digest"])


def failure_counts(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Documents per part and set of failed filters: part, fails, n, good, toxic.

    Filter E (16) fails texts that a smaller id has too, in whatever part. All documents are first counted as
    such copies; then the first document of each text is moved. Thus no text's copies have to meet in one task.
    A null text counts as empty, a null part as "". Documents without a label, or with null labels, are neither good nor
    toxic; a document with several labels has the largest of each. A null id comes first; rows that repeat an
    id and text are copies of each other.
    """
    judged = F.arrow_udf(_judged, "struct<fails:int,digest:binary>")
    marked = labels.groupBy(F.col(id_col).alias("__id")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    rows = docs.select(F.col(id_col).alias("__id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       judged(F.col(text_col)).alias("own"))
    rows = rows.select("__id", "part", "own.fails", "own.digest").join(marked, "__id", "left").select(
        "__id", "part", "fails", "digest", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")])
    one = F.lit(1).cast("long")
    per_text = stored(rows.groupBy("digest", "part", "fails").agg(
        F.count("*").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"),
        F.min(F.struct("__id", "part", "good", "toxic")).alias("first")))
    copies = per_text.withColumn("fails", F.col("fails").bitwiseOR(16))
    first = per_text.groupBy("digest", "fails").agg(F.min("first").alias("first")).select(
        "fails", "first.part", "first.good", "first.toxic")
    moved = first.select("part", F.explode(F.array(
        F.struct("fails", one.alias("n"), "good", "toxic"),
        F.struct(F.col("fails").bitwiseOR(16).alias("fails"), (-one).alias("n"), (-F.col("good")).alias("good"),
                 (-F.col("toxic")).alias("toxic")))).alias("x")).select("part", "x.*")
    every = copies.select("part", "fails", "n", "good", "toxic").unionByName(moved)
    return every.groupBy("part", "fails").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])


@lru_cache
def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """(set, filter to add, number of orders that take this edge) for all sets of ``filters`` filters.

    Paths are counted forward from the empty set and backward from the full one."""
    full = (1 << filters) - 1
    reach, leave = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return [(state, f, reach[state] * leave[state | 1 << f])
            for state in range(full) for f in range(filters) if not state >> f & 1]


def filter_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Every step of every order of the filters, per part, from documents counted by the filters that they fail.

    Takes (part, fails, n, good, toxic), where bit i of ``fails`` stands for the i-th letter. Returns part, filter_order,
    step, kept, removed, redundant (fails this filter but was removed before), unique_fails (fails no other),
    good_lost, toxic_lost and shapley (what the filter removes, summed over all orders). A part without
    documents has no rows; steps that remove nothing have zeros.
    """
    spark = counts.sparkSession
    edges = F.array(*[F.struct(F.lit(state).alias("state"), F.lit(f).alias("filter"), F.lit(paths).alias("paths"))
                      for state, f, paths in lattice_edges(len(filters))])
    table = [("".join(filters[f] for f in order), step + 1, sum(1 << f for f in order[:step]), f)
             for order in permutations(range(len(filters))) for step, f in enumerate(order)]
    orders = F.broadcast(spark.createDataFrame(table, "filter_order string, step int, state int, filter int"))

    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))
    failing, met = F.col("fails").bitwiseAND(bit) != 0, F.col("fails").bitwiseAND(F.col("state")) == 0

    def total(condition, column="n"):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    # each of a part's few rows takes part in every edge, so that edges without documents get their zeros
    rows = counts.withColumn("edge", F.explode(edges)).select("*", "edge.*")
    sums = rows.groupBy("part", "state", "filter", "paths").agg(
        total(met & ~failing).alias("kept"), total(met & failing).alias("removed"), total(~met & failing).alias("redundant"),
        total(F.col("fails") == bit).alias("unique_fails"), total(met & failing, "good").alias("good_lost"),
        total(met & failing, "toxic").alias("toxic_lost"))
    shapley = sums.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("paths")).alias("shapley"))
    return sums.join(orders, ["state", "filter"]).join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", *COUNTS, "shapley")


def audit_document_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All orders of the five filters over ``documents``, per language, with what ``labels`` says of the losses."""
    read = spark.read.parquet
    return filter_orders(failure_counts(read(f"{sf_dir}/documents.parquet"), read(f"{sf_dir}/labels.parquet")))
