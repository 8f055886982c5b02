"""Top-k and top-fraction cuts that avoid a single-partition global window.

``ntile(b)`` over a global order runs in one task. Bucket 1 of ``b`` equal-count
buckets is simply the first ``ceil(n / b)`` rows, so it is enough to know the value at
which they end; counting finds it without a sort.
"""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import materialize

#: Values that are sorted rather than narrowed down further.
SORTED_ROWS = 100_000
#: A proposed value's place is off by up to this part of the values.
SKETCH_ACCURACY = 10_000


def sorted_report(df: DataFrame, keys: list[Column | str], limit: int | None = None) -> DataFrame:
    """A globally sorted report, optionally only its first ``limit`` rows (a preview)."""
    ordered = df.orderBy(*keys)
    return ordered.limit(limit) if limit is not None else ordered


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (break every tie in ``order`` for a stable result)."""
    return df.orderBy(*order).limit(k)


def numbered(df: DataFrame, order: list[Column | str], name: str = "place") -> DataFrame:
    """``df`` with each row's place (from 0) in a global ``order``, without a global window.

    Rows are sorted in ranges over many tasks; a place is the row's place within its range
    plus the rows of earlier ranges (one small row per task). The sorted rows are stored
    first, as sorting them anew could deal them otherwise.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = materialize(ranged.select("*", F.spark_partition_id().alias("_part"),
                                       F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("_at")))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).select(
        "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return ranged.join(F.broadcast(before), "_part").withColumn(name, F.col("_before") + F.col("_at")).drop(
        "_part", "_at", "_before")


def value_at(df: DataFrame, value: str, place: int) -> tuple[Any, int]:
    """The value at ``place`` (from 1) when falling non-null values are counted, and how many are larger.

    A quantile sketch proposes two values around the place; exact counts tell between which the place lies, and
    the search goes on there. Nothing is sorted but the last ``SORTED_ROWS`` values.
    """
    rows, larger, column = df.select(value).where(F.col(value).isNotNull()), 0, F.col(value)
    while True:
        n, wanted = rows.count(), place - larger
        if not 0 < wanted <= n:
            raise ValueError(f"no place {place} among {larger + n} values")
        if n <= SORTED_ROWS:
            cut = rows.orderBy(column.desc()).limit(wanted).agg(F.min(column)).first()[0]
            return cut, larger + rows.where(column > F.lit(cut)).count()
        share = 1 - wanted / n
        near = [min(1.0, max(0.0, share + side * 2 / SKETCH_ACCURACY)) for side in (-1, 1)]
        low, high = rows.agg(F.percentile_approx(column, near, SKETCH_ACCURACY)).first()[0]
        above, at_high, between, at_low = rows.agg(*[F.count_if(c) for c in (
            column > F.lit(high), column == F.lit(high), (column < F.lit(high)) & (column > F.lit(low)), column == F.lit(low))]).first()
        if wanted <= above:
            rows = rows.where(column > F.lit(high))
        elif wanted <= above + at_high:
            return high, larger + above
        elif wanted <= above + at_high + between:
            rows, larger = rows.where((column < F.lit(high)) & (column > F.lit(low))), larger + above + at_high
        elif wanted <= above + at_high + between + at_low:
            return low, larger + above + at_high + between
        else:
            rows, larger = rows.where(column < F.lit(low)), larger + above + at_high + between + at_low


def first_bucket(df: DataFrame, buckets: int, value: str, tiebreak: list[Column]) -> DataFrame:
    """Rows of bucket 1 of ``ntile(buckets)`` ordered by ``value`` descending (NULLs
    last), then ``tiebreak``: the first ceil(n / buckets) rows.

    The value at which the bucket ends is found by counting. Only the rows that have
    just this value are sorted, by ``tiebreak``, and only if not all of them belong to the bucket.
    Up to ``SORTED_ROWS`` rows are sorted at once."""
    df = materialize(df)
    rows, present = df.agg(F.count(F.lit(1)), F.count(value)).first()
    size, column = math.ceil(rows / buckets), F.col(value)
    if rows <= SORTED_ROWS:
        return df.orderBy(column.desc_nulls_last(), *tiebreak).limit(size)
    if size <= present:
        if not size:
            return df
        cut, inside = value_at(df, value, size)
        tied = df.where(column == F.lit(cut))
        surely = df.where(column > F.lit(cut))
    else:
        inside, tied, surely = present, df.where(column.isNull()), df.where(column.isNotNull())
    if tied.count() == size - inside:
        return surely.unionByName(tied)
    return surely.unionByName(numbered(tied, tiebreak, "_place").where(F.col("_place") < size - inside).drop("_place"))


def at_or_above_quantile(df: DataFrame, value: str, quantile: float,
                         accuracy: int = 100_000) -> DataFrame:
    """Rows whose ``value`` reaches an approximate ``quantile`` of the non-null values.

    The cutoff comes from a mergeable quantile sketch (``percentile_approx``), whose
    rank error is at most n / accuracy; no global sort is needed. Rows with a NULL
    value are left out.
    """
    present = materialize(df.where(F.col(value).isNotNull()))
    cutoff = present.agg(F.percentile_approx(value, quantile, accuracy).alias("c")).first()["c"]
    if cutoff is None:
        return present.where(F.lit(False))
    return present.where(F.col(value) >= F.lit(cutoff))
