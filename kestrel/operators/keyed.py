"""Keyed tables on plain files: latest-put-wins loads, upserts, change feeds and
secondary indexes.

A put replaces the whole item with its key. The winner of a key is chosen with
``max_by`` over the put sequence, an aggregate that Spark combines partially in
every task before the shuffle, so a key that receives a large share of all puts
does not have to fit in one task as it would under a window over the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def split_null_keys(puts: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid puts, rejected puts whose key has a NULL part)."""
    ok = keys_present(keys)
    return puts.where(ok), puts.where(~ok)


def latest_puts(puts: DataFrame, keys: list[str], seq: str) -> DataFrame:
    """One row per key: the put with the largest ``seq``; puts with a NULL key part are ignored.

    Attributes the winning put lacks stay NULL even if an earlier put had them.
    """
    others = [c for c in puts.columns if c not in keys]
    valid = puts.where(keys_present(keys))
    return (valid.groupBy(*keys)
            .agg(F.max_by(F.struct(*others), F.col(seq)).alias("_item"))
            .select(*keys, *[F.col(f"_item.{c}").alias(c) for c in others]))


def upsert_by_key(current: DataFrame, puts: DataFrame, keys: list[str], seq: str) -> DataFrame:
    """Apply ``puts`` to ``current`` (both carrying ``seq``); the latest put of each key wins.

    Items whose key no put touches pass through a map-side anti join against the
    touched keys (broadcast when they are few), so the current table is neither
    shuffled nor sorted; only touched items and the puts are merged. Idempotent:
    applying the same puts again gives the same table.
    """
    touched = puts.where(keys_present(keys)).select(*keys).distinct()
    unchanged = current.join(touched, keys, "left_anti")
    contested = current.join(touched, keys, "left_semi").unionByName(puts, allowMissingColumns=True)
    merged = latest_puts(contested, keys, seq)
    return unchanged.unionByName(merged.select(*unchanged.columns), allowMissingColumns=True)


def add_counts(current: DataFrame, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add per-key ``delta`` counts to a keyed count table.

    Rows of keys absent from ``delta`` pass through a map-side anti join (the
    delta's keys are broadcast when few); only touched keys are summed."""
    touched = delta.select(*keys).distinct()
    unchanged = current.select(*keys, value).join(touched, keys, "left_anti")
    summed = (current.select(*keys, value).join(touched, keys, "left_semi")
              .unionByName(delta.select(*keys, value))
              .groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value)))
    return unchanged.unionByName(summed)


def normalize_string_sets(df: DataFrame) -> DataFrame:
    """String sets (array<string> columns) as arrays of distinct values sorted ascending."""
    return df.select(*[
        F.array_sort(F.array_distinct(F.col(f.name))).alias(f.name)
        if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields])


def bulk_put_items(tables: dict[str, tuple[list[DataFrame], list[str], str]]) -> dict[str, DataFrame]:
    """Items of several keyed tables from their puts.

    ``tables`` maps a table name to (frames of puts, key columns, sequence column).
    Frames of one table may have different shapes: they are unioned by name with
    absent attributes as NULL; the latest put of each key wins; string sets are made
    distinct and sorted. Puts with a NULL key part are left out.
    """
    out = {}
    for name, (frames, keys, seq) in tables.items():
        puts = frames[0]
        for more in frames[1:]:
            puts = puts.unionByName(more, allowMissingColumns=True)
        out[name] = normalize_string_sets(latest_puts(puts, keys, seq))
    return out


def duplicate_keys(table: DataFrame, keys: list[str]) -> DataFrame:
    """Keys held by more than one row."""
    return table.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique_keys(table: DataFrame, keys: list[str], name: str) -> None:
    dups = duplicate_keys(table, keys).count()
    if dups:
        raise ValueError(f"{name}: {dups} keys are held by more than one item")


def change_feed(before: DataFrame, after: DataFrame, keys: list[str],
                values: list[str]) -> DataFrame:
    """Net changes from ``before`` to ``after``: event_name, the keys, old and new values.

    INSERT for keys only in ``after``, REMOVE for keys only in ``before``, MODIFY
    where the values differ (NULL-safe); unchanged keys give no row. Keys are
    matched NULL-safely.
    """
    b = before.select(*[F.col(k).alias(f"_b_{k}") for k in keys],
                      F.struct(*values).alias("_old"), F.lit(True).alias("_in_before"))
    a = after.select(*[F.col(k).alias(f"_a_{k}") for k in keys],
                     F.struct(*values).alias("_new"), F.lit(True).alias("_in_after"))
    cond = None
    for k in keys:
        c = F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}"))
        cond = c if cond is None else cond & c
    joined = b.join(a, cond, "full_outer")
    event = (F.when(F.col("_in_before").isNull(), F.lit("INSERT"))
             .when(F.col("_in_after").isNull(), F.lit("REMOVE"))
             .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("MODIFY")))
    return (joined.select(
        event.alias("event_name"),
        *[F.coalesce(F.col(f"_a_{k}"), F.col(f"_b_{k}")).alias(k) for k in keys],
        *[F.col(f"_old.{v}").alias(f"old_{v}") for v in values],
        *[F.col(f"_new.{v}").alias(f"new_{v}") for v in values])
        .where(F.col("event_name").isNotNull()))


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str],
                  values: list[str]) -> DataFrame:
    """Apply a change feed to ``table``: drop REMOVEd keys, replace the rest by new values."""
    touched = changes.select(*keys)
    kept = table.join(touched, keys, "left_anti")
    upserts = changes.where(F.col("event_name") != "REMOVE").select(
        *keys, *[F.col(f"new_{v}").alias(v) for v in values])
    return kept.select(*keys, *values).unionByName(upserts)


def global_index(table: DataFrame, hash_key: str, range_key: str) -> DataFrame:
    """All attributes re-keyed by (hash_key, range_key); items lacking either are left out.

    Range-partitioned and sorted on both keys, so a hot hash key spreads over
    several partitions by its range key while the global order holds.
    """
    rest = [c for c in table.columns if c not in (hash_key, range_key)]
    return (table.where(F.col(hash_key).isNotNull() & F.col(range_key).isNotNull())
            .select(hash_key, range_key, *rest)
            .repartitionByRange(hash_key, range_key)
            .sortWithinPartitions(hash_key, range_key))


def local_index(table: DataFrame, hash_key: str, sort_key: str, table_range_key: str) -> DataFrame:
    """Keys only, same hash key and a new sort key: hash_key, sort_key, table_range_key.

    Items without the new sort key are left out. Rows are clustered by the hash key
    and ordered within it by the sort key.
    """
    return (table.where(F.col(hash_key).isNotNull() & F.col(sort_key).isNotNull())
            .select(hash_key, sort_key, table_range_key)
            .repartitionByRange(hash_key, sort_key)
            .sortWithinPartitions(hash_key, sort_key))
