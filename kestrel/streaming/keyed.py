"""Keyed tables kept current by streams: every micro-batch upserts its puts into a
versioned table and, when asked, records the changes it made.

Each micro-batch has a version: the stream's first version plus the batch number. It
commits its puts as that version; its change rows, worked out from the stream's state,
go to ``changes/batch-<version>`` and are written only once. A stream with a new
checkpoint continues after the versions that the table already has. A replayed
micro-batch therefore finds its puts and change rows committed and adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.keyed import change_feed, latest_puts
from kestrel.sinks.versioned import PutTable
from kestrel.streaming.files import batch_log_stream, read_batch_log, run_to_completion, write_batch_once
from kestrel.streaming.item_state import with_changes


def write_changes_once(changes: DataFrame, root: str, batch_id: int) -> None:
    """Write the change rows of one micro-batch unless that batch's rows are already there."""
    write_batch_once(changes, root, batch_id)


def apply_puts(table: PutTable, puts: DataFrame, values: list[str], batch_id: int,
               changes_root: str | None = None) -> None:
    """Store ``puts`` (keys, values and the table's sequence column) as version ``batch_id``.

    Only the puts are written. Changes are worked out for the keys that they touch."""
    keys, seq = table.keys, table.seq
    stored = table.commit(latest_puts(puts.select(*keys, *values, seq), keys, seq), batch_id)
    if changes_root is not None:
        earlier = table.puts(below=batch_id, empty=stored.where(F.lit(False)))
        before = latest_puts(earlier.join(stored.select(*keys), keys, "left_semi"), keys, seq)
        after = latest_puts(before.unionByName(stored), keys, seq)
        write_changes_once(change_feed(before, after, keys, values), changes_root, batch_id)


def upsert_stream(stream: DataFrame, table_root: str, keys: list[str], values: list[str],
                  order: list[str], checkpoint: str, changes_root: str | None = None,
                  prepare: Callable[[DataFrame], DataFrame] | None = None,
                  name: str | None = None):
    """Run ``stream`` to completion, upserting each micro-batch into the table at
    ``table_root``. Within a batch the put order is ``order``; later batches win.
    ``prepare`` may turn the raw batch into puts first.

    Change rows go to ``changes_root``, if given. They come from the stream's state, which holds
    the last item of each key, and not from the table; the stream has to consist of puts then."""
    if changes_root is not None and prepare is not None:
        raise ValueError("change rows need a stream of puts, without a step that prepares batches")
    spark = stream.sparkSession
    table = PutTable(spark, table_root, keys, "_seq")
    first = table.first_version(checkpoint)
    if changes_root is not None:
        stream = with_changes(stream, keys, values, order, table.read(below=first))

    def apply(batch: DataFrame, batch_number: int) -> None:
        batch_id = first + batch_number
        puts = prepare(batch) if prepare else batch
        puts = puts.withColumn("_seq", F.struct(F.lit(batch_id).cast("bigint").alias("b"),
                                                *[F.col(c) for c in order])).persist()
        if not puts.isEmpty():
            apply_puts(table, puts, values, batch_id)
            if changes_root is not None:
                write_changes_once(puts.where("event_name IS NOT NULL").select(
                    "event_name", *keys, *[f"old_{v}" for v in values], *[F.col(v).alias(f"new_{v}") for v in values]),
                    changes_root, batch_id)
        table.compact_if_due()
        puts.unpersist()

    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    run_to_completion(writer.start())
    return table


def read_table(spark: SparkSession, table_root: str, keys: list[str], columns: list[str]) -> DataFrame | None:
    """The present items of a stream-maintained table, or None."""
    current = PutTable(spark, table_root, keys, "_seq").read()
    return None if current is None else current.select(*columns)


def read_changes(spark: SparkSession, changes_root: str, schema: str) -> DataFrame:
    """All change rows recorded so far, as a batch DataFrame."""
    return read_batch_log(spark, changes_root, schema)


def change_stream(spark: SparkSession, changes_root: str, schema: str) -> DataFrame:
    """The change rows as a stream, from the start of the log."""
    return (batch_log_stream(spark, changes_root, schema)
            .withColumn("change_file", F.col("_metadata.file_path")))
