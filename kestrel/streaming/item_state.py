"""What a stream of puts changes in a keyed table, from the last item of each key in Spark's state store.

The state is part of the stream's checkpoint, so a restarted stream goes on without looking at the table. A stream with
a new checkpoint on a table that has items starts from those, read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from kestrel.operators.keyed import keys_present

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class LastItem(StatefulProcessor):
    """Keeps each key's values; gives the latest put of a micro-batch with what was there before."""

    def __init__(self, values: T.StructType, order: list[str], out: list[str]):
        self.values, self.order, self.out = values, order, Row(*out)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.item = handle.getValueState("item", self.values)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        last = max(rows, key=lambda row: tuple((row[c] is not None, row[c]) for c in self.order))
        new = tuple(last[c] for c in self.values.names)
        old = tuple(self.item.get()) if self.item.exists() else None
        event = "INSERT" if old is None else "MODIFY" if old != new else None
        if event:
            self.item.update(new)
        yield self.out(*key, *new, *(last[c] for c in self.order), event, *(old or [None] * len(new)))

    def handleInitialState(self, key: Any, initialState: Row, timerValues: Any) -> None:
        self.item.update(tuple(initialState[c] for c in self.values.names))

    def close(self) -> None:
        pass


def _latest_per_batch(keys: list[str], order: list[str]):
    """Drop puts that another put of the same Arrow batch replaces, so that a busy key leaves few rows to its task."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pc.sort_indices(batch, sort_keys=[(c, "ascending") for c in order], null_placement="at_start")
            table = pa.table({**{c: batch.column(c).take(places) for c in keys}, "__at": places})
            last = table.group_by(keys, use_threads=False).aggregate([("__at", "last")])["__at_last"].combine_chunks()
            yield batch.take(last)

    return work


def with_changes(puts: DataFrame, keys: list[str], values: list[str], order: list[str], items: DataFrame | None = None) -> DataFrame:
    """The latest put of each key in a micro-batch, by ``order``: keys, values, order columns, event_name and ``old_`` values.

    ``event_name`` is INSERT, MODIFY, or null where the put changes nothing. Puts with a null key part are left out.
    ``items`` are the table's present items, for a stream that starts on a filled table.
    """
    spark = puts.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    puts = puts.where(keys_present(keys)).select(*keys, *values, *order)
    kinds = T.StructType([T.StructField(puts.schema[c].name, puts.schema[c].dataType) for c in values])
    out = T.StructType([*puts.schema.fields, T.StructField("event_name", T.StringType()),
                        *[T.StructField(f"old_{f.name}", f.dataType) for f in kinds]])
    if items is None:
        items = spark.createDataFrame([], puts.select(*keys, *values).schema)
    fewer = puts.mapInArrow(_latest_per_batch(keys, order), puts.schema)
    return fewer.groupBy(*keys).transformWithState(
        LastItem(kinds, order, out.names), out, "Update", "None", items.select(*keys, *values).groupBy(*keys))
