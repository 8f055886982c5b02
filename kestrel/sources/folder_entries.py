"""A streaming source of what lies in folders.

Spark's own file source skips empty files and names that begin with an underscore, and lists folders on the driver.
Here every micro-batch lists the folder anew, in tasks: the source reads the folder itself, and ``all_files``
opens the folders below it level by level, dealt over the cluster. The source keeps no memory of files; a stream
that must see each file once drops repeated paths, which Spark's state store remembers.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

#: Beginnings of the names of folders in which jobs keep the files that they have not finished.
UNFINISHED = ("_temporary", ".spark-staging", ".hive-staging")
ENTRY = "path string, folder boolean, length long, modified timestamp"
#: Levels of folders that are dealt to tasks one by one; a task lists all that lies deeper.
DEALT_LEVELS = 2
ENTRIES_PER_BATCH = 10_000


def entries(folder: str, deep: bool = False) -> Iterator[pa.RecordBatch]:
    """Files and folders in ``folder``, with paths as ``folder`` plus their names; none if it does not exist.

    With ``deep``, the files of all folders below it. What lies in an unfinished job's folder is left out."""
    system, base = fs.FileSystem.from_uri(folder)
    open_ = [""]
    while open_:
        below = open_.pop()
        found = [x for x in system.get_file_info(fs.FileSelector(f"{base}{below}", allow_not_found=True))
                 if not (x.type == fs.FileType.Directory and x.base_name.startswith(UNFINISHED))]
        if deep:
            open_ += [f"{below}/{x.base_name}" for x in found if x.type == fs.FileType.Directory]
            found = [x for x in found if x.type != fs.FileType.Directory]
        for start in range(0, len(found), ENTRIES_PER_BATCH):
            part = found[start:start + ENTRIES_PER_BATCH]
            yield pa.RecordBatch.from_arrays([
                pa.array([f"{folder}{below}/{x.base_name}" for x in part], pa.string()),
                pa.array([x.type == fs.FileType.Directory for x in part], pa.bool_()),
                pa.array([x.size for x in part], pa.int64()),
                pa.array([x.mtime for x in part], pa.timestamp("us", "UTC"))], ["path", "folder", "length", "modified"])


class _Reader(DataSourceStreamReader):
    """Offsets are times: a batch is a listing, made when its tasks run."""

    def __init__(self, folder: str):
        self.folder = folder

    def initialOffset(self) -> dict:
        return {"listed": 0}

    def latestOffset(self) -> dict:
        return {"listed": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self.folder)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return entries(partition.value)


class FolderEntries(DataSource):
    """Format ``folder_entries``: what lies in the folder given as ``path``."""

    @classmethod
    def name(cls) -> str:
        return "folder_entries"

    def schema(self) -> str:
        return ENTRY

    def streamReader(self, schema) -> _Reader:
        return _Reader(self.options["path"].rstrip("/"))


def _opened(deep: bool):
    """Files as they are, folders as what lies in them."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.compute.invert(batch.column(1)))
            for path in batch.filter(batch.column(1)).column(0).to_pylist():
                for part in entries(path, deep):
                    yield part.cast(batch.schema)  # the session's time zone, as in the batch that came in

    return work


def all_files(spark: SparkSession, folder: str) -> DataFrame:
    """A stream of every file in ``folder`` and below it, listed anew for each micro-batch: path, length, modified.

    The folder may be missing at first. Paths begin with ``folder`` as it was given."""
    spark.dataSource.register(FolderEntries)
    found = spark.readStream.format("folder_entries").load(folder)
    for level in range(DEALT_LEVELS):
        found = found.repartition("path").mapInArrow(_opened(deep=level == DEALT_LEVELS - 1), ENTRY)
    return found.select(F.col("path"), "length", "modified")


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    """The data files in ``folder`` and below it, as they are now: path, length, modified.

    The folders are opened in tasks, and no list of files is kept on the driver. Markers, checksums and other files
    that Spark's readers skip (names that begin with ``.`` or ``_``) are left out; empty files are not."""
    folder = folder.rstrip("/")
    found = spark.range(1).select(F.lit(folder).alias("path"), F.lit(True).alias("folder"), F.lit(0).cast("long").alias("length"),
                                  F.lit(None).cast("timestamp").alias("modified")).mapInArrow(_opened(deep=False), ENTRY)
    for level in range(DEALT_LEVELS):
        found = (found.repartition(spark.sparkContext.defaultParallelism, "path")
                 .mapInArrow(_opened(deep=level == DEALT_LEVELS - 1), ENTRY))
    below = F.substring(F.col("path"), len(folder) + 1, 1 << 30)
    return found.where(~below.rlike(r"/(\.|_[^/=]*(/|$))")).select("path", "length", "modified")
