"""Landed files handed to the route whose path prefix and name suffix they match, one stream per route.

A route's stream lists its folder in every micro-batch and passes on the paths that it has not met before; Spark's
state store, part of the stream's checkpoint, remembers them. Prefix and suffix are literal and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kestrel.sinks.versioned import hadoop_path
from kestrel.sources.folder_entries import all_files
from kestrel.streaming.files import batch_folder, read_batch_log, run_to_completion

ROUTED = "route string, path string"


def landed_files(spark: SparkSession, root: str, prefix: str, suffix: str) -> DataFrame:
    """A stream of the files under ``root/prefix`` whose names end with ``suffix``, each path once (relative to ``root``)."""
    if not prefix.endswith("/"):
        raise ValueError(f"a route's prefix names a folder and ends with '/': {prefix!r}")
    root = root.rstrip("/")
    files = all_files(spark, f"{root}/{prefix}".rstrip("/")).where(F.endswith("path", F.lit(suffix)))
    return files.select(F.substring("path", len(root) + 2, 1 << 30).alias("path")).dropDuplicates(["path"])


def log_new_paths(batch: DataFrame, log: str, batch_id: int) -> None:
    """Append a micro-batch's rows to its own folder of ``log``, but for paths that are there already.

    A micro-batch that is run again after a failure lists the folder again and may find more files than at first; those
    are added, the others stay as they are."""
    folder = batch_folder(log, batch_id)
    fs, done = hadoop_path(batch.sparkSession, f"{folder}/_SUCCESS")
    if not fs.exists(done):
        batch.write.mode("overwrite").parquet(folder)
        return
    earlier = batch.sparkSession.read.schema(ROUTED).parquet(folder).select("path")
    batch.join(earlier, "path", "left_anti").select(*batch.columns).write.mode("append").parquet(folder)


def start_route(spark: SparkSession, root: str, name: str, prefix: str, suffix: str, log: str, checkpoint: str,
                every: str | None = None) -> StreamingQuery:
    """Start the stream of one route. It writes (route, path) to ``log`` and stops once all files there are are routed;
    with ``every``, such as "1 minute", it goes on and looks for new files that often."""
    files = landed_files(spark, root, prefix, suffix).select(F.lit(name).alias("route"), "path")
    writer = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: log_new_paths(batch, log, batch_id))
    return writer.trigger(**({"processingTime": every} if every else {"availableNow": True})).start()


def route_files(spark: SparkSession, root: str, routes: dict[str, tuple[str, str]], sink_root: str) -> DataFrame:
    """Route every file that has newly landed under ``root``; returns all (route, path) rows routed so far.

    ``routes`` maps a name to (prefix, suffix). Each route has a stream with a log and a checkpoint of its own under
    ``sink_root``; the streams run side by side. Running the job again goes on where it stopped.
    """
    running = [start_route(spark, root, name, prefix, suffix, f"{sink_root}/{name}/files", f"{sink_root}/{name}/checkpoint")
               for name, (prefix, suffix) in routes.items()]
    for query in running:
        run_to_completion(query)
    out = spark.createDataFrame([], ROUTED)
    for name in routes:
        out = out.unionByName(read_batch_log(spark, f"{sink_root}/{name}/files", ROUTED))
    return out
