"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from kestrel.session import checkpoint_dir


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate data that driver and executors share.

    It is the session's checkpoint folder. Where none is set, a local session gets a new temporary
    folder and a cluster one beside its warehouse.
    """
    if not checkpoint_dir(spark):
        local = spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master
        spark.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="run-") if local else f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return spark.sparkContext.getCheckpointDir() or checkpoint_dir(spark)


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python a thousand at a time, as long texts need room; a session's own setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == "10000":
        spark.conf.set(key, "1000")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, where a lost executor does not take it away."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
