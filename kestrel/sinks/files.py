"""File sinks for reports: JSON lines, Parquet, and both from one computation."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write JSON lines to ``path``; by default an existing folder fails the job."""
    df.write.mode(mode).json(path)
    return path


def write_parquet_and_json(df: DataFrame, dest: str, mode: str = "errorifexists") -> tuple[str, str]:
    """Write one result to ``dest/parquet`` and ``dest/json``.

    The result is computed once: the Parquet copy is written first and the JSON
    copy is produced from it, so the joins behind ``df`` do not run twice. JSON repeats
    every column name in every row, so its files are compressed with gzip.
    """
    parquet_path, json_path = f"{dest}/parquet", f"{dest}/json"
    df.write.mode(mode).parquet(parquet_path)
    spark = df.sparkSession
    spark.read.parquet(parquet_path).write.mode(mode).json(json_path, compression="gzip")
    return parquet_path, json_path
