"""Rating reports kept current while ratings arrive.

Each micro-batch of ratings is reduced to a delta (counts per key of that batch
only), the delta is added to the previous version of the keyed report table, and
the sum is committed as the batch's version. The delta is small and aggregated
before any join with the catalog, and the table is never rebuilt from all
ratings. Late ratings count like any other; there is no event-time window.
Because version ``b`` is always computed from the versions below ``b``, a replayed
micro-batch counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.keyed import add_counts, change_feed
from kestrel.operators.ratings import genre_rows
from kestrel.sinks.versioned import VersionedTable, claim
from kestrel.sources.delimited import RATINGS_SCHEMA
from kestrel.streaming.files import run_to_completion
from kestrel.streaming.keyed import write_changes_once


def rating_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Tab-separated rating files read as a stream, oldest files first, at most
    ``files_per_batch`` files per micro-batch (the counts do not depend on how the
    files are grouped into micro-batches)."""
    return (spark.readStream.schema(RATINGS_SCHEMA)
            .option("sep", "\t").option("quote", "").option("mode", "FAILFAST")
            .option("maxFilesPerTrigger", str(files_per_batch))
            .csv(folder))


def occupation_genre_delta(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Rating rows per (occupation, genre) in ``ratings``, aggregated per movie first."""
    per_movie = (ratings.select("user_id", "movie_id")
                 .join(viewers.select("user_id", "occupation"), "user_id")
                 .groupBy("movie_id", "occupation").agg(F.count(F.lit(1)).alias("n")))
    return (per_movie.join(genre_rows(movies), "movie_id")
            .groupBy("occupation", "genre").agg(F.sum("n").cast("bigint").alias("movie_count")))


def stream_occupation_report(ratings: DataFrame, movies: DataFrame, viewers: DataFrame,
                             table_root: str, changes_root: str, checkpoint: str) -> DataFrame:
    """Keep the occupation-by-genre report current; every changed item gives an
    INSERT or MODIFY change row. Returns the table after the available ratings."""
    spark = ratings.sparkSession
    claim(spark, table_root, checkpoint)
    table = VersionedTable(spark, table_root)
    keys = ["occupation", "genre"]

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = occupation_genre_delta(batch, movies, viewers).persist()
        if delta.isEmpty():
            delta.unpersist()
            return
        current = table.read(below=batch_id, empty=delta.where(F.lit(False)))
        committed = table.commit(add_counts(current, delta, keys, "movie_count"), batch_id)
        touched = delta.select(*keys)
        changes = change_feed(current.join(touched, keys, "left_semi"),
                              committed.join(touched, keys, "left_semi"), keys, ["movie_count"])
        write_changes_once(changes, changes_root, batch_id)
        delta.unpersist()

    query = (ratings.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName("occupation_report").start())
    run_to_completion(query)
    final = table.read()
    if final is None:
        return spark.createDataFrame([], "occupation string, genre string, movie_count bigint")
    return final.select("occupation", "genre", "movie_count")


def stream_genre_report(ratings: DataFrame, movies: DataFrame, movie_counts_root: str,
                        table_root: str, checkpoint: str, more_than: int = 10) -> DataFrame:
    """Keep per-genre rating counts of movies rated more than ``more_than`` times current.

    A movie contributes all of its ratings to its genres once its count passes the
    threshold, so the final table equals the batch report over all ratings.
    """
    spark = ratings.sparkSession
    claim(spark, movie_counts_root, checkpoint)
    counts = VersionedTable(spark, movie_counts_root)
    genres_table = VersionedTable(spark, table_root)
    genres = genre_rows(movies)

    def contribution(cnt):
        return F.when(cnt > more_than, cnt).otherwise(F.lit(0))

    def apply(batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("movie_id").agg(F.count("rating").alias("cnt")).persist()
        if delta.isEmpty():
            delta.unpersist()
            return
        old = counts.read(below=batch_id, empty=delta.where(F.lit(False)))
        new = counts.commit(add_counts(old, delta, ["movie_id"], "cnt"), batch_id)
        changed = (delta.select("movie_id")
                   .join(old.select("movie_id", F.col("cnt").alias("old_cnt")), "movie_id", "left")
                   .join(new.select("movie_id", F.col("cnt").alias("new_cnt")), "movie_id"))
        diff = changed.select("movie_id", (contribution(F.col("new_cnt"))
                                           - F.coalesce(contribution(F.col("old_cnt")), F.lit(0))).alias("d"))
        genre_delta = (diff.where(F.col("d") != 0).join(genres, "movie_id")
                       .groupBy("genre").agg(F.sum("d").cast("bigint").alias("movie_count")))
        current = genres_table.read(below=batch_id, empty=genre_delta.where(F.lit(False)))
        genres_table.commit(add_counts(current, genre_delta, ["genre"], "movie_count"), batch_id)
        delta.unpersist()

    query = (ratings.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).queryName("genre_report").start())
    run_to_completion(query)
    final = genres_table.read()
    if final is None:
        return spark.createDataFrame([], "genre string, movie_count bigint")
    return final.select("genre", "movie_count")
