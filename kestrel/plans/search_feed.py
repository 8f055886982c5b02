"""Search feeding: bulk documents from a movie CSV file, and the end-to-end run
from raw rating files to an index of occupation-by-genre documents."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.documents import actions_as_json, movie_documents
from kestrel.plans import ratings_reports as reports
from kestrel.sinks.versioned import hadoop_path
from kestrel.sources.csv_files import read_header_csv
from kestrel.sources.delimited import read_movies, read_ratings, read_viewers
from kestrel.streaming.feeds import MOVIE_CSV_COLUMNS, index_changes, upsert_report_files

ACTION_SCHEMA = "_index string, _type string, _id string, doc struct<movie_id:string,title:string,genres:string>"


def movies_bulk_documents(spark: SparkSession, csv_path: str, dest: str,
                          id_column: str | None = None) -> DataFrame:
    """One index action per CSV row, written as newline-delimited JSON under ``dest``;
    ``id_column`` (such as ``movieId``) gives each action a document id."""
    actions = movie_documents(read_header_csv(spark, csv_path, MOVIE_CSV_COLUMNS), id_column)
    actions_as_json(actions).write.mode("errorifexists").text(dest)
    return spark.read.schema(ACTION_SCHEMA).json(dest)


def _done(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(jpath)


def write_missing_reports(spark: SparkSession, ratings_path, movies_path, viewers_path, out: str) -> None:
    """Write those of the three reports that are not finished under ``out``.

    The raw files are parsed once for all of them: the columns that the reports use are kept on the executors'
    disks, not in their memory, until the last report is written."""
    missing = [r for r in ("occupation/output", "genre/output", "preferences/json") if not _done(spark, f"{out}/{r}")]
    if not missing:
        return
    inputs = [df.persist(StorageLevel.DISK_ONLY) for df in (
        read_ratings(spark, ratings_path).select("user_id", "movie_id", "rating"),
        read_movies(spark, movies_path), read_viewers(spark, viewers_path))]
    ratings, movies, viewers = inputs
    try:
        if "occupation/output" in missing:
            reports.run_movie_count_by_occupation_genre(spark, ratings, movies, viewers, f"{out}/occupation", mode="overwrite")
        if "genre/output" in missing:
            reports.run_movie_count_by_genre(spark, ratings, movies, f"{out}/genre", mode="overwrite")
        if "preferences/json" in missing:
            reports.run_user_preferred_movies(spark, ratings, movies, viewers, f"{out}/preferences", mode="overwrite")
    finally:
        for df in inputs:
            df.unpersist()


def ratings_to_search_index(spark: SparkSession, ratings_path, movies_path, viewers_path,
                            work_root: str) -> DataFrame:
    """Three reports to files, two of them into keyed tables, the occupation table's
    changes into search documents.

    Every step resumes: a finished report is kept, one that a stop left unfinished is
    written anew, and the table loads and
    the indexing continue from their checkpoints, so running again after a stop
    adds no duplicate documents. Returns the documents of the index.
    """
    out = f"{work_root}/reports"
    write_missing_reports(spark, ratings_path, movies_path, viewers_path, out)
    upsert_report_files(spark, out, {"genre": "genre/output/", "occupation": "occupation/output/"},
                        f"{work_root}/tables", f"{work_root}/checkpoints/reports",
                        occupation_changes=f"{work_root}/changes")
    return index_changes(spark, f"{work_root}/changes", f"{work_root}/index",
                         f"{work_root}/checkpoints/index")
