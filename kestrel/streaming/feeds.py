"""Landed files kept in keyed tables, and change rows indexed as search documents.

* Movie CSV files (movieId,title,genres, bound by header name) upsert a movie
  table keyed by MovieId; all values stay text.
* Genre and occupation report files (JSON lines) upsert two report tables; the
  occupation table records its changes.
* Change rows of the occupation table become search documents kept by ``_id``.

Order of puts: later micro-batches win; within a micro-batch, files are ordered by
modification time and then path, and lines by their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.documents import report_documents
from kestrel.sources.csv_files import bind_scanned_csv
from kestrel.streaming.files import exists, json_lines_stream, route_exists, text_line_stream
from kestrel.streaming.keyed import change_stream, read_table, upsert_stream

MOVIE_CSV_COLUMNS = ["movieId", "title", "genres"]
MOVIE_TABLE_COLUMNS = {"MovieId": "movieId", "Title": "title", "Genres": "genres"}

GENRE_REPORT_SCHEMA = T.StructType([T.StructField("genre", T.StringType()),
                                    T.StructField("movie_count", T.LongType())])
OCCUPATION_REPORT_SCHEMA = T.StructType([T.StructField("occupation", T.StringType()),
                                         T.StructField("genre", T.StringType()),
                                         T.StructField("movie_count", T.LongType())])
CHANGE_SCHEMA = ("event_name string, occupation string, genre string, "
                 "old_movie_count bigint, new_movie_count bigint")
DOCUMENT_COLUMNS = ["_index", "_type", "_id", "occupation", "genre", "movie_count"]


def upsert_movie_csv(spark: SparkSession, landing_root: str, prefix: str, table_root: str,
                     checkpoint: str) -> DataFrame:
    """Upsert newly landed ``.csv`` files under ``prefix`` into the movie table keyed by MovieId."""
    columns = list(MOVIE_TABLE_COLUMNS)
    if not route_exists(spark, landing_root, prefix):
        table = read_table(spark, table_root, ["MovieId"], columns)
        return table if table is not None else spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    lines = text_line_stream(spark, landing_root, prefix, ".csv")

    def puts(batch: DataFrame) -> DataFrame:
        bound = bind_scanned_csv(batch, MOVIE_CSV_COLUMNS)
        return bound.select(*[F.col(src).alias(dst) for dst, src in MOVIE_TABLE_COLUMNS.items()],
                            "modified", F.col("file").alias("source"), "line_no")

    upsert_stream(lines, table_root, ["MovieId"], ["Title", "Genres"],
                  ["modified", "source", "line_no"], checkpoint, prepare=puts, name="movie_csv_upsert")
    table = read_table(spark, table_root, ["MovieId"], columns)
    return table if table is not None else spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))


def upsert_report_files(spark: SparkSession, landing_root: str, routes: dict[str, str],
                        tables_root: str, checkpoint_root: str,
                        occupation_changes: str | None = None) -> DataFrame:
    """Upsert newly landed report files into the genre and occupation tables.

    ``routes`` maps 'genre' and 'occupation' to their folder prefixes; only ``.json``
    files are read. Returns both tables as report, occupation, genre, movie_count.
    """
    specs = {"genre": (GENRE_REPORT_SCHEMA, ["genre"], None),
             "occupation": (OCCUPATION_REPORT_SCHEMA, ["occupation", "genre"], occupation_changes)}
    out = spark.createDataFrame([], "report string, occupation string, genre string, movie_count bigint")
    for report, prefix in routes.items():
        schema, keys, changes = specs[report]
        if route_exists(spark, landing_root, prefix):
            rows = json_lines_stream(spark, landing_root, prefix, schema)
            upsert_stream(rows, f"{tables_root}/{report}", keys, ["movie_count"], ["modified", "path"],
                          f"{checkpoint_root}/{report}", changes_root=changes,
                          name=f"{report}_report_upsert")
        table = read_table(spark, f"{tables_root}/{report}", keys, keys + ["movie_count"])
        if table is None:
            continue
        if report == "genre":
            table = table.withColumn("occupation", F.lit(None).cast("string"))
        out = out.unionByName(table.select(F.lit(report).alias("report"), "occupation", "genre", "movie_count"))
    return out


def index_changes(spark: SparkSession, changes_root: str, documents_root: str, checkpoint: str,
                  events: tuple[str, ...] = ("INSERT",)) -> DataFrame:
    """Index change rows of the given kinds as documents, from the start of the change log.

    Documents are upserted by ``_id``; rows of later change batches win.
    """
    def documents(batch: DataFrame) -> DataFrame:
        return report_documents(batch, events, carry=("change_file",))

    if exists(spark, changes_root):
        stream = change_stream(spark, changes_root, CHANGE_SCHEMA)
        upsert_stream(stream, documents_root, ["_id"], [c for c in DOCUMENT_COLUMNS if c != "_id"],
                      ["change_file"], checkpoint, prepare=documents, name="index_changes")
    docs = read_table(spark, documents_root, ["_id"], DOCUMENT_COLUMNS)
    if docs is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in DOCUMENT_COLUMNS))
    return docs
