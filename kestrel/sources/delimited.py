"""Headerless delimited text files read with declared schemas.

Every reader here declares its schema, so Spark never runs an inference pass and
the files split across tasks. Quote handling is off for the pipe and tab files:
quote characters in titles are data, and no field holds the separator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.genres import FLAG_COLUMNS

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rating_timestamp", T.LongType()),
])

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_dt", T.StringType()),
        T.StructField("video_release_dt", T.StringType()),
        T.StructField("imdb_url", T.StringType()),
    ]
    + [T.StructField(flag, T.IntegerType()) for flag in FLAG_COLUMNS]
)

VIEWERS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("occupation", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])


def read_delimited(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str,
                   encoding: str = "UTF-8", strict: bool = True) -> DataFrame:
    """Read headerless delimited text with a declared schema.

    An empty field is NULL. Leading and trailing spaces are kept. With ``strict``
    a line whose field does not parse as its declared type fails the job instead
    of turning into NULL.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("quote", "")
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .csv(path)
    )


def read_ratings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Tab-separated rating log: user_id, movie_id, rating, rating_timestamp."""
    return read_delimited(spark, path, RATINGS_SCHEMA, "\t")


def read_movies(spark: SparkSession, path: str | list[str], encoding: str = "UTF-8",
                flags: bool = True) -> DataFrame:
    """Pipe-separated film catalog of 24 fields.

    Returns movie_id, title and release_dt, plus the nineteen genre flags when
    ``flags`` is set. Empty text fields (such as a missing release date) stay
    empty strings, as the catalog stores them. ``encoding`` names the file's
    character set, for catalogs kept in ISO-8859-1.
    """
    movies = read_delimited(spark, path, MOVIES_SCHEMA, "|", encoding=encoding)
    text = {"title", "release_dt"}
    columns = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
               for c in ["movie_id", "title", "release_dt"] + (FLAG_COLUMNS if flags else [])]
    return movies.select(*columns)


def read_viewers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Pipe-separated viewer file; postal codes stay text, occupations stay as written."""
    return read_delimited(spark, path, VIEWERS_SCHEMA, "|")
