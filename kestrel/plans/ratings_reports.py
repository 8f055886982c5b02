"""Rating reports: best-rated movies, rating counts per genre and per occupation,
and the denormalized preference table.

Each report is a pure function of DataFrames; the ``run_*`` functions add the
file edges (declared-schema readers in, JSON lines or Parquet out). The SQL
constants state the same results over tables named ratings, movies and viewers
and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.genres import FLAG_COLUMNS
from kestrel.operators.keyed import change_feed
from kestrel.operators.ratings import (
    filter_by_frequency,
    frequent_keys,
    genre_rows,
    join_spread,
    rating_stats,
    ratings_by_genre_and_occupation,
)
from kestrel.operators.projection import apply_mapping
from kestrel.session import materialize
from kestrel.sinks.files import write_json, write_parquet_and_json
from kestrel.sources.catalog import register_delimited_table
from kestrel.sources.delimited import (
    MOVIES_SCHEMA,
    RATINGS_SCHEMA,
    read_movies,
    read_ratings,
    read_viewers,
)
from kestrel.sources.tables import read_table


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per-movie rating count and mean for movies rated more than ten times."""
    return rating_stats(ratings, more_than=10).select("movie_id", "cnt", "avg_rating")


def frequent_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Every rating row of movies named in at least ten rating rows."""
    return filter_by_frequency(ratings, "movie_id", 10)


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and genre whose flag is set."""
    return genre_rows(movies)


def rating_genre_occupation_rows(ratings: DataFrame, movies: DataFrame,
                                 viewers: DataFrame) -> DataFrame:
    """Each rating repeated once per genre of its movie, with the rater's occupation."""
    return ratings_by_genre_and_occupation(ratings, movies, viewers)


def top_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies rated more than ten times with title and average rating, best first.

    Ratings are reduced to one row per movie before the catalog join.
    """
    return (
        rating_stats(ratings, 10)
        .join(movies.select("movie_id", "title"), "movie_id")
        .select("movie_id", "title", "avg_rating")
        .orderBy(F.desc("avg_rating"))
    )


def movie_count_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings received per genre, counting only movies rated more than ten times."""
    return (
        rating_stats(ratings, 10)
        .join(genre_rows(movies), "movie_id")
        .groupBy("genre")
        .agg(F.sum("cnt").cast("bigint").alias("movie_count"))
        .orderBy(F.desc("movie_count"))
    )


def occupation_genre_counts(ratings: DataFrame, movies: DataFrame, viewers: DataFrame,
                            counted: dict[str, Column]) -> DataFrame:
    """For each (occupation, genre) and name in ``counted``, the ratings that meet its condition.

    The many-to-many genre join would multiply the rating log; instead the log is
    joined to the viewers (a dimension), reduced to one row per (movie,
    occupation), and only then spread over the genres of each movie.
    """
    per_movie = (
        ratings.select("user_id", "movie_id", *[c.alias(name) for name, c in counted.items()])
        .join(viewers.select("user_id", "occupation"), "user_id")
        .groupBy("movie_id", "occupation")
        .agg(*[F.count_if(name).alias(name) for name in counted])
    )
    return (
        per_movie.join(genre_rows(movies), "movie_id")
        .groupBy("occupation", "genre")
        .agg(*[F.sum(name).cast("bigint").alias(name) for name in counted])
    )


def movie_count_by_occupation_genre(ratings: DataFrame, movies: DataFrame,
                                    viewers: DataFrame) -> DataFrame:
    """Rating rows per (occupation, genre) over all ratings."""
    return occupation_genre_counts(ratings, movies, viewers, {"movie_count": F.lit(True)}).orderBy(
        F.desc("movie_count"))


def user_preferred_movies(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Each rating of a frequently rated movie (>= 10 rows) with viewer, movie and genre.

    The movies come last, as their genres multiply the ratings: no multiplied row is shuffled.
    """
    frequent = frequent_keys(ratings, "movie_id", 10)
    genres = genre_rows(movies, keep_flag=True, carry=("title", "release_dt")).join(frequent, "movie_id")
    rated = ratings.select("user_id", "movie_id", "rating").join(
        viewers.select("user_id", "age", "gender", "occupation", "zip_code"), "user_id")
    return (
        join_spread(rated, genres, "movie_id")
        .select("user_id", "age", "gender", "occupation", "zip_code", "movie_id", "title",
                "release_dt", "genre", F.col("total").cast("int").alias("total"), "rating")
    )


def occupation_report_change_feed(ratings: DataFrame, movies: DataFrame, viewers: DataFrame,
                                  before_timestamp: int) -> DataFrame:
    """Changes of the occupation-by-genre report from its snapshot over the ratings
    before ``before_timestamp`` to the snapshot over all ratings. Both are counted in one
    pass over the ratings."""
    counts = materialize(occupation_genre_counts(ratings, movies, viewers, {
        "movie_count": F.lit(True), "earlier": F.col("rating_timestamp") < before_timestamp}))
    before = counts.where("earlier > 0").select("occupation", "genre", F.col("earlier").alias("movie_count"))
    return change_feed(before, counts, ["occupation", "genre"], ["movie_count"])


TOP_MOVIE_RATINGS_SCHEMA = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
])

GENRE_COUNT_SCHEMA = T.StructType([
    T.StructField("genre", T.StringType()),
    T.StructField("movie_count", T.LongType()),
])

OCCUPATION_COUNT_SCHEMA = T.StructType([
    T.StructField("occupation", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("movie_count", T.LongType()),
])


def _rows(spark: SparkSession, source, read) -> DataFrame:
    """``source`` itself if it holds rows already, otherwise the rows of the files that it names."""
    return source if isinstance(source, DataFrame) else read(spark, source)


def run_top_movie_ratings(spark: SparkSession, ratings_path, movies_path, dest: str,
                          mode: str = "errorifexists") -> DataFrame:
    """Read the raw files, write the report as JSON lines under ``dest/output`` and return it.

    The write fails when the output folder already exists, unless ``mode`` says otherwise.
    """
    report = top_movie_ratings(read_ratings(spark, ratings_path), read_movies(spark, movies_path))
    out = write_json(report, f"{dest}/output", mode)
    return spark.read.schema(TOP_MOVIE_RATINGS_SCHEMA).json(out).orderBy(F.desc("avg_rating"))


def run_movie_count_by_genre(spark: SparkSession, ratings_path, movies_path, dest: str,
                             mode: str = "errorifexists") -> DataFrame:
    """Genre report from the raw files (or their rows, if read already), written as JSON lines under ``dest/output``."""
    report = movie_count_by_genre(_rows(spark, ratings_path, read_ratings), _rows(spark, movies_path, read_movies))
    out = write_json(report, f"{dest}/output", mode)
    return spark.read.schema(GENRE_COUNT_SCHEMA).json(out).orderBy(F.desc("movie_count"))


def run_movie_count_by_occupation_genre(spark: SparkSession, ratings_path, movies_path,
                                        viewers_path, dest: str,
                                        mode: str = "errorifexists") -> DataFrame:
    """Occupation-by-genre report from the raw files (or their rows, if read already), written as
    JSON lines under ``dest/output``."""
    report = movie_count_by_occupation_genre(
        _rows(spark, ratings_path, read_ratings), _rows(spark, movies_path, read_movies),
        _rows(spark, viewers_path, read_viewers))
    out = write_json(report, f"{dest}/output", mode)
    return spark.read.schema(OCCUPATION_COUNT_SCHEMA).json(out).orderBy(F.desc("movie_count"))


def run_user_preferred_movies(spark: SparkSession, ratings_path, movies_path, viewers_path,
                              dest: str, mode: str = "errorifexists") -> DataFrame:
    """Preference table computed once from the raw files (or their rows, if read already), written as
    Parquet under ``dest/parquet`` and as JSON lines under ``dest/json``; returns the Parquet copy."""
    table = user_preferred_movies(_rows(spark, ratings_path, read_ratings),
                                  _rows(spark, movies_path, read_movies),
                                  _rows(spark, viewers_path, read_viewers))
    parquet_path, _ = write_parquet_and_json(table, dest, mode)
    return spark.read.parquet(parquet_path)


CATALOG_TOP_RATINGS_MAPPING = [
    ("movie_id", "bigint", "rating_movie_id", "bigint"),
    ("title", "string", "title", "string"),
    ("avg_rating", "double", "avg_rating", "double"),
]


def run_catalog_top_ratings(spark: SparkSession, ratings_path, movies_path, database: str,
                            dest: str) -> DataFrame:
    """The top-ratings report over catalog tables registered for the raw files.

    Both inputs are read back through the catalog; output columns are mapped to
    rating_movie_id, title and avg_rating and written as JSON lines under
    ``dest/output``.
    """
    ratings = register_delimited_table(spark, database, "ratings", ratings_path, RATINGS_SCHEMA, "\t")
    movies = register_delimited_table(spark, database, "movies", movies_path, MOVIES_SCHEMA, "|")
    report = top_movie_ratings(spark.table(ratings), spark.table(movies))
    mapped = apply_mapping(report, CATALOG_TOP_RATINGS_MAPPING)
    out = write_json(mapped, f"{dest}/output")
    schema = "rating_movie_id bigint, title string, avg_rating double"
    return spark.read.schema(schema).json(out).orderBy(F.desc("avg_rating"))


def movie_rating_stats_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """movie_rating_stats over the ratings table in ``folder``."""
    return movie_rating_stats(read_table(spark, folder, "ratings"))


def frequent_movie_ratings_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """frequent_movie_ratings over the ratings table in ``folder``."""
    return frequent_movie_ratings(read_table(spark, folder, "ratings"))


def movie_genres_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """movie_genres over the movies table in ``folder``."""
    return movie_genres(read_table(spark, folder, "movies"))


def rating_genre_occupation_rows_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """rating_genre_occupation_rows over the tables in ``folder``."""
    return rating_genre_occupation_rows(read_table(spark, folder, "ratings"),
                                        read_table(spark, folder, "movies"),
                                        read_table(spark, folder, "viewers"))


GENRES_SQL = (
    "SELECT movie_id, upper(substr(flag, 7)) AS genre FROM "
    "(UNPIVOT (SELECT movie_id, " + ", ".join(FLAG_COLUMNS) + " FROM movies) "
    "ON " + ", ".join(FLAG_COLUMNS) + " INTO NAME flag VALUE total) WHERE total <> 0"
)

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(rating) AS cnt, avg(rating) AS avg_rating
FROM ratings GROUP BY movie_id HAVING count(rating) > 10
"""

FREQUENT_MOVIE_RATINGS_SQL = """
SELECT * FROM ratings
WHERE movie_id IN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) >= 10)
"""

MOVIE_GENRES_SQL = GENRES_SQL

RATING_GENRE_OCCUPATION_ROWS_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, g.genre, v.occupation
FROM ratings r JOIN ({GENRES_SQL}) g ON g.movie_id = r.movie_id
JOIN viewers v ON v.user_id = r.user_id
"""

TOP_MOVIE_RATINGS_SQL = """
SELECT s.movie_id, m.title, s.avg_rating
FROM (SELECT movie_id, count(rating) AS cnt, avg(rating) AS avg_rating
      FROM ratings GROUP BY movie_id) s
JOIN movies m ON m.movie_id = s.movie_id
WHERE s.cnt > 10
ORDER BY s.avg_rating DESC
"""

MOVIE_COUNT_BY_GENRE_SQL = f"""
SELECT g.genre, CAST(sum(s.cnt) AS BIGINT) AS movie_count
FROM (SELECT movie_id, count(rating) AS cnt FROM ratings GROUP BY movie_id
      HAVING count(rating) > 10) s
JOIN ({GENRES_SQL}) g ON g.movie_id = s.movie_id
GROUP BY g.genre ORDER BY movie_count DESC
"""

MOVIE_COUNT_BY_OCCUPATION_GENRE_SQL = f"""
SELECT v.occupation, g.genre, CAST(count(*) AS BIGINT) AS movie_count
FROM ratings r JOIN ({GENRES_SQL}) g ON g.movie_id = r.movie_id
JOIN viewers v ON v.user_id = r.user_id
GROUP BY v.occupation, g.genre ORDER BY movie_count DESC
"""

USER_PREFERRED_MOVIES_SQL = f"""
SELECT v.user_id, v.age, v.gender, v.occupation, v.zip_code, m.movie_id, m.title, m.release_dt,
       g.genre, CAST(1 AS INTEGER) AS total, r.rating
FROM ratings r
JOIN movies m ON m.movie_id = r.movie_id
JOIN ({GENRES_SQL}) g ON g.movie_id = r.movie_id
JOIN viewers v ON v.user_id = r.user_id
WHERE r.movie_id IN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) >= 10)
"""

CATALOG_TOP_RATINGS_SQL = """
SELECT s.movie_id AS rating_movie_id, m.title, s.avg_rating
FROM (SELECT movie_id, count(rating) AS cnt, avg(rating) AS avg_rating
      FROM ratings GROUP BY movie_id) s
JOIN movies m ON m.movie_id = s.movie_id
WHERE s.cnt > 10
ORDER BY s.avg_rating DESC
"""
