"""Relational building blocks of the rating reports.

All of them are DataFrame-to-DataFrame functions. Aggregations run before joins
wherever the meaning allows, so the large rating log is reduced to one row per
movie (or per movie and occupation) before it meets the catalog, and the hot
movie that holds a large share of all ratings is absorbed by the partial
(map-side) aggregation instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.genres import FLAG_COLUMNS, GENRE_NAMES

#: Parts into which the rows of each movie are dealt before a shuffle join.
SPREAD = 16


def rating_stats(ratings: DataFrame, more_than: int = 10) -> DataFrame:
    """Per movie: cnt = non-null ratings and avg_rating = their mean, kept when cnt > more_than."""
    return (
        ratings.groupBy("movie_id")
        .agg(F.count("rating").alias("cnt"), F.avg("rating").alias("avg_rating"))
        .where(F.col("cnt") > more_than)
    )


def frequent_keys(df: DataFrame, key: str, min_count: int = 10) -> DataFrame:
    """Keys that occur in at least ``min_count`` rows (every row counts)."""
    return df.groupBy(key).count().where(F.col("count") >= min_count).select(key)


def filter_by_frequency(df: DataFrame, key: str = "movie_id", min_count: int = 10) -> DataFrame:
    """All rows whose key occurs at least ``min_count`` times, unchanged.

    A left semi join against the frequent keys, one row per movie: broadcast when they
    are small, and otherwise a shuffle join in which a hot key is spread over tasks.
    """
    return join_spread(df, frequent_keys(df, key, min_count), key, "left_semi").select(*df.columns)


def join_spread(rows: DataFrame, keyed: DataFrame, key: str, how: str = "inner", parts: int = SPREAD) -> DataFrame:
    """Join many ``rows`` with few ``keyed`` ones so that no key's rows meet in one task.

    Rows are dealt to ``parts`` parts by their hash, and ``keyed`` is repeated for each
    part, so the join key is (key, part).
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    copies = keyed.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(copies, [key, "_part"], how).drop("_part")


def genre_rows(movies: DataFrame, keep_flag: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One (movie_id, genre) row per non-zero genre flag; movies with no flag vanish.

    With ``keep_flag`` the flag value is kept as ``total``; ``carry`` names movie
    columns repeated on each genre row.
    """
    ids = ["movie_id", *carry]
    named = movies.select(
        *ids, *[F.col(flag).alias(name) for flag, name in zip(FLAG_COLUMNS, GENRE_NAMES)]
    )
    rows = named.unpivot(ids, GENRE_NAMES, "genre", "total").where(F.col("total") != 0)
    return rows if keep_flag else rows.drop("total")


def ratings_by_genre_and_occupation(ratings: DataFrame, movies: DataFrame,
                                    viewers: DataFrame) -> DataFrame:
    """Each rating once per genre of its movie, with its viewer's occupation.

    Ratings of unknown movies or viewers, and of movies without a genre, drop.
    """
    return (
        ratings.select("user_id", "movie_id", "rating")
        .join(genre_rows(movies), "movie_id")
        .join(viewers.select("user_id", "occupation"), "user_id")
        .select("user_id", "movie_id", "rating", "genre", "occupation")
    )
