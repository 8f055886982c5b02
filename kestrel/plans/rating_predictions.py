"""Ratings that viewers will give, learned from those they gave, and films to recommend.

A rating is predicted as the mean of all ratings plus an offset of the film plus an offset of the
viewer. Offsets are mean deviations drawn towards zero where few ratings support them, so that all
learning is grouped aggregation and a film with a large share of all ratings is summed up in every
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.topk import numbered
from kestrel.session import materialize

# Ratings of average kind that every film and every viewer is given beforehand.
MOVIE_PRIOR = 5
VIEWER_PRIOR = 50
LOWEST, HIGHEST = 1.0, 5.0
LEARN_BEFORE = 1672531200  # 2023-01-01 00:00:00 UTC


def fit_offsets(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(movies, viewers) learned from ``ratings``; rows without a rating are left out.

    movies: movie_id and expected, the rating that an average viewer gives it; viewers: user_id and
    leaning, how far the viewer's ratings lie above what was expected of those movies."""
    known = ratings.where(F.col("rating").isNotNull())
    mean = F.lit(known.agg(F.avg("rating")).first()[0])
    sums = known.groupBy("movie_id").agg(F.sum("rating").alias("total"), F.count("rating").alias("n"))
    movies = materialize(sums.select(
        "movie_id", ((F.col("total") + MOVIE_PRIOR * mean) / (F.col("n") + MOVIE_PRIOR)).alias("expected")))
    viewers = known.join(movies, "movie_id").groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.col("expected")) / (F.count("rating") + VIEWER_PRIOR)).alias("leaning"))
    return movies, materialize(viewers)


def predict(pairs: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """A rating from 1 to 5 for each distinct (user_id, movie_id) whose movie and viewer are both known."""
    guess = F.least(F.lit(HIGHEST), F.greatest(F.lit(LOWEST), F.col("expected") + F.col("leaning")))
    return (pairs.select("user_id", "movie_id").distinct().join(movies, "movie_id").join(viewers, "user_id")
            .select("user_id", "movie_id", guess.alias("predicted_rating")))


def recommend(ratings: DataFrame, movies: DataFrame, films: int = 10) -> DataFrame:
    """For each viewer with a rating, the ``films`` movies with the highest expected rating that they have
    not rated: user_id, place (from 1), movie_id. Ties go to the smaller movie_id.

    A viewer who rated n movies finds them among the first n + ``films``, so each viewer's list costs no
    more than their own ratings; someone who rated nearly all movies gets fewer."""
    ranked = materialize(numbered(movies, [F.col("expected").desc(), "movie_id"], "rank").select("movie_id", "rank"))
    rated = (ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id").distinct()
             .join(ranked, "movie_id").groupBy("user_id").agg(F.collect_list("rank").alias("ranks")))
    first = F.sequence(F.lit(0).cast("bigint"), (F.size("ranks") + films - 1).cast("bigint"))
    unrated = F.slice(F.array_except(first, "ranks"), 1, films)
    return (rated.select("user_id", F.posexplode(unrated).alias("at", "rank")).join(ranked, "rank")
            .select("user_id", (F.col("at") + 1).alias("place"), "movie_id"))


def predict_later_ratings(ratings: DataFrame, recommendations: str, learn_before: int = LEARN_BEFORE) -> DataFrame:
    """Learn from the ratings before ``learn_before`` (Unix seconds), write ten recommended films per viewer to
    the folder ``recommendations`` and predict the ratings from that time on, whose values are not read."""
    past = ratings.where(F.col("rating_timestamp") < learn_before)
    movies, viewers = fit_offsets(past)
    recommend(past, movies).write.parquet(recommendations)
    return predict(ratings.where(F.col("rating_timestamp") >= learn_before), movies, viewers)
