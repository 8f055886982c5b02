"""Predicted ratings against held-out ones, and recommendations against a plain reading of their rule."""

import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans.rating_predictions import LEARN_BEFORE, fit_offsets, predict, predict_later_ratings, recommend

RATINGS = "user_id long, movie_id long, rating double, rating_timestamp long"


def test_later_ratings_are_predicted_better_than_by_the_mean(spark, tables_dir, tmp_dir):
    ratings = spark.read.parquet(f"{tables_dir}/ratings.parquet")
    predicted = predict_later_ratings(ratings, os.path.join(tmp_dir, "films"))
    rows = {(r.user_id, r.movie_id): r.predicted_rating for r in predicted.collect()}
    past = ratings.where((F.col("rating_timestamp") < LEARN_BEFORE) & F.col("rating").isNotNull())
    users = {r[0] for r in past.select("user_id").distinct().collect()}
    movies = {r[0] for r in past.select("movie_id").distinct().collect()}
    later = ratings.where(F.col("rating_timestamp") >= LEARN_BEFORE).collect()
    assert set(rows) == {(r.user_id, r.movie_id) for r in later if r.user_id in users and r.movie_id in movies}
    assert predicted.count() == len(rows) and all(1 <= p <= 5 for p in rows.values())
    mean = past.agg(F.avg("rating")).first()[0]
    rated = [(r.rating, rows[r.user_id, r.movie_id]) for r in later if r.rating is not None and (r.user_id, r.movie_id) in rows]
    assert sum((a - p) ** 2 for a, p in rated) <= 0.9 * sum((a - mean) ** 2 for a, _ in rated)


def test_recommended_films_are_the_best_unrated(spark, tables_dir):
    past = spark.read.parquet(f"{tables_dir}/ratings.parquet").where(F.col("rating_timestamp") < LEARN_BEFORE)
    movies, _ = fit_offsets(past)
    ranked = [r.movie_id for r in sorted(movies.collect(), key=lambda r: (-r.expected, r.movie_id))]
    rated = {}
    for r in past.where("rating IS NOT NULL").collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    got = {}
    for r in recommend(past, movies).orderBy("user_id", "place").collect():
        got.setdefault(r.user_id, []).append(r.movie_id)
    assert got == {u: films for u, seen in rated.items() if (films := [m for m in ranked if m not in seen][:10])}


def test_odd_ratings(spark):
    """Made-up ratings: none at all, ids that fill 64 bits, a viewer who has rated everything."""
    movies, viewers = fit_offsets(spark.createDataFrame([], RATINGS))
    assert movies.count() == viewers.count() == 0
    big = 2**63 - 1
    past = spark.createDataFrame([(big, -big, 5.0, 1), (big, 2, 1.0, 1), (1, 2, 1.0, 1), (3, 9, None, 1)], RATINGS)
    movies, viewers = fit_offsets(past)
    assert [tuple(r) for r in recommend(past, movies).collect()] == [(1, 1, -big)]
    later = spark.createDataFrame([(1, -big, None, 2), (1, -big, 2.0, 3), (3, 2, 1.0, 2), (1, 9, 1.0, 2)], RATINGS)
    rows = predict(later, movies, viewers).collect()
    assert [(r.user_id, r.movie_id) for r in rows] == [(1, -big)]
    mean = 7 / 3
    expected, leaning = (5 + 5 * mean) / 6, (1 - (2 + 5 * mean) / 7) / 51
    assert rows[0].predicted_rating == pytest.approx(expected + leaning, abs=1e-9)
