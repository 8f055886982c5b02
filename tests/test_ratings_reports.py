"""Rating reports against DuckDB over the same tables, plus hand-made edge cases."""

import pytest
from pyspark.sql import Row

from helpers import assert_same
from kestrel.functions.genres import FLAG_COLUMNS
from kestrel.plans import ratings_reports as rr


def tables(spark, folder):
    return {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("ratings", "movies", "viewers")}


def test_movie_rating_stats(spark, tables_dir):
    t = tables(spark, tables_dir)
    assert_same(rr.movie_rating_stats(t["ratings"]), tables_dir, rr.MOVIE_RATING_STATS_SQL)


def test_frequent_movie_ratings(spark, tables_dir):
    t = tables(spark, tables_dir)
    assert_same(rr.frequent_movie_ratings(t["ratings"]), tables_dir, rr.FREQUENT_MOVIE_RATINGS_SQL)


def test_movie_genres(spark, tables_dir):
    t = tables(spark, tables_dir)
    assert_same(rr.movie_genres(t["movies"]), tables_dir, rr.MOVIE_GENRES_SQL)


def test_rating_genre_occupation_rows(spark, tables_dir):
    t = tables(spark, tables_dir)
    assert_same(rr.rating_genre_occupation_rows(t["ratings"], t["movies"], t["viewers"]),
                tables_dir, rr.RATING_GENRE_OCCUPATION_ROWS_SQL)


def test_top_movie_ratings(spark, tables_dir):
    t = tables(spark, tables_dir)
    assert_same(rr.top_movie_ratings(t["ratings"], t["movies"]), tables_dir, rr.TOP_MOVIE_RATINGS_SQL,
                ordered_by=["avg_rating"])


def test_movie_count_by_genre(spark, tables_dir):
    t = tables(spark, tables_dir)
    assert_same(rr.movie_count_by_genre(t["ratings"], t["movies"]), tables_dir,
                rr.MOVIE_COUNT_BY_GENRE_SQL, ordered_by=["movie_count"])


def test_movie_count_by_occupation_genre(spark, tables_dir):
    t = tables(spark, tables_dir)
    assert_same(rr.movie_count_by_occupation_genre(t["ratings"], t["movies"], t["viewers"]),
                tables_dir, rr.MOVIE_COUNT_BY_OCCUPATION_GENRE_SQL, ordered_by=["movie_count"])


def test_user_preferred_movies(spark, tables_dir):
    t = tables(spark, tables_dir)
    assert_same(rr.user_preferred_movies(t["ratings"], t["movies"], t["viewers"]), tables_dir,
                rr.USER_PREFERRED_MOVIES_SQL)


def _movie(movie_id, title, *genres):
    flags = {f: 0 for f in FLAG_COLUMNS}
    for g in genres:
        flags["genre_" + g.lower()] = 1
    return Row(movie_id=movie_id, title=title, release_dt="01-Jan-1995", **flags)


def test_thresholds_nine_ten_eleven(spark):
    # Movies 1, 2, 3 have 9, 10 and 11 ratings; movie 2 also has one null rating.
    rows = [(u, 1, 3.0) for u in range(9)] + [(u, 2, 4.0) for u in range(10)] + [(99, 2, None)]
    rows += [(u, 3, 5.0) for u in range(11)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    stats = {r.movie_id: r.cnt for r in rr.movie_rating_stats(ratings).collect()}
    assert stats == {3: 11}
    frequent = {r.movie_id for r in rr.frequent_movie_ratings(ratings).collect()}
    assert frequent == {2, 3}
    assert rr.frequent_movie_ratings(ratings).where("movie_id = 2").count() == 11


def test_genre_rows_no_flag_and_three_flags(spark):
    movies = spark.createDataFrame([
        _movie(1, "Nothing"), _movie(2, "Three", "ACTION", "FILM_NOIR", "WESTERN"),
    ])
    got = sorted((r.movie_id, r.genre) for r in rr.movie_genres(movies).collect())
    assert got == [(2, "ACTION"), (2, "FILM_NOIR"), (2, "WESTERN")]


def test_occupation_kept_exactly(spark):
    movies = spark.createDataFrame([_movie(1, "Solo", "DRAMA")])
    viewers = spark.createDataFrame(
        [(1, "student"), (2, "Student"), (3, "student ")], "user_id bigint, occupation string")
    ratings = spark.createDataFrame(
        [(1, 1, 1.0), (2, 1, None), (3, 1, 2.0), (3, 1, 2.0), (4, 1, 3.0)],
        "user_id bigint, movie_id bigint, rating double")
    got = sorted(tuple(r) for r in rr.movie_count_by_occupation_genre(ratings, movies, viewers).collect())
    assert got == [("Student", "DRAMA", 1), ("student", "DRAMA", 1), ("student ", "DRAMA", 2)]


def test_command_line_report_job(spark, tmp_dir):
    import json
    import os

    from kestrel.__main__ import run
    ratings_path, movies_path = os.path.join(tmp_dir, "ratings.tsv"), os.path.join(tmp_dir, "movies.psv")
    with open(ratings_path, "w") as f:
        f.write("".join(f"{u}\t5\t{1 + u % 5}.0\t100\n" for u in range(11)))
    flags = "|".join(["0"] * 5 + ["1"] + ["0"] * 13)
    with open(movies_path, "w") as f:
        f.write(f"5|Five (1995)|01-Jan-1995||http://x.invalid|{flags}\n")
    run(["top-movie-ratings", "--ratings", ratings_path, "--movies", movies_path,
         "--dest", os.path.join(tmp_dir, "out")], spark=spark)
    out = os.path.join(tmp_dir, "out", "output")
    rows = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
            for line in open(os.path.join(out, name))]
    assert rows == [{"movie_id": 5, "title": "Five (1995)", "avg_rating": pytest.approx(31 / 11)}]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_combined_before_shuffles(spark, tables_dir):
    t = tables(spark, tables_dir)
    for df in [rr.movie_rating_stats(t["ratings"]), rr.movie_count_by_genre(t["ratings"], t["movies"]),
               rr.movie_count_by_occupation_genre(t["ratings"], t["movies"], t["viewers"]),
               rr.frequent_movie_ratings(t["ratings"])]:
        plan = _plan(df)
        assert "partial_count" in plan or "partial_sum" in plan
        assert "Window" not in plan and "CartesianProduct" not in plan


def test_raw_log_is_reduced_before_the_genre_join(spark, tables_dir):
    t = tables(spark, tables_dir)
    plan = _plan(rr.movie_count_by_occupation_genre(t["ratings"], t["movies"], t["viewers"]))
    # the log is first counted per (movie, occupation); only those counts meet the genre rows
    assert "HashAggregate(keys=[movie_id" in plan and "occupation" in plan.split("HashAggregate(keys=[movie_id")[1][:60]


def test_rows_of_a_hot_movie_meet_the_keys_in_several_tasks(spark):
    from pyspark.sql import functions as F

    from kestrel.operators.ratings import filter_by_frequency
    ratings = spark.range(4000).select(F.col("id").alias("user_id"), F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("movie_id"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = filter_by_frequency(ratings).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert sum(r["count"] for r in tasks) == 3600 and len(tasks) >= 4


def test_preferences_multiply_by_genre_after_all_shuffles_and_json_is_compressed(spark, tmp_dir):
    import os

    from pyspark.sql import functions as F

    from kestrel.functions.genres import FLAG_COLUMNS
    from kestrel.plans.ratings_reports import user_preferred_movies
    from kestrel.sinks.files import write_parquet_and_json
    ratings = spark.range(40).select(F.col("id").alias("user_id"), (F.col("id") % 1 + 1).alias("movie_id"), F.lit(4.0).alias("rating"))
    movies = spark.range(1, 2).select(F.col("id").alias("movie_id"), F.lit("A").alias("title"), F.lit("").alias("release_dt"),
                                      *[F.lit(int(i < 3)).alias(flag) for i, flag in enumerate(FLAG_COLUMNS)])
    viewers = spark.range(40).select(F.col("id").alias("user_id"), F.lit(30).alias("age"), F.lit("F").alias("gender"),
                                     F.lit("writer").alias("occupation"), F.lit("00501").alias("zip_code"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = user_preferred_movies(ratings, movies, viewers)
        top_join = table._jdf.queryExecution().optimizedPlan().toString().split("Join Inner, ")[1].split("\n")[0]
        parquet, json = write_parquet_and_json(table, f"{tmp_dir}/out")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "movie_id" in top_join and "user_id" not in top_join
    files = [name for name in os.listdir(json) if name.startswith("part-")]
    assert files and all(name.endswith(".json.gz") for name in files)
    written = spark.read.parquet(parquet)
    again = spark.read.schema(written.schema).json(json)
    assert written.count() == 120 and written.exceptAll(again).isEmpty() and again.exceptAll(written).isEmpty()
