"""Stream jobs on small landed files: header binding, routing, tick records,
the SQL price table, keyed upserts from files, change indexing and the streaming
reports, each restarted from its checkpoint."""

import base64
import json
import os
from collections import Counter

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.plans import ratings_reports as rr
from kestrel.streaming import feeds, reports
from kestrel.streaming.routing import route_files
from kestrel.streaming.keyed import write_changes_once


def land(root, path, text):
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_routes_skip_decoys_and_do_not_repeat(spark, tmp_dir):
    drop = os.path.join(tmp_dir, "drop")
    routes = {"ticks": ("landing/prices/", ".csv"), "genre": ("reports/genre/", ".json")}
    for path in ["landing/prices/a.csv", "landing/prices/x/b.csv", "landing/prices/c.csv.tmp",
                 "landing/other/d.csv", "reports/genre/e.json", "reports/genre/f.json.bak",
                 "landing/prices/G.CSV"]:
        land(drop, path, "x\n")
    land(drop, "landing/prices/_under.csv", "")
    out = os.path.join(tmp_dir, "routed")
    first = sorted(tuple(r) for r in route_files(spark, drop, routes, out).collect())
    assert first == [("genre", "reports/genre/e.json"), ("ticks", "landing/prices/_under.csv"), ("ticks", "landing/prices/a.csv"),
                     ("ticks", "landing/prices/x/b.csv")]
    land(drop, "landing/prices/h.csv", "x\n")
    land(drop, "landing/prices/y/1/2/3/deep.csv", "x\n")
    land(drop, "landing/prices/y/_temporary/0/unfinished.csv", "x\n")
    second = sorted(tuple(r) for r in route_files(spark, drop, routes, out).collect())
    assert second == sorted(first + [("ticks", "landing/prices/h.csv"), ("ticks", "landing/prices/y/1/2/3/deep.csv")])
    assert sorted(os.listdir(out)) == ["genre", "ticks"]


def test_route_whose_folder_comes_later(spark, tmp_dir):
    routes = {"late": ("not/yet/", ".txt")}
    assert route_files(spark, f"file://{tmp_dir}/drop", routes, f"{tmp_dir}/out").collect() == []
    land(f"{tmp_dir}/drop", "not/yet/a b%20ü.txt", "")
    assert [r.path for r in route_files(spark, f"file://{tmp_dir}/drop", routes, f"{tmp_dir}/out").collect()] == ["not/yet/a b%20ü.txt"]


TICKS = ("Securityid,Ticker,Price,Date,Exchange,Currency\n"
         "101,O'NEIL,12.5,2022-01-03,X,USD\n"
         ",  ab ,N/A,2022-01-03,X,USD\n"
         "102,ÄBC,,2022-01-03,X,USD\n")


def test_movie_csv_upsert_later_file_wins(spark, tmp_dir):
    drop = os.path.join(tmp_dir, "drop")
    land(drop, "incoming/movies/m1.csv", "movieId,title,genres\n1,One,A\n2,Two,\n")
    table, ckpt = f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    feeds.upsert_movie_csv(spark, drop, "incoming/movies/", table, ckpt)
    land(drop, "incoming/movies/m2.csv", "title,movieId,genres\nUno,1,B\nOne again,1,C\n")
    land(drop, "incoming/movies/m3.csv.tmp", "movieId,title,genres\n2,Nope,\n")
    got = sorted(tuple(r) for r in feeds.upsert_movie_csv(spark, drop, "incoming/movies/", table, ckpt).collect())
    assert got == [("1", "One again", "C"), ("2", "Two", "")]


def test_change_index_keeps_inserts_once(spark, tmp_dir):
    changes = spark.createDataFrame(
        [("INSERT", "a", "DRAMA", None, 3), ("MODIFY", "b", "WAR", 1, 2), ("REMOVE", "c", "WAR", 4, None)],
        feeds.CHANGE_SCHEMA)
    write_changes_once(changes, f"{tmp_dir}/changes", 0)
    write_changes_once(changes, f"{tmp_dir}/changes", 0)
    for _ in range(2):
        docs = feeds.index_changes(spark, f"{tmp_dir}/changes", f"{tmp_dir}/docs", f"{tmp_dir}/ckpt")
    assert [tuple(r) for r in docs.collect()] == [
        ("movielens", "occupation_n_movie_genres", "a:DRAMA", "a", "DRAMA", "3")]


def test_streaming_reports_equal_batch_reports(spark, tmp_dir):
    movies = spark.createDataFrame([(1, "M1", 1, 0), (2, "M2", 1, 1)],
                                   "movie_id bigint, title string, genre_action int, genre_war int")
    for flag in rr.FLAG_COLUMNS:
        if flag not in movies.columns:
            movies = movies.withColumn(flag, F.lit(0))
    viewers = spark.createDataFrame([(u, "student" if u % 2 else "Student ") for u in range(20)],
                                    "user_id bigint, occupation string")
    # movie 1 crosses the threshold only in the second file; movie 2 never does
    waves = [[(u, 1, 4.0, 0) for u in range(6)] + [(u, 2, 3.0, 0) for u in range(5)],
             [(u, 1, 2.0, 0) for u in range(6, 12)] + [(0, 2, None, 0)]]
    folder = os.path.join(tmp_dir, "ratings")
    all_rows = []
    for i, rows in enumerate(waves):
        all_rows += rows
        land(folder, f"w{i}.tsv", "".join("\t".join("" if v is None else str(v) for v in r) + "\n" for r in rows))
        genre = reports.stream_genre_report(reports.rating_stream(spark, folder), movies,
                                            f"{tmp_dir}/mc", f"{tmp_dir}/g", f"{tmp_dir}/ckpt_g")
        occupation = reports.stream_occupation_report(reports.rating_stream(spark, folder), movies, viewers,
                                                      f"{tmp_dir}/o", f"{tmp_dir}/oc", f"{tmp_dir}/ckpt_o")
    ratings = spark.createDataFrame(all_rows, "user_id bigint, movie_id bigint, rating double, rating_timestamp bigint")
    assert sorted(map(tuple, genre.collect())) == sorted(map(tuple, rr.movie_count_by_genre(ratings, movies).collect()))
    assert sorted(map(tuple, occupation.collect())) == sorted(
        map(tuple, rr.movie_count_by_occupation_genre(ratings, movies, viewers).collect()))
    assert {r.genre: r.movie_count for r in genre.collect()} == {"ACTION": 12}
    events = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_dir}/oc")
    assert {r.event_name for r in events.collect()} <= {"INSERT", "MODIFY"}


_text = st.text(alphabet=st.sampled_from(list('ab ,"\'xé')), max_size=6)


def test_bulk_documents_with_and_without_ids(spark, tmp_dir):
    from kestrel.plans.search_feed import movies_bulk_documents
    land(tmp_dir, "m/a.csv", 'movieId,title,genres\n1,"A, B",\n')
    plain = movies_bulk_documents(spark, os.path.join(tmp_dir, "m"), os.path.join(tmp_dir, "o1")).collect()
    keyed = movies_bulk_documents(spark, os.path.join(tmp_dir, "m"), os.path.join(tmp_dir, "o2"),
                                  id_column="movieId").collect()
    assert [(r._id, r.doc.title, r.doc.genres) for r in plain] == [(None, "A, B", "")]
    assert [r._id for r in keyed] == ["1"]


def test_new_stream_on_an_old_table_loses_nothing(spark, tmp_dir):
    from kestrel.streaming.keyed import read_table, upsert_stream
    schema = "id long, v string"

    def feed(folder, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").json(os.path.join(tmp_dir, folder))
        upsert_stream(spark.readStream.schema(schema).json(os.path.join(tmp_dir, folder)), os.path.join(tmp_dir, "table"),
                      ["id"], ["v"], ["v"], os.path.join(tmp_dir, f"ckpt-{folder}"))
        return {r.id: r.v for r in read_table(spark, os.path.join(tmp_dir, "table"), ["id"], ["id", "v"]).collect()}

    assert feed("one", [(1, "a")]) == {1: "a"}
    assert feed("two", [(2, "b"), (1, "c")]) == {1: "c", 2: "b"}
    assert feed("two", [(3, "d")]) == {1: "c", 2: "b", 3: "d"}


def test_search_index_resumes_after_a_stop_in_each_report(spark, tmp_dir):
    """Made-up ratings; an unfinished report is a folder without its success mark."""
    from kestrel.plans.search_feed import ratings_to_search_index
    land(tmp_dir, "raw/r/r.txt", "".join(f"{u}\t7\t3\t88125094{u % 10}\n" for u in range(12)))
    land(tmp_dir, "raw/m/m.txt", "7|Film (1995)|01-Jan-1995||http://x|0|1" + "|0" * 17 + "\n")
    land(tmp_dir, "raw/v/v.txt", "".join(f"{u}|30|F|artist|01234\n" for u in range(12)))
    raw = [os.path.join(tmp_dir, "raw", k) for k in "rmv"]
    expected = None
    for i, stopped in enumerate([None, "occupation/output", "genre/output", "preferences/parquet", "preferences/json"]):
        work = os.path.join(tmp_dir, f"work{i}")
        if stopped:
            land(work, f"reports/{stopped}/_temporary/0/part", "half")
        got = sorted(r["_id"] for r in ratings_to_search_index(spark, *raw, work).collect())
        again = sorted(r["_id"] for r in ratings_to_search_index(spark, *raw, work).collect())
        expected = expected or got
        assert got == again == expected and len(got) == 1


def test_search_index_parses_the_ratings_once(spark, tmp_dir, monkeypatch):
    """Made-up ratings: one without a value, one that comes twice, one by an unknown viewer; a viewer is listed twice."""
    from kestrel.plans.search_feed import ratings_to_search_index
    from kestrel.sources import delimited

    rated = [f"{u}\t7\t{'' if u == 3 else 4}\t881250949" for u in [*range(12), 5, 99]] + ["1\t8\t2\t881250949"]
    land(tmp_dir, "raw/r/r.txt", "\n".join(rated) + "\n")
    land(tmp_dir, "raw/m/m.txt", "7|Film (1995)|||http://x|0|1" + "|0" * 17 + "\n")
    land(tmp_dir, "raw/v/v.txt", "".join(f"{u}|30|F|artist|01234\n" for u in range(12)) + "0|30|F|writer|01234\n")
    parsed = spark.sparkContext.accumulator(0)
    read = delimited.read_delimited

    def note(value):
        parsed.add(1)
        return value

    def noted(spark, path, schema, *rest, **options):
        df = read(spark, path, schema, *rest, **options)
        return df.withColumn("movie_id", F.udf(note, "long")("movie_id")) if schema == delimited.RATINGS_SCHEMA else df

    monkeypatch.setattr(delimited, "read_delimited", noted)
    documents = ratings_to_search_index(spark, *[os.path.join(tmp_dir, "raw", k) for k in "rmv"], f"{tmp_dir}/work")
    assert {(r.occupation, r.movie_count) for r in documents.collect()} == {("artist", "13"), ("writer", "1")}
    assert [r.movie_count for r in spark.read.json(f"{tmp_dir}/work/reports/genre/output").collect()] == [13]
    assert spark.read.json(f"{tmp_dir}/work/reports/preferences/json").count() == 14
    assert parsed.value == len(rated)


def test_changes_come_from_the_streams_state(spark, tmp_dir):
    from kestrel.streaming.keyed import read_changes, read_table, upsert_stream

    schema = "k string, v long, tags array<string>, at int"
    spread = "event_name string, k string, old_v long, old_tags array<string>, new_v long, new_tags array<string>"

    def deliver(rows, checkpoint="first"):
        folder = os.path.join(tmp_dir, checkpoint)
        spark.createDataFrame(rows, schema).write.mode("append").json(f"{folder}/in")
        upsert_stream(spark.readStream.schema(schema).json(f"{folder}/in"), f"{tmp_dir}/table", ["k"], ["v", "tags"], ["at"],
                      f"{folder}/checkpoint", changes_root=f"{tmp_dir}/changes")
        return Counter((r.event_name, r.k, r.old_v, r.new_v) for r in read_changes(spark, f"{tmp_dir}/changes", spread).collect())

    seen = deliver([("a", 1, ["x"], 1), ("a", 2, None, 2), ("b", None, [], 1), (None, 5, [], 1)] + [("busy", i, [], i) for i in range(500)])
    assert seen == Counter([("INSERT", "a", None, 2), ("INSERT", "b", None, None), ("INSERT", "busy", None, 499)])
    # a restart knows the items although the table can no longer be read by it
    more = deliver([("a", 3, [], 1), ("b", None, [], 9), ("c", 7, [], 1)]) - seen
    assert more == Counter([("MODIFY", "a", 2, 3), ("INSERT", "c", None, 7)])
    # a stream with another checkpoint starts from the table's items
    last = deliver([("c", 8, [], 1), ("b", None, [], 1), ("d", 1, [], 1)], "second") - seen - more
    assert last == Counter([("MODIFY", "c", 7, 8), ("INSERT", "d", None, 1)])
    items = {r.k: r.v for r in read_table(spark, f"{tmp_dir}/table", ["k"], ["k", "v"]).collect()}
    assert items == {"a": 3, "b": None, "busy": 499, "c": 8, "d": 1}
