"""Keyed tables: latest put wins, upsert and change-feed laws, index filters and the
string-order and nested-path traps."""

import decimal
import json
import os
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same
from kestrel.operators.keyed import apply_changes, change_feed, latest_puts, upsert_by_key
from kestrel.plans import keyed_tables as kt
from kestrel.sources.json_items import read_json_array, read_typed_items

MOVIE_RECORD = ("year bigint, title string, info struct<directors:array<string>,release_date:string,"
                "rating:decimal(3,1),genres:array<string>,image_url:string,plot:string,rank:bigint,"
                "running_time_secs:bigint,actors:array<string>>, put_seq bigint")


def info(rating=None, genres=None, actors=None):
    return (None, None, None if rating is None else decimal.Decimal(rating), genres, None, None, None,
            None, actors)


def movies(spark, rows):
    return kt.movie_table(spark.createDataFrame(rows, MOVIE_RECORD))


def test_latest_put_replaces_whole_item_and_rejects_null_keys(spark):
    table = movies(spark, [
        (1992, "Alpha", info("7.5", ["DRAMA"], ["Ada"]), 1),
        (1992, "Alpha", info(None, None, ["Ben"]), 2),
        (None, "Ghost", info("1.0"), 3),
        (1992, None, info("1.0"), 4),
    ]).collect()
    assert len(table) == 1
    assert table[0].info.rating is None and table[0].info.genres is None
    assert table[0].info.actors == ["Ben"]


def test_title_range_is_code_point_and_inclusive(spark):
    rows = [(1992, t, info(actors=[] if t == "L" else ["X"]), i)
            for i, t in enumerate(["A", "Alpha", "L", "Lantern", "apple", "Étoile", " Space", "K"])]
    got = kt.movies_by_year_title_range(movies(spark, rows)).collect()
    assert [r.title for r in got] == ["A", "Alpha", "K", "L"]
    assert [r.first_actor for r in got] == ["X", "X", "X", None]


def test_projection_of_missing_paths_is_null(spark):
    rows = [(2000, "Null info", None, 1), (2000, "Empty", info("8.3", [], []), 2)]
    got = {r.title: r for r in kt.movie_info_projection(movies(spark, rows)).collect()}
    assert got["Null info"].genres is None and got["Null info"].first_actor is None
    assert got["Empty"].genres == [] and got["Empty"].first_actor is None
    assert got["Empty"].rating == decimal.Decimal("8.3")


def test_json_export_keeps_exact_numbers_and_omits_nulls(spark, tmp_dir):
    rows = [(1985, "Negative", info("-1.5", [], None), 1), (1985, "Whole", info("8.0", ["X"], ["Ä"]), 2)]
    lines = kt.export_movies_json(movies(spark, rows), os.path.join(tmp_dir, "out")).collect()
    parsed = {json.loads(r.json, parse_float=decimal.Decimal)["title"]: json.loads(
        r.json, parse_float=decimal.Decimal) for r in lines}
    assert parsed["Negative"]["info"] == {"rating": decimal.Decimal("-1.5"), "genres": []}
    assert parsed["Whole"]["info"]["rating"] == decimal.Decimal("8.0")
    assert parsed["Whole"]["info"]["actors"] == ["Ä"]


def test_json_array_load_uses_file_then_position_order(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "a-000.json"), "w") as f:
        f.write('[{"year": 1990, "title": "T", "info": {"rating": 1.5}},\n'
                ' {"year": 1990, "title": "T", "info": {"rating": 2.5}}]')
    with open(os.path.join(folder, "a-001.json"), "w") as f:
        f.write('[{"year": 1990, "title": "U", "info": {"rating": 3.5}},\n {"title": "no year"}]')
    table = kt.load_movies_from_json_arrays(spark, folder, os.path.join(tmp_dir, "out"))
    got = {r.title: r.info.rating for r in table.collect()}
    assert got == {"T": decimal.Decimal("2.5"), "U": decimal.Decimal("3.5")}
    assert spark.read.parquet(os.path.join(tmp_dir, "out", "rejected")).count() == 1
    puts = read_json_array(spark, folder, kt.MOVIE_ITEM)
    assert puts.count() == 4


CATALOG = ("id bigint, product_category string, title string, price string, isbn string, "
           "dimensions string, page_count string, in_publication string, authors array<string>, "
           "description string, bicycle_type string, brand string, gender string, "
           "color array<string>, put_seq bigint")


def product(pid, category, price, seq, brand=None, authors=None, color=None):
    return (pid, category, f"T{pid}", price, None, None, None, None, authors, None, None, brand,
            None, color, seq)


def test_price_compares_as_text(spark):
    puts = spark.createDataFrame([
        product(1, "Bicycle", "05", 1), product(2, "Bicycle", "10", 2), product(3, "Bicycle", "100", 3),
        product(4, "Bicycle", "2", 4), product(5, "bicycle", "20", 5), product(6, "Bicycle ", "20", 6),
        product(7, "Bicycle", None, 7), product(8, "Book", "99", 8)], CATALOG)
    got = sorted(r.price for r in kt.bicycles_over_price(kt.product_catalog(puts)).collect())
    assert got == ["100", "2"]


def test_string_sets_distinct_sorted_and_index_order(spark, tmp_dir):
    puts = spark.createDataFrame([
        product(1, "Book", "2", 1, authors=["b", "a", "b"]),
        product(2, "Book", "100", 2, color=["red", "blue", "red"]),
        product(3, None, "5", 3), product(4, "Book", None, 4)], CATALOG)
    catalog = kt.product_catalog(puts)
    got = {r.id: r for r in catalog.collect()}
    assert got[1].authors == ["a", "b"] and got[2].color == ["blue", "red"]
    index = kt.write_index(kt.category_price_index(catalog), os.path.join(tmp_dir, "idx"))
    assert [(r.product_category, r.price) for r in index.collect()] == [("Book", "100"), ("Book", "2")]


def test_typed_items_decode_and_reject_two_tags(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "puts")
    os.makedirs(folder)
    with open(os.path.join(folder, "p1.json"), "w") as f:
        f.write(json.dumps({"ProductCatalog": [
            {"PutRequest": {"Item": {"id": {"N": "103"}, "price": {"S": "05"},
                                     "authors": {"SS": ["z", "a"]}, "put_seq": {"N": "1"}}}},
            {"PutRequest": {"Item": {"id": {"N": "104"}, "put_seq": {"N": "2"}}}}]}))
    schema = spark.createDataFrame([], "id bigint, price string, authors array<string>, put_seq bigint").schema
    rows = sorted(read_typed_items(spark, folder, "ProductCatalog", schema).collect())
    assert [tuple(r) for r in rows] == [(103, "05", ["a", "z"], 1), (104, None, None, 2)]
    with open(os.path.join(folder, "p2.json"), "w") as f:
        f.write(json.dumps({"ProductCatalog": [
            {"PutRequest": {"Item": {"id": {"N": "105"}, "price": {"N": "5"}, "put_seq": {"N": "3"}}}}]}))
    with pytest.raises(ValueError, match="price"):
        read_typed_items(spark, folder, "ProductCatalog", schema)


REPLY = "id string, reply_date_time string, message string, posted_by string, put_seq bigint"


def test_reply_batch_is_idempotent_and_equals_one_load(spark, tmp_dir):
    puts = [("F#T", "2022/01/01", "m1", "p1", 1), ("F#T", "2022/01/01", None, "p2", 3),
            ("F#U", "2022/01/02", "m3", None, 2), (None, "2022/01/02", "x", "y", 4),
            ("F#T", "2022/01/01", "old", "p0", 0)]
    first, batch = spark.createDataFrame(puts[:3], REPLY), spark.createDataFrame(puts[3:], REPLY)
    table = kt.stored_replies(spark, os.path.join(tmp_dir, "replies"))
    kt.apply_reply_batch(table, first, 0)
    once = sorted(tuple(r) for r in kt.apply_reply_batch(table, batch, 1).collect())
    again = sorted(tuple(r) for r in kt.apply_reply_batch(table, batch, 1).collect())
    whole = sorted(tuple(r) for r in kt.reply_table(spark.createDataFrame(puts, REPLY)).collect())
    assert once == again == whole
    assert ("F#T", "2022/01/01", None, "p2") in once


def test_reply_index_leaves_out_missing_posters(spark, tmp_dir):
    replies = spark.createDataFrame([("F#T", "d1", "m", "zed", 1), ("F#T", "d2", "m", "amy", 2),
                                     ("F#T", "d3", "m", None, 3)], REPLY)
    index = kt.write_index(kt.reply_posted_by_index(kt.reply_table(replies)), os.path.join(tmp_dir, "i"))
    assert [tuple(r) for r in index.collect()] == [("F#T", "amy", "d2"), ("F#T", "zed", "d1")]


def test_keyed_queries_match_sql(spark, tables_dir):
    m = kt.movies_from_tables(spark, tables_dir)
    assert_same(kt.movies_by_year(m), tables_dir, kt.MOVIES_BY_YEAR_SQL, ordered_by=["title"])
    assert_same(kt.movies_decade_scan(m), tables_dir, kt.MOVIES_DECADE_SCAN_SQL)
    assert_same(kt.movie_info_projection(m), tables_dir, kt.MOVIE_INFO_PROJECTION_SQL)
    c = kt.catalog_from_tables(spark, tables_dir)
    assert_same(c, tables_dir, kt.PRODUCT_CATALOG_LOAD_SQL)
    assert_same(kt.bicycles_over_price(c), tables_dir, kt.BICYCLES_OVER_PRICE_SCAN_SQL)
    assert_same(kt.product_key_lookup(c), tables_dir, kt.PRODUCT_KEY_LOOKUP_SQL)
    replies = kt.reply_table(spark.read.parquet(f"{tables_dir}/forum_replies.parquet"))
    assert_same(replies, tables_dir, kt.REPLY_UPSERT_INCREMENT_SQL)


def test_key_filter_reaches_the_scan(spark, sf001):
    plan = kt.movies_by_year(kt.movies_from_tables(spark, sf001))._jdf.queryExecution() \
        .executedPlan().toString()
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "EqualTo(year,1985)" in pushed[:pushed.index("]")]


counts = st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.integers(0, 3), max_size=4)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(before=counts, after=counts)
def test_change_feed_laws(spark, before, after):
    schema = "k string, n bigint"
    b = spark.createDataFrame(list(before.items()), schema)
    a = spark.createDataFrame(list(after.items()), schema)
    changes = change_feed(b, a, ["k"], ["n"])
    applied = sorted(tuple(r) for r in apply_changes(b, changes, ["k"], ["n"]).collect())
    assert applied == sorted(after.items())
    forward = {r.k: r.event_name for r in changes.collect()}
    backward = {r.k: r.event_name for r in change_feed(a, b, ["k"], ["n"]).collect()}
    swap = {"INSERT": "REMOVE", "REMOVE": "INSERT", "MODIFY": "MODIFY"}
    assert backward == {k: swap[v] for k, v in forward.items()}
    assert all(before.get(k) == after.get(k) for k in set(before) | set(after) if k not in forward)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(puts=st.lists(st.tuples(st.sampled_from(["x", "y", "z"]), st.integers(0, 9)), max_size=8))
def test_upsert_is_idempotent(spark, puts):
    rows = [(k, v, i) for i, (k, v) in enumerate(puts)]
    df = spark.createDataFrame(rows, "k string, v bigint, seq bigint")
    once = latest_puts(df, ["k"], "seq")
    twice = upsert_by_key(once, df, ["k"], "seq")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    expected = {}
    for k, v, i in rows:
        expected[k] = (k, v, i)
    assert sorted(map(tuple, once.collect())) == sorted(expected.values())


def test_json_export_numbers_as_strings(spark, tmp_dir):
    rows = [(1985, "Negative", info("-1.5", [], None), 1), (1990, "No info", None, 2)]
    lines = kt.export_movies_json(movies(spark, rows), os.path.join(tmp_dir, "out"), numbers="string").collect()
    parsed = {json.loads(r.json)["title"]: json.loads(r.json) for r in lines}
    assert parsed["Negative"] == {"year": "1985", "title": "Negative", "info": {"rating": "-1.5", "genres": []}}
    assert parsed["No info"] == {"year": "1990", "title": "No info"}


def test_json_lines_skip_blank_and_fail_on_malformed(spark, tmp_dir):
    from kestrel.sources.json_items import read_json_lines
    from kestrel.streaming.feeds import GENRE_REPORT_SCHEMA
    path = os.path.join(tmp_dir, "r.json")
    with open(path, "w") as f:
        f.write('{"genre": "WAR", "movie_count": 3}\n\n{"genre": "DRAMA", "movie_count": 5}\n')
    assert sorted(tuple(r) for r in read_json_lines(spark, path, GENRE_REPORT_SCHEMA).collect()) == [
        ("DRAMA", 5), ("WAR", 3)]
    with open(path, "a") as f:
        f.write("{not json\n")
    with pytest.raises(Exception):
        read_json_lines(spark, path, GENRE_REPORT_SCHEMA).collect()


def test_bulk_put_items_of_different_shapes(spark):
    from kestrel.operators.keyed import bulk_put_items
    books = spark.createDataFrame([(1, "B1", ["z", "a", "z"], 1), (1, "B1 again", None, 3)],
                                  "id bigint, title string, authors array<string>, put_seq bigint")
    bikes = spark.createDataFrame([(2, "red", ["red", "blue"], 2)],
                                  "id bigint, brand string, color array<string>, put_seq bigint")
    forums = spark.createDataFrame([("F", "c", 1), (None, "x", 2)], "name string, category string, put_seq bigint")
    out = bulk_put_items({"ProductCatalog": ([books, bikes], ["id"], "put_seq"),
                          "Forum": ([forums], ["name"], "put_seq")})
    got = {r.id: r.asDict() for r in out["ProductCatalog"].collect()}
    assert got[1]["title"] == "B1 again" and got[1]["authors"] is None and got[1]["brand"] is None
    assert got[2]["color"] == ["blue", "red"] and got[2]["title"] is None
    assert [r.name for r in out["Forum"].collect()] == ["F"]


def test_project_paths_and_sorted_report(spark):
    from kestrel.operators.projection import project_paths
    from kestrel.operators.topk import sorted_report
    df = movies(spark, [(1990, "B", info("2.5", ["X"], ["a1", "a2"]), 1), (1991, "A", None, 2)])
    got = project_paths(df, {"t": "title", "second": "info.actors[1]", "third": "info.actors[2]",
                             "r": "info.rating"}).collect()
    assert sorted(tuple(r) for r in got) == [("A", None, None, None), ("B", "a2", None, decimal.Decimal("2.5"))]
    assert [r.title for r in sorted_report(df, ["title"], limit=1).collect()] == ["A"]


def test_paths_of_items_without_a_declared_shape(spark, tmp_dir):
    with open(f"{tmp_dir}/items.json", "w") as f:
        f.write("""[{"year": 1990, "title": "A", "info": {"actors": ["a1"], "rating": 7.5, "genres": ["X", "Y"]}},
                    {"year": 1990, "title": "B", "info": {"actors": "none", "rating": "unrated"}, "extra": [1, {"a": 2}]},
                    {"year": 1990, "title": "C", "info": null},
                    {"year": 1990, "title": "A", "info": {"actors": [], "rating": 8}}, {"title": "no key"}]""")
    got = sorted(tuple(r) for r in kt.open_movie_info_projection(spark, tmp_dir).collect())
    assert got == [(1990, "A", None, None, decimal.Decimal("8.0")), (1990, "B", None, None, None), (1990, "C", None, None, None)]


def test_latest_put_is_an_aggregate_not_a_window(spark, sf001):
    plan = kt.movies_from_tables(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan and "Window" not in plan


def test_items_as_json_any_shape(spark):
    df = spark.createDataFrame(
        [(7, [(1.5, "a"), (None, "b")], {"x": 2})],
        "id bigint, parts array<struct<w:double,n:string>>, m map<string,int>")
    line = kt.items_as_json(df, numbers="string").first().json
    assert json.loads(line) == {"id": "7", "parts": [{"w": "1.5", "n": "a"}, {"n": "b"}], "m": {"x": "2"}}


def test_change_image_decodes_like_a_put(spark):
    from kestrel.sources.json_items import TAG, decode_tagged_item
    from pyspark.sql import types as T
    # a made-up change event image with type tags
    event = json.dumps({"eventName": "INSERT", "NewImage": {
        "occupation": {"S": "writer"}, "genre": {"S": "WAR"}, "movie_count": {"N": "12"}}})
    schema = T.StructType([T.StructField("eventName", T.StringType()),
                           T.StructField("NewImage", T.MapType(T.StringType(), TAG))])
    parsed = spark.createDataFrame([(event,)], "e string").select(F.from_json("e", schema).alias("r"))
    target = T.StructType([T.StructField("occupation", T.StringType()), T.StructField("genre", T.StringType()),
                           T.StructField("movie_count", T.LongType())])
    row = parsed.select("r.eventName", *decode_tagged_item(F.col("r.NewImage"), target)).first()
    assert tuple(row) == ("INSERT", "writer", "WAR", 12)


# Texts made up to look like the end of an item or of a file.
MISLEADING = ["}", "]}", '"}', "\\", '\\"}{[', "},{", "a\nb}", "ü}é", "\\\\}", "", "]"]


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("indent, ascii_only", [(None, True), (None, False), (2, False)])
def test_one_json_array_is_read_by_many_tasks(spark, tmp_dir, small_splits, indent, ascii_only):
    items = [{"id": i, "text": MISLEADING[i % 11] * (i % 7 + 1 if i != 50 else 2000), "deep": {"list": [{"x": i}, {"x": None}]}} for i in range(150)]
    for name, rows in (("a", items), ("b", items[:1]), ("c", [])):
        with open(os.path.join(tmp_dir, f"{name}.json"), "w", encoding="utf-8") as f:
            json.dump(rows, f, indent=indent, ensure_ascii=ascii_only)
    schema = spark.createDataFrame([], "id long, text string, deep struct<list: array<struct<x: long>>>").schema
    found = read_json_array(spark, tmp_dir, schema)
    assert spark.read.option("lineSep", "}").text(tmp_dir).rdd.getNumPartitions() > 20
    got = [r.asDict(True) for r in found.orderBy("put_order").collect()]
    assert [{k: r[k] for k in ("id", "text", "deep")} for r in got] == items + items[:1]


@pytest.mark.parametrize("text", ['[{"id": 1}, {"id": 2', '[{"id": 1}', '[{"id": 1} {"id": 2}]', '{"id": 1}', '[{"id": 1}, {"id" 2}]', '[{"id": 1}, {"id": "]'])
def test_broken_json_arrays_fail(spark, tmp_dir, text):
    with open(os.path.join(tmp_dir, "a.json"), "w") as f:
        f.write(text)
    with pytest.raises(Exception, match="JSON|MALFORMED"):
        read_json_array(spark, tmp_dir, spark.createDataFrame([], "id long").schema).collect()


def test_typed_items_of_several_tables_in_one_file(spark, tmp_dir, small_splits):
    def put(i):
        return {"PutRequest": {"Item": {"id": {"N": str(i)}, "name": {"S": MISLEADING[i % 11]}}}}

    with open(os.path.join(tmp_dir, "p.json"), "w", encoding="utf-8") as f:
        json.dump({"Product": [put(i) for i in range(40)], "None": [], "Forum": [put(i) for i in range(40, 90)]}, f)
    schema = spark.createDataFrame([], "id long, name string").schema
    for table, ids in (("Product", range(40)), ("Forum", range(40, 90)), ("None", []), ("Other", [])):
        rows = read_typed_items(spark, tmp_dir, table, schema).collect()
        assert sorted((r.id, r.name) for r in rows) == [(i, MISLEADING[i % 11]) for i in ids]


def test_typed_items_are_cut_out_of_their_files_once(spark, tmp_dir, small_splits):
    """Made-up puts: repeated ones, one without attributes and some longer than a split."""
    puts = [{"id": {"N": str(i // 2)}, "name": {"S": MISLEADING[i // 2 % 11] * (400 if i == 20 else 1)}} for i in range(60)] + [{}]
    for name, some in (("a", puts), ("b", puts[:3])):
        with open(os.path.join(tmp_dir, f"{name}.json"), "w", encoding="utf-8") as f:
            json.dump({"Product": [{"PutRequest": {"Item": item}} for item in some]}, f)
    rows = read_typed_items(spark, tmp_dir, "Product", spark.createDataFrame([], "id long, name string").schema)
    assert "FileScan text" not in rows._jdf.queryExecution().executedPlan().toString()
    expected = [(int(p["id"]["N"]), p["name"]["S"]) if p else (None, None) for p in puts + puts[:3]]
    assert Counter(map(tuple, rows.collect())) == Counter(expected)
