"""Declared-schema readers on hand-made files: quotes as data, encodings, text keys,
malformed lines; and the crawler's separator and schema detection."""

import os

import pytest

from kestrel.functions.genres import FLAG_COLUMNS
from kestrel.sources.catalog import crawl_tables, infer_tables, register_delimited_table
from kestrel.sources.delimited import RATINGS_SCHEMA, read_movies, read_ratings, read_viewers


def write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def movie_line(movie_id, title, release="01-Jan-1995", flags=()):
    bits = ["1" if f in flags else "0" for f in FLAG_COLUMNS]
    return "|".join([str(movie_id), title, release, "", "http://x.invalid"] + bits) + "\n"


def test_movie_titles_keep_quotes_spaces_and_accents(spark, tmp_dir):
    titles = ['"Unbalanced (1990)', " Spaced (1991)  ", "Amélie's \"Café\" (2001)", "Ünïcode 数据 (2020)"]
    path = os.path.join(tmp_dir, "m", "u.item")
    write(path, "".join(movie_line(i, t, release="" if i == 2 else "01-Jan-1995") for i, t in enumerate(titles)))
    got = {r.movie_id: r for r in read_movies(spark, path, flags=False).collect()}
    assert [got[i].title for i in range(4)] == titles
    assert got[2].release_dt == ""


def test_movies_in_latin1(spark, tmp_dir):
    titles = ["Amélie (2001)", "Señor Ñandú (1999)"]
    path = os.path.join(tmp_dir, "m", "u.item")
    write(path, "".join(movie_line(i, t) for i, t in enumerate(titles)), encoding="iso-8859-1")
    got = sorted((r.movie_id, r.title) for r in read_movies(spark, path, encoding="ISO-8859-1").collect())
    assert [t for _, t in got] == titles


def test_viewers_keep_zip_text_and_occupation_case(spark, tmp_dir):
    path = os.path.join(tmp_dir, "v", "u.user")
    write(path, "1|24|M|technician|00501\n2||F|Student |K1A0B\n3|30|||\n")
    got = {r.user_id: tuple(r) for r in read_viewers(spark, path).collect()}
    assert got[1] == (1, 24, "M", "technician", "00501")
    assert got[2] == (2, None, "F", "Student ", "K1A0B")
    assert got[3] == (3, 30, None, None, None)


def test_ratings_malformed_line_fails(spark, tmp_dir):
    path = os.path.join(tmp_dir, "r", "u.data")
    write(path, "1\t2\t3.0\t881250949\n1\t2\t\t881250950\n")
    rows = read_ratings(spark, path).collect()
    assert [r.rating for r in rows] == [3.0, None]
    write(path, "1\t2\t3.0\t881250949\nx\t2\t3.0\t1\n")
    with pytest.raises(Exception):
        read_ratings(spark, path).collect()


def test_catalog_registration_and_crawl(spark, tmp_dir):
    root = os.path.join(tmp_dir, "raw")
    write(os.path.join(root, "ratings", "part-0"), "1\t10\t4.0\t100\n2\t10\t3.5\t101\n")
    write(os.path.join(root, "viewers", "part-0"), "1|24|M|writer|00501\n2|31|F|artist|10001\n")
    name = register_delimited_table(spark, "test_raw", "ratings", os.path.join(root, "ratings"),
                                    RATINGS_SCHEMA, "\t")
    assert spark.table(name).count() == 2
    crawled = {(r.table_name, r.position): r for r in crawl_tables(spark, root, "test_crawl").collect()}
    assert crawled[("ratings", 0)].separator == "\t" and crawled[("ratings", 2)].data_type == "double"
    assert crawled[("viewers", 0)].separator == "|" and crawled[("viewers", 0)].row_count == 2
    assert spark.table("test_crawl.viewers").count() == 2


def crawl_jobs(spark, root, database):
    """The crawled columns and the number of jobs that it took to find them."""
    spark.sparkContext.setJobGroup(database, "crawl")
    try:
        found = crawl_tables(spark, root, database)
        return found, len(spark.sparkContext.statusTracker().getJobIdsForGroup(database))
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_crawler_merges_types_of_all_files_and_needs_no_job_per_folder(spark, tmp_dir):
    few, many = f"{tmp_dir}/few", f"{tmp_dir}/many"
    write(f"{few}/one/a.txt", "1\n")
    write(f"{many}/mixed types/a.txt", "1|2|x|2020-01-01|true|2020-01-03|\n\n")
    write(f"{many}/mixed types/b.txt", "3000000000|2.5|7||FALSE|2020-01-01 10:00:00|\n|-1e3|8|2021-12-31|true|2020-01-02|\n")
    for i in range(12):
        write(f"{many}/t{i}/a.txt", "1,a\n2,b\n")
    _, jobs_few = crawl_jobs(spark, few, "test_crawl_few")
    found, jobs_many = crawl_jobs(spark, many, "test_crawl_many")
    assert jobs_many <= jobs_few
    rows = found.where("table_name = 'mixed_types'").collect()
    assert [r.data_type for r in rows] == ["bigint", "double", "string", "date", "boolean", "timestamp", "string"]
    assert {(r.separator, r.row_count) for r in rows} == {("|", 3)}
    table = spark.table("test_crawl_many.mixed_types")
    assert sorted(table.select("_c0", "_c1").collect(), key=str) == sorted([(1, 2.0), (3000000000, 2.5), (None, -1000.0)], key=str)
    assert found.where("table_name like 't%' and row_count = 2 and separator = ','").count() == 24


def test_crawled_lines_stay_in_the_tasks_that_read_them(spark, tmp_dir):
    write(f"{tmp_dir}/large/a.txt", "1,2020-01-01,9\n" * 50 + "x,7,99999999999999999999\n")
    write(f"{tmp_dir}/small/a.txt", "1|a\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = infer_tables(spark, tmp_dir)
        plan = found._jdf.queryExecution().executedPlan().toString()
        types = {(r.separator, r.position): r.data_type for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert types == {(",", 0): "string", (",", 1): "string", (",", 2): "decimal(38,0)", ("|", 0): "int", ("|", 1): "string"}
