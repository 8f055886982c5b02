"""Ticket-sales queries against DuckDB, and the edge cases of the cuts and the load."""

import datetime
import decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import assert_same, duck_rows
from kestrel.plans import tickets as tk


def t(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_total_sales_on_date(spark, tables_dir):
    df = tk.total_sales_on_date(t(spark, tables_dir, "ticket_sales"), t(spark, tables_dir, "ticket_dates"))
    rows = assert_same(df, tables_dir, tk.TOTAL_SALES_ON_DATE_SQL)
    assert len(rows) == 1


def test_total_sales_on_a_day_without_sales(spark, tables_dir):
    df = tk.total_sales_on_date(t(spark, tables_dir, "ticket_sales"), t(spark, tables_dir, "ticket_dates"),
                                day="1999-01-01")
    assert [tuple(r) for r in df.collect()] == [(None,)]


def test_top_permille_events(spark, tables_dir):
    df = tk.top_permille_events(t(spark, tables_dir, "ticket_sales"), t(spark, tables_dir, "ticket_events"))
    assert_same(df, tables_dir, tk.TOP_PERMILLE_EVENTS_SQL, ordered_by=["total_price"])


def test_top_buyers(spark, tables_dir):
    df = tk.top_buyers(t(spark, tables_dir, "ticket_sales"), t(spark, tables_dir, "ticket_users"))
    assert_same(df, tables_dir, tk.TOP_BUYERS_SQL, ordered_by=["total_quantity"])


def test_constraint_report(spark, tables_dir):
    df = tk.ticket_constraint_check_from_tables(spark, tables_dir)
    assert_same(df, tables_dir, tk.TICKET_CONSTRAINT_CHECK_SQL)


@pytest.mark.parametrize("n_events,expected", [(5, 1), (1000, 1), (1001, 2)])
def test_first_bucket_size(spark, n_events, expected):
    sales = spark.createDataFrame(
        [(e, decimal.Decimal(e)) for e in range(1, n_events + 1)], "eventid bigint, pricepaid decimal(8,2)")
    events = spark.createDataFrame([(e, f"e{e}") for e in range(1, n_events + 1)],
                                   "eventid bigint, eventname string")
    got = tk.top_permille_events(sales, events).collect()
    assert len(got) == expected
    assert got[0].eventname == f"e{n_events}"


def test_null_totals_sort_last_and_ties_by_id(spark):
    sales = spark.createDataFrame(
        [(1, None), (2, decimal.Decimal("5.00")), (3, decimal.Decimal("5.00"))],
        "eventid bigint, pricepaid decimal(8,2)")
    events = spark.createDataFrame([(2, "two"), (3, "three")], "eventid bigint, eventname string")
    assert [r.eventname for r in tk.top_permille_events(sales, events).collect()] == ["two"]


def test_top_buyers_tie_and_missing_user(spark):
    rows = [(b, 10) for b in range(1, 12)] + [(12, 50)]
    sales = spark.createDataFrame(rows, "buyerid bigint, qtysold smallint")
    # buyer 12 (the largest) has no user row; buyer 11 ties at rank 11 and is cut by id.
    users = spark.createDataFrame([(b, f" F{b}", f"L{b}") for b in range(1, 12)],
                                  "userid bigint, firstname string, lastname string")
    got = tk.top_buyers(sales, users).collect()
    assert len(got) == 9
    assert {r.firstname for r in got} == {f" F{b}" for b in range(1, 10)}


def test_approx_cut_is_close_to_exact(spark, tables_dir):
    sales, events = t(spark, tables_dir, "ticket_sales"), t(spark, tables_dir, "ticket_events")
    approx = {r.eventid for r in tk.approx_top_permille_events(sales, events).collect()}
    _, exact = duck_rows(tables_dir, """
        WITH tot AS (SELECT eventid, sum(pricepaid) AS s FROM ticket_sales GROUP BY eventid
                     HAVING sum(pricepaid) IS NOT NULL)
        SELECT t.eventid FROM tot t JOIN ticket_events e USING (eventid)
        WHERE s >= (SELECT quantile_disc(s, 0.999) FROM tot)""")
    exact = {r[0] for r in exact}
    assert len(approx ^ exact) <= 1


def test_bulk_load_round_trip(spark, tmp_dir):
    base = tmp_dir
    with open(f"{base}/sales.txt", "w") as f:
        f.write("1\t2\t3\t4\t5\t1000\t2\t10.50\t1.50\t2/18/2008 14:05:09\n")
        f.write("1\t2\t3\t4\t5\t1000\t2\t10.50\t1.50\t2/18/2008 14:05:09\n")
        f.write("2\t2\t3\t4\t5\t1001\t1\t\t\t12/31/2009 23:59:59\n")
    with open(f"{base}/users.txt", "w") as f:
        # made-up people for the test; the second username is wider than 8 bytes
        f.write("4|ab|Ann|Lee|Oslo|NO|a@x.invalid|555|true|||||||||\n")
        f.write("5|ñññññ|Bo|Li|Rome|IT|b@x.invalid|556|false|||||||||\n")
    with open(f"{base}/event.txt", "w") as f:
        f.write("5|1|2|1000|Show|2008-02-18 20:00:00\n")
    with open(f"{base}/date.txt", "w") as f:
        f.write("1000|2008-01-01|TUE|1|JAN|1|2008|\n")
    files = {n: f"{base}/{n}.txt" for n in ("sales", "users", "event", "date")}
    loaded = tk.bulk_load_tickets(spark, files, f"{base}/out")
    sales = loaded["sales"].orderBy("salesid").collect()
    assert len(sales) == 3
    assert sales[0].saletime == datetime.datetime(2008, 2, 18, 14, 5, 9)
    assert sales[2].saletime == datetime.datetime(2009, 12, 31, 23, 59, 59)
    assert sales[2].pricepaid is None
    assert [r.holiday for r in loaded["date"].collect()] == [False]
    assert sorted(r.userid for r in loaded["users"].collect()) == [4, 5]
    report = spark.read.json(f"{base}/out/_violations/users").collect()
    assert [(r.column_name, r.violations) for r in report] == [("username", 1)]
    kept = tk.bulk_load_tickets(spark, files, f"{base}/strict", on_violation="quarantine")
    assert [r.userid for r in kept["users"].collect()] == [4]


def test_bulk_load_fails_on_bad_timestamp(spark, tmp_dir):
    base = tmp_dir
    for name, line in [("sales", "1\t2\t3\t4\t5\t1000\t2\t1.00\t1.00\t2008-02-18 14:05:09\n"),
                       ("users", "4|ab|A|B|C|NO|e|p||||||||||\n"),
                       ("event", "5|1|2|1000|Show|2008-02-18 20:00:00\n"),
                       ("date", "1000|2008-01-01|TUE|1|JAN|1|2008|true\n")]:
        with open(f"{base}/{name}.txt", "w") as f:
            f.write(line)
    files = {n: f"{base}/{n}.txt" for n in ("sales", "users", "event", "date")}
    with pytest.raises(Exception):
        tk.bulk_load_tickets(spark, files, f"{base}/out")


def test_bulk_load_fail_mode_rejects_wide_value(spark, tmp_dir):
    base = tmp_dir
    with open(f"{base}/users.txt", "w") as f:
        f.write("5|ñññññ|Bo|Li|Rome|IT|b@x.invalid|556|false|||||||||\n")
    df = tk.read_delimited(spark, f"{base}/users.txt", tk.USERS_SCHEMA, "|")
    with pytest.raises(ValueError, match="username max_bytes"):
        tk.load_table(df, f"{base}/out", "users", tk.TICKET_RULES["ticket_users"], "fail")


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(totals=st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=1, max_size=40),
       buckets=st.integers(1, 12))
def test_first_bucket_equals_ntile(spark, totals, buckets):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from kestrel.operators.topk import first_bucket
    df = spark.createDataFrame(list(enumerate(totals)), "id bigint, total int")
    order = [F.col("total").desc_nulls_last(), F.col("id").asc()]
    expected = (df.withColumn("b", F.ntile(buckets).over(Window.orderBy(*order)))
                .where("b = 1").select("id").collect())
    got = first_bucket(df, buckets, "total", [F.col("id").asc()]).select("id").collect()
    assert sorted(r.id for r in got) == sorted(r.id for r in expected)


def test_plans_have_no_cartesian_product_or_python(spark, tables_dir):
    sales, events = t(spark, tables_dir, "ticket_sales"), t(spark, tables_dir, "ticket_events")
    users, dates = t(spark, tables_dir, "ticket_users"), t(spark, tables_dir, "ticket_dates")
    for df in [tk.top_buyers(sales, users), tk.total_sales_on_date(sales, dates),
               tk.approx_top_permille_events(sales, events)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_first_bucket_on_many_tied_rows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from kestrel.operators.topk import first_bucket
    # 20,000 rows with many ties
    df = spark.range(20_000).select(F.col("id"), (F.col("id") * 7919 % 1000).cast("int").alias("total"))
    order = [F.col("total").desc_nulls_last(), F.col("id").asc()]
    expected = {r.id for r in df.withColumn("b", F.ntile(7).over(Window.orderBy(*order))).where("b = 1").collect()}
    got = {r.id for r in first_bucket(df, 7, "total", [F.col("id").asc()]).collect()}
    assert got == expected


def test_listing_load_and_sell_through(spark, tmp_dir, tables_dir):
    """Made-up venues, categories and listings, odd values included."""
    lines = {"venue": "1|Hall|Oslo|N.Y.|900\n2||Rome|IT|\n", "category": "1|Shows|Plays|\n2|Concerts|A very long name|x\n",
             "listing": "1|2|3|1000|4|1.50|6.00|2008-02-18 20:00:00\n2|2|3|1000|4||| \n".replace("| \n", "|\n")}
    for name, text in lines.items():
        with open(f"{tmp_dir}/{name}.txt", "w") as f:
            f.write(text)
    files = {name: f"{tmp_dir}/{name}.txt" for name in lines}
    loaded = tk.load_listings(spark, files, f"{tmp_dir}/out")
    assert {name: df.count() for name, df in loaded.items()} == {"venue": 2, "category": 2, "listing": 2}
    assert {r.listtime for r in loaded["listing"].collect()} == {datetime.datetime(2008, 2, 18, 20), None}
    assert [r.column_name for r in spark.read.json(f"{tmp_dir}/out/_violations/venue").collect()] == ["venuestate"]
    with open(files["listing"], "a") as f:
        f.write("3|2|3|1000|many|||\n")
    with pytest.raises(Exception):
        tk.load_listings(spark, files, f"{tmp_dir}/out")["listing"].count()


@pytest.mark.parametrize("values", ["id % 7", "id", "CASE WHEN id % 3 = 0 THEN id END", "IF(id < 2900, 5, id)", "CAST(pow(1.01, id % 2000) AS DECIMAL(20,4))"])
def test_cut_is_found_by_counting(spark, monkeypatch, values):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from kestrel.operators import topk

    monkeypatch.setattr(topk, "SORTED_ROWS", 10)
    monkeypatch.setattr(topk, "SKETCH_ACCURACY", 20)
    df = spark.range(3000).selectExpr("id", f"{values} AS total")
    order = [F.col("total").desc_nulls_last(), F.col("id").asc()]
    for buckets in (2, 40, 1000):
        expected = df.withColumn("b", F.ntile(buckets).over(Window.orderBy(*order))).where("b = 1").select("id").collect()
        got = topk.first_bucket(df, buckets, "total", [F.col("id").asc()]).select("id").collect()
        assert sorted(r.id for r in got) == sorted(r.id for r in expected)
