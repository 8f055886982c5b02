"""Ticket-sales warehouse: bulk load of the ticket tables, their constraint report,
and the sales queries (total on a date, top thousandth of events, top buyers).
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.topk import at_or_above_quantile, first_bucket, top_k
from kestrel.operators.validation import max_bytes, not_null, violation_report
from kestrel.sources.delimited import read_delimited
from kestrel.sources.tables import read_table
from kestrel.sources.warehouse_load import load_table, parse_timestamp

LIKES = ["likesports", "liketheatre", "likeconcerts", "likejazz", "likeclassical", "likeopera",
         "likerock", "likevegas", "likebroadway", "likemusicals"]

USERS_SCHEMA = T.StructType(
    [T.StructField("userid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in
       ("username", "firstname", "lastname", "city", "state", "email", "phone")]
    + [T.StructField(c, T.BooleanType()) for c in LIKES]
)

EVENTS_SCHEMA = T.StructType([
    T.StructField("eventid", T.LongType()),
    T.StructField("venueid", T.ShortType()),
    T.StructField("catid", T.ShortType()),
    T.StructField("dateid", T.ShortType()),
    T.StructField("eventname", T.StringType()),
    T.StructField("starttime", T.StringType()),
])

DATES_SCHEMA = T.StructType([
    T.StructField("dateid", T.ShortType()),
    T.StructField("caldate", T.DateType()),
    T.StructField("day", T.StringType()),
    T.StructField("week", T.ShortType()),
    T.StructField("month", T.StringType()),
    T.StructField("qtr", T.StringType()),
    T.StructField("year", T.ShortType()),
    T.StructField("holiday", T.BooleanType()),
])

SALES_SCHEMA = T.StructType([
    T.StructField("salesid", T.LongType()),
    T.StructField("listid", T.LongType()),
    T.StructField("sellerid", T.LongType()),
    T.StructField("buyerid", T.LongType()),
    T.StructField("eventid", T.LongType()),
    T.StructField("dateid", T.ShortType()),
    T.StructField("qtysold", T.ShortType()),
    T.StructField("pricepaid", T.DecimalType(8, 2)),
    T.StructField("commission", T.DecimalType(8, 2)),
    T.StructField("saletime", T.StringType()),
])

VENUES_SCHEMA = T.StructType([
    T.StructField("venueid", T.ShortType()),
    T.StructField("venuename", T.StringType()),
    T.StructField("venuecity", T.StringType()),
    T.StructField("venuestate", T.StringType()),
    T.StructField("venueseats", T.IntegerType()),
])

CATEGORIES_SCHEMA = T.StructType([
    T.StructField("catid", T.ShortType()),
    T.StructField("catgroup", T.StringType()),
    T.StructField("catname", T.StringType()),
    T.StructField("catdesc", T.StringType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listid", T.LongType()),
    T.StructField("sellerid", T.LongType()),
    T.StructField("eventid", T.LongType()),
    T.StructField("dateid", T.ShortType()),
    T.StructField("numtickets", T.ShortType()),
    T.StructField("priceperticket", T.DecimalType(8, 2)),
    T.StructField("totalprice", T.DecimalType(8, 2)),
    T.StructField("listtime", T.StringType()),
])

# Rules of the tables loaded by ``load_listings``.
LISTING_RULES = {
    "venue": not_null("venueid") + max_bytes(venuename=100, venuecity=30, venuestate=2),
    "category": not_null("catid") + max_bytes(catgroup=10, catname=10, catdesc=50),
    "listing": not_null("listid", "sellerid", "eventid", "dateid", "numtickets"),
}

# Timestamp formats of the event file (ISO) and of the sales file (month first, 24-hour clock).
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SALE_TIME_FORMAT = "M/d/yyyy HH:mm:ss"

# NOT NULL and byte-width rules of the ticket tables.
TICKET_RULES = {
    "ticket_sales": not_null("salesid", "listid", "sellerid", "buyerid", "eventid", "dateid", "qtysold"),
    "ticket_events": not_null("eventid", "venueid", "catid", "dateid") + max_bytes(eventname=200),
    "ticket_users": not_null("userid") + max_bytes(
        username=8, firstname=30, lastname=30, city=30, state=2, email=100, phone=14),
    "ticket_dates": not_null("dateid", "caldate", "day", "week", "month", "qtr", "year")
    + max_bytes(day=3, month=5, qtr=5),
}


def constraint_report(tables: dict[str, DataFrame], rules: dict | None = None) -> DataFrame:
    """Violations per rule and table, zero counts included."""
    rules = rules or TICKET_RULES
    report = None
    for name, df in tables.items():
        part = violation_report(df, name, rules[name])
        report = part if report is None else report.unionByName(part)
    return report


def ticket_constraint_check_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Constraint report over the four ticket tables in ``folder``."""
    return constraint_report({name: read_table(spark, folder, name) for name in TICKET_RULES})


def total_sales_on_date(sales: DataFrame, dates: DataFrame, day: str = "2008-01-05") -> DataFrame:
    """Tickets sold on one calendar date; one row, NULL when nothing sold."""
    target = datetime.date.fromisoformat(day)
    day_ids = dates.where(F.col("caldate") == F.lit(target)).select("dateid")
    return sales.join(day_ids, "dateid").agg(F.sum("qtysold").cast("bigint").alias("total_quantity"))


def event_totals(sales: DataFrame) -> DataFrame:
    """Gross sales per event; NULL prices are ignored, an event of only NULL prices totals NULL."""
    return sales.groupBy("eventid").agg(F.sum("pricepaid").alias("total_price"))


def top_permille_events(sales: DataFrame, events: DataFrame, buckets: int = 1000) -> DataFrame:
    """Events of bucket 1 of ``buckets`` by gross sales, cut before the name join."""
    top = first_bucket(event_totals(sales), buckets, "total_price", [F.col("eventid").asc()])
    return (top.join(events.select("eventid", "eventname"), "eventid")
            .select("eventname", "total_price")
            .orderBy(F.col("total_price").desc_nulls_last()))


def approx_top_permille_events(sales: DataFrame, events: DataFrame, quantile: float = 0.999,
                               accuracy: int = 100_000) -> DataFrame:
    """Events whose gross sales reach an approximate ``quantile`` cutoff; no global sort."""
    kept = at_or_above_quantile(event_totals(sales), "total_price", quantile, accuracy)
    return kept.join(events.select("eventid", "eventname"), "eventid").select(
        "eventid", "eventname", "total_price")


def top_buyers(sales: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` buyers with the largest quantities (ties by buyerid), cut before the name join."""
    totals = sales.groupBy("buyerid").agg(F.sum("qtysold").cast("bigint").alias("total_quantity"))
    top = top_k(totals, k, [F.col("total_quantity").desc(), F.col("buyerid").asc()])
    names = users.select(F.col("userid").alias("buyerid"), "firstname", "lastname")
    return (top.join(names, "buyerid")
            .select("firstname", "lastname", "total_quantity")
            .orderBy(F.col("total_quantity").desc()))


def total_sales_on_date_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return total_sales_on_date(read_table(spark, folder, "ticket_sales"),
                               read_table(spark, folder, "ticket_dates"))


def top_permille_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_permille_events(read_table(spark, folder, "ticket_sales"),
                               read_table(spark, folder, "ticket_events"))


def approx_top_permille_events_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_permille_events(read_table(spark, folder, "ticket_sales"),
                                      read_table(spark, folder, "ticket_events"))


def top_buyers_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return top_buyers(read_table(spark, folder, "ticket_sales"),
                      read_table(spark, folder, "ticket_users"))


def bulk_load_tickets(spark: SparkSession, files: dict[str, str], dest: str,
                      on_violation: str = "report", database: str | None = None) -> dict[str, DataFrame]:
    """Load users, event and date (pipe-separated) and sales (tab-separated) text files.

    ``files`` maps users, event, date and sales to their paths. Each table is
    checked and then replaced under ``dest/<table>``. By default every line is loaded and
    the violations of each rule are counted in ``dest/_violations/<table>``. Event start times are ISO
    text, sale times month-first; an unparsable timestamp fails the load. A missing
    holiday loads as false. With ``database`` the tables are also registered there as
    users, event, date and sales.
    """
    sources = {
        "users": read_delimited(spark, files["users"], USERS_SCHEMA, "|"),
        "event": read_delimited(spark, files["event"], EVENTS_SCHEMA, "|").withColumn(
            "starttime", parse_timestamp("starttime", EVENT_TIME_FORMAT)),
        "date": read_delimited(spark, files["date"], DATES_SCHEMA, "|"),
        "sales": read_delimited(spark, files["sales"], SALES_SCHEMA, "\t").withColumn(
            "saletime", parse_timestamp("saletime", SALE_TIME_FORMAT)),
    }
    rules = {"users": TICKET_RULES["ticket_users"], "event": TICKET_RULES["ticket_events"],
             "date": TICKET_RULES["ticket_dates"], "sales": TICKET_RULES["ticket_sales"]}
    defaults = {"date": {"holiday": False}}
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return {
        name: load_table(df, f"{dest}/{name}", name, rules[name], on_violation,
                         f"{dest}/_violations/{name}", defaults=defaults.get(name),
                         catalog_table=f"{database}.{name}" if database else None)
        for name, df in sources.items()
    }


def load_listings(spark: SparkSession, files: dict[str, str], dest: str,
                  database: str | None = None) -> dict[str, DataFrame]:
    """Load the venue, category and listing tables from pipe-separated text files.

    Every line becomes one row of a table that replaces the earlier one. Values wider than
    their column and missing keys are loaded as they are and counted in
    ``dest/_violations/<table>``; a number or time that does not parse fails the load.
    """
    sources = {
        "venue": read_delimited(spark, files["venue"], VENUES_SCHEMA, "|"),
        "category": read_delimited(spark, files["category"], CATEGORIES_SCHEMA, "|"),
        "listing": read_delimited(spark, files["listing"], LISTINGS_SCHEMA, "|").withColumn(
            "listtime", parse_timestamp("listtime", EVENT_TIME_FORMAT)),
    }
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    return {name: load_table(df, f"{dest}/{name}", name, LISTING_RULES[name], "report", f"{dest}/_violations/{name}",
                             catalog_table=f"{database}.{name}" if database else None)
            for name, df in sources.items()}


def event_sell_through(events: DataFrame, listings: DataFrame, sales: DataFrame,
                       venues: DataFrame, categories: DataFrame) -> DataFrame:
    """Per event: tickets offered and sold, gross sales and the share sold, with venue and category names.

    Listings and sales are summed per event before they meet the events, so a popular
    event's rows are combined in the tasks that read them.
    """
    listed = listings.groupBy("eventid").agg(F.sum("numtickets").cast("bigint").alias("listed"))
    sold = sales.groupBy("eventid").agg(F.sum("qtysold").cast("bigint").alias("sold"),
                                        F.sum("pricepaid").cast("decimal(18,2)").alias("gross"))
    named = (events.join(venues.select("venueid", "venuename"), "venueid", "left")
             .join(categories.select("catid", "catname"), "catid", "left")
             .join(listed, "eventid", "left").join(sold, "eventid", "left"))
    offered, bought = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("listed", "sold"))
    return named.select("eventid", "eventname", "venuename", "catname", offered.alias("tickets_listed"),
                        bought.alias("tickets_sold"), "gross",
                        F.when(offered > 0, bought.cast("double") / offered).alias("sold_share"))


def event_sell_through_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    return event_sell_through(*[read_table(spark, folder, f"ticket_{name}") for name in
                                ("events", "listings", "sales", "venues", "categories")])


TOTAL_SALES_ON_DATE_SQL = """
SELECT CAST(sum(s.qtysold) AS BIGINT) AS total_quantity
FROM ticket_sales s JOIN ticket_dates d ON d.dateid = s.dateid
WHERE d.caldate = DATE '2008-01-05'
"""

TOP_PERMILLE_EVENTS_SQL = """
WITH totals AS (SELECT eventid, sum(pricepaid) AS total_price FROM ticket_sales GROUP BY eventid),
ranked AS (SELECT *, row_number() OVER (ORDER BY total_price DESC NULLS LAST, eventid) AS rn,
                  count(*) OVER () AS n FROM totals)
SELECT e.eventname, CAST(r.total_price AS DECIMAL(18, 2)) AS total_price
FROM ranked r JOIN ticket_events e ON e.eventid = r.eventid
WHERE r.rn <= ceil(r.n / 1000.0)
ORDER BY r.total_price DESC NULLS LAST
"""

TOP_BUYERS_SQL = """
WITH totals AS (SELECT buyerid, CAST(sum(qtysold) AS BIGINT) AS total_quantity
                FROM ticket_sales GROUP BY buyerid
                ORDER BY total_quantity DESC, buyerid LIMIT 10)
SELECT u.firstname, u.lastname, t.total_quantity
FROM totals t JOIN ticket_users u ON u.userid = t.buyerid
ORDER BY t.total_quantity DESC
"""

_RULE_ROWS = ",\n".join(
    f"('{table}', '{r.column}', '{r.rule}', {r.limit_bytes if r.limit_bytes is not None else 'NULL'}, "
    + (f"(SELECT count(*) FROM {table} WHERE {r.column} IS NULL)" if r.rule == "not_null" else
       f"(SELECT count(*) FROM {table} WHERE octet_length(encode({r.column})) > {r.limit_bytes})")
    + ")"
    for table, rules in TICKET_RULES.items() for r in rules
)

TICKET_CONSTRAINT_CHECK_SQL = f"""
SELECT table_name, column_name, rule, CAST(limit_bytes AS INTEGER) AS limit_bytes,
       CAST(violations AS BIGINT) AS violations
FROM (VALUES {_RULE_ROWS}) AS t(table_name, column_name, rule, limit_bytes, violations)
"""

TICKET_BULK_LOAD_SQL = """
SELECT salesid, listid, sellerid, buyerid, eventid, dateid, qtysold, pricepaid, commission,
       strptime(saletime, '%m/%d/%Y %H:%M:%S') AS saletime
FROM ticket_sales
"""

EVENT_SELL_THROUGH_SQL = """
WITH listed AS (SELECT eventid, sum(numtickets) AS n FROM ticket_listings GROUP BY eventid),
sold AS (SELECT eventid, sum(qtysold) AS n, sum(pricepaid) AS gross FROM ticket_sales GROUP BY eventid)
SELECT e.eventid, e.eventname, v.venuename, c.catname, CAST(coalesce(l.n, 0) AS BIGINT) AS tickets_listed,
       CAST(coalesce(s.n, 0) AS BIGINT) AS tickets_sold, CAST(s.gross AS DECIMAL(18, 2)) AS gross,
       CASE WHEN l.n > 0 THEN CAST(coalesce(s.n, 0) AS DOUBLE) / CAST(l.n AS DOUBLE) END AS sold_share
FROM ticket_events e LEFT JOIN ticket_venues v ON v.venueid = e.venueid
LEFT JOIN ticket_categories c ON c.catid = e.catid
LEFT JOIN listed l ON l.eventid = e.eventid LEFT JOIN sold s ON s.eventid = e.eventid
"""
