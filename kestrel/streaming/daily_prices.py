"""Daily price range and average of each security, kept current while tick files land.

Files land late, and some are sent again under a new name (``X-resend.csv`` for ``X.csv``), perhaps before
the first one arrives. Each micro-batch therefore appends to a log only those lines that change what is
known: a line seen for the first time, or one of an original file that takes the place of a line
known from a resend. The daily table is the sum of that log: every tick adds its price once, and a replaced tick takes
its price away again. Prices are counted rather than kept as running extremes, so that they can be taken back exactly.

A micro-batch writes its log folder once and compares itself only with earlier folders, so a stop or a
replay counts nothing twice, and no batch rewrites what earlier ones wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sinks.versioned import claim
from kestrel.streaming.files import read_batch_log, run_to_completion, write_batch_once
from kestrel.streaming.ticks import decimal_price, whole_number

TICK = "struct<securityid:string,price:string,price_date:string,currency:string>"
LOG_SCHEMA = f"batch bigint, file string, line_no int, resends int, tick {TICK}, replaced {TICK}"
RESENT = r"(-resend)+\.csv$"
DAY = ["security_id", "price_date", "currency"]


def best_lines(ticks: DataFrame) -> DataFrame:
    """One row per line of an original file: the line itself or, where it has not landed, its first resend."""
    resends = F.regexp_count(F.regexp_extract("source_file", RESENT, 0), F.lit("-resend"))
    named = ticks.select(F.regexp_replace("source_file", RESENT, ".csv").alias("file"), "line_no", resends.alias("resends"),
                         F.struct("securityid", "price", "price_date", "currency").alias("tick"))
    return named.groupBy("file", "line_no").agg(F.min(F.struct("resends", "tick")).alias("best")).select(
        "file", "line_no", "best.resends", "best.tick")


def log_new_lines(batch: DataFrame, batch_id: int, log: str) -> None:
    """Append the lines of one micro-batch that are new, or better than what earlier batches logged."""
    lines = best_lines(batch)
    earlier = read_batch_log(batch.sparkSession, log, LOG_SCHEMA).where(F.col("batch") < batch_id)
    known = (earlier.join(lines.select("file").distinct(), "file", "left_semi").groupBy("file", "line_no")
             .agg(F.min(F.struct("resends", "tick")).alias("known")))
    news = lines.join(known, ["file", "line_no"], "left").where(
        F.col("known").isNull() | (F.col("resends") < F.col("known.resends")))
    write_batch_once(news.select(F.lit(batch_id).cast("bigint").alias("batch"), "file", "line_no", "resends", "tick",
                                 F.col("known.tick").alias("replaced")), log, batch_id)


def daily_prices(spark: SparkSession, log: str) -> DataFrame:
    """The daily table as of the last complete micro-batch: security_id, price_date, currency, ticks, low_price,
    high_price, avg_price. Lines whose id is no whole number or whose price is no number are left out."""
    rows = read_batch_log(spark, log, LOG_SCHEMA)
    counted = rows.select(F.col("tick").alias("t"), F.lit(1).alias("n")).unionByName(
        rows.where("replaced IS NOT NULL").select(F.col("replaced").alias("t"), F.lit(-1).alias("n")))
    prices = counted.select(whole_number("t.securityid").alias("security_id"), "t.price_date", "t.currency",
                            decimal_price("t.price").alias("price"), "n")
    prices = (prices.where("security_id IS NOT NULL AND price IS NOT NULL")
              .groupBy(*DAY, "price").agg(F.sum("n").alias("n")).where("n > 0"))
    return prices.groupBy(*DAY).agg(
        F.sum("n").alias("ticks"), F.min("price").alias("low_price"), F.max("price").alias("high_price"),
        (F.sum(F.col("price") * F.col("n")).cast("double") / F.sum("n")).alias("avg_price"))


def keep_daily_prices(ticks: DataFrame, log: str, checkpoint: str) -> DataFrame:
    """Work off the landed files of the stream ``ticks`` (source_file, line_no, securityid, price, price_date,
    currency) and return the daily table. Run it again when more has landed, or after a stop."""
    claim(ticks.sparkSession, log, checkpoint)
    query = (ticks.writeStream.foreachBatch(lambda batch, batch_id: log_new_lines(batch, batch_id, log))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).queryName("daily_prices").start())
    run_to_completion(query)
    return daily_prices(ticks.sparkSession, log)
