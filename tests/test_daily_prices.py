"""Daily prices from made-up tick files that land late, twice, or after their own resend."""

import os

from kestrel.streaming.daily_prices import daily_prices, keep_daily_prices, log_new_lines

TICKS = "source_file string, line_no int, securityid string, price string, price_date string, currency string"
DAY = "2022-01-03"


def table(df):
    return sorted((r.security_id, r.currency or "", r.ticks, float(r.low_price), float(r.high_price), r.avg_price)
                  for r in df.collect())


def test_resends_and_late_files(spark, tmp_dir):
    def land(rows):
        spark.createDataFrame(rows, TICKS).coalesce(1).write.mode("append").parquet(os.path.join(tmp_dir, "drop"))
        stream = spark.readStream.schema(TICKS).parquet(os.path.join(tmp_dir, "drop"))
        return table(keep_daily_prices(stream, os.path.join(tmp_dir, "log"), os.path.join(tmp_dir, "ckpt")))

    resent = [("a-resend.csv", 2, "1", "9", DAY, "USD"), ("a-resend.csv", 3, "1", "100", DAY, "USD")]
    assert land(resent) == [(1, "USD", 2, 9.0, 100.0, 54.5)]
    # The original's line 2 takes the place of the resend's; its line 4 has no price and line 5 no currency.
    original = [("a.csv", 2, "1", "10", DAY, "USD"), ("a.csv", 4, "1", "N/A", DAY, "USD"), ("a.csv", 5, "1", "2.5", DAY, None),
                ("a.csv", 6, None, "2", DAY, "USD"), ("a.csv", 7, "x1", "2", DAY, "USD")]
    expected = [(1, "", 1, 2.5, 2.5, 2.5), (1, "USD", 2, 10.0, 100.0, 55.0)]
    assert land(original) == expected
    # A line of the original without a price keeps its resend out as well.
    assert land([("a-resend-resend.csv", n, "1", "1", DAY, "USD") for n in (2, 3, 4)]) == expected


def test_replayed_batch_counts_nothing_twice(spark, tmp_dir):
    log = os.path.join(tmp_dir, "log")
    first = spark.createDataFrame([("a.csv", 2, "1", "1", DAY, "USD")] * 2, TICKS)
    second = spark.createDataFrame([("b.csv", 2, "1", "3", DAY, "USD")], TICKS)
    for batch, rows in [(0, first), (1, second), (1, second), (0, first)]:
        log_new_lines(rows, batch, log)
    assert table(daily_prices(spark, log)) == [(1, "USD", 2, 1.0, 3.0, 2.0)]
    assert daily_prices(spark, os.path.join(tmp_dir, "none")).count() == 0
