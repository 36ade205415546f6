from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from watchstats.functions.dates import parse_day, utc_day, week_start
from watchstats.functions.means import mean_is_below, rounded_mean, to_tenths


def test_rounded_mean_rounds_half_away_from_zero(spark):
    cases_df = spark.range(-50, 401).selectExpr(
        "id AS total", "explode(sequence(1L, 40L)) AS n"
    )
    means_df = cases_df.withColumn("rate", rounded_mean("total", "n")).withColumn(
        "t", to_tenths("rate")
    )
    for total, n, rate, tenths in means_df.collect():
        expected = (Decimal(total) / n).quantize(Decimal("0.1"), ROUND_HALF_UP)
        assert (rate, tenths) == (float(expected), expected * 10)


def test_mean_comparison_avoids_precision_loss_and_overflow(spark):
    large_value = 10**17
    input_df = spark.sql(
        f"SELECT {large_value} AS a, {large_value + 1} AS b, {large_value + 2} AS c"
    )
    result_df = input_df.select(
        mean_is_below("a", "b", "b", "c"), mean_is_below("a", "a", "b", "b")
    )
    assert tuple(result_df.first()) == (True, False)


def test_parse_day_accepts_only_valid_dates_in_exact_format(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-09",
        "2024-02-09 ",
        "2024-02-09\n",
        "2024-02-09T00",
        "2024",
        "",
    ]
    date_strings = ["2024-02-29", *invalid_dates, "0000-01-01", "٢024-02-09"]
    parsed = (
        spark.range(1).select(F.transform(F.lit(date_strings), parse_day)).first()[0]
    )
    assert parsed == [date(2024, 2, 29)] + [None] * (len(date_strings) - 1)


def test_day_and_week_boundaries_are_at_midnight_utc(spark):
    timestamps_df = spark.sql(
        """SELECT * FROM VALUES (TIMESTAMP '2024-02-04 23:59:59.999999Z'),
           (TIMESTAMP '2024-02-05 00:00:00Z'), (TIMESTAMP '1969-12-31 23:00:00Z') AS t(moment)"""
    )
    assert timestamps_df.select(
        utc_day("moment"), week_start(utc_day("moment"))
    ).collect() == [
        (date(2024, 2, 4), date(2024, 1, 29)),
        (date(2024, 2, 5), date(2024, 2, 5)),
        (date(1969, 12, 31), date(1969, 12, 29)),
    ]
