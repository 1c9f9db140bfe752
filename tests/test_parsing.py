"""Parsing rules with expected values written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tillsift.functions import parse_mdy
from tillsift.functions.numbers import parse_decimal, round_quantity, to_cents
from tillsift.operators import cleaning, repair, reports
from tillsift.sources.sinks import publish_table

LINES = "delivery_id bigint, file_name string, arrived_at timestamp, line_no bigint, line string"
ARRIVED = dt.datetime(2023, 6, 28, tzinfo=dt.timezone.utc)


def _lines(spark, texts, delivery=1, name="incoming/2023-06-27/till_1.csv"):
    return spark.createDataFrame([(delivery, name, ARRIVED, n, t) for n, t in enumerate(texts, 1)], LINES)


def test_numbers_round_once_and_reject_line_breaks(spark):
    texts = ["2.499999999", "2.5", "0.004999999", "0.005", "2\n", "1e3", "9" * 40, None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(round_quantity(parse_decimal("t")), to_cents(parse_decimal("t"))).collect()
    cents = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert [tuple(r) for r in got] == [(2, cents("2.50")), (3, cents("2.50")), (0, cents("0.00")), (0, cents("0.01")), (None, None), (None, None), (None, None), (None, None)]
    assert df.limit(1).select(parse_mdy(F.lit("1/2/2023\n"))).first()[0] is None


def test_overflowing_product_leaves_the_total_missing(spark):
    df = spark.createDataFrame([(Decimal("9" * 20), Decimal("9" * 20), None)], "quantity decimal(28,8), price_per_unit decimal(28,8), total_spent decimal(28,8)")
    assert repair.impute_product(df).first()["total_spent"] is None


def test_large_vocabulary(spark):
    words = spark.range(12_000).select(F.lit("item").alias("column_name"), F.concat(F.lit("Label"), F.lpad(F.col("id").cast("string"), 12, "x")).alias("label"))
    df = spark.createDataFrame([(" labelxxxxxxx11999 ",), ("nothing",)], "item string")
    assert {r[0] for r in cleaning.standardize_labels(df, words, ["item"]).collect()} == {"Labelxxxxxxx11999", "nothing"}


def test_earlier_version_stays_readable(spark, tmp_path):
    first = publish_table(spark.range(2), str(tmp_path), "t")
    publish_table(spark.range(3), str(tmp_path), "t")
    assert first.count() == 2


def test_daily_anomalies_and_basket_mix(spark):
    day = dt.date(2023, 5, 1)
    totals = [(0, 10), (7, 20), (14, 12), (21, 100), (22, 5)]
    rows = [("Tea", "Cash", "Takeaway", day + dt.timedelta(d), Decimal(t)) for d, t in totals] + [("Unknown", "Cash", "Takeaway", None, Decimal(9))]
    df = spark.createDataFrame(rows, "item string, payment_method string, location string, transaction_date date, total_spent decimal(10,2)")
    got = {r["transaction_date"]: (r["expected"], r["hot"]) for r in reports.daily_anomalies(df).collect()}
    assert got == {day + dt.timedelta(7): (Decimal("10.000"), False), day + dt.timedelta(21): (Decimal("12.000"), True)}
    assert [tuple(r) for r in reports.item_basket_mix(df).collect()] == [("Tea", "Takeaway", "Cash", Decimal("147.00"), 100.0)]
