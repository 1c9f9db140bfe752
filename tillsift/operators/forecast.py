"""Expected units per item and day, from each item's recent daily sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.operators.reports import PLACEHOLDER

HORIZON = 28
# A day weighs this much of the day after it, so the last week weighs about half.
DAILY_WEIGHT = 0.9


def daily_units(sales: DataFrame) -> DataFrame:
    """Units per known item and day; days without a sale have no row and mean 0."""
    known = sales.filter(F.col("transaction_date").isNotNull() & (F.col("item") != PLACEHOLDER))
    return known.groupBy("item", "transaction_date").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))


def expected_units(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Each item's weighted mean of daily units over all days from ``first`` to ``last``."""
    weight = F.pow(F.lit(DAILY_WEIGHT), F.datediff(F.lit(last), "transaction_date"))
    whole = (1 - DAILY_WEIGHT ** ((last - first).days + 1)) / (1 - DAILY_WEIGHT)
    past = days.filter(F.col("transaction_date") <= F.lit(last))
    return past.groupBy("item").agg(F.greatest(F.sum(F.col("units") * weight) / whole, F.lit(0.0)).alias("units"))


def _each_day(items: DataFrame, start: dt.date) -> DataFrame:
    days = F.sequence(F.lit(start), F.lit(start + dt.timedelta(HORIZON - 1)))
    return items.withColumn("transaction_date", F.explode(days))


def forecast_units(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Expected units of every item for each of the 28 days after ``last``."""
    return _each_day(expected_units(days, first, last), last + dt.timedelta(1)).select("item", "transaction_date", "units")


def held_out_errors(days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per item, the absolute errors over the latest 28 days of a forecast learned before them.

    ``plain_error`` is that of the mean of the 28 days before.
    """
    cut = last - dt.timedelta(HORIZON)
    before = F.col("transaction_date").between(F.lit(cut - dt.timedelta(HORIZON - 1)), F.lit(cut))
    plain = days.groupBy("item").agg((F.coalesce(F.sum(F.when(before, F.col("units"))), F.lit(0)) / HORIZON).alias("plain"))
    guesses = plain.join(expected_units(days, first, cut).withColumnRenamed("units", "expected"), "item", "left")
    compared = _each_day(guesses, cut + dt.timedelta(1)).join(days, ["item", "transaction_date"], "left").fillna(0, ["units", "expected"])
    error = lambda guess: F.sum(F.abs(F.col("units") - F.col(guess)))
    return compared.groupBy("item").agg(error("expected").alias("error"), error("plain").alias("plain_error"))
