"""Finding when an item's daily sales moved to a lasting new level.

A series of days is divided into periods, each described by its median, so a
single hot day moves no level.  Dynamic programming over the days finds the
best division.  Spark adds up the sales first: what reaches a task's Python is
one row per item and day, however many sales there are.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsift.operators.forecast import daily_units

SHORTEST = 28
PENALTY_PERCENT = 5


def _deviations(units: list[int]) -> list[int]:
    """For each first part of ``units``, the sum of distances from that part's median."""
    low: list[int] = []  # the lower half, negated, so that its greatest comes first
    high: list[int] = []
    below = above = 0
    found = []
    for value in units:
        if len(low) == len(high):
            moved = heappushpop(high, value)
            above += value - moved
            heappush(low, -moved)
            below += moved
        else:
            moved = -heappushpop(low, -value)
            below += value - moved
            heappush(high, moved)
            above += moved
        found.append(above - below - low[0] * (len(low) - len(high)))
    return found


def best_periods(units: list[int], shortest: int = SHORTEST, penalty_percent: int = PENALTY_PERCENT) -> list[int]:
    """Where the periods of the best division of ``units`` start.

    The best division has the least sum of distances from its periods'
    medians, plus for each period ``penalty_percent`` of that sum for the
    undivided series.  Ties go to fewer periods, then to earlier starts.
    """
    days = len(units)
    penalty = penalty_percent * _deviations(units)[-1] if days else 0
    # For the days from each one on: total, number of periods, and where the second period starts.
    best: dict[int, tuple[int, int, int]] = {days: (0, 0, days)}
    for start in [*range(days - shortest, 0, -1), 0]:
        choices = []
        for end, deviation in enumerate(_deviations(units[start:]), start + 1):
            if end in best and (end - start >= shortest or days < shortest):
                total, periods, _ = best[end]
                choices.append((100 * deviation + penalty + total, periods + 1, end))
        if choices:
            best[start] = min(choices)
    starts, at = [], 0
    while at < days:
        starts.append(at)
        at = best[at][2]
    return starts


def _item_periods(series: pd.DataFrame, shortest: int, penalty_percent: int) -> pd.DataFrame:
    series = series.sort_values("transaction_date")
    units, days = series["units"].tolist(), series["transaction_date"].tolist()
    starts = best_periods(units, shortest, penalty_percent)
    rows = []
    for start, end in zip(starts, [*starts[1:], len(units)]):
        ranked = sorted(units[start:end])
        middle = ranked[(end - start - 1) // 2] + ranked[(end - start) // 2]
        rows.append((series["item"].iloc[0], days[start], days[end - 1], middle))
    return pd.DataFrame(rows, columns=["item", "first_day", "last_day", "twice_median"])


def item_level_shifts(sales: DataFrame, shortest: int = SHORTEST, penalty_percent: int = PENALTY_PERCENT) -> DataFrame:
    """Periods of steady daily units per known item, with the change from the period before.

    A series runs over the days on which anything was sold, from the item's
    first to its last sale; on days without one the item sold 0 units.
    """
    sold = daily_units(sales)
    open_days = sold.agg(F.sort_array(F.collect_set("transaction_date"))).scalar()  # no longer than the calendar
    spans = sold.groupBy("item").agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last"))
    days = spans.withColumn("open_days", open_days).select(
        "item", F.explode(F.filter("open_days", lambda day: day.between(F.col("first"), F.col("last")))).alias("transaction_date")
    )
    series = days.join(sold, ["item", "transaction_date"], "left").fillna(0, ["units"])
    periods = series.groupBy("item").applyInPandas(
        lambda one: _item_periods(one, shortest, penalty_percent), "item string, first_day date, last_day date, twice_median bigint"
    )
    median = (F.col("twice_median") / F.lit(2).cast("decimal(1,0)")).cast("decimal(20,1)")
    before = F.lag("median_units").over(Window.partitionBy("item").orderBy("first_day"))
    return periods.select("item", "first_day", "last_day", median.alias("median_units")).withColumn("change", (F.col("median_units") - before).cast("decimal(20,1)"))
