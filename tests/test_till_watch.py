"""Alerts for silent tills, restated revenue and level shifts, against brute force and hand-written rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations
from statistics import median
from tillsift.operators.level_shifts import best_periods, item_level_shifts
from tillsift.streaming.silences import TillWatch

START = dt.datetime(2023, 5, 1, 6, tzinfo=dt.timezone.utc)


def _arrivals(spark, hours):
    return spark.createDataFrame([(f"in/{till}", START + dt.timedelta(hours=h)) for till, h in hours], "file_name string, arrived_at timestamp")


def _raised(watch, spark):
    hour = lambda moment: None if moment is None else round((moment.astimezone(dt.timezone.utc) - START).total_seconds() / 3600)
    return sorted((r["till"], hour(r["last_arrival"]), hour(r["alert_at"]), hour(r["resumed_at"])) for r in watch.alerts(spark).collect())


def test_alert_is_raised_while_the_till_is_silent(spark, tmp_path):
    watch = TillWatch(str(tmp_path / "watch"))
    watch.process(_arrivals(spark, [("a", 0), ("a", 0), ("b", 0), ("b", 30)]), 0)
    assert _raised(watch, spark) == []
    batch = _arrivals(spark, [("b", 48)])
    watch.process(batch, 1)
    watch.process(batch, 1)  # again, as after a crash before its commit
    assert _raised(watch, spark) == [("a", 0, 48, None)]
    watch.process(_arrivals(spark, [("b", 96), ("a", 200)]), 2)
    assert _raised(watch, spark) == [("a", 0, 48, 200), ("b", 96, 144, None)]
    watch.process(_arrivals(spark, []), 3)
    watch.process(_arrivals(spark, [("a", 40)]), 4)  # turns up late: the first silence was none
    assert _raised(watch, spark) == [("a", 40, 88, 200), ("b", 96, 144, None)]


def _brute_periods(units, shortest, percent):
    away = lambda part: sum(abs(u - median(part)) for u in part)
    penalty, best = percent * away(units), None
    for cuts in range(len(units) // shortest + 1):
        for inner in combinations(range(1, len(units)), cuts):
            starts = [0, *inner]
            parts = [units[a:b] for a, b in zip(starts, [*inner, len(units)])]
            if not cuts or min(map(len, parts)) >= shortest:
                found = (100 * sum(map(away, parts)) + penalty * len(parts), len(parts), starts)
                best = min(best or found, found)
    return best[2]


def test_periods_equal_brute_force():
    chance = random.Random(4)
    for _ in range(300):
        units = [chance.randrange(6) + 5 * (chance.random() < 0.1) for _ in range(chance.randrange(1, 12))]
        assert best_periods(units, 3, 5) == _brute_periods(units, 3, 5)
    assert best_periods([]) == []
    assert best_periods([5] * 40 + [90] + [5] * 40 + [12] * 30) == [0, 81]


def test_level_shift_between_open_days(spark):
    day = lambda n: dt.date(2023, 1, 1) + dt.timedelta(n)
    rows = [("Tea", day(n), 2 if n < 3 else 9) for n in range(7) if n != 5] + [("Juice", day(5), None), ("Unknown", day(9), 1), ("Tea", None, 4)]
    found = item_level_shifts(spark.createDataFrame(rows, "item string, transaction_date date, quantity int"), 3).collect()
    tenth = lambda x: None if x is None else Decimal(x).quantize(Decimal("0.1"))
    # On the day that only Juice was sold, Tea sold nothing.
    assert sorted(map(tuple, found)) == [("Juice", day(5), day(5), tenth(0), None), ("Tea", day(0), day(2), tenth(2), None), ("Tea", day(3), day(6), tenth(9), tenth(7))]
    assert item_level_shifts(spark.createDataFrame([], "item string, transaction_date date, quantity int")).count() == 0
