"""Learned repairs, column dependencies and reports against brute force and hand-written rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tillsift.operators import cleaning, dependencies, probable
from tillsift.plans import cleaning as cleaning_jobs
from tillsift.sources.tables import SALES_COLUMNS

SALES = ", ".join(f"{c} string" for c in SALES_COLUMNS)


def brute_dependencies(rows, columns, most):
    found = {}
    for size in range(1, len(columns)):
        for determinant in combinations(range(len(columns)), size):
            for dependent in set(range(len(columns))) - set(determinant):
                if any(set(d) < set(determinant) for d, other in found if other == dependent):
                    continue
                groups = {}
                for row in rows:
                    if all(row[c] is not None for c in (*determinant, dependent)):
                        groups.setdefault(tuple(row[c] for c in determinant), Counter())[row[dependent]] += 1
                total = sum(g.total() for g in groups.values())
                error = 1 - sum(max(g.values()) for g in groups.values()) / total if total else 1
                if error <= most + 1e-12:
                    found[determinant, dependent] = (total, round(error, 9))
    return {(", ".join(columns[c] for c in d), columns[other]): v for (d, other), v in found.items()}


def test_dependencies_equal_brute_force(spark):
    rows = []
    for i in range(400):
        a, b = i * 7 % 5, i * 11 % 8
        rows.append((a, b, None if i % 13 == 0 else a * 2 + (i % 97 == 1), None if i % 6 else a + b, f"v{(a * b) % 3}"))
    columns = ["a", "b", "c", "d", "e"]
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e string").withColumn("nothing", F.lit(None).cast("string"))
    got = dependencies.column_dependencies(table, [*columns, "nothing"], 0.02).collect()
    assert {(r["determinant"], r["dependent"]): (r["rows"], round(r["error"], 9)) for r in got} == brute_dependencies(rows, columns, 0.02)
    assert len(got) == len(set(got)) > 3
    assert dependencies.column_dependencies(table.limit(0), columns).count() == 0


def test_repairs_of_blanked_cells_are_as_good_as_a_plain_guess(spark, sf001):
    rows = cleaning_jobs._exact_rows(spark, sf001).select("transaction_id", *[F.col(c).cast("decimal(10,2)").alias(c) if c != "item" else c for c in probable.CELLS]).cache()
    test = probable.blanked(rows, 0.15, seed=3).collect()
    assert len(test) >= 1000
    hidden = {r["transaction_id"] for r in test}
    guesses: dict[tuple, Counter] = {}
    for r in rows.dropna().collect():
        if r["transaction_id"] not in hidden:
            cells = tuple(r)[1:]
            for mask in range(8):
                seen = tuple(None if at < 3 and mask >> at & 1 else c for at, c in enumerate(cells))
                guesses.setdefault(seen, Counter())[cells[:3]] += 1
    plain = sum(bool(g := guesses.get(tuple(r)[1:5])) and g.most_common(1)[0][0] == tuple(r["truth"]) for r in test) / len(test)
    measured = probable.measure_repairs(rows, 0.15, seed=3).first()
    assert measured["rows"] == len(test)
    assert measured["right"] >= 0.95 * plain > 0.5
    assert abs(measured["probability"] - measured["right"]) < 0.05


def test_most_probable_values(spark):
    cells = "transaction_id string, item string, quantity decimal(10,2), price_per_unit decimal(10,2), total_spent decimal(10,2)"
    d = Decimal
    full = [("x", "Tea", d(2), d("1.5"), d(3))] * 6 + [("x", "Cake", d(1), d(3), d(3))] * 2 + [("x", "Cake", d(2), d(3), d(6))]
    gaps = [("a", None, None, None, d(3)), ("b", "Cake", None, None, None), ("c", None, d(2), d(3), None), ("d", "Bun", None, None, None), ("e", None, None, None, None)]
    table = spark.createDataFrame(full + gaps, cells)
    got = {r["transaction_id"]: tuple(r)[1:] for r in probable.fill_most_probable(table, probable.learn_combinations(table)).collect()}
    assert got["x"][-1] == 1.0
    assert got["a"][:4] == ("Tea", d(2), d("1.5"), d(3)) and 0.7 < got["a"][4] < 0.8
    assert got["b"][:4] == ("Cake", d(1), d(3), d(3)) and got["c"][:4] == ("Cake", d(2), d(3), d(6))
    assert got["d"][:4] == ("Bun", d(2), d("1.5"), d(3)) and got["e"][:4] == ("Tea", d(2), d("1.5"), d(3))
    # Without a single complete row each column's own values are all there is.
    sparse = spark.createDataFrame([("a", "Tea", None, None, None), ("b", None, d(2), None, None)], cells)
    alone = {r["transaction_id"]: tuple(r)[1:] for r in probable.fill_most_probable(sparse, probable.learn_combinations(sparse)).collect()}
    assert alone == {k: ("Tea", d(2), None, None, 0.0) for k in "ab"}


def test_change_report_and_invalid_cells(spark):
    # Made-up rows with one fault each.
    rows = [
        ("t1 ", "Tea", "2", "1.50", "3.0", "Cash", "In-store", "7/4/2023"),
        ("t2", " tea", "ERROR", "x", None, "unknown", "", "2/30/2023"),
        ("t3", "Cofee", "2.5", "1.5", "3", "c" * 21, "Takeaway", "2023-07-04"),
    ]
    table = spark.createDataFrame(rows, SALES)
    report = {r["column"]: (r["changed"], r["to_null"]) for r in cleaning.change_report(table).collect()}
    assert report == {
        "transaction_id": (1, 0), "item": (1, 0), "quantity": (1, 1), "price_per_unit": (0, 0), "total_spent": (0, 0),
        "payment_method": (1, 1), "location": (1, 1), "transaction_date": (0, 0), "*": (2, 1),
    }
    labels = spark.createDataFrame([("item", "Tea"), ("payment_method", "Cash"), ("location", "In-store"), ("location", "Takeaway")], "column_name string, label string")
    invalid = {tuple(r) for r in cleaning.quarantine_invalid_cells(table, labels).collect()}
    assert invalid == {
        ("t2", "price_per_unit", "amount", "x"), ("t2", "transaction_date", "date", "2/30/2023"), ("t3", "item", "label", "Cofee"),
        ("t3", "quantity", "quantity", "2.5"), ("t3", "payment_method", "too_long", "c" * 21), ("t3", "transaction_date", "date", "2023-07-04"),
    }


HEADER = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"


def deliveries(spark, *lines):
    """A made-up delivery of one file."""
    arrived = dt.datetime(2023, 7, 5)
    rows = [(1, "incoming/2023-07-04/store_1_pos.csv", arrived, at, line) for at, line in enumerate((HEADER, *lines), 1)]
    return spark.createDataFrame(rows, "delivery_id bigint, file_name string, arrived_at timestamp, line_no bigint, line string")
