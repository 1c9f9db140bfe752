"""Jobs without an exact SQL statement, checked against brute force, laws or held-out accuracy."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tillsift.operators import cleaning, repair
from tillsift.operators.prediction import fit_item_model, score
from tillsift.plans import cleaning as cleaning_jobs
from tillsift.plans import raw_jobs, report_jobs
from tillsift.session import work_root
from tillsift.sources.sinks import PublishRefused, live_table, publish_table
from tillsift.sources.tables import published_sales


def test_approx_profile_within_five_percent(spark, sf001):
    exact = {r["column"]: r["distinct_values"] for r in raw_jobs.column_profile(spark, sf001).collect()}
    approx = raw_jobs.approx_column_profile(spark, sf001).collect()
    assert {r["column"] for r in approx} == set(exact)
    for r in approx:
        assert abs(r["approx_distinct"] - exact[r["column"]]) <= 0.05 * exact[r["column"]]


def test_column_profile_matches_brute_force(spark, sf001):
    con = duck(sf001)
    rows = con.execute("SELECT * FROM sales_export_raw").fetchall()
    cols = [d[0] for d in con.description]
    got = {r["column"]: r for r in raw_jobs.column_profile(spark, sf001).collect()}
    for i, c in enumerate(cols):
        vals = [r[i] for r in rows]
        present = [v for v in vals if v is not None]
        assert got[c]["rows"] == len(vals)
        assert got[c]["nulls"] == len(vals) - len(present)
        assert got[c]["sentinels"] == sum(v.strip(" ").lower() in ("", "error", "unknown") for v in present)
        assert got[c]["padded"] == sum(v != v.strip(" ") for v in present)
        assert got[c]["distinct_values"] == len(set(present))
        assert got[c]["max_length"] == max(len(v) for v in present)


def test_quantiles_within_rank_window(spark, sf001):
    con = duck(sf001)
    got = report_jobs.approx_total_quantiles(spark, sf001).collect()
    assert got
    for r in got:
        vals = sorted(
            v for (v,) in con.execute(
                "SELECT total_spent FROM sales_published WHERE item = ? AND total_spent IS NOT NULL", [r["item"]]
            ).fetchall()
        )
        n = len(vals)
        assert r["n"] == n
        for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert any(abs(k - p * n) <= 0.01 * n + 1 for k in ranks), (r["item"], name)


def test_item_model_beats_majority_on_held_out_rows(spark, sf001):
    known = published_sales(spark, sf001).filter(F.col("item") != "Unknown")
    train, test = known.randomSplit([0.8, 0.2], seed=11)
    model = fit_item_model(train)
    scored = score(model, test)
    acc = scored.agg(F.avg((F.col("predicted_item") == F.col("item")).cast("double"))).first()[0]
    majority = test.groupBy("item").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > majority + 0.2


def test_predict_missing_item_covers_every_unknown_row(spark, sf001):
    out = report_jobs.predict_missing_item(spark, sf001)
    unknown = published_sales(spark, sf001).filter(F.col("item") == "Unknown").count()
    assert out.count() == unknown
    assert out.filter(F.col("predicted_item").isNull() | (F.col("predicted_item") == "Unknown")).count() == 0


def test_fixpoint_is_stable(spark, sf001):
    out = cleaning_jobs.repair_to_fixpoint(spark, sf001)
    passes = {r["passes"] for r in out.select("passes").distinct().collect()}
    assert len(passes) == 1 and passes.pop() >= 1
    single = cleaning_jobs.clean_sales(
        raw_jobs.raw_sales(spark, sf001),
        raw_jobs.canonical_vocabulary(spark, sf001),
        "complete",
        raw_jobs.menu(spark, sf001),
    )
    nulls = lambda df: df.filter(F.col("quantity").isNull() | F.col("price_per_unit").isNull() | F.col("total_spent").isNull()).count()
    assert nulls(out) <= nulls(single)
    assert out.count() == single.count()


def test_publish_refuses_repeated_keys(spark, tmp_path):
    root = str(tmp_path)
    good = spark.createDataFrame([("T1", "Tea"), ("T2", "Cake")], "transaction_id string, item string")
    from tillsift.plans.prepared import sales_audit

    first = publish_table(good, root, "t", audit=sales_audit)
    assert first.count() == 2
    bad = spark.createDataFrame([("T1", "Tea"), ("T1", "Cake"), (None, "Cookie")], "transaction_id string, item string")
    with pytest.raises(PublishRefused) as err:
        publish_table(bad, root, "t", audit=sales_audit)
    assert err.value.problems == 2
    assert sorted(r["transaction_id"] for r in live_table(spark, root, "t").collect()) == ["T1", "T2"]


def test_correct_typos_on_odd_labels(spark):
    vocab = {"item": ["Coffee", "Cookie", "Tea", "Cake"], "payment_method": ["Cash"], "location": ["Takeaway"]}
    # Made-up labels for the test: typos, ties, padding, sentinels and junk.
    rows = [
        ("Cofee", "Csh", "Take away"),
        ("  coffee ", "CASH", "takeawy"),
        ("Cake", "Cashh", "\tTakeaway"),
        ("Cae", None, "ERROR"),
        ("Tee", "", "x" * 40),
        ("Cooke", "cash  ", "Takeaway "),
    ]
    df = spark.createDataFrame(rows, "item string, payment_method string, location string")
    labels = spark.createDataFrame([(c, x) for c, words in vocab.items() for x in words], "column_name string, label string")
    got = [tuple(r) for r in cleaning.correct_typos(df, labels).collect()]

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    def fix(v, labels):
        if v is None:
            return None
        k = v.strip(" ").lower()
        for lab in labels:
            if lab.lower() == k:
                return lab
        d = {lab: lev(k, lab.lower()) for lab in labels}
        best = min(d.values())
        near = [lab for lab, x in d.items() if x == best and x <= 2]
        return near[0] if len(near) == 1 else v

    want = [tuple(fix(v, vocab[c]) for v, c in zip(r, ("item", "payment_method", "location"))) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_repair_fills_only_missing_cells(spark, sf001):
    typed = cleaning_jobs.dedup.dedup_keep_first(
        cleaning_jobs.typed_for_cleaning(raw_jobs.raw_sales(spark, sf001), raw_jobs.canonical_vocabulary(spark, sf001))
    ).checkpoint(eager=True)
    fixed = repair.repair_parity(typed)
    j = typed.alias("a").join(fixed.alias("b"), "transaction_id")
    for c in repair.REPAIR_COLUMNS:
        assert j.filter(F.col(f"a.{c}").isNotNull() & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).count() == 0
    assert fixed.count() == typed.count()


def test_repair_log_names_the_step_that_filled_each_cell(spark):
    # Made-up sales for the test, each with other cells missing.
    schema = "transaction_id string, item string, quantity decimal(28,8), price_per_unit decimal(28,8), total_spent decimal(28,8), payment_method string, location string, transaction_date date"
    rows = [
        ("price", "Tea", 2, None, 3, None, None, None),
        ("item", None, 1, 5, 5, None, None, None),
        ("total", "Cake", 2, 3, None, None, None, None),
        ("quantity", "Cake", None, 3, 6, None, None, None),
        ("catch-all", None, 2, 7, 14, None, None, None),
        ("shared", "Cake", None, None, 6, None, None, None),
        ("whole", "Cake", 1, 3, 3, None, None, None),
        ("hopeless", "Cake", None, None, None, None, None, None),
    ]
    data = [tuple(Decimal(v) if isinstance(v, int) else v for v in r) for r in rows]
    marked = repair.repair_with_steps(spark.createDataFrame(data, schema))
    typed = cleaning.to_published_types(marked, [f"{c}_step" for c in repair.REPAIR_COLUMNS])
    assert sorted(tuple(r) for r in repair.filled_cells(typed).collect()) == sorted([
        ("price", "price_per_unit", 1, "1.50"),
        ("item", "item", 2, "Salad"),
        ("total", "total_spent", 3, "6.00"),
        ("quantity", "quantity", 4, "2"),
        ("catch-all", "item", 5, "Salad"),
        ("shared", "price_per_unit", 6, "3.00"),
        ("shared", "quantity", 7, "2"),
    ])


def test_repair_audit_log_fits_the_cleaned_table(spark, sf0001):
    log = cleaning_jobs.repair_audit_log(spark, sf0001)
    assert log.count() > 0
    assert log.groupBy("transaction_id", "column").count().filter("count > 1").isEmpty()
    clean = cleaning_jobs.clean_transactions(spark, sf0001)
    for column in repair.REPAIR_COLUMNS:
        filled = log.filter(F.col("column") == column).join(clean, "transaction_id")
        assert filled.filter(~F.col("value").eqNullSafe(F.col(column).cast("string"))).isEmpty()


def test_forecast_covers_four_weeks_and_keeps_up_with_the_plain_mean(spark, sf001):
    out = report_jobs.forecast_item_units(spark, sf001).collect()
    con = duck(sf001)
    known = "FROM sales_published WHERE item <> 'Unknown' AND transaction_date IS NOT NULL"
    items = {i for (i,) in con.execute(f"SELECT DISTINCT item {known}").fetchall()}
    last = con.execute(f"SELECT max(transaction_date) {known}").fetchone()[0]
    assert {(r["item"], (r["transaction_date"] - last).days) for r in out} == {(i, d) for i in items for d in range(1, 29)}
    assert len(out) == 28 * len(items) and all(r["units"] >= 0 for r in out)
    errors = live_table(spark, work_root(spark, sf001), "forecast_errors").agg(F.sum("error"), F.sum("plain_error")).first()
    assert errors[0] <= 1.1 * errors[1]
