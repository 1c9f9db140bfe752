"""End-to-end cleaning jobs: raw export or deliveries in, audited typed table out.

Each job copies its input to a fresh staging folder, cleans and repairs it,
audits the result, backs up the table it replaces and publishes the new
one.  The published table is returned read back from storage, which also
cuts the long lineage of chained repair rules before any report filters it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsift.functions import to_cents
from tillsift.operators import cleaning, dedup, dependencies, probable, repair
from tillsift.operators.deliveries import parsed_with_arrival, upsert_latest
from tillsift.plans.prepared import canonical_vocabulary, finalize, menu, sales_audit, typed_for_cleaning
from tillsift.session import work_root
from tillsift.sources.csv_lines import quarantine_lines
from tillsift.sources.sinks import append_rows, live_table, overwrite_table, publish_table, snapshot_table, stage_copy, unique_suffix, write_table
from tillsift.sources.tables import NUMBER_COLUMNS, SALES_COLUMNS, VALUE_COLUMNS, published_sales, raw_sales, scan_table


def clean_sales(raw: DataFrame, vocab: DataFrame, rules: str = "parity", menu_df: DataFrame | None = None) -> DataFrame:
    """Typed, deduplicated, repaired rows in published shape (not yet written)."""
    distinct = dedup.dedup_keep_first(typed_for_cleaning(raw, vocab))
    if rules == "parity":
        repaired = repair.repair_parity(distinct)
    else:
        repaired = repair.repair_complete(distinct, menu_df)
    return finalize(repaired)


def _staged(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    root = work_root(spark, data_dir)
    staging = stage_copy(raw_sales(spark, data_dir), f"{root}/staging/sales_export_raw-{unique_suffix()}")
    return root, staging


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export to the published typed table with the four-item price lookup and catch-all item rules."""
    root, staging = _staged(spark, data_dir)
    clean = clean_sales(staging, canonical_vocabulary(spark, data_dir), "parity")
    return publish_table(clean, root, "sales_clean", audit=sales_audit)


def clean_transactions_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same cleaning with the full-menu repair list and no catch-all guesses."""
    root, staging = _staged(spark, data_dir)
    clean = clean_sales(staging, canonical_vocabulary(spark, data_dir), "complete", menu(spark, data_dir))
    return publish_table(clean, root, "sales_clean_complete", audit=sales_audit)


def repair_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell that the cleaning of the raw export fills in, with the rule that fills it.

    The log is published next to the cleaned table.
    """
    typed = dedup.dedup_keep_first(typed_for_cleaning(raw_sales(spark, data_dir), canonical_vocabulary(spark, data_dir)))
    log = repair.filled_cells(cleaning.to_published_types(repair.repair_with_steps(typed), [f"{c}_step" for c in repair.REPAIR_COLUMNS]))
    return publish_table(log, work_root(spark, data_dir), "sales_clean_repairs")


def consolidate_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per transaction from the published sales, else the deliveries, else the export.

    Ids that stand on several rows of a source after its cleaning are
    conflicts; those rows go to a table of their own.
    """
    root, vocab = work_root(spark, data_dir), canonical_vocabulary(spark, data_dir)
    sources = {
        "published": published_sales(spark, data_dir),
        "deliveries": clean_sales(merge_deliveries(spark, data_dir, root).select(*SALES_COLUMNS), vocab),
        "export": clean_sales(raw_sales(spark, data_dir), vocab),
    }
    tagged = [df.withColumns({"source": F.lit(name), "place": F.lit(i)}) for i, (name, df) in enumerate(sources.items())]
    # All rows of a transaction meet once, which serves both windows; rows that another source replaces are not stored.
    rows = reduce(DataFrame.unionByName, tagged).repartition("transaction_id")
    rows = rows.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("transaction_id", "source")))
    choice = F.min(F.when(F.col("copies") == 1, F.col("place"))).over(Window.partitionBy("transaction_id"))
    rows = rows.withColumn("choice", choice).filter("copies > 1 or place = choice").drop("place", "choice")
    rows = stage_copy(rows, f"{root}/staging/sales_history-{unique_suffix()}")
    publish_table(rows.filter("copies > 1").drop("copies"), root, "sales_history_conflicts")
    history = rows.filter("copies = 1").select(*SALES_COLUMNS, "source")
    return publish_table(history, root, "sales_history", audit=dedup.check_primary_key)


def reload_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the rows of the all-text sales table with the published sales, as text."""
    root = work_root(spark, data_dir)
    if live_table(spark, root, "sales_raw") is None:
        publish_table(raw_sales(spark, data_dir), root, "sales_raw")
    return overwrite_table(published_sales(spark, data_dir), root, "sales_raw")


def repair_to_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-menu repair passes until one fills nothing, with the number of passes on every row."""
    typed = dedup.dedup_keep_first(typed_for_cleaning(raw_sales(spark, data_dir), canonical_vocabulary(spark, data_dir)))
    repaired, passes = repair.repair_to_fixpoint(typed, menu(spark, data_dir))
    return finalize(repaired).withColumn("passes", F.lit(passes).cast("int"))


def reconcile_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and gap counts at each stage of the parity cleaning, one row per metric."""
    raw = raw_sales(spark, data_dir)
    distinct = dedup.dedup_keep_first(typed_for_cleaning(raw, canonical_vocabulary(spark, data_dir))).checkpoint(eager=True)
    final = finalize(repair.repair_parity(distinct))
    gap = F.lit(False)
    for c in repair.REPAIR_COLUMNS:
        gap = gap | F.col(c).isNull()
    raw_rows = raw.agg(F.count(F.lit(1)).alias("v")).first()["v"]
    pre = distinct.agg(F.count(F.lit(1)).alias("distinct_rows"), F.count_if(gap).alias("gap_rows")).first()
    post = final.agg(
        F.count(F.lit(1)).alias("published_rows"),
        F.count_if(F.col("item") == "Unknown").alias("unknown_items"),
        F.count_if(F.col("payment_method") == "Unknown").alias("unknown_payments"),
        F.count_if(F.col("location") == "Unknown").alias("unknown_locations"),
        F.count_if(F.col("transaction_date").isNull()).alias("null_dates"),
        F.count_if(F.col("quantity").isNull()).alias("null_quantity"),
        F.count_if(F.col("price_per_unit").isNull()).alias("null_price"),
        F.count_if(F.col("total_spent").isNull()).alias("null_total"),
    ).first()
    metrics = [("raw_rows", raw_rows), ("distinct_rows", pre["distinct_rows"])]
    metrics += [(k, post[k]) for k in post.asDict()]
    metrics.append(("gap_rows", pre["gap_rows"]))
    return spark.createDataFrame(metrics, "metric string, value bigint")


def recover_double_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo an accidental second append: delete case-sensitive sentinel rows, then exact copies.

    Staging holds the cleaned first load followed by the trimmed second
    load; it is backed up before rows are deleted.
    """
    root = work_root(spark, data_dir)
    raw = raw_sales(spark, data_dir)
    first = cleaning.fill_defaults(
        cleaning.prepare_cells(raw), {c: cleaning.PLACEHOLDER for c in ("payment_method", "location", "transaction_date")}
    )
    second = cleaning.trim_columns(raw)
    staging_path = f"{root}/staging/double_load-{unique_suffix()}"
    stage_copy(first.select(*SALES_COLUMNS), staging_path)
    staging = append_rows(second.select(*SALES_COLUMNS), staging_path)
    backup = snapshot_table(staging, root, "double_load_staging")
    kept = cleaning.delete_sentinel_rows(spark.read.parquet(backup))
    return dedup.dedup_keep_first(kept)


def publish_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the candidate table, back up the current one and swap the candidate in."""
    candidate = published_sales(spark, data_dir)
    typed = candidate.select(
        F.col("transaction_id").cast("string"),
        F.col("item").cast("string"),
        F.col("quantity").cast("int"),
        F.col("price_per_unit").cast("decimal(10,2)"),
        F.col("total_spent").cast("decimal(10,2)"),
        F.col("payment_method").cast("string"),
        F.col("location").cast("string"),
        F.col("transaction_date").cast("date"),
    )
    return publish_table(typed, work_root(spark, data_dir), "sales_published", audit=sales_audit)


def merge_deliveries(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Merge the deliveries not merged before into the table of latest versions by
    transaction_id, and publish the quarantine of all; returns the merged table.

    Deliveries are noted as merged last, each with its number of lines, so one
    that has grown since is merged again.  Merging twice, as after a crash,
    changes nothing.
    """
    lines = scan_table(spark, data_dir, "sales_csv_lines")
    latest, done = live_table(spark, root, "sales_raw_latest"), live_table(spark, root, "merged_delivery_lines")
    counts = lines.select("delivery_id", "line_no").distinct().groupBy("delivery_id").agg(F.count("*").alias("lines"))
    new = lines
    if latest is not None and done is not None:
        new = lines.join(counts.join(done, ["delivery_id", "lines"], "left_anti"), "delivery_id", "left_semi")
        if new.isEmpty():
            return latest
    publish_table(quarantine_lines(lines), root, "sales_quarantine")
    merged = publish_table(upsert_latest(latest, parsed_with_arrival(new)), root, "sales_raw_latest", audit=dedup.check_primary_key)
    publish_table(counts, root, "merged_delivery_lines")
    return merged


def refresh_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries to the latest row per transaction, then the parity cleaning, then publish."""
    root = work_root(spark, data_dir)
    latest = merge_deliveries(spark, data_dir, root).select(*SALES_COLUMNS)
    clean = clean_sales(latest, canonical_vocabulary(spark, data_dir), "parity")
    return publish_table(clean, root, "sales_refreshed", audit=sales_audit)


def _exact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's distinct typed rows before any repair."""
    return dedup.dedup_keep_first(typed_for_cleaning(raw_sales(spark, data_dir), canonical_vocabulary(spark, data_dir)))


def repair_most_probable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing items, quantities and prices together, each repair with its probability.

    The repair is first measured on cells blanked for the purpose, and the
    result published as table ``repair_quality``; what is returned is learned
    from all rows.
    """
    root = work_root(spark, data_dir)
    amounts = {c: to_cents(c) for c in NUMBER_COLUMNS}
    rows = write_table(_exact_rows(spark, data_dir).withColumns(amounts).select("transaction_id", *probable.CELLS), f"{root}/staging/to_repair-{unique_suffix()}")
    publish_table(probable.measure_repairs(rows), root, "repair_quality")
    return probable.fill_most_probable(rows, probable.learn_combinations(rows))


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the export determine which others, with at most 2% of exceptions."""
    return dependencies.column_dependencies(_exact_rows(spark, data_dir), VALUE_COLUMNS, 0.02)


# ---------------------------------------------------------------- DuckDB statements

def _typed_sql(source: str = "sales_export_raw") -> str:
    """Trimmed, sentinel-free, standardised, typed and deduplicated rows of ``source``."""
    from tillsift.plans.raw_jobs import _PREPARED, _canon, _dec, _mdy

    _PREPARED = _PREPARED.replace("FROM sales_export_raw", f"FROM ({source})")

    def label(c: str) -> str:
        v = f"coalesce({_canon(c, c)}, {c})"
        return f"CASE WHEN length({v}) <= 20 THEN {v} END AS {c}"

    return (
        "SELECT DISTINCT transaction_id, " + label("item") + ", "
        f"{_dec('quantity')} AS quantity, {_dec('price_per_unit')} AS price_per_unit, {_dec('total_spent')} AS total_spent, "
        + label("payment_method") + ", " + label("location") + f", {_mdy('transaction_date')} AS transaction_date "
        f"FROM ({_PREPARED})"
    )


_W = "DECIMAL(28,8)"
_FINAL = """
    SELECT transaction_id, coalesce(item, 'Unknown') AS item, CAST(round(quantity) AS INTEGER) AS quantity,
           CAST(round(price_per_unit, 2) AS DECIMAL(10,2)) AS price_per_unit,
           CAST(round(total_spent, 2) AS DECIMAL(10,2)) AS total_spent,
           coalesce(payment_method, 'Unknown') AS payment_method, coalesce(location, 'Unknown') AS location, transaction_date
    FROM {src}"""
_QUOTIENTS = f"""
    qa AS (SELECT * REPLACE (CASE WHEN quantity IS NULL AND price_per_unit <> 0
                                  THEN CAST(total_spent / price_per_unit AS {_W}) ELSE quantity END AS quantity) FROM {{src}}),
    qb AS (SELECT * REPLACE (CASE WHEN price_per_unit IS NULL AND quantity <> 0
                                  THEN CAST(total_spent / quantity AS {_W}) ELSE price_per_unit END AS price_per_unit) FROM qa)"""
_PARITY_REPAIRED = f"""
    WITH u AS ({{typed}}),
    r1 AS (SELECT * REPLACE (coalesce(price_per_unit, CASE item WHEN 'Coffee' THEN 2 WHEN 'Cookie' THEN 1
                 WHEN 'Salad' THEN 5 WHEN 'Tea' THEN 1.5 END) AS price_per_unit) FROM u),
    r2 AS (SELECT * REPLACE (coalesce(item, CASE WHEN price_per_unit = 2 THEN 'Coffee' WHEN price_per_unit = 1 THEN 'Cookie'
                 WHEN price_per_unit = 5 THEN 'Salad' WHEN price_per_unit = 1.5 THEN 'Tea' END) AS item) FROM r1),
    r3 AS (SELECT * REPLACE (coalesce(total_spent, CAST(quantity * price_per_unit AS {_W})) AS total_spent) FROM r2),
    {_QUOTIENTS.format(src="r3")},
    r5 AS (SELECT * REPLACE (coalesce(item, CASE WHEN price_per_unit IS NULL THEN NULL WHEN price_per_unit = 1.5 THEN 'Tea'
                 WHEN price_per_unit = 1 THEN 'Cookie' WHEN price_per_unit = 2 THEN 'Coffee'
                 WHEN price_per_unit IN (3, 4) THEN NULL ELSE 'Salad' END) AS item) FROM qb),
    r6 AS (SELECT * REPLACE (CASE WHEN quantity IS NULL AND total_spent IS NOT NULL AND price_per_unit IS NULL
                 THEN CASE item WHEN 'Cake' THEN 3 WHEN 'Sandwich' THEN 4 WHEN 'Smoothie' THEN 4 END
                 ELSE price_per_unit END AS price_per_unit) FROM r5),
    r7 AS (SELECT * REPLACE (CASE WHEN quantity IS NULL AND item IS NOT NULL AND price_per_unit <> 0
                 THEN CAST(total_spent / price_per_unit AS {_W}) ELSE quantity END AS quantity) FROM r6)"""
_COMPLETE_REPAIRED = f"""
    WITH u AS ({{typed}}),
    r1 AS (SELECT u.* REPLACE (coalesce(u.price_per_unit, m.price_per_unit) AS price_per_unit)
           FROM u LEFT JOIN menu_prices m ON u.item = m.item),
    r2 AS (SELECT * REPLACE (coalesce(total_spent, CAST(quantity * price_per_unit AS {_W})) AS total_spent) FROM r1),
    {_QUOTIENTS.format(src="r2")},
    l AS (SELECT item AS l_item, price_per_unit AS l_price FROM menu_prices
          WHERE price_per_unit IN (SELECT price_per_unit FROM menu_prices GROUP BY 1 HAVING count(*) = 1)),
    r4 AS (SELECT qb.* REPLACE (coalesce(qb.item, l.l_item) AS item) FROM qb LEFT JOIN l ON qb.price_per_unit = l.l_price)"""


def _clean_sql(repaired: str, last: str, source: str = "sales_export_raw") -> str:
    return repaired.format(typed=_typed_sql(source)) + _FINAL.format(src=last)


def _refresh_sql() -> str:
    from tillsift.plans.delivery_jobs import LATEST_SQL

    return _clean_sql(_PARITY_REPAIRED, "r7", LATEST_SQL)


def _reconcile_sql() -> str:
    final = _clean_sql(_PARITY_REPAIRED, "r7")
    typed = _typed_sql()
    return f"""
        WITH f AS ({final}), t AS ({typed})
        SELECT * FROM (VALUES
          ('raw_rows', (SELECT count(*) FROM sales_export_raw)),
          ('distinct_rows', (SELECT count(*) FROM t)),
          ('published_rows', (SELECT count(*) FROM f)),
          ('unknown_items', (SELECT count(*) FROM f WHERE item = 'Unknown')),
          ('unknown_payments', (SELECT count(*) FROM f WHERE payment_method = 'Unknown')),
          ('unknown_locations', (SELECT count(*) FROM f WHERE location = 'Unknown')),
          ('null_dates', (SELECT count(*) FROM f WHERE transaction_date IS NULL)),
          ('null_quantity', (SELECT count(*) FROM f WHERE quantity IS NULL)),
          ('null_price', (SELECT count(*) FROM f WHERE price_per_unit IS NULL)),
          ('null_total', (SELECT count(*) FROM f WHERE total_spent IS NULL)),
          ('gap_rows', (SELECT count(*) FROM t WHERE item IS NULL OR quantity IS NULL OR price_per_unit IS NULL OR total_spent IS NULL))
        ) AS m(metric, value)"""


def _double_load_sql() -> str:
    from tillsift.plans.raw_jobs import SQL as RAW

    cols = ("item", "quantity", "price_per_unit", "total_spent", "payment_method", "location", "transaction_date")
    keep = " AND ".join(f"NOT coalesce({c} IN ('', 'ERROR', 'UNKNOWN'), false)" for c in cols)
    from tillsift.plans.raw_jobs import _PREPARED

    first = ("SELECT transaction_id, item, quantity, price_per_unit, total_spent, coalesce(payment_method, 'Unknown') AS payment_method, "
             f"coalesce(location, 'Unknown') AS location, coalesce(transaction_date, 'Unknown') AS transaction_date FROM ({_PREPARED})")
    return f"""
        WITH a AS ({first}), b AS ({RAW["trim_columns"]}),
        s AS (SELECT * FROM a UNION ALL SELECT * FROM b)
        SELECT DISTINCT * FROM s WHERE {keep}"""


_HISTORY = f"""
    WITH s AS (SELECT *, 'published' AS source, 1 AS place FROM sales_published
               UNION ALL SELECT *, 'deliveries', 2 FROM ({_refresh_sql()})
               UNION ALL SELECT *, 'export', 3 FROM ({_clean_sql(_PARITY_REPAIRED, "r7")})),
         c AS (SELECT *, count(*) OVER (PARTITION BY transaction_id, source) AS copies FROM s)
    SELECT * EXCLUDE (place, copies) FROM c WHERE copies = 1
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY place) = 1"""

SQL = {
    "consolidate_sales_history": _HISTORY,
    "reload_raw_table": """
        SELECT transaction_id, item, CAST(quantity AS VARCHAR) AS quantity, CAST(price_per_unit AS VARCHAR) AS price_per_unit,
               CAST(total_spent AS VARCHAR) AS total_spent, payment_method, location, strftime(transaction_date, '%Y-%m-%d') AS transaction_date
        FROM sales_published""",
    "publish_sales_table": "SELECT * FROM sales_published",
    "clean_transactions": _clean_sql(_PARITY_REPAIRED, "r7"),
    "clean_transactions_complete": _clean_sql(_COMPLETE_REPAIRED, "r4"),
    "reconcile_clean_counts": _reconcile_sql(),
    "recover_double_load": _double_load_sql(),
    "refresh_from_deliveries": _refresh_sql(),
}
