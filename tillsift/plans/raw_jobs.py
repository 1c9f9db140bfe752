"""Jobs over the raw text export: cell rules, profiles, duplicates and single repair rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.functions import parse_decimal, to_cents
from tillsift.operators import cleaning, dedup, profiling, repair
from tillsift.plans.prepared import canonical_vocabulary, menu, prepared_rows
from tillsift.session import work_root
from tillsift.sources.sinks import snapshot_table
from tillsift.sources.tables import SALES_COLUMNS, raw_sales


# ---------------------------------------------------------------- cell rules

def trim_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell without leading and trailing spaces."""
    return cleaning.trim_columns(raw_sales(spark, data_dir))


def null_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentinel texts, in any case, as NULL outside the key; no trimming."""
    return cleaning.null_sentinels(raw_sales(spark, data_dir))


def fill_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed, sentinel-free text with missing labels and dates set to 'Unknown'."""
    p = cleaning.prepare_cells(raw_sales(spark, data_dir))
    return cleaning.fill_defaults(p, {c: cleaning.PLACEHOLDER for c in ("item", "payment_method", "location", "transaction_date")})


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed columns and the list of present cells that failed to convert."""
    return cleaning.cast_columns(raw_sales(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text, parsed by M/d/yyyy then yyyy-MM-dd, with its status and rows."""
    return cleaning.parse_dates(raw_sales(spark, data_dir, ), "transaction_date", ("M/d/yyyy", "yyyy-MM-dd"))


def fractional_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fractional_quantities(raw_sales(spark, data_dir))


def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense 1..n id in the order of all eight columns, NULLs first."""
    return dedup.dense_row_numbers(raw_sales(spark, data_dir), list(SALES_COLUMNS), "row_id")


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardize_labels(raw_sales(spark, data_dir), canonical_vocabulary(spark, data_dir))


def correct_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.correct_typos(raw_sales(spark, data_dir), canonical_vocabulary(spark, data_dir), max_distance=2)


def quarantine_invalid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid cells with their reason, written to a quarantine table and read back."""
    bad = cleaning.quarantine_invalid_cells(raw_sales(spark, data_dir), canonical_vocabulary(spark, data_dir))
    from tillsift.sources.sinks import publish_table

    return publish_table(bad, work_root(spark, data_dir), "invalid_cells")


def cleaning_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.change_report(raw_sales(spark, data_dir))


# ---------------------------------------------------------------- profiles

def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(raw_sales(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_column_profile(raw_sales(spark, data_dir))


def dirty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dirty_rows(raw_sales(spark, data_dir))


def unrepairable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unrepairable_rows(raw_sales(spark, data_dir))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(raw_sales(spark, data_dir))


# ---------------------------------------------------------------- duplicates and keys

def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_keys(raw_sales(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.check_primary_key(raw_sales(spark, data_dir))


def lookalike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.lookalike_groups(raw_sales(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_rows(raw_sales(spark, data_dir))


def surplus_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.surplus_lookalikes(raw_sales(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the trimmed table, then keep one row of each group of full-row copies."""
    trimmed = cleaning.trim_columns(raw_sales(spark, data_dir))
    backup = snapshot_table(trimmed, work_root(spark, data_dir), "sales_export_trimmed")
    return dedup.dedup_keep_first(spark.read.parquet(backup))


def delete_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.delete_sentinel_rows(cleaning.trim_columns(raw_sales(spark, data_dir)))


# ---------------------------------------------------------------- item-price relation

def _items_and_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared rows whose item is a canonical item label (taking its spelling)."""
    vocab = canonical_vocabulary(spark, data_dir)
    p = prepared_rows(raw_sales(spark, data_dir), vocab, ("item",))
    items = vocab.filter("column_name = 'item'").select(F.col("label").alias("item"))
    return p.join(items, "item", "left_semi")


def item_price_map(spark: SparkSession, data_dir: str) -> DataFrame:
    m = profiling.functional_map(_items_and_prices(spark, data_dir), "item", "price_per_unit")
    return m.select("item", F.col("price_per_unit").cast("decimal(10,2)").alias("price_per_unit"), "items_in_map")


def one_to_one_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    single = profiling.functional_map(_items_and_prices(spark, data_dir), "item", "price_per_unit")
    return profiling.one_to_one_values(single, "item", "price_per_unit").select(
        F.col("price_per_unit").cast("decimal(10,2)").alias("price_per_unit")
    )


def derive_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = profiling.unambiguous_pairs(_items_and_prices(spark, data_dir), "item", "price_per_unit")
    return pairs.select("item", F.col("price_per_unit").cast("decimal(10,2)").alias("price_per_unit"))


def value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item to prices and price to items, items compared exactly as trimmed."""
    p = prepared_rows(raw_sales(spark, data_dir))
    return profiling.value_lists(p)


# ---------------------------------------------------------------- single repair rules

def _prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared_rows(raw_sales(spark, data_dir), canonical_vocabulary(spark, data_dir))


def _amount_columns(df: DataFrame, cols=("transaction_id", "item", "quantity", "price_per_unit", "total_spent")) -> DataFrame:
    return df.select(*[to_cents(c).alias(c) if c in ("quantity", "price_per_unit", "total_spent") else F.col(c) for c in cols])


def lookup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incomplete rows the unique-price lookup could repair, by item or by price."""
    rows = _prepared(spark, data_dir).select("transaction_id", "item", "price_per_unit")
    lk = repair.unique_price_lookup(menu(spark, data_dir)).select(
        F.col("item").alias("lookup_item"), F.col("price_per_unit").alias("lookup_price")
    )
    by_item = rows.filter(F.col("price_per_unit").isNull()).join(lk, F.col("item") == F.col("lookup_item")).withColumn("match", F.lit("by_item"))
    by_price = rows.filter(F.col("item").isNull()).join(lk, F.col("price_per_unit") == F.col("lookup_price")).withColumn("match", F.lit("by_price"))
    out = by_item.unionByName(by_price)
    return out.select("transaction_id", "item", to_cents("price_per_unit").alias("price_per_unit"), "match", "lookup_item", "lookup_price")


def impute_price_from_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = repair.unique_price_lookup(menu(spark, data_dir))
    return _amount_columns(repair.impute_price_from_item(_prepared(spark, data_dir), lk))


def impute_item_from_price(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = repair.unique_price_lookup(menu(spark, data_dir))
    return _amount_columns(repair.impute_item_from_price(_prepared(spark, data_dir), lk))


def impute_total(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared_rows(raw_sales(spark, data_dir))
    return _amount_columns(repair.impute_product(p), ("transaction_id", "quantity", "price_per_unit", "total_spent"))


def impute_quantity_and_price(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared_rows(raw_sales(spark, data_dir))
    return _amount_columns(repair.impute_quantity_and_price(p), ("transaction_id", "quantity", "price_per_unit", "total_spent"))


def impute_item_catch_all(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared_rows(raw_sales(spark, data_dir))
    return _amount_columns(repair.impute_item_catch_all(p), ("transaction_id", "item", "price_per_unit"))


def impute_shared_price_items(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepared_rows(raw_sales(spark, data_dir), canonical_vocabulary(spark, data_dir), ("item",))
    return _amount_columns(repair.impute_shared_price_items(p))


def revenue_by_item_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per trimmed item straight from the raw export, every stored row counted."""
    p = prepared_rows(raw_sales(spark, data_dir))
    lk = repair.price_lookup(spark, repair.PARITY_PRICE_LOOKUP)
    p = repair.impute_product(repair.impute_price_from_item(p, lk))
    return p.groupBy("item").agg(F.sum("total_spent").try_cast("decimal(20,2)").alias("revenue"))


# ---------------------------------------------------------------- DuckDB statements
# Text fragments for the cell rules, then one statement per job.

def _t(c: str) -> str:
    return f"trim({c}, ' ')"


def _clean(c: str) -> str:
    return f"CASE WHEN lower(trim({c}, ' ')) IN ('', 'error', 'unknown') THEN NULL ELSE trim({c}, ' ') END"


def _dec(x: str, t: str = "DECIMAL(28,8)") -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({x} AS {t}) END"


def _mdy(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) END")


def _missing(c: str) -> str:
    return f"({c} IS NULL OR lower(trim({c}, ' ')) IN ('', 'error', 'unknown'))"


def _canon(c: str, col: str) -> str:
    return (f"(SELECT min(label) FROM canonical_labels WHERE column_name = '{col}' "
            f"AND lower(label) = lower(trim({c}, ' ')))")


_VALUE_COLS = ("item", "quantity", "price_per_unit", "total_spent", "payment_method", "location", "transaction_date")
_ALL_COLS = ("transaction_id",) + _VALUE_COLS
_PREPARED = (
    "SELECT trim(transaction_id, ' ') AS transaction_id, "
    + ", ".join(f"{_clean(c)} AS {c}" for c in _VALUE_COLS)
    + " FROM sales_export_raw"
)
_PREPARED_LABELS = (
    "SELECT transaction_id, coalesce(" + _canon("item", "item") + ", item) AS item, "
    f"{_dec('quantity')} AS quantity, {_dec('price_per_unit')} AS price_per_unit, {_dec('total_spent')} AS total_spent, "
    "coalesce(" + _canon("payment_method", "payment_method") + ", payment_method) AS payment_method, "
    "coalesce(" + _canon("location", "location") + ", location) AS location, transaction_date "
    f"FROM ({_PREPARED})"
)
_PREPARED_NUM = (
    f"SELECT transaction_id, item, {_dec('quantity')} AS quantity, {_dec('price_per_unit')} AS price_per_unit, "
    f"{_dec('total_spent')} AS total_spent, payment_method, location, transaction_date FROM ({_PREPARED})"
)
_LOOKUP = ("SELECT item, price_per_unit FROM menu_prices WHERE price_per_unit IN "
           "(SELECT price_per_unit FROM menu_prices GROUP BY 1 HAVING count(*) = 1)")
_CANON_ITEMS = (
    f"SELECT coalesce({_canon('item', 'item')}, NULL) AS item, {_dec('price_per_unit')} AS price_per_unit "
    f"FROM ({_PREPARED}) WHERE {_canon('item', 'item')} IS NOT NULL"
)
_SINGLE = (
    f"SELECT item, min(price_per_unit) AS price_per_unit FROM (SELECT DISTINCT item, price_per_unit FROM ({_CANON_ITEMS}) "
    "WHERE price_per_unit IS NOT NULL) GROUP BY item HAVING count(*) = 1"
)


def _cents(c: str) -> str:
    return f"CAST(round({c}, 2) AS DECIMAL(10,2))"


SQL = {
    "trim_columns": "SELECT " + ", ".join(f"{_t(c)} AS {c}" for c in _ALL_COLS) + " FROM sales_export_raw",
    "null_sentinels": "SELECT transaction_id, " + ", ".join(
        f"CASE WHEN lower({c}) IN ('', 'error', 'unknown') THEN NULL ELSE {c} END AS {c}" for c in _VALUE_COLS
    ) + " FROM sales_export_raw",
    "fill_placeholders": "SELECT transaction_id, coalesce(item, 'Unknown') AS item, quantity, price_per_unit, total_spent, "
    "coalesce(payment_method, 'Unknown') AS payment_method, coalesce(location, 'Unknown') AS location, "
    f"coalesce(transaction_date, 'Unknown') AS transaction_date FROM ({_PREPARED})",
    "cast_columns": f"""
        WITH p AS ({_PREPARED}),
        t AS (SELECT transaction_id,
                 CASE WHEN length(item) <= 20 THEN item END AS item,
                 CAST(round({_dec('quantity')}) AS INTEGER) AS quantity,
                 TRY_CAST(round({_dec('price_per_unit')}, 2) AS DECIMAL(10,2)) AS price_per_unit,
                 TRY_CAST(round({_dec('total_spent')}, 2) AS DECIMAL(10,2)) AS total_spent,
                 CASE WHEN length(payment_method) <= 20 THEN payment_method END AS payment_method,
                 CASE WHEN length(location) <= 20 THEN location END AS location,
                 {_mdy('transaction_date')} AS transaction_date,
                 item AS r_item, quantity AS r_q, price_per_unit AS r_p, total_spent AS r_t,
                 payment_method AS r_pm, location AS r_l, transaction_date AS r_d
              FROM p)
        SELECT transaction_id, item, quantity, price_per_unit, total_spent, payment_method, location, transaction_date,
               list_filter([
                   CASE WHEN r_item IS NOT NULL AND item IS NULL THEN 'item' END,
                   CASE WHEN r_q IS NOT NULL AND quantity IS NULL THEN 'quantity' END,
                   CASE WHEN r_p IS NOT NULL AND price_per_unit IS NULL THEN 'price_per_unit' END,
                   CASE WHEN r_t IS NOT NULL AND total_spent IS NULL THEN 'total_spent' END,
                   CASE WHEN r_pm IS NOT NULL AND payment_method IS NULL THEN 'payment_method' END,
                   CASE WHEN r_l IS NOT NULL AND location IS NULL THEN 'location' END,
                   CASE WHEN r_d IS NOT NULL AND transaction_date IS NULL THEN 'transaction_date' END],
                 lambda x: x IS NOT NULL) AS failed
        FROM t""",
    "parse_dates": f"""
        WITH c AS (SELECT transaction_date, count(*) AS rows FROM sales_export_raw GROUP BY 1),
        v AS (SELECT *, {_clean('transaction_date')} AS v FROM c),
        p AS (SELECT *, coalesce({_mdy('v')},
                 CASE WHEN regexp_full_match(v, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(v, '%Y-%m-%d') AS DATE) END) AS parsed
              FROM v)
        SELECT transaction_date, parsed,
               CASE WHEN v IS NULL THEN 'missing' WHEN parsed IS NOT NULL THEN 'parsed' ELSE 'failed' END AS status, rows
        FROM p""",
    "fractional_quantities": f"""
        SELECT transaction_id, quantity, CAST(round({_dec(_t('quantity'))}) AS INTEGER) AS rounded
        FROM sales_export_raw
        WHERE regexp_full_match({_t('quantity')}, '[0-9]+\\.[0-9]*[1-9][0-9]*')""",
    "number_rows": """
        SELECT row_number() OVER (ORDER BY transaction_id NULLS FIRST, item NULLS FIRST, quantity NULLS FIRST,
                 price_per_unit NULLS FIRST, total_spent NULLS FIRST, payment_method NULLS FIRST, location NULLS FIRST,
                 transaction_date NULLS FIRST) AS row_id, *
        FROM sales_export_raw""",
    "standardize_labels": "SELECT transaction_id, "
    f"coalesce({_canon('item', 'item')}, item) AS item, quantity, price_per_unit, total_spent, "
    f"coalesce({_canon('payment_method', 'payment_method')}, payment_method) AS payment_method, "
    f"coalesce({_canon('location', 'location')}, location) AS location, transaction_date FROM sales_export_raw",
    "dirty_rows": "SELECT transaction_id, list_filter([" + ", ".join(
        f"CASE WHEN {_missing(c)} THEN '{c}' END" for c in _VALUE_COLS
    ) + "], lambda x: x IS NOT NULL) AS missing_columns FROM sales_export_raw WHERE " + " OR ".join(_missing(c) for c in _VALUE_COLS),
    "unrepairable_rows": f"""
        SELECT transaction_id, CASE WHEN {_missing('total_spent')} THEN NULL ELSE {_t('total_spent')} END AS total_spent
        FROM sales_export_raw
        WHERE {_missing('item')} AND {_missing('quantity')} AND {_missing('price_per_unit')}""",
    "distinct_values": " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {_t(c)} AS value, count(*) AS rows FROM sales_export_raw GROUP BY 2"
        for c in ("item", "payment_method", "location")
    ),
    "duplicate_keys": "SELECT transaction_id, count(*) AS rows FROM sales_export_raw GROUP BY 1 HAVING count(*) > 1",
    "check_primary_key": """
        SELECT transaction_id, count(*) AS rows, CASE WHEN transaction_id IS NULL THEN 'null' ELSE 'repeated' END AS problem
        FROM sales_export_raw GROUP BY 1 HAVING transaction_id IS NULL OR count(*) > 1""",
    "lookalike_groups": "SELECT " + ", ".join(
        (f"lower({_t(c)}) AS {c}" if c in ("item", "payment_method", "location") else f"{_t(c)} AS {c}") for c in _VALUE_COLS
    ) + ", count(*) AS rows FROM sales_export_raw GROUP BY ALL HAVING count(*) > 1",
    "duplicate_rows": "SELECT *, count(*) AS copies FROM sales_export_raw GROUP BY ALL HAVING count(*) > 1",
    "surplus_lookalikes": "SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY " + ", ".join(
        (f"lower({_t(c)})" if c in ("item", "payment_method", "location") else _t(c)) for c in _VALUE_COLS
    ) + " ORDER BY " + ", ".join(f"{c} NULLS FIRST" for c in _ALL_COLS)
    + ") AS INTEGER) AS row_num FROM sales_export_raw) WHERE row_num >= 2",
    "dedup_keep_first": "SELECT DISTINCT " + ", ".join(f"{_t(c)} AS {c}" for c in _ALL_COLS) + " FROM sales_export_raw",
    "delete_sentinel_rows": "SELECT * FROM (SELECT " + ", ".join(f"{_t(c)} AS {c}" for c in _ALL_COLS)
    + " FROM sales_export_raw) WHERE NOT (" + " OR ".join(
        f"coalesce({c} IN ('', 'ERROR', 'UNKNOWN'), false)" for c in _VALUE_COLS) + ")",
    "item_price_map": f"""
        SELECT item, CAST(price_per_unit AS DECIMAL(10,2)) AS price_per_unit, count(*) OVER () AS items_in_map
        FROM ({_SINGLE})""",
    "one_to_one_prices": f"""
        SELECT CAST(price_per_unit AS DECIMAL(10,2)) AS price_per_unit FROM ({_SINGLE}) GROUP BY price_per_unit HAVING count(*) = 1""",
    "derive_price_lookup": f"""
        SELECT item, CAST(price_per_unit AS DECIMAL(10,2)) AS price_per_unit FROM ({_SINGLE})
        WHERE price_per_unit IN (SELECT price_per_unit FROM ({_SINGLE}) GROUP BY 1 HAVING count(*) = 1)""",
    "value_lists": f"""
        WITH p AS (SELECT DISTINCT item, CAST(price_per_unit AS DECIMAL(38,2)) AS price FROM ({_PREPARED_NUM})
                   WHERE item IS NOT NULL AND price_per_unit IS NOT NULL)
        SELECT 'item_to_price' AS direction, item AS key_value, count(*) AS distinct_values,
               string_agg(CAST(price AS VARCHAR), ', ' ORDER BY price) AS value_list FROM p GROUP BY item
        UNION ALL
        SELECT 'price_to_item', CAST(price AS VARCHAR), count(*), string_agg(item, ', ' ORDER BY item) FROM p GROUP BY price""",
    "lookup_matches": f"""
        WITH p AS ({_PREPARED_LABELS}), l AS ({_LOOKUP})
        SELECT p.transaction_id, p.item, {_cents('p.price_per_unit')} AS price_per_unit, 'by_item' AS match,
               l.item AS lookup_item, l.price_per_unit AS lookup_price
        FROM p JOIN l ON p.price_per_unit IS NULL AND p.item = l.item
        UNION ALL
        SELECT p.transaction_id, p.item, {_cents('p.price_per_unit')}, 'by_price', l.item, l.price_per_unit
        FROM p JOIN l ON p.item IS NULL AND p.price_per_unit = l.price_per_unit""",
    "impute_price_from_lookup": f"""
        WITH p AS ({_PREPARED_LABELS}), l AS ({_LOOKUP})
        SELECT p.transaction_id, p.item, {_cents('p.quantity')} AS quantity,
               {_cents('coalesce(p.price_per_unit, l.price_per_unit)')} AS price_per_unit, {_cents('p.total_spent')} AS total_spent
        FROM p LEFT JOIN l ON p.item = l.item""",
    "impute_item_from_price": f"""
        WITH p AS ({_PREPARED_LABELS}), l AS ({_LOOKUP})
        SELECT p.transaction_id, coalesce(p.item, l.item) AS item, {_cents('p.quantity')} AS quantity,
               {_cents('p.price_per_unit')} AS price_per_unit, {_cents('p.total_spent')} AS total_spent
        FROM p LEFT JOIN l ON p.price_per_unit = l.price_per_unit""",
    "impute_total": f"""
        WITH p AS ({_PREPARED_NUM})
        SELECT transaction_id, {_cents('quantity')} AS quantity, {_cents('price_per_unit')} AS price_per_unit,
               {_cents('coalesce(total_spent, quantity * price_per_unit)')} AS total_spent FROM p""",
    "impute_quantity_and_price": f"""
        WITH p AS ({_PREPARED_NUM}),
        q AS (SELECT transaction_id, price_per_unit, total_spent,
                  CASE WHEN quantity IS NULL AND price_per_unit <> 0 THEN total_spent / price_per_unit ELSE quantity END AS quantity FROM p)
        SELECT transaction_id, {_cents('quantity')} AS quantity,
               {_cents('CASE WHEN price_per_unit IS NULL AND quantity <> 0 THEN total_spent / quantity ELSE price_per_unit END')} AS price_per_unit,
               {_cents('total_spent')} AS total_spent FROM q""",
    "impute_item_catch_all": f"""
        WITH p AS ({_PREPARED_NUM})
        SELECT transaction_id,
               coalesce(item, CASE WHEN price_per_unit IS NULL THEN NULL WHEN price_per_unit = 1.5 THEN 'Tea'
                   WHEN price_per_unit = 1 THEN 'Cookie' WHEN price_per_unit = 2 THEN 'Coffee'
                   WHEN price_per_unit IN (3, 4) THEN NULL ELSE 'Salad' END) AS item,
               {_cents('price_per_unit')} AS price_per_unit FROM p""",
    "impute_shared_price_items": f"""
        WITH p AS ({_PREPARED_NUM}), c AS (SELECT * REPLACE (coalesce({_canon('item', 'item')}, item) AS item) FROM p)
        SELECT transaction_id, item, {_cents('quantity')} AS quantity,
               {_cents("CASE WHEN quantity IS NULL AND total_spent IS NOT NULL AND price_per_unit IS NULL THEN CASE item WHEN 'Cake' THEN 3 WHEN 'Sandwich' THEN 4 WHEN 'Smoothie' THEN 4 END ELSE price_per_unit END")} AS price_per_unit,
               {_cents('total_spent')} AS total_spent FROM c""",
    "revenue_by_item_from_raw": f"""
        WITH p AS ({_PREPARED_NUM}),
        f AS (SELECT item, quantity, coalesce(price_per_unit, CASE item WHEN 'Coffee' THEN 2 WHEN 'Cookie' THEN 1
                  WHEN 'Salad' THEN 5 WHEN 'Tea' THEN 1.5 END) AS price, total_spent FROM p)
        SELECT item, CAST(sum(coalesce(total_spent, quantity * price)) AS DECIMAL(20,2)) AS revenue FROM f GROUP BY item""",
}
