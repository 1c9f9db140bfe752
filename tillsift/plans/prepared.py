"""Shared preparation of the raw export: the cell rules every cleaning job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.functions import parse_decimal, parse_mdy
from tillsift.operators.cleaning import (
    PLACEHOLDER,
    fill_defaults,
    limit_label_length,
    prepare_cells,
    standardize_labels,
    to_published_types,
)
from tillsift.sources.tables import LABEL_COLUMNS, NUMBER_COLUMNS, SALES_COLUMNS, raw_sales, scan_table


def canonical_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "canonical_labels", ["column_name", "label"])


def menu(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "menu_prices", ["item", "price_per_unit", "category"])


def prepared_rows(raw: DataFrame, vocab: DataFrame | None = None, label_cols=LABEL_COLUMNS) -> DataFrame:
    """Trimmed cells, sentinels as NULL, labels standardised, amounts as exact decimals."""
    p = prepare_cells(raw)
    if vocab is not None:
        p = standardize_labels(p, vocab, label_cols)
    return p.withColumns({c: parse_decimal(c) for c in NUMBER_COLUMNS})


def typed_for_cleaning(raw: DataFrame, vocab: DataFrame) -> DataFrame:
    """The cleaning jobs' typed rows: prepared rows, over-long labels missing, real M/d/yyyy dates."""
    p = limit_label_length(prepared_rows(raw, vocab))
    return p.withColumn("transaction_date", parse_mdy("transaction_date")).select(*SALES_COLUMNS)


def finalize(repaired: DataFrame) -> DataFrame:
    """Round into the published types; missing labels get the placeholder, dates stay NULL."""
    return fill_defaults(to_published_types(repaired), {c: PLACEHOLDER for c in LABEL_COLUMNS})


def sales_audit(df: DataFrame, key: str = "transaction_id", max_len: int = 20) -> DataFrame:
    """Problems that block publishing: NULL or repeated keys, and text cells over ``max_len``."""
    from tillsift.operators.dedup import check_primary_key

    keys = check_primary_key(df, key).select(key, "problem")
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    too_long = F.lit(False)
    for c in text_cols:
        too_long = too_long | F.coalesce(F.length(c) > max_len, F.lit(False))
    long_rows = df.filter(too_long).select(key, F.lit("too_long").alias("problem"))
    return keys.unionByName(long_rows)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_sales(spark, data_dir)
