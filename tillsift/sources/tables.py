"""Reading the sales tables and building small lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight columns of a sales row, in table order.
SALES_COLUMNS = (
    "transaction_id",
    "item",
    "quantity",
    "price_per_unit",
    "total_spent",
    "payment_method",
    "location",
    "transaction_date",
)
VALUE_COLUMNS = SALES_COLUMNS[1:]
LABEL_COLUMNS = ("item", "payment_method", "location")
NUMBER_COLUMNS = ("quantity", "price_per_unit", "total_spent")


def scan_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one Parquet table of ``data_dir``, whole or projected.

    Projection and later filters reach the Parquet scan, so only the needed
    columns and row groups are read.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw text export, every column as text."""
    return scan_table(spark, data_dir, "sales_export_raw", SALES_COLUMNS)


def published_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "sales_published", SALES_COLUMNS)


def require_unique(df: DataFrame, key: Sequence[str] | str, what: str) -> DataFrame:
    """Fail when a lookup repeats a key, which would multiply the rows joined to it."""
    keys = [key] if isinstance(key, str) else list(key)
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {[dup[0][k] for k in keys]} is not unique")
    return df
