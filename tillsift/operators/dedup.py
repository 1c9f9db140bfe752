"""Finding and removing repeated rows, and numbering rows in a stated order.

Grouping operators are hash aggregates with map-side partial aggregation,
so a group that holds a large share of all rows is combined before the
shuffle.  Numbering never uses a window over an unbounded group: rows are
range-partitioned on the full sort key plus a unique tie-break, each
partition is sorted, and every row's number is its partition's offset plus
its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions import strip_spaces
from tillsift.session import checkpoint_dir
from tillsift.sources.tables import LABEL_COLUMNS, SALES_COLUMNS, VALUE_COLUMNS

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above this bit


def duplicate_keys(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Keys held by two or more rows, with the number of rows."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_primary_key(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """NULL and repeated keys; an empty result means the key is valid."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(F.col(key).isNull(), "null").when(F.col("rows") > 1, "repeated")
    return counted.select(key, "rows", problem.alias("problem")).filter(F.col("problem").isNotNull())


def lookalike_keys(df: DataFrame) -> list[Column]:
    """Group values for look-alike rows: trimmed cells, labels lower-cased."""
    return [
        (F.lower(strip_spaces(c)) if c in LABEL_COLUMNS else strip_spaces(c)).alias(c)
        for c in VALUE_COLUMNS
    ]


def lookalike_groups(df: DataFrame) -> DataFrame:
    """Groups of two or more rows that agree on everything but the transaction id."""
    return (
        df.groupBy(*lookalike_keys(df))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def duplicate_rows(df: DataFrame, cols: Sequence[str] = SALES_COLUMNS) -> DataFrame:
    """Rows stored two or more times exactly, with the number of copies."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def dedup_keep_first(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of rows equal in ``cols`` (all columns by default)."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def _sort_keys(cols: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]


def dense_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str = "row_id",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows 1..n in ``order_by`` order (NULLs first), without gaps.

    The sorted, range-partitioned rows are checkpointed so the per-partition
    counts and the numbering read exactly the same partitions; only one
    count per partition reaches the driver.  Rows equal in every sort key
    are split across partitions by a unique tie-break, so even a group of
    copies holding a third of the table is spread over many tasks.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = "__tie"
    keys = _sort_keys(list(order_by)) + [F.col(tie).asc()]
    ranged = (
        df.withColumn(tie, F.monotonically_increasing_id())
        .repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__part", F.spark_partition_id())
        .withColumn(
            "__pos",
            F.monotonically_increasing_id() - F.shiftleft(F.col("__part").cast("long"), _ROW_BITS),
        )
    )
    checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    counts = {r["__part"]: r["n"] for r in ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("n")).collect()}
    offsets, running = [], 0
    for p in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]), F.col("__part") + 1)
    return ranged.select((offset + F.col("__pos") + 1).alias(name), *df.columns)


def number_within_groups(
    df: DataFrame,
    group_by: Sequence[Column],
    order_by: Sequence[str | Column],
    name: str = "row_num",
) -> DataFrame:
    """Number rows from 1 inside each group, in ``order_by`` order.

    Built on ``dense_row_numbers`` over (group, order): a row's number is its
    global number minus its group's first global number.  The group starts
    come from a partially aggregated ``min`` and are joined back; a hot group
    only makes that join skewed, which adaptive execution splits.
    """
    gcols = [f"__g{i}" for i in range(len(group_by))]
    keyed = df.select(*df.columns, *[g.alias(n) for g, n in zip(group_by, gcols)])
    numbered = dense_row_numbers(keyed, gcols + list(order_by), name="__gid")
    starts = numbered.groupBy(*gcols).agg(F.min("__gid").alias("__start"))
    cond = [numbered[g].eqNullSafe(starts[g]) for g in gcols]
    joined = numbered.join(starts, cond, "inner")
    return joined.select(
        *[numbered[c] for c in df.columns],
        (numbered["__gid"] - starts["__start"] + 1).cast("int").alias(name),
    )


def surplus_lookalikes(df: DataFrame) -> DataFrame:
    """Every row after the first in its look-alike group, numbered within the group.

    Only rows that have a look-alike are sorted and numbered.
    """
    key = F.struct(*lookalike_keys(df)).alias("__key")
    repeated = lookalike_groups(df).select(F.struct(*VALUE_COLUMNS).alias("__key"))
    df = df.select("*", key).join(repeated, "__key", "left_semi").drop("__key")
    numbered = number_within_groups(df, lookalike_keys(df), list(SALES_COLUMNS), "row_num")
    return numbered.filter(F.col("row_num") >= 2)
