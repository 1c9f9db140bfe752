"""Finding which columns determine others, up to a few exceptions.

Sets of columns are searched from small to large.  Each level counts the rows
per combination of values for all its sets in one aggregation, combined before
the shuffle; only one line per set and column reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "determinant string, dependent string, rows bigint, error double"


def _exceptions(counted: DataFrame, columns: Sequence[str], sets: list[tuple[str, ...]]) -> list[tuple[tuple[str, ...], str, int, int]]:
    """For every set and each column in it: rows where all are present, and how many of them
    can stay so that the set's other columns determine the column."""
    cells = lambda kept: F.struct(*[(F.col(c) if c in kept else F.lit(None).cast(counted.schema[c].dataType)).alias(c) for c in columns])
    present = lambda kept: F.least(*[F.col(c).isNotNull() for c in kept]) if len(kept) > 1 else F.col(kept[0]).isNotNull()
    views = [F.when(present(kept), F.struct(F.lit(at).alias("at"), cells(kept).alias("cells"))) for at, kept in enumerate(sets)]
    combined = counted.select("n", F.explode(F.array_compact(F.array(*views))).alias("view")).groupBy("view").agg(F.sum("n").alias("n"))
    # Without one column's value, the rows that share the rest can only keep its most frequent value.
    rest = [F.when(F.col("view.cells")[c].isNotNull(), F.struct(F.lit(c).alias("dependent"), F.col("view.cells").withField(c, F.lit(None).cast(counted.schema[c].dataType)).alias("cells"))) for c in columns]
    groups = combined.select("view.at", "n", F.explode(F.array_compact(F.array(*rest))).alias("rest")).groupBy("at", "rest").agg(F.sum("n").alias("rows"), F.max("n").alias("kept"))
    found = groups.groupBy("at", "rest.dependent").agg(F.sum("rows"), F.sum("kept")).collect()
    return [(tuple(c for c in sets[at] if c != dependent), dependent, rows, kept) for at, dependent, rows, kept in found]


def column_dependencies(df: DataFrame, columns: Sequence[str], max_error: float = 0.02) -> DataFrame:
    """Minimal sets of ``columns`` that determine another one.

    Rows count where the set and the column are all present.  ``error`` is the
    smallest share of them to remove so that rows equal in the set are equal
    in the column, at most ``max_error``.  A set is left out if a smaller part
    of it determines the column already.
    """
    counted = df.groupBy(*columns).agg(F.count("*").alias("n")).persist()
    found: dict[str, list[tuple[str, ...]]] = {c: [] for c in columns}
    results = []
    try:
        for size in range(1, len(columns)):
            is_open = lambda rest, column: not any(set(known) <= set(rest) for known in found[column])
            sets = [kept for kept in combinations(columns, size + 1) if any(is_open(set(kept) - {c}, c) for c in kept)]
            if not sets:
                break
            level = [r for r in _exceptions(counted, columns, sets) if is_open(r[0], r[1]) and r[2] - r[3] <= max_error * r[2]]
            for determinant, dependent, rows, kept in level:
                found[dependent].append(determinant)
                results.append((", ".join(determinant), dependent, rows, (rows - kept) / rows))
    finally:
        counted.unpersist()
    return df.sparkSession.createDataFrame(results, RESULT)
