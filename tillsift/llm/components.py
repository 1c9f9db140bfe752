"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsift.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("a", "b").union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("root"))
    moved = down.join(least, "a").filter("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(least.select("a", F.col("root").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and
    links from an id to itself do not matter, links with a null end are
    ignored.  Returns ``id`` and ``component_id`` for each id that has a link
    to another id; an empty table gives an empty table.

    Each pass hooks every id to its smallest neighbour with plain grouped
    minima and joins, so a hub with very many links is combined before the
    shuffle and never gathered in one task.  The number of passes grows with
    the logarithm of the longest chain, not with the number of ids.
    """
    checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").filter("a <> b").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or tuple(state) == seen:
            roots = links.select("b", "b").distinct()
            return links.union(roots).toDF("id", "component_id")
        seen = tuple(state)
        links = _small_star(_large_star(links)).filter("a <> b").distinct().checkpoint()
