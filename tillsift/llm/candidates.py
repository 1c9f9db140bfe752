"""From buckets of likely matches to verified links, in linear work."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from pyspark.sql.window import Window

from tillsift.llm.components import connected_components
from tillsift.llm.shared import stored

SMALL_BUCKET = 24
SLACK = 1e-6  # so that rounding never rules out a pair at the threshold
PARITIES = 2048
BLOCK = 2000


def shared_buckets(keys: DataFrame) -> DataFrame:
    """Store the rows of ``keys`` (bucket, id) that share a bucket with another id, with its first id as ``leader``.

    Repeated rows count once.  Most buckets hold a single id, so the keys are
    shuffled once, and only what is shared goes further.
    """
    bucket = Window.partitionBy("bucket")
    led = keys.select("bucket", "id", F.min("id").over(bucket).alias("leader"), F.max("id").over(bucket).alias("last"))
    return stored(led.filter("leader < last").drop("last").distinct(), "buckets")


def _with_parities(sets: DataFrame) -> DataFrame:
    """Put ``size`` and ``parities`` in place of ``tokens``: 2048 bits, each telling whether an odd number of tokens falls on it.

    Bits that differ between two sets stand for at least as many tokens that
    only one of them has.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                tokens = part.column("tokens")
                sizes = pc.list_value_length(tokens)
                row = np.repeat(np.arange(len(part)), sizes.to_numpy())
                odd = np.bincount(row * PARITIES + (tokens.flatten().to_numpy() >> 20) % PARITIES, minlength=len(part) * PARITIES) & 1
                packed = np.packbits(odd.astype(np.uint8)).tobytes()
                width = PARITIES // 8
                parities = pa.array([packed[at : at + width] for at in range(0, len(packed), width)], pa.binary())
                yield part.drop_columns("tokens").append_column("size", sizes.cast(pa.int64())).append_column("parities", parities)

    kept = [field for field in sets.schema.fields if field.name != "tokens"]
    return sets.mapInArrow(add, StructType([*kept, StructField("size", LongType()), StructField("parities", BinaryType())]))


def rare_pairs(sets: DataFrame, similarity: float, *within: str) -> DataFrame:
    """The few pairs (a, b) of different components whose sets may reach the Jaccard ``similarity``.

    ``sets`` has the columns id, component and ``tokens``, an array without
    repeats; pairs agree in the columns ``within``.  Variants of one text share
    most tokens, rare ones too, so a join on tokens would list nearly all their
    pairs, many times over.  Instead the sets are dealt into blocks, and two
    blocks at a time are compared by parities in one task's memory.  Only pairs
    that the parities cannot rule out become rows, each of them once or twice.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                (a, x, one, bits), (b, y, other, their_bits) = (_block(batch.column(side)[at].values) for side in ("strays", "others"))
                for start in range(0, len(a), 200):
                    part = slice(start, start + 200)
                    apart = np.zeros((len(a[part]), len(b)), np.int16)
                    for mine, theirs in zip(bits, their_bits):
                        apart += np.bitwise_count(mine[part, None] ^ theirs)
                    sizes = one[part, None]
                    close = apart * (1 + similarity) <= (1 - similarity) * (sizes + other) + SLACK
                    close &= np.minimum(sizes, other) >= similarity * np.maximum(sizes, other) - SLACK
                    i, j = np.nonzero(close & (x[part, None] != y))
                    yield pa.RecordBatch.from_arrays([pa.array(a[part][i]), pa.array(b[j])], ["a", "b"])

    def blocks(rows: DataFrame, members: str, name: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.ceil(F.col(members) / BLOCK)).alias("block")
        return rows.groupBy("group", "rest", block).agg(F.collect_list(F.struct("id", "component", "size", "parities")).alias(name))

    sets = stored(_with_parities(sets.withColumn("group", F.struct(F.lit(0), *within))), "parities")
    # Of two components in a group at least one is not the largest there.
    shares = sets.groupBy("group", "component").agg(F.count("*").alias("n")).groupBy("group")
    shares = shares.agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("members"), (F.sum("n") - F.max("n")).alias("rest"))
    sets = sets.join(shares.filter("rest > 0"), "group")
    strays = blocks(sets.filter("component <> main"), "rest", "strays").drop("rest")
    # Each block goes to every block of strays, so that a large group is shared by many tasks.
    others = blocks(sets, "members", "others").withColumn("block", F.explode(F.sequence(F.lit(0), F.ceil(F.col("rest") / BLOCK) - 1)))
    met = strays.join(others, ["group", "block"])
    return met.select("strays", "others").mapInArrow(compare, "a bigint, b bigint")


def _block(rows: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, components, sizes and parities of a block, the last with a row per 64 bits."""
    ids, components, sizes = (rows.field(name).to_numpy() for name in ("id", "component", "size"))
    bits = np.frombuffer(b"".join(rows.field("parities").to_pylist()), np.uint64)
    return ids, components, sizes, np.ascontiguousarray(bits.reshape(len(ids), -1).T)


def link_members(members: DataFrame, tokens: Callable[[DataFrame], DataFrame], verify: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Links (a, b) that join all truly similar members of the same buckets.

    ``members`` comes from ``shared_buckets``; ``verify`` keeps the truly
    similar of given pairs (a, b), which have a Jaccard similarity of
    ``similarity`` at least in their sets of ``tokens`` (id, tokens).

    Copies share many buckets, so each member is first compared with one
    leader only, the smallest of its buckets', then with those leaders that it
    is not joined to by then.  What is still apart is compared pair by pair in
    small buckets.  Large ones that have members in common form a family, whose
    members are compared in blocks, which finds every similar pair without
    listing all pairs.
    """
    def links(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).filter("a < b").distinct()
        return stored(verify(ordered), "links")

    def grouped(ids: DataFrame, column: str, component: str) -> DataFrame:
        return ids.join(groups.toDF(column, component), column, "left").withColumn(component, F.coalesce(component, column))

    found = links(members.groupBy("id").agg(F.min("leader").alias("leader")).toDF("a", "b"))
    groups = stored(connected_components(found), "groups")
    led = members.filter("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    found = found.union(links(grouped(grouped(led, "a", "x"), "b", "y").filter("x <> y")))
    groups = stored(connected_components(found), "groups")

    named = grouped(members.select("bucket", "id"), "id", "component")
    split = named.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members")).filter("least < most")
    apart = stored(named.join(split.select("bucket", "members"), "bucket"), "apart")
    small = apart.filter(F.col("members") <= SMALL_BUCKET).select("bucket", "id", "component")
    pairs = small.join(small.toDF("bucket", "other", "theirs"), "bucket").filter("id < other and component <> theirs")
    # The first member of a component, which the others often come from, stands for it as well.
    meet = F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in (("id", "other"), ("id", "theirs"), ("other", "component"))])
    found = found.union(links(pairs.select(F.inline(meet))))
    large = apart.filter(F.col("members") > SMALL_BUCKET).withColumn("first", F.min("id").over(Window.partitionBy("bucket")))
    large = stored(large.select("id", "component", "first"), "large")
    if large.isEmpty():
        return found
    both = large.select("id", "first").union(large.select("component", "first"))
    families = connected_components(both.toDF("a", "b")).toDF("id", "family")
    large = large.select("id", "component").union(large.select("component", "component")).distinct().join(families, "id")
    large = stored(large, "families")
    return found.union(links(rare_pairs(tokens(large.select("id")).join(large, "id"), similarity, "family")))
