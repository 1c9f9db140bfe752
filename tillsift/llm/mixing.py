"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is as large as the corpus.  It is handed out in equal blocks of words:
first to sources by their targets, then within a source to shards by their
size, each time to the highest quotients.  A shard fills its blocks from its
documents in a seeded order, going round again where a source is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsift.llm.shared import stored

BLANKS = " \t\n\x0b\f\r"
DOCS_PER_SHARD = 2000


def word_count(text: str) -> Column:
    """Words between ASCII white space; 0 for null."""
    bare = F.btrim(F.col(text), F.lit(BLANKS))
    return F.when(F.length(bare) > 0, F.size(F.split(bare, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: DataFrame, cycle: int = 3, most: int = 3) -> DataFrame:
    """Target words of each ``source`` of ``sizes`` (source, size).

    Sources in code point order, null last, weigh 1 to ``cycle``, repeating.
    They share the total size by weight; no target passes ``most`` times its
    source's size, and what that leaves over goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = totals.withColumn("weight", F.pmod(F.row_number().over(in_order) - 1, F.lit(cycle)) + 1).withColumn("cap", F.col("source_size") * most)
    # Sources reach their caps in the order of cap per weight.  The level at
    # which the rest share out evenly is the first that stays below the next cap.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    reached = levels.withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), F.col("level")))).over(everything)["level"])
    target = F.coalesce(F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")), F.col("cap").cast("double"))
    return reached.select("source", "source_size", target.alias("target"))


def apportion(claims: DataFrame, within: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """Give each group's ``seats`` to its claimants by the highest quotients votes / (2 n + 1).

    A divisor a little above and one a little below the fair one bound each
    claimant's seats, so only the few seats between them are ranked, however
    many there are in all.  Ties go to the smaller ``key``.  Returns
    ``within``, ``key`` and ``quota``.
    """
    group = Window.partitionBy(*within)
    total, claimants = F.sum(votes).over(group), F.count("*").over(group)
    scaled = lambda change: F.when(total > 0, F.greatest(F.lit(0), F.floor(F.col(votes) * F.greatest(F.col(seats) + change, F.lit(0)) / total + 0.5))).otherwise(0)
    bounds = claims.withColumns({"sure": scaled(-claimants / 2), "most": scaled(claimants / 2) + 1})
    quotient = F.col(votes) / (2 * F.col("seat") + 1)
    open_seats = bounds.withColumn("left", F.col(seats) - F.sum("sure").over(group)).withColumn("seat", F.explode(F.sequence("sure", "most")))
    best = Window.partitionBy(*within).orderBy(quotient.desc(), key, "seat")
    won = open_seats.withColumn("won", (F.row_number().over(best) <= F.col("left")).cast("long"))
    return won.groupBy(*within, key).agg((F.min("sure") + F.sum("won")).alias("quota"))


def mix(docs: DataFrame, seed: int = 11, block_words: int = 16) -> DataFrame:
    """Decide how many words the mix takes from each document.

    Reads ``doc_id``, ``text`` and ``source`` of ``docs``; a null source is a
    source of its own, a null text has no words.  Returns ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``taken``.  A
    document is taken whole, whole several times, or cut where its shard's
    last block ends, and never more than three times.  The same rows give the
    same mix, however they are partitioned.
    """
    sizes = stored(docs.select("doc_id", F.struct("source").alias("origin"), word_count("text").alias("size")), "sizes")
    shards = 1 + sizes.count() // DOCS_PER_SHARD
    sizes = sizes.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)))
    per_shard = stored(sizes.groupBy("origin", "shard").agg(F.sum("size").alias("size")), "shards")
    targets = source_targets(per_shard.select("origin.source", "size")).withColumn("origin", F.struct("source")).drop("source")
    everything = Window.partitionBy()
    blocks = F.floor(F.sum("source_size").over(everything) / block_words)
    for_source = apportion(targets.withColumns({"blocks": blocks, "all": F.lit(0)}), ["all"], "origin", "target", "blocks").drop("all")
    for_shard = apportion(per_shard.join(for_source, "origin"), ["origin"], "shard", "size", "quota")
    seeded = Window.partitionBy("origin", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    ahead = F.sum("size").over(seeded.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    words = F.least(F.col("quota") * block_words, 3 * F.col("shard_size"))
    rounds = F.when(F.col("shard_size") > 0, F.floor(words / F.col("shard_size"))).otherwise(0)
    rest = words - rounds * F.col("shard_size")
    return (
        sizes.withColumn("ahead", ahead)
        .join(per_shard.withColumnRenamed("size", "shard_size").join(for_shard, ["origin", "shard"]), ["origin", "shard"])
        .join(targets, "origin")
        .select("doc_id", "origin.source", "size", "source_size", "target", (rounds * F.col("size") + F.least(F.greatest(rest - F.col("ahead"), F.lit(0)), F.col("size"))).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: documents with the text that the mix takes of them.

    A text taken several times is repeated on new lines; a cut one keeps its
    first words.  Documents that the mix leaves out are dropped, all columns
    are kept.
    """
    taken = mix(docs, seed).select("doc_id", F.col("size").alias("_size"), F.col("taken").alias("_taken")).filter("_taken > 0")
    times = F.floor(F.col("_taken") / F.col("_size")).cast("int")
    rest = F.pmod("_taken", "_size").cast("int")
    start = F.when(rest > 0, F.array(F.array_join(F.slice(F.split(F.btrim(F.col("text"), F.lit(BLANKS)), r"[\x20\x09-\x0D]+"), F.lit(1), rest), " "))).otherwise(F.array().cast("array<string>"))
    text = F.when(F.col("_taken") == F.col("_size"), F.col("text")).otherwise(F.array_join(F.concat(F.array_repeat("text", times), start), "\n"))
    return docs.join(taken, "doc_id").withColumn("text", text).select(*docs.columns)
