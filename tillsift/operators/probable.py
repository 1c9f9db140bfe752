"""Filling several missing cells of a row together with their most probable values.

The probabilities of all combinations of values are learned by expectation
maximisation: a row with gaps counts for every combination that it may have
been, in proportion to what is known of them so far.  All steps work on
distinct combinations with their counts, never on single rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.session import checkpoint_dir

FILLED = ("item", "quantity", "price_per_unit")
CELLS = (*FILLED, "total_spent")
ROUNDS = 5
# What a row shares with the combinations it is filled from, most telling first: the total counts least.
SHARED = sorted((kept for size in range(len(CELLS)) for kept in combinations(CELLS, size)), key=lambda kept: -sum(1 if c == "total_spent" else 2 for c in kept))


def _key(df: DataFrame, kept: tuple[str, ...] = CELLS) -> Column:
    """The cells ``kept`` of a row, the others NULL, as one value to group and join by."""
    return F.struct(*[(F.col(c) if c in kept else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in CELLS])


def _with_keys(known: DataFrame) -> DataFrame:
    """Each combination once per set of cells that a row with gaps may share with it."""
    return known.withColumn("key", F.explode(F.array(*[_key(known, kept) for kept in SHARED])))


def learn_combinations(df: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``weight``, the expected number of rows, of each combination of ``CELLS`` seen in full."""
    checkpoint_dir(df.sparkSession)
    counted = df.groupBy(*CELLS).agg(F.count("*").alias("seen")).checkpoint()
    full = F.forall(F.array(*[F.col(c).isNotNull() for c in CELLS]), lambda present: present)
    known = counted.filter(full).withColumn("weight", F.col("seen").cast("double"))
    gaps = counted.filter(~full).select(_key(counted).alias("key"), F.col("seen").alias("rows"))
    for _ in range(rounds):
        keyed = _with_keys(known)
        shares = keyed.groupBy("key").agg(F.sum("weight").alias("all")).join(gaps, "key").select("key", (F.col("rows") / F.col("all")).alias("share"))
        expected = F.first("seen") + F.sum(F.col("weight") * F.coalesce("share", F.lit(0.0)))
        known = keyed.join(shares, "key", "left").groupBy(*CELLS).agg(F.first("seen").alias("seen"), expected.alias("weight")).checkpoint()
    return known.drop("seen")


def _most_frequent(df: DataFrame, column: str) -> Column:
    counted = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n"))
    return counted.agg(F.max_by(column, F.struct("n", column))).scalar()


def fill_most_probable(df: DataFrame, known: DataFrame) -> DataFrame:
    """Fill missing items, quantities and prices with the likeliest combination of ``known``, then missing totals.

    ``known`` comes from ``learn_combinations``.  A row that agrees with no
    combination in all its cells is filled from those that agree in most.
    Adds ``probability``: that all filled items, quantities and prices are
    right, 1 where none was missing.  Where nothing is known, each column's
    most frequent value is taken, at a probability of 0.
    """
    choices = _with_keys(known).groupBy("key", F.struct(*FILLED).alias("choice")).agg(F.sum("weight").alias("weight"))
    best = choices.groupBy("key").agg(F.max_by("choice", F.struct("weight", "choice")).alias("choice"), (F.max("weight") / F.sum("weight")).alias("probability"))
    missing = F.exists(F.array(*[F.col(c).isNull() for c in FILLED]), lambda gap: gap)
    gaps = df.filter(missing).select(*CELLS).distinct()
    shared = F.array(*[F.when(F.forall(F.array(*[F.col(c).isNotNull() for c in kept] or [F.lit(True)]), lambda present: present), F.struct(F.lit(rank).alias("rank"), _key(df, kept).alias("key"))) for rank, kept in enumerate(SHARED)])
    tried = gaps.select(_key(df).alias("row"), F.explode(F.array_compact(shared)).alias("try")).select("row", "try.rank", "try.key").join(best, "key")
    answers = tried.groupBy("row").agg(F.min_by(F.struct("choice", "probability"), "rank").alias("answer"))
    filled = df.withColumn("row", F.when(missing, _key(df))).join(answers, "row", "left")
    cells = {c: F.coalesce(c, F.col("answer.choice")[c], _most_frequent(df, c)) for c in FILLED}
    filled = filled.select(*[cells.get(c, F.col(c)).alias(c) for c in df.columns], F.when(F.col("row").isNull(), 1.0).otherwise(F.coalesce("answer.probability", F.lit(0.0))).alias("probability"))
    total = F.coalesce("total_spent", (F.col("quantity") * F.col("price_per_unit")).try_cast(df.schema["total_spent"].dataType))
    return filled.withColumn("total_spent", total)


def blanked(df: DataFrame, share: float = 0.1, seed: int = 1) -> DataFrame:
    """A random ``share`` of the complete rows with one to three of the cells to fill blanked.

    The true cells stand in ``truth``.  The draw depends on the row's values
    only, so a second run blanks the same cells.
    """
    draw = lambda number, below: F.pmod(F.xxhash64(F.lit(seed), F.lit(number), "transaction_id", *CELLS), F.lit(below))
    complete = df.dropna(subset=list(CELLS)).filter(draw(0, 10_000) < int(share * 10_000))
    gaps = 1 + draw(1, 2 ** len(FILLED) - 1)  # a bit for each cell
    truth = complete.withColumn("truth", F.struct(*FILLED)).withColumn("gaps", gaps)
    return truth.withColumns({c: F.when(F.col("gaps").bitwiseAND(F.lit(2**at)) == 0, F.col(c)) for at, c in enumerate(FILLED)}).drop("gaps")


def measure_repairs(df: DataFrame, share: float = 0.1, seed: int = 1) -> DataFrame:
    """How well gaps are filled: ``rows`` blanked, share of them filled ``right`` and mean ``probability``.

    The blanked rows are taken out of what the repair learns from.
    """
    test = blanked(df, share, seed)
    rest = df.join(test.select("transaction_id").distinct(), "transaction_id", "left_anti")
    filled = fill_most_probable(test, learn_combinations(rest))
    right = F.struct(*FILLED) == F.col("truth")
    return filled.agg(F.count("*").alias("rows"), F.avg(right.cast("double")).alias("right"), F.avg("probability").alias("probability"))
