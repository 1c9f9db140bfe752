"""Rule-based repair of missing item, quantity, price and total cells.

Every rule fills only NULL cells and sees the results of the rules before
it.  Lookups are ordinary joins, which Spark broadcasts where it finds a side
small; the arithmetic rules are plain expressions.  Working values stay exact
decimals until ``to_published_types`` rounds them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.functions import WORK_DECIMAL, round_quantity, to_cents
from tillsift.session import checkpoint_dir
from tillsift.sources.tables import require_unique

# The four menu items whose price no other item has.
PARITY_PRICE_LOOKUP = {"Coffee": "2", "Cookie": "1", "Salad": "5", "Tea": "1.5"}
# Catch-all item rule: listed prices name an item, 3 and 4 stay unknown, any other price means Salad.
CATCH_ALL_PRICES = {"1.5": "Tea", "1": "Cookie", "2": "Coffee"}
CATCH_ALL_SKIP = ("3", "4")
CATCH_ALL_ITEM = "Salad"
# Prices for items that share a price, used only when quantity is missing and total is known.
SHARED_PRICE_ITEMS = {"Cake": "3", "Sandwich": "4", "Smoothie": "4"}

REPAIR_COLUMNS = ("item", "quantity", "price_per_unit", "total_spent")


def _dec(v) -> Column:
    return F.lit(Decimal(str(v))).cast(WORK_DECIMAL)


def _work(c: Column) -> Column:
    return c.try_cast(WORK_DECIMAL)


def price_lookup(spark: SparkSession, pairs: Mapping[str, str]) -> DataFrame:
    """A literal (item, price_per_unit) lookup."""
    rows = [(k, Decimal(v)) for k, v in pairs.items()]
    return spark.createDataFrame(rows, "item string, price_per_unit decimal(10,2)")


def unique_price_lookup(menu: DataFrame) -> DataFrame:
    """Menu rows whose price no other menu item has."""
    single = menu.groupBy("price_per_unit").agg(F.count(F.lit(1)).alias("n")).filter("n = 1")
    return menu.join(single.select("price_per_unit"), "price_per_unit", "left_semi").select("item", "price_per_unit")


def impute_from_lookup(df: DataFrame, lookup: DataFrame, key: str, value: str, target: str | None = None) -> DataFrame:
    """Fill NULL ``target`` from ``lookup`` matched on ``key``; other rows unchanged.

    The lookup key must be unique, so the left join can never add rows.
    """
    target = target or value
    lk = lookup.select(F.col(key).alias("__lk_key"), F.col(value).alias("__lk_value")).dropna()
    require_unique(lk, "__lk_key", f"lookup on {key}")
    joined = df.join(lk, F.col(key) == F.col("__lk_key"), "left")
    filled = F.coalesce(F.col(target), F.col("__lk_value").cast(df.schema[target].dataType))
    return joined.withColumn(target, filled).drop("__lk_key", "__lk_value")


def impute_price_from_item(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Price from item through an (item, price_per_unit) lookup."""
    return impute_from_lookup(df, lookup, "item", "price_per_unit")


def impute_item_from_price(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Item from price, for prices that name one item only in ``lookup``."""
    lk = lookup.select(F.col("price_per_unit").cast(WORK_DECIMAL).alias("price_per_unit"), "item")
    single = lk.groupBy("price_per_unit").agg(F.count(F.lit(1)).alias("n")).filter("n = 1")
    lk = lk.join(single.select("price_per_unit"), "price_per_unit", "left_semi")
    keyed = df.withColumn("__price_key", F.col("price_per_unit").cast(WORK_DECIMAL))
    out = impute_from_lookup(keyed, lk.withColumnRenamed("price_per_unit", "__price_key"), "__price_key", "item")
    return out.drop("__price_key")


def impute_product(df: DataFrame, target: str = "total_spent", a: str = "quantity", b: str = "price_per_unit") -> DataFrame:
    """Missing ``target`` = a × b when both are present."""
    return df.withColumn(target, F.coalesce(F.col(target), _work(F.try_multiply(F.col(a), F.col(b)))))


def impute_quotient(
    df: DataFrame, target: str, num: str, den: str, where: Column | None = None
) -> DataFrame:
    """Missing ``target`` = num ÷ den; a zero or missing divisor fills nothing."""
    q = _work(F.try_divide(F.col(num), F.col(den)))
    cond = F.col(target).isNull() & (F.col(den) != 0)
    if where is not None:
        cond = cond & where
    return df.withColumn(target, F.when(cond, q).otherwise(F.col(target)))


def impute_quantity_and_price(df: DataFrame) -> DataFrame:
    """Quantity from total ÷ price, then price from total ÷ quantity."""
    df = impute_quotient(df, "quantity", "total_spent", "price_per_unit")
    return impute_quotient(df, "price_per_unit", "total_spent", "quantity")


def impute_item_catch_all(df: DataFrame) -> DataFrame:
    """Missing item from a present price: listed prices name an item, 3 and 4
    leave it missing, and any other price becomes Salad."""
    p = F.col("price_per_unit")
    rule = None
    for price, item in CATCH_ALL_PRICES.items():
        cond = p == _dec(price)
        rule = F.when(cond, F.lit(item)) if rule is None else rule.when(cond, F.lit(item))
    rule = rule.when(p.isin([_dec(x) for x in CATCH_ALL_SKIP]), F.lit(None)).otherwise(F.lit(CATCH_ALL_ITEM))
    fill = F.when(F.col("item").isNull() & p.isNotNull(), rule)
    return df.withColumn("item", F.coalesce(F.col("item"), fill))


def impute_shared_price_items(df: DataFrame) -> DataFrame:
    """Price for items that share a price, only where quantity is missing and total known."""
    rule = None
    for item, price in SHARED_PRICE_ITEMS.items():
        cond = F.col("item") == item
        rule = F.when(cond, _dec(price)) if rule is None else rule.when(cond, _dec(price))
    cond = F.col("quantity").isNull() & F.col("total_spent").isNotNull() & F.col("price_per_unit").isNull()
    filled = F.when(cond, rule).otherwise(F.col("price_per_unit"))
    return df.withColumn("price_per_unit", filled.cast(df.schema["price_per_unit"].dataType))


def parity_steps(spark: SparkSession) -> list[Callable[[DataFrame], DataFrame]]:
    """The seven fill steps in order, with the four-item lookup and the catch-all rules."""
    lookup = price_lookup(spark, PARITY_PRICE_LOOKUP)
    return [
        lambda df: impute_price_from_item(df, lookup),
        lambda df: impute_item_from_price(df, lookup),
        impute_product,
        impute_quantity_and_price,
        impute_item_catch_all,
        impute_shared_price_items,
        lambda df: impute_quotient(df, "quantity", "total_spent", "price_per_unit", where=F.col("item").isNotNull()),
    ]


def repair_parity(df: DataFrame) -> DataFrame:
    """Apply the seven fill steps."""
    return reduce(lambda rows, step: step(rows), parity_steps(df.sparkSession), df)


def repair_with_steps(df: DataFrame) -> DataFrame:
    """Apply the seven fill steps and note, as ``<column>_step``, which one filled each cell.

    0 means that the cell was present, NULL that it is still missing.
    """
    def note(rows: DataFrame, step: int) -> DataFrame:
        marks = {c: F.when(F.col(c).isNotNull(), F.lit(step)) for c in REPAIR_COLUMNS}
        return rows.withColumns({f"{c}_step": F.coalesce(f"{c}_step", m) if step else m for c, m in marks.items()})

    df = note(df, 0)
    for number, step in enumerate(parity_steps(df.sparkSession), start=1):
        df = note(step(df), number)
    return df


def filled_cells(df: DataFrame) -> DataFrame:
    """One row per cell that a step filled, from rows that ``repair_with_steps`` marked."""
    cells = [F.struct(F.lit(c).alias("column"), F.col(f"{c}_step").alias("step"), F.col(c).cast("string").alias("value")) for c in REPAIR_COLUMNS]
    return df.select("transaction_id", F.inline(F.array(*cells))).filter("step > 0 and value is not null")


def repair_complete_pass(df: DataFrame, menu: DataFrame) -> DataFrame:
    """One pass of the full-menu rules: price from any menu item, total,
    quantity and price from the others, then item from a price held by one item."""
    df = impute_price_from_item(df, menu.select("item", "price_per_unit"))
    df = impute_product(df)
    df = impute_quantity_and_price(df)
    return impute_item_from_price(df, unique_price_lookup(menu))


def repair_complete(df: DataFrame, menu: DataFrame) -> DataFrame:
    return repair_complete_pass(df, menu)


def _null_cells(df: DataFrame, cols: Sequence[str] = REPAIR_COLUMNS) -> int:
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return sum(row[c] for c in cols)


def repair_to_fixpoint(df: DataFrame, menu: DataFrame) -> tuple[DataFrame, int]:
    """Repeat the full-menu pass until a whole pass fills no cell.

    Rules only ever fill NULL cells, so a pass changed nothing exactly when
    the number of NULL cells did not fall.  Each pass is checkpointed, which
    keeps the plan the same size however many passes run.  Returns the
    repaired rows and the number of passes, counting the final unchanged one.
    """
    checkpoint_dir(df.sparkSession)
    current = df.checkpoint(eager=True)
    nulls = _null_cells(current)
    passes = 0
    while True:
        passes += 1
        nxt = repair_complete_pass(current, menu).checkpoint(eager=True)
        after = _null_cells(nxt)
        current = nxt
        if after == nulls:
            return current, passes
        nulls = after


def drop_missing(df: DataFrame, critical: Sequence[str], how: str = "all", placeholder: str = "Unknown") -> DataFrame:
    """Remove rows whose critical cells are all (or any) missing; the placeholder counts as missing."""
    miss = [
        (F.col(c).isNull() | (F.col(c) == placeholder)) if df.schema[c].dataType.simpleString() == "string" else F.col(c).isNull()
        for c in critical
    ]
    cond = miss[0]
    for m in miss[1:]:
        cond = (cond & m) if how == "all" else (cond | m)
    return df.filter(~F.coalesce(cond, F.lit(False)))


def exact_median(df: DataFrame, group_by: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group, NULLs ignored.

    Values are first counted per (group, value) with map-side combining, so a
    hot group never gathers its raw rows in one task; the median is then read
    off the running counts of each group's distinct values.
    """
    from pyspark.sql import Window

    hist = df.filter(F.col(value).isNotNull()).groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*group_by).orderBy(value)
    hist = hist.withColumn("__cum", F.sum("__n").over(w)).withColumn(
        "__total", F.sum("__n").over(Window.partitionBy(*group_by))
    )
    lo = F.floor((F.col("__total") + 1) / 2)
    hi = F.floor(F.col("__total") / 2) + 1
    hist = hist.withColumn("__prev", F.col("__cum") - F.col("__n"))
    hits_lo = (F.col("__prev") < lo) & (F.col("__cum") >= lo)
    hits_hi = (F.col("__prev") < hi) & (F.col("__cum") >= hi)
    return hist.groupBy(*group_by).agg(
        ((F.max(F.when(hits_lo, F.col(value))) + F.max(F.when(hits_hi, F.col(value)))) / 2).alias(name)
    )


def impute_statistic(df: DataFrame, cols: Mapping[str, str], by: str = "item") -> DataFrame:
    """Fill NULLs of each column with its group's exact median, else the overall median.

    ``cols`` maps a column to its rounding: ``'int'`` rounds half up to an
    integer, ``'cents'`` to cents.  The medians are small tables (one row per
    group) joined back.
    """
    out = df
    for c, rounding in cols.items():
        per_group = exact_median(df, [by], c, "__m")
        # The overall median is one value: read it once and inline it.
        overall = exact_median(df.withColumn("__all", F.lit(1)), ["__all"], c, "__mall").first()
        fallback = F.lit(overall["__mall"] if overall else None)
        out = out.join(per_group, by, "left")
        fill = F.coalesce(F.col("__m"), fallback)
        fill = round_quantity(fill) if rounding == "int" else to_cents(fill)
        out = out.withColumn(c, F.coalesce(F.col(c), fill.cast(df.schema[c].dataType))).drop("__m")
    return out.select(*df.columns)
