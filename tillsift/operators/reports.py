"""Sales reports over the published table.

Reports aggregate first and rank afterwards, so every window runs over a
handful of aggregated rows (items, days, months), never over sales rows.
Exact distinct order counts use Spark's multi-phase distinct aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillsift.functions import month_name, weekday_name

PLACEHOLDER = "Unknown"
MONEY_SUM = "decimal(20,2)"
# Order-size buckets by units: 1 Single, 2-3 Small, 4-5 Large.
ORDER_SIZES = (("Single", 1, 1), ("Small", 2, 3), ("Large", 4, 5))
# Seasons by month number.
SEASONS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8), "Autumn": (9, 10, 11)}


def known(df: DataFrame, cols: Sequence[str] = ("item",), placeholder: str = PLACEHOLDER) -> DataFrame:
    """Rows whose listed columns are not exactly the placeholder."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != placeholder)
    return df.filter(cond)


def revenue(col: str = "total_spent") -> Column:
    return F.sum(col).cast(MONEY_SUM)


def units(col: str = "quantity") -> Column:
    return F.sum(col).cast("long")


def orders(col: str = "transaction_id") -> Column:
    return F.count_distinct(col)


def dense_rank_desc(measure: str, partition_by: Sequence[str] = (), name: str = "rank") -> Column:
    """Dense rank by ``measure`` descending; NULL measures get a NULL rank.

    Only call this on aggregated rows: the window is unpartitioned when
    ``partition_by`` is empty.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc_nulls_last())
    return F.when(F.col(measure).isNotNull(), F.dense_rank().over(w)).cast("int").alias(name)


def ranked(agg: DataFrame, measure: str, partition_by: Sequence[str] = ()) -> DataFrame:
    return agg.select(*agg.columns, dense_rank_desc(measure, partition_by))


def grand_totals(df: DataFrame) -> DataFrame:
    """Units and revenue over all rows and over rows with a known item, in one pass."""
    is_known = F.col("item") != PLACEHOLDER
    return df.agg(
        units().alias("units_all"),
        revenue().alias("revenue_all"),
        F.sum(F.when(is_known, F.col("quantity"))).cast("long").alias("units_known"),
        F.sum(F.when(is_known, F.col("total_spent"))).cast(MONEY_SUM).alias("revenue_known"),
    )


def order_count(df: DataFrame) -> DataFrame:
    return known(df).agg(orders().alias("orders"))


def avg_order_value(df: DataFrame) -> DataFrame:
    """Known revenue ÷ distinct known orders; orders without a total still count."""
    agg = known(df).agg(revenue().alias("revenue"), orders().alias("orders"))
    return agg.select("revenue", "orders", F.try_divide(F.col("revenue").cast("double"), F.col("orders")).alias("avg_order_value"))


def avg_unit_price(df: DataFrame) -> DataFrame:
    agg = known(df).agg(revenue().alias("revenue"), units().alias("units"))
    ratio = F.when(F.col("units") != 0, F.col("revenue").cast("double") / F.col("units"))
    return agg.select("revenue", "units", ratio.alias("avg_unit_price"))


def revenue_by(df: DataFrame, dim: Column | str, name: str | None = None) -> DataFrame:
    d = F.col(dim) if isinstance(dim, str) else dim
    return df.groupBy(d.alias(name) if name else d).agg(revenue().alias("revenue"))


def revenue_by_item(df: DataFrame, known_only: bool = False) -> DataFrame:
    src = known(df) if known_only else df
    return ranked(revenue_by(src, "item"), "revenue")


def units_by_item(df: DataFrame) -> DataFrame:
    return ranked(known(df).groupBy("item").agg(units().alias("units")), "units")


def revenue_by_day(df: DataFrame) -> DataFrame:
    return ranked(revenue_by(df.filter(F.col("transaction_date").isNotNull()), "transaction_date"), "revenue")


def revenue_by_month(df: DataFrame) -> DataFrame:
    dated = df.filter(F.col("transaction_date").isNotNull())
    return ranked(revenue_by(dated, month_name("transaction_date"), "month"), "revenue")


def orders_by_period(df: DataFrame, period: str) -> DataFrame:
    """Distinct known orders per weekday or month name, ranked."""
    label = weekday_name("transaction_date") if period == "weekday" else month_name("transaction_date")
    src = known(df).filter(F.col("transaction_date").isNotNull())
    return ranked(src.groupBy(label.alias(period)).agg(orders().alias("orders")), "orders")


def order_size_counts(df: DataFrame, only: str | None = None) -> DataFrame:
    """Known orders per item and size bucket; quantities outside the buckets are left out."""
    q = F.col("quantity")
    bucket = None
    for name, lo, hi in ORDER_SIZES:
        cond = q.between(lo, hi)
        bucket = F.when(cond, name) if bucket is None else bucket.when(cond, name)
    out = (
        known(df)
        .withColumn("order_size", bucket)
        .filter(F.col("order_size").isNotNull())
        .groupBy("item", "order_size")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return out.filter(F.col("order_size") == only) if only else out


def share_of_revenue(df: DataFrame, dim: str) -> DataFrame:
    """Percent of known revenue per ``dim``; unknown values of ``dim`` and item are left out of both parts.

    The denominator is the sum of the per-group revenues, taken with a window
    over the few aggregated rows.
    """
    agg = known(df, ("item", dim)).groupBy(dim).agg(revenue().alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy())
    share = F.when(total != 0, F.col("revenue").cast("double") * 100 / total.cast("double"))
    return agg.select(dim, "revenue", share.alias("share_pct"))


def category_of(df: DataFrame, menu: DataFrame, unknown: str | None = None, other: str | None = None) -> DataFrame:
    """Attach the menu category of each item (exact match) through a join."""
    from tillsift.sources.tables import require_unique

    lk = menu.select(F.col("item").alias("__menu_item"), "category")
    require_unique(lk, "__menu_item", "menu")
    out = df.join(lk, F.col("item") == F.col("__menu_item"), "left").drop("__menu_item")
    if unknown is not None or other is not None:
        out = out.withColumn(
            "category",
            F.when(F.col("category").isNotNull(), F.col("category"))
            .when(F.col("item") == PLACEHOLDER, F.lit(unknown))
            .otherwise(F.lit(other)),
        )
    return out


def category_revenue(df: DataFrame, menu: DataFrame) -> DataFrame:
    """Known revenue per menu category, with the overall known revenue on every row."""
    agg = category_of(known(df), menu).groupBy("category").agg(revenue().alias("revenue"))
    return agg.select("category", "revenue", F.sum("revenue").over(Window.partitionBy()).cast(MONEY_SUM).alias("overall_total"))


def above_average(df: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` items whose revenue is strictly above the mean item revenue."""
    agg = revenue_by(df, "item")
    mean = F.avg("revenue").over(Window.partitionBy())
    above = agg.withColumn("__mean", mean).filter(F.col("revenue") > F.col("__mean"))
    w = Window.orderBy(F.col("revenue").desc(), F.col("item").asc())
    return above.select("item", "revenue", F.row_number().over(w).cast("int").alias("rank")).filter(F.col("rank") <= k)


def top_items_per_group(df: DataFrame, group: str, n: int = 3) -> DataFrame:
    """Items ranked by revenue inside each group; ties share a dense rank, ranks up to ``n`` kept."""
    agg = known(df, ("item", group)).groupBy(group, "item").agg(revenue().alias("revenue")).filter(F.col("revenue").isNotNull())
    w = Window.partitionBy(group).orderBy(F.col("revenue").desc())
    return agg.select(group, "item", "revenue", F.dense_rank().over(w).cast("int").alias("rank")).filter(F.col("rank") <= n)


def top_k(df: DataFrame, k: int = 5) -> DataFrame:
    """First ``k`` known items by revenue, ties broken by item; NULL revenue last."""
    agg = revenue_by(known(df), "item")
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("item").asc())
    return agg.select("item", "revenue", F.row_number().over(w).cast("int").alias("rank")).filter(F.col("rank") <= k)


def dashboard_cube(df: DataFrame, menu: DataFrame, dims: Sequence[str] = ("category", "location", "payment_method")) -> DataFrame:
    """Revenue, orders and average order value for every subset of the slicer dimensions.

    Transaction ids are unique in ``df``, so orders add up: the rows are
    summed by item and slicers first, and only these sums are cubed.
    """
    own = [d for d in dims if d != "category"]
    sums = df.groupBy("item", *own).agg(F.sum("total_spent").alias("revenue"), F.count("transaction_id").alias("orders"))
    src = category_of(sums, menu, unknown=PLACEHOLDER, other="Other")
    cube = src.cube(*dims).agg(F.sum("revenue").cast(MONEY_SUM).alias("revenue"), F.sum("orders").alias("orders"), *[F.grouping(d).alias(f"__g_{d}") for d in dims])
    out = [F.when(F.col(f"__g_{d}") == 1, F.lit("(all)")).otherwise(F.col(d)).alias(d) for d in dims]
    aov = F.try_divide(F.col("revenue").cast("double"), F.col("orders"))
    return cube.select(*out, "revenue", "orders", aov.alias("avg_order_value"))


def sales_trend(df: DataFrame, grain: str = "day") -> DataFrame:
    """Revenue, orders and units per day or per month start, years kept apart."""
    d = F.col("transaction_date")
    key = d.alias("transaction_date") if grain == "day" else F.trunc(d, "month").alias("month_start")
    return df.filter(d.isNotNull()).groupBy(key).agg(revenue().alias("revenue"), orders().alias("orders"), units().alias("units"))


def item_peak_period(df: DataFrame, period: str) -> DataFrame:
    """For each known item, the month or weekday with the most units; ties kept."""
    label = weekday_name("transaction_date") if period == "weekday" else month_name("transaction_date")
    agg = known(df).filter(F.col("transaction_date").isNotNull()).groupBy("item", label.alias(period)).agg(units().alias("units"))
    best = F.max("units").over(Window.partitionBy("item"))
    return agg.withColumn("__best", best).filter(F.col("units") == F.col("__best")).select("item", period, "units")


def sales_by_quarter(df: DataFrame) -> DataFrame:
    d = F.col("transaction_date")
    return (
        df.filter(d.isNotNull())
        .groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"))
        .agg(revenue().alias("revenue"), units().alias("units"), orders().alias("orders"))
    )


def sales_by_season(df: DataFrame, seasons: Mapping[str, Sequence[int]] = SEASONS) -> DataFrame:
    d = F.col("transaction_date")
    m = F.month(d)
    season = None
    for name, months in seasons.items():
        season = F.when(m.isin(list(months)), name) if season is None else season.when(m.isin(list(months)), name)
    return (
        df.filter(d.isNotNull())
        .groupBy(season.alias("season"))
        .agg(revenue().alias("revenue"), units().alias("units"), orders().alias("orders"))
    )


def most_used(df: DataFrame, cols: Sequence[str] = ("payment_method", "location")) -> DataFrame:
    """Most frequent known value of each column; ties go to the first value in code point order."""
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols])))
    counted = pairs.filter(F.col("value").isNotNull() & (F.col("value") != PLACEHOLDER)).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    w = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("value").asc())
    return counted.withColumn("__r", F.row_number().over(w)).filter("__r = 1").select("column", "value", "rows")


def approx_quantiles(
    df: DataFrame, by: str = "item", value: str = "total_spent", probs: Sequence[float] = (0.25, 0.5, 0.75, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Per group, approximate quantiles whose rank error is at most 1/accuracy of the group size.

    ``percentile_approx`` merges mergeable summaries map-side, so a hot group
    is never gathered in one task.
    """
    names = [f"p{int(round(p * 100))}" for p in probs]
    agg = df.filter(F.col(value).isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("__q")
    )
    return agg.select(by, "n", *[F.col("__q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(names)])


def daily_anomalies(df: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Days whose revenue departs from the median of the same weekday in the four weeks before.

    ``hot`` marks the days with the greatest revenue of all.
    """
    days = df.filter("transaction_date is not null").groupBy("transaction_date").agg(F.sum("total_spent").alias("revenue")).filter("revenue is not null")
    later = days.select(F.explode(F.array(*[F.date_add("transaction_date", 7 * w) for w in (1, 2, 3, 4)])).alias("transaction_date"), F.col("revenue").alias("earlier"))
    past = F.sort_array(F.collect_list("earlier"))
    expected = later.groupBy("transaction_date").agg(past.alias("past")).select(
        "transaction_date",
        ((F.expr("past[(size(past) - 1) div 2]") + F.expr("past[size(past) div 2]")) / 2).cast("decimal(20,3)").alias("expected"),
    )
    top = days.agg(F.max("revenue").alias("top"))
    compared = days.join(expected, "transaction_date").join(F.broadcast(top))  # one row
    return compared.filter(F.abs(F.col("revenue") - F.col("expected")) > F.abs("expected") * F.lit(str(tolerance)).cast("decimal(10,4)")).select(
        "transaction_date",
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        "expected",
        F.try_divide(F.col("revenue").cast("double"), F.col("expected").cast("double")).alias("ratio"),
        (F.col("revenue") == F.col("top")).alias("hot"),
    )


def item_basket_mix(df: DataFrame) -> DataFrame:
    """Each item's revenue by location and payment method, and its share of the item's revenue."""
    slices = known(df, ("item", "location", "payment_method")).groupBy("item", "location", "payment_method").agg(F.sum("total_spent").alias("revenue"))
    whole = F.sum("revenue").over(Window.partitionBy("item"))
    share = F.try_divide(F.col("revenue").cast("double") * 100, whole.cast("double"))
    return slices.select("item", "location", "payment_method", F.col("revenue").cast("decimal(20,2)").alias("revenue"), share.alias("share_pct"))
