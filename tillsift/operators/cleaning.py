"""Cell-level cleaning of the raw text export: trimming, sentinels, labels, types.

Most functions are projections or filters that run in the same stage as the
scan.  Labels are looked up by equality joins with the vocabulary table, which
Spark broadcasts when it is small.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsift.functions import (
    SENTINELS,
    clean_value,
    is_missing,
    label_key,
    parse_date_formats,
    parse_decimal,
    parse_mdy,
    strip_spaces,
    to_cents,
)
from tillsift.functions.numbers import AMOUNT, DECIMAL_TEXT, WHOLE_TEXT, round_quantity
from tillsift.session import checkpoint_dir
from tillsift.sources.tables import LABEL_COLUMNS, SALES_COLUMNS, VALUE_COLUMNS

# Labels longer than this do not fit the published text columns.
MAX_LABEL_LENGTH = 20
# Exact texts that mark a row for deletion when the second load is undone.
CASE_SENSITIVE_SENTINELS = ("", "ERROR", "UNKNOWN")
PLACEHOLDER = "Unknown"

def trim_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing spaces (U+0020) from every listed column."""
    cols = list(cols or df.columns)
    return df.withColumns({c: strip_spaces(c) for c in cols})


def null_sentinels(
    df: DataFrame, cols: Sequence[str] = VALUE_COLUMNS, tokens: Iterable[str] = SENTINELS
) -> DataFrame:
    """Turn sentinel texts, in any case, into NULL; no trimming."""
    return df.withColumns({c: clean_value(c, tokens) for c in cols})


def prepare_cells(df: DataFrame) -> DataFrame:
    """Trim every cell, then null the sentinels of every column but the key."""
    return null_sentinels(trim_columns(df))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a per-column placeholder."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def recode_values(df: DataFrame, cols: Sequence[str], value: str = PLACEHOLDER) -> DataFrame:
    """Turn an exact placeholder back into NULL (case-sensitive, no trimming)."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(value)) for c in cols})


def _with_canonical(df: DataFrame, labels: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add ``<column>__label``: the canonical label equal to the cell but for case and outer spaces."""
    for c in cols:
        lookup = (
            labels.filter((F.col("column_name") == c) & F.col("label").isNotNull())
            .groupBy(F.lower("label").alias("__key")).agg(F.min("label").alias(f"{c}__label"))
        )
        df = df.join(lookup, label_key(c) == F.col("__key"), "left").drop("__key")
    return df


def standardize_labels(df: DataFrame, labels: DataFrame, cols: Sequence[str] = LABEL_COLUMNS) -> DataFrame:
    """Map case and outer-space variants to the canonical label; others unchanged, untrimmed.

    ``labels`` is the vocabulary table (column_name, label), of any size.
    """
    known = _with_canonical(df, labels, cols)
    return known.select(*[F.coalesce(f"{c}__label", c).alias(c) if c in cols else F.col(c) for c in df.columns])


def _deletions(word: Column, most: int) -> Column:
    """The word and all it can become by deleting up to ``most`` characters."""
    shorter = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1)))
    found = last = F.array(word)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, lambda w: F.when(F.length(w) > 0, shorter(w)).otherwise(F.array(w)))))
        found = F.array_union(found, last)
    return found


def correct_typos(df: DataFrame, labels: DataFrame, cols: Sequence[str] = LABEL_COLUMNS, max_distance: int = 2) -> DataFrame:
    """Map a label to its single nearest canonical label within ``max_distance`` edits.

    An exact match (ignoring case and outer spaces) wins; otherwise a unique
    nearest label is taken.  Ties and cells with no candidate are left
    unchanged.  Two words within that distance share a form that each reaches
    by deleting at most so many characters, so candidates meet in an equality
    join.  The distinct values of all columns are looked up together, once.
    """
    words = labels.filter(F.col("label").isNotNull()).select("column_name", "label").distinct()
    longest = words.groupBy("column_name").agg((F.max(F.length("label")) + max_distance).alias("longest"))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), label_key(c).alias("value")) for c in cols]))
    values = df.select(cells.alias("cell")).select("cell.*").distinct().join(longest, "column_name").filter(F.length("value") <= F.col("longest"))
    forms = words.select("column_name", "label", F.explode(_deletions(F.lower("label"), max_distance)).alias("form"))
    pairs = values.select("column_name", "value", F.explode(_deletions(F.col("value"), max_distance)).alias("form")).join(forms, ["column_name", "form"])
    distance = F.levenshtein("value", F.lower("label"))
    near = pairs.select("column_name", "value", "label", distance.alias("distance")).distinct().filter(F.col("distance") <= max_distance)
    ranked = near.groupBy("column_name", "value", "distance").agg(F.count("*").alias("ties"), F.min("label").alias("label"))
    best = ranked.groupBy("column_name", "value").agg(F.min(F.struct("distance", "ties", "label")).alias("best"))
    checkpoint_dir(df.sparkSession)
    chosen = best.filter("best.ties = 1 or best.distance = 0").select("column_name", "value", "best.label").checkpoint()
    for c in cols:
        of_column = chosen.filter(F.col("column_name") == c).select(F.col("value").alias("__value"), F.col("label").alias("__label"))
        df = df.join(of_column, label_key(c) == F.col("__value"), "left").withColumn(c, F.coalesce("__label", c)).drop("__value", "__label")
    return df


def limit_label_length(df: DataFrame, cols: Sequence[str] = LABEL_COLUMNS, max_len: int = MAX_LABEL_LENGTH) -> DataFrame:
    """Labels too long for the published columns become missing."""
    return df.withColumns({c: F.when(F.length(c) <= max_len, F.col(c)) for c in cols})


def cast_columns(df: DataFrame) -> DataFrame:
    """Type the trimmed, sentinel-free text columns and list the cells that fail.

    ``failed`` names, in table order, each column whose cell was present
    but did not convert.
    """
    p = prepare_cells(df)
    typed = {
        "transaction_id": F.col("transaction_id"),
        "item": F.when(F.length("item") <= MAX_LABEL_LENGTH, F.col("item")),
        "quantity": round_quantity(parse_decimal("quantity")),
        "price_per_unit": to_cents(parse_decimal("price_per_unit")),
        "total_spent": to_cents(parse_decimal("total_spent")),
        "payment_method": F.when(F.length("payment_method") <= MAX_LABEL_LENGTH, F.col("payment_method")),
        "location": F.when(F.length("location") <= MAX_LABEL_LENGTH, F.col("location")),
        "transaction_date": parse_mdy("transaction_date"),
    }
    out = p.select(*[typed[c].alias(c) for c in SALES_COLUMNS], *[F.col(c).alias(f"__raw_{c}") for c in SALES_COLUMNS])
    failed = F.array_compact(
        F.array(
            *[
                F.when(F.col(f"__raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(c))
                for c in SALES_COLUMNS
            ]
        )
    )
    return out.select(*SALES_COLUMNS, failed.alias("failed"))


def parse_dates(df: DataFrame, col: str = "transaction_date", formats: Sequence[str] = ("M/d/yyyy", "yyyy-MM-dd")) -> DataFrame:
    """One row per distinct date text with its parse, status and row count.

    Rows are counted per text first, so each distinct text is parsed once.
    """
    counted = df.groupBy(F.col(col).alias("transaction_date")).agg(F.count(F.lit(1)).alias("rows"))
    v = clean_value(strip_spaces("transaction_date"))
    parsed = parse_date_formats(v, formats)
    status = F.when(v.isNull(), "missing").when(parsed.isNotNull(), "parsed").otherwise("failed")
    return counted.select("transaction_date", parsed.alias("parsed"), status.alias("status"), "rows")


def delete_sentinel_rows(
    df: DataFrame, cols: Sequence[str] = VALUE_COLUMNS, tokens: Sequence[str] = CASE_SENSITIVE_SENTINELS
) -> DataFrame:
    """Delete rows holding an exact, case-sensitive sentinel; NULL never deletes a row."""
    hit = F.lit(False)
    for c in cols:
        hit = hit | F.coalesce(F.col(c).isin(list(tokens)), F.lit(False))
    return df.filter(~hit)


def dirty_rows(df: DataFrame, cols: Sequence[str] = VALUE_COLUMNS) -> DataFrame:
    """Rows with any missing or sentinel cell, naming the affected columns in table order."""
    missing = F.array_compact(F.array(*[F.when(is_missing(c), F.lit(c)) for c in cols]))
    return df.select("transaction_id", missing.alias("missing_columns")).filter(F.size("missing_columns") > 0)


def unrepairable_rows(df: DataFrame) -> DataFrame:
    """Rows whose item, quantity and unit price are all missing; no rule can fill them."""
    total = strip_spaces("total_spent")
    return df.filter(is_missing("item") & is_missing("quantity") & is_missing("price_per_unit")).select(
        "transaction_id", F.when(~is_missing("total_spent"), total).alias("total_spent")
    )


def fractional_quantities(df: DataFrame) -> DataFrame:
    """Rows whose quantity is a decimal with a non-zero fraction, with its rounded value."""
    q = strip_spaces("quantity")
    frac = q.rlike(DECIMAL_TEXT) & q.contains(".") & ~q.rlike(WHOLE_TEXT)
    return df.filter(frac).select("transaction_id", "quantity", round_quantity(parse_decimal(q)).alias("rounded"))


def change_report(df: DataFrame, cols: Sequence[str] = SALES_COLUMNS, key: str = "transaction_id") -> DataFrame:
    """How many cells per column, and rows overall, the trim-and-null step would change.

    One pass of counting aggregates; the per-column counts are then unpivoted.
    """
    after = {c: strip_spaces(c) if c == key else clean_value(strip_spaces(c)) for c in cols}
    changed = {c: ~F.col(c).eqNullSafe(after[c]) for c in cols}
    to_null = {c: F.col(c).isNotNull() & after[c].isNull() for c in cols}
    any_changed = F.lit(False)
    any_null = F.lit(False)
    for c in cols:
        any_changed = any_changed | changed[c]
        any_null = any_null | to_null[c]
    aggs = []
    for c in cols:
        aggs += [F.count_if(changed[c]).alias(f"{c}__changed"), F.count_if(to_null[c]).alias(f"{c}__to_null")]
    aggs += [F.count_if(any_changed).alias("*__changed"), F.count_if(any_null).alias("*__to_null")]
    wide = df.agg(*aggs)
    names = list(cols) + ["*"]
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("column"), F.col(f"`{n}__changed`").alias("changed"), F.col(f"`{n}__to_null`").alias("to_null"))
                for n in names
            ]
        )
    )
    return wide.select(stacked.alias("r")).select("r.column", "r.changed", "r.to_null")


def quarantine_invalid_cells(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Every present cell that breaks its column's format or vocabulary, with the first reason."""
    reasons = []
    for c in VALUE_COLUMNS:
        v = strip_spaces(c)
        present = ~is_missing(c)
        checks = [(F.length(v) > MAX_LABEL_LENGTH, "too_long")]
        if c in LABEL_COLUMNS:
            checks.append((F.col(f"{c}__label").isNull(), "label"))
        elif c == "quantity":
            checks.append((~v.rlike(WHOLE_TEXT), "quantity"))
        elif c in ("price_per_unit", "total_spent"):
            checks.append((~v.rlike(DECIMAL_TEXT), "amount"))
        elif c == "transaction_date":
            checks.append((parse_mdy(v).isNull(), "date"))
        reason = None
        for cond, name in checks:
            reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
        reasons.append(
            F.when(present, F.struct(F.lit(c).alias("column"), reason.alias("reason"), F.col(c).alias("value")))
        )
    bad = F.filter(F.array_compact(F.array(*reasons)), lambda s: s["reason"].isNotNull())
    return _with_canonical(df, labels, LABEL_COLUMNS).select("transaction_id", F.explode(bad).alias("b")).select(
        "transaction_id", "b.column", "b.reason", "b.value"
    )


def to_published_types(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Round repaired values into the published types; ``keep`` names further columns to return."""
    return df.select(
        "transaction_id",
        "item",
        round_quantity("quantity").alias("quantity"),
        to_cents("price_per_unit").alias("price_per_unit"),
        to_cents("total_spent").alias("total_spent"),
        "payment_method",
        "location",
        F.col("transaction_date").cast("date").alias("transaction_date"),
        *keep,
    )


