"""Predicting the item of sales rows whose item is the placeholder.

A Spark ML random forest learns item from quantity, unit price, total,
payment method, location and calendar features on rows with a known item.
Training and scoring are distributed; nothing leaves the executors but the
fitted trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACEHOLDER = "Unknown"
FEATURE_COLUMNS = ("quantity", "price_per_unit", "total_spent", "payment_method", "location", "transaction_date")
NUMBERS = ("f_quantity", "f_price", "f_total", "f_ratio", "f_month", "f_weekday")


def features(df: DataFrame) -> DataFrame:
    """Numeric features; a missing number becomes -1, a value trees can split away."""
    d = F.col("transaction_date")
    return df.withColumns(
        {
            "f_quantity": F.coalesce(F.col("quantity").cast("double"), F.lit(-1.0)),
            "f_price": F.coalesce(F.col("price_per_unit").cast("double"), F.lit(-1.0)),
            "f_total": F.coalesce(F.col("total_spent").cast("double"), F.lit(-1.0)),
            "f_ratio": F.coalesce(F.try_divide(F.col("total_spent"), F.col("quantity")).cast("double"), F.lit(-1.0)),
            "f_month": F.coalesce(F.month(d).cast("double"), F.lit(-1.0)),
            "f_weekday": F.coalesce(F.dayofweek(d).cast("double"), F.lit(-1.0)),
        }
    )


def item_model(seed: int = 7) -> Pipeline:
    stages = [
        StringIndexer(inputCols=["payment_method", "location", "item"], outputCols=["f_payment", "f_location", "label"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=[*NUMBERS, "f_payment", "f_location"],
            outputCol="features",
        ),
        RandomForestClassifier(labelCol="label", featuresCol="features", weightCol="weight", numTrees=30, maxDepth=10, seed=seed),
    ]
    return Pipeline(stages=stages)


def fit_item_model(known_rows: DataFrame, seed: int = 7):
    """Learn from all rows; those equal in every feature train as one row that weighs as many."""
    groups = features(known_rows).groupBy("item", "payment_method", "location", *NUMBERS).agg(F.count("*").cast("double").alias("weight"))
    return item_model(seed).fit(groups)


def score(model, rows: DataFrame) -> DataFrame:
    labels = model.stages[0].labelsArray[2]
    scored = model.transform(features(rows))
    to_item = IndexToString(inputCol="prediction", outputCol="predicted_item", labels=labels)
    scored = to_item.transform(scored)
    return scored.withColumn("confidence", F.array_max(vector_to_array("probability")))


def predict_missing_item(sales: DataFrame, seed: int = 7) -> DataFrame:
    """Rows whose item is the placeholder, with the predicted item and the model's confidence."""
    known = sales.filter(F.col("item") != PLACEHOLDER)
    unknown = sales.filter(F.col("item") == PLACEHOLDER)
    model = fit_item_model(known, seed)
    return score(model, unknown).select(
        "transaction_id", *FEATURE_COLUMNS, "predicted_item", "confidence"
    )
