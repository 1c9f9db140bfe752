"""Delivery and history jobs keep no more rows, and sort no more of them, than they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from tillsift.plans import cleaning
from tillsift.session import work_root
from tillsift.sources.sinks import live_table


def test_history_stores_only_chosen_and_conflicting_rows(spark, sf0001):
    root = work_root(spark, sf0001)
    history = cleaning.consolidate_sales_history(spark, sf0001)
    staged = spark.read.parquet(f"{root}/staging/sales_history-*").select(F.input_file_name().alias("file"))
    newest = staged.groupBy(F.regexp_extract("file", "sales_history-[^/]+", 0).alias("run")).count().orderBy(F.desc("run")).first()
    assert newest["count"] == history.count() + live_table(spark, root, "sales_history_conflicts").count()
