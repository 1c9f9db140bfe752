"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsift.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """One Parquet table of a data folder, reading only the named columns."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, name: str) -> str:
    """A path for one run's files in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/tillsift-corpus/{name}-{uuid.uuid4().hex}"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a path or URI; Hadoop's s3a is Arrow's s3."""
    path = re.sub(r"^s3a:", "s3:", re.sub(r"^file:/+", "/", path))
    return fs.FileSystem.from_uri(path)


BROADCAST_ROWS = 1_000_000


def only_ids(df: DataFrame, ids: DataFrame, column: str = "id") -> DataFrame:
    """The rows of ``df`` whose id is in the stored table ``ids``.

    Up to a million ids, 8 MB, are sent to every task, which spares shuffling
    ``df``; more are met by an ordinary join.
    """
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids, column, "left_semi")


_KEPT: dict[Any, Any] = {}


def kept_in_worker(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept in this worker process for its next tasks until something else is kept."""
    if key not in _KEPT:
        forget_kept()
        _KEPT[key] = make()
    return _KEPT[key]


def forget_kept() -> None:
    """Free what earlier tasks kept: Spark uses a worker for one operator after another, whose caches would add up."""
    if _KEPT:
        _KEPT.clear()
        pa.default_memory_pool().release_unused()


class Remembered(dict):
    """Results of ``make`` by their argument, for ``size`` to twice ``size`` of them.

    When it is full, the newer half becomes the older one, and what is still
    asked for moves back from there.  Frequent entries thus stay.
    """

    def __init__(self, make: Callable[[Any], Any], size: int):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key: Any) -> Any:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
