"""Writing, snapshotting and publishing tables as Parquet folders.

Tables are never changed in place.  Every write goes to a fresh folder; a
publish writes a version completely, audits it, and only then replaces the
small file that names the live version.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class PublishRefused(RuntimeError):
    """The audit found problems; nothing was published."""

    def __init__(self, message: str, report_path: str, problems: int):
        super().__init__(message)
        self.report_path = report_path
        self.problems = problems


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (a rejected candidate)."""
    fs, p, _ = _fs(spark, path)
    fs.delete(p, True)


def unique_suffix() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back.

    Reading back cuts the lineage: later steps plan against the stored
    files, not the chain of expressions that produced them.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_copy(df: DataFrame, path: str) -> DataFrame:
    """Copy a table into a fresh staging folder before any step changes rows."""
    return write_table(df, path)


def snapshot_table(df: DataFrame, root: str, name: str) -> str:
    """Save a backup copy under a unique name and return its path."""
    path = f"{root}/backups/{name}-{unique_suffix()}"
    df.write.parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Bag union into an existing table folder: every row is added again."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_table(
    df: DataFrame,
    root: str,
    name: str,
    audit: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Publish ``df`` as table ``name`` under ``root`` and return it read back.

    1. The version is written completely to a folder of its own.
    2. ``audit`` runs on it; any row it returns is a problem.  Problems are
       written to a report and the publish is refused, leaving the current
       version live.
    3. A small pointer file is replaced, which makes the version live.

    No data is ever moved, so rows read from an earlier version stay readable
    and earlier versions serve as backups.
    """
    spark = df.sparkSession
    suffix = unique_suffix()
    path = f"{root}/tables/{name}/{suffix}"
    df.write.parquet(path)
    version = spark.read.parquet(path)
    if audit is not None:
        report_path = f"{root}/audits/{name}-{suffix}"
        audit(version).write.parquet(report_path)
        n = spark.read.parquet(report_path).count()
        if n:
            remove_own_path(spark, path)
            raise PublishRefused(f"{name}: audit found {n} problems, see {report_path}", report_path, n)
    _point_to(spark, f"{root}/live/{name}", path)
    return version


def overwrite_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace all rows of a published table; it keeps its columns, their order and types.

    The earlier rows stay live until the new ones are written completely.
    """
    schema = live_table(df.sparkSession, root, name).schema
    return publish_table(df.select(*[F.col(c.name).cast(c.dataType) for c in schema]), root, name)


def _point_to(spark: SparkSession, pointer: str, path: str) -> None:
    """Replace a pointer file in one step, by renaming a complete new one over it."""
    fs, target, jvm = _fs(spark, pointer)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    fresh = jvm.org.apache.hadoop.fs.Path(f"{pointer}-{uuid.uuid4().hex}")
    out = fs.create(fresh, True)
    out.write(bytearray(path.encode()))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(fs.makeQualified(fresh), fs.makeQualified(target), options)


def live_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The published version of a table, or None before its first publish."""
    fs, pointer, jvm = _fs(spark, f"{root}/live/{name}")
    if not fs.exists(pointer):
        return None
    source = fs.open(pointer)
    path = jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    source.close()
    return spark.read.parquet(path)
