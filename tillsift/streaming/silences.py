"""Alerts for tills that stop delivering, raised while deliveries stream in.

Time is told by the deliveries themselves: a till is silent once any till's
delivery arrives later than the silent one's time allows.  ``TillWatch`` keeps

* the arrivals of every till, one row per arrival, in parts by day;
* the alerts raised so far;
* the latest arrival after each batch.

Progress is kept by the stream's checkpoint.  A batch that is replayed after a
failure writes the same rows again, which readers count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tillsift.functions import utc_day
from tillsift.operators.deliveries import till_of
from tillsift.sources.sinks import path_exists
from tillsift.streaming.deliveries import LINE_SCHEMA

ARRIVALS = "till string, arrived_at timestamp, batch_id bigint, day date"
ALERTS = "till string, last_arrival timestamp, alert_at timestamp, batch_id bigint"
PROGRESS = "batch_id bigint, latest timestamp"


def _later(moment: Column, hours: int) -> Column:
    """So many hours later, whatever the session's time zone does on that day."""
    return F.timestamp_micros(F.unix_micros(moment) + hours * 3_600_000_000)


def silences(arrivals: DataFrame, hours: int) -> DataFrame:
    """Arrivals (till, arrived_at) that no other one of the till follows within ``hours``.

    ``resumed_at`` is the till's next arrival, if there is one.
    """
    following = F.lead("arrived_at").over(Window.partitionBy("till").orderBy("arrived_at"))
    found = arrivals.select("till", "arrived_at").distinct().withColumn("resumed_at", following)
    found = found.select("till", F.col("arrived_at").alias("last_arrival"), _later(F.col("arrived_at"), hours).alias("alert_at"), "resumed_at")
    return found.filter("resumed_at is null or resumed_at > alert_at")


class TillWatch:
    """The folders of one watch over all tills, and the hours that a till may stay silent."""

    def __init__(self, root: str, hours: int = 48):
        self.root = root.rstrip("/")
        self.hours = hours

    def _read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Record the batch's arrivals and raise the alerts that have become due."""
        spark, number = batch.sparkSession, F.lit(batch_id).cast("long")
        new = batch.select(till_of().alias("till"), "arrived_at").distinct().withColumns({"batch_id": number, "day": utc_day("arrived_at")})
        new.hint("rebalance", F.col("day")).write.mode("append").partitionBy("day").parquet(f"{self.root}/arrivals")

        arrivals = self._read(spark, "arrivals", ARRIVALS).filter(F.col("batch_id") <= batch_id)
        first, last = arrivals.filter(F.col("batch_id") == batch_id).agg(F.min("arrived_at"), F.max("arrived_at")).first()
        if first is None:
            return
        before = self._progress(spark, batch_id)
        latest = max(last, before or last)
        # Whatever arrived long before the last batch ended has had its alert already.
        since = _later(F.least(F.lit(first), F.lit(before or first)), -self.hours)
        recent = arrivals.filter((F.col("day") >= utc_day(since)) & (F.col("arrived_at") >= since))
        due = silences(recent, self.hours).filter(F.col("alert_at") <= F.lit(latest)).drop("resumed_at")
        raised = self._read(spark, "alerts", ALERTS).filter(F.col("batch_id") < batch_id)
        due.join(raised, ["till", "last_arrival"], "left_anti").withColumn("batch_id", number).write.mode("append").parquet(f"{self.root}/alerts")
        spark.createDataFrame([(batch_id, latest)], PROGRESS).write.mode("append").parquet(f"{self.root}/progress")

    def _progress(self, spark: SparkSession, batch_id: int):
        """The latest arrival of all batches before this one."""
        return self._read(spark, "progress", PROGRESS).filter(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]

    def start(self, spark: SparkSession, table: str, bytes_per_batch: int = 10 * 2**30, available_now: bool = True) -> StreamingQuery:
        """Start (or resume) the watch over the files of ``table``, oldest first."""
        source = spark.readStream.schema(LINE_SCHEMA).option("maxBytesPerTrigger", bytes_per_batch).parquet(table)
        writer = source.select("file_name", "arrived_at").writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        return writer.start()

    def alerts(self, spark: SparkSession) -> DataFrame:
        """Every alert raised, with the arrival that ended the silence.

        An alert is withdrawn if the missing delivery turns up with an arrival
        in time, as when the table's files are taken in out of order.
        """
        raised = self._read(spark, "alerts", ALERTS).select("till", "last_arrival")
        return silences(self._read(spark, "arrivals", ARRIVALS), self.hours).join(raised, ["till", "last_arrival"], "left_semi").select("till", "last_arrival", "alert_at", "resumed_at")
