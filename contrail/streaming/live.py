"""Several reports on one live topic, decoded once and kept in step.

Each micro-batch adds its own counts and totals to every report, in a folder that
a repeated attempt replaces.  So a job that stops between two writes neither loses nor
repeats a record, and readers see all reports after the same micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.functions.columns import exact_sum, truncated_mean
from contrail.operators import congestion
from contrail.sources import avro
from contrail.streaming.sinks import KeyedTableSink, LatestPerKeySink, write_batch

# The columns that each report groups by.
REPORTS = {
    "status": ["status"],
    "route": ["origin", "destination"],
    "airline_route": ["airline", "origin", "destination"],
    "airline_delay": ["airline"],
    "hourly_delay": ["airline", "window_start"],
}
DELAY_REPORTS = ("airline_delay", "hourly_delay")  # only of departed flights
POSITION = ("partition_id", "record_offset", "record_time")
REPORTED = ("airline", "origin", "destination", "status", "scheduledDeparture", "actualDeparture")


def contributions(flights: DataFrame, report: str) -> DataFrame:
    """What every record adds to a report."""
    delay = F.col("actualDeparture") - F.col("scheduledDeparture")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600)
    rows = flights.withColumn("window_start", hour)
    if report in DELAY_REPORTS:
        rows = rows.where(F.col("actualDeparture").isNotNull())
    return rows.select(*REPORTS[report], F.lit(1).cast("long").alias("flight_count"),
                       delay.cast("decimal(38,0)").alias("total_delay"), delay.alias("max_delay"))


def added_up(report: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*REPORTS[report]).agg(
        F.sum("flight_count").alias("flight_count"), exact_sum(F.col("total_delay")).alias("total_delay"),
        F.max("max_delay").alias("max_delay"))


class LiveReports:
    """``foreachBatch`` step that keeps the tables of ``REPORTS`` and sets invalid records aside."""

    def __init__(self, path: str, compact_every: int | None = None):
        self.path, self.compact_every = path.rstrip("/"), compact_every
        self.tables = {name: LatestPerKeySink(f"{self.path}/{name}", added_up(name)) for name in REPORTS}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A first micro-batch can hold the whole topic, so decoded records wait on disk, without what no table needs.
        valid = avro.is_valid(F.col("outcome"))
        decoded = (avro.decode_flight_topic(batch).withColumn("record_value", F.when(~valid, F.col("record_value")))
                   .select(*POSITION, "outcome", "record_value", *REPORTED).persist(StorageLevel.DISK_ONLY))
        flights = decoded.where(valid).withColumnRenamed("record_time", "event_time")
        try:
            write_batch(avro.quarantined(decoded), f"{self.path}/quarantine", batch_id)
            for name, table in self.tables.items():
                table(contributions(flights, name), batch_id)
        finally:
            decoded.unpersist()
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            for table in self.tables.values():
                table.compact(batch.sparkSession)

    def read(self, spark: SparkSession) -> DataFrame:
        """All reports, after the last micro-batch that every one of them holds."""
        upto = min(table.last_batch(spark) for table in self.tables.values())
        columns = {"airline": "string", "origin": "string", "destination": "string", "status": "string",
                   "window_start": "timestamp"}
        mean = truncated_mean(F.col("total_delay"), F.col("flight_count"))
        nothing = F.lit(None).cast("long")
        return reduce(DataFrame.unionByName, [table.read(spark, upto).select(
            F.lit(name).alias("report"),
            *[(F.col(c) if c in REPORTS[name] else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()],
            "flight_count", (mean if name in DELAY_REPORTS else nothing).alias("avg_delay"),
            (F.col("max_delay") if name == "airline_delay" else nothing).alias("max_delay"))
            for name, table in self.tables.items()])

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.path}/quarantine")


def _hourly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("origin", "window_start").agg(*[F.sum(c).alias(c) for c in congestion.COUNTS])


def _latest_times(rows: DataFrame) -> DataFrame:
    return rows.groupBy("partition_id").agg(F.max("latest").alias("latest"))


class CongestionPublisher:
    """``foreachBatch`` step that publishes each hour's departures when it closes, and corrections after that.

    An hour closes once every partition seen so far is past its end.  ``published`` holds one record per
    origin and hour at that moment, and another whenever late records change it.
    """

    def __init__(self, path: str, compact_every: int | None = None):
        path = path.rstrip("/")
        self.hours = LatestPerKeySink(f"{path}/hours", _hourly_totals, compact_every)
        self.times = LatestPerKeySink(f"{path}/times", _latest_times, compact_every)
        self.published = KeyedTableSink(f"{path}/published", ["origin", "window_start"], compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        flights = avro.flight_topic_ingest(batch).persist()
        try:
            seen = self.times.read(spark, batch_id - 1) if self.times.last_batch(spark) >= 0 else None
            self.hours(congestion.hourly_departures(flights, seen), batch_id)
            self.times(flights.select("partition_id", F.unix_micros("event_time").alias("latest")), batch_id)
        finally:
            flights.unpersist()
        self.published(self.closed_hours(spark, batch_id), batch_id)

    def closed_hours(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        passed = self.times.read(spark, upto).agg(F.min("latest").alias("passed"))
        ends = F.unix_micros("window_start") + congestion.HOUR + congestion.CLOSES_AFTER
        return congestion.with_share(self.hours.read(spark, upto).join(F.broadcast(passed), ends <= F.col("passed"))
                                     .drop("passed"))


# The reports stated as DuckDB SQL over a view named flight_topic;
# the tests compare the stream's result with it.
LIVE_FLIGHT_ANALYTICS_SQL = avro.FLIGHT_TOPIC_DECODED_CTES + """,
f AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
    actualDeparture - scheduledDeparture AS delay FROM wire_flights),
g AS (
  SELECT CASE grouping(airline, origin, destination, status)
      WHEN 14 THEN 'status' WHEN 9 THEN 'route' WHEN 1 THEN 'airline_route' END AS report,
    airline, origin, destination, status, NULL::TIMESTAMPTZ AS window_start, count(*) AS flight_count,
    NULL::BIGINT AS avg_delay, NULL::BIGINT AS max_delay
  FROM f GROUP BY GROUPING SETS ((status), (origin, destination), (airline, origin, destination))
  UNION ALL
  SELECT CASE grouping(airline, window_start) WHEN 1 THEN 'airline_delay' ELSE 'hourly_delay' END,
    airline, NULL, NULL, NULL, window_start, count(*), (sum(delay) // count(*))::BIGINT,
    CASE grouping(airline, window_start) WHEN 1 THEN max(delay) END
  FROM f WHERE actualDeparture IS NOT NULL GROUP BY GROUPING SETS ((airline), (airline, window_start)))
SELECT * FROM g
"""
