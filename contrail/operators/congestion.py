"""Hourly congestion as first published and as corrected by late records.

A partition delivers its records in order of their offsets.  Once a record is five seconds
past the end of an hour, that hour is closed for the partition, and records that still
arrive for it are late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from contrail.functions.columns import ratio_percent
from contrail.sources.avro import FLIGHT_TOPIC_DECODED_CTES

HOUR = 3_600_000_000  # microseconds
CLOSES_AFTER = 5_000_000
COUNTS = ["published_departures", "published_delayed", "departure_count", "delayed_count"]


def latest_before(flights: DataFrame, seen: DataFrame | None = None, slice_records: int = 100_000) -> DataFrame:
    """Add ``latest``: the latest event time, in microseconds, among records of smaller offset in the partition.

    ``seen`` holds ``partition_id, latest`` of records that came before all of these.  Slices of offsets are
    looked at on their own; only their latest times are passed on, so a partition is never sorted as a whole.
    """
    time, place = F.unix_micros("event_time"), F.floor(F.col("record_offset") / F.lit(slice_records))
    rows = flights.withColumn("_slice", place)
    inside = (Window.partitionBy("partition_id", "_slice").orderBy("record_offset")
              .rangeBetween(Window.unboundedPreceding, -1))
    slices = rows.groupBy("partition_id", "_slice").agg(F.max(time).alias("_max"))
    earlier = Window.partitionBy("partition_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("_before", F.max("_max").over(earlier)).drop("_max")
    if seen is not None:
        known = seen.select("partition_id", F.col("latest").alias("_seen"))
        starts = (starts.join(known, "partition_id", "left")
                  .withColumn("_before", F.greatest("_before", "_seen")).drop("_seen"))
    return (rows.withColumn("_inside", F.max(time).over(inside)).join(starts, ["partition_id", "_slice"])
            .withColumn("latest", F.greatest("_inside", "_before")).drop("_slice", "_inside", "_before"))


def hourly_departures(flights: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """``origin, window_start`` and counts of departures, those in time (published) and all.

    ``flights`` are valid records of the flight topic; those without a departure still show that time has passed.
    """
    hour = F.floor(F.unix_micros("event_time") / F.lit(HOUR))
    in_time = F.col("latest").isNull() | (F.col("latest") < (hour + 1) * HOUR + CLOSES_AFTER)
    delayed = F.col("actualDeparture") > F.col("scheduledDeparture")
    return (latest_before(flights, seen).where(F.col("actualDeparture").isNotNull())
            .groupBy("origin", F.timestamp_micros(hour * HOUR).alias("window_start"))
            .agg(F.count_if(in_time).alias(COUNTS[0]), F.count_if(in_time & delayed).alias(COUNTS[1]),
                 F.count(F.lit(1)).alias(COUNTS[2]), F.count_if(delayed).alias(COUNTS[3])))


def with_share(counts: DataFrame) -> DataFrame:
    return counts.withColumn("delay_percentage", ratio_percent(F.col("delayed_count"), F.col("departure_count")))


def congestion_corrections(flights: DataFrame) -> DataFrame:
    """Per origin and hour, the departures published when the hour closed and those that count now."""
    return with_share(hourly_departures(flights))


# The same result stated as DuckDB SQL over a view named flight_topic;
# the tests compare the job with it.
CONGESTION_CORRECTIONS_SQL = FLIGHT_TOPIC_DECODED_CTES + """,
m AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
    max(event_time) OVER (PARTITION BY partition_id ORDER BY record_offset
      RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM wire_flights),
f AS (
  SELECT *, coalesce(latest < window_start + INTERVAL 3605 SECOND, true) AS in_time,
    actualDeparture > scheduledDeparture AS late
  FROM m WHERE actualDeparture IS NOT NULL)
SELECT origin, window_start, count(*) FILTER (in_time) AS published_departures,
  count(*) FILTER (in_time AND late) AS published_delayed, count(*) AS departure_count,
  count(*) FILTER (late) AS delayed_count,
  (count(*) FILTER (late) * 100.0 / count(*))::DOUBLE AS delay_percentage
FROM f GROUP BY origin, window_start
"""
