"""Flight status: the live board, delay flags, alerts and the latest state per flight.

All operators take canonical flight events (see ``schemas.FLIGHT_EVENTS``)
and count events, not distinct flights, unless they say otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from contrail.functions.columns import asc_nulls_last, whole_minutes
from contrail.functions.delay import (
    board_delay_minutes, is_board_delayed, on_time_flag, signed_delay_minutes, status_category)
from contrail.operators.latest import first_per_key
from contrail.sources.schemas import CANONICAL_COLUMNS


def flight_delay_flags(flights: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """Every input row plus signed ``delay_minutes`` and an ``is_on_time`` flag."""
    delay = signed_delay_minutes(F.col("status"), F.col("scheduled_departure"),
                                 F.col("actual_departure"), now)
    return (flights
            .withColumn("delay_minutes", delay)
            .withColumn("is_on_time", on_time_flag(F.col("status"), F.col("actual_departure"),
                                                   F.col("delay_minutes"))))


def flight_status_board(flights: DataFrame) -> DataFrame:
    """Classify each event as CANCELLED, SCHEDULED, DELAYED or ON TIME.

    ``delay_minutes`` is never negative; ``processing_time`` is the wall clock
    at which the row was processed.
    """
    status, sched, actual = F.col("status"), F.col("scheduled_departure"), F.col("actual_departure")
    return flights.select(
        "flight_number", F.col("airline_code").alias("airline"), "origin", "destination",
        "scheduled_departure", "actual_departure", "status",
        status_category(status, sched, actual).alias("status_category"),
        board_delay_minutes(status, sched, actual).alias("delay_minutes"),
        F.current_timestamp().alias("processing_time"),
        "event_time")


def status_event_counts(flights: DataFrame) -> DataFrame:
    """Number of events per status value exactly as stored (null is one group)."""
    return flights.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def delayed_events(flights: DataFrame) -> DataFrame:
    """The events that the board classifies DELAYED, in the shape of an alert."""
    status, sched, actual = F.col("status"), F.col("scheduled_departure"), F.col("actual_departure")
    return flights.where(is_board_delayed(status, sched, actual)).select(
        "flight_id", "flight_number", F.col("airline_code").alias("airline"), "origin", "destination",
        whole_minutes(sched, actual).alias("delay_minutes"), F.col("event_time").alias("alert_time"))


def earliest_alerts(delayed: DataFrame) -> DataFrame:
    """The earliest alert of each flight.

    Ties on time are broken by airline, origin, destination, number and delay,
    ascending with nulls last.
    """
    return first_per_key(delayed, ["flight_id"], asc_nulls_last(
        "alert_time", "airline", "origin", "destination", "flight_number", "delay_minutes"))


def delay_alerts(flights: DataFrame) -> DataFrame:
    """One notification per flight the board classifies DELAYED at least once: its earliest such event."""
    return earliest_alerts(delayed_events(flights))


def flight_current_state(flights: DataFrame) -> DataFrame:
    """The latest known state of every flight, one row per ``flight_id``.

    Latest event time first; then the greatest real departure; then the
    smallest status, origin, destination, airline, aircraft, number and schedule.
    Nulls come last throughout.
    """
    order = [F.desc("event_time"), F.desc_nulls_last("actual_departure"), *asc_nulls_last(
        "status", "origin", "destination", "airline_code", "aircraft_type", "flight_number",
        "scheduled_departure")]
    return first_per_key(flights.select(*CANONICAL_COLUMNS), ["flight_id"], order)


# The same results stated as DuckDB SQL over a view named flight_events;
# the tests compare the jobs with it.
FLIGHT_DELAY_FLAGS_SQL = """
WITH d AS (
  SELECT *, CASE WHEN status = 'CANCELLED' OR actual_departure IS NULL THEN 0
    ELSE (epoch_us(actual_departure) // 1000000
          - epoch_us(coalesce(scheduled_departure, TIMESTAMPTZ '2025-03-15 12:00:00+00')) // 1000000) // 60
    END::BIGINT AS delay_minutes
  FROM flight_events)
SELECT flight_id, flight_number, airline_code, origin, destination, scheduled_departure,
  actual_departure, status, aircraft_type, event_time, partition_id, delay_minutes,
  (CASE WHEN status = 'CANCELLED' OR actual_departure IS NULL THEN 0
        WHEN delay_minutes <= 15 THEN 1 ELSE 0 END)::INT AS is_on_time
FROM d
"""

STATUS_EVENT_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS count FROM flight_events GROUP BY status
"""

DELAY_ALERTS_SQL = """
WITH d AS (
  SELECT *, ((epoch_us(actual_departure) - epoch_us(scheduled_departure)) // 60000000)::BIGINT AS m
  FROM flight_events
  WHERE status = 'DEPARTED' AND actual_departure > scheduled_departure),
r AS (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY event_time,
    airline_code NULLS LAST, origin NULLS LAST, destination NULLS LAST,
    flight_number NULLS LAST, m) AS rn
  FROM d WHERE m > 15)
SELECT flight_id, flight_number, airline_code AS airline, origin, destination,
  m AS delay_minutes, event_time AS alert_time
FROM r WHERE rn = 1
"""

FLIGHT_CURRENT_STATE_SQL = """
SELECT flight_id, flight_number, airline_code, origin, destination, scheduled_departure,
  actual_departure, status, aircraft_type, event_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY event_time DESC,
    actual_departure DESC NULLS LAST, status NULLS LAST, origin NULLS LAST,
    destination NULLS LAST, airline_code NULLS LAST, aircraft_type NULLS LAST,
    flight_number NULLS LAST, scheduled_departure NULLS LAST) AS rn
  FROM flight_events)
WHERE rn = 1
"""

# The board's processing_time is the wall clock, so this SQL leaves it out.
FLIGHT_STATUS_BOARD_SQL = """
SELECT flight_number, airline_code AS airline, origin, destination, scheduled_departure,
  actual_departure, status,
  CASE WHEN status = 'CANCELLED' THEN 'CANCELLED'
       WHEN actual_departure IS NULL THEN 'SCHEDULED'
       WHEN status = 'DEPARTED' AND actual_departure > scheduled_departure
        AND (epoch_us(actual_departure) - epoch_us(scheduled_departure)) // 60000000 > 15
       THEN 'DELAYED' ELSE 'ON TIME' END AS status_category,
  (CASE WHEN status = 'CANCELLED' OR actual_departure IS NULL THEN 0
        WHEN status = 'DEPARTED' AND actual_departure > scheduled_departure
        THEN (epoch_us(actual_departure) - epoch_us(scheduled_departure)) // 60000000
        ELSE 0 END)::BIGINT AS delay_minutes,
  event_time
FROM flight_events
"""
