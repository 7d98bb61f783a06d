"""Jobs over decoded wire records of the flight topic.

Input is ``sources.avro.flight_topic_ingest`` output: the v1 fields with
delays in signed milliseconds, plus ``event_time`` (the record time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from contrail.functions.columns import exact_sum, ratio_percent, truncated_mean
from contrail.operators.activity import gap_sessions
from contrail.sources.avro import FLIGHT_TOPIC_DECODED_CTES


def _flight_id() -> Column:
    return F.concat(F.col("flightNumber"), F.lit("-"), F.col("scheduledDeparture").cast("string"))


def wire_to_canonical(wire: DataFrame) -> DataFrame:
    """Decoded wire records in the canonical flight-event shape.

    The flight id is the number and the planned departure in epoch ms; the
    carrier column keeps what the wire holds (names, not codes).
    """
    return wire.select(
        _flight_id().alias("flight_id"), F.col("flightNumber").alias("flight_number"),
        F.col("airline").alias("airline_code"), "origin", "destination",
        F.timestamp_millis("scheduledDeparture").alias("scheduled_departure"),
        F.timestamp_millis("actualDeparture").alias("actual_departure"), "status",
        F.col("aircraft").alias("aircraft_type"), "event_time", "partition_id", "record_offset")


def wire_to_report(wire: DataFrame) -> DataFrame:
    """Decoded wire records in the report shape; there is no arrival time on the wire."""
    delay = F.call_function("div", F.col("actualDeparture") - F.col("scheduledDeparture"),
                            F.lit(60000))
    return wire.select(
        _flight_id().alias("flightId"), "origin", "destination",
        F.timestamp_millis("scheduledDeparture").alias("departureTime"),
        F.lit(None).cast("timestamp").alias("arrivalTime"), "airline", "flightNumber", "aircraft",
        "status", delay.cast("int").alias("delayMinutes"), "partition_id", "record_offset")


def _departed(wire: DataFrame) -> DataFrame:
    return (wire.where(F.col("actualDeparture").isNotNull())
            .withColumn("delay_ms", F.col("actualDeparture") - F.col("scheduledDeparture")))


def wire_airline_delay(wire: DataFrame) -> DataFrame:
    """Per airline: truncated mean and maximum delay in ms over departed records."""
    return (_departed(wire).groupBy("airline")
            .agg(exact_sum(F.col("delay_ms")).alias("_s"), F.count(F.lit(1)).alias("_n"),
                 F.max("delay_ms").alias("maxDelay"), F.count("airline").alias("flightCount"))
            .select("airline", truncated_mean(F.col("_s"), F.col("_n")).alias("avgDelay"),
                    "maxDelay", "flightCount"))


def wire_airline_delay_ranking(wire: DataFrame) -> DataFrame:
    """Airlines by mean departure delay (ms), with the share of late records."""
    return (_departed(wire).groupBy("airline")
            .agg(exact_sum(F.col("delay_ms")).alias("_s"),
                 F.count(F.lit(1)).alias("total_flights"),
                 F.count_if(F.col("delay_ms") > 0).alias("delayed_flights"))
            .select("airline",
                    truncated_mean(F.col("_s"), F.col("total_flights")).alias("avg_delay_millis"),
                    "total_flights", "delayed_flights",
                    ratio_percent(F.col("delayed_flights"), F.col("total_flights"))
                    .alias("delay_percentage"))
            .orderBy(F.col("avg_delay_millis").desc(), F.col("airline").asc()))


def route_counts(wire: DataFrame) -> DataFrame:
    return wire.groupBy("origin", "destination").agg(F.count("origin").alias("flight_count"))


def airline_route_counts(wire: DataFrame) -> DataFrame:
    return wire.groupBy("airline", "origin", "destination").agg(F.count("airline").alias("flight_count"))


def wire_route_counts(wire: DataFrame) -> DataFrame:
    """Every route on the wire with its record count, busiest first."""
    return (route_counts(wire)
            .orderBy(F.col("flight_count").desc(), F.col("origin").asc_nulls_last(),
                     F.col("destination").asc_nulls_last()))


def wire_airline_routes(wire: DataFrame) -> DataFrame:
    """Record count per airline and route, by airline then busiest route."""
    return (airline_route_counts(wire)
            .orderBy(F.col("airline").asc_nulls_last(), F.col("flight_count").desc(),
                     F.col("origin").asc_nulls_last(), F.col("destination").asc_nulls_last()))


def windowed_airline_delay(wire: DataFrame, size: str = "1 hour",
                           slide: str | None = None) -> DataFrame:
    """Per airline and event-time window: truncated mean delay (ms) and departed records.

    With ``slide`` the windows overlap and each record falls into
    ``size / slide`` of them.  On a stream, add a watermark on
    ``event_time`` first and each window is emitted once it closes.
    """
    win = F.window("event_time", size, slide) if slide else F.window("event_time", size)
    return (_departed(wire).groupBy(win.alias("w"), "airline")
            .agg(exact_sum(F.col("delay_ms")).alias("_s"), F.count(F.lit(1)).alias("flight_count"))
            .select("airline", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"),
                    truncated_mean(F.col("_s"), F.col("flight_count")).alias("avg_delay"),
                    "flight_count"))


def origin_congestion(wire: DataFrame, size: str = "1 hour", min_departures: int = 5) -> DataFrame:
    """Per origin and event-time window with more than ``min_departures`` departures."""
    return (_departed(wire).groupBy(F.window("event_time", size).alias("w"), "origin")
            .agg(F.count(F.lit(1)).alias("departure_count"),
                 F.count_if(F.col("delay_ms") > 0).alias("delayed_count"))
            .where(F.col("departure_count") > min_departures)
            .select("origin", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "departure_count", "delayed_count",
                    ratio_percent(F.col("delayed_count"), F.col("departure_count"))
                    .alias("delay_percentage")))


def session_airline_activity(wire: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of records per airline, closed by ``gap_minutes`` of quiet.

    ``session_end`` is the last record's time plus the gap, as in a session
    window.
    """
    s = gap_sessions(wire, "airline", "event_time", gap_minutes * 60)
    return s.select("airline", "session_start",
                    (F.col("last_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes)))
                    .alias("session_end"),
                    F.col("count").cast("long").alias("flight_count"))


# The wire jobs' results stated as DuckDB SQL over a view named flight_topic;
# the records are decoded in SQL by the CTEs beside the Spark decoder, which
# end with a wire_flights view of valid records.  The tests compare the jobs
# with these.
WIRE_AIRLINE_DELAY_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT airline, (sum(actualDeparture - scheduledDeparture) // count(*))::BIGINT AS avgDelay,
  max(actualDeparture - scheduledDeparture)::BIGINT AS maxDelay,
  count(airline)::BIGINT AS flightCount
FROM wire_flights WHERE actualDeparture IS NOT NULL GROUP BY airline
"""

WIRE_AIRLINE_DELAY_RANKING_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT airline, (sum(actualDeparture - scheduledDeparture) // count(*))::BIGINT AS avg_delay_millis,
  count(*)::BIGINT AS total_flights,
  count(*) FILTER (WHERE actualDeparture > scheduledDeparture)::BIGINT AS delayed_flights,
  (count(*) FILTER (WHERE actualDeparture > scheduledDeparture) * 100.0 / count(*))::DOUBLE
    AS delay_percentage
FROM wire_flights WHERE actualDeparture IS NOT NULL GROUP BY airline
ORDER BY avg_delay_millis DESC, airline
"""

WIRE_ROUTE_COUNTS_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT origin, destination, count(origin)::BIGINT AS flight_count FROM wire_flights
GROUP BY origin, destination ORDER BY flight_count DESC, origin NULLS LAST, destination NULLS LAST
"""

WIRE_AIRLINE_ROUTES_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT airline, origin, destination, count(airline)::BIGINT AS flight_count FROM wire_flights
GROUP BY airline, origin, destination
ORDER BY airline NULLS LAST, flight_count DESC, origin NULLS LAST, destination NULLS LAST
"""

WIRE_HOURLY_AIRLINE_DELAY_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT airline, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
  time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
  (sum(actualDeparture - scheduledDeparture) // count(*))::BIGINT AS avg_delay,
  count(*)::BIGINT AS flight_count
FROM wire_flights WHERE actualDeparture IS NOT NULL GROUP BY 1, 2
"""

SLIDING_AIRLINE_DELAY_SQL = FLIGHT_TOPIC_DECODED_CTES + """,
w AS (
  SELECT f.*, time_bucket(INTERVAL 15 MINUTE, event_time) - k * INTERVAL 15 MINUTE AS window_start
  FROM wire_flights f, range(4) t(k) WHERE actualDeparture IS NOT NULL)
SELECT airline, window_start, window_start + INTERVAL 1 HOUR AS window_end,
  (sum(actualDeparture - scheduledDeparture) // count(*))::BIGINT AS avg_delay,
  count(*)::BIGINT AS flight_count
FROM w GROUP BY 1, 2
"""

ORIGIN_CONGESTION_HOURLY_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT origin, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
  time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
  count(*)::BIGINT AS departure_count,
  count(*) FILTER (WHERE actualDeparture > scheduledDeparture)::BIGINT AS delayed_count,
  (count(*) FILTER (WHERE actualDeparture > scheduledDeparture) * 100.0 / count(*))::DOUBLE
    AS delay_percentage
FROM wire_flights WHERE actualDeparture IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 5
"""

SESSION_AIRLINE_ACTIVITY_SQL = FLIGHT_TOPIC_DECODED_CTES + """,
o AS (
  SELECT airline, event_time,
    CASE WHEN lag(event_time) OVER (PARTITION BY airline ORDER BY event_time) IS NULL
      OR event_time - lag(event_time) OVER (PARTITION BY airline ORDER BY event_time)
         > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM wire_flights),
n AS (
  SELECT *, sum(s) OVER (PARTITION BY airline ORDER BY event_time
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM o)
SELECT airline, min(event_time) AS session_start,
  max(event_time) + INTERVAL 30 MINUTE AS session_end, count(*)::BIGINT AS flight_count
FROM n GROUP BY airline, sid
"""

WIRE_TO_CANONICAL_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT flightNumber || '-' || CAST(scheduledDeparture AS VARCHAR) AS flight_id,
  flightNumber AS flight_number, airline AS airline_code, origin, destination,
  make_timestamptz(scheduledDeparture * 1000) AS scheduled_departure,
  make_timestamptz(actualDeparture * 1000) AS actual_departure, status,
  aircraft AS aircraft_type, event_time, partition_id, record_offset
FROM wire_flights
"""

WIRE_TO_REPORT_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT flightNumber || '-' || CAST(scheduledDeparture AS VARCHAR) AS flightId, origin, destination,
  make_timestamptz(scheduledDeparture * 1000) AS departureTime, NULL::TIMESTAMPTZ AS arrivalTime,
  airline, flightNumber, aircraft, status,
  ((actualDeparture - scheduledDeparture) // 60000)::INT AS delayMinutes, partition_id, record_offset
FROM wire_flights
"""
