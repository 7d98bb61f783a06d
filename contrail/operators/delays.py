"""Airline punctuality: per-airline and per-hour delay statistics.

Two families live here.  The canonical family works on flight events with
the signed delay of ``flight_delay_flags``; the report family works on
report records that already carry ``delayMinutes``.  Every aggregate is a
single ``groupBy`` whose buffers combine map-side, so a carrier holding a
third of all rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window, functions as F

from contrail.functions.columns import (
    exact_sum, ratio_percent, truncated_mean, utc_day, utc_hour_label)
from contrail.operators.status import flight_delay_flags

# ---------------------------------------------------------------- canonical


def airline_delay_performance(flights: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """Per ``airline_code``: events, departures, cancellations, delay totals, on-time events.

    The average divides the delay total by all events, so cancelled and
    undeparted events pull it toward zero; it is truncated toward zero.
    """
    flagged = flight_delay_flags(flights, now)
    return (flagged.groupBy("airline_code")
            .agg(F.count(F.lit(1)).alias("total_flights"),
                 F.count("actual_departure").alias("departed_flights"),
                 F.count_if(F.col("status") == "CANCELLED").alias("cancelled_flights"),
                 exact_sum(F.col("delay_minutes")).alias("_delay"),
                 F.sum("is_on_time").cast("long").alias("on_time_flights"))
            .select("airline_code", "total_flights", "departed_flights", "cancelled_flights",
                    F.col("_delay").cast("long").alias("total_delay_minutes"),
                    truncated_mean(F.col("_delay"), F.col("total_flights")).alias("avg_delay_minutes"),
                    "on_time_flights"))


def airline_on_time_report(flights: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """The on-time report: ``airline_delay_performance`` with an on-time percentage.

    The percentage is over departed events and null when none departed.
    """
    perf = airline_delay_performance(flights, now)
    return perf.select("airline_code", "total_flights", "departed_flights", "cancelled_flights",
                       "avg_delay_minutes",
                       ratio_percent(F.col("on_time_flights"), F.col("departed_flights"))
                       .alias("on_time_percentage"))


def hourly_delay_report(flights: DataFrame, now: datetime | str | None = None) -> DataFrame:
    """Per scheduled departure hour (a formatted string, not an event-time window).

    Counts only rows whose status is exactly ``CANCELLED`` as cancelled.
    Rows without a schedule form one group whose ``hour_window`` is null.
    """
    flagged = flight_delay_flags(flights, now)
    return (flagged
            .withColumn("hour_window", utc_hour_label(F.col("scheduled_departure")))
            .groupBy("hour_window")
            .agg(F.count(F.lit(1)).alias("total_flights"),
                 exact_sum(F.col("delay_minutes")).alias("_delay"),
                 F.count_if(F.col("status") == "CANCELLED").alias("cancelled_flights"))
            .select("hour_window", "total_flights",
                    truncated_mean(F.col("_delay"), F.col("total_flights")).alias("avg_delay_minutes"),
                    "cancelled_flights",
                    ratio_percent(F.col("cancelled_flights"), F.col("total_flights"))
                    .alias("cancellation_rate")))


def _departure_rows(flights: DataFrame, now: datetime | str | None) -> DataFrame:
    return (flight_delay_flags(flights, now)
            .where((F.col("status") == "DEPARTED") & F.col("actual_departure").isNotNull()
                   & F.col("scheduled_departure").isNotNull()))


def airline_daily_trend(flights: DataFrame, days: int = 7,
                        now: datetime | str | None = None) -> DataFrame:
    """Daily departures and mean delay per airline, with a trailing moving average.

    Rows are first reduced to one per (airline, day) with a partial
    aggregate; the moving average then runs over that small table with a
    range frame on the day number, so its cost does not grow with events.
    """
    daily = (_departure_rows(flights, now)
             .withColumn("day", utc_day(F.col("scheduled_departure")))
             .groupBy("airline_code", "day")
             .agg(F.count(F.lit(1)).alias("departures"),
                  exact_sum(F.col("delay_minutes")).alias("_delay")))
    frame = (Window.partitionBy("airline_code").orderBy(F.unix_date("day"))
             .rangeBetween(-(days - 1), 0))
    return daily.select(
        "airline_code", "day", "departures",
        (F.col("_delay").cast("double") / F.col("departures")).alias("avg_delay_minutes"),
        (F.sum("_delay").over(frame).cast("double")
         / F.sum("departures").over(frame)).alias("moving_avg_7d"))


def airline_delay_quantiles(flights: DataFrame, accuracy: int = 10000,
                            now: datetime | str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of signed delay per airline.

    ``percentile_approx`` keeps a mergeable quantile sketch per airline, so
    memory stays bounded however many rows an airline has; its rank error is
    at most ``departures / accuracy``, and small groups come out exact.
    """
    rows = (flight_delay_flags(flights, now)
            .where(F.col("actual_departure").isNotNull()
                   & ~F.coalesce(F.col("status") == "CANCELLED", F.lit(False))))
    q = F.percentile_approx("delay_minutes", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("airline_code")
            .agg(F.count(F.lit(1)).alias("departures"), q.alias("q"))
            .select("airline_code", "departures",
                    F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"),
                    F.col("q")[2].cast("long").alias("p99")))

# ------------------------------------------------------------------- report


def airline_delays_table(report: DataFrame) -> DataFrame:
    """Per airline over report records: truncated mean delay, records, delayed records.

    Records count, not distinct flights.  A null delay counts in the total
    only; the mean is null when every delay is null.
    """
    return (report.groupBy("airline")
            .agg(F.sum(F.col("delayMinutes").cast("long")).alias("_delay"),
                 F.count("delayMinutes").alias("_n"),
                 F.count(F.lit(1)).alias("totalFlights"),
                 F.count_if(F.col("delayMinutes") > 0).alias("delayedFlights"))
            .select("airline",
                    truncated_mean(F.col("_delay"), F.col("_n")).cast("double").alias("averageDelay"),
                    "totalFlights", "delayedFlights",
                    ratio_percent(F.col("delayedFlights"), F.col("totalFlights"))
                    .alias("delayPercentage")))


def airlines_by_delay_share(report: DataFrame) -> DataFrame:
    """Every airline of ``airline_delays_table``, highest delayed share first."""
    return airline_delays_table(report).orderBy(
        F.col("delayPercentage").desc_nulls_last(), F.col("airline").asc_nulls_last())


def worst_airlines(report: DataFrame, k: int = 5, min_flights: int = 10) -> DataFrame:
    """The ``k`` airlines with more than ``min_flights`` records and the highest mean delay."""
    return (airline_delays_table(report)
            .where(F.col("totalFlights") > min_flights)
            .orderBy(F.col("averageDelay").desc_nulls_last(), F.col("airline").asc_nulls_last())
            .limit(k))


def most_reliable_airlines(report: DataFrame, k: int = 5, min_flights: int = 10) -> DataFrame:
    """The ``k`` airlines with more than ``min_flights`` records and the lowest delayed share."""
    return (airline_delays_table(report)
            .where(F.col("totalFlights") > min_flights)
            .select("airline", "averageDelay", "totalFlights", "delayPercentage",
                    (F.lit(100.0) - F.col("delayPercentage")).alias("onTimePercentage"))
            .orderBy(F.col("delayPercentage").asc_nulls_last(), F.col("airline").asc_nulls_last())
            .limit(k))


# The same results stated as DuckDB SQL; the tests compare the jobs with it.
# Canonical queries read a view named flight_events,
# report queries a view named flight_reports.
_DELAY_CTE = """
WITH f AS (
  SELECT *, CASE WHEN status = 'CANCELLED' OR actual_departure IS NULL THEN 0
    ELSE (epoch_us(actual_departure) // 1000000
          - epoch_us(coalesce(scheduled_departure, TIMESTAMPTZ '2025-03-15 12:00:00+00')) // 1000000) // 60
    END AS delay,
    CASE WHEN status = 'CANCELLED' OR actual_departure IS NULL THEN 0
      WHEN (epoch_us(actual_departure) // 1000000
          - epoch_us(coalesce(scheduled_departure, TIMESTAMPTZ '2025-03-15 12:00:00+00')) // 1000000) // 60 <= 15
      THEN 1 ELSE 0 END AS on_time
  FROM flight_events)
"""

AIRLINE_DELAY_PERFORMANCE_SQL = _DELAY_CTE + """
SELECT airline_code, count(*)::BIGINT AS total_flights,
  count(actual_departure)::BIGINT AS departed_flights,
  count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled_flights,
  sum(delay)::BIGINT AS total_delay_minutes,
  (sum(delay) // count(*))::BIGINT AS avg_delay_minutes,
  sum(on_time)::BIGINT AS on_time_flights
FROM f GROUP BY airline_code
"""

AIRLINE_ON_TIME_REPORT_SQL = _DELAY_CTE + """
SELECT airline_code, count(*)::BIGINT AS total_flights,
  count(actual_departure)::BIGINT AS departed_flights,
  count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled_flights,
  (sum(delay) // count(*))::BIGINT AS avg_delay_minutes,
  CASE WHEN count(actual_departure) = 0 THEN NULL
       ELSE sum(on_time) * 100.0 / count(actual_departure) END::DOUBLE AS on_time_percentage
FROM f GROUP BY airline_code
"""

HOURLY_DELAY_REPORT_SQL = _DELAY_CTE + """
SELECT strftime(scheduled_departure AT TIME ZONE 'UTC', '%Y-%m-%d %H:00:00') AS hour_window,
  count(*)::BIGINT AS total_flights,
  (sum(delay) // count(*))::BIGINT AS avg_delay_minutes,
  count(*) FILTER (WHERE status = 'CANCELLED')::BIGINT AS cancelled_flights,
  (count(*) FILTER (WHERE status = 'CANCELLED') * 100.0 / count(*))::DOUBLE AS cancellation_rate
FROM f GROUP BY 1
"""

AIRLINE_DAILY_TREND_SQL = _DELAY_CTE + """
, d AS (
  SELECT airline_code, CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS day,
    count(*)::BIGINT AS departures, sum(delay) AS s
  FROM f WHERE status = 'DEPARTED' AND actual_departure IS NOT NULL
    AND scheduled_departure IS NOT NULL
  GROUP BY 1, 2)
SELECT a.airline_code, a.day, a.departures, (a.s / a.departures)::DOUBLE AS avg_delay_minutes,
  (SELECT sum(b.s) / sum(b.departures) FROM d b
   WHERE b.airline_code IS NOT DISTINCT FROM a.airline_code
     AND b.day BETWEEN a.day - 6 AND a.day)::DOUBLE AS moving_avg_7d
FROM d a
"""

_REPORT_AGG = """
SELECT airline,
  (sum(delayMinutes) // count(delayMinutes))::DOUBLE AS averageDelay,
  count(*)::BIGINT AS totalFlights,
  count(*) FILTER (WHERE delayMinutes > 0)::BIGINT AS delayedFlights,
  (count(*) FILTER (WHERE delayMinutes > 0) * 100.0 / count(*))::DOUBLE AS delayPercentage
FROM flight_reports GROUP BY airline
"""

AIRLINE_DELAYS_TABLE_SQL = _REPORT_AGG

AIRLINES_BY_DELAY_SHARE_SQL = f"""
SELECT * FROM ({_REPORT_AGG}) ORDER BY delayPercentage DESC, airline ASC NULLS LAST
"""

WORST_AIRLINES_SQL = f"""
SELECT * FROM ({_REPORT_AGG}) WHERE totalFlights > 10
ORDER BY averageDelay DESC NULLS LAST, airline ASC NULLS LAST LIMIT 5
"""

MOST_RELIABLE_AIRLINES_SQL = f"""
SELECT airline, averageDelay, totalFlights, delayPercentage,
  100 - delayPercentage AS onTimePercentage
FROM ({_REPORT_AGG}) WHERE totalFlights > 10
ORDER BY delayPercentage ASC, airline ASC NULLS LAST LIMIT 5
"""
