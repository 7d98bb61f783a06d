"""States over time: which status a flight had when, and how many flights stand at an airport's gates.

Both start from one row per key and moment, so replays and busy airports are reduced
before anything is put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from contrail.functions.columns import utc_day
from contrail.operators.latest import first_per_key

DAY = 86_400_000_000  # microseconds


def status_moments(flights: DataFrame) -> DataFrame:
    """One row per flight and moment: its status in upper case without outer spaces.

    Of several, the one with the greatest ``actual_departure`` counts, then the smallest status.
    """
    rows = flights.select("flight_id", "event_time", "actual_departure", F.trim(F.upper("status")).alias("status"))
    return first_per_key(rows.where(F.col("status") != ""), ["flight_id", "event_time"],
                         [F.desc_nulls_last("actual_departure"), F.asc("status")])


def status_periods(moments: DataFrame) -> DataFrame:
    """``flight_id, status, valid_from, valid_to``: one row for every time that a flight's status changes."""
    order = Window.partitionBy("flight_id").orderBy("event_time")
    changes = moments.withColumn("_before", F.lag("status").over(order)).where(
        F.col("_before").isNull() | (F.col("_before") != F.col("status")))
    return changes.select("flight_id", "status", F.col("event_time").alias("valid_from"),
                          F.lead("event_time").over(order).alias("valid_to"))


def flight_status_history(flights: DataFrame) -> DataFrame:
    """Every flight's status history as periods; the last one has no end.

    Events are ordered by their own time, so replays and late arrival change nothing.
    """
    return status_periods(status_moments(flights))


def gate_stays(flights: DataFrame) -> DataFrame:
    """``origin, starts, ends`` per flight: from its first boarding event to its departure, in microseconds."""
    boarding = F.when(F.col("status") == "BOARDING", F.unix_micros("event_time"))
    departed = ((F.col("status") == "DEPARTED") & F.col("origin").isNotNull() & F.col("actual_departure").isNotNull())
    first = F.min(F.when(departed, F.struct(F.unix_micros("event_time").alias("at"),
                                            F.unix_micros("actual_departure").alias("ends"), "origin")))
    return (flights.where(F.col("status").isin("BOARDING", "DEPARTED")).groupBy("flight_id")
            .agg(F.min(boarding).alias("starts"), first.alias("departure"))
            .select("departure.origin", "starts", "departure.ends").where(F.col("starts") < F.col("ends")))


def gate_demand(flights: DataFrame) -> DataFrame:
    """Per origin and UTC day, the most flights that stand at its gates at once, and the first such moment.

    Stays are cut at midnight, so days are counted independently of each other.
    """
    days = F.explode(F.sequence(F.floor(F.col("starts") / F.lit(DAY)), F.floor((F.col("ends") - 1) / F.lit(DAY))))
    stays = gate_stays(flights).select("origin", "starts", "ends", days.alias("number"))
    start, end = F.greatest("starts", F.col("number") * DAY), F.least("ends", (F.col("number") + 1) * DAY)
    steps = stays.select("origin", "number", F.explode(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change")),
        F.struct(end.alias("at"), F.lit(-1).alias("change")))).alias("step"))
    moments = steps.groupBy("origin", "number", "step.at").agg(F.sum("step.change").alias("change"))
    standing = F.sum("change").over(Window.partitionBy("origin", "number").orderBy("at"))
    return (moments.withColumn("standing", standing).groupBy("origin", "number")
            .agg(F.max(F.struct("standing", (-F.col("at")).alias("earliest"))).alias("peak"))
            .select("origin", utc_day(F.timestamp_micros(F.col("number") * DAY)).alias("day"),
                    F.col("peak.standing").alias("gates_needed"),
                    F.timestamp_micros(-F.col("peak.earliest")).alias("peak_start")))


# The same results stated as DuckDB SQL over a view named flight_events;
# the tests compare the jobs with it.
FLIGHT_STATUS_HISTORY_SQL = """
WITH m AS (
  SELECT flight_id, event_time, trim(upper(status)) AS status FROM flight_events
  WHERE trim(upper(status)) <> ''
  QUALIFY row_number() OVER (PARTITION BY flight_id, event_time
    ORDER BY actual_departure DESC NULLS LAST, trim(upper(status))) = 1),
c AS (
  SELECT * FROM m
  QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY flight_id ORDER BY event_time))
SELECT flight_id, status, event_time AS valid_from,
  lead(event_time) OVER (PARTITION BY flight_id ORDER BY event_time) AS valid_to
FROM c
"""

GATE_DEMAND_SQL = """
WITH d AS (
  SELECT flight_id, origin, actual_departure AS ends FROM flight_events
  WHERE status = 'DEPARTED' AND origin IS NOT NULL AND actual_departure IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY event_time, actual_departure, origin) = 1),
b AS (SELECT flight_id, min(event_time) AS starts FROM flight_events WHERE status = 'BOARDING' GROUP BY flight_id),
s AS (SELECT origin, starts, ends FROM d JOIN b USING (flight_id) WHERE starts < ends),
moments AS (
  SELECT DISTINCT origin, unnest([starts] || [t FOR t IN generate_series(date_trunc('day', starts) + INTERVAL 1 DAY,
    ends, INTERVAL 1 DAY) IF t < ends]) AS moment FROM s),
n AS (
  SELECT m.origin, m.moment, count(*) AS standing FROM moments m
  JOIN s ON s.origin = m.origin AND s.starts <= m.moment AND m.moment < s.ends GROUP BY ALL)
SELECT origin, moment::DATE AS day, standing AS gates_needed, moment AS peak_start FROM n
QUALIFY row_number() OVER (PARTITION BY origin, moment::DATE ORDER BY standing DESC, moment) = 1
"""
