"""Delay causes: which airlines, airports and hours add late departures of their own.

An airline that flies from a congested airport at rush hour is late more often than
others without being the cause.  So its late departures are set against the number expected
from all departures under the same other circumstances.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from contrail.functions.columns import asc_nulls_last, whole_minutes
from contrail.operators.latest import first_per_key

FACTORS = ["airline", "origin", "hour"]


def delay_causes(flights: DataFrame, threshold: int = 15) -> DataFrame:
    """Per value of each factor: its departures, late ones, expected late ones, and their ratio.

    The departures of a flight count once.  One aggregate turns them into cells of airline, origin and UTC
    hour, at most as many as there are combinations; everything else is summed from cells.  In each
    factor, the expected late departures add up to all late departures.
    """
    times = ["actual_departure", "scheduled_departure", "airline_code", "origin"]
    rows = flights.where((F.col("status") == "DEPARTED") & reduce(
        lambda all_known, c: all_known & F.col(c).isNotNull(), times, F.lit(True)))
    departures = first_per_key(rows.select("flight_id", "status", "event_time", *times), ["flight_id"],
                               asc_nulls_last("event_time", *times))
    hour = F.floor(F.pmod(F.unix_seconds("scheduled_departure"), F.lit(86400)) / 3600).cast("string")
    late = whole_minutes(F.col("scheduled_departure"), F.col("actual_departure")) > threshold
    cells = (departures.groupBy(F.col("airline_code").alias("airline"), "origin", F.lpad(hour, 2, "0").alias("hour"))
             .agg(F.count(F.lit(1)).alias("departures"), F.count_if(late).alias("late")))
    for factor in FACTORS:
        alike = Window.partitionBy(*[other for other in FACTORS if other != factor])
        share = F.sum("late").over(alike) / F.sum("departures").over(alike)
        cells = cells.withColumn(f"expected_{factor}", F.col("departures") * share)
    factors = F.array(*[F.struct(F.lit(factor).alias("factor"), F.col(factor).alias("value"),
                                 F.col(f"expected_{factor}").alias("expected")) for factor in FACTORS])
    return (cells.select("departures", "late", F.explode(factors).alias("f"))
            .groupBy("f.factor", "f.value")
            .agg(F.sum("departures").alias("departures"), F.sum("late").alias("late_departures"),
                 F.sum("f.expected").alias("expected_late"))
            .withColumn("late_ratio", F.when(F.col("expected_late") != 0,
                                             F.col("late_departures") / F.col("expected_late"))))


# The same result stated as DuckDB SQL over a view named flight_events;
# the tests compare the job with it.
DELAY_CAUSES_SQL = """
WITH d AS (
  SELECT airline_code AS airline, origin, strftime(scheduled_departure, '%H') AS hour,
    (CASE WHEN (epoch_us(actual_departure) - epoch_us(scheduled_departure)) // 60000000 > 15
      THEN 1 ELSE 0 END) AS late
  FROM (SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY event_time, actual_departure,
          scheduled_departure, airline_code, origin) AS rn
        FROM flight_events
        WHERE status = 'DEPARTED' AND airline_code IS NOT NULL AND origin IS NOT NULL
          AND scheduled_departure IS NOT NULL AND actual_departure IS NOT NULL)
  WHERE rn = 1),
e AS (
  SELECT *, avg(late) OVER (PARTITION BY origin, hour) AS ea, avg(late) OVER (PARTITION BY airline, hour) AS eo,
    avg(late) OVER (PARTITION BY airline, origin) AS eh
  FROM d),
f AS (
  SELECT 'airline' AS factor, airline AS value, late, ea AS expected FROM e
  UNION ALL SELECT 'origin', origin, late, eo FROM e
  UNION ALL SELECT 'hour', hour, late, eh FROM e)
SELECT factor, value, count(*)::BIGINT AS departures, sum(late)::BIGINT AS late_departures,
  sum(expected) AS expected_late,
  CASE WHEN sum(expected) <> 0 THEN sum(late) / sum(expected) END AS late_ratio
FROM f GROUP BY factor, value
"""
