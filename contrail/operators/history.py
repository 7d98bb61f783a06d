"""Joins in time: reference data as it stood when a record was made, and states as periods.

A log of changes becomes one row per key and period.  A record then joins the period
that holds its time, so later changes never alter what was reported earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from contrail.operators.latest import first_per_key
from contrail.sources.schemas import AIRLINE, AIRPORT
from contrail.sources.topics import json_key_field


def validity_periods(log: DataFrame, code: Column, values: dict[str, Column]) -> DataFrame:
    """``code, valid_from, valid_to`` and ``values`` for every entry of a keyed log.

    An entry holds from its ``record_time`` up to, but not including, that of the key's next one; the last
    has a null ``valid_to``.  Of entries with equal times, the greatest offset, then partition, counts.  A
    deleted key has a period too, in which its values are null.
    """
    entries = log.select(code.alias("code"), F.col("record_time").alias("valid_from"), "record_offset", "partition_id",
                         *[value.alias(name) for name, value in values.items()]).where(F.col("code").isNotNull())
    entries = first_per_key(entries, ["code", "valid_from"], [F.desc("record_offset"), F.desc("partition_id")])
    following = F.lead("valid_from").over(Window.partitionBy("code").orderBy("valid_from"))
    return entries.select("code", "valid_from", following.alias("valid_to"), *values)


def join_as_of(rows: DataFrame, periods: DataFrame, code_col: str, time_col: str, names: dict[str, str]) -> DataFrame:
    """Add columns of ``periods``, renamed by ``names``, from the period of each row's code that holds its time.

    Every row stays, with nulls where no period fits.  Codes match exactly.
    """
    fields = periods.select(F.col("code").alias("_code"), F.col("valid_from").alias("_from"),
                            F.col("valid_to").alias("_to"),
                            *[F.col(old).alias(new) for old, new in names.items()])
    holds = ((F.col(code_col) == F.col("_code")) & (F.col(time_col) >= F.col("_from"))
             & (F.col("_to").isNull() | (F.col(time_col) < F.col("_to"))))
    return rows.join(fields, holds, "left").drop("_code", "_from", "_to")


def flight_reports_as_of(report: DataFrame, airline_log: DataFrame, airport_log: DataFrame) -> DataFrame:
    """Every report record with the airline name and airport cities that were valid at its ``record_time``."""
    airlines = validity_periods(airline_log, json_key_field("airlineCode"), {
        "name": F.from_json("record_value", AIRLINE)["airlineName"]})
    airports = validity_periods(airport_log, json_key_field("airportCode"), {
        "city": F.from_json("record_value", AIRPORT)["city"]})
    rows = join_as_of(report, airlines, "airline", "record_time", {"name": "airlineName"})
    rows = join_as_of(rows, airports, "origin", "record_time", {"city": "originCity"})
    rows = join_as_of(rows, airports, "destination", "record_time", {"city": "destinationCity"})
    return rows.select("flightId", "flightNumber", "airline", "airlineName", "origin", "originCity", "destination",
                       "destinationCity", "status", "delayMinutes", "partition_id", "record_offset", "record_time")


# The same result stated as DuckDB SQL over views flight_reports, airline_log, airport_log;
# the tests compare the job with it.
def _entries(log: str, code: str, field: str) -> str:
    return f"""
  SELECT * FROM (
    SELECT json_extract_string(record_key, '$.{code}') AS code, record_time,
      json_extract_string(record_value, '$.{field}') AS value,
      row_number() OVER (PARTITION BY json_extract_string(record_key, '$.{code}'), record_time
        ORDER BY record_offset DESC, partition_id DESC) AS rn
    FROM {log})
  WHERE rn = 1"""


FLIGHT_REPORTS_AS_OF_SQL = f"""
WITH al AS ({_entries("airline_log", "airlineCode", "airlineName")}),
ap AS ({_entries("airport_log", "airportCode", "city")})
SELECT r.flightId, r.flightNumber, r.airline, al.value AS airlineName, r.origin, o.value AS originCity,
  r.destination, d.value AS destinationCity, r.status, r.delayMinutes, r.partition_id, r.record_offset,
  r.record_time
FROM flight_reports r
ASOF LEFT JOIN al ON al.code = r.airline AND al.record_time <= r.record_time
ASOF LEFT JOIN ap o ON o.code = r.origin AND o.record_time <= r.record_time
ASOF LEFT JOIN ap d ON d.code = r.destination AND d.record_time <= r.record_time
"""
