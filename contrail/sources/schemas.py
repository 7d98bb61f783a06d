"""Declared schemas of every input and of the three flight shapes.

Schemas are fixed, never inferred: a reader applies them so that a missing
column fails fast and an extra column is pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, B = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.TimestampType(), T.BinaryType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Canonical flight events: one row per status event of a flight.
FLIGHT_EVENTS = _struct(
    ("flight_id", S), ("flight_number", S), ("airline_code", S), ("origin", S),
    ("destination", S), ("scheduled_departure", TS), ("actual_departure", TS),
    ("status", S), ("aircraft_type", S), ("event_time", TS), ("partition_id", I))

CANONICAL_COLUMNS = [f.name for f in FLIGHT_EVENTS.fields if f.name != "partition_id"]

# Report-shaped flight records read from a keyed topic.
FLIGHT_REPORTS = _struct(
    ("flightId", S), ("origin", S), ("destination", S), ("departureTime", TS),
    ("arrivalTime", TS), ("airline", S), ("flightNumber", S), ("aircraft", S),
    ("status", S), ("delayMinutes", I), ("partition_id", I), ("record_offset", L),
    ("record_time", TS))

# Raw records of a topic whose key and value are bytes.
BINARY_TOPIC = _struct(
    ("record_key", B), ("record_value", B), ("topic_name", S), ("partition_id", I),
    ("record_offset", L), ("record_time", TS), ("timestamp_type", I))

# Raw records of a topic whose key and value are JSON text.
JSON_TOPIC = _struct(
    ("record_key", S), ("record_value", S), ("partition_id", I), ("record_offset", L),
    ("record_time", TS))

USER_BEHAVIOR = _struct(
    ("user_id", S), ("item_id", S), ("behavior", S), ("category", S), ("ts", TS))

USER_EVENTS = T.StructType([
    T.StructField("event_id", L, True),
    T.StructField("payload", _struct(("userId", S), ("eventType", S), ("eventTime", TS)), True),
])

# Dimension records carried as JSON values.
AIRLINE = _struct(("airlineCode", S), ("airlineName", S), ("country", S))
AIRPORT = _struct(("airportCode", S), ("airportName", S), ("city", S), ("country", S),
                  ("latitude", D), ("longitude", D))
PROFILE = _struct(("id", S), ("name", S), ("email", S))

# Decoded wire records (Avro writer schemas v1 and v2, plus framing metadata).
WIRE_V1_FIELDS = ["flightNumber", "airline", "origin", "destination",
                  "scheduledDeparture", "actualDeparture", "status"]
WIRE_V2_EXTRA_FIELDS = ["aircraft", "gate", "seatCapacity"]
WIRE_DECODED = _struct(
    ("flightNumber", S), ("airline", S), ("origin", S), ("destination", S),
    ("scheduledDeparture", L), ("actualDeparture", L), ("status", S),
    ("aircraft", S), ("gate", S), ("seatCapacity", I))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "flight_events": FLIGHT_EVENTS,
    "flight_reports": FLIGHT_REPORTS,
    "flight_topic": BINARY_TOPIC,
    "airline_log": JSON_TOPIC,
    "airport_log": JSON_TOPIC,
    "product_cdc": JSON_TOPIC,
    "profile_records": JSON_TOPIC,
    "user_behavior": USER_BEHAVIOR,
    "user_events": USER_EVENTS,
}
