"""Registry-framed Avro flight records: validation, decoding and encoding.

Frame layout: byte 0 is ``0``, bytes 1-4 a big-endian schema id, then one
Avro binary record.  Two writer schemas are known:

* ``100017`` (v1): flightNumber, airline, origin, destination (strings),
  scheduledDeparture (long, epoch ms), actualDeparture (union null/long),
  status (string);
* ``100018`` (v2): v1 followed by aircraft (string), gate (union
  null/string) and seatCapacity (int).

Framing checks are Spark expressions.  Record bodies are read and written by
``avro_columns``, because the Avro module is not always on the classpath and reads
records with trailing bytes as valid.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from contrail.sources.avro_columns import body_reader, body_writer, record_fields
from contrail.sources.schemas import WIRE_DECODED, WIRE_V1_FIELDS

# Schema ids of the two writer schemas of the flight topic.
SCHEMA_V1 = 100017
SCHEMA_V2 = 100018

# Decode outcomes, in the order they are tested.
NULL_VALUE, NOT_FRAMED, UNKNOWN_SCHEMA, BAD_BODY = "null_value", "not_framed", "unknown_schema", "bad_body"
VALID_V1, VALID_V2 = "valid_v1", "valid_v2"


def record_schema(name: str, *fields: tuple[str, str]) -> dict:
    """An Avro record schema from field names and types; ``null|long`` stands for a long or null."""
    return {"type": "record", "name": name, "fields": [
        {"name": field, "type": kind.split("|")} if "|" in kind else {"name": field, "type": kind}
        for field, kind in fields]}


V1_FIELDS = (("flightNumber", "string"), ("airline", "string"), ("origin", "string"), ("destination", "string"),
             ("scheduledDeparture", "long"), ("actualDeparture", "null|long"), ("status", "string"))
FLIGHT_V1 = record_schema("Flight", *V1_FIELDS)
FLIGHT_V2 = record_schema("Flight", *V1_FIELDS, ("aircraft", "string"), ("gate", "null|string"), ("seatCapacity", "int"))
FLIGHT_WRITERS = {SCHEMA_V1: FLIGHT_V1, SCHEMA_V2: FLIGHT_V2}
AIRLINE_RECORD = record_schema("Airline", ("airlineCode", "string"), ("airlineName", "string"), ("country", "string"))
AIRPORT_RECORD = record_schema("Airport", ("airportCode", "string"), ("airportName", "string"), ("city", "string"),
                               ("country", "string"), ("latitude", "double"), ("longitude", "double"))

# Reads both versions; what v1 lacks stays null.
FLIGHT_AS_WRITTEN = {**FLIGHT_V2, "fields": [
    *FLIGHT_V1["fields"], {"name": "aircraft", "type": ["null", "string"], "default": None},
    {"name": "gate", "type": ["null", "string"], "default": None},
    {"name": "seatCapacity", "type": ["null", "int"], "default": None}]}


def framed_schema_id(value: Column) -> Column:
    """The big-endian schema id in bytes 1-4 of a framed value."""
    return F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")


def frame_parts(value: Column, writers: dict[int, dict]) -> tuple[Column, Column, Column, Column]:
    """Whether a value is framed, its schema id, whether that is among ``writers``, and the body if it is."""
    framed = (F.octet_length(value) >= 5) & (F.substring(value, 1, 1) == F.unhex(F.lit("00")))
    number = F.when(framed, framed_schema_id(value))
    known = number.isin(*writers)
    return framed, number, known, F.when(framed & known, value.substr(F.lit(6), F.octet_length(value) - F.lit(5)))


def decode_flight_topic(records: DataFrame) -> DataFrame:
    """Attach ``outcome`` and the decoded fields to every record of the topic.

    Output: the record's ``partition_id, record_offset, record_time`` and
    ``record_value``, an ``outcome`` (one of the six outcomes above),
    ``schema_id`` and the ten decoded fields (null unless valid).
    """
    value = F.col("record_value")
    framed, number, known, body = frame_parts(value, FLIGHT_WRITERS)
    staged = records.select("partition_id", "record_offset", "record_time", "record_value",
                            number.cast("int").alias("schema_id"),
                            body_reader(FLIGHT_WRITERS, FLIGHT_AS_WRITTEN)(body, number).alias("d"))
    outcome = (F.when(value.isNull(), F.lit(NULL_VALUE))
               .when(~framed, F.lit(NOT_FRAMED))
               .when(~known, F.lit(UNKNOWN_SCHEMA))
               .when(~F.coalesce(F.col("d.ok"), F.lit(False)), F.lit(BAD_BODY))
               .when(F.col("schema_id") == SCHEMA_V1, F.lit(VALID_V1))
               .otherwise(F.lit(VALID_V2)))
    return staged.select("partition_id", "record_offset", "record_time", "record_value",
                         outcome.alias("outcome"), "schema_id",
                         *[F.col(f"d.{f.name}").alias(f.name) for f in WIRE_DECODED.fields])


def is_valid(outcome: Column) -> Column:
    return outcome.isin(VALID_V1, VALID_V2)


def valid_flights(decoded: DataFrame) -> DataFrame:
    """Valid records in the typed table shape (v1 extras null)."""
    return decoded.where(is_valid(F.col("outcome"))).select(
        "schema_id", *[f.name for f in WIRE_DECODED.fields], "partition_id", "record_offset",
        F.col("record_time").alias("event_time"))


def quarantined(decoded: DataFrame) -> DataFrame:
    """Invalid records with their position and the reason they were set aside."""
    return decoded.where(~is_valid(F.col("outcome"))).select(
        "partition_id", "record_offset", "record_time", F.col("outcome").alias("reason"),
        "record_value")


def flight_topic_ingest(records: DataFrame) -> DataFrame:
    """Typed flight rows from the framed topic; invalid records are left out."""
    return valid_flights(decode_flight_topic(records))


def validation_report(records: DataFrame) -> DataFrame:
    """Records per partition and outcome, with the first and last offset of each."""
    return (decode_flight_topic(records)
            .groupBy("partition_id", "outcome")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.min("record_offset").alias("first_offset"),
                 F.max("record_offset").alias("last_offset")))


def tolerant_ingest(records: DataFrame, observation=None) -> DataFrame:
    """Lenient decode: v1 fields of valid records, stamped with the ingestion time.

    When an ``Observation`` is given it receives ``skipped``, the number of
    records left out, once the result is computed.
    """
    decoded = decode_flight_topic(records)
    if observation is not None:
        decoded = decoded.observe(
            observation, F.count_if(~is_valid(F.col("outcome"))).alias("skipped"))
    return decoded.where(is_valid(F.col("outcome"))).select(
        *WIRE_V1_FIELDS, F.current_timestamp().alias("event_time"))


def flights_as_v1(records: DataFrame) -> DataFrame:
    """v1 and v2 records read with the v1 reader schema: v2 extras dropped."""
    return flight_topic_ingest(records).select(*WIRE_V1_FIELDS, "partition_id", "record_offset")


def flights_as_v2(records: DataFrame) -> DataFrame:
    """v1 and v2 records read with the v2 reader schema: v1 records get the defaults."""
    v1 = F.col("schema_id") == SCHEMA_V1
    return flight_topic_ingest(records).select(
        *WIRE_V1_FIELDS,
        F.when(v1, F.lit("Unknown")).otherwise(F.col("aircraft")).alias("aircraft"),
        F.when(v1, F.lit(None).cast("string")).otherwise(F.col("gate")).alias("gate"),
        F.when(v1, F.lit(0)).otherwise(F.col("seatCapacity")).alias("seatCapacity"),
        "partition_id", "record_offset")


def read_with_schema(records: DataFrame, reader: str | dict, writers: dict[int, str | dict] | None = None) -> DataFrame:
    """Every valid record with the fields of ``reader``, an Avro record schema, and its position.

    ``writers`` are the schemas in use by id, those of the flight topic if not given.  So a new version of either
    side needs its schema, but no new code.  A reader that cannot read one of the writers is
    refused with a ``ValueError`` naming the field.
    """
    writers = writers or FLIGHT_WRITERS
    _, number, _, body = frame_parts(F.col("record_value"), writers)
    decoded = records.select(body_reader(writers, reader)(body, number).alias("d"), "partition_id", "record_offset")
    return decoded.where("d.ok").select(*[F.col(f"d.`{field.name}`").alias(field.name) for field in record_fields(reader)],
                                        "partition_id", "record_offset")


# ------------------------------------------------------------------ encoding

def frame_header(schema_id: int) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big")


def encode_flight_v1(flight_number: Column, airline: Column, origin: Column, destination: Column,
                     scheduled_ms: Column, actual_ms: Column, status: Column) -> Column:
    """A framed v1 record value from its seven fields; null if one is null that must not be."""
    return body_writer(FLIGHT_V1, frame_header(SCHEMA_V1))(
        flight_number, airline, origin, destination, scheduled_ms, actual_ms, status)


def publish_keyed(rows: DataFrame, key_column: str, schema: dict, columns: list[str], schema_id: int,
                  time_column: str | None = None) -> DataFrame:
    """Rows as keyed, framed Avro records; rows missing a required field are left out.

    ``columns`` give the fields of ``schema`` in order.  The key is ``key_column`` as UTF-8; the
    record time is ``time_column``, else the time of publishing.
    """
    required = [F.col(c).isNotNull() for c, field in zip(columns, record_fields(schema)) if field.null_branch is None]
    record_time = F.col(time_column) if time_column else F.current_timestamp()
    return rows.where(reduce(Column.__and__, required, F.lit(True))).select(
        F.encode(F.col(key_column), "UTF-8").alias("record_key"),
        body_writer(schema, frame_header(schema_id))(*[F.col(c) for c in columns]).alias("record_value"),
        record_time.alias("record_time"))


_REQUIRED = ["flight_number", "airline_code", "origin", "destination", "scheduled_departure",
             "status"]


def has_required_fields() -> Column:
    ok = F.lit(True)
    for c in _REQUIRED:
        ok = ok & F.col(c).isNotNull()
    return ok


def flights_to_avro(flights: DataFrame) -> DataFrame:
    """Canonical events as keyed, framed Avro v1 records (key: flight number).

    Rows missing a field that v1 requires are left out; ``avro_rejects``
    returns them.
    """
    value = encode_flight_v1(F.col("flight_number"), F.col("airline_code"), F.col("origin"),
                             F.col("destination"), F.unix_millis("scheduled_departure"),
                             F.unix_millis("actual_departure"), F.col("status"))
    return flights.where(has_required_fields()).select(
        F.encode(F.col("flight_number"), "UTF-8").alias("record_key"),
        value.alias("record_value"), F.col("event_time").alias("record_time"))


def avro_rejects(flights: DataFrame) -> DataFrame:
    """Events that cannot be published as v1 records because a required field is null."""
    return flights.where(~has_required_fields())


# ------------------------------------------------------------- DuckDB statement
# The decode of the framed flight topic stated as DuckDB SQL, so the Spark
# decoder can be compared with an independent one.  A recursive walk reads
# one field per step from the record's hex digits: a zig-zag varint (length
# prefix, long, int or union branch) and, for strings, the UTF-8 bytes after
# it.  A branch of 0 skips the step that follows.  ``FLIGHT_TOPIC_DECODED_CTES``
# ends with a ``decoded`` view: one row per record with its outcome and fields.

_DUCK_STEPS = {
    SCHEMA_V1: ["string", "string", "string", "string", "long", "branch", "long", "string"],
    SCHEMA_V2: ["string", "string", "string", "string", "long", "branch", "long", "string",
                "string", "branch", "string", "int"],
}
_DUCK_STEP_ROWS = ", ".join(f"({sid}, {i}, '{kind}')" for sid, kinds in _DUCK_STEPS.items()
                            for i, kind in enumerate(kinds))


def _duck_byte(k: int) -> str:
    return (f"(CASE WHEN w.pos + {k} < w.n "
            f"THEN ('0x' || substr(w.h, 2 * (w.pos + {k}) + 1, 2))::INTEGER END)")


_DUCK_VARINT_SIZE = "CASE " + " ".join(
    f"WHEN {_duck_byte(k)} < 128 THEN {k + 1}" for k in range(10)) + " END"
_DUCK_VARINT_BITS = " + ".join(
    f"(CASE WHEN a.size > {k} THEN ({_duck_byte(k)} & 127)::HUGEINT << {7 * k} ELSE 0 END)"
    for k in range(10))

FLIGHT_TOPIC_DECODED_CTES = f"""
WITH RECURSIVE steps(sid, step, kind) AS (VALUES {_DUCK_STEP_ROWS}),
src AS (
  SELECT partition_id, record_offset, record_time, record_value, hex(record_value) AS h,
    octet_length(record_value) AS n,
    CASE WHEN octet_length(record_value) >= 5
         THEN ('0x' || substr(hex(record_value), 3, 8))::BIGINT END AS sid
  FROM flight_topic),
walk(partition_id, record_offset, sid, h, n, step, pos, ok, skip, sval, lval) AS (
  SELECT DISTINCT partition_id, record_offset, sid, h, n, -1, 5, TRUE, FALSE,
    NULL::VARCHAR, NULL::BIGINT
  FROM src WHERE record_value IS NOT NULL AND n >= 5 AND substr(h, 1, 2) = '00'
    AND sid IN ({SCHEMA_V1}, {SCHEMA_V2})
  UNION ALL
  SELECT w.partition_id, w.record_offset, w.sid, w.h, w.n, s.step,
    CASE WHEN w.skip THEN w.pos WHEN s.kind = 'string' THEN w.pos + a.size + v.value::BIGINT
         ELSE w.pos + a.size END,
    CASE WHEN w.skip THEN TRUE
         WHEN a.size IS NULL THEN FALSE
         WHEN s.kind = 'string' THEN v.value >= 0 AND w.pos + a.size + v.value <= w.n
         WHEN s.kind = 'branch' THEN v.value IN (0, 1)
         WHEN s.kind = 'int' THEN a.size <= 5 AND v.value BETWEEN -2147483648 AND 2147483647
         ELSE TRUE END,
    NOT w.skip AND s.kind = 'branch' AND v.value = 0,
    CASE WHEN NOT w.skip AND s.kind = 'string' AND v.value >= 0 AND w.pos + a.size + v.value <= w.n
         THEN coalesce(try(decode(unhex(substr(w.h, 2 * (w.pos + a.size) + 1,
                                               2 * v.value::BIGINT)))), '') END,
    CASE WHEN NOT w.skip AND s.kind IN ('long', 'int') THEN v.value::BIGINT END
  FROM walk w JOIN steps s ON s.sid = w.sid AND s.step = w.step + 1,
    LATERAL (SELECT {_DUCK_VARINT_SIZE} AS size) a,
    LATERAL (SELECT xor(z >> 1, -(z & 1)) AS value FROM (SELECT ({_DUCK_VARINT_BITS}) AS z)) v
  WHERE w.ok),
last_step AS (SELECT sid, max(step) AS last FROM steps GROUP BY sid),
done AS (
  SELECT DISTINCT w.partition_id, w.record_offset FROM walk w JOIN last_step l ON l.sid = w.sid
  WHERE w.step = l.last AND w.ok AND w.pos = w.n),
fields AS (
  SELECT partition_id, record_offset,
    max(sval) FILTER (WHERE step = 0) AS flightNumber, max(sval) FILTER (WHERE step = 1) AS airline,
    max(sval) FILTER (WHERE step = 2) AS origin, max(sval) FILTER (WHERE step = 3) AS destination,
    max(lval) FILTER (WHERE step = 4) AS scheduledDeparture,
    max(lval) FILTER (WHERE step = 6) AS actualDeparture, max(sval) FILTER (WHERE step = 7) AS status,
    max(sval) FILTER (WHERE step = 8) AS aircraft, max(sval) FILTER (WHERE step = 10) AS gate,
    max(lval) FILTER (WHERE step = 11)::INTEGER AS seatCapacity
  FROM walk WHERE step >= 0 GROUP BY partition_id, record_offset),
decoded AS (
  SELECT src.partition_id, src.record_offset, src.record_time, src.record_value,
    CASE WHEN src.record_value IS NULL THEN 'null_value'
         WHEN src.n < 5 OR substr(src.h, 1, 2) <> '00' THEN 'not_framed'
         WHEN src.sid NOT IN ({SCHEMA_V1}, {SCHEMA_V2}) THEN 'unknown_schema'
         WHEN d.record_offset IS NULL THEN 'bad_body'
         WHEN src.sid = {SCHEMA_V1} THEN 'valid_v1' ELSE 'valid_v2' END AS outcome,
    src.sid::INTEGER AS schema_id, f.flightNumber, f.airline, f.origin, f.destination,
    f.scheduledDeparture, f.actualDeparture, f.status, f.aircraft, f.gate, f.seatCapacity
  FROM src
  LEFT JOIN done d ON d.partition_id = src.partition_id AND d.record_offset = src.record_offset
  LEFT JOIN fields f ON f.partition_id = src.partition_id AND f.record_offset = src.record_offset
    AND d.record_offset IS NOT NULL),
wire_flights AS (
  SELECT schema_id, flightNumber, airline, origin, destination, scheduledDeparture, actualDeparture,
    status, aircraft, gate, seatCapacity, partition_id, record_offset, record_time AS event_time
  FROM decoded WHERE outcome IN ('valid_v1', 'valid_v2'))
"""

FLIGHT_TOPIC_INGEST_SQL = FLIGHT_TOPIC_DECODED_CTES + "SELECT * FROM wire_flights"

FLIGHT_TOPIC_VALIDATION_REPORT_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT partition_id, outcome, count(*)::BIGINT AS records, min(record_offset) AS first_offset,
  max(record_offset) AS last_offset
FROM decoded GROUP BY partition_id, outcome
"""

FLIGHT_TOPIC_QUARANTINE_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT partition_id, record_offset, record_time, outcome AS reason, record_value
FROM decoded WHERE outcome NOT IN ('valid_v1', 'valid_v2')
"""

FLIGHTS_AS_V1_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT flightNumber, airline, origin, destination, scheduledDeparture, actualDeparture, status,
  partition_id, record_offset
FROM wire_flights
"""

FLIGHTS_AS_V2_SQL = FLIGHT_TOPIC_DECODED_CTES + f"""
SELECT flightNumber, airline, origin, destination, scheduledDeparture, actualDeparture, status,
  CASE WHEN schema_id = {SCHEMA_V1} THEN 'Unknown' ELSE aircraft END AS aircraft,
  CASE WHEN schema_id = {SCHEMA_V1} THEN NULL ELSE gate END AS gate,
  CASE WHEN schema_id = {SCHEMA_V1} THEN 0 ELSE seatCapacity END AS seatCapacity,
  partition_id, record_offset
FROM wire_flights
"""

# The flight topic as a gate-planning system reads it (see ``plans.jobs``).
GATE_PLANNING_FLIGHTS_SQL = FLIGHT_TOPIC_DECODED_CTES + """
SELECT flightNumber, airline AS carrier, scheduledDeparture, actualDeparture,
  CASE WHEN schema_id = 100017 THEN 'Unknown' ELSE aircraft END AS aircraft,
  (CASE WHEN schema_id = 100017 THEN 0 ELSE seatCapacity END)::BIGINT AS seatCapacity,
  'Unknown' AS terminal, partition_id, record_offset
FROM wire_flights
"""
