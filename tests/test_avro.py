"""Framed Avro: fixed bytes, crafted bad frames, and encode/decode round trips."""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contrail.sources import avro, avro_columns
from contrail.sources.schemas import BINARY_TOPIC, FLIGHT_EVENTS
from contrail.plans import jobs
from tests import plain_avro as plain

# A v1 record, made up for the test, and its body written out by hand.
SAMPLE_FIELDS = ("ZQ7", "Zephyr", "QAB", "QCD", 64, None, "LANDED")
SAMPLE_BODY = b"\x06ZQ7" + b"\x0cZephyr" + b"\x06QAB" + b"\x06QCD" + b"\x80\x01" + b"\x00" + b"\x0cLANDED"


def _frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body


def decode_bodies(bodies, schema=avro.FLIGHT_V1):
    """Each body's fields as the library reads them, None for a bad body."""
    fields = avro_columns.record_fields(schema)
    sound, columns = avro_columns.decode(pa.array(bodies, pa.binary()), fields)
    rows = zip(*[columns[field.name].to_pylist() for field in fields])
    return [row if fine else None for fine, row in zip(sound, rows)]


def test_decode_fixed_body():
    assert decode_bodies([SAMPLE_BODY, SAMPLE_BODY + b"\x00", None, b""]) == [SAMPLE_FIELDS, None, None, None]


ALL_KINDS = avro.record_schema("Everything", ("s", "string"), ("i", "int"), ("l", "long"), ("d", "double"),
                               ("b", "boolean"), ("f", "float"), ("ns", "null|string"), ("ni", "null|int"),
                               ("nd", "null|double"), ("nb", "null|boolean"))
KINDS = [(field["name"], "|".join(field["type"]) if isinstance(field["type"], list) else field["type"])
         for field in ALL_KINDS["fields"] if "f" != field["name"] and "b" not in field["name"]]
PLAIN = {**ALL_KINDS, "fields": [field for field in ALL_KINDS["fields"] if field["name"] in dict(KINDS)]}


def made_up_records(n: int) -> list[tuple]:
    rng = random.Random(6)

    def value(kind):
        if kind.startswith("null|"):
            return None if rng.random() < 0.3 else value(kind[5:])
        if kind == "string":
            return "".join(rng.choice("aé中\U0001f6eb ") for _ in range(rng.choice((0, 1, 5, 70))))
        if kind == "double":
            return rng.uniform(-1e9, 1e9)
        bits = rng.randint(0, 31 if kind == "int" else 63)
        return rng.choice((2 ** bits - 1, -(2 ** bits)))

    return [tuple(value(kind) for _, kind in KINDS) for _ in range(n)]


def test_columns_agree_with_single_records():
    """Encoding and decoding whole batches, cut and altered bodies included, equals doing it record by record."""
    rows, rng = made_up_records(400), random.Random(7)
    fields = avro_columns.record_fields(PLAIN)
    columns = [pa.array(column, avro_columns.ARROW[field.kind]) for column, field in zip(zip(*rows), fields)]
    bodies = [plain.encode_record(row, KINDS) for row in rows]
    assert avro_columns.encode(columns, fields).to_pylist() == bodies
    assert decode_bodies(bodies, PLAIN) == rows
    for body in list(bodies):
        cut = rng.randrange(len(body))
        bodies += [body[:cut], body[:cut] + bytes([rng.randrange(256)]) + body[cut + 1:]]
    want = []
    for body in bodies:
        try:
            want.append(plain.decode_record(body, KINDS))
        except ValueError:
            want.append(None)
    assert 400 < sum(row is not None for row in want) < len(want) - 400
    assert repr(decode_bodies(bodies, PLAIN)) == repr(want)  # as text, since an altered double may be no number


def test_booleans_and_floats():
    row = ("x", 1, 2, 0.5, True, 1.25, None, None, None, False)
    fields = avro_columns.record_fields(ALL_KINDS)
    columns = [pa.array([value, value], avro_columns.ARROW[field.kind]) for value, field in zip(row, fields)]
    body, _ = avro_columns.encode(columns, fields).to_pylist()
    assert decode_bodies([body, body[:-1] + b"\x02"], ALL_KINDS) == [row, None]


def test_reader_schemas(spark, odd):
    """With the v2 schema and its defaults as reader the rows are those of v2, in any order of fields."""
    defaults = {"aircraft": "Unknown", "gate": None, "seatCapacity": 0}
    fields = [{**field, "default": defaults[field["name"]]} if field["name"] in defaults else field
              for field in avro.FLIGHT_V2["fields"]]
    expected = jobs.flights_as_v2(spark, odd)
    for order in (fields, fields[::-1]):
        got = jobs.flights_as_given_schema(spark, odd, json.dumps({**avro.FLIGHT_V2, "fields": order}))
        got = got.select(*expected.columns)
        assert got.schema.simpleString() == expected.schema.simpleString()
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


@pytest.mark.parametrize("field, message", [
    (("gateClosed", "long"), "'gateClosed' is not written"), (("status", "long"), "'status' cannot be read as long"),
    (("scheduledDeparture", "int"), "'scheduledDeparture' cannot"), (("actualDeparture", "long"), "'actualDeparture' is written with nulls"),
])
def test_readers_that_do_not_fit_are_refused(field, message):
    with pytest.raises(ValueError, match=message):
        avro_columns.body_reader(avro.FLIGHT_WRITERS, avro.record_schema("Reader", ("airline", "string"), field))


def test_encode_fixed_body(spark):
    row = spark.createDataFrame([SAMPLE_FIELDS], "n string, a string, o string, d string, s long, x long, st string")
    value = row.select(avro.encode_flight_v1(*[F.col(c) for c in row.columns]).alias("v")).first().v
    assert bytes(value) == _frame(avro.SCHEMA_V1, SAMPLE_BODY)


def test_outcomes_of_crafted_records(spark):
    # aircraft "B738" (length 4), gate branch 1 with "A1" (length 2), seat capacity 0
    v2_body = SAMPLE_BODY + bytes.fromhex("0842373338" "02" "044131" "00")
    cases = [
        (None, "null_value"),
        (b"\x00\x00\x01", "not_framed"),
        (b'{"flightNumber": "X1"}', "not_framed"),
        (_frame(999, SAMPLE_BODY), "unknown_schema"),
        (_frame(avro.SCHEMA_V1, SAMPLE_BODY[:-3]), "bad_body"),
        (_frame(avro.SCHEMA_V1, SAMPLE_BODY + b"\x01"), "bad_body"),
        (_frame(avro.SCHEMA_V2, SAMPLE_BODY), "bad_body"),
        (_frame(avro.SCHEMA_V1, SAMPLE_BODY), "valid_v1"),
        (_frame(avro.SCHEMA_V2, v2_body), "valid_v2"),
    ]
    now = datetime(2025, 3, 1, tzinfo=timezone.utc)
    rows = [(b"k", v, "flights", 0, i, now, 0) for i, (v, _) in enumerate(cases)]
    decoded = avro.decode_flight_topic(spark.createDataFrame(rows, BINARY_TOPIC))
    got = {r.record_offset: r for r in decoded.collect()}
    for i, (_, outcome) in enumerate(cases):
        assert got[i].outcome == outcome, (i, got[i].outcome)
    v2 = got[len(cases) - 1]
    assert (v2.aircraft, v2.gate, v2.seatCapacity) == ("B738", "A1", 0)
    assert got[len(cases) - 2].aircraft is None


def test_round_trip_of_every_event(spark, medium):
    events = jobs._events(spark, medium)
    encoded = avro.flights_to_avro(events)
    topic = encoded.select(
        "record_key", "record_value", F.lit("flights").alias("topic_name"),
        F.lit(0).alias("partition_id"), F.monotonically_increasing_id().alias("record_offset"),
        "record_time", F.lit(0).alias("timestamp_type"))
    decoded = avro.decode_flight_topic(topic)
    assert decoded.where(F.col("outcome") != "valid_v1").count() == 0
    back = decoded.select("flightNumber", "airline", "origin", "destination", "scheduledDeparture",
                          "actualDeparture", "status", F.col("record_time").alias("t"))
    source = (events.where(avro.has_required_fields())
              .select("flight_number", "airline_code", "origin", "destination",
                      F.unix_millis("scheduled_departure"), F.unix_millis("actual_departure"),
                      "status", F.col("event_time").alias("t")))
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    rejects = avro.avro_rejects(events).count()
    assert rejects + encoded.count() == events.count()


def test_validation_report_agrees_with_ingest(spark, odd):
    report = jobs.flight_topic_validation_report(spark, odd)
    valid = (report.where(F.col("outcome").startswith("valid_"))
             .groupBy("partition_id").agg(F.sum("records").alias("n")))
    ingested = jobs.flight_topic_ingest(spark, odd).groupBy("partition_id").count()
    assert valid.join(ingested, "partition_id").where(F.col("n") != F.col("count")).count() == 0
    total = report.agg(F.sum("records")).first()[0]
    assert total == jobs._topic(spark, odd).count()


def test_v1_and_v2_readers(spark, medium):
    v1 = jobs.flights_as_v1(spark, medium)
    v2 = jobs.flights_as_v2(spark, medium)
    assert v1.count() == v2.count()
    assert v2.where(F.col("aircraft").isNull()).count() == 0
    assert v1.columns == ["flightNumber", "airline", "origin", "destination", "scheduledDeparture",
                          "actualDeparture", "status", "partition_id", "record_offset"]


def test_tolerant_ingest_counts_rejects(spark, medium):
    from pyspark.sql import Observation
    topic = jobs._topic(spark, medium)
    obs = Observation("rejects")
    kept = avro.tolerant_ingest(topic, obs).count()
    assert kept + obs.get["skipped"] == topic.count()


def test_missing_required_field_is_set_aside(spark):
    t = datetime(2025, 3, 1, 10, tzinfo=timezone.utc)
    rows = [("F1", "ZQ1", "ZQ", "AAA", "BBB", t, None, "SCHEDULED", None, t, 0),
            ("F2", None, "ZQ", "AAA", "BBB", t, None, "SCHEDULED", None, t, 0)]
    events = spark.createDataFrame(rows, FLIGHT_EVENTS)
    assert avro.flights_to_avro(events).count() == 1
    assert avro.avro_rejects(events).first().flight_id == "F2"


def test_quarantine_and_ingest_partition_the_topic(spark, odd):
    bad = jobs.flight_topic_quarantine(spark, odd)
    good = jobs.flight_topic_ingest(spark, odd)
    assert bad.count() + good.count() == jobs._topic(spark, odd).count()
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_value", "not_framed", "unknown_schema", "bad_body"}
    assert bad.join(good, ["partition_id", "record_offset"], "left_semi").count() == 0


@pytest.mark.parametrize("job, log, schema, schema_id", [
    (jobs.airlines_to_avro, "airline_log", avro.AIRLINE_RECORD, jobs.AIRLINE_SCHEMA_ID),
    (jobs.airports_to_avro, "airport_log", avro.AIRPORT_RECORD, jobs.AIRPORT_SCHEMA_ID),
])
def test_dimension_records_decode_back(spark, odd, job, log, schema, schema_id):
    dimension = {"airline_log": jobs.topics.airline_dimension, "airport_log": jobs.topics.airport_dimension}[log]
    current = dimension(jobs.read_table(spark, odd, log))
    fields = [(field["name"], field["type"]) for field in schema["fields"]]
    names = [n for n, _ in fields]
    complete = {tuple(r) for r in current.select(*names).dropna().collect()}
    decoded = set()
    for r in job(spark, odd).collect():
        value = bytes(r.record_value)
        assert value[:5] == b"\x00" + schema_id.to_bytes(4, "big")
        row = plain.decode_record(value[5:], fields)
        assert bytes(r.record_key).decode("utf-8") == row[0]
        decoded.add(row)
    assert decoded == complete
    assert current.count() >= len(complete)


def test_oversized_numbers_are_bad_bodies_and_large_ones_survive(spark):
    from datetime import datetime
    large = 2 ** 60 + 1
    strings = b"\x02a" * 4
    bodies = [plain.encode_record(("a", "a", "a", "a", large, None, "a"), plain.FLIGHT_V1_FIELDS),
              plain.encode_record(("a", "a", "a", "a", 1, large, "a"), plain.FLIGHT_V1_FIELDS),
              strings + b"\xff" * 9 + b"\x7f" + b"\x00" + b"\x02a"]  # a number over 64 bits
    rows = [(0, i, datetime(2025, 3, 1), bytearray(_frame(avro.SCHEMA_V1, body))) for i, body in enumerate(bodies)]
    records = spark.createDataFrame(
        rows, "partition_id int, record_offset long, record_time timestamp, record_value binary").coalesce(1)
    got = avro.decode_flight_topic(records).orderBy("record_offset").collect()
    assert [r.outcome for r in got] == ["valid_v1", "valid_v1", "bad_body"]
    assert (got[0].scheduledDeparture, got[1].actualDeparture) == (large, large)


def test_tolerant_ingest_tells_how_many_records_it_skipped(spark, small):
    from pyspark.sql import Observation
    rejects = Observation("rejects")
    kept = jobs.flight_topic_tolerant_ingest(spark, small, rejects).drop("event_time").collect()
    assert rejects.get["skipped"] == jobs.flight_topic_quarantine(spark, small).count()
    wanted = jobs.flights_as_v1(spark, small).drop("partition_id", "record_offset").collect()
    assert sorted(map(str, kept)) == sorted(map(str, wanted))
