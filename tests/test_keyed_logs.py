"""Keyed topics and change feeds on small hand-built logs with odd records."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from contrail.operators.history import join_as_of, validity_periods
from contrail.sources import cdc
from contrail.sources.schemas import JSON_TOPIC

T0 = datetime(2025, 3, 1, tzinfo=timezone.utc)


def log(spark, records):
    """records: (key dict or None, value dict or None, partition, offset)."""
    rows = [(None if k is None else json.dumps(k), None if v is None else json.dumps(v), p, o, T0)
            for k, v, p, o in records]
    return spark.createDataFrame(rows, JSON_TOPIC)


def _change(op, before, after, ts):
    return {"schema": {"type": "struct"},
            "payload": {"before": before, "after": after, "op": op, "ts_ms": ts,
                        "source": {"connector": "mysql", "ts_ms": ts, "db": "shop", "table": "products"}}}


def _product(i, name, weight):
    return {"id": i, "name": name, "description": None, "weight": weight}


def test_change_feed_applies_in_offset_order(spark):
    p = _product
    feed = log(spark, [
        ({"id": 1}, _change("c", None, p(1, "lamp", 1.5), 1000), 0, 0),
        ({"id": 1}, _change("u", p(1, "lamp", 1.5), p(1, "lamp v2", 2.25), 2000), 0, 1),
        ({"id": 2}, _change("r", None, p(2, "cart", 10.0), 1500), 1, 0),
        ({"id": 2}, _change("d", p(2, "cart", 10.0), None, 3000), 1, 1),
        ({"id": 2}, None, 1, 2),                                               # tombstone
        ({"id": 3}, _change("c", None, p(3, "fan", 3.333), 1000), 2, 0),
        ({"id": 3}, _change("d", p(3, "fan", 3.333), None, 2000), 2, 1),
        ({"id": 3}, _change("c", None, p(3, "fan", 3.5), 4000), 2, 2),         # re-created
        ({"id": 1}, _change("u", p(1, "lamp", 1.5), p(1, "lamp v2", 2.25), 2000), 0, 3),  # redelivered
    ])
    current = {r.id: (r.name, r.weight, r.origin_table, r.partition_id)
               for r in cdc.product_current(feed).collect()}
    assert current == {1: ("lamp v2", Decimal("2.25"), "products", 0),
                       3: ("fan", Decimal("3.50"), "products", 2)}
    kinds = sorted((r.partition_id, r.record_offset, r.kind) for r in cdc.product_changelog(feed).collect())
    assert kinds == [(0, 0, "+I"), (0, 1, "+U"), (0, 1, "-U"), (0, 3, "+U"), (0, 3, "-U"),
                     (1, 0, "+I"), (1, 1, "-D"), (2, 0, "+I"), (2, 1, "-D"), (2, 2, "+I")]


def test_reference_data_as_of_a_time(spark):
    """A made-up airline log with a rename, a delete and two entries of one moment."""
    log = spark.createDataFrame(
        [("a", "first", 0, 1, 10), ("a", "second", 0, 2, 20), ("a", "corrected", 0, 3, 20), ("a", None, 1, 1, 30),
         ("b", "b", 0, 4, 15), (None, "nobody", 0, 5, 0)],
        "record_key string, record_value string, partition_id int, record_offset long, seconds long").withColumn(
        "record_time", F.timestamp_seconds("seconds"))
    periods = validity_periods(log, F.col("record_key"), {"value": F.col("record_value")})
    rows = spark.createDataFrame([(c, t) for c in ("a", "b", "A", None) for t in (9, 10, 19, 20, 29, 30, 99)],
                                 "code string, seconds long").withColumn("at", F.timestamp_seconds("seconds"))
    got = {(r.code, r.seconds): r.name for r in join_as_of(
        rows.withColumnRenamed("code", "key"), periods, "key", "at", {"value": "name"})
        .withColumnRenamed("key", "code").collect()}
    assert len(got) == 28
    assert {k[1]: v for k, v in got.items() if k[0] == "a"} == {
        9: None, 10: "first", 19: "first", 20: "corrected", 29: "corrected", 30: None, 99: None}
    assert got["b", 10] is None and got["b", 99] == "b" and got["A", 99] is None and got[None, 99] is None
