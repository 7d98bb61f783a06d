"""Journeys and connections agree with a search that tries every flight."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from contrail.operators import journeys
from contrail.plans import jobs
from contrail.sources.schemas import TABLE_SCHEMAS
from contrail.sources.tables import read_table

NOW = datetime(2025, 3, 15, 12, tzinfo=timezone.utc)
CHANGE = timedelta(minutes=45)


def usable(rows) -> list:
    """The latest record per flight with both airports and times in order, unless cancelled."""
    last = {}
    for r in rows:
        if r.flightId not in last or (r.record_offset, r.partition_id) > (
                last[r.flightId].record_offset, last[r.flightId].partition_id):
            last[r.flightId] = r
    return [r for r in last.values() if None not in (r.origin, r.destination, r.departureTime, r.arrivalTime)
            and r.arrivalTime > r.departureTime and (r.status or "").upper() != "CANCELLED"]


def every_journey(flights, now) -> set:
    leaving = defaultdict(list)
    for r in flights:
        leaving[r.origin].append(r)
    found = set()
    for start in leaving:
        reached, new, legs = {start: (now - CHANGE, 0)}, {start: (now - CHANGE, 0)}, 0
        while new:
            legs, last, new = legs + 1, new, {}
            for at, (arrival, _) in last.items():
                for r in leaving.get(at, ()):
                    best = min(reached.get(r.destination, (datetime.max,))[0], new.get(r.destination, (datetime.max,))[0])
                    if r.departureTime >= arrival + CHANGE and r.arrivalTime < best:
                        new[r.destination] = (r.arrivalTime, legs)
            new.pop(start, None)
            reached.update(new)
        found |= {(start, to, *best) for to, best in reached.items() if to != start}
    return found


@pytest.mark.parametrize("which", ["small", "odd"])
def test_quickest_journeys_match_full_search(spark, request, which):
    folder = request.getfixturevalue(which)
    flights = usable(read_table(spark, folder, "flight_reports").collect())
    want = every_journey(flights, datetime.fromtimestamp(NOW.timestamp()))
    assert len({legs for *_, legs in want}) > 3
    assert {tuple(r) for r in jobs.quickest_journeys(spark, folder).collect()} == want


def reports(spark, flights):
    """Records from (origin, destination, departure, arrival, delay, status), times in minutes from NOW."""
    rows = [(f"f{i}", f"F{i}", "XX", o, d, NOW + timedelta(minutes=a), NOW + timedelta(minutes=b), None, s, late, 0, i, NOW)
            for i, (o, d, a, b, late, s) in enumerate(flights)]
    names = ["flightId", "flightNumber", "airline", "origin", "destination", "departureTime", "arrivalTime", "aircraft",
             "status", "delayMinutes", "partition_id", "record_offset", "record_time"]
    schema = TABLE_SCHEMAS["flight_reports"]
    return spark.createDataFrame([tuple(dict(zip(names, r))[f.name] for f in schema.fields) for r in rows], schema)


def test_changing_planes_takes_exactly_the_connection_time(spark):
    table = reports(spark, [("A", "B", 0, 60, 0, None), ("B", "C", 105, 150, 0, None), ("B", "C", 104, 149, 0, None),
                            ("A", "C", 10, 150, 0, None), ("A", "C", 10, 100, 0, "Cancelled"), ("A", "B", -1, 5, 0, None)])
    got = {(r.origin, r.destination): ((r.earliest_arrival.astimezone() - NOW).seconds // 60, r.legs)
           for r in journeys.quickest_journeys(table, NOW).collect()}
    assert got == {("A", "B"): (60, 1), ("A", "C"): (150, 1), ("B", "C"): (149, 1)}
    assert journeys.quickest_journeys(table.limit(0), NOW).count() == 0


@pytest.mark.parametrize("which", ["medium", "odd"])
def test_missed_connections_match_all_pairs(spark, request, which):
    folder = request.getfixturevalue(which)
    flights = usable(read_table(spark, folder, "flight_reports").collect())
    leaving, want = defaultdict(list), set()
    for r in flights:
        leaving[r.origin].append(r)
    for r in flights:
        landed = r.arrivalTime + timedelta(minutes=r.delayMinutes or 0)
        missed = [n.departureTime + timedelta(minutes=n.delayMinutes or 0) - landed < CHANGE
                  for n in leaving.get(r.destination, ()) if n.destination != r.origin
                  and CHANGE <= n.departureTime - r.arrivalTime <= timedelta(hours=4)]
        if any(missed):
            want.add((r.flightId, r.flightNumber, r.destination, len(missed), sum(missed)))
    assert want and {tuple(r) for r in jobs.missed_connections(spark, folder).collect()} == want


def test_equal_delays_break_no_connection(spark):
    flights = [("A", "B", 0, 60, 90, None), ("B", "C", 105, 150, 90, None), ("B", "A", 105, 150, 0, None)]
    assert journeys.missed_connections(reports(spark, flights)).count() == 0
    late = [("A", "B", 0, 60, 91, None), *flights[1:]]
    assert [tuple(r)[2:] for r in journeys.missed_connections(reports(spark, late)).collect()] == [("B", 1, 1)]
