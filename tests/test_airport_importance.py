"""The importance of airports agrees with the exact solution of its equations."""

from __future__ import annotations

import numpy as np
import pytest

from contrail.operators.routes import airport_importance
from contrail.plans import jobs
from contrail.sources.tables import read_table


def exact(flights: set) -> dict:
    """``{airport: (importance, arrivals)}`` from one dense system of linear equations."""
    flights = [f for f in flights if None not in f[1:] and f[1] != f[2]]
    airports = sorted({code for f in flights for code in f[1:]})
    place, n = {code: i for i, code in enumerate(airports)}, len(airports)
    moves = np.zeros((n, n))
    for _, origin, destination in flights:
        moves[place[destination], place[origin]] += 1
    arrivals, departures = moves.sum(axis=1), moves.sum(axis=0)
    moves = np.where(departures > 0, moves / np.maximum(departures, 1), 1 / n)
    values = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    return {code: (values[i], int(arrivals[i])) for code, i in place.items()}


def check(found, flights: set) -> None:
    want, got = exact(flights), {r.airport: r for r in found.collect()}
    assert got.keys() == want.keys()
    assert {code: r.arrivals for code, r in got.items()} == {code: n for code, (_, n) in want.items()}
    assert all(abs(r.importance / want[code][0] - 1) < 0.001 for code, r in got.items())
    assert abs(sum(r.importance for r in got.values()) - 1) < 0.001


@pytest.mark.parametrize("which", ["small", "odd"])
def test_importance_solves_its_equations(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = read_table(spark, folder, "flight_events").select("flight_id", "origin", "destination").distinct().collect()
    check(jobs.airport_importance(spark, folder), {tuple(r) for r in rows})


@pytest.mark.parametrize("flights", [
    [("1", "A", "B"), ("1", "A", "B"), ("2", "A", "B"), ("3", "A", "C"), ("4", "C", "A"), ("5", None, "D"), ("6", "E", "E")],
    [("1", "A", "B"), ("2", "B", "A"), ("3", "C", "A")],  # two airports that keep their travellers
    [("1", "A", "B")],
], ids=["dead end", "closed pair", "one flight"])
def test_small_networks(spark, flights):
    table = spark.createDataFrame(flights, "flight_id string, origin string, destination string")
    check(airport_importance(table), set(flights))
    check(airport_importance(table.union(table)), set(flights))


def test_no_flights_give_no_airports(spark):
    assert airport_importance(spark.createDataFrame([], "flight_id string, origin string, destination string")).count() == 0
