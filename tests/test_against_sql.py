"""Each job agrees with its DuckDB SQL statement, on a regular and on an irregular table set."""

from __future__ import annotations

import pytest

from contrail.operators import (
     congestion, status, wire)
from contrail.plans import jobs
from contrail.sources import avro
from contrail.streaming import live
from tests.compare import check_against_sql

# Jobs over the framed wire topic; their SQL decodes the records in DuckDB.
WIRE_CASES = {
    "flight_topic_ingest": (jobs.flight_topic_ingest, avro.FLIGHT_TOPIC_INGEST_SQL, False),
    "flight_topic_validation_report": (jobs.flight_topic_validation_report,
                                       avro.FLIGHT_TOPIC_VALIDATION_REPORT_SQL, False),
    "flight_topic_quarantine": (jobs.flight_topic_quarantine, avro.FLIGHT_TOPIC_QUARANTINE_SQL, False),
    "flights_as_v1": (jobs.flights_as_v1, avro.FLIGHTS_AS_V1_SQL, False),
    "flights_as_given_schema": (jobs.flights_as_given_schema, avro.GATE_PLANNING_FLIGHTS_SQL, False),
    "flights_as_v2": (jobs.flights_as_v2, avro.FLIGHTS_AS_V2_SQL, False),
    "wire_airline_delay": (jobs.wire_airline_delay, wire.WIRE_AIRLINE_DELAY_SQL, False),
    "wire_airline_delay_ranking": (jobs.wire_airline_delay_ranking,
                                   wire.WIRE_AIRLINE_DELAY_RANKING_SQL, True),
    "wire_route_counts": (jobs.wire_route_counts, wire.WIRE_ROUTE_COUNTS_SQL, True),
    "wire_airline_routes": (jobs.wire_airline_routes, wire.WIRE_AIRLINE_ROUTES_SQL, True),
    "wire_hourly_airline_delay": (jobs.wire_hourly_airline_delay,
                                  wire.WIRE_HOURLY_AIRLINE_DELAY_SQL, False),
    "sliding_airline_delay": (jobs.sliding_airline_delay, wire.SLIDING_AIRLINE_DELAY_SQL, False),
    "origin_congestion_hourly": (jobs.origin_congestion_hourly,
                                 wire.ORIGIN_CONGESTION_HOURLY_SQL, False),
    "congestion_corrections": (jobs.congestion_corrections, congestion.CONGESTION_CORRECTIONS_SQL, False),
    "live_flight_analytics": (jobs.live_flight_analytics, live.LIVE_FLIGHT_ANALYTICS_SQL, False),
    "session_airline_activity": (jobs.session_airline_activity,
                                 wire.SESSION_AIRLINE_ACTIVITY_SQL, False),
    "wire_to_canonical": (jobs.wire_to_canonical, wire.WIRE_TO_CANONICAL_SQL, False),
    "wire_to_report": (jobs.wire_to_report, wire.WIRE_TO_REPORT_SQL, False),
}


@pytest.mark.parametrize("name", sorted(WIRE_CASES))
@pytest.mark.parametrize("which", ["medium", "odd"])
def test_wire_job_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job, sql, ordered = WIRE_CASES[name]
    check_against_sql(job(spark, folder), folder, sql, ordered=ordered)
