"""Named jobs over a folder of tables.

Every job is a function of ``(spark, folder)`` that reads the tables it
needs with their declared schemas and returns a lazy DataFrame.  Clock-
dependent jobs are pinned to ``PINNED_NOW`` so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from contrail.functions.delay import register_delay_functions
from contrail.operators import (
    activity, behavior, causes, changelog, congestion, dashboard, delays, forecast,
    history, journeys, routes, status, timeline, wire)
from contrail.plans.views import drop_views, publish_views
from contrail.session import fresh_subdir
from contrail.sources import avro, cdc, topics
from contrail.sources.tables import read_table

# The pinned clock of the delay and departure-board jobs.
PINNED_NOW = "2025-03-15 12:00:00"
# Records before this time form the "before" table of the delay changelog.
CHANGELOG_CUT = "2025-03-15 00:00:00"
# Departures planned before this time train the delay model; later ones are scored.
FORECAST_SPLIT = "2025-03-22 00:00:00"
# Schema ids under which current airlines and airports are published; a
# deployment's schema registry assigns the real ones.
AIRLINE_SCHEMA_ID = 100021
AIRPORT_SCHEMA_ID = 100022

# What a gate-planning system reads from the flight topic: fields renamed, widened and
# not written yet.
GATE_PLANNING_FLIGHT = {"type": "record", "name": "GatePlanningFlight", "fields": [
    {"name": "flightNumber", "type": "string"},
    {"name": "carrier", "type": "string", "aliases": ["airline"]},
    {"name": "scheduledDeparture", "type": "long"},
    {"name": "actualDeparture", "type": ["null", "long"], "default": None},
    {"name": "aircraft", "type": "string", "default": "Unknown"},
    {"name": "seatCapacity", "type": "long", "default": 0},
    {"name": "terminal", "type": "string", "default": "Unknown"}]}


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_events")


def _reports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_reports")


# ----------------------------------------------------------- flight status

def flight_delay_flags(spark: SparkSession, folder: str) -> DataFrame:
    return status.flight_delay_flags(_events(spark, folder), PINNED_NOW)


def flight_status_board(spark: SparkSession, folder: str) -> DataFrame:
    return status.flight_status_board(_events(spark, folder))


def status_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return status.status_event_counts(_events(spark, folder))


def delay_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return status.delay_alerts(_events(spark, folder))


def flight_current_state(spark: SparkSession, folder: str) -> DataFrame:
    return status.flight_current_state(_events(spark, folder))


def flight_status_history(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.flight_status_history(_events(spark, folder))


def gate_demand(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.gate_demand(_events(spark, folder))


# ---------------------------------------------------------- airline delays

def airline_delay_performance(spark: SparkSession, folder: str) -> DataFrame:
    return delays.airline_delay_performance(_events(spark, folder), PINNED_NOW)


def airline_on_time_report(spark: SparkSession, folder: str) -> DataFrame:
    return delays.airline_on_time_report(_events(spark, folder), PINNED_NOW)


def hourly_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    return delays.hourly_delay_report(_events(spark, folder), PINNED_NOW)


def airline_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return delays.airline_daily_trend(_events(spark, folder), now=PINNED_NOW)


def airline_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return delays.airline_delay_quantiles(_events(spark, folder), now=PINNED_NOW)


def airline_delays_table(spark: SparkSession, folder: str) -> DataFrame:
    return delays.airline_delays_table(_reports(spark, folder))


def airlines_by_delay_share(spark: SparkSession, folder: str) -> DataFrame:
    return delays.airlines_by_delay_share(_reports(spark, folder))


def worst_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return delays.worst_airlines(_reports(spark, folder))


def most_reliable_airlines(spark: SparkSession, folder: str) -> DataFrame:
    return delays.most_reliable_airlines(_reports(spark, folder))


def delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    return causes.delay_causes(_events(spark, folder))


# ------------------------------------------------------------------ routes

def route_popularity(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_popularity(_events(spark, folder))


def top_routes_report(spark: SparkSession, folder: str) -> DataFrame:
    return routes.top_routes(_events(spark, folder), 10)


def route_analytics_table(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_analytics_table(_reports(spark, folder))


def hub_min_legs(spark: SparkSession, folder: str) -> DataFrame:
    return routes.hub_min_legs(_events(spark, folder))


def airport_importance(spark: SparkSession, folder: str) -> DataFrame:
    return routes.airport_importance(_events(spark, folder))


def quickest_journeys(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.quickest_journeys(_reports(spark, folder), PINNED_NOW)


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.missed_connections(_reports(spark, folder))


# --------------------------------------------------------------- dashboard

def _dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.flight_status_dashboard(
        _reports(spark, folder), read_table(spark, folder, "airline_log"),
        read_table(spark, folder, "airport_log"))


def flight_status_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return _dashboard(spark, folder)


def upcoming_departures(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.upcoming_departures(_dashboard(spark, folder), PINNED_NOW)


def delayed_flights(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.delayed_flights(_dashboard(spark, folder))


def reported_flights_with_status(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.flights_with_status(_reports(spark, folder))


def current_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.current_status_counts(_reports(spark, folder))


def airport_delay_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.airport_delay_summary(_dashboard(spark, folder))


def flight_geography(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.flight_geography(_reports(spark, folder),
                                      read_table(spark, folder, "airport_log"))


def flight_reports_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return history.flight_reports_as_of(_reports(spark, folder), read_table(spark, folder, "airline_log"),
                                        read_table(spark, folder, "airport_log"))


# ------------------------------------------------------------ keyed topics

def airline_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return topics.airline_dimension(read_table(spark, folder, "airline_log"))


def airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return topics.airport_dimension(read_table(spark, folder, "airport_log"))


def profile_current(spark: SparkSession, folder: str) -> DataFrame:
    return topics.profile_current(read_table(spark, folder, "profile_records"))


def profile_key_value_columns(spark: SparkSession, folder: str) -> DataFrame:
    return topics.profile_key_value_columns(read_table(spark, folder, "profile_records"))


# -------------------------------------------------------- activity over time

def airline_totals_idle_reset(spark: SparkSession, folder: str) -> DataFrame:
    return activity.airline_totals_idle_reset(_events(spark, folder), now=PINNED_NOW)


def delay_streak_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.delay_streak_alerts(_events(spark, folder))


def daily_airport_flights_approx(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_airport_flights_approx(_events(spark, folder))


def delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier departures, save the model, score later ones with the saved model."""
    flights = _events(spark, folder)
    model_path = fresh_subdir(spark, "delay_forecast_model")
    forecast.train_delay_model(flights, FORECAST_SPLIT, model_path)
    return forecast.score_delays(flights, FORECAST_SPLIT, model_path)


# ---------------------------------------------------------- user behaviour

def purchase_counts_by_item(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.filtered_item_counts(read_table(spark, folder, "user_behavior"))


def user_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    return behavior.user_event_counts(read_table(spark, folder, "user_events"))


# ------------------------------------------------- change feeds, changelogs

def product_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.product_changelog(read_table(spark, folder, "product_cdc"))


def product_current(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.product_current(read_table(spark, folder, "product_cdc"))


def airline_delay_changelog(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.airline_delay_changelog(_reports(spark, folder), CHANGELOG_CUT)


def airline_delays_upsert_records(spark: SparkSession, folder: str) -> DataFrame:
    return changelog.airline_delays_upsert_records(_reports(spark, folder))


# --------------------------------------------------------- the wire topic

def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_topic")


def _wire(spark: SparkSession, folder: str) -> DataFrame:
    return avro.flight_topic_ingest(_topic(spark, folder))


def flight_topic_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return _wire(spark, folder)


def flight_topic_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the flight topic that cannot be decoded, with position and reason."""
    return avro.quarantined(avro.decode_flight_topic(_topic(spark, folder)))


def flight_topic_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    return avro.validation_report(_topic(spark, folder))


def flight_topic_tolerant_ingest(spark: SparkSession, folder: str,
                                 rejects: Observation | None = None) -> DataFrame:
    """Decoded records; ``rejects.get["skipped"]`` is the number left out, once they are computed."""
    return avro.tolerant_ingest(_topic(spark, folder), rejects or Observation("flight_topic_rejects"))


def flights_as_v1(spark: SparkSession, folder: str) -> DataFrame:
    return avro.flights_as_v1(_topic(spark, folder))


def flights_as_v2(spark: SparkSession, folder: str) -> DataFrame:
    return avro.flights_as_v2(_topic(spark, folder))


def flights_as_given_schema(spark: SparkSession, folder: str, reader: str | dict = GATE_PLANNING_FLIGHT) -> DataFrame:
    """The flight topic under a reader schema of the caller's, here that of a gate-planning system."""
    return avro.read_with_schema(_topic(spark, folder), reader)


def flights_to_avro(spark: SparkSession, folder: str) -> DataFrame:
    return avro.flights_to_avro(_events(spark, folder))


def airlines_to_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Current airlines as framed Avro records keyed by airline code."""
    airlines = topics.airline_dimension(read_table(spark, folder, "airline_log"))
    return avro.publish_keyed(airlines, "airlineCode", avro.AIRLINE_RECORD,
                              [field["name"] for field in avro.AIRLINE_RECORD["fields"]], AIRLINE_SCHEMA_ID)


def airports_to_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Current airports as framed Avro records keyed by airport code."""
    airports = topics.airport_dimension(read_table(spark, folder, "airport_log"))
    return avro.publish_keyed(airports, "airportCode", avro.AIRPORT_RECORD,
                              [field["name"] for field in avro.AIRPORT_RECORD["fields"]], AIRPORT_SCHEMA_ID)


def wire_to_canonical(spark: SparkSession, folder: str) -> DataFrame:
    return wire.wire_to_canonical(_wire(spark, folder))


def wire_to_report(spark: SparkSession, folder: str) -> DataFrame:
    return wire.wire_to_report(_wire(spark, folder))


def wire_airline_delay(spark: SparkSession, folder: str) -> DataFrame:
    return wire.wire_airline_delay(_wire(spark, folder))


def wire_hourly_airline_delay(spark: SparkSession, folder: str) -> DataFrame:
    return wire.windowed_airline_delay(_wire(spark, folder), "1 hour")


def sliding_airline_delay(spark: SparkSession, folder: str) -> DataFrame:
    return wire.windowed_airline_delay(_wire(spark, folder), "1 hour", "15 minutes")


def wire_route_counts(spark: SparkSession, folder: str) -> DataFrame:
    return wire.wire_route_counts(_wire(spark, folder))


def wire_airline_routes(spark: SparkSession, folder: str) -> DataFrame:
    return wire.wire_airline_routes(_wire(spark, folder))


def wire_airline_delay_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return wire.wire_airline_delay_ranking(_wire(spark, folder))


def origin_congestion_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return wire.origin_congestion(_wire(spark, folder), "1 hour", 5)


def congestion_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return congestion.congestion_corrections(_wire(spark, folder))


def session_airline_activity(spark: SparkSession, folder: str) -> DataFrame:
    return wire.session_airline_activity(_wire(spark, folder), 30)


# ------------------------------------------------------ SQL-facing helpers

def delay_sql_functions(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the delay rules from SQL, as a user's query over any flight table would."""
    register_delay_functions(spark)
    return spark.sql(
        "SELECT flight_id, event_time, status, "
        "status_category(status, scheduled_departure, actual_departure) AS status_category, "
        "board_delay_minutes(status, scheduled_departure, actual_departure) AS board_delay_minutes, "
        "signed_delay_minutes(status, scheduled_departure, actual_departure, "
        "  TIMESTAMP'2025-03-15 12:00:00+00:00') AS delay_minutes, "
        "is_on_time(status, scheduled_departure, actual_departure, "
        "  TIMESTAMP'2025-03-15 12:00:00+00:00') AS is_on_time "
        "FROM {flights}", flights=_events(spark, folder))


def flight_sql_views(spark: SparkSession, folder: str, names: dict | None = None) -> DataFrame:
    """Publish inputs and a result as views, then answer a question in SQL across them.

    The answer sets each airline's report-based delay figures beside its
    number of canonical events; the views are dropped-if-exists first so a
    rerun starts clean.
    """
    reports = _reports(spark, folder)
    frames = {"flight_events": _events(spark, folder), "flight_reports": reports,
              "airline_delays": delays.airline_delays_table(reports)}
    chosen = {**{k: f"contrail_{k}" for k in frames}, **(names or {})}
    drop_views(spark, chosen)
    views = publish_views(spark, frames, chosen)
    return spark.sql(
        f"SELECT d.airline, d.totalFlights AS report_records, d.averageDelay, "
        f"coalesce(e.events, 0) AS canonical_events FROM {views['airline_delays']} d LEFT JOIN "
        f"(SELECT airline_code, count(*) AS events FROM {views['flight_events']} GROUP BY airline_code) e "
        f"ON e.airline_code = d.airline")


# ------------------------------------------------------------------ streams

def _run_stream(spark: SparkSession, folder: str, use_case: str) -> str:
    """Run a stream to the end of the tables in ``folder``; returns the folder of its output."""
    from contrail.streaming.jobs import StreamSettings, run_to_end
    run_dir = fresh_subdir(spark, use_case)
    run_to_end(use_case, spark, StreamSettings(folder, f"{run_dir}/out", f"{run_dir}/checkpoint"))
    return f"{run_dir}/out/{use_case}"


def late_row_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events table through the 30-second-watermark hourly count and return its output.

    The job runs to the end of the available input; in append mode a window
    is written once the watermark passes its end, so the windows returned
    are those closed by the data seen, and rows for already-closed windows
    were dropped.
    """
    return spark.read.parquet(_run_stream(spark, folder, "late_row_hourly_counts"))


def live_flight_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the flight topic into five reports and return them after its last record."""
    from contrail.streaming.live import LiveReports
    return LiveReports(_run_stream(spark, folder, "live_flight_analytics")).read(spark)
