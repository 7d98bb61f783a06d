"""Streaming jobs: each use case reads its source folder as a stream and keeps a result current.

Every job takes the folder its input files arrive in, an output folder and
a checkpoint folder.  Progress (offsets, watermark, state) lives in the
checkpoint, so a stopped job resumes where it left off, and every sink is
idempotent per micro-batch, so a replayed micro-batch neither loses nor
repeats rows.  ``start`` picks a job by its use-case name.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.operators import activity, behavior, dashboard, delays, routes, status, timeline, wire
from contrail.sources import avro, cdc
from contrail.sources.schemas import TABLE_SCHEMAS
from contrail.sources.tables import stream_table
from contrail.sources.topics import (
    airline_dimension, airport_dimension, json_key_field, latest_per_key)
from contrail.streaming import keyed_state
from contrail.streaming.live import CongestionPublisher, LiveReports
from contrail.streaming.sinks import (
    ChangelogSink, KeyedTableSink, KeyedUpsertSink, LatestPerKeySink, SnapshotSink, read_upsert_table, write_batch)

CANONICAL_WATERMARK = "30 seconds"
WIRE_WATERMARK = "5 seconds"


class StreamSettings:
    """Where a job reads and writes, and how often it triggers."""

    def __init__(self, source: str, output: str, checkpoint: str, available_now: bool = False,
                 processing_time: str | None = "5 seconds", max_files_per_trigger: int | None = None,
                 now: datetime | str | None = None, compact_every: int | None = 100,
                 reader: Callable[[SparkSession, str], DataFrame] | None = None):
        self.source, self.output, self.checkpoint = source, output.rstrip("/"), checkpoint.rstrip("/")
        self.available_now, self.processing_time = available_now, processing_time
        self.max_files_per_trigger, self.now = max_files_per_trigger, now
        # Keyed outputs are folded into a snapshot after every this many micro-batches.
        self.compact_every = compact_every
        # Gives the stream of a table by its name, such as a live topic; else files in ``source``.
        self.reader = reader

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.reader:
            return self.reader(spark, table)
        return stream_table(spark, self.source, table, self.max_files_per_trigger)

    def writer(self, df: DataFrame, name: str, mode: str):
        w = (df.writeStream.queryName(name).outputMode(mode)
             .option("checkpointLocation", f"{self.checkpoint}/{name}"))
        if self.available_now:
            return w.trigger(availableNow=True)
        if self.processing_time:
            return w.trigger(processingTime=self.processing_time)
        return w


def _append_files(s: StreamSettings, df: DataFrame, name: str) -> StreamingQuery:
    """Append-mode output to parquet files; the file sink's log makes it exactly-once."""
    return (s.writer(df, name, "append").format("parquet")
            .option("path", f"{s.output}/{name}").start())


def _upsert(s: StreamSettings, df: DataFrame, name: str, keys: list[str]) -> StreamingQuery:
    return s.writer(df, name, "update").foreachBatch(
        KeyedUpsertSink(f"{s.output}/{name}", keys, s.compact_every)).start()


def _latest(s: StreamSettings, df: DataFrame, name: str,
            reduce: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    return s.writer(df, name, "append").foreachBatch(
        LatestPerKeySink(f"{s.output}/{name}", reduce, s.compact_every)).start()


# ------------------------------------------------------- canonical events

def airline_on_time_report(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    events = s.read(spark, "flight_events").withWatermark("event_time", CANONICAL_WATERMARK)
    return [_upsert(s, delays.airline_on_time_report(events, s.now), "airline_on_time_report",
                    ["airline_code"])]


def hourly_delay_report(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    events = s.read(spark, "flight_events").withWatermark("event_time", CANONICAL_WATERMARK)
    return [_upsert(s, delays.hourly_delay_report(events, s.now), "hourly_delay_report",
                    ["hour_window"])]


def flight_status_board(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    events = s.read(spark, "flight_events").withWatermark("event_time", CANONICAL_WATERMARK)
    return [_append_files(s, status.flight_status_board(events), "flight_status_board")]


def top_routes_report(spark: SparkSession, s: StreamSettings, k: int = 10) -> list[StreamingQuery]:
    events = s.read(spark, "flight_events")
    sink = SnapshotSink(f"{s.output}/top_routes_report", lambda df: routes.top_k_routes(df, k))
    return [s.writer(routes.route_popularity_streaming(events), "top_routes_report", "complete")
            .foreachBatch(sink).start()]


def flight_current_state(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    events = s.read(spark, "flight_events")
    return [_latest(s, events, "flight_current_state", status.flight_current_state)]


def flight_status_history(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """Keep each flight's status at every moment; ``status_history_table`` turns them into periods.

    A late event so corrects the periods around it.
    """
    return [_latest(s, s.read(spark, "flight_events"), "flight_status_history", timeline.status_moments)]


def status_history_table(spark: SparkSession, output: str) -> DataFrame:
    """The status periods of every flight so far."""
    sink = LatestPerKeySink(f"{output.rstrip('/')}/flight_status_history", timeline.status_moments)
    return timeline.status_periods(sink.read(spark))


def delay_alerts(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """Notify once per flight as soon as it is DELAYED, and keep each flight's earliest alert.

    The notifications remember alerted flights and never drop a late row.
    ``delay_alert_table`` reads the alerts: an event that arrives late but happened
    earlier replaces the one that was notified.
    """
    delayed = status.delayed_events(s.read(spark, "flight_events"))
    return [_append_files(s, delayed.dropDuplicates(["flight_id"]), "delay_notifications"),
            _latest(s, delayed, "delay_alerts", status.earliest_alerts)]


def delay_alert_table(spark: SparkSession, output: str) -> DataFrame:
    """The earliest alert of every flight so far."""
    return LatestPerKeySink(f"{output.rstrip('/')}/delay_alerts", status.earliest_alerts).read(spark)


def delay_streak_alerts(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """Write each run of late departures once it ends, and keep each flight's departure.

    ``ended_delay_streaks`` holds the runs.  From the departures, ``delay_streak_table`` finds all runs anew, those
    still open and those that a very late event changed included.
    """
    events = s.read(spark, "flight_events")
    return [_append_files(s, keyed_state.ended_streaks(events), "ended_delay_streaks"),
            _latest(s, events, "delay_streak_alerts", activity.first_departures)]


def delay_streak_table(spark: SparkSession, output: str, ended: bool = True) -> DataFrame:
    """Runs of late departures per origin; with ``ended``, only those that a later departure closed."""
    departures = LatestPerKeySink(f"{output.rstrip('/')}/delay_streak_alerts", activity.first_departures).read(spark)
    streaks = activity.departure_streaks(departures)
    if not ended:
        return streaks
    last = departures.groupBy("origin").agg(F.max("actual_departure").alias("_last"))
    return streaks.join(last, "origin").where("streak_end < _last").drop("_last")


def late_row_hourly_counts(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    events = s.read(spark, "flight_events")
    return [_append_files(s, activity.hourly_event_counts(events, CANONICAL_WATERMARK),
                          "late_row_hourly_counts")]


def airline_totals_idle_reset(spark: SparkSession, s: StreamSettings,
                              idle_minutes: int = 60) -> list[StreamingQuery]:
    """Keep totals per airline and hour; ``idle_totals_table`` adds up those since the last idle gap.

    Late rows still reach their bucket, and no task holds all rows of an airline.
    """
    buckets = activity.airline_idle_buckets(s.read(spark, "flight_events"), idle_minutes, s.now)
    return [_upsert(s, buckets, "airline_totals_idle_reset", ["airline_code", "bucket"])]


def idle_totals_table(spark: SparkSession, output: str, idle_minutes: int = 60) -> DataFrame:
    """Each airline's totals since it was last idle for over ``idle_minutes``."""
    schema = "airline_code string, bucket long, first long, last long, count long, delay_minutes decimal(38,0)"
    buckets = read_upsert_table(spark, f"{output.rstrip('/')}/airline_totals_idle_reset", schema)
    return activity.totals_since_idle(buckets, idle_minutes)


def airline_totals_idle_by_clock(spark: SparkSession, s: StreamSettings,
                                 idle_seconds: int = 3600) -> list[StreamingQuery]:
    """Keep totals per airline that are deleted after an hour by the clock without events, then start from zero."""
    flagged = status.flight_delay_flags(s.read(spark, "flight_events"), s.now)
    sink = KeyedUpsertSink(f"{s.output}/airline_totals_idle_by_clock", ["airline_code"], s.compact_every, gone="idle")
    return [s.writer(keyed_state.totals_until_idle(flagged, idle_seconds), "airline_totals_idle_by_clock", "update")
            .foreachBatch(sink).start()]


def flights_to_avro(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    events = s.read(spark, "flight_events")

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(avro.flights_to_avro(batch), f"{s.output}/flights_to_avro/records", batch_id)
        write_batch(avro.avro_rejects(batch), f"{s.output}/flights_to_avro/rejects", batch_id)

    return [s.writer(events, "flights_to_avro", "append").foreachBatch(publish).start()]


# --------------------------------------------------------- report records

def reported_flights_with_status(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    return [_append_files(s, dashboard.flights_with_status(s.read(spark, "flight_reports")),
                          "reported_flights_with_status")]


def airline_delays_table(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    reports = s.read(spark, "flight_reports")
    return [_upsert(s, delays.airline_delays_table(reports), "airline_delays_table", ["airline"])]


def airline_delays_upsert_records(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """Publish the airline delay table as keyed records: changed keys only, and a null value for keys that left."""
    table = delays.airline_delays_table(s.read(spark, "flight_reports"))
    sink = KeyedTableSink(f"{s.output}/airline_delays_upsert_records", ["airline"], s.compact_every)
    return [s.writer(table, "airline_delays_upsert_records", "complete").foreachBatch(sink).start()]


def route_analytics_table(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    reports = s.read(spark, "flight_reports")
    return [_upsert(s, routes.route_analytics_table(reports), "route_analytics_table",
                    ["origin", "destination"])]


def airline_delay_changelog(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    reports = s.read(spark, "flight_reports")
    sink = ChangelogSink(f"{s.output}/airline_delay_changelog", ["airline"], s.compact_every)
    return [s.writer(delays.airline_delays_table(reports), "airline_delay_changelog", "update")
            .foreachBatch(sink).start()]


def _latest_record_per_key(field: str) -> Callable[[DataFrame], DataFrame]:
    return lambda records: latest_per_key(records, json_key_field(field), "_code").drop("_code")


class DashboardPublisher:
    """``foreachBatch`` step that keeps the dashboard as keyed JSON upserts by ``flightId``.

    Each micro-batch holds report records and airline and airport records
    (one stream, so the three inputs are applied in one order).  It updates
    the latest report per flight and the latest record per dimension code,
    then republishes every flight whose row may have changed: flights in the
    batch, and flights whose airline or airport record changed, so a
    dimension record that arrives later corrects flights already written.  Only
    then are stored flights read: a flight's reports come from one partition in
    offset order, so the latest in a batch is its latest so far.
    Every write of micro-batch *b* replaces an earlier attempt at *b*.
    """

    def __init__(self, output: str, now: datetime | str | None = None,
                 compact_every: int | None = None):
        out = output.rstrip("/")
        self.flights = LatestPerKeySink(f"{out}/dashboard_flights", dashboard.latest_reports,
                                        compact_every)
        self.airlines = LatestPerKeySink(f"{out}/dashboard_airlines",
                                         _latest_record_per_key("airlineCode"), compact_every)
        self.airports = LatestPerKeySink(f"{out}/dashboard_airports",
                                         _latest_record_per_key("airportCode"), compact_every)
        self.table = KeyedUpsertSink(f"{out}/flight_status_dashboard", ["flightId"], compact_every)
        self.now = now

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            reports = batch.where(F.col("_source") == "report").select(*REPORT_FIELDS)
            airline_log = batch.where(F.col("_source") == "airline").select(*LOG_FIELDS)
            airport_log = batch.where(F.col("_source") == "airport").select(*LOG_FIELDS)
            self.flights(reports, batch_id)
            self.airlines(airline_log, batch_id)
            self.airports(airport_log, batch_id)
            changed = dashboard.latest_reports(reports)
            if not airline_log.isEmpty() or not airport_log.isEmpty():
                changed = self._touched(spark, reports, airline_log, airport_log)
            rows = dashboard.flight_enrichment(
                changed, airline_dimension(self.airlines.read(spark)),
                airport_dimension(self.airports.read(spark)), self.now)
            self.table(rows, batch_id)
        finally:
            batch.unpersist()

    def _touched(self, spark: SparkSession, reports: DataFrame, airline_log: DataFrame,
                 airport_log: DataFrame) -> DataFrame:
        """Stored flights that are in the batch or whose airline or airport is."""
        flights = self.flights.read(spark)
        airlines = airline_log.select(json_key_field("airlineCode").alias("code"))
        airports = airport_log.select(json_key_field("airportCode").alias("code"))
        ids = [reports.select("flightId")] + [
            flights.join(codes, flights[column] == codes.code, "left_semi").select("flightId")
            for column, codes in (("airline", airlines), ("origin", airports), ("destination", airports))]
        return flights.join(reduce(DataFrame.unionByName, ids).distinct(), "flightId", "left_semi")


REPORT_FIELDS = [f.name for f in TABLE_SCHEMAS["flight_reports"].fields]
LOG_FIELDS = [f.name for f in TABLE_SCHEMAS["airline_log"].fields]


def flight_status_dashboard(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """One stream of report records and both dimension topics, kept as the dashboard table."""
    tagged = [s.read(spark, "flight_reports").withColumn("_source", F.lit("report")),
              s.read(spark, "airline_log").withColumn("_source", F.lit("airline")),
              s.read(spark, "airport_log").withColumn("_source", F.lit("airport"))]
    merged = tagged[0].unionByName(tagged[1], allowMissingColumns=True).unionByName(
        tagged[2], allowMissingColumns=True)
    publisher = DashboardPublisher(s.output, s.now, s.compact_every)
    return [s.writer(merged, "flight_status_dashboard", "append").foreachBatch(publisher).start()]


def dashboard_table(spark: SparkSession, output: str) -> DataFrame:
    """The dashboard as published: last upsert per flight, parsed."""
    schema = T.StructType([
        T.StructField("flightId", T.StringType()), T.StructField("airline", T.StringType()),
        T.StructField("airlineName", T.StringType()), T.StructField("flightNumber", T.StringType()),
        T.StructField("origin", T.StringType()), T.StructField("originCity", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("destinationCity", T.StringType()), T.StructField("status", T.StringType()),
        T.StructField("departureTime", T.TimestampType()),
        T.StructField("arrivalTime", T.TimestampType()),
        T.StructField("delayMinutes", T.IntegerType()),
        T.StructField("updateTime", T.TimestampType())])
    return read_upsert_table(spark, f"{output.rstrip('/')}/flight_status_dashboard", schema)


def dashboard_snapshot(spark: SparkSession, output: str, now: datetime | str | None = None) -> DataFrame:
    """The current dashboard joined afresh from the three latest-per-key stores."""
    publisher = DashboardPublisher(output, now)
    return dashboard.flight_enrichment(
        publisher.flights.read(spark), airline_dimension(publisher.airlines.read(spark)),
        airport_dimension(publisher.airports.read(spark)), now)


# ------------------------------------------------------------ other feeds

def product_current(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """Keep the last change record per product id; ``cdc.product_current`` applies it on read."""
    return [_latest(s, s.read(spark, "product_cdc"), "product_current", _product_reduce)]


def _product_reduce(records: DataFrame) -> DataFrame:
    return latest_per_key(records.where(F.col("record_value").isNotNull()),
                          json_key_field("id"), "_id").drop("_id")


def product_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The current product table from the stream's output."""
    sink = LatestPerKeySink(f"{output.rstrip('/')}/product_current", _product_reduce)
    return cdc.product_current(sink.read(spark))


def purchase_counts_by_item(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    actions = s.read(spark, "user_behavior").withWatermark("ts", "5 seconds")
    return [_upsert(s, behavior.filtered_item_counts(actions), "purchase_counts_by_item", ["item_id"])]


# ------------------------------------------------------------- wire topic

def _wire_stream(spark: SparkSession, s: StreamSettings) -> DataFrame:
    return avro.flight_topic_ingest(s.read(spark, "flight_topic")).withWatermark(
        "event_time", WIRE_WATERMARK)


def flight_topic_ingest(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """Decode each micro-batch once; write valid rows and quarantined records separately."""
    records = s.read(spark, "flight_topic")

    def split(batch: DataFrame, batch_id: int) -> None:
        decoded = avro.decode_flight_topic(batch).persist()
        try:
            write_batch(avro.valid_flights(decoded), f"{s.output}/flight_topic_ingest/flights", batch_id)
            write_batch(avro.quarantined(decoded), f"{s.output}/flight_topic_ingest/quarantine",
                        batch_id)
        finally:
            decoded.unpersist()

    return [s.writer(records, "flight_topic_ingest", "append").foreachBatch(split).start()]


def live_flight_analytics(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """Decode the flight topic once and keep five reports and the rejected records in step."""
    return [s.writer(s.read(spark, "flight_topic"), "live_flight_analytics", "append")
            .foreachBatch(LiveReports(f"{s.output}/live_flight_analytics", s.compact_every)).start()]


def live_congestion(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    """Hourly departures per origin as they were published, and as late records corrected them."""
    return [s.writer(s.read(spark, "flight_topic"), "live_congestion", "append")
            .foreachBatch(CongestionPublisher(f"{s.output}/live_congestion", s.compact_every)).start()]


def wire_airline_delay(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    return [_upsert(s, wire.wire_airline_delay(_wire_stream(spark, s)), "wire_airline_delay",
                    ["airline"])]


def wire_route_counts(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    return [_upsert(s, wire.route_counts(_wire_stream(spark, s)), "wire_route_counts",
                    ["origin", "destination"])]


def wire_airline_routes(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    return [_upsert(s, wire.airline_route_counts(_wire_stream(spark, s)), "wire_airline_routes",
                    ["airline", "origin", "destination"])]


def wire_hourly_airline_delay(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    return [_append_files(s, wire.windowed_airline_delay(_wire_stream(spark, s), "1 hour"),
                          "wire_hourly_airline_delay")]


def sliding_airline_delay(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    return [_append_files(s, wire.windowed_airline_delay(_wire_stream(spark, s), "1 hour",
                                                         "15 minutes"), "sliding_airline_delay")]


def origin_congestion_hourly(spark: SparkSession, s: StreamSettings) -> list[StreamingQuery]:
    return [_append_files(s, wire.origin_congestion(_wire_stream(spark, s), "1 hour", 5),
                          "origin_congestion_hourly")]


USE_CASES: dict[str, Callable[[SparkSession, StreamSettings], list[StreamingQuery]]] = {
    "airline_on_time_report": airline_on_time_report,
    "hourly_delay_report": hourly_delay_report,
    "flight_status_board": flight_status_board,
    "top_routes_report": top_routes_report,
    "flight_current_state": flight_current_state,
    "flight_status_history": flight_status_history,
    "delay_alerts": delay_alerts,
    "late_row_hourly_counts": late_row_hourly_counts,
    "airline_totals_idle_reset": airline_totals_idle_reset,
    "airline_totals_idle_by_clock": airline_totals_idle_by_clock,
    "delay_streak_alerts": delay_streak_alerts,
    "flights_to_avro": flights_to_avro,
    "airline_delays_table": airline_delays_table,
    "airline_delays_upsert_records": airline_delays_upsert_records,
    "route_analytics_table": route_analytics_table,
    "airline_delay_changelog": airline_delay_changelog,
    "flight_status_dashboard": flight_status_dashboard,
    "product_current": product_current,
    "purchase_counts_by_item": purchase_counts_by_item,
    "flight_topic_ingest": flight_topic_ingest,
    "live_flight_analytics": live_flight_analytics,
    "live_congestion": live_congestion,
    "wire_airline_delay": wire_airline_delay,
    "wire_route_counts": wire_route_counts,
    "wire_airline_routes": wire_airline_routes,
    "reported_flights_with_status": reported_flights_with_status,
    "wire_hourly_airline_delay": wire_hourly_airline_delay,
    "sliding_airline_delay": sliding_airline_delay,
    "origin_congestion_hourly": origin_congestion_hourly,
}


def start(use_case: str, spark: SparkSession, settings: StreamSettings) -> list[StreamingQuery]:
    """Start the streaming job named ``use_case``."""
    if use_case not in USE_CASES:
        raise ValueError(f"unknown use case {use_case!r}; choose one of {sorted(USE_CASES)}")
    return USE_CASES[use_case](spark, settings)


def run_to_end(use_case: str, spark: SparkSession, settings: StreamSettings) -> None:
    """Process everything available now and stop (a catch-up or scheduled run)."""
    settings.available_now = True
    for q in start(use_case, spark, settings):
        q.awaitTermination()
