"""Streams equal their batch jobs after several micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from contrail.operators import delays, routes, status
from contrail.plans import jobs
from contrail.streaming import jobs as streams
from contrail.streaming.sinks import KeyedUpsertSink, read_upsert_table
from tests.compare import same_rows, spark_rows

NOW = jobs.PINNED_NOW


def chunk_table(folder: str, name: str, dest: str, parts: int, only: range | None = None) -> None:
    """Copy a table into ``parts`` files in arrival order; ``only`` selects which to place."""
    table = pq.read_table(os.path.join(folder, f"{name}.parquet"))
    size = -(-table.num_rows // parts)
    for i in (only if only is not None else range(parts)):
        piece = table.slice(i * size, size)
        if piece.num_rows:
            pq.write_table(piece, os.path.join(dest, f"{name}-{i:03d}.parquet"))


def settings(root: str, **kw) -> streams.StreamSettings:
    return streams.StreamSettings(f"{root}/src", f"{root}/out", f"{root}/ckpt",
                                  max_files_per_trigger=1, now=NOW, **kw)


@pytest.fixture()
def root():
    path = tempfile.mkdtemp(prefix="contrail-stream-")
    os.makedirs(f"{path}/src")
    return path


def test_on_time_report_survives_restart(spark, small, root):
    chunk_table(small, "flight_events", f"{root}/src", 4, range(0, 2))
    streams.run_to_end("airline_on_time_report", spark, settings(root))
    chunk_table(small, "flight_events", f"{root}/src", 4, range(2, 4))
    streams.run_to_end("airline_on_time_report", spark, settings(root))
    expected = delays.airline_on_time_report(jobs._events(spark, small), NOW)
    got = read_upsert_table(spark, f"{root}/out/airline_on_time_report", expected.schema)
    same_rows(spark_rows(got), spark_rows(expected))
    batches = spark.read.parquet(f"{root}/out/airline_on_time_report/batches")
    assert batches.select("batch_id").distinct().count() == 4


def test_replayed_batch_changes_nothing(spark, small, root):
    table = jobs.airline_delays_table(spark, small)
    sink = KeyedUpsertSink(f"{root}/out/t", ["airline"])
    sink(table, 0)
    first = spark_rows(read_upsert_table(spark, f"{root}/out/t", table.schema))
    sink(table, 0)
    sink(table.limit(3), 1)
    sink(table.limit(3), 1)
    same_rows(spark_rows(read_upsert_table(spark, f"{root}/out/t", table.schema)), first)


def test_report_tables_stream(spark, small, root):
    chunk_table(small, "flight_reports", f"{root}/src", 3)
    for name in ("airline_delays_table", "route_analytics_table"):
        streams.run_to_end(name, spark, settings(root))
    expected = delays.airline_delays_table(jobs._reports(spark, small))
    same_rows(spark_rows(read_upsert_table(spark, f"{root}/out/airline_delays_table", expected.schema)),
              spark_rows(expected))
    expected = routes.route_analytics_table(jobs._reports(spark, small))
    same_rows(spark_rows(read_upsert_table(spark, f"{root}/out/route_analytics_table", expected.schema)),
              spark_rows(expected))


def test_changelog_stream_replays_to_table(spark, small, root):
    chunk_table(small, "flight_reports", f"{root}/src", 3)
    streams.run_to_end("airline_delay_changelog", spark, settings(root, compact_every=2))
    rows = spark.read.parquet(f"{root}/out/airline_delay_changelog/changelog").collect()
    state = {}
    for r in sorted(rows, key=lambda r: (r.batch_id, r.op not in ("-U", "-D"))):
        d = r.asDict()
        op, _ = d.pop("op"), d.pop("batch_id")
        if op in ("-U", "-D"):
            assert state.pop(d["airline"]) == d
        else:
            assert d["airline"] not in state
            state[d["airline"]] = d
    expected = {r.airline: r.asDict() for r in jobs.airline_delays_table(spark, small).collect()}
    assert state == expected


def test_dashboard_stream_matches_batch(spark, small, root):
    for name in ("flight_reports", "airline_log", "airport_log"):
        chunk_table(small, name, f"{root}/src", 2)
    streams.run_to_end("flight_status_dashboard", spark, settings(root))
    expected = spark_rows(jobs.flight_status_dashboard(spark, small).drop("updateTime"))
    got = streams.dashboard_snapshot(spark, f"{root}/out", NOW)
    same_rows(spark_rows(got.drop("updateTime")), expected)
    published = streams.dashboard_table(spark, f"{root}/out")
    same_rows(spark_rows(published.drop("updateTime")), expected)


def test_dashboard_corrects_flights_when_a_dimension_arrives_late(spark, small, root):
    chunk_table(small, "flight_reports", f"{root}/src", 1)
    streams.run_to_end("flight_status_dashboard", spark, settings(root))
    before = streams.dashboard_table(spark, f"{root}/out")
    assert before.where(F.col("airlineName").isNotNull()).count() == 0
    for name in ("airline_log", "airport_log"):
        chunk_table(small, name, f"{root}/src", 1)
    streams.run_to_end("flight_status_dashboard", spark, settings(root))
    expected = spark_rows(jobs.flight_status_dashboard(spark, small).drop("updateTime"))
    same_rows(spark_rows(streams.dashboard_table(spark, f"{root}/out").drop("updateTime")), expected)


def test_latest_state_streams(spark, small, root):
    chunk_table(small, "flight_events", f"{root}/src", 3)
    chunk_table(small, "product_cdc", f"{root}/src", 3)
    streams.run_to_end("flight_current_state", spark, settings(root))
    streams.run_to_end("product_current", spark, settings(root))
    from contrail.streaming.sinks import LatestPerKeySink
    got = LatestPerKeySink(f"{root}/out/flight_current_state", status.flight_current_state).read(spark)
    same_rows(spark_rows(got), spark_rows(jobs.flight_current_state(spark, small)))
    same_rows(spark_rows(streams.product_snapshot(spark, f"{root}/out")),
              spark_rows(jobs.product_current(spark, small)))


def test_top_routes_stream(spark, small, root):
    chunk_table(small, "flight_events", f"{root}/src", 3)
    streams.run_to_end("top_routes_report", spark, settings(root))
    from contrail.streaming.sinks import SnapshotSink
    got = SnapshotSink(f"{root}/out/top_routes_report").read(spark).orderBy(
        F.col("flight_count").desc(), "origin", "destination")
    same_rows(spark_rows(got), spark_rows(jobs.top_routes_report(spark, small)), ordered=True)


def test_wire_windows_close_in_append_mode(spark, small, root):
    chunk_table(small, "flight_topic", f"{root}/src", 1)
    streams.run_to_end("wire_hourly_airline_delay", spark, settings(root))
    got = spark.read.parquet(f"{root}/out/wire_hourly_airline_delay")
    batch = jobs.wire_hourly_airline_delay(spark, small)
    watermark = (jobs.flight_topic_ingest(spark, small).agg(F.max("event_time")).first()[0])
    closed = batch.where(F.col("window_end") <= F.lit(watermark) - F.expr("INTERVAL 5 SECONDS"))
    same_rows(spark_rows(got), spark_rows(closed))
    assert got.count() > 0


def test_topic_ingest_stream_sets_aside_invalid_records(spark, small, root):
    chunk_table(small, "flight_topic", f"{root}/src", 2)
    streams.run_to_end("flight_topic_ingest", spark, settings(root))
    flights = spark.read.parquet(f"{root}/out/flight_topic_ingest/flights").drop("batch_id")
    bad = spark.read.parquet(f"{root}/out/flight_topic_ingest/quarantine")
    same_rows(spark_rows(flights), spark_rows(jobs.flight_topic_ingest(spark, small)))
    assert flights.count() + bad.count() == jobs._topic(spark, small).count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_delay_alerts_stream_keeps_late_rows(spark, small, root):
    chunk_table(small, "flight_events", f"{root}/src", 12, range(0, 7))
    streams.run_to_end("delay_alerts", spark, settings(root))
    chunk_table(small, "flight_events", f"{root}/src", 12, range(7, 12))
    streams.run_to_end("delay_alerts", spark, settings(root))
    expected = jobs.delay_alerts(spark, small)
    same_rows(spark_rows(streams.delay_alert_table(spark, f"{root}/out")), spark_rows(expected))
    notified = spark.read.parquet(f"{root}/out/delay_notifications").select("flight_id")
    same_rows(spark_rows(notified), spark_rows(expected.select("flight_id")))


def test_idle_totals_stream_equals_batch_on_all_rows(spark, small, root):
    chunk_table(small, "flight_events", f"{root}/src", 6, range(0, 4))
    streams.run_to_end("airline_totals_idle_reset", spark, settings(root))
    chunk_table(small, "flight_events", f"{root}/src", 6, range(4, 6))
    streams.run_to_end("airline_totals_idle_reset", spark, settings(root))
    same_rows(spark_rows(streams.idle_totals_table(spark, f"{root}/out")),
              spark_rows(jobs.airline_totals_idle_reset(spark, small)))


def test_delay_streak_stream_equals_batch(spark, small, root):
    chunk_table(small, "flight_events", f"{root}/src", 4)
    streams.run_to_end("delay_streak_alerts", spark, settings(root))
    expected = spark_rows(jobs.delay_streak_alerts(spark, small))
    same_rows(spark_rows(streams.delay_streak_table(spark, f"{root}/out", ended=False)), expected)
    ended = spark_rows(streams.delay_streak_table(spark, f"{root}/out"))
    assert set(ended) <= set(expected)


def test_changelog_updates_a_null_key(spark, root):
    from contrail.streaming.sinks import ChangelogSink
    sink = ChangelogSink(f"{root}/out/changes", ["airline"])
    for batch_id, total in enumerate((1, 2, 3)):
        sink(spark.createDataFrame([(None, total)], "airline string, total int"), batch_id)
    rows = sink.read_changelog(spark).orderBy("batch_id", "op").collect()
    assert [(r.batch_id, r.op, r.total) for r in rows] == [
        (0, "+I", 1), (1, "+U", 2), (1, "-U", 1), (2, "+U", 3), (2, "-U", 2)]


def test_hourly_counts_drop_rows_of_closed_hours(spark, root):
    def place(name, times):
        rows = ", ".join(f"('F', TIMESTAMP'2025-03-05 {t}Z')" for t in times)
        spark.sql(f"SELECT * FROM VALUES {rows} AS t(flight_id, event_time)").coalesce(1).toPandas().to_parquet(
            f"{root}/src/flight_events-{name}.parquet", coerce_timestamps="us")
        streams.run_to_end("late_row_hourly_counts", spark, settings(root))

    place("0", ["10:10:00", "10:20:00"])
    place("1", ["11:30:00"])
    place("2", ["10:59:00", "11:40:00"])  # the first comes after its hour was closed
    place("3", ["12:30:00"])
    got = spark.read.parquet(f"{root}/out/late_row_hourly_counts").orderBy("window_start").collect()
    assert [r.events for r in got] == [2, 2]


def test_hourly_counts_read_a_table_of_many_files(spark, small, root):
    os.makedirs(f"{root}/src/flight_events.parquet")
    chunk_table(small, "flight_events", f"{root}/src/flight_events.parquet", 3)
    got = spark_rows(jobs.late_row_hourly_counts(spark, f"{root}/src"))
    assert got
    same_rows(got, spark_rows(jobs.late_row_hourly_counts(spark, small)))


def test_missing_source_folder_is_an_error(spark, root):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.run_to_end("late_row_hourly_counts", spark, streams.StreamSettings(
            f"{root}/nowhere", f"{root}/out", f"{root}/ckpt"))


def test_reader_replaces_the_source_folder(spark, small, root):
    chunk_table(small, "flight_topic", f"{root}/src", 2)
    folder = streams.StreamSettings(f"{root}/src", "", "")
    given = streams.StreamSettings("nowhere", f"{root}/out", f"{root}/ckpt", reader=folder.read)
    streams.run_to_end("wire_airline_routes", spark, given)
    expected = jobs.wire_airline_routes(spark, small)
    got = read_upsert_table(spark, f"{root}/out/wire_airline_routes", expected.schema)
    same_rows(spark_rows(got), spark_rows(expected))


def test_compaction_keeps_the_latest_rows(spark, small, root):
    from contrail.streaming.sinks import LatestPerKeySink
    chunk_table(small, "flight_events", f"{root}/src", 4, range(0, 2))
    streams.run_to_end("flight_current_state", spark, settings(root))
    sink = LatestPerKeySink(f"{root}/out/flight_current_state", status.flight_current_state)
    assert sink.compact(spark) == 1
    chunk_table(small, "flight_events", f"{root}/src", 4, range(2, 4))
    streams.run_to_end("flight_current_state", spark, settings(root))
    same_rows(spark_rows(sink.read(spark)), spark_rows(jobs.flight_current_state(spark, small)))


@pytest.mark.parametrize("name, table, batch_job", [
    ("hourly_delay_report", "flight_events", jobs.hourly_delay_report),
    ("purchase_counts_by_item", "user_behavior", jobs.purchase_counts_by_item),
    ("wire_airline_delay", "flight_topic", jobs.wire_airline_delay),
    ("wire_route_counts", "flight_topic", jobs.wire_route_counts),
])
def test_keyed_streams_equal_batch(spark, small, root, name, table, batch_job):
    chunk_table(small, table, f"{root}/src", 3)
    streams.run_to_end(name, spark, settings(root))
    expected = batch_job(spark, small)
    got = read_upsert_table(spark, f"{root}/out/{name}", expected.schema)
    same_rows(spark_rows(got), spark_rows(expected))


def test_board_stream_appends_every_event(spark, small, root):
    chunk_table(small, "flight_events", f"{root}/src", 3)
    streams.run_to_end("flight_status_board", spark, settings(root))
    got = spark.read.parquet(f"{root}/out/flight_status_board").drop("processing_time")
    same_rows(spark_rows(got), spark_rows(jobs.flight_status_board(spark, small).drop("processing_time")))


@pytest.mark.parametrize("name", ["sliding_airline_delay", "origin_congestion_hourly"])
def test_wire_window_streams_emit_closed_windows(spark, small, root, name):
    chunk_table(small, "flight_topic", f"{root}/src", 1)
    streams.run_to_end(name, spark, settings(root))
    got = spark.read.parquet(f"{root}/out/{name}")
    watermark = jobs.flight_topic_ingest(spark, small).agg(F.max("event_time")).first()[0]
    batch = getattr(jobs, name)(spark, small)
    closed = batch.where(F.col("window_end") <= F.lit(watermark) - F.expr("INTERVAL 5 SECONDS"))
    same_rows(spark_rows(got.select(*batch.columns)), spark_rows(closed))


def test_avro_publishing_stream(spark, small, root):
    chunk_table(small, "flight_events", f"{root}/src", 2)
    streams.run_to_end("flights_to_avro", spark, settings(root))
    records = spark.read.parquet(f"{root}/out/flights_to_avro/records").drop("batch_id")
    rejects = spark.read.parquet(f"{root}/out/flights_to_avro/rejects")
    same_rows(spark_rows(records), spark_rows(jobs.flights_to_avro(spark, small)))
    assert records.count() + rejects.count() == jobs._events(spark, small).count()


def test_upsert_compaction_keeps_the_table(spark, small, root):
    from contrail.streaming.sinks import compact_upserts
    chunk_table(small, "flight_reports", f"{root}/src", 4, range(0, 2))
    streams.run_to_end("airline_delays_table", spark, settings(root))
    assert compact_upserts(spark, f"{root}/out/airline_delays_table") == 1
    chunk_table(small, "flight_reports", f"{root}/src", 4, range(2, 4))
    streams.run_to_end("airline_delays_table", spark, settings(root))
    expected = delays.airline_delays_table(jobs._reports(spark, small))
    got = read_upsert_table(spark, f"{root}/out/airline_delays_table", expected.schema)
    same_rows(spark_rows(got), spark_rows(expected))


def test_scheduled_compaction(spark, small, root):
    chunk_table(small, "flight_reports", f"{root}/src", 4)
    streams.run_to_end("route_analytics_table", spark, settings(root, compact_every=2))
    snapshots = spark.read.parquet(f"{root}/out/route_analytics_table/snapshots").inputFiles()
    assert any("/upto=3/" in f for f in snapshots)
    expected = routes.route_analytics_table(jobs._reports(spark, small))
    got = read_upsert_table(spark, f"{root}/out/route_analytics_table", expected.schema)
    same_rows(spark_rows(got), spark_rows(expected))
