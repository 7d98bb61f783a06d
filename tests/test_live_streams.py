"""Streams with timers, deletes and corrections agree with batch results, also after a stop."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from contrail.operators import congestion, delays
from contrail.plans import jobs
from contrail.streaming import jobs as streams
from contrail.streaming.live import CongestionPublisher, LiveReports
from contrail.streaming.sinks import KeyedTableSink, read_upsert_records, read_upsert_table
from tests.compare import same_rows, spark_rows
from tests.test_streaming import chunk_table, root, settings


def test_reports_stay_in_step_when_a_write_fails(spark, small, root, monkeypatch):
    records = jobs._topic(spark, small)
    half = records.where("record_offset % 2 = 0"), records.where("record_offset % 2 = 1")
    reports = LiveReports(f"{root}/live", compact_every=2)
    reports(half[0], 0)
    after_first = spark_rows(reports.read(spark))

    def stop(*args):
        raise RuntimeError("stopped between two writes")

    with monkeypatch.context() as patch:
        patch.setitem(reports.tables, "airline_route", stop)
        with pytest.raises(RuntimeError):
            reports(half[1], 1)
    same_rows(spark_rows(reports.read(spark)), after_first)
    reports(half[1], 1)
    reports(half[1], 1)
    same_rows(spark_rows(reports.read(spark)), spark_rows(jobs.live_flight_analytics(spark, small)))
    totals = reports.read(spark).groupBy("report").agg(F.sum("flight_count").alias("n"))
    found = {r.report: r.n for r in totals.collect()}
    assert found["status"] == found["route"] == found["airline_route"] == jobs.flight_topic_ingest(spark, small).count()
    assert reports.quarantine(spark).count() == jobs.flight_topic_quarantine(spark, small).count()


def test_live_reports_survive_restart(spark, small, root):
    for part in (range(0, 2), range(2, 3)):
        chunk_table(small, "flight_topic", f"{root}/src", 3, part)
        streams.run_to_end("live_flight_analytics", spark, settings(root))
    same_rows(spark_rows(LiveReports(f"{root}/out/live_flight_analytics").read(spark)),
              spark_rows(jobs.live_flight_analytics(spark, small)))


def test_live_reports_cover_a_topic_of_many_files(spark, small, root):
    os.makedirs(f"{root}/src/flight_topic.parquet")
    chunk_table(small, "flight_topic", f"{root}/src/flight_topic.parquet", 3)
    same_rows(spark_rows(jobs.live_flight_analytics(spark, f"{root}/src")),
              spark_rows(jobs.live_flight_analytics(spark, small)))


def test_live_reports_take_no_heap_for_decoded_records(spark, small, root, monkeypatch):
    persisted, levels = spark.sparkContext._jsc.getPersistentRDDs, []
    before = set(persisted())

    def look(rows, batch_id):
        found = [rdd.getStorageLevel() for number, rdd in persisted().items() if number not in before]
        levels.extend((level.useDisk(), level.useMemory()) for level in found)

    reports = LiveReports(f"{root}/live")
    monkeypatch.setitem(reports.tables, "status", look)
    reports(jobs._topic(spark, small), 0)
    assert levels == [(True, False)]


def wait_for(check, seconds: int = 90):
    end = time.time() + seconds
    while not check():
        assert time.time() < end, "the stream did not get there in time"
        time.sleep(0.5)


def test_idle_airlines_are_forgotten_by_the_clock(spark, small, root):
    s = settings(root)
    s.processing_time = "1 second"
    out, schema = f"{root}/out/airline_totals_idle_by_clock", "airline_code string, since timestamp, event_count long"

    def counts() -> dict:
        try:
            return {r.airline_code: r.event_count for r in read_upsert_table(spark, out, schema).collect()}
        except Exception:  # nothing written yet
            return {}

    events = jobs._events(spark, small).where("airline_code is not null")
    airlines = events.select("airline_code").distinct().count()
    chunk_table(small, "flight_events", f"{root}/src", 2, range(0, 1))
    query, = streams.airline_totals_idle_by_clock(spark, s, idle_seconds=15)
    wait_for(lambda: counts())
    first = sum(counts().values())
    wait_for(lambda: not counts())  # every airline is deleted once it has been idle
    deleted = read_upsert_records(spark, out)
    assert deleted.count() > 0 and deleted.where("record_value is not null").count() == 0
    query.stop()
    query.awaitTermination()

    chunk_table(small, "flight_events", f"{root}/src", 2, range(1, 2))
    query, = streams.airline_totals_idle_by_clock(spark, s, idle_seconds=3600)
    wait_for(lambda: counts())
    query.stop()
    assert len(counts()) <= airlines and sum(counts().values()) == events.count() - first


def test_keys_that_leave_a_table_are_deleted(spark, small, root):
    table = jobs.airline_delays_table(spark, small)
    sink = KeyedTableSink(f"{root}/out/t", ["airline"], compact_every=2)
    without = table.where("airline is not null and airline > 'M'")
    for number, current in enumerate((table, without, without, table)):
        sink(current, number)
        sink(current, number)
        same_rows(spark_rows(read_upsert_table(spark, f"{root}/out/t", table.schema)), spark_rows(current))
    written = spark.read.parquet(f"{root}/out/t/batches").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("record_value").alias("values")).orderBy("batch_id").collect()
    gone = table.count() - without.count()
    assert gone > 0 and [(r.batch_id, r.n, r["values"]) for r in written] == [
        (0, table.count(), table.count()), (1, gone, 0), (3, gone, gone)]


def test_published_delay_records_give_the_table(spark, small, root):
    chunk_table(small, "flight_reports", f"{root}/src", 3)
    streams.run_to_end("airline_delays_upsert_records", spark, settings(root))
    expected = delays.airline_delays_table(jobs._reports(spark, small))
    same_rows(spark_rows(read_upsert_table(spark, f"{root}/out/airline_delays_upsert_records", expected.schema)),
              spark_rows(expected))


def test_late_records_correct_published_hours(spark, medium, root):
    for part in (range(0, 2), range(2, 4)):
        chunk_table(medium, "flight_topic", f"{root}/src", 4, part)
        streams.run_to_end("live_congestion", spark, settings(root))
    publisher = CongestionPublisher(f"{root}/out/live_congestion")
    expected = jobs.congestion_corrections(spark, medium)
    published = read_upsert_table(spark, f"{root}/out/live_congestion/published", expected.schema)
    closed = spark_rows(publisher.closed_hours(spark))
    same_rows(spark_rows(published), closed)
    open_hours = expected.count() - len(closed)
    assert 0 <= open_hours < 0.05 * expected.count()
    same_rows(closed, spark_rows(expected.join(published.select("origin", "window_start"),
                                               ["origin", "window_start"], "left_semi")))


def test_late_departures_alone_change_published_hours(spark, medium, root):
    """Late records come in a micro-batch of their own, after their hours have closed."""
    end = F.floor(F.unix_micros("event_time") / F.lit(congestion.HOUR)) * congestion.HOUR + congestion.HOUR
    late = (congestion.latest_before(jobs.flight_topic_ingest(spark, medium))
            .where(F.col("latest") >= end + congestion.CLOSES_AFTER).select("partition_id", "record_offset"))
    topic = jobs._topic(spark, medium)
    publisher = CongestionPublisher(f"{root}/hours")
    publisher(topic.join(late, ["partition_id", "record_offset"], "left_anti"), 0)
    publisher(topic.join(late, ["partition_id", "record_offset"], "left_semi"), 1)
    expected = jobs.congestion_corrections(spark, medium)
    published = read_upsert_table(spark, f"{root}/hours/published", expected.schema)
    same_rows(spark_rows(published), spark_rows(expected.join(
        published.select("origin", "window_start"), ["origin", "window_start"], "left_semi")))
    corrected = published.where("published_departures < departure_count").count()
    assert corrected > 20
    assert spark.read.parquet(f"{root}/hours/published/batches").where("batch_id = 1").count() == corrected


def test_late_events_correct_the_status_history(spark, small, root):
    for part in (range(0, 2), range(2, 4)):
        chunk_table(small, "flight_events", f"{root}/src", 4, part)
        streams.run_to_end("flight_status_history", spark, settings(root, compact_every=2))
    same_rows(spark_rows(streams.status_history_table(spark, f"{root}/out")),
              spark_rows(jobs.flight_status_history(spark, small)))
