"""Laws that tie jobs together, and approximate jobs checked against brute force."""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import functions as F

from contrail.operators import delays, forecast
from contrail.plans import jobs
from contrail.plans.views import drop_views, publish_views
from contrail.session import fresh_subdir


def _as_dict_rows(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_changelog_turns_before_into_after(spark, odd):
    reports = jobs._reports(spark, odd)
    before = _as_dict_rows(delays.airline_delays_table(
        reports.where(F.col("record_time") < F.lit("2025-03-15 00:00:00").cast("timestamp"))), ["airline"])
    after = _as_dict_rows(delays.airline_delays_table(reports), ["airline"])
    state = dict(before)
    for r in jobs.airline_delay_changelog(spark, odd).collect():
        row = r.asDict()
        op = row.pop("op")
        key = (row["airline"],)
        if op in ("-U", "-D"):
            assert state.pop(key) == row
        else:
            assert key not in state
            state[key] = row
    assert state == after


def test_upsert_records_read_back_to_table(spark, odd):
    table = _as_dict_rows(jobs.airline_delays_table(spark, odd), ["airline"])
    back = {}
    for r in jobs.airline_delays_upsert_records(spark, odd).collect():
        key = json.loads(r.record_key)
        assert list(key) == ["airline"]
        value = json.loads(r.record_value)
        assert set(value) == {"airline", "averageDelay", "totalFlights", "delayedFlights",
                              "delayPercentage"}
        back[(key["airline"],)] = value
    assert set(back) == set(table)
    for k, row in table.items():
        for col, v in row.items():
            if isinstance(v, float):
                assert math.isclose(v, back[k][col])
            else:
                assert v == back[k][col]


def test_product_changelog_replays_to_current(spark, odd):
    current = _as_dict_rows(jobs.product_current(spark, odd), ["id"])
    rows = sorted(jobs.product_changelog(spark, odd).collect(),
                  key=lambda r: (r.record_offset, r.partition_id, r.kind not in ("-U", "-D")))
    state = {}
    for r in rows:
        if r.kind in ("+I", "+U"):
            state[r.id] = (r.name, r.description, r.weight, r.event_time, r.origin_table)
        else:
            state.pop(r.id, None)
    assert {k: v for k, v in state.items()} == {
        k[0]: (v["name"], v["description"], v["weight"], v["event_time"], v["origin_table"])
        for k, v in current.items()}


def test_quantiles_within_one_percent_of_rank(spark, medium):
    got = {r.airline_code: r for r in jobs.airline_delay_quantiles(spark, medium).collect()}
    flagged = jobs.flight_delay_flags(spark, medium).where(
        F.col("actual_departure").isNotNull()
        & ~F.coalesce(F.col("status") == "CANCELLED", F.lit(False)))
    per = flagged.groupBy("airline_code").agg(F.sort_array(F.collect_list("delay_minutes")).alias("d"))
    for r in per.collect():
        values = np.array(r.d)
        n = len(values)
        g = got[r.airline_code]
        assert g.departures == n
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            target = max(1, math.ceil(q * n))
            ranks = np.nonzero(values == v)[0] + 1
            assert len(ranks) > 0
            if n < 100:
                assert values[target - 1] == v
            else:
                assert np.min(np.abs(ranks - target)) <= 0.01 * n


def test_daily_distinct_estimates(spark, odd):
    est = jobs.daily_airport_flights_approx(spark, odd)
    exact = (jobs._events(spark, odd)
             .where(F.col("origin").isNotNull() & F.col("scheduled_departure").isNotNull())
             .groupBy("origin", F.to_date("scheduled_departure").alias("day"))
             .agg(F.count_distinct("flight_id").alias("exact")))
    joined = est.join(exact, ["origin", "day"], "full_outer").collect()
    assert all(r.exact is not None and r.estimated_flights is not None for r in joined)
    for r in joined:
        if r.exact < 30:
            assert abs(r.estimated_flights - r.exact) <= 1
        else:
            assert abs(r.estimated_flights - r.exact) <= 0.03 * r.exact


def test_forecast_held_out_quality(spark, medium):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    flights = jobs._events(spark, medium)
    path = fresh_subdir(spark, "test-model")
    forecast.train_delay_model(flights, jobs.FORECAST_SPLIT, path)
    scored = forecast.scored_with_labels(flights, jobs.FORECAST_SPLIT, path)
    assert scored.where((F.col("delay_probability") < 0) | (F.col("delay_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="delay_probability",
                                        labelCol="label").evaluate(scored)
    assert auc >= 0.65
    ids = scored.select("flight_id").distinct().count()
    assert ids == scored.count()


def test_views_publish_and_drop(spark, small):
    frames = {"flight_events": jobs._events(spark, small)}
    views = publish_views(spark, frames, {"flight_events": "contrail_test_flights"})
    assert spark.sql("SELECT count(*) FROM contrail_test_flights").first()[0] == frames["flight_events"].count()
    drop_views(spark, views)
    drop_views(spark, views)
    assert not spark.catalog.tableExists("contrail_test_flights")
    assert jobs.flight_sql_views(spark, small).count() > 0


def test_top_routes_equal_first_rows_of_popularity(spark, odd):
    top = [tuple(r) for r in jobs.top_routes_report(spark, odd).collect()]
    pop = sorted((tuple(r) for r in jobs.route_popularity(spark, odd).collect()),
                 key=lambda r: (-r[2], r[0], r[1]))
    assert top == pop[:10]


def test_current_status_counts_sum_to_flights(spark, odd):
    total = jobs.current_status_counts(spark, odd).agg(F.sum("flightCount")).first()[0]
    assert total == jobs._reports(spark, odd).select("flightId").distinct().count()
