"""Status and delay rules on small hand-built flights, including edge cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from contrail.functions.delay import register_delay_functions
from contrail.operators import delays, routes, status
from contrail.sources.schemas import FLIGHT_EVENTS

DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def at(hh: int, mm: int = 0, ss: int = 0) -> datetime:
    return DAY + timedelta(hours=hh, minutes=mm, seconds=ss)


def flights(spark, rows):
    return spark.createDataFrame(rows, FLIGHT_EVENTS)


def test_report_counts_each_kind_of_event(spark):
    def event(i, carrier, planned, left, state):
        return (f"K{i}", f"{carrier}{i}", carrier, "QAB", "QCD", planned, left, state, None, at(6), 0)

    f = flights(spark, [
        event(1, "Z1", at(7), at(7, 4), "DEPARTED"), event(2, "Z1", at(7), at(7, 44), "DEPARTED"),
        event(3, "Z1", at(8), at(7, 57), "LANDED"), event(4, "Z1", at(8), at(9), "CANCELLED"),
        event(5, "Z2", at(9), None, "BOARDING"),
    ])
    board = {r.flight_number: (r.status_category, r.delay_minutes) for r in status.flight_status_board(f).collect()}
    assert board == {"Z11": ("ON TIME", 4), "Z12": ("DELAYED", 44), "Z13": ("ON TIME", 0),
                     "Z14": ("CANCELLED", 0), "Z25": ("SCHEDULED", 0)}
    report = {r.airline_code: r for r in delays.airline_on_time_report(f, at(12)).collect()}
    assert report["Z1"][1] == 4 and report["Z2"][1] == 1


def test_minutes_do_not_depend_on_the_session_zone(spark):
    # Clocks in New York go forward between these two times.
    planned = datetime(2025, 3, 9, 6, 55, tzinfo=timezone.utc)
    f = flights(spark, [("K", "Z9", "Z9", "QAB", "QCD", planned, planned + timedelta(minutes=10), "DEPARTED",
                         None, planned, 0)])
    for zone in ("America/New_York", "UTC"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        row = status.flight_status_board(f).first()
        assert (row.status_category, row.delay_minutes) == ("ON TIME", 10)
        assert status.delay_alerts(f).count() == 0


def test_edge_minutes(spark):
    base = at(10)
    cases = [  # status, seconds late, board category, board minutes, signed minutes, on time
        ("DEPARTED", 959, "ON TIME", 15, 15, 1),
        ("DEPARTED", 960, "DELAYED", 16, 16, 0),
        ("DEPARTED", -90, "ON TIME", 0, -1, 1),
        ("LANDED", 1800, "ON TIME", 0, 30, 0),
        ("CANCELLED", 1800, "CANCELLED", 0, 0, 0),
        (None, 1800, "ON TIME", 0, 30, 0),
        ("departed", 1800, "ON TIME", 0, 30, 0),
        ("cancelled", 1800, "ON TIME", 0, 30, 0),
    ]
    rows = [(f"F{i}", f"N{i}", "AA", "X", "Y", base, base + timedelta(seconds=s), st, None, base, 0)
            for i, (st, s, *_rest) in enumerate(cases)]
    f = flights(spark, rows)
    board = {r.flight_number.replace("N", "F"): r for r in status.flight_status_board(f).select(
        "flight_number", "status_category", F.col("delay_minutes").alias("board")).collect()}
    flags = {r.flight_id: r for r in status.flight_delay_flags(f, at(12)).collect()}
    for i, (_, _, cat, bmin, smin, ontime) in enumerate(cases):
        assert board[f"F{i}"].status_category == cat, cases[i]
        assert board[f"F{i}"].board == bmin, cases[i]
        assert (flags[f"F{i}"].delay_minutes, flags[f"F{i}"].is_on_time) == (smin, ontime), cases[i]


def test_null_schedule_uses_now(spark):
    f = flights(spark, [("F", "N", "AA", "X", "Y", None, at(12, 31), "LANDED", None, at(12), 0)])
    row = status.flight_delay_flags(f, at(12)).first()
    assert (row.delay_minutes, row.is_on_time) == (31, 0)
    assert status.flight_status_board(f).first().status_category == "ON TIME"


def test_hour_of_only_cancelled_flights(spark):
    rows = [(f"K{i}", f"Z{i}", "Z1", "QAB", "QCD", at(5, 5 * i), None, "CANCELLED", None, at(4), 0) for i in range(3)]
    got = [tuple(r) for r in delays.hourly_delay_report(flights(spark, rows), at(12)).collect()]
    assert got == [("2024-01-01 05:00:00", 3, 0, 3, 100.0)]


def test_equal_routes_are_ordered_by_name(spark):
    pairs = [("QCD", "QAB"), ("QAB", "QEF"), ("QAB", "QCD"), ("QEF", "QAB"), ("QEF", "QAB"), ("QEF", None)]
    rows = [(f"K{i}", f"Z{i}", carrier, a, b, at(5), None, "SCHEDULED", None, at(4), 0)
            for i, ((a, b), carrier) in enumerate(zip(pairs, ["Z1", "Z1", "Z1", "Z1", "Z2", "Z1"]))]
    got = [tuple(r) for r in routes.top_routes(flights(spark, rows), 10).collect()]
    assert got == [("QEF", "QAB", 2, 2), ("QAB", "QCD", 1, 1), ("QAB", "QEF", 1, 1), ("QCD", "QAB", 1, 1)]


def test_sql_functions_agree_with_column_rules(spark, small):
    from contrail.plans import jobs
    register_delay_functions(spark)
    via_sql = jobs.delay_sql_functions(spark, small)
    via_df = (status.flight_delay_flags(jobs._events(spark, small), jobs.PINNED_NOW)
              .join(status.flight_status_board(jobs._events(spark, small)).select(
                  "event_time", "flight_number", "status_category",
                  F.col("delay_minutes").alias("board_delay_minutes")), ["event_time", "flight_number"]))
    a = via_sql.select("flight_id", "event_time", "status_category", "board_delay_minutes",
                       "delay_minutes", "is_on_time")
    b = via_df.select("flight_id", "event_time", "status_category", "board_delay_minutes",
                      "delay_minutes", "is_on_time").distinct()
    assert a.distinct().exceptAll(b).count() == 0 and b.exceptAll(a.distinct()).count() == 0


def _python_rules(status_value, sched, actual, now):
    """The delay rules stated directly in Python, for comparison."""
    cancelled = status_value == "CANCELLED"
    if cancelled or actual is None:
        signed, on_time = 0, 0
    else:
        base = sched if sched is not None else now
        diff = int(actual.timestamp()) - int(base.timestamp())
        signed = int(diff / 60)
        on_time = 1 if signed <= 15 else 0
    late = (status_value == "DEPARTED" and actual is not None and sched is not None and actual > sched)
    whole = int((actual - sched).total_seconds() // 60) if late else 0
    if cancelled:
        category, board = "CANCELLED", 0
    elif actual is None:
        category, board = "SCHEDULED", 0
    elif late and whole > 15:
        category, board = "DELAYED", whole
    else:
        category, board = "ON TIME", whole
    return category, board, signed, on_time



_case = st.tuples(st.sampled_from(["DEPARTED", "CANCELLED", "LANDED", "departed", None, "DELAYED"]),
                  st.one_of(st.none(), st.integers(-3000, 3000)),
                  st.one_of(st.none(), st.integers(-3000, 3000)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_case, min_size=1, max_size=30))
def test_rules_match_python_statement(spark, cases):
    now = at(12)
    rows = []
    for i, (st_value, sched_off, actual_off) in enumerate(cases):
        sched = None if sched_off is None else at(10) + timedelta(seconds=sched_off)
        actual = None if actual_off is None else at(10) + timedelta(seconds=actual_off)
        rows.append((f"F{i}", f"N{i}", "AA", "X", "Y", sched, actual, st_value, None, at(9), 0))
    f = flights(spark, rows)
    board = {r.flight_number: (r.status_category, r.delay_minutes)
             for r in status.flight_status_board(f).collect()}
    flags = {r.flight_number: (r.delay_minutes, r.is_on_time)
             for r in status.flight_delay_flags(f, now).collect()}
    for i, (_, _, _, _, _, sched, actual, st_value, *_rest) in enumerate(rows):
        category, minutes, signed, on_time = _python_rules(st_value, sched, actual, now)
        assert board[f"N{i}"] == (category, minutes), rows[i]
        assert flags[f"N{i}"] == (signed, on_time), rows[i]



def test_day_and_hour_jobs_ignore_the_session_zone(spark, small):
    from contrail.plans import jobs
    names = ["hourly_delay_report", "airline_daily_trend", "daily_airport_flights_approx"]
    in_utc = {n: sorted(map(tuple, getattr(jobs, n)(spark, small).collect()), key=str) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = {n: sorted(map(tuple, getattr(jobs, n)(spark, small).collect()), key=str)
                     for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for n, rows in elsewhere.items():
        assert rows == in_utc[n], n
