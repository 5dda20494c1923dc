"""Operators on small rows built by each test, odd rows included.

Each case states the expected rows by hand: duration truncation and rounding,
the NULL and NaN rules, category bounds, zero-duration cost, zone-name quirks,
notification decoding and latest-run tie breaks.
"""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from tripflow.operators import runlog
from tripflow.operators.zones import trip_matrix
from tripflow.plans.pipeline import process_trips
from tripflow.rules import RAW_TRIP_SCHEMA, ZONE_SCHEMA

NAN = float("nan")
DAY = dt.date(2024, 2, 1)


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-02-01 {text}")


def _trip(trip_id, pickup, dropoff, distance=1.0, amount=10.0, vendor=1, passengers=1, pu=1, do=2,
          run_date=DAY):
    values = {f.name: None for f in RAW_TRIP_SCHEMA.fields}
    values.update(trip_id=trip_id, VendorID=vendor, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=dropoff,
                  passenger_count=passengers, trip_distance=distance, PULocationID=pu, DOLocationID=do,
                  payment_type=1, total_amount=amount, run_date=run_date, source_file="f.parquet")
    return tuple(values[f.name] for f in RAW_TRIP_SCHEMA.fields)


@pytest.fixture(scope="module")
def processed_rows(spark):
    rows = [
        _trip(1, _ts("00:00:00.999"), _ts("00:01:00.000")),          # ends truncated first: 1.00 minute
        _trip(2, _ts("00:00:00"), _ts("00:00:01")),                   # 1/60 minute rounds to 0.02
        _trip(3, _ts("00:10:00"), _ts("00:05:00")),                   # negative duration is kept
        _trip(4, _ts("00:00:00"), _ts("00:00:00.5")),                 # zero duration, no cost per minute
        _trip(5, _ts("00:00:00"), _ts("00:10:00")),                   # exactly 10 minutes: Short
        _trip(6, _ts("00:00:00"), _ts("00:10:01")),                   # just over 10: Medium
        _trip(7, _ts("00:00:00"), _ts("00:30:00")),                   # exactly 30: Medium
        _trip(8, _ts("00:00:00"), _ts("00:30:01")),                   # just over 30: Long
        _trip(9, _ts("00:00:00"), _ts("00:05:00"), distance=0.0),     # zero distance: dropped
        _trip(10, _ts("00:00:00"), _ts("00:05:00"), distance=None),   # NULL distance: dropped
        _trip(11, _ts("00:00:00"), _ts("00:05:00"), distance=NAN),    # NaN distance: dropped as incomplete
        _trip(12, _ts("00:00:00"), _ts("00:05:00"), amount=NAN),      # NaN amount: dropped
        _trip(13, _ts("00:00:00"), None),                             # no dropoff: no duration, dropped
        _trip(14, _ts("00:00:00"), _ts("00:05:00"), vendor=None),     # NULL vendor: dropped
        _trip(15, dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1, 0, 5)),  # before the quarter
        _trip(16, dt.datetime(2024, 3, 31, 23, 59, 59), dt.datetime(2024, 4, 1, 0, 5)),   # last second inside
        _trip(17, dt.datetime(2024, 4, 1, 0, 0, 0), dt.datetime(2024, 4, 1, 0, 5)),       # first second after
    ]
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    return {r.trip_id: r for r in process_trips(raw).collect()}


def test_rows_kept_and_dropped(processed_rows):
    assert sorted(processed_rows) == [1, 2, 3, 4, 5, 6, 7, 8, 16]


def test_duration_truncates_then_rounds(processed_rows):
    assert processed_rows[1].trip_duration == 1.0
    assert processed_rows[2].trip_duration == 0.02
    assert processed_rows[3].trip_duration == -5.0
    assert processed_rows[4].trip_duration == 0.0


def test_zero_duration_has_no_cost_per_minute(processed_rows):
    assert processed_rows[4].cost_per_minute is None
    assert math.isclose(processed_rows[5].cost_per_minute, 1.0)
    assert math.isclose(processed_rows[5].cost_per_km, 10.0)


def test_category_bounds(processed_rows):
    assert [processed_rows[i].trip_category for i in (5, 6, 7, 8, 3)] == ["Short", "Medium", "Medium", "Long", "Short"]


def test_calendar_parts(processed_rows):
    last = processed_rows[16]
    assert (last.pickup_date, last.pickup_hour, last.pickup_month) == (dt.date(2024, 3, 31), 23, 3)


def test_trip_matrix_keeps_quoted_and_bare_names_apart(spark):
    zones = spark.createDataFrame([(1, "Queens", '"JFK"', "Airports"), (2, "Queens", "JFK", "Airports"),
                                   (3, "Bronx", None, "Boro Zone"), (4, "Bronx", "Dup", "Boro Zone"),
                                   (4, "Bronx", "Dup", "Boro Zone")], ZONE_SCHEMA)
    trips = spark.createDataFrame([(1, 3), (2, 3), (4, 1), (99, 1), (None, 2)], "pulocationid int, dolocationid int")
    rows = sorted(tuple(r) for r in trip_matrix(trips, zones).fillna("<null>").collect())
    # Quoted and bare spellings group apart and print alike; id 4 is listed twice,
    # so its trip counts twice; unknown and NULL ids both give NULL names.
    assert rows == sorted([("JFK", "<null>", 1), ("JFK", "<null>", 1), ("Dup", "JFK", 2),
                           ("<null>", "JFK", 1), ("<null>", "JFK", 1)])
    merged = sorted(tuple(r) for r in trip_matrix(trips, zones, merge_quoted=True).fillna("<null>").collect())
    assert merged == sorted([("JFK", "<null>", 2), ("Dup", "JFK", 2), ("<null>", "JFK", 2)])


def test_decode_alerts_statuses(spark):
    def envelope(message: str) -> str:
        return json.dumps({"Records": [{"Sns": {"MessageId": "m", "Message": message}}]})

    # Made-up notification envelopes for the test.
    cases = [
        (1, envelope('{"AlarmName": "trip-etl-failure", "AlarmDescription": "crawler timed out"}'),
         "trip-etl-failure", "crawler timed out", "object"),
        (2, envelope('{"AlarmName": null, "Reason": "no input"}'), None, "no input", "object"),
        (3, envelope('{"Other": 1}'), "Unknown", "Unknown", "object"),
        (4, envelope("Job failed: disk full"), "Unknown", "Unknown", "text"),
        (5, envelope('{"AlarmName": "cut'), "Unknown", "Unknown", "text"),
        (6, envelope("[1, 2]"), None, None, "non_object"),
        (7, "not json at all", None, None, "bad_envelope"),
        (8, '{"Records": []}', None, None, "bad_envelope"),
    ]
    alerts = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), f"m{i}", env) for i, env, *_ in cases],
        "alert_id bigint, received_at timestamp_ntz, message_id string, envelope string")
    got = {r.alert_id: (r.alarm_name, r.reason, r.status) for r in runlog.decode_alerts(alerts).collect()}
    assert got == {i: (name, reason, status) for i, _, name, reason, status in cases}


def test_latest_run_ties_go_to_greatest_run_id(spark):
    start = dt.datetime(2024, 1, 1, 1)
    runs = spark.createDataFrame([
        ("r1", "etl", start, "SUCCEEDED", start + dt.timedelta(minutes=5)),
        ("r2", "etl", start, "STARTING", start + dt.timedelta(minutes=1)),
        ("r2", "etl", start, "RUNNING", start + dt.timedelta(minutes=2)),
        ("r2", "etl", start, "RUNNING", start + dt.timedelta(minutes=2)),   # a repeated observation
        ("r0", "other", start, "STARTING", start),
    ], "run_id string, job_name string, started_on timestamp_ntz, state string, observed_at timestamp_ntz")
    got = {r.job_name: (r.run_id, r.state, r.is_running) for r in runlog.latest_run(runs).collect()}
    assert got == {"etl": ("r2", "RUNNING", True), "other": ("r0", "STARTING", False)}


def test_alert_run_match_across_partitions(spark):
    """The ordered scan against a row-by-row search: a busy instant spread over
    partitions, alerts before any run, a run started at an alert's arrival, tied
    start times, a run observed twice, another job and an alert without arrival."""
    t0 = dt.datetime(2024, 1, 1)
    sec = dt.timedelta(seconds=1)
    runs = [
        ("r05", "trip_etl_daily", t0 + 100 * sec, "FAILED", t0 + 101 * sec),
        ("r10", "trip_etl_daily", t0 + 100 * sec, "SUCCEEDED", t0 + 102 * sec),   # tie: greater run_id wins
        ("r20", "trip_etl_daily", t0 + 500 * sec, "STARTING", t0 + 500 * sec),
        ("r20", "trip_etl_daily", t0 + 500 * sec, "RUNNING", t0 + 600 * sec),     # later observation wins
        ("r30", "trip_etl_daily", t0 + 3000 * sec, "SUCCEEDED", t0 + 3100 * sec),
        ("x99", "other_job", t0 + 200 * sec, "FAILED", t0 + 200 * sec),
    ]
    alerts = [(i, "trip-etl-failure", t0 + (i // 3) * sec) for i in range(4000)]
    alerts += [(5000 + i, "trip-etl-failure", t0 + 700 * sec) for i in range(1500)]   # one busy instant
    alerts += [(9000, "trip-etl-late", t0 + 3000 * sec), (9001, "trip-etl-late", None),
               (9002, "other-alarm", t0 + 900 * sec)]
    runs_df = spark.createDataFrame(
        runs, "run_id string, job_name string, started_on timestamp_ntz, state string, observed_at timestamp_ntz")
    alerts_df = spark.createDataFrame(alerts, "alert_id bigint, alarm_name string, received_at timestamp_ntz")
    got = {r.alert_id: (r.run_id, r.run_state, r.lag_s)
           for r in runlog.alert_run_match(alerts_df, runs_df).collect()}

    latest = {}
    for run_id, job, started, state, seen in runs:
        if job == "trip_etl_daily" and (run_id not in latest or seen > latest[run_id][2]):
            latest[run_id] = (started, state, seen)
    want = {}
    for alert_id, name, received in alerts:
        if not name.startswith("trip-etl"):
            continue
        before = [(s, rid, st) for rid, (s, st, _) in latest.items() if received is not None and s <= received]
        if before:
            s, rid, st = max(before)
            want[alert_id] = (rid, st, int((received - s).total_seconds()))
        else:
            want[alert_id] = (None, None, None)
    assert got == want
    assert got[9000] == ("r30", "SUCCEEDED", 0) and got[0] == (None, None, None)


def test_failure_streaks_across_ranges(spark):
    """One busy hour of one job spread over several ranges, with streaks that
    cross range boundaries, against a row-by-row count."""
    t0 = dt.datetime(2024, 1, 1, 3)
    runs, want = [], {}
    for job, n, period in [("busy", 4000, 7), ("quiet", 40, 3)]:
        best = length = 0
        start = end = first = None
        for i in range(n):
            started = t0 + dt.timedelta(milliseconds=i)
            state = "SUCCEEDED" if i % period == 0 or (job == "busy" and i % 1000 == 999) else "FAILED"
            if job == "busy" and 1500 <= i < 2600:
                state = "FAILED"          # one long streak in the middle of the hour
            runs.append((f"{job}-{i:05d}", job, started, state, started))
            if state == "SUCCEEDED":
                length = 0
                continue
            length += 1
            first = started if length == 1 else first
            if length > best:
                best, start, end = length, first, started
        want[job] = (best, start, end)
    runs.append(("busy-late", "busy", t0, "RUNNING", t0))   # unfinished, not counted
    df = spark.createDataFrame(
        runs, "run_id string, job_name string, started_on timestamp_ntz, state string, observed_at timestamp_ntz")
    got = {r.job_name: (r.longest_streak, r.streak_start, r.streak_end)
           for r in runlog.failure_streaks(df).collect()}
    assert got == want
    assert got["busy"][0] == 1105          # runs 1499 to 2603: between the successes at 1498 and 2604
