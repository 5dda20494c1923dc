"""Queries that SQL cannot state directly, checked against brute-force answers.

The test tables are small, so each check pulls the processed trips or the run
log into pandas and computes the exact answer there: a dense power iteration
for the flow rank, numpy least squares for the fare model, exact counts for
the sketches, and row-by-row scans for the run-log reports.  Streaming jobs
must end with the same rows as their batch counterparts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tripflow import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def trip_set(request, spark, data_root) -> tuple[str, pd.DataFrame]:
    """A table folder and its processed trips, for the small tables and the odd copy."""
    folder = str(data_root / request.param)
    return folder, jobs.process_trips(spark, folder).toPandas()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def run_log(request, spark, data_root) -> tuple[str, pd.DataFrame]:
    """A table folder and its run log, for the small tables and the odd copy."""
    folder = str(data_root / request.param)
    return folder, jobs.table(spark, folder, "job_runs").toPandas()


def test_zone_flow_rank_matches_dense_power_iteration(spark, trip_set):
    folder, processed = trip_set
    trips = processed.dropna(subset=["pulocationid", "dolocationid"])
    nodes = np.array(sorted(set(trips.pulocationid.astype(int)) | set(trips.dolocationid.astype(int))))
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in zip(trips.pulocationid.astype(int), trips.dolocationid.astype(int)):
        w[index[u], index[v]] += 1
    out = w.sum(axis=1)
    dangling = out == 0
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        nxt = 0.15 / n + 0.85 * (r @ p + r[dangling].sum() / n)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = jobs.zone_flow_rank(spark, folder).toPandas().set_index("location_id")["rank"]
    assert sorted(got.index) == list(nodes)
    assert math.isclose(got.sum(), 1.0, rel_tol=1e-9)
    for v, expected in zip(nodes, r):
        assert math.isclose(got[v], expected, rel_tol=1e-6), (v, got[v], expected)


def test_fare_regression_matches_least_squares(spark, trip_set):
    folder, processed = trip_set
    x = np.column_stack([np.ones(len(processed)), processed.trip_distance, processed.trip_duration])
    y = processed.total_amount.to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    rmse = math.sqrt(np.mean((y - x @ beta) ** 2))
    row = jobs.fare_regression(spark, folder).first()
    assert row.n == len(processed)
    for got, expected in zip([row.intercept, row.b_distance, row.b_duration, row.rmse], [*beta, rmse]):
        assert math.isclose(got, expected, rel_tol=1e-6, abs_tol=1e-9)


def test_heavy_routes_bounds(spark, trip_set):
    folder, processed = trip_set
    trips = processed.dropna(subset=["pulocationid", "dolocationid"])
    n = len(trips)
    exact = trips.groupby(["pulocationid", "dolocationid"]).size()
    got = jobs.approx_heavy_routes(spark, folder).toPandas()
    found = {(r.pulocationid, r.dolocationid): r.trips for r in got.itertuples()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in found
    for key, approx in found.items():
        assert exact[key] >= 0.005 * n
        assert exact[key] <= approx <= exact[key] + 0.001 * n


def test_distinct_routes_daily_within_five_percent(spark, trip_set):
    folder, processed = trip_set
    trips = processed.dropna(subset=["pulocationid", "dolocationid"])
    exact = trips.groupby("pickup_date").agg(
        trips=("pulocationid", "size"),
        routes=("pulocationid", lambda s: len(set(zip(s, trips.loc[s.index, "dolocationid"])))))
    got = jobs.approx_distinct_routes_daily(spark, folder).toPandas().set_index("pickup_date")
    assert sorted(got.index) == sorted(exact.index)
    for day, row in exact.iterrows():
        assert got.loc[day, "trips"] == row.trips
        assert abs(got.loc[day, "routes"] - row.routes) <= 0.05 * row.routes


def test_duration_quantiles_rank_error(spark, trip_set):
    folder, processed = trip_set
    got = jobs.approx_duration_quantiles(spark, folder).toPandas().set_index("trip_category")
    for category, group in processed.groupby("trip_category"):
        values = np.sort(group.trip_duration.to_numpy())
        n = len(values)
        assert got.loc[category, "n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            reported = got.loc[category, col]
            ranks = np.nonzero(values == reported)[0] + 1
            assert len(ranks), (category, col, reported)
            target = math.ceil(q * n)
            assert np.abs(ranks - target).min() <= 0.01 * n


def _current_runs(runs: pd.DataFrame) -> pd.DataFrame:
    latest = runs.sort_values(["run_id", "observed_at"]).groupby("run_id").tail(1)
    return latest.reset_index(drop=True)


def test_latest_run_brute_force(spark, run_log):
    folder, runs = run_log
    current = _current_runs(runs)
    expected = {}
    for job, group in current.groupby("job_name"):
        top = group.sort_values(["started_on", "run_id"]).iloc[-1]
        expected[job] = (top.run_id, top.state, top.state == "RUNNING")
    got = jobs.latest_run(spark, folder).toPandas()
    assert len(got) == len(expected)
    for row in got.itertuples():
        assert expected[row.job_name] == (row.run_id, row.state, bool(row.is_running))


def test_failure_streaks_brute_force(spark, run_log):
    folder, runs = run_log
    current = _current_runs(runs)
    finished = current[~current.state.isin(["RUNNING", "STARTING"])]
    expected = {}
    for job, group in finished.groupby("job_name"):
        best, start, end, length, first = 0, None, None, 0, None
        for run in group.sort_values(["started_on", "run_id"]).itertuples():
            if run.state == "SUCCEEDED":
                length = 0
                continue
            length += 1
            first = run.started_on if length == 1 else first
            if length > best:
                best, start, end = length, first, run.started_on
        expected[job] = (best, start, end)
    got = jobs.failure_streaks(spark, folder).toPandas()
    assert len(got) == len(expected)
    for row in got.itertuples():
        best, start, end = expected[row.job_name]
        assert row.longest_streak == best
        if best:
            assert pd.Timestamp(row.streak_start) == pd.Timestamp(start)
            assert pd.Timestamp(row.streak_end) == pd.Timestamp(end)
        else:
            assert pd.isna(row.streak_start) and pd.isna(row.streak_end)


def _sorted_rows(df) -> list[tuple]:
    return sorted((tuple("" if pd.isna(v) else str(v) for v in r)
                   for r in df.toPandas().itertuples(index=False, name=None)))


@pytest.mark.parametrize("stream, batch", [
    ("streaming_trip_matrix", "trip_matrix"),
    ("streaming_latest_run", "latest_run"),
    ("streaming_decode_alerts", "decode_alerts"),
])
def test_stream_ends_like_batch(spark, small_dir, stream, batch):
    got = getattr(jobs, stream)(spark, small_dir)
    expected = getattr(jobs, batch)(spark, small_dir)
    assert got.columns == expected.columns
    assert _sorted_rows(got) == _sorted_rows(expected)


def test_stream_audit_counts_match_cleaning(spark, small_dir):
    audit = jobs.streaming_run_date_audit(spark, small_dir).toPandas()
    whole = jobs.cleaning_audit(spark, small_dir).first()
    assert audit.initial_count.sum() == whole.initial_count
    assert audit.final_count.sum() == whole.final_count
    assert audit.written_count.sum() == whole.written_count


def test_binned_auc_matches_pair_count(spark):
    from tripflow.operators.models import binned_auc

    rng = np.random.default_rng(3)
    scores = np.round(rng.random(400), 3)
    labels = (rng.random(400) < scores).astype(int)
    pos, neg = scores[labels == 1], scores[labels == 0]
    exact = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)], "p double, label int")
    assert math.isclose(binned_auc(df, "p", "label", bins=1000), exact, abs_tol=1e-9)
