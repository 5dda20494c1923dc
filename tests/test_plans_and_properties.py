"""Physical plans of the core queries, and properties over generated inputs.

Processing is narrow (no exchange, no Python evaluation), the trip matrix has
two broadcast lookups and one exchange, counts are preserved when lookup keys
are unique, and the result does not depend on how the input is partitioned.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow import jobs
from tripflow.operators.zones import trip_matrix
from tripflow.plans.pipeline import process_trips
from tripflow.rules import RAW_TRIP_SCHEMA, ZONE_SCHEMA


def _plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_processing_is_one_narrow_stage(spark, small_dir):
    plan = _plan(jobs.process_trips(spark, small_dir))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(trip_distance)" in plan
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in plan


def test_trip_matrix_names_only_counted_pairs(spark, small_dir):
    """Trips are counted before their only shuffle; names are joined to the counts and summed again."""
    plan = _plan(jobs.trip_matrix(spark, small_dir), "simple")
    assert plan.count("BroadcastHashJoin") >= 2
    assert plan.count("Exchange hashpartitioning") == 2
    assert plan.index("partial_sum") < plan.rindex("BroadcastHashJoin") < plan.index("partial_count")


ids = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(ids, ids), max_size=30))
def test_matrix_counts_sum_to_trips_with_unique_lookup(spark, pairs):
    zones = spark.createDataFrame([(i, "B", f"Z{i % 4}", "S") for i in range(1, 5)], ZONE_SCHEMA)
    trips = spark.createDataFrame(pairs, "pulocationid int, dolocationid int")
    total = sum(r.trip_count for r in trip_matrix(trips, zones).collect())
    assert total == len(pairs)


minutes = st.integers(min_value=-30, max_value=90)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(minutes, st.sampled_from([0.0, 1.5, float("nan")]), st.sampled_from([None, 1, 2])),
                min_size=1, max_size=25),
       st.integers(min_value=1, max_value=7))
def test_processing_ignores_partitioning(spark, trips, parts):
    start = dt.datetime(2024, 2, 1, 8)
    names = [f.name for f in RAW_TRIP_SCHEMA.fields]
    rows = []
    for i, (length, distance, vendor) in enumerate(trips):
        values = dict.fromkeys(names)
        values.update(trip_id=i, VendorID=vendor, tpep_pickup_datetime=start,
                      tpep_dropoff_datetime=start + dt.timedelta(minutes=length), passenger_count=1,
                      trip_distance=distance, total_amount=12.5, run_date=dt.date(2024, 2, 1))
        rows.append(tuple(values[n] for n in names))
    raw = spark.createDataFrame(rows, RAW_TRIP_SCHEMA)
    whole = sorted(map(tuple, process_trips(raw.coalesce(1)).collect()), key=str)
    spread = sorted(map(tuple, process_trips(raw.repartition(parts)).collect()), key=str)
    assert whole == spread
