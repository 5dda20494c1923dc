"""Batches that are published only if they are large enough, and a stream that lets each trip in once."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import jobs
from tripflow.plans.pipeline import process_trips
from tripflow.plans.publishing import judge_batches, publish_checked_batches
from tripflow.rules import RAW_TRIP_SCHEMA
from tripflow.streaming.trips_once import streaming_trips_once

DAY = dt.date(2024, 2, 1)
FILE_SCHEMA = T.StructType([f for f in RAW_TRIP_SCHEMA.fields if f.name != "run_date"])


def _days(sizes) -> dict:
    return {DAY + dt.timedelta(days=i): n for i, n in enumerate(sizes)}


def test_held_batches_do_not_lower_expectations():
    found = judge_batches(_days([0, 100, 49, 50, 30, 37, 38]))
    assert [(d[2], d[3]) for d in found] == [
        (None, "held"), (None, "published"), (100.0, "held"), (100.0, "published"), (75.0, "held"),
        (75.0, "held"), (75.0, "published")]
    assert judge_batches({}) == []


def test_only_the_last_batches_count():
    assert judge_batches(_days([1000, *[500] * 3, *[250] * 4, 125]), batches=3)[-1][2:] == (250.0, "published")


@pytest.fixture(scope="module")
def kept_trip(spark, tiny_dir):
    """One raw trip that the cleaning keeps; the tests repeat it under other ids and dates."""
    raw = jobs.raw_trips(spark, tiny_dir)
    trip = process_trips(raw).select("trip_id", "run_date").first()
    return raw.where((F.col("trip_id") == trip.trip_id) & (F.col("run_date") == trip.run_date)).limit(1).cache()


def _trips(spark, kept_trip, rows):
    own = spark.createDataFrame(rows, "trip_id bigint, run_date date, source_file string, total_amount double")
    return own.join(F.broadcast(kept_trip.drop(*own.columns)), F.lit(True)).select(*[f.name for f in RAW_TRIP_SCHEMA.fields])


def test_readers_see_only_published_batches(spark, kept_trip, tmp_path):
    sizes = _days([10, 3, 8])
    raw = _trips(spark, kept_trip, [(i, day, "f", 9.0) for day, n in sizes.items() for i in range(n)])
    dropped = _trips(spark, kept_trip, [(1, DAY + dt.timedelta(days=3), "f", None)])
    for _ in range(2):
        found = publish_checked_batches(spark, raw.union(dropped), str(tmp_path), "size_checked")
        assert [r["status"] for r in found.orderBy("run_date").collect()] == ["published", "held", "published", "held"]
        rows = {name: {r["run_date"]: r["count"] for r in spark.table(name).groupBy("run_date").count().collect()}
                for name in ("size_checked", "size_checked_held")}
        days = list(sizes)
        assert rows == {"size_checked": {days[0]: 10, days[2]: 8}, "size_checked_held": {days[1]: 3}}
    # A batch that was published and is now too small disappears from the table.
    publish_checked_batches(spark, raw.where((F.col("run_date") != days[2]) | (F.col("trip_id") < 2)), str(tmp_path), "size_checked")
    assert {r["run_date"] for r in spark.table("size_checked").select("run_date").distinct().collect()} == {days[0]}


def _passing(files, limit=7):
    """Row by row: which (trip, date, amount) pass."""
    last, passed = {}, []
    for day, name, rows in sorted(files):
        for trip, amount in rows:
            if trip not in last or (day - last[trip]).days > limit:
                last[trip] = day
                passed.append((trip, day, amount))
    return sorted(passed)


def test_each_trip_enters_once_however_files_are_grouped(spark, kept_trip, tmp_path):
    draw = random.Random(5)
    files = [(DAY + dt.timedelta(days=day), f"file-{day}-{i}", [(trip, float(day * 10 + i + 1)) for trip in draw.sample(range(12), 5)])
             for day in (0, 3, 7, 8, 15, 16, 24) for i in range(2)]
    # A copy of a whole row in the same file.
    files[0][2].append(files[0][2][0])
    expected = _passing(files)
    assert len({trip for trip, _, _ in expected}) < len(expected) < 5 * len(files)

    def run(name, groups, max_files=None):
        base = tmp_path / name
        for group in groups:
            for day, file, rows in group:
                (_trips(spark, kept_trip, [(t, day, file, amount) for t, amount in rows]).drop("run_date").coalesce(1)
                 .write.mode("append").parquet(f"{base}/raw/run_date={day}"))
            out = streaming_trips_once(spark, f"{base}/raw", FILE_SCHEMA, f"{base}/out", f"{base}/memory", f"{base}/checkpoint",
                                       max_files=max_files)
        assert out.columns == process_trips(kept_trip).columns
        return sorted((r["trip_id"], r["run_date"], r["total_amount"]) for r in out.collect()), base

    together, _ = run("together", [files])
    apart, base = run("apart", [files[:5], files[5:9], [], files[9:]], max_files=2)
    assert together == apart == expected
    # Trips are forgotten once their limit has run out.
    newest = max(day for _, day, _ in expected)
    kept = [spark.read.parquet(str(p)) for p in (base / "memory").iterdir()]
    # Within one run date, the later of the two tables knows more trips.
    latest = max(kept, key=lambda df: tuple(df.agg(F.max("last_passed"), F.count("*")).first()))
    assert {r["trip_id"] for r in latest.collect()} == {t for t, day, _ in expected if (newest - day).days <= 7}


def test_memory_follows_the_newest_run_date(spark, kept_trip, tmp_path, monkeypatch):
    """Made-up landings, in turn: in order, late, redelivered only, without valid trips, in order again."""
    landings = [(0, [1, 2]), (10, [3, 3]), (2, [1, 4]), (10, [3]), (11, []), (17, [5])]
    known = [{1: 0, 2: 0}, {3: 10}, {3: 10}, {3: 10}, {3: 10}, {3: 10, 5: 17}]
    looked_up, first = [], type(kept_trip).first
    monkeypatch.setattr(type(kept_trip), "first", lambda df: looked_up.extend(df.inputFiles()) or first(df))
    for batch, (day, trips) in enumerate(landings):
        date = DAY + dt.timedelta(days=day)
        rows = _trips(spark, kept_trip, [(trip, date, f"file-{batch}", 9.0) for trip in trips or [6]]).drop("run_date")
        rows = rows if trips else rows.withColumn("trip_distance", F.lit(0.0))
        rows.write.mode("append").parquet(f"{tmp_path}/raw/run_date={date}")
        out = streaming_trips_once(spark, f"{tmp_path}/raw", FILE_SCHEMA, f"{tmp_path}/out", f"{tmp_path}/memory", f"{tmp_path}/checkpoint")
        memory = spark.read.parquet(f"{tmp_path}/memory/{batch % 2}").collect()
        assert {r["trip_id"]: (r["last_passed"] - DAY).days for r in memory} == known[batch]
    assert sorted((r["trip_id"], (r["run_date"] - DAY).days) for r in out.collect()) == [(1, 0), (1, 2), (2, 0), (3, 10), (4, 2), (5, 17)]
    # The newest date is known from writing the trips, which are not read again for it.
    assert looked_up and not [file for file in looked_up if "/out/" in file]
