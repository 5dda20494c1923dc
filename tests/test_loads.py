"""Loads into the processed table, and what they promise about the dates they don't load."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow import jobs
from tripflow.operators.zones import pair_counts
from tripflow.plans import catch_up, pipeline
from tripflow.rules import DAILY_LOAD_JOB, RAW_FILE_SCHEMA, RAW_TRIP_SCHEMA
from tripflow.session import WORK_DIR_CONF, lasting_dir
from tripflow.sources import files
from tripflow.sources.files import InputFormatError, load_run_date


def _rows_per_date(spark) -> dict:
    return {r["run_date"]: r["count"] for r in spark.table(jobs.PROCESSED_TABLE).groupBy("run_date").count().collect()}


def test_daily_load_keeps_other_dates(spark, tiny_dir):
    jobs.backfill_run_dates(spark, tiny_dir)
    before = _rows_per_date(spark)
    assert len(before) > 2
    for run_date in (jobs.DEFAULT_RUN_DATE, jobs.DEFAULT_RUN_DATE, jobs.DEFAULT_RUN_DATE + dt.timedelta(days=1)):
        jobs.daily_load(spark, tiny_dir, run_date)
        assert _rows_per_date(spark) == before


@pytest.fixture
def new_work_folder(spark, tmp_path):
    """Lasting tables start empty within the test."""
    spark.conf.set(WORK_DIR_CONF, str(tmp_path))
    yield
    spark.conf.unset(WORK_DIR_CONF)


def test_daily_loads_add_up_without_a_backfill(spark, tiny_dir, new_work_folder):
    spark.sql(f"DROP TABLE IF EXISTS {jobs.PROCESSED_TABLE}")
    dates = [jobs.DEFAULT_RUN_DATE + dt.timedelta(days=i) for i in range(2)]
    for run_date in dates:
        jobs.daily_load(spark, tiny_dir, run_date)
    assert sorted(_rows_per_date(spark)) == dates
    # A catalog that forgot the table finds the dates that lie in its folder.
    spark.sql(f"DROP TABLE {jobs.PROCESSED_TABLE}")
    jobs.daily_load(spark, tiny_dir, dates[0])
    assert sorted(_rows_per_date(spark)) == dates


def _raw(spark, rows: list[tuple]):
    """Raw trips from (run date, trip id, distance, file)."""
    moment = dt.datetime(2024, 1, 5, 8)
    full = [(trip, 1, moment, moment + dt.timedelta(minutes=9), 1, distance, 7, 8, 1, 12.0, dt.date(2024, 1, day), file)
            for day, trip, distance, file in rows]
    return spark.createDataFrame(full, T.StructType([*RAW_FILE_SCHEMA, *RAW_TRIP_SCHEMA[-2:]]))


def test_catch_up_replaces_only_what_needs_loading(spark, tmp_path, new_work_folder, monkeypatch):
    """Made-up days: 1 was never loaded, 2 got a late file, 3 is up to date, 4 has no valid trip."""
    day = lambda n, hour=1: dt.datetime(2024, 1, n, hour)
    raw = _raw(spark, [(1, 1, 2.0, "a"), (2, 2, 2.0, "b"), (2, 3, 2.0, "late"), (3, 4, 2.0, "c"), (4, 5, 0.0, "d")])
    manifest = spark.createDataFrame([("late", day(2, 9)), ("late", day(2, 9)), ("b", day(2)), ("c", day(3))],
                                     "file_path string, landed_at timestamp_ntz")
    runs = [(f"r{n}", DAILY_LOAD_JOB, day(n).date(), day(n, 2), state, day(n, seen))
            for n, state, seen in [(1, "FAILED", 3), (2, "RUNNING", 2), (2, "SUCCEEDED", 3), (3, "SUCCEEDED", 3)]]
    runs = spark.createDataFrame(runs, "run_id string, job_name string, run_date date, started_on timestamp_ntz, state string, observed_at timestamp_ntz")
    plan = catch_up.load_plan(catch_up.landed_files(raw, manifest, runs))
    for n in range(1, 5):
        raw.where(F.dayofmonth("run_date") == n).drop("run_date").write.parquet(f"{tmp_path}/raw/2024-01-0{n}")
    folder = f"{tmp_path}/table"
    # The table holds an older state of days 2 and 3; a row of day 3 exists only there.
    files.replace_dates(pipeline.process_trips(_raw(spark, [(2, 2, 2.0, "b"), (3, 4, 2.0, "c"), (3, 9, 2.0, "x")])), folder, [])
    spark.sql("DROP TABLE IF EXISTS caught_up")
    read = lambda dates: files.scan_dates(spark, f"{tmp_path}/raw", dates)
    load = lambda: {r["run_date"].day: tuple(r)[1:] for r in catch_up.catch_up_load(spark, read, plan, "caught_up", folder).collect()}
    done = {1: ("never_loaded", None, 1), 2: ("late_files", day(2, 2), 1), 3: ("up_to_date", day(3, 2), 0), 4: ("never_loaded", None, 1)}
    rows = {1: (0, 1), 2: (1, 2), 3: (2, 2), 4: (0, 0)}
    kept, checkpoint = [], type(raw).checkpoint
    with monkeypatch.context() as watch:
        watch.setattr(type(raw), "checkpoint", lambda df: kept.append(df.inputFiles()) or checkpoint(df))
        assert load() == {n: done[n] + rows[n] for n in done}
    # The rows after the load are only counted where something was loaded.
    assert {file.split("/")[-2] for file in kept[-1]} == {f"run_date=2024-01-0{n}" for n in (1, 2, 4)}
    assert load() == {n: done[n] + rows[n][1:] * 2 for n in done}
    assert sorted(r[0] for r in spark.table("caught_up").select("trip_id").collect()) == [1, 2, 3, 4, 9]
    assert [r[0] for r in spark.sql("SHOW PARTITIONS caught_up").collect()] == [f"run_date=2024-01-0{n}" for n in range(1, 5)]

    zones = spark.createDataFrame([(7, '"A"'), (8, "B")], "LocationID int, Zone string")
    matrix = lambda dates: [tuple(r) for r in catch_up.refresh_matrix(spark, "caught_up", dates, zones, "counted", f"{tmp_path}/counts").collect()]
    spark.sql("DROP TABLE IF EXISTS counted")
    every = [dt.date(2024, 1, n) for n in range(1, 5)]
    assert matrix(every) == [("A", "B", 5, 0)] and matrix([every[1]]) == [("A", "B", 5, 5)]
    # Day 2 loses its trips; only that day is counted again.
    files.replace_dates(pipeline.process_trips(_raw(spark, [])), folder, [every[1]])
    spark.catalog.refreshTable("caught_up")
    assert matrix([every[0]]) == [("A", "B", 5, 5)] and matrix([every[1]]) == [("A", "B", 3, 5)]


def test_replacing_dates_computes_each_row_once(spark, tmp_path):
    """Made-up days: 1 gets a repeated row, 2 loses its only one, 3 is left alone, one row has no date."""
    day = lambda n: dt.date(2024, 1, n)
    write = lambda rows, dates: files.replace_dates(rows, f"{tmp_path}/days", dates)
    stored = lambda: sorted((r["trip_id"], r["run_date"]) for r in spark.read.schema("trip_id int, run_date date").parquet(f"{tmp_path}/days").collect())
    write(spark.createDataFrame([(n, day(n)) for n in (1, 2, 3)], "trip_id int, run_date date"), [])
    computed = spark.sparkContext.accumulator(0)
    dated = F.udf(lambda date: computed.add(1) or date, "date").asNondeterministic()
    rows = spark.createDataFrame([(5, day(1)), (5, day(1)), (6, None)], "trip_id int, run_date date")
    write(rows.withColumn("run_date", dated("run_date")), [day(1), day(2), day(2)])
    assert computed.value == 3
    assert stored() == [(3, day(3)), (5, day(1)), (5, day(1)), (6, None)]
    # Rows that turn out to be none only while the write runs.
    write(rows.join(spark.range(9).where("id > 8"), rows["trip_id"] == F.col("id")).drop("id"), [day(1)])
    assert stored() == [(3, day(3)), (6, None)]


def test_refreshed_matrix_reads_only_the_counts_that_changed(spark, tmp_path):
    """Made-up trips, one of them repeated and one without a run date, whose counts are stored for all dates first."""
    trips = [(1, 7, 8), (1, 7, 8), (2, 7, 8), (2, 8, None), (3, 8, 7), (None, 7, 8)]
    trips = spark.createDataFrame([(day and dt.date(2024, 1, day), *ids) for day, *ids in trips], "run_date date, pulocationid int, dolocationid int")
    zones = spark.createDataFrame([(7, "A"), (8, "B"), (8, "C")], "LocationID int, Zone string")
    spark.sql("DROP TABLE IF EXISTS followed")
    files.replace_dates(pair_counts(trips, by=("run_date",)), f"{tmp_path}/counts", [])
    trips.where("run_date <> DATE'2024-01-02'").createOrReplaceTempView("fewer_trips")
    refresh = lambda *days: catch_up.refresh_matrix(spark, "fewer_trips", [dt.date(2024, 1, n) for n in days], zones, "followed", f"{tmp_path}/counts")
    rows = lambda matrix: sorted(map(tuple, matrix.collect()), key=str)
    before = [("A", "B", 4, 4), ("A", "C", 4, 4), ("B", "A", 1, 1), ("B", None, 1, 1), ("C", "A", 1, 1), ("C", None, 1, 1)]
    assert rows(refresh()) == before
    unchanged = refresh(1)
    assert {file.split("/")[-2] for file in unchanged.inputFiles() if "/counts/" in file} == {"run_date=2024-01-01"}
    assert rows(unchanged) == before
    # Day 2 has no trips any more.
    assert rows(refresh(1, 2)) == [("A", "B", 3, 4), ("A", "C", 3, 4), ("B", "A", 1, 1), ("C", "A", 1, 1)]


def test_a_backfill_without_valid_trips_lists_empty_dates(spark, tmp_path):
    raw = _raw(spark, [(1, 1, 0.0, "a"), (2, 2, 0.0, "b")])
    spark.sql("DROP TABLE IF EXISTS all_filtered")
    counts = pipeline.backfill_run_dates(spark, raw, f"{tmp_path}/all", "all_filtered")
    assert sorted(map(tuple, counts.collect())) == [(dt.date(2024, 1, n), 1, 0, 1, 0) for n in (1, 2)]
    assert spark.table("all_filtered").count() == 0 and spark.sql("SHOW PARTITIONS all_filtered").count() == 2
    assert pipeline.write_by_pickup_date(pipeline.process_trips(raw), f"{tmp_path}/by_date").collect() == []
    spark.sql("DROP TABLE all_filtered")
    schema = pipeline.process_trips(raw).schema
    assert pipeline.catalog_partitions(spark, f"{tmp_path}/by_date", "all_filtered", schema).collect() == []


def test_view_of_trips_with_zones_lasts_and_follows_loads(spark, tiny_dir, new_work_folder):
    jobs.trips_with_zones(spark, tiny_dir)
    seen = lambda: spark.newSession().table("trips_with_zones").count()
    before = seen()
    files.replace_dates(jobs.processed_trips(spark, tiny_dir).limit(0), lasting_dir(spark, jobs.PROCESSED_TABLE), [jobs.DEFAULT_RUN_DATE])
    without = seen()
    jobs.daily_load(spark, tiny_dir)
    assert without < before == seen() == spark.table("trips_with_zones").count()


def test_csv_values_must_parse_even_if_unused(spark, tmp_path):
    schema = T.StructType([T.StructField("trip_id", T.LongType()), T.StructField("trip_distance", T.DoubleType())])
    day = tmp_path / "2024-01-05"
    day.mkdir()
    (day / "a.csv").write_text("trip_id,trip_distance\n1,2.5\n2,\n")
    assert files.scan_daily_csv(spark, str(tmp_path), dt.date(2024, 1, 5), schema).count() == 2
    (day / "b.csv").write_text("trip_id,trip_distance\n3,oops\n")
    bad = files.scan_daily_csv(spark, str(tmp_path), dt.date(2024, 1, 5), schema)
    for frame in (bad, bad.select("trip_id")):
        with pytest.raises(Exception, match="MALFORMED|oops"):
            frame.count()


@pytest.mark.parametrize("broken", ["lacks a column", "has another type"])
def test_one_file_that_breaks_the_contract_is_reported(spark, tiny_dir, tmp_path, broken):
    trips = jobs.raw_trips(spark, tiny_dir).select(*RAW_FILE_SCHEMA.names).limit(10)
    folder = f"{tmp_path}/{jobs.DEFAULT_RUN_DATE}"
    # Integers that Spark widens keep to the contract.
    trips.withColumn("payment_type", F.col("payment_type").cast("int")).coalesce(1).write.parquet(folder)
    assert load_run_date(spark, str(tmp_path), jobs.DEFAULT_RUN_DATE).count() == 10
    other = (trips.drop("total_amount") if broken == "lacks a column"
             else trips.withColumn("total_amount", F.col("total_amount").cast("long")))
    other.coalesce(1).write.mode("append").parquet(folder)
    with pytest.raises(InputFormatError, match="1 files .*total_amount"):
        load_run_date(spark, str(tmp_path), jobs.DEFAULT_RUN_DATE)
