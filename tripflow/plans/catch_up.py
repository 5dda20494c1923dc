"""Bringing the processed table up to date from the raw folders.

A date needs loading when no load of it ever succeeded, or when files landed in its folder
after the last one that did.  Everything else stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trips import strip_quotes
from tripflow.operators.runlog import latest_observation
from tripflow.operators.zones import attach_zones, pair_counts
from tripflow.plans.pipeline import process_trips
from tripflow.rules import DAILY_LOAD_JOB, RAW_TRIP_SCHEMA, TripRules
from tripflow.session import checkpoint_root
from tripflow.sources.catalog import add_dates, declare_table, partition_row_counts
from tripflow.sources.files import replace_dates

NEVER_LOADED, LATE_FILES, UP_TO_DATE = "never_loaded", "late_files", "up_to_date"


def last_loads(runs: DataFrame, job_name: str = DAILY_LOAD_JOB) -> DataFrame:
    """Per run date, `last_load`: the start of its latest load that succeeded, as last observed."""
    done = latest_observation(runs.where(F.col("job_name") == job_name)).where(F.col("state") == "SUCCEEDED")
    return done.groupBy("run_date").agg(F.max("started_on").alias("last_load"))


def landed_files(files: DataFrame, manifest: DataFrame, runs: DataFrame) -> DataFrame:
    """Every raw file (`run_date`, `source_file`) with its date's `last_load` and whether it `is_new` since.

    Files that the manifest doesn't list count as landed before every load.  All files of a
    date that was never loaded are new.
    """
    landings = manifest.groupBy(F.col("file_path").alias("source_file")).agg(F.min("landed_at").alias("landed_at"))
    dated = files.select("run_date", "source_file").distinct().join(landings, "source_file", "left")
    later = F.coalesce(F.col("landed_at") > F.col("last_load"), F.lit(False))
    return dated.join(last_loads(runs), "run_date", "left").select(
        "run_date", "source_file", "last_load", (F.col("last_load").isNull() | later).alias("is_new"))


def load_plan(landed: DataFrame) -> DataFrame:
    """One row per run date: why it needs loading, or that it doesn't, its last load and its new files."""
    reason = (F.when(F.col("last_load").isNull(), NEVER_LOADED).when(F.col("new_files") > 0, LATE_FILES)
              .otherwise(UP_TO_DATE))
    # A date has one last load.
    dates = landed.groupBy("run_date").agg(F.max("last_load").alias("last_load"), F.count_if("is_new").alias("new_files"))
    return dates.select("run_date", reason.alias("reason"), "last_load", "new_files")


def catch_up_load(spark: SparkSession, read_dates: Callable[[list], DataFrame], plan: DataFrame, table: str,
                  root: str, rules: TripRules = TripRules()) -> DataFrame:
    """Loads the dates that `plan` asks for into the lasting table `table` over the folder `root`.

    `read_dates` reads the raw rows of a list of run dates.  Only the loaded dates are replaced,
    and they are cataloged after their rows were written, so a failed load changes no listing and
    can be run again; a rerun gives the same table.  A date whose rows are all filtered out ends
    up listed and empty.  Returns the plan with each date's `rows_before` and `rows_after`.
    """
    checkpoint_root(spark)
    plan = plan.checkpoint()
    # One row per run date.
    dates = [row[0] for row in plan.where(F.col("reason") != UP_TO_DATE).select("run_date").collect()]
    declare_table(spark, table, root, process_trips(spark.createDataFrame([], RAW_TRIP_SCHEMA), rules).schema)
    before = partition_row_counts(spark, table).withColumnRenamed("rows", "rows_before").checkpoint()
    if dates:
        replace_dates(process_trips(read_dates(dates), rules), root, dates)
        add_dates(spark, table, dates)
    # Dates that were not loaded keep their rows, so only the loaded ones are counted again.
    loaded = F.col("reason") != UP_TO_DATE
    after = (partition_row_counts(spark, table).where(F.col("run_date").isin(dates))
             .withColumnRenamed("rows", "rows_after").checkpoint())
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    return plan.join(before, "run_date", "left").join(after, "run_date", "left").select(
        *plan.columns, count("rows_before").alias("rows_before"),
        F.when(loaded, count("rows_after")).otherwise(count("rows_before")).alias("rows_after"))


def refresh_matrix(spark: SparkSession, trips_table: str, dates: list, zones: DataFrame, counts_table: str,
                   root: str) -> DataFrame:
    """The trip matrix from counts stored per run date, of which only those of `dates` are counted anew.

    The lasting table `counts_table` over `root` holds trips per run date and zone-id pair.
    Returns the matrix over all stored dates, with each group's `previous_count` from the counts
    as they were.  Zone names come from the current lookup on both sides, so a changed name
    shows without counting trips.  A date that was loaded with fewer trips, or none, counts less.
    """
    checkpoint_root(spark)
    counts = pair_counts(spark.table(trips_table).where(F.col("run_date").isin(dates)), by=("run_date",))
    declare_table(spark, counts_table, root, counts.schema)
    pair, recounted = ("pulocationid", "dolocationid"), F.col("run_date").isin(dates)
    # Dates that keep their counts are summed up here, and not read again after the others were replaced.
    stored = spark.table(counts_table).groupBy(*pair).agg(
        F.sum("trips").alias("previous"), F.sum(F.when(recounted, None).otherwise(F.col("trips"))).alias("trips")).checkpoint()
    if dates:
        replace_dates(counts, root, dates)
        add_dates(spark, counts_table, dates)
    renewed = spark.table(counts_table).where(recounted).groupBy(*pair).agg(F.sum("trips").alias("trips"))
    both = renewed.unionByName(stored, allowMissingColumns=True)
    named = attach_zones(both, zones).groupBy("pickup_zone", "dropoff_zone").agg(
        F.sum("trips").alias("trip_count"), F.coalesce(F.sum("previous"), F.lit(0)).alias("previous_count"))
    return named.where("trip_count > 0").select(
        strip_quotes(F.col("pickup_zone")).alias("pickup_zone"), strip_quotes(F.col("dropoff_zone")).alias("dropoff_zone"),
        "trip_count", "previous_count")
