"""A trip stream without redeliveries, whose memory of past trips expires.

Spark's own streaming deduplication forgets at the end of a micro-batch, so its result depends on
how files are grouped.  Here a trip is judged by run dates alone, and the memory is a table
that each micro-batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.plans.pipeline import process_trips
from tripflow.rules import TripRules
from tripflow.streaming.jobs import _run, raw_file_stream

PASSED_SCHEMA = "trip_id bigint, last_passed date"


def first_deliveries(trips: DataFrame, passed: DataFrame, limit_days: int = 7) -> DataFrame:
    """The rows of `trips` that are no redelivery, in order of `run_date` and `source_file`.

    A row passes if its trip has not passed before, or last did so more than `limit_days` before
    the row's run date.  `passed` holds the `last_passed` date of trips of earlier batches.
    """
    values = [c for c in trips.columns if c not in ("trip_id", "run_date", "source_file")]
    # Only one row per trip and run date can pass.  Taking it first keeps what is gathered
    # for a trip to one row per run date, however often it was delivered.
    daily = trips.groupBy("trip_id", "run_date").agg(F.min(F.struct("source_file", *values)).alias("row"))
    deliveries = daily.groupBy("trip_id").agg(F.sort_array(F.collect_list(F.struct("run_date", "row"))).alias("all"))

    def judge(state, delivery):
        is_new = state["last"].isNull() | (F.date_diff(delivery["run_date"], state["last"]) > limit_days)
        taken = F.struct(delivery["run_date"].alias("last"), F.concat(state["kept"], F.array(delivery)).alias("kept"))
        return F.when(is_new, taken).otherwise(state)

    nothing = F.struct(F.col("last_passed").alias("last"), F.filter("all", lambda _: F.lit(False)).alias("kept"))
    judged = deliveries.join(passed, "trip_id", "left").select("trip_id", F.aggregate("all", nothing, judge)["kept"].alias("kept"))
    return judged.select("trip_id", F.inline("kept")).select("trip_id", "run_date", "row.*").select(*trips.columns)


def streaming_trips_once(spark: SparkSession, raw_root: str, schema: T.StructType, out: str, memory: str, checkpoint: str,
                         limit_days: int = 7, rules: TripRules = TripRules(), max_files: int | None = None) -> DataFrame:
    """Processes newly landed raw files so that each trip enters `out` once within `limit_days`.

    Files are expected to land in order of run date; one that lands later than that may find its
    trips forgotten.  `memory` holds one row per trip that passed within the limit before the newest
    run date.  A micro-batch that is repeated after a failure replaces its own output and starts
    from the memory that the batch before it left.  Returns the whole output table.
    """
    columns = process_trips(spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("run_date", T.DateType())])), rules)

    def add(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"{out}/batch_id={batch_id}"
        # Batches take turns at two tables, so the one that a batch reads outlives its failure.
        passed = (session.read.schema(PASSED_SCHEMA).parquet(f"{memory}/{(batch_id - 1) % 2}") if batch_id
                  else session.createDataFrame([], PASSED_SCHEMA))
        written = Observation()
        (first_deliveries(batch, passed, limit_days).select(*columns.columns).observe(written, F.max("run_date").alias("newest"))
         .write.mode("overwrite").parquet(folder))
        entered = session.read.schema(columns.schema).parquet(folder).select("trip_id", F.col("run_date").alias("last_passed"))
        newest = written.get["newest"]
        # Unless files land late, no earlier trip is newer, and the statistics in the memory's files rule out every row.
        newer = passed if newest is None else passed.where(F.col("last_passed") > F.lit(newest))
        newest = F.lit(newer.agg(F.max("last_passed")).first()[0] or newest).cast("date")
        (passed.union(entered).where(F.date_diff(newest, "last_passed") <= limit_days).groupBy("trip_id").agg(F.max("last_passed").alias("last_passed"))
         .write.mode("overwrite").parquet(f"{memory}/{batch_id % 2}"))

    trips = process_trips(raw_file_stream(spark, raw_root, schema, max_files), rules.with_keep("source_file"))
    _run(trips.writeStream.foreachBatch(add), checkpoint)
    return spark.read.schema(columns.schema).parquet(out).select(*columns.columns)
