"""Streaming versions of the load and of the reports that must stay current.

Every job reads files incrementally with an explicit schema, keeps its progress
and state in a checkpoint folder, and runs with `availableNow`, so a scheduler
can start it at any time: it processes what has landed since the last run and
stops.  Aggregating jobs keep their complete result in a Parquet table that is
rewritten at each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from tripflow.functions.alerts import repeated_keys_allowed
from tripflow.operators.cleaning import clean_trips
from tripflow.operators.quality import cleaning_counts
from tripflow.operators.runlog import decode_alerts, latest_run_single_pass
from tripflow.operators.zones import matrix_of_pairs, pair_counts
from tripflow.plans.pipeline import process_trips
from tripflow.rules import TripRules

# Folder names of a raw batch: the run date as YYYY-MM-DD, bare or as a
# `run_date=` partition folder.
RUN_DATE_FOLDER = r"/(?:run_date=)?(\d{4}-\d{2}-\d{2})/[^/]+$"


def _is_single_file(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> bool:
    """True when `path` names one data file rather than a folder of them, on any
    file system Spark can read: the batch reader lists exactly that file."""
    files = spark.read.schema(schema).format(fmt).load(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name


def read_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files: int | None = None) -> DataFrame:
    """A file stream over a table at `path`, whether it is a folder or one file.

    A single file is streamed through its folder with a file-name filter, since a
    file stream source lists folders.  Paths with wildcards are streamed as given.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not any(ch in path for ch in "*?[{") and _is_single_file(spark, path, schema, fmt):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).load(folder)
    return reader.load(path)


def _run(writer: DataStreamWriter, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def complete_to_table(df: DataFrame, out: str, checkpoint: str,
                      finish: Callable[[DataFrame], DataFrame] = lambda result: result) -> None:
    """Runs an aggregating stream, keeping its complete result, put through `finish`, at `out`.

    Each micro-batch rewrites the Parquet table with the full current result (the
    state is one row per group, so the rewrite is bounded by the number of groups,
    not by the rows streamed); a restart resumes from the checkpointed state.
    """
    def replace(batch: DataFrame, _: int) -> None:
        finish(batch).write.mode("overwrite").parquet(out)

    _run(df.writeStream.outputMode("complete").foreachBatch(replace), checkpoint)


def append_to_table(df: DataFrame, out: str, checkpoint: str) -> None:
    """Runs an append-only stream into a Parquet file sink at `out`.

    The sink's own commit log makes each micro-batch land exactly once, even
    when the job is stopped and restarted.
    """
    _run(df.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint)


def raw_file_stream(spark: SparkSession, raw_root: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """The raw files of all run dates' folders as a stream, with the `run_date` that each folder names."""
    raw = read_stream(spark, f"{raw_root.rstrip('/')}/*", schema, max_files=max_files)
    return raw.withColumn("run_date", F.to_date(F.regexp_extract(F.col("_metadata.file_path"), RUN_DATE_FOLDER, 1)))


def ingest_new_files(spark: SparkSession, raw_root: str, out_root: str, checkpoint: str,
                     schema: T.StructType, rules: TripRules = TripRules(),
                     max_files: int | None = None) -> DataFrame:
    """Processes each newly landed raw file exactly once into `out_root`.

    Raw files live in one folder per run date (`<raw_root>/YYYY-MM-DD/*`, or
    `<raw_root>/run_date=YYYY-MM-DD/*` as a partitioned write lays them out).  The
    run date is taken from the folder of each file, so a file landing late in an
    earlier date's folder still gets that date.  The checkpoint remembers which
    files were processed, so a restart or a rerun with nothing new adds no rows.
    Returns the whole output table.
    """
    append_to_table(process_trips(raw_file_stream(spark, raw_root, schema, max_files), rules), out_root, checkpoint)
    return spark.read.parquet(out_root)


def zone_windows(clean: DataFrame, minutes: int = 15, pickup: str = "tpep_pickup_datetime",
                 watermark: str | None = None) -> DataFrame:
    """Trips and revenue per pickup zone in tumbling pickup-time windows.

    Windows are aligned to the hour, start inclusive and end exclusive.  With a
    `watermark` (for example "1 hour"), rows later than that behind the newest
    pickup seen are dropped and each window is emitted once it is final.
    """
    event = pickup
    if watermark:
        # Watermarks need a zoned timestamp; the session time zone is UTC, so the
        # wall-clock value is unchanged and converted back for the output.
        event = "_event_time"
        clean = clean.withColumn(event, F.col(pickup).cast("timestamp")).withWatermark(event, watermark)
    w = F.window(F.col(event), f"{minutes} minutes")
    return (clean.groupBy(F.col("PULocationID").alias("pulocationid"), w)
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
            .select("pulocationid", F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("window.end").cast("timestamp_ntz").alias("window_end"), "trips", "revenue"))


def streaming_zone_windows(spark: SparkSession, trips_path: str, schema: T.StructType, out: str,
                           checkpoint: str, rules: TripRules = TripRules()) -> DataFrame:
    """Running per-zone 15-minute window counts over the cleaned trip stream,
    with no row discarded as late; the complete result is kept at `out`."""
    clean = clean_trips(read_stream(spark, trips_path, schema), rules)
    complete_to_table(zone_windows(clean, 15, rules.pickup), out, checkpoint)
    return spark.read.parquet(out)


def streaming_windows_with_watermark(spark: SparkSession, trips_path: str, schema: T.StructType, out: str,
                                     checkpoint: str, delay: str = "1 hour",
                                     rules: TripRules = TripRules(), max_files: int | None = None) -> DataFrame:
    """Per-zone 15-minute window counts that drop rows arriving more than `delay`
    behind the newest pickup seen; finished windows are appended to `out`.

    The watermark bounds the state: a window's counts are dropped from state
    once the watermark passes its end.  `max_files` limits a micro-batch; by
    default each takes all files that have landed.
    """
    clean = clean_trips(read_stream(spark, trips_path, schema, max_files=max_files), rules)
    append_to_table(zone_windows(clean, 15, rules.pickup, watermark=delay), out, checkpoint)
    return spark.read.parquet(out)


def streaming_trip_matrix(spark: SparkSession, trips_path: str, schema: T.StructType, zones: DataFrame,
                          out: str, checkpoint: str, rules: TripRules = TripRules()) -> DataFrame:
    """The zone-pair trip matrix kept current as raw trips stream in.

    The state is one count per zone-id pair, so it stays bounded however many trips
    arrive.  Names are looked up when the result is written.
    """
    processed = process_trips(read_stream(spark, trips_path, schema), rules)
    complete_to_table(pair_counts(processed), out, checkpoint, lambda pairs: matrix_of_pairs(pairs, zones))
    return spark.read.parquet(out)


def streaming_run_date_audit(spark: SparkSession, trips_path: str, schema: T.StructType, out: str,
                             checkpoint: str, rules: TripRules = TripRules()) -> DataFrame:
    """Running cleaning counts per batch date as raw trips stream in."""
    counts = cleaning_counts(read_stream(spark, trips_path, schema), rules, by=("run_date",))
    complete_to_table(counts, out, checkpoint)
    return spark.read.parquet(out)


def streaming_decode_alerts(spark: SparkSession, alerts_path: str, schema: T.StructType, out: str,
                            checkpoint: str) -> DataFrame:
    """Decodes failure notifications as they arrive, appending one row per delivery."""
    # The stream analyses its query again when it starts.
    with repeated_keys_allowed(spark):
        append_to_table(decode_alerts(read_stream(spark, alerts_path, schema)), out, checkpoint)
    return spark.read.parquet(out)


def streaming_latest_run(spark: SparkSession, runs_path: str, schema: T.StructType, out: str,
                         checkpoint: str) -> DataFrame:
    """Each job's latest run and running flag, maintained from the run-log stream.

    State is one struct per job: the greatest (started_on, run_id, observed_at)
    seen, which carries the latest observation of the latest run.
    """
    runs = read_stream(spark, runs_path, schema)
    complete_to_table(latest_run_single_pass(runs), out, checkpoint)
    return spark.read.parquet(out)
