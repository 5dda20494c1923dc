"""The trip transform and the loads that publish it.

`process_trips` is one narrow stage with no action, so it runs the same on a
batch, a backfill and a stream.  The loads around it read one batch, check that
it exists, write it where a rerun replaces it, and only then catalog it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.cleaning import clean_trips, project_processed, rule_flags
from tripflow.operators.manifest import audit_files, split_by_audit
from tripflow.operators.quality import cleaning_counts, quarantine_rejected_trips
from tripflow.rules import TripRules
from tripflow.sources.catalog import add_dates, catalog_folder, declare_table, partition_row_counts
from tripflow.sources.files import require_input, write_daily_parquet, write_partitioned

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("initial_count", T.LongType()),
    T.StructField("final_count", T.LongType()),
    T.StructField("rows_dropped", T.LongType()),
    T.StructField("written_count", T.LongType()),
])


def process_trips(raw: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Clean and enrich raw trip rows into the processed trip table.

    One narrow stage with no action: positive distance, duration in minutes,
    complete core fields, cost ratios, category, calendar parts, the pickup-date
    range, then the fixed projection.  Repeated rows are kept.  Zone-less
    timestamps are dropped unless the caller lists one in `rules.keep`.
    """
    df = clean_trips(raw, rules)
    keep_lower = {k.lower() for k in rules.keep}
    timestamps = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, T.TimestampNTZType) and f.name.lower() not in keep_lower]
    return project_processed(df.drop(*timestamps), rules.keep)


def daily_load(spark: SparkSession, read_batch: Callable[[], DataFrame], out_root: str, run_date: dt.date,
               table: str | None = None, rules: TripRules = TripRules(),
               transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Loads one run date: require input, process, replace the date's folder, catalog.

    Returns one row of counts: rows in the batch, rows passing the distance and
    NULL/NaN rules (before the pickup-date range), their difference, and rows
    written.  The counts are observed during the write itself, so the batch is
    read once for the emptiness check (one row) and once in full.  The catalog
    is touched only after the write succeeded; any error in the transform or the
    write propagates unchanged.
    """
    raw = require_input(read_batch, f"raw trips for {run_date}")
    flags = rule_flags(raw, rules)
    clean = flags["distance_ok"] & flags["complete"]
    obs = Observation(f"load_{run_date.isoformat()}")
    observed = raw.observe(obs, F.count(F.lit(1)).alias("initial_count"),
                           F.count_if(clean).alias("final_count"),
                           F.count_if(clean & flags["in_range"]).alias("written_count"))
    processed = process_trips(observed, rules)
    if transform is not None:
        processed = transform(processed)
    write_daily_parquet(processed, out_root, run_date)
    m = obs.get
    if table:
        declare_table(spark, table, out_root, processed.schema)
        add_dates(spark, table, [run_date])
    row = (run_date, m["initial_count"], m["final_count"], m["initial_count"] - m["final_count"],
           m["written_count"])
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def backfill_run_dates(spark: SparkSession, raw: DataFrame, out_root: str, table: str | None = None,
                       rules: TripRules = TripRules()) -> DataFrame:
    """Rebuilds the whole processed table, one `run_date=` partition per batch.

    One write replaces the table, so every date is rebuilt from its own rows.  Per-date
    counts come from one aggregation over the raw rows, which reads only the few columns
    the rules need.  The table is cataloged after the write; a date whose rows are all
    filtered out is listed as an empty partition.
    """
    processed = process_trips(raw, rules)
    write_partitioned(processed, out_root, ("run_date",))
    # One row per run date.
    counts = cleaning_counts(raw, rules, by=("run_date",)).collect()
    if table:
        declare_table(spark, table, out_root, processed.schema)
        add_dates(spark, table, [row["run_date"] for row in counts if row["run_date"]])
    return spark.createDataFrame(counts, AUDIT_SCHEMA)


def catalog_partitions(spark: SparkSession, out_root: str, table: str,
                       without_files: T.StructType | None = None) -> DataFrame:
    """Registers the processed folder as one table partitioned by run date and
    lists each visible partition with its row count."""
    catalog_folder(spark, out_root, table, without_files=without_files)
    return partition_row_counts(spark, table, "run_date")


def write_by_pickup_date(processed: DataFrame, path: str) -> DataFrame:
    """Writes the processed trips in one folder per pickup date and returns the
    rows found in each folder when read back."""
    write_partitioned(processed, path, ("pickup_date",))
    back = processed.sparkSession.read.schema(processed.schema).parquet(path)
    return back.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))


def quarantine_table(raw: DataFrame, path: str, rules: TripRules = TripRules()) -> DataFrame:
    """Writes every rejected raw row with its first failed rule beside the
    processed table, and returns the written rows."""
    quarantine_rejected_trips(raw, rules).write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.parquet(path)


def load_conforming_files(spark: SparkSession, manifest: DataFrame, trips: DataFrame, out_root: str,
                          rules: TripRules = TripRules()) -> DataFrame:
    """Loads only rows of files that pass the file audit and sets the rest aside.

    Writes the list of quarantined files to `<out_root>/quarantined_files` and the
    processed rows of usable files, partitioned by run date, to
    `<out_root>/processed`; returns per run date the files listed, the files
    quarantined, the processed rows loaded and the raw rows quarantined.
    """
    folder = f"{out_root}/audited_files"
    audit_files(manifest, trips).write.mode("overwrite").parquet(folder)
    audit = spark.read.parquet(folder)
    audit.where(~F.col("usable")).write.mode("overwrite").parquet(f"{out_root}/quarantined_files")
    keep, held = split_by_audit(trips, audit)
    processed = process_trips(keep, rules)
    write_partitioned(processed, f"{out_root}/processed", ("run_date",))
    loaded = (spark.read.schema(processed.schema).parquet(f"{out_root}/processed").groupBy("run_date")
              .agg(F.count(F.lit(1)).alias("rows_loaded")))
    held_rows = held.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    files = (audit.groupBy("run_date")
             .agg(F.count(F.lit(1)).alias("files_total"), F.count_if(~F.col("usable")).alias("files_quarantined")))
    zero = F.lit(0).cast("bigint")
    return (files.join(loaded, "run_date", "left").join(held_rows, "run_date", "left")
            .select("run_date", "files_total", "files_quarantined",
                    F.coalesce("rows_loaded", zero).alias("rows_loaded"),
                    F.coalesce("rows_quarantined", zero).alias("rows_quarantined")))
