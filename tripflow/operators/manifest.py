"""Checks of delivered raw files against the raw column contract.

The file listing carries each file's footer schema, so drift is found by
comparing column lists, one small row per file, without opening any trip data.
Both reports stay free of joins between large inputs: per-file rows are
aggregated first, then matched on the file path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trips import epoch_micros
from tripflow.operators.zones import bounded_broadcast
from tripflow.rules import RAW_CONTRACT

def _n():
    """Row count of a group."""
    return F.count(F.lit(1))


def contract_column(contract: tuple[tuple[str, str], ...] = RAW_CONTRACT):
    """The contract as an array literal of (name, type) structs."""
    return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in contract])


def listed_files(manifest: DataFrame) -> DataFrame:
    """One row per listed file; a file listed twice has identical rows."""
    return manifest.dropDuplicates(["file_path"])


def schema_drift(manifest: DataFrame, contract: tuple[tuple[str, str], ...] = RAW_CONTRACT) -> DataFrame:
    """Each readable file's columns labelled ok, type_changed, missing or extra.

    Every file's own columns and the contract's columns are emitted side by side
    and grouped on (file, lower-case name), so matching needs no join and the
    work is proportional to the number of listed columns.
    """
    files = listed_files(manifest).where(F.col("columns").isNotNull())
    found = files.select("file_path", F.explode("columns").alias("c"), F.lit(False).alias("expected"))
    wanted = files.select("file_path", F.explode(contract_column(contract)).alias("c"), F.lit(True).alias("expected"))
    both = found.unionByName(wanted).select("file_path", "expected", F.col("c.name").alias("name"),
                                             F.col("c.type").alias("type"))
    g = (both.groupBy("file_path", F.lower("name").alias("_key"))
         .agg(F.max(F.when(F.col("expected"), F.col("name"))).alias("_contract_name"),
              F.max(F.when(~F.col("expected"), F.col("name"))).alias("_file_name"),
              F.max(F.when(F.col("expected"), F.col("type"))).alias("expected_type"),
              F.max(F.when(~F.col("expected"), F.col("type"))).alias("actual_type"),
              F.count_if(F.col("expected")).alias("_in_contract"),
              F.count_if(~F.col("expected")).alias("_in_file")))
    status = (F.when(F.col("_in_file") == 0, F.lit("missing"))
              .when(F.col("_in_contract") == 0, F.lit("extra"))
              .when(F.lower(F.col("expected_type")) == F.lower(F.col("actual_type")), F.lit("ok"))
              .otherwise(F.lit("type_changed")))
    return g.select("file_path", F.coalesce("_contract_name", "_file_name").alias("column"),
                    "expected_type", "actual_type", status.alias("status"))


def audit_files(manifest: DataFrame, trips: DataFrame,
                contract: tuple[tuple[str, str], ...] = RAW_CONTRACT) -> DataFrame:
    """Per listed file: size, rows delivered from it, and whether it is usable.

    A file is unusable when it could not be read, yielded no rows, or misses or
    retypes a contract column.  Trip rows are counted per file before the match,
    so the trip table contributes one row per file to the join.
    """
    files = listed_files(manifest)
    rows = trips.groupBy(F.col("source_file").alias("file_path")).agg(_n().alias("rows"))
    bad = (schema_drift(files, contract).where(F.col("status").isin("missing", "type_changed"))
           .groupBy("file_path").agg(_n().alias("_bad")))
    out = (files.join(rows, "file_path", "left").join(bad, "file_path", "left")
           .withColumn("rows", F.coalesce(F.col("rows"), F.lit(0).cast("bigint"))))
    usable = F.col("columns").isNotNull() & (F.col("rows") > 0) & F.col("_bad").isNull()
    return out.select("file_path", "run_date", F.col("size_bytes").alias("bytes"), "rows", usable.alias("usable"))


def split_by_audit(trips: DataFrame, audit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trip rows from usable files, and trip rows from unusable ones.

    The audit has one row per file, so it is broadcast when its checked size
    allows and shuffled otherwise.
    """
    flags = bounded_broadcast(audit.select(F.col("file_path").alias("_file"), F.col("usable").alias("_usable")))
    tagged = trips.join(flags, trips["source_file"] == flags["_file"], "inner")
    keep = tagged.where(F.col("_usable")).drop("_file", "_usable")
    quarantined = tagged.where(~F.col("_usable")).drop("_file", "_usable")
    return keep, quarantined


def file_landing_latency(manifest: DataFrame) -> DataFrame:
    """Per run date: when its listed files landed relative to the date itself.

    Each file counts once.  The lag of a file is the time from the run date's
    midnight to its landing, in hours; early files landed before the date began
    (a load for that date may have run before they existed), late files landed
    on a later day (a daily load of the date would have missed them).
    """
    files = listed_files(manifest).select("run_date", "landed_at")
    start = F.col("run_date").cast("timestamp_ntz")
    lag_hours = (epoch_micros(F.col("landed_at")) - epoch_micros(start)) / F.lit(3_600_000_000.0)
    next_day = F.date_add(F.col("run_date"), 1).cast("timestamp_ntz")
    return (files.groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("files"), F.min("landed_at").alias("first_landed"),
                 F.max("landed_at").alias("last_landed"),
                 F.count_if(F.col("landed_at") < start).alias("early_files"),
                 F.count_if(F.col("landed_at") >= next_day).alias("late_files"),
                 F.max(lag_hours).alias("max_lag_hours")))


def schema_drift_by_run_date(manifest: DataFrame, contract: tuple[tuple[str, str], ...] = RAW_CONTRACT) -> DataFrame:
    """Per run date: listed files, unreadable ones, files missing or retyping a
    contract column, files with extra columns, and the drifted column names.

    Drift is judged per file as in `schema_drift`; the column names are made
    distinct per date before they are gathered, so the list is bounded by the
    width of the schema, not by the number of files.
    """
    files = listed_files(manifest).select("file_path", "run_date", "columns")
    breaking = F.col("status").isin("missing", "type_changed")
    drift = schema_drift(manifest, contract)
    per_file = drift.groupBy("file_path").agg(F.max(breaking).alias("_drifted"),
                                               F.max(F.col("status") == "extra").alias("_extra"))
    names = (drift.where(breaking).join(files.select("file_path", "run_date"), "file_path")
             .select("run_date", "column").distinct()
             .groupBy("run_date").agg(F.array_join(F.array_sort(F.collect_list("column")), ",")
                                      .alias("drifted_columns")))
    counts = (files.join(per_file, "file_path", "left").groupBy("run_date")
              .agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("columns").isNull()).alias("unreadable_files"),
                   F.count_if(F.coalesce(F.col("_drifted"), F.lit(False))).alias("drifted_files"),
                   F.count_if(F.coalesce(F.col("_extra"), F.lit(False))).alias("extra_column_files")))
    return counts.join(names, "run_date", "left")
