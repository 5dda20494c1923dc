"""Reading raw batches and writing processed ones.

A batch is one run date's folder of raw files.  Readers take the folder root and
the run date and never read the clock, so a retry after midnight reads the same
folder.  Writers replace exactly the folder they own, so a rerun never appends
duplicates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.rules import RAW_FILE_SCHEMA, ZONE_SCHEMA

ZONE_DDL = "LocationID INT, Borough STRING, Zone STRING, service_zone STRING"

# Error conditions Spark raises when a folder is absent or holds no readable file.
NOT_FOUND_CONDITIONS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

# Stored types that Spark reads as a wider type of the contract.
WIDENED = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint"},
    "double": {"tinyint", "smallint", "int", "float"},
}
# Footers asked for at a time.
FOOTER_READS = 16


class InputFormatError(RuntimeError):
    """A raw batch exists but cannot be read under the expected format or schema."""


def batch_path(root: str, run_date: dt.date, layout: str = "%Y-%m-%d") -> str:
    """The folder of one run date; `layout` also covers nested `%Y/%m/%d` folders."""
    return f"{root.rstrip('/')}/{run_date.strftime(layout)}"


def require_input(read: Callable[[], DataFrame], what: str = "input") -> DataFrame:
    """Runs `read` and checks that it yields at least one row.

    A missing folder, an empty folder or files with no rows raise
    `FileNotFoundError`; any other read failure is reported as a format or schema
    problem and re-raised with the original error attached.  The emptiness check
    stops at the first row, so it costs at most one small task.
    """
    try:
        df = read()
        empty = df.isEmpty()
    except AnalysisException as exc:
        if exc.getCondition() in NOT_FOUND_CONDITIONS:
            raise FileNotFoundError(f"no {what}: {exc.getCondition()}") from exc
        raise InputFormatError(f"{what} has an unexpected format or schema: {exc}") from exc
    except Exception as exc:
        raise InputFormatError(f"{what} could not be read: {exc}") from exc
    if empty:
        raise FileNotFoundError(f"no {what}: the input holds no rows")
    return df


def scan_daily_parquet(spark: SparkSession, root: str, run_date: dt.date, layout: str = "%Y-%m-%d",
                       schema: T.StructType | None = None) -> DataFrame:
    """The raw Parquet files of one run date's folder, with `run_date` added."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(batch_path(root, run_date, layout))
    return df.withColumn("run_date", F.lit(run_date))


def contract_breaches(spark: SparkSession, path: str, schema: T.StructType) -> dict[str, list[str]]:
    """Per Parquet file under `path`, the columns of `schema` that it lacks or stores as another type.

    Every footer is read, each by a small Spark task; no rows are.  Files that keep to
    the schema are left out.
    """
    files = [r["path"] for r in spark.read.format("binaryFile").load(path).select("path").collect()]

    def breaches(file: str) -> list[str]:
        stored = {f.name.lower(): f.dataType.simpleString()
                  for f in spark.read.option("basePath", path).parquet(file).schema.fields}
        found = []
        for field in schema.fields:
            wanted, kind = field.dataType.simpleString(), stored.get(field.name.lower())
            if kind is None:
                found.append(f"{field.name} is missing")
            elif kind != wanted and kind not in WIDENED.get(wanted, ()):
                found.append(f"{field.name} is {kind}, not {wanted}")
        return found

    with ThreadPoolExecutor(FOOTER_READS) as pool:
        return {file: found for file, found in zip(files, pool.map(breaches, files)) if found}


def load_run_date(spark: SparkSession, root: str, run_date: dt.date, layout: str = "%Y-%m-%d",
                  schema: T.StructType = RAW_FILE_SCHEMA) -> DataFrame:
    """One run date's raw trips, failing clearly when the folder is missing or empty.

    The schema of every file is read first so that a file missing a contract
    column is reported instead of silently yielding NULLs; the rows are then read
    under the contract, which widens integer columns where Spark allows it.
    """
    path = batch_path(root, run_date, layout)

    def read() -> DataFrame:
        wrong = contract_breaches(spark, path, schema)
        if wrong:
            some = "; ".join(f"{file}: {', '.join(found)}" for file, found in sorted(wrong.items())[:10])
            raise InputFormatError(f"{len(wrong)} files in {path} break the contract, such as {some}")
        return spark.read.schema(schema).parquet(path)

    try:
        df = require_input(read, f"raw trips for {run_date}")
    except InputFormatError as exc:
        if isinstance(exc.__cause__, InputFormatError):
            raise exc.__cause__ from None
        raise
    return df.withColumn("run_date", F.lit(run_date))


def scan_dates(spark: SparkSession, root: str, dates: list[dt.date], layout: str = "%Y-%m-%d",
               schema: T.StructType = RAW_FILE_SCHEMA) -> DataFrame:
    """The raw Parquet files of several run dates, read under one schema in one scan.

    `run_date` is taken from the name of each file's folder, which must end in `YYYY-MM-DD`.
    """
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    return (spark.read.schema(schema).parquet(*[batch_path(root, date, layout) for date in dates])
            .withColumn("run_date", F.to_date(folder)))


def scan_daily_csv(spark: SparkSession, root: str, run_date: dt.date, schema: T.StructType,
                   layout: str = "%Y-%m-%d",
                   timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> DataFrame:
    """One run date's raw trips delivered as CSV with a header, under `schema`.

    The header is checked against the declared column names and any value that
    does not parse fails the read, in columns that the caller drops too, so bad input
    never turns into NULLs.  An empty field is NULL and `NaN` reads back as NaN.
    """
    # True for every row, but only known after all its columns were parsed.
    parsed = F.pmod(F.hash(*schema.names), F.lit(1)) == 0
    return (spark.read.schema(schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", timestamp_format)
            .option("timestampFormat", timestamp_format)
            .option("nanValue", "NaN")
            .csv(batch_path(root, run_date, layout)).where(parsed))


def zone_lookup_table(spark: SparkSession, path: str, name: str | None = None, sep: str = ",",
                      quoted: bool = False) -> DataFrame:
    """The zone lookup over delimited text with one header line.

    With `quoted=False` no quote character is honoured, so quotes stay in the
    values and a quoted comma splits the field, as the lookup is delivered.
    Fields beyond the fourth are ignored and an empty field is NULL.  With a
    `name`, an external catalog table is created (or replaced) over the folder.
    """
    options = {"header": "true", "sep": sep, "quote": "" if not quoted else '"', "mode": "PERMISSIVE"}
    if name:
        opts = ", ".join(f"'{k}' '{v}'" for k, v in options.items())
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({ZONE_DDL}) USING csv OPTIONS ({opts}) LOCATION '{path}'")
        return spark.table(name)
    return spark.read.schema(ZONE_SCHEMA).options(**options).csv(path)


def write_daily_parquet(df: DataFrame, root: str, run_date: dt.date, mode: str = "overwrite") -> str:
    """Writes one run date's processed rows to its own `run_date=` folder.

    Overwriting the folder itself (rather than a dynamic partition overwrite of
    the table) also empties the date when a rerun has no rows, and leaves every
    other date untouched.
    """
    path = f"{root.rstrip('/')}/run_date={run_date.isoformat()}"
    df.drop("run_date").write.mode(mode).parquet(path)
    return path


def replace_dates(df: DataFrame, root: str, dates: list[dt.date]) -> None:
    """Makes the rows of `df` the only ones of these run dates; all other dates stay.

    One write replaces every date that has rows, and notes which dates those are, so the rows are
    computed once.  Dates that have none are then emptied, so a reader never finds a date missing
    that is about to be replaced.
    """
    # Noted after the rebalance: adaptive execution drops an exchange without rows, and all that lies below it.
    written = Observation()
    (df.hint("rebalance", "run_date").observe(written, F.collect_set("run_date").cast("string").alias("dates"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(root))
    filled = written.get["dates"]
    for date in sorted(set(dates)):
        if date.isoformat() not in filled:
            write_daily_parquet(df.limit(0), root, date)


def write_partitioned(df: DataFrame, path: str, keys: tuple[str, ...] = ("pickup_date",),
                      mode: str = "overwrite") -> str:
    """Writes `df` laid out in one folder per value of `keys`.

    A rebalance on the keys gathers each key's rows into few files while adaptive
    execution splits an oversized key over several tasks, so neither a hot date
    nor a spread-out one produces a flood of tiny files.
    """
    df.hint("rebalance", *keys).write.mode(mode).partitionBy(*keys).parquet(path)
    return path
