"""Registering written folders as catalog tables.

One table per dataset, partitioned by run date, replaces a table per day: readers
filter on `run_date` and Spark prunes the other folders.  Registration is
idempotent, so a scheduler may retry a load and its cataloging freely.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def _plain(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def _same_folder(a: str | None, b: str) -> bool:
    return a is not None and _plain(a) == _plain(b)


def catalog_folder(spark: SparkSession, path: str, name: str, source: str = "parquet",
                   without_files: T.StructType | None = None) -> DataFrame:
    """Creates or updates table `name` over the folder at `path`.

    The schema (and any `key=value` partition folders) is inferred from the files.
    An existing table over the same folder with the same schema only has its
    partitions recovered and its cached listing refreshed; a table over another
    folder, or whose schema changed, is dropped and created again.  The data
    files are never touched.  A folder without data files has no schema to infer; the table
    then gets the columns `without_files`, partitioned by `run_date`.
    """
    try:
        inferred = spark.read.format(source).load(path).schema
    except AnalysisException as exc:
        if without_files is None or exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        declare_table(spark, name, path, without_files)
        return spark.table(name)
    if spark.catalog.tableExists(name):
        current = spark.table(name).schema
        if _same_folder(_location(spark, name), path) and current == inferred:
            _refresh(spark, name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=source)
    _refresh(spark, name)
    return spark.table(name)


def _refresh(spark: SparkSession, name: str) -> None:
    if spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "# Partition Information").count():
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def declare_table(spark: SparkSession, name: str, root: str, schema: T.StructType, key: str = "run_date") -> None:
    """Makes `name` the catalog table over the folder `root`, partitioned by `key`.

    The declared schema also holds while the folder is missing or has no rows.  A table that
    is already there over the same folder with the same columns is left as it is; any other
    one of that name is replaced in the catalog, without touching data files, and finds the
    partitions that already lie under `root`.
    """
    fields = sorted(schema.fields, key=lambda f: f.name == key)
    wanted = [(f.name, f.dataType) for f in fields]
    if spark.catalog.tableExists(name):
        if _same_folder(_location(spark, name), root) and [(f.name, f.dataType) for f in spark.table(name).schema] == wanted:
            return
        spark.sql(f"DROP TABLE {name}")
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(folder)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{key}`) LOCATION '{root}'")
    spark.catalog.recoverPartitions(name)


def add_dates(spark: SparkSession, name: str, dates: Iterable[dt.date], key: str = "run_date") -> None:
    """Lists the folders of these dates as partitions of table `name`, those without rows included."""
    partitions = " ".join(f"PARTITION (`{key}` = DATE'{date.isoformat()}')" for date in sorted(set(dates)))
    if partitions:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partitions}")
    spark.catalog.refreshTable(name)


def partition_row_counts(spark: SparkSession, name: str, key: str = "run_date") -> DataFrame:
    """Rows per partition value of a catalog table; a partition with no rows is absent.

    Counting by the partition column alone reads only file footers.
    """
    return spark.table(name).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
