"""Publishing daily batches to the dashboards only after their size was checked."""

from __future__ import annotations

import datetime as dt
from statistics import median

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.quality import cleaning_counts
from tripflow.plans.pipeline import process_trips
from tripflow.rules import TripRules
from tripflow.sources.catalog import add_dates, declare_table
from tripflow.sources.files import replace_dates

PUBLISHED, HELD = "published", "held"
DECISION_SCHEMA = "run_date date, rows bigint, expected_rows double, status string"


def judge_batches(rows: dict[dt.date, int], batches: int = 7, least_share: float = 0.5) -> list[tuple]:
    """Decides in date order which batches are large enough to publish.

    A batch is held if it has no rows, or fewer than `least_share` of the median of the last
    `batches` published ones.  Held batches don't lower what is expected of later ones.
    """
    sizes, decisions = [], []
    for run_date in sorted(rows):
        expected = float(median(sizes[-batches:])) if sizes else None
        small = rows[run_date] == 0 or (expected is not None and rows[run_date] < least_share * expected)
        decisions.append((run_date, rows[run_date], expected, HELD if small else PUBLISHED))
        if not small:
            sizes.append(rows[run_date])
    return decisions


def publish_checked_batches(spark: SparkSession, raw: DataFrame, root: str, table: str, batches: int = 7,
                            least_share: float = 0.5, rules: TripRules = TripRules()) -> DataFrame:
    """Puts processed batches of a usual size into catalog table `table`, and the others into `<table>_held`.

    Batches are counted before anything is written, so readers never see one that is held.
    Returns one row per run date with its rows, the rows expected and its status.
    """
    # One row per run date.
    counts = cleaning_counts(raw, rules, by=("run_date",)).where("run_date is not null").collect()
    decisions = judge_batches({row["run_date"]: row["written_count"] for row in counts}, batches, least_share)
    processed = process_trips(raw, rules)
    for status, name in ((PUBLISHED, table), (HELD, f"{table}_held")):
        own = [d[0] for d in decisions if d[3] == status]
        replace_dates(processed.where(F.col("run_date").isin(own)), f"{root}/{status}", [d[0] for d in decisions])
        declare_table(spark, name, f"{root}/{status}", processed.schema)
        add_dates(spark, name, own)
    return spark.createDataFrame(decisions, DECISION_SCHEMA)
