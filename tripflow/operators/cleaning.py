"""Cleaning filters, enrichment and the processed projection of trip records.

The steps run in the production order: positive distance, duration, drop
incomplete rows, cost ratios, category, calendar parts, pickup-date range, then
the fixed projection.  All are narrow transformations, so the chain adds no
shuffle and serves batch and streaming input alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions import trips as TF
from tripflow.rules import PROCESSED_COLUMNS, TripRules


def _dtype(df: DataFrame, name: str) -> T.DataType:
    """Type of a column, matching its name without regard to case."""
    low = name.lower()
    for f in df.schema.fields:
        if f.name.lower() == low:
            return f.dataType
    raise KeyError(f"column {name!r} not found among {df.columns}")


def keep_positive(df: DataFrame, column: str = "trip_distance") -> DataFrame:
    """Keeps rows whose `column` is strictly above zero; NULL fails, NaN passes."""
    return df.where(F.col(column) > 0)


def drop_incomplete(df: DataFrame, required: tuple[str, ...] = TripRules.required) -> DataFrame:
    """Drops a row when any `required` column is NULL or NaN."""
    return df.na.drop(how="any", subset=list(required))


def keep_date_range(df: DataFrame, start: dt.date = TripRules.start, end: dt.date = TripRules.end,
                    column: str = "pickup_date") -> DataFrame:
    """Keeps rows whose date lies from `start` to `end`, both included."""
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def pickup_window(df: DataFrame, start: dt.date, end: dt.date, column: str) -> Column:
    """The pickup-date range as a half-open range on the raw timestamp itself.

    `to_date(ts)` lies from `start` to `end` exactly when `ts` lies from
    `start` 00:00 up to, not including, the day after `end`.  The bounds take
    the column's own timestamp type, so they fold to literals and the Parquet
    scan can skip row groups by their min/max statistics, which a filter on the
    derived date cannot do.
    """
    dtype = _dtype(df, column)
    if not isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(True)
    low = F.lit(f"{start.isoformat()} 00:00:00").cast(dtype)
    high = F.lit(f"{(end + dt.timedelta(days=1)).isoformat()} 00:00:00").cast(dtype)
    return (F.col(column) >= low) & (F.col(column) < high)


def drop_columns_of_type(df: DataFrame, dtype: type = T.TimestampNTZType) -> DataFrame:
    """Removes the top-level columns of one type (zone-less timestamps by default)."""
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, dtype)]
    return df.drop(*names)


def project_processed(df: DataFrame, keep: tuple[str, ...] = TripRules.keep) -> DataFrame:
    """The processed columns in their fixed order, then the `keep` columns."""
    return df.select(*PROCESSED_COLUMNS, *[F.col(k).alias(k.lower()) for k in keep])


def preview(df: DataFrame, n: int = 100, order_by: list[str] | None = None) -> DataFrame:
    """At most `n` rows; with `order_by` the same rows on every run."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def trip_duration_column(df: DataFrame, rules: TripRules = TripRules()) -> Column:
    """The duration expression for this frame's timestamp types."""
    zoned = isinstance(_dtype(df, rules.pickup), T.TimestampType)
    return TF.trip_duration(F.col(rules.pickup), F.col(rules.dropoff), rules.scale, zoned, rules.tz)


def enrich(df: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Adds cost ratios, category and calendar parts to rows that carry a duration."""
    pickup = F.col(rules.pickup)
    return df.withColumns(
        {
            "vendorid": F.col(rules.vendor),
            "cost_per_minute": TF.cost_per_minute(F.col(rules.amount), F.col("trip_duration")),
            "cost_per_km": TF.cost_per_km(F.col(rules.amount), F.col(rules.distance), rules.km_per_unit),
            "trip_category": TF.trip_category(F.col("trip_duration"), rules.bounds, rules.labels),
            "pickup_hour": TF.pickup_hour(pickup),
            "pickup_date": TF.pickup_date(pickup),
            "pickup_month": TF.pickup_month(pickup),
        }
    )


def clean_trips(raw: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Raw rows that pass every rule, enriched, with all raw columns still present.

    Streaming jobs that window on the pickup time use this frame; the processed
    table is its projection.
    """
    df = keep_positive(raw, rules.distance).where(pickup_window(raw, rules.start, rules.end, rules.pickup))
    df = df.withColumn("trip_duration", trip_duration_column(df, rules))
    df = drop_incomplete(df, rules.required)
    df = enrich(df, rules)
    return keep_date_range(df, rules.start, rules.end, "pickup_date")


def rule_flags(raw: DataFrame, rules: TripRules = TripRules()) -> dict[str, Column]:
    """Boolean columns telling which cleaning rule a raw row passes.

    `distance_ok` is the positive-distance rule, `complete` the NULL/NaN rule
    (evaluated on its own), and `in_range` the pickup-date range.  A row is
    published exactly when all three hold.
    """
    duration = trip_duration_column(raw, rules)
    checks = []
    for name in rules.required:
        if name == "trip_duration":
            checks.append(TF.present(duration, T.DoubleType()))
        else:
            checks.append(TF.present(F.col(name), _dtype(raw, name)))
    complete = checks[0]
    for c in checks[1:]:
        complete = complete & c
    pdate = TF.pickup_date(F.col(rules.pickup))
    return {
        "distance_ok": F.coalesce(F.col(rules.distance) > 0, F.lit(False)),
        "complete": complete,
        "in_range": F.coalesce(pdate.between(F.lit(rules.start), F.lit(rules.end)), F.lit(False)),
    }


def rejection_reason(raw: DataFrame, rules: TripRules = TripRules()) -> Column:
    """The first rule a raw row fails, or NULL when the row is published."""
    f = rule_flags(raw, rules)
    return (F.when(~f["distance_ok"], F.lit("bad_distance"))
            .when(~f["complete"], F.lit("incomplete"))
            .when(~f["in_range"], F.lit("out_of_range")))
