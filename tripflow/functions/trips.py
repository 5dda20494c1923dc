"""Per-trip derived columns: duration, cost ratios, category and calendar parts.

Every function returns a built-in Spark `Column`, so the whole enrichment stays
inside one whole-stage-codegen span with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: From the start of year 1 to that of 1970.
SECONDS_TO_1970 = 62_135_596_800


def epoch_seconds(ts: Column, zoned: bool = False, tz: str | None = None) -> Column:
    """Whole seconds since 1970-01-01 with any fraction of a second cut off.

    Zone-less timestamps are read as wall-clock time; with `tz` they are first
    converted from that zone to UTC, so a daylight-saving change is honoured.
    """
    if zoned:
        return F.unix_seconds(ts)
    if tz:
        ts = F.convert_timezone(F.lit(tz), F.lit("UTC"), ts)
    # Subtracting ignores the session's time zone; from year 1 on, whole seconds are cut downwards.
    return (ts - F.lit("0001-01-01").cast("timestamp_ntz")).cast("interval second").cast("long") - SECONDS_TO_1970


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    return epoch_seconds(ts) * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long") % 1_000_000


def trip_duration(start: Column, end: Column, scale: int = 2, zoned: bool = False,
                  tz: str | None = None) -> Column:
    """Trip length in minutes: each end truncated to the second, then subtracted,
    divided by 60 and rounded half-up.  Zero and negative values are possible."""
    secs = epoch_seconds(end, zoned, tz) - epoch_seconds(start, zoned, tz)
    return F.round(secs / F.lit(60.0), scale)


def cost_per_minute(amount: Column, minutes: Column) -> Column:
    """Amount over the rounded duration, unrounded; NULL for a zero duration."""
    return F.try_divide(amount, minutes)


def cost_per_km(amount: Column, distance: Column, km_per_unit: float = 1.0) -> Column:
    """Amount over the distance, unrounded; `km_per_unit` converts the distance unit."""
    if km_per_unit != 1.0:
        distance = distance * F.lit(km_per_unit)
    return F.try_divide(amount, distance)


def trip_category(minutes: Column, bounds: tuple[float, float] = (10.0, 30.0),
                  labels: tuple[str, str, str] = ("Short", "Medium", "Long")) -> Column:
    """Short up to the first bound, Medium up to the second (both inclusive), else Long."""
    return (F.when(minutes <= bounds[0], F.lit(labels[0]))
            .when(minutes <= bounds[1], F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def pickup_hour(ts: Column) -> Column:
    """Hour of the pickup, 0 to 23."""
    return F.hour(ts)


def pickup_date(ts: Column) -> Column:
    """Calendar date of the pickup."""
    return F.to_date(ts)


def pickup_month(ts: Column) -> Column:
    """Month of the pickup, 1 to 12, without the year."""
    return F.month(ts)


def present(c: Column, dtype: T.DataType) -> Column:
    """True when a value is neither NULL nor, for floating-point columns, NaN."""
    ok = c.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        ok = ok & ~F.isnan(c)
    return ok


def strip_ws(c: Column) -> Column:
    """Removes leading and trailing white space of any kind (blanks, tabs, breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def has_outer_ws(c: Column) -> Column:
    """True when a string starts or ends with white space."""
    return c.rlike(r"^\s|\s$")


def normalised_flag(c: Column) -> Column:
    """A Y/N flag with outer white space removed and upper-cased."""
    return F.upper(strip_ws(c))


def strip_quotes(c: Column) -> Column:
    """Removes every double-quote character; NULL stays NULL."""
    return F.replace(c, F.lit('"'), F.lit(""))
