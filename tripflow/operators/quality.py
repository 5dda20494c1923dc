"""Data-quality reports over raw and processed trip records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.trips import has_outer_ws, normalised_flag, strip_ws
from tripflow.operators.cleaning import _dtype, rejection_reason, rule_flags
from tripflow.rules import RAW_CONTRACT, TripRules
from tripflow.session import checkpoint_root

#: Raw columns that hold codes, whose mix of values should change slowly.
CODED_COLUMNS = ("VendorID", "passenger_count", "PULocationID", "DOLocationID", "payment_type")


def cleaning_counts(raw: DataFrame, rules: TripRules = TripRules(), by: tuple[str, ...] = ()) -> DataFrame:
    """Rows read, rows passing the distance and NULL/NaN rules, rows dropped by
    them, and rows finally written after the pickup-date range, per `by` group.

    One aggregation pass; with no `by` it yields a single row.
    """
    f = rule_flags(raw, rules)
    clean = f["distance_ok"] & f["complete"]
    agg = [
        F.count(F.lit(1)).alias("initial_count"),
        F.count_if(clean).alias("final_count"),
        F.count_if(clean & f["in_range"]).alias("written_count"),
    ]
    grouped = raw.groupBy(*by).agg(*agg) if by else raw.agg(*agg)
    return grouped.select(*by, "initial_count", "final_count",
                          (F.col("initial_count") - F.col("final_count")).alias("rows_dropped"),
                          "written_count")


def cleaning_audit(raw: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """One row: initial_count, final_count, rows_dropped, written_count.

    final_count is taken before the pickup-date range, so it can exceed the rows
    written.
    """
    return cleaning_counts(raw, rules)


def quarantine_rejected_trips(raw: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Every raw row the cleaning drops, with the first rule it failed."""
    return (raw.select("trip_id", "run_date", "source_file", rejection_reason(raw, rules).alias("reason"))
            .where(F.col("reason").isNotNull()))


def null_profile_by_run_date(raw: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Per batch and column: rows, NULLs, NaNs and their combined rate.

    One aggregation over the batch, then an unpivot of the few per-column counts.
    """
    columns = columns or tuple(c for c, _ in RAW_CONTRACT)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        dtype = _dtype(raw, c)
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(c))).alias(f"x_{c}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"x_{c}"))
    wide = raw.groupBy("run_date").agg(*aggs)
    stack = ", ".join(f"'{c}', `n_{c}`, `x_{c}`" for c in columns)
    long = wide.selectExpr("run_date", "rows", f"stack({len(columns)}, {stack}) AS (column, nulls, nans)")
    return long.select("run_date", "column", "rows", "nulls", "nans",
                       ((F.col("nulls") + F.col("nans")) / F.col("rows")).alias("null_rate"))


def late_arrival_profile(raw: DataFrame, pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Per batch, how many rows arrived each number of days after pickup."""
    return (raw.where(F.col(pickup).isNotNull())
            .groupBy("run_date", F.date_diff(F.col("run_date"), F.to_date(F.col(pickup))).alias("lag_days"))
            .agg(F.count(F.lit(1)).alias("trips")))


def out_of_span_pickups(raw: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Clean rows dropped only by the pickup-date range, by pickup year and month."""
    f = rule_flags(raw, rules)
    ts = F.col(rules.pickup)
    return (raw.where(f["distance_ok"] & f["complete"] & ~f["in_range"])
            .groupBy(F.year(ts).alias("pickup_year"), F.month(ts).alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("trips"), F.min(ts).alias("first_pickup"),
                 F.max(ts).alias("last_pickup")))


def file_row_counts(raw: DataFrame, rules: TripRules = TripRules()) -> DataFrame:
    """Per raw file: rows read, rows the load keeps, and rows dropped."""
    f = rule_flags(raw, rules)
    return (raw.groupBy("source_file")
            .agg(F.min("run_date").alias("run_date"), F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(f["distance_ok"] & f["complete"] & f["in_range"]).alias("rows_written"))
            .withColumn("rows_dropped", F.col("rows_read") - F.col("rows_written")))


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Trips delivered more than once: deliveries, batches, first and last batch,
    and how many deliveries were exact copies of another.

    Copies are counted by grouping on the full row first, so each trip's work is
    spread over the shuffle rather than collected into one list.
    """
    cols = [c for c in raw.columns]
    per_row = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_row.groupBy("trip_id")
            .agg(F.sum("_n").alias("deliveries"),
                 F.count_distinct("run_date").alias("batches"),
                 F.min("run_date").alias("first_run_date"),
                 F.max("run_date").alias("last_run_date"),
                 F.count(F.lit(1)).alias("_distinct"))
            .where(F.col("deliveries") > 1)
            .select("trip_id", F.col("deliveries").cast("bigint"), "batches", "first_run_date",
                    "last_run_date", (F.col("deliveries") - F.col("_distinct")).cast("bigint").alias("exact_copies")))


def store_and_forward_share(raw: DataFrame, flag: str = "store_and_fwd_flag", vendor: str = "VendorID") -> DataFrame:
    """Per vendor: rows, rows held in the vehicle before sending, unknown flags, share."""
    n = normalised_flag(F.col(flag))
    return (raw.groupBy(F.col(vendor).alias("vendorid"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(n == "Y").alias("flagged"),
                 F.count_if(n.isNull() | ~n.isin("Y", "N")).alias("unknown"))
            .withColumn("share", F.try_divide(F.col("flagged"), F.col("rows") - F.col("unknown"))))


FARE_PARTS: tuple[str, ...] = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                               "improvement_surcharge", "congestion_surcharge", "Airport_fee")


def fare_component_mismatch(raw: DataFrame, tolerance: float = 0.005,
                            parts: tuple[str, ...] = FARE_PARTS) -> DataFrame:
    """Raw rows whose total differs from the sum of its fare parts (NULL parts count 0)."""
    total = F.col("total_amount")
    s = F.lit(0.0)
    for p in parts:
        s = s + F.coalesce(F.col(p), F.lit(0.0))
    return (raw.select("trip_id", "run_date", "total_amount", s.alias("parts"))
            .where(total.isNotNull() & ~F.isnan(total) & (F.abs(total - F.col("parts")) > tolerance))
            .withColumn("diff", F.col("total_amount") - F.col("parts")))


def negative_duration_trips(processed: DataFrame) -> DataFrame:
    """Per batch with such rows: processed trips of zero and of negative duration."""
    d = F.col("trip_duration")
    return (processed.where(d <= 0).groupBy("run_date")
            .agg(F.count_if(d == 0).alias("zero_duration"), F.count_if(d < 0).alias("negative_duration"),
                 F.min(d).alias("min_duration")))


def speed_outliers(processed: DataFrame, max_speed: float = 80.0) -> DataFrame:
    """Processed trips whose average speed (distance units per hour) exceeds `max_speed`."""
    speed = F.col("trip_distance") / (F.col("trip_duration") / 60.0)
    return (processed.where(F.col("trip_duration") > 0)
            .select("trip_id", "run_date", "trip_distance", "trip_duration", speed.alias("speed"))
            .where(F.col("speed") > max_speed))


def route_duration_outliers(processed: DataFrame, min_trips: int = 20, threshold: float = 5.0) -> DataFrame:
    """Trips whose duration is more than `threshold` median absolute deviations
    from the median duration of their route.

    Two exact per-route medians (of durations, then of deviations) joined back on
    the route key; routes are a bounded key space, so the joins are cheap.
    """
    trips = processed.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
    route = ["pulocationid", "dolocationid"]
    med = trips.groupBy(*route).agg(F.count(F.lit(1)).alias("n"), F.median("trip_duration").alias("med"))
    dev = trips.join(med.where(F.col("n") >= min_trips), route)
    dev = dev.withColumn("dev", F.abs(F.col("trip_duration") - F.col("med")))
    mad = dev.groupBy(*route).agg(F.median("dev").alias("mad")).where(F.col("mad") > 0)
    return (dev.join(mad, route)
            .where(F.col("dev") > threshold * F.col("mad"))
            .select("trip_id", "run_date", "pulocationid", "dolocationid", "trip_duration",
                    ((F.col("trip_duration") - F.col("med")) / F.col("mad")).alias("score")))


def latest_delivery_per_trip(processed: DataFrame) -> DataFrame:
    """One processed row per trip, from its latest batch.

    A max over a struct led by run_date keeps the whole latest row per trip in a
    partial aggregation, so a trip delivered many times never needs its rows
    gathered in one place.
    """
    cols = processed.columns
    rest = [c for c in cols if c not in ("trip_id", "run_date")]
    best = processed.groupBy("trip_id").agg(F.max(F.struct("run_date", *rest)).alias("_r"))
    return best.select(*[F.col("trip_id") if c == "trip_id" else F.col(f"_r.{c}").alias(c) for c in cols])


def zone_lookup_issues(zones: DataFrame) -> DataFrame:
    """Lookup problems that change matrix results, one row per (LocationID, issue)."""
    name = strip_ws(F.replace(F.col("Zone"), F.lit('"'), F.lit("")))
    ids = zones.groupBy("LocationID").agg(F.count(F.lit(1)).alias("n"))
    repeated = ids.where(F.col("n") > 1).select("LocationID", F.lit("repeated_id").alias("issue"))
    names = (zones.where(F.col("Zone").isNotNull()).select("LocationID", name.alias("name")).distinct())
    shared_names = names.groupBy("name").agg(F.count_distinct("LocationID").alias("ids")).where(F.col("ids") > 1)
    shared = names.join(shared_names, "name", "left_semi").select("LocationID", F.lit("shared_name").alias("issue"))
    padded_c = has_outer_ws(F.col("Borough")) | has_outer_ws(F.col("Zone"))
    flags = zones.select(
        "LocationID",
        F.explode(F.array_compact(F.array(
            F.when(F.col("Zone").contains('"'), F.lit("quoted")),
            F.when(F.coalesce(padded_c, F.lit(False)), F.lit("padded")),
            F.when(F.col("Zone").isNull(), F.lit("missing_name")),
        ))).alias("issue"),
    )
    return repeated.unionByName(shared).unionByName(flags).distinct()


def midnight_crossing_trips(cleaned: DataFrame, dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """Per pickup date of kept trips: trips, trips ending on a later date, their
    share, and the largest number of days between pickup and dropoff dates.

    The pickup-date range keeps or drops a trip by its pickup alone, so trips
    crossing midnight (or the quarter's end) show how much of the dropoff side
    falls on another date.
    """
    days = F.date_diff(F.to_date(F.col(dropoff)), F.col("pickup_date"))
    return (cleaned.groupBy("pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"), F.count_if(days > 0).alias("crossing"),
                 F.max(days).alias("max_days"))
            .select("pickup_date", "trips", "crossing", (F.col("crossing") / F.col("trips")).alias("share"),
                    "max_days"))


def batch_content_drift(raw: DataFrame, columns: tuple[str, ...] = CODED_COLUMNS, days: int = 7) -> DataFrame:
    """Per run date and coded column, how far the mix of values moved from the `days` days before.

    drift is half the summed difference between each value's share on the date and its share
    over all rows of the dates before it: 0 for the same mix, 1 for nothing in common, NULL if
    there were no rows before.  NULL is a value of its own.

    The rows are reduced to one histogram per date and column, and each histogram is added to
    those dates that look back on it, so trips are read and shuffled once.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = raw.select("run_date", values.alias("v")).groupBy("run_date", "v.column", "v.value").agg(F.count("*").alias("n"))
    checkpoint_root(raw.sparkSession)
    counts = counts.checkpoint()
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days)))
    seen = (
        counts.select("*", ahead.alias("ahead"))
        .groupBy(F.date_add("run_date", F.col("ahead")).alias("run_date"), "column", "value")
        .agg(F.sum(F.when(F.col("ahead") == 0, F.col("n")).otherwise(0)).alias("now"),
             F.sum(F.when(F.col("ahead") > 0, F.col("n")).otherwise(0)).alias("before")))
    # One row per run date and column, as every row has a value in each.
    totals = seen.groupBy("run_date", "column").agg(F.sum("now").alias("rows"), F.sum("before").alias("previous_rows"))
    totals = totals.where("rows > 0")
    apart = F.abs(F.col("now") / F.col("rows") - F.try_divide(F.col("before"), F.col("previous_rows")))
    return (seen.join(totals, ["run_date", "column"]).groupBy("run_date", "column", "rows", "previous_rows")
            .agg((F.sum(apart) / 2).alias("drift")))


def projected_daily_trips(processed: DataFrame, newest: dt.date | None) -> DataFrame:
    """Trips per pickup date so far, and how many to expect once late batches are in.

    `newest` is the latest run date loaded.  From one day of waiting to the next, a pickup date's
    trips grow as they did for all dates old enough to tell; a date is still to go through the
    growth of every wait beyond its age.
    """
    arrivals = processed.groupBy("trip_id", "pickup_date").agg(F.min("run_date").alias("arrived_on"))
    wait = F.greatest(F.date_diff("arrived_on", "pickup_date"), F.lit(0))
    # One row per pickup date and wait.
    counts = arrivals.groupBy("pickup_date", wait.alias("wait")).agg(F.count("*").alias("trips"))
    age = F.date_diff(F.lit(newest).cast("date"), F.col("pickup_date"))

    # No trip has waited longer than its pickup date is old.  So the trips that dates of age k or more
    # had before day k are all their trips, less those that waited k days or more.
    none = F.lit(0).cast("bigint")
    days = counts.select(age.alias("day"), F.col("trips").alias("of_age"), none.alias("waited")).union(
        counts.select("wait", none, "trips")).groupBy("day").agg(F.sum("of_age").alias("of_age"), F.sum("waited").alias("waited"))
    older = Window.partitionBy(F.lit(1)).orderBy(F.desc("day"))
    days = days.withColumn("before", F.sum(F.col("of_age") - F.col("waited")).over(older))
    growth = F.when((F.col("day") >= 1) & (F.col("before") > 0), (F.col("before") + F.col("waited")) / F.col("before")).otherwise(1.0)
    to_come = F.coalesce(F.product(growth).over(older.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0))
    dates = counts.groupBy("pickup_date").agg(F.sum("trips").alias("arrived")).withColumn("day", age)
    return dates.join(days.select("day", to_come.alias("to_come")), "day").select(
        "pickup_date", "arrived", (F.col("arrived") * F.col("to_come")).alias("expected"))
