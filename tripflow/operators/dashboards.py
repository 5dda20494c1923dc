"""Dashboard aggregations over the processed trip table.

Each report is one declarative aggregation (with partial aggregation before its
shuffle), optionally followed by a window over the already-aggregated rows, so
the work grows with the data while hot keys such as a busy airport zone are
absorbed map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trips import strip_ws
from tripflow.operators.zones import attach_zones, bounded_broadcast
from tripflow.rules import TripRules
from tripflow.session import checkpoint_root

def _n():
    """Row count of a group."""
    return F.count(F.lit(1))
ROUTE = ["pulocationid", "dolocationid"]


def _routes(processed: DataFrame) -> DataFrame:
    return processed.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())


def hourly_demand(processed: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per pickup date and hour."""
    return (processed.groupBy("pickup_date", "pickup_hour")
            .agg(_n().alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_duration").alias("avg_duration")))


def fare_efficiency_by_hour(processed: DataFrame) -> DataFrame:
    """Mean cost per minute (zero-duration trips skipped) and per distance unit,
    by pickup hour and trip category."""
    return (processed.groupBy("pickup_hour", "trip_category")
            .agg(_n().alias("trips"), F.avg("cost_per_minute").alias("avg_cost_per_minute"),
                 F.avg("cost_per_km").alias("avg_cost_per_km")))


def category_mix_by_month(processed: DataFrame) -> DataFrame:
    """Share of each trip category within its pickup month."""
    month = Window.partitionBy("pickup_month")
    return (processed.groupBy("pickup_month", "trip_category").agg(_n().alias("trips"))
            .withColumn("share", F.col("trips") / F.sum("trips").over(month)))


def passenger_count_distribution(processed: DataFrame) -> DataFrame:
    """Trips per passenger count within each vendor, with the vendor share."""
    vendor = Window.partitionBy("vendorid")
    return (processed.groupBy("vendorid", "passenger_count").agg(_n().alias("trips"))
            .withColumn("share", F.col("trips") / F.sum("trips").over(vendor)))


def top_dropoffs_per_zone(processed: DataFrame, k: int = 5) -> DataFrame:
    """The `k` most frequent dropoff ids of each pickup id (ties by lower id)."""
    w = Window.partitionBy("pulocationid").orderBy(F.desc("trips"), F.asc("dolocationid"))
    return (_routes(processed).groupBy(*ROUTE).agg(_n().alias("trips"))
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("pulocationid", "rank", "dolocationid", "trips"))


def busiest_pickup_zones_daily(processed: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The `k` pickup zones with most trips on each date, with their names.

    Names are attached after ranking, from one row per id, so duplicate lookup
    rows never multiply the counts.
    """
    w = Window.partitionBy("pickup_date").orderBy(F.desc("trips"), F.asc("pulocationid"))
    top = (processed.where(F.col("pulocationid").isNotNull())
           .groupBy("pickup_date", "pulocationid").agg(_n().alias("trips"))
           .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    names = zones.groupBy("LocationID").agg(F.min("Zone").alias("zone"))
    return (top.join(bounded_broadcast(names), top["pulocationid"] == names["LocationID"], "left")
            .select("pickup_date", "rank", "pulocationid", "zone", "trips"))


def zone_daily_stats(processed: DataFrame) -> DataFrame:
    """Trips, revenue, mean distance and mean duration per pickup zone and date."""
    return (processed.groupBy("pulocationid", "pickup_date")
            .agg(_n().alias("trips"), F.sum("total_amount").alias("revenue"),
                 F.avg("trip_distance").alias("avg_distance"), F.avg("trip_duration").alias("avg_duration")))


def payment_mix_monthly(processed: DataFrame) -> DataFrame:
    """Trips, revenue and trip share by payment type within each pickup month."""
    month = Window.partitionBy("pickup_month")
    return (processed.groupBy("pickup_month", "payment_type")
            .agg(_n().alias("trips"), F.sum("total_amount").alias("revenue"))
            .withColumn("share", F.col("trips") / F.sum("trips").over(month)))


def vendor_daily_summary(processed: DataFrame) -> DataFrame:
    """Trips, passengers, revenue and zero-passenger trips per vendor and date."""
    return (processed.groupBy("vendorid", "pickup_date")
            .agg(_n().alias("trips"), F.sum("passenger_count").alias("passengers"),
                 F.sum("total_amount").alias("revenue"),
                 F.count_if(F.col("passenger_count") == 0).alias("zero_passenger_trips")))


def tip_rate_by_zone(cleaned: DataFrame) -> DataFrame:
    """Card trips, tipped card trips and tip over fare, by pickup zone.

    `cleaned` is the processed table carrying the raw `fare_amount`,
    `tip_amount` and `payment_type` columns.
    """
    card = cleaned.where((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
    return (card.groupBy("pulocationid")
            .agg(_n().alias("card_trips"), F.count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
                 (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate")))


def airport_trips_daily(processed: DataFrame, zones: DataFrame, service_zone: str = "Airports") -> DataFrame:
    """Daily trips from, to and between airport zones, and their revenue.

    Airport ids are de-duplicated before the lookup, so repeated lookup rows never
    count a trip twice; the id set is small and broadcast after a size check.
    """
    ids = zones.where(F.col("service_zone") == service_zone).select("LocationID").distinct()
    ids = bounded_broadcast(ids)
    pu = ids.select(F.col("LocationID").alias("_pu"), F.lit(True).alias("_from"))
    do = ids.select(F.col("LocationID").alias("_do"), F.lit(True).alias("_to"))
    t = (processed.select("pickup_date", "pulocationid", "dolocationid", "total_amount")
         .join(pu, F.col("pulocationid") == F.col("_pu"), "left")
         .join(do, F.col("dolocationid") == F.col("_do"), "left"))
    fr = F.coalesce(F.col("_from"), F.lit(False))
    to = F.coalesce(F.col("_to"), F.lit(False))
    return (t.where(fr | to).groupBy("pickup_date")
            .agg(F.count_if(fr).alias("from_airport"), F.count_if(to).alias("to_airport"),
                 F.count_if(fr & to).alias("airport_to_airport"), F.sum("total_amount").alias("revenue")))


def borough_matrix(processed: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between pickup and dropoff boroughs, names trimmed, NULLs kept."""
    j = attach_zones(processed.select(*ROUTE), zones, fields=("Borough",))
    return (j.groupBy(strip_ws(F.col("pickup_borough")).alias("pickup_borough"),
                      strip_ws(F.col("dropoff_borough")).alias("dropoff_borough"))
            .agg(_n().alias("trip_count")))


def unknown_zone_trips(processed: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips whose pickup or dropoff id is NULL or absent from the lookup, by side and id."""
    ids = bounded_broadcast(zones.select("LocationID").distinct())
    sides = processed.select(F.explode(F.array(
        F.struct(F.lit("pickup").alias("side"), F.col("pulocationid").alias("location_id")),
        F.struct(F.lit("dropoff").alias("side"), F.col("dolocationid").alias("location_id")),
    )).alias("s")).select("s.side", "s.location_id")
    unmatched = sides.join(ids, sides["location_id"] == ids["LocationID"], "left_anti")
    return unmatched.groupBy("side", "location_id").agg(_n().alias("trips"))


def hour_of_week_profile(processed: DataFrame, start: dt.date = TripRules.start,
                         end: dt.date = TripRules.end) -> DataFrame:
    """Mean trips per weekday (1 = Monday) and hour over the days of the span."""
    spark = processed.sparkSession
    days = (spark.sql(f"SELECT explode(sequence(DATE'{start}', DATE'{end}')) AS d")
            .groupBy(F.dayofweek("d").alias("_dw")).agg(_n().alias("days")))
    dow = ((F.dayofweek("pickup_date") + 5) % 7) + 1
    prof = processed.groupBy(dow.alias("day_of_week"), "pickup_hour").agg(_n().alias("trips"))
    days = days.select((((F.col("_dw") + 5) % 7) + 1).alias("day_of_week"), "days")
    # `days` has at most seven rows, one per weekday.
    return (prof.join(F.broadcast(days), "day_of_week", "left")
            .withColumn("avg_trips", F.col("trips") / F.col("days"))
            .select("day_of_week", "pickup_hour", "trips", "days", "avg_trips"))


def rolling_7day_zone_trips(processed: DataFrame, days: int = 7) -> DataFrame:
    """Per pickup zone and date: trips that day and over the `days` days ending then."""
    daily = (processed.where(F.col("pulocationid").isNotNull())
             .groupBy("pulocationid", "pickup_date").agg(_n().alias("trips")))
    w = (Window.partitionBy("pulocationid").orderBy(F.unix_date("pickup_date"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("trips_7d", F.sum("trips").over(w))


def zone_month_growth(processed: DataFrame) -> DataFrame:
    """Trips per pickup zone and month against the zone's previous month."""
    monthly = (processed.where(F.col("pulocationid").isNotNull())
               .groupBy("pulocationid", "pickup_month").agg(_n().alias("trips")))
    prev = monthly.select("pulocationid", (F.col("pickup_month") + 1).alias("pickup_month"),
                          F.col("trips").alias("_prev"))
    prev_trips = F.when(F.col("pickup_month") == 1, F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.col("_prev"), F.lit(0).cast("bigint")))
    return (monthly.join(prev, ["pulocationid", "pickup_month"], "left")
            .withColumn("prev_trips", prev_trips)
            .withColumn("change", F.try_divide(F.col("trips") - F.col("prev_trips"), F.col("prev_trips")))
            .select("pulocationid", "pickup_month", "trips", "prev_trips", "change"))


def revenue_rollup(processed: DataFrame, zones: DataFrame) -> DataFrame:
    """Revenue by borough, zone and month with borough, month and grand subtotals.

    A rollup over (month, borough, zone) yields exactly the four levels; the
    grouping id names each one.
    """
    j = attach_zones(processed.select("pulocationid", "pickup_month", "total_amount"), zones,
                     roles={"pickup": "pulocationid"}, fields=("Borough", "Zone"))
    j = j.select(strip_ws(F.col("pickup_borough")).alias("borough"),
                 strip_ws(F.col("pickup_zone")).alias("zone"), "pickup_month", "total_amount")
    sets = (j.rollup("pickup_month", "borough", "zone")
            .agg(F.grouping_id().alias("_g"), _n().alias("trips"), F.sum("total_amount").alias("revenue")))
    level = (F.when(F.col("_g") == 0, "zone").when(F.col("_g") == 1, "borough")
             .when(F.col("_g") == 3, "month").otherwise("total"))
    return sets.select(level.alias("level"), "borough", "zone", "pickup_month", "trips", "revenue")


def top_routes(processed: DataFrame, k: int = 20) -> DataFrame:
    """The `k` most travelled id pairs, with their share of all processed trips.

    One partially aggregated pass counts every id pair, NULL ids included, and
    the counts (one row per pair) are checkpointed to the shared checkpoint
    folder; the total and the top `k` both read them, so the trips are scanned
    once.
    """
    checkpoint_root(processed.sparkSession)
    pairs = processed.groupBy(*ROUTE).agg(_n().alias("trips")).checkpoint()
    total = pairs.agg(F.sum("trips")).scalar()
    counts = _routes(pairs)
    w = Window.orderBy(F.desc("trips"), "pulocationid", "dolocationid")
    top = counts.orderBy(F.desc("trips"), "pulocationid", "dolocationid").limit(k)
    return (top.withColumn("rank", F.row_number().over(w))
            .select("rank", "pulocationid", "dolocationid", "trips", (F.col("trips") / total).alias("share")))


def exact_medians(df: DataFrame, keys: tuple[str, ...], value: str) -> DataFrame:
    """The exact median of `value` per `keys`, however many distinct values a busy key has.

    Values are counted and ranged over all tasks, so a busy key is spread over several.  The
    counts of the ranges before then tell which one holds the middle.  NULL values don't count; keys
    without any other value are left out, and NULL keys are keys of their own.
    """
    checkpoint_root(df.sparkSession)
    counted = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("value")).agg(_n().alias("n"))
    # Stored, so that a repeated task can't cut the ranges elsewhere.
    ranged = counted.repartitionByRange(*keys, "value").withColumn("range", F.spark_partition_id()).checkpoint()
    by_key = Window.partitionBy(*keys)
    ranges = ranged.groupBy(*keys, "range").agg(F.sum("n").alias("own")).withColumns({
        "before": F.sum("own").over(by_key.orderBy("range")) - F.col("own"), "total": F.sum("own").over(by_key)})
    # Of an even number of values, the two in the middle.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = ranges.where((F.col("before") < high) & (F.col("before") + F.col("own") >= low))
    same = F.col("r.range") == F.col("m.range")
    for key in keys:
        same &= F.col(f"r.{key}").eqNullSafe(F.col(f"m.{key}"))
    held = ranged.alias("r").join(middle.alias("m"), same).select("r.*", "before", "total")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    held = held.withColumn("upto", upto)
    return held.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).groupBy(*keys).agg(
        ((F.min("value") + F.max("value")) / 2).alias("median"))


def zone_pair_fare_per_distance(processed: DataFrame) -> DataFrame:
    """Per id pair: trips, exact median and mean of the amount per distance unit,
    for route-level pricing checks."""
    routes = _routes(processed)
    means = routes.groupBy(*ROUTE).agg(_n().alias("trips"), F.avg("cost_per_km").alias("mean_cost_per_km"))
    return means.join(exact_medians(routes, ROUTE, "cost_per_km"), list(ROUTE), "left").select(
        *ROUTE, "trips", F.col("median").alias("median_cost_per_km"), "mean_cost_per_km")


def route_distance_median(processed: DataFrame) -> DataFrame:
    """Exact median distance and duration per id pair."""
    return (_routes(processed).groupBy(*ROUTE)
            .agg(_n().alias("trips"), F.median("trip_distance").alias("median_distance"),
                 F.median("trip_duration").alias("median_duration")))
