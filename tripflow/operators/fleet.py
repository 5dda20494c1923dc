"""How many trips are on the road at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trips import epoch_seconds

HOUR = 3600


def trips_under_way_hourly(clean: DataFrame, start: dt.date, end: dt.date, trip: str = "trip_id",
                           pickup: str = "tpep_pickup_datetime", dropoff: str = "tpep_dropoff_datetime") -> DataFrame:
    """For each clock hour from `start` to `end`, the most trips under way at one second, and their mean.

    A trip is under way from its pickup, up to but not including its dropoff, both cut to whole
    seconds; trips without such a second are left out, and trips equal in id, pickup and dropoff
    count once.  Returns `hour_start`, `peak`, `peak_at` (the first second of the hour with that
    many) and `mean_under_way`; hours without any trip are absent.

    The sweep adds up starts and ends per second first, so what follows is bounded by the seconds
    of the period, not by the trips.  Each hour begins with the balance of all hours before it,
    one row per hour, and is swept on its own.
    """
    first = (start - dt.date(1970, 1, 1)).days * 24
    last = ((end - dt.date(1970, 1, 1)).days + 1) * 24
    ends = clean.select(F.col(trip), epoch_seconds(F.col(pickup)).alias("a"), epoch_seconds(F.col(dropoff)).alias("b"))
    ends = ends.where(F.col("b") > F.col("a")).distinct()
    # Trips that began before the period are under way from its first second on.
    events = ends.select(F.explode(F.array(
        F.struct(F.greatest("a", F.lit(first * HOUR)).alias("at"), F.lit(1).alias("change")),
        F.struct(F.greatest("b", F.lit(first * HOUR)).alias("at"), F.lit(-1).alias("change")))).alias("e")).select("e.*")
    hours = clean.sparkSession.range(first, last)
    # Every hour has a first second, even if nothing changes then.
    seconds = (events.where(F.col("at") < last * HOUR).unionByName(hours.select((F.col("id") * HOUR).alias("at"), F.lit(0).alias("change")))
               .groupBy("at").agg(F.sum("change").alias("change"))
               .withColumn("hour", F.floor(F.col("at") / HOUR)))
    before = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = seconds.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(within), (F.col("hour") + 1) * HOUR)
    swept = seconds.join(carried, "hour").select(
        "hour", "at", (until - F.col("at")).alias("lasts"), (F.col("carried") + F.sum("change").over(within)).alias("trips"))
    best = F.max(F.struct(F.col("trips"), (-F.col("at")).alias("at")))
    found = swept.groupBy("hour").agg(best.alias("best"), F.sum(F.col("trips") * F.col("lasts")).alias("total"))
    epoch = F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz")
    moment = lambda seconds: epoch + F.make_dt_interval(secs=seconds)
    return found.where("best.trips > 0").select(
        moment(F.col("hour") * HOUR).alias("hour_start"), F.col("best.trips").alias("peak"),
        moment(-F.col("best.at")).alias("peak_at"), (F.col("total") / HOUR).alias("mean_under_way"))
