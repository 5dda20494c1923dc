"""Approximate aggregates for large trip tables.

Quantiles use Spark's mergeable quantile summaries and distinct counts use
HyperLogLog++ sketches: both are built per partition and merged, so memory per
group stays fixed however many trips a hot zone or route holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import checkpoint_root

ROUTE = ["pulocationid", "dolocationid"]

# Accuracy of the quantile summaries: the rank error is at most 1 / accuracy of n.
QUANTILE_ACCURACY = 1000


def _n():
    """Row count of a group."""
    return F.count(F.lit(1))


def _routes(processed: DataFrame) -> DataFrame:
    return processed.where(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())


def approx_duration_quantiles(processed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th duration percentiles per trip category."""
    q = F.percentile_approx("trip_duration", [0.5, 0.9, 0.99], accuracy)
    return (processed.groupBy("trip_category").agg(_n().alias("n"), q.alias("_q"))
            .select("trip_category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_median_fare_by_zone(processed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trip count and approximate median total amount per pickup zone."""
    return (processed.groupBy("pulocationid")
            .agg(_n().alias("trips"), F.percentile_approx("total_amount", 0.5, accuracy).alias("median_fare")))


def approx_distinct_routes_daily(processed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and approximate distinct routes travelled per pickup date."""
    route = F.struct(*ROUTE)
    return (_routes(processed).groupBy("pickup_date")
            .agg(_n().alias("trips"), F.approx_count_distinct(route, rsd).alias("routes")))


def approx_heavy_routes(processed: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least `share` of all trips with both ids known.

    Route counts come from one partially aggregated pass (map-side combining
    absorbs the busiest routes), so the reported counts are exact and every
    heavy route is found.  The counts, one row per route, are checkpointed to the
    shared checkpoint folder, so the total and the filter read them instead of
    scanning the trips twice; the threshold is applied as a literal filter.
    """
    checkpoint_root(processed.sparkSession)
    counts = _routes(processed).groupBy(*ROUTE).agg(_n().alias("trips")).checkpoint()
    total = counts.agg(F.sum("trips")).first()[0] or 0
    return counts.where(F.col("trips") >= F.lit(share * total)).select(*ROUTE, "trips")
