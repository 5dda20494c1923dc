"""Runnable jobs: each takes a session and the folder holding the tables.

The folder holds one Parquet table per dataset (`trip_records`, `taxi_zones`,
`job_runs`, `alerts`, `file_manifest`).  Jobs that write keep their output in a
fresh folder under the session's shared work folder (see `tripflow.session`),
so runs never collide and nothing machine-local is used on a cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import approx, dashboards, fleet, manifest, models, quality, retries, runlog, zones
from tripflow.operators.cleaning import clean_trips, preview
from tripflow.plans import pipeline, publishing
from tripflow.rules import ALERT_SCHEMA, JOB_RUN_SCHEMA, RAW_TRIP_SCHEMA, TripRules
from tripflow.session import lasting_dir, work_dir
from tripflow.sources.catalog import catalog_folder
from tripflow.streaming import jobs as streams

# The run date the single-date jobs load unless told otherwise.
DEFAULT_RUN_DATE = dt.date(2024, 2, 15)

# Catalog table of the processed trips, one partition per run date.
PROCESSED_TABLE = "processed_trips"
# Catalog table of the batches that passed the size check.
CHECKED_TABLE = "checked_trips"
# Catalog table of the zone lookup.
ZONES_TABLE = "zone_lookup"


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` in the folder `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table `name` read from the folder `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trip records."""
    return table(spark, data_dir, "trip_records")


def processed_trips(spark: SparkSession, data_dir: str, rules: TripRules = TripRules()) -> DataFrame:
    """The raw trips cleaned and enriched by `rules`."""
    return pipeline.process_trips(raw_trips(spark, data_dir), rules)


def zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup."""
    return table(spark, data_dir, "taxi_zones")


# Loads and the processed table ------------------------------------------------

def process_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip cleaned and enriched into the processed trip table."""
    return processed_trips(spark, data_dir)


def daily_load(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Loads one run date's batch and makes it that date's partition of the processed table.

    The table lies in one lasting folder that every load adds to; its other dates are untouched.
    """
    out = lasting_dir(spark, PROCESSED_TABLE)

    def read() -> DataFrame:
        return raw_trips(spark, data_dir).where(F.col("run_date") == F.lit(run_date))

    return pipeline.daily_load(spark, read, out, run_date, PROCESSED_TABLE)


def backfill_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the processed table for every run date present, with per-date counts."""
    return pipeline.backfill_run_dates(spark, raw_trips(spark, data_dir), lasting_dir(spark, PROCESSED_TABLE), PROCESSED_TABLE)


def catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfills the processed table, registers it and lists its partitions with row counts."""
    out = lasting_dir(spark, PROCESSED_TABLE)
    pipeline.backfill_run_dates(spark, raw_trips(spark, data_dir), out)
    return pipeline.catalog_partitions(spark, out, PROCESSED_TABLE, processed_trips(spark, data_dir).schema)


def write_by_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the processed trips in one folder per pickup date; rows per folder."""
    return pipeline.write_by_pickup_date(processed_trips(spark, data_dir), work_dir(spark, "by_pickup_date"))


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every raw row the cleaning drops, with its first failed rule, beside the processed table."""
    return pipeline.quarantine_table(raw_trips(spark, data_dir), work_dir(spark, "quarantine"))


def load_conforming_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads rows of files that pass the file audit; quarantines the rest."""
    return pipeline.load_conforming_files(spark, table(spark, data_dir, "file_manifest"),
                                          raw_trips(spark, data_dir), work_dir(spark, "conforming"))


def publish_checked_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows the dashboards only batches of a usual size and holds the others back for review."""
    return publishing.publish_checked_batches(spark, raw_trips(spark, data_dir), lasting_dir(spark, CHECKED_TABLE), CHECKED_TABLE)


def preview_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 processed trips by trip_id and run_date."""
    return preview(processed_trips(spark, data_dir), 100, ["trip_id", "run_date"])


def latest_delivery_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """One processed row per trip, from its latest batch."""
    return quality.latest_delivery_per_trip(processed_trips(spark, data_dir))


def batch_content_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and coded column, how far the mix of values moved from the week before."""
    return quality.batch_content_drift(raw_trips(spark, data_dir))


def projected_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date so far, and how many to expect once late batches are in."""
    newest = raw_trips(spark, data_dir).agg(F.max("run_date")).first()[0]
    return quality.projected_daily_trips(processed_trips(spark, data_dir), newest)


def trips_under_way_hourly(spark: SparkSession, data_dir: str, rules: TripRules = TripRules()) -> DataFrame:
    """For each hour, the most trips on the road at one moment, when that was, and the mean."""
    return fleet.trips_under_way_hourly(clean_trips(raw_trips(spark, data_dir), rules), rules.start, rules.end)


# Zone matrix ------------------------------------------------------------------

def trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per ordered pair of zone names, published as a replaceable view."""
    return zones.publish_matrix(spark, "trip_matrix", processed_trips(spark, data_dir), zone_table(spark, data_dir))


def trips_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every processed trip with borough, zone and service zone of both ends, as a permanent view.

    Loads the processed table and the zone lookup into the catalog first, so that the view has
    something to stand on; loads of single dates show in it without publishing it again.
    """
    backfill_run_dates(spark, data_dir)
    folder = lasting_dir(spark, ZONES_TABLE)
    zone_table(spark, data_dir).write.mode("overwrite").parquet(folder)
    catalog_folder(spark, folder, ZONES_TABLE)
    return zones.publish_trips_with_zones(spark, "trips_with_zones", PROCESSED_TABLE, ZONES_TABLE)


def trip_matrix_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip matrix with quoted and bare spellings of a zone name merged."""
    return zones.trip_matrix(processed_trips(spark, data_dir), zone_table(spark, data_dir), merge_quoted=True)


def trip_matrix_for_run_date(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Trip matrix of one run date's partition of the processed table."""
    raw = raw_trips(spark, data_dir).where(F.col("run_date") == F.lit(run_date))
    return zones.trip_matrix(pipeline.process_trips(raw), zone_table(spark, data_dir))


def zone_lookup_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup problems that change matrix results."""
    return quality.zone_lookup_issues(zone_table(spark, data_dir))


# Data quality -----------------------------------------------------------------

def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, surviving cleaning, dropped, and finally kept."""
    return quality.cleaning_audit(raw_trips(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips delivered more than once."""
    return quality.duplicate_deliveries(raw_trips(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between pickup and arrival, per batch."""
    return quality.late_arrival_profile(raw_trips(spark, data_dir))


def null_profile_by_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of the load's raw columns, per batch."""
    return quality.null_profile_by_run_date(raw_trips(spark, data_dir))


def out_of_span_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips dropped only by the pickup-date range, by pickup month."""
    return quality.out_of_span_pickups(raw_trips(spark, data_dir))


def file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read and written per raw file."""
    return quality.file_row_counts(raw_trips(spark, data_dir))


def midnight_crossing_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept trips whose dropoff falls on a later date than the pickup, per pickup date."""
    return quality.midnight_crossing_trips(clean_trips(raw_trips(spark, data_dir)))


def file_landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each run date's listed files landed, relative to the date."""
    return manifest.file_landing_latency(table(spark, data_dir, "file_manifest"))


def schema_drift_by_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, how many listed files drift from the raw contract, and in which columns."""
    return manifest.schema_drift_by_run_date(table(spark, data_dir, "file_manifest"))


def store_and_forward_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-then-sent records per vendor."""
    return quality.store_and_forward_share(raw_trips(spark, data_dir))


def fare_component_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips whose total differs from the sum of its fare parts."""
    return quality.fare_component_mismatch(raw_trips(spark, data_dir))


def negative_duration_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips with zero or negative duration, per batch."""
    return quality.negative_duration_trips(processed_trips(spark, data_dir))


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips with implausible average speed."""
    return quality.speed_outliers(processed_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed trips far from their route's typical duration."""
    return quality.route_duration_outliers(processed_trips(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed raw file's columns against the raw contract."""
    return manifest.schema_drift(table(spark, data_dir, "file_manifest"))


def audit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed raw files with their rows and whether they are usable."""
    return manifest.audit_files(table(spark, data_dir, "file_manifest"), raw_trips(spark, data_dir))


# Dashboards -------------------------------------------------------------------

def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean duration per pickup date and hour."""
    return dashboards.hourly_demand(processed_trips(spark, data_dir))


def fare_efficiency_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cost per minute and per distance unit by pickup hour and trip category."""
    return dashboards.fare_efficiency_by_hour(processed_trips(spark, data_dir))


def category_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Short, Medium and Long trips in each pickup month."""
    return dashboards.category_mix_by_month(processed_trips(spark, data_dir))


def passenger_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per passenger count within each vendor, with the vendor share."""
    return dashboards.passenger_count_distribution(processed_trips(spark, data_dir))


def top_dropoffs_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent dropoff ids of each pickup id."""
    return dashboards.top_dropoffs_per_zone(processed_trips(spark, data_dir))


def busiest_pickup_zones_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pickup zones of each pickup date, with their names."""
    return dashboards.busiest_pickup_zones_daily(processed_trips(spark, data_dir), zone_table(spark, data_dir))


def zone_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, mean distance and mean duration per pickup zone and date."""
    return dashboards.zone_daily_stats(processed_trips(spark, data_dir))


def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and trip share by payment type for each pickup month."""
    return dashboards.payment_mix_monthly(processed_trips(spark, data_dir))


def vendor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, passengers, revenue and zero-passenger trips per vendor and date."""
    return dashboards.vendor_daily_summary(processed_trips(spark, data_dir))


def tip_rate_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips over fares of card-paid trips, per pickup zone."""
    return dashboards.tip_rate_by_zone(clean_trips(raw_trips(spark, data_dir)))


def airport_trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips from, to and between airport zones, with their revenue."""
    return dashboards.airport_trips_daily(processed_trips(spark, data_dir), zone_table(spark, data_dir))


def borough_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between pickup and dropoff boroughs."""
    return dashboards.borough_matrix(processed_trips(spark, data_dir), zone_table(spark, data_dir))


def unknown_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pickup or dropoff id has no zone in the lookup, by side and id."""
    return dashboards.unknown_zone_trips(processed_trips(spark, data_dir), zone_table(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trips per weekday and hour over the quarter."""
    return dashboards.hour_of_week_profile(processed_trips(spark, data_dir))


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone and date, trips in the seven days ending that date."""
    return dashboards.rolling_7day_zone_trips(processed_trips(spark, data_dir))


def zone_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in trips per pickup zone."""
    return dashboards.zone_month_growth(processed_trips(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by borough, zone and month with borough, month and grand subtotals."""
    return dashboards.revenue_rollup(processed_trips(spark, data_dir), zone_table(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most travelled id pairs, with their share of all trips."""
    return dashboards.top_routes(processed_trips(spark, data_dir))


def zone_pair_fare_per_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and mean amount per distance unit for each pickup-dropoff id pair."""
    return dashboards.zone_pair_fare_per_distance(processed_trips(spark, data_dir))


def route_distance_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median distance and duration per id pair."""
    return dashboards.route_distance_median(processed_trips(spark, data_dir))


# Approximate aggregates -------------------------------------------------------

def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate duration percentiles (50, 90, 99) per trip category."""
    return approx.approx_duration_quantiles(processed_trips(spark, data_dir))


def approx_distinct_routes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and approximate distinct id pairs per pickup date."""
    return approx.approx_distinct_routes_daily(processed_trips(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id pairs carrying at least one percent of trips."""
    return approx.approx_heavy_routes(processed_trips(spark, data_dir))


def approx_median_fare_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median amount per pickup zone."""
    return approx.approx_median_fare_by_zone(processed_trips(spark, data_dir))


# Models -----------------------------------------------------------------------

def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each zone in the trip flow network."""
    return models.zone_flow_rank(processed_trips(spark, data_dir))


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fare model on distance and duration, with its RMSE."""
    return models.fare_regression(processed_trips(spark, data_dir))


def fare_residual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose amount is far from the fitted fare model."""
    return models.fare_residual_outliers(processed_trips(spark, data_dir))


def tip_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of a logistic model of whether a card trip is tipped."""
    return models.tip_likelihood_model(clean_trips(raw_trips(spark, data_dir)))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hourly trips expected per pickup zone."""
    return models.zone_demand_forecast(processed_trips(spark, data_dir))


def trip_category_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip categories predicted from distance alone against the actual ones."""
    return models.trip_category_model_calibration(processed_trips(spark, data_dir))


# Run logs and alerts ----------------------------------------------------------

def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failure notification decoded into alarm name, reason and parse status."""
    return runlog.decode_alerts(table(spark, data_dir, "alerts"))


def latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's most recent run and whether it is still running."""
    return runlog.latest_run(table(spark, data_dir, "job_runs"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retry run classified recovered, needing intervention or pending."""
    return runlog.retry_outcomes(table(spark, data_dir, "job_runs"))


def job_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: runs by final state, retries, success rate and median run time."""
    return runlog.job_run_stats(table(spark, data_dir, "job_runs"))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the longest streak of finished runs that did not succeed."""
    return runlog.failure_streaks(table(spark, data_dir, "job_runs"))


def daily_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date of the daily load: attempts, first and last state, recovery."""
    return runlog.daily_load_status(table(spark, data_dir, "job_runs"))


def error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs with an error per job and first line of the error message."""
    return runlog.error_classes(table(spark, data_dir, "job_runs"))


def alert_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded alerts per day, alarm name, reason and status."""
    return runlog.alert_summary_daily(runlog.decode_alerts(table(spark, data_dir, "alerts")))


def dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest delivery of each notification message and its delivery count."""
    return runlog.dedupe_alerts(table(spark, data_dir, "alerts"))


def alert_run_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip-load alert with the daily load run last started before it."""
    return runlog.alert_run_match(runlog.decode_alerts(table(spark, data_dir, "alerts")),
                                  table(spark, data_dir, "job_runs"))


def retry_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which alerts start a retry of the daily trip load, and what stops the others."""
    return retries.retry_decisions(runlog.decode_alerts(table(spark, data_dir, "alerts")), table(spark, data_dir, "job_runs"))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each failed first try with all its retries, how it ended and how long recovery took."""
    return retries.failure_incidents(table(spark, data_dir, "run_attempts"))


def retry_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the time between failed runs and their retries against the configured delay."""
    return retries.retry_delay_profile(table(spark, data_dir, "run_attempts"))


# Streams over the tables ------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh output and checkpoint folders for one run of stream job `name`."""
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup zone in 15-minute windows, over the trip stream."""
    out, ck = _stream_dirs(spark, "stream_zone_windows")
    return streams.streaming_zone_windows(spark, table_path(data_dir, "trip_records"), RAW_TRIP_SCHEMA, out, ck)


def streaming_windows_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed zone counts over the trip stream, dropping rows over an hour late."""
    out, ck = _stream_dirs(spark, "stream_watermark")
    return streams.streaming_windows_with_watermark(spark, table_path(data_dir, "trip_records"),
                                                    RAW_TRIP_SCHEMA, out, ck)


def streaming_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone trip matrix kept current over the raw trip stream."""
    out, ck = _stream_dirs(spark, "stream_trip_matrix")
    return streams.streaming_trip_matrix(spark, table_path(data_dir, "trip_records"), RAW_TRIP_SCHEMA,
                                         zone_table(spark, data_dir), out, ck)


def streaming_run_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning counts per batch kept current over the raw trip stream."""
    out, ck = _stream_dirs(spark, "stream_run_date_audit")
    return streams.streaming_run_date_audit(spark, table_path(data_dir, "trip_records"), RAW_TRIP_SCHEMA, out, ck)


def streaming_decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications decoded as they arrive."""
    out, ck = _stream_dirs(spark, "stream_decode_alerts")
    return streams.streaming_decode_alerts(spark, table_path(data_dir, "alerts"), ALERT_SCHEMA, out, ck)


def streaming_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each job's latest run kept current over the run-status stream."""
    out, ck = _stream_dirs(spark, "stream_latest_run")
    return streams.streaming_latest_run(spark, table_path(data_dir, "job_runs"), JOB_RUN_SCHEMA, out, ck)


def register_processed(spark: SparkSession, path: str) -> DataFrame:
    """Catalogs an already written processed folder as the processed table."""
    return catalog_folder(spark, path, PROCESSED_TABLE)
