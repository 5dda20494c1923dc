"""tripflow: a Spark-native pipeline and analytics library for taxi trip records.

The library cleans and enriches daily batches of raw trip records, publishes them
as Parquet tables that are safe to reload, counts trips between zones through a
zone lookup, checks incoming files for missing input and schema drift, and reports
on data quality and job-run logs.  Everything runs on the DataFrame, Spark SQL and
Structured Streaming APIs, so Catalyst plans the work and it scales with the cluster.
"""

from tripflow.rules import TripRules, RAW_CONTRACT, PROCESSED_COLUMNS

__all__ = ["TripRules", "RAW_CONTRACT", "PROCESSED_COLUMNS"]
