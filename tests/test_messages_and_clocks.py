"""Alert texts that only begin like JSON, trips across a clock change, and the stored matrix view."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tripflow.functions.alerts import decode
from tripflow.functions.trips import trip_duration
from tripflow.operators.models import zone_flow_rank
from tripflow.operators.zones import publish_matrix, trip_matrix


def test_text_that_begins_like_json(spark):
    """Made-up messages: only a whole JSON value counts as JSON."""
    expected = {
        "5 retries failed": "text", "null pointer exception": "text", "true story": "text",
        '{"AlarmName":"x"} trailing text': "text", '{"AlarmName":"x"': "text", "1,2": "text", "1] x": "text",
        "": "text", '{"AlarmName":"x"}': "object", " {} ": "object", "5": "non_object", "[1, 2]": "non_object",
    }
    rows = [(m, json.dumps({"Records": [{"Sns": {"Message": m}}]})) for m in expected]
    df = spark.createDataFrame(rows, "m string, envelope string")
    assert {r["m"]: r["s"] for r in decode(df, "envelope").select("m", F.col("status").alias("s")).collect()} == expected


def test_duration_does_not_depend_on_the_session_zone(spark):
    trip = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 3, 10, 3, 10))], "a timestamp_ntz, b timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert trip.select(trip_duration(F.col("a"), F.col("b"))).first()[0] == 40.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_view_agrees_with_the_matrix(spark):
    trips = spark.createDataFrame([(1, 2), (1, 2), (3, 2), (None, 9)], "pulocationid int, dolocationid int")
    zones = spark.createDataFrame([(1, '"A"'), (2, "B"), (3, "A")], "LocationID int, Zone string")
    found = publish_matrix(spark, "view_test_matrix", trips, zones)
    assert sorted(map(str, found.collect())) == sorted(map(str, trip_matrix(trips, zones).collect()))


def test_unconverged_ranks_raise(spark):
    trips = spark.createDataFrame([(i % 7, (i * i + 1) % 11) for i in range(60)], "pulocationid int, dolocationid int")
    with pytest.raises(RuntimeError, match="did not converge"):
        zone_flow_rank(trips, max_iter=2)
