"""Medians whose values are spread over many tasks."""

from __future__ import annotations

import random
from statistics import median

from tripflow.operators.dashboards import exact_medians


def test_medians_of_busy_and_rare_keys(spark):
    draw = random.Random(3)
    rows = [("busy", i % 2, draw.uniform(-5, 5)) for i in range(9001)]
    rows += [("ties", 0, float(v)) for v in (2, 2, 2, 7, 7, 7)] + [(None, 0, 1.0), (None, 0, 4.0), ("one", None, 3.5), ("none", 0, None)]
    values: dict = {}
    for a, b, value in rows:
        if value is not None:
            values.setdefault((a, b), []).append(value)
    df = spark.createDataFrame(rows, "a string, b int, v double").repartition(5)
    found = {(r["a"], r["b"]): r["median"] for r in exact_medians(df, ("a", "b"), "v").collect()}
    assert found == {key: median(own) for key, own in values.items()}


def test_no_rows(spark):
    assert exact_medians(spark.createDataFrame([], "a string, v double"), ("a",), "v").count() == 0
