"""Queries whose output is not fixed in full, checked by their own definitions.

The demand forecast is recomputed in pandas from its stated weighting.  The
watermarked stream, the tip model and the category calibration are checked
against properties any correct answer has: nothing invented beyond the full
window counts, metrics within their ranges, and row counts that add up.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from tripflow import jobs
from tripflow.operators.cleaning import clean_trips


@pytest.fixture(scope="module")
def processed(spark, small_dir) -> pd.DataFrame:
    return jobs.process_trips(spark, small_dir).toPandas()


def test_demand_forecast_matches_weighted_history(spark, small_dir, processed):
    dates = pd.to_datetime(processed.pickup_date).dt.date
    first, target = dates.min(), dates.max() + dt.timedelta(days=1)
    dow = target.isoweekday()

    def weight(d: dt.date) -> float:
        return 0.5 ** (((target - d).days / 7.0) / 4.0)

    calendar = [first + dt.timedelta(days=i) for i in range((target - first).days)]
    same_day = [d for d in calendar if d.isoweekday() == dow]
    denom = sum(weight(d) for d in same_day)
    history = processed[(dates < target) & processed.pulocationid.notna()
                        & dates.map(lambda d: d.isoweekday() == dow)]
    expected = (history.assign(w=dates[history.index].map(weight))
                .groupby(["pulocationid", "pickup_hour"]).w.sum() / denom)
    got = jobs.zone_demand_forecast(spark, small_dir).toPandas()
    assert len(got) == len(expected)
    assert set(got.forecast_date) == {target}
    assert set(got.history_days) == {len(same_day)}
    for row in got.itertuples():
        assert math.isclose(row.forecast_trips, expected[(row.pulocationid, row.pickup_hour)], rel_tol=1e-9)


def test_watermark_windows_never_exceed_full_windows(spark, small_dir):
    full = jobs.streaming_zone_windows(spark, small_dir).toPandas()
    late_dropped = jobs.streaming_windows_with_watermark(spark, small_dir).toPandas()
    key = ["pulocationid", "window_start"]
    merged = late_dropped.merge(full, on=key, how="left", suffixes=("", "_full"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.trips <= merged.trips_full).all()
    assert (pd.to_datetime(late_dropped.window_end) - pd.to_datetime(late_dropped.window_start)
            == pd.Timedelta(minutes=15)).all()
    assert late_dropped.trips.sum() <= full.trips.sum()


def test_tip_model_metrics_are_consistent(spark, small_dir):
    card = clean_trips(jobs.raw_trips(spark, small_dir)).where("payment_type = 1 AND tip_amount IS NOT NULL").count()
    row = jobs.tip_likelihood_model(spark, small_dir).first()
    assert row.train_rows + row.test_rows == card
    assert row.test_rows > 0
    assert 0.0 <= row.auc <= 1.0
    assert 0.0 <= row.base_rate <= 1.0 and 0.0 <= row.mean_predicted <= 1.0
    assert math.isclose(row.majority_accuracy, max(row.base_rate, 1 - row.base_rate))


def test_category_calibration_shares_add_up(spark, small_dir):
    got = jobs.trip_category_model_calibration(spark, small_dir).toPandas()
    assert set(got.actual_category) <= {"Short", "Medium", "Long"}
    assert set(got.predicted_category) <= {"Short", "Medium", "Long"}
    for _, group in got.groupby("actual_category"):
        assert math.isclose(group.share_of_actual.sum(), 1.0, rel_tol=1e-9)
