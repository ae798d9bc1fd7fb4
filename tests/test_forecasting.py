"""Forecasts learn only from what was known when they were due."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans.forecasting import checkin_propensity, forecast_demand

SCHEMA = "source string, dest string, travel_date date, requested_class string, npass int, received_at timestamp"
FIRST = date(2025, 3, 1)


def booking(day, lead, seats, dest="BBB"):
    """A booking received ``lead`` days before a travel day."""
    travel = FIRST + timedelta(days=day)
    noon = datetime(travel.year, travel.month, travel.day, 12)
    return "AAA", dest, travel, "economy", seats, noon - timedelta(days=lead)


def forecasts(spark, rows):
    found = forecast_demand(spark.createDataFrame(rows, SCHEMA), horizon_days=14).collect()
    return {(r.dest, (r.travel_date - FIRST).days): (r.seats_known, r.forecast_seats, r.actual_seats) for r in found}


def test_the_curve_comes_from_days_that_had_ended(spark):
    rows = [booking(0, 20, 1), booking(0, 3, 3),                      # a quarter known at the horizon
            booking(14, 20, 2), booking(14, 1, 2),                    # day 0 has not ended when this is due
            booking(15, 14, 5), booking(15, 13, 9), booking(15, -2, 1),
            booking(15, 30, 2, "CCC"), booking(40, 3, 4, "CCC")]
    found = forecasts(spark, rows)
    assert found["BBB", 0] == (1, 1.0, 4)
    assert found["BBB", 14] == (2, 2.0, 4)
    assert found["BBB", 15] == (5, 20.0, 15)
    assert found["CCC", 15] == (2, 8.0, 2)   # no history of its own: the curve of all routes
    assert found["CCC", 40] == (0, 0.0, 4)


def test_later_days_do_not_change_earlier_forecasts(spark):
    rows = [booking(d, lead, 1 + (d + lead) % 4) for d in range(0, 60, 5) for lead in (1, 10, 16, 30)]
    before = forecasts(spark, rows)
    after = forecasts(spark, rows + [booking(30, 2, 50), booking(30, 40, 7, "CCC")])
    assert {k: v for k, v in after.items() if k[1] < 30} == {k: v for k, v in before.items() if k[1] < 30}
    assert after["BBB", 45] != before["BBB", 45]


def test_checkin_scores_are_held_out_by_party(spark, sf0001):
    scored = checkin_propensity(spark, sf0001)
    assert scored.groupBy("passenger_id").agg(F.count_distinct("split").alias("n")).where(
        "passenger_id IS NOT NULL AND n > 1").count() == 0
    rows = scored.where("split = 'test'").toPandas()
    chance = rows.p_check_in.where(rows.label == 1, 1 - rows.p_check_in)
    assert rows.p_check_in.between(0, 1).all() and len(rows)
    assert rows.test_loss.iloc[0] == pytest.approx(-np.log(chance).mean())
    assert rows.test_loss.iloc[0] < 1.1 * rows.base_loss.iloc[0]
