"""Fare quotes: closer than the mean fare, and defined for trips without usable places."""

import math

import pytest
from pyspark.sql import functions as F

from cabflow.plans import trip_stats
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quotes_halve_the_error_of_the_mean_fare(spark, scale):
    trips = spark.read.parquet(f"{data_dir(scale)}/taxi_trips.parquet")
    mean = trips.where("pickup_datetime < '2018-10-01' and abs(fare_amount) < double('inf')").agg(F.avg("fare_amount")).first()[0]
    rows = trip_stats.fare_estimate(spark, data_dir(scale)).collect()
    assert len(rows) == trips.where("pickup_datetime >= '2018-10-01'").count()
    assert all(r.estimated_fare is not None and math.isfinite(r.estimated_fare) for r in rows)
    known = [r for r in rows if r.fare_amount is not None and math.isfinite(r.fare_amount)]
    error = sum(abs(r.estimated_fare - r.fare_amount) for r in known)
    assert error <= sum(abs(mean - r.fare_amount) for r in known) / 2
