"""Zones of old trips and pickup forecasts, against plain searches over small made-up tables and later trips."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from cabflow.operators import forecast, zone_grid
from cabflow.plans import zone_history
from tests.conftest import data_dir


def test_every_cell_takes_the_zone_of_the_nearest_known_cell(spark):
    rng = random.Random(3)
    known = {(rng.randrange(250), rng.randrange(401)): rng.randrange(1, 9) for _ in range(40)}
    known |= {(100, 100): 7, (104, 100): 5, (102, 98): 6}  # (102, 100) is equally far from two and nearest to a third
    rows = [(x, y, z) for (x, y), z in known.items()]
    cells = {(r.x, r.y): r.zone for r in zone_grid.all_cells(spark.createDataFrame(rows, "x int, y int, zone int")).collect()}
    assert len(cells) == 250 * 401
    for x, y in [(102, 100), (102, 101), (0, 0), (249, 400), *((rng.randrange(250), rng.randrange(401)) for _ in range(500))]:
        assert cells[x, y] == min(((x - a) ** 2 + (y - b) ** 2, z) for a, b, z in rows)[1]


def test_without_known_points_ends_keep_zone_0(spark):
    none = spark.createDataFrame([], "x int, y int, zone int")
    trip = spark.createDataFrame([(-73.9, 40.7, None, 40.7)], "pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double")
    r = zone_grid.with_zones(trip, zone_grid.all_cells(none)).first()
    assert (r.pickup_location_id, r.dropoff_location_id) == (0, 0)


def poisson_loss(expected: F.Column) -> F.Column:
    return F.sum(expected - F.col("pickups") * F.log(expected)) / F.sum("pickups")


def test_forecast_beats_flat_rates(spark):
    root = data_dir("sf0.1")
    rows = zone_history.pickup_forecast(spark, root)
    real = (spark.read.parquet(f"{root}/taxi_trips.parquet")
            .groupBy(F.col("pickup_location_id").alias("location_id"), F.date_trunc("hour", "pickup_datetime").alias("hour")).agg(F.count("*").alias("pickups")))
    judged = rows.join(real, ["location_id", "hour"], "left").na.fill(0, ["pickups"]).selectExpr("*", "avg(forecast) OVER (PARTITION BY location_id) AS flat")
    mean = rows.agg(F.avg("forecast")).first()[0]
    r = judged.agg(poisson_loss(F.col("forecast")), poisson_loss(F.col("flat")), poisson_loss(F.lit(mean)), F.count("*"), F.min("forecast")).first()
    assert r[3] == 265 * 92 * 24 and r[4] > 0
    assert r[0] < r[1] - 0.05 and r[0] < r[2] - 0.3


def test_zones_and_hours_without_any_trip_get_a_forecast(spark):
    zones = spark.createDataFrame([(1,), (2,)], "location_id int")
    for trips in ([], [(1, dt.datetime(2018, 1, 1, 8)), (None, None), (99, dt.datetime(2018, 1, 1, 8))]):
        past = spark.createDataFrame(trips, "location_id int, pickup_datetime timestamp")
        rates = forecast.weekly_rates(past, zones, 168).collect()
        assert len(rates) == 2 * 168 and all(0 < r.forecast < math.inf for r in rates)
