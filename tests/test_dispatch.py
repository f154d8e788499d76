"""Nearest vehicles and driver shifts over small made-up messages, with restarts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from cabflow.operators import dispatch
from cabflow.plans import area_leaders, payments, rides

START = dt.datetime(2019, 6, 3, 8)
PING = "vehicle_id string, ping_time timestamp, longitude double, latitude double"
RIDE = "ride_id bigint, start_time timestamp, start_lon double, start_lat double"


def nearest(spark, scratch, vehicle_pings, ride_rows):
    found = dispatch.nearest_vehicles(spark.createDataFrame(ride_rows, RIDE), spark.createDataFrame(vehicle_pings, PING), f"{scratch}/search")
    return {r.ride_id: r for r in found.collect()}


def test_a_vehicle_stands_where_it_reported_last(spark, scratch):
    def at(minutes):
        return START + dt.timedelta(minutes=minutes)

    pings = [("a", at(0), -73.9, 40.7), ("a", at(5), -73.8, 40.8), ("b", at(1), -73.95, 40.75), ("b", at(1), -73.94, 40.75),
             (None, at(5), -73.9, 40.7), ("far", at(5), 20.0, 10.0)]
    r = nearest(spark, scratch, pings, [(1, at(4), -73.9, 40.7), (2, at(5), -73.9, 40.7), (3, at(11), -73.95, 40.75), (4, at(12), -73.95, 40.75), (5, at(16), -73.9, 40.7)])
    assert (r[1].vehicle_id, r[1].distance_m) == ("a", 0.0)
    assert r[2].vehicle_id == "b" and r[2].ping_time == at(1)
    assert (r[3].vehicle_id, r[3].distance_m) == ("b", 0.0)  # ten minutes old to the second, the smaller longitude counts
    assert r[4].vehicle_id == "a"
    assert tuple(r[5])[2:] == (None, None, None)


def test_ties_go_to_the_smallest_vehicle_id(spark, scratch):
    r = nearest(spark, scratch, [(v, START, -73.9, 40.7) for v in ("b", "a", "é", "B")], [(1, START, -73.7, 40.5)])
    assert r[1].vehicle_id == "B"


def test_most_rides_are_settled_in_their_own_cell(spark, scratch):
    # made-up places, many in a small part of the city and some far off
    def places(n, seed):
        near = spark.range(n).selectExpr("id", f"-73.99 + 0.03 * rand({seed}) AS lon", f"40.74 + 0.03 * rand({seed + 1}) AS lat")
        far = spark.range(n, n + n // 20).selectExpr("id", f"-74.05 + 0.35 * rand({seed + 2}) AS lon", f"40.5 + 0.5 * rand({seed + 3}) AS lat")
        return near.union(far).localCheckpoint()

    rides = places(400, 1).selectExpr("id AS ride_id", "timestamp'2019-06-03 12:00:00' AS start_time", "lon AS start_lon", "lat AS start_lat")
    pings = places(2000, 5).selectExpr("string(id) AS vehicle_id", "timestamp'2019-06-03 11:55:00' AS ping_time", "lon AS longitude", "lat AS latitude")
    got = {r.ride_id: (r.vehicle_id, r.distance_m) for r in dispatch.nearest_vehicles(rides, pings, f"{scratch}/search").collect()}
    metres = dispatch.great_circle_m(*map(F.col, ("start_lon", "start_lat", "longitude", "latitude")))
    want = rides.crossJoin(pings).groupBy("ride_id").agg(F.min(F.struct(metres.alias("m"), "vehicle_id")).alias("best"))
    assert got == {r.ride_id: (r.best.vehicle_id, r.best.m) for r in want.collect()}
    assert spark.read.parquet(f"{scratch}/search/within_8x1").where("sure").count() > 250


def write_part(spark, root, table, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/{table}.parquet")


def test_shifts_go_on_after_a_restart_and_count_a_tour_once(spark, scratch):
    def message(offset, tour, driver, minute):
        value = {"id": tour, "event_date": int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) + minute * 60_000,
                 "tour_value": 10.0, "id_driver": driver, "id_passenger": 1}
        return offset, 0, START, json.dumps(value)

    schema = "offset bigint, partition int, publish_time timestamp, value string"
    first = [message(1, 1, 7, 0), message(2, 2, 7, 60), message(3, 3, 7, 180)]
    write_part(spark, scratch, "payment_events", first, schema)
    shifts = payments.driver_shifts(spark, scratch, out=f"{scratch}/out").orderBy("shift_start").collect()
    assert [(s.tours, s.earnings) for s in shifts] == [(2, 20.0), (1, 10.0)]

    late = [message(4, 4, 7, 120), message(5, 3, 8, 500), message(6, 1, 7, 0)]  # joins both shifts; two replays, one of them altered
    write_part(spark, scratch, "payment_events", late, schema)
    assert [(s.id_driver, s.tours) for s in payments.driver_shifts(spark, scratch, out=f"{scratch}/out").collect()] == [(7, 4)]


def test_a_restart_loses_and_repeats_no_ride(spark, scratch):
    ride_lines, pings = "source string, line string", "offset bigint, publish_time timestamp, value string"
    ping = json.dumps({"vehicle_id": "a", "latitude": 40.7, "longitude": -73.9, "datetime": "2019-06-03 08:00:00"})
    write_part(spark, scratch, "vehicle_pings", [(1, START, ping)], pings)
    write_part(spark, scratch, "ride_event_lines", [("s", "1,2019-06-03 08:01:00,START,-73.9,40.7,1,-1")], ride_lines)
    assert rides.nearest_vehicles(spark, scratch, out=f"{scratch}/out").count() == 1
    again = [("s", "1,2019-06-03 08:01:00,START,-73.9,40.7,1,-1"), ("s", "2,2019-06-03 08:02:00,START,-73.8,40.7,1,-1")]
    write_part(spark, scratch, "ride_event_lines", again, ride_lines)
    rows = rides.nearest_vehicles(spark, scratch, out=f"{scratch}/out").collect()
    assert sorted((r.ride_id, r.vehicle_id) for r in rows) == [(1, "a"), (2, "a")]


def test_leaders_change_only_where_orders_came_and_a_replay_changes_nothing(spark, scratch):
    schema = "id bigint, event_time timestamp, tour_value double, id_driver bigint, id_passenger bigint, location array<double>"

    def orders(*drivers, lon=-73.9):
        return spark.createDataFrame([(i, START, 1.0, d, 1, [lon, 40.7]) for i, d in enumerate(drivers)], schema)

    def state():
        return area_leaders.Store(spark, scratch).current()["leaders"]

    def leaders():
        rows = area_leaders.Store(spark, scratch).read("leaders", area_leaders.LEADERS_SCHEMA).orderBy("area", "rank").collect()
        return [(r.rank, r.id_driver, r.orders) for r in rows]

    sink = area_leaders.leaders_sink(scratch, k=2)
    sink(orders(1, 1, 2, 3), 0)
    assert leaders() == [(1, 1, 2), (2, 2, 1)]
    first = state()
    sink(orders(9, lon=-73.8), 1)
    assert len(leaders()) == 3 and all(state()[p] == folder for p, folder in first.items())
    area_leaders.leaders_sink(scratch, k=2)(orders(9, lon=-73.8), 1)  # a restarted stream repeats its last batch
    sink(orders(3, 3), 2)
    assert sorted(leaders()) == [(1, 3, 3), (1, 9, 1), (2, 1, 2)]
