"""Spatial keys: geohash against a bisection encoder, grid and block laws."""

import random

from pyspark.sql import functions as F

from cabflow.functions import geo

BASE32 = "0123456789bcdefghjkmnpqrstuvwxyz"


def bisection_geohash(lat: float, lon: float, precision: int) -> str:
    """Textbook geohash: halve the longitude and latitude ranges in turn."""
    lat_rng, lon_rng = [-90.0, 90.0], [-180.0, 180.0]
    bits, even, out, ch = 0, True, [], 0
    while len(out) < precision:
        rng, v = (lon_rng, lon) if even else (lat_rng, lat)
        mid = (rng[0] + rng[1]) / 2
        ch <<= 1
        if v >= mid:
            ch |= 1
            rng[0] = mid
        else:
            rng[1] = mid
        even = not even
        bits += 1
        if bits == 5:
            out.append(BASE32[ch])
            bits, ch = 0, 0
    return "".join(out)


def test_geohash_known_value(spark):
    df = spark.createDataFrame([(40.75501251220703, -73.99101257324219)], "lat double, lon double")
    got = geo.with_geohash(df, "lat", "lon", "g", 7, single_precision=True).first().g
    assert got == "dr5ru71"


def test_geohash_matches_bisection_at_several_precisions(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(300)]
    pts += [(40.5, -74.25), (0.0, 0.0), (-90.0, -180.0), (89.999, 179.999)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    for p in (1, 4, 6, 7, 9, 12):
        got = [r.g for r in geo.with_geohash(df, "lat", "lon", "g", p).collect()]
        want = [bisection_geohash(lat, lon, p) for lat, lon in pts]
        assert got == want, p


def test_geohash_prefixes_nest(spark):
    df = spark.createDataFrame([(40.7, -73.9), (-33.9, 151.2)], "lat double, lon double")
    both = geo.with_geohash(geo.with_geohash(df, "lat", "lon", "a", 5), "lat", "lon", "b", 8)
    for r in both.collect():
        assert r.b.startswith(r.a)


def test_geohash_clamps_out_of_range(spark):
    df = spark.createDataFrame([(95.0, 200.0)], "lat double, lon double")
    assert geo.with_geohash(df, "lat", "lon", "g", 7).first().g == bisection_geohash(90.0, 180.0, 7)


def test_city_grid_laws(spark):
    df = spark.createDataFrame([(20.0, 10.0), (-74.05, 40.5), (-74.036, 41.0)], "lon double, lat double")
    rows = df.select(geo.grid_cell(F.col("lon"), F.col("lat")).alias("cell"),
                     geo.in_city(F.col("lon"), F.col("lat")).alias("inside"),
                     geo.grid_y(F.col("lat")).alias("y")).collect()
    assert rows[0].cell == 6238607 and rows[0].inside is False
    assert rows[1].inside is True and rows[1].y == 400
    cell10 = spark.range(1).select(geo.cell_centre_lon(F.lit(10)).alias("lon"),
                                   geo.cell_centre_lat(F.lit(10)).alias("lat")).first()
    assert (cell10.lon, cell10.lat) == (-74.0353012084961, 40.99937438964844)


def test_cell_centre_maps_back_to_its_cell(spark):
    cells = spark.range(0, 250 * 400, 997).select(F.col("id").cast("int").alias("cell"))
    back = cells.select("cell", geo.grid_cell(geo.cell_centre_lon(F.col("cell")),
                                              geo.cell_centre_lat(F.col("cell"))).alias("again"))
    assert back.where(F.col("cell") != F.col("again")).count() == 0


def test_time_slots_cover_the_day(spark):
    df = spark.createDataFrame([("2019-06-03 00:00:00",), ("2019-06-03 00:09:59",), ("2019-06-03 23:59:59",)], "t string")
    slots = [r[0] for r in df.select(geo.time_slot(F.to_timestamp("t"))).collect()]
    assert slots == [0, 0, 143]
