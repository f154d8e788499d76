"""Spatial keys: geohash, the pickup block grid, the city cell grid and planar distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard geohash base-32 alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

# Pickup block grid: sub-blocks of 0.00025 degrees from (-74.25, 40.5); 20 x 20 sub-blocks per block.
BLOCK_ORIGIN_LON = -74.25
BLOCK_ORIGIN_LAT = 40.5
SUB_BLOCK_SIZE = 0.00025
SUB_BLOCKS_PER_BLOCK = 20

# City grid: 250 columns of 0.0014 degrees and rows of 0.00125 degrees, numbered from (-74.05, 41.0).
CITY_WEST = 74.05
CITY_NORTH = 41.0
CELL_WIDTH = 0.0014
CELL_HEIGHT = 0.00125
GRID_COLUMNS = 250
# Inclusive city box: longitude [-74.05, -73.7], latitude [40.5, 41.0].
CITY_BOX = (-74.05, -73.7, 40.5, 41.0)

_SPREAD_STEPS = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def _spread_step(v: Column, shift: int, mask: int) -> Column:
    return v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))


def _cell_index(value: Column, low: float, high: float, bits: int) -> Column:
    clamped = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    idx = F.floor((clamped - F.lit(low)) / F.lit(high - low) * F.lit(float(1 << bits)))
    return F.least(idx, F.lit((1 << bits) - 1)).cast("long")


def with_geohash(df, lat: str, lon: str, out: str, precision: int = 7, single_precision: bool = False):
    """Add ``out``, the standard base-32 geohash of (lat, lon), computed without a UDF.

    Bits alternate starting with longitude, so longitude holds the extra bit
    at odd precisions; out-of-range values are clamped to the valid range.
    ``single_precision`` rounds both inputs to float32 first. The cell
    indexes are interleaved by bit spreading, one projection per step, so
    every intermediate value is computed once.
    """
    if not 1 <= precision <= 12:
        raise ValueError("precision must be between 1 and 12")
    la, lo = F.col(lat), F.col(lon)
    if single_precision:
        la, lo = la.cast("float").cast("double"), lo.cast("float").cast("double")
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    df = df.withColumns({"_gh_x": _cell_index(lo, -180.0, 180.0, lon_bits),
                         "_gh_y": _cell_index(la, -90.0, 90.0, lat_bits)})
    for shift, mask in _SPREAD_STEPS:
        df = df.withColumns({"_gh_x": _spread_step(F.col("_gh_x"), shift, mask),
                             "_gh_y": _spread_step(F.col("_gh_y"), shift, mask)})
    lon_shift, lat_shift = (0, 1) if total % 2 else (1, 0)
    df = df.withColumn("_gh_code", F.shiftleft(F.col("_gh_x"), lon_shift).bitwiseOR(F.shiftleft(F.col("_gh_y"), lat_shift)))
    code = F.col("_gh_code")
    chars = [F.substr(F.lit(GEOHASH_ALPHABET), F.shiftright(code, 5 * (precision - 1 - k)).bitwiseAND(F.lit(31)) + 1,
                      F.lit(1)) for k in range(precision)]
    return df.withColumn(out, F.concat(*chars)).drop("_gh_x", "_gh_y", "_gh_code")


def time_slot(ts: Column) -> Column:
    """Ten-minute slot of the day, 0..143; the date is ignored."""
    return F.floor((F.hour(ts) * 60 + F.minute(ts)) / F.lit(10)).cast("int")


def sub_block_x(lon: Column) -> Column:
    return F.floor((lon - F.lit(BLOCK_ORIGIN_LON)) / F.lit(SUB_BLOCK_SIZE)).try_cast("int")


def sub_block_y(lat: Column) -> Column:
    return F.floor((lat - F.lit(BLOCK_ORIGIN_LAT)) / F.lit(SUB_BLOCK_SIZE)).try_cast("int")


def block_of(sub: Column) -> Column:
    """Block id of a sub-block id, rounding down below zero too."""
    return F.floor(sub / F.lit(float(SUB_BLOCKS_PER_BLOCK))).try_cast("int")


def sub_block_centre_lon(sub_x: Column) -> Column:
    return F.lit(BLOCK_ORIGIN_LON) + (sub_x + F.lit(0.5)) * F.lit(SUB_BLOCK_SIZE)


def sub_block_centre_lat(sub_y: Column) -> Column:
    return F.lit(BLOCK_ORIGIN_LAT) + (sub_y + F.lit(0.5)) * F.lit(SUB_BLOCK_SIZE)


def with_blocks(df, lon: str = "longitude", lat: str = "latitude", ts: str | None = None):
    """Tag rows with sub-block and block ids and, given a time column, the ten-minute slot."""
    cols = {}
    if ts is not None:
        cols["time_slot"] = time_slot(F.col(ts))
    cols["sub_x"] = sub_block_x(F.col(lon))
    cols["sub_y"] = sub_block_y(F.col(lat))
    df = df.withColumns(cols)
    return df.withColumns({"block_x": block_of(F.col("sub_x")), "block_y": block_of(F.col("sub_y"))})


def grid_x(lon: Column) -> Column:
    return F.floor((F.lit(CITY_WEST) - F.abs(lon)) / F.lit(CELL_WIDTH))


def grid_y(lat: Column) -> Column:
    return F.floor((F.lit(CITY_NORTH) - lat) / F.lit(CELL_HEIGHT))


def grid_cell(lon: Column, lat: Column) -> Column:
    """City grid cell ``x + 250 * y``, numbered from the north-west corner; NULL if too far off to number."""
    return F.try_add(grid_x(lon), F.try_multiply(F.lit(GRID_COLUMNS), grid_y(lat))).try_cast("int")


def cell_centre_lon_from_x(x: Column) -> Column:
    return (-(F.lit(CITY_WEST) - x * F.lit(CELL_WIDTH) - F.lit(CELL_WIDTH / 2))).cast("float").cast("double")


def cell_centre_lat_from_y(y: Column) -> Column:
    return (F.lit(CITY_NORTH) - y * F.lit(CELL_HEIGHT) - F.lit(CELL_HEIGHT / 2)).cast("float").cast("double")


def cell_centre_lon(cell: Column) -> Column:
    return cell_centre_lon_from_x(F.pmod(cell, F.lit(GRID_COLUMNS)))


def cell_centre_lat(cell: Column) -> Column:
    return cell_centre_lat_from_y(F.floor(cell / F.lit(float(GRID_COLUMNS))))


def in_city(lon: Column, lat: Column, box: tuple[float, float, float, float] = CITY_BOX) -> Column:
    west, east, south, north = box
    return lon.between(F.lit(west), F.lit(east)) & lat.between(F.lit(south), F.lit(north))


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Straight-line distance in coordinate units (degrees), not metres."""
    dx = x2 - x1
    dy = y2 - y1
    return F.sqrt(dx * dx + dy * dy)


def usable(c: Column) -> Column:
    """Not NULL and not NaN."""
    return c.isNotNull() & ~F.isnan(c)


def geohash_sql(lat: str, lon: str, precision: int = 7, single_precision: bool = False) -> str:
    """The same geohash as ``with_geohash`` written as a plain SQL expression (for reference queries).

    Bits are interleaved one at a time rather than by bit spreading, so the
    two formulations check each other.
    """
    if single_precision:
        lat = f"CAST(CAST({lat} AS FLOAT) AS DOUBLE)"
        lon = f"CAST(CAST({lon} AS FLOAT) AS DOUBLE)"
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2

    def index(v: str, low: float, high: float, bits: int) -> str:
        clamped = f"LEAST(GREATEST({v}, {low}), {high})"
        return (f"LEAST(CAST(FLOOR(({clamped} - ({low})) / {high - low} * {float(1 << bits)}) AS BIGINT), "
                f"{(1 << bits) - 1})")

    x = index(lon, -180.0, 180.0, lon_bits)
    y = index(lat, -90.0, 90.0, lat_bits)
    lon_shift, lat_shift = (0, 1) if total % 2 else (1, 0)
    terms = [f"(((x >> {i}) & 1) << {2 * i + lon_shift})" for i in range(lon_bits)]
    terms += [f"(((y >> {i}) & 1) << {2 * i + lat_shift})" for i in range(lat_bits)]
    code = " | ".join(terms)
    chars = " || ".join(
        f"substr('{GEOHASH_ALPHABET}', CAST(((h >> {5 * (precision - 1 - k)}) & 31) + 1 AS INTEGER), 1)"
        for k in range(precision))
    return (f"(SELECT {chars} FROM (SELECT {code} AS h FROM (SELECT CAST({x} AS BIGINT) AS x, "
            f"CAST({y} AS BIGINT) AS y)))")
