"""Reference SQL (DuckDB dialect) for the warehouse jobs, used by the tests to check them.

The SQL types each raw field with a per-layout ``CASE`` rather than the
array lookups of the Spark jobs, so the two formulations check each other.
"""

from __future__ import annotations

from cabflow.operators.warehouse import CALENDAR_PARTS, SERVING_COLUMNS, VIEW_COLUMNS, YELLOW_ABSENT
from cabflow.sources.trip_files import ABSENT_DEFAULTS, CANONICAL, COMBINED_FIELDS, DEFAULT_EXTRACT_SPEC, FILE_NAME_PATTERN, LAYOUTS

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "double": "DOUBLE", "timestamp": "TIMESTAMP"}


def _typed(raw: str, typ: str) -> str:
    if typ == "string":
        return raw
    if typ == "timestamp":
        return f"try_strptime({raw}, '%Y-%m-%d %H:%M:%S')"
    return f"TRY_CAST({raw} AS {_SQL_TYPES[typ]})"


def _layout_case() -> str:
    whens = " ".join(f"WHEN fleet = '{lo.fleet}' AND ym BETWEEN {lo.first} AND {lo.last} THEN {i}"
                     for i, lo in enumerate(LAYOUTS))
    return f"CASE {whens} END"


def _raw(name: str) -> str:
    whens = []
    for i, lo in enumerate(LAYOUTS):
        if name in lo.fields:
            whens.append(f"WHEN {i} THEN f[{lo.fields.index(name) + 1}]")
        elif ABSENT_DEFAULTS.get(name) is not None:
            whens.append(f"WHEN {i} THEN '{ABSENT_DEFAULTS[name]}'")
    return f"CASE layout_id {' '.join(whens)} END" if whens else "NULL"


_EXPECTED = "CASE layout_id " + " ".join(f"WHEN {i} THEN {lo.field_count}" for i, lo in enumerate(LAYOUTS)) + " END"
_RAWS = ",\n       ".join(f"{_raw(n)} AS raw_{n}" for n, _ in CANONICAL)
_TYPED = ",\n       ".join(
    f"CAST(CASE WHEN raw_{n} <> '' THEN {_typed(f'raw_{n}', t)} END AS {_SQL_TYPES[t]}) AS {n}" for n, t in CANONICAL)
_BAD = " OR ".join(f"(raw_{n} <> '' AND {_typed(f'raw_{n}', t)} IS NULL)" for n, t in CANONICAL if t != "string")
_NAMES = [n for n, _ in CANONICAL]

CLASSIFIED_LINES_SQL = f"""
WITH l AS (
  SELECT path, line_no, line, regexp_replace(line, '\\r$', '') AS text,
         NULLIF(regexp_extract(path, '{FILE_NAME_PATTERN}', 1), '') AS fleet,
         TRY_CAST(regexp_extract(path, '{FILE_NAME_PATTERN}', 2) AS INTEGER) AS file_year,
         TRY_CAST(regexp_extract(path, '{FILE_NAME_PATTERN}', 3) AS INTEGER) AS file_month
  FROM trip_file_lines
), h AS (
  SELECT DISTINCT path, regexp_replace(line, '\\r$', '') AS header FROM trip_file_lines WHERE line_no = 1
), c AS (
  SELECT l.*, file_year * 100 + file_month AS ym,
         CASE WHEN line_no = 1 OR text = h.header THEN 'header'
              WHEN regexp_matches(text, '^\\s*$') THEN 'blank' ELSE 'data' END AS kind,
         string_split(text, ',') AS f
  FROM l LEFT JOIN h USING (path)
), c2 AS (
  SELECT *, {_layout_case()} AS layout_id FROM c
), r AS (
  SELECT *, {_EXPECTED} AS expected_fields,
       {_RAWS}
  FROM c2
), t AS (
  SELECT *,
       {_TYPED},
       CASE WHEN kind <> 'data' THEN NULL
            WHEN len(f) <> expected_fields THEN 'field_count'
            WHEN {_BAD} THEN 'bad_value' END AS reason
  FROM r
)
SELECT * FROM t
"""

TRIP_FILE_INGEST_SQL = f"""
SELECT path, line_no, fleet AS taxi_type, {", ".join(_NAMES)},
       strftime(pickup_datetime, '%Y') AS trip_year, strftime(pickup_datetime, '%m') AS trip_month
FROM ({CLASSIFIED_LINES_SQL}) WHERE kind = 'data' AND reason IS NULL
"""

TRIP_FILE_REJECTS_SQL = f"""
SELECT path, line_no, line, reason FROM ({CLASSIFIED_LINES_SQL}) WHERE kind = 'data' AND reason IS NOT NULL
"""

TRIP_FILE_AUDIT_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL}),
s AS (
  SELECT path, MAX(expected_fields) AS expected_fields, COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE kind = 'header') AS header_lines,
         COUNT(*) FILTER (WHERE kind = 'blank') AS blank_lines,
         COUNT(*) FILTER (WHERE kind = 'data') AS data_lines,
         COUNT(*) FILTER (WHERE kind = 'data' AND reason IS NOT NULL) AS rejected_lines,
         COUNT(*) FILTER (WHERE kind = 'data' AND reason IS NULL AND pickup_datetime IS NOT NULL
                          AND (year(pickup_datetime) <> file_year OR month(pickup_datetime) <> file_month))
           AS out_of_month_lines,
         COUNT(*) FILTER (WHERE suffix(line, '\r')) AS crlf_lines
  FROM c GROUP BY path
), d AS (
  SELECT path, SUM(n - 1) AS duplicate_lines
  FROM (SELECT path, text, COUNT(*) AS n FROM c WHERE kind = 'data' GROUP BY 1, 2) GROUP BY 1
)
SELECT s.path, expected_fields, lines, header_lines, blank_lines, data_lines, rejected_lines, out_of_month_lines,
       COALESCE(duplicate_lines, 0) AS duplicate_lines, crlf_lines
FROM s LEFT JOIN d USING (path)
"""

_EXTRACT_COLS = ",\n       ".join(
    f"CASE WHEN len(f) >= {i + 1} AND f[{i + 1}] <> '' THEN {_typed(f'f[{i + 1}]', t)} END AS {n}"
    for n, (i, t) in DEFAULT_EXTRACT_SPEC.items())
CONFIGURED_FIELD_EXTRACT_SQL = f"""
SELECT * FROM (
  SELECT path, line_no,
       {_EXTRACT_COLS}
  FROM (SELECT path, line_no, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM trip_file_lines
        WHERE regexp_matches(path, 'yellow_tripdata_2017-\\d{{2}}\\.csv$'))
) WHERE {" AND ".join(f"{n} IS NOT NULL" for n in DEFAULT_EXTRACT_SPEC)}
"""

_CALENDAR = ",\n       ".join(
    f"{fn}({side}_datetime) AS {side}_{part}"
    for side in ("pickup", "dropoff")
    for part, fn in zip(CALENDAR_PARTS + ["date"], ["year", "month", "day", "hour", "minute", "second", "CAST"])
    if part != "date") + ",\n       " + ", ".join(
    f"CAST({side}_datetime AS DATE) AS {side}_date" for side in ("pickup", "dropoff"))


def _enriched_sql(fleet: str) -> str:
    names = _NAMES if fleet == "green" else [n for n in _NAMES if n not in YELLOW_ABSENT]
    if fleet == "green":
        vendor_on = "TRY_CAST(s.vendor_id AS INTEGER) = v.vendor_id"
        pay_on = "TRY_CAST(s.payment_type AS INTEGER) = p.payment_type"
    else:
        vendor_on = ("CASE WHEN year(s.pickup_datetime) < 2015 THEN s.vendor_id = v.abbreviation "
                     "ELSE TRY_CAST(s.vendor_id AS INTEGER) = v.vendor_id END")
        pay_on = ("CASE WHEN year(s.pickup_datetime) < 2015 THEN s.payment_type = p.abbreviation "
                  "ELSE TRY_CAST(s.payment_type AS INTEGER) = p.payment_type END")
    cols = ", ".join(f"s.{n}" for n in names)
    return f"""
SELECT DISTINCT s.taxi_type, {cols}, s.trip_year, s.trip_month,
       {_CALENDAR.replace("(pickup_datetime)", "(s.pickup_datetime)").replace("(dropoff_datetime)", "(s.dropoff_datetime)")
                 .replace("CAST(pickup_datetime", "CAST(s.pickup_datetime").replace("CAST(dropoff_datetime", "CAST(s.dropoff_datetime")},
       v.abbreviation AS vendor_abbreviation, v.description AS vendor_description,
       m.month_name_short, m.month_name_full, p.description AS payment_type_description,
       r.description AS rate_code_description,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, pz.service_zone AS pickup_service_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
FROM ({TRIP_FILE_INGEST_SQL}) s
LEFT JOIN vendor_codes v ON {vendor_on}
LEFT JOIN trip_months m ON s.trip_month = m.trip_month
LEFT JOIN payment_types p ON {pay_on}
LEFT JOIN rate_codes r ON s.rate_code_id = r.rate_code_id
LEFT JOIN taxi_zones pz ON s.pickup_location_id = TRY_CAST(pz.location_id AS INTEGER)
LEFT JOIN taxi_zones dz ON s.dropoff_location_id = TRY_CAST(dz.location_id AS INTEGER)
WHERE s.taxi_type = '{fleet}'
"""


GREEN_TRIP_ENRICH_SQL = _enriched_sql("green")
YELLOW_TRIP_ENRICH_SQL = _enriched_sql("yellow")

_VIEW_YELLOW = ", ".join("0.0 AS ehail_fee" if c == "ehail_fee" else "0 AS trip_type" if c == "trip_type" else c
                         for c in VIEW_COLUMNS)
UNIFIED_TRIP_VIEW_SQL = f"""
SELECT {", ".join(VIEW_COLUMNS)} FROM ({GREEN_TRIP_ENRICH_SQL})
UNION ALL
SELECT {_VIEW_YELLOW} FROM ({YELLOW_TRIP_ENRICH_SQL})
"""

SERVING_EXTRACT_SQL = f"""
SELECT {", ".join(SERVING_COLUMNS)} FROM ({UNIFIED_TRIP_VIEW_SQL})
ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in SERVING_COLUMNS)} LIMIT 100
"""

VIEW_CATALOG_SAVE_SQL = f"""
SELECT taxi_type, pickup_year, pickup_month, COUNT(*) AS trips FROM ({UNIFIED_TRIP_VIEW_SQL}) GROUP BY 1, 2, 3
"""

STAGE_COUNTS_SQL = f"""
SELECT taxi_type, trip_year, trip_month, COUNT(*) AS trips FROM ({TRIP_FILE_INGEST_SQL}) GROUP BY 1, 2, 3
"""

WAREHOUSE_REBUILD_SQL = f"""
SELECT f.taxi_type, COALESCE(v.view_rows, 0) AS view_rows, COALESCE(r.rejected_lines, 0) AS rejected_lines
FROM (VALUES ('green'), ('yellow')) f(taxi_type)
LEFT JOIN (SELECT taxi_type, COUNT(*) AS view_rows FROM ({UNIFIED_TRIP_VIEW_SQL}) GROUP BY 1) v USING (taxi_type)
LEFT JOIN (SELECT regexp_extract(path, '{FILE_NAME_PATTERN}', 1) AS taxi_type, COUNT(*) AS rejected_lines
           FROM ({TRIP_FILE_REJECTS_SQL}) GROUP BY 1) r USING (taxi_type)
"""

LOOKUP_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS lookup, COUNT(*) AS rows FROM {t}"
    for t in ["taxi_zones", "trip_months", "rate_codes", "payment_types", "trip_types", "vendor_codes"])

CATALOG_BULK_LOAD_SQL = "SELECT location_id, borough, zone, service_zone FROM taxi_zones"

CATALOG_ZONE_JOIN_SQL = """
SELECT z.location_id, z.zone, COUNT(*) AS trips
FROM taxi_trips t JOIN (SELECT TRY_CAST(location_id AS INTEGER) AS location_id, zone FROM taxi_zones) z
  ON t.pickup_location_id = z.location_id
GROUP BY 1, 2
"""



def _geohash_trip_stream_sql() -> str:
    from cabflow.functions.geo import geohash_sql
    usable = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in
                          ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"])
    return f"""
SELECT path, line_no, pickup_datetime, dropoff_datetime, passenger_count,
       {geohash_sql("pickup_latitude", "pickup_longitude", 7, True)} AS pickup_geohash,
       {geohash_sql("dropoff_latitude", "dropoff_longitude", 7, True)} AS dropoff_geohash
FROM ({TRIP_FILE_INGEST_SQL})
WHERE regexp_matches(path, 'yellow_tripdata_20(09|1[0-4])-\\d{{2}}\\.csv$') AND {usable}
"""


GEOHASH_TRIP_STREAM_SQL = _geohash_trip_stream_sql()

TRIP_RANGE_BACKFILL_SQL = f"""
WITH c AS ({CLASSIFIED_LINES_SQL}),
n AS (
  SELECT fleet, format('{{:04d}}-{{:02d}}', file_year, file_month) AS m, COUNT(DISTINCT path) AS files,
         COUNT(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS loaded_rows,
         COUNT(*) FILTER (WHERE kind = 'data' AND reason IS NOT NULL) AS rejected_rows
  FROM c GROUP BY 1, 2
), wanted AS (
  SELECT 'green' AS taxi_type, strftime(d, '%Y-%m') AS file_month FROM range(DATE '2013-08-01', DATE '2017-07-01', INTERVAL 1 MONTH) r(d)
  UNION ALL
  SELECT 'yellow', strftime(d, '%Y-%m') FROM range(DATE '2009-01-01', DATE '2017-07-01', INTERVAL 1 MONTH) r(d)
)
SELECT taxi_type, file_month, COALESCE(files, 0) AS files, COALESCE(loaded_rows, 0) AS loaded_rows,
       COALESCE(rejected_rows, 0) AS rejected_rows
FROM wanted LEFT JOIN n ON fleet = taxi_type AND m = file_month
"""

_ALL_DATA_LINES_SQL = r"""
WITH l AS (
  SELECT path, line_no, regexp_replace(line, '\r\z', '') AS text
  FROM (SELECT path, line_no, line FROM trip_file_lines UNION ALL SELECT path, line_no, line FROM trip_file_redeliveries)
), h AS (
  SELECT path, any_value(text) FILTER (WHERE line_no = 1) AS header FROM l GROUP BY 1
), k AS (
  SELECT path, line_no, text, header, string_split(text, ',') AS f, regexp_extract(path, '(green|yellow)_tripdata', 1) AS fleet,
         regexp_extract(path, '(\d{4}-\d{2})\.csv$', 1) AS file_month,
         line_no = 1 OR COALESCE(text = header, false) OR COALESCE(regexp_matches(text, '^\s*$'), false) AS other
  FROM l JOIN h USING (path)
)
"""

TRIP_FILE_LAYOUT_DRIFT_SQL = _ALL_DATA_LINES_SQL + """
, d AS (
  SELECT k.*, taxi_type, field_count, lower(k.header) IS DISTINCT FROM lower(o.header) AS wrong_header, len(f) <> field_count AS wrong_count
  FROM k JOIN trip_file_layouts o ON fleet = taxi_type AND file_month BETWEEN first_month AND last_month
)
SELECT taxi_type, file_month, field_count AS expected_fields, COUNT(DISTINCT path) AS files,
       COUNT(DISTINCT CASE WHEN wrong_header THEN path END) AS wrong_header_files,
       COUNT(*) FILTER (WHERE NOT other) AS data_lines,
       COUNT(*) FILTER (WHERE NOT other AND wrong_header) AS wrong_header_lines,
       COUNT(*) FILTER (WHERE NOT other AND wrong_count) AS wrong_count_lines,
       COUNT(*) FILTER (WHERE NOT other AND (wrong_header OR wrong_count)) AS drifted_lines
FROM d GROUP BY 1, 2, 3
"""


def _by_name(name: str) -> str:
    return f"f[list_position(names, '{name}')]"


_BY_NAME = {column: (_by_name(name), _typed(_by_name(name), typ)) for name, (column, typ) in COMBINED_FIELDS.items()}
COMBINED_FLEET_FILES_SQL = _ALL_DATA_LINES_SQL + f"""
, n AS (
  SELECT *, [regexp_replace(x, '^[tl]pep_', '') FOR x IN string_split(lower(header), ',')] AS names FROM k WHERE NOT other
), t AS (
  SELECT *, {", ".join(f"CASE WHEN {raw} <> '' THEN {typed} END AS {c}" for c, (raw, typed) in _BY_NAME.items())} FROM n
)
SELECT path, line_no, fleet AS taxi_type, {", ".join(_BY_NAME)},
       CASE WHEN len(f) < len(names) OR {" OR ".join(f"COALESCE({raw} <> '', false) AND {c} IS NULL" for c, (raw, _) in _BY_NAME.items())}
            THEN text END AS error
FROM t
"""

# The ingest over the files that are current: redelivered ones with the header of their month, and what they don't correct.
CORRECTED_FILE_RELOAD_SQL = rf"""
WITH accepted AS (
  SELECT path FROM trip_file_redeliveries r JOIN trip_file_layouts o
    ON regexp_extract(path, '{FILE_NAME_PATTERN}', 1) = taxi_type
   AND concat_ws('-', regexp_extract(path, '{FILE_NAME_PATTERN}', 2), regexp_extract(path, '{FILE_NAME_PATTERN}', 3)) BETWEEN first_month AND last_month
  WHERE line_no = 1 AND lower(regexp_replace(line, '\r$', '')) = lower(o.header)
), current_lines AS (
  SELECT path, line_no, line FROM trip_file_redeliveries WHERE path IN (FROM accepted)
  UNION ALL
  SELECT path, line_no, line FROM trip_file_lines
  WHERE regexp_replace(path, '^[^/]*/', '') NOT IN (SELECT regexp_replace(path, '^[^/]*/', '') FROM accepted)
)
SELECT taxi_type, trip_year, trip_month, COUNT(*) AS trips, COUNT(*) FILTER (WHERE path LIKE 'redelivered/%') AS redelivered_trips,
       SUM(total_amount) AS total_amount
FROM ({TRIP_FILE_INGEST_SQL.replace("trip_file_lines", "current_lines")}) GROUP BY 1, 2, 3
"""

_TYPE_ORDER = "CASE WHEN bool_and(t IN ('int', 'bigint', 'double')) THEN ['int', 'bigint', 'double'][max(list_position(['int', 'bigint', 'double'], t))] " \
              "WHEN bool_and(t = 'timestamp') THEN 'timestamp' WHEN count(t) > 0 THEN 'string' END"
INFERRED_TRIP_LOAD_SQL = _ALL_DATA_LINES_SQL + rf"""
, n AS (
  SELECT path, fleet, f, string_split(lower(header), ',') AS names FROM k WHERE NOT other
), v AS (
  SELECT path, fleet, names[i] AS name, f[i] AS x FROM n, unnest(range(1, len(names) + 1)) AS u(i)
  WHERE names[i] <> '' AND list_position(names, names[i]) = i
), y AS (
  SELECT path, fleet, name, CASE WHEN x IS NULL OR x = '' THEN NULL
    WHEN regexp_full_match(x, '[+-]?\d+') AND TRY_CAST(x AS INTEGER) IS NOT NULL THEN 'int'
    WHEN regexp_full_match(x, '[+-]?\d+') AND TRY_CAST(x AS BIGINT) IS NOT NULL THEN 'bigint'
    WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
    WHEN regexp_full_match(x, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'timestamp'
    ELSE 'string' END AS t
  FROM v
), o AS (
  SELECT path, fleet, name, {_TYPE_ORDER} AS t FROM y GROUP BY ALL
), m AS (
  SELECT fleet, name, {_TYPE_ORDER} AS column_type, COUNT(*) AS files FROM o GROUP BY ALL
)
SELECT m.fleet AS taxi_type, m.name AS column_name, column_type, files, COUNT(*) FILTER (WHERE t IS NOT NULL AND t <> column_type) AS widened_files
FROM m JOIN o USING (fleet, name) GROUP BY ALL
"""
