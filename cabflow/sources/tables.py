"""Input tables: names, schemas and batch or streaming readers.

A table is stored as ``<root>/<name>.parquet``, either one Parquet file or a
folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cabflow import fs

TRIP_COLUMNS = [
    ("taxi_type", T.StringType()),
    ("vendor_id", T.IntegerType()),
    ("pickup_datetime", T.TimestampType()),
    ("dropoff_datetime", T.TimestampType()),
    ("store_and_fwd_flag", T.StringType()),
    ("rate_code_id", T.IntegerType()),
    ("pickup_location_id", T.IntegerType()),
    ("dropoff_location_id", T.IntegerType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("ehail_fee", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("trip_type", T.IntegerType()),
    ("congestion_surcharge", T.DoubleType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "taxi_trips": _struct(TRIP_COLUMNS),
    "trip_file_lines": _struct([("path", T.StringType()), ("line_no", T.IntegerType()), ("line", T.StringType())]),
    "trip_file_redeliveries": _struct([("path", T.StringType()), ("line_no", T.IntegerType()), ("line", T.StringType())]),
    "payment_events": _struct([
        ("offset", T.LongType()), ("partition", T.IntegerType()),
        ("publish_time", T.TimestampType()), ("value", T.StringType()),
    ]),
    "ride_event_lines": _struct([("source", T.StringType()), ("line", T.StringType())]),
    "vehicle_pings": _struct([("offset", T.LongType()), ("publish_time", T.TimestampType()), ("value", T.StringType())]),
    "taxi_zones": _struct([
        ("location_id", T.StringType()), ("borough", T.StringType()),
        ("zone", T.StringType()), ("service_zone", T.StringType()),
    ]),
    "trip_months": _struct([
        ("trip_month", T.StringType()), ("month_name_short", T.StringType()), ("month_name_full", T.StringType()),
    ]),
    "rate_codes": _struct([("rate_code_id", T.IntegerType()), ("description", T.StringType())]),
    "payment_types": _struct([
        ("payment_type", T.IntegerType()), ("abbreviation", T.StringType()), ("description", T.StringType()),
    ]),
    "trip_types": _struct([("trip_type", T.IntegerType()), ("description", T.StringType())]),
    "vendor_codes": _struct([
        ("vendor_id", T.IntegerType()), ("abbreviation", T.StringType()), ("description", T.StringType()),
    ]),
}

INPUT_TABLES = [
    "taxi_trips", "trip_file_lines", "payment_events", "ride_event_lines", "vehicle_pings",
    "taxi_zones", "trip_months", "rate_codes", "payment_types", "trip_types", "vendor_codes",
]

LOOKUP_TABLES = ["taxi_zones", "trip_months", "rate_codes", "payment_types", "trip_types", "vendor_codes"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table; known tables are read under their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input table as a stream of Parquet files.

    A folder table is watched as it is; a single-file table is watched through
    its parent folder with a file-name filter, so new files under the same
    name pattern in a folder layout are picked up as they arrive.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def register_views(spark: SparkSession, root: str, names: list[str] = INPUT_TABLES) -> list[str]:
    """Expose input tables as temporary views for ad hoc SQL, including CTEs."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return list(names)


def read_csv_inferred(spark: SparkSession, paths: str | list[str], timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                      error_column: str = "error") -> DataFrame:
    """Read CSV files with a header, inferring types, checking headers and keeping malformed rows.

    Malformed rows keep their raw text in ``error_column``; the column is
    added to the inferred schema so that Spark fills it. Prefer an explicit
    schema for large inputs: inference reads the data once more.
    """
    base = (spark.read.option("header", True).option("inferSchema", True).option("enforceSchema", False)
            .option("timestampFormat", timestamp_format))
    inferred = base.csv(paths).schema
    schema = T.StructType(inferred.fields + [T.StructField(error_column, T.StringType())])
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", False)
            .option("timestampFormat", timestamp_format).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", error_column).csv(paths))


def stored(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that several uses share one computation.

    A reader holds thousands of rows of a file at once; limit ``rows_per_file`` where rows are megabytes long.
    """
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
