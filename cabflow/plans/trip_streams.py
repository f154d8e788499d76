"""Streaming jobs over raw trip files and the unified view: geohash tagging, search indexing and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions import geo
from cabflow.operators import warehouse as wops
from cabflow.plans.warehouse import classified_lines, enriched_fleet
from cabflow.session import prepare, run_dir
from cabflow.sources import topics, trip_files
from cabflow.sources.tables import read_table, stream_table
from cabflow.streaming import sinks
from cabflow.streaming.index import bulk_index_sink, read_bulk_documents

OLD_YELLOW = r"yellow_tripdata_20(09|1[0-4])-\d{2}\.csv$"
YELLOW_2017 = r"yellow_tripdata_2017-\d{2}\.csv$"
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# CSV settings of the watched view files: header, plain times, and text kept with its spaces.
CSV_OPTIONS = {"header": True, "timestampFormat": CSV_TIME_FORMAT, "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def geohash_trips(lines: DataFrame, precision: int = 7) -> DataFrame:
    """Typed old-layout trip lines with both ends geohashed (single-precision inputs); works on streams."""
    t = trip_files.typed_data_lines(lines)
    ends = ["pickup_latitude", "pickup_longitude", "dropoff_latitude", "dropoff_longitude"]
    for c in ends:
        t = t.where(geo.usable(F.col(c)))
    t = geo.with_geohash(t, "pickup_latitude", "pickup_longitude", "pickup_geohash", precision, True)
    t = geo.with_geohash(t, "dropoff_latitude", "dropoff_longitude", "dropoff_geohash", precision, True)
    return t.select("path", "line_no", "pickup_datetime", "dropoff_datetime", "passenger_count", "pickup_geohash",
                    "dropoff_geohash")


def geohash_trip_stream(spark: SparkSession, root: str, path_pattern: str = OLD_YELLOW, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream old-layout yellow trip lines, type them and tag both trip ends with geohashes."""
    prepare(spark)
    base = out or run_dir(spark, "geohash_trip_stream")
    lines = stream_table(spark, root, "trip_file_lines", max_files_per_trigger).where(F.col("path").rlike(path_pattern))
    result = geohash_trips(lines)
    sinks.run_to_end(result, sinks.batch_append_sink(f"{base}/trips"), f"{base}/checkpoint")
    return sinks.read_batches(spark, f"{base}/trips", result.schema)


VIEW_SCHEMA = T.StructType([T.StructField(c, t) for c, t in [
    ("taxi_type", T.StringType()), ("vendor_id", T.StringType()), ("pickup_datetime", T.TimestampType()),
    ("dropoff_datetime", T.TimestampType()), ("store_and_fwd_flag", T.StringType()),
    ("rate_code_id", T.IntegerType()), ("pickup_location_id", T.IntegerType()),
    ("dropoff_location_id", T.IntegerType()), ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()), ("dropoff_longitude", T.DoubleType()), ("dropoff_latitude", T.DoubleType()),
    ("passenger_count", T.IntegerType()), ("trip_distance", T.DoubleType()), ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()), ("mta_tax", T.DoubleType()), ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()), ("ehail_fee", T.DoubleType()), ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()), ("payment_type", T.StringType()), ("trip_type", T.IntegerType()),
]] + [T.StructField(c, T.StringType()) for c in wops.LABELS]
    + [T.StructField(f"{s}_{p}", T.IntegerType()) for s in ("pickup", "dropoff") for p in wops.CALENDAR_PARTS])


def trip_view_stream_index(spark: SparkSession, root: str, out: str | None = None, index: str = "trip_view",
                           max_files_per_trigger: int | None = 1) -> DataFrame:
    """Write the unified view as CSV files into a watched folder, stream them under the view's schema and index every row.

    The file source remembers the files it has processed in its checkpoint,
    so a restart does not index a file twice. Returns the indexed documents.
    """
    prepare(spark)
    base = out or run_dir(spark, "trip_view_stream_index")
    stage = trip_files.canonical_trips(classified_lines(spark, root))
    view = wops.unified_view(enriched_fleet(spark, root, "green", stage), enriched_fleet(spark, root, "yellow", stage))
    (view.select(*VIEW_SCHEMA.fieldNames()).repartition("pickup_year", "pickup_month")
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{base}/watched"))
    stream = (spark.readStream.schema(VIEW_SCHEMA).options(**CSV_OPTIONS)
              .option("maxFilesPerTrigger", max_files_per_trigger).option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.csv").csv(f"{base}/watched"))
    sinks.run_to_end(stream, bulk_index_sink(f"{base}/index", index), f"{base}/checkpoint")
    return read_bulk_documents(spark, f"{base}/index", VIEW_SCHEMA)


def export_trip_files(lines: DataFrame, folder: str) -> None:
    """Write raw lines back out as text files, one folder per source file, each file's lines in order."""
    name = F.regexp_extract("path", r"([^/]+)$", 1)
    d = lines.select(trip_files.file_batch(F.col("path")).alias("batch"), name.alias("file"), "line_no", "line")
    (d.repartition("batch", "file").sortWithinPartitions("batch", "file", "line_no")
     .select("batch", "file", "line").write.mode("overwrite").partitionBy("batch", "file").text(folder))


def trip_file_to_topic(spark: SparkSession, root: str, path_pattern: str = YELLOW_2017, out: str | None = None,
                       topic: str = "trips", kafka_servers: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish each accepted row of trip files dropped into a watched folder to a topic as unkeyed JSON."""
    prepare(spark)
    base = out or run_dir(spark, "trip_file_to_topic")
    export_trip_files(read_table(spark, root, "trip_file_lines").where(F.col("path").rlike(path_pattern)),
                      f"{base}/watched")
    reader = spark.readStream.format("text").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(f"{base}/watched")
    lines = raw.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"file=([^/]+)/", 1).alias("path"),
        F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
    trips = trip_files.typed_data_lines(lines)
    fields = [c for c in trip_files.STAGE_COLUMNS if c not in ("path", "line_no")]
    msgs = topics.as_messages(trips, key=None, value_cols=fields, timestamp_format=CSV_TIME_FORMAT)
    sink = topics.kafka_sink(kafka_servers, topic) if kafka_servers else topics.folder_topic_sink(f"{base}/topics", topic)
    sinks.run_to_end(msgs, sink, f"{base}/checkpoint")
    return topics.read_topic_messages(spark, f"{base}/topics", topic, kafka_servers)
