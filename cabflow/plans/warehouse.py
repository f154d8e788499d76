"""The trip warehouse: raw monthly files to a conformed stage, enriched fleets, a unified view and a served extract.

Each stage writes its output before the next starts, takes its paths as
arguments and replaces what it wrote before, so reruns and restarts leave
no duplicates.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow import fs
from cabflow.operators import warehouse as ops
from cabflow.session import prepare, run_dir
from cabflow.sources import catalog, jdbc, lookups, trip_files
from cabflow.sources.tables import SCHEMAS, read_table, table_path

FLEETS = ("green", "yellow")
# Text stage files: a header, plain times, and text kept with its surrounding spaces.
STAGE_CSV_OPTIONS = {"header": True, "timestampFormat": "yyyy-MM-dd HH:mm:ss", "ignoreLeadingWhiteSpace": False,
                     "ignoreTrailingWhiteSpace": False}
STAGE_PARTITIONS = ("trip_year", "trip_month")


# ---- lookups -------------------------------------------------------------------------------------------------

def lookup_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the six code lookups under typed schemas and write each as its own table; rows written per lookup."""
    prepare(spark)
    out = out or run_dir(spark, "lookup_load")
    return lookups.load_lookups(spark, root, out)


# ---- ingest --------------------------------------------------------------------------------------------------

def classified_lines(spark: SparkSession, root: str, fleet: str | None = None, gather: bool = False) -> DataFrame:
    """Typed lines of the raw trip files, of one fleet if given; ``gather`` them by file for a partitioned write."""
    lines = read_table(spark, root, "trip_file_lines")
    return trip_files.classify_lines(lines.where(F.col("path").contains(f"{fleet}_tripdata_")) if fleet else lines, gather=gather)


def _writer(df: DataFrame, mode: str, fmt: str, keys: tuple[str, ...]):
    w = df.write.mode(mode).format(fmt).option("partitionOverwriteMode", "dynamic").partitionBy(*keys)
    return w.options(**STAGE_CSV_OPTIONS) if fmt == "csv" else w


def write_stage(classified: DataFrame, stage: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write accepted trips partitioned by fleet, trip year and month, replacing only the partitions written.

    One folder per fleet (``taxi_type=<fleet>``) holds ``trip_year`` and
    ``trip_month`` partitions. Input splits of one monthly file hold that
    month's rows, so each task writes to few partitions and no shuffle is
    needed. ``fmt="csv"`` writes text files with a header; ``mode="append"``
    adds instead of replacing.
    """
    _writer(trip_files.canonical_trips(classified), mode, fmt, ("taxi_type", *STAGE_PARTITIONS)).save(stage)


def stage_path(root: str) -> str:
    """The stage folder inside an ingest output written by ``write_ingest``."""
    return f"{root}/output=stage"


def quarantine_path(root: str) -> str:
    """The quarantine folder inside an ingest output written by ``write_ingest``."""
    return f"{root}/output=quarantine"


def ingested(classified: DataFrame) -> DataFrame:
    """Data lines under the stage columns; rejected ones have a ``reason`` and their unchanged ``line`` in place of values."""
    data = classified.where(F.col("kind") == F.lit("data"))
    ok = F.col("reason").isNull()
    data = trip_files.with_partition_keys(data.withColumn("taxi_type", F.col("fleet")))
    cols = [F.col(c) if c in ("path", "line_no", "taxi_type") else F.when(ok, F.col(c)).alias(c)
            for c in trip_files.STAGE_COLUMNS]
    return data.select(*cols, F.when(~ok, F.col("line")).alias("line"), "reason")


def write_ingest(classified: DataFrame, root: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Write the stage and the quarantine of rejected lines in one pass over the raw lines.

    Accepted and rejected data lines share one write partitioned by
    ``output`` (``stage`` or ``quarantine``), fleet, trip year and month, so
    the raw text is read and typed once. Stage rows carry the canonical
    columns; quarantine rows carry path, line number, the unchanged line and
    the reason. Dynamic partition overwrite replaces only what a run writes.
    """
    out = ingested(classified).withColumn("output", F.when(F.col("reason").isNull(), F.lit("stage")).otherwise(F.lit("quarantine")))
    _writer(out, mode, fmt, ("output", "taxi_type", *STAGE_PARTITIONS)).save(root)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """All lines that the loads into an ingest output rejected."""
    path, schema = quarantine_path(root), "path string, line_no int, line string, reason string"
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select("path", "line_no", "line", "reason")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of an ingest output: path, line number, unchanged line and reason.

    A line that a later load accepted is no longer among them.
    """
    return read_rejects(spark, root).join(read_stage(spark, stage_path(root)).select("path", "line_no"), ["path", "line_no"], "left_anti")


_SPARK_TYPES = {"string": T.StringType(), "timestamp": T.TimestampType(), "int": T.IntegerType(),
                "double": T.DoubleType()}
STAGE_SCHEMA = T.StructType(
    [T.StructField("path", T.StringType()), T.StructField("line_no", T.IntegerType()),
     T.StructField("taxi_type", T.StringType())]
    + [T.StructField(c, _SPARK_TYPES[t]) for c, t in trip_files.CANONICAL]
    + [T.StructField("trip_year", T.StringType()), T.StructField("trip_month", T.StringType())])


def read_stage(spark: SparkSession, stage: str, fmt: str = "parquet") -> DataFrame:
    """The written stage read from its root under the stage schema, so partition columns stay text ("01")."""
    if not fs.exists(spark, stage):
        return spark.createDataFrame([], STAGE_SCHEMA)
    r = spark.read.schema(STAGE_SCHEMA).format(fmt)
    if fmt == "csv":
        r = r.options(**STAGE_CSV_OPTIONS)
    return r.load(stage).select(*STAGE_SCHEMA.fieldNames())


def trip_file_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Conform every raw trip file to the canonical stage, quarantining rejects in the same pass; returns the stage."""
    prepare(spark)
    out = out or run_dir(spark, "trip_file_ingest")
    write_ingest(classified_lines(spark, root, gather=True), out)
    return read_stage(spark, stage_path(out))


def trip_file_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every raw data line the ingest rejects, with its reason."""
    prepare(spark)
    return trip_files.rejected_lines(classified_lines(spark, root))


def trip_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per raw file: headers, blanks, data, rejects, stray months, repeats and CRLF endings."""
    prepare(spark)
    return trip_files.audit(classified_lines(spark, root))


def configured_field_extract(spark: SparkSession, root: str, path_pattern: str = r"yellow_tripdata_2017-\d{2}\.csv$",
                             spec: dict[str, tuple[int, str]] | None = None) -> DataFrame:
    """Configured fields by position and type from the lines of matching files; failing lines are dropped."""
    prepare(spark)
    lines = read_table(spark, root, "trip_file_lines").where(F.col("path").rlike(path_pattern))
    return trip_files.extract_fields(lines, spec or trip_files.DEFAULT_EXTRACT_SPEC)


# ---- enrich, unify, serve ------------------------------------------------------------------------------------

def _lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {n: lookups.typed(read_table(spark, root, n), n) for n in SCHEMAS if n in lookups.LOOKUP_TABLES}


def enriched_fleet(spark: SparkSession, root: str, fleet: str, stage: DataFrame | None = None) -> DataFrame:
    """One fleet's enriched trips from ``stage`` (default: the raw trip files under ``root``, typed)."""
    stage = stage if stage is not None else trip_files.canonical_trips(classified_lines(spark, root, fleet))
    lk = _lookups(spark, root)
    return ops.enrich_green(stage, lk) if fleet == "green" else ops.enrich_yellow(stage, lk)


def green_trip_enrich(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Green trips with decoded labels and calendar parts, repeated trips removed; one file per pickup month."""
    prepare(spark)
    out = out or run_dir(spark, "green_trip_enrich")
    ops.write_monthly_files(enriched_fleet(spark, root, "green"), out)
    return _read_monthly(spark, out)


def yellow_trip_enrich(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Yellow trips with labels matched by abbreviation before 2015 and by id after; one file per pickup month."""
    prepare(spark)
    out = out or run_dir(spark, "yellow_trip_enrich")
    ops.write_monthly_files(enriched_fleet(spark, root, "yellow"), out)
    return _read_monthly(spark, out)


def _read_monthly(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.drop("_pickup_year", "_pickup_month")


def write_view(view: DataFrame, path: str) -> None:
    """The unified view as Parquet partitioned by pickup year and month, replacing the previous view.

    The rebalance hint groups each month's rows into few tasks (few files
    per folder), and adaptive execution splits a month that is too large
    for one task, without the sampling pass a range partitioning needs.
    """
    (view.hint("rebalance", "pickup_year", "pickup_month")
     .write.mode("overwrite").partitionBy("pickup_year", "pickup_month").parquet(path))


def read_view(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*ops.VIEW_COLUMNS)


def unified_trip_view(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Enriched green and yellow trips in one 48-column view, written partitioned by pickup year and month."""
    prepare(spark)
    out = out or run_dir(spark, "unified_trip_view")
    # stored first, so that the text is read once and each fleet reads its own folder
    ingest = run_dir(spark, "unified_trip_view_ingest")
    write_ingest(classified_lines(spark, root, gather=True), ingest)
    stage = read_stage(spark, stage_path(ingest))
    view = ops.unified_view(enriched_fleet(spark, root, "green", stage), enriched_fleet(spark, root, "yellow", stage))
    write_view(view, out)
    return read_view(spark, out)


def serve(extract: DataFrame, db_url: str, db_table: str, catalog_table: str) -> DataFrame:
    """Write the extract to a database table and a managed catalog table, replacing both."""
    jdbc.write_table(extract, db_url, db_table, mode="overwrite", num_partitions=1)
    return catalog.save_managed(extract, catalog_table)


def serving_extract(spark: SparkSession, root: str, n: int = 100, db_url: str | None = None,
                    catalog_table: str | None = None) -> DataFrame:
    """A repeatable ten-column extract of the trip view, served to a database and a catalog table."""
    prepare(spark)
    base = run_dir(spark, "serving_extract")
    view = unified_trip_view(spark, root, f"{base}/view")
    db_url = db_url or jdbc.embedded_url(base)
    name = catalog_table or f"serving_extract_{base.rsplit('/', 1)[-1]}"
    return serve(ops.serving_extract(view, n), db_url, "serving_extract", name)


def view_catalog_save(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Save the view as a managed table partitioned by fleet, pickup year and month; rows per partition via the catalog."""
    prepare(spark)
    base = run_dir(spark, "view_catalog_save")
    view = unified_trip_view(spark, root, f"{base}/view")
    name = table or f"trip_view_{base.rsplit('/', 1)[-1]}"
    saved = catalog.save_managed(view, name, ("taxi_type", "pickup_year", "pickup_month"))
    return saved.groupBy("taxi_type", "pickup_year", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))


def external_trip_tables(spark: SparkSession, root: str, stage: str | None = None,
                         prefix: str | None = None) -> DataFrame:
    """Declare one external table per fleet over the written stage and count rows per partition through the catalog."""
    prepare(spark)
    base = run_dir(spark, "external_trip_tables")
    if stage is None:
        write_ingest(classified_lines(spark, root, gather=True), f"{base}/ingest")
        stage = stage_path(f"{base}/ingest")
    prefix = prefix or f"stage_{base.rsplit('/', 1)[-1]}"
    data_schema = T.StructType([f for f in STAGE_SCHEMA.fields if f.name not in ("taxi_type",) + STAGE_PARTITIONS]
                               + [f for f in STAGE_SCHEMA.fields if f.name in STAGE_PARTITIONS])
    counts = []
    for fleet in FLEETS:
        path = f"{stage}/taxi_type={fleet}"
        if not fs.exists(spark, path):
            continue
        t = catalog.register_external(spark, f"{prefix}_{fleet}", path, data_schema, STAGE_PARTITIONS)
        counts.append(t.groupBy("trip_year", "trip_month").agg(F.count(F.lit(1)).alias("trips"))
                      .select(F.lit(fleet).alias("taxi_type"), "trip_year", "trip_month", "trips"))
    if not counts:
        return spark.createDataFrame([], "taxi_type string, trip_year string, trip_month string, trips bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---- files as they were delivered ------------------------------------------------------------------------------

def all_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_file_lines").unionByName(read_table(spark, root, "trip_file_redeliveries"))


def trip_file_layout_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet and month, raw files and lines that do not keep the layout of their month, redelivered files included."""
    prepare(spark)
    return trip_files.layout_drift(all_deliveries(spark, root), read_table(spark, root, "trip_file_layouts"))


def combined_fleet_files(spark: SparkSession, root: str) -> DataFrame:
    """Rides of all raw files of both fleets by the names in their headers; unreadable lines keep their text."""
    prepare(spark)
    return trip_files.trips_by_header(all_deliveries(spark, root))


# ---- end to end ----------------------------------------------------------------------------------------------

STAGES = ("lookups", "ingest", "green", "yellow", "view", "extract")


def warehouse_rebuild(spark: SparkSession, root: str, out: str | None = None, db_url: str | None = None,
                      catalog_table: str | None = None, resume: bool = True) -> DataFrame:
    """Rebuild the warehouse from raw files to the served extract, stage by stage.

    Each stage writes its output under ``out`` and then a marker that names
    the state of the input files; with ``resume`` a rerun over unchanged files
    skips stages already marked and redoes the rest, each replacing its own
    output. The served catalog table is named
    from ``out`` unless given, so reruns into one folder replace one table.
    Returns per fleet the view's rows and the lines the ingest rejected.
    """
    prepare(spark)
    out = out or run_dir(spark, "warehouse_rebuild")
    db_url = db_url or jdbc.embedded_url(out)
    name = catalog_table or f"served_{hashlib.sha1(out.encode()).hexdigest()[:12]}"

    inputs = fs.fingerprint(spark, [table_path(root, t) for t in ("trip_file_lines", *lookups.LOOKUP_TABLES)])

    def stage(step: str, fn) -> None:
        marker = f"{out}/{step}/_DONE-{inputs}"
        if resume and fs.exists(spark, marker):
            return
        fn(f"{out}/{step}")
        fs.touch(spark, marker)

    stage("lookups", lambda p: lookups.load_lookups(spark, root, f"{p}/tables").collect())
    stage("ingest", lambda p: write_ingest(classified_lines(spark, root, gather=True), p))
    lk = lookups.read_lookups(spark, f"{out}/lookups/tables")
    staged = read_stage(spark, stage_path(f"{out}/ingest"))
    stage("green", lambda p: ops.write_monthly_files(ops.enrich_green(staged, lk), f"{p}/trips"))
    stage("yellow", lambda p: ops.write_monthly_files(ops.enrich_yellow(staged, lk), f"{p}/trips"))
    stage("view", lambda p: write_view(ops.unified_view(_read_monthly(spark, f"{out}/green/trips"),
                                                        _read_monthly(spark, f"{out}/yellow/trips")), f"{p}/trips"))
    view = read_view(spark, f"{out}/view/trips")
    stage("extract", lambda p: serve(ops.serving_extract(view), db_url, "serving_extract", name)
          .write.mode("overwrite").parquet(f"{p}/rows"))
    rejected = read_quarantine(spark, f"{out}/ingest").select(
        F.regexp_extract("path", trip_files.FILE_NAME_PATTERN, 1).alias("taxi_type")) \
        .groupBy("taxi_type").agg(F.count(F.lit(1)).alias("rejected_lines"))
    rows = view.groupBy("taxi_type").agg(F.count(F.lit(1)).alias("view_rows"))
    fleets = spark.createDataFrame([(f,) for f in FLEETS], "taxi_type string")
    return (fleets.join(rows, "taxi_type", "left").join(rejected, "taxi_type", "left")
            .select("taxi_type", F.coalesce("view_rows", F.lit(0)).cast("long").alias("view_rows"),
                    F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines")))


# ---- catalog -------------------------------------------------------------------------------------------------

def catalog_bulk_load(spark: SparkSession, root: str, table: str | None = None, sep: str = ",") -> DataFrame:
    """Write the zone rows to a delimited file, bulk-load it into a catalog table (created if absent) and scan it."""
    prepare(spark)
    base = run_dir(spark, "catalog_bulk_load")
    name = table or f"zones_{base.rsplit('/', 1)[-1]}"
    lookups.write_lookup_csv(read_table(spark, root, "taxi_zones"), f"{base}/zones_csv", sep)
    return catalog.bulk_load(spark, f"{base}/zones_csv", name, SCHEMAS["taxi_zones"], sep)


def catalog_zone_join(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Trips joined to the catalog zone table, joined rows counted per pickup zone.

    Trips are counted per pickup location first, so the join moves one row
    per location instead of every trip, and a busy zone is not a hot key.
    """
    prepare(spark)
    zones = catalog_bulk_load(spark, root, table) if table is None else spark.table(table)
    z = zones.select(F.col("location_id").try_cast("int").alias("location_id"), "zone")
    per_loc = (read_table(spark, root, "taxi_trips").groupBy(F.col("pickup_location_id").alias("location_id"))
               .agg(F.count(F.lit(1)).alias("n")))
    j = per_loc.join(z, "location_id", "inner")
    return j.groupBy("location_id", "zone").agg(F.sum("n").cast("long").alias("trips"))
