"""Raw monthly trip files: layout registry, line classification, typing, rejects and audit.

Input is a table of text lines ``(path, line_no, line)``; a file's fleet and
month come from its name ``<fleet>_tripdata_YYYY-MM.csv`` and pick one of
nine positional layouts. All layouts are parsed in a single projection (one
``CASE`` per canonical column over the layout id), so a mixed set of files is
read in one scan with no union of per-layout plans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FILE_NAME_PATTERN = r"(green|yellow)_tripdata_(\d{4})-(\d{2})\.csv$"
JUNK = "_junk"

# Canonical trip columns produced by ingest, and their Spark types.
CANONICAL = [
    ("vendor_id", "string"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("store_and_fwd_flag", "string"),
    ("rate_code_id", "int"),
    ("pickup_location_id", "int"),
    ("dropoff_location_id", "int"),
    ("pickup_longitude", "double"),
    ("pickup_latitude", "double"),
    ("dropoff_longitude", "double"),
    ("dropoff_latitude", "double"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("ehail_fee", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("payment_type", "string"),
    ("trip_type", "int"),
]
CANONICAL_TYPES = dict(CANONICAL)

# Values for columns a layout does not carry (columns not listed here become NULL).
ABSENT_DEFAULTS = {"pickup_location_id": 0, "dropoff_location_id": 0, "improvement_surcharge": 0.0}

_GREEN_COORDS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "rate_code_id",
    "pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
]
_GREEN_ZONES = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "rate_code_id",
    "pickup_location_id", "dropoff_location_id", "passenger_count", "trip_distance", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "trip_type",
]
_YELLOW_COORDS = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "pickup_longitude", "pickup_latitude", "rate_code_id", "store_and_fwd_flag", "dropoff_longitude",
    "dropoff_latitude", "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
]
_YELLOW_ZONES = [
    "vendor_id", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance", "rate_code_id",
    "store_and_fwd_flag", "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
]


@dataclass(frozen=True)
class Layout:
    """Positional layout of one fleet's files over an inclusive range of months (YYYYMM)."""

    fleet: str
    first: int
    last: int
    fields: tuple[str, ...]

    @property
    def field_count(self) -> int:
        return len(self.fields)


# The nine layouts of the raw trip files, by fleet and month range, fields in file order.
LAYOUTS: tuple[Layout, ...] = (
    Layout("green", 201308, 201412, tuple(_GREEN_COORDS + ["total_amount", "payment_type", "trip_type", JUNK, JUNK])),
    Layout("green", 201501, 201506, tuple(_GREEN_COORDS + ["improvement_surcharge", "total_amount", "payment_type",
                                                           "trip_type", JUNK, JUNK])),
    Layout("green", 201507, 201606, tuple(_GREEN_COORDS + ["improvement_surcharge", "total_amount", "payment_type",
                                                           "trip_type"])),
    Layout("green", 201607, 201612, tuple(_GREEN_ZONES + [JUNK, JUNK])),
    Layout("green", 201701, 201712, tuple(_GREEN_ZONES)),
    Layout("yellow", 200901, 201412, tuple(_YELLOW_COORDS + ["total_amount"])),
    Layout("yellow", 201501, 201606, tuple(_YELLOW_COORDS + ["improvement_surcharge", "total_amount"])),
    Layout("yellow", 201607, 201612, tuple(_YELLOW_ZONES + [JUNK, JUNK])),
    Layout("yellow", 201701, 201712, tuple(_YELLOW_ZONES)),
)

STAGE_COLUMNS = ["path", "line_no", "taxi_type"] + [c for c, _ in CANONICAL] + ["trip_year", "trip_month"]


def layout_for(fleet: str, year: int, month: int) -> Layout:
    ym = year * 100 + month
    for layout in LAYOUTS:
        if layout.fleet == fleet and layout.first <= ym <= layout.last:
            return layout
    raise ValueError(f"no trip file layout for {fleet} {year:04d}-{month:02d}")


def strip_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, r"\r\z", "")


PERIOD_COLUMNS = ["fleet", "file_year", "file_month", "layout_id"]


def with_file_period(lines: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, strict: bool = True) -> DataFrame:
    """Add fleet, file year and month and the layout id taken from the file name.

    With ``strict`` a file whose fleet and month match no layout stops the
    job with an error naming the path. The steps are separate projections,
    so each name part is extracted once.
    """
    name = F.col("path")
    df = lines.withColumns({f"_p{i}": F.regexp_extract(name, FILE_NAME_PATTERN, i) for i in (1, 2, 3)})
    df = df.withColumns({
        "fleet": F.when(F.col("_p1") != F.lit(""), F.col("_p1")),
        "file_year": F.when(F.col("_p2") != F.lit(""), F.col("_p2").cast("int")),
        "file_month": F.when(F.col("_p3") != F.lit(""), F.col("_p3").cast("int")),
    }).drop("_p1", "_p2", "_p3")
    df = df.withColumn("_ym", F.col("file_year") * 100 + F.col("file_month"))
    layout_id = F.lit(None).cast("int")
    for i in reversed(range(len(layouts))):
        lo = layouts[i]
        hit = (F.col("fleet") == F.lit(lo.fleet)) & F.col("_ym").between(lo.first, lo.last)
        layout_id = F.when(hit, F.lit(i)).otherwise(layout_id)
    if strict:
        layout_id = F.coalesce(layout_id, F.raise_error(F.concat(F.lit("unknown trip file period: "), name)))
    return df.withColumn("layout_id", layout_id.cast("int")).drop("_ym")


def _typed(raw: Column, typ: str) -> Column:
    if typ == "string":
        return raw
    if typ == "timestamp":
        return F.try_to_timestamp(raw, F.lit(TIME_FORMAT))
    return raw.try_cast(typ)


def _per_layout(values: list[Column], layout_id: Column) -> Column:
    """The entry of ``values`` for the row's layout (NULL without a layout)."""
    return F.element_at(F.array(*values), layout_id + 1)


def parse_fields(df: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, text: str = "text") -> DataFrame:
    """Type every canonical column of ``text`` under the row's layout and add a ``reason``.

    ``reason`` is ``field_count`` when the number of fields differs from the
    layout, ``bad_value`` when a non-empty field fails its type, else NULL.
    Empty fields are NULL; columns a layout lacks take ``ABSENT_DEFAULTS``.
    Existing columns of the typed names are replaced.

    Each layout is a literal array of field positions, ordered by type. The
    line is split once, one ``transform`` gathers the raw text of all
    canonical columns, and the numbers are converted as one array for each
    type, which keeps the generated code small enough to be compiled. The
    values pass through a one-row generator, which keeps later filters from
    being rewritten in terms of the whole typing expression.
    """
    lid = F.col("layout_id")
    by_type = {typ: [c for c, t in CANONICAL if t == typ] for typ in ("string", "timestamp", "int", "double")}
    names = [c for columns in by_type.values() for c in columns]
    keep = [c for c in df.columns if c not in (*names, "expected_fields", "reason")]
    # a column that a layout lacks has position -1, or -2 and less for its default
    absent = {c: -2 - i for i, c in enumerate(ABSENT_DEFAULTS)}
    defaults = F.array(*[F.lit(str(v)) for v in ABSENT_DEFAULTS.values()])
    positions = [F.array(*[F.lit(lo.fields.index(c) if c in lo.fields else absent.get(c, -1)) for c in names]) for lo in layouts]

    def raw_text(p: Column) -> Column:
        field = F.get("_fields", p)
        return F.when(p < -1, F.get(defaults, -2 - p)).when(field != F.lit(""), field)

    def texts(typ: str) -> Column:
        return F.slice("_raw", names.index(by_type[typ][0]) + 1, len(by_type[typ]))

    df = df.withColumn("_fields", F.split(F.col(text), ",", -1)).select(
        *keep, F.size("_fields").alias("_nfields"),
        _per_layout([F.lit(lo.field_count) for lo in layouts], lid).cast("int").alias("expected_fields"),
        F.transform(_per_layout(positions, lid), raw_text).alias("_raw"))
    typed = [F.array(*[_typed(F.get("_raw", F.lit(names.index(c))), "timestamp") for c in by_type["timestamp"]]).alias("_timestamp"),
             *[texts(typ).try_cast(f"array<{typ}>").alias(f"_{typ}") for typ in ("int", "double")]]
    df = df.select(*keep, "expected_fields", "_nfields", "_raw", F.inline(F.array(F.struct(*typed))))
    values = {c: F.get("_raw", F.lit(names.index(c))) if typ == "string" else F.get(f"_{typ}", F.lit(by_type[typ].index(c)))
              for c, typ in CANONICAL}
    typed_values = [F.size(F.array_compact(c)) for c in ("_timestamp", "_int", "_double")]
    bad = reduce(lambda a, b: a + b, typed_values) < F.size(F.array_compact(F.slice("_raw", len(by_type["string"]) + 1, len(names))))
    reason = (F.when(F.col("_nfields") != F.col("expected_fields"), F.lit("field_count"))
              .when(bad, F.lit("bad_value")))
    return df.select(*keep, "expected_fields", *[v.alias(c) for c, v in values.items()], reason.alias("reason"))


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file with its header: line 1 without a trailing CR, NULL if absent."""
    paths = lines.select("path").distinct()
    first = (lines.where(F.col("line_no") == 1).select("path", strip_cr(F.col("line")).alias("header"))
             .dropDuplicates(["path"]))
    return paths.join(first, "path", "left")


def file_table(lines: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, strict: bool = True) -> DataFrame:
    """One row per file: its header, period and layout.

    File-name parsing runs once per file instead of once per line. Listing
    the paths reads only the path column, and the header lookup's filter on
    ``line_no`` reaches the Parquet scan.
    """
    return with_file_period(file_headers(lines), layouts, strict)


def line_kind() -> Column:
    """``header``, ``blank`` or ``data``, from a line's number, its ``text`` and the ``header`` of its file."""
    return (F.when((F.col("line_no") == 1) | (F.col("text") == F.col("header")), F.lit("header"))
            .when(F.col("text").rlike(r"^\s*$"), F.lit("blank"))
            .otherwise(F.lit("data")))


def classify_lines(lines: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS, strict: bool = True, gather: bool = False,
                   files: DataFrame | None = None) -> DataFrame:
    """Tag each line as ``header``, ``blank`` or ``data`` and type the data lines.

    ``gather`` brings the lines of a file together first, so that a
    partitioned write of the result opens few files per task; adaptive
    execution splits a file too large for one task. Other jobs read the text
    where it lies. The per-file table is joined back by path; give it as
    ``files`` if it is stored already, so that Spark knows its size and can
    leave the lines where they are.
    """
    files = file_table(lines, layouts, strict) if files is None else files
    gathered = lines.hint("rebalance", "path") if gather else lines
    t = gathered.withColumn("text", strip_cr(F.col("line"))).join(files, "path", "left")
    parsed = parse_fields(t.withColumn("kind", line_kind()), layouts)
    return parsed.withColumn("reason", F.when(F.col("kind") == F.lit("data"), F.col("reason")))


def with_partition_keys(df: DataFrame) -> DataFrame:
    """Zero-padded ``trip_year`` and ``trip_month`` of the row's own pickup time."""
    return df.withColumns({
        "trip_year": F.date_format("pickup_datetime", "yyyy"),
        "trip_month": F.date_format("pickup_datetime", "MM"),
    })


def canonical_trips(classified: DataFrame) -> DataFrame:
    """Accepted data lines in the canonical stage layout."""
    ok = classified.where((F.col("kind") == F.lit("data")) & F.col("reason").isNull())
    ok = with_partition_keys(ok.withColumn("taxi_type", F.col("fleet")))
    return ok.select(*STAGE_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Data lines the ingest rejects, with the line text unchanged and the reason."""
    return classified.where((F.col("kind") == F.lit("data")) & F.col("reason").isNotNull()) \
        .select("path", "line_no", "line", "reason")


def typed_data_lines(lines: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Accepted lines typed without a header lookup, for streams where a file's first line may be elsewhere.

    Header lines never type under their layout (the time fields hold
    names), so they fall out as rejects together with blank lines.
    """
    t = with_file_period(lines.withColumn("text", strip_cr(F.col("line"))), layouts)
    parsed = parse_fields(t, layouts).withColumn("kind", F.lit("data"))
    return canonical_trips(parsed.where(F.col("line_no").isNull() | (F.col("line_no") != 1)))


def audit(classified: DataFrame) -> DataFrame:
    """Per file: line counts by kind, rejects, stray months, repeated data lines and CRLF endings."""
    is_data = F.col("kind") == F.lit("data")
    accepted = is_data & F.col("reason").isNull()
    stray = accepted & F.col("pickup_datetime").isNotNull() & (
        (F.year("pickup_datetime") != F.col("file_year")) | (F.month("pickup_datetime") != F.col("file_month")))

    def n(cond: Column) -> Column:
        return F.count_if(cond)

    # Repeated lines share a fingerprint of the text (two independent 64- and 32-bit hashes and the length), so the
    # lines are read once and the shuffle moves counts for each different line instead of its text.
    fingerprint = [F.xxhash64("text").alias("_h1"), F.hash("text").alias("_h2"), F.length("text").alias("_len")]
    counts = {
        "lines": F.count(F.lit(1)),
        "header_lines": n(F.col("kind") == F.lit("header")),
        "blank_lines": n(F.col("kind") == F.lit("blank")),
        "data_lines": n(is_data),
        "rejected_lines": n(is_data & F.col("reason").isNotNull()),
        "out_of_month_lines": n(stray),
        "crlf_lines": n(F.col("line").endswith("\r")),
    }
    different = classified.groupBy("path", *fingerprint).agg(
        F.max("expected_fields").alias("expected_fields"), *[c.alias(name) for name, c in counts.items()])
    out = different.groupBy("path").agg(
        F.max("expected_fields").alias("expected_fields"), *[F.sum(name).alias(name) for name in counts],
        F.sum(F.greatest(F.col("data_lines") - 1, F.lit(0))).alias("duplicate_lines"))
    return out.select("path", "expected_fields", "lines", "header_lines", "blank_lines", "data_lines", "rejected_lines",
                      "out_of_month_lines", "duplicate_lines", "crlf_lines")


def _data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Data lines split into ``fields``, with the columns of their file."""
    t = lines.withColumn("text", strip_cr(F.col("line"))).join(files, "path")
    return t.where(line_kind() == F.lit("data")).withColumn("fields", F.split("text", ",", -1))


# Fields of the combined ride table: name in a header, in lower case and without its fleet prefix -> (column, type).
COMBINED_FIELDS: dict[str, tuple[str, str]] = {
    "pickup_datetime": ("pickup_datetime", "timestamp"),
    "dropoff_datetime": ("dropoff_datetime", "timestamp"),
    "passenger_count": ("passenger_count", "int"),
    "trip_distance": ("trip_distance", "double"),
    "pulocationid": ("pickup_location_id", "int"),
    "dolocationid": ("dropoff_location_id", "int"),
    "total_amount": ("total_amount", "double"),
}


def trips_by_header(lines: DataFrame) -> DataFrame:
    """Data lines of both fleets typed by the column names in their file's own header, wherever those stand.

    A name the header lacks gives NULL. ``error`` holds the text of a line
    that has fewer fields than names or a field that fails its type.
    """
    names = F.transform(F.split(F.lower("header"), ",", -1), lambda n: F.regexp_replace(n, "^[tl]pep_", ""))
    files = file_table(lines, strict=False).select("path", "header", F.col("fleet").alias("taxi_type"), names.alias("names"))
    data = _data_lines(lines, files.withColumns({f"_at_{n}": F.array_position("names", n).cast("int") - 1 for n in COMBINED_FIELDS}))
    raw = {n: F.get("fields", F.col(f"_at_{n}")) for n in COMBINED_FIELDS}
    typed = data.select("*", *[F.when(raw[n] != F.lit(""), _typed(raw[n], typ)).cast(typ).alias(column)
                               for n, (column, typ) in COMBINED_FIELDS.items()])
    bad = reduce(lambda a, b: a | b, [F.coalesce(raw[n] != F.lit(""), F.lit(False)) & F.col(column).isNull()
                                      for n, (column, _) in COMBINED_FIELDS.items()])
    error = F.when((F.size("fields") < F.size("names")) | bad, F.col("text"))
    return typed.select("path", "line_no", "taxi_type", *[column for column, _ in COMBINED_FIELDS.values()], error.alias("error"))


def checked_files(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """One row per file with its header, and whether that is another one than the layout its name selects.

    ``layouts`` has the field count and header of each fleet's periods. A
    file without a layout stops the job with an error naming its path.
    """
    month = F.format_string("%04d-%02d", "file_year", "file_month")
    files = file_table(lines, strict=False).select("path", "header", "fleet", month.alias("file_month"))
    known = layouts.select("taxi_type", "first_month", "last_month", "field_count", F.col("header").alias("layout_header"))
    files = files.join(known, (F.col("fleet") == F.col("taxi_type")) & F.col("file_month").between(F.col("first_month"), F.col("last_month")), "left")
    unknown = F.raise_error(F.concat(F.lit("no layout for trip file: "), F.col("path"))).cast("int")
    return files.select("path", "header", F.col("fleet").alias("taxi_type"), "file_month",
                        F.coalesce("field_count", unknown).alias("expected_fields"),
                        (~F.lower("header").eqNullSafe(F.lower("layout_header"))).alias("wrong_header"))


def layout_drift(lines: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per fleet and month, the files and data lines that differ from the layout their file name selects."""
    files = checked_files(lines, layouts)
    counts = (_data_lines(lines, files.select("path", "header", "expected_fields")).groupBy("path")
              .agg(F.count(F.lit(1)).alias("data"), F.count_if(F.size("fields") != F.col("expected_fields")).alias("wrong_count")))
    per_file = files.join(counts, "path", "left").fillna(0, ["data", "wrong_count"])
    return per_file.groupBy("taxi_type", "file_month", "expected_fields").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("wrong_header").alias("wrong_header_files"),
        F.sum("data").alias("data_lines"),
        F.sum(F.when(F.col("wrong_header"), F.col("data")).otherwise(0)).alias("wrong_header_lines"),
        F.sum("wrong_count").alias("wrong_count_lines"),
        F.sum(F.when(F.col("wrong_header"), F.col("data")).otherwise(F.col("wrong_count"))).alias("drifted_lines"))


def file_month(path: Column) -> Column:
    """Fleet and month of a trip file's name, such as ``green 2013-08``; empty for other files."""
    return F.regexp_replace(F.regexp_extract(path, r"(?:^|/)([a-z]+_tripdata_\d{4}-\d{2})\.csv$", 1), "_tripdata_", " ")


def file_key(path: Column) -> Column:
    """What a monthly file and its corrections have in common: the path below its first folder."""
    return F.regexp_replace(path, "^[^/]*/", "")


def file_batch(path: Column) -> Column:
    """Upload batch number from a ``batch=NNN`` folder in the path (NULL without one)."""
    b = F.regexp_extract(path, r"batch=(\d+)", 1)
    return F.when(b != F.lit(""), b.cast("int"))


# Default field spec of the configured extract: name -> (zero-based index, type).
DEFAULT_EXTRACT_SPEC: dict[str, tuple[int, str]] = {
    "vendor_id": (0, "int"),
    "pickup_datetime": (1, "timestamp"),
    "passenger_count": (3, "int"),
    "trip_distance": (4, "double"),
    "pickup_location_id": (7, "int"),
    "total_amount": (16, "double"),
}


def extract_fields(lines: DataFrame, spec: dict[str, tuple[int, str]] = DEFAULT_EXTRACT_SPEC,
                   sep: str = ",") -> DataFrame:
    """Pull configured fields by position and type; a line missing or failing any of them is dropped."""
    fields = F.split(strip_cr(F.col("line")), sep, -1)
    typed = {}
    for name, (idx, typ) in spec.items():
        raw = F.get(fields, idx)
        typed[name] = F.when(raw != F.lit(""), _typed(raw, typ)).cast(typ)
    out = lines.select("path", "line_no", *[v.alias(k) for k, v in typed.items()])
    return out.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in spec]))


def read_trip_csv(spark, paths: str | list[str], fleet: str, year: int, month: int) -> tuple[DataFrame, DataFrame]:
    """Read raw trip CSV files of one fleet and month by position, returning ``(trips, rejects)``.

    The layout is chosen from fleet and month; each file's first line is its
    header and blank lines are skipped. Rows with the wrong number of fields
    or a field that fails its type are returned as rejects with their raw
    text. ``trips`` has the canonical stage columns (``line_no`` is NULL).
    """
    from pyspark.sql import types as T

    layout = layout_for(fleet, year, month)
    schema = T.StructType([T.StructField(f"_f{i}", T.StringType()) for i in range(layout.field_count)]
                          + [T.StructField("_corrupt", T.StringType())])
    raw = (spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt").option("ignoreLeadingWhiteSpace", False)
           .option("ignoreTrailingWhiteSpace", False).csv(paths))
    raw = raw.withColumn("path", F.col("_metadata.file_path"))
    cols, bad = {}, F.lit(False)
    for name, typ in CANONICAL:
        if name in layout.fields:
            r = strip_cr(F.col(f"_f{layout.fields.index(name)}"))
            v = F.when(r != F.lit(""), _typed(r, typ)).cast(typ)
            bad = bad | ((r != F.lit("")) & v.isNull())
        else:
            default = ABSENT_DEFAULTS.get(name)
            v = F.lit(default).cast(typ) if default is not None else F.lit(None).cast(typ)
        cols[name] = v
    reason = F.when(F.col("_corrupt").isNotNull(), F.lit("field_count")).when(bad, F.lit("bad_value"))
    fields = [F.coalesce(F.col(f"_f{i}"), F.lit("")) for i in range(layout.field_count)]
    text = F.coalesce("_corrupt", F.concat_ws(",", *fields))
    typed = raw.select("path", text.alias("line"), *[v.alias(k) for k, v in cols.items()], reason.alias("reason"))
    trips = with_partition_keys(typed.where(F.col("reason").isNull()).withColumns(
        {"taxi_type": F.lit(fleet), "line_no": F.lit(None).cast("int")})).select(*STAGE_COLUMNS)
    rejects = typed.where(F.col("reason").isNotNull()).select("path", "line", "reason")
    return trips, rejects

