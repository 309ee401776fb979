"""Checks and parsing of landed order files.

Three inputs are supported: a lines table (``source_file, landed_at,
line_no, line``), records with their file's header from
:mod:`strata.sources.splits`, and a landed-files frame from
:mod:`strata.sources.landing` where each row is a whole file. Every step
is a Spark expression over those frames; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import is_positive_finite, utc_date
from strata.functions.csvline import conform, field_count, strip_bom, with_fields, without_return
from strata.schemas import CORRUPT_COLUMN, EXPECTED_HEADER, OPTIONAL_FIELDS, ORDER_FIELDS

OK, REORDERED, WIDENED, OTHER = "OK", "REORDERED", "WIDENED", "OTHER"


def _expected() -> Column:
    return F.array(*[F.lit(n) for n in ORDER_FIELDS])


def header_status(header: Column) -> Column:
    """OK, REORDERED (same seven names, other order), WIDENED (all seven plus
    others) or OTHER. Names compare exactly."""
    names = F.split(header, ",", -1)
    return (
        F.when(header == F.lit(EXPECTED_HEADER), F.lit(OK))
        .when((F.size(names) == len(ORDER_FIELDS)) & (F.array_sort(names) == F.array_sort(_expected())), F.lit(REORDERED))
        .when((F.size(F.array_except(_expected(), names)) == 0) & (F.size(names) > len(ORDER_FIELDS)), F.lit(WIDENED))
        .otherwise(F.lit(OTHER))
    )


def relative_path(path: Column, root: str) -> Column:
    """The part of ``path`` after the landing ``root`` (with its leading ``/``)."""
    root = root.rstrip("/")
    if "://" in root:
        root = root.split("://", 1)[1]
    elif root.startswith("file:"):
        root = root[len("file:"):]
    return F.when(F.locate(root, path) > 0, F.substring_index(path, root, -1)).otherwise(path)


# ---------------------------------------------------------------- lines table


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: landed time, header status and non-empty data lines."""
    g = lines.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("__header"),
        F.count_if((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).alias("data_lines"),
    )
    return g.select("source_file", "landed_at", header_status(strip_bom("__header")).alias("header_status"), "data_lines")


def duplicate_deliveries(lines: DataFrame) -> DataFrame:
    """Files whose whole content repeats an earlier file.

    Each file gets an order-independent fingerprint (two XOR-combined
    hashes of line number and text) and its line count; files sharing all
    three are candidates, the earliest landed (then smallest name) is the
    original. A line-by-line join against the original then confirms each
    candidate, so a hash collision cannot produce a false match.
    """
    fp = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("__h1"),
        F.bit_xor(F.hash("line", "line_no").cast("long")).alias("__h2"),
        F.min("landed_at").alias("__landed"),
    )
    w = Window.partitionBy("lines", "__h1", "__h2").orderBy("__landed", "source_file")
    cand = fp.withColumn("original_file", F.first("source_file").over(w)).where(
        F.col("source_file") != F.col("original_file")
    )
    pairs = cand.select("source_file", "original_file")
    mine = lines.join(pairs, "source_file").select("source_file", "original_file", "line_no", "line")
    theirs = lines.select(F.col("source_file").alias("original_file"), "line_no", F.col("line").alias("__oline"))
    mismatch = (
        mine.join(theirs, ["original_file", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("__oline")))
        .select("source_file")
        .distinct()
    )
    return cand.join(mismatch, "source_file", "left_anti").select("source_file", "original_file", F.col("lines").cast("long"))


def conform_lines(lines: DataFrame) -> DataFrame:
    """Data lines of files with the expected header, typed by position, with
    per-line type errors."""
    accepted = lines.where(
        (F.col("line_no") == 1) & (strip_bom("line") == F.lit(EXPECTED_HEADER))
    ).select("source_file")
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).join(accepted, "source_file", "left_semi")
    values, errors = conform(F.col("__fields"), ORDER_FIELDS)
    return with_fields(data, len(ORDER_FIELDS)).select(
        "source_file",
        "line_no",
        field_count("line").alias("field_count"),
        *[v.alias(k) for k, v in values.items()],
        errors.alias("type_errors"),
    )


# ---------------------------------------------------------------- whole files


def _split_file(files: DataFrame) -> DataFrame:
    arr = F.split(F.col("content"), "\n", -1)
    return files.select(
        "source_file",
        "modified_at",
        strip_bom(without_return(F.element_at(arr, 1))).alias("header"),
        F.transform(F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0))), without_return).alias("__data"),
    )


def file_data_lines(files: DataFrame) -> DataFrame:
    """Non-empty data lines of each file with their 1-based line number and the file header."""
    split = _split_file(files)
    return (
        split.select("source_file", "modified_at", "header", F.posexplode("__data").alias("pos", "line"))
        .where(F.col("line") != F.lit(""))
        .select("source_file", "modified_at", "header", (F.col("pos") + 2).cast("int").alias("line_no"), "line")
    )


def _ingest_parse(rows: DataFrame) -> DataFrame:
    values, errors = conform(F.col("__fields"), ORDER_FIELDS)
    malformed = (field_count("line") != len(ORDER_FIELDS)) | (F.size(errors) > 0)
    return with_fields(rows, len(ORDER_FIELDS)).select(
        *rows.columns,
        *[v.alias(k) for k, v in values.items()],
        F.when(malformed, F.col("line")).alias(CORRUPT_COLUMN),
    )


def bronze_rows(records: DataFrame, clock: Column) -> DataFrame:
    """Bronze rows of the records of files whose header is exactly the expected one.

    Fields bind by position. A record with other than seven fields, or with a
    non-empty field that is not of its type, keeps its text in
    ``_corrupt_record``; one of white space alone gives no row. Lineage: the
    source system is the file name before its first ``-``, the ingestion date is
    the date folder in the path, or the date of ``clock`` for a file outside one.
    """
    rows = records.where((F.col("header") == F.lit(EXPECTED_HEADER)) & F.col("line").rlike(r"\S"))
    parsed = _ingest_parse(rows)
    name = F.regexp_extract("source_file", r"([^/]+)$", 1)
    return parsed.select(
        *ORDER_FIELDS,
        CORRUPT_COLUMN,
        F.substring_index(name, "-", 1).alias("_source_system"),
        clock.alias("_ingestion_timestamp"),
        F.coalesce(date_folder("source_file"), utc_date(clock)).alias("_ingestion_date"),
        F.col("source_file").alias("_source_file"),
    )


def date_folder(path: str | Column) -> Column:
    """The date that names the folder of a file; NULL if there is none."""
    day = F.regexp_extract(path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+$", 1)
    return F.to_date(F.try_to_timestamp(F.nullif(day, F.lit("")), F.lit("yyyy-MM-dd")))


def landing_report(files: DataFrame) -> DataFrame:
    """Per file (``source_file, header, data_lines``): header status, whether it is ingested, and data lines read."""
    return files.select(
        "source_file",
        header_status(F.col("header")).alias("header_status"),
        (F.col("header") == F.lit(EXPECTED_HEADER)).alias("accepted"),
        F.col("data_lines").cast("long").alias("data_lines"),
    )


def file_quality(files: DataFrame, root: str | None = None) -> DataFrame:
    """Per file: data lines, malformed lines and well-formed lines with an
    unusable amount. A file with an unexpected header counts every data
    line as malformed.

    The files are read once: one without data lines stays as a row without a line.
    """
    parsed = _ingest_parse(_split_file(files).select("source_file", "header", F.explode_outer("__data").alias("line")))
    is_data = F.col("line") != F.lit("")
    accepted = F.col("header") == F.lit(EXPECTED_HEADER)
    bad = ~accepted | F.col(CORRUPT_COLUMN).isNotNull()
    out = parsed.groupBy("source_file").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & bad).alias("malformed_lines"),
        F.count_if(is_data & ~bad & ~is_positive_finite("order_amount")).alias("bad_amounts"),
    )
    if root:
        out = out.withColumn("source_file", relative_path(F.col("source_file"), root))
    return out


def evolving_rows(files: DataFrame, root: str | None = None) -> DataFrame:
    """Data lines of files whose header names the seven order columns in any
    order, optionally plus the added columns; fields bind by header name.

    Lines whose field count differs from the header's, or with a field that
    does not parse, are left out.
    """
    names = F.split(F.col("header"), ",", -1)
    allowed = F.array(*[F.lit(n) for n in ORDER_FIELDS + OPTIONAL_FIELDS])
    accepted = (
        (F.size(F.array_except(_expected(), names)) == 0)
        & (F.size(F.array_except(names, allowed)) == 0)
        & (F.size(F.array_distinct(names)) == F.size(names))
    )
    width = len(ORDER_FIELDS) + len(OPTIONAL_FIELDS)
    rows = file_data_lines(files).withColumn("__names", names).where(accepted)
    rows = with_fields(rows, width).withColumn("__n", field_count("line"))

    def by_name(n: str) -> Column:
        pos = F.array_position(F.col("__names"), n)
        return F.when(pos > 0, F.element_at(F.col("__fields"), pos.cast("int")))

    bound = F.array(*[by_name(n) for n in ORDER_FIELDS])
    values, errors = conform(bound, ORDER_FIELDS)
    out = rows.where(F.col("__n") == F.size("__names")).select(
        "source_file",
        "line_no",
        *[v.alias(k) for k, v in values.items()],
        *[by_name(n).alias(n) for n in OPTIONAL_FIELDS],
        F.size(errors).alias("__errors"),
    )
    out = out.where(F.col("__errors") == 0).drop("__errors")
    if root:
        out = out.withColumn("source_file", relative_path(F.col("source_file"), root))
    return out
