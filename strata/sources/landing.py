"""Landing folders of CSV order files.

A landed file is read whole, as one row, and split into numbered lines on
the executor. That keeps a file's header next to its data lines (no join
and no shuffle to check a header), gives exact line numbers, and keeps the
raw text of every line for the malformed-record column. One file must fit
in a task's memory (Spark's limit for one value is 2 GB); landing files
are expected to be far smaller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schemas import CORRUPT_COLUMN, ORDER_SCHEMA

#: The file source skips files older than this; its default of a week loses late ones.
MAX_FILE_AGE = "36500d"
FILE_COLUMNS = ("source_file", "modified_at", "content")


def read_landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """Every file under ``landing`` (recursively) as ``source_file, modified_at, content``."""
    raw = spark.read.text(landing, wholetext=True, recursiveFileLookup=True)
    return files_frame(raw)


def files_frame(raw: DataFrame) -> DataFrame:
    """Shape a whole-text scan (batch or stream) into the landed-files frame."""
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    )


def stream_landed_files(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """The same frame as a file stream: each new file arrives once, in
    modification-time order."""
    reader = spark.readStream.format("text").option("wholetext", True).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", MAX_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return files_frame(reader.load(landing))


def file_lines(files: DataFrame) -> DataFrame:
    """Split each file into ``line_no`` (1-based) and ``line``, no line breaks."""
    return files.select(
        "source_file",
        F.posexplode(F.split(F.col("content"), "\n", -1)).alias("pos", "line"),
    ).select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def typed_csv(spark: SparkSession, path: str, schema: T.StructType = ORDER_SCHEMA) -> DataFrame:
    """Spark's CSV reader with a fixed schema: header row, permissive mode,
    malformed rows kept with their text in ``_corrupt_record``.

    ``enforceSchema=false`` makes the reader compare each file's header
    with the schema instead of binding columns by position blindly.
    """
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    return (
        spark.read.schema(with_corrupt)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .option("escape", '"')
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timeZone", "UTC")
        .csv(path)
    )
