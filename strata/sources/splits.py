"""Records of landed text files, however large, read by many tasks per file.

Spark cuts a large file into splits. A split alone does not tell whether it
begins inside a quoted field, nor at which line. A first pass therefore counts
the lines and quotes of every split; running totals over the splits of a file
give each one its first line number and whether a quote is open where it
begins. In a second pass, each task cuts its own splits into records. Only a
record that spans splits has to be put together from its parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.csvline import strip_bom, without_return
from strata.sources import sinks

_WHOLE, _BEGUN, _CONTINUED = 0, 1, 2
_SPLITS = "split long, source_file string, start long, lines long, odd boolean, rows_outside long, rows_inside long, header string"
_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
_SPLIT_SCHEMA = pa.schema([(name, _ARROW_TYPES[kind]) for name, kind in map(str.split, _SPLITS.split(", "))])
_RECORDS = "source_file string, modified_at timestamp, header string, line_no long, line string, start long, part int"


class LandedRecords(NamedTuple):
    """``records``: ``source_file, modified_at, header, line_no, line``; ``files``: ``source_file, header, data_lines``."""

    records: DataFrame
    files: DataFrame


class _Split(NamedTuple):
    """What a task must know of a split that does not begin its file."""

    lines_before: int
    inside_quotes: bool
    header: str


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut where a new split begins. A scan returns the lines of a split in order."""
    for batch in batches:
        if not len(batch):
            continue
        split = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(split[1:] != split[:-1]) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: lines, whether it holds an odd number of quotes, and filled records.

    Filled records are counted for a split that begins outside and inside quotes.
    """
    row = None
    for run in _runs(batches):
        split, file, start, first, odd, filled = run.columns
        if row is None or row["split"] != split[0].as_py():
            if row:
                yield pa.RecordBatch.from_pylist([row], _SPLIT_SCHEMA)
            row = {"split": split[0].as_py(), "source_file": file[0].as_py(), "start": start[0].as_py(), "lines": 0, "odd": False}
            row |= {"rows_outside": 0, "rows_inside": 0, "header": first[0].as_py()}
        odd, filled = (c.to_numpy(zero_copy_only=False) for c in (odd, filled))
        open_before = (np.cumsum(odd) - odd + row["odd"]) % 2 == 1
        row["lines"] += len(run)
        row["rows_outside"] += int((filled & ~open_before).sum())
        row["rows_inside"] += int((filled & open_before).sum())
        row["odd"] ^= bool(odd.sum() % 2)
    if row:
        yield pa.RecordBatch.from_pylist([row], _SPLIT_SCHEMA)


class _Cutter:
    """Cuts the lines of one split into records, batch by batch."""

    def __init__(self, run: pa.RecordBatch, known: _Split | None):
        self.file, self.modified, self.start = (run.column(i)[0] for i in (1, 2, 3))
        self.line_no, self.inside, self.header = known or _Split(0, False, run.column(4)[0].as_py())
        self.open: list[pa.Array] = []
        self.open_line, self.part = self.line_no + 1, _CONTINUED

    def add(self, lines: pa.Array, quoted_breaks: bool) -> Iterator[pa.RecordBatch]:
        """The records that end in ``lines``, the next ones of the split."""
        size = len(lines)
        odd = np.zeros(size, np.int64)
        if quoted_breaks:
            odd = pc.count_substring(lines, '"').to_numpy(zero_copy_only=False) % 2
        open_before = (np.cumsum(odd) - odd + self.inside) % 2 == 1
        begins = np.flatnonzero(~open_before)
        first = int(begins[0]) if len(begins) else size
        after = bool((odd.sum() + self.inside) % 2)
        if self.inside:
            self.open.append(lines[:first])
            if first < size or not after:
                yield from self.end(self.part)
        if len(begins):
            last = int(begins[-1]) if after else size
            begins = begins[begins < last]
            offsets = pa.array(np.append(begins, last) - first, pa.int32())
            whole = pc.binary_join(pa.ListArray.from_arrays(offsets, lines[first:last]), "\n") if quoted_breaks else lines
            yield self._rows(self.line_no + 1 + begins, whole, _WHOLE)
            if after:
                self.open, self.open_line, self.part = [lines[last:]], self.line_no + 1 + last, _WHOLE
        self.line_no += size
        self.inside = after

    def end(self, part: int) -> Iterator[pa.RecordBatch]:
        """The record that has been open so far."""
        if self.open:
            text = "\n".join(line for lines in self.open for line in lines.to_pylist())
            self.open = []
            yield self._rows(np.array([self.open_line]), pa.array([text]), part)

    def unfinished(self) -> Iterator[pa.RecordBatch]:
        """What is left at the end of the split: the start, or a further part, of a record that goes on in the next one."""
        return self.end(_BEGUN if self.part == _WHOLE else _CONTINUED)

    def _rows(self, line_no: np.ndarray, lines: pa.Array, part: int) -> pa.RecordBatch:
        size = len(lines)
        columns = [pa.repeat(self.file, size), pa.repeat(self.modified, size), pa.repeat(pa.scalar(self.header, pa.string()), size)]
        columns += [pa.array(line_no, pa.int64()), lines, pa.repeat(self.start, size), pa.repeat(pa.scalar(part, pa.int32()), size)]
        return pa.RecordBatch.from_arrays(columns, names=["source_file", "modified_at", "header", "line_no", "line", "start", "part"])


def _joined(parts: DataFrame) -> DataFrame:
    """Records that span splits, from their parts. Each split has at most two of them."""
    number = F.count_if(F.col("part") == _BEGUN).over(Window.partitionBy("source_file").orderBy("start", "line_no"))
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "modified_at", "header", "line")))
    records = parts.withColumn("record", number).groupBy("source_file", "record").agg(ordered.alias("parts"))
    first = F.col("parts")[0]
    return records.select(
        "source_file",
        first["modified_at"].alias("modified_at"),
        first["header"].alias("header"),
        first["line_no"].alias("line_no"),
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("line"),
    )


def read_landed_records(spark: SparkSession, landing: str, quoted_breaks: bool = False) -> LandedRecords:
    """Every filled record after the first line of the files under ``landing``, with its file's header.

    Lines may end with a line feed or with carriage return and line feed;
    neither is part of a record. With ``quoted_breaks`` a line end inside double
    quotes belongs to the field, and ``line_no`` is that of the record's first
    line. Without it every line is a record, so a stray quote spoils one line
    only. Records of white space alone are left out. A last record whose quote
    is never closed reaches to the end of the file. Empty files have no header.

    The driver gets one small row for each split that does not begin a file.
    """
    scan = spark.read.text(landing, lineSep="\n", recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("start"),
        "value",
    )
    first_line = F.when(F.col("start") == 0, strip_bom(without_return("value")))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = (quotes % 2 == 1) if quoted_breaks else F.lit(False)
    filled = ~F.col("value").rlike(r"\A\s*\z")
    counted = sinks.staged(
        scan.select("split", "source_file", "start", first_line.alias("first"), odd.alias("odd"), filled.alias("filled")).mapInArrow(_counted, _SPLITS),
        "splits",
    )

    earlier = Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = counted.select(
        "*",
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        (F.count_if("odd").over(earlier) % 2 == 1).alias("inside_quotes"),
        F.max("header").over(Window.partitionBy("source_file")).alias("file_header"),
    )
    later = {r[0]: _Split(*r[1:]) for r in splits.where("start > 0").select("split", "lines_before", "inside_quotes", "file_header").collect()}
    known = spark.sparkContext.broadcast(later)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, cutter = None, None
        for run in _runs(batches):
            if run.column(0)[0] != split:
                if cutter:
                    yield from cutter.unfinished()
                split = run.column(0)[0]
                if run.column(3)[0].as_py() and split.as_py() not in known.value:
                    raise RuntimeError(f"{run.column(1)[0]} changed while it was read")
                cutter = _Cutter(run, known.value.get(split.as_py()))
            yield from cutter.add(run.column(5), quoted_breaks)
        if cutter:
            yield from cutter.unfinished()

    cut_lines = scan.select("split", "source_file", "modified_at", "start", first_line.alias("first"), "value").mapInArrow(cut, _RECORDS)
    columns = ["source_file", "modified_at", "header", "line_no", "line"]
    records = cut_lines.where(F.col("part") == _WHOLE).select(columns)
    if not counted.where("odd").isEmpty():
        # Some splits begin or end inside quotes: read the parts of the records there once more.
        records = records.unionByName(_joined(cut_lines.where(F.col("part") != _WHOLE)))
    filled_records = records.withColumn("line", without_return("line")).where((F.col("line_no") > 1) & ~F.col("line").rlike(r"\A\s*\z"))

    rows = F.sum(F.when(F.col("inside_quotes"), F.col("rows_inside")).otherwise(F.col("rows_outside")))
    per_file = splits.groupBy("source_file").agg(F.max("header").alias("header"), rows.alias("rows"))
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(landing).select(F.col("_metadata.file_path").alias("source_file"))
    files = listed.join(per_file, "source_file", "left").select(
        "source_file",
        F.coalesce("header", F.lit("")).alias("header"),
        # The first line is no data, unless it was blank and not counted.
        (F.coalesce("rows", F.lit(0)) - F.coalesce(F.col("header").rlike(r"\S").cast("int"), F.lit(0))).alias("data_lines"),
    )
    return LandedRecords(filled_records, files)
