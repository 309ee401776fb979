"""WARC archives, compressed record by record with a Zstandard dictionary.

Each file begins with a skippable frame that holds its dictionary, built from
records of that file, and goes on with one frame per record, as the WARC
Zstandard format asks. Spark's text writer commits the files; the separator it
puts after each record is an empty skippable frame, which decoders pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import workspace
from strata.llm.tables import read_table, stored

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
#: Payloads below this many bytes are stored each time.
LEAST_REVISIT_BYTES = 100
DICTIONARY_BYTES = 64 << 10
#: Bytes of records a dictionary is built from. It affects the size of a file only, not its content.
DICTIONARY_SOURCE_BYTES = 4 << 20
CREATED = "2025-01-01T00:00:00Z"
RECORD_ID = "<urn:page:{}>"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _record(page_id: int | None, url: str | None, html: bytes, first: int | None) -> bytes:
    """One WARC record; a revisit of page ``first`` keeps the HTTP headers and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(html)
    block = http if first is not None else http + html
    fields = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", RECORD_ID.format("" if page_id is None else page_id))]
    fields += [("WARC-Date", CREATED), ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$&'()*+,/:;=?@[]~%")))
    fields.append(("WARC-Payload-Digest", "sha256:" + hashlib.sha256(html).hexdigest()))
    if first is not None:
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        fields.append(("WARC-Refers-To", RECORD_ID.format(first)))
    fields.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:  # too few or too short records to find common parts in
        return zstandard.ZstdCompressionDict(b"".join(records)[:DICTIONARY_BYTES] or b"WARC/1.1")


def write_archives(df: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write a record for each row of ``df`` to a new folder of archives.

    Of rows with equal payloads of at least 100 bytes, the one with the
    smallest id is a response and the others are revisits that refer to it;
    smaller payloads are all responses. A null payload counts as empty, and a null
    URL leaves its field out. Ids are whole numbers. Rows with a null id are
    responses; rows that repeat the smallest id are responses each. An empty
    table gives no records. Other columns are ignored.
    """
    rows = df.select(
        df[id_column].cast("long").alias("id"),
        df[url_column].cast("string").alias("url"),
        F.coalesce(df[html_column].cast("binary"), F.lit(b"")).alias("html"),
    )
    # Without a digest, small payloads have nothing to refer to.
    rows = rows.withColumn("digest", F.when(F.octet_length("html") >= LEAST_REVISIT_BYTES, F.unhex(F.sha2("html", 256))))
    digests = rows.where("digest IS NOT NULL").select("id", "digest")
    firsts = digests.groupBy(F.col("digest").alias("of")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    firsts = stored(firsts, "first-payloads")  # a join that follows an aggregate on its key cannot split a payload with very many copies
    revisits = digests.join(firsts, F.col("digest") == F.col("of")).where("id != first").select(F.col("id").alias("again"), "of", "first").distinct()
    # An id may stand on several payloads, of which only some are stored elsewhere.
    records = rows.join(revisits, (F.col("id") == F.col("again")) & (F.col("digest") == F.col("of")), "left").select("id", "url", "html", "first")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_record(*(value.as_py() for value in row)) for batch in batches for row in zip(*batch.columns))
        source, size = [], 0
        for record in records:
            source.append(record)
            size += len(record)
            if size >= DICTIONARY_SOURCE_BYTES:
                break
        if not source:
            return
        dictionary = _dictionary(source)
        content = dictionary.as_bytes()
        head = struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
        compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
        for record in chain(source, records):
            yield pa.RecordBatch.from_arrays([pa.array([head + compressor.compress(record)], pa.binary())], names=["value"])
            head = b""

    frames = records.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
    frames.write.option("lineSep", EMPTY_FRAME.decode("ascii")).text(path)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its headers")

    def page(name: str) -> int | None:
        number = re.search(r"\d+", fields.get(name, ""))
        return int(number[0]) if number else None

    return (
        page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"),
        digest, length, None if revisit else payload,
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder of archives, with ``payload`` null for revisits.

    Payloads are checked against their length and digest.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0):
                data = file.as_buffer()
                yield from _in_batches(map(_parse, _records(memoryview(data))))

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD_SCHEMA)


def _records(data: memoryview) -> Iterator[bytes]:
    """The decompressed records of one archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(data[8 : 8 + size])))
    at = 8 + size
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + size
            continue
        frame = decompressor.decompressobj()
        parts, begin = [], at
        while not frame.eof:
            parts.append(frame.decompress(data[at : at + (1 << 16)]))
            at += 1 << 16
        at = min(at, len(data)) - len(frame.unused_data)
        if at <= begin:
            raise ValueError("the archive is cut off")
        yield b"".join(parts)


def _in_batches(rows: Iterator[tuple], most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    held, size = [], 0
    for row in chain(rows, [None]):
        if row is not None:
            held.append(row)
            size += len(row[-1] or b"")
        if held and (row is None or size >= most_bytes):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held, size = [], 0


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive every page and list the records as they are read back from the archives."""
    path = workspace.new_folder(spark, "archives")
    write_archives(read_table(spark, base, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
