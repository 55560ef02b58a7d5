"""Read web archive files (WARC, ISO 28500) into a DataFrame of records."""

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_RECORDS_PER_BATCH = 256


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files and parse them with `parse_records`.

    Each file's raw bytes are held in memory by a single task. A truncated or corrupt gzipped file
    yields the records before the error, then an all-null row so that such failures can be counted.
    A record declaring a gigabyte or more is too large for a row and yields only its WARC headers.
    """
    files_df = spark.read.format("binaryFile").load(path).select("content")
    return parse_records(files_df.mapInArrow(_split_files, "record binary"))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each binary `record` into its WARC fields, HTTP header block and payload.

    Returns `record_id`, `record_type`, `target_uri`, `captured_at`, `profile`, `payload_digest`,
    `is_partial`, `status`, `http_head` and `payload`. Missing or malformed values are null.
    """
    warc_head = F.col("head")
    block = F.col("block")
    http_head = F.col("http_head")
    content_length = get_header_field(warc_head, "Content-Length").try_cast("int")
    date = F.regexp_extract(
        get_header_field(warc_head, "WARC-Date"), r"^\d{4}-\d\d-\d\dT[\d:.]+Z$", 0
    )
    # HTTP headers end at the first empty line, and some servers send LF instead of CRLF.
    before_empty_line = F.substring_index(block.cast("string"), "\n\r\n", 1)
    separator_length = F.when(
        F.substring(block, F.octet_length(http_head) + 2, 1) == b"\r", 3
    ).otherwise(2)
    return (
        records_df.select(
            "record", F.substring_index("record", "\r\n\r\n", 1).alias("head")
        )
        .withColumn("declared", content_length)
        .withColumn(
            "block",
            F.substring("record", F.octet_length(warc_head) + 5, F.col("declared")),
        )
        .withColumn("http_head", F.substring_index(before_empty_line, "\n\n", 1))
        .select(
            get_header_field(warc_head, "WARC-Record-ID").alias("record_id"),
            F.lower(get_header_field(warc_head, "WARC-Type")).alias("record_type"),
            F.btrim(get_header_field(warc_head, "WARC-Target-URI"), F.lit("<>")).alias(
                "target_uri"
            ),
            date.try_cast("timestamp").alias("captured_at"),
            F.btrim(get_header_field(warc_head, "WARC-Profile"), F.lit("<>")).alias(
                "profile"
            ),
            get_header_field(warc_head, "WARC-Payload-Digest").alias("payload_digest"),
            (
                warc_head.rlike(r"\n(?i)WARC-(Truncated|Segment-Number):")
                | (F.octet_length(block) < F.col("declared"))
            ).alias("is_partial"),
            F.regexp_extract(http_head, r"^HTTP/\S+ +(\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            http_head,
            F.substr(block, F.octet_length(http_head) + separator_length + 1).alias(
                "payload"
            ),
        )
    )


def get_header_field(headers: Column, name: str) -> Column:
    """Return the first value of the named header (case-insensitive), or null if absent or empty."""
    value = F.regexp_extract(headers, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def parse_header_fields(headers: Column) -> Column:
    """Parse a header block into ordered (`name`, `value`) structs, unfolding continuation lines."""
    unfolded = F.regexp_replace(headers, r"\r?\n[ \t]+", " ")
    lines = F.regexp_extract_all(unfolded, F.lit(r"\n([^\s:]+:[^\r\n]*)"))

    def parse_field(line: Column) -> Column:
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(
            F.substring_index(line, ":", 1).alias("name"), value.alias("value")
        )

    return F.transform(F.coalesce(lines, F.array()), parse_field)


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
            records = (
                _iter_gzipped_records(stream) if is_gzip else _iter_records(stream)
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch({"record": pa.array(chunk, pa.binary())})


def _iter_gzipped_records(stream: BinaryIO) -> Iterator[bytes | None]:
    try:
        yield from _iter_records(gzip.GzipFile(fileobj=stream))
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for line in stream:
        if line.startswith(b"WARC/"):
            headers = line
            while line.strip():
                headers += (line := stream.readline())
            length_match = re.search(
                rb"(?i)\nContent-Length:[ \t]*0*(\d{1,9})\b", headers
            )
            yield headers + stream.read(int(length_match[1]) if length_match else 0)
