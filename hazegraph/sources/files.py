"""Readers for external text, JSON Lines and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hazegraph.functions.responses import HTTP_OK
from hazegraph.operators.ordered import with_row_number
from hazegraph.sinks.files import CSV_OPTIONS

_RESPONSES_PER_BATCH = 1_000


def read_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read text files as `file_name`, `line_text` and a `line_order` sort key (file, position).

    If `line_sep` is omitted, LF, CRLF and CR are all treated as line separators.
    """
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path, lineSep=line_sep).select(
        "_metadata.file_name",
        F.col("value").alias("line_text"),
        sort_key.alias("line_order"),
    )


def read_numbered_lines(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read a text file, or a folder of its ordered parts, as 1-based `line_no` and `line_text`."""
    lines_df = read_lines(spark, path, line_sep).drop("file_name")
    return with_row_number(lines_df, ["line_order"], "line_no").select(
        "line_no", "line_text"
    )


def stream_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream API responses from a folder with one JSON file per successful response body.

    Polls are ordered by file modification time in milliseconds, with a path hash as tiebreaker.
    """
    fetched_at = F.col("_metadata.file_modification_time")
    tiebreaker = F.pmod(F.xxhash64("_metadata.file_path"), F.lit(1_000_000))
    reader = spark.readStream.option("maxFilesPerTrigger", _RESPONSES_PER_BATCH)
    return reader.text(folder, wholetext=True).select(
        (F.unix_millis(fetched_at) * 1_000_000 + tiebreaker).alias("poll_id"),
        fetched_at.alias("fetched_at"),
        F.lit(HTTP_OK).alias("status_code"),
        F.col("value").alias("body"),
    )


class CsvFiles:
    """Reader for CSV files with a header and RFC 4180 quoting, including multiline fields.

    An initial scan counts the quotes on each line. If all counts are even, each line is a record
    and files are splittable; otherwise each file is read by a single task. An unclosed quote or an
    unescaped quote within a field is an error, as it makes later record boundaries ambiguous.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        line, n_open = F.col("value"), F.col("n_open")
        has_odd_quotes = (
            F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
        ) % 2 == 1
        malformed_path, is_multiline = (
            spark.read.text(path)
            .groupBy("_metadata.file_path")
            .agg(F.count_if(has_odd_quotes).alias("n_open"))
            .agg(F.min(F.when(n_open % 2 == 1, F.col("file_path"))), F.max(n_open) > 0)
            .first()
        )
        if malformed_path:
            raise ValueError(f"{malformed_path} has a quote that is never closed")

        self._spark, self._path = spark, path
        self._options = {**CSV_OPTIONS, "unescapedQuoteHandling": "RAISE_ERROR"}
        if is_multiline:
            # Set `lineSep` explicitly, as auto-detection also rewrites line endings inside quotes.
            is_crlf = spark.read.text(path, lineSep="\n").first().value.endswith("\r")
            self._options |= {
                "multiLine": "true",
                "lineSep": "\r\n" if is_crlf else "\n",
            }
        self.header = spark.read.options(**self._options).csv(path).columns

    def read(self, schema: StructType) -> DataFrame:
        """Read the files, matching fields to `schema` by position. Fail on malformed records."""
        return self._spark.read.options(**self._options).csv(
            self._path, schema, mode="FAILFAST"
        )

    def read_with_broken(
        self, schema: StructType, corrupt_record_col: str
    ) -> DataFrame:
        """Like `read`, but capture the raw text of malformed records in `corrupt_record_col`."""
        extended_schema = StructType(
            [*schema, StructField(corrupt_record_col, StringType())]
        )
        reader = self._spark.read.options(**self._options)
        return reader.csv(
            self._path, extended_schema, columnNameOfCorruptRecord=corrupt_record_col
        )
