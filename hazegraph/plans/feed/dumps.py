"""Read, replay and profile saved JSON Lines files that have no declared schema."""

import json
from collections import Counter
from collections.abc import Iterator
from typing import NoReturn

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.concurrency import run_concurrently
from hazegraph.functions.json_text import is_json_object, decode_utf8
from hazegraph.operators.ordered import with_sequence
from hazegraph.sinks.files import BatchId, append_once
from hazegraph.sources.files import read_lines
from hazegraph.sources.tables import read_table, spread
from hazegraph.sources.topics import Topic
from hazegraph.workspace import persisted

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def replay_json_files(
    spark: SparkSession, path: str, topic: Topic, rejects_path: str
) -> None:
    """Publish each JSON object in the files at `path` verbatim, ordered by file name and line.

    Other lines are appended to the table at `rejects_path`. Each object's schema is inferred, and
    line counts per schema are appended to `rejects_path/_schemas`. The schema is null for objects
    with duplicate keys. Values are never cast to a merged type, as that could change them.
    """
    batch_id = BatchId.one_off()
    line = F.col("line_text")
    is_readable = is_json_object(decode_utf8(line))
    with persisted(
        read_lines(spark, path, "\n").withColumn("readable", is_readable)
    ) as lines:
        valid_lines = lines.where("readable")
        messages = valid_lines.select(
            "line_order", F.rtrim(line, F.lit("\r")).alias("message")
        )
        schema = F.schema_of_variant(F.try_parse_json(line)).alias("schema")
        rejected_lines = lines.where(~F.col("readable")).select("file_name", line)
        run_concurrently(
            spark,
            lambda: topic.publish(
                with_sequence(messages, ["line_order"]).drop("line_order"), batch_id
            ),
            lambda: append_once(
                valid_lines.groupBy(schema).count(),
                f"{rejects_path}/_schemas",
                batch_id,
            ),
            lambda: append_once(rejected_lines, rejects_path, batch_id),
        )


def profile_schema(lines: DataFrame) -> DataFrame:
    """Count the values, lines and files for each field `path` and `json_type`."""
    batch_counts = (
        lines.select("file_name", "line_text")
        .dropna(subset="line_text")
        .mapInPandas(
            _count_fields,
            "file_name string, path string, json_type string, n_values bigint, n_lines bigint",
        )
    )
    return batch_counts.groupBy("path", "json_type").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("n_lines").alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
    )


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pre-aggregate field counts per batch, so that only a few rows per file are shuffled."""
    for batch in batches:
        n_values, n_lines = Counter(), Counter()
        for file_name, line in batch.itertuples(index=False):
            fields = [(file_name, *field) for field in _fields(line)]
            n_values.update(fields)
            n_lines.update(set(fields))
        if n_values:
            # A field name may contain an escaped lone surrogate, which UTF-8 cannot encode.
            yield pd.DataFrame(
                (
                    file,
                    path.encode(errors="replace").decode(),
                    json_type,
                    n,
                    n_lines[file, path, json_type],
                )
                for (file, path, json_type), n in n_values.items()
            )


def _fields(line: str) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON type of every value below the root.

    This runs in Python because SQL cannot traverse nesting of unknown depth. Yields nothing if
    the line is not a single complete JSON object.
    """
    try:
        root = json.loads(line, parse_int=float, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return
    stack = list(root.items()) if isinstance(root, dict) else []
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")


@query
def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the types and frequency of every field in the saved JSON files."""
    return profile_schema(spread(read_table(spark, data_dir, "dump_lines")))
