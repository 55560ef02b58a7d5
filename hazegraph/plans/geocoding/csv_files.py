"""Load and enrich CSV files with a header, and latitude and longitude in columns two and three."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazegraph.filesystem import Location
from hazegraph.sinks.files import replace_csv, write_table
from hazegraph.sources.files import CsvFiles
from hazegraph.workspace import persisted


def load_coordinates(
    spark: SparkSession,
    input_path: str,
    folder: str,
    type_overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load all CSV columns into a new table at `folder/points`, and return the written table.

    Coordinates are doubles. Other columns are strings unless listed in `type_overrides`. Records
    with the wrong number of fields or a type mismatch are written to `folder/rejects`.
    """
    files = _open(spark, input_path)
    column_types = [(type_overrides or {}).get(name, "string") for name in files.header]
    schema = _positional_schema(
        [column_types[0], "double", "double", *column_types[3:]]
    )
    with persisted(files.read_with_broken(schema, "record")) as parsed:
        is_malformed = F.col("record").isNotNull()
        write_table(parsed.filter(is_malformed).select("record"), f"{folder}/rejects")
        points = parsed.filter(~is_malformed).drop("record").toDF(*files.header)
        return write_table(points, f"{folder}/points")


def enrich_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    enrich: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the output with the input plus the columns added by `enrich`, and read it back.

    `enrich` receives `latitude` and `longitude`, which are null for non-numeric values. Input
    columns pass through as text, unless replaced by an added column of the same name. A malformed
    record fails the job before the existing output is modified.
    """
    if Location(spark, output_path).contains(Location(spark, input_path)):
        raise ValueError(f"replacing {output_path} would destroy the input")
    files = _open(spark, input_path)
    input_df = files.read(_positional_schema(["string"] * len(files.header)))
    input_df.write.format("noop").mode("append").save()

    header, fields = files.header, input_df.columns
    points = input_df.select(
        *fields,
        F.col(fields[1]).try_cast("double").alias("latitude"),
        F.col(fields[2]).try_cast("double").alias("longitude"),
    )
    enriched = enrich(points)
    added_cols = [name for name in enriched.columns if name not in points.columns]
    passthrough_cols = [
        F.col(f).alias(name)
        for f, name in zip(fields, header)
        if name.lower() not in added_cols
    ]
    return replace_csv(enriched.select(*passthrough_cols, *added_cols), output_path)


def _open(spark: SparkSession, path: str) -> CsvFiles:
    files = CsvFiles(spark, path)
    if len(files.header) < 3:
        raise ValueError(
            f"{path} needs latitude and longitude as second and third column"
        )
    return files


def _positional_schema(column_types: list[str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"_field_{i} {data_type}" for i, data_type in enumerate(column_types))
    )
