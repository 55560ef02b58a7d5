"""Graph export to node and edge CSV files, for bulk import into a graph database."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.concurrency import run_concurrently
from hazegraph.operators import graph
from hazegraph.operators.graph import Graph
from hazegraph.sinks.files import replace_csv
from hazegraph.sources.tables import read_cities, read_snapshots
from hazegraph.workspace import new_folder

# The (start, end) node labels of each edge type.
_EDGE_ENDPOINT_LABELS = {
    graph.IS_MEASUREMENT_OF: (graph.MEASUREMENT_LABEL, graph.STATION_LABEL),
    graph.REPRESENTS: (graph.STATION_LABEL, graph.CITY_LABEL),
}


def node_id(label: str, key_cols: Iterable[str]) -> Column:
    """Build a unique node id by joining the label and URL-encoded key columns with colons."""
    return F.concat_ws(":", F.lit(label), *[F.url_encode(name) for name in key_cols])


def export_graph(source: Graph, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite the CSV directory of each label and edge type, then read back and return them.

    Raises RuntimeError if an exported edge references a node that was not exported.
    """
    keys, tables = source.keys, source.by_name()
    station_id = node_id(graph.STATION_LABEL, keys.station)
    measurement_id = node_id(graph.MEASUREMENT_LABEL, keys.measurement)
    columns_by_table = {
        graph.STATION_LABEL: [station_id.alias("id"), *graph.STATION_FIELDS],
        graph.MEASUREMENT_LABEL: [
            measurement_id.alias("id"),
            *keys.measurement,
            "value",
            "unit",
        ],
        graph.CITY_LABEL: [
            node_id(graph.CITY_LABEL, keys.city).alias("id"),
            *graph.CITY_FIELDS,
        ],
        graph.IS_MEASUREMENT_OF: [
            measurement_id.alias("start_id"),
            station_id.alias("end_id"),
            *keys.measurement,
        ],
        graph.REPRESENTS: [
            station_id.alias("start_id"),
            node_id(graph.CITY_LABEL, graph.city_end_names(keys)).alias("end_id"),
            *keys.station,
        ],
    }
    write_tasks = [
        partial(replace_csv, tables[name].select(*columns), f"{output_dir}/{name}")
        for name, columns in columns_by_table.items()
    ]
    exported = dict(
        zip(
            columns_by_table, run_concurrently(source.cities.sparkSession, *write_tasks)
        )
    )
    _validate_edge_endpoints(exported)
    return exported


def _validate_edge_endpoints(exported: Mapping[str, DataFrame]) -> None:
    for edge_type, (start_label, end_label) in _EDGE_ENDPOINT_LABELS.items():
        node_ids = (
            exported[start_label].select("id").union(exported[end_label].select("id"))
        )
        endpoint_ids = exported[edge_type].select(
            F.explode(F.array("start_id", "end_id")).alias("id")
        )
        n_missing = endpoint_ids.distinct().join(node_ids, "id", "left_anti").count()
        if n_missing:
            raise RuntimeError(
                f"{edge_type} edges name {n_missing} nodes that were not exported"
            )


@query
def graph_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the graph of both topics as CSV with stable node ids, and list the exported edges."""
    source = Graph.of(read_snapshots(spark, data_dir), read_cities(spark, data_dir))
    exported = export_graph(source, new_folder(spark, "graph-export"))
    measurement_edges, represents_edges = (
        exported[name].withColumn("edge_type", F.lit(name))
        for name in _EDGE_ENDPOINT_LABELS
    )
    return measurement_edges.unionByName(
        represents_edges, allowMissingColumns=True
    ).select("edge_type", "city", "parameter", "last_updated", "start_id", "end_id")
