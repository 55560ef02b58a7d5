"""Keep the stored city table in sync with the latest gazetteer file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.operators.keyed import last_per_key
from hazegraph.operators.places import get_latest_cities_by_id
from hazegraph.plans.gazetteer.loading import load_cities
from hazegraph.sinks.files import BatchId, write_table
from hazegraph.sinks.store import Store, Table
from hazegraph.sources.tables import read_cities, read_table
from hazegraph.workspace import materialize, new_folder

CITIES = Table(
    "cities",
    ("id",),
    "id string, name string, iso2 string, population double, latitude float, longitude float",
)
_COMPARED_COLUMNS = ("name", "iso2", "population", "latitude", "longitude")


def diff_cities(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare stored and incoming cities, setting `action` to insert, update, keep or delete."""
    joined = stored.select("id", F.struct(*_COMPARED_COLUMNS).alias("old")).join(
        incoming.select("id", F.struct(*_COMPARED_COLUMNS).alias("new")), "id", "full"
    )
    action = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(F.col("old") == F.col("new"), "keep")
        .otherwise("update")
    )
    return joined.withColumn("city", F.coalesce("new", "old")).select(
        "id",
        action.alias("action"),
        "city.*",
        F.col("old.population").alias("old_population"),
    )


def store_published_cities(store: Store, cities: DataFrame) -> None:
    """Replace the stored table with the latest decoded city message for each id."""
    latest = (
        get_latest_cities_by_id(cities)
        .filter(F.col("id") != "")
        .withColumnRenamed("city", "name")
    )
    store.apply_once(BatchId.one_off(), lambda tables: tables.replace(CITIES, latest))


def refresh_cities(store: Store, lines: DataFrame, rejects_path: str) -> DataFrame:
    """Apply a gazetteer file to the stored table, and return the changes from `diff_cities`.

    Duplicate ids are resolved by keeping the last accepted line. Only changed rows are written.
    """
    accepted, rejects = load_cities(lines)
    write_table(rejects, rejects_path, replace=True)
    with_id = accepted.filter(F.col("id") != "")
    typed = with_id.withColumn("population", F.col("population").cast("double"))
    incoming = last_per_key(
        typed.select("id", "line_no", *_COMPARED_COLUMNS), ["id"], ["line_no"]
    )
    changes = materialize(diff_cities(store.read(CITIES), incoming))
    refreshed = changes.filter(F.col("action") != "delete").select(
        "id", *_COMPARED_COLUMNS
    )
    store.apply_once(
        BatchId.one_off(), lambda tables: tables.replace(CITIES, refreshed)
    )
    return changes


@query
def gazetteer_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest gazetteer file into the published cities, and report what changed."""
    folder = new_folder(spark, "gazetteer")
    store = Store(spark, folder)
    store_published_cities(store, read_cities(spark, data_dir))
    lines = read_table(spark, data_dir, "gazetteer_lines")
    return refresh_cities(store, lines, f"{folder}/rejects")
