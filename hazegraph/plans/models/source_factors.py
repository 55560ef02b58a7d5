"""Source apportionment of multi-pollutant readings by non-negative matrix factorisation.

Each sample (a station-hour) is modelled as a non-negative combination of source profiles, using
only its observed pollutants. Pollutants are scaled by their median so that none dominates by mass.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazegraph.catalog import query
from hazegraph.functions.times import epoch_hour
from hazegraph.operators.factorisation import fit_profiles, with_contributions
from hazegraph.operators.keyed import all_not_null
from hazegraph.operators.readings import parameter_mean
from hazegraph.plans.quality.cleaning import REPARTITION_COLUMNS, validate_measurements
from hazegraph.schemas import FEED_CITY_KEY
from hazegraph.sinks.files import write_table
from hazegraph.sources.tables import read_history
from hazegraph.workspace import materialize, new_folder

POLLUTANTS = ("pm25", "pm10", "no2", "o3", "so2", "co", "bc")
N_SOURCES = 3


def estimate_source_shares(
    history: DataFrame, profiles_path: str, n_sources: int = N_SOURCES
) -> DataFrame:
    """Return the `share` of scaled pollution and the `marker` pollutant per city and `source`.

    Every city with a valid reading is included. `n_decisive` counts how many of its `n_samples`
    have enough pollutants to distinguish all sources; when it is low, the shares mostly reflect
    which pollutants the city measures. Profiles are written as one row per source and pollutant.
    """
    station_hours = materialize(
        validate_measurements(history, keep=REPARTITION_COLUMNS)
        .filter(F.col("reason").isNull() & all_not_null("city"))
        .withColumn("value", F.col("value_ugm3"))
        .groupBy(
            *FEED_CITY_KEY, "location", *REPARTITION_COLUMNS, epoch_hour("measured_at")
        )
        .agg(*[parameter_mean(name).alias(name) for name in POLLUTANTS])
        .select(*FEED_CITY_KEY, *POLLUTANTS)
    )
    medians = station_hours.agg(
        *[F.percentile_approx(name, 0.5) for name in POLLUTANTS]
    ).first()
    scales = [median or 1.0 for median in medians]
    scaled_columns = {
        name: F.col(name) / scale for name, scale in zip(POLLUTANTS, scales)
    }
    samples = station_hours.withColumns(scaled_columns)

    profiles = fit_profiles(samples, POLLUTANTS, n_sources)
    profile_rows = [
        (source, name, float(weight), float(weight * scale))
        for source, profile in enumerate(profiles)
        for name, weight, scale in zip(POLLUTANTS, profile, scales)
    ]
    schema = "source int, parameter string, weight double, ugm3_per_unit double"
    write_table(
        history.sparkSession.createDataFrame(profile_rows, schema).coalesce(1),
        profiles_path,
    )

    totals = F.array(
        *[F.sum(F.col("contributions")[source]) for source in range(n_sources)]
    )
    markers = F.lit([POLLUTANTS[index] for index in profiles.argmax(axis=1)])
    n_pollutants = F.size(F.array_compact(F.array(*POLLUTANTS)))
    return (
        with_contributions(samples, POLLUTANTS, profiles)
        .groupBy(*FEED_CITY_KEY)
        .agg(
            F.count("*").alias("n_samples"),
            F.count_if(n_pollutants >= n_sources).alias("n_decisive"),
            totals.alias("totals"),
        )
        .select("*", F.posexplode("totals").alias("source", "total"))
        .select(
            *FEED_CITY_KEY,
            "source",
            markers[F.col("source")].alias("marker"),
            F.try_divide(
                "total", sum(F.col("totals")[n] for n in range(n_sources))
            ).alias("share"),
            "n_samples",
            "n_decisive",
        )
    )


@query
def pollution_source_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apportion each city's pollution among three source profiles fitted to the data."""
    return estimate_source_shares(
        read_history(spark, data_dir), new_folder(spark, "source-profiles")
    )
