"""Jobs that cluster trip endpoints into zones and compute zone extents and pickup density."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from kerbline.functions.geometry import CITY_BOUNDS, PICKUP, LOCATION
from kerbline.operators.frames import create_small_dataframe, stack_points
from kerbline.operators.kmeans import fit_kmeans
from kerbline.operators.zones import Zoning
from kerbline.plans.exploration import MAP_CELLS_PER_DEGREE
from kerbline.sources.stored import overwrite_table
from kerbline.sources.tables import load_both_splits, load_table, read_trips
from kerbline.stages.features import CoordinatePCA, sample_points

SAMPLED_POINTS = 500_000

_CENTRE_SCHEMA = "zone_id bigint, latitude double, longitude double"


def build_zone_table(trips: DataFrame) -> DataFrame:
    """Fit 100 k-means centroids to all trip endpoints, with cluster sizes and sums of squares."""
    schema = f"{_CENTRE_SCHEMA}, n_points bigint, sum_sq double"
    return create_small_dataframe(
        trips.sparkSession, fit_kmeans(stack_points(trips)), schema
    )


def run_zoning(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Fit zones to the trips and write them as a table that the feature jobs can read."""
    return overwrite_table(
        build_zone_table(read_trips(spark, input_path, keep_unknown=False)), output_path
    )


def fit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all endpoints of the labelled trips into 100 zones using k-means.

    Zones are smaller where trips are dense, so each has enough trips for its own statistics.
    """
    return build_zone_table(load_table(spark, data_dir, "trips"))


def fit_zones_sampled(
    spark: SparkSession, data_dir: str, sample_size: int = SAMPLED_POINTS
) -> DataFrame:
    """Fit zones to a sample of train and test endpoints, then count all endpoints per zone."""
    all_trips = load_both_splits(spark, data_dir)
    zones = fit_kmeans(sample_points(all_trips, sample_size))
    n_sampled = sum(zone.n_points for zone in zones)
    zoning = Zoning([zone[:3] for zone in zones])
    assigned_points = zoning.assign(stack_points(all_trips), {"zone_id": LOCATION})
    counts = dict(assigned_points.groupBy("zone_id").count().collect())
    return create_small_dataframe(
        spark,
        [
            (*centroid, counts.get(centroid[0], 0), n_sampled)
            for centroid in zoning.centres
        ],
        f"{_CENTRE_SCHEMA}, n_points bigint, n_sampled bigint",
    )


def zone_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and bounding box of in-city pickups for each zone in `zone_centers`."""
    zones = load_table(spark, data_dir, "zone_centers")
    pickups = (
        load_table(spark, data_dir, "trips")
        .filter(CITY_BOUNDS.contains(PICKUP))
        .select(*PICKUP)
    )
    assigned_pickups = Zoning.from_table(zones).assign(pickups, {"zone_id": PICKUP})
    with_all_zones = assigned_pickups.unionByName(
        zones.select("zone_id"), allowMissingColumns=True
    )
    return with_all_zones.groupBy("zone_id").agg(
        count(PICKUP.latitude).alias("n_pickups"),
        F.min(PICKUP.latitude).alias("min_latitude"),
        F.max(PICKUP.latitude).alias("max_latitude"),
        F.min(PICKUP.longitude).alias("min_longitude"),
        F.max(PICKUP.longitude).alias("max_longitude"),
    )


def rotated_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled in-city pickups on a fine grid along PCA axes fitted to both splits."""
    pca_model = CoordinatePCA().fit(load_both_splits(spark, data_dir))
    pickups = load_table(spark, data_dir, "trips").filter(CITY_BOUNDS.contains(PICKUP))
    cell_columns = (
        floor(col(f"pickup_{axis}") * MAP_CELLS_PER_DEGREE).alias(f"{axis}_cell")
        for axis in ("pca0", "pca1")
    )
    return (
        pca_model.transform(pickups)
        .groupBy(*cell_columns)
        .agg(count("*").alias("n_points"))
    )
