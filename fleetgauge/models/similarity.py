"""Build and cluster sensor feature vectors from median readings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from fleetgauge.functions.columns import alias_expressions, named
from fleetgauge.operators.medians import compute_group_medians
from fleetgauge.schema import CHANNEL_KEY, MEASURES, PARAMETERS
from fleetgauge.sources.scratch import materialize


def build_sensor_vectors(valid: DataFrame) -> DataFrame:
    """Return each sensor's `readings_count` and `point`: its exact median per parameter, standardized fleet-wide.

    The coordinate is 0 if the parameter is missing for the sensor or constant across the fleet.
    """
    medians = {
        p.lower(): f"max(median) FILTER (WHERE parameter = '{p}')" for p in PARAMETERS
    }
    sensors = (
        compute_group_medians(valid, CHANNEL_KEY)
        .groupBy("sensor_id")
        .agg(*named(readings_count="sum(size)", **medians))
    )
    sensors = materialize(sensors)
    stat_exprs = {
        m: f"struct(avg({m}) AS mean, IF(min({m}) < max({m}), stddev_samp({m}), NULL) AS std)"
        for m in MEASURES
    }
    fleet_stats = sensors.selectExpr(
        f"struct({', '.join(alias_expressions(**stat_exprs))})"
    ).scalar()
    coordinates = ", ".join(
        f"zeroifnull(try_divide({m} - fleet.{m}.mean, fleet.{m}.std))" for m in MEASURES
    )
    point = f"array({coordinates}) AS point"
    return materialize(
        sensors.withColumn("fleet", fleet_stats).selectExpr(
            "sensor_id", "readings_count", point
        )
    )


def cluster_sensors(
    points: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on `build_sensor_vectors` output and return each sensor's `cluster_no` and centroid distance."""
    if points.isEmpty():
        assignments = points.withColumn("cluster_no", lit(0))
    else:
        vectors = points.withColumn("features", array_to_vector("point"))
        k_means = KMeans(
            predictionCol="cluster_no", k=num_clusters, seed=seed, maxIter=40, tol=1e-2
        )
        assignments = k_means.fit(vectors).transform(vectors)
    axes = range(len(MEASURES))
    centroids = assignments.groupBy("cluster_no").agg(
        *named(**{f"mean_{axis}": f"avg(point[{axis}])" for axis in axes})
    )
    distance = f"sqrt({' + '.join(f'pow(point[{axis}] - mean_{axis}, 2)' for axis in axes)}) AS distance"
    # The centroids are safe to broadcast: one row per cluster.
    assignments = assignments.join(broadcast(centroids), "cluster_no")
    return assignments.selectExpr("sensor_id", "readings_count", "cluster_no", distance)
