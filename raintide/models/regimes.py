"""K-means clustering of gauges by the time of day at which their rain falls."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raintide.functions.clock import HOURS_PER_DAY
from raintide.functions.rain import as_mm, to_exact_depth, exact_sum, total_mm
from raintide.storage import materialize

NUM_REGIMES = 4
NUM_RESTARTS = 6


def daily_cycles(readings: DataFrame) -> DataFrame:
    """Compute the total rain and its ``shares`` by hour of day, for each gauge with any rain."""
    hourly_mm = [
        F.max(F.when(F.col("hour") == hour, F.col("mm")))
        for hour in range(HOURS_PER_DAY)
    ]

    def share_of_total(mm: Column) -> Column:
        return F.zeroifnull(F.try_divide(mm, "total_mm"))

    return (
        readings.filter(F.col("valor") > 0)
        .groupBy("codestacao", F.hour("datahora").alias("hour"))
        .agg(exact_sum(to_exact_depth(F.col("valor"))).alias("total"))
        .withColumn("mm", as_mm("total"))
        .groupBy("codestacao")
        .agg(total_mm("total").alias("total_mm"), F.array(*hourly_mm).alias("hours"))
        .select(
            "codestacao",
            "total_mm",
            F.transform("hours", share_of_total).alias("shares"),
        )
    )


def _assign_clusters(
    cycles: DataFrame, num_clusters: int, num_restarts: int
) -> DataFrame:
    """Add each gauge's cluster as ``prediction``, using the best of several k-means runs."""
    vector = array_to_vector("shares")
    k_means = KMeans(
        k=num_clusters,
        featuresCol="vector",
        weightCol="count",
        initSteps=num_clusters,
        maxIter=200,
        tol=0.0,
    )

    def empty_clusters_and_cost(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    distinct_cycles = materialize(cycles.groupBy("shares").count())
    sample_shares = sorted(row.shares for row in distinct_cycles.take(num_clusters + 1))
    if len(sample_shares) <= num_clusters:
        cluster_position = F.array_position(
            F.lit(sample_shares).cast("array<array<double>>"), cycles.shares
        )
        return cycles.withColumn("prediction", cluster_position.cast("int") - 1)
    training_df = distinct_cycles.withColumn("vector", vector)
    with ThreadPoolExecutor(num_restarts) as pool:
        models = pool.map(
            lambda seed: k_means.fit(training_df, {k_means.seed: seed}),
            range(num_restarts),
        )
    best_model = min(models, key=empty_clusters_and_cost)
    return best_model.transform(cycles.withColumn("vector", vector))


def cluster_regimes(
    readings: DataFrame,
    num_clusters: int = NUM_REGIMES,
    num_restarts: int = NUM_RESTARTS,
) -> DataFrame:
    """Return each gauge's cluster and the distance from its daily cycle to the centroid."""
    assignments = _assign_clusters(
        materialize(daily_cycles(readings)), num_clusters, num_restarts
    )
    # One row per cluster, so it is always small enough to broadcast.
    centroids = assignments.groupBy("prediction").agg(
        F.array(*(F.avg(F.col("shares")[hour]) for hour in range(HOURS_PER_DAY))).alias(
            "mean"
        )
    )
    squared_diffs = F.zip_with(
        "shares", "mean", lambda share, mean: (share - mean) ** 2
    )
    return assignments.join(F.broadcast(centroids), "prediction").select(
        "codestacao",
        "total_mm",
        F.col("prediction").alias("cluster_no"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
