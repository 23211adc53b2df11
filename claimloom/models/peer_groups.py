"""Cluster practices into peer groups by their mix of procedures and drugs."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.operators.joins import lookup_join, materialize_for_join
from claimloom.operators.keys import key_counts
from claimloom.operators.salting import fan_out_join
from claimloom.plans.cleaning import get_billed_services, get_practice_members
from claimloom.scratch import materialize

PRACTICE_KEY = "group_practice_pac_id"


def cluster_practice_mix(
    directory: DataFrame, utilization: DataFrame, k: int = 8, n_init: int = 2
) -> DataFrame:
    """Return each practice that has billed volume, with its ``cluster_id`` and squared distance to the centroid.

    k-means can waste clusters on individual outliers, so it runs with ``n_init`` seeds and the best model is kept.
    """
    shares = materialize(compute_practice_code_shares(directory, utilization))
    return _distances_to_centroids(
        shares, _assign_clusters(materialize(_build_share_vectors(shares)), k, n_init)
    )


def compute_practice_code_shares(
    directory: DataFrame, utilization: DataFrame
) -> DataFrame:
    """Compute each HCPCS code's ``share`` of the ``total_volume`` billed by a practice's members."""
    services = (
        get_billed_services(utilization).select("npi", "hcpcs_code", "volume").dropna()
    )
    member_services = fan_out_join(
        get_practice_members(directory), services, ["npi"], spread_by=[PRACTICE_KEY]
    )
    volumes = member_services.groupBy(PRACTICE_KEY, "hcpcs_code").agg(
        F.sum("volume").alias("volume")
    )
    with_totals = volumes.withColumn(
        "total_volume", F.sum("volume").over(Window.partitionBy(PRACTICE_KEY))
    )
    return with_totals.withColumn(
        "share", F.col("volume") / F.col("total_volume")
    ).drop("volume")


def _build_share_vectors(shares: DataFrame) -> DataFrame:
    """Build one sparse feature vector per practice, with one dimension per HCPCS code."""
    code_indexer = StringIndexer(inputCol="hcpcs_code", outputCol="position").fit(
        shares
    )
    entry = F.struct(F.col("position").cast("int").alias("position"), "share")
    practice_entries = (
        code_indexer.transform(shares)
        .groupBy(PRACTICE_KEY)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    features = _sparse_vector(
        len(code_indexer.labels), F.col("entries.position"), F.col("entries.share")
    )
    return practice_entries.select(
        PRACTICE_KEY, features.alias("features")
    ).sortWithinPartitions(PRACTICE_KEY)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector through a JSON round trip, which stays in the JVM. Spark has no built-in function for this."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    vector = F.struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(vector)), StructType().add("vector", VectorUDT())
    )["vector"]


def _assign_clusters(vectors: DataFrame, k: int, n_init: int) -> DataFrame:
    # Spark's k-means fails when it has fewer distinct points than clusters.
    k = min(k, vectors.select(F.xxhash64("features")).distinct().count())
    if k < 2:
        return vectors.select(PRACTICE_KEY, F.lit(0).alias("cluster_id"))
    models = [
        KMeans(k=k, seed=seed, predictionCol="cluster_id").fit(vectors)
        for seed in range(n_init)
    ]
    best_model = min(
        models,
        key=lambda model: (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
        ),
    )
    return best_model.transform(vectors).select(PRACTICE_KEY, "cluster_id")


def _distances_to_centroids(shares: DataFrame, clusters: DataFrame) -> DataFrame:
    """Compute squared distances to the final centroids, recomputed because the model's centers lag by one iteration."""
    clustered_shares = lookup_join(shares, clusters, [PRACTICE_KEY])
    share_sums = clustered_shares.groupBy("cluster_id", "hcpcs_code").agg(
        F.sum("share").alias("summed")
    )
    with_sizes = lookup_join(
        share_sums, key_counts(clusters, ["cluster_id"], "n_practices"), ["cluster_id"]
    )
    centroids = with_sizes.select(
        "cluster_id",
        "hcpcs_code",
        (F.col("summed") / F.col("n_practices")).alias("mean"),
    )
    share, mean = F.col("share"), F.col("mean")
    centroids = materialize_for_join(
        centroids.withColumn(
            "squared_length", F.sum(mean * mean).over(Window.partitionBy("cluster_id"))
        )
    )

    squared_distance = F.greatest(
        F.sum(share * (share - 2 * mean)) + F.max("squared_length"), F.lit(0.0)
    )
    by_practice = lookup_join(
        clustered_shares, centroids, ["cluster_id", "hcpcs_code"]
    ).groupBy(PRACTICE_KEY, "total_volume", "cluster_id")
    return by_practice.agg(squared_distance.alias("squared_distance"))
