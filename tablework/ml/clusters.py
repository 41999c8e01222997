"""K-means clustering on array columns, and silhouette scores for any clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.functions.names import column
from tablework.functions.numbers import divide_or_zero, squared_distance, squared_norm
from tablework.ml.matching import with_top_k_matches
from tablework.operators.joins import lookup_join
from tablework.plans.caching import cached
from tablework.plans.sizing import choose_partition_count
from tablework.workspace import materialize


def with_clusters(
    df: DataFrame, k: int = 6, max_iterations: int = 25, seed: int = 1
) -> DataFrame:
    """Run k-means on `features` and add `cluster_id` and `centre`, the nearest of the `k` centroids.

    Initial centroids are sampled per partition, so rows are first repartitioned and sorted by their unique `id`.
    This makes the result deterministic for the same rows and seed, regardless of the input file layout.
    """
    n_rows = df.count()
    if n_rows == 0:
        return df.withColumns(
            {"cluster_id": F.lit(0), "centre": F.array().cast("array<double>")}
        )
    vectors_df = df.withColumn("_vector", array_to_vector("features"))
    partitioned_df = vectors_df.repartition(
        choose_partition_count(df.sparkSession, n_rows), "id"
    ).sortWithinPartitions("id")
    # The default solver can fail when there are fewer distinct vectors than centroids.
    kmeans = KMeans(
        k=k,
        maxIter=max_iterations,
        seed=seed,
        solver="row",
        featuresCol="_vector",
        predictionCol="cluster_id",
    )
    with cached(partitioned_df.select("_vector")) as training_df:
        model = kmeans.fit(training_df)
    centroids = F.lit([centroid.tolist() for centroid in model.clusterCenters()])
    return (
        model.transform(vectors_df)
        .drop("_vector")
        .withColumn("centre", centroids[F.col("cluster_id")])
    )


def evaluate_clustering(
    df: DataFrame, cluster_col: str, vector_col: str
) -> tuple[float | None, float | None]:
    """Return the within-cluster sum of squared distances and the mean silhouette score over all rows."""
    points = _select_points(df, cluster_col, vector_col)
    moments = materialize(_compute_cluster_moments(points), "cluster-moments")
    [cost] = moments.agg(F.sum(F.col("n") * F.col("variance"))).first()
    return cost, _with_silhouette(points, moments).agg(F.avg("silhouette")).first()[0]


def compute_silhouettes(df: DataFrame, cluster_col: str, vector_col: str) -> DataFrame:
    """Return `n_vectors` and the mean `silhouette` for each cluster, using squared Euclidean distance.

    `cluster_col` must hold non-null integers, and vectors must be finite and of equal length. The silhouette is
    null if there is only one cluster. No pairwise join is needed: the mean squared distance from a point to a
    cluster's members equals its squared distance to their mean plus their variance. Apart from the point's own
    squared norm, this is linear in the point, so the nearest other cluster is found by a dot product search.
    """
    points = _select_points(df, cluster_col, vector_col)
    scored_df = _with_silhouette(
        points, materialize(_compute_cluster_moments(points), "cluster-moments")
    )
    by_cluster = scored_df.groupBy(
        F.col("own").cast(df.schema[cluster_col].dataType).alias(cluster_col)
    )
    return by_cluster.agg(
        F.count("*").alias("n_vectors"), F.avg("silhouette").alias("silhouette")
    )


def _select_points(df: DataFrame, cluster_col: str, vector_col: str) -> DataFrame:
    return df.select(
        column(cluster_col).cast("long").alias("own"),
        column(vector_col).cast("array<double>").alias("point"),
    )


def _with_silhouette(points: DataFrame, moments: DataFrame) -> DataFrame:
    joined_df = _with_nearest_other_cluster(points, moments)
    for join_key in ("own", "other"):
        lookup = moments.select(
            F.col("id").alias(join_key), F.struct("*").alias(f"{join_key}_cluster")
        )
        joined_df = lookup_join(joined_df, lookup, [join_key], "left")

    own = F.col("own_cluster")
    other = F.col("other_cluster")
    own_dist, other_dist = (
        squared_distance(F.col("point"), c["mean"]) + c["variance"]
        for c in (own, other)
    )
    distances = joined_df.select(
        "own",
        F.try_divide(own_dist * own["n"], own["n"] - 1).alias("a"),
        other_dist.alias("b"),
    )
    a, b = F.col("a"), F.col("b")
    return distances.select(
        "own",
        F.when(b.isNotNull(), divide_or_zero(b - a, F.greatest(a, b))).alias(
            "silhouette"
        ),
    )


def _with_nearest_other_cluster(points: DataFrame, moments: DataFrame) -> DataFrame:
    """Add `other`, the cluster with the lowest mean squared distance to the point, excluding its own cluster."""
    # Centre the data first: far from the origin, rounding errors in dot products hide differences between clusters.
    largest_cluster = moments.orderBy(F.desc("n"), "id").first()
    origin = F.lit(largest_cluster["mean"] if largest_cluster else []).cast(
        "array<double>"
    )
    point, mean = (
        F.zip_with(name, origin, lambda x, x0: x - x0) for name in ("point", "mean")
    )
    offset = -(squared_norm(mean) + F.col("variance")) / 2
    nearest_two = with_top_k_matches(
        points.withColumn("features", F.array_append(point, 1.0)),
        moments.select("id", F.array_append(mean, offset).alias("features")),
        k=2,
    )
    return nearest_two.select(
        "own",
        "point",
        F.get(F.array_remove("matches.id", F.col("own")), 0).alias("other"),
    )


def _compute_cluster_moments(points: DataFrame) -> DataFrame:
    """Return each cluster's `id`, size `n`, `mean` vector and total `variance` across all dimensions."""
    axis_stats = (
        points.select(
            F.col("own").alias("id"), F.posexplode("point").alias("axis", "value")
        )
        .groupBy("id", "axis")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
    )
    return axis_stats.groupBy("id").agg(
        F.max("n").alias("n"),
        F.sort_array(F.collect_list(F.struct("axis", "mean")))["mean"].alias("mean"),
        F.sum("variance").alias("variance"),
    )
