"""Cluster lenders by the sectors they lend to."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    map_keys,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from lendmark.functions.numbers import null_to_zero
from lendmark.scaling import checkpoint

MAX_ITERATIONS = 200
MAX_STARTS = 20


def build_sector_profiles(loans: DataFrame) -> DataFrame:
    """Return each lender's loan count and ``profile``, its share of loans in each sector.

    Sector codes have two digits, so a profile has at most 100 elements.
    """
    counts = (
        loans.dropna(subset=["lender", "sector"]).groupBy("lender", "sector").count()
    )
    lenders = checkpoint(
        counts.groupBy("lender").agg(
            F.sum("count").alias("loans"),
            map_from_entries(collect_list(struct("sector", "count"))).alias(
                "by_sector"
            ),
        )
    )
    sector_rows = lenders.select(explode(map_keys("by_sector"))).distinct().collect()
    sectors = lit(sorted(sector for (sector,) in sector_rows)).cast("array<string>")
    shares = transform(
        sectors,
        lambda sector: null_to_zero(try_element_at("by_sector", sector)) / col("loans"),
    )
    return lenders.select("lender", "loans", shares.alias("profile"))


def _assign_segments(profiles: DataFrame, n_segments: int) -> DataFrame:
    """Assign segments with k-means, retrying with a new seed if any cluster is empty.

    With at most ``n_segments`` distinct profiles, each gets its own segment instead.
    """
    sample = profiles.select("profile").distinct().limit(n_segments + 1).collect()
    if len(sample) <= n_segments:
        distinct_profiles = lit(sorted(row.profile for row in sample)).cast(
            "array<array<double>>"
        )
        index = array_position(distinct_profiles, col("profile")) - 1
        return profiles.withColumn("segment", index.cast("int"))
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=n_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            initSteps=3,
            predictionCol="segment",
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_segments:
            return model.transform(profiles)
    raise RuntimeError(f"no start of k-means filled all {n_segments} segments")


def segment_lenders(loans: DataFrame, n_segments: int) -> DataFrame:
    """Return each lender's segment and its Euclidean distance to the segment centroid."""
    profiles = build_sector_profiles(loans).withColumn(
        "features", array_to_vector("profile")
    )
    assignments = _assign_segments(profiles, n_segments)
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("center")
    centroids = broadcast(assignments.groupBy("segment").agg(centroid))
    squared_diffs = zip_with(
        "profile", "center", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "segment").select(
        "lender", "loans", "segment", distance.alias("distance")
    )
