"""Cluster partners into peer groups by the mix of HS chapters they supply."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from quayside.functions.money import sum_dollars
from quayside.operators.common import is_flow
from quayside.schemas import IMPORT
from quayside.session import run_concurrently, materialize

# K-means initialization samples per partition, so fixed partitioning makes segments reproducible on any cluster.
PROFILE_PARTITIONS = 4
MIN_RESTARTS = 4
MAX_RESTARTS = 40


def build_supply_profiles(facts: DataFrame) -> DataFrame:
    """Return each partner's total `imports` and `profile` of chapter shares, using only positive chapter totals."""
    imports = facts.filter(
        is_flow(IMPORT) & col("country_code").isNotNull() & col("hs2").isNotNull()
    )
    totals = (
        imports.groupBy("country_code", "hs2")
        .agg(sum_dollars().alias("value_cad"))
        .filter(col("value_cad") > 0)
    )
    partners = totals.groupBy("country_code").agg(
        sum_dollars().alias("imports"),
        map_from_entries(collect_list(struct("hs2", "value_cad"))).alias("supplied"),
    )
    chapters = totals.agg(sort_array(collect_set("hs2"))).scalar()
    profile = transform(
        "chapters",
        lambda hs2: coalesce(try_element_at("supplied", hs2), lit(0)) / col("imports"),
    )
    return partners.withColumn("chapters", chapters).select(
        "country_code", "imports", profile.alias("profile")
    )


def segment_partners(facts: DataFrame, num_segments: int = 8) -> DataFrame:
    """Return each partner's k-means `segment` and its Euclidean `distance` from the segment centroid."""
    profiles = materialize(
        build_supply_profiles(facts)
        .repartition(PROFILE_PARTITIONS, "country_code")
        .sortWithinPartitions("country_code")
        .withColumn("features", array_to_vector("profile"))
    )
    if profiles.select("profile").distinct().count() <= num_segments:
        assignments = profiles.withColumn("prediction", col("profile"))
    else:
        assignments = _fit_best_model(profiles, num_segments).transform(profiles)

    centroids = assignments.groupBy("prediction").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre"),
        row_number().over(Window.orderBy(F.min("country_code"))).alias("segment"),
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: F.pow(share - mean, 2)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    joined = assignments.join(broadcast(centroids), "prediction")
    return joined.select(
        "country_code", "imports", "segment", distance.alias("distance")
    )


def _fit_best_model(profiles: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost k-means model with no empty cluster, trying more seeds only until one is found."""

    def fit(seed: int) -> tuple[int, float, int, KMeansModel]:
        model = KMeans(
            k=num_segments, seed=seed, initSteps=3, maxIter=300, tol=1e-9
        ).fit(profiles)
        num_empty = num_segments - sum(size > 0 for size in model.summary.clusterSizes)
        return num_empty, round(model.summary.trainingCost, 9), seed, model

    results = []
    for base_seed in range(0, MAX_RESTARTS, MIN_RESTARTS):
        results += run_concurrently(
            profiles.sparkSession,
            *(partial(fit, base_seed + i) for i in range(MIN_RESTARTS)),
        )
        num_empty, _, _, model = min(results)
        if not num_empty:
            return model
    raise RuntimeError(
        f"Each of {MAX_RESTARTS} runs left one of {num_segments} segments empty; ask for fewer."
    )
