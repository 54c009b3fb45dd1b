"""Municipality profiles: yield distributions and land allocation across the main crops."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, percentile_approx, when

from cropmart.domain import MAIN_CROPS
from cropmart.functions.numbers import safe_divide, to_unscaled
from cropmart.operators.ranking import top_n
from cropmart.storage.scratch import materialize

SHARE_COLUMNS = [f"{crop}_share" for crop in MAIN_CROPS]

_MAX_ATTEMPTS = 10


def compute_yield_percentiles(
    fact_production: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Compute approximate p10, p50 and p90 yields per crop and year, with rank error within ``1 / accuracy``."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    percentiles = percentile_approx(
        col("yield_kg_ha").cast("double"), list(quantiles.values()), accuracy
    )
    groups = fact_production.filter(col("yield_kg_ha").isNotNull()).groupBy(
        "crop_code", "crop_year"
    )
    return groups.agg(
        count("*").alias("municipalities"),
        *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def land_shares(fact_production: DataFrame) -> DataFrame:
    """Compute each main crop's share of a municipality's harvested main-crop area across all years."""
    # Integers convert to doubles exactly, so equal proportions give equal shares.
    area = to_unscaled(col("area_ha"), 6)
    shares = [
        safe_divide(
            F.sum(when(col("crop_code") == code, area).otherwise(0)), F.sum(area)
        ).alias(column)
        for column, code in zip(SHARE_COLUMNS, MAIN_CROPS.values(), strict=True)
    ]
    main_crop_rows = fact_production.filter(
        col("crop_code").isin(*MAIN_CROPS.values()) & (col("area_ha") > 0)
    )
    return main_crop_rows.groupBy("municipality_id").agg(*shares)


def cluster_farming_profiles(
    fact_production: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Return ``land_shares`` with a 1-based ``cluster_no`` from k-means run to convergence. No cluster is empty."""
    shares = materialize(land_shares(fact_production), "land-shares")
    distinct_shares = shares.select(*SHARE_COLUMNS).distinct()
    if distinct_shares.count() <= num_clusters:
        clusters = top_n(distinct_shares, SHARE_COLUMNS, num_clusters, "cluster_no")
        return shares.join(clusters, SHARE_COLUMNS).select(
            *shares.columns, "cluster_no"
        )

    features = array_to_vector(array(*SHARE_COLUMNS)).alias("features")
    # Deduplicate vectors into weighted points, so no two centroids can be initialized at the same position.
    points = (
        shares.groupBy(*SHARE_COLUMNS)
        .agg(count("*").alias("weight"))
        .select(features, "weight")
    )
    kmeans = KMeans(
        k=num_clusters, solver="row", maxIter=300, tol=1e-4, weightCol="weight"
    )
    for attempt in range(_MAX_ATTEMPTS):
        model = (
            kmeans.setSeed(seed + attempt)
            .setInitMode("random" if attempt else "k-means||")
            .fit(points)
        )
        if all(model.summary.clusterSizes):
            predictions = model.transform(shares.select("*", features))
            return predictions.select(
                *shares.columns, (col("prediction") + 1).alias("cluster_no")
            )
    raise RuntimeError(
        f"k-means left a profile empty in each of {_MAX_ATTEMPTS} attempts"
    )
