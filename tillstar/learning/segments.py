"""Customer segmentation using k-means on recency, frequency and revenue."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.learning.training import (
    DECIMALS,
    to_feature_vector,
    order_deterministically,
)
from tillstar.reports.customers import customer_profiles
from tillstar.sources.scratch import materialize

_MEASURES = ("recency_days", "transactions", "revenue")


def segment_customers(
    facts: DataFrame, as_of_date: date, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign customers to ``num_segments`` clusters, numbered from 0 by ascending revenue.

    The measures are long-tailed, so they are log-transformed and standardised before clustering.
    """
    recency = F.greatest(F.datediff(F.lit(as_of_date), "last_date"), F.lit(0)).alias(
        "recency_days"
    )
    profiles = customer_profiles(facts).select(
        "customerid", recency, "transactions", "revenue"
    )
    profiles = materialize(profiles)

    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _MEASURES
    ]
    row_count, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*[F.round(F.avg(feature), DECIMALS) for feature in log_features]),
        F.array(
            *[F.round(F.stddev_pop(feature), DECIMALS) for feature in log_features]
        ),
    ).first()
    if not row_count:
        return profiles.withColumn("segment", F.lit(0))
    standardised = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    features_df = profiles.select("*", to_feature_vector(standardised))

    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster"
    )
    model = kmeans.fit(order_deterministically(features_df, "customerid", row_count))
    revenues = [centre[_MEASURES.index("revenue")] for centre in model.clusterCenters()]
    clusters_by_revenue = sorted(range(len(revenues)), key=revenues.__getitem__)
    segment = (F.array_position(F.lit(clusters_by_revenue), F.col("cluster")) - 1).cast(
        "int"
    )
    return model.transform(features_df).select(
        "customerid", *_MEASURES, segment.alias("segment")
    )
