"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, lit, to_date

from chronomart.functions.money import money_sum
from chronomart.model import CUSTOMERS, ORDERS
from chronomart.sources.dataset import Dataset
from chronomart.sources.scratch import materialize

_FEATURES = {
    "recency": "ln(1 + recency_days)",
    "frequency": "ln(order_count)",
    "value": "ln(1 + greatest(spend, 0))",
}


def _standardize_features(buyers: DataFrame) -> DataFrame:
    """Add a `features` vector scaled to zero mean and unit variance. Constant features are set to 0."""
    feature_stats = buyers.selectExpr(
        *(f"struct(avg({expr}), stddev_pop({expr}))" for expr in _FEATURES.values())
    ).first()
    scaled = {
        name: (F.expr(expr) - mean) / stddev if stddev else lit(0.0)
        for (name, expr), (mean, stddev) in zip(_FEATURES.items(), feature_stats)
    }
    return VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        buyers.withColumns(scaled)
    )


def customer_value_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each buyer's k-means `segment` alongside their current membership tier."""
    dataset = Dataset(spark, data_dir)
    orders = dataset.source(ORDERS).dropna(subset=["customer_id", "order_date"])
    order_stats = orders.groupBy("customer_id").agg(
        to_date(F.max("order_date")).alias("last_order_day"),
        count("*").alias("order_count"),
        money_sum("total_amount").alias("spend"),
    )
    tiers = dataset.source(CUSTOMERS).select("customer_id", "membership_tier")
    buyers = materialize(order_stats.join(tiers, "customer_id", "left"))
    as_of_date = buyers.agg(F.max("last_order_day")).first()[0]
    buyers = buyers.withColumn(
        "recency_days", datediff(lit(as_of_date).cast("date"), "last_order_day")
    )

    if as_of_date is None:
        segmented = buyers.withColumn("segment", lit(0))
    else:
        features_df = _standardize_features(buyers)
        # Use the row solver: the block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
            solver="row",
            predictionCol="segment",
        )
        segmented = kmeans.fit(features_df).transform(features_df)
    profile_columns = ["membership_tier", "recency_days", "order_count", "spend"]
    return segmented.select("customer_id", *profile_columns, "segment")
