"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, datediff, lit, ln, log1p

from saleslens.functions.amounts import orders, is_positive_amount
from saleslens.functions.calendar import utc_day
from saleslens.functions.columns import all_not_null
from saleslens.sources import datasets
from saleslens.workspace import pin


def compute_rfm_features(payments: DataFrame) -> DataFrame:
    """Compute order count, mean amount and days since last order per customer, excluding refunds."""
    customers = pin(
        payments.filter(
            all_not_null("customer_id", "payment_date") & is_positive_amount()
        )
        .groupBy("customer_id")
        .agg(
            orders(),
            avg("amount").alias("mean_amount"),
            F.max(utc_day("payment_date")).alias("last_day"),
        )
    )
    latest_day = lit(customers.agg(F.max("last_day")).first()[0])
    return customers.withColumn("idle_days", datediff(latest_day, "last_day")).drop(
        "last_day"
    )


def assign_segments(
    rfm_df: DataFrame, num_segments: int = 4, num_inits: int = 2
) -> DataFrame:
    """Add a ``segment`` column, numbered by descending purchase frequency.

    Runs k-means on the log-transformed, standardised RFM features. A single initialisation can
    converge to a poor local optimum, so the lowest-cost model from ``num_inits`` runs is used.
    """
    if rfm_df.limit(2).count() < 2:
        return rfm_df.withColumn("segment", lit(1))
    log_features = array(ln("orders"), ln("mean_amount"), log1p("idle_days"))
    unscaled_df = rfm_df.withColumn("raw", array_to_vector(log_features))
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    scaled_df = scaler.fit(unscaled_df).transform(unscaled_df)

    # The default solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, tol=0.01, solver="row")
    models = [k_means.setSeed(seed).fit(scaled_df) for seed in range(num_inits)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = [
        1 + sorted(centroids, reverse=True).index(centroid) for centroid in centroids
    ]
    segment = lit(segment_ids)[col("prediction")].alias("segment")
    return best_model.transform(scaled_df).select(*rfm_df.columns, segment)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the history into four RFM segments."""
    return assign_segments(compute_rfm_features(datasets.history(spark, data_dir)))
