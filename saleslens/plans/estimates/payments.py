"""Payment profiling: approximate percentiles and samples for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit, percentile_approx

from saleslens.functions.amounts import is_finite_amount, orders
from saleslens.operators.sampling import sample_per_group
from saleslens.plans.sales.percentiles import PERCENTILES
from saleslens.schemas import PAYMENT_FIELDS
from saleslens.sources import datasets
from saleslens.sources.messages import decode_payments


def estimate_percentiles(
    payments: DataFrame,
    percentiles: tuple[int, ...] = PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles of finite amounts per country, with relative rank error ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        payments.filter(is_finite_amount())
        .groupBy("country")
        .agg(
            orders(),
            percentile_approx("amount", probabilities, accuracy).alias("estimate"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("country", "orders", inline(arrays_zip("pct", "estimate")))
        .select("country", "pct", "orders", "estimate")
    )


def draw_audit_sample(
    payments: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Return up to ``sample_size`` random payments per country, with their sampling weights."""
    fields = [name for name in PAYMENT_FIELDS if name != "country"]
    sample = sample_per_group(payments, ["country"], sample_size, seed)
    return sample.select("country", "draw_no", "weight", *fields)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per country, directly from the topic."""
    messages = datasets.payment_topic(data_dir).read(spark)
    return estimate_percentiles(decode_payments(messages, ["amount", "country"]))


def sample_payments_by_country(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible audit sample of up to 100 payments per country from the history."""
    return draw_audit_sample(datasets.history(spark, data_dir), seed=seed)
