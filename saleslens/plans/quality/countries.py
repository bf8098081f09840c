"""Normalize and impute the country column, the grouping key of every summary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, negative, struct, when

from saleslens.functions.columns import all_not_null, sum_columns
from saleslens.functions.text import normalize_name
from saleslens.operators.joins import join_lookup
from saleslens.operators.totals import aggregate_by_group
from saleslens.sources import datasets


def aggregate_by_normalized_country(payments: DataFrame) -> DataFrame:
    """Aggregate by country, merging names that differ only in case, whitespace or Unicode form."""
    spelling_totals = aggregate_by_group(
        payments, ["country"], count("*").alias("votes")
    )
    return (
        spelling_totals.withColumn("country_key", normalize_name("country"))
        .groupBy("country_key")
        .agg(
            when(all_not_null("country_key"), _most_frequent_country()).alias(
                "country"
            ),
            count("country").alias("spellings"),
            *sum_columns("sales", "orders"),
        )
    )


def infer_missing_countries(payments: DataFrame) -> DataFrame:
    """Return the payments without a country, each with the most frequent country for its city.

    City names are not unique across countries, so ``votes`` / ``evidence`` indicates confidence.
    """
    has_country = all_not_null("country") & (col("country") != "")
    city_lookup = (
        payments.filter(has_country & all_not_null("city"))
        .groupBy("city", "country")
        .agg(count("*").alias("votes"))
        .groupBy("city")
        .agg(
            _most_frequent_country().alias("inferred_country"),
            F.max("votes").alias("votes"),
            F.sum("votes").alias("evidence"),
        )
    )
    missing_country = payments.filter(~has_country).select(
        "payment_id", "amount", "city"
    )
    return join_lookup(missing_country, city_lookup, ["city"]).fillna(
        0, ["votes", "evidence"]
    )


def _most_frequent_country() -> Column:
    """Build an aggregate for the country with the most ``votes``, breaking ties by ascending name."""
    return min_by("country", struct(negative("votes"), "country"))


def merge_country_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payment history by normalized country name."""
    return aggregate_by_normalized_country(datasets.history(spark, data_dir))


def infer_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing countries in the payment history from each payment's city."""
    return infer_missing_countries(datasets.history(spark, data_dir))
