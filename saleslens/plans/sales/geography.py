"""Sales by location. Names are matched exactly, and nulls form a separate group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    try_divide,
    when,
)

from saleslens.functions.columns import sum_columns
from saleslens.operators.totals import aggregate_by_group, with_group_totals
from saleslens.sources import datasets

_LOCATION_COLUMNS = ["country", "district", "city"]


def aggregate_by_country(payments: DataFrame) -> DataFrame:
    """Return the row count, order count and unrounded sales per country."""
    totals = aggregate_by_group(payments, ["country"], count("*").alias("records"))
    return totals.select("country", "records", "orders", "sales")


def with_country_shares(payments: DataFrame) -> DataFrame:
    """Enrich each payment with its country's totals and its share of that country's sales."""
    projected = payments.select("payment_id", "customer_id", "amount", "country")
    share = try_divide(col("amount").cast("double"), "country_sales")
    return with_group_totals(projected, ["country"], prefix="country").withColumn(
        "sales_share", share
    )


def rollup_by_location(payments: DataFrame) -> DataFrame:
    """Roll up sales, orders and exact customer counts by city, district, country and grand total."""
    # Pre-aggregate by customer and city so the rollup expands far fewer rows.
    customer_totals = aggregate_by_group(
        payments, [*_LOCATION_COLUMNS, "customer_id"]
    ).withColumn("paid", lit(True))
    # A rollup of empty input has no grand total row; this placeholder ensures one without affecting totals.
    placeholder = payments.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("orders")
    )
    geo_level = (
        when(grouping("country") == 1, "total")
        .when(grouping("district") == 1, "country")
        .when(grouping("city") == 1, "district")
        .otherwise("city")
    )
    return (
        customer_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*_LOCATION_COLUMNS)
        .agg(
            geo_level.alias("geo_level"),
            *sum_columns("sales", "orders"),
            count_distinct("customer_id").alias("customers"),
            bool_or("paid").alias("paid"),
        )
        .filter(col("paid") | (col("geo_level") == "total"))
        .select("geo_level", *_LOCATION_COLUMNS, "sales", "orders", "customers")
    )


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payment history by country, keeping totals numeric for downstream use."""
    return aggregate_by_country(datasets.history(spark, data_dir))


def payments_with_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment in the history with its country's totals."""
    return with_country_shares(datasets.history(spark, data_dir))


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the payment history to city, district, country and grand total in one report."""
    return rollup_by_location(datasets.history(spark, data_dir))
