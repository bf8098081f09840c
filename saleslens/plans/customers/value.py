"""Customer value ranking and monthly cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between, try_divide

from saleslens.functions.amounts import sum_sales
from saleslens.functions.calendar import utc_month
from saleslens.functions.columns import all_not_null, sum_columns
from saleslens.functions.ordering import desc_nulls_last_key
from saleslens.operators.ordered import (
    Running,
    running_row_count,
    with_running_aggregates,
)
from saleslens.operators.totals import aggregate_by_group
from saleslens.sources import datasets
from saleslens.workspace import pin


def rank_customers_by_sales(payments: DataFrame) -> DataFrame:
    """Rank customers by descending sales and add the cumulative share of total sales."""
    customer_totals = pin(
        aggregate_by_group(
            payments.filter(all_not_null("customer_id", "amount")),
            ["customer_id"],
            F.min("payment_date").alias("first_payment"),
            F.max("payment_date").alias("last_payment"),
        )
    )
    ranked_customers = with_running_aggregates(
        customer_totals,
        [],
        [desc_nulls_last_key("sales"), "customer_id"],
        row_no=running_row_count(),
        sales_so_far=Running(F.sum, "sales"),
    )
    cumulative_share = try_divide(
        "sales_so_far", customer_totals.agg(F.sum("sales")).scalar()
    )
    return ranked_customers.select(
        *customer_totals.columns, "row_no", cumulative_share.alias("cumulative_share")
    )


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales by month of first payment."""
    monthly_sales = (
        payments.filter(all_not_null("customer_id", "payment_date"))
        .groupBy("customer_id", utc_month("payment_date").alias("month"))
        .agg(sum_sales())
    )
    # Both windows have one row per month. The whole cohort is active in its first month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = months_between("month", "cohort_month").cast("int")
    cohorts = (
        monthly_sales.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), *sum_columns("sales"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "retention",
        "sales",
    )


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by sales and report their cumulative share of the total."""
    return rank_customers_by_sales(datasets.history(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention and sales for each monthly cohort."""
    return compute_cohort_retention(datasets.history(spark, data_dir))
