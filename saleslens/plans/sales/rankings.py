"""Rankings of payments, countries and customers, with deterministic tie-breaking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    desc,
    lag,
    try_divide,
    when,
)

from saleslens.functions.calendar import utc_month
from saleslens.functions.columns import all_not_null
from saleslens.functions.ordering import desc_nulls_last_key
from saleslens.operators.joins import join_lookup
from saleslens.operators.ordered import with_rank, with_row_number
from saleslens.operators.picking import first_per_group, top_n_per_group, top_n_rows
from saleslens.operators.row_ids import select_with_row_ids
from saleslens.operators.totals import aggregate_by_group
from saleslens.schemas import PAYMENT_FIELDS
from saleslens.sources import datasets
from saleslens.workspace import pin

_TIE_BREAKERS = [name for name in PAYMENT_FIELDS if name != "amount"]


def rank_by_amount(payments: DataFrame) -> DataFrame:
    """Assign row numbers to each country's payments by ascending amount, nulls first."""
    projected = select_with_row_ids(payments, "country", "payment_id", "amount")
    numbered = with_row_number(projected, ["country"], ["amount", "payment_id"])
    return numbered.select("country", "row_no", "payment_id", "amount")


def get_smallest_per_country(payments: DataFrame) -> DataFrame:
    """Return the smallest payment per country; null amounts sort first."""
    return first_per_group(payments, ["country"], ["amount", *_TIE_BREAKERS])


def get_largest_payments(payments: DataFrame, limit: int = 25) -> DataFrame:
    """Return the top ``limit`` payments by amount, with row numbers."""
    order_by = [desc("amount"), *map(asc_nulls_last, _TIE_BREAKERS)]
    return top_n_rows(payments.filter(all_not_null("amount")), order_by, limit)


def rank_countries_by_month(payments: DataFrame) -> DataFrame:
    """Compute each country's monthly sales rank and share, with the previous month's sales and rank."""
    valid_payments = payments.filter(all_not_null("payment_date", "amount", "country"))
    monthly = pin(
        aggregate_by_group(
            valid_payments, [utc_month("payment_date").alias("month_start"), "country"]
        )
    )
    month_totals = monthly.groupBy("month_start").agg(
        F.sum("sales").alias("month_sales")
    )
    ranked = with_rank(
        monthly, ["month_start"], [desc_nulls_last_key("sales")], "sales_rank"
    )

    country_window = Window.partitionBy("country").orderBy("month_start")
    is_consecutive = lag("month_start").over(country_window) == add_months(
        "month_start", -1
    )
    return join_lookup(ranked, month_totals, ["month_start"]).select(
        *monthly.columns,
        "sales_rank",
        try_divide("sales", "month_sales").alias("sales_share"),
        when(is_consecutive, lag("sales").over(country_window)).alias("previous_sales"),
        when(is_consecutive, lag("sales_rank").over(country_window)).alias(
            "previous_rank"
        ),
    )


def get_top_customers(payments: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` customers per country by sales, net of refunds."""
    valid_payments = payments.filter(all_not_null("customer_id", "amount"))
    totals = aggregate_by_group(valid_payments, ["country", "customer_id"])
    top_customers = top_n_per_group(
        totals, ["country"], [desc("sales"), asc("customer_id")], limit
    )
    return top_customers.select("country", "row_no", "customer_id", "sales", "orders")


def number_payments_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to historical payments within each country by ascending amount."""
    return rank_by_amount(datasets.history(spark, data_dir, row_ids=True))


def first_payment_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full record of each country's first historical payment by ascending amount."""
    return get_smallest_per_country(datasets.history(spark, data_dir))


def largest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 largest payments in the history."""
    return get_largest_payments(datasets.history(spark, data_dir))


def monthly_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by sales in each month of the payment history."""
    return rank_countries_by_month(datasets.history(spark, data_dir))


def top_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten customers with the highest sales in each country."""
    return get_top_customers(datasets.history(spark, data_dir))
