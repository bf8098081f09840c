"""Column expressions for aggregating, validating and formatting amounts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_number, regexp_replace, when

from saleslens.functions.columns import all_not_null
from saleslens.schemas import REQUIRED_FIELDS


def is_finite_amount() -> Column:
    """Check that the amount is finite. NaN fails because Spark orders it above infinity."""
    return F.abs("amount") < math.inf


def is_positive_amount() -> Column:
    """Check that the amount is finite and greater than zero."""
    return (col("amount") > 0) & is_finite_amount()


def is_valid_payment() -> Column:
    """Check that a payment has all required fields and a finite amount."""
    return all_not_null(*REQUIRED_FIELDS) & is_finite_amount()


def sum_sales() -> Column:
    """Sum amounts in double precision as ``sales``, returning null if there are none."""
    return F.sum("amount").alias("sales")


def orders() -> Column:
    """Count rows with a non-null amount as ``orders``."""
    return count("amount").alias("orders")


def format_totals() -> list[Column]:
    """Format ``sales`` and ``orders`` for display, e.g. ``1,234.50`` and ``1,234``."""
    return [
        format_number("sales", 2).alias("sales"),
        format_number("orders", 0).alias("orders"),
    ]


def parse_formatted_number(col_name: str, data_type: str) -> Column:
    """Parse a formatted total, returning null if the text is not a finite number."""
    number_text = regexp_replace(col_name, ",", "")
    return when(number_text != "NaN", number_text.try_cast(data_type)).alias(col_name)
