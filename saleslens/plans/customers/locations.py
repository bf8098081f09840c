"""Customer location history as validity periods (SCD Type 2) for point-in-time joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null

from saleslens.functions.columns import all_not_null
from saleslens.operators.ordered import (
    Running,
    with_running_across_slices,
    previous_row,
    running_row_count,
)
from saleslens.operators.row_ids import select_with_row_ids
from saleslens.operators.slicing import SLICE_COLUMN, RangeSlicer
from saleslens.sources import datasets
from saleslens.workspace import pin

_LOCATION_EVENT_COLUMNS = ("payment_date", "country", "city")


def build_location_periods(payments: DataFrame) -> DataFrame:
    """Return one row per continuous period in a country and city, ending when the next starts."""
    located_payments = payments.filter(
        all_not_null("customer_id", *_LOCATION_EVENT_COLUMNS)
    )
    location_events = select_with_row_ids(
        located_payments, "customer_id", *_LOCATION_EVENT_COLUMNS
    )
    slicer = RangeSlicer(location_events, ["customer_id"], _LOCATION_EVENT_COLUMNS)

    is_same_location = equal_null("previous.country", "country") & equal_null(
        "previous.city", "city"
    )
    location_changes = (
        with_running_across_slices(
            slicer,
            slicer.assign(location_events),
            previous=previous_row(*_LOCATION_EVENT_COLUMNS),
        )
        .filter(~is_same_location)
        .select("customer_id", *_LOCATION_EVENT_COLUMNS, SLICE_COLUMN)
    )
    periods = with_running_across_slices(
        slicer,
        pin(location_changes) if slicer.has_cuts else location_changes,
        period_no=running_row_count(),
        valid_to=Running(F.min, "payment_date", backward=True, exclusive=True),
    )
    valid_from = col("payment_date").alias("valid_from")
    return periods.select(
        "customer_id", "period_no", "country", "city", valid_from, "valid_to"
    )


def customer_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's location periods, with start and end times, from the payment history."""
    return build_location_periods(datasets.history(spark, data_dir, row_ids=True))
