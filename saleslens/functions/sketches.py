"""HyperLogLog sketches of customer IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate

# 2**14 registers use at most 16 kB and give a standard error of 0.8%, so a 5% tolerance is about
# six standard errors.
_REGISTER_BITS = 14


def customer_sketch() -> Column:
    """Aggregate customer IDs into a HyperLogLog sketch that can be stored and merged."""
    return hll_sketch_agg("customer_id", _REGISTER_BITS)


def estimated_customers() -> Column:
    """Return the approximate distinct customer count as ``customers``."""
    return hll_sketch_estimate(customer_sketch()).alias("customers")
