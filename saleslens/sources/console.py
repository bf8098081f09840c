"""Console output for query results."""

from pyspark.sql import DataFrame


def print_rows(df: DataFrame, limit: int) -> None:
    """Print the first ``limit`` rows without truncating values.

    Spark's console sink collects the entire result before printing a few rows; this fetches
    only the rows it displays.
    """
    df.show(limit, truncate=False)
