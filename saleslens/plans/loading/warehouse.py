"""A payments star schema with surrogate keys that are stable across incremental loads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from saleslens.operators.joins import LookupTable, null_safe_join
from saleslens.operators.ordered import with_row_number
from saleslens.schemas import PAYMENT_FIELDS
from saleslens.sources import datasets
from saleslens.sources.tables import StoredTable
from saleslens.workspace import new_folder, pin

# Natural key columns of each dimension.
DIMENSIONS = {"customer": ["customer_id"], "place": ["country", "district", "city"]}

SECOND_LOAD_START = datetime(2024, 4, 1, tzinfo=UTC)


class Warehouse:
    """Manages the ``facts``, ``customer`` and ``place`` tables in one directory, partitioned by ``run``.

    Dimensions are append-only and are written before the facts that reference them. Reusing a run
    number overwrites that run's fact partition, so a failed load is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.facts = StoredTable(spark, f"{path}/facts", "run")
        self.dimensions = {
            name: StoredTable(spark, f"{path}/{name}", "run") for name in DIMENSIONS
        }

    def load(self, payments: DataFrame, run: int) -> None:
        """Load one fact per row and append any new dimension members. Null is a valid member."""
        facts = payments.select(*PAYMENT_FIELDS)
        for name, columns in DIMENSIONS.items():
            self._add_members(name, payments, run)
            dimension_lookup = LookupTable(
                self.dimensions[name].read().drop("run"), columns
            )
            facts = dimension_lookup.join(facts, like=payments)
        natural_key_columns = [
            column for columns in DIMENSIONS.values() for column in columns
        ]
        self.facts.replace_partitions(
            facts.drop(*natural_key_columns).withColumn("run", lit(run)), [run]
        )

    def payments(self) -> DataFrame:
        """Return the facts joined with each dimension's attributes, surrogate key and first-seen run."""
        joined_df = facts = self.facts.read().drop("run")
        for name, table in self.dimensions.items():
            dimension_df = table.read().withColumnRenamed("run", f"{name}_run")
            joined_df = LookupTable(dimension_df, [f"{name}_key"]).join(
                joined_df, like=facts
            )
        metadata_columns = [
            f"{name}_{suffix}" for suffix in ("key", "run") for name in DIMENSIONS
        ]
        return joined_df.select(*PAYMENT_FIELDS, *metadata_columns)

    def _add_members(self, name: str, payments: DataFrame, run: int) -> None:
        table = self.dimensions[name]
        columns = DIMENSIONS[name]
        surrogate_key = f"{name}_key"
        new_members = payments.select(columns).distinct()
        max_key = 0
        if table.exists():
            new_members = null_safe_join(new_members, table.read(), columns, "anti")
            max_key = table.read().agg(F.max(surrogate_key)).first()[0] or 0
        numbered_df = with_row_number(pin(new_members), [], columns, surrogate_key)
        table.append(
            numbered_df.withColumns(
                {surrogate_key: col(surrogate_key) + max_key, "run": lit(run)}
            )
        )


def load_sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history into a star schema in two runs and return the denormalised payments."""
    history = datasets.history(spark, data_dir)
    in_first_load = (col("payment_date") < SECOND_LOAD_START).eqNullSafe(True)
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    warehouse.load(history.filter(in_first_load), run=1)
    warehouse.load(history.filter(~in_first_load), run=2)
    return warehouse.payments()
