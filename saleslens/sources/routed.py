"""Route rows to multiple tables in one write, such as accepted and quarantined payments."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from saleslens.schemas import to_ddl


@dataclass(frozen=True)
class RoutedTables:
    """Tables stored as ``destination=<name>`` partitions; ``tables`` maps names to schemas.

    Rows are routed by their ``destination`` column. The input is read once and all tables are
    committed together, so no row is lost or duplicated across tables.
    """

    tables: Mapping[str, Mapping[str, str]]

    def write(self, df: DataFrame, path: str) -> None:
        """Write a batch. Fails if ``path`` exists."""
        self._own_columns_only(df).write.partitionBy("destination").parquet(path)

    def stream_writer(self, df: DataFrame, path: str) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once."""
        writer = self._own_columns_only(df).writeStream.format("parquet")
        return writer.partitionBy("destination").option("path", path)

    def read(self, spark: SparkSession, path: str, table_name: str) -> DataFrame:
        """Read a single destination table."""
        schema = to_ddl({**self.tables[table_name], "destination": "string"})
        df = spark.read.schema(schema).parquet(path)
        return df.filter(col("destination") == table_name).drop("destination")

    def _own_columns_only(self, df: DataFrame) -> DataFrame:
        """Null out columns not in a row's destination table; nulls are nearly free in Parquet."""
        tables_by_column: dict[str, list[str]] = {}
        for table_name, columns in self.tables.items():
            for column in columns:
                tables_by_column.setdefault(column, []).append(table_name)
        masked_columns = [
            when(col("destination").isin(table_names), col(column)).alias(column)
            for column, table_names in tables_by_column.items()
        ]
        return df.select(*masked_columns, "destination")
