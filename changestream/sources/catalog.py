"""Warehouse tables in the session's catalog."""

from pyspark.sql import DataFrame, SparkSession


class Database:
    """A catalog database, created if it does not exist. Managed tables are stored under ``location``."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.name = name
        location_clause = (
            "" if location is None else f"LOCATION {_quote_literal(location)}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} {location_clause}"
        )

    def table(self, name: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self._qualified(name))

    def register(self, name: str, schema: str, location: str) -> DataFrame:
        """Register a Parquet directory as an external table, or update the existing external table's location."""
        table = self._qualified(name)
        location_clause = f"LOCATION {_quote_literal(location)}"
        if not self.spark.catalog.tableExists(table):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({schema}) USING parquet {location_clause}"
            )
        elif self.spark.catalog.getTable(table).tableType == "EXTERNAL":
            self.spark.sql(f"ALTER TABLE {table} SET {location_clause}")
            self.spark.catalog.refreshTable(table)
        else:
            raise ValueError(f"{table} exists and is not an external table")
        return self.table(name)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a managed table with ``df`` and return the saved table."""
        df.write.format("parquet").mode("overwrite").saveAsTable(self._qualified(name))
        return self.table(name)

    def _qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(name)}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
