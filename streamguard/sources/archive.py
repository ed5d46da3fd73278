"""Read access to a shop's archived feeds and denylists."""

from pyspark.sql import DataFrame, SparkSession

from streamguard.operators.parsing import parse_valid_accesses, parse_valid_records
from streamguard.sources import schemas


class Archive:
    """A directory with one `NAME.parquet` file or subdirectory for each table in `schemas.TABLE_SCHEMAS`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self._data_dir = data_dir.rstrip("/")

    def path(self, table_name: str) -> str:
        """Return the path of a table."""
        return f"{self._data_dir}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        reader = self.spark.read.schema(schemas.TABLE_SCHEMAS[table_name])
        return reader.parquet(self.path(table_name), recursiveFileLookup=True)

    def accesses(self) -> DataFrame:
        """Parse the access lines and return the valid accesses."""
        return parse_valid_accesses(self.table("access_lines"))

    def records(self) -> DataFrame:
        """Parse the behaviour messages and return the valid records with their scores."""
        return parse_valid_records(self.table("behavior_messages"))

    def entries(self) -> DataFrame:
        """Read the denylist table."""
        return self.table("denylist_entries")

    def changes(self) -> DataFrame:
        """Read the change log of operator edits to the denylist table."""
        return self.table("denylist_changes")

    def file_names(self) -> DataFrame:
        """Read the lines of the denylist file as a `black_name` column."""
        return self.table("denylist_lines").toDF("black_name")
