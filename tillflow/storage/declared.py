"""Parquet tables with a stored schema, readable before any rows are written."""

import json

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tillflow.operators.rows import empty_dataframe
from tillflow.storage.folder import Folder

SCHEMA_FILE = "_schema.json"


class DeclaredTable:
    """A plain Parquet table with its schema stored in a sidecar file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def declare(self, schema: StructType) -> None:
        """Write the schema file if it does not exist."""
        if not (self.folder / SCHEMA_FILE).exists():
            self.folder.write_text(SCHEMA_FILE, schema.json())

    def read(self) -> DataFrame:
        """Read the table with its declared schema, falling back to schema inference."""
        return self._reader().parquet(self.folder.path)

    def schema(self) -> StructType | None:
        schema_json = self.folder.read_text(SCHEMA_FILE)
        return schema_json and StructType.fromJson(json.loads(schema_json))

    def in_own_session(self, df: DataFrame) -> DataFrame:
        """Rebind a micro-batch to this table's session so that AQE can size the output files.

        A stateful stream's session has AQE disabled and would write one file per state partition.
        """
        return empty_dataframe(self.spark, df.schema).union(df)

    def _reader(self) -> DataFrameReader:
        schema = self.schema()
        return self.spark.read if schema is None else self.spark.read.schema(schema)
