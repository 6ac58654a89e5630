"""Access to the input tables of a run."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.sinks.folder import Folder
from tallyspark.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class Tables:
    """Reads `tables["wh_orders"]` from `<folder>/wh_orders.parquet`, a file or a folder of files.

    Attributes:
        overrides: DataFrames to use in place of stored tables, such as ones from a catalog or JDBC.
        tenant: Keep this tenant's rows only. The filter reaches every scan.
    """

    spark: SparkSession
    folder: str
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    tenant: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self._narrowed(self.overrides[name])
        path = f"{self.folder}/{name}.parquet"
        return self._narrowed(self.spark.read.schema(SCHEMAS[name]).parquet(path))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream. An override must be a streaming DataFrame."""
        if name in self.overrides:
            if not self.overrides[name].isStreaming:
                raise ValueError(f"the DataFrame given for {name} is not a stream")
            return self[name]
        # By default, Spark skips files whose timestamp is over a week older than the newest file's.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.folder}/{name}.parquet"
        if not Folder(self.spark, path).exists():
            # The file source only accepts a folder or a glob, so match a single file with a glob.
            path = f"{self.folder}/{{{name}}}.parquet"
        return self._narrowed(reader.parquet(path))

    def with_overrides(self, **dfs: DataFrame) -> Tables:
        return replace(self, overrides={**self.overrides, **dfs})

    def of_tenant(self, tenant: int | None) -> Tables:
        return self if tenant is None else replace(self, tenant=tenant)

    def _narrowed(self, df: DataFrame) -> DataFrame:
        return (
            df if self.tenant is None else df.filter(F.col("client_id") == self.tenant)
        )


def read_catalog_table(spark: SparkSession, name: str, table: str) -> DataFrame:
    """Read a catalog table, selecting and casting its columns to the schema of input `name`."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return spark.table(table).select(
        [
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in schema
        ]
    )
