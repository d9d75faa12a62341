"""Writers: versioned tables, side outputs (rejects, counts) and stage datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caregrid.session import run_dir


def write_table(df: DataFrame, path: str, partition_by=None) -> str:
    """Write ``df`` as Parquet to a new location. Existing paths are never
    overwritten: a new table version always gets a new folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


class RunOutputs:
    """The side outputs of one job run, each written once under a fresh folder
    of the shared work directory."""

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or run_dir(spark, job)
        self.paths: dict[str, str] = {}

    def write(self, name: str, df: DataFrame, partition_by=None) -> str:
        path = f"{self.root}/{name}"
        self.paths[name] = write_table(df, path, partition_by)
        return path

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.paths[name])
