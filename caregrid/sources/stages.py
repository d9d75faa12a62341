"""Stage datasets: one dataset per pipeline stage (confirmation, sitemap,
categories, enrichment), keyed by NPI, where a rerun replaces an NPI's
earlier output.

Each write produces a new immutable version folder
``<root>/<stage>/v=<n>``: the previous version without the NPIs being
rewritten, plus the new rows. Readers take the highest version. Nothing is
modified in place, so a failed write leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def stage_versions(spark: SparkSession, root: str, stage: str) -> list[int]:
    fs, p = _fs(spark, f"{root}/{stage}")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(
                spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_stage(spark: SparkSession, root: str, stage: str) -> DataFrame | None:
    """The current version of a stage, or None when it was never written."""
    versions = stage_versions(spark, root, stage)
    if not versions:
        return None
    return spark.read.parquet(f"{root}/{stage}/v={versions[-1]}")


def write_stage(spark: SparkSession, root: str, stage: str, rows: DataFrame, key: str = "npi") -> DataFrame:
    """Write ``rows`` as the new version of ``stage``, replacing every earlier
    row of the same ``key``; returns the new version."""
    current = read_stage(spark, root, stage)
    merged = rows if current is None else (
        current.join(rows.select(key).distinct(), key, "left_anti").unionByName(rows))
    versions = stage_versions(spark, root, stage)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{root}/{stage}/v={nxt}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
