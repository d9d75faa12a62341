"""Readers for the workload's tables and the explicit schemas they are read with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables of long texts (HTML bodies, documents) whose per-row work is regular
# expressions over the whole text.
TEXT_TABLES = ("site_fetches", "documents", "pages")


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one Parquet table of a table folder. Column pruning and filter
    pushdown are left to the optimizer, so callers just ``select``/``filter``.

    A text table that fits a single split is spread round-robin over the
    cores, so the text work is not left to one task; filters and pruning still
    reach the scan. Any larger table is read as it is.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if name in TEXT_TABLES:
        if df.rdd.getNumPartitions() == 1:
            df = df.repartition(spark.sparkContext.defaultParallelism)
    return df


# Registry API result, as landed per page.
REGISTRY_RESULT = T.StructType([
    T.StructField("number", T.StringType()),
    T.StructField("enumeration_type", T.StringType()),
    T.StructField("basic", T.StructType([
        T.StructField("organization_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("authorized_official_first_name", T.StringType()),
        T.StructField("authorized_official_last_name", T.StringType()),
    ])),
    T.StructField("taxonomies", T.ArrayType(T.StructType([
        T.StructField("primary", T.BooleanType()),
        T.StructField("code", T.StringType()),
        T.StructField("desc", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("license", T.StringType()),
    ]))),
    T.StructField("addresses", T.ArrayType(T.StructType([
        T.StructField("address_purpose", T.StringType()),
        T.StructField("address_1", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("telephone_number", T.StringType()),
    ]))),
])

REGISTRY_RESPONSES = T.StructType([
    T.StructField("description", T.StringType()),
    T.StructField("skip", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("results", T.ArrayType(REGISTRY_RESULT)),
])

# Bulk registry columns as landed: every column is text.
REGISTRY_ROW_COLUMNS = (
    "npi", "entity_type_code", "org_name", "official_first", "official_middle", "official_last",
    "mail_address_1", "mail_city", "mail_state", "mail_postal_code", "mail_phone",
    *[f"taxonomy_code_{i}" for i in range(1, 16)],
    "taxonomy_group_1", "last_update_date", "release_file",
)
REGISTRY_ROWS = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_ROW_COLUMNS])

# Headers a hand-kept seed list must carry.
SEED_COLUMNS = ("npi_number", "organization_name", "last_updated_nppes", "facility_name", "address",
                "city", "state", "postal_code", "phone", "taxonomy_code", "last_updated")


def read_registry_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bulk registry rows, every column read as text."""
    return read_table(spark, root, "registry_rows", REGISTRY_ROWS)


def read_registry_responses(spark: SparkSession, root: str) -> DataFrame:
    """Landed registry API pages with the explicit response schema."""
    return read_table(spark, root, "registry_responses", REGISTRY_RESPONSES)


def check_columns(df: DataFrame, required, what: str) -> DataFrame:
    """Fail, naming them, when required columns are missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
    return df


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept seed CSV, all text, checked for its 11 headers before any
    row is read."""
    df = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    return check_columns(df, SEED_COLUMNS, "seed list")


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """One table of a table folder as a file stream: new files of the table
    that land in the folder are picked up as they arrive. The folder is
    watched with a glob filter, so a table stored as a single file works too."""
    path = table_path(root, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
