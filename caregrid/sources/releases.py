"""Bulk registry release files, read by their published column headers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.sources.tables import REGISTRY_ROW_COLUMNS

# Published headers of the registry columns.
RELEASE_HEADERS = {
    "npi": "NPI",
    "entity_type_code": "Entity Type Code",
    "org_name": "Provider Organization Name (Legal Business Name)",
    "official_first": "Authorized Official First Name",
    "official_middle": "Authorized Official Middle Name",
    "official_last": "Authorized Official Last Name",
    "mail_address_1": "Provider First Line Business Mailing Address",
    "mail_city": "Provider Business Mailing Address City Name",
    "mail_state": "Provider Business Mailing Address State Name",
    "mail_postal_code": "Provider Business Mailing Address Postal Code",
    "mail_phone": "Provider Business Mailing Address Telephone Number",
    **{f"taxonomy_code_{i}": f"Healthcare Provider Taxonomy Code_{i}" for i in range(1, 16)},
    "taxonomy_group_1": "Healthcare Provider Taxonomy Group_1",
    "last_update_date": "Last Update Date",
}
# Releases may have fewer taxonomy slots.
OPTIONAL = {f"taxonomy_code_{i}" for i in range(2, 16)}


def release_columns(headers: Sequence[str], file: str) -> dict[str, str | None]:
    """The header of each registry column in a file, None for a slot that it lacks; fails if another is missing."""
    missing = [header for column, header in RELEASE_HEADERS.items() if header not in headers and column not in OPTIONAL]
    if missing:
        raise ValueError(f"{file} has no column {', '.join(missing)}")
    return {column: header if header in headers else None for column, header in RELEASE_HEADERS.items()}


def read_registry_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Rows of release files in the registry table's columns, every value as text, with the ``release_file``'s name.

    Columns are found by each file's own header, in any order, and others are ignored. All headers are checked
    before any row is read. A record is one line, so large files are split over tasks. Empty fields are null.
    """
    reader = (spark.read.option("escape", '"').option("header", True).option("lineSep", "\n")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    alike: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file in sorted(spark.read.text(path).inputFiles()):
        # Reads the first lines only.
        alike[tuple(reader.csv(file).columns)].append(file)
    found = {headers: release_columns(headers, files[0]) for headers, files in alike.items()}
    rows = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_ROW_COLUMNS]))
    for headers, columns in found.items():
        table = reader.schema(T.StructType([T.StructField(h, T.StringType()) for h in headers])).csv(alike[headers])
        rows = rows.union(table.select(
            *[F.nullif(F.col(f"`{header}`"), F.lit("")).alias(column) if header else F.lit(None).cast("string").alias(column)
              for column, header in columns.items()], F.col("_metadata.file_name").alias("release_file")))
    return rows
