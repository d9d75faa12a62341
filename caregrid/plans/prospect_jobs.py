"""Prospect jobs: the seed load, inserts, cursor paging, batched delivery and
provider clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.functions.columns import strip
from caregrid.operators import prospects as P
from caregrid.operators import registry as R
from caregrid.sources.sinks import RunOutputs
from caregrid.sources.tables import read_registry_rows, read_table


def seed_prospects(spark: SparkSession, root: str) -> DataFrame:
    """The seed list as prospects with ids, without writing anything."""
    return P.with_ids(P.pick_seed_prospects(P.clean_seed(read_table(spark, root, "seed_rows"))))


def load_seed_prospects(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Load the hand-kept seed list into a prospect table, one row per NPI.

    The headers are checked before any row is read; the prospect table is
    written and returned as written.
    """
    seed = read_table(spark, root, "seed_rows")
    P.clean_seed(seed)
    out = outputs or RunOutputs(spark, "load_seed_prospects")
    out.write("prospects", P.with_ids(P.pick_seed_prospects(P.clean_seed(seed))))
    return out.read("prospects")


def insert_prospects(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Add bulk-ingest prospects to the seed prospect table.

    NPIs already present are rejected to a side table; new ones get ids above
    the current maximum. The new table goes to a new location.
    """
    out = outputs or RunOutputs(spark, "insert_prospects")
    out.write("current", seed_prospects(spark, root))
    current = out.read("current")
    new = R.csv_prospects(read_registry_rows(spark, root))["chosen"].select(
        *[c for c in P.PROSPECT_COLUMNS if c != "id"])
    result = P.insert_rows(current, new)
    out.write("table", result["table"])
    out.write("rejected", result["rejected"])
    return out.read("table").select("id", "npi_number", "organization_name", "ingested", "outcome")


def page_after(spark: SparkSession, root: str) -> DataFrame:
    """Cursor paging over seed prospects, three cases: after the 10th smallest
    id (25 rows), after the largest id (10 rows), and a search for "health"
    without a cursor (skip 2, take 5)."""
    prospects = seed_prospects(spark, root).cache()
    ids = [r[0] for r in prospects.select("id").orderBy("id").limit(10).collect()]
    tenth = ids[9] if len(ids) >= 10 else None
    largest = prospects.agg(F.max("id")).first()[0]
    cases = [
        ("after_10th", P.page_after(prospects, tenth, 0, 25) if tenth is not None
         else prospects.limit(0).withColumn("page_pos", F.lit(0))),
        ("after_largest", P.page_after(prospects, largest, 0, 10)),
        ("search_health", P.page_after(prospects, None, 2, 5, search="health")),
    ]
    frames = [df.select(F.lit(name).alias("case_name"), F.col("page_pos").cast("int"), "id")
              for name, df in cases]
    return R.union_providers(*frames)


def deliver_prospect_batches(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Send bulk-ingest prospects to the directory's drop folder in batches of
    100, as JSON request bodies, and return one receipt per batch."""
    out = outputs or RunOutputs(spark, "deliver_prospect_batches")
    chosen = R.csv_prospects(read_registry_rows(spark, root))["chosen"]
    out.write("prospects", P.with_ids(chosen))
    receipts = P.write_batches(out.read("prospects"), P.json_drop_sender(f"{out.root}/requests"), 100)
    out.write("receipts", receipts)
    return out.read("receipts")


def provider_keys(prospects: DataFrame) -> DataFrame:
    """Linking keys per prospect: its phone digits when at least 10 long, and
    its normalised address with the first five postal characters."""
    digits = F.regexp_replace("phone", r"[^0-9]", "")
    addr = strip(F.regexp_replace(F.lower("address"), r"(?U)\s+", " "))
    phone_key = F.when(F.length(digits) >= 10, F.concat(F.lit("p:"), digits))
    addr_key = F.when((addr != "") & F.col("postal_code").isNotNull() & (F.length("postal_code") >= 5),
                      F.concat(F.lit("a:"), F.substring("postal_code", 1, 5), F.lit("|"), addr))
    keys = prospects.select("npi_number", F.explode(F.array_compact(F.array(phone_key, addr_key))).alias("key"))
    return keys


def provider_entity_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Cluster bulk-ingest prospects that share a phone or a mailing address.

    Clusters are the connected components of the shared keys; ``cluster_id``
    is the smallest NPI in the cluster and ``cluster_size`` its member count.
    """
    prospects = R.csv_prospects(read_registry_rows(spark, root))["chosen"].select(
        "npi_number", "phone", "address", "postal_code")
    labels = P.cluster_by_shared_keys(prospects, "npi_number", provider_keys(prospects))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("npi_number", F.col("label").alias("cluster_id"), "cluster_size"))
