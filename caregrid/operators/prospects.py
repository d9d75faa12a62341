"""Prospect table maintenance: seed loading, inserts, partial updates, paging,
batched delivery, the enrichment backlog and provider clustering."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.functions.columns import blank_to_null, null_tokens_to_null, parse_timestamp_utc, strip
from caregrid.operators.common import checkpointed, first_per_key, with_sequential_ids
from caregrid.session import ship_package
from caregrid.sources.tables import SEED_COLUMNS, check_columns

PROSPECT_COLUMNS = ("id", "npi_number", "organization_name", "address", "city", "state",
                    "postal_code", "phone", "taxonomy_code", "taxonomy_desc", "last_updated",
                    "ingested")

_OPTIONAL_TEXT = ("address", "city", "state", "postal_code", "phone", "taxonomy_code")


def clean_seed(seed: DataFrame) -> DataFrame:
    """Seed rows to prospect fields (without ids), one row per input row kept.

    Missing-value spellings are NULL; rows without NPI or name are dropped and
    both are stripped (a blank value stays ""); optional text is stripped with
    "" becoming NULL; the date parses per row, else NULL.
    """
    check_columns(seed, SEED_COLUMNS, "seed list")
    cleaned = seed.select(*[null_tokens_to_null(F.col(c)).alias(c) for c in SEED_COLUMNS])
    kept = cleaned.filter(F.col("npi_number").isNotNull() & F.col("organization_name").isNotNull())
    return kept.select(
        strip("npi_number").alias("npi_number"),
        strip("organization_name").alias("organization_name"),
        *[blank_to_null(c).alias(c) for c in _OPTIONAL_TEXT],
        F.lit(None).cast("string").alias("taxonomy_desc"),
        parse_timestamp_utc(strip("last_updated")).alias("last_updated"),
        F.lit(False).alias("ingested"),
    )


def pick_seed_prospects(cleaned: DataFrame) -> DataFrame:
    """One row per NPI: latest date (NULL oldest), then the smallest text fields."""
    order = [F.col("last_updated").desc_nulls_last()]
    order += [F.col(c).asc_nulls_first() for c in ("organization_name", *_OPTIONAL_TEXT)]
    return first_per_key(cleaned, ["npi_number"], order)


def with_ids(prospects: DataFrame, start: int = 1) -> DataFrame:
    return with_sequential_ids(prospects, [F.col("npi_number")], start=start).select(*PROSPECT_COLUMNS)


def insert_rows(current: DataFrame, new: DataFrame, key: str = "npi_number",
                id_col: str = "id") -> dict[str, DataFrame]:
    """Append rows whose key is not yet present, with fresh ids above the
    current maximum; rows whose key exists are rejected and change nothing.

    Returns ``table`` (old rows with outcome ``existing``, new ones
    ``inserted``), ``inserted`` and ``rejected``.
    """
    keys = current.select(key).distinct()
    fresh = new.join(keys, key, "left_anti")
    rejected = new.join(keys, key, "left_semi")
    top = current.agg(F.max(id_col)).first()[0]
    start = (top or 0) + 1
    inserted = with_sequential_ids(fresh.drop(id_col) if id_col in fresh.columns else fresh,
                                   [F.col(key)], id_col=id_col, start=start)
    inserted = inserted.withColumn("ingested", F.lit(False))
    cols = current.columns
    table = (current.withColumn("outcome", F.lit("existing"))
             .unionByName(inserted.select(*cols).withColumn("outcome", F.lit("inserted"))))
    return {"table": table, "inserted": inserted.select(*cols), "rejected": rejected}


def patch_rows(table: DataFrame, patches: DataFrame, key: str = "id",
               immutable: Sequence[str] = ("npi_number",), seq: str | None = None) -> dict[str, DataFrame]:
    """Partial updates by key.

    ``patches`` holds the key, a ``_present`` array naming the fields each
    patch sets, and those fields. A named field overwrites (an explicit NULL
    clears), an unnamed one keeps its value. Patches to unknown keys, or that
    would change an immutable field, are rejected whole. Several patches to
    one key fold in ``seq`` order, field by field.
    """
    fields = [c for c in table.columns if c != key and c in patches.columns]
    old = table.select(key, *[F.col(c).alias(f"_old_{c}") for c in immutable if c in table.columns])
    known = patches.join(old, key, "inner")
    unknown = patches.join(table.select(key), key, "left_anti").withColumn("reason", F.lit("unknown_key"))
    clash = F.lit(False)
    for c in immutable:
        if c in patches.columns:
            clash = clash | (F.array_contains("_present", c) & ~F.col(c).eqNullSafe(F.col(f"_old_{c}")))
    immutable_rej = (known.filter(clash).withColumn("reason", F.lit("immutable_field"))
                     .drop(*[f"_old_{c}" for c in immutable]))
    good = known.filter(~clash)
    order = F.col(seq) if seq else F.lit(0)
    folded = good.groupBy(key).agg(*[
        F.max_by(F.struct(F.col(c).alias("v")), F.when(F.array_contains("_present", c), order)).alias(c)
        for c in fields if c not in immutable
    ])
    upd = table.join(folded.select(key, *[F.col(c).alias(f"_p_{c}") for c in folded.columns if c != key]),
                     key, "left")
    out_cols = []
    for c in table.columns:
        if f"_p_{c}" in upd.columns:
            out_cols.append(F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    rejected = unknown.unionByName(immutable_rej.select(*unknown.columns), allowMissingColumns=True)
    return {"table": upd.select(*out_cols), "rejected": rejected}


def search_prospects(df: DataFrame, term: str | None) -> DataFrame:
    """Case-insensitive substring search over name, NPI, city and state."""
    if not term:
        return df
    t = term.lower()
    cond = None
    for c in ("organization_name", "npi_number", "city", "state"):
        m = F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False))
        cond = m if cond is None else (cond | m)
    return df.filter(cond)


def page(df: DataFrame, order: Sequence[str | Column], skip: int, take: int) -> DataFrame:
    """Rows ``skip .. skip+take-1`` in ``order``, with their 0-based ``page_pos``.

    ``skip`` and ``take`` must be non-negative whole numbers. Spark plans the
    sort with a limit as a top-k per partition, so only skip+take rows per
    task reach the final merge.
    """
    for name, v in (("skip", skip), ("take", take)):
        if isinstance(v, bool) or not isinstance(v, int) and not (isinstance(v, float) and v.is_integer()):
            raise ValueError(f"{name} must be a whole number, got {v!r}")
        if v < 0:
            raise ValueError(f"{name} must not be negative, got {v!r}")
    skip, take = int(skip), int(take)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    top = df.orderBy(*cols).limit(skip + take)
    w = Window.orderBy(*cols)
    return (top.withColumn("_pos", F.row_number().over(w) - 1)
            .filter(F.col("_pos") >= skip)
            .withColumn("page_pos", (F.col("_pos") - skip).cast("int")).drop("_pos"))


def page_after(df: DataFrame, cursor_id: int | None, skip: int, take: int,
               search: str | None = None, key: str = "id") -> DataFrame:
    """Cursor paging: rows after an exclusive cursor, optional search, then
    offset and limit in key order."""
    rows = df if cursor_id is None else df.filter(F.col(key) > F.lit(cursor_id))
    return page(search_prospects(rows, search), [key], skip, take)


# ---------------------------------------------------------------- delivery

RECEIPT_SCHEMA = T.StructType([
    T.StructField("batch_key", T.StringType()),
    T.StructField("first_id", T.LongType()),
    T.StructField("last_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("error", T.StringType()),
])


def batch_key(ids: Sequence[int]) -> str:
    """Idempotency key of a batch: a digest of its sorted row ids."""
    return hashlib.sha256(",".join(str(i) for i in sorted(ids)).encode()).hexdigest()[:32]


def write_batches(df: DataFrame, send: Callable[[str, list[dict]], None], size: int = 100,
                  key: str = "id") -> DataFrame:
    """Deliver rows in batches of ``size`` and return one receipt per batch.

    Rows are numbered consecutively in ``key`` order (without gathering them
    in one task) and batch ``b`` holds numbers ``b*size+1 .. (b+1)*size``, so
    every batch is full except the last and groups never exceed ``size``
    rows. ``send(batch_key, records)`` is called once per batch; it must be
    idempotent on ``batch_key`` because Spark may rerun a task. A failed batch
    is recorded and delivery continues. Materialise the receipts once.
    """
    spark = df.sparkSession
    ship_package(spark)
    numbered = with_sequential_ids(df, [F.col(key)], id_col="_seq")
    batched = numbered.withColumn("_batch", F.floor((F.col("_seq") - 1) / size).cast("bigint")).drop("_seq")

    def deliver(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(key)
        ids = [int(i) for i in batch[key]]
        bk = batch_key(ids)
        records = json.loads(batch.drop(columns=["_batch"]).to_json(orient="records", date_format="iso"))
        try:
            send(bk, records)
            ok, err = True, None
        except Exception as exc:
            ok, err = False, f"{type(exc).__name__}: {exc}"
        return pd.DataFrame([{"batch_key": bk, "first_id": min(ids), "last_id": max(ids),
                              "n_rows": len(ids), "ok": ok, "error": err}])

    return batched.groupBy("_batch").applyInPandas(deliver, RECEIPT_SCHEMA)


def json_drop_sender(folder: str) -> Callable[[str, list[dict]], None]:
    """A sender that lands each batch as one JSON request body in ``folder``,
    named by its batch key, so a retried batch replaces its own file."""
    def send(key: str, records: list[dict]) -> None:
        import os
        os.makedirs(folder, exist_ok=True)
        tmp = f"{folder}/.{key}.tmp"
        with open(tmp, "w", encoding="utf-8") as fh:
            json.dump({"data": records}, fh)
        os.replace(tmp, f"{folder}/{key}.json")
    return send


# ---------------------------------------------------------------- backlog and clusters

def awaiting_enrichment(prospects: DataFrame, orgs: DataFrame, passed: DataFrame) -> DataFrame:
    """Prospects with no directory organisation and no passing confirmation,
    with the backlog size of their state (NULL state its own group)."""
    rest = (prospects.join(orgs.select(F.col("npi_number")).distinct(), "npi_number", "left_anti")
            .join(passed.select(F.col("npi").alias("npi_number")).distinct(), "npi_number", "left_anti"))
    per_state = rest.groupBy("state").agg(F.count(F.lit(1)).alias("state_backlog"))
    per_state = per_state.withColumnRenamed("state", "_state")
    return (rest.join(per_state, rest["state"].eqNullSafe(per_state["_state"]), "left")
            .select("npi_number", "organization_name", "state", "state_backlog"))


def cluster_by_shared_keys(nodes: DataFrame, node_col: str, keys: DataFrame,
                           max_rounds: int | None = None) -> DataFrame:
    """Connected components of nodes that share a key, transitively.

    ``keys`` has one row per (node, key). Each round every key takes the
    smallest label among its members and every node the smallest label among
    its keys; no pair of members is ever emitted, so a key shared by a large
    share of the nodes costs one aggregate, not a quadratic fan-out. Each node
    then also takes its label's own label (pointer jumping), so a long chain
    of shared keys converges in about log(length) rounds. A label is always a
    node of the same component, so the result is exact. Rounds run until no
    label changes (or ``max_rounds``, for callers that want a bound); each
    round's labels are checkpointed to keep the plan short. Returns
    ``node_col`` and ``label`` (the smallest node id of its component).
    """
    labels = nodes.select(F.col(node_col), F.col(node_col).alias("label")).distinct()
    member = keys.select(F.col(node_col), F.col("key")).distinct()
    member = checkpointed(member)
    labels = checkpointed(labels)
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        key_min = (member.join(labels, node_col).groupBy("key").agg(F.min("label").alias("klabel")))
        node_min = (member.join(key_min, "key").groupBy(node_col).agg(F.min("klabel").alias("nlabel")))
        step = (labels.join(node_min, node_col, "left")
                .select(node_col, F.least(F.col("label"), F.coalesce("nlabel", "label")).alias("label")))
        step = checkpointed(step)
        parent = step.select(F.col(node_col).alias("label"), F.col("label").alias("_plabel"))
        new = checkpointed(step.join(parent, "label", "left")
                           .select(node_col, F.least(F.col("label"), F.coalesce("_plabel", "label")).alias("label")))
        changed = new.join(labels.withColumnRenamed("label", "_old"), node_col).filter(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels
