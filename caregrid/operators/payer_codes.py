"""The payer-code list: adding landed insurance providers to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caregrid.operators.common import checkpointed, with_sequential_ids

_COLUMNS = ("id", "payer_code", "payer_name", "type", "eligibility")


def insert_payer_codes(rows: DataFrame) -> dict[str, DataFrame]:
    """Add new insurance providers to the list they landed beside.

    A row with an id, a code and a name belongs to the list, the smallest ``row_id`` per code; every other row is new.
    A new row enters if it has a code and a name and is the first of a code that the list lacks. It gets an id above
    every id in the input. Codes compare exactly. Returns ``table`` (with ``outcome``: existing or inserted) and
    ``rejected`` (with ``reason``: missing_payer_code, missing_payer_name or payer_code_taken).

    One aggregate per code chooses the row, so a code that landed very often is combined before the shuffle.
    """
    usable = F.col("payer_code").isNotNull() & F.col("payer_name").isNotNull()
    listed = usable & F.col("id").isNotNull()
    first = rows.filter(usable).groupBy("payer_code").agg(
        F.min(F.when(listed, F.col("row_id"))).alias("_listed"), F.min("row_id").alias("_first"))
    chosen = first.select(F.coalesce("_listed", "_first").alias("row_id"),
                          F.when(F.col("_listed").isNotNull(), "existing").otherwise("inserted").alias("outcome"))
    judged = checkpointed(rows.select("row_id", *_COLUMNS).join(chosen, "row_id", "left"))
    top = judged.agg(F.max("id")).first()[0] or 0
    inserted = with_sequential_ids(judged.filter(F.col("outcome") == "inserted").drop("id"), [F.col("row_id")],
                                   start=top + 1)
    table = judged.filter(F.col("outcome") == "existing").select(*_COLUMNS, "outcome").unionByName(
        inserted.select(*_COLUMNS, "outcome"))
    reason = (F.when(F.col("payer_code").isNull(), "missing_payer_code")
              .when(F.col("payer_name").isNull(), "missing_payer_name").otherwise("payer_code_taken"))
    rejected = judged.filter(F.col("outcome").isNull()).select("row_id", *_COLUMNS, reason.alias("reason"))
    return {"table": table, "rejected": rejected}
