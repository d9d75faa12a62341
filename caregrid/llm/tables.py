"""Saving intermediate tables, and reading sorted rows group by group."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caregrid.session import run_dir, ship_package


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame, name: str, drop_shuffles: bool = False) -> DataFrame:
    """Write a table under the shared folder and read it back.

    Costly steps run once however often their rows are used, and an executor that is lost later
    takes nothing with it. With ``drop_shuffles`` the shuffle files that the table took go at once, not
    when the driver next collects its garbage.
    """
    spark = df.sparkSession
    ship_package(spark)
    path, before = run_dir(spark, name), spark.conf.get(_CLEANUP, None)
    if drop_shuffles:
        spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if drop_shuffles and before is None:
            spark.conf.unset(_CLEANUP)
        elif drop_shuffles:
            spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches of rows that come sorted by ``keys`` so that no group is cut.

    Yields tables of one or more whole groups and the bounds of the groups in them.
    """
    held: list[pa.RecordBatch] = []
    last = None

    def edges(table: pa.RecordBatch | pa.Table) -> np.ndarray:
        new = np.zeros(max(table.num_rows - 1, 0), bool)
        for key in keys:
            values = table.column(key).to_numpy(**({} if isinstance(table, pa.Table) else {"zero_copy_only": False}))
            new |= values[1:] != values[:-1]
        return np.flatnonzero(new) + 1

    def table_of(parts: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(parts).combine_chunks()
        return table, np.concatenate(([0], edges(table), [table.num_rows]))

    for batch in batches:
        if not batch.num_rows:
            continue
        first, final = ([batch.column(key)[i].as_py() for key in keys] for i in (0, batch.num_rows - 1))
        if held and first != last:
            yield table_of(held)
            held = []
        cuts = edges(batch)
        if len(cuts):
            yield table_of([*held, batch.slice(0, int(cuts[-1]))])
            held = [batch.slice(int(cuts[-1]))]
        else:
            held.append(batch)
        last = final
    if held:
        yield table_of(held)
