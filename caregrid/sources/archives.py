"""Reading registry rows straight out of monthly release archives (ZIP files
holding the release CSV and documentation)."""

from __future__ import annotations

import io
import re
import zipfile

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from caregrid.session import ship_package
from caregrid.sources.releases import RELEASE_HEADERS, release_columns
from caregrid.sources.tables import REGISTRY_ROW_COLUMNS

# The data member of a release archive, compared without regard to case.
DATA_MEMBER = re.compile(r"^npidata_pfile_\d{8}-\d{8}\.csv$", re.IGNORECASE)

# Rows per Arrow batch handed back to Spark while a member is streamed.
CHUNK_ROWS = 100_000


def data_member(names: list[str]) -> str:
    """The first member whose base name is a release data file; an archive
    without one is an error."""
    for name in names:
        if DATA_MEMBER.match(name.rsplit("/", 1)[-1]):
            return name
    raise ValueError(f"no npidata_pfile_<start>-<end>.csv member among {names[:20]}")


def _open(path: str):
    from pyarrow import fs
    filesystem, inner = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    return filesystem.open_input_file(inner)


def read_registry_archives(paths: DataFrame) -> DataFrame:
    """Registry rows of every archive listed in ``paths`` (column ``path``).

    Each archive is one unit of work: its data member cannot be split, so the
    archives are spread over tasks and each task streams its member in
    chunks of ``CHUNK_ROWS`` rows as Arrow batches, never holding a whole
    file. Every column is text, bound by its published header; a blank cell is NULL,
    and a missing header is an error. Adds ``archive`` and ``member``.
    """
    ship_package(paths.sparkSession)
    cols, headers = list(REGISTRY_ROW_COLUMNS), set(RELEASE_HEADERS.values())
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols]
                          + [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType())])
    arrow_schema = pa.schema([(c, pa.string()) for c in cols] + [("archive", pa.string()), ("member", pa.string())])

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                with _open(path) as raw, zipfile.ZipFile(raw) as zf:
                    member = data_member(zf.namelist())
                    with zf.open(member) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8", newline="")
                        for chunk in pd.read_csv(text, dtype=str, keep_default_na=False, na_values=[""],
                                                 usecols=lambda header: header in headers, chunksize=CHUNK_ROWS):
                            found = release_columns(chunk.columns, f"{path}: {member}")
                            out = chunk.rename(columns={header: column for column, header in found.items()})
                            out = out.reindex(columns=cols).astype(object)
                            out = out.where(out.notna(), None)
                            out["release_file"] = member.rsplit("/", 1)[-1]
                            out["archive"] = path
                            out["member"] = member
                            yield pa.RecordBatch.from_pandas(out, schema=arrow_schema, preserve_index=False)

    n = max(1, paths.select("path").distinct().count())
    return paths.select("path").distinct().repartition(n, "path").mapInArrow(read, schema)
