"""From raw documents to packed training sequences, stage by stage.

Each stage takes a session, the documents that the one before kept and the table folder, and
returns documents with the columns they came with; the last returns packed pieces. Every stage's
result is written and read again, so a stage runs once and a lost executor costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregrid.llm.jaccard import near_duplicates
from caregrid.llm.languages import identify_languages, learn_languages
from caregrid.llm.mixing import mix_sources, repeat_documents
from caregrid.llm.packing import pack_documents
from caregrid.llm.queries import tokenizer_file
from caregrid.llm.tables import saved
from caregrid.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those mostly in a script that no learned language uses."""
    whole = F.struct(*[F.col(name) for name in docs.columns]).alias("doc")
    labelled = identify_languages(docs, learn_languages(docs), whole)
    length = lambda spans: F.aggregate(spans, F.lit(0), lambda sum_, x: sum_ + x["end"] - x["start"])
    unknown = length(F.filter("spans", lambda x: x["lang"] == "und"))
    return labelled.where((F.col("lang_pred") != "und") & (2 * unknown <= length(F.col("spans")))).select("doc.*")


def row_key(doc_id: Column | str, text_hash: Column | str) -> Column:
    """One value, never null, for a document's id and text."""
    return F.concat_ws(":", F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit("")), text_hash)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat both id and text are one document.
    """
    found = saved(near_duplicates(docs).where("links > 0").select("doc_id", "text_hash", "class_key"), "duplicates")
    kept = (found.groupBy(F.col("class_key").alias("key"))
            .agg(F.min(F.struct("doc_id", "text_hash")).alias("kept")))
    dropped = (found.join(kept, F.col("class_key") == F.col("key"))
               .where(~F.struct("doc_id", "text_hash").eqNullSafe(F.col("kept")))
               .select(row_key("doc_id", "text_hash").alias("row")).distinct())
    keyed = docs.select(F.struct("*").alias("doc"), row_key(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("row"))
    # One shuffle of the texts serves both the join and the numbering, at every size.
    left = keyed.join(dropped.hint("merge"), "row", "left_anti")
    return (left.withColumn("copy", F.row_number().over(Window.partitionBy("row").orderBy("row")))
            .where("copy = 1").select("doc.*"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents so that sources weigh 1, 2 and 3 in turn."""
    return repeat_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 token ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("source mixture", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the folder's ``documents`` table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "pipeline")
    return docs
