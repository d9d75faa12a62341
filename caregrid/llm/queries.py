"""Jobs over a table folder: each reads its whole table and returns one row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.llm import (classlm, jaccard, languages, matrices, mixing, neighbours, packing, products,
                          reputation, warc)
from caregrid.session import run_dir
from caregrid.sources.tables import table_path

#: Urls that are allowed or blocked whatever their host's reputation.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file() -> str:
    """The tokenizer that the jobs use, from the folder in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id; a null id is in none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(-1))


def token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed matrices of 64 rows of 2,048 token ids."""
    return matrices.token_matrices(_table(spark, folder, "documents"), tokenizer_file())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the four folds that aren't held out."""
    docs = _table(spark, folder, "documents")
    held_out = (_fold(5) == 0).alias("held_out")
    model = languages.learn_languages(docs.where(~held_out))
    return (languages.identify_languages(docs, model, "doc_id", held_out)
            .select("doc_id", "held_out", "lang_pred", "score", F.size("spans").alias("n_spans")))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, learned from the six folds that aren't held out."""
    docs = _table(spark, folder, "documents")
    held_out = (_fold(7) == 2).alias("held_out")
    model = classlm.learn_classes(docs.where(~held_out))
    return (classlm.score_texts(docs, model, "doc_id", held_out)
            .withColumn("train_tokens", F.lit(model.tokens).cast("long")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate class and number of links, at five words and 0.8."""
    return jaccard.near_duplicates(_table(spark, folder, "documents")).drop("text_hash", "class_key")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document goes in sequences of 2,048 token ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mixture takes from every document, its sources weighing 1, 2 and 3 in turn."""
    mixture = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixture.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's url, by rules and by how many of its host's pages are junk."""
    pages = _table(spark, folder, "pages")
    reputations = reputation.host_reputations(reputation.page_outcomes(pages))
    return reputation.filter_urls(pages, URL_RULES, reputations)


def _number(digits: Column) -> Column:
    return F.when(digits != "", digits).cast("long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, then list the records that are read back from them."""
    path = run_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    page = r"^<urn:page:(-?\d+)>$"
    records = warc.read_archives(spark, path, with_payload=False).where("gap is null")
    return records.select(
        _number(F.regexp_extract("record_id", page, 1)).alias("page_id"),
        "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"),
        _number(F.regexp_extract("refers_to", page, 1)).alias("refers_to"))


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors by cosine for every 50th id."""
    return neighbours.nearest_vectors(_embeddings(spark, folder), F.col("vec_id") % 50 == 0)


def top_product_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products with other vectors for every 50th id, on components as whole 256ths."""
    whole = F.transform("vector", lambda x: F.floor(x.cast("double") * 256))
    vectors = _embeddings(spark, folder)
    return products.top_products(vectors.where(neighbours.is_complete(F.col("vector"))).withColumn("vector", whole),
                                 F.col("vec_id") % 50 == 0)
