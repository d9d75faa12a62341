"""Working with model answers as data: batch inference through a supplied
model, typing of grounded investigation answers, and citation insertion.

The model itself is never part of this package: ``infer_structured`` takes
any picklable callable, calls it once per distinct prompt inside Spark tasks
(Arrow batches through ``mapInPandas``) and materialises the answers once,
so task retries and later actions never call the model again.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.operators.common import checkpointed
from caregrid.session import ship_package

# Name of the function a grounded investigation answer calls with its result.
INVESTIGATION_FUNCTION = "rehab_investigation_result"

INVESTIGATION_ARGS = T.StructType([
    T.StructField("official_name", T.StringType()),
    T.StructField("official_url", T.StringType()),
    T.StructField("organization_description", T.StringType()),
    T.StructField("other_important_urls", T.ArrayType(T.StringType())),
    T.StructField("confidence_score", T.StringType()),
    T.StructField("notes", T.StringType()),
    T.StructField("google_maps_info", T.StructType([
        T.StructField("place_id", T.StringType()),
        T.StructField("maps_url", T.StringType()),
        T.StructField("verified_address", T.StringType()),
        T.StructField("verified_phone", T.StringType()),
    ])),
])


SUPPORTS = "array<struct<end_index:int,chunk_indices:array<int>>>"


def cite_sources(text: Column, supports: Column, chunks: Column) -> Column:
    """Insert numbered source links into ``text``.

    Every support (``end_index``, ``chunk_indices``) puts ``[i+1](uri)`` links, joined by ", ", at its
    end offset in characters; offsets outside the text count as its start or end. Of supports at the
    same offset the later one reads first. Chunk indices past the chunk list and chunks without a uri
    are left out. The text is split into characters once; what lies between two offsets is a slice.
    """
    letters = F.when(F.length(text) > 0, F.regexp_extract_all(text, F.lit(r"(?s)."), 0)).otherwise(F.array().cast("array<string>"))

    def cut(support: Column) -> Column:
        numbered = F.transform(support["chunk_indices"], lambda i: F.concat(
            F.lit("["), (i + 1).cast("string"), F.lit("]("), F.when(i >= 0, F.get(chunks, i)["uri"]), F.lit(")")))
        return F.array_join(F.array_compact(F.coalesce(numbered, F.array().cast("array<string>"))), ", ")

    marks = F.array_sort(F.transform(F.coalesce(supports, F.array().cast(SUPPORTS)), lambda s, i: F.struct(
        F.greatest(F.coalesce(s["end_index"], F.lit(0)), F.lit(0)).alias("end"), (-i).alias("order"), cut(s).alias("links"))))

    def pieces(marks: Column, letters: Column) -> Column:
        def piece(mark: Column, i: Column) -> Column:
            start = F.when(i > 0, F.get(marks, i - 1)["end"]).otherwise(F.lit(0))
            return F.concat(F.array_join(F.slice(letters, start + 1, mark["end"] - start), ""), mark["links"])
        last = F.coalesce(F.get(marks, F.size(marks) - 1)["end"], F.lit(0))
        rest = F.array_join(F.slice(letters, last + 1, F.greatest(F.size(letters) - last, F.lit(0))), "")
        return F.concat(F.array_join(F.transform(marks, piece), ""), rest)

    # A list of one item binds both, so that they are computed once and not again for every piece.
    bound = F.array(F.struct(marks.alias("marks"), letters.alias("letters")))
    return F.when(text.isNotNull(), F.transform(bound, lambda x: pieces(x["marks"], x["letters"]))[0])


def normalize_investigations(responses: DataFrame) -> DataFrame:
    """Investigation records from grounded answers.

    The first response part holding a function call decides: if it is not
    the result function the record is NULL; otherwise its arguments are
    parsed, missing name, description and notes become "", URLs [], the
    score 0 (whole numbers only), and map details with no value become NULL.
    """
    call = F.get(F.filter("parts", lambda p: p["function_call"].isNotNull()), 0)["function_call"]
    args = F.from_json(call["args"], INVESTIGATION_ARGS)
    maps = args["google_maps_info"]
    maps_empty = F.coalesce(*[F.nullif(maps[f], F.lit("")) for f in
                              ("place_id", "maps_url", "verified_address", "verified_phone")]).isNull()
    record = F.struct(
        F.coalesce(args["official_name"], F.lit("")).alias("official_name"),
        args["official_url"].alias("official_url"),
        F.coalesce(args["organization_description"], F.lit("")).alias("organization_description"),
        F.coalesce(args["other_important_urls"], F.array().cast("array<string>")).alias("other_important_urls"),
        F.coalesce(args["confidence_score"].try_cast("int"), F.lit(0)).alias("confidence_score"),
        F.coalesce(args["notes"], F.lit("")).alias("notes"),
        F.when(~maps_empty, maps).alias("google_maps_info"))
    return responses.select(
        *[c for c in responses.columns if c not in ("parts",)],
        F.when(call["name"] == INVESTIGATION_FUNCTION, record).alias("investigation"))


ANSWER_SCHEMA = T.StructType([
    T.StructField("prompt", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("error", T.StringType()),
])


def infer_structured(df: DataFrame, prompt: Column, model: Callable[[str], str],
                     schema: T.StructType) -> DataFrame:
    """Render a prompt per row, ask ``model`` once per distinct prompt and
    type each answer against ``schema``.

    Adds ``prompt``, ``answer``, ``result`` (the typed answer) and ``error``
    (the model's exception, ``bad_json`` or ``missing:<field>`` for absent
    non-nullable fields), keeping every input row.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = df.withColumn("prompt", prompt)
    prompts = rows.select("prompt").filter(F.col("prompt").isNotNull()).distinct()

    def call(frames):
        for frame in frames:
            answers, errors = [], []
            for p in frame["prompt"]:
                try:
                    answers.append(model(p))
                    errors.append(None)
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"prompt": frame["prompt"], "answer": answers, "error": errors})

    answered = checkpointed(prompts.mapInPandas(call, ANSWER_SCHEMA))
    parsed = F.try_parse_json("answer")
    is_obj = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    required = [f.name for f in schema.fields if not f.nullable]
    missing = [F.when(F.try_variant_get(parsed, f"$.{name}", "variant").isNull(), F.lit(f"missing:{name}"))
               for name in required]
    error = F.coalesce(F.col("error"), F.when(F.col("answer").isNotNull() & ~is_obj, F.lit("bad_json")), *missing)
    typed = answered.select("prompt", "answer",
                            F.when(is_obj, F.from_json("answer", schema)).alias("result"),
                            error.alias("error"))
    return rows.join(typed, "prompt", "left")
