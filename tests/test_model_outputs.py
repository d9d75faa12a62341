"""Citation insertion, investigation typing and batch inference on rows built
here. The answers below are made up for the test."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from caregrid.operators import model_outputs as MO

GROUNDED = ("text string, supports array<struct<end_index:int,chunk_indices:array<int>>>, "
            "chunks array<struct<uri:string>>")


def test_links_are_inserted_at_their_offsets(spark):
    cases = [
        ("Alpha beta. Gamma.", [(5, [0]), (11, [1, 0]), (18, [5])], ["u0", "u1"],
         "Alpha[1](u0) beta.[2](u1), [1](u0) Gamma."),
        ("Same spot", [(4, [0]), (4, [1])], ["a", "b"], "Same[2](b)[1](a) spot"),
        ("Ünïcödé text", [(3, [0])], ["x"], "Ünï[1](x)cödé text"),
        ("", [], [], ""),
        ("", [(0, [0])], ["z"], "[1](z)"),
        ("past end", [(100, [0]), (8, [1])], ["z", "y"], "past end[2](y)[1](z)"),
        ("before", [(-3, [0])], ["z"], "[1](z)before"),
        ("two\nlines", [(4, [0])], ["z"], "two\n[1](z)lines"),
        (None, [(1, [0])], ["z"], None),
    ]
    rows = [(t, [{"end_index": e, "chunk_indices": idx} for e, idx in s], [{"uri": u} for u in c])
            for t, s, c, _ in cases]
    df = spark.createDataFrame(rows, GROUNDED)
    got = [r[0] for r in df.select(MO.cite_sources(F.col("text"), F.col("supports"), F.col("chunks"))).collect()]
    assert got == [want for *_, want in cases]


def test_investigations_take_the_first_function_call(spark):
    args = json.dumps({"official_url": "https://x.example/", "confidence_score": 7,
                       "google_maps_info": {"place_id": "", "maps_url": None}})
    schema = "id int, parts array<struct<function_call:struct<name:string,args:string>>>"
    rows = [(1, [{"function_call": None}, {"function_call": {"name": "rehab_investigation_result", "args": args}}]),
            (2, [{"function_call": {"name": "other", "args": "{}"}},
                 {"function_call": {"name": "rehab_investigation_result", "args": args}}]),
            (3, [{"function_call": {"name": "rehab_investigation_result", "args": "{}"}}]),
            (4, [])]
    out = {r.id: r.investigation for r in MO.normalize_investigations(spark.createDataFrame(rows, schema)).collect()}
    assert out[1].official_url == "https://x.example/" and out[1].confidence_score == 7
    assert out[1].google_maps_info is None and out[1].official_name == "" and out[1].other_important_urls == []
    assert out[2] is None and out[4] is None
    assert (out[3].confidence_score, out[3].notes) == (0, "")


def test_inference_asks_once_per_prompt_and_types_answers(spark):
    def model(prompt):
        if "boom" in prompt:
            raise RuntimeError("model failed")
        if "broken" in prompt:
            return "{not json"
        return json.dumps({"label": prompt.upper(), "score": len(prompt)})

    schema = T.StructType([T.StructField("label", T.StringType(), False), T.StructField("score", T.IntegerType())])
    df = spark.createDataFrame([("a",), ("a",), ("boom",), ("broken",), (None,)], "name string")
    out = MO.infer_structured(df, F.concat(F.lit("name: "), F.col("name")), model, schema).collect()
    by = {}
    for r in out:
        by.setdefault(r.name, []).append(r)
    assert [r.result.label for r in by["a"]] == ["NAME: A", "NAME: A"]
    assert by["boom"][0].error.startswith("RuntimeError") and by["broken"][0].error == "bad_json"
    assert by[None][0].result is None
