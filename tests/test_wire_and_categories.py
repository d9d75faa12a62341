"""Request bodies and URL categories on small rows that the tests make up."""

import json

from pyspark.sql import functions as F

from caregrid.operators import maintenance as M
from caregrid.operators import web as W


def test_payloads_keep_every_set_field_and_refuse_wrong_types(spark):
    docs = [{"name": "A", "legalName": "A Inc.", "yearFounded": 1999.0, "description": None}, {"yearFounded": 1999.5},
            {"isNonProfit": "perhaps", "name": "B"}, {}, {"amenities": {"connect": [{"id": 1}]}, "latitude": 1.5}]
    rows = [(i, "org", None, "upsert", i, json.dumps(d)) for i, d in enumerate(docs)]
    changes = spark.createDataFrame(rows, "change_id bigint, entity string, target_id string, op string, seq bigint, doc string")
    got = {r.change_id: r for r in M.to_wire_payload(M.parse_changes(changes)).collect()}
    for i in (0, 3, 4):
        assert json.loads(got[i].payload) == docs[i] and got[i].bad_fields == []
    assert "1999.0" not in got[0].payload
    assert (got[1].payload, got[1].bad_fields) == (None, ["yearFounded"])
    assert (got[2].payload, got[2].bad_fields) == (None, ["isNonProfit"])


def test_urls_are_labelled_by_the_longest_rule_inside_segments(spark):
    want = {"https://a.example/our-programs/detox-center": ("PROGRAMS_CARE", "programs"),
            "https://a.example/x/verify-insurance": ("ADMISSIONS_FINANCIAL", "insurance"),
            "https://a.example/meet-our-team/programs": ("ORG_INFO", "staff and leadership"),
            "https://a.example/ABOUT": ("ORG_INFO", "about the organisation")}
    urls = [*want, "https://a.example/aboutness", "https://a.example/", "https://a.example", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string").withColumn("origin", F.lit("o"))
    got = W.categorize_urls(df, W.keyword_rules(spark)).collect()
    assert {r.url: (r.bucket, r.note) for r in got} == want and len(got) == len(want)
