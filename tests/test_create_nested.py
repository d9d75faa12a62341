"""Nested create documents split into entity, link and owned-content rows."""

import json

from pyspark.sql import functions as F

from caregrid.operators import maintenance as M
from caregrid.plans.directory_jobs import load_directory

CHANGE_SCHEMA = ("change_id bigint, entity string, target_id string, op string, seq bigint, "
                 "changed_at timestamp, doc string")


def changes(spark, docs):
    rows = [(i + 1, entity, None, "upsert", i + 1, None, doc if isinstance(doc, str) else json.dumps(doc))
            for i, (entity, doc) in enumerate(docs)]
    return spark.createDataFrame(rows, CHANGE_SCHEMA).withColumn("changed_at", F.current_timestamp())


def test_owned_content_becomes_rows_owned_by_the_new_entity(spark, sf001):
    d = load_directory(spark, sf001)
    # Made-up organisation documents for this test.
    good = {"name": "Cedar Hollow Recovery", "slug": "cedar-hollow-test",
            "reviews": [{"body": "Kind staff", "rating": 5, "reviewerName": "A."},
                        {"body": "Long wait", "rating": 2, "title": "ok"}],
            "stories": [{"title": "Back home", "body": "A year on", "slug": "back-home"}],
            "testimonials": [{"quote": "They listened", "attributionName": "B."}],
            "galleryImageUrls": ["https://img.example/1.jpg", "https://img.example/2.jpg"],
            "heroImageUrl": "https://img.example/hero.jpg",
            "socialMediaProfiles": [{"platform": "video", "url": "https://video.example/cedar"}]}
    bad_rating = {"name": "Birch Lane", "slug": "birch-lane-test", "reviews": [{"body": "x", "rating": 9}]}
    plain = {"name": "Elm Path", "slug": "elm-path-test"}
    result = M.create_nested(d, changes(spark, [("org", good), ("org", bad_rating), ("org", plain)]))

    ents = {r["slug"]: r["id"] for r in result["entities"].collect()}
    assert set(ents) == {"cedar-hollow-test", "elm-path-test"}
    rejected = {r["change_id"]: r["reason"] for r in result["rejected"].collect()}
    assert rejected == {2: "invalid_nested_item"}

    content = result["content"].collect()
    assert {r["owner_id"] for r in content} == {ents["cedar-hollow-test"]}
    by_type = {}
    for r in content:
        by_type.setdefault(r["content_type"], []).append(r)
    assert sorted((r["position"], r["rating"], r["author"]) for r in by_type["review"]) == [(0, 5, "A."), (1, 2, None)]
    assert [(r["title"], r["label"]) for r in by_type["story"]] == [("Back home", "back-home")]
    assert [(r["body"], r["author"]) for r in by_type["testimonial"]] == [("They listened", "B.")]
    assert sorted((r["label"], r["position"], r["url"]) for r in by_type["media"]) == [
        ("gallery", 0, "https://img.example/1.jpg"), ("gallery", 1, "https://img.example/2.jpg"),
        ("hero", 0, "https://img.example/hero.jpg"), ("video", 0, "https://video.example/cedar")]


def test_documents_without_owned_content_give_no_content_rows(spark, sf01):
    from caregrid.sources.tables import read_table
    d = load_directory(spark, sf01)
    result = M.create_nested(d, read_table(spark, sf01, "directory_changes"))
    assert result["content"].count() == 0
    assert result["entities"].count() > 0
