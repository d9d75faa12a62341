"""Nested documents against a plain replay, one by one, and enrichment documents by their outcomes."""

import json

from pyspark.sql import functions as F

from caregrid.operators.documents import apply_documents, provided
from caregrid.operators.search import Directory
from caregrid.plans.directory_jobs import load_directory
from caregrid.sources.sinks import RunOutputs


def summary(rows):
    return {(r.entity, r.id): (r.created, r.name, r.parent_slug, r.year_founded, r.beds_total, r.typical_stay_days,
                               [tuple(x) for x in r.terms], [tuple(x) for x in r.content], r.campus_slugs) for r in rows}


def written(spark, result):
    out = RunOutputs(spark, "documents")
    for name, table in result.items():
        out.write(name, table)
    return out


# Made-up documents that build on each other, rename entities and fail in the middle of a chain.
PLACE = {"street": "1 Mill Rd", "city": "Yarrow", "state": "CO", "postalCode": "00123", "country": "US"}
CHAIN = [
    ("org", {"id": "o1", "name": "One", "slug": "one", "yearFounded": 1990.0, "amenities": [{"slug": "new-term"}, {"slug": "new-term"}],
             "insurancePayers": [{"insurancePayer": {"slug": "new-payer"}, "averageAdmissionPrice": 12, "scope": "CAMPUS"}]}),
    ("campus", {"id": "c1", "name": "First", "slug": "first", "rehabOrgSlug": "one", "bedsTotal": 5, **PLACE}),
    ("org", {"id": "o1", "slug": "uno"}),
    ("campus", {"id": "c2", "name": "Late", "slug": "late", "rehabOrgSlug": "one", **PLACE}),
    ("campus", {"id": "c3", "name": "Third", "slug": "third", "rehabOrgSlug": "uno", **PLACE, "primaryEnvironmentSlug": "no-such"}),
    ("program", {"id": "p1", "name": "Lost", "slug": "lost", "campusId": "c2", "levelOfCareSlug": "brand-new-level"}),
    ("org", {"id": "o2", "name": "Two", "slug": "two", "levelsOfCare": [{"slug": "brand-new-level", "type": "IOP"}],
             "campuses": [{"id": "c1"}, {"slug": "nested", "create": {"name": "Nested", "slug": "inner", **PLACE}}],
             "parentCompany": {"slug": "new-company", "name": "Company"}}),
    ("program", {"id": "p1", "name": "Found", "slug": "found", "campusSlug": "nested", "levelOfCareSlug": "brand-new-level"}),
    ("campus", {"id": "c1", "bedsTotal": None, "reviews": [{"body": "Kind", "rating": 5}, {"body": "Kind", "rating": 5}]}),
    ("org", {"id": "o1", "campuses": [{"slug": "nested", "create": {"name": "x", "slug": "nested", **PLACE}}], "name": None}),
    ("org", {"id": "o1", "campuses": [{"slug": "unknown"}]}),
    ("org", {"id": "o1", "yearFounded": 1999.5}), ("org", {"id": "o1", "yearFounded": "1999"}), ("org", {"id": None}),
    ("org", {"id": "o3", "name": "No slug"}), ("org", {"id": "o1", "reviews": [{"body": "x"}]}), ("org", {"id": "o1", "reviews": [None]}),
    ("program", {"id": "p1", "waitlistCategory": "OFTEN"}), ("org", {"id": "o1", "parentCompany": {"id": "nobody"}}),
    ("org", {"id": "o1", "campuses": [{"slug": "nested", "create": {"name": "x", "slug": "nested", **PLACE}}], "parentCompany": {"slug": "new-company"}}),
    ("org", []), ("org", "{"), ("org", None),
]


def test_a_missing_term_that_many_documents_name_is_provided_once(spark, sf001):
    made = spark.createDataFrame([(i, "amenity", f"new-{i % 2}") for i in range(40, 0, -1)], "document_id long, target string, key string")
    assert sorted((r.key, r.since, r.until) for r in provided(made).collect()) == [("new-0", 2, None), ("new-1", 1, None)]

    # Made-up documents that all name the same new term; the first one is rejected, so the second creates it.
    orgs = [{"id": f"many{i}", "name": "Many", "slug": f"many-{i}", "amenities": [{"slug": "shared-term", "displayName": f"Term {i}"}]}
            for i in range(30)]
    orgs[0]["parentCompany"] = {"id": "nobody"}
    docs = spark.createDataFrame([(i, "org", json.dumps(org)) for i, org in enumerate(orgs)], "document_id long, entity string, doc string")
    result = apply_documents(load_directory(spark, sf001), docs)
    assert [r.document_id for r in result["rejected"].collect()] == [0]
    terms = result["terms"].where("slug = 'shared-term'").collect()
    assert [r.display_name for r in terms] == ["Term 1"]
    assert result["links"].where(F.col("term_id") == terms[0].term_id).count() == 29


def test_untouched_rows_stay(spark, sf001):
    directory = load_directory(spark, sf001)
    docs = spark.createDataFrame([(1, "org", None)], "document_id long, entity string, doc string")
    result = apply_documents(directory, docs)
    assert result["applied"].isEmpty()
    for name in ("orgs", "campuses", "programs"):
        old = getattr(directory, name)
        assert result[name].select(old.columns).exceptAll(old).isEmpty() and result[name].count() == old.count()


def enrichment(org, campuses=(), features=(), payers=()):
    return json.dumps({"org_info": org, "locations_facilities": {"campuses": list(campuses)}, "programs_care": {
        "programFeatures": list(features)}, "admissions_financial": {"insurancePayers": list(payers)}})
