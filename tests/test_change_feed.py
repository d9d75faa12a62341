"""The change feed, applied set-wise in Spark, against a one-change-at-a-time
replay in plain Python over the same tables."""

import hashlib
import json
import math

import pandas as pd
import pytest

from caregrid.operators import maintenance as M
from caregrid.plans.directory_jobs import load_directory
from caregrid.sources.tables import read_table

INT_FIELDS = {"yearFounded", "fullPrivatePrice", "bedsTotal", "typicalLengthOfStayDays"}
COLUMN = {w: c for w, (c, _) in M.WIRE_FIELDS.items()}
REFS = {"rehabOrg": ("org_id", "org"), "campus": ("campus_id", "campus"),
        "levelOfCare": ("level_of_care_id", "level_of_care"),
        "primaryEnvironment": ("primary_environment_id", "environment")}
PREFIX = {"org": "org", "campus": "cmp", "program": "prg"}


def new_id(entity, key):
    return PREFIX[entity] + "_n" + hashlib.sha256(f"{entity}|{key}".encode()).hexdigest()[:12]


def replay(tables, terms, changes):
    """Apply changes in seq order to dicts of rows; returns id -> (entity, row, last_seq)."""
    rows = {e: {r["id"]: dict(r) for r in tables[e]} for e in ("org", "campus", "program")}
    last = {}
    pending = {}
    for ch in changes:
        if ch["op"] == "upsert" and ch["doc"] is not None:
            try:
                doc = json.loads(ch["doc"])
            except ValueError:
                continue
            if isinstance(doc, dict) and isinstance(doc.get("slug"), str) and ch["entity"] in ("org", "campus"):
                pending.setdefault(ch["entity"], {})[doc["slug"]] = ch["target_id"] or new_id(ch["entity"], doc["slug"])

    def resolve(kind, ref):
        if not isinstance(ref, dict):
            return None
        if kind in ("org", "campus"):
            known = {r["slug"]: r["id"] for r in reversed(tables[kind])}
            found = ref.get("id") or known.get(ref.get("slug")) or pending.get(kind, {}).get(ref.get("slug"))
            return found if found in rows[kind] else None
        if ref.get("id") is not None:
            try:
                tid = int(ref["id"])
            except (TypeError, ValueError):
                return None
            return str(tid) if any(t["term_id"] == tid and t["kind"] == kind for t in terms) else None
        for t in terms:
            if t["kind"] == kind and t["slug"] == ref.get("slug"):
                return str(t["term_id"])
        return None

    def delete(entity, tid):
        rows[entity].pop(tid, None)
        last.pop((entity, tid), None)
        if entity == "org":
            for cid in [c for c, r in rows["campus"].items() if r.get("org_id") == tid]:
                delete("campus", cid)
        if entity == "campus":
            for pid in [p for p, r in rows["program"].items() if r.get("campus_id") == tid]:
                delete("program", pid)

    for ch in sorted(changes, key=lambda c: c["seq"]):
        entity = ch["entity"]
        if ch["op"] == "delete":
            if ch["target_id"] is not None:
                delete(entity, ch["target_id"])
            continue
        try:
            doc = json.loads(ch["doc"]) if ch["doc"] is not None else None
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        if any(k in INT_FIELDS and isinstance(v, float) and not float(v).is_integer() for k, v in doc.items()):
            continue
        resolved, bad = {}, False
        for wire, (col, kind) in REFS.items():
            if wire in doc and doc[wire] is None:
                resolved[col] = None
            elif wire in doc:
                val = resolve(kind, doc[wire])
                bad |= val is None
                resolved[col] = val
        for item in (doc.get("amenities") or {}).get("connect", []) if isinstance(doc.get("amenities"), dict) else []:
            bad |= resolve("amenity", item) is None
        if bad:
            continue
        tid = ch["target_id"]
        if tid is None:
            key = doc.get("slug") if entity != "program" else f"{resolved.get('campus_id')}|{doc.get('name')}"
            match = [i for i, r in ((i, r) for i, r in rows[entity].items())
                     if (entity != "program" and r.get("slug") == key)
                     or (entity == "program" and f"{r.get('campus_id')}|{r.get('name')}" == key)]
            base_ids = {r["id"] for r in tables[entity]}
            match = [i for i in match if i in base_ids]
            tid = match[0] if match else new_id(entity, key)
        if tid not in rows[entity]:
            needed = M.CREATE_REQUIRED[entity]
            if not all((doc.get(f) is not None) if f not in REFS else resolved.get(REFS[f][0]) is not None
                       for f in needed):
                continue
            rows[entity][tid] = {"id": tid}
        row = rows[entity][tid]
        for wire, value in doc.items():
            if wire in COLUMN:
                if isinstance(value, float) and COLUMN[wire] != "latitude" and COLUMN[wire] != "longitude" \
                        and wire in INT_FIELDS:
                    value = int(value)
                row[COLUMN[wire]] = value
        row.update(resolved)
        last[(entity, tid)] = ch["seq"]
    return rows, last


def frame_rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_applied_changes_match_a_sequential_replay(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    d = load_directory(spark, root)
    changes = frame_rows(read_table(spark, root, "directory_changes"))
    tables = {"org": frame_rows(d.orgs), "campus": frame_rows(d.campuses), "program": frame_rows(d.programs)}
    terms = frame_rows(d.terms)
    expected_rows, expected_last = replay(tables, terms, changes)
    summary = M.apply_changes(d, read_table(spark, root, "directory_changes"))["summary"].toPandas()
    got = {(r.entity, r.id): r for r in summary.itertuples()}
    want = {(e, i) for e in expected_rows for i in expected_rows[e]}
    assert set(got) == want
    for (entity, i), r in got.items():
        exp = expected_rows[entity][i]
        assert r.name == exp.get("name"), (entity, i)
        assert r.slug == exp.get("slug"), (entity, i)
        last = expected_last.get((entity, i))
        assert (None if pd.isna(r.last_seq) else int(r.last_seq)) == last, (entity, i)
        for col in ("beds_total", "year_founded", "typical_stay_days", "is_non_profit", "accepts_walk_ins",
                    "is_mat_program", "waitlist_category"):
            v = getattr(r, col)
            assert (None if v is None or (isinstance(v, float) and math.isnan(v)) else v) == exp.get(col), (entity, i, col)


# The changes below are made up for the tests.
def outcome(spark, sf001, changes):
    """Apply changes (entity, target, op, document) in the order given; rows by entity and id, and reject reasons."""
    d = load_directory(spark, sf001)
    rows = [(i, entity, target, op, i, json.dumps(doc) if doc is not None else None)
            for i, (entity, target, op, doc) in enumerate(changes, 1)]
    schema = "change_id bigint, entity string, target_id string, op string, seq bigint, doc string"
    result = M.apply_changes(d, spark.createDataFrame(rows, schema))
    return ({e: {r["id"]: r for r in result[e].collect()} for e in ("org", "campus", "program")},
            {r["change_id"]: r["reason"] for r in result["rejected"].collect()})


def family(spark, sf001):
    """A campus, its organisation, and another organisation."""
    d = load_directory(spark, sf001)
    campus = (d.campuses.join(d.orgs.select(d.orgs["id"].alias("org_id")), "org_id")
              .filter("primary_environment_id is not null").orderBy("id").first())
    other = d.orgs.filter(d.orgs["id"] != campus.org_id).orderBy("id").first()
    return campus, campus.org_id, other.id


def test_an_organisation_created_again_has_no_old_values(spark, sf001):
    _, org, _ = family(spark, sf001)
    tables, rejected = outcome(spark, sf001, [
        ("org", org, "delete", None), ("org", org, "upsert", {"name": "Again", "slug": "again"})])
    row = tables["org"][org]
    assert (row["name"], row["slug"], row["year_founded"], row["city"], row["is_non_profit"]) == ("Again", "again", None, None, None)
    assert rejected == {}


def test_a_moved_campus_outlives_its_former_organisation(spark, sf001):
    campus, org, other = family(spark, sf001)
    tables, _ = outcome(spark, sf001, [
        ("campus", campus.id, "upsert", {"rehabOrg": {"id": other}}), ("org", org, "delete", None)])
    assert tables["campus"][campus.id]["org_id"] == other
    tables, _ = outcome(spark, sf001, [
        ("org", org, "delete", None), ("campus", campus.id, "upsert", {"rehabOrg": {"id": other}})])
    assert campus.id not in tables["campus"]


def test_nothing_is_created_below_a_deleted_organisation(spark, sf001):
    _, org, _ = family(spark, sf001)
    tables, rejected = outcome(spark, sf001, [
        ("org", org, "delete", None),
        ("campus", None, "upsert", {"name": "Late", "slug": "late", "rehabOrg": {"id": org}})])
    assert rejected == {2: "unresolved_reference"}
    assert "late" not in {row["slug"] for row in tables["campus"].values()}


def test_an_explicit_null_clears_a_relation(spark, sf001):
    campus, _, _ = family(spark, sf001)
    tables, rejected = outcome(spark, sf001, [("campus", campus.id, "upsert", {"primaryEnvironment": None})])
    assert rejected == {} and tables["campus"][campus.id]["primary_environment_id"] is None
    assert tables["campus"][campus.id]["name"] == campus.name


def test_applying_the_same_changes_twice_changes_nothing(spark, sf01):
    d = load_directory(spark, sf01)
    changes = read_table(spark, sf01, "directory_changes")
    first = M.apply_changes(d, changes)
    again = M.apply_changes(
        type(d)(orgs=first["org"], campuses=first["campus"], programs=first["program"], links=first["links"],
                terms=d.terms), changes)
    cols = ["entity", "id", "slug", "name", "beds_total", "year_founded", "typical_stay_days"]
    a = sorted(map(tuple, first["summary"].select(*cols).collect()), key=repr)
    b = sorted(map(tuple, again["summary"].select(*cols).collect()), key=repr)
    assert a == b
