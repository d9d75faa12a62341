"""Nested documents applied one by one in plain Python, to compare the set-based job with."""

import json

from caregrid.operators.documents import (CONTENT, CONTRACTS, ENTITIES, FIELDS, REQUIRED, SINGLE, TERM_LISTS)


def fits(value, contract):
    if value is None:
        return True
    if isinstance(contract, dict):
        if not isinstance(value, dict):
            return False
        return all((not name.endswith("!") or value.get(name[:-1]) is not None)
                   and fits(value.get(name.rstrip("!")), inner) for name, inner in contract.items())
    if isinstance(contract, list):
        return isinstance(value, list) and all(x is not None and fits(x, contract[0]) for x in value)
    if isinstance(contract, tuple):
        return isinstance(value, str) and value in contract
    if contract in ("text", "flag"):
        return isinstance(value, str if contract == "text" else bool)
    number = isinstance(value, int | float) and not isinstance(value, bool)
    return number and (contract == "number" or (value == int(value) and abs(value) < 2**31))


class Refused(Exception):
    pass


class Replay:
    """The directory as dictionaries; :meth:`apply` changes it by one document."""

    def __init__(self, tables):
        self.rows = {entity: {r["id"]: dict(r) for r in tables[entity]} for entity in ENTITIES}
        self.given = {(entity, id_) for entity in ENTITIES for id_ in self.rows[entity]}
        self.terms = {}
        for r in sorted(tables["terms"], key=lambda r: -r["term_id"]):
            self.terms[r["kind"], r["code"] if r["kind"] == "language" else r["slug"]] = r["term_id"]
        self.term_ids = {str(r["term_id"]): (r["kind"], r["slug"] or r["code"]) for r in tables["terms"]}
        self.companies = {r["company_id"]: r["slug"] for r in tables["companies"]}
        known = {r["term_id"]: (r["kind"], r["slug"] or r["code"]) for r in tables["terms"]}
        self.links = {(r["owner_type"], r["owner_id"], *known[r["term_id"]]) for r in tables["links"]
                      if known.get(r["term_id"], ("",))[0] == r["kind"]}
        self.content = {(r["owner_type"], r["owner_id"], r["kind"], r["text"]) for r in tables["content"]}
        self.company_of, self.applied = {}, {}

    def one(self, kind, id_, slug):
        if id_ is not None:
            return id_ if id_ in self.rows[kind] else None
        return min((i for i, r in self.rows[kind].items() if r["slug"] == slug), default=None)

    def apply(self, entity, text):
        """Apply a document, or change nothing and raise Refused."""
        try:
            doc = json.loads(text)
        except (TypeError, ValueError):
            raise Refused from None
        if not isinstance(doc, dict) or not fits(doc, CONTRACTS[entity]):
            raise Refused
        if any(name in doc and doc[name] is None for name in REQUIRED[entity]):
            raise Refused
        row = dict(self.rows[entity].get(doc["id"], {"slug": None}))
        if doc["id"] not in self.rows[entity]:
            parent = SINGLE[entity][0][:2] if entity != "org" else []
            if any(doc.get(name) is None for name in REQUIRED[entity]) or (parent and not any(doc.get(x) for x in parent)):
                raise Refused
        row |= {column: doc[wire] for wire, (column, _) in FIELDS[entity].items() if wire in doc}
        for by_id, by_slug, target, column in SINGLE[entity]:
            id_, slug = doc.get(by_id), doc.get(by_slug)
            if id_ is not None or slug is not None:
                found = self.one(target, id_, slug) if target in self.rows else self.terms.get((target, slug))
                if found is None:
                    raise Refused
                row[column] = found
        links = {(kind, x.get("slug") or x.get("code")) for name, kind in TERM_LISTS[entity].items() for x in doc.get(name) or []}
        for name, inner, kind in (("insurancePayers", "insurancePayer", "insurance_payer"), ("paymentOptions", "paymentOption", "payment_option")):
            for x in doc.get(name) or []:
                ref = (kind, x[inner].get("slug"))
                if x[inner].get("id") is not None:
                    ref = self.term_ids.get(x[inner]["id"], (None, None))
                if ref[0] != kind or ref[1] is None:
                    raise Refused
                links.add(ref)
        company = self.company_of.get(doc["id"])
        if entity == "org" and "parentCompany" in doc:
            named = doc["parentCompany"] or {}
            if named.get("id") is not None and named["id"] not in self.companies:
                raise Refused
            if named.get("id") is not None or named.get("slug") is not None or not named:
                company = self.companies[named["id"]] if named.get("id") else named.get("slug")
        moved = []
        for x in doc.get("campuses") or []:
            slug = x.get("slug") or (x.get("create") or {}).get("slug")
            found = self.one("campus", x.get("id"), slug)
            if found is None and (x.get("id") is not None or x.get("create") is None):
                raise Refused
            new = {column: x["create"].get(wire) for wire, (column, _) in FIELDS["campus"].items()} if found is None else {}
            moved.append((found or f"campus_{slug}", new | ({"slug": slug} if new else {})))

        self.rows[entity][doc["id"]] = row
        for id_, new in moved:
            self.rows["campus"].setdefault(id_, new)["org_id"] = doc["id"]
        for ref in links:
            self.terms.setdefault(ref, f"new {ref}")
            self.links.add((entity, doc["id"], *ref))
        for name, kind, text, *_ in CONTENT:
            self.content |= {(entity, doc["id"], kind, x[text]) for x in doc.get(name) or []}
        if entity == "org":
            self.company_of[doc["id"]] = company
        self.applied[entity, doc["id"]] = True

    def summary(self):
        found = {}
        for entity, id_ in self.applied:
            row = self.rows[entity][id_]
            parent = {"org": self.company_of.get(id_), "campus": self.rows["org"].get(row.get("org_id"), {}).get("slug"),
                      "program": self.rows["campus"].get(row.get("campus_id"), {}).get("slug")}[entity]
            below = {r["slug"] for r in self.rows["campus"].values() if r.get("org_id") == id_} if entity == "org" else set()
            number = [row.get(c) for c in ("year_founded", "beds_total", "typical_stay_days")]
            found[entity, id_] = ((entity, id_) not in self.given, row["name"], parent, *number,
                                  sorted(x[2:] for x in self.links if x[:2] == (entity, id_)),
                                  sorted(x[2:] for x in self.content if x[:2] == (entity, id_)), sorted(below))
        return found


def replayed(directory, documents):
    """The summary after all documents, and the ids of the refused ones."""
    tables = {"org": directory.orgs, "campus": directory.campuses, "program": directory.programs, "terms": directory.terms,
              "links": directory.links, "companies": directory.companies, "content": directory.content}
    replay, refused = Replay({name: [r.asDict() for r in table.collect()] for name, table in tables.items()}), set()
    for row in documents.orderBy("document_id").collect():
        try:
            replay.apply(row.entity, row.doc)
        except Refused:
            refused.add(row.document_id)
    return replay.summary(), refused
