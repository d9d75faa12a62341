"""Directory maintenance: parsing the change feed, folding changes per target,
resolving references, applying upserts and deletes with cascades, connecting
or creating vocabulary terms, bulk vocabulary loads and wire payloads.

Everything is set-based: current tables and a table of changes go in; new
tables, quarantined changes and reports come out. Folding uses aggregates
(``max``/``max_by`` per target and field), which combine map-side, so a
target with a very large number of changes never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.columns import strip
from caregrid.operators.common import checkpointed, with_sequential_ids
from caregrid.operators.search import Directory

# Wire field name -> (column, type) for scalar fields of change documents.
WIRE_FIELDS = {
    "name": ("name", "string"),
    "slug": ("slug", "string"),
    "description": ("description", "string"),
    "isNonProfit": ("is_non_profit", "boolean"),
    "yearFounded": ("year_founded", "int"),
    "fullPrivatePrice": ("full_private_price", "int"),
    "bedsTotal": ("beds_total", "int"),
    "acceptsWalkIns": ("accepts_walk_ins", "boolean"),
    "latitude": ("latitude", "double"),
    "longitude": ("longitude", "double"),
    "typicalLengthOfStayDays": ("typical_stay_days", "int"),
    "isMATProgram": ("is_mat_program", "boolean"),
    "waitlistCategory": ("waitlist_category", "string"),
}

# Relation fields: wire name -> (column, target, vocabulary kind for terms).
REFERENCE_FIELDS = {
    "rehabOrg": ("org_id", "org", None),
    "campus": ("campus_id", "campus", None),
    "levelOfCare": ("level_of_care_id", "term", "level_of_care"),
    "primaryEnvironment": ("primary_environment_id", "term", "environment"),
}

# Fields a create must carry, per entity.
CREATE_REQUIRED = {
    "org": ("name", "slug"),
    "campus": ("name", "slug", "rehabOrg"),
    "program": ("name", "campus", "levelOfCare"),
}

ENTITY_TABLE = {"org": "orgs", "campus": "campuses", "program": "programs"}


def parse_changes(changes: DataFrame) -> DataFrame:
    """Parse each change's document.

    Adds ``_v`` (the document as a variant), ``_keys`` (the keys it sets) and
    ``parse_ok``: deletes need no document; an upsert's must be a JSON object.
    """
    v = F.try_parse_json("doc")
    parsed = changes.withColumn("_v", v)
    is_obj = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    return (parsed.withColumn("parse_ok", (F.col("op") == "delete") | ((F.col("op") == "upsert") & is_obj))
            .withColumn("_keys", F.when(is_obj, F.json_object_keys("doc")).otherwise(F.array().cast("array<string>"))))


def _present(name: str) -> Column:
    return F.array_contains("_keys", name)


def _typed(name: str, typ: str) -> Column:
    return F.try_variant_get("_v", f"$.{name}", typ)


def non_whole_fields(parsed: DataFrame) -> Column:
    """True when an integer field holds a number that is not whole."""
    checks = []
    for wire, (_, typ) in WIRE_FIELDS.items():
        if typ == "int":
            d = _typed(wire, "double")
            checks.append(_present(wire) & d.isNotNull() & (d != F.floor(d)))
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


def latest_change_per_target(changes: DataFrame) -> DataFrame:
    """Net field values per changed entity.

    For every key set by an upsert after the target's last delete, the JSON
    text of its value in the last upsert setting it (null kept as "null");
    ``deleted`` when the last change is a delete; ``n_changes`` counts every
    change of the target, unparseable ones included.
    """
    parsed = parse_changes(changes).filter(F.col("target_id").isNotNull())
    keys = ["entity", "target_id"]
    counts = parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_changes"))
    ok = parsed.filter("parse_ok")
    last = ok.groupBy(*keys).agg(
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("_last_delete"),
        (F.max_by("op", "seq") == "delete").alias("deleted"))
    entries = (ok.filter(F.col("op") == "upsert").join(last, keys)
               .filter(F.col("_last_delete").isNull() | (F.col("seq") > F.col("_last_delete")))
               .select(*keys, "seq", F.explode(F.from_json("doc", "map<string,variant>")).alias("key", "value"))
               .groupBy(*keys, "key").agg(F.max_by(F.to_json("value"), "seq").alias("json"))
               .groupBy(*keys).agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("key", "json"))))
                                   .alias("fields")))
    empty = F.create_map().cast("map<string,string>")
    return (last.join(entries, keys, "left").join(counts, keys)
            .select(*keys, F.coalesce("fields", empty).alias("fields"), "deleted", "n_changes"))


# ---------------------------------------------------------------- references

def reference_items(parsed: DataFrame) -> DataFrame:
    """Every reference in parseable upsert documents: one row per
    (change_id, field, position) with the referenced ``ref_id`` / ``ref_slug``
    and the target it points at (org, campus or a term kind)."""
    ok = parsed.filter(F.col("parse_ok") & (F.col("op") == "upsert"))
    singles = []
    for wire, (_, target, kind) in REFERENCE_FIELDS.items():
        # An explicit null clears the relation; it refers to nothing.
        given = _present(wire) & ~F.coalesce(F.is_variant_null(F.try_variant_get("_v", f"$.{wire}", "variant")), F.lit(False))
        singles.append(ok.filter(given).select(
            "change_id", "entity", "target_id", "seq", F.lit(wire).alias("field"), F.lit(0).alias("position"),
            F.lit(target).alias("target"), F.lit(kind).cast("string").alias("kind"),
            _typed(f"{wire}.id", "string").alias("ref_id"), _typed(f"{wire}.slug", "string").alias("ref_slug")))
    items = F.try_variant_get("_v", "$.amenities.connect", "array<variant>")
    amen = (ok.filter(_present("amenities"))
            .select("change_id", "entity", "target_id", "seq", F.posexplode(items).alias("position", "item"))
            .select("change_id", "entity", "target_id", "seq", F.lit("amenities").alias("field"),
                    F.col("position").cast("int"), F.lit("term").alias("target"), F.lit("amenity").alias("kind"),
                    F.try_variant_get("item", "$.id", "string").alias("ref_id"),
                    F.try_variant_get("item", "$.slug", "string").alias("ref_slug")))
    out = amen
    for s in singles:
        out = out.unionByName(s)
    return out


def resolve_refs(items: DataFrame, d: Directory) -> DataFrame:
    """Resolve references to foreign keys: by id when one is given (an id
    wins over a slug), else by slug; terms match within their kind, by
    ``term_id`` (the id text as a number) or slug. Unmatched references get
    a null ``resolved_id`` and ``resolved`` false."""
    orgs = d.orgs.select(F.lit("org").alias("_t"), F.lit(None).cast("string").alias("_k"),
                         F.col("id").alias("_id"), F.col("slug").alias("_slug"))
    camps = d.campuses.select(F.lit("campus").alias("_t"), F.lit(None).cast("string").alias("_k"),
                              F.col("id").alias("_id"), F.col("slug").alias("_slug"))
    terms = d.terms.select(F.lit("term").alias("_t"), F.col("kind").alias("_k"),
                           F.col("term_id").cast("string").alias("_id"), F.col("slug").alias("_slug"))
    targets = orgs.unionByName(camps).unionByName(terms)
    norm_id = F.when(F.col("target") == "term", F.col("ref_id").try_cast("bigint").cast("string")).otherwise(F.col("ref_id"))
    items = items.withColumn("_ref_id", norm_id)
    same_target = (F.col("_t") == F.col("target")) & F.col("_k").eqNullSafe(F.col("kind"))
    by_id = (items.filter(F.col("ref_id").isNotNull())
             .join(targets.select("_t", "_k", "_id"), same_target & (F.col("_id") == F.col("_ref_id")), "left")
             .withColumn("resolved_id", F.col("_id")).drop("_t", "_k", "_id"))
    by_slug = (items.filter(F.col("ref_id").isNull())
               .join(targets.select("_t", "_k", "_id", "_slug"), same_target & (F.col("_slug") == F.col("ref_slug")), "left")
               .withColumn("resolved_id", F.col("_id")).drop("_t", "_k", "_id", "_slug"))
    out = by_id.unionByName(by_slug).drop("_ref_id")
    return (out.groupBy(*[c for c in out.columns if c != "resolved_id"])
            .agg(F.min("resolved_id").alias("resolved_id"))
            .withColumn("resolved", F.col("resolved_id").isNotNull()))


# ---------------------------------------------------------------- deletes

def delete_cascade(d: Directory, deletes: DataFrame) -> DataFrame:
    """Rows removed by deleting (entity, id) pairs, with their descendants and
    every link they own; vocabulary terms are never deleted and unknown ids
    remove nothing. ``requested`` marks rows named directly."""
    req = deletes.select("entity", F.col("target_id").alias("id")).distinct()
    orgs_req = d.orgs.join(req.filter(F.col("entity") == "org").select("id"), "id", "left_semi").select("id")
    camps_req = d.campuses.join(req.filter(F.col("entity") == "campus").select("id"), "id", "left_semi").select("id")
    progs_req = d.programs.join(req.filter(F.col("entity") == "program").select("id"), "id", "left_semi").select("id")
    camps_cascade = d.campuses.join(orgs_req.select(F.col("id").alias("org_id")), "org_id", "left_semi").select("id")
    camps_all = (camps_req.withColumn("requested", F.lit(True))
                 .unionByName(camps_cascade.withColumn("requested", F.lit(False)))
                 .groupBy("id").agg(F.max("requested").alias("requested")))
    progs_cascade = d.programs.join(camps_all.select(F.col("id").alias("campus_id")), "campus_id", "left_semi").select("id")
    progs_all = (progs_req.withColumn("requested", F.lit(True))
                 .unionByName(progs_cascade.withColumn("requested", F.lit(False)))
                 .groupBy("id").agg(F.max("requested").alias("requested")))
    owners = (orgs_req.select(F.lit("org").alias("owner_type"), F.col("id").alias("owner_id"))
              .unionByName(camps_all.select(F.lit("campus").alias("owner_type"), F.col("id").alias("owner_id")))
              .unionByName(progs_all.select(F.lit("program").alias("owner_type"), F.col("id").alias("owner_id"))))
    links = (d.links.join(owners, ["owner_type", "owner_id"], "left_semi")
             .select(F.lit("link").alias("removed_type"),
                     F.concat_ws("|", "owner_id", "kind", F.col("term_id").cast("string")).alias("removed_ref"),
                     F.lit(False).alias("requested")).distinct())
    return (orgs_req.select(F.lit("org").alias("removed_type"), F.col("id").alias("removed_ref"),
                            F.lit(True).alias("requested"))
            .unionByName(camps_all.select(F.lit("campus").alias("removed_type"), F.col("id").alias("removed_ref"), "requested"))
            .unionByName(progs_all.select(F.lit("program").alias("removed_type"), F.col("id").alias("removed_ref"), "requested"))
            .unionByName(links))


# ---------------------------------------------------------------- terms

def connect_or_create_terms(d: Directory, items: DataFrame, kind: str = "amenity") -> dict[str, DataFrame]:
    """Link owners to terms of ``kind`` named by id or slug, creating missing
    terms for unmatched slugs (display name = slug). Unmatched ids are
    rejected; existing terms never change; only links not already present
    are added. ``items`` has owner_type, owner_id, ref_id, ref_slug."""
    terms = d.terms.filter(F.col("kind") == kind).select(F.col("term_id").alias("_tid"), F.col("slug").alias("_slug"))
    by_id = items.join(terms, F.col("ref_id") == F.col("_tid").cast("string"), "left").select(
        *items.columns, F.col("_tid").alias("id_tid"), F.col("_slug").alias("id_slug"))
    by_slug = by_id.join(terms, F.col("ref_slug") == F.col("_slug"), "left")
    matched = by_slug.select(
        *items.columns,
        F.coalesce("id_tid", "_tid").alias("term_id"),
        F.coalesce(F.when(F.col("id_tid").isNotNull(), F.col("id_slug")), F.col("_slug")).alias("term_slug"))
    rejected = matched.filter(F.col("term_id").isNull() & F.col("ref_slug").isNull()).withColumn(
        "reason", F.lit("unknown_term_id"))
    to_create = matched.filter(F.col("term_id").isNull() & F.col("ref_slug").isNotNull())
    top = d.terms.agg(F.max("term_id")).first()[0] or 0
    new_terms = (with_sequential_ids(to_create.select(F.col("ref_slug").alias("slug")).distinct(),
                                     [F.col("slug")], id_col="term_id", start=top + 1)
                 .select("term_id", F.lit(kind).alias("kind"), "slug", F.col("slug").alias("display_name")))
    created = (to_create.join(new_terms.select(F.col("slug").alias("ref_slug"), F.col("term_id").alias("_new")), "ref_slug")
               .select("owner_type", "owner_id", F.col("_new").alias("term_id"), F.col("ref_slug").alias("term_slug"),
                       F.lit(True).alias("created")))
    existing = (matched.filter(F.col("term_id").isNotNull())
                .select("owner_type", "owner_id", "term_id", "term_slug", F.lit(False).alias("created")))
    links = (existing.unionByName(created).withColumn("kind", F.lit(kind))
             .join(d.links.select("owner_type", "owner_id", "kind", "term_id"),
                   ["owner_type", "owner_id", "kind", "term_id"], "left_anti")
             .groupBy("owner_type", "owner_id", "kind", "term_id")
             .agg(F.first("term_slug").alias("term_slug"), F.max("created").alias("created")))
    return {"links": links, "new_terms": new_terms, "rejected": rejected}


def load_vocabulary(current: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Bulk-load terms keyed by (kind, slug), or (kind, code) for languages.

    Items need a display name (non-empty after stripping); items whose key
    already exists are skipped, so loading the same items twice adds
    nothing; among new items one row per key is kept (the smallest
    display name)."""
    def with_key(df):
        return df.withColumn("_key", F.when(F.col("kind") == "language", F.col("code")).otherwise(F.col("slug")))
    cur = with_key(current)
    it = with_key(items)
    bad = (F.col("display_name").isNull() | (strip("display_name") == "") | F.col("_key").isNull())
    rejected = it.filter(bad).withColumn("reason", F.when(F.col("_key").isNull(), F.lit("missing_key"))
                                         .otherwise(F.lit("missing_display_name")))
    fresh = (it.filter(~bad).join(cur.select("kind", "_key"), ["kind", "_key"], "left_anti")
             .groupBy("kind", "_key").agg(F.min_by(F.struct(*[c for c in items.columns if c not in ("kind",)]),
                                                  F.col("display_name")).alias("r"))
             .select("kind", "r.*"))
    cols = [c for c in current.columns]
    table = current.unionByName(fresh.select(*[c for c in cols if c in fresh.columns]), allowMissingColumns=True)
    return {"table": table, "rejected": rejected.drop("_key"), "added": fresh}


# ---------------------------------------------------------------- wire payloads

def to_wire_payload(parsed: DataFrame) -> DataFrame:
    """``parsed`` changes with ``payload``, the JSON body of a request with every field that the document sets.

    Explicit nulls stay, and typed fields are written as the directory stores them (2000.0 as 2000). Where a field
    doesn't fit its type, ``payload`` is null and ``bad_fields`` names it.
    """
    typed, bad = [], []
    for wire, (_, typ) in WIRE_FIELDS.items():
        given = F.try_variant_get("_v", f"$.{wire}", "variant")
        set_ = _present(wire) & ~F.coalesce(F.is_variant_null(given), F.lit(True))
        value, number = _typed(wire, typ), _typed(wire, "double")
        wrong = value.isNull() | (number != F.floor(number)) if typ == "int" else value.isNull()
        bad.append(F.when(set_ & F.coalesce(wrong, F.lit(False)), F.lit(wire)))
        typed.append(F.when(set_, F.struct(F.lit(wire).alias("key"), value.cast("variant").alias("value"))))
    known = F.map_from_entries(F.array_compact(F.array(*typed)))
    fields = F.transform("_keys", lambda k: F.struct(k.alias("key"), F.coalesce(
        F.get(F.map_values(F.map_filter("_known", lambda n, _: n == k)), 0),
        F.get(F.map_values(F.map_filter("_given", lambda n, _: n == k)), 0)).alias("value")))
    return (parsed.withColumn("bad_fields", F.array_compact(F.array(*bad)))
            .withColumn("_known", known).withColumn("_given", F.from_json("doc", "map<string,variant>"))
            .withColumn("payload", F.when(F.size("bad_fields") == 0, F.to_json(F.map_from_entries(fields))))
            .drop("_known", "_given"))


# ---------------------------------------------------------------- applying changes

def _spans(base: DataFrame, moves: DataFrame) -> DataFrame:
    """From when to when every child (``tkey``) belongs to which ``parent``, by ``seq``."""
    order = Window.partitionBy("tkey").orderBy("since")
    return (base.withColumn("since", F.lit(-1).cast("bigint")).unionByName(moves.withColumnRenamed("seq", "since"))
            .withColumn("until", F.lead("since").over(order)))


def _children_deleted(spans: DataFrame, deletes: DataFrame) -> DataFrame:
    """Children that belong to a parent at the moment it is deleted (``parent``, ``seq``)."""
    return (spans.join(deletes, "parent")
            .filter((F.col("seq") > F.col("since")) & (F.col("until").isNull() | (F.col("seq") <= F.col("until"))))
            .select("tkey", "seq"))


def _refer_to_nothing(refs: DataFrame, life: DataFrame) -> DataFrame:
    """Changes whose reference (``change_id``, ``tkey``, ``seq``) meets nothing at its ``seq``.

    ``life`` says when each target comes into being or goes (``tkey``, ``seq``, ``alive``).
    """
    before = Window.partitionBy("tkey").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (life.unionByName(refs, allowMissingColumns=True)
            .withColumn("alive", F.last("alive", ignorenulls=True).over(before))
            .filter(F.col("change_id").isNotNull() & ~F.coalesce("alive", F.lit(False))).select("change_id").distinct())


ID_PREFIX = {"org": "org", "campus": "cmp", "program": "prg"}

# Output columns of an applied change set, per entity (NULL where the entity
# has no such column).
APPLY_COLUMNS = ("slug", "name", "is_non_profit", "year_founded", "beds_total", "accepts_walk_ins",
                 "typical_stay_days", "is_mat_program", "waitlist_category")


def _entity_columns(d: Directory) -> dict[str, list[str]]:
    return {"org": d.orgs.columns, "campus": d.campuses.columns, "program": d.programs.columns}


def apply_changes(d: Directory, changes: DataFrame) -> dict[str, DataFrame]:
    """Apply upsert and delete changes to the directory, per target in ``seq``
    order.

    * A present field overwrites, an explicit null clears, an absent field
      keeps its value; relation fields are resolved to ids.
    * A change is quarantined whole when its document does not parse, an
      integer field holds a non-whole number, a reference does not resolve,
      or it would create an entity without the fields a create needs.
    * A create (null or unknown target) gets an id: the target id when one was
      given, else one derived from the entity's natural key (slug; campus and
      name for programs), and a create whose natural key already exists
      updates that row instead, so applying the same changes twice changes
      nothing.
    * Deletes remove the entity, its descendants and their links; the
      cascade is replayed as deletes of the descendants at the same ``seq``,
      so later upserts to them count as creates.

    The per-target order comes from a window over (entity, target) sorted by
    ``seq``; every fold after it is an aggregate.
    Returns ``orgs``, ``campuses``, ``programs``, ``links`` (new tables),
    ``summary`` (one row per entity with ``last_seq``) and ``rejected``.
    """
    cols = _entity_columns(d)
    parsed = parse_changes(changes)
    static_reason = (F.when(~F.col("entity").isin(*ENTITY_TABLE) | ~F.col("op").isin("upsert", "delete"),
                            F.lit("bad_change"))
                     .when(~F.col("parse_ok"), F.lit("bad_json"))
                     .when(F.col("op") == "upsert", F.when(non_whole_fields(parsed), F.lit("non_whole_number"))))
    parsed = parsed.withColumn("reason", static_reason)

    # Natural keys of would-be creates, so references by slug to entities
    # created in the same change set resolve.
    slug = _typed("slug", "string")
    create_ids = F.concat(F.element_at(F.create_map(*[x for k, v in ID_PREFIX.items() for x in (F.lit(k), F.lit(v))]),
                                       F.col("entity")),
                          F.lit("_n"), F.substring(F.sha2(F.concat_ws("|", "entity", slug), 256), 1, 12))
    pending = (parsed.filter(F.col("reason").isNull() & (F.col("op") == "upsert") & _present("slug")
                             & F.col("entity").isin("org", "campus"))
               .select("entity", F.coalesce("target_id", create_ids).alias("id"), slug.alias("slug")))
    known = Directory(
        orgs=d.orgs.select("id", "slug").unionByName(
            pending.filter(F.col("entity") == "org").select("id", "slug")),
        campuses=d.campuses.select("id", "slug").unionByName(
            pending.filter(F.col("entity") == "campus").select("id", "slug")),
        programs=d.programs, links=d.links, terms=d.terms)
    refs = checkpointed(resolve_refs(reference_items(parsed.filter(F.col("reason").isNull())), known))
    unresolved = refs.filter(~F.col("resolved")).select("change_id").distinct().withColumn("_unres", F.lit(True))
    singles = refs.filter(F.col("field") != "amenities").groupBy("change_id").pivot(
        "field", list(REFERENCE_FIELDS)).agg(F.first("resolved_id"))
    amenity_links = refs.filter((F.col("field") == "amenities") & F.col("resolved")).select(
        "change_id", F.col("resolved_id").cast("bigint").alias("term_id"))
    parsed = (parsed.join(unresolved, "change_id", "left")
              .withColumn("reason", F.coalesce("reason", F.when(F.col("_unres"), F.lit("unresolved_reference"))))
              .drop("_unres")
              .join(singles.select("change_id", *[F.col(w).alias(f"_ref_{w}") for w in REFERENCE_FIELDS]),
                    "change_id", "left"))

    # Target of every change: the given id, else the row with the same
    # natural key, else a new id derived from it.
    base_keys = (d.orgs.select(F.lit("org").alias("_e"), F.col("slug").alias("_nk"), F.col("id").alias("_match"))
                 .unionByName(d.campuses.select(F.lit("campus").alias("_e"), F.col("slug").alias("_nk"),
                                                F.col("id").alias("_match")))
                 .unionByName(d.programs.select(F.lit("program").alias("_e"),
                                                F.concat_ws("|", "campus_id", "name").alias("_nk"),
                                                F.col("id").alias("_match"))))
    base_keys = base_keys.groupBy("_e", "_nk").agg(F.min("_match").alias("_match"))
    natural = F.when(F.col("entity") == "program",
                     F.concat_ws("|", F.col("_ref_campus"), _typed("name", "string"))).otherwise(slug)
    parsed = parsed.withColumn("_nk", F.when(F.col("target_id").isNull(), natural))
    parsed = parsed.join(base_keys.withColumnRenamed("_nk", "_bnk"),
                         (F.col("entity") == F.col("_e")) & (F.col("_nk") == F.col("_bnk")), "left").drop("_e", "_bnk")
    new_id = F.concat(F.element_at(F.create_map(*[x for k, v in ID_PREFIX.items() for x in (F.lit(k), F.lit(v))]),
                                   F.col("entity")),
                      F.lit("_n"), F.substring(F.sha2(F.concat_ws("|", "entity", "_nk"), 256), 1, 12))
    parsed = parsed.withColumn("tkey", F.coalesce("target_id", "_match",
                                                  F.when(F.col("_nk").isNotNull(), new_id),
                                                  F.concat(F.lit("change_"), F.col("change_id").cast("string"))))
    parsed = checkpointed(parsed)
    applicable = parsed.filter(F.col("reason").isNull())
    rejected_static = parsed.filter(F.col("reason").isNotNull())

    # Base existence and parent pointers.
    exists0 = (d.orgs.select(F.lit("org").alias("entity"), F.col("id").alias("tkey"))
               .unionByName(d.campuses.select(F.lit("campus").alias("entity"), F.col("id").alias("tkey")))
               .unionByName(d.programs.select(F.lit("program").alias("entity"), F.col("id").alias("tkey")))
               .withColumn("_exists0", F.lit(True)))
    create_ok = {}
    for ent, req in CREATE_REQUIRED.items():
        cond = F.lit(True)
        for field in req:
            if field in REFERENCE_FIELDS:
                cond = cond & F.col(f"_ref_{field}").isNotNull()
            else:
                cond = cond & _typed(field, "string").isNotNull()
        create_ok[ent] = cond
    has_create = (F.when(F.col("entity") == "org", create_ok["org"])
                  .when(F.col("entity") == "campus", create_ok["campus"])
                  .otherwise(create_ok["program"]))
    events = applicable.withColumn("_has_create", (F.col("op") == "upsert") & has_create)

    def life_of(entity: str, table: DataFrame, events: DataFrame, deletes: DataFrame) -> DataFrame:
        made = events.filter((F.col("entity") == entity) & F.col("_has_create")).select("tkey", "seq", F.lit(True).alias("alive"))
        return (table.select(F.col("id").alias("tkey"), F.lit(-1).cast("bigint").alias("seq"), F.lit(True).alias("alive"))
                .unionByName(made).unionByName(deletes.select(F.col("parent").alias("tkey"), "seq", F.lit(False).alias("alive"))))

    def referring(field: str) -> DataFrame:
        return refs.filter((F.col("field") == field) & F.col("resolved")).select(
            "change_id", F.col("resolved_id").alias("tkey"), "seq")

    # Cascades: deleting an organisation deletes its campuses at the same seq,
    # deleting a campus (directly or so) deletes its programs.
    # References hold for what exists at their own seq, so a change below a
    # deleted parent is rejected.
    org_del = events.filter((F.col("entity") == "org") & (F.col("op") == "delete")).select(
        F.col("tkey").alias("parent"), "seq")
    lost = _refer_to_nothing(referring("rehabOrg"), life_of("org", d.orgs, events, org_del))
    events = events.join(lost, "change_id", "left_anti")
    moved = events.filter((F.col("entity") == "campus") & (F.col("op") == "upsert") & _present("rehabOrg")).select(
        "tkey", F.col("_ref_rehabOrg").alias("parent"), "seq")
    campuses = _spans(d.campuses.select(F.col("id").alias("tkey"), F.col("org_id").alias("parent")), moved)
    camp_cascade = _children_deleted(campuses, org_del).withColumn("entity", F.lit("campus"))
    camp_del = (events.filter((F.col("entity") == "campus") & (F.col("op") == "delete")).select("tkey", "seq")
                .unionByName(camp_cascade.select("tkey", "seq")).withColumnRenamed("tkey", "parent").distinct())
    lost_below = _refer_to_nothing(referring("campus"), life_of("campus", d.campuses, events, camp_del))
    events = checkpointed(events.join(lost_below, "change_id", "left_anti"))
    rejected_static = rejected_static.unionByName(
        applicable.join(events.select("change_id"), "change_id", "left_anti")
        .withColumn("reason", F.lit("unresolved_reference")))
    moved = events.filter((F.col("entity") == "program") & (F.col("op") == "upsert") & _present("campus")).select(
        "tkey", F.col("_ref_campus").alias("parent"), "seq")
    programs = _spans(d.programs.select(F.col("id").alias("tkey"), F.col("campus_id").alias("parent")), moved)
    prog_cascade = _children_deleted(programs, camp_del).withColumn("entity", F.lit("program"))
    cascades = camp_cascade.unionByName(prog_cascade).distinct().select(
        "entity", "tkey", "seq", F.lit("delete").alias("op"), F.lit(False).alias("_has_create"),
        F.lit(True).alias("_cascade"))

    ev = (events.withColumn("_cascade", F.lit(False))
          .unionByName(cascades, allowMissingColumns=True)
          .join(exists0, ["entity", "tkey"], "left")
          .withColumn("_exists0", F.coalesce("_exists0", F.lit(False))))
    w = Window.partitionBy("entity", "tkey").orderBy("seq", F.col("_cascade").desc())
    ev = ev.withColumn("_seg", F.sum((F.col("op") == "delete").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    seg_keys = ["entity", "tkey", "_seg"]
    segs = ev.groupBy(*seg_keys).agg(
        F.min(F.when(F.col("_has_create"), F.col("seq"))).alias("_create_seq"),
        F.first("_exists0").alias("_e0"))
    ev = checkpointed(ev.join(segs, seg_keys))
    start_exists = (F.col("_seg") == 0) & F.col("_e0")
    applied = (F.col("op") == "upsert") & (start_exists | (F.col("seq") >= F.col("_create_seq")))
    ev = checkpointed(ev.withColumn("_applied", F.coalesce(applied, F.lit(False))))
    rejected_create = (ev.filter((F.col("op") == "upsert") & ~F.col("_applied"))
                       .withColumn("reason", F.lit("missing_create_fields")))
    final_seg = ev.groupBy("entity", "tkey").agg(F.max("_seg").alias("_final"), F.first("_exists0").alias("_e0f"))
    last = ev.join(final_seg, ["entity", "tkey"]).filter(F.col("_seg") == F.col("_final"))
    upserts = last.filter("_applied")

    # Fold applied upserts of the final segment field by field.
    fold_cols = []
    for wire, (col, typ) in WIRE_FIELDS.items():
        fold_cols.append(F.max_by(F.struct(_typed(wire, typ).alias("v")),
                                  F.when(_present(wire), F.col("seq"))).alias(f"_f_{col}"))
    for wire, (col, _, _) in REFERENCE_FIELDS.items():
        fold_cols.append(F.max_by(F.struct(F.col(f"_ref_{wire}").alias("v")),
                                  F.when(_present(wire), F.col("seq"))).alias(f"_f_{col}"))
    folded = upserts.groupBy("entity", "tkey").agg(F.max("seq").alias("last_seq"), *fold_cols)
    alive = last.groupBy("entity", "tkey").agg(
        (F.max(F.when(F.col("_seg") == 0, F.col("_e0")).otherwise(F.lit(False)))
         | F.max("_applied")).alias("_alive"),
        # An entity that was deleted before starts anew, without its old values.
        (F.max("_seg") == 0).alias("_keeps"))

    out = {}
    tables = {"org": d.orgs, "campus": d.campuses, "program": d.programs}
    for ent, table in tables.items():
        ent_alive = alive.filter(F.col("entity") == ent).drop("entity")
        ent_fold = folded.filter(F.col("entity") == ent).drop("entity")
        touched = ent_alive.select("tkey")
        untouched = table.join(touched, table["id"] == touched["tkey"], "left_anti").withColumn(
            "last_seq", F.lit(None).cast("bigint"))
        base = table.withColumnRenamed("id", "tkey")
        kept = (ent_alive.filter("_alive").join(ent_fold, "tkey", "left").join(base, "tkey", "left"))
        sel = []
        for c in table.columns:
            if c == "id":
                sel.append(F.col("tkey").alias("id"))
            elif f"_f_{c}" in kept.columns:
                sel.append(F.when(F.col(f"_f_{c}").isNotNull(), F.col(f"_f_{c}.v").cast(dict(table.dtypes)[c]))
                           .otherwise(F.when(F.col("_keeps"), F.col(c))).alias(c))
            else:
                sel.append(F.when(F.col("_keeps"), F.col(c)).alias(c))
        changed = kept.select(*sel, "last_seq")
        out[ent] = untouched.select(*table.columns, "last_seq").unionByName(changed)

    # Links: base links of owners never deleted, plus links connected by
    # applied upserts after the owner's last delete.
    deleted_owners = ev.filter(F.col("op") == "delete").groupBy("entity", "tkey").agg(F.max("seq").alias("_del"))
    base_links = d.links.join(deleted_owners.select(F.col("entity").alias("owner_type"), F.col("tkey").alias("owner_id")),
                              ["owner_type", "owner_id"], "left_anti")
    new_links = (upserts.join(amenity_links, "change_id")
                 .select(F.col("entity").alias("owner_type"), F.col("tkey").alias("owner_id"),
                         F.lit("amenity").alias("kind"), "term_id").distinct()
                 .join(base_links.select("owner_type", "owner_id", "kind", "term_id"),
                       ["owner_type", "owner_id", "kind", "term_id"], "left_anti"))
    out["links"] = base_links.unionByName(new_links, allowMissingColumns=True)

    summary = None
    for ent in tables:
        t = out[ent]
        part = t.select(F.lit(ent).alias("entity"), "id",
                        *[(F.col(c) if c in t.columns else F.lit(None)).cast(
                            {"is_non_profit": "boolean", "accepts_walk_ins": "boolean", "is_mat_program": "boolean",
                             "year_founded": "int", "beds_total": "int", "typical_stay_days": "int"}.get(c, "string"))
                          .alias(c) for c in APPLY_COLUMNS],
                        "last_seq")
        summary = part if summary is None else summary.unionByName(part)
    out["summary"] = summary
    rej_cols = ["change_id", "entity", "target_id", "op", "seq", "doc", "reason"]
    out["rejected"] = (rejected_static.select(*rej_cols)
                       .unionByName(rejected_create.select(*rej_cols)))
    for ent in tables:
        out[ent] = out[ent].drop("last_seq")
    return out


# Owned content a create document may nest: wire list field -> (content type,
# item fields as (wire name, column, type)). Items of reviews, stories and
# testimonials are objects; media are URL strings or profile objects.
OWNED_CONTENT = {
    "reviews": ("review", (("title", "title", "string"), ("body", "body", "string"),
                           ("rating", "rating", "int"), ("reviewerName", "author", "string"),
                           ("externalUrl", "url", "string"))),
    "stories": ("story", (("title", "title", "string"), ("body", "body", "string"),
                          ("slug", "label", "string"))),
    "testimonials": ("testimonial", (("quote", "body", "string"), ("attributionName", "author", "string"),
                                     ("source", "label", "string"))),
    "socialMediaProfiles": ("media", (("url", "url", "string"), ("platform", "label", "string"))),
}

# Item fields that must be set, per content type (a story also needs its slug).
OWNED_REQUIRED = {"review": ("body", "rating"), "story": ("title", "body", "label"),
                  "testimonial": ("body",), "media": ("url", "label")}

OWNED_COLUMNS = ["title", "body", "rating", "author", "url", "label"]


def owned_content(docs: DataFrame) -> DataFrame:
    """One row per nested review, story, testimonial or media item of each
    document (``change_id``, ``entity``, ``_v``): content type, position in
    its list, the item's fields and ``item_ok`` (required fields set, rating
    1-5). Hero and gallery image URLs become media rows labelled ``hero`` and
    ``gallery``. Every list is exploded in place, so a document's items never
    meet another document's."""
    parts = []
    for wire, (ctype, fields) in OWNED_CONTENT.items():
        items = F.try_variant_get("_v", f"$.{wire}", "array<variant>")
        part = docs.select("change_id", "entity", F.posexplode(F.coalesce(items, F.array().cast("array<variant>")))
                           .alias("position", "_item"))
        cols = {c: F.lit(None).cast("int" if c == "rating" else "string") for c in OWNED_COLUMNS}
        for name, col, typ in fields:
            cols[col] = F.try_variant_get("_item", f"$.{name}", typ)
        parts.append(part.select("change_id", "entity", F.lit(ctype).alias("content_type"), "position",
                                 *[cols[c].alias(c) for c in OWNED_COLUMNS]))
    gallery = docs.select("change_id", "entity", F.posexplode(F.coalesce(
        F.try_variant_get("_v", "$.galleryImageUrls", "array<string>"), F.array().cast("array<string>")))
        .alias("position", "url")).withColumn("label", F.lit("gallery"))
    hero = (docs.select("change_id", "entity", F.lit(0).alias("position"),
                        F.try_variant_get("_v", "$.heroImageUrl", "string").alias("url"))
            .filter(F.col("url").isNotNull()).withColumn("label", F.lit("hero")))
    for media in (gallery, hero):
        parts.append(media.select("change_id", "entity", F.lit("media").alias("content_type"), "position",
                                  *[(F.col(c) if c in ("url", "label") else
                                     F.lit(None).cast("int" if c == "rating" else "string")).alias(c)
                                    for c in OWNED_COLUMNS]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    ok = F.lit(True)
    for ctype, req in OWNED_REQUIRED.items():
        lacks = F.lit(False)
        for col in req:
            lacks = lacks | F.col(col).isNull() | (strip(F.col(col).cast("string")) == "")
        ok = ok & ~((F.col("content_type") == ctype) & lacks)
    ok = ok & ~((F.col("content_type") == "review") & ~F.col("rating").between(1, 5))
    return out.withColumn("item_ok", F.coalesce(ok, F.lit(False)))


def create_nested(d: Directory, changes: DataFrame) -> dict[str, DataFrame]:
    """Split nested create documents (upserts without a target) into flat
    rows: ``entities`` (entity, id, parent id, name, slug and the scalar
    fields), ``links`` (amenity connections, resolved to term ids),
    ``content`` (nested reviews, stories, testimonials and media, owned by
    the new entity) and ``rejected`` (documents that do not parse, hold
    non-whole integers, lack the fields a create needs, reference something
    unknown or nest an invalid item; a create is all or nothing). Ids derive
    from the natural key, as in ``apply_changes``."""
    parsed = parse_changes(changes).filter(F.col("target_id").isNull() & (F.col("op") == "upsert"))
    refs = resolve_refs(reference_items(parsed.filter("parse_ok")), d)
    unresolved = refs.filter(~F.col("resolved")).select("change_id").distinct().withColumn("_bad", F.lit(True))
    single = refs.filter(F.col("field") != "amenities").groupBy("change_id").pivot(
        "field", list(REFERENCE_FIELDS)).agg(F.first("resolved_id"))
    docs = (parsed.join(unresolved, "change_id", "left").join(
        single.select("change_id", *[F.col(w).alias(f"_ref_{w}") for w in REFERENCE_FIELDS]), "change_id", "left"))
    missing = F.lit(False)
    for ent, req in CREATE_REQUIRED.items():
        lacks = F.lit(False)
        for field in req:
            lacks = lacks | (F.col(f"_ref_{field}").isNull() if field in REFERENCE_FIELDS
                             else _typed(field, "string").isNull())
        missing = missing | ((F.col("entity") == ent) & lacks)
    content = owned_content(parsed.filter("parse_ok"))
    bad_items = (content.filter(~F.col("item_ok")).select("change_id").distinct()
                 .withColumn("_bad_item", F.lit(True)))
    docs = docs.join(bad_items, "change_id", "left")
    reason = (F.when(~F.col("parse_ok"), F.lit("bad_json"))
              .when(non_whole_fields(docs), F.lit("non_whole_number"))
              .when(F.col("_bad"), F.lit("unresolved_reference"))
              .when(missing, F.lit("missing_create_fields"))
              .when(F.col("_bad_item"), F.lit("invalid_nested_item")))
    docs = docs.withColumn("reason", reason)
    good = docs.filter(F.col("reason").isNull())
    key = F.when(F.col("entity") == "program", F.concat_ws("|", "_ref_campus", _typed("name", "string"))) \
        .otherwise(_typed("slug", "string"))
    prefix = F.element_at(F.create_map(*[x for k, v in ID_PREFIX.items() for x in (F.lit(k), F.lit(v))]), F.col("entity"))
    new_id = F.concat(prefix, F.lit("_n"), F.substring(F.sha2(F.concat_ws("|", "entity", key), 256), 1, 12))
    parent = F.when(F.col("entity") == "campus", F.col("_ref_rehabOrg")).when(F.col("entity") == "program",
                                                                              F.col("_ref_campus"))
    entities = good.select("change_id", "entity", new_id.alias("id"), parent.alias("parent_id"),
                           *[_typed(w, t).alias(c) for w, (c, t) in WIRE_FIELDS.items()],
                           F.col("_ref_levelOfCare").cast("bigint").alias("level_of_care_id"),
                           F.col("_ref_primaryEnvironment").cast("bigint").alias("primary_environment_id"))
    links = (good.select("change_id", "entity", new_id.alias("owner_id"))
             .join(refs.filter((F.col("field") == "amenities") & F.col("resolved"))
                   .select("change_id", F.col("resolved_id").cast("bigint").alias("term_id")), "change_id")
             .select("change_id", F.col("entity").alias("owner_type"), "owner_id", F.lit("amenity").alias("kind"),
                     "term_id").distinct())
    owned = (good.select("change_id", new_id.alias("owner_id"))
             .join(content, "change_id")
             .select("change_id", F.col("entity").alias("owner_type"), "owner_id", "content_type", "position",
                     *OWNED_COLUMNS))
    rejected = docs.filter(F.col("reason").isNotNull()).select("change_id", "entity", "doc", "reason")
    return {"entities": entities, "links": links, "content": owned, "rejected": rejected}
