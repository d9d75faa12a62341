"""Nested documents applied to the directory: organisations, campuses and programs with their terms,
payers, parent company, campuses, reviews, stories, testimonials and media.

The result is the one that applying the documents one by one in order would give, each wholly or not at
all. What a document may refer to depends on which earlier ones were accepted, so acceptance is
settled in rounds: each round looks every reference up among what the given tables and the documents
accepted so far provide before it, and the rounds end when nothing changes. A document depends
on earlier ones only, so there are at most as many rounds as the longest chain of documents that
build on each other, and the outcome doesn't depend on where the rounds begin. Fields are then folded per
entity, the latest document first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.contracts import FLAG, NUMBER, TEXT, WHOLE, problem, typed
from caregrid.operators.common import checkpointed
from caregrid.operators.search import Directory

# Fields of the wire format with a column in the directory, and their types.
FIELDS = {
    "org": {"slug": ("slug", TEXT), "name": ("name", TEXT), "legalName": ("legal_name", TEXT),
            "npi_number": ("npi_number", TEXT), "description": ("description", TEXT), "city": ("city", TEXT),
            "state": ("state", TEXT), "zip": ("zip", TEXT), "country": ("country", TEXT),
            "websiteUrl": ("website_url", TEXT), "mainPhone": ("main_phone", TEXT),
            "yearFounded": ("year_founded", WHOLE), "fullPrivatePrice": ("full_private_price", WHOLE),
            "isNonProfit": ("is_non_profit", FLAG), "verifiedExists": ("verified_exists", FLAG)},
    "campus": {"slug": ("slug", TEXT), "name": ("name", TEXT), "street": ("street", TEXT), "city": ("city", TEXT),
               "state": ("state", TEXT), "postalCode": ("postal_code", TEXT), "country": ("country", TEXT),
               "latitude": ("latitude", NUMBER), "longitude": ("longitude", NUMBER),
               "bedsTotal": ("beds_total", WHOLE), "bedsDetox": ("beds_detox", WHOLE),
               "bedsResidential": ("beds_residential", WHOLE),
               "bedsOutpatientCapacity": ("beds_outpatient_capacity", WHOLE),
               "acceptsWalkIns": ("accepts_walk_ins", FLAG), "hasOnsiteMD": ("has_onsite_md", FLAG),
               "hasTwentyFourHourNursing": ("has_24h_nursing", FLAG)},
    "program": {"name": ("name", TEXT), "sessionScheduleSummary": ("session_schedule", TEXT),
                "minLengthOfStayDays": ("min_stay_days", WHOLE), "maxLengthOfStayDays": ("max_stay_days", WHOLE),
                "typicalLengthOfStayDays": ("typical_stay_days", WHOLE),
                "staffToPatientRatio": ("staff_to_patient_ratio", NUMBER),
                "acceptsCourtOrdered": ("accepts_court_ordered", FLAG),
                "acceptsMedicallyComplex": ("accepts_medically_complex", FLAG),
                "acceptsSelfReferral": ("accepts_self_referral", FLAG), "hasOnsiteMD": ("has_onsite_md", FLAG),
                "hasTwentyFourHourNursing": ("has_24h_nursing", FLAG), "isDetoxPrimary": ("is_detox_primary", FLAG),
                "isMATProgram": ("is_mat_program", FLAG),
                "waitlistCategory": ("waitlist_category", ("LONG", "MEDIUM", "NONE", "SHORT"))},
}
# Fields that are typed but have no column.
OTHER_FIELDS = {
    "org": {"baseCurrency": TEXT, "defaultTimeZone": TEXT, "galleryImageUrls": [TEXT], "heroImageUrl": TEXT,
            "mainEmail": TEXT, "otherSourceUrls": [TEXT], "primarySourceUrl": TEXT, "tagline": TEXT},
    "campus": {"description": TEXT, "directionsSummary": TEXT, "displayName": TEXT, "email": TEXT,
               "galleryImageUrls": [TEXT], "heroImageUrl": TEXT, "phone": TEXT, "timeZone": TEXT, "visitingHours": TEXT},
    "program": {"slug": TEXT, "checkInDays": [TEXT], "clinicalFocusSummary": TEXT, "description": TEXT,
                "galleryImageUrls": [TEXT], "heroImageUrl": TEXT, "intakeEmail": TEXT, "intakePhone": TEXT,
                "shortName": TEXT, "targetPopulationSummary": TEXT, "waitlistDescription": TEXT},
}
# What a new entity must have, and a known one must not lose.
REQUIRED = {"org": ("name", "slug"), "program": ("name", "slug", "levelOfCareSlug"),
            "campus": ("name", "slug", "street", "city", "state", "postalCode", "country")}
# Lists of vocabulary terms, matched by slug (languages by code).
TERM_LISTS = {
    "org": {"accreditations": "accreditation", "amenities": "amenity", "detoxServices": "detox_service",
            "environments": "environment", "languages": "language", "levelsOfCare": "level_of_care",
            "luxuryTiers": "luxury_tier", "populations": "population", "programFeaturesGlobal": "program_feature",
            "services": "service", "settingStyles": "setting_style"},
    "campus": {"amenities": "amenity", "environments": "environment", "languages": "language",
               "luxuryTiers": "luxury_tier", "populations": "population", "settingStyles": "setting_style"},
    "program": {"amenities": "amenity", "detoxServices": "detox_service", "features": "program_feature",
                "languages": "language", "matTypes": "mat_type", "populations": "population", "services": "service",
                "substances": "substance"},
}
# Single references: the field that holds an id, the one that holds a slug, what they refer to and the column.
SINGLE = {
    "org": [],
    "campus": [("rehabOrgId", "rehabOrgSlug", "org", "org_id"),
               (None, "primaryEnvironmentSlug", "environment", "primary_environment_id"),
               (None, "primaryLuxuryTierSlug", "luxury_tier", "primary_luxury_tier_id"),
               (None, "primarySettingStyleSlug", "setting_style", "primary_setting_style_id")],
    "program": [("campusId", "campusSlug", "campus", "campus_id"),
                (None, "levelOfCareSlug", "level_of_care", "level_of_care_id")],
}
CARE_TYPES = ("AFTERCARE", "DETOX", "IOP", "OTHER", "OUTPATIENT", "PHP", "RESIDENTIAL", "SOBER_LIVING", "TELEHEALTH")
# Fields that a new term takes from its item, and their columns.
TERM_FIELDS = {"displayName": ("display_name", TEXT), "description": ("description", TEXT),
               "companyName": ("company_name", TEXT), "payerType": ("payer_type", TEXT),
               "type": ("care_type", CARE_TYPES), "rank": ("tier_rank", WHOLE),
               "medicationClass": ("medication_class", TEXT), "category": ("category", TEXT)}
COMPANY_FIELDS = {"name": "name", "websiteUrl": "website_url", "headquartersCity": "headquarters_city",
                  "headquartersState": "headquarters_state"}

# Owned content: list field, kind, and the fields for its text, title, rating, author, platform and mark.
CONTENT = [("reviews", "review", "body", "title", "rating", "reviewerName", None, "isFeatured"),
           ("stories", "story", "body", "title", None, None, None, "isFeatured"),
           ("testimonials", "testimonial", "quote", None, None, "attributionName", None, "isFeatured"),
           ("socialMediaProfiles", "social_profile", "url", None, None, None, "platform", None),
           ("youtubeChannels", "video_channel", "url", None, None, None, None, None)]
_REVIEW = {"body!": TEXT, "rating!": WHOLE, "title": TEXT, "reviewerName": TEXT, "isFeatured": FLAG,
           "source": ("FACEBOOK", "GOOGLE", "HEALTHGRADES", "INTERNAL", "OTHER"),
           "reviewerType": ("CLINICIAN", "LOVED_ONE", "OTHER", "PATIENT")}
_STORY = {"slug!": TEXT, "title!": TEXT, "body!": TEXT, "isFeatured": FLAG, "storyType": (
    "FAMILY_STORY", "ORIGIN_STORY", "OTHER", "OUTCOME_CASE", "PATIENT_STORY", "PROGRAM_OVERVIEW")}
_CONTENT_ITEMS = {"reviews": _REVIEW, "stories": _STORY,
                  "testimonials": {"quote!": TEXT, "attributionName": TEXT, "isFeatured": FLAG},
                  "socialMediaProfiles": {"platform!": TEXT, "url!": TEXT}, "youtubeChannels": {"url!": TEXT}}


def _plain(entity: str) -> dict:
    return {wire: kind for wire, (_, kind) in FIELDS[entity].items()} | OTHER_FIELDS[entity]


def contract_of(entity: str) -> dict:
    """The contract of an entity's documents; what a new entity needs is checked where it is new."""
    term = {wire: kind for wire, (_, kind) in TERM_FIELDS.items()}
    found = {"id!": TEXT} | _plain(entity)
    for name, kind in TERM_LISTS[entity].items():
        found[name] = [({"code!": TEXT} if kind == "language" else {"slug!": TEXT}) | term]
    for by_id, by_slug, *_ in SINGLE[entity]:
        found |= {name: TEXT for name in (by_id, by_slug) if name}
    found |= {name: [item] for name, item in _CONTENT_ITEMS.items() if entity == "org" or name != "youtubeChannels"}
    if entity == "program":
        del found["socialMediaProfiles"]
    if entity == "org":
        create = _plain("campus") | {by_slug: TEXT for _, by_slug, kind, _ in SINGLE["campus"] if kind != "org"}
        create = {name + "!" * (name in REQUIRED["campus"]): kind for name, kind in create.items()}
        found |= {
            "campuses": [{"id": TEXT, "slug": TEXT, "create": create}],
            "parentCompany": {"id": TEXT, "slug": TEXT, "verifiedExists": FLAG} | {x: TEXT for x in COMPANY_FIELDS},
            "insurancePayers": [{"insurancePayer!": {"id": TEXT, "slug": TEXT} | term, "averageAdmissionPrice": WHOLE,
                                 "scope": ("CAMPUS", "ORG", "PROGRAM"), "networkStatus": (
                                     "CASE_BY_CASE", "IN_NETWORK", "OUT_OF_NETWORK", "UNKNOWN")}],
            "paymentOptions": [{"paymentOption!": {"id": TEXT, "slug": TEXT} | term}],
        }
    return found


ENTITIES = ("org", "campus", "program")
CONTRACTS = {entity: contract_of(entity) for entity in ENTITIES}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def type_documents(documents: DataFrame, create: bool = False) -> DataFrame:
    """Type documents (``document_id``, ``entity``, ``doc``) against their entity's contract.

    Adds ``reason`` (null for a right document), the fields it has (``given``) and, in the column named for
    its entity, the typed document. A required field may be absent, but not null. With ``create`` it needs no id.
    """
    contracts = {entity: {k: x for k, x in CONTRACTS[entity].items() if k != "id!" or not create} for entity in ENTITIES}
    value = F.col("value")
    parsed = documents.select("document_id", "entity", "doc", F.try_parse_json("doc").alias("value"))
    reason = F.when(value.isNull() | ~F.schema_of_variant(value).startswith("OBJECT"), "bad_json")
    reason = reason.when(~F.col("entity").isin(*ENTITIES) | F.col("entity").isNull(), "unknown_entity")
    for entity in ENTITIES:
        nulls = [F.when(F.is_variant_null(F.try_variant_get(value, f"$.{name}", "variant")),
                        F.lit(f"missing_field {name}")) for name in REQUIRED[entity]]
        reason = reason.when(F.col("entity") == entity, F.coalesce(*nulls, problem("value", contracts[entity])))
    checked = checkpointed(parsed.select("document_id", "entity", "doc", reason.alias("reason")))
    right, value = F.col("reason").isNull(), F.parse_json("doc")
    return checked.select("document_id", "entity", "doc", "reason",
                          F.when(right, F.json_object_keys("doc")).alias("given"),
                          *[F.when(right & (F.col("entity") == entity), typed(value, CONTRACTS[entity])).alias(entity)
                            for entity in ENTITIES])


ITEM = {"field": "string", "target": "string", "by_id": "boolean", "key": "string", "make": "boolean", "part_of": "string",
        **{column: "int" if kind == WHOLE else "string" for column, kind in TERM_FIELDS.values()},
        "scope": "string", "network_status": "string", "self_pay_price": "int"}


def _item(**given: str) -> str:
    """SQL for one reference; what isn't given is null."""
    return "named_struct(" + ", ".join(f"'{name}', CAST({given.get(name, 'NULL')} AS {kind})" for name, kind in ITEM.items()) + ")"


def _term(item: str) -> dict[str, str]:
    return {column: f"{item}.{wire}" for wire, (column, _) in TERM_FIELDS.items()}


def references(entity: str) -> Column:
    """Everything that a typed document refers to, as one list: parents, terms, payers, company and campuses."""
    found = []
    for by_id, by_slug, target, column in SINGLE[entity]:
        own, slug = f"{entity}.{by_id}" if by_id else "NULL", f"{entity}.{by_slug}"
        item = _item(field=f"'{column}'", target=f"'{target}'", by_id=f"{own} IS NOT NULL", key=f"coalesce({own}, {slug})", make="false")
        found.append(f"array(CASE WHEN coalesce({own}, {slug}) IS NOT NULL THEN {item} END)")
    for name, kind in TERM_LISTS[entity].items():
        key = "x.code" if kind == "language" else "x.slug"
        item = _item(field="'terms'", target=f"'{kind}'", by_id="false", key=key, make="true", **_term("x"))
        found.append(f"transform({entity}.{name}, x -> {item})")
    if entity == "org":
        def keyed(x: str) -> dict[str, str]:
            return {"by_id": f"{x}.id IS NOT NULL", "key": f"coalesce({x}.id, {x}.slug)", "make": f"{x}.id IS NULL AND {x}.slug IS NOT NULL"}

        company = _item(field="'company'", target="'company'", **keyed("org.parentCompany"))
        payer = _item(field="'terms'", target="'insurance_payer'", **keyed("x.insurancePayer"), **_term("x.insurancePayer"),
                      scope="coalesce(x.scope, 'ORG')", network_status="coalesce(x.networkStatus, 'UNKNOWN')",
                      self_pay_price="x.averageAdmissionPrice")
        option = _item(field="'terms'", target="'payment_option'", **keyed("x.paymentOption"), **_term("x.paymentOption"))
        campus = _item(field="'campuses'", target="'campus'", by_id="x.id IS NOT NULL", key="coalesce(x.id, x.slug, x.create.slug)",
                       make="x.id IS NULL AND x.create IS NOT NULL")
        found += [f"array(CASE WHEN coalesce(org.parentCompany.id, org.parentCompany.slug) IS NOT NULL THEN {company} END)",
                  f"transform(org.insurancePayers, x -> {payer})", f"transform(org.paymentOptions, x -> {option})",
                  f"transform(org.campuses, x -> {campus})"]
        for _, by_slug, target, column in SINGLE["campus"][1:]:
            item = _item(field=f"'{column}'", target=f"'{target}'", by_id="false", key=f"x.create.{by_slug}", make="false",
                         part_of="coalesce(x.slug, x.create.slug)")
            found.append(f"transform(org.campuses, x -> CASE WHEN x.create.{by_slug} IS NOT NULL THEN {item} END)")
    return F.expr("array_compact(concat(" + ", ".join(f"coalesce({x}, array())" for x in found) + "))")


def _new_id(target: Column, key: Column) -> Column:
    """The id of what a document creates, the same in every run."""
    number = F.xxhash64(target, key).bitwiseAND(F.lit((1 << 62) - 1))
    return F.when(target.isin(*ENTITIES, "company"), F.concat(target, F.lit("_"), F.lower(F.hex(number)))).otherwise(number.cast("string"))


def provided(made: DataFrame) -> DataFrame:
    """What documents would create (``document_id, target, key``), each thing once, from its first document on.

    However many documents name a missing term, a reference to it meets one row.
    """
    return made.groupBy("target", "key").agg(F.min("document_id").alias("since")).select(
        "target", F.lit(False).alias("by_id"), "key", _new_id(F.col("target"), F.col("key")).alias("id"), "since",
        F.lit(None).cast("long").alias("until"))


@dataclass
class Settled:
    """Which documents are accepted, and what the references of these lead to."""
    accepted: DataFrame
    rejected: DataFrame
    items: DataFrame


def settle(docs: DataFrame, items: DataFrame, directory: Directory, unique_slugs: bool) -> Settled:
    """Settle which documents are accepted (see the module's description).

    ``docs`` has ``document_id, entity, id, slug, complete`` (may create its entity) and ``items`` the references
    with ``document_id``. With ``unique_slugs`` a document that creates an entity needs a slug that no entity has.
    """
    named = ["target", "by_id", "key"]
    orgs = directory.orgs.select(F.lit("org").alias("target"), "id", "slug")
    campuses = directory.campuses.select(F.lit("campus").alias("target"), "id", "slug")
    programs = directory.programs.select(F.lit("program").alias("target"), "id", F.lit(None).cast("string").alias("slug"))
    entities = _union([orgs, campuses, programs])
    terms = directory.terms.select(F.col("kind").alias("target"), F.col("term_id").cast("string").alias("id"),
                                   F.when(F.col("kind") == "language", F.col("code")).otherwise(F.col("slug")).alias("slug"))
    companies = directory.companies.select(F.lit("company").alias("target"), F.col("company_id").alias("id"), "slug")
    fixed = terms.unionByName(companies)
    fixed = (_union([fixed.select("target", F.lit(True).alias("by_id"), F.col("id").alias("key"), "id"),
                     fixed.select("target", F.lit(False).alias("by_id"), F.col("slug").alias("key"), "id")])
             .where("key is not null").groupBy(*named).agg(F.min("id").alias("found")))
    items = checkpointed(items.withColumn("item", F.monotonically_increasing_id()).join(fixed, named, "left"))
    # Terms and companies keep their slugs. All else, and what may be created on the way, is looked up in rounds.
    open_ = items.where("found is null").select("document_id", "item", *named, "make")
    if unique_slugs:
        own = docs.where("slug is not null and entity <> 'program'").select(
            "document_id", F.lit(-1).cast("long").alias("item"), F.col("entity").alias("target"),
            F.lit(False).alias("by_id"), F.col("slug").alias("key"), F.lit(None).cast("boolean").alias("make"))
        open_ = open_.unionByName(own)
    open_ = checkpointed(open_)
    wanted = open_.select(*named).distinct()
    changed = docs.select(F.col("entity").alias("target"), "id").distinct()
    known = checkpointed(entities.join(changed, ["target", "id"], "left_semi").select("target", "id").distinct())
    before = F.lit(-(1 << 62)).alias("since")
    slugs = checkpointed(entities.join(wanted.where("not by_id").withColumnRenamed("key", "slug"), ["target", "slug"], "left_semi")
                         .select("target", "id", "slug", before))
    ids = checkpointed(entities.join(wanted.where("by_id").withColumnRenamed("key", "id"), ["target", "id"], "left_semi")
                       .select("target", F.lit(True).alias("by_id"), F.col("id").alias("key"), "id", before,
                               F.lit(None).cast("long").alias("until")))
    docs = checkpointed(docs.withColumnRenamed("entity", "target")
                        .join(known.withColumn("known", F.lit(True)), ["target", "id"], "left")
                        .withColumn("known", F.col("known").isNotNull()))

    accepted = docs.withColumn("ok", F.lit(True))
    made = open_.where("make").select("document_id", "target", "key")
    last = None
    while True:
        ok = accepted.where("ok")
        first = ok.where("not known").groupBy("target", "id").agg(F.min("document_id").alias("since"))
        following = Window.partitionBy("target", "id").orderBy("since")
        names = (slugs.unionByName(ok.where("slug is not null").select("target", "id", "slug", F.col("document_id").alias("since")))
                 .select("target", F.lit(False).alias("by_id"), F.col("slug").alias("key"), "id", "since",
                         F.lead("since").over(following).alias("until")))
        new = provided(made)
        facts = _union([ids, names, new, first.select("target", F.lit(True).alias("by_id"), F.col("id").alias("key"), "id", "since",
                                                      F.lit(None).cast("long").alias("until"))])
        facts = facts.join(wanted, named, "left_semi")
        found = (open_.join(facts, named)
                 .where("since < document_id and (until is null or document_id <= until)")
                 .groupBy("document_id", "item").agg(F.min("id").alias("found")))
        looked_up = checkpointed(open_.join(found, ["document_id", "item"], "left"))
        taken = F.col("make").isNull() & F.col("found").isNotNull()
        dangling = ~F.col("make") & F.col("found").isNull()
        broken = (looked_up.where(taken | dangling).groupBy("document_id")
                  .agg(F.max(taken).alias("taken"), F.max(dangling).alias("dangling")))
        is_new = F.lit(unique_slugs) | (~F.col("known") & (F.col("since").isNull() | (F.col("since") >= F.col("document_id"))))
        reason = (F.when(is_new & ~F.col("complete"), "incomplete").when(F.col("dangling"), "dangling_reference")
                  .when(is_new & F.col("taken"), "slug_taken"))
        accepted = checkpointed(docs.join(first, ["target", "id"], "left").join(broken, "document_id", "left")
                                .select(*docs.columns, is_new.alias("is_new"), reason.alias("reason"), reason.isNull().alias("ok")))
        made = (looked_up.where("make and found is null")
                .join(accepted.where("ok").select("document_id"), "document_id", "left_semi").select("document_id", "target", "key"))
        made = checkpointed(made)
        state = (accepted.where("ok").select(F.xxhash64("document_id").alias("h"))
                 .unionAll(made.select(F.xxhash64("document_id", "target", "key")))
                 .agg(F.count("*"), F.sum(F.col("h").cast("decimal(20)")), F.bit_xor("h")).first())
        if state == last:
            break
        last = state

    ok = accepted.where("ok").withColumnRenamed("target", "entity")
    later = looked_up.where("item >= 0").select("item", F.col("found").alias("later"))
    settled = (items.join(ok.select("document_id", "entity", F.col("id").alias("owner_id")), "document_id")
               .join(later, "item", "left")
               .withColumn("created", F.coalesce("found", "later").isNull())
               .withColumn("found", F.coalesce("found", "later", _new_id(F.col("target"), F.col("key")))))
    return Settled(ok, accepted.where("not ok").select("document_id", "reason"), checkpointed(settled.drop("later", "item")))


def _latest(value: Column, at: Column | None = None) -> Column:
    """The value of the latest document that has it, in a struct; null if none has."""
    found = F.struct(F.col("document_id").alias("at"), value.alias("value"))
    return F.max(found if at is None else F.when(at, found))


def _overwritten(old: DataFrame, new: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``old`` by id with the values that ``new`` has for them, and the rows that only ``new`` has."""
    kinds = dict(old.dtypes)
    renamed = new.select("id", *[F.col(c).alias(f"_{c}") for c in columns])
    return (old.join(renamed, "id", "full_outer")
            .select(*[F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value").cast(kinds[c])).otherwise(F.col(c)).alias(c)
                      if c in columns else F.col(c) for c in old.columns]))


def apply_documents(directory: Directory, documents: DataFrame, create: bool = False) -> dict[str, DataFrame]:
    """Insert or partly update entities from nested documents, as if one by one in ``document_id`` order.

    ``documents`` has ``document_id`` (each once), ``entity`` and ``doc`` (JSON text with an ``id``). With ``create``
    documents have no id: each makes a new entity, whose slug no organisation or campus may have. Returns the new
    tables ``orgs`` (with ``parent_company_id``), ``campuses``, ``programs``, ``terms``, ``links``, ``companies`` and
    ``content``, the ``rejected`` documents with their reason, and ``applied``: the accepted documents with the
    entity's id and whether they created it. Null, unparseable and unknown documents are rejected;
    unnamed and unknown fields are ignored. Existing links, terms and content stay as they are.
    """
    typed_docs = checkpointed(type_documents(documents, create))
    right = typed_docs.where("reason is null")
    parts, items = [], []
    for entity in ENTITIES:
        doc, own = F.col(entity), right.where(F.col("entity") == entity)
        complete = [doc[name].isNotNull() for name in REQUIRED[entity]]
        if entity != "org":
            complete.append(F.coalesce(*[doc[name] for name in SINGLE[entity][0][:2]]).isNotNull())
        # A new entity is named after its first document, so that a second one finds its slug taken.
        id_ = _new_id(F.lit(entity), F.concat_ws("/", doc["slug"], F.col("document_id"))) if create else doc["id"]
        parts.append(own.select("document_id", "entity", id_.alias("id"), doc["slug"].alias("slug"),
                                reduce(lambda a, b: a & b, complete).alias("complete")))
        items.append(own.select("document_id", F.explode(references(entity)).alias("ref")).select("document_id", "ref.*"))
    settled = settle(_union(parts), _union(items), directory, create)
    accepted = settled.accepted.select("document_id", "entity", "id", "is_new")
    docs = right.drop("entity", "reason").join(accepted, "document_id")
    refs = settled.items

    tables = {"org": directory.orgs.withColumn("parent_company_id", F.lit(None).cast("string")),
              "campus": directory.campuses, "program": directory.programs}
    # Campuses that organisations create or connect, with the organisation.
    linked = refs.where("field = 'campuses'").select("document_id", F.col("found").alias("id"), "key", "created",
                                                     F.col("owner_id").alias("org_id"))
    made = (docs.where("entity = 'org'").select("document_id", F.explode("org.campuses").alias("campus"))
            .where("campus.id is null and campus.create is not null")
            .select("document_id", F.coalesce("campus.slug", "campus.create.slug").alias("key"), "campus.create")
            .join(linked.where("created"), ["document_id", "key"]).withColumn("slug", F.col("key")))
    result = {}
    for entity, table in tables.items():
        own, kept = docs.where(F.col("entity") == entity), [c for c in table.columns if c not in ("id", "updated_at")]
        values = {column: (F.col(f"{entity}.{wire}"), F.array_contains("given", wire))
                  for wire, (column, _) in FIELDS[entity].items()}
        folded = own.groupBy("id").agg(*[_latest(value, has).alias(column) for column, (value, has) in values.items()])
        single = {column: names for *names, _, column in SINGLE[entity]} | ({"parent_company_id": (None, "parentCompany")} if entity == "org" else {})
        # A null reference takes the old one away, but every campus and program keeps a parent.
        cleared = [own.where(F.array_contains("given", by_slug) & F.col(f"{entity}.{by_slug}").isNull())
                   .select("document_id", "id", F.lit(column).alias("field"), F.lit(None).cast("string").alias("found"))
                   for column, (by_id, by_slug) in single.items() if by_id is None]
        field = F.when(F.col("field") == "company", "parent_company_id").otherwise(F.col("field"))
        set_ = refs.where((F.col("entity") == entity) & field.isin(*single)).select(
            "document_id", F.col("owner_id").alias("id"), field.alias("field"), "found")
        if entity == "campus":
            set_ = set_.unionByName(linked.select("document_id", "id", F.lit("org_id").alias("field"), F.col("org_id").alias("found")))
            primary = refs.where("part_of is not null").select("document_id", F.col("part_of").alias("key"), "field", "found")
            set_ = set_.unionByName(linked.where("created").select("document_id", "key", "id").join(primary, ["document_id", "key"])
                                    .select("document_id", "id", "field", "found"))
            plain = {column: F.col("slug") if column == "slug" else F.col(f"create.{wire}")
                     for wire, (column, _) in FIELDS["campus"].items()}
            new = made.groupBy("id").agg(*[_latest(value).alias(column) for column, value in plain.items()])
            folded = folded.unionByName(new)
        pointed = _union([set_, *cleared]).groupBy("id").agg(*[
            _latest(F.col("found"), F.col("field") == column).alias(column) for column in single])
        columns = [c for c in kept if c in values or c in single]
        changes = folded.join(pointed, "id", "full_outer")
        result[{"org": "orgs", "campus": "campuses", "program": "programs"}[entity]] = _overwritten(table, changes, columns)

    terms = refs.where("field = 'terms'")
    fresh = [column for column, _ in TERM_FIELDS.values()]
    new_terms = (terms.where("created").groupBy(F.col("target").alias("kind"), "key")
                 .agg(F.min(F.struct("document_id", *fresh)).alias("t"))
                 .select(_new_id(F.col("kind"), F.col("key")).cast("long").alias("term_id"), "kind",
                         F.when(F.col("kind") != "language", F.col("key")).alias("slug"),
                         F.when(F.col("kind") == "language", F.col("key")).alias("code"),
                         F.coalesce("t.display_name", "key").alias("display_name"), F.coalesce("t.description", F.lit("")).alias("description"),
                         *[F.col(f"t.{c}") for c in fresh[2:]]))
    result["terms"] = directory.terms.unionByName(new_terms)
    link = ["owner_type", "owner_id", "kind", "term_id"]
    more = ["scope", "network_status", "self_pay_price"]
    wanted = (terms.select("document_id", F.col("entity").alias("owner_type"), "owner_id", F.col("target").alias("kind"),
                           F.col("found").cast("long").alias("term_id"), *more)
              .groupBy(*link).agg(F.min(F.struct("document_id", *more)).alias("l")).select(*link, *[F.col(f"l.{c}") for c in more]))
    result["links"] = directory.links.unionByName(wanted.join(directory.links, link, "left_anti"))
    companies = (docs.where("entity = 'org'").select("document_id", "org.parentCompany.*")
                 .join(refs.where("field = 'company' and created").select("document_id", "key", "found"), "document_id")
                 .groupBy(F.col("found").alias("company_id"), F.col("key").alias("slug"))
                 .agg(F.min(F.struct("document_id", *[F.col(wire).alias(c) for wire, c in COMPANY_FIELDS.items()], "verifiedExists")).alias("c"))
                 .select("company_id", "slug", F.coalesce("c.name", "slug").alias("name"), "c.website_url", "c.headquarters_city",
                         "c.headquarters_state", F.coalesce("c.verifiedExists", F.lit(False)).alias("verified_exists")))
    result["companies"] = directory.companies.unionByName(companies)

    owned = []
    for entity in ENTITIES:
        for name, kind, *fields in CONTENT:
            if name not in CONTRACTS[entity]:
                continue
            columns = [(F.col(f"x.{wire}") if wire else F.lit(None)).cast(as_).alias(column) for wire, column, as_ in zip(
                fields, ("text", "title", "rating", "author", "platform", "is_featured"),
                ("string", "string", "int", "string", "string", "boolean"), strict=True)]
            owned.append(docs.where(F.col("entity") == entity).select(
                "document_id", F.lit(entity).alias("owner_type"), F.col("id").alias("owner_id"), F.explode(f"{entity}.{name}").alias("x"))
                .select("document_id", "owner_type", "owner_id", F.lit(kind).alias("kind"), *columns))
    each = ["owner_type", "owner_id", "kind", "text"]
    rest = ["title", "rating", "author", "platform", "is_featured"]
    content = (_union(owned).groupBy(*each).agg(F.min(F.struct("document_id", *rest)).alias("c"))
               .join(directory.content, each, "left_anti")
               .select(F.xxhash64(*each).bitwiseAND(F.lit((1 << 62) - 1)).alias("content_id"), *each, *[F.col(f"c.{c}") for c in rest[:-1]],
                       F.coalesce("c.is_featured", F.lit(False)).alias("is_featured"), F.current_timestamp().alias("created_at")))
    result["content"] = directory.content.unionByName(content)
    result["rejected"] = (typed_docs.where("reason is not null").select("document_id", "reason").unionByName(settled.rejected)
                          .join(documents, "document_id"))
    result["applied"] = accepted
    return result
