"""Directory search and report jobs over a table folder.

The search jobs run fixed, named example searches (the kind a directory
front end issues) over the whole tables and return one row per (case,
match). Vocabulary terms are looked up by display name, never by a fixed id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.operators import directory as D
from caregrid.operators import search as S
from caregrid.operators.common import checkpointed
from caregrid.operators.payer_codes import insert_payer_codes
from caregrid.operators.prospects import page
from caregrid.operators.reconcile import missing_npis, registry_drift, with_found_npis
from caregrid.operators.registry import csv_prospects
from caregrid.sources.sinks import RunOutputs
from caregrid.sources.tables import read_registry_rows, read_table


def load_directory(spark: SparkSession, root: str) -> S.Directory:
    return S.Directory(
        orgs=read_table(spark, root, "directory_orgs"),
        campuses=read_table(spark, root, "directory_campuses"),
        programs=read_table(spark, root, "directory_programs"),
        links=read_table(spark, root, "term_links"),
        terms=read_table(spark, root, "vocab_terms"),
        companies=read_table(spark, root, "parent_companies"),
        content=read_table(spark, root, "owned_content"),
    )


def _cases(frames: list[tuple[str, DataFrame]], cols: list[str]) -> DataFrame:
    out = None
    for name, df in frames:
        part = df.select(F.lit(name).alias("case_name"), *cols)
        out = part if out is None else out.unionByName(part)
    return out


def where_string(spark: SparkSession, root: str) -> DataFrame:
    """Organisations by string conditions on their name."""
    orgs = read_table(spark, root, "directory_orgs").select("id", "name")
    return _cases([
        ("contains_recovery", S.where_string(orgs, "name", "contains", "Recovery")),
        ("starts_with_harbor_insensitive", S.where_string(orgs, "name", "startsWith", "harbor", insensitive=True)),
        ("ends_with_inc", S.where_string(orgs, "name", "endsWith", "Inc.")),
        ("equals_cedar_behavioral_health", S.where_string(orgs, "name", "equals", "Cedar Behavioral Health")),
        ("in_two_names", S.where_string(orgs, "name", "in", ["Juniper Sober Living", "Beacon Clinic, LLC"])),
    ], ["id", "name"])


def where_range(spark: SparkSession, root: str) -> DataFrame:
    """Campuses by integer bed ranges and programs by a staffing-ratio range."""
    d = load_directory(spark, root)
    return _cases([
        ("campus_beds_detox_10_30", S.where_range(d.campuses, "beds_detox", 10, 30)),
        ("campus_beds_total_min_100", S.where_range(d.campuses, "beds_total", 100, None)),
        ("program_ratio_max_0_25", S.where_range(d.programs, "staff_to_patient_ratio", None, 0.25)),
    ], ["id"])


def where_values(spark: SparkSession, root: str) -> DataFrame:
    """Entities by boolean equality and by membership in lists."""
    d = load_directory(spark, root)
    first_codes = [r[0] for r in d.campuses.orderBy("id").limit(100).select("postal_code").collect()]
    by_place = S.where_values(S.where_values(d.campuses, "state", ["NY", "NJ", "PR"]), "postal_code", first_codes)
    return _cases([
        ("campus_no_walk_ins", S.where_values(d.campuses, "accepts_walk_ins", False)),
        ("campus_state_and_postal_code", by_place),
        ("program_waitlist_long", S.where_values(d.programs, "waitlist_category", ["LONG"])),
    ], ["id"])


def text_search(spark: SparkSession, root: str) -> DataFrame:
    """Free-text search over organisations and campuses."""
    d = load_directory(spark, root)
    frames = []
    for term in ("detox", "ÉLAN", "ville"):
        frames.append(S.text_search(d.orgs, term, S.ORG_SEARCH_COLUMNS)
                      .select(F.lit(term).alias("term"), F.lit("org").alias("entity_type"), "id"))
        frames.append(S.text_search(d.campuses, term, S.CAMPUS_SEARCH_COLUMNS)
                      .select(F.lit(term).alias("term"), F.lit("campus").alias("entity_type"), "id"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def within_radius(spark: SparkSession, root: str) -> DataFrame:
    """Campuses within a distance of three points, one across the antimeridian."""
    campuses = read_table(spark, root, "directory_campuses")
    return _cases([
        ("new_york_50km", S.within_radius(campuses, 40.7, -74.0, 50.0)),
        ("antimeridian_100km", S.within_radius(campuses, 52.0, 179.99, 100.0)),
        ("miami_0km", S.within_radius(campuses, 25.0, -80.0, 0.0)),
    ], ["id", "distance_km"])


def with_facet(spark: SparkSession, root: str) -> DataFrame:
    """Organisations linked to terms of one vocabulary kind."""
    d = load_directory(spark, root)
    accreditations = [r[0] for r in d.terms.filter(F.col("kind") == "accreditation").select("term_id").collect()]
    spanish = S.term_ids(d.terms, "language", ["Spanish"])
    return _cases([
        ("accreditation_any", S.with_facet(d.orgs, d.links, "org", "accreditation", accreditations)),
        ("language_spanish", S.with_facet(d.orgs, d.links, "org", "language", spanish)),
        ("amenity_empty_list", S.with_facet(d.orgs, d.links, "org", "amenity", [])),
    ], ["id"])


def with_related(spark: SparkSession, root: str) -> DataFrame:
    """Filters through the organisation, campus, program hierarchy."""
    d = load_directory(spark, root)
    methadone = S.term_ids(d.terms, "mat_type", ["Methadone"])
    detox = S.term_ids(d.terms, "level_of_care", ["Medical detox"])
    camps = S.existing_campuses(d)
    progs = S.existing_programs(d)
    orgs_hi_ak = S.semi(d.orgs, camps.filter(F.col("state").isin("HI", "AK")).select("org_id"))
    meth_progs = progs.join(S.linked(d.links, "program", "mat_type", methadone), F.col("id") == F.col("_id"), "left_semi")
    meth_camps = camps.join(meth_progs.select(F.col("campus_id").alias("_cid")), F.col("id") == F.col("_cid"), "left_semi")
    orgs_meth = S.semi(d.orgs, meth_camps.select("org_id"))
    camps_detox = S.semi(camps, progs.filter(F.col("level_of_care_id").isin(detox)).select("campus_id"))
    ca_orgs = d.orgs.filter(F.col("state") == "CA").select(F.col("id").alias("_oid"))
    ca_camps = camps.join(ca_orgs, F.col("org_id") == F.col("_oid"), "left_semi").select(F.col("id").alias("_cid"))
    progs_ca = progs.join(ca_camps, F.col("campus_id") == F.col("_cid"), "left_semi")
    return _cases([
        ("orgs_with_campus_in_hi_ak", orgs_hi_ak),
        ("orgs_with_methadone_program", orgs_meth),
        ("campuses_with_medical_detox_program", camps_detox),
        ("programs_of_ca_orgs", progs_ca),
    ], ["id"])


def accepting_payers(spark: SparkSession, root: str) -> DataFrame:
    """Organisations, campuses and programs accepting Medicaid or Bluewater
    Health Plan, directly or through the hierarchy."""
    d = load_directory(spark, root)
    payers = S.term_ids(d.terms, "insurance_payer", ["Medicaid", "Bluewater Health Plan"])
    return S.accepting_payers(d, payers)


def find_orgs(spark: SparkSession, root: str) -> DataFrame:
    """An organisation search combining text, range, flag, place, facet,
    hierarchy and acceptance filters."""
    d = load_directory(spark, root)
    amenities = [r[0] for r in d.terms.filter(F.col("kind") == "amenity").orderBy("term_id").limit(2)
                 .select("term_id").collect()]
    medicaid = S.term_ids(d.terms, "insurance_payer", ["Medicaid"])
    return S.find_orgs(d, states=["CA", "TX"], search="recovery", yearFounded={"min": 1980, "max": 2010},
                       isNonProfit=True, amenityIds=amenities, campusStates=["CA"], insurancePayerIds=medicaid,
                       skip=5, take=50).select("id", "slug", "name", "state", "year_founded", "is_non_profit")


def find_campuses(spark: SparkSession, root: str) -> DataFrame:
    """A campus search with beds, flag, primary term, facet, program facet and
    radius filters."""
    d = load_directory(spark, root)
    tiers = S.term_ids(d.terms, "luxury_tier", ["Premium", "Luxury"])
    spanish = S.term_ids(d.terms, "language", ["Spanish"])
    residential = S.term_ids(d.terms, "level_of_care", ["Residential"])
    return S.find_campuses(d, bedsTotal={"min": 20, "max": 120}, hasOnsiteMD=True, primaryLuxuryTierIds=tiers,
                           campusLanguageIds=spanish, programLevelOfCareIds=residential, nearLat=34.0,
                           nearLng=-118.0, radiusKm=800.0, skip=0, take=100).select(
        "id", "org_id", "state", "beds_total", "has_onsite_md", "distance_km")


def find_programs(spark: SparkSession, root: str) -> DataFrame:
    """A program search on name, stay length, flags, waitlist, substance and
    parent organisation."""
    d = load_directory(spark, root)
    opioids = S.term_ids(d.terms, "substance", ["Opioids"])
    first_orgs = d.campuses.orderBy("id").limit(500).select("org_id")
    return S.find_programs(d, nameContains="outpatient", typicalLengthOfStayDays={"min": 10, "max": 45},
                           isMATProgram=True, waitlistCategories=["NONE", "SHORT"], substanceIds=opioids,
                           rehabOrgIds=first_orgs, skip=10, take=25).select(
        "id", "campus_id", "name", "typical_stay_days", "is_mat_program", "waitlist_category")


def paginate(spark: SparkSession, root: str) -> DataFrame:
    """Offset pages of organisations ordered by id."""
    orgs = read_table(spark, root, "directory_orgs").select("id")
    n = orgs.count()
    return _cases([
        ("skip_0_take_10", page(orgs, ["id"], 0, 10)),
        ("skip_990_take_20", page(orgs, ["id"], 990, 20)),
        ("skip_past_end_take_5", page(orgs, ["id"], n + 10, 5)),
        ("skip_3_take_0", page(orgs, ["id"], 3, 0)),
    ], [F.col("page_pos").cast("int").alias("page_pos"), "id"])


def lookup_by_id(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Look up every entity named by an upsert change; unknown ids are
    reported as errors in a side output."""
    d = load_directory(spark, root)
    changes = read_table(spark, root, "directory_changes")
    requests = (changes.filter((F.col("op") == "upsert") & F.col("target_id").isNotNull())
                .select("entity", F.col("target_id").alias("id")).distinct())
    found = None
    for entity, table in (("org", d.orgs), ("campus", d.campuses), ("program", d.programs)):
        part = D.lookup(table, requests.filter(F.col("entity") == entity))
        found = part if found is None else found.unionByName(part)
    other = requests.filter(~F.col("entity").isin("org", "campus", "program")).withColumn("found", F.lit(False))
    found = found.unionByName(other)
    out = outputs or RunOutputs(spark, "lookup_by_id")
    out.write("result", found)
    result = out.read("result")
    out.write("errors", result.filter(~F.col("found")).withColumn("error", F.lit("unknown_required_id")))
    return result


def list_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Every term of every vocabulary kind with its keys and display name."""
    return D.list_vocabulary(read_table(spark, root, "vocab_terms"))


def nearest_campuses(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other campuses of every organisation's first campus."""
    return D.nearest_campuses(read_table(spark, root, "directory_campuses"), 5)


def hydrate_orgs(spark: SparkSession, root: str) -> DataFrame:
    """Organisations with their terms, campuses and programs nested inside."""
    return D.hydrate_orgs(load_directory(spark, root))


def hydrate_campuses(spark: SparkSession, root: str) -> DataFrame:
    """Campuses with their organisation, programs, terms and content nested inside."""
    return D.hydrate_campuses(load_directory(spark, root))


def hydrate_programs(spark: SparkSession, root: str) -> DataFrame:
    """Programs with their level of care, campus, organisation, terms and content nested inside."""
    return D.hydrate_programs(load_directory(spark, root))


def insert_insurance_providers(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Add landed insurance providers to the payer-code list; rejected rows are written with their reason."""
    result = insert_payer_codes(read_table(spark, root, "insurance_providers"))
    out = outputs or RunOutputs(spark, "insert_insurance_providers")
    out.write("rejected", result["rejected"])
    out.write("table", result["table"])
    return out.read("table")


def directory_registry_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields in which directory organisations differ from their newest registry entry."""
    prospects = csv_prospects(read_registry_rows(spark, root))["chosen"]
    return registry_drift(read_table(spark, root, "directory_orgs"), prospects)


def assign_missing_npis(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Registry entries of organisations without an NPI; the organisations are written with their new NPIs."""
    orgs = read_table(spark, root, "directory_orgs")
    found = checkpointed(missing_npis(orgs, csv_prospects(read_registry_rows(spark, root))["chosen"]))
    out = outputs or RunOutputs(spark, "assign_missing_npis")
    out.write("orgs", with_found_npis(orgs, found))
    return found


def payer_acceptance_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Campuses accepting each payer per state, and how many in network."""
    return D.payer_acceptance_by_state(load_directory(spark, root))


def directory_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Orphan rows and broken references across the directory tables."""
    return D.integrity_report(load_directory(spark, root))


def approx_bed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of total beds per campus state."""
    return D.bed_quantiles(read_table(spark, root, "directory_campuses"))


def org_profile_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Filled profile fields and relation counts per organisation."""
    return D.org_profile_completeness(load_directory(spark, root))
