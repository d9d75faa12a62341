"""Faceted, hierarchical and geographic search over the directory.

Filters are plain keyword arguments turned into ``Column`` predicates or
semi-joins, so Catalyst pushes the simple ones into the Parquet scan and
plans the relational ones as hash or broadcast semi-joins. Fields combine
with AND, list values with OR; an absent or empty list constrains nothing;
ranges are inclusive; NULL never matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.functions.columns import EARTH_RADIUS_KM, haversine_km
from caregrid.operators.common import any_of
from caregrid.operators.prospects import page


@dataclass
class Directory:
    """The directory tables: organisations, campuses, programs, the link table
    ``(owner_type, owner_id, kind, term_id, ...)``, the vocabulary, parent companies and owned content."""
    orgs: DataFrame
    campuses: DataFrame
    programs: DataFrame
    links: DataFrame
    terms: DataFrame | None = None
    companies: DataFrame | None = None
    content: DataFrame | None = None


# ---------------------------------------------------------------- predicates

def _lit_list(values) -> list:
    return list(values) if values is not None else []


def string_match(c: Column, op: str, value, insensitive: bool = False) -> Column:
    """Literal string predicate: equals, in, contains, startsWith, endsWith.

    ``insensitive`` folds letter case (Unicode letters included) on both
    sides; nothing is treated as a pattern, and white space counts.
    """
    fold = (lambda x: F.lower(x)) if insensitive else (lambda x: x)
    if op == "in":
        vals = [v.lower() if insensitive else v for v in _lit_list(value)]
        return fold(c).isin(vals) if vals else F.lit(True)
    v = value.lower() if insensitive else value
    target = fold(c)
    if op == "equals":
        return target == F.lit(v)
    if op == "contains":
        return target.contains(F.lit(v))
    if op == "startsWith":
        return target.startswith(F.lit(v))
    if op == "endsWith":
        return target.endswith(F.lit(v))
    raise ValueError(f"unknown string operator {op!r}")


def where_string(df: DataFrame, col: str, op: str, value, insensitive: bool = False) -> DataFrame:
    return df.filter(F.coalesce(string_match(F.col(col), op, value, insensitive), F.lit(False)))


def range_match(c: Column, lo=None, hi=None) -> Column:
    cond = c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def where_range(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range on one column, either end optional; NULL never matches."""
    return df.filter(range_match(F.col(col), lo, hi))


def values_match(c: Column, values) -> Column:
    if isinstance(values, bool):
        return F.coalesce(c == F.lit(values), F.lit(False))
    vals = _lit_list(values)
    return F.coalesce(c.isin(vals), F.lit(False)) if vals else F.lit(True)


def where_values(df: DataFrame, col: str, values) -> DataFrame:
    """Boolean equality or list membership; an empty list constrains nothing."""
    return df.filter(values_match(F.col(col), values))


def search_match(cols: Sequence[str], term: str) -> Column:
    """Case-insensitive literal substring of any of ``cols``."""
    t = term.lower()
    return any_of([F.coalesce(F.lower(F.col(c)).contains(F.lit(t)), F.lit(False)) for c in cols])


def text_search(df: DataFrame, term: str | None, cols: Sequence[str]) -> DataFrame:
    if not term:
        return df
    return df.filter(search_match(cols, term))


def latitude_band(lat0: float, km: float) -> tuple[float, float]:
    """Latitudes that can lie within ``km`` of latitude ``lat0``."""
    d = math.degrees(km / EARTH_RADIUS_KM)
    return lat0 - d, lat0 + d


def within_radius(campuses: DataFrame, lat: float, lng: float, km: float,
                  lat_col: str = "latitude", lng_col: str = "longitude") -> DataFrame:
    """Campuses within ``km`` (inclusive) of a point, with ``distance_km``.

    A latitude band, which the Parquet scan can use, removes most rows before
    the exact haversine test. Longitude is not pre-filtered, so circles
    crossing the antimeridian are handled exactly. Rows without both
    coordinates never match.
    """
    lo, hi = latitude_band(lat, km)
    band = (F.col(lat_col).isNotNull() & F.col(lng_col).isNotNull()
            & (F.col(lat_col) >= F.lit(lo - 1e-9)) & (F.col(lat_col) <= F.lit(hi + 1e-9)))
    dist = haversine_km(F.lit(lat), F.lit(lng), F.col(lat_col), F.col(lng_col))
    return (campuses.filter(band).withColumn("distance_km", dist)
            .filter(F.col("distance_km") <= F.lit(km)))


# ---------------------------------------------------------------- relations

def linked(links: DataFrame, owner_type: str, kind: str, ids) -> DataFrame:
    """Owner ids linked to any of ``ids`` of one vocabulary kind."""
    return (links.filter((F.col("owner_type") == owner_type) & (F.col("kind") == kind)
                         & F.col("term_id").isin(_lit_list(ids)))
            .select(F.col("owner_id").alias("_id")).distinct())


def semi(df: DataFrame, ids: DataFrame, key: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the one-column frame ``ids``."""
    col = ids.columns[0]
    return df.join(ids, df[key] == ids[col], "left_semi")


def with_facet(df: DataFrame, links: DataFrame, owner_type: str, kind: str, ids) -> DataFrame:
    """Entities linked to any listed term of ``kind``, each at most once; an
    empty list keeps every entity."""
    if not _lit_list(ids):
        return df
    return semi(df, linked(links, owner_type, kind, ids))


def existing_campuses(d: Directory) -> DataFrame:
    """Campuses whose organisation exists (orphans relate to nothing)."""
    return d.campuses.join(d.orgs.select(F.col("id").alias("org_id")), "org_id", "left_semi")


def existing_programs(d: Directory) -> DataFrame:
    return d.programs.join(existing_campuses(d).select(F.col("id").alias("campus_id")), "campus_id", "left_semi")


def program_term_owners(d: Directory, kind: str, ids) -> DataFrame:
    """Programs carrying any listed term of ``kind``: level of care is a
    column of the program as well as a possible link."""
    via_link = linked(d.links, "program", kind, ids)
    if kind == "level_of_care":
        via_col = d.programs.filter(F.col("level_of_care_id").isin(_lit_list(ids))).select(F.col("id").alias("_id"))
        return via_link.unionByName(via_col).distinct()
    return via_link


def orgs_with_campus_in(d: Directory, states) -> DataFrame:
    return (d.campuses.filter(F.col("state").isin(_lit_list(states)))
            .select(F.col("org_id").alias("_id")).distinct())


def campuses_with_program(d: Directory, kind: str, ids) -> DataFrame:
    progs = program_term_owners(d, kind, ids)
    return (d.programs.join(progs, d.programs["id"] == progs["_id"], "left_semi")
            .select(F.col("campus_id").alias("_id")).distinct())


def orgs_with_program(d: Directory, kind: str, ids) -> DataFrame:
    camp = campuses_with_program(d, kind, ids)
    return (d.campuses.join(camp, d.campuses["id"] == camp["_id"], "left_semi")
            .select(F.col("org_id").alias("_id")).distinct())


def programs_of_orgs(d: Directory, org_ids: DataFrame) -> DataFrame:
    camps = d.campuses.join(org_ids, d.campuses["org_id"] == org_ids[org_ids.columns[0]], "left_semi")
    return (d.programs.join(camps.select(F.col("id").alias("_cid")), F.col("campus_id") == F.col("_cid"), "left_semi")
            .select(F.col("id").alias("_id")))


def accepting(d: Directory, kind: str, ids, network_status: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Entities accepting any listed payer (or payment option) term.

    Acceptance flows down: a campus inherits its organisation's, a program its
    campus's and organisation's. A parent also accepts when a descendant
    does. Siblings do not inherit. Entities without a parent accept what they
    hold themselves. Returns one id frame per entity type.
    """
    links = d.links.filter((F.col("kind") == kind) & F.col("term_id").isin(_lit_list(ids)))
    if network_status:
        links = links.filter(F.col("network_status").isin(list(network_status)))
    orgs = d.orgs.select("id")
    camps = d.campuses.select("id", "org_id")
    progs = d.programs.select("id", "campus_id")

    def direct(owner_type, table):
        ids_ = links.filter(F.col("owner_type") == owner_type).select(F.col("owner_id").alias("id")).distinct()
        return table.join(ids_, "id", "left_semi")

    org_d = direct("org", orgs).select("id")
    camp_d = direct("campus", camps)
    prog_d = direct("program", progs)
    prog_with_org = progs.join(camps.select(F.col("id").alias("campus_id"), "org_id"), "campus_id")

    org_acc = (org_d.unionByName(camp_d.select(F.col("org_id").alias("id")))
               .unionByName(prog_with_org.join(prog_d.select("id"), "id", "left_semi").select(F.col("org_id").alias("id")))
               .distinct().join(orgs, "id", "left_semi"))
    camp_acc = (camp_d.select("id")
                .unionByName(camps.join(org_d.select(F.col("id").alias("org_id")), "org_id", "left_semi").select("id"))
                .unionByName(prog_d.select(F.col("campus_id").alias("id")))
                .distinct().join(camps, "id", "left_semi"))
    prog_acc = (prog_d.select("id")
                .unionByName(progs.join(camp_d.select(F.col("id").alias("campus_id")), "campus_id", "left_semi").select("id"))
                .unionByName(prog_with_org.join(org_d.select(F.col("id").alias("org_id")), "org_id", "left_semi").select("id"))
                .distinct())
    return {"org": org_acc, "campus": camp_acc, "program": prog_acc}


def accepting_payers(d: Directory, payer_ids) -> DataFrame:
    acc = accepting(d, "insurance_payer", payer_ids)
    return (acc["org"].select(F.lit("org").alias("entity_type"), "id")
            .unionByName(acc["campus"].select(F.lit("campus").alias("entity_type"), "id"))
            .unionByName(acc["program"].select(F.lit("program").alias("entity_type"), "id")))


# ---------------------------------------------------------------- searches

ORG_SEARCH_COLUMNS = ("name", "legal_name", "slug", "description", "city", "state", "npi_number")
CAMPUS_SEARCH_COLUMNS = ("name", "slug", "city", "state")
PROGRAM_SEARCH_COLUMNS = ("name", "session_schedule")

ORG_STRING = {"name": "name", "legalName": "legal_name", "npiNumber": "npi_number"}
ORG_RANGE = {"fullPrivatePrice": "full_private_price", "yearFounded": "year_founded"}
ORG_BOOL = {"isNonProfit": "is_non_profit", "verifiedExists": "verified_exists"}
ORG_LIST = {"ids": "id", "slugs": "slug", "cities": "city", "states": "state", "zips": "zip",
            "countries": "country"}
ORG_FACETS = {"accreditationIds": "accreditation", "amenityIds": "amenity", "detoxServiceIds": "detox_service",
              "environmentIds": "environment", "languageIds": "language", "levelOfCareIds": "level_of_care",
              "luxuryTierIds": "luxury_tier", "populationIds": "population",
              "programFeatureGlobalIds": "program_feature", "serviceIds": "service",
              "settingStyleIds": "setting_style"}
ORG_PROGRAM_FACETS = {"programLevelOfCareIds": "level_of_care", "programMATTypeIds": "mat_type",
                      "programSubstanceIds": "substance"}

CAMPUS_RANGE = {"bedsTotal": "beds_total", "bedsDetox": "beds_detox", "bedsResidential": "beds_residential",
                "bedsOutpatientCapacity": "beds_outpatient_capacity"}
CAMPUS_BOOL = {"acceptsWalkIns": "accepts_walk_ins", "hasOnsiteMD": "has_onsite_md",
               "hasTwentyFourHourNursing": "has_24h_nursing"}
CAMPUS_LIST = {"ids": "id", "slugs": "slug", "cities": "city", "states": "state", "postalCodes": "postal_code",
               "countries": "country", "rehabOrgIds": "org_id", "primaryEnvironmentIds": "primary_environment_id",
               "primaryLuxuryTierIds": "primary_luxury_tier_id",
               "primarySettingStyleIds": "primary_setting_style_id"}
CAMPUS_FACETS = {"campusAmenityIds": "amenity", "campusEnvironmentIds": "environment",
                 "campusLanguageIds": "language", "campusLuxuryTierIds": "luxury_tier",
                 "campusPopulationIds": "population", "campusSettingStyleIds": "setting_style"}
CAMPUS_PROGRAM_FACETS = {"programAmenityIds": "amenity", "programDetoxServiceIds": "detox_service",
                         "programFeatureIds": "program_feature", "programLanguageIds": "language",
                         "programLevelOfCareIds": "level_of_care", "programMATTypeIds": "mat_type",
                         "programPopulationIds": "population", "programServiceIds": "service",
                         "programSubstanceIds": "substance"}

PROGRAM_STRING = {"name": "name", "sessionSchedule": "session_schedule"}
PROGRAM_RANGE = {"minLengthOfStayDays": "min_stay_days", "maxLengthOfStayDays": "max_stay_days",
                 "typicalLengthOfStayDays": "typical_stay_days", "staffToPatientRatio": "staff_to_patient_ratio"}
PROGRAM_BOOL = {"acceptsCourtOrdered": "accepts_court_ordered", "acceptsMedicallyComplex": "accepts_medically_complex",
                "acceptsSelfReferral": "accepts_self_referral", "hasOnsiteMD": "has_onsite_md",
                "hasTwentyFourHourNursing": "has_24h_nursing", "isDetoxPrimary": "is_detox_primary",
                "isMATProgram": "is_mat_program"}
PROGRAM_LIST = {"ids": "id", "campusIds": "campus_id", "levelOfCareIds": "level_of_care_id",
                "waitlistCategories": "waitlist_category"}
PROGRAM_FACETS = {"amenityIds": "amenity", "detoxServiceIds": "detox_service", "featureIds": "program_feature",
                  "languageIds": "language", "matTypeIds": "mat_type", "populationIds": "population",
                  "serviceIds": "service", "substanceIds": "substance"}


def _string_filter(spec) -> tuple[str, object, bool]:
    """A string filter is {op: value} with an optional ``insensitive`` flag."""
    insensitive = bool(spec.get("insensitive", False))
    ops = [k for k in spec if k != "insensitive" and spec[k] is not None]
    if len(ops) != 1:
        raise ValueError(f"a string filter needs exactly one operator, got {ops}")
    return ops[0], spec[ops[0]], insensitive


def _plain_filters(df: DataFrame, filters: dict, strings: dict, ranges: dict, bools: dict,
                   lists: dict) -> DataFrame:
    conds = []
    for field, col in strings.items():
        spec = filters.get(field)
        if spec:
            op, value, ins = _string_filter(spec)
            conds.append(F.coalesce(string_match(F.col(col), op, value, ins), F.lit(False)))
    for field, col in ranges.items():
        spec = filters.get(field)
        if spec:
            conds.append(range_match(F.col(col), spec.get("min"), spec.get("max")))
    for field, col in bools.items():
        if filters.get(field) is not None:
            conds.append(values_match(F.col(col), bool(filters[field])))
    for field, col in lists.items():
        vals = filters.get(field)
        if isinstance(vals, DataFrame):
            df = df.join(vals, F.col(col) == vals[vals.columns[0]], "left_semi")
        elif vals:
            conds.append(values_match(F.col(col), vals))
    for c in conds:
        df = df.filter(c)
    return df


def _known_filters(filters: dict, *groups: dict, also: Sequence[str] = ()) -> None:
    """Fail on a filter that the search doesn't have, rather than return everything."""
    known = {"search", "insurancePayerIds", "paymentOptionIds", "skip", "take", *also}.union(*groups)
    unknown = sorted(set(filters) - known)
    if unknown:
        raise ValueError(f"unknown filters: {', '.join(unknown)}")


def find_orgs(d: Directory, **filters) -> DataFrame:
    """Organisation search; see the module notes for how fields combine."""
    _known_filters(filters, ORG_STRING, ORG_RANGE, ORG_BOOL, ORG_LIST, ORG_FACETS, ORG_PROGRAM_FACETS,
                   also=["campusStates"])
    df = _plain_filters(d.orgs, filters, ORG_STRING, ORG_RANGE, ORG_BOOL, ORG_LIST)
    if filters.get("search"):
        df = df.filter(search_match(ORG_SEARCH_COLUMNS, filters["search"]))
    for field, kind in ORG_FACETS.items():
        if filters.get(field):
            df = semi(df, linked(d.links, "org", kind, filters[field]))
    if filters.get("campusStates"):
        df = semi(df, orgs_with_campus_in(d, filters["campusStates"]))
    for field, kind in ORG_PROGRAM_FACETS.items():
        if filters.get(field):
            df = semi(df, orgs_with_program(d, kind, filters[field]))
    if filters.get("insurancePayerIds"):
        df = semi(df, accepting(d, "insurance_payer", filters["insurancePayerIds"])["org"])
    if filters.get("paymentOptionIds"):
        df = semi(df, accepting(d, "payment_option", filters["paymentOptionIds"])["org"])
    return _paged(df, filters)


def find_campuses(d: Directory, **filters) -> DataFrame:
    """Campus search, with optional radius filter and ``distance_km``."""
    _known_filters(filters, CAMPUS_RANGE, CAMPUS_BOOL, CAMPUS_LIST, CAMPUS_FACETS, CAMPUS_PROGRAM_FACETS,
                   also=["nearLat", "nearLng", "radiusKm"])
    df = _plain_filters(d.campuses, filters, {}, CAMPUS_RANGE, CAMPUS_BOOL, CAMPUS_LIST)
    if filters.get("search"):
        df = df.filter(search_match(CAMPUS_SEARCH_COLUMNS, filters["search"]))
    for field, kind in CAMPUS_FACETS.items():
        if filters.get(field):
            df = semi(df, linked(d.links, "campus", kind, filters[field]))
    for field, kind in CAMPUS_PROGRAM_FACETS.items():
        if filters.get(field):
            df = semi(df, campuses_with_program(d, kind, filters[field]))
    if filters.get("insurancePayerIds"):
        df = semi(df, accepting(d, "insurance_payer", filters["insurancePayerIds"])["campus"])
    if filters.get("paymentOptionIds"):
        df = semi(df, accepting(d, "payment_option", filters["paymentOptionIds"])["campus"])
    near = [filters.get(k) for k in ("nearLat", "nearLng", "radiusKm")]
    if any(v is not None for v in near):
        if any(v is None for v in near):
            raise ValueError("a radius filter needs nearLat, nearLng and radiusKm")
        df = within_radius(df, *near)
    else:
        df = df.withColumn("distance_km", F.lit(None).cast("double"))
    return _paged(df, filters)


def find_programs(d: Directory, **filters) -> DataFrame:
    """Program search; with no filter at all every program is returned."""
    contains = {"nameContains": "name", "sessionScheduleContains": "session_schedule"}
    _known_filters(filters, PROGRAM_STRING, PROGRAM_RANGE, PROGRAM_BOOL, PROGRAM_LIST, PROGRAM_FACETS, contains,
                   also=["rehabOrgIds"])
    df = d.programs
    for field, column in contains.items():
        if filters.get(field):
            df = df.filter(F.coalesce(string_match(F.col(column), "contains", filters[field], True), F.lit(False)))
    df = _plain_filters(df, filters, PROGRAM_STRING, PROGRAM_RANGE, PROGRAM_BOOL, PROGRAM_LIST)
    if filters.get("search"):
        df = df.filter(search_match(PROGRAM_SEARCH_COLUMNS, filters["search"]))
    for field, kind in PROGRAM_FACETS.items():
        if filters.get(field):
            df = semi(df, linked(d.links, "program", kind, filters[field]))
    org_ids = filters.get("rehabOrgIds")
    if isinstance(org_ids, DataFrame) or org_ids:
        ids = org_ids if isinstance(org_ids, DataFrame) else d.orgs.sparkSession.createDataFrame(
            [(i,) for i in org_ids], "org_id string")
        df = semi(df, programs_of_orgs(d, ids))
    if filters.get("insurancePayerIds"):
        df = semi(df, accepting(d, "insurance_payer", filters["insurancePayerIds"])["program"])
    if filters.get("paymentOptionIds"):
        df = semi(df, accepting(d, "payment_option", filters["paymentOptionIds"])["program"])
    return _paged(df, filters)


def _paged(df: DataFrame, filters: dict) -> DataFrame:
    skip = filters.get("skip", 0) or 0
    take = filters.get("take")
    if take is None and not skip:
        return df
    if take is None:
        # All rows but the first few: those few are ids, so they stay small.
        first = page(df.select("id"), ["id"], 0, skip)
        return df.join(first.select("id"), "id", "left_anti")
    return page(df, ["id"], skip, take).drop("page_pos")


def term_ids(terms: DataFrame, kind: str, names: Iterable[str]) -> list[int]:
    """Ids of vocabulary terms of one kind by display name (a small lookup)."""
    rows = (terms.filter((F.col("kind") == kind) & F.col("display_name").isin(list(names)))
            .select("term_id").orderBy("term_id").collect())
    return [r[0] for r in rows]
