"""Directory reports: nested organisation documents, lookups, vocabulary
listings, payer coverage, integrity checks, bed quantiles and nearest
campuses."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.columns import EARTH_RADIUS_KM, haversine_km, strip
from caregrid.operators.common import checkpointed, first_per_key
from caregrid.operators.search import Directory


def link_ref() -> F.Column:
    """A link's reference text: owner_id|kind|term_id."""
    return F.concat_ws("|", F.col("owner_id"), F.col("kind"), F.col("term_id").cast("string"))


def hydrate_orgs(d: Directory) -> DataFrame:
    """Organisations with their linked terms and campuses (each with its
    programs) nested inside, sorted by id; empty relations are empty lists.

    Each relation is aggregated on its own key before it is joined to its
    parent, so no join multiplies rows.
    """
    programs = (d.programs.groupBy("campus_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "name", "level_of_care_id"))).alias("programs")))
    empty_programs = F.array().cast("array<struct<id:string,name:string,level_of_care_id:bigint>>")
    campuses = (d.campuses.join(programs, d.campuses["id"] == programs["campus_id"], "left")
                .select("org_id", F.struct("id", "name", "city", "state",
                                           F.coalesce("programs", empty_programs).alias("programs")).alias("c"))
                .groupBy("org_id").agg(F.sort_array(F.collect_list("c")).alias("campuses")))
    terms = (d.links.filter(F.col("owner_type") == "org").select("owner_id", "term_id").distinct()
             .join(d.terms.select("term_id", "kind", "slug", "display_name"), "term_id")
             .groupBy("owner_id").agg(F.sort_array(F.collect_list(
                 F.struct("kind", "term_id", "slug", "display_name"))).alias("terms")))
    empty_terms = F.array().cast("array<struct<kind:string,term_id:bigint,slug:string,display_name:string>>")
    empty_campuses = F.array().cast(
        "array<struct<id:string,name:string,city:string,state:string,"
        "programs:array<struct<id:string,name:string,level_of_care_id:bigint>>>>")
    return (d.orgs.select("id", "name")
            .join(terms, F.col("id") == F.col("owner_id"), "left")
            .join(campuses, F.col("id") == F.col("org_id"), "left")
            .select("id", "name", F.coalesce("terms", empty_terms).alias("terms"),
                    F.coalesce("campuses", empty_campuses).alias("campuses")))


_TERM_LIST = "array<struct<kind:string,term_id:bigint,slug:string,display_name:string>>"
_CONTENT_LIST = "array<struct<content_id:bigint,kind:string,title:string,text:string,rating:int>>"
_PROGRAM_LIST = "array<struct<id:string,name:string,level_of_care_id:bigint>>"


def _nested(rows: DataFrame, owner: str, fields: list[str], name: str) -> DataFrame:
    """One sorted list ``name`` of ``fields`` per ``owner``; the first field orders the list."""
    return (rows.filter(F.col(owner).isNotNull()).groupBy(F.col(owner).alias(f"_{name}_owner"))
            .agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name)))


def _terms_and_content(d: Directory, owner_type: str) -> tuple[DataFrame, DataFrame]:
    """The distinct terms and all owned content of every entity of one type."""
    terms = (d.links.filter(F.col("owner_type") == owner_type).select("owner_id", "term_id").distinct()
             .join(d.terms.select("term_id", "kind", "slug", "display_name"), "term_id"))
    content = d.content.filter(F.col("owner_type") == owner_type)
    return (_nested(terms, "owner_id", ["kind", "term_id", "slug", "display_name"], "terms"),
            _nested(content, "owner_id", ["content_id", "kind", "title", "text", "rating"], "content"))


def _attach(parents: DataFrame, lists: DataFrame, name: str, type_: str) -> DataFrame:
    """``parents`` (by ``id``) with their list ``name``, empty where they have none."""
    return (parents.join(lists, F.col("id") == F.col(f"_{name}_owner"), "left").drop(f"_{name}_owner")
            .withColumn(name, F.coalesce(name, F.array().cast(type_))))


def hydrate_campuses(d: Directory) -> DataFrame:
    """Campuses with their organisation, programs, terms and owned content nested inside.

    A campus of an unknown organisation keeps its row with a null ``org``; empty relations are empty lists. Every
    relation is gathered per campus before it is joined, so no join multiplies rows.
    """
    terms, content = _terms_and_content(d, "campus")
    orgs = d.orgs.select(F.col("id").alias("_org"), F.struct("id", "slug", "name").alias("org"))
    rows = (d.campuses.select("id", "name", "city", "state", "org_id")
            .join(orgs, F.col("org_id") == F.col("_org"), "left"))
    programs = _nested(d.programs, "campus_id", ["id", "name", "level_of_care_id"], "programs")
    rows = _attach(rows, programs, "programs", _PROGRAM_LIST)
    rows = _attach(_attach(rows, terms, "terms", _TERM_LIST), content, "content", _CONTENT_LIST)
    return rows.select("id", "name", "city", "state", "org", "programs", "terms", "content")


def hydrate_programs(d: Directory) -> DataFrame:
    """Programs with their level of care, campus, organisation, terms and owned content nested inside.

    Unknown campuses, organisations and levels are null; empty relations are empty lists.
    """
    terms, content = _terms_and_content(d, "program")
    orgs = d.orgs.select(F.col("id").alias("_org"), F.struct("id", "slug", "name").alias("org"))
    campuses = (d.campuses.select(F.col("id").alias("_campus"), "org_id",
                                  F.struct("id", "slug", "name", "city", "state").alias("campus"))
                .join(orgs, F.col("org_id") == F.col("_org"), "left").select("_campus", "campus", "org"))
    levels = d.terms.select(F.col("term_id").alias("level_of_care_id"), F.col("display_name").alias("level_of_care"))
    rows = (d.programs.select("id", "name", "campus_id", "level_of_care_id")
            .join(levels, "level_of_care_id", "left")
            .join(campuses, F.col("campus_id") == F.col("_campus"), "left"))
    rows = _attach(_attach(rows, terms, "terms", _TERM_LIST), content, "content", _CONTENT_LIST)
    return rows.select("id", "name", "level_of_care", "campus", "org", "terms", "content")


def lookup(table: DataFrame, requests: DataFrame, key: str = "id") -> DataFrame:
    """``found`` for every requested id: whether ``table`` has exactly that id."""
    keys = table.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    return (requests.join(keys, requests[key] == keys["_k"], "left")
            .select(*requests.columns, F.coalesce("_hit", F.lit(False)).alias("found")))


def list_vocabulary(terms: DataFrame, kind: str | None = None) -> DataFrame:
    """Terms of one vocabulary kind (all kinds when ``kind`` is None)."""
    rows = terms if kind is None else terms.filter(F.col("kind") == kind)
    return rows.select("kind", "term_id", "slug", "code", "display_name")


def payer_acceptance_by_state(d: Directory) -> DataFrame:
    """Campuses accepting each payer per state: a payer link on the campus,
    its organisation or any of its programs; ``in_network`` counts campuses
    where some such link says IN_NETWORK. Unknown term ids are left out."""
    pay = d.links.filter(F.col("kind") == "insurance_payer").select(
        "owner_type", "owner_id", "term_id", (F.col("network_status") == "IN_NETWORK").alias("net"))
    camps = d.campuses.select(F.col("id").alias("campus_id"), "org_id", "state")
    on_campus = pay.filter(F.col("owner_type") == "campus").select(F.col("owner_id").alias("campus_id"), "term_id", "net")
    on_org = (pay.filter(F.col("owner_type") == "org")
              .join(camps.select("campus_id", F.col("org_id").alias("owner_id")), "owner_id")
              .select("campus_id", "term_id", "net"))
    on_program = (pay.filter(F.col("owner_type") == "program")
                  .join(d.programs.select(F.col("id").alias("owner_id"), "campus_id"), "owner_id")
                  .select("campus_id", "term_id", "net"))
    known = d.terms.select("term_id").distinct()
    per_campus = (on_campus.unionByName(on_org).unionByName(on_program)
                  .join(known, "term_id", "left_semi")
                  .groupBy("campus_id", "term_id").agg(F.max(F.coalesce("net", F.lit(False))).alias("net")))
    return (per_campus.join(camps.select("campus_id", "state"), "campus_id")
            .groupBy("state", "term_id")
            .agg(F.count(F.lit(1)).alias("campuses"), F.count_if("net").alias("in_network")))


def integrity_report(d: Directory) -> DataFrame:
    """Orphan rows and broken references across the directory tables, one
    row per (problem, table_name, row_ref)."""
    orgs = d.orgs.select(F.col("id").alias("_id"))
    camps = d.campuses.select(F.col("id").alias("_id"))
    progs = d.programs.select(F.col("id").alias("_id"))
    orphan_campus = (d.campuses.join(orgs, F.col("org_id") == F.col("_id"), "left_anti")
                     .select(F.lit("orphan_campus").alias("problem"), F.lit("directory_campuses").alias("table_name"),
                             F.col("id").alias("row_ref")))
    orphan_program = (d.programs.join(camps, F.col("campus_id") == F.col("_id"), "left_anti")
                      .select(F.lit("orphan_program"), F.lit("directory_programs"), F.col("id")))
    owners = (orgs.withColumn("_t", F.lit("org")).unionByName(camps.withColumn("_t", F.lit("campus")))
              .unionByName(progs.withColumn("_t", F.lit("program"))))
    links = d.links.withColumn("row_ref", link_ref())
    orphan_link = (links.join(owners, (F.col("owner_id") == F.col("_id")) & (F.col("owner_type") == F.col("_t")),
                              "left_anti")
                   .select(F.lit("orphan_link"), F.lit("term_links"), "row_ref"))
    vocab = d.terms.select(F.col("term_id").alias("_tid"), F.col("kind").alias("_kind"))
    with_term = links.join(vocab, F.col("term_id") == F.col("_tid"), "left")
    unknown = with_term.filter(F.col("_tid").isNull()).select(F.lit("unknown_term"), F.lit("term_links"), "row_ref")
    wrong = (with_term.filter(F.col("_tid").isNotNull() & ~F.col("_kind").eqNullSafe(F.col("kind")))
             .select(F.lit("wrong_kind"), F.lit("term_links"), "row_ref"))
    dup = (d.links.groupBy(*d.links.columns).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
           .select(F.lit("duplicate_link"), F.lit("term_links"), link_ref()))
    p = d.programs
    bad_stay = (p.filter(p.min_stay_days.isNotNull() & p.max_stay_days.isNotNull() & p.typical_stay_days.isNotNull()
                         & ((p.typical_stay_days < p.min_stay_days) | (p.typical_stay_days > p.max_stay_days)))
                .select(F.lit("bad_stay"), F.lit("directory_programs"), F.col("id")))
    parts = [orphan_campus, orphan_program, orphan_link, unknown, wrong, dup, bad_stay]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out.distinct()


# Organisation profile fields that enrichment aims to fill.
PROFILE_FIELDS = ("legal_name", "npi_number", "description", "website_url", "main_phone", "year_founded",
                  "full_private_price", "is_non_profit")


def org_profile_completeness(d: Directory) -> DataFrame:
    """Per organisation: which profile fields are filled (text counts only
    when it is not blank), their share, and how many campuses, programs and
    distinct linked terms it has, so enrichment can start with the emptiest
    profiles. Each relation is counted on its own key before the join."""
    o = d.orgs
    filled = [F.length(strip(F.col(c).cast("string"))) > 0 for c in PROFILE_FIELDS]
    missing = F.array_compact(F.array(*[F.when(~F.coalesce(f, F.lit(False)), F.lit(c))
                                        for c, f in zip(PROFILE_FIELDS, filled)]))
    campuses = d.campuses.groupBy(F.col("org_id").alias("id")).agg(F.count(F.lit(1)).alias("campuses"))
    programs = (d.programs.join(d.campuses.select(F.col("id").alias("campus_id"), "org_id"), "campus_id")
                .groupBy(F.col("org_id").alias("id")).agg(F.count(F.lit(1)).alias("programs")))
    terms = (d.links.filter(F.col("owner_type") == "org").groupBy(F.col("owner_id").alias("id"))
             .agg(F.count_distinct("kind", "term_id").alias("linked_terms")))
    n = len(PROFILE_FIELDS)
    return (o.select("id", "name", "state", missing.alias("missing_fields"))
            .join(campuses, "id", "left").join(programs, "id", "left").join(terms, "id", "left")
            .select("id", "name", "state",
                    (F.lit(n) - F.size("missing_fields")).cast("int").alias("filled_fields"),
                    F.round((F.lit(n) - F.size("missing_fields")) / F.lit(n), 4).alias("completeness"),
                    "missing_fields",
                    *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("campuses", "programs", "linked_terms")]))


def bed_quantiles(campuses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of total beds per state (NULL its own
    group), with exact counts. ``percentile_approx`` keeps a mergeable
    sketch per state whose rank error is at most n/accuracy."""
    q = F.percentile_approx("beds_total", [0.5, 0.9], accuracy)
    return (campuses.filter(F.col("beds_total").isNotNull()).groupBy("state")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("state", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")))


# ---------------------------------------------------------------- nearest neighbours

def nearest_neighbors(probes: DataFrame, points: DataFrame, k: int = 5, base_deg: float = 1.0,
                      levels: int = 12) -> DataFrame:
    """Exact ``k`` nearest ``points`` of every probe (great-circle distance),
    excluding the probe itself; ties go to the smaller candidate id.

    Both sides carry ``id``, ``lat``, ``lng``. Two steps keep the work per
    probe bounded however the points cluster:

    * Points at one exact coordinate are all at the same distance from any
      probe, so only the ``k + 1`` smallest ids of each coordinate can ever
      be chosen; only those are candidates (a per-coordinate top-``k+1``,
      which Spark limits map-side, so a hot coordinate costs one group).
    * Candidates are indexed on grids of ``base_deg / 2**level`` degrees for
      every level up to ``levels``. Each probe starts at the finest level
      whose 3x3 cell neighbourhood holds at least ``k + 1`` candidates, so a
      probe inside a dense area looks at a small neighbourhood. Its answer is
      final once the k-th distance is below the radius that neighbourhood is
      known to cover; otherwise it moves one level coarser (twice the reach,
      still 9 cells), and at the coarsest level the ring doubles. No probe is
      ever paired with all points.

    Every join is a merge join: a broadcast in each round would send the points
    through Spark's driver again and again.
    """
    pts = points.select(F.col("id").alias("cand_id"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    w = Window.partitionBy("c_lat", "c_lng").orderBy("cand_id")
    cands = pts.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k + 1).drop("_r")

    def size(level):
        return F.lit(base_deg) / F.pow(F.lit(2.0), level.cast("double"))

    def grid(level):
        s = size(level)
        return s, F.ceil(F.lit(180.0) / s).cast("int"), F.ceil(F.lit(360.0) / s).cast("int")

    def cell(lat, lng, level):
        s, n_lat, n_lng = grid(level)
        ci = F.least(F.floor((lat + F.lit(90.0)) / s).cast("int"), n_lat - 1)
        cj = F.pmod(F.floor((lng + F.lit(180.0)) / s).cast("int"), n_lng)
        return ci, cj

    lv = F.col("lvl")
    idx = cands.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("lvl"))
    ci, cj = cell(F.col("c_lat"), F.col("c_lng"), lv)
    idx = checkpointed(idx.withColumn("ci", ci).withColumn("cj", cj))
    total = idx.filter(lv == 0).count()
    counts = idx.groupBy("lvl", "ci", "cj").agg(F.count(F.lit(1)).alias("_n"))

    # Starting level of every probe: the finest with k+1 candidates around it. A cell met twice, on a grid of fewer
    # than three columns, can only make a probe start at a finer level.
    pr = probes.select("id", "lat", "lng")
    around = pr.select("id", "lat", "lng", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("lvl"))
    pi, pj = cell(F.col("lat"), F.col("lng"), lv)
    _, n_lat, n_lng = grid(lv)
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    around = (around.withColumn("pi", pi).withColumn("pj", pj).withColumn("_n_lat", n_lat).withColumn("_n_lng", n_lng)
              .select("id", "lvl", "pi", "pj", "_n_lat", "_n_lng", F.explode(offs).alias("o"))
              .select("id", "lvl", (F.col("pi") + F.col("o.a")).alias("ci"),
                      F.pmod(F.col("pj") + F.col("o.b"), F.col("_n_lng")).alias("cj"), "_n_lat")
              .filter((F.col("ci") >= 0) & (F.col("ci") < F.col("_n_lat")))
              .join(counts.hint("merge"), ["lvl", "ci", "cj"])
              .groupBy("id", "lvl").agg(F.sum("_n").alias("_near"))
              .filter(F.col("_near") >= k + 1)
              .groupBy("id").agg(F.max("lvl").alias("lvl")))
    is_point = cands.select(F.col("cand_id").alias("id")).withColumn("_self", F.lit(1))
    todo = checkpointed(pr.join(around.hint("merge"), "id", "left").withColumn("lvl", F.coalesce("lvl", F.lit(0)))
                        .withColumn("m", F.lit(1))
                        .join(is_point.hint("merge"), "id", "left").withColumn("_self", F.coalesce("_self", F.lit(0))))
    want = F.least(F.lit(k), F.lit(total) - F.col("_self"))
    done = None
    while todo.limit(1).count() > 0:
        s, n_lat, n_lng = grid(lv)
        pi, pj = cell(F.col("lat"), F.col("lng"), lv)
        cur = todo.withColumn("pi", pi).withColumn("pj", pj).withColumn("_s", s) \
            .withColumn("_n_lat", n_lat).withColumn("_n_lng", n_lng) \
            .withColumn("_full", F.col("m") * 2 + 1 >= F.col("_n_lng"))
        m = F.col("m")
        di = F.sequence(F.greatest(F.col("pi") - m, F.lit(0)), F.least(F.col("pi") + m, F.col("_n_lat") - 1))
        dj = F.when(F.col("_full"), F.sequence(F.lit(0), F.col("_n_lng") - 1)).otherwise(
            F.transform(F.sequence(-m, m), lambda x: F.pmod(F.col("pj") + x, F.col("_n_lng"))))
        cells = cur.select("id", "lat", "lng", "lvl", F.explode(di).alias("ci"), dj.alias("_dj")) \
            .select("id", "lat", "lng", "lvl", "ci", F.explode("_dj").alias("cj"))
        cand = (cells.join(idx.hint("merge"), ["lvl", "ci", "cj"]).filter(F.col("cand_id") != F.col("id"))
                .withColumn("distance_km", haversine_km(F.col("lat"), F.col("lng"), F.col("c_lat"), F.col("c_lng"))))
        wr = Window.partitionBy("id").orderBy("distance_km", "cand_id")
        # Kept, as both the judgement below and the result read it.
        top = checkpointed(cand.withColumn("rank", F.row_number().over(wr)).filter(F.col("rank") <= k)
                           .select("id", "rank", "cand_id", "distance_km"))
        sd = F.col("_s")
        lat_lo = F.greatest(F.col("pi") - m, F.lit(0)) * sd - 90.0
        lat_hi = (F.least(F.col("pi") + m, F.col("_n_lat") - 1) + 1) * sd - 90.0
        lat_cov_deg = F.least(F.when(lat_lo <= -90.0, F.lit(1e9)).otherwise(F.col("lat") - lat_lo),
                              F.when(lat_hi >= 90.0, F.lit(1e9)).otherwise(lat_hi - F.col("lat")))
        lat_cov = lat_cov_deg * math.pi / 180.0 * EARTH_RADIUS_KM
        lng_lo = (F.col("pj") - m) * sd - 180.0
        lng_hi = (F.col("pj") + m + 1) * sd - 180.0
        d_deg = F.least(F.col("lng") - lng_lo, lng_hi - F.col("lng"))
        phi_max = F.least(F.greatest(F.abs(lat_lo), F.abs(lat_hi)), F.lit(90.0))
        lng_cov = F.when(F.col("_full"), F.lit(1e12)).otherwise(
            2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.cos(F.radians(phi_max)) * F.sin(F.radians(d_deg) / 2))))
        covered = F.least(lat_cov, lng_cov)
        stats = top.groupBy("id").agg(F.count(F.lit(1)).alias("_found"), F.max("distance_km").alias("_kth"))
        judged = (cur.join(stats.hint("merge"), "id", "left")
                  .withColumn("_found", F.coalesce("_found", F.lit(0)))
                  .withColumn("_final", ((F.col("_found") >= want) & (F.col("_kth") < covered))
                              | ((lat_cov >= 1e8 * math.pi / 180.0 * EARTH_RADIUS_KM) & F.col("_full"))))
        judged = checkpointed(judged)
        finished = judged.filter("_final").select("id")
        res = checkpointed(top.join(finished.hint("merge"), "id", "left_semi")
                           .select(F.col("id").alias("probe_id"), F.col("rank").cast("int"),
                                   F.col("cand_id").alias("neighbor_id"), "distance_km"))
        done = res if done is None else done.unionByName(res)
        coarser = F.col("lvl") > 0
        todo = checkpointed(judged.filter(~F.col("_final")).select(
            "id", "lat", "lng", "_self",
            F.when(coarser, F.col("lvl") - 1).otherwise(F.col("lvl")).alias("lvl"),
            F.when(coarser, F.col("m")).otherwise(F.col("m") * 2).alias("m")))
    return done


def nearest_campuses(campuses: DataFrame, k: int = 5) -> DataFrame:
    """For each organisation's first campus with coordinates (smallest id),
    the ``k`` nearest other campuses with coordinates."""
    located = campuses.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    probes = first_per_key(located, ["org_id"], [F.col("id")])
    pts = located.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"))
    return nearest_neighbors(probes.select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng")),
                             pts, k)
