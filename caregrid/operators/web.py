"""Web enrichment over landed fetches: latest fetch per URL, host outcomes,
saved confirmations, robots files, sitemap resolution and parsing, URL
bucketing and page attachment.

Fetched content is an input table; every step is a join, an aggregate or a
window keyed by URL or NPI, so it scales with the number of sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caregrid.functions.columns import safe_name, site_origin, strip, url_host, url_path
from caregrid.operators.common import checkpointed, first_per_key

# Sitemap locations probed on every site, in order, before robots declarations.
SITEMAP_CANDIDATES = ("sitemap.xml", "sitemap_index.xml", "sitemap/", "sitemap1.xml")

# Page URLs with these path endings are assets, not pages.
ASSET_EXTENSIONS = ("pdf", "jpg", "jpeg", "png", "gif", "svg", "webp", "css", "js", "ico", "xml",
                    "zip", "mp4")

# The four buckets of site URLs that the extractors read.
BUCKETS = ("ORG_INFO", "PROGRAMS_CARE", "ADMISSIONS_FINANCIAL", "LOCATIONS_FACILITIES")

# First path segment -> bucket, the rule used to bucket sitemap URLs.
SEGMENT_BUCKETS = (
    ("about", "ORG_INFO"),
    ("our-team", "ORG_INFO"),
    ("programs", "PROGRAMS_CARE"),
    ("admissions", "ADMISSIONS_FINANCIAL"),
    ("insurance", "ADMISSIONS_FINANCIAL"),
    ("locations", "LOCATIONS_FACILITIES"),
    ("contact", "LOCATIONS_FACILITIES"),
)

# Broader keyword rules for labelling any site URL: a path token, its bucket,
# a note, and a priority (lower wins when several tokens of a URL match).
URL_KEYWORD_RULES = (
    ("about", "ORG_INFO", "about the organisation", 1),
    ("our-team", "ORG_INFO", "staff and leadership", 1),
    ("team", "ORG_INFO", "staff and leadership", 2),
    ("leadership", "ORG_INFO", "staff and leadership", 2),
    ("history", "ORG_INFO", "history", 3),
    ("mission", "ORG_INFO", "mission", 3),
    ("programs", "PROGRAMS_CARE", "programs", 1),
    ("program", "PROGRAMS_CARE", "programs", 2),
    ("treatment", "PROGRAMS_CARE", "treatment", 2),
    ("services", "PROGRAMS_CARE", "services", 2),
    ("detox", "PROGRAMS_CARE", "detox", 2),
    ("therapy", "PROGRAMS_CARE", "therapies", 3),
    ("admissions", "ADMISSIONS_FINANCIAL", "admissions", 1),
    ("insurance", "ADMISSIONS_FINANCIAL", "insurance", 1),
    ("payment", "ADMISSIONS_FINANCIAL", "payment", 2),
    ("pricing", "ADMISSIONS_FINANCIAL", "pricing", 2),
    ("cost", "ADMISSIONS_FINANCIAL", "cost", 3),
    ("verify-insurance", "ADMISSIONS_FINANCIAL", "insurance", 1),
    ("locations", "LOCATIONS_FACILITIES", "locations", 1),
    ("location", "LOCATIONS_FACILITIES", "locations", 2),
    ("contact", "LOCATIONS_FACILITIES", "contact", 1),
    ("facilities", "LOCATIONS_FACILITIES", "facilities", 2),
    ("campus", "LOCATIONS_FACILITIES", "campus", 2),
    ("directions", "LOCATIONS_FACILITIES", "directions", 3),
)


def _ok(status: str = "status", body: str = "body"):
    return (F.col(status) == 200) & F.col(body).isNotNull() & (F.col(body) != "")


# ---------------------------------------------------------------- fetches

def latest_fetches(fetches: DataFrame) -> DataFrame:
    """The latest fetch of every exact URL (latest ``fetched_at``, ties to the
    larger ``fetch_id``), how often it was fetched, and whether it is usable,
    without its body.

    One aggregate with ``max_by`` over narrow columns: the choice is combined
    map-side, so a URL fetched very often costs no more than one fetched once,
    and page bodies are neither read nor shuffled. ``with_bodies`` attaches
    them afterwards to just the rows that need them.
    """
    has_body = F.col("body").isNotNull() & (F.col("body") != "")
    latest = F.max_by(F.struct("fetch_id", "status", "fetched_at", "content_type", has_body.alias("has_body")),
                      F.struct("fetched_at", "fetch_id"))
    agg = fetches.groupBy("url").agg(latest.alias("f"), F.count(F.lit(1)).alias("n_fetches"))
    return agg.select("url", "f.fetch_id", "f.status", "f.fetched_at", "f.content_type", "n_fetches",
                      F.coalesce((F.col("f.status") == 200) & F.col("f.has_body"), F.lit(False)).alias("ok"))


def with_bodies(rows: DataFrame, fetches: DataFrame | None) -> DataFrame:
    """``rows`` (with ``fetch_id``) plus the ``body`` of that fetch.

    The rows (narrow, no bodies) are materialised first, so their size is
    known and their lineage runs once. The wanted ids then filter the fetch
    table before its bodies meet the rows; Spark broadcasts them where they
    are few. Rows that already carry a body are
    returned as they are.
    """
    if "body" in rows.columns:
        return rows
    if fetches is None:
        raise ValueError("rows carry no body and no fetch table was given")
    rows = checkpointed(rows)
    wanted = rows.select("fetch_id").filter(F.col("fetch_id").isNotNull()).distinct()
    bodies = fetches.select("fetch_id", "body").join(wanted, "fetch_id", "left_semi")
    return rows.join(bodies, "fetch_id", "left")


def _fetch_cols(latest: DataFrame) -> list[str]:
    """The columns that lead to a fetch's body: the body itself when
    ``latest`` carries it, else the fetch id."""
    return [c for c in ("fetch_id", "body") if c in latest.columns]


def latest_fetch_per_url(fetches: DataFrame) -> DataFrame:
    """``latest_fetches`` with every body attached."""
    return latest_fetches(fetches).join(fetches.select("fetch_id", "body"), "fetch_id", "left")


def fetch_outcomes_by_host(fetches: DataFrame) -> DataFrame:
    """Per host (no user info or port, lower-cased): fetches, usable, empty,
    client and server errors, and distinct URLs; every fetch counts."""
    f = fetches.withColumn("host", url_host("url"))
    empty = (F.col("status") == 200) & (F.col("body").isNull() | (F.col("body") == ""))
    return f.groupBy("host").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.coalesce(_ok(), F.lit(False))).alias("ok"),
        F.count_if(empty).alias("empty"),
        F.count_if(F.col("status").between(400, 499)).alias("client_errors"),
        F.count_if(F.col("status").between(500, 599)).alias("server_errors"),
        F.count_distinct("url").alias("distinct_urls"),
    )


def robots_sitemaps(latest: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """Sitemap locations declared in robots files, in line order.

    Robots files are the latest of the fetches of a ``/robots.txt`` path with
    status 200, so a later failed fetch hides nothing. Every line containing ``sitemap:`` in any case yields the stripped
    text after its first colon, commented-out lines included. ``latest``
    without bodies takes them from ``fetches``, for robots files only.
    """
    is_robots = (url_path("url") == "/robots.txt") & (F.col("status") == 200)
    robots = latest.filter(is_robots) if fetches is None else latest_fetches(fetches.filter(is_robots))
    robots = with_bodies(robots, fetches).filter(F.col("body").isNotNull())
    lines = robots.select("url", F.posexplode(F.split("body", r"\r\n|\n|\r")).alias("i", "line"))
    return (lines.filter(F.lower("line").contains("sitemap:"))
            .select("url", (F.col("i") + 1).cast("int").alias("line_no"),
                    strip(F.regexp_extract("line", r"(?s)^[^:]*:(.*)$", 1)).alias("sitemap_url")))


# ---------------------------------------------------------------- confirmations

CONFIRMATION_FIELDS = ("official_url", "other_important_urls", "rehab_official_name",
                       "confidence_score", "parent_company_name")


def stage_confirmations(outputs: DataFrame) -> DataFrame:
    """The latest saved confirmation per NPI (latest ``produced_at``, ties to
    the larger ``output_id``) with its artifact name."""
    latest = first_per_key(outputs, ["npi"], [F.col("produced_at").desc(), F.col("output_id").desc()])
    return latest.select("npi", "output_id", "produced_at", "payload",
                         F.concat(F.lit("rehab_confirmation_"), safe_name("npi"), F.lit(".json"))
                         .alias("artifact_name"))


def _vtype(v, path):
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def validate_confirmations(outputs: DataFrame) -> DataFrame:
    """Type confirmation payloads against their contract.

    The payload must be a JSON object; ``confidence_score`` is required and a
    whole number 1-5 (a JSON string holding one is accepted); the URL and
    names are optional text; ``other_important_urls`` an optional list of
    text, [] when absent or null. ``reason`` is the first failing rule:
    bad_json, missing_score, bad_score, bad_field.
    """
    v = F.try_parse_json("payload")
    df = outputs.withColumn("_v", v)
    v = F.col("_v")
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    score_t = _vtype(v, "$.confidence_score")
    score_num = F.try_variant_get(v, "$.confidence_score", "double")
    score_txt = strip(F.try_variant_get(v, "$.confidence_score", "string"))
    numeric = score_t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | score_t.startswith("DECIMAL")
    score_val = (F.when(numeric & (score_num == F.floor(score_num)), score_num.try_cast("bigint"))
                 .when((score_t == "STRING") & score_txt.rlike(r"^[+-]?\d+$"), score_txt.try_cast("bigint")))
    missing_score = score_t.isNull() | (score_t == "VOID")
    bad_score = score_val.isNull() | ~score_val.between(1, 5)

    def text_ok(name):
        t = _vtype(v, f"$.{name}")
        return t.isNull() | t.isin("STRING", "VOID")

    urls_t = _vtype(v, "$.other_important_urls")
    urls_arr = F.try_variant_get(v, "$.other_important_urls", "array<variant>")
    urls_ok = (urls_t.isNull() | (urls_t == "VOID")
               | (urls_t.startswith("ARRAY") & F.forall(urls_arr, lambda x: F.schema_of_variant(x) == "STRING")))
    fields_ok = text_ok("official_url") & text_ok("rehab_official_name") & text_ok("parent_company_name") & urls_ok
    reason = (F.when(~is_obj, F.lit("bad_json"))
              .when(missing_score, F.lit("missing_score"))
              .when(bad_score, F.lit("bad_score"))
              .when(~fields_ok, F.lit("bad_field")))
    typed = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    valid = F.col("valid")
    return typed.select(
        "output_id", "npi", "valid", "reason",
        F.when(valid, F.try_variant_get(v, "$.official_url", "string")).alias("official_url"),
        F.when(valid, F.coalesce(F.try_variant_get(v, "$.other_important_urls", "array<string>"),
                                 F.array().cast("array<string>"))).alias("other_important_urls"),
        F.when(valid, F.try_variant_get(v, "$.rehab_official_name", "string")).alias("rehab_official_name"),
        F.when(valid, score_val.cast("int")).alias("confidence_score"),
        F.when(valid, F.try_variant_get(v, "$.parent_company_name", "string")).alias("parent_company_name"),
        *[c for c in outputs.columns if c not in ("output_id", "npi")],
    )


def confirmation_reruns(outputs: DataFrame) -> DataFrame:
    """How each NPI's saved confirmations changed across reruns.

    Per NPI: all runs, valid runs, distinct official URLs among valid runs,
    the latest valid run's URL and score, the previous valid run's URL, and
    whether the official URL changed between those two (NULL with fewer than
    two valid runs). Runs are ordered by ``produced_at`` then ``output_id``.
    Only aggregates are used (``max_by`` and counts combine map-side), so an
    NPI rerun very many times never lands whole in one task.
    """
    typed = validate_confirmations(outputs)
    order = F.struct("produced_at", "output_id")
    url = F.nullif(strip(F.col("official_url")), F.lit(""))
    valid = typed.filter("valid").withColumn("_url", url)
    runs = typed.groupBy("npi").agg(F.count(F.lit(1)).alias("runs"),
                                    F.count_if(F.col("valid")).alias("valid_runs"))
    latest = valid.groupBy("npi").agg(
        F.max_by(F.struct("output_id", "_url", "confidence_score"), order).alias("_l"),
        F.count_distinct("_url").alias("distinct_urls"))
    previous = (valid.join(latest.select("npi", F.col("_l.output_id").alias("_lid")), "npi")
                .filter(F.col("output_id") != F.col("_lid"))
                .groupBy("npi").agg(F.max_by(F.struct("_url"), order).alias("_p"), F.count(F.lit(1)).alias("_n")))
    return (runs.join(latest, "npi", "left").join(previous, "npi", "left")
            .select("npi", F.col("runs").cast("int"), F.col("valid_runs").cast("int"),
                    F.coalesce(F.col("distinct_urls"), F.lit(0)).cast("int").alias("distinct_urls"),
                    F.col("_l._url").alias("latest_url"), F.col("_l.confidence_score").alias("latest_score"),
                    F.col("_p._url").alias("previous_url"),
                    F.when(F.col("_n").isNotNull(), ~F.col("_l._url").eqNullSafe(F.col("_p._url")))
                    .alias("url_changed")))


def gate_confirmations(outputs: DataFrame, min_score: int | None = None) -> DataFrame:
    """Pass NPIs whose latest confirmation is valid, names an official URL and
    meets ``min_score`` (off by default). Others get a ``drop_reason``."""
    typed = validate_confirmations(stage_confirmations(outputs))
    no_url = F.col("official_url").isNull() | (F.col("official_url") == "")
    low = F.col("confidence_score") < F.lit(min_score) if min_score is not None else F.lit(False)
    reason = (F.when(~F.col("valid"), F.lit("invalid"))
              .when(no_url, F.lit("no_official_url"))
              .when(low, F.lit("low_score")))
    return typed.select("npi", "official_url", "confidence_score",
                        reason.isNull().alias("passed"), reason.alias("drop_reason"))


# ---------------------------------------------------------------- sitemaps

def sitemap_candidates(passed: DataFrame, latest: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """Every sitemap location to try for a confirmed site (``npi``, ``sitemap_url``, ``rank`` from 1): the fixed ones
    under its origin, then the declarations of its robots file in line order."""
    sites = passed.select("npi", site_origin("official_url").alias("origin")).filter(F.col("origin").isNotNull())
    fixed = sites.select("npi", F.posexplode(F.array(*[F.concat("origin", F.lit(c)) for c in SITEMAP_CANDIDATES]))
                         .alias("i", "sitemap_url")).select("npi", "sitemap_url", (F.col("i") + 1).alias("rank"))
    declared = robots_sitemaps(latest, fetches)
    w = Window.partitionBy("url").orderBy("line_no")
    declared = declared.withColumn("k", F.row_number().over(w))
    from_robots = (sites.withColumn("url", F.concat("origin", F.lit("robots.txt")))
                   .join(declared, "url")
                   .select("npi", "sitemap_url", (F.lit(len(SITEMAP_CANDIDATES)) + F.col("k")).alias("rank")))
    return fixed.unionByName(from_robots)


def resolve_sitemaps(passed: DataFrame, latest: DataFrame, fetches: DataFrame | None = None) -> DataFrame:
    """The first sitemap candidate of each confirmed site that was fetched
    with content.

    Candidates: the fixed locations under the site's origin, then the robots
    declarations of ``origin/robots.txt`` in line order. A candidate counts
    when its latest fetch has status 200 and a non-empty body. Bodies are
    attached only to the chosen sitemaps (and robots files).
    """
    candidates = sitemap_candidates(passed, latest, fetches)
    usable = latest.filter("ok").select(F.col("url").alias("sitemap_url"), *_fetch_cols(latest))
    hits = candidates.join(usable, "sitemap_url")
    best = with_bodies(first_per_key(hits, ["npi"], [F.col("rank")]), fetches)
    return best.select("npi", "sitemap_url", F.col("rank").cast("int").alias("candidate_rank"), "body")


def _asset(url_col):
    ext = "|".join(ASSET_EXTENSIONS)
    return F.lower(url_path(url_col)).rlike(rf"\.({ext})$")


def sitemap_entries(bodies: DataFrame) -> DataFrame:
    """Entries of sitemap bodies in document order: complete ``<loc>`` values
    when the body has any, otherwise lines starting with http:// or https://.
    Adds ``entry`` and ``i`` (its place in the body)."""
    locs = F.regexp_extract_all("body", F.lit(r"<loc>([^<]*)</loc>"), 1)
    lines = F.filter(F.transform(F.split("body", r"\r\n|\n|\r"), lambda s: strip(s)),
                     lambda s: s.rlike(r"^https?://"))
    entries = F.when(F.size(locs) > 0, F.transform(locs, lambda s: strip(s))).otherwise(lines)
    keep = [c for c in bodies.columns if c != "body"]
    return (bodies.select(*keep, F.posexplode(entries).alias("i", "entry"))
            .filter(F.col("entry") != ""))


def sitemap_urls(resolved: DataFrame) -> DataFrame:
    """Page URLs of each resolved sitemap, without assets or repeats, in
    first-seen order; ``pos`` is the 0-based rank among kept URLs."""
    entries = sitemap_entries(resolved.select("npi", "body"))
    pages = entries.filter(~_asset(F.col("entry")))
    first = pages.groupBy("npi", F.col("entry").alias("url")).agg(F.min("i").alias("i"))
    w = Window.partitionBy("npi").orderBy("i")
    return first.select("npi", (F.row_number().over(w) - 1).cast("int").alias("pos"), "url")


def sitemap_index_crawl(resolved: DataFrame, latest: DataFrame, max_rounds: int | None = None,
                        fetches: DataFrame | None = None) -> DataFrame:
    """Follow nested sitemaps (entries ending in .xml) until none is left
    unread, collecting every page URL per NPI with its smallest depth.

    Each round reads the frontier's bodies, emits page entries and the child
    sitemaps not yet read for that NPI whose latest fetch is usable. The set
    of read (NPI, sitemap) pairs only grows, so the loop ends; each round is
    checkpointed to keep plans short.
    """
    usable = latest.filter("ok").select(F.col("url").alias("sitemap_url"), *_fetch_cols(latest))
    frontier = checkpointed(resolved.select("npi", "sitemap_url", F.lit(0).alias("depth"), "body"))
    seen = frontier.select("npi", "sitemap_url")
    pages = None
    rounds = 0
    while True:
        entries = sitemap_entries(frontier.select("npi", "depth", "body"))
        is_map = F.col("entry").rlike(r"(?i)\.xml$")
        found = (entries.filter(~is_map & ~_asset(F.col("entry")))
                 .select("npi", F.col("entry").alias("url"), "depth"))
        pages = found if pages is None else pages.unionByName(found)
        pages = checkpointed(pages.groupBy("npi", "url").agg(F.min("depth").alias("depth")))
        children = (entries.filter(is_map)
                    .select("npi", F.col("entry").alias("sitemap_url"), (F.col("depth") + 1).alias("depth"))
                    .groupBy("npi", "sitemap_url").agg(F.min("depth").alias("depth"))
                    .join(seen, ["npi", "sitemap_url"], "left_anti")
                    .join(usable, "sitemap_url"))
        children = with_bodies(children, fetches)
        frontier = checkpointed(children.select("npi", "sitemap_url", "depth", "body"))
        rounds += 1
        if frontier.limit(1).count() == 0 or (max_rounds is not None and rounds >= max_rounds):
            break
        seen = checkpointed(seen.unionByName(frontier.select("npi", "sitemap_url")))
    return pages.select("npi", "url", F.col("depth").cast("int"))


# ---------------------------------------------------------------- buckets and pages

def segment_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(SEGMENT_BUCKETS), "segment string, bucket string")


def keyword_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(URL_KEYWORD_RULES),
                                 "segment string, bucket string, note string, priority int")


def bucket_by_first_segment(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Label URLs by their lower-cased first path segment; URLs whose
    segment has no rule get no bucket. The rule table is a fixed, small
    vocabulary and is broadcast."""
    seg = F.lower(F.regexp_extract(url_path("url"), r"^/([^/]*)", 1))
    return urls.withColumn("segment", seg).join(F.broadcast(rules), "segment").drop("segment")


def categorize_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Label each relevant URL with one bucket and a note.

    Path segments are cut into words, and runs of words are looked up in the broadcast keyword table, so that
    ``/our-programs/detox-center`` meets ``programs`` and ``detox``. The rule with most words wins, then the smaller
    priority, the earlier segment and the bucket's name. URLs matching no rule are left out.
    """
    longest = max(len(keyword.split("-")) for keyword, *_ in URL_KEYWORD_RULES)
    segs = F.split(F.lower(url_path("url")), "/")
    words = urls.select("*", F.posexplode(segs).alias("seg_i", "_seg")).withColumn(
        "_w", F.regexp_extract_all("_seg", F.lit(r"[\p{L}\p{N}]+"), 0))
    runs = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.transform(
        F.col("_w"), lambda _, i: F.array_join(F.slice("_w", i + 1, n), "-"))))
    matched = (words.select(*urls.columns, "seg_i", F.explode(F.array_distinct(runs)).alias("segment"))
               .join(F.broadcast(rules), "segment"))
    order = F.struct((-F.size(F.split("segment", "-"))).alias("words"), "priority", "seg_i", "bucket", "note")
    return (matched.groupBy(*urls.columns).agg(F.min(order).alias("best"))
            .select(*urls.columns, "best.bucket", "best.note"))


def bucket_urls(labelled: DataFrame) -> DataFrame:
    """Per (npi, bucket): distinct URLs ordered by first position, and their
    number. URLs compare exactly."""
    first = labelled.groupBy("npi", "bucket", "url").agg(F.min("pos").alias("pos"))
    grouped = first.groupBy("npi", "bucket").agg(F.sort_array(F.collect_list(F.struct("pos", "url"))).alias("_u"))
    return grouped.select("npi", "bucket", F.transform("_u", lambda s: s["url"]).alias("urls"),
                          F.size("_u").cast("int").alias("n_urls"))


def attach_pages(buckets: DataFrame, npis: DataFrame, latest: DataFrame,
                 fetches: DataFrame | None = None) -> DataFrame:
    """Every bucketed URL with its latest fetched body (when status 200), and
    one row with a null URL for each of the four buckets an NPI lacks.
    Bodies are read only for bucketed URLs fetched with status 200."""
    rows = buckets.select("npi", "bucket", F.explode("urls").alias("url"))
    fetched = latest.select("url", "status", *_fetch_cols(latest))
    joined = rows.join(fetched, "url", "left")
    if "body" not in joined.columns:
        joined = with_bodies(joined.withColumn("fetch_id", F.when(F.col("status") == 200, F.col("fetch_id"))),
                             fetches)
    with_pages = joined.select(
        "npi", "bucket", "url",
        F.coalesce(F.col("status") == 200, F.lit(False)).alias("has_page"),
        F.when(F.col("status") == 200, F.col("body")).alias("body"))
    every = npis.select("npi").distinct().select("npi", F.explode(F.array(*[F.lit(b) for b in BUCKETS])).alias("bucket"))
    empty = every.join(buckets.select("npi", "bucket"), ["npi", "bucket"], "left_anti").select(
        "npi", "bucket", F.lit(None).cast("string").alias("url"), F.lit(False).alias("has_page"),
        F.lit(None).cast("string").alias("body"))
    return with_pages.unionByName(empty)



# ---------------------------------------------------------------- crawl planning

def plan_site_fetches(passed: DataFrame, resolved: DataFrame, buckets: DataFrame, candidates: DataFrame,
                      latest: DataFrame) -> DataFrame:
    """URLs that enrichment needs but that were never fetched with content.

    A confirmed provider without a sitemap needs its sitemap candidates and its robots file (purpose ``sitemap``); any
    other needs its bucketed pages (purpose ``page``). Returns purpose, url, last_status (null if never fetched) and
    n_providers, the number of providers that need the URL.
    """
    lost = passed.join(resolved.select("npi"), "npi", "left_anti").select(
        "npi", F.concat(site_origin("official_url"), F.lit("robots.txt")).alias("url"))
    tried = candidates.join(resolved.select("npi"), "npi", "left_anti").select("npi", F.col("sitemap_url").alias("url"))
    pages = buckets.select("npi", F.explode("urls").alias("url"))
    needed = (lost.unionByName(tried).withColumn("purpose", F.lit("sitemap"))
              .unionByName(pages.withColumn("purpose", F.lit("page"))).filter(F.col("url") != ""))
    per_url = (needed.select("purpose", "url", "npi").distinct()
               .groupBy("purpose", "url").agg(F.count(F.lit(1)).alias("n_providers")))
    return (per_url.join(latest.select("url", F.col("status").alias("last_status"), "ok"), "url", "left")
            .filter(~F.coalesce("ok", F.lit(False)))
            .select("purpose", "url", "last_status", "n_providers"))


def plan_reenrichment(buckets: DataFrame, staged: DataFrame, fetches: DataFrame) -> DataFrame:
    """Bucketed pages whose content is new or changed since their provider was last confirmed.

    The content now is that of the URL's latest fetch; before, that of the latest fetch with content up to the
    confirmation. Bodies are compared by their SHA-256, so none is shuffled. Fetches are looked up by URL and day, and
    whole days are carried on as one row each, so a URL fetched very often is spread over its days.
    """
    has_content = F.coalesce(_ok(), F.lit(False))
    seen = fetches.select("url", "fetched_at", "fetch_id", F.when(has_content, F.sha2("body", 256)).alias("digest"))
    asked = (buckets.select("npi", "bucket", F.explode("urls").alias("url"))
             .join(staged.select("npi", F.col("produced_at").alias("at")), "npi"))
    asked = checkpointed(asked)
    seen = checkpointed(seen.join(asked.select("url").distinct(), "url", "left_semi"))
    now = seen.groupBy("url").agg(F.max_by(F.struct("digest", "fetched_at"), F.struct("fetched_at", "fetch_id"))
                                  .alias("now")).select("url", "now.*").filter(F.col("digest").isNotNull())

    day = F.to_date("at").alias("day")
    content = seen.filter(F.col("digest").isNotNull()).select("url", F.col("fetched_at").alias("at"), "fetch_id", "digest")
    moments = asked.select("url", "at").distinct()
    timeline = content.withColumn("asked", F.lit(0)).unionByName(
        moments.withColumn("asked", F.lit(1)), allowMissingColumns=True).select("*", day)
    within = Window.partitionBy("url", "day").orderBy("at", "asked", "fetch_id")
    same_day = (timeline.withColumn("same_day", F.last("digest", ignorenulls=True).over(within))
                .filter(F.col("asked") == 1).select("url", "at", "day", "same_day"))
    days = timeline.groupBy("url", "day").agg(
        F.max_by("digest", F.when(F.col("digest").isNotNull(), F.struct("at", "fetch_id"))).alias("last"))
    earlier = Window.partitionBy("url").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("url", "day", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    before = same_day.join(carried, ["url", "day"]).select("url", "at", F.coalesce("same_day", "carried").alias("before"))
    return (asked.join(before, ["url", "at"]).join(now, "url")
            .filter(~F.col("digest").eqNullSafe(F.col("before")))
            .select("npi", "bucket", "url", F.when(F.col("before").isNull(), "new").otherwise("changed").alias("change"),
                    "fetched_at"))


def enrichment_funnel(prospects: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Per state, how many prospects reach each stage; ``stages`` names the stages' NPIs (column ``npi``)."""
    reached = None
    for name, npis in stages.items():
        part = npis.select("npi", F.lit(name).alias("stage"))
        reached = part if reached is None else reached.unionByName(part)
    flags = reached.groupBy("npi").agg(*[F.max(F.col("stage") == name).alias(name) for name in stages])
    return (prospects.select("state", F.col("npi_number").alias("npi")).join(flags, "npi", "left")
            .groupBy("state").agg(F.count(F.lit(1)).alias("prospects"),
                                  *[F.count_if(F.coalesce(name, F.lit(False))).alias(name) for name in stages]))
