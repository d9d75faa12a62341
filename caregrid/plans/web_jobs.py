"""Web enrichment jobs over landed fetches and saved confirmation outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caregrid.functions.columns import site_origin as origin_of
from caregrid.operators import extract as E
from caregrid.operators.common import checkpointed
from caregrid.operators.enrichments import enrichment_to_org as to_org
from caregrid.operators import prospects as P
from caregrid.operators import registry as R
from caregrid.operators import web as W
from caregrid.sources.sinks import RunOutputs
from caregrid.sources.stages import write_stage
from caregrid.sources.tables import read_registry_rows, read_table


def _fetches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_fetches")


def _latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest fetch per URL without bodies; jobs attach bodies from
    ``_fetches`` to just the rows that need them."""
    return W.latest_fetches(_fetches(spark, root))


def _outputs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "confirmation_outputs")


def site_origin(spark: SparkSession, root: str) -> DataFrame:
    """Scheme and authority of every fetched URL."""
    return _fetches(spark, root).select("fetch_id", "url", origin_of("url").alias("origin"))


def latest_fetch_per_url(spark: SparkSession, root: str) -> DataFrame:
    """The most recent fetch of every URL, the view page and sitemap joins read."""
    return _latest(spark, root).select("url", "fetch_id", "status", "fetched_at", "ok", "n_fetches")


def fetch_outcomes_by_host(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per host, to spot listing sites and dead sites."""
    return W.fetch_outcomes_by_host(_fetches(spark, root))


def robots_sitemaps(spark: SparkSession, root: str) -> DataFrame:
    """Sitemap locations declared in fetched robots files."""
    return W.robots_sitemaps(_latest(spark, root), _fetches(spark, root))


def stage_confirmations(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """Latest confirmation per NPI, saved as the confirmation stage dataset
    (a rerun replaces an NPI's earlier output)."""
    staged = W.stage_confirmations(_outputs(spark, root))
    target = stage_root or RunOutputs(spark, "stages").root
    return write_stage(spark, target, "confirmation", staged)


def validate_confirmations(spark: SparkSession, root: str, outputs: RunOutputs | None = None) -> DataFrame:
    """Typed confirmation outputs; failures also go to a reject table."""
    typed = W.validate_confirmations(_outputs(spark, root))
    out = outputs or RunOutputs(spark, "validate_confirmations")
    out.write("typed", typed)
    result = out.read("typed")
    out.write("rejected", result.filter(~F.col("valid")).select("output_id", "npi", "reason", "payload"))
    return result.drop("run_id", "produced_at", "payload")


def gate_confirmations(spark: SparkSession, root: str) -> DataFrame:
    """NPIs whose latest confirmation is valid and names an official URL."""
    return W.gate_confirmations(_outputs(spark, root))


def confirmation_reruns(spark: SparkSession, root: str) -> DataFrame:
    """How each NPI's saved confirmations changed across reruns."""
    return W.confirmation_reruns(_outputs(spark, root))


def passed_sites(spark: SparkSession, root: str) -> DataFrame:
    return W.gate_confirmations(_outputs(spark, root)).filter("passed")


def resolve_sitemaps(spark: SparkSession, root: str, stage_root: str | None = None) -> DataFrame:
    """The first usable sitemap of every confirmed site; the raw sitemap text
    is saved per NPI as the sitemap stage."""
    resolved = W.resolve_sitemaps(passed_sites(spark, root), _latest(spark, root), _fetches(spark, root))
    target = stage_root or RunOutputs(spark, "stages").root
    return write_stage(spark, target, "sitemap", resolved)


def _resolved(spark: SparkSession, root: str, passed: DataFrame | None = None, latest: DataFrame | None = None) -> DataFrame:
    """Resolved sitemaps, from saved confirmed sites and latest fetches where given."""
    return W.resolve_sitemaps(passed or passed_sites(spark, root), latest or _latest(spark, root), _fetches(spark, root))


def sitemap_urls(spark: SparkSession, root: str) -> DataFrame:
    """Page URLs of each resolved sitemap in first-seen order."""
    return W.sitemap_urls(_resolved(spark, root))


def sitemap_index_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Page URLs per NPI, following nested sitemaps to any depth."""
    latest, fetches = _latest(spark, root), _fetches(spark, root)
    return W.sitemap_index_crawl(W.resolve_sitemaps(passed_sites(spark, root), latest, fetches), latest,
                                 fetches=fetches)


def categorize_urls(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched site URL labelled with a bucket and a note by path keywords."""
    urls = _fetches(spark, root).select("url").distinct().withColumn("origin", origin_of("url"))
    return W.categorize_urls(urls, W.keyword_rules(spark))


def _bucketed(spark: SparkSession, root: str) -> DataFrame:
    return W.bucket_by_first_segment(W.sitemap_urls(_resolved(spark, root)), W.segment_rules(spark))


def bucket_urls(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sitemap URLs per NPI and bucket, in first-seen order."""
    return W.bucket_urls(_bucketed(spark, root))


def attach_pages(spark: SparkSession, root: str, latest: DataFrame | None = None, resolved: DataFrame | None = None) -> DataFrame:
    """Bucketed URLs with their fetched content; empty buckets still appear.

    A job that has saved the latest fetches and resolved sitemaps passes them, so that they aren't found again.
    """
    latest, fetches = latest or _latest(spark, root), _fetches(spark, root)
    resolved = resolved or W.resolve_sitemaps(passed_sites(spark, root), latest, fetches)
    buckets = W.bucket_urls(W.bucket_by_first_segment(W.sitemap_urls(resolved), W.segment_rules(spark)))
    return W.attach_pages(buckets, resolved.select("npi"), latest, fetches)


def prospects_awaiting_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Bulk-ingest prospects with no directory organisation and no passing
    confirmation, with the backlog of their state."""
    prospects = R.csv_prospects(read_registry_rows(spark, root))["chosen"]
    orgs = read_table(spark, root, "directory_orgs").filter(F.col("npi_number").isNotNull())
    return P.awaiting_enrichment(prospects, orgs, passed_sites(spark, root))


def plan_site_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Sitemap and page URLs that the next crawl should fetch."""
    out = RunOutputs(spark, "plan_site_fetches")
    fetches = _fetches(spark, root)
    out.write("latest", _latest(spark, root))
    latest = out.read("latest")
    out.write("passed", passed_sites(spark, root))
    passed = out.read("passed")
    out.write("candidates", W.sitemap_candidates(passed, latest, fetches))
    out.write("resolved", W.resolve_sitemaps(passed, latest, fetches))
    resolved = out.read("resolved")
    buckets = W.bucket_urls(W.bucket_by_first_segment(W.sitemap_urls(resolved), W.segment_rules(spark)))
    return W.plan_site_fetches(passed, resolved, buckets, out.read("candidates"), latest)


def plan_reenrichment(spark: SparkSession, root: str) -> DataFrame:
    """Provider pages whose content is new or changed since the last confirmation."""
    return W.plan_reenrichment(bucket_urls(spark, root), W.stage_confirmations(_outputs(spark, root)),
                               _fetches(spark, root))


def enrichment_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Prospects per state that reach each stage from registry to directory."""
    # Saved steps are read again, so that no later step repeats them.
    out = RunOutputs(spark, "enrichment_funnel")
    out.write("passed", passed_sites(spark, root))
    passed = out.read("passed")
    out.write("latest", _latest(spark, root))
    latest = out.read("latest")
    out.write("resolved", _resolved(spark, root, passed, latest))
    resolved = out.read("resolved")
    out.write("pages", attach_pages(spark, root, latest, resolved).filter("has_page"))
    pages, terms = out.read("pages"), read_table(spark, root, "vocab_terms")
    return W.enrichment_funnel(R.csv_prospects(read_registry_rows(spark, root))["chosen"], {
        "confirmed": passed,
        "with_sitemap": resolved,
        "with_pages": pages,
        "with_features": E.extract_program_features(pages.filter(F.col("bucket") == "PROGRAMS_CARE"), terms),
        "with_payers": E.extract_payers(pages.filter(F.col("bucket") == "ADMISSIONS_FINANCIAL"), terms),
        "in_directory": read_table(spark, root, "directory_orgs").select(F.col("npi_number").alias("npi")),
    })


# ---------------------------------------------------------------- extraction

def bucket_pages(spark: SparkSession, root: str) -> DataFrame:
    """attach_pages rows that carry a page, the input of every extractor."""
    return attach_pages(spark, root).filter("has_page")


def pages_to_markdown(spark: SparkSession, root: str) -> DataFrame:
    """Markdown of every fetched HTML page (latest usable fetch per URL)."""
    return E.pages_to_markdown(content_pages(spark, root))


def extract_program_features(spark: SparkSession, root: str) -> DataFrame:
    """Care features each provider's program pages mention."""
    pages = bucket_pages(spark, root).filter(F.col("bucket") == "PROGRAMS_CARE")
    return E.extract_program_features(pages, read_table(spark, root, "vocab_terms"))


def extract_payers(spark: SparkSession, root: str) -> DataFrame:
    """Insurers each provider's admissions and financial pages name."""
    pages = bucket_pages(spark, root).filter(F.col("bucket") == "ADMISSIONS_FINANCIAL")
    return E.extract_payers(pages, read_table(spark, root, "vocab_terms"))


def extract_org_info(spark: SparkSession, root: str) -> DataFrame:
    """One organisation profile per provider from its organisation pages."""
    return E.extract_org_info(bucket_pages(spark, root).filter(F.col("bucket") == "ORG_INFO"))


def extract_campuses(spark: SparkSession, root: str) -> DataFrame:
    """One record per distinct location of a provider from its location pages."""
    return E.extract_campuses(bucket_pages(spark, root).filter(F.col("bucket") == "LOCATIONS_FACILITIES"))


def _enrichment(spark: SparkSession, root: str, out: RunOutputs) -> DataFrame:
    # Saved steps are read again, so that no later step repeats them.
    fetches = _fetches(spark, root)
    out.write("latest", _latest(spark, root))
    latest = out.read("latest")
    out.write("resolved", W.resolve_sitemaps(passed_sites(spark, root), latest, fetches))
    resolved = out.read("resolved")
    buckets = W.bucket_urls(W.bucket_by_first_segment(W.sitemap_urls(resolved), W.segment_rules(spark)))
    out.write("pages", W.attach_pages(buckets, resolved.select("npi"), latest, fetches).filter("has_page"))
    pages = out.read("pages")
    terms = read_table(spark, root, "vocab_terms")
    return E.assemble_enrichment(
        resolved.select("npi"),
        E.extract_org_info(pages.filter(F.col("bucket") == "ORG_INFO")),
        E.extract_campuses(pages.filter(F.col("bucket") == "LOCATIONS_FACILITIES")),
        E.extract_program_features(pages.filter(F.col("bucket") == "PROGRAMS_CARE"), terms),
        E.extract_payers(pages.filter(F.col("bucket") == "ADMISSIONS_FINANCIAL"), terms))


def assemble_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """One enrichment document per confirmed NPI with a sitemap: profile,
    campuses, features and payers, empty where no page was fetched."""
    return _enrichment(spark, root, RunOutputs(spark, "assemble_enrichment"))


def enrichment_to_org(spark: SparkSession, root: str) -> DataFrame:
    """Enrichment documents reshaped into nested organisation create input."""
    return to_org(_enrichment(spark, root, RunOutputs(spark, "enrichment_to_org")))


def content_pages(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable HTML fetch of every URL."""
    html = _latest(spark, root).filter(F.col("ok") & F.lower(F.coalesce("content_type", F.lit(""))).contains("html"))
    return W.with_bodies(html.select("url", "fetch_id"), _fetches(spark, root)).select("url", "body")


def confirm_sites(spark: SparkSession, root: str) -> DataFrame:
    """Official websites of bulk-ingest prospects found by linking them to
    fetched pages, with supporting URLs and a 1-5 score."""
    from caregrid.operators.confirm import confirm_sites as link
    prospects = checkpointed(R.csv_prospects(read_registry_rows(spark, root))["chosen"])
    return link(prospects, content_pages(spark, root))


def enrich_providers(spark: SparkSession, root: str) -> DataFrame:
    """Enrich every bulk-ingest prospect end to end.

    Confirmation: the latest saved confirmation where one passes, else the
    site found by linking the prospect to fetched pages. Then the sitemap is
    resolved, its URLs bucketed, pages attached and the four extractors run.
    Each stage (confirmation, sitemap, categories, enrichment) is saved as a
    stage dataset where a rerun replaces an NPI's earlier output; the
    enrichment documents are returned.
    """
    from caregrid.operators.confirm import confirm_sites as link
    out = RunOutputs(spark, "enrich_providers")
    prospects = R.csv_prospects(read_registry_rows(spark, root))["chosen"]
    out.write("prospects", prospects)
    prospects = out.read("prospects")
    fetches = _fetches(spark, root)
    out.write("latest", _latest(spark, root))
    latest = out.read("latest")
    saved = W.gate_confirmations(_outputs(spark, root)).filter("passed").select("npi", "official_url")
    # Linking asks several times who is left to confirm; the saved answers are typed once for that.
    saved = checkpointed(saved.join(prospects.select(F.col("npi_number").alias("npi")), "npi", "left_semi"))
    usable_pages = W.with_bodies(latest.filter("ok").select("url", "fetch_id"), fetches).select("url", "body")
    unsaved = prospects.select("npi_number").join(saved.select(F.col("npi").alias("npi_number")), "npi_number",
                                                  "left_anti")
    linked = (link(prospects, usable_pages, targets=unsaved)
              .filter(F.col("official_url").isNotNull())
              .select("npi", "official_url"))
    confirmed = saved.withColumn("source", F.lit("saved")).unionByName(linked.withColumn("source", F.lit("linked")))
    stage = out.root + "/stages"
    # Each stage reads the version just written, so no step's plan runs twice.
    confirmed = write_stage(spark, stage, "confirmation", confirmed)
    resolved = write_stage(spark, stage, "sitemap", W.resolve_sitemaps(confirmed, latest, fetches))
    labelled = write_stage(spark, stage, "categories",
                           W.bucket_by_first_segment(W.sitemap_urls(resolved), W.segment_rules(spark)))
    pages = W.attach_pages(W.bucket_urls(labelled), resolved.select("npi"), latest, fetches).filter("has_page")
    out.write("pages", pages)
    pages = out.read("pages")
    terms = read_table(spark, root, "vocab_terms")
    doc = E.assemble_enrichment(
        resolved.select("npi"),
        E.extract_org_info(pages.filter(F.col("bucket") == "ORG_INFO")),
        E.extract_campuses(pages.filter(F.col("bucket") == "LOCATIONS_FACILITIES")),
        E.extract_program_features(pages.filter(F.col("bucket") == "PROGRAMS_CARE"), terms),
        E.extract_payers(pages.filter(F.col("bucket") == "ADMISSIONS_FINANCIAL"), terms))
    return write_stage(spark, stage, "enrichment", doc)
