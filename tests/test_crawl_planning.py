"""Crawl planning, re-enrichment and phrase matching on small rows that the tests make up."""

import datetime as dt
import random
import re

from caregrid.operators import extract as E
from caregrid.operators import web as W

FETCHES = "fetch_id bigint, url string, status int, content_type string, body string, fetched_at timestamp"


def at(hours):
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=hours)


def test_pages_are_new_or_changed_as_a_plain_search_says(spark):
    rnd = random.Random(3)
    fetches = [(i, f"u{rnd.randrange(8)}", rnd.choice([200, 200, 200, 404]), "text/html",
                rnd.choice(["a", "b", "", None]), at(rnd.randrange(96))) for i in range(120)]
    staged = [(f"n{i}", at(rnd.randrange(-5, 100))) for i in range(12)]
    buckets = [(n, "ORG_INFO", [f"u{k}" for k in range(9)], 9) for n, _ in staged]
    got = W.plan_reenrichment(spark.createDataFrame(buckets, "npi string, bucket string, urls array<string>, n_urls int"),
                              spark.createDataFrame(staged, "npi string, produced_at timestamp"),
                              spark.createDataFrame(fetches, FETCHES)).collect()
    want = set()
    for npi, produced in staged:
        for url in {f[1] for f in fetches}:
            own = sorted((f for f in fetches if f[1] == url), key=lambda f: (f[5], f[0]))
            before = [f for f in own if f[2] == 200 and f[4] and f[5] <= produced]
            now = own[-1]
            if now[2] == 200 and now[4] and (not before or before[-1][4] != now[4]):
                want.add((npi, "ORG_INFO", url, "changed" if before else "new", now[5]))
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_needed_urls_are_those_without_content(spark):
    fetches = spark.createDataFrame([
        (1, "https://a.example/sitemap.xml", 200, "text/xml", "<loc>https://a.example/about</loc>", at(0)),
        (2, "https://a.example/about", 500, "text/html", None, at(0)),
        (3, "https://b.example/robots.txt", 200, "text/plain", "Sitemap: https://b.example/map.xml", at(0)),
        (4, "https://b.example/sitemap.xml", 200, "text/xml", "", at(1))], FETCHES)
    passed = spark.createDataFrame([("1", "https://a.example/"), ("2", "https://b.example/x"), ("3", "https://b.example/")],
                                   "npi string, official_url string")
    latest = W.latest_fetches(fetches)
    resolved = W.resolve_sitemaps(passed, latest, fetches)
    buckets = W.bucket_urls(W.bucket_by_first_segment(W.sitemap_urls(resolved), W.segment_rules(spark)))
    got = W.plan_site_fetches(passed, resolved, buckets, W.sitemap_candidates(passed, latest, fetches), latest).collect()
    assert {tuple(r) for r in got} == {
        ("page", "https://a.example/about", 500, 1), ("sitemap", "https://b.example/sitemap.xml", 200, 2),
        ("sitemap", "https://b.example/sitemap_index.xml", None, 2), ("sitemap", "https://b.example/sitemap/", None, 2),
        ("sitemap", "https://b.example/sitemap1.xml", None, 2), ("sitemap", "https://b.example/map.xml", None, 2)}


def test_a_funnel_counts_every_prospect_once(spark):
    prospects = spark.createDataFrame([("1", "TX"), ("2", "TX"), ("3", None)], "npi_number string, state string")
    stage = spark.createDataFrame([("1",), ("1",), ("3",), (None,)], "npi string")
    got = W.enrichment_funnel(prospects, {"confirmed": stage, "with_pages": stage.limit(0)}).collect()
    assert {tuple(r) for r in got} == {("TX", 2, 1, 0), (None, 1, 1, 0)}


def test_phrases_match_as_a_plain_search_does(spark):
    rnd = random.Random(9)
    parts = ["aetna", "Blue", "cross", "é", "1", " ", " ", "-", "(", ")", ", ", "<b>", "\n"]
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randrange(30))) for _ in range(400)] + ["", None]
    phrases = ["Aetna", "blue cross", "Blue-Cross", "(blue", "cross)", " 1", "é", "aetna, blue", "cross", "((1)", "--", None]
    got = E.phrase_matches(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "npi string, body string"),
                           spark.createDataFrame([(p,) for p in phrases], "phrase string")).collect()
    want = {(str(i), p) for i, t in enumerate(texts) for p in phrases if t and p and re.search(r"\w", p)
            and re.search(r"(?<![^\W_])" + re.escape(p.lower()) + r"(?![^\W_])", t.lower())}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {p for _, p in want} >= {"(blue", "cross)", " 1", "aetna, blue"}
    none = spark.createDataFrame([], "phrase string")
    assert E.phrase_matches(spark.createDataFrame([("1", "x")], "npi string, body string"), none).count() == 0
