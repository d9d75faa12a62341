"""Following nested sitemap indexes, against a breadth-first walk in plain
Python over the same made-up sitemaps."""

import re

from caregrid.operators import web as W

# Made-up sitemaps for this test: an index pointing at two child sitemaps and
# one nested index, a cycle back to the root, a child whose fetch failed, an
# asset, a page listed at two depths and a second site sharing one child.
SITE = "https://cedar.example"
BODIES = {
    f"{SITE}/sitemap_index.xml": (
        f"<sitemapindex><sitemap><loc>{SITE}/a.xml</loc></sitemap>"
        f"<sitemap><loc>{SITE}/nested_index.xml</loc></sitemap>"
        f"<sitemap><loc>{SITE}/broken.xml</loc></sitemap></sitemapindex>"),
    f"{SITE}/a.xml": f"<urlset><url><loc>{SITE}/about</loc></url><url><loc>{SITE}/logo.png</loc></url></urlset>",
    f"{SITE}/nested_index.xml": (
        f"<sitemapindex><sitemap><loc>{SITE}/b.xml</loc></sitemap>"
        f"<sitemap><loc>{SITE}/sitemap_index.xml</loc></sitemap></sitemapindex>"),
    f"{SITE}/b.xml": f"<urlset><url><loc>{SITE}/programs</loc></url><url><loc>{SITE}/about</loc></url></urlset>",
    "https://elm.example/sitemap.xml": f"https://elm.example/contact\n{SITE}/b.xml\n",
}
FAILED = {f"{SITE}/broken.xml"}
ROOTS = {"1111111111": f"{SITE}/sitemap_index.xml", "2222222222": "https://elm.example/sitemap.xml"}


def brute_force():
    out = {}
    for npi, root in ROOTS.items():
        depth_of, queue, seen = {}, [(root, 0)], {root}
        while queue:
            url, depth = queue.pop(0)
            body = BODIES[url]
            locs = re.findall(r"<loc>([^<]*)</loc>", body) or [s.strip() for s in body.splitlines()
                                                               if s.strip().startswith("http")]
            for entry in locs:
                if entry.endswith(".xml"):
                    if entry not in seen and entry in BODIES and entry not in FAILED:
                        seen.add(entry)
                        queue.append((entry, depth + 1))
                elif not entry.endswith(".png"):
                    depth_of[entry] = min(depth_of.get(entry, depth), depth)
        out.update({(npi, u): d for u, d in depth_of.items()})
    return out


def test_crawl_follows_every_nested_sitemap_once(spark):
    resolved = spark.createDataFrame([(npi, url, BODIES[url]) for npi, url in ROOTS.items()],
                                     "npi string, sitemap_url string, body string")
    latest = spark.createDataFrame(
        [(url, body, True) for url, body in BODIES.items()] + [(url, None, False) for url in FAILED],
        "url string, body string, ok boolean")
    got = {(r["npi"], r["url"]): r["depth"] for r in W.sitemap_index_crawl(resolved, latest).collect()}
    assert got == brute_force()
    assert got[("1111111111", f"{SITE}/about")] == 1
    assert got[("2222222222", f"{SITE}/programs")] == 1
