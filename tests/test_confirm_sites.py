"""Site confirmation by record linkage, scored against the saved confirmation
answers it never reads (held-out agreement on the official site's host)."""

from pathlib import Path

from pyspark.sql import functions as F

from caregrid.functions.columns import url_host
from caregrid.operators.confirm import confirm_sites
from caregrid.plans import web_jobs as W


def bare_host(c):
    return F.regexp_replace(url_host(c), r"^www\.", "")


def test_linked_sites_agree_with_saved_confirmations(spark, sf01):
    mine = W.confirm_sites(spark, sf01).select("npi", bare_host("official_url").alias("mine"),
                                               "confidence_score")
    saved = (W.passed_sites(spark, sf01).filter(~F.col("official_url").contains("carelisting"))
             .select("npi", bare_host("official_url").alias("saved")))
    joined = saved.join(mine, "npi", "left")
    total = joined.count()
    agree = joined.filter(F.col("mine") == F.col("saved")).count()
    assert total > 50
    assert agree / total >= 0.85
    assert mine.filter(~F.col("confidence_score").between(1, 5)).count() == 0


def test_facilities_of_one_group_all_get_its_site(spark):
    # Made-up facilities and pages.
    prospects = spark.createDataFrame(
        [(f"17000000{i:02d}", f"Harbor House {i}", f"{i} Pier Road", f"(555) 010-10{i:02d}") for i in range(10, 17)],
        "npi_number string, organization_name string, address string, phone string")
    pages = spark.createDataFrame(
        [(f"https://group.example/{r.npi_number}", f"<h1>{r.organization_name}</h1><p>{r.address} {r.phone} part of Harbor Health</p>")
         for r in prospects.collect()], "url string, body string")
    found = confirm_sites(prospects, pages).collect()
    assert len(found) == 7
    assert {(r.official_url, r.parent_company_name) for r in found} == {("https://group.example/", "Harbor Health")}


def test_facilities_sharing_a_name_are_not_paired_with_all_its_pages(spark):
    # Made-up facilities of one name, each with a site of its own.
    n = 1000
    prospects = spark.createDataFrame(
        [(f"17000{i:05d}", "Harbor House", f"{i} Pier Road", f"(555) 01{i // 100}-{i:04d}") for i in range(n)],
        "npi_number string, organization_name string, address string, phone string")
    pages = spark.createDataFrame(
        [(f"https://site{r.npi_number}.example/", f"<h1>Harbor House</h1><p>{r.address}, {r.phone}</p>") for r in prospects.collect()],
        "url string, body string")
    work = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))

    def used() -> int:
        return sum(f.stat().st_size for f in work.rglob("*") if f.is_file())

    before = used()
    found = confirm_sites(prospects, pages)
    assert used() - before < 5_000_000
    rows = found.collect()
    assert {r.npi: r.official_url for r in rows} == {r.npi_number: f"https://site{r.npi_number}.example/" for r in prospects.collect()}
    assert {len(r.other_important_urls) for r in rows} == {n}
