"""Confirming provider websites by record linkage against fetched pages.

A prospect (name, NPI, address, phone) is linked to the site origins whose
pages mention it: those headed with its name, and those that show its phone
number or NPI. Each candidate origin is scored 1 plus one point for each of
name, NPI, address and phone found on its pages, so the score runs 1-5. A page
that sends its readers on to another candidate site, as listings do, yields to
that site. Among equal scores the site that mentions the fewest prospects wins,
so a provider's own site comes before its group's.

Many facilities share a name. What a page headed with that name says about all
of them alike is found and ranked once per name. A prospect has rows of its own
only for pages that hold its NPI, address or phone, so rows grow with pages and
prospects, not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.columns import site_origin, strip
from caregrid.operators.common import checkpointed, first_per_key
from caregrid.operators.extract import PARENT_COMPANY
from caregrid.sources.sinks import RunOutputs

_LINKED_SITE = r"""(?i)href\s*=\s*["'](https?://[^"'/?#\s]+)"""


def _norm(c):
    return strip(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))


def _digits(c) -> Column:
    return F.regexp_replace(c, r"[^0-9]", "")


def _holds(text: str, part: str) -> Column:
    return F.coalesce(F.col(text).contains(F.col(part)), F.lit(False))


def page_facts(pages: DataFrame) -> DataFrame:
    """What linking needs of every page, without its body: origin, heading (also normalised, as ``name``), parent
    company, linked sites, all digits in a row, and the phone and ten-digit numbers it shows (``keys``)."""
    # Tag-free text and the heading are computed once per page in their own projection (Spark does not inline an
    # expensive expression that is used twice).
    stripped = pages.select("url", "body", F.regexp_replace("body", "<[^>]*>", " ").alias("_text"),
                            F.regexp_extract("body", r"(?is)<h1\b[^>]*>(.*?)</h1\s*>", 1).alias("heading"))
    phones = F.transform(F.regexp_extract_all("_text", F.lit(r"\(?\d{3}\)?[-. ]?\d{3}[-. ]\d{4}"), 0),
                         lambda p: F.concat(F.lit("p:"), _digits(p)))
    numbers = F.transform(F.regexp_extract_all(F.concat_ws(" ", "url", "_text"), F.lit(r"(?<!\d)\d{10}(?!\d)"), 0),
                          lambda n: F.concat(F.lit("n:"), n))
    return stripped.select("url", site_origin("url").alias("origin"), "heading", F.nullif(_norm("heading"), F.lit("")).alias("name"),
                           F.regexp_extract("body", PARENT_COMPANY, 1).alias("parent"),
                           F.array_distinct(F.regexp_extract_all("body", F.lit(_LINKED_SITE), 1)).alias("linked"),
                           _digits("body").alias("digits"), F.array_distinct(F.concat(phones, numbers)).alias("keys"))


def _prospect_facts(prospects: DataFrame) -> DataFrame:
    """The fields of prospects as pages are searched for them, and their phone and NPI as ``keys``."""
    phone = _digits("phone")
    keys = F.array_compact(F.array(
        F.when(F.length(phone) >= 10, F.concat(F.lit("p:"), F.substring(phone, -10, 10))),
        F.when(F.col("npi_number").rlike(r"^\d{10}$"), F.concat(F.lit("n:"), F.col("npi_number")))))
    return prospects.select("npi_number", F.lower("organization_name").alias("label"),
                            F.nullif(_norm("organization_name"), F.lit("")).alias("name"), F.lower("address").alias("address"),
                            F.substring(phone, -10, 10).alias("phone"), keys.alias("keys"),
                            _digits("npi_number").alias("npi_digits"), _digits("address").alias("address_digits"))


def _most_frequent(counts: DataFrame, key: str) -> DataFrame:
    """The most frequent heading and parent company per key (ties: the smallest), from rows ``kind, value, n``."""
    summed = counts.filter(F.col("value") != "").groupBy(key, "kind", "value").agg(F.sum("n").alias("n"))

    def top(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("n"), "value")))["value"]

    return summed.groupBy(key).agg(top("heading").alias("official_name"), top("parent").alias("parent_company_name"))


def confirm_sites(prospects: DataFrame, pages: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """Official website, supporting URLs, official name, parent company and a
    1-5 score per prospect that any page mentions.

    ``prospects`` carries npi_number (each once), organization_name, address, phone;
    ``pages`` url and body (the latest usable fetch of each URL). ``targets``
    (npi_number) limits the answer, and the page evidence read for it, to those
    prospects; how many prospects a site mentions still counts all of them, so a
    target's answer is the same as without the limit.
    """
    out = RunOutputs(pages.sparkSession, "confirm_sites")
    out.write("pages", page_facts(pages))
    facts = out.read("pages")
    out.write("prospects", _prospect_facts(prospects))
    everyone = out.read("prospects")
    sites = facts.filter("name is not null and origin is not null").select("name", "origin").distinct()

    # Pages that show a prospect's number under another heading than its name.
    apart = checkpointed(
        everyone.select("npi_number", "name", F.explode("keys").alias("key"))
        .join(facts.select("url", "origin", F.col("name").alias("_headed"), F.explode("keys").alias("key")), "key")
        .filter(~F.coalesce(F.col("name") == F.col("_headed"), F.lit(False)))
        .select("npi_number", "name", "origin", "url").distinct())
    apart_sites = apart.filter("origin is not null").select("npi_number", "name", "origin").distinct().join(
        sites, ["name", "origin"], "left_anti")
    reach = (sites.join(everyone.groupBy("name").agg(F.count(F.lit(1)).alias("_n")), "name").select("origin", "_n")
             .unionByName(apart_sites.select("origin", F.lit(1).cast("long").alias("_n")))
             .groupBy("origin").agg(F.sum("_n").alias("_reach")))
    p = everyone.drop("keys")
    if targets is not None:
        wanted = targets.select("npi_number").distinct()
        p, apart, apart_sites = (x.join(wanted, "npi_number", "left_semi") for x in (p, apart, apart_sites))

    # The bodies are searched once: for each prospect on pages that may hold its own details (whatever a body holds, its
    # digits hold the digits of), and for names that their pages' headings don't spell alike.
    labels = p.filter("name is not null").select("name", "label").distinct()
    possible = _holds("digits", "phone") | _holds("digits", "npi_digits") | _holds("digits", "address_digits")
    spare = ("npi_digits", "address_digits")
    headed = facts.select("name", "url", "origin", "heading", "digits")
    own = (p.join(headed.drop("heading"), "name").filter(possible)
           .withColumn("apart", F.lit(False)).drop("name", "digits", *spare)
           .unionByName(apart.select("npi_number", "url", "origin").join(p.drop("name", *spare), "npi_number")
                        .withColumn("apart", F.lit(True))))
    spelled = labels.join(headed.drop("digits"), "name").withColumn("m_name", F.lower("heading").contains(F.col("label")))
    asked = own.unionByName(spelled.filter("not m_name").select("label", "url", "origin"), allowMissingColumns=True)
    searched = checkpointed(
        asked.join(pages.select("url", "body", F.lower("body").alias("_lower"), _digits("body").alias("_digits")), "url")
        .select("npi_number", "label", "origin", "apart", _holds("_lower", "label").alias("m_name"), _holds("body", "npi_number").alias("m_npi"),
                _holds("_lower", "address").alias("m_addr"), _holds("_digits", "phone").alias("m_phone"))
        .filter("apart or m_npi or m_addr or m_phone or (npi_number is null and m_name)"))

    # What holds for all prospects of a name: its sites, best first.
    links = (facts.filter(F.size("linked") > 0).select("url", "name", "origin", F.explode("linked").alias("link"))
             .select("url", "name", "origin", site_origin("link").alias("other")).filter(F.col("origin") != F.col("other")))
    named_links = links.filter("name is not null").select("name", "origin", "other").distinct()
    yielding = (named_links.join(sites.withColumnRenamed("origin", "other"), ["name", "other"], "left_semi")
                .select("name", "origin", F.lit(1).alias("_yields")).distinct())
    points = F.max(F.col("m_name").cast("int")).alias("n")
    order = [F.col("_yields").asc_nulls_first(), F.col("score").desc(), F.col("_reach"), F.col("origin")]
    general = (spelled.select("label", "name", "origin", "m_name").unionByName(
                   searched.filter("npi_number is null").select("label", "origin", "m_name").join(labels, "label"))
               .filter("origin is not null").groupBy("label", "name", "origin").agg(points)
               .join(reach, "origin").join(yielding, ["name", "origin"], "left")
               .withColumn("score", F.col("n") + 1)
               .withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy(*order))))
    general = checkpointed(general)

    # What holds for a single prospect: sites with its details, and sites that send their readers on to one of these.
    known_sites = apart_sites.select("npi_number", F.col("origin").alias("other"))
    apart_links = apart.select("npi_number", "name", "url").join(links.select("url", "origin", "other"), "url")
    sent_on = (named_links.join(apart_sites.withColumnRenamed("origin", "other"), ["name", "other"]).select("npi_number", "origin")
               .unionByName(apart_links.join(known_sites, ["npi_number", "other"], "left_semi").select("npi_number", "origin"))
               .unionByName(apart_links.join(sites.withColumnRenamed("origin", "other"), ["name", "other"], "left_semi")
                            .select("npi_number", "origin")))
    flags = ("m_name", "m_npi", "m_addr", "m_phone")
    special = (searched.filter("npi_number is not null and origin is not null").select("npi_number", "origin", *flags, F.lit(None).cast("int").alias("sent_on"))
               .unionByName(sent_on.distinct().select("npi_number", "origin", *[F.lit(False).alias(x) for x in flags], F.lit(1).alias("sent_on")))
               .groupBy("npi_number", "origin").agg(*[F.max(F.col(x).cast("int")).alias(x) for x in flags], F.max("sent_on").alias("sent_on")))
    special = checkpointed(special)
    known = special.join(p.select("npi_number", "label"), "npi_number").join(
        general.select("label", "origin", "n", "_yields"), ["label", "origin"], "left").join(reach, "origin").select(
        "npi_number", "origin", F.coalesce("_yields", "sent_on").alias("_yields"), "_reach",
        (F.greatest("m_name", F.coalesce("n", F.lit(0))) + F.col("m_npi") + F.col("m_addr") + F.col("m_phone") + 1).alias("score"))
    # One place more than a prospect has sites of its own holds the best of the other sites.
    places = F.sequence(F.lit(1), F.coalesce("_own", F.lit(0)).cast("int") + 1)
    others = (p.select("npi_number", "label").join(special.groupBy("npi_number").agg(F.count(F.lit(1)).alias("_own")), "npi_number", "left")
              .select("npi_number", "label", F.explode(places).alias("place"))
              .join(general, ["label", "place"]).join(special, ["npi_number", "origin"], "left_anti")
              .select("npi_number", "origin", "_yields", "_reach", "score"))
    best = first_per_key(known.unionByName(others), ["npi_number"], order).select("npi_number", "origin", "score")
    best = checkpointed(best.join(p.select("npi_number", "name"), "npi_number"))

    def kinds(rows: DataFrame, *keys: str) -> DataFrame:
        each = F.array(*[F.struct(F.lit(x).alias("kind"), F.col(x).alias("value")) for x in ("heading", "parent")])
        return rows.select(*keys, F.inline(each)).groupBy(*keys, "kind", "value").agg(F.count(F.lit(1)).alias("n"))

    said = (best.join(kinds(facts.filter("name is not null"), "name", "origin"), ["name", "origin"]).select("npi_number", "kind", "value", "n")
            .unionByName(kinds(apart.join(best.select("npi_number", "origin"), ["npi_number", "origin"], "left_semi")
                               .select("npi_number", "url").join(facts.select("url", "heading", "parent"), "url"), "npi_number")))
    # The pages of a name are listed once. They meet its prospects last, so these lists are never shuffled.
    urls = F.sort_array(F.collect_set("url"))
    listed = facts.join(labels.select("name").distinct(), "name", "left_semi").groupBy("name").agg(urls.alias("_named"))
    found = (p.select("npi_number", "name").join(best.drop("name"), "npi_number", "left")
             .join(_most_frequent(said, "npi_number"), "npi_number", "left")
             .join(apart.groupBy("npi_number").agg(urls.alias("_apart")), "npi_number", "left")
             .join(listed, "name", "left"))
    none = F.array().cast("array<string>")
    return (found.filter("origin is not null or _apart is not null or _named is not null")
            .select(F.col("npi_number").alias("npi"), F.col("origin").alias("official_url"),
                    F.when(F.col("_apart").isNull(), F.col("_named")).otherwise(
                        F.sort_array(F.array_union("_apart", F.coalesce("_named", none)))).alias("other_important_urls"),
                    F.col("official_name").alias("rehab_official_name"),
                    F.coalesce(F.col("score").cast("int"), F.lit(1)).alias("confidence_score"), "parent_company_name"))
