"""Rule-based extraction from fetched provider pages: Markdown conversion,
lexicon phrase matching (care features, insurers), organisation profiles,
campus records, and assembly of the per-NPI enrichment document.

Phrase matching never pairs every page with every term: the word runs of a
page are equi-joined to the lexicon, so a page meets only phrases it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.columns import site_origin, strip

_TOKEN = r"[\p{L}\p{N}]+"


# ---------------------------------------------------------------- markdown

_HTML_ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                  ("&apos;", "'"), ("&amp;", "&"))


def html_to_markdown(html: Column) -> Column:
    """HTML to Markdown with native regular expressions: scripts, styles and
    comments are dropped; headings, list items, links and paragraphs are
    kept; other tags are removed and common entities decoded."""
    md = F.regexp_replace(html, r"(?is)<script\b.*?</script\s*>", "")
    md = F.regexp_replace(md, r"(?is)<style\b.*?</style\s*>", "")
    md = F.regexp_replace(md, r"(?s)<!--.*?-->", "")
    md = F.regexp_replace(md, r"(?is)<head\b.*?</head\s*>", "")
    for level in range(1, 7):
        md = F.regexp_replace(md, rf"(?is)<h{level}\b[^>]*>(.*?)</h{level}\s*>", "\n\n" + "#" * level + " $1\n\n")
    md = F.regexp_replace(md, r"""(?is)<a\b[^>]*?href\s*=\s*["']([^"']*)["'][^>]*>(.*?)</a\s*>""", "[$2]($1)")
    md = F.regexp_replace(md, r"(?i)<li\b[^>]*>", "\n- ")
    md = F.regexp_replace(md, r"(?i)<br\s*/?>", "\n")
    md = F.regexp_replace(md, r"(?i)</?(p|div|ul|ol|address|section|article)\b[^>]*>", "\n\n")
    md = F.regexp_replace(md, r"(?s)<[^>]*>", "")
    for entity, text in _HTML_ENTITIES:
        md = F.replace(md, F.lit(entity), F.lit(text))
    md = F.regexp_replace(md, r"[ \t]+\n", "\n")
    md = F.regexp_replace(md, r"\n{3,}", "\n\n")
    return strip(md)


def pages_to_markdown(pages: DataFrame) -> DataFrame:
    """Markdown of every HTML page (``url``, ``body``)."""
    return pages.select("url", html_to_markdown(F.col("body")).alias("markdown"))


# ---------------------------------------------------------------- phrase matching

def _word_runs(text: Column, words: int, before: int, after: int) -> Column:
    """Every run of ``words`` neighbouring words of a text, overlapping ones too, with the ``before`` characters ahead of it
    and the ``after`` behind it, where these are no letters or digits and none is next to them."""
    word, gap = r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]"
    # A lookahead takes up no text, so that the next run may begin inside this one.
    run = rf"(?<!{word})(?=({gap}{{{before}}}{word}++(?:{gap}++{word}++){{{words - 1}}}{gap}{{{after}}})(?!{word}))"
    return F.regexp_extract_all(text, F.lit(run), 1)


def phrase_matches(pages: DataFrame, lexicon: DataFrame, phrase: str = "phrase") -> DataFrame:
    """Lexicon entries whose ``phrase`` occurs in a page body, ignoring case, as a whole phrase (no letter or digit just
    before or after). Overlapping phrases all count; a phrase without letters and digits never matches. ``pages`` has
    npi and body. Returns npi plus the lexicon's columns, one row per (npi, entry).

    A page is cut into runs of as many words as some phrase has, and its distinct runs are joined to the phrases. So a
    page meets only phrases that it contains, and its body is never copied.
    """
    phrases = lexicon.select(*lexicon.columns, F.lower(phrase).alias("_run")).filter(F.col("_run").rlike(_TOKEN))
    # One row per phrase length, however many phrases there are.
    shapes = phrases.select(
        F.regexp_count("_run", F.lit(_TOKEN)).alias("words"),
        F.length(F.regexp_extract("_run", r"\A[^\p{L}\p{N}]*", 0)).alias("before"),
        F.length(F.regexp_extract("_run", r"[^\p{L}\p{N}]*+\z", 0)).alias("after")).distinct().collect()
    if not shapes:
        return pages.select("npi").limit(0).join(lexicon, F.lit(True))
    # Texts are told apart by hash, but structs would be compared pair by pair.
    runs = F.array_distinct(F.concat(*[_word_runs(F.lower("body"), *shape) for shape in shapes]))
    return (pages.select("npi", F.explode(runs).alias("_run")).join(phrases, "_run")
            .select("npi", *lexicon.columns).distinct())


def extract_program_features(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Canonical care features (``program_feature`` terms by display name)
    mentioned on each provider's program pages."""
    lexicon = terms.filter(F.col("kind") == "program_feature").select("slug", "display_name")
    return phrase_matches(pages, lexicon, "display_name").select("npi", "slug", "display_name")


def extract_payers(pages: DataFrame, terms: DataFrame) -> DataFrame:
    """Insurers (``insurance_payer`` terms by company name) named on each
    provider's admissions and financial pages."""
    lexicon = (terms.filter((F.col("kind") == "insurance_payer") & F.col("company_name").isNotNull())
               .select("term_id", F.col("company_name").alias("name")))
    return phrase_matches(pages, lexicon, "name").select("npi", "term_id", "name")


# ---------------------------------------------------------------- profiles and campuses

_PHONE = r"\(?(\d{3})\)?[-. ]?(\d{3})[-. ](\d{4})"
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
_YEAR = r"(?i)(?:founded|established|since|opened)\s+(?:in\s+)?((?:18|19|20)\d{2})"
_PRICE = r"\$\s?(\d{1,3}(?:,\d{3})+|\d+)(?:\.\d{2})?"
#: A company that a page says its provider belongs to.
PARENT_COMPANY = (r"(?i)(?:a member of|part of|owned by)\s+(?:the\s+)?"
                  r"([\p{Lu}][\p{L}&' ]+?(?:Group|Health|Network|Partners))")
# "City, ST 12345": the city is a run of letters, spaces, dots, apostrophes
# and hyphens starting with a letter. A match may only begin where such a run
# begins (and runs are taken whole), so every run is scanned once; trying each
# letter inside a long run would make the search quadratic in the run.
_CITY_STATE_ZIP = r"(?<![\p{L} .'-])[ .'-]*+([\p{L}][\p{L} .'-]*+),\s*([A-Z]{2})\s+(\d{5}(?:-\d{4})?)"


def slugify(c: Column) -> Column:
    """Lower-case, runs of anything but letters and digits become '-'."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", "-"), r"^-+|-+$", "")


def _text_of(tag: str) -> Column:
    return strip(F.regexp_replace(F.regexp_extract("body", rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>", 1), "<[^>]*>", ""))


def _mode(c: Column) -> Column:
    return F.mode(c, deterministic=True)


def extract_org_info(pages: DataFrame) -> DataFrame:
    """One organisation profile per NPI from its organisation pages.

    Candidates are pulled from every page with native regular expressions
    and combined per NPI with ``mode`` (ties broken deterministically), so a
    value that most pages agree on wins; fields no page states stay NULL.
    """
    # Tag texts and the address match are extracted once per page in their
    # own projection; the fields below read those short strings.
    pages = pages.select("npi", "url", "body", _text_of("h1").alias("_h1"), _text_of("title").alias("_title"),
                         _text_of("p").alias("_p"), F.regexp_extract("body", _CITY_STATE_ZIP, 0).alias("_csz"))
    p = pages.select(
        "npi", "url",
        F.coalesce(F.when(F.col("_h1") != "", F.col("_h1")),
                   F.when(F.col("_title") != "", F.col("_title"))).alias("_name"),
        F.when(F.col("_p") != "", F.regexp_replace("_p", "&nbsp;", " ")).alias("_desc"),
        F.regexp_extract_all("body", F.lit(_PHONE), 0).alias("_phones"),
        F.regexp_extract_all("body", F.lit(_EMAIL), 0).alias("_emails"),
        F.regexp_extract("body", _YEAR, 1).alias("_year"),
        F.regexp_extract("body", _PRICE, 1).alias("_price"),
        F.regexp_extract_all("body", F.lit(r"""(?i)<img\b[^>]*src\s*=\s*["']([^"']+)["']"""), 1).alias("_imgs"),
        F.regexp_extract("_csz", _CITY_STATE_ZIP, 1).alias("_city"),
        F.regexp_extract("_csz", _CITY_STATE_ZIP, 2).alias("_state"),
        F.regexp_extract("_csz", _CITY_STATE_ZIP, 3).alias("_zip"),
        F.col("body").rlike(r"(?i)non-?profit|501\(c\)\(3\)").alias("_nonprofit"),
        F.regexp_extract("body", PARENT_COMPANY, 1).alias("_parent"),
    )
    phones = p.select("npi", F.explode("_phones").alias("ph")).select(
        "npi", F.regexp_replace("ph", r"[^0-9]", "").alias("ph"))
    emails = p.select("npi", F.explode("_emails").alias("em"))
    imgs = p.select("npi", "url", F.posexplode("_imgs").alias("i", "img"))

    def blank(c):
        return F.when(F.col(c) != "", F.col(c))

    base = p.groupBy("npi").agg(
        _mode(F.col("_name")).alias("name"),
        _mode(F.col("_desc")).alias("description"),
        _mode(blank("_year")).alias("_year"),
        _mode(blank("_price")).alias("_price"),
        _mode(blank("_city")).alias("city"),
        _mode(blank("_state")).alias("state"),
        _mode(blank("_zip")).alias("zip"),
        F.max("_nonprofit").alias("_nonprofit"),
        _mode(blank("_parent")).alias("_parent"),
        F.min("url").alias("primarySourceUrl"),
        F.sort_array(F.collect_set("url")).alias("_urls"),
    )
    phone = phones.groupBy("npi").agg(_mode(F.col("ph")).alias("mainPhone"))
    email = emails.groupBy("npi").agg(_mode(F.lower("em")).alias("mainEmail"))
    gallery = (imgs.groupBy("npi", "img").agg(F.min(F.struct("url", "i")).alias("_first"))
               .groupBy("npi").agg(F.transform(F.sort_array(F.collect_list(F.struct("_first", "img"))),
                                               lambda s: s["img"]).alias("galleryImageUrls")))
    out = base.join(phone, "npi", "left").join(email, "npi", "left").join(gallery, "npi", "left")
    empty = F.array().cast("array<string>")
    return out.select(
        "name", slugify(F.col("name")).alias("slug"), F.lit(None).cast("string").alias("legalName"),
        F.col("npi").alias("npi_number"), "description", F.lit(None).cast("string").alias("tagline"),
        "city", "state", "zip", F.when(F.col("state").isNotNull(), F.lit("US")).alias("country"),
        site_origin("primarySourceUrl").alias("websiteUrl"), "mainPhone", "mainEmail",
        F.get(F.coalesce("galleryImageUrls", empty), 0).alias("heroImageUrl"), "primarySourceUrl",
        F.when(F.col("_price").isNotNull(), F.lit("USD")).alias("baseCurrency"),
        F.lit(None).cast("string").alias("defaultTimeZone"),
        F.coalesce("galleryImageUrls", empty).alias("galleryImageUrls"),
        F.filter("_urls", lambda u: u != F.col("primarySourceUrl")).alias("otherSourceUrls"),
        F.col("_year").try_cast("int").alias("yearFounded"),
        F.regexp_replace("_price", ",", "").try_cast("double").alias("fullPrivatePrice"),
        F.when(F.col("_nonprofit"), F.lit(True)).alias("isNonProfit"),
        F.lit(True).alias("verifiedExists"),
        F.when(F.col("_parent").isNotNull(), F.struct(
            slugify(F.col("_parent")).alias("slug"), F.col("_parent").alias("name"),
            F.lit(None).cast("string").alias("websiteUrl"), F.lit(None).cast("string").alias("description"),
            F.lit(None).cast("boolean").alias("verifiedExists"))).alias("parentCompany"),
    )


_ADDRESS = r"<address\b[^>]*>.*?</address\s*>"
#: What a location page says about a campus, besides its address: field -> pattern.
CAMPUS_FACTS = {
    "phone": r"\(?\d{3}\)?[-. ]?\d{3}[-. ]\d{4}",
    "email": _EMAIL,
    "bedsDetox": r"\b\d{1,5}\s+detox(?:ification)?\s+beds?\b",
    "bedsResidential": r"\b\d{1,5}\s+residential\s+beds?\b",
    "bedsTotal": r"\b\d{1,5}[\s-]+(?:licensed\s+|total\s+)?beds?\b",
    "acceptsWalkIns": r"\b(?:no\s+)?walk-?\s?ins?\b(?:\s+(?:are\s+)?not\s+accepted)?",
    "hasOnsiteMD": r"\bon-?site\s+(?:md|physicians?|doctors?)\b",
    "hasTwentyFourHourNursing": r"\b(?:24[\s-]hour|24/7|round-the-clock)\s+nursing\b",
    "visitingHours": r"\bvisiting\s+hours\s*:\s*[^<\n]+",
}
#: Facts that a page may state once for all of its campuses.
_SHARED_FACTS = ("phone", "email")


def _addresses_with_facts(pages: DataFrame) -> DataFrame:
    """Every ``<address>`` block of a page (``addr``) with the campus facts that belong to it.

    A fact belongs to the address that holds it, else to the nearest one on the page. An address without a phone or
    email of its own takes the page's nearest.
    """
    marks = "|".join([_ADDRESS, *CAMPUS_FACTS.values()])
    # One pass cuts the body into pieces that each end with a mark; sums of their lengths give every mark's place.
    pieces = F.regexp_extract_all("body", F.lit(rf"(?is).*?(?:{marks}|\z)"), 0)
    order = Window.partitionBy("npi", "url").orderBy("i")
    found = (pages.select("npi", "url", _text_of("h1").alias("title"), F.posexplode(pieces).alias("i", "piece"))
             .select("npi", "url", "title", "i", F.length("piece").alias("size"),
                     F.regexp_extract("piece", rf"(?is)(?:{marks})\z", 0).alias("mark"))
             .withColumn("stop", F.sum("size").over(order)).filter(F.col("mark") != "")
             .withColumn("start", F.col("stop") - F.length("mark")))
    kind = F.when(F.col("mark").rlike(r"(?i)\A<address\b"), "address")
    for name, pattern in CAMPUS_FACTS.items():
        kind = kind.when(F.col("mark").rlike(rf"(?is)\A(?:{pattern})\z"), name)
    found = found.withColumn("kind", kind)
    until, since = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)

    def near(kind: str, value: Column) -> tuple[Column, Column]:
        only = F.when(F.col("kind") == kind, value)
        return F.last(only, ignorenulls=True).over(until), F.first(only, ignorenulls=True).over(since)

    place = F.struct("i", "start", "stop", F.col("mark").alias("text"))
    around = {name: near(name, place) for name in ("address", *_SHARED_FACTS)}
    found = found.select("*", *[c.alias(f"{side}_{name}") for name, pair in around.items()
                                for side, c in zip(("last", "next"), pair)])

    def nearest(name: str, field: str) -> Column:
        last, following = F.col(f"last_{name}"), F.col(f"next_{name}")
        behind, ahead = F.col("start") - last["stop"], following["start"] - F.col("stop")
        return F.when(following.isNull() | (behind <= ahead), last[field]).otherwise(following[field])

    gap = F.least(F.abs(F.col("start") - F.col("last_address.stop")), F.abs(F.col("next_address.start") - F.col("stop")))
    found = found.select("npi", "url", "title", "i", "kind", "mark", nearest("address", "i").alias("owner"), gap.alias("gap"),
                         *[nearest(name, "text").alias(f"page_{name}") for name in _SHARED_FACTS])
    is_address = F.col("kind") == "address"
    own = found.filter(F.col("owner").isNotNull()).groupBy("npi", "url", "owner").agg(
        F.max("title").alias("title"), F.max(F.when(is_address, F.col("mark"))).alias("addr"),
        *[F.max(F.when(is_address, F.col(f"page_{name}"))).alias(f"page_{name}") for name in _SHARED_FACTS],
        *[F.min_by("mark", F.when(F.col("kind") == name, F.struct("gap", "i"))).alias(f"near_{name}") for name in CAMPUS_FACTS])
    inside = {name: F.nullif(F.regexp_extract("addr", rf"(?is){pattern}", 0), F.lit("")) for name, pattern in CAMPUS_FACTS.items()}
    return own.select("npi", "url", "title", F.regexp_replace("addr", r"(?i)\A<address\b[^>]*>|</address\s*>\z", "").alias("addr"),
                      *[F.coalesce(inside[name], f"near_{name}", *([f"page_{name}"] if name in _SHARED_FACTS else [])).alias(name)
                        for name in CAMPUS_FACTS])


def extract_campuses(pages: DataFrame) -> DataFrame:
    """One record per distinct location of a provider from its location pages.

    Every ``<address>`` block (street, city, state, postal code) is a candidate, with the phone, email, beds, flags and
    visiting hours that stand nearest to it. Candidates are grouped per NPI on the normalised address, so campuses
    sharing other details stay separate; where pages disagree on a detail, the most frequent one counts. Details that
    no page states are null.
    """
    lines = F.split(F.regexp_replace("addr", r"(?i)<br\s*/?>", "\n"), "\n")
    rows = _addresses_with_facts(pages).select(
        "*", strip(F.regexp_replace(F.get(lines, 0), "<[^>]*>", "")).alias("street"),
        strip(F.regexp_replace(F.get(lines, 1), "<[^>]*>", "")).alias("_csz"))
    rows = rows.select("*", F.regexp_extract("_csz", _CITY_STATE_ZIP, 1).alias("city"),
                       F.regexp_extract("_csz", _CITY_STATE_ZIP, 2).alias("state"),
                       F.regexp_extract("_csz", _CITY_STATE_ZIP, 3).alias("postalCode"))
    key = F.lower(F.concat_ws("|", F.regexp_replace("street", r"(?U)\s+", " "), "city", "state", "postalCode"))
    facts = {name: F.col(name) for name in CAMPUS_FACTS}
    facts |= {name: F.regexp_extract(name, r"\d+", 0).try_cast("int") for name in CAMPUS_FACTS if name.startswith("beds")}
    facts |= {name: F.when(F.col(name).isNotNull(), True) for name in ("hasOnsiteMD", "hasTwentyFourHourNursing")}
    facts["acceptsWalkIns"] = ~F.col("acceptsWalkIns").rlike(r"(?i)\Ano\b|\bnot\b")
    facts["visitingHours"] = strip(F.regexp_replace("visitingHours", r"(?is)\A[^:]*:", ""))
    facts["email"] = F.lower("email")
    grouped = (rows.filter(F.col("street") != "").withColumn("_key", key)
               .groupBy("npi", "_key").agg(
                   F.min("url").alias("sourceUrl"), F.min("street").alias("street"), F.min("city").alias("city"),
                   F.min("state").alias("state"), F.min("postalCode").alias("postalCode"),
                   _mode(F.col("title")).alias("_title"), *[_mode(c).alias(name) for name, c in facts.items()]))
    name = F.concat_ws(" – ", F.col("_title"), F.when(F.col("city") != "", F.col("city")))
    return grouped.select(
        "npi", slugify(F.concat_ws("-", "_title", "city", F.substring(F.sha2("_key", 256), 1, 8))).alias("slug"),
        name.alias("name"), "street", F.when(F.col("city") != "", F.col("city")).alias("city"),
        F.when(F.col("state") != "", F.col("state")).alias("state"),
        F.when(F.col("postalCode") != "", F.col("postalCode")).alias("postalCode"),
        F.when(F.col("state") != "", F.lit("US")).alias("country"), *CAMPUS_FACTS, "sourceUrl")


def assemble_enrichment(npis: DataFrame, org: DataFrame, campuses: DataFrame, features: DataFrame,
                        payers: DataFrame) -> DataFrame:
    """One enrichment document per NPI: organisation profile, campuses,
    program features and insurance payers. Each section is aggregated on NPI
    before the joins, and empty sections are empty lists."""
    camp = campuses.groupBy("npi").agg(F.sort_array(F.collect_list(F.struct(
        "slug", F.struct("name", "slug", "street", "city", "state", "postalCode", "country", *CAMPUS_FACTS)
        .alias("create"))))
        .alias("campuses"))
    feat = features.groupBy("npi").agg(F.sort_array(F.collect_list(F.struct(
        "slug", F.col("display_name").alias("displayName")))).alias("programFeatures"))
    pay = payers.groupBy("npi").agg(F.sort_array(F.collect_list(F.struct("name"))).alias("insurancePayers"))
    orgs = org.select(F.col("npi_number").alias("npi"), F.struct(*org.columns).alias("org_info"))
    empty_c = F.array().cast(camp.schema["campuses"].dataType)
    empty_f = F.array().cast(feat.schema["programFeatures"].dataType)
    empty_p = F.array().cast(pay.schema["insurancePayers"].dataType)
    return (npis.select("npi").distinct()
            .join(orgs, "npi", "left").join(camp, "npi", "left").join(feat, "npi", "left").join(pay, "npi", "left")
            .select("npi", "org_info",
                    F.struct(F.coalesce("campuses", empty_c).alias("campuses")).alias("locations_facilities"),
                    F.struct(F.coalesce("programFeatures", empty_f).alias("programFeatures")).alias("programs_care"),
                    F.struct(F.coalesce("insurancePayers", empty_p).alias("insurancePayers"))
                    .alias("admissions_financial")))
