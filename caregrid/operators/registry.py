"""Registry ingest: from bulk registry rows or landed API pages to clean
prospects.

The bulk path filters on taxonomy codes, drops whole-row repeats, projects the
eleven provider fields, validates and keeps one prospect per NPI. The API path
accepts pages by the paging rule, flattens each result and does the same.
Every step is a native DataFrame transformation, so scan, filter and the
partial side of the dedupe share one stage and the dedupe finishes in one
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions.columns import (REGISTRY_DATE_FORMATS, clip_columns, empty_to_null,
                                        official_name, parse_date_utc, preferred, strip)
from caregrid.operators.common import any_of, differs, first_per_key, with_sequential_ids

# Taxonomy codes of substance-abuse rehabilitation and children's substance-abuse
# treatment facilities, the two provider types the directory collects.
TREATMENT_TAXONOMY_CODES = ("324500000X", "3245S0500X")

TAXONOMY_SLOTS = tuple(f"taxonomy_code_{i}" for i in range(1, 16))

# Raw bulk column -> provider field.
CSV_FIELD_MAP = (
    ("npi", "npi_number"),
    ("org_name", "organization_name"),
    ("mail_address_1", "address"),
    ("mail_city", "city"),
    ("mail_state", "state"),
    ("mail_postal_code", "postal_code"),
    ("mail_phone", "phone"),
    ("taxonomy_code_1", "taxonomy_code"),
    ("taxonomy_group_1", "taxonomy_desc"),
    ("last_update_date", "last_updated"),
)

# Maximum lengths the directory accepts for provider fields.
PROVIDER_WIDTHS = {"npi_number": 10, "city": 255, "state": 255, "postal_code": 255,
                   "phone": 255, "taxonomy_code": 255}

PROVIDER_FIELDS = ("npi_number", "organization_name", "address", "city", "state", "postal_code",
                   "phone", "taxonomy_code", "taxonomy_desc", "authorized_official", "last_updated")

PROSPECT_FIELDS = ("id", "npi_number", "organization_name", "address", "city", "state",
                   "postal_code", "phone", "taxonomy_code", "taxonomy_desc", "last_updated",
                   "ingested")

# Registry API paging: page size, number of pages, hence at most 1,200 rows.
API_PAGE_SIZE = 200
API_MAX_PAGES = 6


# ---------------------------------------------------------------- bulk rows

def filter_by_taxonomy(df: DataFrame, codes: Sequence[str] = TREATMENT_TAXONOMY_CODES) -> DataFrame:
    """Keep rows whose taxonomy slots hold one of ``codes`` exactly.

    An OR of ``isin`` per slot, which the Parquet scan receives as pushed
    filters. Null slots never match; case and spaces count.
    """
    slots = [c for c in TAXONOMY_SLOTS if c in df.columns]
    return df.filter(any_of([F.col(c).isin(list(codes)) for c in slots]))


def dedupe_rows(df: DataFrame, copies: str | None = "copies") -> DataFrame:
    """One row per distinct raw row (nulls equal), optionally with its count.

    A hash aggregate on every column: partial counts are combined map-side,
    so rows repeated many times are reduced before the shuffle.
    """
    cols = df.columns
    if copies is None:
        return df.dropDuplicates()
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(copies))


def normalize_csv(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project raw bulk rows to the eleven provider fields.

    Empty strings are NULL (as blank CSV cells), other text is untouched; the
    official's name joins the stripped non-blank parts; NPI is then cut to 10
    characters and city, state, postal code, phone and taxonomy code to 255.
    ``last_updated`` stays text. Columns in ``keep`` are carried along.
    """
    fields = [empty_to_null(F.col(src)).alias(dst) for src, dst in CSV_FIELD_MAP if dst != "last_updated"]
    out = df.select(
        *[F.col(k) for k in keep],
        *fields,
        official_name("official_first", "official_middle", "official_last").alias("authorized_official"),
        empty_to_null(F.col("last_update_date")).alias("last_updated"),
    )
    out = clip_columns(out, PROVIDER_WIDTHS)
    return out.select(*keep, *PROVIDER_FIELDS)


def validate_prospects(providers: DataFrame, date_formats=REGISTRY_DATE_FORMATS) -> DataFrame:
    """Attach ``errors``, ``valid``, ``ingested`` and a typed ``last_updated``.

    A prospect needs an NPI and a name; each row yields exactly one output row,
    so valid plus rejected always equals the input. The official's name is
    not part of a prospect and is dropped.
    """
    errors = F.array_compact(F.array(
        F.when(F.col("npi_number").isNull(), F.lit("missing_npi")),
        F.when(F.col("organization_name").isNull(), F.lit("missing_name")),
    ))
    cols = [c for c in providers.columns if c not in ("authorized_official", "last_updated")]
    return providers.select(
        *cols,
        parse_date_utc(F.col("last_updated"), date_formats).alias("last_updated"),
        F.lit(False).alias("ingested"),
        errors.alias("errors"),
    ).withColumn("valid", F.size("errors") == 0)


def pick_csv_prospects(valid: DataFrame) -> DataFrame:
    """One prospect per NPI: latest release, then latest update (NULL oldest),
    then the smallest name, address and phone; remaining fields break ties."""
    order = [F.col("release_file").desc_nulls_last(), F.col("last_updated").desc_nulls_last(),
             F.col("organization_name").asc_nulls_first(), F.col("address").asc_nulls_first(),
             F.col("phone").asc_nulls_first(), F.col("city").asc_nulls_first(),
             F.col("state").asc_nulls_first(), F.col("postal_code").asc_nulls_first(),
             F.col("taxonomy_code").asc_nulls_first(), F.col("taxonomy_desc").asc_nulls_first()]
    return first_per_key(valid, ["npi_number"], order)


def assign_prospect_ids(prospects: DataFrame, start=1) -> DataFrame:
    """Give prospects consecutive bigint ids in NPI order."""
    with_ids = with_sequential_ids(prospects, [F.col("npi_number")], start=start)
    return with_ids.select(*PROSPECT_FIELDS)


def csv_stages(deduped: DataFrame) -> dict[str, DataFrame]:
    """Checked rows, chosen prospects (without ids) and rejects of distinct
    matching bulk rows."""
    checked = validate_prospects(normalize_csv(deduped, keep=("release_file",)))
    valid = checked.filter("valid").drop("errors", "valid")
    rejected = checked.filter(~F.col("valid")).withColumn("reason", F.array_join("errors", ","))
    return {"deduped": deduped, "checked": checked, "chosen": pick_csv_prospects(valid), "rejected": rejected}


def csv_prospects(raw: DataFrame, codes: Sequence[str] = TREATMENT_TAXONOMY_CODES) -> dict[str, DataFrame]:
    """The bulk ingest as lazy frames: matched, deduped, checked rows, the
    chosen prospects (without ids) and the rejects. The taxonomy filter
    reaches the Parquet scan, so only matching rows are shuffled."""
    matched = filter_by_taxonomy(raw, codes)
    return {"matched": matched, **csv_stages(dedupe_rows(matched, copies=None))}


def dedupe_with_counts(raw: DataFrame, codes: Sequence[str] = TREATMENT_TAXONOMY_CODES) -> DataFrame:
    """One pass over the raw rows for a whole bulk ingest: every distinct
    matching row with its ``copies``, plus one row (all columns NULL,
    ``_matched`` false) whose ``copies`` counts the rows that match no code.

    Non-matching rows are blanked before the aggregate, so partial
    aggregation folds them into one row per task before the shuffle, and the
    stage counts need no second scan. A matching row always holds a code, so
    it never meets the blank row.
    """
    slots = [c for c in TAXONOMY_SLOTS if c in raw.columns]
    cols = raw.columns
    flagged = raw.withColumn("_matched", F.coalesce(any_of([F.col(c).isin(list(codes)) for c in slots]),
                                                    F.lit(False)))
    return (flagged.groupBy(*[F.when(F.col("_matched"), F.col(c)).alias(c) for c in cols], "_matched")
            .agg(F.count(F.lit(1)).alias("copies")))


def summarise_ingest(counted: DataFrame, description: str = "csv") -> DataFrame:
    """Row counts of one bulk ingest at each stage, as a single row, from the
    output of ``dedupe_with_counts``. Empty input gives one row of zeros."""
    scan = counted.agg(F.coalesce(F.sum("copies"), F.lit(0)).alias("raw_rows"),
                       F.coalesce(F.sum(F.when(F.col("_matched"), F.col("copies"))), F.lit(0)).alias("matched_rows"))
    checked = csv_stages(counted.filter("_matched").drop("_matched", "copies"))["checked"]
    later = checked.agg(
        F.count(F.lit(1)).alias("deduped_rows"),
        F.coalesce(F.count_if(F.col("valid")), F.lit(0)).alias("valid_rows"),
        F.coalesce(F.count_if(~F.col("valid")), F.lit(0)).alias("rejected_rows"),
        F.count_distinct(F.when(F.col("valid"), F.col("npi_number"))).alias("prospects"),
    )
    d = F.lit(description).alias("description")
    return (scan.select(d, "*").join(later.select(d, "*"), "description")
            .select("description",
                    *[F.col(c).cast("bigint").alias(c) for c in
                      ("raw_rows", "matched_rows", "deduped_rows", "valid_rows", "rejected_rows",
                       "prospects")]))


def ingest_summary(raw: DataFrame, codes: Sequence[str] = TREATMENT_TAXONOMY_CODES,
                   description: str = "csv") -> DataFrame:
    """Row counts of one bulk ingest at each stage, as a single row.

    Both aggregates read the same one-pass dedupe, whose shuffle Spark runs
    once and reuses."""
    return summarise_ingest(dedupe_with_counts(raw, codes), description)


def approx_facilities_by_state(raw: DataFrame, codes: Sequence[str] = TREATMENT_TAXONOMY_CODES,
                               rsd: float = 0.01) -> DataFrame:
    """Estimated distinct facility NPIs per mailing state (HyperLogLog++).

    The sketch is merged map-side, so no NPI list is shuffled; states are
    grouped exactly as written, NULL being its own group.
    """
    return (filter_by_taxonomy(raw, codes).filter(F.col("npi").isNotNull())
            .groupBy("mail_state")
            .agg(F.approx_count_distinct("npi", rsd=rsd).cast("bigint").alias("est_npis")))


def release_diff(raw: DataFrame, codes: Sequence[str] = TREATMENT_TAXONOMY_CODES) -> DataFrame:
    """Facility NPIs added or changed between consecutive monthly releases.

    Each NPI's state in a release is its smallest row there (by name, phone,
    address, then the other columns). A window per NPI over its releases
    compares every state with the previous one; that window holds at most one
    row per release, whatever the skew of the data.
    """
    rows = dedupe_rows(filter_by_taxonomy(raw, codes), copies=None).filter(F.col("npi").isNotNull())
    compared = [c for c in raw.columns if c not in ("release_file",)]
    order = [F.col(c).asc_nulls_first() for c in ("org_name", "mail_phone", "mail_address_1")]
    order += [F.col(c).asc_nulls_first() for c in compared if c not in ("org_name", "mail_phone", "mail_address_1")]
    states = first_per_key(rows, ["release_file", "npi"], order)
    first_release = rows.agg(F.min("release_file").alias("_first"))
    w = Window.partitionBy("npi").orderBy("release_file")
    prev = states.select(
        "release_file", "npi",
        F.lag(F.struct(*[F.col(c) for c in compared])).over(w).alias("_prev"),
        F.struct(*[F.col(c) for c in compared]).alias("_now"),
    )
    changed = any_of([differs(F.col(f"_now.{c}"), F.col(f"_prev.{c}")) for c in compared])
    status = (F.when(F.col("_prev").isNull(), F.lit("added"))
              .when(changed, F.lit("changed")))
    return (prev.join(F.broadcast(first_release), F.col("release_file") > F.col("_first"))
            .select("release_file", "npi", status.alias("status"))
            .filter(F.col("status").isNotNull()))


# ---------------------------------------------------------------- API pages

def latest_pages(responses: DataFrame) -> DataFrame:
    """The latest landed copy of every (description, skip) page."""
    order = [F.col("fetched_at").desc(), F.size(F.coalesce("results", F.array())).desc()]
    return first_per_key(responses, ["description", "skip"], order)


def cap_result_pages(responses: DataFrame, page: int = API_PAGE_SIZE,
                     max_pages: int = API_MAX_PAGES) -> DataFrame:
    """Pages the paging rule would have fetched, per description.

    Walking offsets 0, page, ... a page is accepted when it exists with
    results and every earlier page was accepted and full; a short page is
    accepted and ends the walk. ``hit_cap`` marks descriptions whose
    ``max_pages`` pages were all full. The window runs per description over
    at most ``max_pages`` rows.
    """
    skips = [i * page for i in range(max_pages)]
    pages = (latest_pages(responses.filter(F.col("skip").isin(skips)))
             .withColumn("n_results", F.coalesce(F.size("results"), F.lit(-1))))
    pages = pages.withColumn("n_results", F.when(F.col("results").isNull(), F.lit(0))
                             .otherwise(F.size("results")))
    w = Window.partitionBy("description").orderBy("skip").rowsBetween(Window.unboundedPreceding, -1)
    full_before = F.coalesce(F.sum((F.col("n_results") == page).cast("int")).over(w), F.lit(0))
    accepted = pages.withColumn("_ok", (full_before == F.col("skip") / page) & (F.col("n_results") > 0))
    accepted = accepted.filter("_ok")
    w_all = Window.partitionBy("description")
    hit = F.sum((F.col("n_results") == page).cast("int")).over(w_all) == max_pages
    return accepted.select("description", "skip", "n_results", hit.alias("hit_cap"), "fetched_at", "results")


def normalize_api(pages: DataFrame) -> DataFrame:
    """Flatten every result of the given pages into the provider fields.

    Keeps ``description``, ``skip``, ``fetched_at`` and ``pos`` (the result's
    place on its page). The name falls back to ``basic.name`` when the
    organisation name is null or empty; taxonomy and address prefer the
    primary entry and the LOCATION address; missing address parts are "".
    """
    exploded = pages.select("description", "skip", "fetched_at",
                            F.posexplode("results").alias("pos", "r"))
    tax = preferred(F.col("r.taxonomies"), lambda t: t["primary"] == F.lit(True))
    addr = preferred(F.col("r.addresses"), lambda a: a["address_purpose"] == F.lit("LOCATION"))
    org = F.col("r.basic.organization_name")
    first = F.coalesce(F.col("r.basic.authorized_official_first_name"), F.lit(""))
    last = F.coalesce(F.col("r.basic.authorized_official_last_name"), F.lit(""))
    official = strip(F.concat(first, F.lit(" "), last))

    def part(name):
        return F.coalesce(addr[name], F.lit(""))

    return exploded.select(
        "description", "skip", F.col("pos").cast("int").alias("pos"), "fetched_at",
        F.col("r.number").alias("npi_number"),
        F.when(org.isNull() | (org == ""), F.col("r.basic.name")).otherwise(org).alias("organization_name"),
        part("address_1").alias("address"),
        part("city").alias("city"),
        part("state").alias("state"),
        part("postal_code").alias("postal_code"),
        part("telephone_number").alias("phone"),
        tax["code"].alias("taxonomy_code"),
        tax["desc"].alias("taxonomy_desc"),
        F.when(official != "", official).alias("authorized_official"),
        F.col("r.basic.last_updated").alias("last_updated"),
    )


def validate_api_providers(providers: DataFrame) -> DataFrame:
    """Type the date and flag results lacking an NPI or a name (null or empty)."""
    errors = F.array_compact(F.array(
        F.when(F.col("npi_number").isNull() | (F.col("npi_number") == ""), F.lit("missing_npi")),
        F.when(F.col("organization_name").isNull() | (F.col("organization_name") == ""),
               F.lit("missing_name")),
    ))
    iso = REGISTRY_DATE_FORMATS[1:]
    return (providers.withColumn("last_updated", parse_date_utc(F.col("last_updated"), iso))
            .withColumn("ingested", F.lit(False))
            .withColumn("errors", errors)
            .withColumn("valid", F.size("errors") == 0))


def pick_api_prospects(valid: DataFrame) -> DataFrame:
    """One prospect per NPI: latest update (NULL oldest), latest fetch, then
    the smallest description, offset and position."""
    order = [F.col("last_updated").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
             F.col("description").asc(), F.col("skip").asc(), F.col("pos").asc()]
    return first_per_key(valid, ["npi_number"], order)


def union_providers(*frames: DataFrame) -> DataFrame:
    """Concatenate result sets by column name, keeping every duplicate."""
    if not frames:
        raise ValueError("union_providers needs at least one input")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def provider_counts(providers: DataFrame) -> DataFrame:
    """Rows and distinct source descriptions per NPI."""
    return providers.groupBy("npi_number").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("description").alias("n_descriptions"))
