"""Comparing the directory with the provider registry: outdated fields and missing NPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caregrid.functions.columns import empty_to_null, strip


def _words(c: str) -> Column:
    """Text without regard to letter case, outer white space or the length of inner white space."""
    return empty_to_null(F.lower(F.regexp_replace(strip(c), r"(?U)[\s\x1c-\x1f]+", " ")))


def _digits(c: str) -> Column:
    return empty_to_null(F.regexp_replace(c, "[^0-9]", ""))


def _zip5(c: str) -> Column:
    return empty_to_null(F.substring(c, 1, 5))


def registry_drift(orgs: DataFrame, prospects: DataFrame) -> DataFrame:
    """One row per organisation and field that differs from the registry entry of its NPI.

    Names, cities and states compare as words, phones as digits and postal codes by five characters. A name differs
    only if the legal name does too. An empty registry value says nothing. An organisation whose NPI the registry
    doesn't have gives one row for ``npi_number``. Organisations without an NPI are left out.
    """
    o = orgs.filter(F.col("npi_number") != "").select(
        "id", "npi_number", "name", "legal_name", "main_phone", "city", "state", "zip")
    r = prospects.select("npi_number", F.struct("organization_name", "phone", "city", "state", "postal_code").alias("r"))
    both = o.join(r, "npi_number", "left")

    def differs(mine: Column, theirs: Column) -> Column:
        return theirs.isNotNull() & ~mine.eqNullSafe(theirs)

    registry_name = _words("r.organization_name")
    checks = [
        ("name", "r.organization_name",
         differs(_words("name"), registry_name) & differs(_words("legal_name"), registry_name)),
        ("main_phone", "r.phone", differs(_digits("main_phone"), _digits("r.phone"))),
        ("city", "r.city", differs(_words("city"), _words("r.city"))),
        ("state", "r.state", differs(_words("state"), _words("r.state"))),
        ("zip", "r.postal_code", differs(_zip5("zip"), _zip5("r.postal_code"))),
    ]

    def finding(field: str, theirs: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), F.col(field).alias("directory_value"),
                        theirs.cast("string").alias("registry_value"))

    found = F.array_compact(F.array(
        F.when(F.col("r").isNull(), finding("npi_number", F.lit(None))),
        *[F.when(F.col("r").isNotNull() & differ, finding(field, F.col(theirs))) for field, theirs, differ in checks]))
    return both.select("id", F.explode(found).alias("f")).select("id", "f.*")


def missing_npis(orgs: DataFrame, prospects: DataFrame) -> DataFrame:
    """The registry entry of every organisation that has no NPI.

    A candidate has a ten-digit NPI that no organisation uses, the organisation's name or legal name, and its phone or
    postal code. The outcome is ``matched`` where there is one candidate and no other organisation shares it,
    ``ambiguous`` where there are more or it is shared, else ``none``.

    Pairs meet on name and phone, or name and postal code, never on a name alone, so that a common name stays cheap.
    """
    without = orgs.filter(F.coalesce("npi_number", F.lit("")) == "")
    free = (prospects.filter(F.col("npi_number").rlike(r"\A[0-9]{10}\z"))
            .join(orgs.select("npi_number").filter(F.col("npi_number").isNotNull()), "npi_number", "left_anti"))

    def keys(rows: DataFrame, key: str, names: list[str], phone: str, postal: str) -> DataFrame:
        places = F.array(F.struct(F.lit("phone").alias("by"), _digits(phone).alias("at")),
                         F.struct(F.lit("zip").alias("by"), _zip5(postal).alias("at")))
        return (rows.select(F.col(key).alias(f"_{key}"), F.explode(F.array(*[_words(n) for n in names])).alias("words"),
                            places.alias("places"))
                .select(f"_{key}", "words", F.inline("places"))
                .filter(F.col("words").isNotNull() & F.col("at").isNotNull()).distinct())

    pairs = (keys(without, "id", ["name", "legal_name"], "main_phone", "zip")
             .join(keys(free, "npi_number", ["organization_name"], "phone", "postal_code"), ["words", "by", "at"])
             .select("_id", "_npi_number").distinct())
    shared = pairs.groupBy("_npi_number").agg(F.count(F.lit(1)).alias("n_orgs"))
    per_org = pairs.join(shared, "_npi_number").groupBy("_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("n_orgs").alias("n_orgs"), F.min("_npi_number").alias("npi"))
    alone = (F.col("n") == 1) & (F.col("n_orgs") == 1)
    return without.select("id").join(per_org, F.col("id") == F.col("_id"), "left").select(
        "id",
        F.when(F.col("n").isNull(), "none").when(alone, "matched").otherwise("ambiguous").alias("outcome"),
        F.when(alone, F.col("npi")).alias("npi_number"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n_candidates"))


def with_found_npis(orgs: DataFrame, found: DataFrame) -> DataFrame:
    """Organisations with the NPIs that ``missing_npis`` found for them."""
    new = found.filter(F.col("outcome") == "matched").select("id", F.col("npi_number").alias("_npi"))
    return (orgs.join(new, "id", "left").withColumn("npi_number", F.coalesce("_npi", "npi_number"))
            .select(*orgs.columns))
