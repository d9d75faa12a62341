"""URL filtering by rules and by the reputation of hosts.

Pages that were judged good or bad say something about their host, but most hosts have few of them.
Empirical Bayes fills the gap: a host's share of bad pages starts from that of its registered domain, which
starts from that of its suffix, and each moves away from there as far as its own pages carry it.
How strongly a level holds on to the one above is estimated from how much its members differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Suffixes of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.jp", "ne.jp", "or.jp",
                      "co.kr", "co.in", "co.nz", "co.za", "com.br", "com.cn", "com.mx", "com.tr")

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits a url, as a struct of ``verdict`` and ``rule``; null if none does.

    A rule such as ``("block", "example.com/en/")`` fits its host and all its subdomains where the
    path starts with the rule's. The list is part of the query, so it should stay short.
    """
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda pair: len(pair[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _levels(host: Column) -> tuple[Column, Column]:
    """The registered domain and the suffix of a host, its port left out."""
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    two = F.concat_ws(".", F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2))
    long = two.isin(*TWO_LABEL_SUFFIXES) & (F.size(labels) > 2)
    suffix = F.when(long, two).otherwise(F.element_at(labels, -1))
    start = F.greatest(F.size(labels) - F.when(long, F.lit(2)).otherwise(F.lit(1)), F.lit(1))
    return F.concat_ws(".", F.slice(labels, start, 3)), suffix


def _shrink(level: DataFrame, parent: DataFrame | None, key: str, above: str | None) -> DataFrame:
    """Move each member's share of bad pages towards its parent's.

    With n pages and a parent's share m, the squared distance from m has the mean
    m(1-m)(1 + (n-1)r)/n, where r is the members' own spread; summed over all members this gives r,
    and 1/r - 1 is the number of pages that the parent's share counts for.
    """
    if parent is None:
        mean = level.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))
        rows = level.crossJoin(F.broadcast(mean))  # a single row
    else:
        rows = level.join(parent.select(above, F.col("share").alias("prior")), above)
    noise = F.col("prior") * (1 - F.col("prior"))
    # Members of one page each say nothing about their spread.
    spread = rows.agg(F.try_divide(F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - F.col("prior"), 2) / noise) - F.count("*"),
                                   F.sum(F.col("n") - 1)).alias("spread"))
    held = 1 / F.least(F.greatest(F.coalesce("spread", F.lit(0.0)), F.lit(0.001)), F.lit(0.9)) - 1
    rows = rows.crossJoin(F.broadcast(spread.select(held.alias("held"))))  # a single row
    return (rows.withColumn("share", (F.col("bad") + F.col("held") * F.col("prior")) / (F.col("n") + F.col("held")))
            .withColumn("weight", F.col("n") + F.col("held")).drop("prior", "held"))


def host_reputations(outcomes: DataFrame, bound: float = 1.645) -> DataFrame:
    """Estimate the share of bad pages of every host from judged pages (``host``, ``bad``: boolean).

    Returns ``host, n, bad, share`` and ``at_least``, below which the share lies with a chance of
    5% at the default ``bound`` (in standard deviations of the beta posterior). Rows with a null in
    either column don't count.
    """
    domain, suffix = _levels(F.col("host"))
    hosts = (outcomes.select("host", F.col("bad").cast("long").alias("bad")).dropna().groupBy("host")
             .agg(F.count("*").alias("n"), F.sum("bad").alias("bad"))
             .withColumn("domain", domain).withColumn("suffix", suffix))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    by_suffix = _shrink(suffixes, None, "suffix", None)
    by_domain = _shrink(domains, by_suffix, "domain", "suffix")
    found = _shrink(hosts.drop("suffix"), by_domain.select("domain", "share"), "host", "domain")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return found.select("host", "n", "bad", "share", (F.col("share") - bound * deviation).alias("at_least"))


def page_outcomes(pages: DataFrame, symbols: float = 0.02) -> DataFrame:
    """Judge pages by their own html: bad where runs of symbols such as ``%%%`` fill more than a share of it.

    Returns ``host`` and ``bad``; pages without html aren't judged.
    """
    runs = F.length("html") - F.length(F.regexp_replace("html", r"[%*#$]{3,}|(?:&amp;){3,}", ""))
    return (pages.where(F.length("html") > 0)
            .select(url_host(F.col("url")).alias("host"), (runs > symbols * F.length("html")).alias("bad")))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], reputations: DataFrame,
                most: float = 0.1) -> DataFrame:
    """Judge every url of ``pages`` (``page_id``, ``url``): by the longest rule that fits, else by its host.

    A host is blocked where its share of bad pages is above ``most`` with the reputations' certainty; hosts without
    a judged page are allowed. Returns ``page_id, host, path, rule, verdict, bad_share``. Null urls and those without
    ``://`` have an empty host and path; repeated rows are judged alike.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    known = reputations.select("host", F.col("share").alias("bad_share"), (F.col("at_least") > most).alias("bad"))
    method = F.when(F.coalesce("bad", F.lit(False)), F.lit("block")).otherwise(F.lit("allow"))
    return (urls.join(known, "host", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", method).alias("verdict"), "bad_share"))
