"""Web addresses to keep or drop: rules by host and path, carried on to other addresses of the same page.

Addresses are the same page if one redirects to the other or names it as canonical. A block reaches every address that
such links connect with a blocked one; an address that a rule allows stays allowed. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.operators.components import connected_components
from carepulse.sources.tables import read_table

#: (verdict, host, start of the path); a rule holds for its host and all subdomains.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
#: Parts of an address that don't choose another page: fragments and campaign tags.
FRAGMENT, CAMPAIGN = "#.*$", r"(?<=[?&])utm_[a-z]+=[^&#]*&?"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z in lower case; empty without `://`."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _ruled(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """The longest rule that fits, as `rule` and `ruled`."""
    rule = verdict = F.lit(None).cast("string")
    for kind, host, path in sorted(rules, key=lambda x: len(x[1] + x[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, kind).otherwise(verdict)
    return pages.withColumns({"rule": rule, "ruled": verdict})


def _resolved(path: Column) -> Column:
    """A path without its `.` and `..` parts, each `..` taking back the part before it."""

    def add(done: Column, part: Column) -> Column:
        back = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", back).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    folder = F.when(path.rlike(r"/\.\.?\z"), F.concat(path, F.lit("/"))).otherwise(path)
    parts = F.aggregate(F.split(folder, "/"), F.array().cast("array<string>"), add)
    return F.when(path.rlike(r"/\.\.?(/|\z)"), F.array_join(parts, "/")).otherwise(path)


def _address(url: Column) -> Column:
    """One form for all spellings of an address: scheme and host in lower case, path resolved, nothing that doesn't choose a page."""
    plain = F.regexp_replace(F.regexp_replace(url, FRAGMENT, ""), CAMPAIGN, "")
    plain = F.regexp_replace(plain, "[?&]$", "")
    origin, path, query = (F.regexp_extract(plain, r"(?s)^([^:/?#]*://[^/?#]*)([^?]*)(.*)", k) for k in (1, 2, 3))
    return F.when(origin == "", plain).otherwise(F.concat(F.lower(origin), _resolved(path), query))


def page_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) between codes of equivalent addresses, from canonical links and redirects in the pages' HTML."""
    found = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REDIRECT, 1))
    links = pages.where("url is not null").select("url", F.explode(found).alias("target")).where("target <> ''")
    links = links.withColumn("target", F.regexp_replace("target", "(?i)&(amp|#38|#x26);", "&"))
    root = F.regexp_extract("url", r"^([^:/?#]*://[^/?#]*)", 1)
    scheme = F.regexp_extract("url", r"^([^:/?#]*:)//", 1)
    folder = F.regexp_extract(F.regexp_replace("url", "[?#].*$", ""), r"^([^:/?#]*://[^/]*(?:/.*)?)/[^/]*$", 1)
    whole = (
        F.when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("target"))
        .when(F.col("target").startswith("//"), F.concat(scheme, "target"))
        .when(F.col("target").startswith("/"), F.concat(root, "target"))
        .otherwise(F.concat(F.when(folder == "", root).otherwise(folder), F.lit("/"), F.col("target")))
    )
    return links.select(F.xxhash64(_address(F.col("url"))).alias("a"), F.xxhash64(_address(whole)).alias("b"))


def judged_pages(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Each row of (page_id, url, html) with host, path, the rule that fits best (or null) and the verdict.

    Without a rule of its own, an address is blocked if it is equivalent to a blocked one and allowed otherwise. A null
    url has an empty host and path, is equivalent to nothing and allowed. Repeated rows come back as often.
    """
    url = F.col("url")
    codes = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), F.when(url.isNotNull(), F.xxhash64(_address(url))).alias("code"))
    ruled = _ruled(codes, rules)
    groups = connected_components(page_links(pages), "a", "b")
    placed = ruled.join(groups, F.col("code") == F.col("node"), "left").withColumn("page", F.coalesce("root", "code")).drop("node", "root", "code")
    blocked = placed.where("ruled = 'block'").select(F.col("page").alias("blocked")).distinct()
    verdict = F.coalesce("ruled", F.when(F.col("blocked").isNotNull(), "block").otherwise("allow"))
    return placed.join(blocked, F.col("page") == F.col("blocked"), "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all addresses of the pages table."""
    return judged_pages(read_table(spark, folder, "pages"))
