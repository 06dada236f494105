"""Allow and block decisions for web pages, carried over redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nestkey.llm.components import connected_components

# (verdict, host, path): a rule fits its host, all subdomains, and paths that start with its path.
Rule = tuple[str, str, str]
RULES: list[Rule] = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
TARGET = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def rule_of(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address_of(url: Column) -> Column:
    """The URL without scheme and fragment, which don't tell documents apart; null if no URL."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(F.lit("://"), host_of(url), rest))


def page_links(pages: DataFrame) -> DataFrame:
    """Links (a, b) between addresses: canonical links and immediate redirects that pages declare."""
    scheme = F.regexp_extract("url", r"(?s)^(.*?:)//", 1)
    folder = F.regexp_replace(path_of(F.col("url")), r"[^/]*$", "")
    site = F.concat(scheme, F.lit("//"), host_of(F.col("url")))
    target = F.col("target")
    absolute = (F.when(target.contains("://"), target)
                .when(target.startswith("//"), F.concat(scheme, target))
                .when(target.startswith("/"), F.concat(site, target))
                .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))
    declared = F.array(
        F.regexp_extract(F.regexp_extract("html", CANONICAL, 0), HREF, 1),
        F.regexp_extract(F.regexp_extract("html", REFRESH, 0), TARGET, 1))
    return (pages.where("url like '%://%' and html is not null")
            .select("url", F.explode(declared).alias("target")).where("target <> ''")
            .select(address_of(F.col("url")).alias("a"),
                    address_of(F.regexp_replace(absolute, "&amp;", "&")).alias("b")))


def judge_pages(pages: DataFrame, rules: list[Rule] | None = None,
                redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    A page that rules fit follows the longest. Any other page shares the fate of its aliases, the
    addresses that redirects and canonical links connect with its own: it is allowed if a rule
    allows one of them, else blocked if a rule blocks one, else allowed. ``redirects`` may add
    links (a, b) between URLs from a crawl log. Pages without a usable URL have empty host and
    path, no rule and no aliases; repeated rows are judged each; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(address_of(F.col("a")), address_of(F.col("b"))))
    stars = connected_components(links)
    members = stars.union(stars.select("component", "component")).distinct()
    rule = rule_of(host_of(F.col("node")), path_of(F.col("node")), rules)
    inherited = members.groupBy("component").agg(F.min(rule["verdict"]).alias("inherited"))
    aliases = (members.join(inherited.where("inherited is not null"), "component")
               .select(F.col("node").alias("address"), "inherited"))
    judged = pages.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        address_of(F.col("url")).alias("address")
    ).withColumn("found", rule_of(F.col("host"), F.col("path"), rules))
    return judged.join(aliases, "address", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict"))
