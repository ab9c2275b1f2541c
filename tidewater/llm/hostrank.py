"""URL filters from rules and from the link graph between hosts.

Rules name a host with all its subdomains and the start of a path; the longest
fitting rule judges a url.  Urls that no rule fits are judged by their host:
trust flows from hosts whose pages the rules allow along links (personalised
PageRank), distrust flows from hosts whose pages they block against the links,
to the hosts that link to them.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

DAMPING = 0.85
TOLERANCE = 1e-4
# Distrust for each unit of trust from which a host is blocked.
BLOCK_ABOVE = 1.0

# The host of an absolute link in an attribute of a page.
LINKED_HOST = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'>\s]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``rule`` is a host and the start of a path, such as ``example.com/en/``."""

    rule: str
    verdict: str

    @property
    def host(self) -> str:
        return self.rule.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.rule.partition("/")[2]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z lower-cased; empty without ``://``."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.rule), r.rule)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, html_col: str = "html", host_col: str = "host") -> DataFrame:
    """(source, target, links): how often pages of one host link to another."""
    targets = F.explode(F.regexp_extract_all(F.col(html_col), F.lit(LINKED_HOST), F.lit(1)))
    return (pages.select(F.col(host_col).alias("source"), targets.alias("target"))
                 .withColumn("target", ascii_lower(F.col("target")))
                 .filter("source <> '' and source <> target")
                 .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, score): personalised PageRank of ``seeds`` (host, weight) over
    ``links`` (source, target, links).

    Scores sum up what arrives over paths of every length; rounds go on until
    what is still on its way is below ``tolerance`` of the seeds' weight.
    Hosts that nothing reaches are not returned.  Each round's scores are
    checkpointed.
    """
    total = F.sum("links").over(Window.partitionBy("source"))
    shares = links.select("source", "target", (F.col("links") / total).alias("share"))
    weight = seeds.agg(F.sum("weight")).first()[0]
    if not weight:
        return seeds.select("host", F.col("weight").cast("double").alias("score")).limit(0)
    moving = seeds.select("host", (F.col("weight") * (1 - damping) / weight).alias("score"))
    scores = moving
    left = 1.0
    shares = shares.checkpoint()
    while left > tolerance:
        moving = (moving.join(shares, moving["host"] == shares["source"])
                        .groupBy(F.col("target").alias("host"))
                        .agg((F.sum(F.col("score") * F.col("share")) * damping).alias("score")).checkpoint())
        left = (moving.agg(F.sum("score")).first()[0] or 0.0) / (1 - damping)
        scores = scores.unionByName(moving).groupBy("host").agg(F.sum("score").alias("score"))
        if left:
            scores = scores.checkpoint()
    return scores


def judge_urls(pages: DataFrame, rules: list[UrlRule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", block_above: float = BLOCK_ABOVE) -> DataFrame:
    """(id, host, path, rule, verdict, trust, distrust) for every page.

    Urls that are null or have no ``://`` have an empty host and path, fit no
    rule and are allowed, as is every host that neither trust nor distrust
    reaches.  Repeated pages are judged like single ones and their links count
    as often as they occur.
    """
    parsed = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    judged = parsed.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    votes = (judged.filter("host <> ''").groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "allow").alias("allowed"),
        F.count_if(F.col("fit.verdict") == "block").alias("blocked")).checkpoint())
    links = host_links(judged).checkpoint()
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links")
    trust = spread(links, votes.filter("allowed > 0").select("host", F.col("allowed").alias("weight")))
    distrust = spread(against, votes.filter("blocked > 0").select("host", F.col("blocked").alias("weight")))
    hosts = (trust.select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust"))
                  .unionByName(distrust.select("host", F.lit(0.0).alias("trust"), F.col("score").alias("distrust")))
                  .groupBy(F.col("host").alias("site")).agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
    by_host = F.when(F.col("distrust") > block_above * F.col("trust"), "block").otherwise("allow")
    return (judged.drop("html").join(hosts, F.col("host") == F.col("site"), "left")
                  .select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
                          F.coalesce("fit.verdict", by_host).alias("verdict"),
                          F.coalesce("trust", F.lit(0.0)).alias("trust"),
                          F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
