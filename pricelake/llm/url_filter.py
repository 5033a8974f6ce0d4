"""Allowing and blocking pages by url rules, and by trust that spreads over links where no rule fits.

Personalised PageRank starts at hosts with urls that rules allow and follows links forward; distrust
starts at hosts with urls that rules block and follows links backward, to those who link there. A host
weighs as much as the share of its known urls, pages and link targets, that such rules fit. Where links
bring a host more distrust than trust, its urls without a rule are blocked; what it starts with doesn't
count there, as rules have settled those urls. Both walks run as joins and aggregates over one table of
host-to-host edges.

A url's host lies between its first `://` and the next `/`, `?`, `#` or its end, A-Z lower-cased; the
path ends at `?`, `#` or the end. Null urls and urls without `://` have an empty host and path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm.texts import LOWER, UPPER, read_table, saved, sent_if_small

#: (verdict, host/path): a rule fits its host and all subdomains where the path starts with the rule's.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))
DAMPING, TOLERANCE = 0.85, 1e-4
_LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>][^?#"'\s>]*)"""


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path)."""
    rest = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def host_rules(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(host, rules): every rule for the host or a parent domain, longest first."""
    listed = hosts.sparkSession.createDataFrame([(v, r, *r.partition("/")[::2]) for v, r in rules], "verdict string, rule string, domain string, path string")
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = hosts.select("host", F.explode(domains).alias("domain")).join(listed, "domain")
    order = F.struct(F.length("rule").alias("length"), F.length("domain").alias("domain"), F.concat(F.lit("/"), "path").alias("path"), "rule", "verdict")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_list(order), asc=False).alias("rules"))


def page_links(pages: DataFrame) -> DataFrame:
    """(source, host, path, links): how often a host's pages link to each absolute url."""
    targets = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
    host, path = url_parts(F.concat(F.lit("://"), "target"))
    return targets.select("source", host.alias("host"), path.alias("path")).groupBy("source", "host", "path").agg(F.count("*").alias("links"))


def host_edges(links: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts."""
    return links.where("source <> host AND source <> ''").groupBy("source", F.col("host").alias("target")).agg(F.sum("links").alias("links"))


def spread(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) that links bring, from rows of (host, kind, weight), kind being 1 for trust and -1 for distrust.

    Each seed starts with its own weight, so hosts without a link to a graph don't change its ranks. Ranks
    are saved after each step. The steps end when no host gains more than `tolerance` of what it has, so
    every host that links reach is reached, however far away or little trusted.
    """
    links = F.col("links")
    forward = edges.select(F.lit(1).alias("kind"), F.col("source").alias("giver"), F.col("target").alias("taker"), links)
    backward = edges.select(F.lit(-1).alias("kind"), F.col("target").alias("giver"), F.col("source").alias("taker"), links)
    both = forward.unionByName(backward)
    given = both.groupBy("kind", "giver").agg(F.sum("links").alias("given"))
    walks = saved(both.join(given, ["kind", "giver"]).select("kind", "giver", "taker", (links / F.col("given")).alias("share")))
    start = saved(seeds.where("weight > 0")).select("kind", "host", ((1 - damping) * F.col("weight")).alias("rank"), F.lit(0.0).alias("brought"))
    ranks, growing = start, True
    while growing:
        passed = ranks.withColumnRenamed("host", "giver").join(walks, ["kind", "giver"]).select("kind", F.col("taker").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank")).withColumn("brought", F.col("rank"))
        before = ranks.select("kind", "host", F.col("brought").alias("before"))
        ranks = saved(passed.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("brought").alias("brought")))
        gained = F.col("brought") > F.coalesce("before", F.lit(0.0)) * (1 + tolerance)
        growing = not ranks.join(before, ["kind", "host"], "left").where(gained).isEmpty()
    total = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("brought"))), F.lit(0.0))
    return ranks.groupBy("host").agg(total(1).alias("trust"), total(-1).alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """One row per page of (page_id, url, html): host, path, the longest fitting rule, verdict, trust and distrust.

    Where no rule fits, `rule` is null and what links bring the host decides; hosts that no walk reaches are allowed.
    """
    host, path = url_parts(F.coalesce("url", F.lit("")))
    parted = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    links = saved(page_links(parted))
    hosts = saved(parted.select("host").union(links.select("host")).distinct())
    ruled = saved(hosts.join(host_rules(hosts, rules), "host", "left"))
    best = F.get(F.filter("rules", lambda r: F.startswith(F.col("path"), r.path)), F.lit(0))
    urls = parted.select("host", "path", F.lit(1).alias("links")).union(links.select("host", "path", "links"))
    judged = urls.join(sent_if_small(ruled, 200_000), "host").select("host", "links", best.verdict.alias("verdict"))
    share = lambda verdict: F.sum(F.when(F.col("verdict") == verdict, F.col("links")).otherwise(0)) / F.sum("links")
    shares = judged.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked"))
    seeds = shares.selectExpr("host", "stack(2, 1, allowed, -1, blocked) AS (kind, weight)")
    ranks = spread(seeds, host_edges(links))
    known = saved(ruled.join(ranks, "host", "left").fillna(0.0, ["trust", "distrust"]))
    by_links = F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")
    # One row per host, sent to the pages where it is small, so a host with very many pages is not gathered.
    return parted.drop("html").join(sent_if_small(known, 200_000), "host", "left").select("page_id", "host", "path", best.rule.alias("rule"), F.coalesce(best.verdict, by_links).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the url rules and the link graph let into the corpus."""
    return judge_urls(read_table(spark, data_dir, "pages"))
