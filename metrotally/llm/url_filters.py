"""Allow or block web pages by rules, and by the company that other hosts keep.

Rules name a host with all its subdomains, and the start of a path.  Where no
rule fits, the links between hosts decide.  Trust starts at hosts with allowed
pages and follows their links.  Distrust starts at hosts with blocked pages
and goes against the links: who links to such a host shares in it.  Both are
personalised PageRanks; a host is blocked when distrust prevails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrotally.llm.tables import ascii_lower, broadcast_ids, stored


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a url; both empty without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def page_links(pages: DataFrame) -> DataFrame:
    """(from_url, to_url) of all absolute links in the html of ``pages``."""
    return pages.select(F.col("url").alias("from_url"), F.explode(
        F.regexp_extract_all("html", F.lit(r"""(?i)href\s*=\s*["']?(\w+://[^"'\s>]+)"""), F.lit(1))).alias("to_url"))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, rules) for every host that some rule names, itself or by a parent domain."""
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), "."))
    named = rules.select(
        F.col("host").alias("parent"), F.struct(
            (F.length("host") + F.length("path")).alias("length"), F.concat("host", "path").alias("rule"), "path", "verdict").alias("r"))
    return hosts.select("host", F.explode(parents).alias("parent")).join(named, "parent").groupBy("host").agg(
        F.sort_array(F.collect_set("r"), asc=False).alias("rules"))


def spread_ranks(edges: DataFrame, seeds: DataFrame, tolerance: float, damping: float) -> DataFrame:
    """Personalised PageRank of each kind: (kind, host, rank).

    ``edges`` has (kind, from, to, share), the shares of a host adding up to
    1; ``seeds`` has (kind, host, rank), adding up to 1 for each kind.  Ends
    when a round reaches no new host and changes no rank by more than
    ``tolerance`` of itself.
    """
    none = F.lit(0.0)
    base = seeds.select("kind", "host", (F.col("rank") * (1 - damping)).alias("rank"), none.alias("before"))
    ranks = seeds
    while True:
        passed = edges.join(ranks.select("kind", F.col("host").alias("from"), "rank"), ["kind", "from"]).select(
            "kind", F.col("to").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"), none.alias("before"))
        before = ranks.select("kind", "host", none.alias("rank"), F.col("rank").alias("before"))
        ranks = stored(passed.union(base).union(before).groupBy("kind", "host").agg(
            F.sum("rank").alias("rank"), F.sum("before").alias("before")), "ranks")
        if ranks.where(F.abs(F.col("rank") - F.col("before")) > F.col("rank") * tolerance).isEmpty():
            return ranks.select("kind", "host", "rank")


def judge_pages(
    pages: DataFrame, links: DataFrame, rules: DataFrame, tolerance: float = 1e-3, damping: float = 0.7
) -> DataFrame:
    """Add host, path, rule and verdict (allow or block) to every row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict; the longest fitting one wins, and
    block wins over allow for the same text.  ``links`` has from_url and
    to_url.  Distrust prevails where it exceeds trust by more than
    ``tolerance`` of it, however small both are.  Pages of hosts that neither trust nor distrust reaches are
    allowed, as are null urls and those without a host.
    """
    host, path = host_and_path(F.col("url"))
    parsed = stored(pages.select("page_id", host.alias("host"), path.alias("path")), "pages")
    by_host = stored(rules_by_host(parsed.select("host").distinct(), rules), "host-rules")
    fitting = F.get(F.filter("rules", lambda r: F.startswith("path", r["path"])), F.lit(0))
    ruled = parsed.join(broadcast_ids(by_host, 100_000), "host", "left").select("page_id", "host", "path", fitting.alias("r")).select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"), F.col("r.verdict").alias("ruling"))

    votes = ruled.where("ruling is not null").groupBy(F.col("ruling").alias("kind"), "host").agg(F.count("*").alias("pages"))
    totals = votes.groupBy("kind").agg(F.sum("pages").alias("all"))  # two rows
    seeds = stored(votes.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("pages") / F.col("all")).alias("rank")), "seeds")

    ends = [host_and_path(F.col(c))[0].alias(name) for c, name in (("from_url", "from"), ("to_url", "to"))]
    between = stored(
        links.select(*ends).where("`from` != '' and `to` != '' and `from` != `to`").groupBy("from", "to").agg(
            F.count("*").alias("links")), "host-links")
    both = between.withColumn("kind", F.lit("allow")).union(
        between.select(F.col("to"), F.col("from"), "links", F.lit("block")))
    out = both.groupBy("kind", "from").agg(F.sum("links").alias("out"))
    edges = stored(both.join(out, ["kind", "from"]).select("kind", "from", "to", (F.col("links") / F.col("out")).alias("share")), "edges")

    ranks = spread_ranks(edges, seeds, tolerance, damping)
    trust, distrust = (F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)).alias(name)
                       for kind, name in (("allow", "trust"), ("block", "distrust")))
    distrusted = stored(
        ranks.groupBy("host").agg(trust, distrust).where(F.col("distrust") > F.col("trust") * (1 + tolerance)).select(
            "host", F.lit("block").alias("company")),
        "distrusted")
    return ruled.join(broadcast_ids(distrusted, 500_000), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruling", "company", F.lit("allow")).alias("verdict"))
