"""Allowing and blocking urls by rules, and by trust that spreads over links where none fits.

Hosts with pages that rules allow are trusted seeds, hosts with blocked pages distrusted ones.
Trust flows along links, as a trusted host links to good ones. Distrust flows against them: who
links to bad hosts is bad company. Both are personalised PageRanks over host edges, computed
together. A host is blocked when it has more distrust than trust.

Hosts are also linked with the host above them (``blog.a.org`` and ``a.org``) where that has pages.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunegraph.session import written

_LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
#: PageRank steps between tables written to cut the plan, after which the last step's gain is looked at.
_STEPS = 5


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, and paths that start alike."""

    verdict: str
    host: str
    path: str


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to a slash, ``?`` or ``#``; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fit = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        fit = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fit)
    return fit


def host_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """from, to, n: links between different hosts."""
    links = pages.select(host_of(F.col(url_col)).alias("from"),
                         F.explode(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), 1)).alias("link")) \
        .select("from", host_of(F.concat(F.lit(":"), F.regexp_replace("link", "^[^/]*:", ""))).alias("to"))
    hosts = pages.select(host_of(F.col(url_col)).alias("from")).distinct()
    above = hosts.withColumn("to", F.regexp_replace("from", r"^[^.]*\.", "")).join(hosts.toDF("to"), "to", "left_semi")
    sites = above.select(F.explode(F.array(F.struct("from", "to"), F.struct(F.col("to").alias("from"), F.col("from").alias("to"))))
                         .alias("e")).select("e.*")
    return links.unionByName(sites).filter("from != to and from != '' and to != ''").groupBy("from", "to") \
        .agg(F.count("to").alias("n"))


def host_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.7, error: float = 0.01) -> DataFrame:
    """host, trust, distrust; ``seeds`` has host, trust and distrust.

    Steps are repeated until one adds less than the share ``error`` to every host's score. A host that
    was only just reached gets all of its score at once, so any number of links is followed.
    """
    ways = F.array(F.struct(F.lit("trust").alias("kind"), F.col("from").alias("at"), F.col("to"), F.col("n")),
                   F.struct(F.lit("distrust").alias("kind"), F.col("to").alias("at"), F.col("from").alias("to"), F.col("n")))
    ways = written(edges.select(F.explode(ways).alias("e")).select("e.*"), "host-edges")
    out = ways.groupBy("kind", "at").agg(F.sum("n").alias("all"))
    ways = written(ways.join(out, ["kind", "at"]).select("kind", "at", "to", (F.col("n") / F.col("all")).alias("part")), "host-parts")
    start = written(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                                 .alias("kind", "score")).filter("score > 0"), "host-seeds")
    # gain is what the last step added, and all that the next one passes on
    first = (1 - damping) * F.col("score")
    score, most = start.select("host", "kind", first.alias("score"), first.alias("gain")), 1.0
    while most > error:
        for _ in range(_STEPS):
            moved = score.select(F.col("host").alias("at"), "kind", "gain").filter("gain > 0").join(ways, ["kind", "at"]) \
                .select(F.col("to").alias("host"), "kind", F.lit(0.0).alias("score"), (damping * F.col("gain") * F.col("part")).alias("gain"))
            score = moved.unionByName(score.withColumn("gain", F.lit(0.0))).groupBy("host", "kind") \
                .agg((F.sum("score") + F.sum("gain")).alias("score"), F.sum("gain").alias("gain"))
        score = written(score, "host-scores")
        most = score.agg(F.max(F.try_divide("gain", "score"))).first()[0] or 0.0
    return score.groupBy("host").agg(*(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k)
                                       for k in ("trust", "distrust")))


def judged(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
           html_col: str = "html") -> DataFrame:
    """id, host, path, rule (null where none fits), verdict, trust and distrust of every page.

    ``rules`` is a short policy; it becomes part of the query. A url that is null or has no
    ``://`` has an empty host and path, fits no rule and is allowed, as is a host nobody knows.
    """
    seen = pages.select(F.col(id_col), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    seen = seen.withColumn("fit", matched(rules, F.col("host"), F.col("path")))
    share = [F.avg((F.coalesce("fit.verdict", F.lit("")) == v).cast("double")).alias(k)
             for v, k in (("allow", "trust"), ("block", "distrust"))]
    known = host_trust(host_edges(pages, url_col, html_col), seen.filter("host != ''").groupBy("host").agg(*share))
    nothing = F.lit(0.0)
    return seen.join(known, "host", "left") \
        .withColumns({"trust": F.coalesce("trust", nothing), "distrust": F.coalesce("distrust", nothing)}) \
        .select(id_col, "host", "path", F.col("fit.rule").alias("rule"),
                F.coalesce("fit.verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
                "trust", "distrust")
