"""Judging pages by URL rules and by trust that spreads over the links between hosts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from librarium.llm.storage import broadcast_if_small
from librarium.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of an absolute or protocol-relative link in a page.
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/"'?#\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null when none does.

    A rule ``(verdict, "host/path")`` fits its host and all subdomains when the
    path starts with the rule's.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: (len(r[1]), r[1].index("/"), r[1])):
        of, _, start = text.partition("/")
        fits = ((host == of) | host.endswith(f".{of}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """``src, dst, weight`` between hosts from ``host, html``.

    An edge counts the links from one host's pages to another host.  A host and
    the domain it belongs to (down to two labels) vouch for each other with one
    more, so that hosts nobody links to are reached too.
    """
    links = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("to"))
    links = links.select(F.col("host").alias("src"), F.translate("to", UPPER, LOWER).alias("dst"))
    linked = links.groupBy("src", "dst").agg(F.count("*").cast("double").alias("weight"))
    labels = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                        lambda i: F.struct(F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("src"),
                                           F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("dst")))
    up = pages.select("host").distinct().filter(F.size(labels) > 2).select(F.inline(tails)).filter(
        F.col("dst").contains(".")).distinct().withColumn("weight", F.lit(1.0))
    both = linked.union(up).union(up.select("dst", "src", "weight"))
    return both.filter("src != '' and dst != '' and src != dst").groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"))


def spread_trust(edges: DataFrame, seeds: DataFrame, damping: float = 0.7, rounds: int = 12) -> DataFrame:
    """``host, trust, distrust`` of every host that either reaches.

    Both are personalised PageRanks: trust starts at ``seeds.trusted`` and
    follows the edges; distrust starts at ``seeds.blocked`` and follows them
    backwards, to the hosts that link there.  The two graphs run as one table,
    told apart by ``kind``.  After ``rounds`` steps at most ``damping ** rounds``
    of the mass is still to be placed.
    """
    forward = edges.withColumn("kind", F.lit("trust"))
    back = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight", F.lit("distrust").alias("kind"))
    graph = forward.unionByName(back)
    out = graph.groupBy("kind", "src").agg(F.sum("weight").alias("all"))
    graph = materialize(graph.join(out, ["kind", "src"]).select("kind", "src", "dst", (F.col("weight") / F.col("all")).alias("share")))
    start = materialize(seeds.select("host", F.inline(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("trusted").cast("double").alias("mass")),
        F.struct(F.lit("distrust").alias("kind"), F.col("blocked").cast("double").alias("mass"))))).filter("mass > 0"))
    everyone = start.agg(F.sum("mass")).first()[0] or 1.0
    start = materialize(start.withColumn("mass", F.col("mass") / everyone))
    rank, edges_side = start, broadcast_if_small(graph)
    for step in range(1, rounds + 1):
        moved = rank.withColumnRenamed("host", "src").join(edges_side, ["kind", "src"]).select(
            "kind", F.col("dst").alias("host"), (F.col("mass") * F.col("share") * damping).alias("mass"))
        rank = start.withColumn("mass", F.col("mass") * (1 - damping)).unionByName(moved).groupBy("kind", "host").agg(
            F.sum("mass").alias("mass"))
        if step % 4 == 0:
            rank = materialize(rank)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("mass")).otherwise(0.0)).alias(kind)
    return materialize(rank.groupBy("host").agg(of("trust"), of("distrust")))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` of every page (``page_id, url, html``).

    The longest fitting rule decides.  Pages without one are judged by their
    host: it is blocked when more than ``threshold`` of the trust and distrust
    that reach it is distrust, and allowed otherwise or when neither does.
    Seeds are the pages that rules allow or block.  Pages without a host, or
    with a null ``url`` or ``html``, are kept and judged alike.
    """
    url = F.col("url")
    known = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "html")
    rule, verdict = match_rule(F.col("host"), F.col("path"), rules)
    ruled = known.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("verdict"))
    count = lambda said: F.count(F.when(F.col("verdict") == said, 1))
    seeds = ruled.groupBy("host").agg(count("allow").alias("trusted"), count("block").alias("blocked"))
    scores = broadcast_if_small(spread_trust(host_edges(known), seeds.filter("host != ''")))
    trust, distrust = (F.coalesce(F.col(name), F.lit(0.0)) for name in ("trust", "distrust"))
    by_host = F.when(distrust > threshold * (trust + distrust), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
