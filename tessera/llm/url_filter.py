"""URL verdicts from rules and from trust spread over links between hosts.

Pages that a rule fits take the rule's verdict. For the rest, trust flows from
hosts with allowed pages along links, and distrust flows from hosts with
blocked pages against them (a host that links to bad hosts is suspect). Both
are personalised PageRanks over links and domains, in which ruled pages end a
walk; a host whose distrust outweighs its trust by a threshold is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.lineage import checkpointed
from tessera.llm.urls import host_and_path, small_letters

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""
DAMPING = 0.85
ROUNDS = 10
BLOCK_FROM = 0.5
#: A host's place in a domain says less about it than a link does.
DOMAIN_LINKS = 0.5
#: Names such as co.uk and com.au, under which anyone can register a domain.
SHARED_NAME = r"^(ac|co|com|edu|gob|gov|go|gouv|ltd|me|mil|ne|net|nom|or|org|plc|sch)[.][a-z]{2}$"
#: No host has a longer name.
HOST_CHARS = 253


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith("." + self.host)) & F.col("path").startswith(self.path)


def longest_rule(rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, else NULL; for rule lists that fit into one expression."""
    by_length = sorted(rules, key=lambda r: (-len(r.name), r.name))
    none = F.lit(None).cast("string")
    names = [F.when(r.fits(), F.lit(r.name)) for r in by_length]
    verdicts = [F.when(r.fits(), F.lit(r.verdict)) for r in by_length]
    return F.coalesce(*names, none), F.coalesce(*verdicts, none)


def host_edges(pages: DataFrame, hosts: DataFrame, shared: Sequence[str] = ()) -> DataFrame:
    """``source``, ``target`` and weight (``links``) of the edges between different hosts.

    Edges are links in the pages, each page counting once per host it links to, and steps between a host and every
    domain above it, both ways. Linked hosts and domains take part without pages of their own, so the hosts of one
    domain are joined through it. A top-level name such as ``com`` joins nothing, as its hosts have nothing in common; nor do
    names such as ``co.uk`` and those in ``shared``, for hosting services that give each customer a name below their own.
    """
    linked = pages.select(
        F.col("host").alias("source"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("target")
    ).select("source", small_letters(F.col("target")).alias("target")).filter(f"source <> target and length(target) <= {HOST_CHARS}")
    linked = linked.groupBy("source", "target").agg(F.count("*").cast("double").alias("links"))
    names = hosts.select("host").unionAll(linked.select("target")).distinct().filter(f"length(host) <= {HOST_CHARS}")
    labels = F.split(F.regexp_replace("host", ":[0-9]*$", ""), r"\.")
    levels = names.filter(~F.col("host").rlike(r"^[0-9.]+(:[0-9]*)?$")).withColumn("labels", labels).withColumn(
        "levels", F.expr("transform(sequence(1, size(labels)), k -> if(k = 1, host, array_join(slice(labels, k, size(labels)), '.')))")
    )
    steps = levels.filter("size(labels) > 2").select(
        F.explode(F.expr("transform(sequence(1, size(labels) - 2), k -> struct(levels[k - 1] as low, levels[k] as high))")).alias("step")
    ).select("step.low", "step.high").filter(~F.col("high").rlike(SHARED_NAME) & ~F.col("high").isin(*shared)).distinct()
    up = steps.select(F.col("low").alias("source"), F.col("high").alias("target"), F.lit(DOMAIN_LINKS).alias("links"))
    down = steps.select(F.col("high").alias("source"), F.col("low").alias("target"), F.lit(DOMAIN_LINKS).alias("links"))
    return linked.unionAll(up).unionAll(down).groupBy("source", "target").agg(F.sum("links").alias("links"))


def spread(hosts: DataFrame, edges: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of every host in ``hosts`` or ``edges``, from the seeds ``good`` and ``bad``.

    A host's distrust is the chance that a walk along links, which goes on with chance ``damping`` at each step, ends at
    a blocked page; its trust is the same against the links for allowed pages. Both are averages over the host's
    own links, so they do not shrink when more hosts link to the same one. Each round is one join and one sum over host
    edges; its result is checkpointed, so a lost executor costs a round.
    """
    sent = edges.join(edges.groupBy("source").agg(F.sum("links").alias("out")), "source")
    both_ways = sent.join(edges.groupBy("target").agg(F.sum("links").alias("in")), "target").select(
        "source", "target", (F.col("links") / F.col("in")).alias("forth"), (F.col("links") / F.col("out")).alias("back")
    )
    flows = checkpointed(
        both_ways.select(F.col("source").alias("host"), F.col("target").alias("to"), "forth", F.lit(0.0).alias("back"))
        .unionAll(both_ways.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("forth"), "back"))
        .groupBy("host", "to").agg(F.sum("forth").alias("forth"), F.sum("back").alias("back"))
    )
    none = F.lit(0.0)
    nodes = checkpointed(
        hosts.select("host", "good", "bad").unionAll(flows.select("host", none.alias("good"), none.alias("bad")))
        .groupBy("host").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    )
    ranks = nodes.select("host", F.col("good").alias("trust"), F.col("bad").alias("distrust"))
    passed_on = damping * (1 - F.col("good") - F.col("bad"))
    for _ in range(rounds):
        received = flows.join(ranks, "host").groupBy(F.col("to").alias("host")).agg(
            F.sum(F.col("trust") * F.col("forth")).alias("trust"), F.sum(F.col("distrust") * F.col("back")).alias("distrust")
        )
        ranks = checkpointed(
            nodes.join(received, "host", "left").select(
                "host",
                (F.col("good") + passed_on * F.coalesce("trust", none)).alias("trust"),
                (F.col("bad") + passed_on * F.coalesce("distrust", none)).alias("distrust"),
            )
        )
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", block_from: float = BLOCK_FROM, shared: Sequence[str] = ()) -> DataFrame:
    """Per page: id, ``host``, ``path``, the ``rule`` that decides (else NULL), ``trust`` and ``distrust`` of its host,
    and ``verdict``: the rule's, else block where distrust exceeds trust by ``block_from``, else allow.

    Seeds are each host's share of pages that rules allow or block. Hosts below a name in ``shared`` are not related by it. A URL that is NULL or has no :// has an empty host
    and path and is allowed. Rows that repeat each get their row; an empty table gives none.
    """
    host, path = host_and_path("url")
    read = pages.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"), F.col(f"`{html_col}`").alias("html")
    ).withColumns({"host": host, "path": path})
    rule, verdict = longest_rule(rules)
    judged = read.select("id", "host", "path", rule.alias("rule"), verdict.alias("ruled"))
    hosts = checkpointed(
        judged.filter("host <> ''").groupBy("host").agg(
            F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("good"),
            F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("bad"),
        )
    )
    edges = checkpointed(host_edges(read.filter("host <> ''"), hosts, shared))
    ranks = spread(hosts, edges)
    suspect = F.coalesce(F.col("distrust") - F.col("trust") >= block_from, F.lit(False))
    return judged.join(ranks, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("ruled", F.when(suspect, F.lit("block")).otherwise(F.lit("allow"))).alias("verdict"), "trust", "distrust",
    )
