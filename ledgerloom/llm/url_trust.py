"""Filter urls by rules and, where no rule fits, by how their host is linked.

Trust starts at hosts that the rules mostly allow and follows links (personalised PageRank). Distrust
starts at hosts that they mostly block and follows links backwards, to those that link there. A
host with more distrust than trust is blocked. Spark SQL only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..sources.workspace import materialise

#: Host (with its subdomains) and path prefix, and what happens to urls beneath.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
#: Share of a host's score that follows its links.
DAMPING = 0.85
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case;
    empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; else null."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and their number ``n``."""
    urls = F.explode(F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?\s*(?:[a-z]+:)?(//[^"'>\s]+)"""), F.lit(1)))
    return (pages.select(host_of(F.col("url")).alias("source"), urls.alias("link"))
            .select("source", host_of(F.concat(F.lit(":"), "link")).alias("target"))
            .where("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))


def spread_scores(links: DataFrame, seeds: DataFrame, change: float = 1e-4, damping: float = DAMPING) -> DataFrame:
    """Trust and distrust of hosts, spread until four more steps change no host by more than
    ``change`` times what a seed gets by itself.

    ``links`` are host edges (``source``, ``target``, ``n``), ``seeds`` have ``host``, ``kind``
    (``trust`` or ``distrust``) and ``start``, their share of the restarts. Returns ``host``,
    ``kind`` and ``score`` for all hosts that a score reaches."""
    walks = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "n").unionByName(
        links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "n"))
    out = walks.groupBy("kind", "host").agg(F.sum("n").alias("all"))
    walks = materialise(walks.join(out, ["kind", "host"]).select("kind", "host", "next", (F.col("n") / F.col("all")).alias("share")),
                        "host-walks")
    restart = seeds.select("kind", "host", ((1 - damping) * F.col("start")).alias("score"))
    unit = restart.groupBy("kind").agg(F.max("score").alias("unit"))
    scores, moving = restart, 1.0
    while moving > change:
        before = scores
        for _ in range(4):
            moved = scores.join(walks, ["kind", "host"]).select("kind", F.col("next").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"))
            scores = moved.unionByName(restart).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = materialise(scores, "host-scores")  # a short plan, and a short way back after a lost executor
        steps = (scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("kind", "host").agg(F.sum("score").alias("moved")))
        moving = steps.join(unit, "kind").agg(F.coalesce(F.max(F.abs("moved") / F.col("unit")), F.lit(0.0))).first()[0]
    return scores


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, tolerance: float = 1.0,
               least: float = 0.01) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, else null),
    ``verdict`` (``allow`` or ``block``), ``trust`` and ``distrust`` of the host. Seeds are the
    hosts with rules of one verdict on more than half of their pages. Without a rule
    a host is blocked when its distrust exceeds ``tolerance`` times its trust and is at least ``least``
    times what a blocked seed gets by itself, so far weaker links than that don't count. A url without a
    host, and a host that no score reaches, is allowed. ``rules`` is a short list kept by hand;
    each becomes an expression.
    """
    url = F.col("url")
    placed = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = placed.withColumn("r", matching_rule(F.col("host"), F.col("path"), rules))
    fitted = ruled.where("host != ''").groupBy("host").agg(
        *(F.avg((F.coalesce("r.verdict", F.lit("")) == v).cast("int")).alias(v) for v in ("allow", "block")))
    seeds = materialise(fitted.select("host", F.when(F.col("allow") > 0.5, "trust").when(
        F.col("block") > 0.5, "distrust").alias("kind")).where("kind is not null"), "host-seeds")
    total = seeds.groupBy("kind").agg(F.count(F.lit(1)).alias("hosts"))
    seeds = materialise(seeds.join(total, "kind").select("host", "kind", (1 / F.col("hosts")).alias("start")), "host-seeds")
    scores = spread_scores(materialise(host_links(pages), "host-links"), seeds)
    hosts = materialise(scores.groupBy("host").agg(
        *(F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("score"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust"))),
        "hosts")
    blocked = seeds.where("kind = 'distrust'").agg(F.coalesce(F.max("start"), F.lit(0.0))).first()[0]
    bad = F.coalesce((F.col("distrust") > tolerance * F.col("trust")) & (F.col("distrust") >= least * (1 - DAMPING) * blocked), F.lit(False))
    return ruled.join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("r.rule").alias("rule"),
        F.coalesce("r.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the whole ``pages`` table."""
    return judge_urls(read_table(spark, root, "pages"))
