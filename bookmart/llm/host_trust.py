"""Allow or block web pages: by rules on their address, and beyond the rules by the company their host keeps.

Hosts with allowed pages are trusted and hosts with blocked pages distrusted, each by the share of its pages that the
rules cover. Trust follows links, since good sites link to good ones; distrust runs against them, since a site that
links to bad ones is suspect. Both are personalised PageRanks over one graph of hosts: links between pages are counted
per pair of hosts, and every host is also tied to the domain it belongs to.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookmart.session import new_workspace

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Links to a named host; links within a site have none.
LINK = r"""(?i)\bhref\s*+=\s*+["']?+\s*+(?:https?:)?+//([^/?#"'\s<>]++)"""

DAMPING = 0.7
TOLERANCE = 0.01  # trust and distrust are exact to this share of a host whose pages are all ruled alike
THRESHOLD = 0.5  # a host is blocked if its distrust exceeds its trust by that much
EDGES_PER_SLICE = 100_000  # a host with more edges is spread over several keys
ROWS_PER_TASK = 1_000_000  # of the host graph, whose rows are short
ROUNDS_PER_TABLE = 5  # after so many rounds the scores are written, so that a lost executor costs no more than that
HOT_HOSTS = 1000  # a host with more than this fraction of all pages is joined by broadcast: at most so many exist


def _lower(host: Column) -> Column:
    return F.translate(host, UPPER, LOWER)


def _stored(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """The rows, written once and read again by as many tasks."""
    folder = new_workspace(rows.sparkSession, "hosts")
    (rows.coalesce(tasks) if tasks else rows).write.parquet(folder)
    found = rows.sparkSession.read.parquet(folder)
    return found.coalesce(tasks) if tasks else found


def _host(url: str) -> Column:
    return F.coalesce(_lower(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def match_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest rule, such as ``example.com/en/``, that covers the host and begins the path; null if none does."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _verdict(rules: dict[str, str], rule: Column) -> Column:
    out = F.lit(None).cast("string")
    for name, verdict in rules.items():
        out = F.when(rule == name, F.lit(verdict)).otherwise(out)
    return out


def host_edges(pages: DataFrame, hosts: DataFrame, url: str = "url", html: str = "html", family: float = 1.0) -> DataFrame:
    """(source, target, weight): how many pages of one host link to another, and ``family`` both ways between a host and its domain."""
    links = pages.select(_host(url).alias("source"), F.explode(F.array_distinct(F.transform(F.regexp_extract_all(html, F.lit(LINK), 1), _lower))).alias("target"))
    links = links.where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    domain = F.substring_index("host", ".", -2)
    ties = hosts.select("host", domain.alias("domain")).where("host != '' and host != domain")
    both = F.explode(F.array(F.struct(F.col("host").alias("source"), F.col("domain").alias("target")),
                             F.struct(F.col("domain").alias("source"), F.col("host").alias("target"))))
    ties = ties.select(both.alias("tie")).select("tie.*", F.lit(family).alias("weight"))
    return links.union(ties).groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _steps(edges: DataFrame) -> DataFrame:
    """(host, slice, to, slices, trust, distrust): the share of each score that moves along an edge, from either end.

    The edges of a host are dealt over slices of bounded size; ``slices`` tells how many its target has.
    """
    sent = edges.groupBy("source").agg(F.sum("weight").alias("sent"))
    received = edges.groupBy("target").agg(F.sum("weight").alias("received"))
    edges = edges.join(sent, "source").join(received, "target")
    nothing = F.lit(0.0)
    moves = F.explode(F.array(
        F.struct(F.col("source").alias("host"), F.col("target").alias("to"), (F.col("weight") / F.col("sent")).alias("trust"), nothing.alias("distrust")),
        F.struct(F.col("target").alias("host"), F.col("source").alias("to"), nothing.alias("trust"), (F.col("weight") / F.col("received")).alias("distrust"))))
    moves = edges.select(moves.alias("move")).select("move.*").groupBy("host", "to").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    slices = moves.groupBy("host").agg(F.ceil(F.count("*") / EDGES_PER_SLICE).cast("int").alias("slices"))
    own = slices.withColumnRenamed("slices", "own")
    return moves.join(own, "host").join(slices.withColumnRenamed("host", "to"), "to").select(
        "host", F.pmod(F.xxhash64("to"), F.col("own")).cast("int").alias("slice"), "to", "slices", "trust", "distrust")


def spread(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) after trust has followed the edges and distrust has run against them.

    ``seeds`` has the same columns, with shares from 0 to 1. What a seed passes on shrinks by ``damping`` per edge, so
    after log(tolerance) / log(damping) rounds the rest is below the tolerance. A host alone keeps its own shares.
    """
    tasks = 1 + edges.count() // ROWS_PER_TASK
    steps = _stored(_steps(edges), tasks)
    slices = steps.select(F.col("to").alias("host"), "slices").distinct()
    seeds = _stored(seeds.where("trust > 0 or distrust > 0").join(slices, "host", "left").select(
        "host", F.coalesce("slices", F.lit(1)).alias("slices"), "trust", "distrust"), tasks)
    scores = seeds
    for number in range(1, 1 + math.ceil(math.log(tolerance) / math.log(damping))):
        sliced = scores.select("host", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("trust").alias("t"), F.col("distrust").alias("d"))
        moved = steps.join(sliced, ["host", "slice"]).select(
            F.col("to").alias("host"), "slices", (damping * F.col("trust") * F.col("t")).alias("trust"), (damping * F.col("distrust") * F.col("d")).alias("distrust"))
        scores = seeds.union(moved).groupBy("host", "slices").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")).coalesce(tasks)
        if number % ROUNDS_PER_TABLE == 0:
            scores = _stored(scores, tasks)
    return scores.drop("slices")


def judge_pages(pages: DataFrame, rules: dict[str, str], url: str = "url", html: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """Every page's (page_id, host, path, rule, verdict): 'allow' or 'block', by the longest rule that fits, else by its host.

    ``rules`` maps addresses such as ``example.com/en/`` to a verdict; a rule covers the host, its subdomains and all
    paths that begin like it. The list is written into the plan, so keep it to what people maintain by hand. A host
    whose distrust exceeds its trust by ``threshold`` is blocked; one of which nothing is known is allowed.

    A null url, or one without ``://``, has an empty host and path and is allowed. Pages without html count without
    links. Repeated rows each get a result; an empty table gives an empty one. Only the three columns named are read.
    """
    pages = pages.select("page_id", F.col(url).alias("url"), F.col(html).alias("html"))
    path = F.coalesce(F.regexp_extract("url", ADDRESS, 2), F.lit(""))
    placed = pages.select("page_id", _host("url").alias("host"), path.alias("path"))
    placed = placed.withColumn("rule", match_rule(rules, F.col("host"), F.col("path")))
    verdict = _verdict(rules, F.col("rule"))
    hosts = _stored(placed.groupBy("host").agg(F.count("*").alias("pages"), F.avg((F.coalesce(verdict, F.lit("")) == "allow").cast("double")).alias("trust"),
                                               F.avg((F.coalesce(verdict, F.lit("")) == "block").cast("double")).alias("distrust")))
    total, rows = hosts.agg(F.sum("pages"), F.count("*")).first()
    hosts = hosts.coalesce(1 + rows // ROWS_PER_TASK)
    scores = spread(hosts.select("host", "trust", "distrust"), _stored(host_edges(pages, hosts)))
    blocked = _stored(hosts.select("host", "pages").join(scores, "host").where(F.col("distrust") - F.col("trust") >= threshold).select("host"), 1 + rows // ROWS_PER_TASK)
    busy = hosts.where(F.col("pages") > (total or 0) / HOT_HOSTS).select("host", F.lit(True).alias("busy"))
    placed = placed.join(F.broadcast(busy), "host", "left")
    bad = blocked.select("host", F.lit("block").alias("by_host"))
    judged = placed.where("busy").join(F.broadcast(bad.join(busy, "host", "left_semi")), "host", "left").unionByName(
        placed.where("busy is null").join(bad, "host", "left"))
    return judged.select("page_id", "host", "path", "rule", F.coalesce(verdict, "by_host", F.lit("allow")).alias("verdict"))
