"""URL filtering with explicit allow/block rules, falling back to host reputation if none matches.

Trust propagates from trusted hosts along outlinks (TrustRank: Gyöngyi, Garcia-Molina and Pedersen,
VLDB 2004). Distrust propagates from blocked hosts back along inlinks (Anti-TrustRank: Krishnan and
Raj, AIRWeb 2006). The implementation uses only built-in DataFrame functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.net/en/``."""
        return self.host + self.path


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(pattern: str) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), pattern, 1)


def _extract_host() -> Column:
    return _lower_ascii(_extract_url_part("://([^/?#]*)"))


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path`` and longest matching ``rule``.

    ``rule`` and its ``verdict`` are null if no rule matches; block rules take precedence on ties.
    A URL that is null or lacks ``://`` has an empty host and path.
    """
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    best_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule string, verdict string>")
    )
    url_parts = pages.select(
        "page_id",
        _extract_host().alias("host"),
        _extract_url_part("://[^/?#]*([^?#]*)").alias("path"),
    )
    return url_parts.withColumn("winner", best_match).select(
        *url_parts.columns, "winner.*"
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Build the host link graph from the ``url`` and ``html`` columns.

    ``weight`` is the number of pages on ``source`` that link to ``target``. Same-host links and
    pages without a host or HTML are ignored.
    """
    linked_hosts = F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN), 1)
    targets = F.array_distinct(F.transform(linked_hosts, _lower_ascii))
    return (
        pages.select(
            _extract_host().alias("source"), F.explode(targets).alias("target")
        )
        .filter((F.col("source") != "") & (F.col("source") != F.col("target")))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def seed_hosts(rule_results: DataFrame, blocked_words: Sequence[str] = ()) -> DataFrame:
    """Derive seed hosts (``host`` and ``seed`` verdict) from the output of ``apply_rules``.

    A host is blocked if rules block most of its pages or a word in its name is in
    ``blocked_words``. Otherwise it is trusted if rules allow some of its pages and block none.
    """
    allow_count, block_count = (
        F.count_if(F.col("verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    blocklist = F.lit(list(blocked_words)).cast("array<string>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[^a-z]+"), blocklist)
    seed = F.when(has_blocked_word | (2 * block_count > F.count("*")), BLOCK)
    seed = seed.when((allow_count > 0) & (block_count == 0), ALLOW)
    return rule_results.groupBy("host").agg(seed.alias("seed")).dropna()


def _transition_weights(links: DataFrame) -> DataFrame:
    """Compute the ``share`` of a host's trust or distrust that each ``neighbour`` receives."""
    directions = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.col(src).alias("host"),
                F.col(dst).alias("neighbour"),
            )
            for kind, src, dst in [
                (ALLOW, "source", "target"),
                (BLOCK, "target", "source"),
            ]
        ]
    )
    valid_links = (
        links.select("source", "target", "weight").dropna().filter(F.col("weight") > 0)
    )
    edges = materialize(valid_links.select(F.inline(directions), "weight"))
    totals = materialize(
        edges.groupBy("kind", "host").agg(F.sum("weight").alias("total"))
    )
    share = (F.col("weight") / F.col("total")).alias("share")
    return edges.join(totals, ["kind", "host"]).select(
        "kind", "host", "neighbour", share
    )


def host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4
) -> DataFrame:
    """Return ``host``, ``seed``, ``trust`` and ``distrust`` for the seeds and all reachable hosts.

    Both scores are personalised PageRanks with unit mass per seed, so they do not shrink as the
    graph grows. Iteration continues until the L1 error over all hosts is at most ``tolerance``,
    regardless of the number of seeds. A host with conflicting seed verdicts is blocked.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")
    transitions = materialize(_transition_weights(links))
    seeds = materialize(seeds.groupBy("host").agg(F.max("seed").alias("seed")).dropna())

    rank, zero = F.col("rank"), F.lit(0.0)
    ranks = seeds.select(F.col("seed").alias("kind"), "host", F.lit(1.0).alias("rank"))
    restarts = ranks.select(
        "kind", "host", F.lit(1 - damping).alias("new"), zero.alias("old")
    )
    delta_metrics = [
        F.sum(F.when(F.col("kind") == kind, F.abs(rank - F.col("old")))).alias(kind)
        for kind in (ALLOW, BLOCK)
    ]
    error_bound = 0.0 if seeds.isEmpty() else math.inf
    while error_bound > tolerance:
        contributions = ranks.join(transitions, ["kind", "host"]).select(
            "kind", "neighbour", damping * rank * F.col("share"), zero
        )
        observation = Observation()
        ranks = materialize(
            restarts.union(contributions)
            .union(ranks.select("kind", "host", zero, rank))
            .groupBy("kind", "host")
            .agg(F.sum("new").alias("rank"), F.sum("old").alias("old"))
            .observe(observation, *delta_metrics)
        )
        # The L1 delta shrinks by the damping factor each iteration, so it bounds the remaining
        # error. The maximum per-host delta does not: many small deltas can add up one hop away.
        l1_delta = max(total or 0.0 for total in observation.get.values())
        # The error shrinks by the same factor, even if rounding keeps the measured delta high.
        error_bound = min(l1_delta * damping / (1 - damping), error_bound * damping)

    scores = [
        F.sum(F.when(F.col("kind") == kind, rank).otherwise(0.0)).alias(name)
        for kind, name in [(ALLOW, "trust"), (BLOCK, "distrust")]
    ]
    reputation = ranks.groupBy("host").agg(*scores).join(seeds, "host", "left")
    return materialize(reputation.select("host", "seed", "trust", "distrust"))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    blocked_words: Sequence[str] = (),
    links: DataFrame | None = None,
    seeds: DataFrame | None = None,
    min_distrust: float = 0.02,
    distrust_ratio: float = 2.0,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and reputation.

    The longest matching rule takes precedence. Otherwise a seed host uses its seed verdict, and any
    other host is blocked if its distrust is at least ``min_distrust`` and over ``distrust_ratio``
    times its trust. ``links`` and ``seeds`` default to the pages' ``host_links`` and ``seed_hosts``.

    Every row gets a verdict, including duplicates and null ids, and other columns are ignored.
    Hosts unreachable from any seed, such as the empty host of a null URL, are allowed.
    """
    rule_results = apply_rules(pages, rules)
    reputation = host_reputation(
        host_links(pages) if links is None else links,
        seed_hosts(rule_results, blocked_words) if seeds is None else seeds,
    )
    trust = F.zeroifnull("trust")
    distrust = F.zeroifnull("distrust")
    is_suspect = (distrust >= min_distrust) & (distrust > distrust_ratio * trust)
    verdict = F.coalesce("verdict", "seed", F.when(is_suspect, BLOCK).otherwise(ALLOW))
    return (
        rule_results.join(reputation, "host", "left")
        .withColumns({"verdict": verdict, "trust": trust, "distrust": distrust})
        .select(*rule_results.columns, "seed", "trust", "distrust")
    )
