"""Find exact Jaccard edges within neighbourhoods of similar sets, without an all-pairs comparison.

A neighbourhood's *core* is the shingles present in more than half of its sets. A set's
*differences* are its symmetric difference with the core. Given a threshold t and the number of core
shingles missing from a set, ``lacked(x)``, define the set's contribution to the required overlap::

    need(x) = lacked(x) + t * size(x) / (1 + t) - size(core) / 2

Then x and y meet the threshold if and only if they share at least ``need(x) + need(y)``
differences. Pairs for which that sum is not positive are all connected through the *hub*, the set
with the minimum ``need``, so a group of near-duplicates requires only one edge per member. Any
other pair must share a difference, and is found by prefix filtering (Xiao et al., WWW 2008) on
differences instead of shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.relational import top_n_per_group
from skyledger.sources.scratch import run_with_row_count, materialize
from skyledger.spatial.components import with_component

_PIVOT_GROWTH = 16
# Filter tolerance, so that rounding errors cannot drop a pair exactly at the threshold.
_SLACK = 1e-6


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: float
) -> Column:
    return overlap / (size + other_size - overlap) >= threshold


def _build_core_sets(sets: DataFrame) -> DataFrame:
    """Compute each neighbourhood's ``core``, which is smaller than twice its mean set size."""
    set_counts = materialize(
        sets.groupBy("neighbourhood").agg(F.count("*").alias("sets"))
    )
    return (
        sets.select("neighbourhood", F.explode("shingles").alias("shingle"))
        .groupBy("neighbourhood", "shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
        .join(set_counts, "neighbourhood")
        .filter(2 * F.col("holders") > F.col("sets"))
        .groupBy("neighbourhood")
        .agg(F.collect_list("shingle").alias("core"))
    )


def _diff_against_core(sets: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's ``differences``, ``need``, and present and missing core shingle counts."""
    core = F.coalesce("core", F.array())
    size = F.size("shingles")
    n_missing = F.size("lacked")
    return (
        sets.join(materialize(_build_core_sets(sets)), "neighbourhood", "left")
        .withColumn("lacked", F.array_except(core, "shingles"))
        .select(
            "neighbourhood",
            "node",
            size.alias("size"),
            (F.size(core) - n_missing).alias("held"),
            n_missing.alias("lacked"),
            (n_missing + threshold * size / (1 + threshold) - F.size(core) / 2).alias(
                "need"
            ),
            F.concat("lacked", F.array_except("shingles", core)).alias("differences"),
        )
    )


def _with_group(core_diffs: DataFrame, hubs: DataFrame, threshold: float) -> DataFrame:
    """Add ``group``: the hub's node if core overlap alone meets the threshold, else ``node``."""
    min_overlap = F.col("held") - F.col("hub.lacked")
    matches_hub = _meets_threshold(
        min_overlap, F.col("size"), F.col("hub.size"), threshold
    )
    group = F.when(matches_hub, F.col("hub.node")).otherwise(F.col("node"))
    return core_diffs.join(hubs, "neighbourhood").withColumn("group", group)


def _difference_buckets(
    core_diffs: DataFrame, grouped: DataFrame, threshold: float
) -> DataFrame:
    """Apply prefix filtering: emit a ``key`` per difference that could be a pair's rarest match.

    ``spare`` is the maximum partner ``need`` that this and the more frequent differences can meet.
    """
    # The hub's group can only grow by adding outside sets, so skip neighbourhoods that have none.
    outside_hub_group = F.col("group") != F.col("hub.node")
    unresolved = materialize(
        grouped.filter(outside_hub_group)
        .groupBy("neighbourhood", "hub")
        .agg(F.min("need").alias("outsider_need"))
    )
    partner_need = F.when(outside_hub_group, F.col("hub.need")).otherwise(
        F.col("outsider_need")
    )
    # Any match requires an overlap of at least threshold * size, regardless of the partner.
    size_bound = threshold * F.col("size") - F.col("held") - F.col("need")
    keys = F.transform(
        "differences", lambda shingle: F.xxhash64("neighbourhood", shingle)
    )
    keyed = _with_group(core_diffs, unresolved, threshold).select(
        "node",
        "group",
        "need",
        F.greatest(partner_need, size_bound).alias("least_spare"),
        F.explode(keys).alias("key"),
    )
    shared_keys = materialize(keyed.groupBy("key").count().filter(F.col("count") > 1))
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "key")
    return (
        keyed.join(shared_keys, "key")
        .withColumn(
            "spare", F.row_number().over(frequency_window) - F.col("need") + _SLACK
        )
        .filter(F.col("spare") >= F.col("least_spare"))
        .select("key", "node", "group", "need", "spare")
    )


def _find_unresolved_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the members that could still match another group in their bucket, and their count."""
    members, count = run_with_row_count(materialize, members)
    if not count:
        return members, count
    bucket_stats = members.groupBy("key").agg(
        (F.min("group") < F.max("group")).alias("is_mixed"),
        F.min("need").alias("least_need"),
        F.max("spare").alias("most_spare"),
    )
    candidates = members.join(
        materialize(bucket_stats.filter("is_mixed")), "key"
    ).filter(
        (F.col("spare") >= F.col("least_need")) & (F.col("need") <= F.col("most_spare"))
    )
    return run_with_row_count(materialize, candidates.select(*members.columns))


def _pivot_links(
    members: DataFrame, pivots: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Compare pivots with other bucket members and return verified edges between their groups."""
    is_candidate_pair = (
        (F.struct("spare", "node") < F.struct("pivot.spare", "pivot.node"))
        & (F.col("group") != F.col("pivot.group"))
        & (F.col("spare") >= F.col("pivot.need"))
        & (F.col("need") <= F.col("pivot.spare"))
    )
    shingles = sets.select("node", "shingles")
    overlap = F.size(F.array_intersect("left", "right"))
    return (
        members.join(pivots.select("key", F.struct("*").alias("pivot")), "key")
        .filter(is_candidate_pair)
        .select("node", "pivot.node", "group", "pivot.group")
        .toDF("node", "pivot", "a", "b")
        .distinct()
        .join(shingles.toDF("node", "left"), "node")
        .join(shingles.toDF("pivot", "right"), "pivot")
        .filter(_meets_threshold(overlap, F.size("left"), F.size("right"), threshold))
        .select("a", "b")
    )


def jaccard_links(sets: DataFrame, threshold: float) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connectivity as all pairs at or above ``threshold``.

    ``sets`` must have one row per ``node``, with its ``neighbourhood`` and a non-empty array of
    distinct ``shingles``. Only nodes in the same neighbourhood are linked.

    Each iteration compares a few pivots per bucket with the members outside their group, then
    removes those pivots. A bucket is resolved once its members share a group or cannot reach the
    required overlap. Later iterations use more pivots, and there is no cap on comparisons.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    core_diffs = materialize(_diff_against_core(sets, threshold))
    hub_agg = F.min(F.struct("need", "node", "size", "lacked")).alias("hub")
    hubs = materialize(core_diffs.groupBy("neighbourhood").agg(hub_agg))
    # Materialize because Spark does not split a skewed join key if an aggregation on it follows.
    grouped = materialize(_with_group(core_diffs.drop("differences"), hubs, threshold))
    edges = grouped.select("node", "group").toDF("a", "b")
    members, remaining = _find_unresolved_members(
        _difference_buckets(core_diffs, grouped, threshold)
    )
    pivot_count = _PIVOT_GROWTH
    while remaining:
        pivot_order = [F.desc("spare"), F.desc("node")]
        pivots = materialize(
            top_n_per_group(members, ["key"], pivot_order, pivot_count)
        )
        new_edges = materialize(_pivot_links(members, pivots, sets, threshold))
        edges = edges.union(new_edges)
        members, remaining = _find_unresolved_members(
            members.join(pivots, ["key", "node"], "left_anti")
        )
        if remaining:
            merged = with_component(members, "group", new_edges).withColumn(
                "group", F.col("component")
            )
            members, remaining = _find_unresolved_members(merged.drop("component"))
        pivot_count *= _PIVOT_GROWTH
    return edges
