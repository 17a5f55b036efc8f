"""Tests for URL rules, and trust propagation against an exact solution. All hosts are fictional."""

from __future__ import annotations

import random

import numpy as np
import pytest

from skyledger.llm import queries
from skyledger.llm.queries import URL_RULES
from skyledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    host_links,
    host_reputation,
    judge_urls,
)
from tests.llm.support import (
    get_executed_plan,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_tuples


def _make_pages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


def _make_links_html(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/x">' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?x=/",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
        ),
        ("https://example.net/EN/1#top", "example.net", "/EN/1", "net/", BLOCK),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (
            "http://example.com/de/://org/",
            "example.com",
            "/de/://org/",
            "example.com/de/",
            BLOCK,
        ),
        ("http://É.org/fr/", "É.org", "/fr/", "org/fr/", ALLOW),
        ("http://example.net?to=/en/", "example.net", "", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("http://planet/", "planet", "/", None, None),
        ("example.net/x", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = apply_rules(
        _make_pages_df(spark, [(1, case[0], None) for case in cases]), URL_RULES
    )
    assert collect_tuples(result_df) == [(1, *case[1:]) for case in cases]
    with pytest.raises(ValueError):
        Rule("maybe", "net")


def test_host_links_count_linking_pages_and_exclude_self_links(spark):
    html = """<A class=x HREF='//B.test/1'><a href="/own"><a href=http://c.test><img src=//d>"""
    pages = [
        (1, "http://a.test/", html + _make_links_html("b.test", "a.test")),
        (2, "http://a.test/2", _make_links_html("b.test") + "<a " * 50_000),
        (3, None, _make_links_html("b.test")),
        (4, "http://b.test/", None),
    ]
    links_df = host_links(_make_pages_df(spark, pages))
    assert_rows_equal(links_df, [("a.test", "b.test", 2), ("a.test", "c.test", 1)])
    assert "Python" not in get_executed_plan(links_df)


def test_reputation_matches_personalised_pagerank_in_both_directions(spark):
    rng = random.Random(4)
    num_hosts = 30
    damping = 0.4
    weights = np.zeros((num_hosts, num_hosts))
    for _ in range(90):
        weights[
            rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)])
        ] += 1
    links = [
        (f"h{src}", f"h{dst}", int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    seeds = [("h1", ALLOW), ("h2", ALLOW), ("h0", BLOCK), ("h0", ALLOW)]
    reputation_df = host_reputation(
        table(spark, "source string, target string, weight long", links),
        table(spark, "host string, seed string", seeds),
        damping,
        tolerance=1e-3,
    )
    ranks = np.zeros((2, num_hosts))
    for host, _, *scores in collect_tuples(reputation_df):
        ranks[:, int(host[1:])] = scores
    for rank, adjacency, seed_ids in zip(ranks, [weights, weights.T], [[1, 2], [0]]):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        restart = (1 - damping) * np.isin(np.arange(num_hosts), seed_ids)
        expected = np.linalg.solve(
            np.eye(num_hosts) - damping * transition_matrix.T, restart
        )
        assert np.abs(rank - expected).sum() <= 1e-3 * len(seed_ids)


def test_distrust_propagates_to_hosts_linking_to_blocked_hosts(spark):
    cases = [
        ("http://good.test/", _make_links_html("cited.test"), ALLOW),
        ("http://bad.test/", _make_links_html("victim.test"), BLOCK),
        ("http://feeder.test/", _make_links_html("bad.test"), BLOCK),
        ("http://far.test/", _make_links_html("feeder.test"), BLOCK),
        ("http://cited.test/", _make_links_html("bad.test"), ALLOW),
        ("http://victim.test/", "", ALLOW),
        ("http://victim.test/", "", ALLOW),
        ("http://my-casino.test/", None, BLOCK),
        ("http://my-casino.test/help/", None, ALLOW),
        ("http://occasino.test/", None, ALLOW),
        (None, None, ALLOW),
    ]
    rules = [
        Rule(ALLOW, "good.test"),
        Rule(BLOCK, "bad.test"),
        Rule(ALLOW, "test", "/help"),
    ]
    pages_df = _make_pages_df(
        spark, [(i or None, url, html) for i, (url, html, _) in enumerate(cases)]
    )
    verdicts_df = judge_urls(pages_df, rules, ["casino"]).select("page_id", "verdict")
    assert_rows_equal(
        verdicts_df, [(i or None, case[2]) for i, case in enumerate(cases)]
    )


def _run_url_filter(spark, hosts, links, blocked_hosts):
    verdicts_df = judge_urls(
        _make_pages_df(
            spark, [(i, f"http://{host}/", None) for i, host in enumerate(hosts)]
        ),
        [],
        links=table(spark, "source string, target string, weight long", links),
        seeds=table(
            spark, "host string, seed string", [(host, BLOCK) for host in blocked_hosts]
        ),
    )
    return zip(
        *collect_tuples(verdicts_df.orderBy("page_id").select("verdict", "distrust"))
    )


@pytest.mark.parametrize("unlinked_seeds", [0, 5000])
def test_unlinked_seeds_do_not_affect_verdicts(spark, unlinked_seeds):
    chain = [f"chain{i}" for i in range(12)]
    spokes = [f"fan{i}" for i in range(20)]
    links = [(source, target, 1) for source, target in zip(chain, ["bad", *chain])]
    links += [("hub", "worse", 1), *[(spoke, "hub", 1) for spoke in spokes]]
    blocked_hosts = ["bad", "worse", *[f"unlinked{i}" for i in range(unlinked_seeds)]]
    verdicts, distrust = _run_url_filter(spark, chain + spokes, links, blocked_hosts)
    assert verdicts == (BLOCK,) * 12 + (ALLOW,) * 20
    expected = [0.15 * 0.85**hops for hops in range(1, 13)] + [0.15 * 0.85**2 / 20] * 20
    assert distrust == pytest.approx(expected)


def test_small_distrust_contributions_accumulate_across_paths(spark):
    relays = [f"relay{i}" for i in range(200_000)]
    links = [
        link for relay in relays for link in [("farm", relay, 1), (relay, "bad", 1)]
    ]
    verdicts, distrust = _run_url_filter(spark, ["farm", "relay0"], links, ["bad"])
    assert verdicts == (BLOCK, ALLOW)
    assert distrust == pytest.approx([0.15 * 0.85**2, 0.15 * 0.85 / len(relays)])


def test_empty_input_returns_no_verdicts(spark):
    assert not collect_tuples(judge_urls(_make_pages_df(spark, []), []))


def test_every_sample_page_gets_one_verdict(spark, small_dir):
    verdicts_df = queries.url_verdicts(spark, small_dir).filter(
        f"verdict IN {ALLOW, BLOCK}"
    )
    assert_rows_equal(
        verdicts_df.select("page_id"), read_rows(small_dir, "pages", "page_id")
    )
