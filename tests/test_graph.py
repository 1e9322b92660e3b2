"""Choices and groups on graphs against plain loops."""

import os
import random
import re

import numpy as np
import pytest

from eddy.operators import coverage
from eddy.operators.cascades import cascades
from eddy.operators.components import connected_components
from eddy.operators.influence import influence


def _greedy(edges, k):
    followers, reached, picks = {}, set(), []
    for user, follower in edges:
        followers.setdefault(user, set()).add(follower)
    while len(picks) < k and followers:
        user = min(followers, key=lambda u: (-len(followers[u] - reached), u))
        new = followers.pop(user) - reached
        if not new:
            break
        reached |= new
        picks.append((len(picks) + 1, user, len(new), len(reached)))
    return picks


@pytest.mark.parametrize("together", [1, 4, 50])
def test_seeds_match_a_greedy_loop(spark, monkeypatch, together):
    monkeypatch.setattr(coverage, "COUNTED_TOGETHER", together)
    rng = random.Random(together)
    edges = [(f"u{rng.randrange(25)}", f"f{int(rng.random() ** 2 * 40)}") for _ in range(220)] * 2 + [("ü", "f1"), ("u1", "u1")]
    follows = spark.createDataFrame(edges, "user_name string, follower_name string")
    for k in (1, 12):
        assert [tuple(r) for r in coverage.greedy_seeds(follows, k).collect()] == _greedy(edges, k)
    assert coverage.greedy_seeds(follows.limit(0)).count() == 0


def test_components_of_long_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(3, 9), (9, 3), (5, 5), (None, 7)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {3: 3, 9: 3, 5: 5}


def _solved_influence(edges):
    names = sorted({name for edge in edges for name in edge})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    links = np.zeros((n, n))
    for user, follower in set(edges):
        if user != follower:
            links[at[user], at[follower]] = 1
    given = links.sum(axis=0)
    passed = np.where(given > 0, links / np.maximum(given, 1), 1 / n)
    values = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return {name: (int(links[i].sum()), values[i]) for name, i in at.items()}


def _check_influence(rows, edges):
    found, want = {r["user_name"]: (r["followers"], r["influence"]) for r in rows}, _solved_influence(edges)
    assert found.keys() == want.keys() and len(rows) == len(want)
    for name, (followers, value) in want.items():
        assert found[name] == (followers, pytest.approx(value, rel=1e-3)), name
    assert sum(value for _, value in found.values()) == pytest.approx(1)


def test_influence_solves_its_equations(spark):
    # A long chain, a loop, a hub, an account that only follows itself, and repeated rows.
    edges = [(f"c{i}", f"c{i + 1}") for i in range(30)] + [("x", "y"), ("y", "x"), ("me", "me"), ("x", "y")] + [("hub", f"f{i}") for i in range(40)] + [("é", "hub")]
    _check_influence(influence(spark.createDataFrame(edges, "user_name string, follower_name string"), tolerance=1e-4).collect(), edges)
    assert influence(spark.createDataFrame([], "user_name string, follower_name string")).count() == 0


def test_a_long_cascade_leads_to_its_origin(spark):
    n = 45
    shares = spark.range(n).selectExpr("'link' as url", "concat('u', id) as user_name", "timestamp_seconds(id) as shared_at")
    follows = spark.range(n).selectExpr("concat('u', id) as user_name", "concat('u', id + 1) as follower_name")
    found = {r["user_name"]: (r["source_user"], r["origin_user"], r["depth"]) for r in cascades(shares, follows).collect()}
    assert found == {f"u{i}": (f"u{i - 1}" if i else None, "u0", i) for i in range(n)}
    assert cascades(shares.limit(0), follows).count() == 0
