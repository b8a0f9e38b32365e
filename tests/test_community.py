"""Influence in the network of mentions against the exact solution of its equations."""

from __future__ import annotations

import re

import numpy as np
import pytest

from eventide.operators.posts import decode_posts
from eventide.plans.community import account_influence_rank, influence


def exact(links: set[tuple[str, str]]) -> dict[str, float]:
    names = sorted({name for link in links for name in link})
    at, n = {name: i for i, name in enumerate(names)}, len(names)
    passed = np.zeros((n, n))
    for a, b in links:
        passed[at[b], at[a]] = 1
    out = passed.sum(0)
    passed = np.where(out > 0, passed / np.maximum(out, 1), 1 / n)
    solved = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return dict(zip(names, solved))


def test_influence_solves_its_equations(spark, data_root):
    links = set()
    for post in decode_posts(spark.read.parquet(f"{data_root}/sf0.001/topic_records.parquet")).collect():
        author = (post.account or "").split("@")[0].lower()
        for name in re.findall(r"(?<!\w)@(\w+)", (post.content or "").lower()):
            if author and name != author:
                links.add((author, name))
    got = {r.account: r for r in account_influence_rank(spark, f"{data_root}/sf0.001").collect()}
    want = exact(links)
    assert got.keys() == want.keys() and sum(r.influence for r in got.values()) == pytest.approx(1)
    for name, row in got.items():
        assert row.influence == pytest.approx(want[name], rel=1e-9) and row.n_mentioned_by == sum(b == name for _, b in links)


def test_influence_in_rings_and_without_links(spark):
    ring = {(str(i), str((i + 1) % 5)) for i in range(5)} | {("0", "3"), ("x", "0")}
    got = {r.account: r.influence for r in influence(spark.createDataFrame(sorted(ring), "source string, target string")).collect()}
    assert got == {name: pytest.approx(r, rel=1e-9) for name, r in exact(ring).items()}
    assert influence(spark.createDataFrame([], "source string, target string")).isEmpty()
