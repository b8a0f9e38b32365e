"""The trie of conversations against a plain one built in memory."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from hashlib import sha256

from eventide.llm import prefixes

SCHEMA = "conv_id long, turn long, role string, text string, path string, at int"


def plain_trie(rows: list[tuple]) -> set[tuple]:
    given = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            given[conv].append((turn is not None, turn or 0, role or "", text or ""))
    given = {c: [t[2:] for t in sorted(turns)] for c, turns in given.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in given.items():
        head = zlib.crc32(str(conv).encode()) % 4
        turns = tuple(given.get(conv - conv % 20, [])[:head] + turns[head:])
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += node not in children
        saved[node] += (len(members[node]) - 1) * len(node[-1][1].encode().split()) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    digest = lambda node: sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], digest(n))
            for n, m in list(members.items())}


def test_trie_equals_the_plain_one(spark):
    draw = random.Random(3)
    # Chat turns made up for the test.
    say = lambda: draw.choice(["hi there", "no", "", None, " two  words\n", "é \x1c x"])
    rows = [(c, t, draw.choice(["user", "bot", None]), say(), "x", 1)
            for c in [*range(0, 45), *range(61, 70), 1000] for t in range(draw.choice([1, 1, 2, 3, 5, 9]))]
    rows += [(41, t, "user", "long " * (t % 3), None, None) for t in range(100)]
    rows += [(3, None, "user", "first", None, None), (None, 1, "user", "lost", None, None)] + rows[:30]
    rows += [(c, 0, "user", "same start", None, None) for c in range(2000, 2600)]
    got = prefixes.prefix_trie(prefixes.with_shared_openings(spark.createDataFrame(rows, SCHEMA))).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_trie(rows)


def test_no_conversations_have_no_trie(spark):
    assert prefixes.prefix_trie(prefixes.with_shared_openings(spark.createDataFrame([], SCHEMA))).count() == 0
