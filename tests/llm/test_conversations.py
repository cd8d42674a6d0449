"""The trie of conversation beginnings against a plain one."""

import hashlib
from collections import Counter, defaultdict

import pytest

from pingflow.llm import prefix_trie, queries

# Made up for the test.
GREETING, LONG = ("user", "hello"), [("system", f"rule {i}") for i in range(12)]
TALKS = [
    (1, [GREETING]), (2, [GREETING, ("assistant", "hi")]), (3, [GREETING, ("assistant", "hi"), ("user", "é" * 9)]), (30, [GREETING]), (5, []), (6, None),
    (7, [(None, None)]), (8, [("", "")]), (9, [("user", "hell"), ("o", "")]), (10, [("userhello", "")]), (-4, [("user:", "x")]), (11, [("user", ":x")]),
    *((100 + i, [*LONG, ("user", f"question {i % 7}"), ("assistant", f"answer {i}")]) for i in range(20)), *((200 + i, LONG) for i in range(5)), (12, LONG[:4]), (12, LONG[:4]),
]


def plain(talks):
    paths = [(c, tuple((r or "", t or "") for r, t in turns or [])) for c, turns in talks if c is not None]
    members, children, leaves, saved = defaultdict(list), defaultdict(set), Counter(), Counter()
    for c, path in paths:
        for k in range(len(path) + 1):
            members[path[:k]].append((c, path))
            if k:
                children[path[: k - 1]].add(path[:k])
    for path, held in members.items():
        for k in range(len(path) + 1):
            leaves[path[:k]] += path not in children
            saved[path[:k]] += (len(held) - 1) * len(path[-1][1]) if path else 0
    ends = lambda path: ",".join(map(str, sorted(c for c, p in members[path] if p == path)))
    first = lambda path: min(members[path])[0]
    return Counter(
        (first(p), len(p), first(p[:-1]) if p else None, len(members[p]), len(children[p]), leaves[p], saved[p], hashlib.sha256(ends(p).encode()).hexdigest())
        for p in list(members)
    )


@pytest.fixture(scope="module")
def talks(spark):
    rows = [(c, turns, "clash", "clash") for c, turns in [*TALKS, (None, [GREETING])]]
    return spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>, path string, head string").repartition(3)


def test_trie_equals_a_plain_one(spark, talks):
    assert Counter(map(tuple, queries.shared_beginnings(spark, talks).collect())) == plain(TALKS)


@pytest.mark.parametrize("container", [1, 3])
def test_burst_containers_change_nothing(spark, talks, container):
    whole, burst = prefix_trie.trie(spark, talks).collect(), prefix_trie.trie(spark, talks, container).collect()
    assert Counter(whole) == Counter(burst) and len(whole) == len({r.node_id for r in whole})
    names = {r.node_id: r for r in burst}
    assert all(r.depth == 0 or (names[r.parent_id].depth, names[r.parent_id].conv_id) == (r.depth - 1, r.parent_conv_id) for r in burst)


def test_no_conversations(spark, talks):
    assert queries.shared_beginnings(spark, talks.limit(0)).count() == 0
