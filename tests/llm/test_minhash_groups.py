"""Sketch-based groups of near-identical documents against comparing all pairs."""

import random
from collections import Counter
from itertools import combinations

from pingflow.llm import minhash_groups

# Made up for the test.
PICK = random.Random(7)
TEXT = [f"word{PICK.randrange(5000)}" for _ in range(160)]
NOTICE = " ".join(f"notice{i}" for i in range(60))


def edited(words, changes):
    words = list(words)
    for _ in range(changes):
        words[PICK.randrange(len(words))] = f"edit{PICK.randrange(10**6)}"
    return " ".join(words)


def documents():
    yield from [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (None, " ".join(TEXT)), (None, None), (6, "a b c d e f g"), (7, "A b c d e f g"), (8, "é 漢 " * 40)]
    yield from ((100 + i, edited(TEXT, i % 6)) for i in range(90))  # copies of one text, most of them unlike each other
    yield from ((300 + i, f"{NOTICE} {edited(TEXT[:20], 20)}") for i in range(30))  # one long passage in common
    chain = list(TEXT[::-1])
    for i in range(40):  # each like the one before, the ends unlike
        chain[4 * i % 160] = f"step{i}"
        yield 500 + i, " ".join(chain)
    yield from [(90, " ".join(TEXT)), (90, " ".join(TEXT)), (91, " ".join(TEXT).upper())]


def shingles(text, n=5):
    words = tuple((text or "").lower().split())
    return frozenset([words] if 0 < len(words) < n else (words[i : i + n] for i in range(len(words) - n + 1)))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = list(documents())
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for (i, a), (j, b) in combinations([x for x in sets if x[0] is not None and x[1]], 2):
        if 100 * len(a & b) >= 85 * len(a | b):
            low, high = sorted((find(i), find(j)))
            root[high] = low
    want = Counter((i, len(s), None if i is None else find(i), i is None or find(i) == i) for i, s in sets)
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in rows], "doc_id long, text string, set_id string, root int").repartition(4)
    for block in (256, 16):
        monkeypatch.setattr(minhash_groups, "BLOCK", block)
        assert Counter(map(tuple, minhash_groups.near_duplicates(spark, docs).collect())) == want
    assert 30 < len({find(i) for i in range(100, 190)}) < 60 and find(539) == 500
    assert minhash_groups.near_duplicates(spark, docs.limit(0)).count() == 0


def test_sketches_share_what_is_assumed():
    assert minhash_groups.least_shared(64, 85) == 34 and minhash_groups.least_shared(10, 100) == 10
