"""The audit of filters against applying them one after another."""

import re
from collections import Counter
from itertools import permutations

from pingflow.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MANY = " ".join(f"word{i}" for i in range(200))
# Made up for the test.
DOCS = [
    (1, MANY, "en"), (2, MANY, "de"), (3, None, None), (4, "", ""), (5, MANY + " #", "en"), (6, "a b " * 150, "en"), (7, "A" * 900 + MANY, "en"), (8, MANY.upper() + " $", "en"),
    (9, "é漢 " * 250, "de"), (10, "x " * 3 + "\x1f", "en"), (10, "x " * 3 + "\x1f", "en"), (11, "|", "de"), (12, "x " * 3 + "\x1f", "fr"), (None, MANY, "en"), (None, None, None), (-3, "\x0b \t", "en"),
    (13, "ABC" + "d" * 97, "de"), (14, "ABCD" + "d" * 96, "de"), *((100 + i, f"{MANY} {'&' * (i % 3)} {i % 7}", "en") for i in range(60)),
]
LABELS = [(1, 1, 0), (5, 1, 1), (6, 0, 1), (10, 0, 0), (101, 1, 0), (102, None, 1), (None, 1, 1), (999, 1, 1), (8, 1, 1), (8, 0, 0)]


def plain():
    first = {}
    for i, text, _ in DOCS:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({i for i, *label in LABELS if label[k] == 1 and i is not None} for k in (0, 1))
    parts = {}
    for i, text, lang in DOCS:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": i is not None and text in first and first[text] < i,
        }
        parts.setdefault(lang or "", []).append((i, {f for f, x in fails.items() if x}))
    for part, docs in parts.items():
        rows, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                shapley[f] += len(gone)
                rows.append((f, part, "".join(order), step, len(left), len(gone), sum(f in d[1] for d in docs) - len(gone), sum(d[1] == {f} for d in docs), sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)))
        yield from ((*r[1:], shapley[r[0]]) for r in rows)


def test_audit_equals_filtering(spark):
    docs = spark.createDataFrame([(*d, "clash", 1) for d in DOCS], "doc_id long, text string, lang string, part string, fails int").repartition(4)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    lists = filter_audit.failing_lists(spark, docs, labels).cache()
    assert Counter(map(tuple, filter_audit.audit(lists).collect())) == Counter(plain())
    held = {(r.part, r.doc_ids[k]) for r in lists.collect() for k in r.D}
    assert {("en", 5), ("en", 8), ("de", 11), ("en", 101)} <= held and ("en", 100) not in held
    assert filter_audit.audit(filter_audit.failing_lists(spark, docs.limit(0), labels)).count() == 0


def test_merge_counts_every_combination():
    lists = [[1, 2, 3, 4, 5, 6, 7, 8, 20], [], [5, 9, 20], [0, 5, 9, 21, 22, 23]]
    want = Counter(sum(1 << k for k, ids in enumerate(lists) if i in ids) for i in range(24))
    assert filter_audit.shared_sizes(lists) == want - Counter({0: want[0]})
