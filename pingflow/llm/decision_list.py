"""Quality rules learned as an ordered list of threshold conjunctions.

Texts are measured with built-in functions.  Sequential covering learns rules from labelled
measurements: it grows a conjunction one threshold at a time on one part of the rows, prunes
it on the other, and goes on with the rows that no rule covers yet.  The list becomes one
``CASE WHEN`` expression, so applying it costs Spark a few comparisons a row.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.llm.staging import sized, staged

SPACE = r"[ \t-\r]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
WINDOW = 8


def measured(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` and ``n_capitals`` of the whole ``text``; all 0 for a null text.
    Columns of ``docs`` with one of these names are replaced.

    Words are runs without ASCII white space.  A line with a word that equals an earlier line
    is a duplicate.  Repeat words lie in a run of ``window`` words that occurs twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    split = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    base = docs.withColumns({"_words": split, "_lines": lines})
    hashed = F.transform("_words", lambda w: F.xxhash64(w))
    return base.select(
        *(c for c in docs.columns if c not in MEASURES),
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated(hashed, window).cast("long").alias("n_repeat_words"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )


def _repeated(hashes: Column, window: int) -> Column:
    """Words within a run of ``window`` hashes that occurs more than once in the array."""

    def let(value: Column, body) -> Column:
        return F.element_at(F.transform(F.array(value), body), 1)  # evaluates ``value`` once

    def runs(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(h) - (window - 1)), lambda i: F.xxhash64(*(F.element_at(h, i + k) for k in range(window))))

    def covered(r: Column) -> Column:
        placed = F.array_sort(F.transform(r, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(placed, lambda s: F.aggregate(
            F.array_sort(F.transform(F.filter(s, lambda x, i: _same(s, x, i)), lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, i: F.struct((a["n"] + i + window - F.greatest(i, a["end"])).alias("n"), (i + window).alias("end")),
            lambda a: a["n"],
        ))

    return let(hashes, lambda h: F.when(F.size(h) < window, 0).otherwise(
        let(runs(h), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
    ))


def _same(s: Column, x: Column, i: Column) -> Column:
    return F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))


#: What rules may compare with a threshold, as SQL over measured rows.
FEATURES = {
    "words": "double(n_words)",
    "chars_per_word": "coalesce(try_divide(word_chars, n_words), 0D)",
    "symbols_per_word": "coalesce(try_divide(n_symbols, n_words), 0D)",
    "duplicate_lines": "double(n_dup_lines)",
    "repeated_share": "coalesce(try_divide(n_repeat_words, n_words), 0D)",
    "capitals_per_char": "coalesce(try_divide(n_capitals, word_chars), 0D)",
}


class Condition(NamedTuple):
    """``feature`` is at least the threshold, or below it."""

    feature: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


class Rule(NamedTuple):
    """The verdict for rows that meet all conditions, and how many learning rows back it."""

    conditions: tuple[Condition, ...]
    good: bool
    right: int
    wrong: int


def learn(rows: list[tuple[bool, tuple[float, ...]]], cuts: int = 40, most_rules: int = 16, least_rows: int = 5) -> list[Rule]:
    """An ordered list of rules from (good, values of FEATURES) rows; the last has no condition.

    Thresholds are ``cuts`` quantiles of the good rows and of the others.  Sets of rows are bits
    of an integer, so a candidate condition costs one ``&``.  Two rows of three grow rules and
    the third prunes them.  Without rows everything is good.
    """
    everything = (1 << len(rows)) - 1
    prune = sum(1 << i for i in range(0, len(rows), 3))
    good = sum(1 << i for i, (label, _) in enumerate(rows) if label)
    conditions: dict[Condition, int] = {}
    for f, name in enumerate(FEATURES):
        order = sorted(range(len(rows)), key=lambda i: rows[i][1][f])
        below, at = 0, 0
        of = [[rows[i][1][f] for i in order if rows[i][0] is label] for label in (False, True)]
        for threshold in sorted({values[k * len(values) // cuts] for values in of if values for k in range(cuts)}):
            while rows[order[at]][1][f] < threshold:
                below |= 1 << order[at]
                at += 1
            conditions[Condition(name, False, threshold)] = below
            conditions[Condition(name, True, threshold)] = everything & ~below

    def grown(left: int, target: int) -> tuple[Condition, ...]:
        chosen: list[Condition] = []
        covered = left & ~prune
        while covered & ~target and len(chosen) < 4:
            p0, n0 = (covered & target).bit_count(), covered.bit_count()
            best, gain = None, 1e-9
            for condition, mask in conditions.items():
                p, n = (covered & mask & target).bit_count(), (covered & mask).bit_count()
                if p >= least_rows and n < n0 and (g := p * (math.log2(p / n) - math.log2(p0 / n0))) > gain:
                    best, gain = condition, g
            if best is None:
                break
            chosen.append(best)
            covered &= conditions[best]
        return tuple(chosen)

    def counts(rule: tuple[Condition, ...], among: int, target: int) -> tuple[int, int]:
        for condition in rule:
            among &= conditions[condition]
        return (among & target).bit_count(), (among & ~target).bit_count()

    out: list[Rule] = []
    left = everything
    while left and len(out) < most_rules:
        options = []
        for verdict, target in ((False, everything & ~good), (True, good)):
            p0, n0 = counts((), left, target)
            if not p0 or not n0 or not (rule := grown(left, target)):
                continue
            worth = lambda r: (lambda p, n: (p + 1) / (p + n + 2))(*counts(r, left & prune, target))
            rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth)
            p, n = counts(rule, left, target)
            if (p + 1) / (p + n + 2) > max(0.5, p0 / (p0 + n0)) and p >= least_rows:
                options.append(((p + 1) / (p + n + 2), p, Rule(rule, verdict, p, n)))
        if not options:
            break
        out.append(max(options, key=lambda o: o[:2])[2])
        covered = left
        for condition in out[-1].conditions:
            covered &= conditions[condition]
        left &= ~covered
    rest_good, rest_bad = (left & good).bit_count(), (left & ~good).bit_count()
    keep = rest_good >= rest_bad
    return [*out, Rule((), keep, max(rest_good, rest_bad), min(rest_good, rest_bad))]


def learn_from(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000) -> list[Rule]:
    """Rules from ``labels`` (doc_id, quality 0 or 1) of texts in ``docs``.

    At most ``sample_rows`` labelled documents are measured and brought to the driver, chosen
    by a hash of their ids.  Null labels and labels of unknown documents are passed over.
    """
    spark = docs.sparkSession
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    chosen = staged(spark, chosen, "labelled-sample")
    texts = docs.select("doc_id", "text").join(sized(chosen), "doc_id")
    found = measured(texts).select("doc_id", "quality", *(F.expr(sql).alias(name) for name, sql in FEATURES.items())).collect()
    found.sort(key=lambda r: tuple(r))
    return learn([(r.quality == 1, tuple(r)[2:]) for r in found])


def verdict(rules: list[Rule]) -> Column:
    """The ordered rules as one conditional expression over measured rows: true for good."""
    out = F.lit(rules[-1].good)
    for rule in reversed(rules[:-1]):
        met = rule.conditions[0].column()
        for condition in rule.conditions[1:]:
            met = met & condition.column()
        out = F.when(met, F.lit(rule.good)).otherwise(out)
    return out


def judged(docs: DataFrame, labels: DataFrame, least_words: int = 20, repeat_percent: int = 30, sample_rows: int = 10_000) -> DataFrame:
    """``docs`` (doc_id, text) with its measures, ``base_failed`` and ``kept``.

    Texts of fewer than ``least_words`` words, or with over ``repeat_percent`` percent repeat
    words, fail without asking the learned rules; so do null and empty texts.  Repeated rows
    are judged alike, each on its own.
    """
    rules = learn_from(docs, labels, sample_rows)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return measured(docs.select("doc_id", "text")).drop("text").withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
