"""Character Markov models that compare two kinds of strings, scored by built-in functions.

Spark counts character n-grams over all samples.  There are at most ``(len(alphabet) + 1) **
order`` of them, whatever the samples' number, so the counts come to the driver, which turns
them into one table of log-likelihood ratios.  The table travels in the query as a constant.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def ngram_codes(text: Column, alphabet: str, order: int) -> Column:
    """A number for each character with the ``order`` - 1 before it; 0 stands for the start and
    for characters outside the alphabet."""
    base = len(alphabet) + 1
    symbols = F.transform(F.filter(F.split(text, ""), lambda c: c != ""), lambda c: F.position(c, F.lit(alphabet)))
    padded = F.concat(F.array(*[F.lit(0)] * (order - 1)), symbols)
    return let(padded, lambda s: F.when(F.size(s) < order, F.array().cast("array<int>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.size(s) - (order - 1)),
        lambda i: sum((F.element_at(s, i + k) * base ** (order - 1 - k) for k in range(1, order)), F.element_at(s, i) * base ** (order - 1)),
    )))


class Ratio(NamedTuple):
    """Log-likelihood ratio per n-gram code, and the mean ratio from which a string is positive."""

    alphabet: str
    order: int
    weights: list[float]
    cut: float = 0.0

    def score(self, text: Column) -> Column:
        """The text's mean ratio per character, null for an empty one; above ``cut``: positive."""
        table = F.split(F.lit(",".join(f"{w:.4g}" for w in self.weights)), ",").cast("array<double>")
        return let(ngram_codes(text, self.alphabet, self.order), lambda codes: F.try_divide(
            F.aggregate(codes, F.lit(0.0), lambda total, c: total + F.element_at(table, c + 1)), F.size(codes)
        ))


def _probabilities(counts: dict[int, int], base: int, order: int) -> list[float]:
    """P(last symbol | the others) for every code: each order leans on the next lower one as
    far as its context has been followed by different symbols (Witten and Bell's smoothing)."""
    lower = [1 / base] * base
    for n in range(1, order + 1):
        seen = Counter()
        for code, count in counts.items():
            seen[code % base**n] += count
        total, kinds = defaultdict(int), defaultdict(int)
        for code, count in seen.items():
            total[code // base] += count
            kinds[code // base] += 1
        size = len(lower)
        lower = [
            (seen[code] + kinds[code // base] * lower[code % size]) / (total[code // base] + kinds[code // base]) if kinds[code // base] else lower[code % size]
            for code in range(base**n)
        ]
    return lower


def _copies(samples: DataFrame) -> Column:
    return F.sum("copies" if "copies" in samples.columns else F.lit(1)).alias("n")


def fit(samples: DataFrame, alphabet: str, order: int) -> Ratio:
    """A model from all rows of ``samples`` (text, positive boolean); null texts add nothing.
    A column ``copies`` says how often each row counts, once if there is none.

    If there are no samples of one kind, every ratio is 0.
    """
    codes = samples.where("text IS NOT NULL AND positive IS NOT NULL").withColumn("code", F.explode(ngram_codes(F.col("text"), alphabet, order)))
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for r in codes.groupBy("positive", "code").agg(_copies(samples)).collect():
        counts[r.positive][r.code] = r.n
    base = len(alphabet) + 1
    if not counts[True] or not counts[False]:
        return Ratio(alphabet, order, [0.0] * base**order)
    yes, no = (_probabilities(counts[k], base, order) for k in (True, False))
    return Ratio(alphabet, order, [math.log(p / q) for p, q in zip(yes, no)])


def calibrated(model: Ratio, samples: DataFrame, least_precision_odds: float = 1.0) -> Ratio:
    """The model with the cut that errs least on ``samples``: the share of positives missed plus
    ``least_precision_odds`` times the share of others let through."""
    step = 0.05
    bins = samples.where("positive IS NOT NULL").withColumn("bin", F.floor(model.score(F.col("text")) / step)).where("bin IS NOT NULL").groupBy("positive", "bin").agg(_copies(samples)).collect()
    return model._replace(cut=_best_cut([(r.bin, r.positive, r.n) for r in bins], least_precision_odds) * step)


def _best_cut(bins: Iterable[tuple[int, bool, int]], odds: float) -> int:
    bins = list(bins)
    yes, no = (max(1, sum(n for _, p, n in bins if p is kind)) for kind in (True, False))
    error = lambda cut: sum(n / yes if p else 0 for b, p, n in bins if b < cut) + odds * sum(0 if p else n / no for b, p, n in bins if b >= cut)
    lowest = [c for c in sorted({0, *(b for b, _, _ in bins), *(b + 1 for b, _, _ in bins)})]
    errors = [error(c) for c in lowest]
    same = [c for c, e in zip(lowest, errors) if e <= min(errors) + 1e-12]
    return same[len(same) // 2]
