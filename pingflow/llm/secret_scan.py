"""Credentials in texts: patterns for known shapes, and Markov models for random strings.

Patterns find assignments, access key ids and long hexadecimal strings.  Their values, over
all texts, teach one character model what random strings look like; long ordinary identifiers
teach another.  Tokens that the first explains clearly better are secrets too.  The models judge
tokens of 20 or more characters, and those of 12 or more that mix small letters, capitals and
digits, by a limit learned from beginnings of that length.  Other short tokens hold too little to
tell a password from a name or a number, and count as secrets only where a pattern finds them.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.llm import markov

#: kind, pattern, group that holds the value, its least length.  A match whose value is shorter
#: is dropped, but still uses up its characters.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)
#: A quicker test that every text with a kept match passes.
HINTS = {"assign": r"(?i)password|passwd|secret|token|api_?key", "access": "AKIA[A-Z0-9]{12}", "hex": "[0-9a-f]{32}"}
#: Tokens from LONG characters on, and mixed ones from SHORT on.
SHORT, LONG = 12, 20
_T = "[A-Za-z0-9+/_=-]"
TOKEN = rf"(?<!{_T})(?:{_T}{{{LONG},}}|(?={_T}{{{SHORT},}})(?={_T}*[0-9])(?={_T}*[a-z])(?={_T}*[A-Z]){_T}+)"
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z_-]{11,}(?![A-Za-z0-9+/_=-])"
RANDOM = "random"
ALPHABET = string.ascii_letters + string.digits
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


class Model(NamedTuple):
    """Compares random strings with identifiers; ``short_cut``, never below the
    ratio's own cut, is the limit for tokens under LONG characters."""

    ratio: markov.Ratio
    short_cut: float

    def is_random(self, token: Column) -> Column:
        return self.ratio.score(token) > F.when(F.char_length(token) < LONG, self.short_cut).otherwise(self.ratio.cut)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int, rank: int, hint: str) -> Column:
    """All matches with their places: what lies between matches is what ``split`` returns."""
    regex = F.lit(pattern)
    matches = F.arrays_zip(
        F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("all"), F.regexp_extract_all(text, regex, F.lit(group)).alias("value")
    )
    start = lambda a, m: a["at"] + F.char_length(m["gap"])
    found = F.aggregate(
        F.filter(matches, lambda m: m["all"].isNotNull()),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda a, m: F.struct(
            (start(a, m) + F.char_length(m["all"])).alias("at"),
            F.when(F.char_length(m["value"]) < least, a["spans"]).otherwise(F.concat(a["spans"], F.array(F.struct(
                start(a, m).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), (start(a, m) + F.char_length(m["all"])).alias("end"), m["value"].alias("value"),
            )))).alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.when(text.rlike(hint), found).otherwise(F.array().cast(SPANS))


def known_secrets(text: Column) -> Column:
    """Spans of all PATTERNS in the text, by start and then kind."""
    return F.array_sort(F.concat(*(_spans(text, kind, p, group, least, rank, HINTS[kind]) for rank, (kind, p, group, least) in enumerate(PATTERNS))))


def fit(docs: DataFrame) -> Model:
    """The model, from the values of known secrets and the long identifiers of all ``docs``."""
    text = F.coalesce("text", F.lit(""))
    sample = lambda value, positive: F.struct(value.alias("text"), F.lit(positive).alias("positive"))
    found = F.concat(
        F.transform(known_secrets(text), lambda s: sample(s["value"], True)),
        F.transform(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0)), lambda v: sample(v, False)),
    )
    # Identifiers repeat a lot: each different one is split into characters once.
    samples = docs.select(F.inline(found)).groupBy("text", "positive").agg(F.count("*").alias("copies")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A random string is rare among identifiers: letting one of these through costs more.
        ratio = markov.calibrated(markov.fit(samples, ALPHABET, 2), samples, least_precision_odds=100.0)
        beginnings = samples.withColumn("text", F.substring("text", 1, SHORT))
        return Model(ratio, max(ratio.cut, markov.calibrated(ratio, beginnings, least_precision_odds=100.0).cut))
    finally:
        samples.unpersist()


def _unused(name: str, df: DataFrame) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def scanned(docs: DataFrame, model: Model | None = None, into: str = "secrets") -> DataFrame:
    """``docs`` with ``into``: spans (start, rank, kind, end, value) in code points, by start.

    Spans of one kind don't overlap, spans of different kinds may; those that the model adds
    overlap none.  Null and empty texts have none; repeated rows have theirs each.  A column
    named as ``into`` is replaced, all others are kept.
    """
    model = model or fit(docs)
    text = F.coalesce("text", F.lit(""))
    known, tokens = _unused("known", docs), _unused("tokens", docs)
    both = docs.withColumns({known: known_secrets(text), tokens: _spans(text, RANDOM, TOKEN, 0, SHORT, len(PATTERNS), TOKEN)})
    added = F.filter(tokens, lambda t: ~F.exists(known, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])) & model.is_random(t["value"]))
    return both.withColumn(into, F.when(F.size(tokens) == 0, F.col(known)).otherwise(F.array_sort(F.concat(known, added)))).drop(known, tokens)


def redacted(docs: DataFrame, mark: str = "[secret]", model: Model | None = None) -> DataFrame:
    """``docs``, all columns kept, with ``mark`` in place of each secret in ``text``; a column
    ``n_chars`` follows the new text."""
    secrets = _unused("secrets", docs)
    found = scanned(docs, model, secrets)
    text = F.col("text")
    rest = F.aggregate(
        secrets, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, s: F.struct(
            F.greatest(a["at"], s["end"]).alias("at"),
            F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).alias("out"),
        ),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.char_length(text))),
    )
    clean = found.withColumn("text", F.when(F.size(secrets) == 0, text).otherwise(rest))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.when(F.size(secrets) == 0, F.col("n_chars")).otherwise(F.char_length("text")).cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)
