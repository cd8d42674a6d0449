"""Verdicts on page addresses: host and path rules, and a character model for the rest.

Addresses that a rule decides are the samples: one smoothed variable-order Markov model learns
from the allowed ones, another from the blocked ones.  What the rules look at is left out, as it
would only teach the rules again.  The difference of log-likelihoods per character decides
addresses without a rule; its cut is calibrated on every fifth sample, from which nothing is learnt.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingflow.llm import markov

#: Letters, and what structures an address; all digits count as 0.
ALPHABET = string.ascii_lowercase + "0/.-?"
ORDER = 3


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path; both empty for null and for text without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def rule_for(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` ((verdict, ``host/path``)) that fits, or nulls.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: (len(r[1]), r[0] == "block")):
        name, _, rest = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def model_text(url: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """What of the address no rule looks at, folded to the model's alphabet.

    Left out are the scheme, the host's last label, as many leading folders as ``rules`` have, and
    labels and folders that they name.
    """
    folders = max((rule.count("/") - 1 for _, rule in rules), default=0)
    names = sorted({re.escape(n) for _, rule in rules for n in re.split("[./]", rule.lower()) if n})
    bare = F.lower(F.regexp_replace(url, r"(?s)^.*?://", ""))
    bare = F.regexp_replace(bare, rf"^([^/?#]*?)(?:\.[^./?#]*)?(?=[/?#]|$)(?:/[^/?#]*(?=/)){{0,{folders}}}", "$1")
    if names:
        bare = F.regexp_replace(bare, rf"(?<![^./])(?:{'|'.join(names)})(?![^./?#])\.?", "")
    return F.translate(F.translate(bare, string.digits, "0" * 10), "_=&#%+", "-?????")


def filtered(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, ``rule`` or null, ``verdict`` and ``score``.

    ``score`` is the model's mean log-likelihood ratio per character less its cut: 0 or more
    speaks for allowing.  Null and empty addresses have no score; without a rule nothing speaks
    against them, and they are allowed.  So is every address without a rule if the rules allow
    or block none.  Repeated rows are judged alike; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", F.col("url"), host.alias("host"), path.alias("path"))
    rule, decision = rule_for(rules, F.col("host"), F.col("path"))
    ruled = split.select("page_id", "url", "host", "path", rule.alias("rule"), decision.alias("decision"))
    text = model_text(F.col("url"), rules)
    samples = ruled.where("decision IS NOT NULL").select(text.alias("text"), (F.col("decision") == "allow").alias("positive"), (F.crc32("url") % 5 == 0).alias("held_out"))
    model = markov.calibrated(markov.fit(samples.where("NOT held_out"), ALPHABET, ORDER), samples.where("held_out"))
    scored = ruled.withColumn("score", model.score(text) - model.cut)
    learned = F.when(F.coalesce("score", F.lit(0.0)) >= 0, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("decision", learned).alias("verdict"), "score")
