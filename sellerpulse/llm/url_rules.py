"""Verdicts on URLs from many pattern rules.

Every rule is filed under its rarest literal token, judged by how often the
tokens occur in the URLs themselves. A URL's tokens then fetch the few rules
that could match it, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[0-9A-Za-z]+")


class Rule(NamedTuple):
    """``name`` is reported, ``pattern`` must match from the start of host + path, and ``tokens`` are whole words of every match."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str


def site_rule(verdict: str, place: str) -> Rule:
    """A rule for ``host/path``: fits the host and its subdomains, and paths that start with the rule's."""
    complete = TOKEN.findall(place if not place[-1:].isalnum() else re.sub(r"[0-9A-Za-z]+$", "", place))
    return Rule(place, r"(?:[^/]*\.)?" + re.escape(place), tuple(complete), verdict)


# Hosts named for link farms are blocked where no site rule speaks.
LINK_FARMS = (Rule("spam-farm", r"(?:[^/]*\.)?spam-farm\.[^/]*(?:/|\Z)", ("spam", "farm"), "block"),)


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(_after_scheme(url, r"([^/?#]*)"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _after_scheme(url, r"[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)\A(?:(?!://).)*+://" + pattern, 1), F.lit(""))


def token_frequencies(places: DataFrame, tokens: list[str]) -> dict[str, int]:
    """In how many rows of ``places`` (``host``, ``path``) each of the given tokens occurs."""
    words = F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({TOKEN.pattern})"), F.lit(1)))
    wanted = places.sparkSession.createDataFrame([(t,) for t in tokens], "token string")
    # The rules travel to every task anyway, so their tokens can too; a token in most URLs then stays spread out.
    counts = places.select(F.explode(words).alias("token")).join(F.broadcast(wanted), "token", "left_semi").groupBy("token").count()
    return {row["token"]: row["count"] for row in counts.collect()}


class RuleIndex:
    """Rules by their rarest token; rules without a token are tried on every URL."""

    def __init__(self, rules: list[Rule], frequency: dict[str, int]) -> None:
        self.always: list[tuple[Rule, re.Pattern]] = []
        self.by_token: dict[str, list[tuple[Rule, re.Pattern]]] = defaultdict(list)
        for rule in rules:
            entry = (rule, re.compile(rule.pattern, re.DOTALL))
            rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t), default=None)
            (self.always if rarest is None else self.by_token[rarest]).append(entry)

    def candidates(self, place: str) -> Iterator[tuple[Rule, re.Pattern]]:
        yield from self.always
        for token in set(TOKEN.findall(place)):
            yield from self.by_token.get(token, ())

    def longest(self, place: str) -> Rule | None:
        """The matching rule with the longest name; of equally long ones the first by name."""
        found = [rule for rule, pattern in self.candidates(place) if pattern.match(place)]
        return min(found, key=lambda rule: (-len(rule.name), rule.name, rule.verdict), default=None)


def judge_urls(urls: DataFrame, rules: list[Rule], fallback: tuple[Rule, ...] = LINK_FARMS, default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` for the column ``url``.

    The longest matching rule decides and is named. Without one, ``rule`` is
    null and the first matching ``fallback`` rule or else ``default`` decides.
    Null URLs and those without ``://`` have an empty host and path. Columns of
    ``urls`` that have one of the new names are replaced.
    """
    places = urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    tokens = sorted({token for rule in [*rules, *fallback] for token in rule.tokens})
    frequency = token_frequencies(places.select("host", "path"), tokens)
    index, rest = RuleIndex(rules, frequency), RuleIndex(list(fallback), frequency)

    def judge(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = []
        for place in hosts + paths:
            rule = index.longest(place)
            other = rule or rest.longest(place)
            found.append((rule and rule.name, other.verdict if other else default))
        return pd.DataFrame(found, columns=["rule", "verdict"])

    verdict = F.pandas_udf(judge, "rule string, verdict string")("host", "path")
    judged = places.withColumn("verdict", verdict)
    return judged.withColumn("rule", F.col("verdict.rule")).withColumn("verdict", F.col("verdict.verdict"))
