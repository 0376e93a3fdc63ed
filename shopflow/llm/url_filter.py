"""Judging pages by their URL: host rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms in one pass over a URL. A term counts only
between boundaries, that is, not inside a longer run of letters or digits. One strict term, or
soft terms whose weights reach a limit, block the page; each term counts once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Verdict, host with its subdomains, and the beginning of the path.
HOST_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

#: One of these terms blocks a page.
STRICT_TERMS = ("casino", "porn", "xxx", "cheap-pills", "viagra", "free-bets", "escort", "warez")

#: These block a page when the weights of those found add up to ``SOFT_LIMIT``.
SOFT_TERMS = {"bet": 1, "bets": 1, "win": 1, "ads": 1, "track": 1, "free": 1, "cheap": 1, "pills": 1, "adult": 1, "poker": 1, "loan": 1, "click": 1, "promo": 1}
SOFT_LIMIT = 2


def host_of(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of its verdict and its text; NULL if none does."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(rule_path))
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))).otherwise(found)
    return found


def _vocabulary(strict: Sequence[str], soft: Mapping[str, int], limit: int):
    weights = {term.lower(): weight for term, weight in soft.items()} | {term.lower(): limit for term in strict}

    def weigh(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for column in columns:
            yield pa.array([_weight(automaton, weights, (url or "").lower()) for url in column.to_pylist()], pa.int64())

    weigh.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(weigh, "bigint")


def _weight(automaton, weights: Mapping[str, int], url: str) -> int:
    found = set()
    for last, term in automaton.iter(url):
        first = last - len(term) + 1
        if not (first and url[first - 1].isalnum()) and not url[last + 1 : last + 2].isalnum():
            found.add(term)
    return sum(weights[term] for term in found)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = HOST_RULES,
    strict: Sequence[str] = STRICT_TERMS,
    soft: Mapping[str, int] = SOFT_TERMS,
    limit: int = SOFT_LIMIT,
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``term_weight`` and ``verdict`` (allow or block) to every page.

    The longest rule that fits decides; where none does, the vocabulary does. A NULL URL or one
    without ``://`` has an empty host and path, fits no rule, and is judged by its text alone.
    Columns of ``pages`` with one of these names are replaced.
    """
    added = ("host", "path", "rule", "term_weight", "verdict")
    others = [name for name in pages.columns if name.lower() not in added]
    parts = pages.select(*(pages[name] for name in others), host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"), _vocabulary(strict, soft, limit)("url").alias("term_weight"))
    fitting = rule_for(parts["host"], parts["path"], rules)
    verdict = F.coalesce(fitting["verdict"], F.when(parts["term_weight"] >= limit, "block").otherwise("allow"))
    return parts.select(*others, "host", "path", fitting["rule"].alias("rule"), "term_weight", verdict.alias("verdict"))
