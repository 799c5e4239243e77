"""URL filtering: host rules first, then a weighted vocabulary matched with Aho-Corasick.

A rule names a host and the beginning of a path (``example.org/fr/``) and holds for the host and all its
subdomains; the longest rule that fits decides.  Other URLs are blocked for one strict term or for several
different soft terms anywhere after ``://``; search words and redirection targets count too, and encoded
characters (``%20``) count as what they stand for.  Terms count only as whole words: ``sex`` is not found in
``essex``.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import ship_package

ALLOW, BLOCK = "allow", "block"

# Terms that block a URL on their own, and terms that do so in company.
STRICT_TERMS = ("porn", "porno", "xxx", "casino", "viagra", "cialis", "hentai", "escorts", "camgirls", "milf", "warez", "phishing")
SOFT_TERMS = ("adult", "sex", "sexy", "nude", "naked", "erotic", "fetish", "dating", "escort", "cam", "bet", "bets", "betting", "poker",
              "slots", "jackpot", "gambling", "win", "bonus", "pills", "pharmacy", "cheap", "replica", "crack", "keygen",
              "torrent", "nulled", "loan", "payday", "free", "hot", "x",
              "ads", "track", "tracker", "spam", "farm")
# Ordinary values of parameters, as in ``ref=x``; they count in host and path only.
NOT_IN_QUERY = frozenset({"x"})


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path, and query with fragment of a URL; all empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)"
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, pattern, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(url, pattern, 2), F.regexp_extract(url, pattern, 3)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, rule).otherwise(found)
    return found


def find_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    """The vocabulary's terms that stand as whole words in ``url``."""
    found = set()
    for end, term in automaton.iter(url):
        start = end - len(term) + 1
        if not (start and url[start - 1].isalnum()) and not url[end + 1:end + 2].isalnum():
            found.add(term)
    return found


def filter_urls(pages: DataFrame, rules: dict[str, str], strict: tuple[str, ...] = STRICT_TERMS,
                soft: tuple[str, ...] = SOFT_TERMS, soft_needed: int = 2) -> DataFrame:
    """Verdict for every page's URL: ``allow`` or ``block``.

    Returns page_id, host, path, rule (null where none fits), verdict, and terms (those found, in order).
    Null URLs and those without ``://`` have an empty host and path; without terms they are allowed.
    Repeated rows are judged alike; other columns are ignored.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("array<string>")
    def terms_in(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        for places, queries in batches:
            yield pd.Series([sorted(find_terms(automaton, unquote(place).lower()) | (find_terms(automaton, unquote(query).lower()) - NOT_IN_QUERY if query else set()))
                             for place, query in zip(places, queries)], dtype="object")

    host, path, query = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), query.alias("query"))
    found = parts.withColumns({"rule": longest_rule(F.col("host"), F.col("path"), rules), "terms": terms_in(F.concat("host", "path"), F.col("query"))})
    vocabulary = F.when(F.arrays_overlap("terms", F.array(*map(F.lit, strict))) | (F.size("terms") >= soft_needed), BLOCK).otherwise(ALLOW)
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()], vocabulary)
    return found.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "terms")
