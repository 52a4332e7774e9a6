"""URL screening by host rules and a weighted vocabulary.

A rule names a host, a path prefix and an action.  It fits its host and every
subdomain when the URL's path starts with the rule's path; the longest fitting
rule decides.  URLs that no rule fits are judged by vocabulary: an Aho-Corasick
automaton finds every listed term in one pass, a hit counts only between
non-alphanumeric characters, and the weights of the *distinct* terms found are
added up.  A strict term weighs as much as the limit, so one is enough; soft
terms reject a URL only when several different ones meet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One of these in a URL is enough to reject it.
STRICT_TERMS = ("porn", "xxx", "hentai", "escort", "viagra", "cialis", "spam", "malware",
                "phishing", "warez")
#: Harmless alone; several different ones reject a URL.
SOFT_TERMS = ("adult", "bet", "betting", "bonus", "casino", "cheap", "crack", "dating", "deal",
              "farm", "free", "hot", "jackpot", "keygen", "loan", "nude", "pills", "poker",
              "replica", "sex", "slots", "torrent", "win")
SOFT_HITS = 2

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """Host with A-Z lower-cased; empty for a null URL or one without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")),
                       _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """Path up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _automaton(weights: dict[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in weights.items():
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def _terms_in(automaton: ahocorasick.Automaton, url: str) -> dict[str, int]:
    """The distinct terms standing between non-alphanumeric characters, with weights."""
    text = url.lower()
    found = {}
    for end, (term, weight) in automaton.iter(text):
        start = end - len(term) + 1
        if not ((start and text[start - 1].isalnum()) or text[end + 1:end + 2].isalnum()):
            found[term] = weight
    return found


def _fitting_rule(by_host: dict[str, list[tuple[str, str]]], host: str,
                  path: str) -> tuple[str, str] | None:
    """(rule, action) of the longest rule for the host or a parent domain."""
    best = None
    labels = host.split(".")
    for i in range(len(labels)):
        domain = ".".join(labels[i:])
        for prefix, action in by_host.get(domain, ()):
            if path.startswith(prefix) and (best is None or len(domain + prefix) > len(best[0])):
                best = (domain + prefix, action)
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]] = (),
               strict: Iterable[str] = STRICT_TERMS, soft: Iterable[str] = SOFT_TERMS,
               soft_hits: int = SOFT_HITS, url_col: str = "url",
               id_col: str = "page_id") -> DataFrame:
    """One verdict per row: (id, host, path, rule, verdict, terms).

    ``rules`` are (host, path prefix, "allow" or "block").  ``rule`` is null when
    the vocabulary decided; ``terms`` lists the distinct terms found, sorted.  A
    null URL has an empty host and path and is allowed.  Rows are judged one by
    one, so repeated rows stay, and other columns of ``pages`` are not returned.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for rule_host, prefix, action in rules:
        by_host.setdefault(rule_host.lower(), []).append((prefix, action))
    weights = {t.lower(): 1 for t in soft} | {t.lower(): soft_hits for t in strict}

    @F.pandas_udf("rule string, verdict string, terms array<string>")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(weights)
        for urls, hosts, paths in batches:
            rows = []
            for url, host, path in zip(urls, hosts, paths):
                terms = _terms_in(automaton, url) if url and weights else {}
                rule = _fitting_rule(by_host, host, path)
                verdict = rule[1] if rule else (
                    "block" if sum(terms.values()) >= soft_hits else "allow")
                rows.append((rule and rule[0], verdict, sorted(terms)))
            yield pd.DataFrame(rows, columns=["rule", "verdict", "terms"])

    url = F.col("url")
    return (pages.select(F.col(id_col).alias(id_col), F.col(url_col).alias("url"))
            .select(id_col, url_host(url).alias("host"), url_path(url).alias("path"), "url")
            .withColumn("judged", judge("url", "host", "path"))
            .select(id_col, "host", "path", "judged.rule", "judged.verdict", "judged.terms"))
