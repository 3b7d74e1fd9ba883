"""URL filtering: host and path rules, then a weighted vocabulary matched in one pass.

An Aho-Corasick automaton finds every vocabulary term in a URL's host and path
at once. A term counts only as a whole word, so "essex" holds no adult term.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import keeps_underscored, with_replaced

# One of these words is enough to reject a URL.
STRICT_TERMS = (
    "adult", "anal", "bdsm", "blowjob", "camgirl", "camgirls", "casino", "casinos", "erotic", "erotica", "escort",
    "escorts", "fetish", "hardcore", "hentai", "malware", "milf", "nude", "nudes", "phishing", "porn", "porno",
    "pornhub", "pornstar", "sex", "sexcam", "sexy", "spam", "viagra", "warez", "xnxx", "xvideos", "xxx",
)
# These words are common on good pages too; several different ones reject a URL.
SOFT_TERMS = (
    "ads", "affiliate", "babe", "babes", "bet", "bets", "betting", "bonus", "cash", "cheap", "cialis", "click",
    "clickbait", "coupon", "crack", "dating", "deal", "deals", "discount", "farm", "free", "gambling", "girls", "hack",
    "hot", "jackpot", "keygen", "loan", "loans", "lottery", "lotto", "nulled", "pharma", "pharmacy", "pill", "pills",
    "poker", "popup", "prize", "replica", "roulette", "serial", "singles", "slot", "slots", "steroids", "teen",
    "torrent", "torrents", "track", "tracker", "tracking", "win", "winner",
)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest fitting rule as ``struct<rule, verdict>``; null where none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(
            fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        ).otherwise(found)
    return found


def build_automaton(strict: Sequence[str], soft: Sequence[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in soft:
        automaton.add_word(term, (term, False))
    for term in strict:
        automaton.add_word(term, (term, True))
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, address: str) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``address`` as whole words."""
    found = set()
    for end, (term, strict) in automaton.iter(address):
        start = end - len(term) + 1
        if (start == 0 or not address[start - 1].isalnum()) and not address[end + 1 : end + 2].isalnum():
            found.add((term, strict))
    hard = sum(strict for _, strict in found)
    return hard, len(found) - hard


@keeps_underscored
def filter_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Sequence[UrlRule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    min_soft: int = 2,
) -> DataFrame:
    """Judge URLs; adds ``host``, ``path``, ``rule``, ``n_strict``, ``n_soft`` and ``verdict``.

    A fitting rule decides. Otherwise one strict term, or ``min_soft`` different
    soft ones, block the URL. A null URL or one without ``://`` has an empty host
    and path, fits no rule and is allowed. Input columns that carry a result's
    name are replaced.
    """

    @F.pandas_udf("struct<n_strict:int,n_soft:int>")
    def terms(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(strict, soft) if (strict or soft) else None
        for addresses in batches:
            counts = [count_terms(automaton, a.lower()) if automaton else (0, 0) for a in addresses]
            yield pd.DataFrame(counts, columns=["n_strict", "n_soft"])

    parsed = with_replaced(pages, {"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    parsed = with_replaced(
        parsed,
        {
            "_rule": matching_rule(F.col("host"), F.col("path"), rules),
            "_terms": terms(F.concat("host", "path")),
        },
    )
    bad = (F.col("_terms.n_strict") > 0) | (F.col("_terms.n_soft") >= min_soft)
    return with_replaced(
        parsed,
        {
            "rule": F.col("_rule.rule"),
            "n_strict": F.col("_terms.n_strict"),
            "n_soft": F.col("_terms.n_soft"),
            "verdict": F.coalesce(F.col("_rule.verdict"), F.when(bad, "block").otherwise("allow")),
        },
    ).drop("_rule", "_terms")
