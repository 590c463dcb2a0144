"""URL rules, found through their rarest literal token.

A rule is a host with the start of a path, as in ``example.com/en/``, which also covers all subdomains; a pattern in
which ``^`` stands for one character that is no letter or digit (or for the end) and ``*`` for anything; or a line of a
public filter list (``filter_list``). Each rule is filed under that of its whole words which the URLs at hand contain
least often. The words of a URL lead to the few rules that can match it, and only these run as regular expressions, so a
long rule list costs little more than a short one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.common import quote

ALLOW, BLOCK = "allow", "block"
WORD = re.compile("[A-Za-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """What a rule matches and what then holds; ``host_rule`` and ``listed`` tell the notations apart."""

    text: str
    verdict: str
    host_rule: bool = False
    listed: bool = False

    def regex(self) -> re.Pattern:
        if self.host_rule:
            return re.compile(r"//(?:[^/?#]*\.)?" + re.escape(self.text))
        text, start, end, flags = self.text, "(?s:.*?)", "", re.S
        separator = "[^a-zA-Z0-9]"
        if self.listed:
            separator, flags = "[^a-zA-Z0-9_.%-]", re.S | re.I | re.A
            if text.startswith("||"):
                text, start = text[2:], r"//(?:[^/?#]*\.)?"
            elif text.startswith("|"):
                text, start = text[1:], ""
            if text.endswith("|"):
                text, end = text[:-1], r"\Z"
        parts = {"^": rf"(?:{separator}|\Z)", "*": ".*"}
        return re.compile(start + "".join(parts.get(c) or re.escape(c) for c in text) + end, flags)

    def tokens(self) -> list[str]:
        """Words that are whole words of any URL that the rule matches."""
        text = f"/{self.text}" if self.host_rule else self.text
        return [m[0].lower() for m in WORD.finditer(text) if m.start() and text[m.start() - 1] != "*"
                and m.end() < len(text) and text[m.end()] != "*"]

    def rank(self) -> tuple:
        """Sorts rules by precedence."""
        return not self.host_rule, not (self.listed and self.verdict == ALLOW), -len(self.text), self.text


def filter_list(lines: Iterable[str]) -> Iterator[Rule]:
    """Rules from lines in the usual syntax of ad and site filters.

    ``||`` starts at a host or one of its subdomains, ``|`` at either end of the address, ``^`` is a separator or the
    end, ``*`` anything, and ``@@`` marks exceptions, which go before all other patterns. Comments and headers are passed
    over, and so are rules for parts of a page and rules with options after ``$``, as these don't speak of whole pages.
    Addresses are compared without scheme and query.
    """
    for line in map(str.strip, lines):
        if not line or line[0] in "![" or "$" in line or re.search("#[@?$]*#", line):
            continue
        text = re.sub(r"^\|https?://", "|//", line.removeprefix("@@"))
        if text.strip("|*^"):
            yield Rule(text, ALLOW if line.startswith("@@") else BLOCK, listed=True)


#: Words of sites that carry no text worth learning from.
UNWANTED = [Rule(f"^{word}^", BLOCK) for word in
            ("adult", "porn", "xxx", "sex", "casino", "gambling", "betting", "pills", "viagra", "warez", "ads",
             "adserver", "doubleclick", "malware", "phishing")]


def host(url: Column) -> Column:
    """Host in lower case: what follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """Path: what follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(address: str) -> set[str]:
    return {word.lower() for word in WORD.findall(address)}


def rule_index(addresses: DataFrame, rules: list[Rule]) -> dict[str | None, list[int]]:
    """Numbers of the rules by their rarest token in ``addresses``, a single column; those without tokens under None."""
    tokens = [rule.tokens() for rule in rules]
    sent = addresses.sparkSession.sparkContext.broadcast({t for of_rule in tokens for t in of_rule})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for address in batch.iloc[:, 0]:
                found.update(_words(address) & sent.value)
        yield pd.DataFrame({"token": list(found.keys()), "urls": list(found.values())}).astype({"token": str, "urls": "int64"})

    counts = addresses.mapInPandas(count, "token string, urls bigint").groupBy("token").agg(F.sum("urls").alias("urls"))
    seen = dict(map(tuple, counts.collect()))
    index = defaultdict(list)
    for i, of_rule in enumerate(tokens):
        index[min(of_rule, key=lambda t: (seen.get(t, 0), t), default=None)].append(i)
    return dict(index)


@cache
def _regex(rule: Rule) -> re.Pattern:
    return rule.regex()


def judge(pages: DataFrame, rules: Iterable[Rule], url_col: str = "url") -> DataFrame:
    """All other columns of ``pages``, then host, path, rule and verdict.

    Host rules go before patterns and longer rules before shorter ones. Without a matching rule, ``rule`` is null and
    the page is allowed; so are null URLs and those without ``://``.
    """
    rules = sorted(set(rules), key=Rule.rank)
    url = F.col(quote(url_col))
    address = F.concat(F.lit("//"), host(url), path(url))
    sent = pages.sparkSession.sparkContext.broadcast((rule_index(pages.select(address.alias("address")), rules), rules))

    @F.pandas_udf("rule string, verdict string")
    def first_match(addresses: pd.Series) -> pd.DataFrame:
        index, ranked = sent.value

        def best(address: str) -> tuple[str | None, str]:
            candidates = sorted(i for token in (None, *_words(address)) for i in index.get(token, ()))
            found = next((ranked[i] for i in candidates if _regex(ranked[i]).match(address)), None)
            return (found.text, found.verdict) if found else (None, ALLOW)

        return pd.DataFrame([best(a) for a in addresses], columns=["rule", "verdict"], dtype=object)

    results = ["host", "path", "rule", "verdict"]
    kept = [F.col(quote(c)) for c in pages.columns if c.lower() not in results]
    match = first_match(address)
    return pages.select(*kept, host(url).alias("host"), path(url).alias("path"), match["rule"].alias("rule"),
                        match["verdict"].alias("verdict"))
