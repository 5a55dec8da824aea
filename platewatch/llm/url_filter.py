"""URL filters: allow and block rules found through one literal token each.

A rule is a regular expression over the address ``host + path`` together with
the whole words (runs of letters and digits) that any address it fits must
hold.  The rule is filed under the word that is rarest in the table, so an
address runs only the few expressions filed under its own words, however many
rules there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = re.compile(r"[^\W_]+")


@dataclass(frozen=True)
class UrlRule:
    """``name`` is reported for site rules and ranks them: the longest that fits decides."""

    pattern: str
    words: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule such as ``example.org/es/``: the host with all its subdomains, and a path prefix.

    The last word of the path may go on in an address (``/en/1`` fits
    ``/en/17``), so it is only filed when something closes it in the rule.
    """
    host, slash, path = site.partition("/")
    closed = re.sub(r"[^\W_]+\Z", "", path)
    return UrlRule(rf"(?:[^/]*\.)?{re.escape(host.lower() + slash + path)}",
                   tuple(WORDS.findall(f"{host} {closed}".lower())), verdict, site)


def word_rule(phrase: str, verdict: str = "block") -> UrlRule:
    """A rule for a phrase such as ``casino`` or ``free-bets`` standing as whole words in the address."""
    return UrlRule(rf".*(?<![^\W_]){re.escape(phrase)}(?![^\W_])", tuple(WORDS.findall(phrase.lower())), verdict)


# A word of a list rule that has something on both sides, so that no longer word fits.
_CLOSED_WORD = re.compile(r"(?<=[^*])(?<![^\W_])[^\W_]+(?![^\W_])(?=[^*])")
_SEPARATOR = r"(?:[^\w.%-]|\Z)"


def list_rule(line: str) -> UrlRule:
    """One rule of a filter list, such as ``||ads.example^``, ``/banner/*/img^`` or ``@@||example.org/news|``."""
    verdict = "allow" if line.startswith("@@") else "block"
    body = re.sub(r"\A\|(?:https?:)?//", "|", line.removeprefix("@@"))
    if len(body) > 2 and body[0] == body[-1] == "/":
        return UrlRule(f"(?i:.*?(?:{body[1:-1]}))", (), verdict)
    start = r"(?:[^/]*?\.)??" if body.startswith("||") else "" if body.startswith("|") else ".*?"
    literal = body.strip("|")
    parts = [_SEPARATOR.join(map(re.escape, part.split("^"))) for part in literal.split("*")]
    parts[-1] += r"\Z" * body.endswith("|")
    # The first place that fits a part is as good as any later one, so none is tried twice.
    pattern = f"(?>{start}" + ")(?>.*?".join(parts) + ")"
    closed = "|" * body.startswith("|") + literal + "|" * body.endswith("|")
    return UrlRule(f"(?i:{pattern})", tuple(_CLOSED_WORD.findall(closed.lower())), verdict)


def read_rule_list(lines: Iterable[str]) -> list[UrlRule]:
    """The address rules of a list in the common format of ad blockers, for ``other_rules``.

    ``||`` stands for a host and its subdomains, ``|`` for the start or end of the
    address, ``^`` for a separator, ``*`` for anything and ``/…/`` for a regular
    expression.  Exceptions (``@@``) come first, as they outdo all other rules.
    Comments, rules on page elements and rules with options (``$``) are left out:
    they say nothing about an address alone.  Rules see host and path, no query.
    """
    texts = [line.strip() for line in lines]
    rules = [list_rule(text) for text in texts if text and text[0] not in "![" and "$" not in text and not re.search("#[@?]?#", text)]
    return sorted(rules, key=lambda rule: rule.verdict != "allow")


# Words that mark gambling, adult, advertising, spam and counterfeit-medicine addresses.
UNWANTED_PHRASES = [
    "adult", "ads", "bets", "betting", "casino", "escort", "gambling", "lottery", "malware", "payday",
    "phishing", "pills", "poker", "porn", "slots", "spam", "torrent", "viagra", "warez", "xxx",
]
UNWANTED_RULES = [word_rule(phrase) for phrase in UNWANTED_PHRASES]


def url_host(url: Column) -> Column:
    """Host: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    after = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    return F.translate(F.regexp_extract(after, r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path: from the end of the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def count_rule_words(addresses: DataFrame, rules: list[UrlRule]) -> dict[str, int]:
    """How many addresses hold each word that some rule could be filed under."""
    wanted = sorted({word for rule in rules for word in rule.words})
    held = F.array_intersect(F.regexp_extract_all(F.lower("_address"), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)),
                             F.lit(wanted))
    return {row["word"]: row["count"]
            for row in addresses.select(F.explode(held).alias("word")).groupBy("word").count().collect()}


def file_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[tuple[int, UrlRule]]]:
    """Rules by their rarest word; a rule without words is filed under the empty word and always runs."""
    index = defaultdict(list)
    for order, rule in enumerate(rules):
        index[min(rule.words, key=lambda w: (counts.get(w, 0), w), default="")].append((order, rule))
    return dict(index)


def filter_urls(pages: DataFrame, site_rules: list[UrlRule], other_rules: list[UrlRule] = UNWANTED_RULES,
                url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest site rule that fits decides and is named in ``rule``; ties go
    to the rule given first.  Without one, the first fitting rule of
    ``other_rules`` decides, else the address is allowed.  A NULL url or one
    without ``://`` has an empty host and path and is allowed.  Repeated rows
    stay repeated; other columns pass through, and columns named like a
    result are replaced.
    """
    rules = [*site_rules, *other_rules]
    address = F.concat(F.coalesce(url_host(F.col(url_col)), F.lit("")), F.coalesce(url_path(F.col(url_col)), F.lit("")))
    index = file_rules(rules, count_rule_words(pages.select(address.alias("_address")), rules))

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compiled = {word: [(order, re.compile(rule.pattern, re.S).match, rule) for order, rule in filed]
                    for word, filed in index.items()}
        always = compiled.get("", [])

        def decide(text: str) -> tuple[str | None, str]:
            fits = [(rule.name is None, -len(rule.name or ""), order, rule)
                    for word in set(WORDS.findall(text.lower())) & compiled.keys()
                    for order, match, rule in compiled[word] if match(text)]
            fits += [(rule.name is None, -len(rule.name or ""), order, rule)
                     for order, match, rule in always if match(text)]
            best = min(fits, key=lambda fit: fit[:3], default=None)
            return (best[3].name, best[3].verdict) if best else (None, "allow")

        for batch in batches:
            yield pd.DataFrame([decide(text) for text in batch], columns=["rule", "verdict"])

    judge.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    judged = F.pandas_udf(judge, "rule string, verdict string")(address)
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "_judged")]
    return (pages.select(*[F.col(f"`{c}`") for c in kept],
                         F.coalesce(url_host(F.col(url_col)), F.lit("")).alias("host"),
                         F.coalesce(url_path(F.col(url_col)), F.lit("")).alias("path"),
                         judged.alias("_judged"))
            .select(*[F.col(f"`{c}`") for c in kept], "host", "path", "_judged.rule", "_judged.verdict"))
