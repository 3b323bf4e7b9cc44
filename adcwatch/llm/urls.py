"""Judge URLs by pattern rules.

Each rule is indexed by its rarest literal token, rarity being counted over the URLs at hand.  A URL's
tokens fetch the rules that could match, and only those run their regular expressions."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"


class Rule(NamedTuple):
    """A verdict for URLs whose host and path match ``pattern``.

    Each of the ``tokens`` must appear in every match as a whole: with no letter or digit before or after it
    there.  A rule without tokens runs on every URL."""

    verdict: str
    name: str
    pattern: str
    tokens: tuple[str, ...]


def site(verdict: str, place: str) -> Rule:
    """A rule for a host with its subdomains and a path prefix, such as ``example.org/docs/``."""
    whole = re.findall(TOKEN, re.sub("[a-z0-9]+$", "", place.lower()))  # the last one may go on in a URL
    return Rule(verdict, place, rf"(?:[^/]*\.)?{re.escape(place)}", tuple(whole))


def host_word(verdict: str, word: str) -> Rule:
    """A rule for hosts with this word between dots and hyphens."""
    return Rule(verdict, "", rf"(?:[^/]*[.-])?{word}[.-]", (word,))


def folder(verdict: str, *names: str) -> Rule:
    """A rule for paths that hold these folders in a row."""
    return Rule(verdict, "", rf".*?/{'/'.join(names)}/", names)


SITES = [site("allow", "org/"), site("block", "example.org/es/"), site("block", "example.org/en/1"), site("allow", "com/fr/"), site("block", "com/de/")]
#: For pages that no site rule covers: advertising, tracking, and the usual trades of link farms.
PATTERNS = [
    *[host_word("block", word) for word in ("ads", "adserver", "adult", "bets", "betting", "casino", "pills", "poker", "spam")],
    *[folder("block", *names) for names in (("ad",), ("ads",), ("banner",), ("track", "click"), ("track", "clicks"))],
]


def judge_urls(pages: DataFrame, sites: list[Rule] = SITES, patterns: list[Rule] = PATTERNS, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict) for every row.

    The host is what follows ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased, and the path what
    follows up to ``?`` or ``#``; both are empty for a null URL or one without ``://``.  The longest matching site rule
    decides.  Without one, ``rule`` is null and a matching pattern blocks; all else is allowed."""
    rules = [*sites, *patterns]
    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = pages.select(F.col(id_col).alias("id"), host.alias("host"), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    literals = sorted({t for r in rules for t in r.tokens})
    tokens = rows.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), 0))).alias("token"))
    seen = {r["token"]: r["count"] for r in tokens.where(F.col("token").isin(literals)).groupBy("token").count().collect()}  # no more than the rules' own tokens
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = defaultdict(list)
        for place, rule in enumerate(rules):
            rarest = min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default="")
            index[rarest].append((place >= len(sites), -len(rule.name), place, re.compile(rule.pattern, re.DOTALL), rule))
        split = re.compile(TOKEN)
        for batch in batches:
            found = []
            for host, path in zip(batch["host"], batch["path"]):
                address = host + path
                candidates = [c for t in {"", *split.findall(address.lower())} for c in index.get(t, ())]
                hit = next((c[4] for c in sorted(candidates, key=lambda c: c[:3]) if c[3].match(address)), None)
                found.append((hit.name or None, hit.verdict) if hit else (None, "allow"))
            yield batch.assign(rule=[f[0] for f in found], verdict=[f[1] for f in found])

    return rows.mapInPandas(run, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", id_col)
