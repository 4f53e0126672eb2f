"""URL filters: pattern rules indexed by their rarest literal token.

Every rule names literal tokens that any URL it matches must hold. A rule is
filed under the one that is rarest among all URLs; a URL's own tokens fetch the
few rules filed under them, and only those run their regular expression. The
cost of a URL so hardly depends on the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus

TOKEN = r"[a-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Blocks or allows the addresses (host + path) that ``pattern`` matches.

    ``literals`` are whole tokens of lower-case letters and digits that every
    match contains. Of the rules that match, the longest ``name`` decides."""

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for ``host`` and its subdomains, for paths that start with ``path``."""
    # The path's last token may go on in the URL, unless something closes it.
    whole = re.findall(TOKEN + r"(?=[^a-z0-9])", path)
    return Rule(host + path, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}",
                (*re.findall(TOKEN, host), *whole))


SITE_RULES = (
    site_rule("allow", "com"),
    site_rule("block", "example.com", "/en/"),
    site_rule("allow", "www.example.com", "/en/"),
    site_rule("block", "net", "/es/"),
    site_rule("block", "net", "/fr/"),
)
# Hosts of link farms, whatever their domain; they only judge what no site rule does.
SPAM_RULES = tuple(Rule(word, "block", rf"(?:[^/]*[.-])?{word}(?:[.:-][^/]*)?(?:/.*)?\Z", (word,))
                   for word in ("spam", "casino", "viagra", "porn", "xxx", "warez"))


def host_of(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: str) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(addresses: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """In how many addresses each literal of the rules occurs: a row for each literal at most."""
    literals = sorted({t for r in rules for t in r.literals})
    tokens = F.array_distinct(F.regexp_extract_all(F.translate("address", UPPER, LOWER), F.lit(TOKEN), F.lit(0)))
    found = (addresses.select(F.explode(F.array_intersect(tokens, F.array(*map(F.lit, literals)))).alias("token"))
             .groupBy("token").count().collect())
    return dict.fromkeys(literals, 0) | {r["token"]: r["count"] for r in found}


def judge(addresses: DataFrame, rules: Sequence[Rule], out: str) -> DataFrame:
    """Add struct ``out`` (rule, verdict) for the text column ``address``: of the longest matching rule, else null."""
    counts = token_counts(addresses, rules)
    index: dict[str, list[int]] = defaultdict(list)
    for i, rule in enumerate(rules):
        index[min(rule.literals, key=lambda t: (counts[t], t))].append(i)
    by_length = sorted(range(len(rules)), key=lambda i: (-len(rules[i].name), rules[i].name))
    order = {i: n for n, i in enumerate(by_length)}

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compiled = [re.compile(r.pattern, re.S) for r in rules]
        tokens = re.compile(TOKEN)
        for batch in batches:
            found = []
            for address in batch:
                fetched = {i for t in set(tokens.findall(address.translate(lower))) & index.keys() for i in index[t]}
                hit = next((i for i in sorted(fetched, key=order.get) if compiled[i].match(address)), None)
                found.append((None, None) if hit is None else (rules[hit].name, rules[hit].verdict))
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    lower = str.maketrans(UPPER, LOWER)
    return addresses.withColumn(out, match("address"))


def filter_urls(pages: DataFrame, url: str = "url", site_rules: Sequence[Rule] = SITE_RULES,
                spam_rules: Sequence[Rule] = SPAM_RULES) -> DataFrame:
    """Add struct ``filter`` (host, path, rule, verdict) to ``pages``, replacing a column of that name.

    The longest matching site rule decides, and is named; else a spam rule;
    else the page is allowed. A null URL, or one without ``://``, has an empty
    host and path and is allowed."""
    rows = pages.drop("filter").withColumns({"__host": host_of(url), "__path": path_of(url)})
    rows = rows.select(F.struct("*").alias("page"), F.concat("__host", "__path").alias("address"))
    rows = judge(judge(rows, site_rules, "site"), spam_rules, "spam")
    verdict = F.coalesce("site.verdict", "spam.verdict", F.lit("allow"))
    return rows.select("page.*", F.struct(
        F.col("page.__host").alias("host"), F.col("page.__path").alias("path"), F.col("site.rule").alias("rule"),
        verdict.alias("verdict")).alias("filter")).drop("__host", "__path")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding site rule and verdict of every page."""
    return filter_urls(read_corpus(spark, data_dir, "pages").select("page_id", "url")).select("page_id", "filter.*")
