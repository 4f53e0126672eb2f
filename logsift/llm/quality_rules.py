"""Quality rules as a short-circuit cascade.

On a bounded sample, each rule's running time and share of rejected documents
are measured; rules then run in falling order of rejection per cost, and a
rejected document meets no further rule. A document is kept if no rule rejects
it, so the order changes the time taken and never the result.
"""

from __future__ import annotations

import operator
import re
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus

WINDOW = 8
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 1 << 14
SYMBOLS = b"#*$%&|<>"
BLANKS = re.compile(rb"[^\x20\x09-\x0D]")


class Page:
    """A text with the measurements that rules share; each is made when first asked for."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def raw(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()  # at ASCII blanks only

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.raw.count, b" \t\n\v\f\r"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.raw.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.raw.split(b"\n") if BLANKS.search(line)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of eight words that occur at least twice."""
        windows = len(self.words) - WINDOW + 1
        if windows < 2:
            return 0
        numbers: dict[bytes, int] = {}
        ids = [numbers.setdefault(w, len(numbers)) for w in self.words]
        if len(numbers) == len(ids):
            return 0
        ids = np.array(ids)
        # Equal windows get equal numbers: of one word, then of two, four and eight.
        for width in (1, 2, 4):
            pairs = ids[:-width] * (int(ids.max()) + 1) + ids[width:]
            ids = np.unique(pairs, return_inverse=True)[1]
        again = np.bincount(ids)[ids] > 1
        covered = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(covered, np.flatnonzero(again), 1)
        np.add.at(covered, np.flatnonzero(again) + WINDOW, -1)
        return int((np.cumsum(covered) > 0).sum())


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells whether a text is to go."""

    name: str
    rejects: Callable[[Page], bool]


RULES = (
    Rule("many symbols", lambda p: 10 * p.n_symbols > len(p.words)),
    Rule("repeated lines", lambda p: 2 * p.n_dup_lines > p.raw.count(b"\n") + 1),
    Rule("stuttering", lambda p: 5 * sum(map(operator.eq, p.words, p.words[1:])) > len(p.words)),
    Rule("capital letters", lambda p: 2 * sum(map(str.isupper, p.text)) > p.word_chars),
    Rule("shouting", lambda p: 10 * p.raw.count(b"!!") > len(p.words)),
    Rule("word length", lambda p: not 2 * len(p.words) <= p.word_chars <= 20 * len(p.words)),
    Rule("no letters", lambda p: 2 * sum(map(str.isalpha, p.text)) < p.word_chars),
)


def rule_order(docs: DataFrame, rules: Sequence[Rule], text: str = "text") -> list[Rule]:
    """``rules`` by rejected documents per second, measured on a sample.

    The sample is of at most SAMPLE_DOCS texts, drawn by a hash, none over
    SAMPLE_CHARS characters; it only decides the order. Texts that fail the base
    don't count, as they never meet the rules."""
    chance = 2 * SAMPLE_DOCS / max(1, docs.count())
    sample = (docs.where(F.length(text) <= SAMPLE_CHARS).select(text)
              .where(F.shiftrightunsigned(F.xxhash64(text), 11) < int(min(1.0, chance) * 2**53))
              .limit(SAMPLE_DOCS).toPandas()[text])
    sample = [t for t in sample if not base_failed(Page(t))]
    gain = {}
    for rule in rules:
        pages = [page for page in map(Page, sample) if page.words]  # the base has split the words
        began = time.process_time()
        rejected = sum(map(rule.rejects, pages))
        gain[rule.name] = rejected / (time.process_time() - began + 1e-6)
    return sorted(rules, key=lambda r: -gain[r.name])


def cascade(page: Page, rules: Sequence[Rule]) -> bool:
    """Whether ``page`` passes all ``rules``; stops at the first that rejects it."""
    return not any(rule.rejects(page) for rule in rules)


def base_failed(page: Page) -> bool:
    """Fewer than 20 words, or over 30% of them in repeated windows."""
    return len(page.words) < 20 or 100 * page.n_repeat_words > 30 * len(page.words)


JUDGED = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean")


def judge_texts(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES, out: str = "rules") -> DataFrame:
    """Add struct ``out`` to ``docs``: the base measurements, base_failed and kept.

    A column already called ``out`` is replaced. Null counts as empty text, and
    an empty text fails. The rules run only on texts that pass the base."""
    docs = docs.drop(out)
    ordered = rule_order(docs, rules, text)

    @F.pandas_udf(JUDGED)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in JUDGED.split(", ")]
        for batch in batches:
            found = []
            for page in map(Page, batch):
                failed = base_failed(page)
                found.append((len(page.words), page.word_chars, page.n_symbols, page.n_dup_lines,
                              page.n_repeat_words, failed, not failed and cascade(page, ordered)))
            yield pd.DataFrame(found, columns=names)

    return docs.withColumn(out, judge(text))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict of the quality rules for every document."""
    return judge_texts(read_corpus(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "rules.*")
