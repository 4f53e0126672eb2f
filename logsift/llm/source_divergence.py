"""How far the words of each source stray from those of the other sources of its language.

Each task counts the terms of whole documents by language and source: how often
they occur, and in how many documents. Full counters are emptied into the
shuffle; common terms so send a row for each task and source and not one for each
occurrence. There the counts of a term are merged into a stripe, its count in
each source. Stripes give the divergences: blocks of terms meet the totals of
their language, and only sums and the leading terms of a block leave it. All
arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus, written

MIN_DOCS = 3             # documents of its language that a term must be in
TOP_TERMS = 200
SCALE = 1_000_000_000    # shares are whole numbers of billionths, plus 1
STRIPES = 300_000        # terms that a task holds at most before it sends them on, but for those of one document
SENT = 20_000            # terms sent at once
BLOCK_TERMS = 2_000      # merged stripes whose divergences are computed together
CELLS = 4_000_000        # numbers of a matrix of terms by sources

# Letters stay, A-Z in lower case, and so does every byte of other alphabets; the rest separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def terms(text: str) -> list[bytes]:
    """Runs of letters and non-ASCII characters, as UTF-8 with only A-Z lower-cased."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences ``n`` and documents ``docs`` of each (lang, source, term) of documents (text, lang, source).

    A term sent on before comes again with what was counted since."""
    counters: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def emptied() -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, docs) in counters.items():
            # Both counters met their terms in the same order.
            found, n, within = list(occurrences), list(occurrences.values()), list(docs.values())
            for at in range(0, len(found), SENT):
                part = pa.array(found[at:at + SENT], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(part)), pa.repeat(source, len(part)), part,
                     pa.array(n[at:at + SENT], pa.int64()), pa.array(within[at:at + SENT], pa.int64())],
                    ["lang", "source", "term", "n", "docs"])
        counters.clear()

    held = 0
    for batch in batches:
        for text, *group in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
            occurrences, docs = counters.setdefault(tuple(group), (Counter(), Counter()))
            held -= len(docs)
            found = terms(text)
            occurrences.update(found)
            docs.update(dict.fromkeys(found).keys())
            held += len(docs)
            if held >= STRIPES:
                yield from emptied()
                held = 0
    yield from emptied()


def merged_stripes(docs: DataFrame) -> DataFrame:
    """One stripe (lang, term, sources, counts) for each term in MIN_DOCS documents of its language or more."""
    return (docs.select("text", "lang", "source")
            .mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
            .repartition("lang", "term")  # serves both groupings
            .groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("stripe"))
            .where(F.col("docs") >= MIN_DOCS)
            .select("lang", "term", F.col("stripe.source").alias("sources"), F.col("stripe.n").alias("counts")))


def shares(counts: np.ndarray, totals: np.ndarray | int, kept: int) -> np.ndarray:
    """1 + the smoothed share of each count in its total, in billionths rounded down."""
    if counts.size and counts.max() >= 2 ** 63 // SCALE - 1:
        counts = counts.astype(object)  # numbers of any size
    return (1 + SCALE * (counts + 1) // (totals + kept)).astype(np.int64)


def strays(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def block_divergences(stripes: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """What a block of merged stripes adds to the result; ``groups`` has (source, total, kept) of all sources of the language."""
    groups = groups.sort_values("source", ignore_index=True)
    lang, names = groups["lang"].iloc[0], groups["source"].to_numpy()
    totals, kept = groups["total"].to_numpy(np.int64), int(groups["kept"].iloc[0])
    place = pd.Series(np.arange(len(names)), index=names)
    pairs, found = np.zeros((len(names), len(names)), dtype=np.int64), []
    rows = max(CELLS // len(names), 1)
    for at in range(0, len(stripes), rows):
        part = stripes[at:at + rows]
        counts = np.zeros((len(part), len(names)), dtype=np.int64)
        counts[np.repeat(np.arange(len(part)), part["sources"].map(len)), place[np.concatenate(part["sources"].to_numpy())]] = \
            np.concatenate(part["counts"].to_numpy())
        p, q = shares(counts, totals, kept), shares(counts.sum(1), int(totals.sum()), kept)
        for i in range(len(names)):
            pairs[i] += strays(p[:, i, None], p).sum(0)
            more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
            found.append(pd.DataFrame({"source": names[i], "item": part["term"].to_numpy()[more],
                                       "value": strays(p[more, i], q[more])}))
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    out = [pd.DataFrame({"part": "pair", "source": names[i], "item": names[j], "value": pairs[i, j]})]
    if found:
        leading = pd.concat(found).sort_values(["value", "item"], ascending=[False, True]).groupby("source").head(TOP_TERMS)
        out.append(leading.assign(part="term"))
    return pd.concat(out).assign(lang=lang)[["lang", "source", "part", "item", "value"]]


def source_divergences(docs: DataFrame) -> DataFrame:
    """Divergences between the sources of each language in ``docs`` (text, lang, source; others are ignored).

    A share is 1 + the billionths that a term has of all kept terms in a group,
    with 1 added to each count. Two shares p and q stray by (p - q)^2 / q,
    rounded down. Returns (lang, source, part, item, value, rank):

    * part ``pair``: for each other source of the language, the sum over all kept terms.
    * part ``term``: the TOP_TERMS terms that the source has more of than its language.

    Null text, lang and source are empty text. A source without kept terms has
    its pairs as well, and so has each source of a language without any."""
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    stripes = written(merged_stripes(docs), "stripes")
    counted = (stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e"))
               .groupBy("lang", F.col("e.sources").alias("source")).agg(F.sum("e.counts").alias("total")))
    kept = stripes.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    groups = (docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left").join(kept, "lang", "left")
              .fillna(0, ["total", "kept"]))
    blocks = stripes.count() // BLOCK_TERMS + 1
    numbered = stripes.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    parts = (numbered.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
             .applyInPandas(lambda a, b: block_divergences(a, b), "lang string, source string, part string, item string, value long"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS)))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergences between the sources of all documents."""
    return source_divergences(read_corpus(spark, data_dir, "documents"))
