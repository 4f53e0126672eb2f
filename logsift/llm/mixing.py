"""Mixing sources to target weights on a low-discrepancy schedule.

The documents of a source, shuffled, form a tape of words that repeats. Slots
of the schedule take equal blocks from the tapes: slot ``i`` belongs to the
source in whose share of [0, 1) the golden-ratio point ``i * phi mod 1`` falls,
and its rank among the source's slots is the number of the block. Every
stretch of the schedule is therefore close to the target weights. The points
can miss a small source; slots added in between give each source all it needs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.common import PIECE_BITS, hash_piece, read_corpus, running_total, written

WEIGHTS = (5, 2, 1)  # of the sources in code-point order, repeating; null comes last
SHARE = 1.5  # words of the mix over words of the corpus
MOST = 2  # times that a source, and so a document, is taken at most
BLOCK_WORDS = 2048
LEAST_SLOTS = 1 << 16  # a small corpus gets smaller blocks, so that targets are still met closely
GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # 2^64 / phi
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text"):
    """Number of words between ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def target_words(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                 most: int = MOST) -> list[float]:
    """Words to take from each source: ``share`` of all, by weight, none above ``most`` times its size.

    What a full source can't take is shared anew among the others by weight."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    target = [0.0] * len(sizes)
    open_, rest = set(range(len(sizes))), share * sum(sizes)
    while open_:
        unit = rest / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * unit >= most * sizes[i]}
        for i in full or open_:
            target[i] = float(most * sizes[i]) if full else weight[i] * unit
        rest -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return target


def schedule(spark: SparkSession, targets: list[float], block: int) -> DataFrame:
    """Turns (slot, source_no, block) for all blocks of ``block`` words that the sources need for ``targets``.

    Slots rise along the schedule, with gaps. A source can have a few turns more than it needs."""
    total = sum(targets)
    slots = int(total / block * 1.01) + 64 if total else 0
    ends = np.cumsum(targets) / (total or 1)

    @F.pandas_udf("int")
    def owner(slot: pd.Series) -> pd.Series:
        point = (slot.to_numpy(np.uint64) * GOLDEN) / 2.0**64
        return pd.Series(np.minimum(np.searchsorted(ends, point, "right"), len(ends) - 1).astype(np.int32))

    turns = spark.range(slots).select(F.col("id").alias("slot"), owner("id").alias("source_no"))
    has = {r["source_no"]: r["count"] for r in turns.groupBy("source_no").count().collect()}
    lacks = [i for i, t in enumerate(targets) for _ in range(-(-int(t) // block) - has.get(i, 0))]
    # Added turns are spread by golden-ratio points, too, each behind the slot that its point falls on.
    width = len(lacks) + 1
    added = [((n * int(GOLDEN) % 2**64 * slots >> 64) * width + n, i) for n, i in enumerate(lacks, 1)]
    turns = turns.withColumn("slot", F.col("slot") * width).unionByName(
        spark.createDataFrame(added, "slot long, source_no int"))
    piece = F.floor(F.col("slot") / (width * max(1, -(-slots // 2**PIECE_BITS))))
    return running_total(turns, "source_no", ["slot"], piece, F.lit(1), "block")


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                  most: int = MOST) -> tuple[DataFrame, DataFrame]:
    """Schedule the words of ``docs`` (row, key, source, size) for a mix of the sources.

    Returns the sources (source, source_no, source_size, target) and the spans
    (slot, row, pass, start, words): in its slot, the mix takes ``words`` words
    of the document from word ``start`` on; ``pass`` counts repeats of its
    source. ``row`` tells rows apart; ``key`` is a hash of their contents that
    shuffles them, so reruns agree. Documents without words have no spans. The
    table of sources is planned in one place: a row for each source.
    """
    spark = docs.sparkSession
    found = docs.groupBy("source").agg(F.sum("size").alias("size")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [int(r["size"]) for r in found]
    targets = target_words(sizes, weights, share, most)
    sources = spark.createDataFrame(
        [(r["source"], i, sizes[i], targets[i]) for i, r in enumerate(found)],
        "source string, source_no int, source_size long, target double")
    block = int(max(1, min(BLOCK_WORDS, sum(targets) // LEAST_SLOTS)))
    slots = schedule(spark, targets, block)

    tape = running_total(
        docs.join(sources, docs["source"].eqNullSafe(sources["source"])).where("size > 0")
        .select("row", "key", "size", "source_no", "source_size", F.floor("target").alias("target")),
        "source_no", ["key", "row"], hash_piece(F.col("key")), F.col("size"), "at")
    passes = (tape.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most - 1))))
              .withColumn("from", F.col("at") + F.col("pass") * F.col("source_size"))
              .withColumn("to", F.least(F.col("from") + F.col("size"), F.col("target")))
              .where(F.col("from") < F.col("to")))
    parts = passes.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
    low = F.greatest(F.col("from"), F.col("block") * block)
    high = F.least(F.col("to"), (F.col("block") + 1) * block)
    spans = parts.join(slots, ["source_no", "block"]).select(
        "slot", "row", "pass", (low - F.col("from")).alias("start"), (high - low).alias("words"))
    return sources, spans


def mixed_texts(docs: DataFrame, text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix of ``docs`` as documents: one row for each document and pass of its source.

    All columns stay, and all texts are whole: the document in which a source
    reaches its target is taken if the mix wants half of its words or more.
    Documents without words are not taken."""
    docs = written(docs.withColumn("__row", F.monotonically_increasing_id()), "mix-input")
    sizes = docs.select(F.col("__row").alias("row"), F.xxhash64(text, "__row").alias("key"),
                        F.col(source).alias("source"), word_count(text).alias("size"))
    _, spans = mix_documents(written(sizes, "mix-sizes"), **options)
    taken = spans.groupBy(F.col("row").alias("__row"), "pass").agg(F.sum("words").alias("__words")).drop("pass")
    return docs.join(taken, "__row").where(2 * F.col("__words") >= word_count(text)).drop("__row", "__words")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources, of 150% of the corpus, takes from each document.

    ``slot`` is the first turn of the schedule that takes from it: any long
    stretch of documents in this order is near the target mix."""
    docs = written(read_corpus(spark, data_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("doc_id", "text").alias("key"),
        "source", word_count().alias("size")), "mix-sizes")
    sources, spans = mix_documents(docs)
    taken = spans.groupBy("row").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    return (docs.join(taken, "row", "left")
            .join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", F.coalesce("words", F.lit(0)).alias("taken"), "source",
                    "slot"))
