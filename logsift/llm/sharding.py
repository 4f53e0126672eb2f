"""Sharding by sampled splitters.

A size-weighted sample of the keys gives quantile boundaries, records are
range-partitioned between them, and ranges that turn out overfull are sampled
again and subdivided. There are many more ranges than shards, so placing the
ranges largest first, each in the emptiest shard, makes shard sizes near equal.

Records with equal keys stay together, unless their measured size is more than
a whole shard: then the row hash, which orders them, divides them too.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus, written

RANGES_PER_SHARD = 32
MAX_RANGES = 32_768
RANGE_BYTES = 256 << 20
SAMPLES_PER_RANGE = 8
OVERFULL = 4  # times the mean size of a range

Cut = tuple[int, int]  # key hash and row hash of a range's first record
LOWEST = -(2**63)


def weighted_sample(records: DataFrame, total: int, samples: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys, in order, and weights of a size-weighted sample of about ``samples`` records at most.

    ``total`` is the size of all records. Threshold sampling: a record is drawn
    with a chance of its size over ``total / samples``, surely from there on,
    and stands for the larger of both."""
    step = total / samples
    uniform = F.shiftrightunsigned(F.xxhash64("__key", "__row", F.lit(7)), 11) / F.lit(2.0**53)
    drawn = (records.where(uniform * step < F.col("__size")).select("__key", "__row", "__size").toPandas()
             .sort_values(["__key", "__row"]))
    return drawn[["__key", "__row"]].to_numpy(np.int64), np.maximum(drawn["__size"].to_numpy(np.float64), step)


def quantile_cuts(keys: np.ndarray, weights: np.ndarray, ranges: int, large: frozenset[int] = frozenset()) -> set[Cut]:
    """Boundaries of ``ranges`` equal shares of the sampled weight.

    A key that spans boundaries becomes a range of its own; if it is in ``large``, its rows are divided too."""
    if not len(keys):
        return set()
    ends = np.cumsum(weights)
    at = np.searchsorted(ends, ends[-1] * np.arange(1, ranges) / ranges)
    picked = [tuple(map(int, keys[i])) for i in at]
    spans = Counter(key for key, _ in picked)
    cuts = set()
    for key, row in picked:
        cuts.add((key, LOWEST))
        if spans[key] > 1:
            cuts.add((key + 1, LOWEST))
        if key in large:
            cuts.add((key, row))
    return cuts


def range_of(cuts: list[Cut]):
    """A Pandas UDF from key hash and row hash to the number of the range."""
    keys, rows = (np.array([c[i] for c in cuts], np.int64) for i in (0, 1))

    @F.pandas_udf("int")
    def find(key: pd.Series, row: pd.Series) -> pd.Series:
        k, r = key.to_numpy(np.int64), row.to_numpy(np.int64)
        low, high = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k, "right")
        out = high.copy()
        for first in np.unique(low[high - low > 1]):
            mine = (low == first) & (high - low > 1)
            last = high[mine][0]
            out[mine] = first + np.searchsorted(rows[first:last], r[mine], "right")
        return pd.Series(out.astype(np.int32))

    return find


def range_sizes(records: DataFrame, cuts: list[Cut]) -> pd.DataFrame:
    """Measured size, rows and keys of each range: a row for each range, at most."""
    return (records.withColumn("range", range_of(cuts)("__key", "__row")).groupBy("range")
            .agg(F.sum("__size").alias("size"), F.count(F.lit(1)).alias("rows"),
                 F.min("__key").alias("first"), F.max("__key").alias("last"),
                 F.min("__row").alias("low"), F.max("__row").alias("high")).toPandas())


def emptiest_first(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """Shard of each range: largest range first, each to the emptiest shard."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for number, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        full, shard = heapq.heappop(heap)
        out[number] = shard
        heapq.heappush(heap, (full + size, shard))
    return out


def shard_records(records: DataFrame, shards: int, key: str, size: str, row: list[str]) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, gapless from 0).

    ``key`` names what keeps records together (null is one key; only one that
    fills more than a shard is divided), ``size`` a
    positive number of bytes, and ``row`` the columns that tell records apart;
    records equal in all of them are interchangeable. Columns already called
    ``shard`` or ``slot`` are replaced. An empty table gives an empty table.
    ``records`` is read several times: pass a written table.
    """
    spark = records.sparkSession
    records = records.drop("shard", "slot").withColumns({
        "__key": F.xxhash64(F.col(key)), "__row": F.xxhash64(*[F.col(c) for c in row]),
        "__size": F.col(size).cast("long")})
    total = records.agg(F.sum("__size")).first()[0] or 0
    ranges = int(min(MAX_RANGES, max(RANGES_PER_SHARD * shards, total // RANGE_BYTES)))
    cuts = quantile_cuts(*weighted_sample(records, max(total, 1), ranges * SAMPLES_PER_RANGE), ranges)
    while True:
        ordered = sorted(cuts)
        found = range_sizes(records, ordered)
        one_key = found["first"] == found["last"]
        most = np.where(one_key, total / shards, OVERFULL * total / ranges)
        over = found[(found["size"] > most) & ((found["first"] < found["last"]) | (found["low"] < found["high"]))]
        if over.empty:
            break
        again = records.where(range_of(ordered)("__key", "__row").isin(over["range"].tolist()))
        parts = len(over) + int(2 * over["size"].sum() * ranges // total)
        cuts |= quantile_cuts(*weighted_sample(again, int(over["size"].sum()), parts * SAMPLES_PER_RANGE), parts,
                              frozenset(over["first"][over["first"] == over["last"]].tolist()))
        if len(cuts) == len(ordered):
            break
    sizes = {int(r): int(s) for r, s in zip(found["range"], found["size"])}
    counts = dict(zip(found["range"], found["rows"]))
    placed, ahead, begun = [], Counter(), emptiest_first(sizes, shards)
    for number in sorted(begun):
        placed.append((number, begun[number], ahead[begun[number]]))
        ahead[begun[number]] += int(counts[number])
    # One row for each range, so at most a few times MAX_RANGES.
    places = spark.createDataFrame(placed, "range int, shard int, ahead long")
    within = Window.partitionBy("__range").orderBy("__key", "__row")
    return (records.withColumn("__range", range_of(ordered)("__key", "__row"))
            .withColumn("__place", F.row_number().over(within))
            .join(F.broadcast(places.withColumnRenamed("range", "__range").withColumnRenamed("ahead", "__ahead")),
                  "__range")
            .withColumn("slot", F.col("__ahead") + F.col("__place") - 1)
            .drop("__range", "__place", "__ahead", "__key", "__row", "__size"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Place every document in one of 24 shards of near equal bytes; equal texts stay together.

    A document weighs its UTF-8 bytes plus 8; a null text has no bytes."""
    raw = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    docs = written(read_corpus(spark, data_dir, "documents").select(
        "doc_id", (F.length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.xxhash64("text").alias("text_key")), "shard-sizes")
    return shard_records(docs, shards, "text_key", "size", ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
