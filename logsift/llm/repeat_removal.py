"""Removal of repeated passages by grouping windows of bytes in passes.

A byte goes if a string of DEPTH bytes that covers it also starts earlier: in a
document with a smaller doc_id, or earlier in its own. Windows of DEPTH bytes
are grouped by hashes, never sorted as text, until the groups left are exactly
the repeated windows. What a pass finds unique takes no part in the next:

1. By the KEY bytes whose hash is smallest in the window. Equal windows have it
   at the same place, and runs of neighbouring windows share it, so that only
   some 3 rows for 100 bytes are grouped.
2. By all that a run covers. Runs equal in it repeat whole.
3. Of runs that share the first key only, as at the ends of a passage, each
   window by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus, written

DEPTH = 100
KEY = 32
SLICE_BITS = 17  # a task hashes up to 2^17 bytes at a time; its arrays take some 100 times as much memory
SETTLE_BYTES = 1 << 20  # runs of so many bytes are compared before they leave a task
TWINS = 1 << 15
ID = ["doc", "twin"]
CUT = [*ID, "text", "start", "windows", "first"]

random = np.random.default_rng(100)
BYTE = random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = int(random.integers(1, 2**61)) * 8 + 5
RUNS = "doc long, twin int, start long, windows int, first long, whole long"


def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base % 2**64, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RunFinder:
    """Runs of neighbouring windows with one first digit."""

    def __init__(self):
        size = (1 << SLICE_BITS) + 2 * DEPTH
        self.up, self.down = powers(BASE, size), powers(pow(BASE, -1, 2**64), size)

    def __call__(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, number of windows, first and second digit of the runs of the windows at ``starts``."""
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE[data] * self.up[:len(data)], out=sums[1:])
        keys = spread((sums[KEY:] - sums[:-KEY]) * self.down[:len(data) - KEY + 1])
        # Smallest key in each window, with its place in the low bits: of equal keys, the first.
        place = np.uint64((1 << SLICE_BITS + 1) - 1)
        least = (keys & ~place) | np.arange(len(keys), dtype=np.uint64)
        width, wanted = 1, DEPTH - KEY + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least[starts] & place).astype(np.int64)
        begin = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        windows = np.diff(np.append(begin, len(starts)))
        start, anchor = starts[begin], anchor[begin]
        whole = (sums[start + windows + DEPTH - 1] - sums[start]) * self.down[start]
        whole = spread(whole + (anchor - start).astype(np.uint64) * np.uint64(BASE))
        return start, windows, keys[anchor].view(np.int64), whole.view(np.int64)


def slices(texts: pd.Series) -> Iterator[tuple[bytes, list[tuple[int, int, int, int]]]]:
    """Texts' bytes joined to slices of bounded size, and (row, start in text, start in slice, windows) in each.

    A text longer than a slice goes on in the next, so that each window is in one slice."""
    most = 1 << SLICE_BITS
    data, parts, size = [], [], 0
    for row, text in enumerate(texts):
        raw = (text or "").encode()
        at = 0
        while len(raw) - at >= DEPTH:
            take = min(len(raw) - at, most - size + DEPTH - 1)
            if take >= DEPTH:
                data.append(raw[at:at + take])
                parts.append((row, at, size, take - DEPTH + 1))
                size += take
                at += take - DEPTH + 1
            if size >= most:
                yield b"".join(data), parts
                data, parts, size = [], [], 0
    if parts:
        yield b"".join(data), parts


def find_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    find = RunFinder()
    for batch in batches:
        doc, twin = batch["doc"].to_numpy(), batch["twin"].to_numpy()
        found, size = [], 0
        for data, parts in slices(batch["text"]):
            row, at, begin, windows = np.array(parts).T
            starts = np.concatenate([np.arange(b, b + n) for b, n in zip(begin, windows)])
            start, count, first, whole = find(np.frombuffer(data, np.uint8), starts)
            part = np.searchsorted(begin, start, "right") - 1
            found.append(pd.DataFrame({
                "doc": doc[row[part]], "twin": twin[row[part]], "start": start - begin[part] + at[part],
                "windows": count, "first": first, "whole": whole}))
            size += len(data)
            if size >= SETTLE_BYTES:
                yield settle_repeats(pd.concat(found, ignore_index=True))
                found, size = [], 0
        if found:
            yield settle_repeats(pd.concat(found, ignore_index=True))


def settle_repeats(runs: pd.DataFrame) -> pd.DataFrame:
    """Mark runs that an equal one of ``runs`` precedes, by a negative number of windows.

    They are settled, so they need not meet the others under their first digit:
    a line that fills a third of the corpus is no hot key. Neighbours are joined."""
    order = runs.sort_values(["first", "whole", *ID, "start"]).reset_index()
    same = order[["first", "whole"]].eq(order[["first", "whole"]].shift()).all(axis=1).to_numpy()
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    place = order[[*ID, "start"]].to_numpy()
    settled = np.zeros(len(runs), bool)
    settled[order["index"]] = same & (place != place[leader]).any(axis=1)
    if not settled.any():
        return runs
    done = runs[settled]
    joined = (done[ID].eq(done[ID].shift()).all(axis=1) & (done["start"] == (done["start"] + done["windows"]).shift()))
    total = done["windows"].groupby((~joined).cumsum().to_numpy()).sum().to_numpy()
    done = done[~joined].assign(windows=-total)
    number = done["doc"].to_numpy().view(np.uint64) * np.uint64(BASE) + done["start"].to_numpy().astype(np.uint64)
    return pd.concat([runs[~settled], done.assign(first=spread(number * np.uint64(BASE)).view(np.int64))])


def cut_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes that the runs of each document cover, a row for each run."""
    for batch in batches:
        for doc, twin, text, runs, windows, first in zip(*map(batch.get, CUT)):
            raw = text.encode()
            yield pd.DataFrame({"doc": doc, "twin": twin, "start": runs, "first": first,
                                "data": [raw[s:s + n + DEPTH - 1] for s, n in zip(runs, windows)]})


def lists(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows of each document as one array for each column."""
    items = rows.groupBy(*ID).agg(F.collect_list(F.struct(*columns)).alias("items"))
    return items.select(*ID, *[F.col(f"items.{c}").alias(c) for c in columns])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(doc, twin, start, windows): runs of windows in ``texts`` (doc, twin, text) that start earlier, too."""
    runs = texts.select(*ID, "text").mapInPandas(find_runs, RUNS)
    alike, equal = Window.partitionBy("first"), Window.partitionBy("first", "whole").orderBy(*ID, "start")
    shared = written(
        runs.withColumn("again", (F.rank().over(equal) > 1) | (F.col("windows") < 0))
        .withColumn("mixed", F.min("whole").over(alike) != F.max("whole").over(alike))
        .where("again or mixed").withColumn("windows", F.abs("windows")).drop("whole", "mixed"), "shared-runs")
    # Equal runs are equal in every window, so only the first of them is looked into.
    # All columns go along: the texts are then shuffled once, for this join and the last.
    edges = (texts.join(lists(shared.where("not again"), "start", "windows", "first"), ID)
             .mapInPandas(cut_runs, "doc long, twin int, start long, first long, data binary"))
    hashes = F.transform(F.sequence(F.lit(1), F.length("data") - DEPTH + 1),
                         lambda i: F.xxhash64(F.substring("data", i, F.lit(DEPTH))))
    single = Window.partitionBy("first", "window").orderBy(*ID, "start")
    again = (edges.repartition("first").select(*ID, "start", "first", F.posexplode(hashes).alias("n", "window"))
             .withColumn("start", F.col("start") + F.col("n"))
             .withColumn("again", F.rank().over(single) > 1).where("again"))
    return shared.where("again").select(*ID, "start", "windows").unionByName(
        again.select(*ID, "start", F.lit(1).alias("windows")))


def removed_runs(size: int, starts: np.ndarray | None, windows: np.ndarray | None) -> list[tuple[int, int]]:
    """Maximal runs (from, to) of bytes that the windows cover."""
    if starts is None or not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    begin, end = starts[order], np.maximum.accumulate((starts + windows + DEPTH - 1)[order])
    new = np.append(True, begin[1:] > end[:-1])
    return list(zip(begin[new].tolist(), end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)].tolist()))


def kept_bytes(raw: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for run in runs for x in run), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))


REST = "text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def without_repeats(text: pd.Series, starts: pd.Series, windows: pd.Series) -> pd.DataFrame:
    out = []
    for t, s, w in zip(text, starts, windows):
        raw = (t or "").encode()
        runs = removed_runs(len(raw), s, w)
        kept = kept_bytes(raw, runs)
        out.append((t if not runs else kept.decode(errors="ignore"), len(raw), len(raw) - len(kept), len(runs),
                    hashlib.sha256(kept).hexdigest()))
    return pd.DataFrame(out, columns=["text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", out: str = "rest") -> DataFrame:
    """Add struct ``out`` to ``docs``: what is left of each text, and its measures.

    The struct has text, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the bytes left). A character that is cut in two is left out
    of ``text``. A null text has no bytes. Rows that share an id are told apart
    by their text; rows equal in both are one document. A null id comes first.
    A column already called ``out`` is replaced."""
    docs = docs.drop(out)
    null = F.lit(-(2**63))
    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in (id_column, text)}
    texts = docs.select(F.coalesce(F.col(id_column), null).alias("doc"),
                        F.coalesce(F.pmod(F.xxhash64(text), F.lit(TWINS)).cast("int"), F.lit(0)).alias("twin"),
                        F.col(text).alias("text"), *[F.col(c).alias(n) for c, n in others.items()])
    spans = lists(repeated_windows(texts), "start", "windows")
    columns = {c: F.col(n) for c, n in others.items()} | {id_column: F.nullif("doc", null), text: F.col("text")}
    return (texts.join(spans, ID, "left")
            .withColumn("rest", F.pandas_udf(without_repeats, REST)("text", "start", "windows"))
            .select(*[columns[c].alias(c) for c in docs.columns], F.col("rest").alias(out)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur before."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "rest.n_bytes", "rest.n_removed", "rest.n_spans", "rest.kept_sha256")
