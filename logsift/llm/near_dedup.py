"""Near-duplicate documents by ProbMinHash, banding and verification.

A text is a set of five-word shingles, weighted by how often each occurs. Every
shingle sends arrivals of a Poisson process whose rate is its weight, each to a
random register; a register keeps the shingle that arrives first, and a shingle
stops once it is later than the slowest register. Two texts agree in a register
with a chance of their probability Jaccard similarity. A second signature gives
all shingles one weight and so follows the plain Jaccard similarity of the sets,
however often the part repeats in which two texts differ.

1. Equal texts are one text from here on.
2. Texts that agree in all registers of a band share a list. Where their whole
   signatures of either kind are similar too, they join a group of suspects.
3. Within each group of suspects, the real shingle sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus, written
from logsift.llm.linking import components, connect_lists

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 20, 4
REGISTERS = BANDS * ROWS
# Share of equal registers that makes suspects: 4 standard errors below SIMILAR.
SUSPECT = SIMILAR - 4 * math.sqrt(SIMILAR * (1 - SIMILAR) / REGISTERS)
MEMO_WORDS = 20_000
BATCH_SHINGLES = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingles(dict):
    """Hashed shingles of texts; remembers the hashes of words."""

    def __missing__(self, word: str) -> int:
        found = xxhash.xxh64_intdigest(word.encode())
        if len(self) < MEMO_WORDS:  # frequent words come early
            self[word] = found
        return found

    def of(self, text: str | None) -> np.ndarray:
        """A hash for every five words in a row; a shorter text is one shingle, one without words has none."""
        words = (text or "").split()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(SHINGLE, len(words))
        total = np.zeros(max(0, len(words) - width + 1) if words else 0, np.uint64)
        for i in range(width):
            total = total * ODD + hashes[i:len(words) - width + 1 + i]
        return mix(total)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """REGISTERS shingles, as 32-bit numbers, for each text with at least one shingle."""
    unique = [np.unique(s, return_counts=True) for s in sets]
    doc = np.repeat(np.arange(len(sets)), [len(u) for u, _ in unique])
    shingle = np.concatenate([u for u, _ in unique])
    weight = 1 + np.log(np.concatenate([c for _, c in unique]))
    first = np.full(len(sets) * REGISTERS, np.inf)
    owner = np.zeros(len(first), np.uint32)
    time = np.zeros(len(shingle))
    turn = np.zeros(1, np.uint64)
    while len(doc):
        turn += np.uint64(1)
        chance = mix(shingle + turn * ODD)
        time += -np.log(((chance >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight
        register = doc * REGISTERS + (mix(chance ^ ODD) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(first, register, time)
        won = first[register] == time
        owner[register[won]] = shingle[won].astype(np.uint32)
        going = time < first.reshape(-1, REGISTERS).max(axis=1)[doc]
        doc, shingle, weight, time = doc[going], shingle[going], weight[going], time[going]
    return owner.reshape(-1, REGISTERS)


def both_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The weighted and the equally weighted signature of each text; they differ if shingles repeat."""
    found = np.repeat(signatures(sets)[:, None], 2, axis=1)
    distinct = [np.unique(s) for s in sets]
    repeats = [i for i, s in enumerate(sets) if len(distinct[i]) < len(s)]
    if repeats:
        found[repeats, 1] = signatures([distinct[i] for i in repeats])
    return found


def sketch_texts(texts: DataFrame) -> DataFrame:
    """(id, signature, bands) for (id, text), of both signatures; texts without words get no row."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for batch in batches:
            sets = [shingles.of(t) for t in batch["text"]]
            sizes = np.array([len(s) for s in sets])
            part = (np.cumsum(sizes) // BATCH_SHINGLES)
            for n in np.unique(part[sizes > 0]):
                at = np.flatnonzero((part == n) & (sizes > 0))
                found = both_signatures([sets[i] for i in at])
                bands = np.zeros((len(at), 2, BANDS), np.uint64)
                for row in range(ROWS):
                    bands = mix(bands * ODD + found.reshape(-1, 2, BANDS, ROWS)[..., row] + np.uint64(row + 1))
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64))
                yield pd.DataFrame({"id": batch["id"].to_numpy()[at], "signature": [s.tobytes() for s in found],
                                    "bands": list(bands.reshape(len(at), -1).view(np.int64))})

    return texts.mapInPandas(sketch, "id long, signature binary, bands array<long>")


def similar_signatures(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(b"".join(part["signature"]), np.uint32).reshape(-1, 2, REGISTERS)
    linked = np.zeros((len(found), len(found)), bool)
    asks = np.flatnonzero(part["asks"])
    for kind in range(1 if (found[:, 0] == found[:, 1]).all() else 2):
        equal = np.zeros((len(asks), len(found)), np.uint8)
        for register in found[:, kind].T:
            equal += register[asks, None] == register
        linked[asks] |= equal >= SUSPECT * REGISTERS
    linked |= linked.T
    return linked, linked


def similar_sets(similar: float):
    """Links texts whose shingle sets have a Jaccard similarity of at least ``similar``."""

    def links(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        shingles = Shingles()
        # A text without words gets a shingle of its own, so it is like no other.
        sets = [np.unique(shingles.of(t)) for t in part["text"]]
        sets = [s if len(s) else np.array([i], np.uint64) for i, s in enumerate(sets)]
        sizes = np.array([len(s) for s in sets])
        number = np.unique(np.concatenate(sets), return_inverse=True)[1]
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(number.max() + 1, np.int32)
        linked = np.zeros((len(sets), len(sets)), bool)
        for i in np.flatnonzero(part["asks"]):
            start, size = starts[i], sizes[i]
            marked[number[start:start + size]] = 1
            common = np.add.reduceat(marked[number], starts)
            marked[number[start:start + size]] = 0
            linked[i] = common >= similar * (sizes + size - common) - 1e-9
        linked |= linked.T
        return linked, linked

    return links


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(doc_id, class_id) for every row of ``docs`` (doc_id, text; others are ignored).

    Documents are in one class if a chain of links joins them: equal texts, or
    five-word shingle sets with a Jaccard similarity of at least ``similar``.
    ``class_id`` is the smallest doc_id of the class. A document with a null
    text, or without words, is only like those with the same text; rows that
    share a doc_id are one document; a row without doc_id has no class."""
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text", F.lit(1).alias("weight"))
    keys = written(known.select("id", F.coalesce(F.md5(F.encode("text", "UTF-8")), F.lit("null")).alias("key")),
                   "text-keys")
    first = keys.groupBy("key").agg(F.min("id").alias("least"))
    copies = written(keys.join(first, "key").select("id", "least"), "copies")

    # Copies were sketched with the rest, which moves less than bringing texts to their keys would.
    firsts = copies.where("id = least").select("id").distinct()
    sketches = written(sketch_texts(known.select("id", "text")).join(firsts, "id", "left_semi"), "sketches")
    bands = sketches.select(F.explode(F.array_distinct("bands")).alias("list"), "id")
    alike = connect_lists(bands, sketches.select("id", "signature", F.lit(1).alias("weight")), similar_signatures)
    suspects = components(alike).select(F.col("component").alias("list"), "id")
    links = connect_lists(suspects, known, similar_sets(similar))
    classes = components(links.unionByName(copies))
    return docs.join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document; a document is kept if it is the first of its class."""
    found = near_duplicates(read_corpus(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("class_id"))
