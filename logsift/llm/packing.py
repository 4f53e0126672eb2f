"""Packing token pieces into sequences by a linear grouping scheme.

Only the histogram of piece lengths decides the packing, so the plan is made
from at most ``capacity`` counts however many documents there are:

1. *Linear grouping*: the large pieces, longest first, are cut into groups of
   equal cardinality, and each counts as long as the longest of its group.
2. *Few-size configurations*: for the largest size still open, a knapsack over
   the other sizes finds the fullest sequence, used as often as demand allows.
3. *Substitution*: the real lengths take the places of the rounded ones.
4. *Best fit*: small pieces, longest first, go where least room is left.

Everything is kept as runs of equal sequences. Tasks then give each piece its
place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.common import hash_piece, read_corpus, running_total, written

CAPACITY = 2048
GROUPS = 256
SMALL = 8  # pieces of at most capacity / SMALL tokens are best-fitted
MEMO_WORDS, MEMO_STEMS = 150_000, 400_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
WORD_END = "</w>"  # how the vocabulary marks a token that ends a word
# A capital sigma has two lower-case forms, and that of a dotted capital I is two characters.
ODD_CAPITALS = {"\u03a3", "\u0130"}
PIECES = ("doc_id long, row long, piece int, start long, length long, ids_crc32 long")


class WordTokens(dict):
    """Token ids, as little-endian bytes, of what stands between blanks.

    The vocabulary never joins text across white space, nor letters with the
    marks behind them, and ignores case. So a document's ids are those of its
    words in turn, and every stem is tokenized once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        # Spark runs a task on each core, so threads of the tokenizer would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.stems = {"": b""}

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self) > MEMO_WORDS:
            self.clear()
        parts = {w: split_marks(w) for w in words if w not in self}
        known = self.stems
        new = list({p for pair in parts.values() for p in pair if p not in known})
        found = self.encode_letters([p for p in new if p.isalpha() and ODD_CAPITALS.isdisjoint(p)])
        found.update(self.encode_each([p for p in new if p not in found]))
        # A full memo keeps its stems: frequent ones come early, and most of the later ones never again.
        if len(known) < MEMO_STEMS:
            known.update(found)
        for word, (stem, marks) in parts.items():
            self[word] = ((found[stem] if stem in found else known[stem])
                          + (found[marks] if marks in found else known[marks]))
        return b"".join(map(self.__getitem__, words))

    def encode_each(self, parts: list[str]) -> dict[str, bytes]:
        encoded = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return {part: np.array(ids.ids, "<u4").tobytes() for part, ids in zip(parts, encoded)}

    def encode_letters(self, stems: list[str]) -> dict[str, bytes]:
        """Tokenize stems of letters as one text and cut it where words end; none if that doesn't fit."""
        text = self.tokenizer.encode_batch_fast([" ".join(stems)], add_special_tokens=False)[0]
        ids = np.array(text.ids, "<u4")
        ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
        if len(ends) != len(stems):
            return {}
        data = ids.tobytes()
        return {stem: data[a:b] for stem, a, b in zip(stems, [0, *ends], ends)}


def split_marks(word: str) -> tuple[str, str]:
    """Letters in lower case and the marks behind them; any other word whole."""
    stem = word.rstrip(MARKS)
    plain = stem.isalpha() and ODD_CAPITALS.isdisjoint(stem)
    return (stem.lower(), word[len(stem):]) if plain else (word, "")


@dataclass
class TokenMemo:
    """One memo for all tasks of a Python worker that tokenize the same table.

    Broadcast it: a worker then drops it with its next task of another kind, and
    the memory is free for that."""

    path: str

    @cached_property
    def words(self) -> WordTokens:
        return WordTokens(self.path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every document of (doc_id, row, text).

    An id 0 ends each document; a null text is an empty one."""
    memo = docs.sparkSession.sparkContext.broadcast(TokenMemo(tokenizer))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = memo.value.words
        for batch in batches:
            out = []
            for doc, row, text in zip(batch["doc_id"], batch["row"], batch["text"]):
                ids = tokens.encode(text or "") + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc, row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(out, columns=["doc_id", "row", "piece", "start", "length", "ids_crc32"]).astype(
                {"doc_id": "Int64"})

    return docs.select("doc_id", "row", "text").mapInPandas(cut, PIECES)


@dataclass
class Run:
    """``count`` like sequences from number ``first`` on, each filled up to ``used``."""

    first: int
    count: int
    used: int


@dataclass
class Place:
    """Pieces of ``length`` from ``rank`` on: ``each`` in a row into each sequence from ``first`` on."""

    length: int
    rank: int
    first: int
    each: int
    offset: int


def fullest(sizes: list[int], left: list[int], start: int, room: int) -> list[int]:
    """Indexes of sizes from ``start`` on, in stock, that fill ``room`` best."""
    by = np.full(room + 1, -1, np.int32)  # last size used to reach a sum
    by[0] = len(sizes)
    for i in range(start, len(sizes)):
        size = sizes[i]
        for _ in range(min(left[i], room // size)):
            new = (by[:-size or None] >= 0) & (by[size:] < 0)
            if not new.any():
                break
            by[size:][new] = i
        if by[room] >= 0:
            break
    total = int(np.flatnonzero(by >= 0)[-1])
    out = []
    while total:
        out.append(int(by[total]))
        total -= sizes[out[-1]]
    return out


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Place]:
    """Places for all pieces counted in ``histogram`` (length: pieces)."""
    places: list[Place] = []
    runs: list[Run] = []
    rank = dict.fromkeys(histogram, 0)
    opened = 0

    # Linear grouping: [rounded size, runs of (length, pieces)] of each group.
    large = [(n, c) for n, c in sorted(histogram.items(), reverse=True) if n > capacity // SMALL and c]
    full = -(-sum(c for _, c in large) // groups)
    stock: list[list[list[int]]] = []
    room = 0
    for length, count in large:
        while count:
            if not room or stock[-1][0][0] != length and length == capacity:
                stock.append([])
                room = full
            take = min(room, count)
            stock[-1].append([length, take])
            count, room = count - take, room - take
    sizes = [g[0][0] for g in stock]
    left = [sum(c for _, c in g) for g in stock]

    for i, size in enumerate(sizes):
        while left[i]:
            left[i] -= 1
            config = [i, *fullest(sizes, left, i, capacity - size)]
            left[i] += 1
            need = {g: config.count(g) for g in config}
            times = min(left[g] // n for g, n in need.items())
            for g, n in need.items():
                left[g] -= n * times
            # Substitution: real lengths in runs; like sequences share a run.
            parts = [Run(opened, times, 0)]
            opened += times
            for g in config:
                filled = []
                for part in parts:
                    while part.count:
                        length, count = stock[g][0]
                        take = min(count, part.count)
                        places.append(Place(length, rank[length], part.first, 1, part.used))
                        rank[length] += take
                        filled.append(Run(part.first, take, part.used + length))
                        part.first, part.count = part.first + take, part.count - take
                        stock[g][0][1] -= take
                        if not stock[g][0][1]:
                            stock[g].pop(0)
                parts = filled
            runs += parts

    # Best fit: runs by the room they have left.
    open_runs: dict[int, list[Run]] = {}
    for run in runs:
        open_runs.setdefault(capacity - run.used, []).append(run)
    for length, count in sorted(((n, c) for n, c in histogram.items() if n <= capacity // SMALL), reverse=True):
        while count:
            fitting = [r for r in open_runs if r >= length and open_runs[r]]
            if fitting:
                run = open_runs[min(fitting)].pop()
            else:
                run = Run(opened, max(1, count // (capacity // length)), 0)
                opened += run.count
            each = min((capacity - run.used) // length, count)
            take = min(run.count, count // each)
            places.append(Place(length, rank[length], run.first, each, run.used))
            rank[length] += each * take
            count -= each * take
            for part in (Run(run.first, take, run.used + each * length),
                         Run(run.first + take, run.count - take, run.used)):
                if part.count:
                    open_runs.setdefault(capacity - part.used, []).append(part)
    return places


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a written table of ``token_pieces``."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    places = sorted(plan_sequences(histogram, capacity), key=lambda p: (p.length, p.rank))
    table = np.array([(p.length, p.rank, p.first, p.each, p.offset) for p in places], np.int64).reshape(-1, 5)

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        key = (table[:, 0] << 48) + table[:, 1]
        _, since, first, each, offset = table[np.searchsorted(key, (length << 48) + rank, "right") - 1].T
        turn, place = np.divmod(rank - since, each)
        return pd.DataFrame({"sequence_id": first + turn, "offset": offset + place * length})

    ranked = running_total(pieces.withColumn("__order", F.xxhash64("row", "piece")), "length",
                           ["__order", "row", "piece"], hash_piece(F.col("__order")), F.lit(1), "__rank")
    return (ranked.withColumn("__at", find("length", "__rank"))
            .select(*pieces.columns, "__at.sequence_id", "__at.offset"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` (doc_id, text; other columns are ignored) into sequences.

    A row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset. Rows that repeat, or share a doc_id, are packed each by itself.
    An empty table gives an empty table."""
    docs = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    return place_pieces(written(token_pieces(docs, tokenizer, capacity), "pieces"), capacity).drop("row")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 tokens of the word vocabulary."""
    return pack_documents(read_corpus(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
