"""A quality classifier learned from trusted positives and unlabelled text.

Positive-unlabelled learning: only good documents are marked, and the rest of
the web is a mixture of good and bad. With the class prior ``p``, the risk on
bad documents is that of the unlabelled text less ``p`` times that of the
positives. It can't be negative in truth, so where it turns negative on the
sample the fit steps back (the non-negative unbiased risk).

The model is linear over hashed words and word shapes (``Abc!!`` is ``Aa!``),
so scoring a document is one pass over its words inside a task.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus

BUCKETS = 1 << 12
POSITIVES, UNLABELLED = 3_000, 6_000  # documents in the sample that the model is fitted on, at most
STEPS, RATE, DECAY = 150, 0.08, 1e-4
KEEP = 0.3
MEMO_WORDS = 50_000
SHAPES = ((re.compile(r"[^\W\d_]+"), lambda m: "A" if m[0].isupper() and len(m[0]) > 1 else "Aa" if m[0][0].isupper()
           else "a"), (re.compile(r"\d+"), "0"), (re.compile(r"(\W)\1+"), r"\1"))
REPEATED, BIAS = 2 * BUCKETS, 2 * BUCKETS + 1


class WordFeatures(dict):
    """Buckets of a word: of the word itself, and of its shape."""

    def __missing__(self, word: str) -> int:
        shape = word
        for pattern, by in SHAPES:
            shape = pattern.sub(by, shape)
        found = zlib.crc32(word.lower().encode()) % BUCKETS * BUCKETS + zlib.crc32(shape.encode()) % BUCKETS
        if len(self) < MEMO_WORDS:  # frequent words come early
            self[word] = found
        return found

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Features and their values for a whole text; an empty one has only the bias."""
        words = (text or "").split()
        both = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        same = np.count_nonzero(both[1:] == both[:-1])
        found, counts = [], []
        for part, at in ((both // BUCKETS, 0), (both % BUCKETS, BUCKETS)):
            count = np.bincount(part, minlength=BUCKETS)
            found.append(np.flatnonzero(count) + at)
            counts.append(count[count > 0])
        share = np.log1p(100 * np.concatenate(counts) / max(1, len(words)))
        return np.append(np.concatenate(found), [REPEATED, BIAS]), np.append(share, [20 * same / max(1, len(words)), 1])


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def add_scores(self, docs: DataFrame, text: str = "text", out: str = "score") -> DataFrame:
        """Add ``out``, the chance from 0 to 1 that the whole text is good; replaces a column of that name."""
        sent = docs.sparkSession.sparkContext.broadcast(self.weights)  # 2 * BUCKETS + 2 numbers

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            features, weights = WordFeatures(), sent.value
            for batch in batches:
                margin = np.array([weights[i] @ v for i, v in map(features.of, batch)], np.float64)
                yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

        return docs.withColumn(out, score(text))


def fit_weights(positive: list[tuple], unlabelled: list[tuple], prior: float) -> np.ndarray:
    """Weights of least non-negative risk for samples of (features, values), by Adam steps."""
    samples = [*positive, *unlabelled]
    row = np.repeat(np.arange(len(samples)), [len(i) for i, _ in samples])
    column, value = (np.concatenate([s[i] for s in samples]) for i in (0, 1))
    known = np.arange(len(samples)) < len(positive)
    weights, mean, square = (np.zeros(BIAS + 1) for _ in range(3))
    weights[BIAS] = np.log(prior / (1 - prior))
    for step in range(1, STEPS + 1):
        margin = np.bincount(row, value * weights[column], len(samples))
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        as_bad = np.logaddexp(0, margin)  # loss of calling a document bad
        bad_risk = as_bad[~known].mean() - prior * as_bad[known].mean()
        # Slopes of the loss as good and as bad are chance - 1 and chance.
        good = np.where(known, prior * (chance - 1) / len(positive), 0)
        bad = np.where(known, -prior * chance / len(positive), chance / len(unlabelled))
        slope = np.bincount(column, value * (good + bad if bad_risk >= 0 else -bad)[row], BIAS + 1) + DECAY * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def sample_features(docs: DataFrame, text: str, most: int) -> list[tuple]:
    """Features of at most ``most`` documents, drawn by a hash of the text and row values."""
    chance = 1.2 * most / max(1, docs.count())

    @F.pandas_udf("found array<int>, share array<double>")
    def extract(texts: pd.Series) -> pd.DataFrame:
        features = WordFeatures()
        return pd.DataFrame(map(features.of, texts), columns=["found", "share"])

    drawn = docs.where(F.shiftrightunsigned(F.xxhash64(*docs.columns), 11) < int(min(1.0, chance) * 2**53))
    rows = drawn.select(extract(text).alias("x")).select("x.*").limit(most).toPandas()
    return list(zip(rows["found"], rows["share"]))


def fit_quality(positive: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> QualityModel:
    """Fit a model on samples of both tables, at most POSITIVES and UNLABELLED documents.

    ``prior`` is the share of good documents in ``unlabelled``. Without any
    positives or unlabelled text, every document scores the prior."""
    prior = min(max(prior, 0.01), 0.99)
    known, rest = sample_features(positive, text, POSITIVES), sample_features(unlabelled, text, UNLABELLED)
    if known and rest:
        return QualityModel(fit_weights(known, rest, prior))
    weights = np.zeros(BIAS + 1)
    weights[BIAS] = np.log(prior / (1 - prior))
    return QualityModel(weights)


def learning_rows(table: DataFrame) -> DataFrame:
    """Four fifths of the rows, by doc_id; the others judge the model."""
    return table.where(~held_out())


def held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def corpus_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the documents that ``labels`` marks good and on all learning documents as unlabelled text.

    The class prior is estimated as the share of good ones among the judged."""
    judged = learning_rows(labels).where("quality is not null")
    prior = judged.agg(F.avg("quality")).first()[0]
    good = judged.where("quality = 1").select("doc_id").distinct()
    texts = learning_rows(docs).select("doc_id", "text")
    return fit_quality(texts.join(good, "doc_id", "left_semi"), texts, 0.5 if prior is None else prior)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and whether it reaches 0.3."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    model = corpus_model(docs, read_corpus(spark, data_dir, "labels"))
    return model.add_scores(docs).select("doc_id", held_out().alias("held_out"), "score",
                                         (F.col("score") >= KEEP).cast("int").alias("predicted"))
