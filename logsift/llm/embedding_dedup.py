"""Near-duplicate embeddings by an index of nearest reference points.

A vector is described by the set of reference points nearest to it; which of
them is nearer plays no part. Vectors
almost parallel share most of them, so each is filed in inverted lists, one for
every three of its nearest points, and vectors that share at least three points
meet in a list. There the cosine is computed in double precision.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus, written
from logsift.llm.linking import components, link_lists

SIMILAR = 0.98
PIVOTS = 256
NEAREST, SHARED = 7, 3
SAMPLE = 4096  # vectors that reference points are chosen from
APART = 0.8  # cosine of two reference points, at most


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length 1, in double precision; scaled first, so that squares stay in range."""
    matrix = np.stack([np.asarray(v, np.float64) for v in vectors])
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """PIVOTS reference points for each length of vector in a bounded sample of ``vectors``.

    Sampled vectors far from each other, then random directions."""
    chance = 2 * SAMPLE / max(1, vectors.count())
    drawn = (vectors.where(F.shiftrightunsigned(F.xxhash64("embedding"), 11) < int(min(1.0, chance) * 2**53))
             .select("embedding").limit(SAMPLE).toPandas()["embedding"])
    found = {}
    for size, group in drawn.groupby(drawn.map(len)):
        chosen = np.empty((0, size))
        for vector in unit(group):
            if len(chosen) < PIVOTS and (chosen @ vector < APART).all():
                chosen = np.vstack([chosen, vector])
        found[size] = chosen
    return {size: np.vstack([v, random_directions(size, PIVOTS - len(v))]) for size, v in found.items()}


def random_directions(size: int, count: int) -> np.ndarray:
    found = np.random.default_rng(size).normal(size=(count, size))
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def nearest_pivots(pivots: dict[int, np.ndarray]):
    """A Pandas UDF from vectors to their NEAREST reference points, by number."""

    @F.pandas_udf("array<int>")
    def describe(vectors: pd.Series) -> pd.Series:
        out = pd.Series(index=vectors.index, dtype=object)
        for size, group in vectors.groupby(vectors.map(len)):
            points = pivots[size] if size in pivots else random_directions(size, PIVOTS)
            near = np.argsort(-(unit(group) @ points.T), axis=1, kind="stable")[:, :NEAREST]
            out[group.index] = pd.Series(list(np.sort(near, axis=1).astype(np.int32)), index=group.index)
        return out

    return describe


def same_direction(similar: float):
    """Which vectors of a list are linked, and whose three smallest shared points name the list."""

    def links(part: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        if part["embedding"].map(len).nunique() > 1 or part["label"].nunique() > 1:
            # Two lists under one hash: vectors link within their own.
            alike = part["label"].astype(str) + "/" + part["embedding"].map(len).astype(str)
            linked = np.zeros((len(part), len(part)), bool)
            for at in part.groupby(alike.to_numpy()).indices.values():
                matrix = unit(part["embedding"].iloc[at])
                linked[np.ix_(at, at)] = matrix @ matrix.T >= similar
        else:
            matrix = unit(part["embedding"])
            linked = matrix @ matrix.T >= similar
        near, last = np.stack(part["near"]), int(part["list"].iloc[0]) & (PIVOTS - 1)
        has = np.zeros((len(part), PIVOTS + 1), np.float32)
        np.put_along_axis(has, np.where(near <= last, near, PIVOTS), 1, axis=1)
        return linked, has[:, :PIVOTS] @ has[:, :PIVOTS].T == SHARED

    return links


def near_duplicate_vectors(vectors: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) with equal labels and a cosine of at least ``similar``.

    Returns (vec_id, n_links, component_id, kept) for every row; other columns
    are ignored. A row is kept if it is the smallest of its component. Vectors link with nothing if they or their label are null, or
    if they are empty, zero, or hold null or non-finite numbers; nor do vectors
    of different lengths. Equal vectors are compared once. Rows that share a
    vec_id are taken as equal vectors are: each counts."""
    vectors = vectors.select("vec_id", "embedding", "label")
    number = "x is not null and not isnan(x) and abs(x) < double('infinity')"
    usable = F.expr(f"vec_id is not null and label is not null and size(embedding) > 0 and "
                    f"forall(embedding, x -> {number}) and exists(embedding, x -> x <> 0)")
    vectors = vectors.withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = written(vectors.where("usable").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight")), "distinct-vectors")
    described = written(distinct.withColumn("near", nearest_pivots(choose_pivots(distinct))("embedding")), "described")
    # A list is named by 40 bits for label and length, and 8 for each of its three points.
    threes = F.array(*[F.shiftleft(F.col("near")[i].cast("long"), 16) + F.shiftleft(F.col("near")[j], 8)
                       + F.col("near")[k] for i, j, k in combinations(range(NEAREST), SHARED)])
    kind = F.shiftleft(F.xxhash64("label", F.size("embedding")), 24)
    lists = (described.select("id", kind.alias("kind"), F.explode(threes).alias("three"))
             .select("id", F.col("kind").bitwiseOR(F.col("three")).alias("list")))
    found = written(link_lists(lists, described, same_direction(similar)), "vector-links")
    result = (described.select("label", "embedding", "id", "weight")
              .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
              .join(components(found.select("id", "least")), "id", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (vectors.where("usable").join(result, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
            .unionByName(vectors.where("not usable").select(
                "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of one label, at a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
