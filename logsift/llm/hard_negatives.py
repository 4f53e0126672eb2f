"""Hard negatives: for an anchor and a positive, rows of other labels that score almost as high as the positive.

Candidates are sorted along a Hilbert curve and written as Parquet blocks, so
that a block holds vectors that lie close together. Its zone map has the least
and the greatest value of each dimension. With those, interval arithmetic bounds
the inner product of an anchor with every vector of the block, and an anchor
only reads the blocks whose bounds meet its windows of wanted scores.

Anchors meet zone maps, and later blocks, in groups of bounded size, spread over
all tasks. Vectors are whole numbers, so scores and bounds are exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsift.llm.common import read_corpus, written

BLOCK_ROWS = 1_024       # vectors of a block
ANCHOR_ROWS = 2_048      # anchors that read blocks together
ZONE_ROWS = 1_024        # blocks whose zone maps are tested together
FILE_ROWS = 65_536       # vectors of a Parquet file
CURVE_DIMS, CURVE_BITS = 8, 7
POSITIVES, NEGATIVES = 5, 3
# A negative scores between these hundredths of the positive's score.
LEAST, MOST = 50, 95


def hilbert_key(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``cells``, whole numbers of ``bits`` bits in each dimension."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for row in x:
            high = (row >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(high, below, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def matrix(vectors: pd.Series) -> np.ndarray:
    """Whole-number vectors as rows of doubles, which hold scores below 2**53 exactly."""
    return np.vstack(vectors).astype(float)


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each anchor with any vector between ``low`` and ``high``, by zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def best_places(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of each row; of equal ones the first columns."""
    width = scores.shape[1]
    key = np.where(allowed, scores * width - np.arange(width), -np.inf)
    top = np.argpartition(-key, min(k, width) - 1, axis=1)[:, :k]
    rows = np.repeat(np.arange(len(key)), top.shape[1])
    found = np.isfinite(key[rows, top.ravel()])
    return rows[found], top.ravel()[found]


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, label, v): vectors with each component x as floor(256 * x), x as a double.

    Rows with a null vec_id, label or vector, or with a null or non-finite
    component, are left out. Of rows that share a vec_id one stays, the first
    by label and vector. Short vectors are filled up with zeros."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(vector).isNotNull() & ~bad)
    rows = rows.select("vec_id", F.col("label").cast("long").alias("label"),
                       F.transform(vector, lambda x: F.floor(x.cast("double") * 256)).alias("v"))
    size = rows.agg(F.max(F.size("v"))).first()[0] or 0
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("v")))
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", filled.alias("v"))).alias("row")).select("vec_id", "row.*")


def candidate_blocks(vectors: DataFrame) -> DataFrame:
    """``vectors``, a written table, as a Parquet table in the order of the Hilbert curve, with the ``block`` of each row.

    The curve runs through the dimensions with the most variance."""
    spread = (vectors.select(F.posexplode("v").alias("i", "x")).groupBy("i")
              .agg(F.var_pop("x").alias("var"), F.min("x").alias("low"), F.max("x").alias("high"))
              .orderBy(F.desc("var"), "i").limit(CURVE_DIMS).collect())
    dims = [r["i"] for r in spread]
    low = np.array([r["low"] for r in spread], dtype=float)
    step = np.array([r["high"] - r["low"] + 1 for r in spread], dtype=float)

    @F.pandas_udf("long")
    def place(v: pd.Series) -> pd.Series:
        if not dims or not len(v):
            return pd.Series(np.zeros(len(v), dtype=np.int64))
        return pd.Series(hilbert_key(((matrix(v)[:, dims] - low) * 2 ** CURVE_BITS // step), CURVE_BITS))

    files = vectors.count() // FILE_ROWS + 1
    # vec_id splits the copies of a common vector.
    ordered = (vectors.withColumn("curve", place("v")).repartitionByRange(files, "curve", "vec_id")
               .sortWithinPartitions("curve", "vec_id").withColumn("row", F.monotonically_increasing_id()))
    return written(ordered.select("vec_id", "label", "v", F.expr(f"row div {BLOCK_ROWS}").alias("block")), "candidate-blocks")


def zone_maps(blocks: DataFrame) -> DataFrame:
    """(block, first_label, last_label, low, high): what each block's labels and dimensions range over."""
    sides = (blocks.select("block", F.posexplode("v").alias("i", "x")).groupBy("block", "i")
             .agg(F.min("x").alias("low"), F.max("x").alias("high")).groupBy("block")
             .agg(F.array_sort(F.collect_list(F.struct("i", "low", "high"))).alias("sides"))
             .select("block", F.col("sides.low").alias("low"), F.col("sides.high").alias("high")))
    return blocks.groupBy("block").agg(F.min("label").alias("first_label"), F.max("label").alias("last_label")).join(sides, "block")


def dealt(df: DataFrame, key: str, parts: int, name: str) -> DataFrame:
    return df.withColumn(name, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))


def repeated(df: DataFrame, parts: int, name: str) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def search(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, same_label: bool) -> DataFrame:
    """Best rows of ``blocks`` for each anchor and wanted range of scores, found in the blocks that can hold them.

    ``anchors`` has anchor_id, label, v and ``wanted``, an array of (id, score):
    the positives. With ``same_label`` the range is open and rows of the
    anchor's label are found, else those of other labels between LEAST and MOST
    hundredths of the score. Returns (anchor_id, positive_id, positive_score,
    found_id, score), the best of each block."""
    groups, parts = anchors.count() // ANCHOR_ROWS + 1, zones.count() // ZONE_ROWS + 1
    k = POSITIVES if same_label else NEGATIVES

    def choose(asking: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or zones.empty:
            return asking.assign(block=0)[columns][:0]
        label = asking["label"].to_numpy()[:, None]
        first, last = zones["first_label"].to_numpy(), zones["last_label"].to_numpy()
        if same_label:
            read = (first <= label) & (label <= last)
        else:
            low, high = score_bounds(matrix(asking["v"]), matrix(zones["low"]), matrix(zones["high"]))
            least = np.array([min(p["score"] for p in w) for w in asking["wanted"]])[:, None]
            most = np.array([max(p["score"] for p in w) for w in asking["wanted"]])[:, None]
            read = ((first != label) | (last != label)) & (100 * high >= LEAST * least) & (100 * low <= MOST * most)
        anchor, zone = np.nonzero(read)
        return asking.iloc[anchor].assign(block=zones["block"].to_numpy()[zone])[columns]

    columns = ["part", "block", "anchor_id", "label", "v", "wanted"]
    asking = written(
        repeated(dealt(anchors, "anchor_id", groups, "part"), parts, "zone").groupBy("part", "zone")
        .cogroup(repeated(dealt(zones, "block", parts, "zone"), groups, "part").groupBy("part", "zone"))
        .applyInPandas(lambda a, b: choose(a, b), "part int, block long, anchor_id long, label long, v array<long>, "
                       "wanted array<struct<id:long,score:long>>"), "anchors-by-block")

    def read(block: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(asking):
            block = block.sort_values("vec_id", ignore_index=True)
            ids, anchor_ids = block["vec_id"].to_numpy(), asking["anchor_id"].to_numpy()
            scores = matrix(asking["v"]) @ matrix(block["v"]).T
            same = asking["label"].to_numpy()[:, None] == block["label"].to_numpy()
            for i in range(1 if same_label else max(map(len, asking["wanted"]))):
                if same_label:
                    wanted, allowed = np.zeros((len(asking), 2), dtype=np.int64), same & (anchor_ids[:, None] != ids)
                else:
                    has = np.array([len(w) > i for w in asking["wanted"]])[:, None]
                    wanted = np.array([(w[i]["id"], w[i]["score"]) if len(w) > i else (0, 0) for w in asking["wanted"]])
                    score = wanted[:, 1:]
                    allowed = has & ~same & (100 * scores >= LEAST * score) & (100 * scores <= MOST * score)
                rows, places = best_places(scores, allowed, k)
                out.append(np.column_stack([anchor_ids[rows], wanted[rows], ids[places], scores[rows, places].astype(np.int64)]))
        return pd.DataFrame(np.concatenate(out) if out else np.empty((0, 5), dtype=np.int64),
                            columns=["anchor_id", "positive_id", "positive_score", "found_id", "score"])

    needed = asking.groupBy(F.col("part").alias("part"), F.col("block").alias("block")).agg(F.count(F.lit(1)).alias("anchors"))
    return (blocks.join(needed, "block").groupBy("part", "block").cogroup(asking.groupBy("part", "block"))
            .applyInPandas(lambda a, b: read(a, b), "anchor_id long, positive_id long, positive_score long, found_id long, score long"))


def first_ranks(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best of each key with their ``rank``, higher scores first, ties by smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives of each anchor and positive; ``vectors`` as from :func:`whole_vectors`.

    An anchor's positives are the POSITIVES best other rows of its label. For
    each, the NEGATIVES best rows of other labels follow whose score lies
    between LEAST and MOST hundredths of the positive's."""
    vectors = written(vectors, "whole-vectors")
    blocks = candidate_blocks(vectors)
    zones = written(zone_maps(blocks), "zone-maps")
    anchors = vectors.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "v")
    none = F.array().cast("array<struct<id:long,score:long>>")
    positives = first_ranks(search(anchors.withColumn("wanted", none), blocks, zones, True), ["anchor_id"], POSITIVES)
    wanted = positives.groupBy("anchor_id").agg(F.collect_list(F.struct(F.col("found_id").alias("id"), "score")).alias("wanted"))
    found = search(written(anchors.join(wanted, "anchor_id"), "anchors"), blocks, zones, False)
    return first_ranks(found, ["anchor_id", "positive_id"], NEGATIVES).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector, among all vectors.

    Every seventh vector counts with the next label, as if it were mislabelled."""
    rows = read_corpus(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(whole_vectors(rows.withColumn("label", moved)), F.col("vec_id") % 50 == 0)
