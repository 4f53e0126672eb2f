"""Links between rows that share a list, and the components they form.

Pairs are compared inside tasks and never written out: each row comes back with
the smallest row it is connected to in its block, which is enough to join up
components. Long lists are cut into chunks, and every two chunks meet in a block
of their own, so that one list is spread over many tasks. Where only components
matter, the rows of a long list first meet a few leaders. Those that one leader
connects need no comparison with each other, so a list of similar rows costs
work in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsift.llm.common import written

CHUNK = 512  # rows of a list that stay together
BIN_ROWS = 500  # rows that a group handed to Python holds on average
LEADERS = 8  # rows of a long list that all others are compared with first

# From the rows of a block to a matrix: which are linked, and which pairs count here.
# Only pairs with a row whose ``asks`` is true are needed.
Links = Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]


def block_components(linked: np.ndarray) -> np.ndarray:
    """For each row, the first row that it is connected to."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def blocks_of(rows: DataFrame, others: Column) -> DataFrame:
    """A row (list, low, high, chunk, id) for each chunk number in ``others`` that a row's own chunk meets."""
    return rows.withColumn("other", F.explode(others)).select(
        "list", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "id")


def upto(chunks: Column) -> Column:
    return F.when(chunks > 0, F.sequence(F.lit(0).cast("long"), chunks - 1))


def compare_blocks(blocks: DataFrame, rows: DataFrame, links: Links) -> DataFrame:
    """(list, id, least, links) for each row and block with a link; ``blocks`` is a written table.

    Blocks of two chunks compare rows of different chunks only. Chunk -1 holds
    leaders, which are compared with each other, too. ``least`` is the smallest
    leader that the block connects with the row, or the smallest id if it has none."""
    bins = blocks.count() // BIN_ROWS + 1

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.assign(member=batch["chunk"] >= 0).sort_values(
            ["list", "low", "high", "member", "id"], ignore_index=True)
        batch["asks"] = batch["chunk"] == batch["low"]
        block = batch[["list", "low", "high"]].to_numpy()
        starts = np.flatnonzero(np.append(True, (block[1:] != block[:-1]).any(axis=1)))
        ids, chunk = batch["id"].to_numpy(), batch["chunk"].to_numpy()
        out = []
        for a, b in zip(starts, [*starts[1:], len(batch)]):
            if b - a < 2:
                continue
            part = batch.iloc[a:b]
            linked, counts = links(part)
            own = chunk[a:b]
            apart = own[:, None] != own if block[a, 1] != block[a, 2] else ~np.eye(b - a, dtype=bool)
            linked &= apart | ((own < 0)[:, None] & (own < 0))
            some = linked.any(axis=1)
            if some.any():
                total = (linked & counts) @ part["weight"].to_numpy(np.int64)
                out.append((block[a:b, 0][some], ids[a:b][some], ids[a:b][block_components(linked)][some], total[some]))
        columns = map(np.concatenate, zip(*out)) if out else ([], [], [], [])
        return pd.DataFrame(dict(zip(("list", "id", "least", "links"), columns)), dtype="int64")

    return (blocks.join(rows, "id").withColumn("bin", F.pmod(F.xxhash64("list", "low", "high"), F.lit(bins)))
            .groupBy("bin").applyInPandas(lambda b: compare(b), "list long, id long, least long, links long"))


def link_lists(lists: DataFrame, rows: DataFrame, links: Links) -> DataFrame:
    """Compare all rows of each list: (id, least, links) for each row and block with a link.

    ``lists`` has (list, id) and ``rows`` has (id, ...), unique in id. ``least`` is the
    smallest id that the block connects with the row, and ``links`` the sum of
    ``weight``, a column of ``rows``, over the linked rows that count in the block."""
    sizes = lists.groupBy("list").count().where("count > 1")
    chunks = F.ceil(F.col("count") / CHUNK)
    chunked = lists.join(sizes, "list").withColumn("chunk", F.pmod(F.xxhash64("id", "list"), chunks))
    return compare_blocks(written(blocks_of(chunked, upto(chunks)), "list-blocks"), rows, links).drop("list")


def connect_lists(lists: DataFrame, rows: DataFrame, links: Links) -> DataFrame:
    """Edges (id, least) that connect the same rows as the links within each list do.

    Takes what :func:`link_lists` takes. In a list of more than CHUNK rows, those
    connected with the leader that connects most are settled. All others are
    compared with every row of the list; two settled rows are not."""
    sizes = lists.groupBy("list").count().where("count > 1")
    sizes = written(sizes.select("list", F.ceil(F.col("count") / CHUNK).alias("chunks")), "list-sizes")
    chunked = lists.join(sizes, "list").withColumn("chunk", F.pmod(F.xxhash64("id", "list"), "chunks"))
    leader = F.lit(-1).cast("long")
    first = blocks_of(chunked, F.array(F.when(F.col("chunks") > 1, leader).otherwise(F.col("chunk"))))
    long = sizes.where("chunks > 1")
    if long.isEmpty():
        return compare_blocks(written(first, "list-blocks"), rows, links).select("id", "least")
    chosen = F.array_distinct(F.array(*[F.min_by("id", F.xxhash64(F.lit(n), "id")) for n in range(LEADERS)]))
    leaders = (lists.join(long, "list").groupBy("list", "chunks").agg(chosen.alias("chosen"))
               .withColumn("id", F.explode("chosen")).withColumn("high", F.explode(upto(F.col("chunks"))))
               .select("list", leader.alias("low"), "high", leader.alias("chunk"), "id"))
    met = written(compare_blocks(written(first.unionByName(leaders), "list-blocks"), rows, links), "led")

    main = (met.join(long.select("list"), "list", "left_semi").groupBy("list", "least").count()
            .groupBy("list").agg(F.max(F.struct("count", "least")).alias("main")).select("list", "main.least"))
    settled = met.join(main, ["list", "least"], "left_semi").select("list", "id", F.lit(1).alias("settled")).distinct()
    members = written(lists.join(long.select("list"), "list", "left_semi").join(settled, ["list", "id"], "left")
                      .withColumn("settled", F.coalesce("settled", F.lit(0))), "list-members")
    parts = members.groupBy("list").agg(F.ceil(F.sum("settled") / CHUNK).alias("done"),
                                        F.ceil(F.sum(1 - F.col("settled")) / CHUNK).alias("open")).where("open > 0")
    place = F.xxhash64("id", "list")
    rest = members.join(parts, "list").withColumn("chunk", F.when(F.col("settled") == 1, F.pmod(place, "done"))
                                                  .otherwise(F.col("done") + F.pmod(place, "open")))
    every = upto(F.col("done") + F.col("open"))
    others = F.when(F.col("settled") == 1, F.filter(every, lambda n: n >= F.col("done"))).otherwise(every)
    found = compare_blocks(written(blocks_of(rest, others), "list-blocks"), rows, links)
    return met.unionByName(found).select("id", "least")


def components(edges: DataFrame) -> DataFrame:
    """(id, component) for the ids of ``edges`` (id, least): the smallest id that each is connected to.

    Alternates two steps that hang an id's larger, then smaller neighbours on
    its smallest one, until nothing changes. Every step is a join of tables."""
    edges = written(edges.where("id <> least").distinct(), "edges")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "least").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.unionByName(edges.select(F.col("least").alias("id"), "least")).distinct().select(
                "id", F.col("least").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("least").alias("id"), F.col("id").alias("least")))
        root = both.groupBy("id").agg(F.min("least").alias("root")).withColumn("root", F.least("id", "root"))
        hung = both.where("least > id").join(root, "id").select(F.col("least").alias("id"), F.col("root").alias("least"))
        hung = hung.distinct()
        root = hung.groupBy("id").agg(F.min("least").alias("root"))
        edges = written(hung.join(root, "id").select(F.explode(F.array(
            F.struct("id", F.col("root").alias("least")),
            F.struct(F.col("least").alias("id"), F.col("root").alias("least")))).alias("e"))
            .select("e.*").where("id <> least").distinct(), "edges")
