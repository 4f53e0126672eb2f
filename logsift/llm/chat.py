"""Logged chats: collapse snapshots of one conversation, then render.

A chat service often logs a conversation anew after every turn, so a log holds
many conversations that are beginnings of longer ones. Each turn gets a hash of
its conversation up to there. Those hashes, without the last of each
conversation, are all proper beginnings; an anti-join against them leaves the
conversations that nothing continues. The anti-join moves only hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TURN = ["conv_id", "turn", "role", "text"]
OPEN, CLOSE = "<|", "|>"


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, length, prefix, last) for each turn: the hash of all turns up to it.

    The hash sums hashes of turns with their places, so that it rolls on from
    turn to turn; two 64-bit sums together tell beginnings apart."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rolling = order.rowsBetween(Window.unboundedPreceding, 0)
    wide = "decimal(38,0)"  # a sum of 64-bit hashes that can't overflow
    same = F.struct("turn", "role", "text")

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), "length", "role_key", "text_key").cast(wide)).over(rolling)

    return (turns.select("*", same.eqNullSafe(F.lag(same).over(order)).alias("repeat")).where("not repeat")
            .withColumn("role_key", F.xxhash64(F.lit(3), "role"))
            .withColumn("text_key", F.concat(
                F.xxhash64("text").cast("string"), F.lit("/"),
                F.coalesce(F.crc32(F.encode("text", "UTF-8")), F.lit(-1)).cast("string")))
            .withColumn("length", F.row_number().over(order))
            .select("conv_id", "length", F.concat_ws("/", total(1).cast("string"), total(2).cast("string")).alias("prefix"),
                    F.lead("length").over(order).isNull().alias("last")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, snapshots): conversations that no longer one begins with.

    Of equal conversations the smallest conv_id stays; ``snapshots`` counts them."""
    prefixes = turn_prefixes(turns)
    whole = (prefixes.where("last").groupBy("length", "prefix")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("snapshots")))
    begun = prefixes.where(~F.col("last")).select("length", "prefix").distinct()
    return whole.join(begun, ["length", "prefix"], "left_anti").select("conv_id", "snapshots")


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """Render the maximal conversations of ``turns`` (conv_id, turn, role, text; others are ignored).

    One row (conv_id, n_turns, snapshots, text) for each, with turns in order as
    ``<|role|>``, a line feed, the text and a line feed. Turns that repeat whole
    count once; of turns with one number, the order is by role, then text. A
    null role is ``unknown``, a null text is empty. Turns without a conv_id
    belong to no conversation and are left out."""
    turns = turns.select(*TURN).where("conv_id is not null")
    kept = maximal_conversations(turns)
    items = (turns.join(kept, "conv_id").groupBy("conv_id", "snapshots")
             .agg(F.array_distinct(F.array_sort(F.collect_list(F.struct("turn", "role", "text")))).alias("items")))
    return items.select("conv_id", F.size("items").alias("n_turns"), "snapshots", F.array_join(
        F.transform("items", lambda item: F.concat(
            F.lit(OPEN), F.coalesce(item["role"], F.lit("unknown")), F.lit(CLOSE + "\n"),
            F.coalesce(item["text"], F.lit("")), F.lit("\n"))), "").alias("text"))


def chat_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one continues, rendered as one text."""
    return rendered_conversations(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))
