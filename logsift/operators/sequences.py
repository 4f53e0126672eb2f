"""Ordered behaviour sequences, chunks and sliding windows.

Input is the encoded event table of :mod:`logsift.operators.activity`
(``user, day, ts, id, source, activity, feature, label``). A sequence is the
events of a group (a user-day, or a user) with known user and time, ordered
by ``ts``, then ``id``, then ``source``.

Chunks and windows never build a whole sequence in memory: every event gets
its exact position through :func:`positions_in_groups`, and a chunk (or a
window) is then a group of at most ``size`` rows. Only the operators whose
result *is* a whole sequence per row (``action_sequences``,
``labelled_sequences``) collect one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.arrays import join_codes, left_pad, pairs_text, split_codes
from logsift.operators.activity import sequenced
from logsift.operators.ordering import (hash_prefix_bucket, positions_in_groups,
                                        second_bucket)

USER_DAY = ["user", "day"]
SEQUENCE_ORDER = ["ts", "id", "source"]
CHUNK_SIZE = 32
WINDOW_SIZE = 10
TOKENS = 7 * 24  # action codes times hours
PAIR_TYPE = "struct<feature:int,label:int>"


def _ordered_field(events: DataFrame, group_cols: Sequence[str], fields: dict) -> DataFrame:
    """Collect ``fields`` per group as one array (``_seq``) in sequence order.

    Events are first gathered and sorted per (group, second) piece, spread
    over all tasks; the group then only concatenates its sorted pieces in
    second order, so a busy group's sort is not done by a single task."""
    group_cols = list(group_cols)
    item = F.struct(*[F.col(c) for c in SEQUENCE_ORDER],
                    *[expr.alias(name) for name, expr in fields.items()])
    pieces = (events.withColumn("_piece", second_bucket(F.col("ts")))
              .groupBy(*group_cols, "_piece")
              .agg(F.array_sort(F.collect_list(item)).alias("_items")))
    return (pieces.groupBy(*group_cols)
            .agg(F.array_sort(F.collect_list(F.struct("_piece", "_items"))).alias("_pieces"))
            .select(*group_cols, F.flatten(F.transform("_pieces", lambda p: p["_items"])).alias("_seq")))


def action_sequences(events: DataFrame) -> DataFrame:
    """Per user-day, the non-null action codes in order, comma-joined."""
    seq = _ordered_field(sequenced(events), USER_DAY, {"code": F.col("activity")})
    codes = F.transform(F.filter("_seq", lambda x: x["code"].isNotNull()), lambda x: x["code"])
    return seq.select(*USER_DAY, join_codes(codes).alias("actions"))


def labelled_sequences(events: DataFrame) -> DataFrame:
    """Per user-day, the (token, label) pair of every event in order."""
    seq = _ordered_field(sequenced(events), USER_DAY,
                         {"feature": F.col("feature"), "label": F.col("label")})
    pairs = F.transform("_seq", lambda x: F.struct(x["feature"].alias("feature"),
                                                   x["label"].alias("label")))
    return seq.select(*USER_DAY, pairs.cast(f"array<{PAIR_TYPE}>").alias("time_seq"))


def sort_sequences(sequences: DataFrame, keys: Sequence[str] = ("user", "day")) -> DataFrame:
    """Sequences in ascending key order (a total order, range-partitioned)."""
    return sequences.orderBy(*keys)


def sequence_positions(events: DataFrame, group_cols: Sequence[str] = USER_DAY,
                       size_col: str | None = None,
                       keep: Sequence[str] = ("feature", "label")) -> DataFrame:
    """Sequenced events with ``pos``, their exact 1-based place in the group.

    Only the group, order and ``keep`` columns travel through the ranking
    shuffle (fields inside the gathered pieces cannot be pruned later)."""
    cols = list(dict.fromkeys([*group_cols, *SEQUENCE_ORDER, *keep]))
    return positions_in_groups(sequenced(events).select(*cols), group_cols, SEQUENCE_ORDER,
                               second_bucket(F.col("ts")), "pos", size_col,
                               span=None if "day" in group_cols else 86_400)


def all_chunks(events: DataFrame, group_cols: Sequence[str] = USER_DAY,
               size: int = CHUNK_SIZE) -> DataFrame:
    """Every chunk of ``size`` consecutive (token, label) pairs, with its danger.

    Chunk n holds positions size*(n-1)+1 .. size*n; the last may be shorter.
    """
    group_cols = list(group_cols)
    placed = sequence_positions(events, group_cols)
    placed = placed.withColumn("chunk_no", (F.floor((F.col("pos") - 1) / size) + 1).cast("int"))
    item = F.struct("pos", "feature", "label")
    chunks = placed.groupBy(*group_cols, "chunk_no").agg(
        F.array_sort(F.collect_list(item)).alias("_items"),
        F.sum("label").cast("long").alias("danger"))
    features = F.transform("_items", lambda x: F.struct(x["feature"].alias("feature"),
                                                        x["label"].alias("label")))
    return chunks.select(*group_cols, "chunk_no",
                         features.cast(f"array<{PAIR_TYPE}>").alias("features"), "danger")


def distinct_chunks(chunks: DataFrame, group_cols: Sequence[str] = USER_DAY) -> DataFrame:
    """Keep one of each identical chunk per group, at its lowest chunk number."""
    group_cols = list(group_cols)
    return (chunks.groupBy(*group_cols, "features")
            .agg(F.min("chunk_no").alias("chunk_no"), F.min("danger").alias("danger"))
            .select(*group_cols, "chunk_no", "features", "danger"))


def risky_chunks(events: DataFrame, size: int = CHUNK_SIZE, distinct: bool = True) -> DataFrame:
    """Chunks of each user-day's labelled tokens with their danger (label sum)."""
    chunks = all_chunks(events, USER_DAY, size)
    return distinct_chunks(chunks) if distinct else chunks


def chunk_text(chunks: DataFrame) -> DataFrame:
    """The flat export form: pairs as text (``[{151, 0}, {128, 1}]``) and danger."""
    return chunks.select(pairs_text(F.col("features")).alias("features"), "danger")


def preview(df: DataFrame, keys: Sequence[str], n: int = 20, show_schema: bool = False) -> DataFrame:
    """The ``n`` smallest rows by ``keys`` (a distributed top-k), in order.
    With ``show_schema`` the table's schema is printed first."""
    if show_schema:
        print(df.schema.treeString())
    return df.orderBy(*keys).limit(n)


def code_windows(events: DataFrame, group_cols: Sequence[str] = USER_DAY, n: int = WINDOW_SIZE,
                 include_last: bool = False, pad_short: bool = False, block: int = 4096) -> DataFrame:
    """Distinct stride-1 windows of ``n`` consecutive non-null codes per group.

    A group of length L gives windows starting at 1 .. L-n (``include_last``
    adds the one ending at the last code, L-n+1). With ``pad_short`` a group
    shorter than ``n`` gives one window, left-padded with zeros.

    Positions are cut into blocks of ``block``; every row is emitted for its
    own block and, if it is among a block's first n-1 rows, also for the
    previous block, so a window never needs rows from two tasks and the
    input is read once.
    """
    group_cols = list(group_cols)
    coded = events.where(F.col("activity").isNotNull())
    placed = sequence_positions(coded, group_cols, "len", keep=("activity",))
    own = F.floor((F.col("pos") - 1) / block)
    in_halo = (((F.col("pos") - 1) % block) < n - 1) & (own > 0)
    blocks = F.when(in_halo, F.array(own, own - 1)).otherwise(F.array(own))
    rows = placed.select(*group_cols, "pos", "len", F.col("activity").alias("code"),
                         own.alias("_own"), F.explode(blocks).alias("_blk"))
    frame = Window.partitionBy(*group_cols, "_blk").orderBy("pos").rowsBetween(0, n - 1)
    last_start = F.col("len") - n + (1 if include_last else 0)
    keep = F.col("pos") <= last_start
    if pad_short:
        keep = keep | ((F.col("len") < n) & (F.col("pos") == 1))
    wins = (rows.withColumn("_win", F.collect_list("code").over(frame))
            .where((F.col("_own") == F.col("_blk")) & keep))
    window = left_pad(F.col("_win"), n) if pad_short else F.col("_win")
    return wins.select(*group_cols, join_codes(window).alias("actions")).distinct()


def windows_from_text(stored: DataFrame, n: int = WINDOW_SIZE, include_last: bool = False,
                      group_cols: Sequence[str] = USER_DAY) -> DataFrame:
    """Distinct windows cut from stored comma-joined sequences (``actions``).

    Each stored row already holds its whole sequence, so the windows are cut
    from that row's array; :func:`code_windows` is the path that never builds
    a whole sequence."""
    group_cols = list(group_cols)
    arr = split_codes(F.col("actions"))
    last = F.size(arr) - n + (1 if include_last else 0)
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    windows = F.transform(starts, lambda i: F.slice(arr, i, n))
    return (stored.select(*group_cols, F.explode(windows).alias("_w"))
            .select(*group_cols, join_codes(F.col("_w")).alias("actions")).distinct())


def padded_windows(events: DataFrame, n: int = 5, group_cols: Sequence[str] = USER_DAY) -> DataFrame:
    """Windows of ``n`` codes, the last one included; a group with fewer than
    ``n`` codes gives one window left-padded with zeros."""
    return code_windows(events, group_cols, n, include_last=True, pad_short=True)


# ---------------------------------------------------------------- statistics

def user_day_lengths(events: DataFrame, codes_only: bool) -> DataFrame:
    """Events (or non-null codes) per sequenced user-day, every user-day kept."""
    counted = F.count("activity") if codes_only else F.count(F.lit(1))
    return sequenced(events).groupBy(*USER_DAY).agg(counted.alias("n"))


def sequence_length_stats(events: DataFrame) -> DataFrame:
    """Longest, shortest and mean number of codes per user-day sequence."""
    lengths = user_day_lengths(events, codes_only=True)
    return lengths.agg(F.max("n").cast("int").alias("max_len"),
                       F.min("n").cast("int").alias("min_len"),
                       F.avg("n").alias("mean_len"))


def daily_activity_stats(events: DataFrame) -> DataFrame:
    """Mean, minimum and maximum events per user-day (unknown actions count)."""
    lengths = user_day_lengths(events, codes_only=False)
    return lengths.agg(F.avg("n").alias("mean_events"),
                       F.min("n").cast("long").alias("min_events"),
                       F.max("n").cast("long").alias("max_events"))


def approx_length_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of events per user-day
    (rank error at most 1/accuracy of the number of user-days)."""
    lengths = user_day_lengths(events, codes_only=False)
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(q.alias("q")).select(
        *[F.col("q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_distinct_users_per_day(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of active users per day."""
    return (sequenced(events).groupBy("day")
            .agg(F.approx_count_distinct("user", rsd).cast("long").alias("users")))


def running_history(events: DataFrame) -> DataFrame:
    """For every sequenced event, its user-day's codes up to and including its
    second (events in the same second see each other), in sequence order.

    Each second is sorted once, as a block; a history is the blocks up to it."""
    item = F.struct(*[F.col(c) for c in SEQUENCE_ORDER], F.col("activity").alias("code"))
    blocks = (sequenced(events).repartition(*USER_DAY)  # serves the blocks and the window
              .groupBy(*USER_DAY, second_bucket(F.col("ts")).alias("_second"))
              .agg(F.array_sort(F.collect_list(item)).alias("_items")))
    upto = Window.partitionBy(*USER_DAY).orderBy("_second").rowsBetween(Window.unboundedPreceding, 0)
    codes = F.transform(F.filter("_items", lambda x: x["code"].isNotNull()), lambda x: x["code"])
    return (blocks.withColumn("history", F.flatten(F.collect_list(codes).over(upto)))
            .select(F.explode("_items").alias("_item"), "history").select("_item.source", "_item.id", "history"))


def user_hour_profile(events: DataFrame, day_start: int = 6, day_end: int = 20) -> DataFrame:
    """Per user: events with a valid time, events per hour of day (24 counts)
    and the share outside ``day_start``..``day_end`` - an always-on service
    account stands out from people working office hours."""
    per_hour = (sequenced(events).groupBy("user", "hour").agg(F.count(F.lit(1)).alias("n")))
    slots = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(
        F.element_at(F.map_from_entries(F.col("_hn")), h), F.lit(0).cast("long")))
    off = (F.col("hour") < day_start) | (F.col("hour") >= day_end)
    return (per_hour.groupBy("user")
            .agg(F.sum("n").alias("events"),
                 F.sum(F.when(off, F.col("n")).otherwise(F.lit(0))).alias("_off"),
                 F.collect_list(F.struct(F.col("hour"), F.col("n"))).alias("_hn"))
            .select("user", "events", slots.alias("by_hour"),
                    (F.col("_off") / F.col("events")).alias("off_hours_share")))


def token_counts(events: DataFrame) -> DataFrame:
    """Events and flagged events per action-hour token."""
    return (events.where(F.col("feature").isNotNull()).groupBy("feature")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("label").cast("long").alias("flagged")))


def danger_histogram(chunks: DataFrame) -> DataFrame:
    """Number of chunks per danger value."""
    return chunks.groupBy("danger").agg(F.count(F.lit(1)).alias("chunks"))


def user_day_risk(events: DataFrame) -> DataFrame:
    """Per sequenced user-day: events, flagged events, kept chunks, top danger.

    One pass over the chunks: identical chunks of a day are grouped with
    their number of copies, so the day's events and flags are sums over the
    distinct chunks weighted by copies."""
    chunks = all_chunks(events)
    uniq = (chunks.groupBy(*USER_DAY, "features")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("danger").alias("danger")))
    return uniq.groupBy(*USER_DAY).agg(
        F.sum(F.size("features") * F.col("copies")).cast("long").alias("events"),
        F.sum(F.col("danger") * F.col("copies")).cast("long").alias("flagged"),
        F.count(F.lit(1)).cast("long").alias("chunks"),
        F.max("danger").cast("long").alias("max_danger"))


def top_risky_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most flagged events (then most events, then name)."""
    totals = (events.where(F.col("user").isNotNull()).groupBy("user")
              .agg(F.sum("label").cast("long").alias("flagged"),
                   F.count(F.lit(1)).alias("events")))
    order = [F.desc("flagged"), F.desc("events"), F.asc("user")]
    top = totals.orderBy(*order).limit(k)
    # At most k rows remain, so a single-partition ranking is cheap here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "user", "flagged", "events")


def flagged_day_sequences(events: DataFrame) -> DataFrame:
    """Action codes and labels, in order, of user-days with a flagged event."""
    seq = sequenced(events)
    flagged_days = (seq.groupBy(*USER_DAY).agg(F.sum("label").alias("_f"))
                    .where(F.col("_f") > 0).drop("_f"))
    days = _ordered_field(seq.join(flagged_days, USER_DAY, "left_semi"), USER_DAY,
                          {"code": F.col("activity"), "label": F.col("label")})
    codes = F.transform(F.filter("_seq", lambda x: x["code"].isNotNull()), lambda x: x["code"])
    labels = F.transform("_seq", lambda x: x["label"])
    return days.select(*USER_DAY, join_codes(codes).alias("actions"),
                       join_codes(labels).alias("flags"),
                       F.aggregate(labels, F.lit(0).cast("long"),
                                   lambda a, x: a + x.cast("long")).alias("flagged"))


def chunk_vectors(chunks: DataFrame, width: int = CHUNK_SIZE) -> DataFrame:
    """Fixed-width model input: tokens (NULL as 0) left-padded with zeros, as
    floats, and a binary target ``danger > 0``."""
    tokens = F.transform("features", lambda x: F.coalesce(x["feature"], F.lit(0)))
    return chunks.select("user", "day", "chunk_no",
                         left_pad(tokens, width, "float").alias("features"),
                         (F.col("danger") > 0).cast("int").alias("label"))


def day_tokens(sequences: DataFrame) -> DataFrame:
    """Model input of whole user-days: ``features``, the tokens in time order
    (NULL as 0), and ``label``, 1 if any event of the day is flagged."""
    return sequences.select(*USER_DAY, F.transform("time_seq", lambda x: F.coalesce(x["feature"], F.lit(0))).alias("features"),
                            F.exists("time_seq", lambda x: x["label"] == 1).cast("int").alias("label"))


def unusual_days(events: DataFrame) -> DataFrame:
    """How unlike the user's own past each user-day is, without an answer key.

    A token's chance, given the user's earlier days, is (1 + its events) /
    (``TOKENS`` + all events); ``surprise`` is the mean of -ln(chance) over the
    day's events. Events are first counted per user, day and token, so what the
    running sums go over has a row a day, for each token of a user apart."""
    counts = (sequenced(events).where(F.col("feature").isNotNull())
              .groupBy(*USER_DAY, "feature").agg(F.count(F.lit(1)).alias("n")))

    def earlier(value: str, *group: str):
        days = Window.partitionBy("user", *group).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(value).over(days), F.lit(0))

    days = counts.groupBy(*USER_DAY).agg(F.sum("n").alias("events")).withColumn("past", earlier("events"))
    seen = (counts.withColumn("seen", earlier("n", "feature")).groupBy(*USER_DAY)
            .agg(F.sum(F.col("n") * F.log1p("seen")).alias("logs")))
    return days.join(seen, USER_DAY).select(
        *USER_DAY, "events", "past", (F.log(F.lit(TOKENS) + F.col("past")) - F.col("logs") / F.col("events")).alias("surprise"))


def shuffled_batches(rows: DataFrame, keys: Sequence[str], epochs: int = 20,
                     batch_size: int = 20, seed: int = 7) -> DataFrame:
    """Assign every row to a batch in each epoch, from a seeded random order.

    The order of an epoch is a 64-bit hash of (seed, epoch, keys); positions
    come from :func:`positions_in_groups`, so an epoch (all rows) is never
    sorted by a single task.
    """
    keys = list(keys)
    per_epoch = rows.select(*keys).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    per_epoch = per_epoch.withColumn("_h", F.xxhash64(F.lit(seed), "epoch", *keys))
    placed = positions_in_groups(per_epoch, ["epoch"], ["_h", *keys],
                                 hash_prefix_bucket(F.col("_h")), "pos")
    return placed.select(F.col("epoch").cast("int"), *keys,
                         (F.floor((F.col("pos") - 1) / batch_size) + 1).cast("int").alias("batch"))
