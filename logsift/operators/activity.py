"""Labelling and unifying the five activity logs.

The pipeline is ``log_events`` (project and union the logs, one row per event)
-> ``label_events`` (flag events named by the answer key) -> ``encode_events``
(parse time, map actions to codes, build action-hour tokens). Each step is a
lazy transformation, so Catalyst prunes the wide text columns (mail bodies,
page words) right at the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsift.functions.events import (ACTIVITY_WORD_CODES, action_code, action_hour_token,
                                      event_day, event_hour, event_time)
from logsift.session import written
from logsift.sources.tables import LOG_KINDS

EVENT_KEY = ["source", "id"]


def project_log(df: DataFrame, kind: str) -> DataFrame:
    """One log in the common event shape: source, id, date, user, pc and
    activity (the raw word, NULL for logs without one)."""
    word = F.col("activity") if kind in ACTIVITY_WORD_CODES else F.lit(None).cast("string")
    return df.select(F.lit(kind).alias("source"), "id", "date", "user", "pc", word.alias("activity"))


def log_events(logs: dict[str, DataFrame], dedupe: bool = True) -> DataFrame:
    """Union of the logs with their action ``code``, one row per (source, id).

    A log row repeated whole is one event; rows sharing an id are copies, so
    keeping any one of them is exact. The dedupe shuffles on (source, id),
    which is also the key of the answer-key join that follows.
    """
    events = reduce(DataFrame.unionByName, [project_log(df, kind) for kind, df in logs.items()])
    events = events.withColumn("code", action_code(F.col("source"), F.col("activity")))
    return events.dropDuplicates(EVENT_KEY) if dedupe else events


def known_kind(source_col: str = "source"):
    return F.col(source_col).isin(*LOG_KINDS)


def flagged_ids(answer_keys: DataFrame) -> DataFrame:
    """Distinct (source, id) pairs of the answer key whose kind is exactly one
    of the five log kinds; repeats and cross-file listings collapse."""
    return answer_keys.where(known_kind()).select(*EVENT_KEY).distinct()


def unrouted_keys(answer_keys: DataFrame) -> DataFrame:
    """Answer-key rows whose kind is not one of the five (case and spaces count)."""
    return answer_keys.where(~known_kind() | F.col("source").isNull())


def label_events(events: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add ``label``: 1 when the answer key names the event, else 0.

    ``flagged`` must already be distinct, so no event is duplicated. The join
    is on the event key; Spark keeps the hash partitioning of the deduplicated
    events and only moves the (much smaller) key table.
    """
    marks = flagged.select(*EVENT_KEY, F.lit(1).alias("label"))
    return (events.join(marks, EVENT_KEY, "left")
            .withColumn("label", F.coalesce(F.col("label"), F.lit(0)).cast("int")))


def encode_events(events: DataFrame) -> DataFrame:
    """Add ts, day, hour and the action-hour token ``feature``.

    ``code`` becomes the ``activity`` column (the word is dropped)."""
    date = F.col("date")
    ts = event_time(date)
    hour = event_hour(date, ts)
    keep = [c for c in events.columns if c not in ("activity", "code")]
    return events.select(*keep, ts.alias("ts"), event_day(date, ts).alias("day"), hour.alias("hour"),
                         F.col("code").alias("activity"),
                         action_hour_token(F.col("code"), hour).alias("feature"))


def unified_events(logs: dict[str, DataFrame], answer_keys: DataFrame) -> DataFrame:
    """Labelled, encoded events of all five logs (one row per (source, id))."""
    events = label_events(log_events(logs), flagged_ids(answer_keys))
    return encode_events(events).select(
        "source", "id", "user", "pc", "ts", "day", "hour", "activity", "feature", "label")


def sequenced(events: DataFrame) -> DataFrame:
    """Events that belong to a user-day sequence: known user and valid time."""
    return events.where(F.col("user").isNotNull() & F.col("ts").isNotNull())


# What an event of each log is about.
TOUCHED = {"logon": "activity", "device": "activity", "email": "to", "file": "filename", "http": "url"}


def incident_timeline(logs: dict[str, DataFrame], gateway_log: DataFrame, answer_keys: DataFrame) -> DataFrame:
    """All that a user did, in time order, on each (UTC) day with a flagged event.

    Those days are few, so they are found first, from the flagged events alone,
    and all else is dropped before anything is sorted or told apart."""
    flagged = flagged_ids(answer_keys)
    entries = reduce(DataFrame.unionByName, [
        df.select(F.lit(kind).alias("source"), "id", "user", "pc", event_time(F.col("date")).alias("ts"),
                  F.col(TOUCHED[kind]).alias("object")) for kind, df in logs.items()])
    requests = gateway_log.select(F.lit("gateway").alias("source"), F.col("log_id").cast("string").alias("id"), "user",
                                  F.lit(None).cast("string").alias("pc"), F.col("at").alias("ts"),
                                  F.col("target").alias("object"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ts") / 86400).cast("int"))
    known, asked = (df.where("user is not null and ts is not null").withColumn("day", day)
                    for df in (entries, requests))
    days = known.join(flagged, EVENT_KEY, "left_semi").select("user", "day").distinct()
    found = known.unionByName(asked).join(days, ["user", "day"], "left_semi").dropDuplicates(EVENT_KEY)
    place = F.row_number().over(Window.partitionBy("user", "day").orderBy("ts", "id", "source"))
    return label_events(found, flagged).select("user", "day", place.alias("position"), "ts", "source", "id", "pc",
                                               "object", F.col("label").alias("flagged"))


def exposure_spread(events: DataFrame) -> DataFrame:
    """Users and machines that flagged events could have compromised, and from when.

    A flagged event exposes its user and its machine. An event of an exposed
    user exposes the machine from then on, and the other way round. Each round
    lets exposure cross one more event, from all that the last round exposed
    earlier than before; it ends when nothing is. ``events`` has user, pc, ts and label."""
    met = written(sequenced(events).where(F.col("pc").isNotNull()).groupBy("user", "pc", "ts").agg(F.max("label").alias("label")),
                  "meetings")
    ends = {"user": "pc", "pc": "user"}
    found = reduce(DataFrame.unionByName, [
        met.where("label = 1").groupBy(F.lit(kind).alias("kind"), F.col(kind).alias("name")).agg(F.min("ts").alias("exposed_at"))
        for kind in ends])
    found = written(found.withColumn("fresh", F.lit(True)), "exposed")
    while not found.where("fresh").isEmpty():
        reached = reduce(DataFrame.unionByName, [
            met.join(found.where(F.col("fresh") & (F.col("kind") == kind)).select(F.col("name").alias(kind), "exposed_at"), kind)
            .where(F.col("ts") >= F.col("exposed_at")).groupBy(F.lit(other).alias("kind"), F.col(other).alias("name"))
            .agg(F.min("ts").alias("exposed_at")) for kind, other in ends.items()])
        known = F.min(F.when(~F.col("new"), F.col("exposed_at")))
        found = written(found.select("kind", "name", "exposed_at", F.lit(False).alias("new"))
                        .unionByName(reached.withColumn("new", F.lit(True))).groupBy("kind", "name")
                        .agg(F.min("exposed_at").alias("exposed_at"), known.alias("known"))
                        .select("kind", "name", "exposed_at", (F.col("known").isNull() | (F.col("exposed_at") < F.col("known")))
                                .alias("fresh")), "exposed")
    return found.drop("fresh")


# ---------------------------------------------------------------- key reports

def flagged_counts_by_source(answer_keys: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Per kind: answer-key rows, distinct flagged ids, and ids found in the log.

    All five kinds appear, zero-filled."""
    kinds = answer_keys.sparkSession.createDataFrame([(k,) for k in LOG_KINDS], "source string")
    keys = answer_keys.where(known_kind())
    counts = keys.groupBy("source").agg(F.count(F.lit(1)).alias("key_rows"),
                                        F.count_distinct("id").alias("flagged_ids"))
    present = log_events(logs, dedupe=False).select(*EVENT_KEY)
    matched = (flagged_ids(answer_keys).join(present, EVENT_KEY, "left_semi")
               .groupBy("source").agg(F.count(F.lit(1)).alias("matched_ids")))
    return (kinds.join(counts, "source", "left").join(matched, "source", "left")
            .select("source",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("key_rows", "flagged_ids", "matched_ids")]))


def scenario_coverage(answer_keys: DataFrame, events: DataFrame) -> DataFrame:
    """Per answer-key file: its rows, the distinct flagged events it names that
    exist in the logs, and the users and days those events cover.

    ``events`` is the encoded event table (one row per (source, id))."""
    keys = answer_keys.where(known_kind())
    rows = keys.groupBy("key_file").agg(F.count(F.lit(1)).alias("key_rows"))
    named = keys.select("key_file", *EVENT_KEY).distinct()
    found = named.join(events.select(*EVENT_KEY, "user", "day"), EVENT_KEY)
    cover = found.groupBy("key_file").agg(
        F.count(F.lit(1)).alias("flagged_events"),
        F.count_distinct("user").alias("users"),
        F.count_distinct("day").alias("days"),
        F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    return (rows.join(cover, "key_file", "left")
            .select("key_file", "key_rows",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("flagged_events", "users", "days")],
                    "first_day", "last_day"))


def orphan_answer_keys(answer_keys: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """Answer-key entries of a known kind whose id is in no row of that kind's log."""
    present = log_events(logs, dedupe=False).select(*EVENT_KEY)
    return (answer_keys.where(known_kind())
            .join(present, EVENT_KEY, "left_anti")
            .groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("key_rows")))


def repeated_events(logs: dict[str, DataFrame]) -> DataFrame:
    """Ids found in two or more rows of one log, with the number of copies and
    whether all copies agree in every column (NULL equal to NULL).

    Rows are compared by a 64-bit hash of their full JSON text, so the shuffle
    carries two numbers per row instead of the mail and page bodies.
    """
    parts = []
    for kind, df in logs.items():
        whole = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                          {"ignoreNullFields": "false"})
        parts.append(df.select(F.lit(kind).alias("source"), "id", F.xxhash64(whole).alias("row_hash")))
    rows = reduce(DataFrame.unionByName, parts)
    return (rows.groupBy(*EVENT_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.min("row_hash") == F.max("row_hash")).alias("identical"))
            .where(F.col("copies") >= 2))


def bad_event_dates(logs: dict[str, DataFrame]) -> DataFrame:
    """Quarantine: events whose date is NULL or not a real ``MM/dd/yyyy HH:mm:ss`` time."""
    events = log_events(logs, dedupe=False)
    bad = events.where(event_time(F.col("date")).isNull()).select("source", "id", "date")
    # Copies share their id, so deduplicating after the filter is exact and cheaper.
    return bad.dropDuplicates(EVENT_KEY)


def unknown_activities(logs: dict[str, DataFrame]) -> DataFrame:
    """Device and logon activity values outside their two words (NULL counted)."""
    parts = {k: logs[k] for k in ACTIVITY_WORD_CODES if k in logs}
    unknown = log_events(parts, dedupe=False).where(F.col("code").isNull()).dropDuplicates(EVENT_KEY)
    return unknown.groupBy("source", "activity").agg(F.count(F.lit(1)).alias("events"))
