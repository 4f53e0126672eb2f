"""Hand-sized activity logs with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logsift.operators import activity as act
from logsift.operators import sequences as seq

EVENT = "id string, date string, user string, pc string"


@pytest.fixture(scope="module")
def golden(spark):
    logon = spark.createDataFrame([
        ("l1", "01/02/2010 07:21:06", "u1", "p1", "Logon"),
        ("l2", "01/02/2010 17:05:00", "u1", "p1", "Logoff"),
        ("l3", "01/03/2010 00:00:00", "u1", "p1", "Logon"),
        ("l4", "01/02/2010 23:59:59", "u2", "p2", "Logoff"),
        ("l4", "01/02/2010 23:59:59", "u2", "p2", "Logoff"),      # a repeated row
        ("l5", "2010-01-02 09:00:00", "u1", "p1", "Logon"),       # ISO order: not parsed
        ("l6", "01/02/2010 09:00:00", "u1", "p1", "Unlock"),      # unknown action
        ("l7", "01/02/2010 09:00:00", None, "p1", "Logon"),       # no user
    ], f"{EVENT}, activity string")
    device = spark.createDataFrame([
        ("d1", "01/02/2010 08:00:00", "u1", "p1", "Connect"),
        ("d2", "01/02/2010 09:30:00", "u1", "p1", "Disconnect"),
    ], f"{EVENT}, activity string")
    email = spark.createDataFrame([("e1", "01/02/2010 10:00:00", "u1", "p1")], EVENT)
    file = spark.createDataFrame([("f1", "01/02/2010 08:15:00", "u1", "p1")], EVENT)
    http = spark.createDataFrame([("h1", "01/02/2010 08:15:00", "u1", "p1")], EVENT)
    keys = spark.createDataFrame([
        ("file", "f1", "k1"), ("file", "f1", "k2"), ("http", "h1", "k1"), ("device", "e1", "k1"),
        ("HTTP", "h1", "k3"), ("print", "x", "k3"),
    ], "source string, id string, key_file string")
    logs = {"logon": logon, "device": device, "email": email, "file": file, "http": http}
    return act.unified_events(logs, keys), logs, keys


def test_tokens_and_labels(golden):
    events, _, _ = golden
    rows = {r["id"]: (r["feature"], r["label"]) for r in events.collect()}
    assert rows["l1"] == (151, 0)
    assert rows["d1"] == (32, 0)
    assert rows["f1"] == (104, 1)
    assert rows["h1"] == (128, 1)
    assert rows["d2"] == (57, 0)
    assert rows["e1"] == (82, 0)
    assert rows["l2"] == (185, 0)
    assert rows["l3"] == (144, 0)
    assert rows["l4"] == (191, 0)
    assert rows["l5"] == (None, 0)
    assert rows["l6"] == (None, 0)
    assert events.count() == 12


def test_unparsed_date_kept_with_null_time(golden):
    events, _, _ = golden
    row = events.where("id = 'l5'").first()
    assert row["ts"] is None and row["day"] is None and row["hour"] is None and row["activity"] == 6


def test_action_sequence(golden):
    events, _, _ = golden
    rows = {(r["user"], r["day"]): r["actions"] for r in seq.action_sequences(events).collect()}
    assert rows[("u1", dt.date(2010, 1, 2))] == "6,1,4,5,2,3,7"
    assert rows[("u2", dt.date(2010, 1, 2))] == "7"
    assert rows[("u1", dt.date(2010, 1, 3))] == "6"


def test_chunks_of_three(golden):
    events, _, _ = golden
    chunks = seq.risky_chunks(events, size=3).where("user = 'u1' AND day = DATE'2010-01-02'")
    got = sorted((r["chunk_no"], [p["feature"] for p in r["features"]], r["danger"]) for r in chunks.collect())
    # l6 (unknown action) sits at 09:00 between d1/f1/h1 and d2, with a null token.
    assert got == [(1, [151, 32, 104], 1), (2, [128, None, 57], 1), (3, [82, 185], 0)]


def test_windows(golden):
    events, _, _ = golden
    u1 = "user = 'u1' AND day = DATE'2010-01-02'"
    plain = {r["actions"] for r in seq.code_windows(events, n=5).where(u1).collect()}
    assert plain == {"6,1,4,5,2", "1,4,5,2,3"}
    incl = {r["actions"] for r in seq.code_windows(events, n=5, include_last=True).where(u1).collect()}
    assert incl == {"6,1,4,5,2", "1,4,5,2,3", "4,5,2,3,7"}
    padded = {r["actions"] for r in seq.padded_windows(events, 5).where("user = 'u2'").collect()}
    assert padded == {"0,0,0,0,7"}


def test_length_stats(golden):
    events, _, _ = golden
    r = seq.sequence_length_stats(events).first()
    assert (r["max_len"], r["min_len"], r["mean_len"]) == (7, 1, 3.0)


def test_routing_and_counts(golden):
    _, logs, keys = golden
    routed = {(r["source"], r["id"]) for r in act.flagged_ids(keys).collect()}
    assert routed == {("file", "f1"), ("http", "h1"), ("device", "e1")}
    counts = {r["source"]: (r["key_rows"], r["flagged_ids"], r["matched_ids"])
              for r in act.flagged_counts_by_source(keys, logs).collect()}
    assert counts == {"logon": (0, 0, 0), "device": (1, 1, 0), "email": (0, 0, 0),
                      "file": (2, 1, 1), "http": (1, 1, 1)}
    orphans = {(r["source"], r["id"], r["key_rows"]) for r in act.orphan_answer_keys(keys, logs).collect()}
    assert orphans == {("device", "e1", 1)}


def test_repeats_and_quarantine(golden):
    _, logs, _ = golden
    rep = [(r["source"], r["id"], r["copies"], r["identical"]) for r in act.repeated_events(logs).collect()]
    assert rep == [("logon", "l4", 2, True)]
    bad = {r["id"] for r in act.bad_event_dates(logs).collect()}
    assert bad == {"l5"}
    unknown = {(r["source"], r["activity"], r["events"]) for r in act.unknown_activities(logs).collect()}
    assert unknown == {("logon", "Unlock", 1)}


def _seq_events(spark, lengths):
    rows = []
    for user, n in lengths.items():
        for i in range(n):
            rows.append((f"{user}-{i:05d}", f"01/02/2010 10:{i // 60 % 60:02d}:{i % 60:02d}", user, "p", "Logon"))
    logon = spark.createDataFrame(rows, f"{EVENT}, activity string")
    empty = spark.createDataFrame([], EVENT)
    keys = spark.createDataFrame([], "source string, id string")
    logs = {"logon": logon, "email": empty, "file": empty, "http": empty,
            "device": spark.createDataFrame([], f"{EVENT}, activity string")}
    return act.unified_events(logs, keys)


@pytest.mark.parametrize("length,chunks,windows,inclusive", [
    (9, 1, 0, 0), (10, 1, 0, 1), (11, 1, 1, 2), (32, 1, 22, 23), (33, 2, 23, 24), (64, 2, 54, 55)])
def test_boundary_lengths(spark, length, chunks, windows, inclusive):
    # Distinct times and ids make every chunk and window distinct apart from
    # repeated codes, so count windows before deduplication by position.
    events = _seq_events(spark, {"u": length})
    assert seq.all_chunks(events).count() == chunks
    placed = seq.sequence_positions(events, size_col="len")
    assert placed.where(F.col("pos") <= F.col("len") - 10).count() == windows
    assert placed.where(F.col("pos") <= F.col("len") - 9).count() == inclusive


def test_identical_pairs_collapse(spark):
    events = _seq_events(spark, {"u": 64})
    assert seq.risky_chunks(events).count() == 1
    assert seq.code_windows(events).count() == 1


def test_long_sequence_across_blocks(spark):
    # Windows near block edges need the halo rows of the next block.
    events = _seq_events(spark, {"u": 700})
    w = seq.code_windows(events, n=10, block=64)
    assert w.count() == 1
    placed = seq.sequence_positions(events, size_col="len")
    assert sorted(r["pos"] for r in placed.collect()) == list(range(1, 701))
