"""Random small logs against a brute-force, single-machine computation."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logsift.operators import activity as act
from logsift.operators import sequences as seq

EVENT = "id string, date string, user string, pc string"
WORDS = {"logon": ["Logon", "Logoff", "logon", None], "device": ["Connect", "Disconnect", "Eject"]}
CODES = {"Logon": 6, "Logoff": 7, "Connect": 1, "Disconnect": 2}
KIND_CODE = {"email": 3, "file": 4, "http": 5}

row = st.tuples(
    st.sampled_from(["logon", "device", "email", "file", "http"]),
    st.sampled_from(["u1", "u2", None]),
    st.integers(min_value=0, max_value=40),           # seconds after a base time: many ties
    st.sampled_from([0, 1]),                          # day offset
    st.integers(min_value=0, max_value=3),            # activity word choice
    st.booleans(),                                    # flagged by the answer key
    st.booleans(),                                    # row repeated
    st.booleans(),                                    # malformed date
)


def _date(day, second, bad):
    if bad:
        return f"2010-01-0{2 + day} 10:00:{second:02d}"
    return f"01/0{2 + day}/2010 23:59:{second % 60:02d}" if second >= 30 else f"01/0{2 + day}/2010 10:00:{second:02d}"


def _build(spark, rows):
    logs = {k: [] for k in ("logon", "device", "email", "file", "http")}
    keys, events = [], []
    for n, (kind, user, second, day, w, flag, repeat, bad) in enumerate(rows):
        eid = f"{kind[0]}{n:03d}"
        date = _date(day, second, bad)
        word = WORDS[kind][w % len(WORDS[kind])] if kind in WORDS else None
        rec = (eid, date, user, "pc")
        logs[kind] += [rec + ((word,) if kind in WORDS else ())] * (2 if repeat else 1)
        if flag:
            keys += [(kind, eid)]
        code = CODES.get(word) if kind in WORDS else KIND_CODE[kind]
        if bad or user is None:
            continue
        ts = dt.datetime.strptime(date, "%m/%d/%Y %H:%M:%S")
        token = None if code is None else code * 24 + ts.hour
        events.append((user, ts.date(), ts, eid, kind, code, token, int(flag)))
    frames = {}
    for kind, recs in logs.items():
        schema = f"{EVENT}, activity string" if kind in WORDS else EVENT
        frames[kind] = spark.createDataFrame(recs, schema)
    keyframe = spark.createDataFrame(keys, "source string, id string")
    return act.unified_events(frames, keyframe), events


def _brute(events, size, n):
    days = {}
    for e in sorted(events, key=lambda e: (e[2], e[3], e[4])):
        days.setdefault((e[0], e[1]), []).append(e)
    chunks, windows, sequences = Counter(), Counter(), {}
    for key, evs in days.items():
        pairs = [(e[6], e[7]) for e in evs]
        seen = {}
        for i in range(0, len(pairs), size):
            part = tuple(pairs[i:i + size])
            seen.setdefault(part, i // size + 1)
        for part, no in seen.items():
            chunks[(*key, no, part, sum(p[1] for p in part))] += 1
        codes = [e[5] for e in evs if e[5] is not None]
        sequences[key] = ",".join(map(str, codes))
        for w in {tuple(codes[i:i + n]) for i in range(0, len(codes) - n)}:
            windows[(*key, ",".join(map(str, w)))] += 1
    return chunks, windows, sequences


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(row, min_size=1, max_size=40))
def test_chunks_windows_sequences_match_brute_force(spark, rows):
    events, brute_events = _build(spark, rows)
    chunks, windows, sequences = _brute(brute_events, 3, 2)
    got_chunks = Counter((r["user"], r["day"], r["chunk_no"],
                          tuple((p["feature"], p["label"]) for p in r["features"]), r["danger"])
                         for r in seq.risky_chunks(events, size=3).collect())
    assert got_chunks == chunks
    got_windows = Counter((r["user"], r["day"], r["actions"]) for r in seq.code_windows(events, n=2).collect())
    assert got_windows == windows
    got_seq = {(r["user"], r["day"]): r["actions"] for r in seq.action_sequences(events).collect()}
    assert got_seq == sequences
